-- DuckDB writes a double without exponent from 0.0001 up to 1e16, so this holds for such values and zero.
SELECT vector_id, ref_period, value, status_code, symbol_code, release_time,
    md5(array_to_string(
        [ifnull(field, 'null') FOR field IN [(value + 0.0)::TEXT, status_code::TEXT, symbol_code::TEXT]], '|'
    )) AS row_hash
FROM last_landed
