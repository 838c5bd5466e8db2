SELECT DISTINCT vector_id, try_strptime(date_key::TEXT, '%Y%m')::DATE AS month_start,
    left(month_start::TEXT, 7) AS year_month,
    geography_name AS geography, indicator_name AS indicator, industry_name AS industry,
    sector, unit, is_rate, value
FROM stored_facts NATURAL JOIN dim_geography NATURAL JOIN dim_indicator NATURAL JOIN dim_industry
WHERE date_key // 100 BETWEEN 1000 AND 9999 AND date_key % 100 BETWEEN 1 AND 12
