"""Builders for synthetic input table rows, with defaults for the fields a test does not set."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.domain import ALL_INDUSTRIES, RATE_INDICATORS, UNEMPLOYMENT_RATE
from tallyhouse.sources.tables import TABLE_SCHEMAS, table_path


def month(number: int, year: int = 2025) -> date:
    """Return the first day of a month; numbers below 1 or above 12 roll over into other years."""
    return date(year + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def series(
    vector_id,
    indicator=UNEMPLOYMENT_RATE,
    geography="Eastmark",
    industry=ALL_INDUSTRIES,
    **others,
) -> dict:
    is_rate = indicator in RATE_INDICATORS
    labels = {"geography": geography, "indicator": indicator, "industry": industry}
    unit = "Percent" if is_rate else "Persons (thousands)"
    return {
        "vector_id": vector_id,
        "table_id": "T1",
        **labels,
        "unit": unit,
        "is_rate": is_rate,
        **others,
    }


def landed(batch_id, vector_id, ref_period, value, **others) -> dict:
    key = {"batch_id": batch_id, "vector_id": vector_id, "ref_period": ref_period}
    return {**key, "value": value, "status_code": 0, "symbol_code": 0, **others}


def point(period, value, **others) -> dict:
    return {
        "refPer": str(period),
        "value": value,
        "statusCode": 0,
        "symbolCode": 0,
        **others,
    }


def element(vector_id, *points) -> dict:
    return {
        "status": "SUCCESS",
        "object": {"vectorId": vector_id, "vectorDataPoint": list(points)},
    }


def make_response(fetch_id, body, number=0) -> dict:
    """Build a response row. ``body`` is a string, None, or a list of elements to serialize as JSON."""
    text = json.dumps(body) if isinstance(body, list) else body
    received_at = datetime(2025, 7, 1, tzinfo=UTC)
    return {
        "response_id": fetch_id * 1000 + number,
        "fetch_id": fetch_id,
        "received_at": received_at,
        "body": text,
    }


def title(row: dict) -> str:
    is_headline = row["industry"] == ALL_INDUSTRIES
    subject = (
        f"{row['indicator']};Total - Gender;15 years and over"
        if is_headline
        else row["industry"]
    )
    return f"{row['geography']};{subject};Estimate;Seasonally adjusted"


def make_series_info(fetch_id, catalog) -> list[dict]:
    """Build a ``series_info`` row with the expected title for each catalog entry."""
    return [
        {
            "info_id": fetch_id * 1000 + index,
            "fetch_id": fetch_id,
            "status": "SUCCESS",
            "vector_id": row["vector_id"],
            "series_title": title(row),
        }
        for index, row in enumerate(catalog)
    ]


def write_file(path: Path | str, table_name: str, rows: list[dict]) -> None:
    """Write rows of the named input table to a single Parquet file."""
    parquet.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(TABLE_SCHEMAS[table_name].toNullable())
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables missing from ``data_dir``; tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        if not path.exists():
            write_file(path, name, tables.get(name, []))
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted by its columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(field is not None, field) for field in row],
    )
