"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*columns).limit(0)


def records_to_arrow(records: Iterable[object], schema: StructType) -> pa.Table:
    """Convert a small set of records to an Arrow table, reading each column from the attribute of the same name."""
    rows = [
        {name: getattr(record, name) for name in schema.names} for record in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def records_to_df(
    spark: SparkSession, records: Iterable[object], schema: StructType
) -> DataFrame:
    """Convert records to a DataFrame using :func:`records_to_arrow`."""
    table = records_to_arrow(records, schema)
    return (
        spark.createDataFrame(table, schema).coalesce(1)
        if table.num_rows
        else create_empty_df(spark, schema)
    )
