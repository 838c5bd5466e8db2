"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.dimensions import DIMENSIONS, Members
from tallyhouse.operators.facts import Facts

TABLE_SCHEMAS = {
    "observations": schemas.OBSERVATIONS,
    "load_batches": schemas.LOAD_BATCHES,
    "series_catalog": schemas.SERIES_CATALOG,
    "next_catalog": schemas.SERIES_CATALOG,
    "partner_catalog": schemas.PARTNER_CATALOG,
    "partner_observations": schemas.OBSERVATIONS,
    "api_responses": schemas.API_RESPONSES,
    "series_info": schemas.SERIES_INFO,
    "catalog_configs": schemas.CATALOG_CONFIGS,
    "stored_facts": schemas.STORED_FACTS,
    "dim_geography": schemas.DIM_GEOGRAPHY,
    "dim_indicator": schemas.DIM_INDICATOR,
    "dim_industry": schemas.DIM_INDUSTRY,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_facts(spark: SparkSession, data_dir: str) -> Facts:
    """Derive the current facts from a data directory's landing table and catalogue."""
    return Facts.from_landing(
        *read_tables(spark, data_dir, "observations", "series_catalog")
    )


def read_members(spark: SparkSession, data_dir: str) -> Members:
    """Read the three dimension tables from a data directory."""
    return {
        dimension: read_table(spark, data_dir, dimension.table)
        for dimension in DIMENSIONS
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, optionally limited to about ``max_bytes`` per micro-batch."""
    # The default maxFileAge would skip late-arriving files with a timestamp more than a week old.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
