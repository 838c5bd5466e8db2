"""Maintain the current facts from landed rows that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.domain import POINT_KEY, TRACKED_COLUMNS
from tallyhouse.operators.versions import filter_month_starts
from tallyhouse.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    optional_fields,
    required_fields,
)
from tallyhouse.storage.commits import Snapshot, Table
from tallyhouse.streaming.sink import stream_into_tables

CURRENT_FACTS = Table(
    "current_facts",
    StructType(
        required_fields(vector_id=BIGINT, ref_period=DATE, batch_id=BIGINT)
        + optional_fields(value=DOUBLE, status_code=INT, symbol_code=INT)
        + required_fields(first_loaded_batch=BIGINT)
    ),
    ("ref_period", "vector_id"),
    upserted=True,
)


def start(
    landed_df: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each data point's latest version and earliest batch ID into ``CURRENT_FACTS``."""

    def upsert_facts(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        facts_df = (
            batch_df.withColumn("first_loaded_batch", F.col("batch_id"))
            .unionByName(
                snapshot.matching(CURRENT_FACTS, batch_df.select(*POINT_KEY).distinct())
            )
            .groupBy(*POINT_KEY)
            .agg(
                F.max("batch_id").alias("batch_id"),
                *(F.max_by(name, "batch_id").alias(name) for name in TRACKED_COLUMNS),
                F.min("first_loaded_batch").alias("first_loaded_batch"),
            )
            .join(catalog, "vector_id", "left_semi")
        )
        return snapshot.adding(snapshot.write(CURRENT_FACTS, facts_df)).compacting(
            CURRENT_FACTS
        )

    return stream_into_tables(
        filter_month_starts(landed_df).select(*POINT_KEY, "batch_id", *TRACKED_COLUMNS),
        output_dir,
        upsert_facts,
        interval,
    )
