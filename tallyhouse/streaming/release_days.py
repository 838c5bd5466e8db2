"""Count incoming rows by the publisher's release date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.domain import POINT_KEY
from tallyhouse.operators.month_sets import pack_period_bitmaps
from tallyhouse.operators.versions import join_catalog
from tallyhouse.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, required_fields
from tallyhouse.session import run_concurrently
from tallyhouse.storage.commits import Snapshot, Table
from tallyhouse.storage.scratch import materialize
from tallyhouse.streaming.sink import stream_into_tables

DAY_COUNTS = Table(
    "release_day_counts",
    StructType(
        required_fields(
            release_day=DATE,
            indicator=STRING,
            landed_rows=BIGINT,
            suppressed_rows=BIGINT,
        )
        + required_fields(oldest_period=DATE, newest_period=DATE)
    ),
    ("release_day", "indicator"),
)

# Deduplication state: one bit per counted row, so duplicates are detected no matter how late they arrive.
_INPUT_COLUMN_TYPES = {
    "batch_id": BIGINT,
    "vector_id": BIGINT,
    "release_day": DATE,
    "suppressed": BOOLEAN,
}
COUNTED_ROWS = Table(
    "counted_rows",
    StructType(required_fields(**_INPUT_COLUMN_TYPES, day=INT, word=INT, bits=BIGINT)),
    (*_INPUT_COLUMN_TYPES, "day", "word"),
    upserted=True,
)


def start(
    landed_df: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``DAY_COUNTS``. Each row is counted exactly once, and late data is never dropped."""

    def update_counts(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        incoming_df = pack_period_bitmaps(batch_df, "ref_period", *_INPUT_COLUMN_TYPES)
        stored_df = snapshot.matching(COUNTED_ROWS, incoming_df).withColumnRenamed(
            "bits", "old_bits"
        )
        old_bits = F.coalesce("old_bits", F.lit(0))
        merged_df = (
            join_catalog(
                incoming_df.join(stored_df, list(COUNTED_ROWS.key), "left"),
                catalog,
                "indicator",
            )
            .withColumn("bits", F.col("bits").bitwiseOR(old_bits))
            .withColumn("new_rows", F.bit_count("bits") - F.bit_count(old_bits))
        )
        changed_df = materialize(merged_df.where(F.col("new_rows") > 0), "fresh-rows")
        bitmaps_part, totals_part = run_concurrently(
            snapshot.spark,
            lambda: snapshot.write(COUNTED_ROWS, changed_df),
            lambda: snapshot.write(
                DAY_COUNTS, _merge_counts(snapshot.read(DAY_COUNTS), changed_df)
            ),
        )
        return (
            snapshot.adding(bitmaps_part)
            .replacing(totals_part)
            .compacting(COUNTED_ROWS)
        )

    releases_df = landed_df.where(F.isnotnull("release_time")).select(
        "batch_id",
        *POINT_KEY,
        F.to_date("release_time").alias("release_day"),
        F.isnull("value").alias("suppressed"),
    )
    return stream_into_tables(releases_df, output_dir, update_counts, interval)


def _merge_counts(totals_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    increments_df = changed_df.select(
        *DAY_COUNTS.key,
        F.col("new_rows").alias("landed_rows"),
        F.when(F.col("suppressed"), F.col("new_rows"))
        .otherwise(0)
        .alias("suppressed_rows"),
        F.col("first_period").alias("oldest_period"),
        F.col("last_period").alias("newest_period"),
    )
    return (
        totals_df.unionByName(increments_df)
        .groupBy(*DAY_COUNTS.key)
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.sum("suppressed_rows").alias("suppressed_rows"),
            F.min("oldest_period").alias("oldest_period"),
            F.max("newest_period").alias("newest_period"),
        )
    )
