"""Audit queries that report the changes loads have made to a warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.domain import (
    FACT_KEY,
    INCREMENTAL_PERIODS,
    LABEL_COLUMNS,
    POINT_KEY,
    SUCCEEDED,
    TRACKED_COLUMNS,
)
from tallyhouse.frames import union_by_name
from tallyhouse.functions.dates import month_from_key
from tallyhouse.operators.dimensions import DIMENSION_KEYS
from tallyhouse.operators.month_sets import count_rows_per_batch
from tallyhouse.operators.versions import with_period_rank
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.store import FACTS, LANDING, LEDGER, REVISIONS, Warehouse


def _join_fetch_ids(
    warehouse: Warehouse, df: DataFrame, batch_col: str = "batch_id"
) -> DataFrame:
    """Return rows from successfully loaded fetches, with their ``fetch_id``. The scan skips the initial build's data."""
    succeeded_df = warehouse.read(LEDGER).where(
        F.isnotnull("fetch_id") & (F.col("status") == SUCCEEDED)
    )
    batches_df = succeeded_df.select(F.col("batch_id").alias(batch_col), "fetch_id")
    return df.where(F.col(batch_col) > warehouse.built_up_to).join(
        batches_df, batch_col
    )


def landed_by_fetch(warehouse: Warehouse) -> DataFrame:
    """Return the rows that fetches appended to the landing table."""
    landed_df = _join_fetch_ids(warehouse, warehouse.read(LANDING))
    return landed_df.select("fetch_id", *POINT_KEY, "value", "release_time", "batch_id")


def facts_changed_by_fetches(warehouse: Warehouse) -> DataFrame:
    """Return each fact inserted or revised by a fetch, with its original value, current value and revision count."""
    revisions_df = (
        _join_fetch_ids(warehouse, warehouse.read(REVISIONS))
        .groupBy(*FACT_KEY)
        .agg(
            F.min_by("old_value", "batch_id").alias("old_value"),
            F.count("*").alias("revisions"),
        )
    )
    is_inserted = F.col("first_loaded_batch") > warehouse.built_up_to
    return (
        _join_fetch_ids(warehouse, warehouse.read(FACTS), "last_changed_batch")
        .join(revisions_df, list(FACT_KEY), "left")
        .select(
            "vector_id",
            month_from_key(F.col("date_key")).alias("ref_period"),
            F.when(is_inserted, "inserted").otherwise("revised").alias("action"),
            F.when(~is_inserted, F.col("old_value")).alias("old_value"),
            *TRACKED_COLUMNS,
            "release_time",
            F.col("fetch_id").alias("last_changed_fetch"),
            F.coalesce("revisions", F.lit(0)).alias("revisions"),
        )
    )


def facts_with_actions(
    warehouse: Warehouse, labels_df: DataFrame | None = None
) -> DataFrame:
    """Return every fact with its labels, keys and action since the initial build: inserted, revised or kept.

    Pass ``labels_df`` from the run that produced this warehouse snapshot to avoid an extra scan of the fact table.
    """
    action = (
        F.when(F.col("first_loaded_batch") > warehouse.built_up_to, "inserted")
        .when(F.col("last_changed_batch") > warehouse.built_up_to, "revised")
        .otherwise("kept")
    )
    facts_df = warehouse.read(FACTS)
    labelled_df = warehouse.facts(table=facts_df, labels=labels_df).with_labels(
        facts_df
    )
    return labelled_df.select(
        *FACT_KEY, *LABEL_COLUMNS, *DIMENSION_KEYS, "value", action.alias("action")
    )


def series_counts_by_fetch(
    warehouse: Warehouse, lookback_periods: int = INCREMENTAL_PERIODS
) -> DataFrame:
    """Count landed, inserted and revised data points per fetch and series.

    Also count revisions that fall outside the latest ``lookback_periods`` periods.
    """
    month = month_from_key(F.col("date_key")).alias("ref_period")
    inserts_df = warehouse.read(FACTS).withColumnRenamed(
        "first_loaded_batch", "batch_id"
    )
    changes_df = union_by_name(
        df.where(F.col("batch_id") > warehouse.built_up_to).select(
            "batch_id", "vector_id", month, F.lit(is_revision).alias("is_revision")
        )
        for df, is_revision in ((inserts_df, False), (warehouse.read(REVISIONS), True))
    )
    revision_flag = F.col("is_revision")
    return (
        with_period_rank(landed_by_fetch(warehouse), "fetch_id", "vector_id")
        .join(changes_df, ["batch_id", *POINT_KEY], "left")
        .groupBy("fetch_id", "vector_id")
        .agg(
            F.count("*").alias("rows_landed"),
            F.count_if(~revision_flag).alias("facts_inserted"),
            F.count_if(revision_flag).alias("facts_revised"),
            F.count_if(revision_flag & (F.col("position") > lookback_periods)).alias(
                "revised_beyond_window"
            ),
        )
    )


def table_sizes(snapshots: Mapping[str, Warehouse]) -> DataFrame:
    """Count the distinct landed rows, facts and revisions in each named snapshot of a warehouse.

    The landing table is append-only, so the latest snapshot's per-batch row counts can be reused for all snapshots.
    """
    latest_snapshot = max(snapshots.values(), key=lambda warehouse: warehouse.version)
    batch_counts_df = materialize(
        count_rows_per_batch(latest_snapshot.read(LANDING)), "batch-sizes"
    )
    counts_df = union_by_name(
        df.withColumn("stage", F.lit(stage))
        for stage, warehouse in snapshots.items()
        for df in (
            batch_counts_df.where(
                F.col("batch_id") <= warehouse.last_batch_id
            ).selectExpr("rows_landed AS landed_rows"),
            warehouse.read(FACTS).selectExpr("count(*) AS fact_rows"),
            warehouse.read(REVISIONS).selectExpr("count(*) AS revision_rows"),
        )
    )
    count_cols = ("landed_rows", "fact_rows", "revision_rows")
    return counts_df.groupBy("stage").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
