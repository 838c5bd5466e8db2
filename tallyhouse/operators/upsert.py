"""Change detection and upserts of incoming versions into a fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.domain import FACT_KEY, TRACKED_COLUMNS
from tallyhouse.functions.dates import date_key
from tallyhouse.operators.dimensions import DIMENSION_KEYS
from tallyhouse.operators.versions import (
    join_catalog,
    get_latest_versions,
    filter_month_starts,
    tracked_fields_struct,
)


def with_date_key(versions_df: DataFrame) -> DataFrame:
    """Key landed versions by the ``date_key`` of their month, dropping mid-month dates."""
    month_key = date_key("ref_period").alias("date_key")
    return filter_month_starts(versions_df).select(
        "vector_id", month_key, *TRACKED_COLUMNS, "release_time", "batch_id"
    )


def conform_versions(versions_df: DataFrame, keyed_catalog_df: DataFrame) -> DataFrame:
    """Add the fact table's keys to landed versions, dropping series that are not in the catalogue."""
    return join_catalog(with_date_key(versions_df), keyed_catalog_df, *DIMENSION_KEYS)


def get_latest_conformed(
    landing_df: DataFrame, keyed_catalog_df: DataFrame
) -> DataFrame:
    """Return the latest :func:`conform_versions` row per fact, already partitioned by the merge's join key."""
    latest_df = get_latest_versions(with_date_key(landing_df), FACT_KEY).join(
        keyed_catalog_df, "vector_id", "left_semi"
    )
    return join_catalog(latest_df, keyed_catalog_df, *DIMENSION_KEYS)


def compute_fact_changes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the inserts and updates from applying conformed versions to stored facts in batch order.

    ``incoming_df`` must have at most one row per fact and ``batch_id``; all its batches are treated as newer
    than the stored facts. The result is a change log: each row is the full fact after one change, with
    ``is_revision``, the ``old_value`` and ``old_release_time`` it replaced, and ``is_current`` on the
    fact's last change. Dimension keys and ``first_loaded_batch`` keep the values set on insert.

    The join and the windows share the fact key, so any number of batches costs one shuffle.
    """
    joined_df = incoming_df.join(
        _pack_non_key_columns(stored_df, "stored"), list(FACT_KEY), "left"
    )
    window = Window.partitionBy(*FACT_KEY).orderBy("batch_id")
    stored_state = F.when(F.isnotnull("stored"), tracked_fields_struct("stored."))
    previous_state = F.coalesce(
        F.lag(tracked_fields_struct()).over(window), stored_state
    )
    changed_df = joined_df.withColumn("before", previous_state).where(
        ~tracked_fields_struct().eqNullSafe(F.col("before"))
    )

    first_change_batch = F.min("batch_id").over(window)
    old_release_time = F.when(
        F.col("batch_id") == first_change_batch, F.col("stored.release_time")
    ).otherwise(F.lag("release_time").over(window))
    insert_values = {
        **{key: F.col(key) for key in DIMENSION_KEYS},
        "first_loaded_batch": first_change_batch,
    }
    return changed_df.select(
        *FACT_KEY,
        *TRACKED_COLUMNS,
        "release_time",
        *(
            F.when(F.isnull("stored"), value)
            .otherwise(F.col("stored")[name])
            .alias(name)
            for name, value in insert_values.items()
        ),
        F.col("batch_id").alias("last_changed_batch"),
        F.col("before.value").alias("old_value"),
        old_release_time.alias("old_release_time"),
        F.isnotnull("before").alias("is_revision"),
        F.lead("batch_id").over(window).isNull().alias("is_current"),
    )


def merge_facts(
    stored_df: DataFrame, incoming_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert one conformed version per fact as the given batch and return the full fact table.

    ``action`` records whether a row was inserted, updated or kept; the other columns follow
    :func:`compute_fact_changes`. This single full outer join is cheaper when most facts have an incoming version.
    """

    def use_incoming_if(condition: Column, name: str) -> Column:
        return (
            F.when(condition, F.col("new")[name])
            .otherwise(F.col("stored")[name])
            .alias(name)
        )

    def use_batch_id_if(condition: Column, name: str) -> Column:
        return F.when(condition, batch_id).otherwise(F.col("stored")[name]).alias(name)

    is_insert = F.isnull("stored")
    is_update = (
        ~is_insert
        & F.isnotnull("new")
        & (tracked_fields_struct("new.") != tracked_fields_struct("stored."))
    )
    return (
        _pack_non_key_columns(stored_df, "stored")
        .join(
            _pack_non_key_columns(incoming_df.drop("batch_id"), "new"),
            list(FACT_KEY),
            "full",
        )
        .select(
            *FACT_KEY,
            *(use_incoming_if(is_insert, key) for key in DIMENSION_KEYS),
            *(
                use_incoming_if(is_insert | is_update, name)
                for name in (*TRACKED_COLUMNS, "release_time")
            ),
            use_batch_id_if(is_insert, "first_loaded_batch"),
            use_batch_id_if(is_insert | is_update, "last_changed_batch"),
            F.when(is_insert, "inserted")
            .when(is_update, "updated")
            .otherwise("kept")
            .alias("action"),
            F.when(is_update, F.col("stored.value")).alias("old_value"),
            F.when(is_update, F.col("stored.release_time")).alias("old_release_time"),
            is_update.alias("is_revision"),
        )
    )


def _pack_non_key_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the fact key and a struct of all other columns, which is null where an outer join has no match."""
    return df.select(
        *FACT_KEY, F.struct(*(c for c in df.columns if c not in FACT_KEY)).alias(name)
    )
