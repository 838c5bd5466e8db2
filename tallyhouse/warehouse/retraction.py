"""Retract committed batches from a warehouse while preserving later batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.domain import FACT_KEY, POINT_KEY, TRACKED_COLUMNS
from tallyhouse.functions.dates import month_from_key
from tallyhouse.functions.hashing import row_hash
from tallyhouse.operators.dimensions import DIMENSION_KEYS
from tallyhouse.operators.ranges import split_by_range
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.operators.upsert import with_date_key
from tallyhouse.operators.versions import (
    join_catalog,
    drop_superseded_inserts,
    extract_revisions,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize, work_folder
from tallyhouse.warehouse.store import (
    CATALOG,
    FACTS,
    LANDING,
    RETRACTED,
    RETRACTED_FACTS,
    REVISIONS,
    Warehouse,
)


def retract(warehouse: Warehouse, batches_df: DataFrame) -> Warehouse:
    """Recompute and commit the facts and revision log, excluding each ``batch_id`` in ``batches_df``.

    Each fact of a cataloged series with a version in those batches is replayed from its remaining versions, or
    deleted if there are none. Dimension keys are preserved. Retracted rows stay in the landing table, but later
    loads ignore them. Retracting a batch again is a no-op.
    """
    retracted_in = F.lit(warehouse.version + 1).cast("long").alias("retracted_in")
    new_retractions_df = (
        batches_df.select("batch_id", retracted_in)
        .distinct()
        .join(warehouse.read(RETRACTED), "batch_id", "left_anti")
    )
    min_batch_id, max_batch_id = new_retractions_df.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    if min_batch_id is None:
        return warehouse

    with work_folder(warehouse.spark):
        retracted_part = warehouse.write(RETRACTED, new_retractions_df)
        versions_df = with_date_key(
            warehouse.read(LANDING).where(
                F.col("batch_id").between(min_batch_id, max_batch_id)
            )
        )
        points_df = (
            skew_aware_join(versions_df, retracted_part.rows, "batch_id")
            .select(*FACT_KEY)
            .distinct()
        )
        points_df = materialize(
            join_catalog(points_df, warehouse.read(CATALOG)), "retracted-points"
        )
        existing_df = warehouse.matching(FACTS, points_df).select(
            *FACT_KEY, *DIMENSION_KEYS, "value"
        )
        before_df = materialize(existing_df, "facts-before")

        draft = warehouse.adding(retracted_part)
        months_df = before_df.select(
            "vector_id", month_from_key(F.col("date_key")).alias("ref_period")
        )
        is_recent = F.col("ref_period") >= months_df.agg(F.min("ref_period")).scalar()
        in_range_df, _ = split_by_range(
            draft.landed().where(is_recent), months_df, "vector_id", "ref_period"
        )
        # Materialize to avoid up to five history scans: the replay samples its input and handles skewed keys separately.
        remaining_df = materialize(
            in_range_df.select(
                *POINT_KEY, "batch_id", *TRACKED_COLUMNS, "release_time"
            ),
            "remaining-versions",
        )
        replayed_df = drop_superseded_inserts(remaining_df).join(
            before_df.select(*FACT_KEY, *DIMENSION_KEYS), list(FACT_KEY)
        )
        changes_df, audit_part = run_concurrently(
            warehouse.spark,
            lambda: materialize(replayed_df, "changes"),
            lambda: draft.write(
                RETRACTED_FACTS,
                before_df.select(
                    *FACT_KEY, retracted_in, F.col("value").alias("old_value")
                ),
            ),
        )
        keys_df = before_df.select(*FACT_KEY)
        draft = draft.adding(audit_part).rewriting(
            FACTS,
            keys_df,
            changes_df.where("is_current").withColumn("row_hash", row_hash()),
        )
        return draft.rewriting(
            REVISIONS, keys_df, extract_revisions(changes_df)
        ).commit()


def retraction_effects(warehouse: Warehouse, batches_df: DataFrame) -> DataFrame:
    """Return the previous value and current state of each fact affected by the retraction of these batches."""
    commits_df = (
        warehouse.read(RETRACTED)
        .join(batches_df, "batch_id", "left_semi")
        .agg(F.collect_set("retracted_in"))
    )
    audit_df = warehouse.read(RETRACTED_FACTS).where(
        F.array_contains(commits_df.scalar(), F.col("retracted_in"))
    )
    # Use the same key column order as the fact lookup, so that all joins reuse its shuffle.
    affected_df = audit_df.groupBy(*FACTS.key).agg(
        F.min_by("old_value", "retracted_in").alias("old_value")
    )
    revision_counts_df = warehouse.read(REVISIONS).groupBy(*FACTS.key).count()
    return (
        affected_df.join(
            warehouse.matching(FACTS, audit_df).withColumn("remains", F.lit(True)),
            list(FACTS.key),
            "left",
        )
        .join(revision_counts_df, list(FACTS.key), "left")
        .select(
            *FACT_KEY,
            F.isnull("remains").alias("removed"),
            "old_value",
            "value",
            "release_time",
            "first_loaded_batch",
            "last_changed_batch",
            F.zeroifnull("count").alias("revisions"),
        )
    )
