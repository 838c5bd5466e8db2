"""Reconstruct the check verdicts as of each batch without rerunning the checks per batch.

The audit columns and the revision log give the state of any fact at an earlier batch. The checks therefore run once,
on the final facts, and each batch's violation counts are derived by subtracting the deltas of later batches. Only
the geographies and months affected by a batch are re-evaluated.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.domain import FACT_KEY
from tallyhouse.frames import union_by_name
from tallyhouse.functions.dates import is_date_key, month_from_key, month_number
from tallyhouse.operators.dimensions import LABELLING_KEY
from tallyhouse.operators.facts import Facts
from tallyhouse.operators.month_sets import build_month_sets
from tallyhouse.operators.ranges import split_by_range
from tallyhouse.quality import checks
from tallyhouse.quality.suite import ERROR_CHECKS, Verdict
from tallyhouse.storage.scratch import materialize

_GEOGRAPHY_MONTH_KEY = ("geography_key", "date_key")


def inserted_months(fact_table: DataFrame, base_batch_id: int) -> DataFrame:
    """Apply :func:`build_month_sets` to a fact table, by series, keys and the ``batch_id`` that inserted the facts.

    Inserts from earlier batches are attributed to ``base_batch_id``.
    """
    inserts = _with_load_batch(fact_table, base_batch_id).select(
        *LABELLING_KEY,
        F.col("loaded").alias("batch_id"),
        month_from_key(F.col("date_key")).alias("month_start"),
    )
    return build_month_sets(inserts, "month_start", *LABELLING_KEY, "batch_id")


def compute_batch_deltas(
    facts: Facts,
    fact_table: DataFrame,
    revisions: DataFrame,
    inserts: DataFrame,
    base_batch_id: int,
) -> list[Row]:
    """Return one row per batch that changed a fact, starting at ``base_batch_id``, which includes all earlier batches.

    Each later batch's row holds its delta for each ``ERROR_CHECKS`` counter. ``newest_month`` is the latest month for
    which the batch inserted a fact. ``facts`` supplies the labels of the fact table, and ``inserts`` is the result of
    :func:`inserted_months` for it.
    """
    loaded_facts = _with_load_batch(fact_table, base_batch_id)
    deltas = union_by_name(
        [
            _compute_series_deltas(facts, inserts),
            _compute_month_deltas(facts, loaded_facts, revisions, base_batch_id),
        ]
    )
    totals = (F.zeroifnull(F.sum(counter)).alias(counter) for counter in ERROR_CHECKS)
    return (
        deltas.groupBy("batch_id")
        .agg(F.max("newest_month").alias("newest_month"), *totals)
        .collect()
    )


def reconstruct_verdicts(
    batch_id: int, final_verdicts: Sequence[Verdict], deltas: Sequence[Row], as_of: date
) -> list[Verdict]:
    """Derive the standard checks' verdicts right after a batch from the final verdicts. Sample rows are omitted."""
    counters = {check.name: counter for counter, check in ERROR_CHECKS.items()}
    latest_month = max(
        (
            row.newest_month
            for row in deltas
            if row.batch_id <= batch_id and row.newest_month
        ),
        default=as_of,
    )

    def count_violations(verdict: Verdict) -> int:
        if counter := counters.get(verdict.check_name):
            return verdict.violations - sum(
                row[counter] for row in deltas if row.batch_id > batch_id
            )
        return int((as_of - latest_month).days > checks.MAX_AGE_DAYS)

    return [
        replace(verdict, violations=count_violations(verdict), sample=())
        for verdict in final_verdicts
    ]


def _with_load_batch(fact_table: DataFrame, base_batch_id: int) -> DataFrame:
    valid_facts = fact_table.where(is_date_key(F.col("date_key")))
    return valid_facts.withColumn(
        "loaded", F.greatest("first_loaded_batch", F.lit(base_batch_id))
    )


def _compute_series_deltas(facts: Facts, inserts: DataFrame) -> DataFrame:
    """Compute the change in the missing-month and empty-series counts caused by each batch's inserts, per series."""
    window = Window.partitionBy("vector_id").orderBy("batch_id", *facts.key)
    span = (
        month_number(F.max("last_month").over(window))
        - month_number(F.min("first_month").over(window))
        + 1
    )
    catalogued_facts = facts.of_series(facts.catalog.select(*facts.key))
    gaps = catalogued_facts.with_labels(inserts).withColumn(
        "missing_months", span - F.sum("months").over(window)
    )
    empty_series_delta = -(F.row_number().over(window) == 1).cast("long")
    latest_month = F.col("last_month").alias("newest_month")
    return gaps.select(
        "batch_id",
        latest_month,
        _counter_delta("missing_months", window),
        empty_series_delta.alias("empty_series"),
    )


def _compute_month_deltas(
    facts: Facts, loaded_facts: DataFrame, revisions: DataFrame, base_batch_id: int
) -> DataFrame:
    """Compute each batch's change in violation counts for every geography and month it affected."""
    revision_history = (
        revisions.where(F.col("batch_id") > base_batch_id)
        .groupBy(*FACT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("batch_id", "old_value"))).alias(
                "undone"
            )
        )
    )
    # In this form the predicate is pushed down to the scan, which then skips the files of earlier batches.
    is_changed = F.col("last_changed_batch").isNotNull() & (
        F.col("last_changed_batch") > base_batch_id
    )
    changed = materialize(
        loaded_facts.where(is_changed).join(revision_history, list(FACT_KEY), "left"),
        "changed-facts",
    )
    batch_ids = F.concat(
        F.array("loaded", F.lit(base_batch_id)),
        F.coalesce("undone.batch_id", F.array()),
    )
    affected_months = materialize(
        changed.select(
            *_GEOGRAPHY_MONTH_KEY, F.explode(batch_ids).alias("batch_id")
        ).distinct(),
        "touched-months",
    )

    recent = loaded_facts.where(
        ~is_changed
        & (F.col("date_key") >= affected_months.agg(F.min("date_key")).scalar())
    )
    unchanged, _ = split_by_range(recent, affected_months, *_GEOGRAPHY_MONTH_KEY)
    next_revision = F.get(
        F.filter("undone", lambda revision: revision["batch_id"] > F.col("batch_id")), 0
    )
    facts_as_of_batch = (
        union_by_name([changed, unchanged])
        .join(affected_months, list(_GEOGRAPHY_MONTH_KEY))
        .where(F.col("loaded") <= F.col("batch_id"))
        .withColumn(
            "value",
            F.when(next_revision.isNull(), F.col("value")).otherwise(
                next_revision["old_value"]
            ),
        )
    )
    grain_stats = (
        facts.with_labels(facts_as_of_batch)
        .groupBy(*_GEOGRAPHY_MONTH_KEY, "batch_id", "indicator_key", "industry_key")
        .agg(
            F.count("*").alias("series"),
            F.count_if(checks.rate_is_out_of_range()).alias("bad_rates"),
            *checks.rate_operands(),
            *checks.sum_operands(),
        )
    )
    monthly_stats = grain_stats.groupBy(*_GEOGRAPHY_MONTH_KEY, "batch_id").agg(
        F.count_if(F.col("series") > 1).alias("grain_clashes"),
        *(
            F.sum(name).alias(name)
            for name in ("bad_rates", *checks.RATE_OPERANDS, "industry_sum", "total")
        ),
    )
    mismatch_conditions = {
        "rate_mismatches": checks.rate_is_inconsistent(),
        "sum_mismatches": checks.sum_is_inconsistent(),
    }
    violation_counts = monthly_stats.withColumns(
        {
            name: F.when(condition, 1).otherwise(0)
            for name, condition in mismatch_conditions.items()
        }
    )
    window = Window.partitionBy(*_GEOGRAPHY_MONTH_KEY).orderBy("batch_id")
    return violation_counts.select(
        "batch_id",
        *(
            _counter_delta(name, window)
            for name in ("grain_clashes", "bad_rates", *mismatch_conditions)
        ),
    )


def _counter_delta(counter: str, window: WindowSpec) -> Column:
    return (F.col(counter) - F.lag(counter, 1, 0).over(window)).alias(counter)
