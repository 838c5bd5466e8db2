"""Logistic regression for the probability that a data point has been revised when it is reread.

All features are available before the reread: they describe the point's previous version and the time
elapsed since. They have low cardinality, so the model is fitted to counts per feature combination and
the cost of an iteration is independent of data size.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.domain import (
    POINT_KEY,
    PROVISIONAL_SYMBOL,
    SUPPRESSED_STATUS,
    TRACKED_COLUMNS,
)
from tallyhouse.functions.dates import utc_day
from tallyhouse.models.linear import build_training_data, margin
from tallyhouse.operators.ordered import previous
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.operators.versions import (
    classify_versions,
    group_version_histories,
    filter_month_starts,
)
from tallyhouse.storage.scratch import materialize

FEATURES = (
    "wait",
    "size",
    "provisional",
    "first_release",
    "uncoded",
    "suppressed",
    "blank",
)
# Default to one release cycle when the previous version's batch is missing from the ledger.
TYPICAL_WAIT_DAYS = 30
RIDGE_PENALTY = 1e-3


def _log_bucket(value: Column) -> Column:
    return F.floor(2 * F.log1p(F.greatest(value, F.lit(0))))


def _features() -> list[Column]:
    value, status, symbol = (F.col(f"old_{name}") for name in TRACKED_COLUMNS)
    elapsed_days = F.datediff(utc_day("started_at"), utc_day("old_started_at"))
    is_suppressed = status.eqNullSafe(SUPPRESSED_STATUS)
    features = {
        "wait": _log_bucket(F.coalesce(elapsed_days, F.lit(TYPICAL_WAIT_DAYS))),
        "size": _log_bucket(F.abs(value)),
        "provisional": symbol == PROVISIONAL_SYMBOL,
        "first_release": F.to_date("old_release_time") < F.add_months("ref_period", 2),
        "uncoded": status.isNull() | symbol.isNull(),
        "suppressed": value.isNull() & is_suppressed,
        "blank": value.isNull() & ~is_suppressed,
    }
    return [
        F.coalesce(features[name].cast("int"), F.lit(0)).alias(name)
        for name in FEATURES
    ]


def rereads(landing_df: DataFrame, catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return every version after a point's first, with its batch start time, ``revised`` flag and features.

    The catalogue and ledger are joined before the window, so no later join reintroduces the skew it removes.
    """
    catalogued = skew_aware_join(
        filter_month_starts(landing_df), catalog.select("vector_id"), "vector_id"
    )
    timestamped = skew_aware_join(
        catalogued, ledger.select("batch_id", "started_at"), "batch_id", required=False
    )
    versions = group_version_histories(
        timestamped, *TRACKED_COLUMNS, "release_time", "started_at"
    ).without_copies()
    classified = classify_versions(
        versions,
        old_release_time=previous("release_time"),
        old_started_at=previous("started_at"),
    )
    rereads_df = classified.rows.where(~F.col("is_first") & F.isnotnull("started_at"))
    return rereads_df.select(
        *POINT_KEY,
        "batch_id",
        "started_at",
        F.col("is_revision").alias("revised"),
        *_features(),
    )


def fit(rereads_df: DataFrame, before: datetime) -> LogisticRegressionModel:
    """Fit the model on :func:`rereads` from batches that started before the cutoff time."""
    past_rereads = rereads_df.where(F.col("started_at") < before)
    counts = materialize(
        past_rereads.groupBy("revised", *FEATURES).count(), "reread-counts"
    )
    # There is only one row per combination. Sort them in a single partition to make training deterministic.
    sorted_counts = counts.coalesce(1).sortWithinPartitions(*counts.columns)
    train_df = build_training_data(
        sorted_counts,
        list(map(F.col, FEATURES)),
        F.col("revised"),
        F.col("count"),
        [0.0, 1.0],
    )
    return LogisticRegression(weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4).fit(
        train_df.coalesce(1)
    )


def risks(
    model: LogisticRegressionModel, rereads_df: DataFrame, since: datetime
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``revised`` flag for :func:`rereads` at or after ``since``."""
    risk = 1 / (1 + F.exp(-margin(model, list(map(F.col, FEATURES)))))
    return rereads_df.where(F.col("started_at") >= since).select(
        *POINT_KEY, "batch_id", "revised", risk.alias("risk")
    )
