"""Generate alerts when a new batch significantly revises, suppresses or releases a published rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.domain import POINT_KEY
from tallyhouse.frames import union_by_name
from tallyhouse.functions.numbers import EPSILON
from tallyhouse.operators.ordered import previous
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.operators.versions import (
    join_catalog,
    group_version_histories,
    get_latest_versions,
    filter_month_starts,
)
from tallyhouse.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    optional_fields,
    required_fields,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.commits import Snapshot, Table
from tallyhouse.storage.scratch import materialize
from tallyhouse.streaming.sink import stream_into_tables

ALERT_THRESHOLD_POINTS = 0.5

_VERSION_FIELDS = required_fields(vector_id=BIGINT, ref_period=DATE, batch_id=BIGINT)
ALERTS = Table(
    "alerts",
    StructType(
        _VERSION_FIELDS
        + required_fields(geography=STRING, indicator=STRING, kind=STRING)
        + optional_fields(old_value=DOUBLE, new_value=DOUBLE)
    ),
    ("batch_id", *POINT_KEY),
)
LAST_RATES = Table(
    "last_rates",
    StructType(_VERSION_FIELDS + optional_fields(value=DOUBLE)),
    ("ref_period", "vector_id"),
    upserted=True,
)


def start(
    landed_df: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    interval: str | None = None,
    points: float = ALERT_THRESHOLD_POINTS,
) -> StreamingQuery:
    """Start a stream that appends to ``ALERTS`` when a rate is suppressed, released or revised by at least ``points``.

    Batches must arrive in ID order: a row that is no newer than its data point's stored version
    is treated as a replay.
    """
    rate_series_df = catalog.where("is_rate")

    def detect_revisions(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        incoming_df = skew_aware_join(
            batch_df, rate_series_df.select("vector_id"), "vector_id"
        )
        stored_df = snapshot.matching(
            LAST_RATES, batch_df.select(*POINT_KEY).distinct()
        ).withColumn("stored", F.lit(True))
        versions_df = materialize(
            union_by_name([incoming_df, stored_df]), "rate-versions"
        )
        parts = run_concurrently(
            snapshot.spark,
            lambda: snapshot.write(
                ALERTS,
                _drop_replayed_alerts(
                    _build_alerts(versions_df, rate_series_df, points),
                    versions_df.where("stored"),
                ),
            ),
            lambda: snapshot.write(LAST_RATES, get_latest_versions(versions_df)),
        )
        return snapshot.adding(*parts).compacting(ALERTS, LAST_RATES)

    return stream_into_tables(
        filter_month_starts(landed_df).select(*POINT_KEY, "batch_id", "value"),
        output_dir,
        detect_revisions,
        interval,
    )


def _drop_replayed_alerts(alerts_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop duplicate alerts caused by replayed rows. Filtering after the comparison avoids a join on hot keys."""
    last_seen_df = stored_df.select(*POINT_KEY, F.col("batch_id").alias("seen"))
    is_newer = F.isnull("seen") | (F.col("batch_id") > F.col("seen"))
    return (
        alerts_df.join(last_seen_df, list(POINT_KEY), "left")
        .where(is_newer)
        .drop("seen")
    )


def _build_alerts(
    versions_df: DataFrame, rate_series_df: DataFrame, points: float
) -> DataFrame:
    histories = group_version_histories(versions_df, "value", watched=["value"])
    with_previous = histories.annotate(
        old_value=previous("value"), old_batch_id=previous("batch_id")
    )
    alerts_df = (
        with_previous.rows.where(F.isnotnull("old_batch_id"))
        .withColumnRenamed("value", "new_value")
        .withColumn("kind", _classify_alert(points))
        .where(F.isnotnull("kind"))
    )
    return join_catalog(alerts_df, rate_series_df, "geography", "indicator")


def _classify_alert(points: float) -> Column:
    old, new = F.col("old_value"), F.col("new_value")
    return (
        F.when(old.isNotNull() & new.isNull(), "suppressed")
        .when(old.isNull() & new.isNotNull(), "released")
        .when(F.abs(new - old) >= points - EPSILON, "moved")
    )
