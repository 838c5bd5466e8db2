"""Validate each batch's unemployment rates against its counts, which may arrive much earlier or later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.domain import LABEL_COLUMNS
from tallyhouse.functions.labels import is_headline, has_indicator
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.operators.versions import filter_month_starts
from tallyhouse.quality.checks import RATE_OPERANDS, rate_is_inconsistent, rate_operands
from tallyhouse.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    optional_fields,
    required_fields,
)
from tallyhouse.storage.commits import Snapshot, Table
from tallyhouse.streaming.sink import stream_into_tables

_GROUP_KEY = ("batch_id", "geography", "month_start")
_OPERANDS_SCHEMA = StructType(
    required_fields(batch_id=BIGINT, geography=STRING, month_start=DATE)
    + optional_fields(**dict.fromkeys(RATE_OPERANDS, DOUBLE))
)
OPERANDS = Table("rate_operands", _OPERANDS_SCHEMA, _GROUP_KEY, upserted=True)
# Every group that has ever failed the check. A later row can resolve the finding, setting ``standing`` to false.
FINDINGS = Table(
    "rate_findings",
    StructType(_OPERANDS_SCHEMA.fields + required_fields(standing=BOOLEAN)),
    _GROUP_KEY,
    upserted=True,
)


def violations(findings_df: DataFrame) -> DataFrame:
    """Return the unresolved rows of ``FINDINGS``."""
    return findings_df.where("standing").drop("standing")


def start(
    landed_df: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``FINDINGS``. Only groups with incoming rows are revalidated and upserted."""
    series_df = catalog.where(
        is_headline() & has_indicator(*RATE_OPERANDS.values())
    ).select("vector_id", *LABEL_COLUMNS)

    def validate_rates(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        incoming_df = (
            skew_aware_join(batch_df, series_df, "vector_id")
            .groupBy(*_GROUP_KEY)
            .agg(*rate_operands())
        )
        combined_df = incoming_df.unionByName(snapshot.matching(OPERANDS, incoming_df))
        operands_part = snapshot.write(
            OPERANDS,
            combined_df.groupBy(*_GROUP_KEY).agg(
                *(F.max(name).alias(name) for name in RATE_OPERANDS)
            ),
        )
        checked_df = operands_part.rows.withColumn("standing", rate_is_inconsistent())
        resolved_df = checked_df.where("NOT standing").join(
            snapshot.matching(FINDINGS, operands_part.rows),
            list(_GROUP_KEY),
            "left_semi",
        )
        findings_part = snapshot.write(
            FINDINGS, checked_df.where("standing").unionByName(resolved_df)
        )
        return snapshot.adding(operands_part, findings_part).compacting(
            OPERANDS, FINDINGS
        )

    values_df = filter_month_starts(landed_df).select(
        "batch_id", "vector_id", F.col("ref_period").alias("month_start"), "value"
    )
    return stream_into_tables(
        values_df.where(F.isnotnull("value")), output_dir, validate_rates, interval
    )
