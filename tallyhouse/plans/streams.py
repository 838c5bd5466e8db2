"""Run the streaming jobs until all available files in a data folder have been processed.

When rerun with the same ``folder``, each job resumes and processes only the newly arrived files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.defaults import sized
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.storage.commits import Snapshot, Table
from tallyhouse.storage.scratch import scratch_path
from tallyhouse.streaming import (
    current_facts,
    rate_consistency,
    release_days,
    response_loader,
    revision_alerts,
)
from tallyhouse.streaming.sink import StreamJob
from tallyhouse.warehouse.store import LEDGER

# Micro-batch size for jobs that tolerate out-of-order rows. The other jobs read all pending files at once,
# because backlog files may not be in batch order. If they are, use ``max_bytes`` to split the backlog.
MICRO_BATCH_BYTES = 256 << 30


def _run_until_caught_up(
    job: StreamJob,
    stream: DataFrame,
    data_dir: str,
    folder: str | None,
    output_table: Table,
) -> DataFrame:
    spark = stream.sparkSession
    folder = folder or scratch_path(spark, "stream")
    job(
        stream, read_table(spark, data_dir, "series_catalog"), folder
    ).awaitTermination()
    return Snapshot.open(spark, folder).read(output_table)


def stream_current_facts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the current facts table from landed rows, which may arrive out of order, and return it."""
    landed = stream_table(spark, data_dir, "observations", MICRO_BATCH_BYTES)
    return _run_until_caught_up(
        current_facts.start, landed, data_dir, folder, current_facts.CURRENT_FACTS
    )


def stream_release_day_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the landed rows by release date, regardless of how late they arrive."""
    landed = stream_table(spark, data_dir, "observations", MICRO_BATCH_BYTES)
    return _run_until_caught_up(
        release_days.start, landed, data_dir, folder, release_days.DAY_COUNTS
    )


@sized
def stream_rate_consistency(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the unemployment rates that are inconsistent with the counts in the same batch."""
    landed = stream_table(spark, data_dir, "observations", MICRO_BATCH_BYTES)
    findings = _run_until_caught_up(
        rate_consistency.start, landed, data_dir, folder, rate_consistency.FINDINGS
    )
    return rate_consistency.violations(findings)


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Return alerts for rates that a batch revised by at least 0.5 percentage points, suppressed or unsuppressed."""
    landed = stream_table(spark, data_dir, "observations", max_bytes)
    return _run_until_caught_up(
        revision_alerts.start, landed, data_dir, folder, revision_alerts.ALERTS
    )


def stream_load_responses(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream API responses into an initially empty warehouse and return its ledger."""
    responses = stream_table(spark, data_dir, "api_responses", max_bytes)
    return _run_until_caught_up(
        response_loader.start, responses, data_dir, folder, LEDGER
    ).select(
        "fetch_id",
        "batch_id",
        "mode",
        "latest_n",
        "status",
        "rows_landed",
        "facts_inserted",
        "facts_revised",
    )
