"""Operational reports on warehouse loads."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import operations
from tallyhouse.sources.tables import read_tables


def batch_change_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's landed rows by outcome: inserted, revised, unchanged or ignored."""
    return operations.batch_counters(
        *read_tables(spark, data_dir, "observations", "series_catalog", "load_batches")
    )


def unconformed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the landed observations excluded from the fact table, by series and reason."""
    return operations.unconformed(
        *read_tables(spark, data_dir, "observations", "series_catalog")
    )


def ledger_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise batch outcomes, durations and rows landed per week and load mode."""
    return operations.ledger_health(
        *read_tables(spark, data_dir, "load_batches", "observations")
    )


def release_to_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag in days between the release and the load of each month's new figures."""
    return operations.release_lag(
        *read_tables(spark, data_dir, "observations", "series_catalog", "load_batches")
    )


def approx_weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct series and observations ingested per week and over a rolling four-week window."""
    return operations.weekly_coverage(
        *read_tables(spark, data_dir, "observations", "load_batches")
    )
