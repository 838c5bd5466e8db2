"""Plans over the landing history: versions, revisions and point-in-time facts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import versions
from tallyhouse.plans.defaults import open_target_warehouse
from tallyhouse.reports import revisions, vintages
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.warehouse.store import COMPACTED_LANDING, REVISIONS

_HISTORY_TABLES = ("observations", "series_catalog")
_HISTORY_TABLES_WITH_BATCHES = (*_HISTORY_TABLES, "load_batches")


def stage_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed version of every point, with the row hash used to detect revisions."""
    return versions.stage_versions(read_table(spark, data_dir, "observations"))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the versions of every point that was published with more than one value."""
    return vintages.version_history(read_table(spark, data_dir, "observations"))


def compact_landing_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return a copy of the landing table without duplicates or unchanged re-reads."""
    target = open_target_warehouse(spark, folder)
    compacted = target.write(
        COMPACTED_LANDING,
        versions.compact_versions(read_table(spark, data_dir, "observations")),
    )
    return target.replacing(compacted).commit().read(COMPACTED_LANDING)


def revision_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Insert any missing revisions (changes to a fact after its first load) into the stored log, and return the log."""
    target = open_target_warehouse(spark, folder)
    landing_df, catalog_df = read_tables(spark, data_dir, *_HISTORY_TABLES)
    revisions_df = versions.join_catalog(
        versions.extract_revisions(versions.build_change_log(landing_df)), catalog_df
    )
    return target.inserting(REVISIONS, revisions_df).commit().read(REVISIONS)


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision with its series' labels, its detection time and the size of the change."""
    landing_df, catalog_df, batches_df = read_tables(
        spark, data_dir, *_HISTORY_TABLES_WITH_BATCHES
    )
    return revisions.labelled_revisions(
        versions.extract_revisions(versions.build_change_log(landing_df)),
        catalog_df,
        batches_df,
    )


def latest_revisions_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently detected revisions, largest first within a load, labelled for display."""
    return revisions.latest_revisions(revision_report(spark, data_dir), 50)


def revision_bias_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency, size and direction of revisions to first-loaded values."""
    return revisions.revision_bias(*read_tables(spark, data_dir, *_HISTORY_TABLES))


def approx_revision_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and extreme revision sizes per indicator using approximate quantiles."""
    return revisions.revision_quantiles(*read_tables(spark, data_dir, *_HISTORY_TABLES))


def revisions_missed_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with revisions that only a full refresh could detect."""
    return revisions.missed_by_window(*read_tables(spark, data_dir, *_HISTORY_TABLES))


def facts_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the facts as of ``moment``, to reproduce what was published at that time."""
    return vintages.facts_as_of(
        *read_tables(spark, data_dir, *_HISTORY_TABLES_WITH_BATCHES), moment
    )


def vintage_diff(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = datetime(2024, 10, 1, tzinfo=UTC),
    end_time: datetime = datetime(2025, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the changes to the facts between two points in time."""
    return vintages.vintage_diff(
        *read_tables(spark, data_dir, *_HISTORY_TABLES_WITH_BATCHES),
        start_time,
        end_time
    )


def value_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's values with the range of batches over which each was valid."""
    return vintages.validity_intervals(
        *read_tables(spark, data_dir, *_HISTORY_TABLES_WITH_BATCHES)
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that landed after a newer release of the same point."""
    return vintages.stale_overwrites(*read_tables(spark, data_dir, *_HISTORY_TABLES))


def withdrawn_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that the publisher no longer delivers but that remain in the warehouse."""
    return vintages.withdrawn_points(*read_tables(spark, data_dir, *_HISTORY_TABLES))
