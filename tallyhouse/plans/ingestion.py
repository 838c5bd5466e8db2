"""Ingestion plans for the publisher's API responses and series titles, and for hand-written catalogue files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain import INCREMENTAL_PERIODS, POINT_KEY
from tallyhouse.operators.versions import get_latest_versions, get_latest_periods
from tallyhouse.sources import catalog, responses, titles
from tallyhouse.sources.deliveries import describe_faults
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage.commits import Snapshot
from tallyhouse.storage.scratch import materialize, scratch_path

log = logging.getLogger(__name__)


def validate_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each pending fetch can be loaded, with its validation errors. Log the reason for each rejection."""
    parsed_df = materialize(
        responses.parse_responses(read_table(spark, data_dir, "api_responses")),
        "responses",
    )
    results_df = materialize(responses.fetch_verdicts(parsed_df), "fetch-verdicts")
    for rejected in results_df.where(~F.col("accepted")).collect():
        log.warning(
            "fetch %d is rejected: %s", rejected.fetch_id, describe_faults(rejected)
        )
    return results_df.drop("failure_examples")


def flatten_response_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the API response table into one typed row per data point."""
    return responses.flatten(read_table(spark, data_dir, "api_responses"))


def verify_series_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fetch, find catalogued series that do not have the title expected from their labels."""
    catalog_df, info_df = read_tables(spark, data_dir, "series_catalog", "series_info")
    log.info("checking the titles of %d series", catalog_df.count())
    return titles.find_title_problems(catalog_df, info_df)


def title_check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checked and incorrect series titles per fetch."""
    catalog_df, info_df = read_tables(spark, data_dir, "series_catalog", "series_info")
    return titles.summarize_title_checks(catalog_df, info_df, fetches=info_df)


def _read_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.explode_catalog_entries(
        read_table(spark, data_dir, "catalog_configs")
    )


def refresh_catalog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Overwrite the stored catalogue with the series from the valid catalogue files, and return it."""
    snapshot = Snapshot.open(spark, folder or scratch_path(spark, "catalog"))
    return catalog.refresh_catalog_tables(
        snapshot, _read_catalog_entries(spark, data_dir)
    ).read(catalog.LISTED_SERIES)


def rejected_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue files that a refresh rejects, with the reasons."""
    rejected_df = catalog.rejected_files(_read_catalog_entries(spark, data_dir))
    return rejected_df.withColumn("reasons", F.array_join("reasons", "; "))


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series IDs that appear more than once in the catalogue files."""
    return catalog.find_duplicate_ids(_read_catalog_entries(spark, data_dir))


def latest_n_periods(
    spark: SparkSession, data_dir: str, periods: int = INCREMENTAL_PERIODS
) -> DataFrame:
    """Return each series' latest periods: the lookback window that an incremental load re-reads."""
    points_df = get_latest_versions(read_table(spark, data_dir, "observations"))
    return get_latest_periods(points_df, periods, "vector_id").select(
        *POINT_KEY, "position", "value", "batch_id"
    )
