"""Quality checks and audits. Each check returns the rows that violate it."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.facts import Facts
from tallyhouse.plans.defaults import DEFAULT_AS_OF_DATE
from tallyhouse.quality import audits, checks, suite
from tallyhouse.sources.tables import (
    TABLE_SCHEMAS,
    read_facts,
    read_members,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)


def run_quality_checks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Run all seven checks and return their violation counts and verdicts. Logs the first violating rows of each."""
    verdicts = suite.run_checks(
        read_facts(spark, data_dir), suite.standard_checks(as_of)
    )
    level = logging.INFO if suite.may_publish(verdicts) else logging.WARNING
    log.log(level, "checks of %s:\n%s", data_dir, suite.describe(verdicts))
    return suite.verdict_table(spark, verdicts)


def check_violation_samples(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the first five violating rows of each check as JSON, for debugging."""
    return suite.first_violations(
        suite.violation_rows(read_facts(spark, data_dir), suite.standard_checks(as_of))
    )


def geography_publish_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geography's error-level violations and whether it could be published independently."""
    return suite.geography_verdicts(read_facts(spark, data_dir))


def check_data_is_current(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the latest loaded month if it is older than the freshness threshold for monthly releases."""
    return checks.data_is_current(read_facts(spark, data_dir), as_of)


def check_stale_series(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Return the series whose latest month is older than the freshness threshold."""
    return checks.stale_series(
        *read_tables(spark, data_dir, "observations", "series_catalog"), as_of
    )


def check_fact_grain_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grain keys (month and labels) shared by more than one series."""
    return checks.fact_grain_unique(read_facts(spark, data_dir))


def check_monthly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months missing between each series' first and last month."""
    return checks.monthly_gaps(read_facts(spark, data_dir)).drop("geography")


def check_rates_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rates that are not between 0 and 100 percent."""
    return checks.rates_in_range(read_facts(spark, data_dir))


def check_series_fully_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogued series that have no data."""
    return checks.series_fully_loaded(read_facts(spark, data_dir))


def check_unemployment_rate_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published unemployment rates that do not match unemployment divided by labour force."""
    return checks.unemployment_rate_consistent(read_facts(spark, data_dir))


def check_industries_sum_to_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a geography's industries do not sum to its total employment."""
    return checks.industries_sum_to_total(read_facts(spark, data_dir))


def check_regions_sum_to_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national totals in the partner feed that do not match the sum of their regions."""
    partner_tables = read_tables(
        spark, data_dir, "partner_observations", "partner_catalog"
    )
    return checks.regions_sum_to_nation(Facts.from_landing(*partner_tables))


def reconciliation_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geography's largest discrepancy in each of the two reconciliation checks."""
    return checks.reconciliation_margins(read_facts(spark, data_dir))


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all primary and unique key violations in the landing table and the stored facts."""
    return audits.find_unique_key_violations(
        *read_tables(spark, data_dir, "observations", "stored_facts")
    )


def audit_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the landing table, ledger, catalogue and stored facts."""
    table_names = ("observations", "load_batches", "series_catalog", "stored_facts")
    return audits.count_required_column_nulls(
        {name: read_table(spark, data_dir, name) for name in table_names}, TABLE_SCHEMAS
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned dimension keys and invalid date keys in the stored facts."""
    return audits.find_foreign_key_violations(
        read_table(spark, data_dir, "stored_facts"), read_members(spark, data_dir)
    )
