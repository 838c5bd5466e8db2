"""The seven checks that facts must pass before they are published."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.domain import (
    EMPLOYMENT,
    LABEL_COLUMNS,
    LABOUR_FORCE,
    UNEMPLOYMENT,
    UNEMPLOYMENT_RATE,
)
from tallyhouse.functions.dates import is_month_start
from tallyhouse.functions.labels import (
    is_headline,
    is_industry_employment,
    has_indicator,
    max_value_where,
)
from tallyhouse.functions.numbers import EPSILON, rounded
from tallyhouse.operators.facts import Facts
from tallyhouse.operators.month_sets import (
    explode_present_months,
    find_missing_months,
    merge_month_sets,
)

# A month is released about five weeks after it ends, so the latest month is rarely older than this.
MAX_AGE_DAYS = 75
# Published counts and rates are rounded, so figures derived from them differ slightly.
RATE_TOLERANCE_POINTS = 0.1
SUM_TOLERANCE_SHARE = 0.005
RATE_RANGE = (0, 100)

RATE_OPERANDS = {
    "rate": UNEMPLOYMENT_RATE,
    "unemployed": UNEMPLOYMENT,
    "labour_force": LABOUR_FORCE,
}


def _filter_stale(latest: DataFrame, as_of: date) -> DataFrame:
    with_age = latest.withColumn("age_days", F.datediff(F.lit(as_of), "latest_month"))
    return with_age.where(F.col("age_days") > MAX_AGE_DAYS)


def data_is_current(facts: Facts, as_of: date) -> DataFrame:
    """Return the latest month across all series if it is more than ``MAX_AGE_DAYS`` old on ``as_of``."""
    return _filter_stale(
        facts.spans().agg(F.max("last_month").alias("latest_month")), as_of
    )


def stale_series(landed: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return the series whose latest month is stale. One fresh series masks them in the overall freshness check."""
    latest = landed.groupBy("vector_id").agg(
        F.max(F.when(is_month_start("ref_period"), F.col("ref_period"))).alias(
            "latest_month"
        ),
        F.max("batch_id").alias("last_batch"),
    )
    stale = _filter_stale(latest, as_of).join(catalog, "vector_id")
    return stale.select(
        "vector_id", *LABEL_COLUMNS, "latest_month", "age_days", "last_batch"
    )


def fact_grain_unique(facts: Facts) -> DataFrame:
    """Return the grain keys (month and labels) shared by more than one series.

    Only series with identical labels can collide, so the candidates are found from the catalogue alone.
    """
    duplicate_labels = (
        facts.catalog.groupBy(*LABEL_COLUMNS).count().where(F.col("count") > 1)
    )
    candidates = facts.of_series(
        facts.catalog.join(duplicate_labels, list(LABEL_COLUMNS), "left_semi")
    )
    return (
        explode_present_months(candidates.coverage(), "vector_id", *LABEL_COLUMNS)
        .groupBy("month_start", *LABEL_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list("vector_id")).alias("vector_ids"),
        )
        .where(F.col("n") > 1)
    )


def monthly_gaps(facts: Facts) -> DataFrame:
    """Return the months missing between each series' first and last month. Suppressed values do not count as gaps."""
    coverage = facts.coverage()
    if facts.key != ("vector_id",):
        # A relabelled series has one row per label combination.
        coverage = merge_month_sets(coverage, "vector_id", "geography")
    return find_missing_months(coverage, "vector_id", "geography")


def rate_is_out_of_range() -> Column:
    """Return a predicate matching labelled values that are rates below 0 or above 100 percent."""
    return F.col("is_rate") & ~F.col("value").between(*RATE_RANGE)


def rates_in_range(facts: Facts) -> DataFrame:
    """Return the rates below 0 or above 100 percent."""
    candidates = facts.where(F.col("is_rate")).ever(
        ~F.col("value").between(*RATE_RANGE)
    )
    # The bounds depend on a catalogue column, so the filter runs in the join and is not pushed down to the candidates.
    lower_bound, upper_bound = (F.when(F.col("is_rate"), bound) for bound in RATE_RANGE)
    out_of_range = candidates.labelled().where(
        ~F.col("value").between(lower_bound, upper_bound)
    )
    return out_of_range.select(
        "vector_id", "month_start", "geography", "indicator", "value"
    )


def series_fully_loaded(facts: Facts) -> DataFrame:
    """Return the catalogued series that have no facts."""
    return (
        facts.spans().where(F.isnull("last_month")).select("vector_id", *LABEL_COLUMNS)
    )


def rate_operands() -> list[Column]:
    """Return aggregate expressions for the published unemployment rate and the two counts it is derived from."""
    return [
        max_value_where(is_headline() & has_indicator(label)).alias(name)
        for name, label in RATE_OPERANDS.items()
    ]


def sum_operands() -> list[Column]:
    """Return aggregate expressions for employment summed across industries and for the published total."""
    return [
        F.sum(F.when(is_industry_employment(), F.col("value"))).alias("industry_sum"),
        max_value_where(is_headline() & has_indicator(EMPLOYMENT)).alias("total"),
    ]


def _derived_rate() -> Column:
    return F.try_divide(100 * F.col("unemployed"), F.col("labour_force"))


def _relative_difference(sum_column: str = "industry_sum") -> Column:
    return F.try_divide(sum_column, "total") - 1


def rate_is_inconsistent() -> Column:
    """Return a predicate matching rows whose :func:`rate_operands` are all non-null and do not reconcile."""
    has_operands = (
        F.isnotnull("rate") & F.isnotnull("unemployed") & F.isnotnull("labour_force")
    )
    exceeds_tolerance = (
        F.abs(F.col("rate") - _derived_rate()) > RATE_TOLERANCE_POINTS + EPSILON
    )
    return has_operands & ((F.col("labour_force") == 0) | exceeds_tolerance)


def sum_is_inconsistent(sum_column: str = "industry_sum") -> Column:
    """Return a predicate matching rows where ``sum_column`` and ``total`` are both non-null and do not reconcile."""
    exceeds_tolerance = (
        F.abs(_relative_difference(sum_column)) > SUM_TOLERANCE_SHARE + EPSILON
    )
    return F.isnotnull(sum_column) & ((F.col("total") == 0) | exceeds_tolerance)


def aggregate_monthly_operands(facts: Facts) -> DataFrame:
    """Return one row per geography and month, with the :func:`rate_operands` and the :func:`sum_operands`."""
    return (
        facts.labelled()
        .groupBy("geography", "month_start")
        .agg(*rate_operands(), *sum_operands())
    )


def find_inconsistent_rates(operands: DataFrame) -> DataFrame:
    """Filter :func:`aggregate_monthly_operands` to rates that do not match unemployment divided by labour force."""
    derived_rate = rounded(_derived_rate(), 2).alias("derived_rate")
    return operands.where(rate_is_inconsistent()).select(
        "geography", "month_start", *RATE_OPERANDS, derived_rate
    )


def find_inconsistent_sums(operands: DataFrame) -> DataFrame:
    """Filter :func:`aggregate_monthly_operands` to rows whose industries do not sum to the total."""
    diff_pct = rounded(100 * _relative_difference(), 2).alias("diff_pct")
    return operands.where(sum_is_inconsistent()).select(
        "geography", "month_start", "industry_sum", "total", diff_pct
    )


def unemployment_rate_consistent(facts: Facts) -> DataFrame:
    """Return the months whose published unemployment rate does not match unemployment divided by labour force."""
    return find_inconsistent_rates(
        aggregate_monthly_operands(
            facts.where(is_headline() & has_indicator(*RATE_OPERANDS.values()))
        )
    )


def industries_sum_to_total(facts: Facts) -> DataFrame:
    """Return the months whose industries do not sum to total employment, which comes from another source table."""
    return find_inconsistent_sums(
        aggregate_monthly_operands(facts.where(has_indicator(EMPLOYMENT)))
    )


def regions_sum_to_nation(facts: Facts) -> DataFrame:
    """Return the totals per ``nation``, indicator, industry and month that do not match the sum of regional counts.

    Regions without a value are excluded from the sum. A group passes if it has no national value or no regional values.
    """
    group_key = ("nation", "indicator", "industry", "month_start")
    is_national = F.col("geography") == F.col("nation")
    regional_value = F.when(~is_national, F.col("summed"))
    return (
        facts.where(~F.col("is_rate"))
        .labelled()
        .groupBy(*group_key, "geography")
        .agg(F.sum("value").alias("summed"), F.max("value").alias("value"))
        .groupBy(*group_key)
        .agg(
            F.count(regional_value).alias("regions"),
            F.sum(regional_value).alias("region_sum"),
            max_value_where(is_national).alias("total"),
        )
        .where(sum_is_inconsistent("region_sum"))
        .withColumn("diff_pct", rounded(100 * _relative_difference("region_sum"), 2))
    )


def reconciliation_margins(facts: Facts) -> DataFrame:
    """Return each geography's largest discrepancy in each of the two reconciliation checks."""
    gaps = {
        "rate_points": F.col("rate") - _derived_rate(),
        "industry_pct": 100 * _relative_difference(),
    }
    return (
        aggregate_monthly_operands(
            facts.where(has_indicator(EMPLOYMENT, *RATE_OPERANDS.values()))
        )
        .withColumns({name: rounded(F.abs(gap), 2) for name, gap in gaps.items()})
        .unpivot(["geography", "month_start"], list(gaps), "measure", "gap")
        .where(F.isnotnull("gap"))
        .groupBy("geography", "measure")
        .agg(
            F.count("*").alias("months_compared"),
            F.max("gap").alias("worst_gap"),
            F.min_by("month_start", F.struct(-F.col("gap"), "month_start")).alias(
                "worst_month"
            ),
        )
    )
