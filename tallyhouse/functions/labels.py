"""Predicates on a series' catalog labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.domain import ALL_INDUSTRIES, EMPLOYMENT


def has_indicator(*indicators: str) -> Column:
    """Match series with any of the given indicators."""
    return F.col("indicator").isin(*indicators)


def is_headline() -> Column:
    """Match series that cover all industries."""
    return F.col("industry") == ALL_INDUSTRIES


def is_headline_rate() -> Column:
    """Match rate series that cover all industries."""
    return is_headline() & F.col("is_rate")


def is_industry_employment() -> Column:
    """Match employment series for individual industries."""
    return has_indicator(EMPLOYMENT) & ~is_headline()


def has_geography(geography: str) -> Column:
    """Match series with exactly the given geography."""
    return F.col("geography") == geography


def max_value_where(condition: Column) -> Column:
    """Aggregate ``value`` over rows matching a condition, taking the maximum if several series share a cell."""
    return F.max(F.when(condition, F.col("value")))
