"""Rake industry employment to each region's total using iterative proportional fitting.

A raked cell is its value times an industry factor and a region factor. Given the industry factors, a
region's factor depends only on its own cells. The cells are therefore materialized once, one row per
region and month, and each iteration scans them and shuffles only sums per month and industry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.domain import EMPLOYMENT, NATION
from tallyhouse.functions.labels import (
    is_headline,
    has_geography,
    has_indicator,
    max_value_where,
)
from tallyhouse.operators.facts import Facts
from tallyhouse.storage.scratch import materialize

RAKING_ITERATIONS = 10


def rake(
    facts: Facts, nation: str = NATION, iterations: int = RAKING_ITERATIONS
) -> DataFrame:
    """Return each positive industry value and its ``raked`` value, for regions that have a total.

    Each iteration scales every industry to its share of the month's grand total, then every region to its own total.
    """
    employment = facts.where(has_indicator(EMPLOYMENT) & ~has_geography(nation))
    # Encode each industry as its lowest series ID to avoid carrying long names through the iterations.
    industry_codes = (
        employment.catalog.where(~is_headline())
        .groupBy("industry")
        .agg(F.min("vector_id").alias("code"))
    )
    regions = materialize(
        _group_by_region_month(
            employment.labelled().join(industry_codes, "industry", "left")
        ),
        "raking",
    )

    # All industries in a month start with the same factor, which the region factors cancel out.
    scaled = _with_region_factor(regions, F.col("values"))
    for _ in range(iterations - 1):
        factors = materialize(_compute_industry_factors(scaled), "raking-factors")
        adjusted = F.zip_with(
            "values", "codes", lambda value, code: value * F.col("factors")[code]
        )
        scaled = _with_region_factor(regions.join(factors, "month_start"), adjusted)

    pos = F.col("pos")
    return (
        scaled.select("*", F.posexplode("codes").alias("pos", "code"))
        .select(
            "month_start",
            "geography",
            "code",
            F.col("values")[pos].alias("value"),
            (F.col("adjusted")[pos] * F.col("region_factor")).alias("raked"),
        )
        .join(industry_codes, "code")
        .select("month_start", "geography", "industry", "value", "raked")
    )


def _group_by_region_month(encoded_df: DataFrame) -> DataFrame:
    """Aggregate to one row per month and region, with its ``total`` and arrays of industry ``codes`` and ``values``."""
    is_total = F.isnull("code")
    return (
        encoded_df.groupBy("month_start", "geography", "code")
        .agg(F.max("value").alias("value"))
        .where(F.col("value") > 0)
        .groupBy("month_start", "geography")
        .agg(
            max_value_where(is_total).alias("total"),
            F.collect_list(F.when(~is_total, F.struct("code", "value"))).alias("cells"),
        )
        .where(F.isnotnull("total") & (F.array_size("cells") > 0))
        .selectExpr(
            "month_start",
            "geography",
            "total",
            "cells.code AS codes",
            "cells.value AS values",
        )
    )


def _with_region_factor(regions: DataFrame, adjusted: Column) -> DataFrame:
    adjusted_sum = F.aggregate("adjusted", F.lit(0.0), lambda acc, x: acc + x)
    return regions.withColumn("adjusted", adjusted).withColumn(
        "region_factor", F.col("total") / adjusted_sum
    )


def _compute_industry_factors(scaled: DataFrame) -> DataFrame:
    """Compute the monthly ``factors`` that restore the industries to their original proportions."""
    value = F.col("values")[F.col("pos")]
    return (
        scaled.select("*", F.posexplode("codes").alias("pos", "code"))
        .groupBy("month_start", "code")
        .agg((F.sum(value) / F.sum(value * F.col("region_factor"))).alias("factor"))
        .groupBy("month_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("code", "factor"))).alias(
                "factors"
            )
        )
    )
