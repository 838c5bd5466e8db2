"""Impute suppressed values from neighbouring observations.

Individual months are noisy, so each estimate is an inverse-distance weighted mean of the series' nearest
observed values on both sides. Within a long gap, this approaches linear interpolation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number
from tallyhouse.operators.facts import Facts

NEIGHBOURS_PER_SIDE = 6


def is_default_holdout_month() -> Column:
    """Match the default holdout months, which are sparse, evenly spaced and never adjacent."""
    return (F.month("month_start") == 6) & (F.year("month_start") % 4 == 0)


def impute(facts: Facts, is_holdout: Column) -> DataFrame:
    """Return an ``estimate`` for each suppressed fact, treating holdout facts as suppressed too.

    Series with no observed values are skipped. Each series' observed values are collected into one
    array, whose size is bounded by the number of months.
    """
    kind = F.when(F.isnull("value"), "suppressed").when(is_holdout, "holdout")
    is_known = F.isnull("kind")
    known_before = F.count_if(is_known).over(
        Window.partitionBy(*facts.key).orderBy("month_start")
    )
    observation = F.struct(month_number("month_start").alias("month"), "value")
    target = F.struct(
        "month_start", "kind", F.col("value").alias("actual"), "known_before"
    )
    targets = (
        facts.values()
        .withColumn("kind", kind)
        .withColumn("known_before", known_before.cast("int"))
        .groupBy(*facts.key)
        .agg(
            F.sort_array(F.collect_list(F.when(is_known, observation))).alias("known"),
            F.collect_list(F.when(~is_known, target)).alias("wanted"),
        )
        .where(F.array_size("known") > 0)
        .transform(facts.with_labels)
        .select("vector_id", "is_rate", "known", F.inline("wanted"))
    )
    upper_bound = F.when(F.col("is_rate"), 100.0)
    estimate = F.least(F.greatest(_weighted_mean(), F.lit(0.0)), upper_bound)
    return targets.select(
        "vector_id", "month_start", "kind", "actual", estimate.alias("estimate")
    )


def _weighted_mean() -> Column:
    num_preceding = F.least("known_before", F.lit(NEIGHBOURS_PER_SIDE))
    neighbours = F.slice(
        "known",
        F.col("known_before") - num_preceding + 1,
        num_preceding + NEIGHBOURS_PER_SIDE,
    )

    def make_accumulator(weighted_sum: Column, total_weight: Column) -> Column:
        return F.struct(weighted_sum.alias("weighted"), total_weight.alias("weights"))

    def add_neighbour(acc: Column, neighbour: Column) -> Column:
        weight = 1 / F.abs(neighbour["month"] - month_number("month_start"))
        return make_accumulator(
            acc["weighted"] + weight * neighbour["value"], acc["weights"] + weight
        )

    return F.aggregate(
        neighbours,
        make_accumulator(F.lit(0.0), F.lit(0.0)),
        add_neighbour,
        lambda acc: acc["weighted"] / acc["weights"],
    )


def compute_holdout_errors(estimates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the count and the mean and maximum relative error of positive holdout values, per indicator."""
    relative_error = F.abs(F.col("estimate") - F.col("actual")) / F.col("actual")
    return (
        estimates.where((F.col("kind") == "holdout") & (F.col("actual") > 0))
        .join(catalog, "vector_id")
        .groupBy("indicator")
        .agg(
            F.count("*").alias("held_out"),
            F.avg(relative_error).alias("mean_relative_error"),
            F.max(relative_error).alias("max_relative_error"),
        )
    )
