"""Per-series reports that apply to any indicator."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number
from tallyhouse.operators.facts import Facts
from tallyhouse.operators.periods import with_every_month, with_year_trend


def calendar_trend(facts: Facts) -> DataFrame:
    """Compute the 12-month rolling mean and year-over-year change by calendar month, accounting for gaps."""
    return with_year_trend(with_every_month(facts.values(), "vector_id"), "vector_id")


def find_suppressed_runs(facts: Facts) -> DataFrame:
    """Find each series' runs of consecutive suppressed (null) months, with the values before and after each run."""
    month = F.col("month_start")
    series_window = Window.partitionBy("vector_id").orderBy(month)
    prev_month = F.lag(month).over(series_window)
    next_month = F.lead(month).over(series_window)
    suppressed = (
        facts.ever(F.isnull("value"))
        .values()
        .withColumns(
            {
                "before": F.when(
                    prev_month == F.add_months(month, -1),
                    F.lag("value").over(series_window),
                ),
                "after": F.when(
                    next_month == F.add_months(month, 1),
                    F.lead("value").over(series_window),
                ),
                "is_newest": next_month.isNull(),
            }
        )
        .where(F.isnull("value"))
    )
    return (
        suppressed.withColumn(
            "spell", month_number(month) - F.row_number().over(series_window)
        )
        .groupBy("vector_id", "spell")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.min_by("before", month).alias("value_before"),
            F.max_by("after", month).alias("value_after"),
            F.bool_or("is_newest").alias("is_open"),
        )
        .drop("spell")
    )
