"""Unemployment rates one month ahead, from one autoregression that all series share.

Monthly estimates scatter around a slowly moving level. The model learns how far the next figure
returns from the last one towards each of the eleven before it.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.domain import UNEMPLOYMENT_RATE
from tallyhouse.frames import union_by_name
from tallyhouse.functions.labels import has_indicator
from tallyhouse.models.linear import build_training_data, margin
from tallyhouse.operators.facts import Facts

LAG_COLUMNS = tuple(f"lag_{months}" for months in range(1, 13))
# Larger changes are more often publishing errors than real movements, and would dominate a least-squares fit.
# Outliers are downweighted rather than dropped: beyond these thresholds, weight decays with the fourth power.
TYPICAL_STEP_POINTS = 3.0
TYPICAL_SPREAD_POINTS = 5.0
RIDGE_PENALTY = 1e-4


def _select_rates(facts: Facts) -> DataFrame:
    rates = facts.where(has_indicator(UNEMPLOYMENT_RATE)).values()
    return rates.withColumn(
        "value", F.when(F.col("value").between(0, 100), F.col("value"))
    )


def _with_complete_lags(rates: DataFrame) -> DataFrame:
    window = Window.partitionBy("vector_id").orderBy("month_start")
    lags = {
        name: F.lag("value", months).over(window)
        for months, name in enumerate(LAG_COLUMNS, 1)
    }
    is_contiguous = F.lag("month_start", len(LAG_COLUMNS)).over(window) == F.add_months(
        "month_start", -len(LAG_COLUMNS)
    )
    return (
        rates.withColumns({**lags, "unbroken": is_contiguous})
        .where("unbroken")
        .drop("unbroken")
        .dropna(subset=LAG_COLUMNS)
    )


def rate_histories(facts: Facts) -> DataFrame:
    """Return each valid unemployment rate that has twelve consecutive valid lags, added as ``LAG_COLUMNS``."""
    return _with_complete_lags(_select_rates(facts)).where(F.isnotnull("value"))


def _lag_differences() -> list[Column]:
    return [F.col(name) - F.col(LAG_COLUMNS[0]) for name in LAG_COLUMNS[1:]]


def fit(histories: DataFrame, before: date = date.max) -> LinearRegressionModel:
    """Fit the model on months before the cutoff date. The normal equations are sums, so this takes one pass."""
    monthly_change = F.col("value") - F.col(LAG_COLUMNS[0])
    spread = F.greatest(*map(F.abs, _lag_differences()))
    weight = (
        F.greatest(
            F.lit(1.0),
            F.abs(monthly_change) / TYPICAL_STEP_POINTS,
            spread / TYPICAL_SPREAD_POINTS,
        )
        ** -4
    )
    train_df = histories.where(F.col("month_start") < before)
    regression = LinearRegression(
        solver="normal", fitIntercept=False, regParam=RIDGE_PENALTY
    )
    return regression.fit(
        build_training_data(
            train_df, _lag_differences(), monthly_change, weight, prior_labels=[0.0]
        )
    )


def _forecast(model: LinearRegressionModel) -> Column:
    return F.least(
        F.greatest(
            F.col(LAG_COLUMNS[0]) + margin(model, _lag_differences()), F.lit(0.0)
        ),
        F.lit(100.0),
    )


def backtest(
    model: LinearRegressionModel, histories: DataFrame, since: date
) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``previous`` rates for each month on or after ``since``."""
    return histories.where(F.col("month_start") >= since).select(
        "vector_id",
        "month_start",
        F.col("value").alias("actual"),
        F.col(LAG_COLUMNS[0]).alias("previous"),
        _forecast(model).alias("forecast"),
    )


def next_month(model: LinearRegressionModel, facts: Facts) -> DataFrame:
    """Return the next month's ``forecast`` for each series with no gaps in its latest twelve months."""
    rates = _select_rates(facts)
    forecast_months = rates.groupBy("vector_id").agg(
        F.add_months(F.max("month_start"), 1).alias("month_start"),
        F.lit(True).alias("upcoming"),
    )
    return (
        _with_complete_lags(union_by_name([rates, forecast_months]))
        .where("upcoming")
        .select(
            "vector_id",
            "month_start",
            F.col(LAG_COLUMNS[0]).alias("previous"),
            _forecast(model).alias("forecast"),
        )
    )
