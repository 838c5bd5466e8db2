"""Test approximate aggregations and models against exact results, reference implementations and holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallyhouse.domain import EMPLOYMENT
from tallyhouse.plans import estimates, history, operations
from tallyhouse.plans.definitions import load_baseline_sql
from tests import messy
from tests.builders import landed, month, collect_sorted_rows, series
from tests.comparing import assert_same_rows, run_sql


def run_baseline_sql(data_dir: str, name: str):
    return run_sql(data_dir, load_baseline_sql(name))


def as_pandas(df, *index_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


@pytest.fixture
def altered_data(data_folder):
    """Return a factory that writes the messy tables, halving values in (0, 100] for observations matching a predicate."""

    def write_altered_data(predicate) -> str:
        tables = messy.tables()
        altered_rows = [
            (
                {**row, "value": row["value"] / 2}
                if predicate(row) and 0 < (row["value"] or 0) <= 100
                else row
            )
            for row in tables["observations"]
        ]
        return data_folder(**{**tables, "observations": altered_rows})

    return write_altered_data


@pytest.mark.parametrize("data", ["medium_data", "messy_data"])
def test_revision_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    revisions = run_baseline_sql(data_dir, "move_sizes")
    sizes_by_indicator = dict(list(revisions.to_pandas().groupby("indicator")["size"]))
    result_rows = history.approx_revision_quantiles(spark, data_dir).collect()
    assert {row.indicator for row in result_rows} == sizes_by_indicator.keys()
    for row in result_rows:
        sizes = sizes_by_indicator[row.indicator]
        assert (row.moves, row.max_size) == (len(sizes), sizes.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (sizes == estimate).any()
            assert (
                (sizes < estimate).mean() - 0.01
                <= quantile
                <= (sizes <= estimate).mean() + 0.01
            )


@pytest.mark.parametrize("data", ["medium_data", "messy_data"])
def test_weekly_coverage_is_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_pdf = (
        run_baseline_sql(data_dir, "exact_weekly_coverage")
        .to_pandas()
        .set_index("week_start")
        .sort_index()
    )
    approx_pdf = as_pandas(
        operations.approx_weekly_coverage(spark, data_dir), "week_start"
    )
    assert approx_pdf.batches.equals(exact_pdf.batches)
    assert ((approx_pdf - exact_pdf).abs() <= np.maximum(0.05 * exact_pdf, 2)).all(
        axis=None
    )


def test_raking_matches_ten_reference_iterations(spark, messy_data):
    key_cols = ["month_start", "geography", "industry"]
    cells = (
        run_baseline_sql(messy_data, "cells_to_rake")
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )

    def sum_by_month(values: pd.Series, *levels: str) -> pd.Series:
        return values.groupby(["month_start", *levels]).transform("sum")

    grand_total = sum_by_month(
        cells.total * cells.value / sum_by_month(cells.value, "geography")
    )
    industry_target = (
        sum_by_month(cells.value, "industry") * grand_total / sum_by_month(cells.value)
    )
    raked = cells.value
    for _ in range(10):
        raked = raked * industry_target / sum_by_month(raked, "industry")
        raked = raked * cells.total / sum_by_month(raked, "geography")

    result_pdf = as_pandas(
        estimates.rake_industries_to_totals(spark, messy_data), *key_cols
    )
    assert result_pdf.value.equals(cells.value)
    np.testing.assert_allclose(result_pdf.raked, raked, rtol=1e-10)


def test_clusters_are_compact_converged_and_deterministic(spark, medium_data):
    recent_pdf = run_baseline_sql(medium_data, "recent_industry_values").to_pandas()
    industry_totals = recent_pdf.pivot_table("value", "geography", "industry", "sum", 0)
    industry_shares = industry_totals.div(industry_totals.sum(axis=1), axis=0)
    result_pdf = as_pandas(
        estimates.cluster_geographies_by_mix(spark, medium_data), "geography"
    )
    centroids = industry_shares.groupby(result_pdf.cluster).mean()
    distances = np.linalg.norm(
        industry_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(result_pdf.top_industry) == list(
        industry_shares.round(9).idxmax(axis=1)
    )
    assert list(result_pdf.cluster) == list(distances.argmin(axis=1))
    np.testing.assert_allclose(result_pdf.distance, distances.min(axis=1), atol=1e-9)
    assert (result_pdf.distance**2).sum() <= 0.6 * (
        (industry_shares - industry_shares.mean()) ** 2
    ).to_numpy().sum()
    rerun_pdf = as_pandas(
        estimates.cluster_geographies_by_mix(spark, medium_data), "geography"
    )
    assert rerun_pdf.cluster.equals(result_pdf.cluster)


def test_cluster_count_does_not_exceed_distinct_industry_mixes(spark, data_folder):
    employment = {"A": (0.1, 0.2), "B": (0.3, 0.6), "C": (5.0, 5.0), "D": (None, -1.0)}
    cells = [
        (geo, industry, value)
        for geo, values in employment.items()
        for industry, value in zip("xy", values)
    ]
    data_dir = data_folder(
        series_catalog=[
            series(vector_id, EMPLOYMENT, geo, industry)
            for vector_id, (geo, industry, _) in enumerate(cells)
        ],
        observations=[
            landed(1, vector_id, month(1), value)
            for vector_id, (_, _, value) in enumerate(cells)
        ],
    )
    result_pdf = as_pandas(
        estimates.cluster_geographies_by_mix(spark, data_dir), "geography"
    )
    assert result_pdf.top_industry.to_dict() == {"A": "y", "B": "y", "C": "x"}
    assert list(result_pdf.cluster) in ([0, 0, 1], [1, 1, 0])
    assert result_pdf.distance.max() < 1e-9


def test_forecast_outperforms_naive_baseline(spark, medium_data, tmp_path):
    backtest_df = estimates.forecast_unemployment_rate(
        spark, medium_data, str(tmp_path / "model")
    )
    assert_same_rows(
        backtest_df.drop("forecast").toArrow(),
        run_baseline_sql(medium_data, "rates_to_forecast"),
    )
    pdf = as_pandas(backtest_df, "vector_id", "month_start")
    assert (pdf.forecast - pdf.actual).abs().mean() <= 0.9 * (
        pdf.previous - pdf.actual
    ).abs().mean()


def test_saved_forecast_model_matches_backtest_without_future_data(
    spark, messy_data, data_folder, tmp_path
):
    cutoff, tables = date(2023, 6, 1), messy.tables()
    train_rows = [row for row in tables["observations"] if row["ref_period"] < cutoff]
    train_dir = data_folder(
        observations=train_rows, series_catalog=tables["series_catalog"]
    )
    assert estimates.forecast_unemployment_rate(
        spark, train_dir, str(tmp_path / "model")
    ).isEmpty()

    backtest_pdf = as_pandas(
        estimates.forecast_unemployment_rate(spark, messy_data),
        "month_start",
        "vector_id",
    )
    last_month = backtest_pdf.index[-1][0]
    scoring_rows = [
        row for row in tables["observations"] if row["ref_period"] < last_month
    ]
    scoring_dir = data_folder(
        observations=scoring_rows, series_catalog=tables["series_catalog"]
    )
    forecast_df = estimates.forecast_next_month(
        spark, scoring_dir, str(tmp_path / "model")
    )
    forecast_pdf = as_pandas(forecast_df, "month_start", "vector_id")
    expected = backtest_pdf.loc[[last_month]].forecast
    np.testing.assert_allclose(
        forecast_pdf.forecast[expected.index], expected, atol=1e-6
    )


def test_imputation_outperforms_forward_fill(spark, medium_data):
    imputed_pdf = (
        estimates.impute_suppressed_values(spark, medium_data)
        .toArrow()
        .to_pandas()
        .query("actual > 0")
    )
    scored_pdf = imputed_pdf.merge(
        run_baseline_sql(medium_data, "values_carried_forward").to_pandas()
    )
    mape = (
        scored_pdf[["estimate", "before"]]
        .div(scored_pdf.actual, axis=0)
        .sub(1)
        .abs()
        .mean()
    )
    assert len(scored_pdf) > 1000 and mape.estimate <= 0.8 * mape.before


def test_imputation_covers_all_targets_and_ignores_holdout_values(
    spark, messy_data, altered_data
):
    result_df = estimates.impute_suppressed_values(spark, messy_data)
    assert_same_rows(
        result_df.drop("estimate").toArrow(),
        run_baseline_sql(messy_data, "facts_to_impute"),
    )
    altered_dir = altered_data(
        lambda row: row["ref_period"].month == 6 and row["ref_period"].year % 4 == 0
    )
    altered_result_df = estimates.impute_suppressed_values(spark, altered_dir)
    assert_same_rows(
        altered_result_df.drop("actual").toArrow(), result_df.drop("actual").toArrow()
    )


def test_imputed_values_are_interpolated_and_clamped_to_valid_range(spark, data_folder):
    values = {
        1: [10.0, None, None, 40.0],
        2: [None, 150.0],
        3: [-5.0, None],
        4: [None, None],
        5: [None, 150.0],
    }
    data_dir = data_folder(
        series_catalog=[*map(series, range(1, 5)), series(5, EMPLOYMENT)],
        observations=[
            landed(1, vector_id, month(n), value)
            for vector_id in values
            for n, value in enumerate(values[vector_id], 1)
        ],
    )
    result_rows = collect_sorted_rows(
        estimates.impute_suppressed_values(spark, data_dir),
        "vector_id",
        "month_start",
        "estimate",
    )
    assert [estimate for *_, estimate in result_rows] == pytest.approx(
        [20.0, 30.0, 100.0, 0.0, 150.0]
    )


def test_imputation_errors_aggregate_positive_holdout_values(spark, data_folder):
    values = {
        1: [10.0, 8.0, 10.0],
        2: [5.0, 10.0, None],
        3: [1.0, 0.0, 1.0],
        4: [None, 3.0, None],
    }
    data_dir = data_folder(
        series_catalog=list(map(series, values)),
        observations=[
            landed(1, vector_id, month(n, 2024), value)
            for vector_id in values
            for n, value in enumerate(values[vector_id], 5)
        ],
    )
    assert collect_sorted_rows(estimates.imputation_errors(spark, data_dir)) == [
        ("Unemployment rate", 2, 0.375, 0.5)
    ]


def test_revision_risk_meets_auc_threshold(spark, medium_data):
    result_pdf = (
        estimates.predict_revision_risk(spark, medium_data).toArrow().to_pandas()
    )
    n_revised = result_pdf.revised.sum()
    n_unchanged = (~result_pdf.revised).sum()
    auc = (
        result_pdf.risk.rank()[result_pdf.revised].sum()
        - n_revised * (n_revised + 1) / 2
    ) / (n_revised * n_unchanged)
    assert result_pdf.risk.between(0, 1).all()
    assert auc >= 0.72


def test_revision_risk_has_no_target_leakage(
    spark, messy_data, altered_data, small_tasks
):
    with small_tasks(12):
        result_df = estimates.predict_revision_risk(spark, messy_data)
    assert_same_rows(
        result_df.drop("risk").toArrow(),
        run_baseline_sql(messy_data, "rereads_to_score"),
    )
    last_batch_id = result_df.groupBy().max("batch_id").first()[0]
    altered_result_df = estimates.predict_revision_risk(
        spark, altered_data(lambda row: row["batch_id"] == last_batch_id)
    )
    key_cols = ("vector_id", "ref_period", "batch_id")
    np.testing.assert_allclose(
        as_pandas(altered_result_df, *key_cols).risk,
        as_pandas(result_df, *key_cols).risk,
        atol=1e-6,
    )


@pytest.mark.parametrize(
    "plan",
    [
        estimates.rake_industries_to_totals,
        estimates.cluster_geographies_by_mix,
        estimates.forecast_unemployment_rate,
        estimates.forecast_next_month,
        estimates.imputation_errors,
        estimates.predict_revision_risk,
        history.approx_revision_quantiles,
        operations.approx_weekly_coverage,
    ],
)
def test_empty_input_returns_no_estimates(spark, no_data, plan):
    assert plan(spark, no_data).collect() == []
