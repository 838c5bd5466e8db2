"""Test reports against hand-computed results, including parameters that the baseline SQL hard-codes."""

from datetime import UTC, datetime, timedelta, timezone

import pytest
from tallyhouse.plans import history, ingestion, reporting
from tests.builders import landed, month, collect_sorted_rows, series


@pytest.fixture
def rising_rate(data_folder) -> str:
    """Write a rate series whose value equals its month index (1 to 15), with month 3 missing."""
    rows = [landed(1, 1, month(n, 2024), float(n)) for n in range(1, 16) if n != 3]
    return data_folder(series_catalog=[series(1)], observations=rows)


def test_missing_month_shifts_row_based_but_not_calendar_based_trend(
    spark, rising_rate
):
    row_trend_df = reporting.unemployment_trend(spark, rising_rate).where(
        "unemployment_rate = 14"
    )
    calendar_trend_df = reporting.calendar_true_trend(spark, rising_rate).where(
        "value = 14"
    )
    assert collect_sorted_rows(row_trend_df, "rate_12m_avg", "yoy_change_pts") == [
        (101 / 12, 13.0)
    ]
    assert collect_sorted_rows(
        calendar_trend_df, "months_averaged", "avg_12m", "yoy_change"
    ) == [(11, 9.0, 12.0)]


@pytest.mark.parametrize(("years", "months"), [(0, 14), (1, 12), (2, 14)])
def test_trailing_years_range_is_calendar_based(spark, rising_rate, years, months):
    assert reporting.trailing_years_rates(spark, rising_rate, years).count() == months


def test_latest_n_periods_skips_missing_months(spark, rising_rate):
    assert collect_sorted_rows(
        ingestion.latest_n_periods(spark, rising_rate, periods=13), "value", "position"
    )[0] == (2.0, 13)


def test_national_geography_is_configurable(spark, data_folder):
    data_dir = data_folder(
        series_catalog=[
            series(1, geography="Eastmark"),
            series(2, geography="Westmark"),
        ],
        observations=[
            landed(1, 1, month(2), 9.5),
            landed(1, 2, month(1), 6.0),
            landed(1, 2, month(2), 6.5),
        ],
    )
    assert collect_sorted_rows(
        reporting.region_vs_nation_rates(spark, data_dir, nation="Westmark").drop(
            "indicator"
        )
    ) == [
        ("Eastmark", month(1), None, 6.0, None),
        ("Eastmark", month(2), 9.5, 6.5, 3.0),
    ]


def test_regions_are_ranked_within_and_across_rate_buckets(spark, data_folder):
    values = [-1e300, -2.0, 0.0, 5.00001, 5.00002, 5.00002, 5.0009, 5.001, 100.0, 1e300]
    data_dir = data_folder(
        series_catalog=[series(n, geography=f"Region {n}") for n in range(len(values))],
        observations=[landed(1, n, month(1), value) for n, value in enumerate(values)],
    )
    ranked_rows = collect_sorted_rows(
        reporting.region_rate_ranking(spark, data_dir),
        "rate",
        "position",
        "regions_ranked",
    )
    assert sorted(ranked_rows) == [
        (value, values.index(value) + 1, len(values)) for value in values
    ]


def test_facts_as_of_includes_only_batches_finished_by_timestamp(spark, data_folder):
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    batch_defaults = {
        "started_at": noon,
        "mode": "full",
        "latest_n": 1000,
        "status": "succeeded",
    }
    finish_times = {
        n: noon + timedelta(hours=hours) for n, hours in ((1, 0), (2, 5), (3, 1))
    }
    data_dir = data_folder(
        series_catalog=[series(1)],
        observations=[landed(n, 1, month(1), float(n)) for n in finish_times],
        load_batches=[
            {**batch_defaults, "batch_id": n, "finished_at": finished_at}
            for n, finished_at in finish_times.items()
        ],
    )
    noon_utc_in_cet = datetime(2025, 3, 1, 13, tzinfo=timezone(timedelta(hours=1)))
    as_of_times = [
        noon - timedelta(seconds=1),
        noon_utc_in_cet,
        noon + timedelta(hours=1),
        noon + timedelta(days=1),
    ]
    assert [
        collect_sorted_rows(history.facts_as_of(spark, data_dir, as_of), "value")
        for as_of in as_of_times
    ] == [[], [(1.0,)], *[[(3.0,)]] * 2]
    with pytest.raises(ValueError, match="time zone"):
        history.facts_as_of(spark, data_dir, datetime(2025, 3, 1))
