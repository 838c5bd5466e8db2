"""Test the data quality checks: each detects its own kind of violation, and only errors block publishing."""

import json
from datetime import date, timedelta

import pytest

from tallyhouse.domain import EMPLOYMENT, LABOUR_FORCE, PARTICIPATION_RATE, UNEMPLOYMENT
from tallyhouse.plans.definitions import load_baseline_sql
from tallyhouse.plans.quality import (
    check_monthly_gaps,
    check_violation_samples,
    run_quality_checks,
)
from tests.builders import landed, month, collect_sorted_rows, series
from tests.comparing import run_sql

CATALOG = [
    series(1, LABOUR_FORCE),
    series(2, UNEMPLOYMENT),
    series(3),
    series(4, PARTICIPATION_RATE),
    series(5, EMPLOYMENT),
    series(6, EMPLOYMENT, industry="Trade"),
    series(7, EMPLOYMENT, industry="Mining"),
]
# Boundary values: the unemployment rate, participation rate and industry sum are exactly at their check thresholds.
SERIES_VALUES = {1: 400.0, 2: 30.0, 3: 7.6, 4: 100.0, 5: 200.0, 6: 150.7, 7: 50.3}
VALID_OBSERVATIONS = [
    landed(1, vector_id, month(n), value)
    for vector_id, value in SERIES_VALUES.items()
    for n in range(1, 8)
]
LAST_FRESH_DAY = month(7) + timedelta(days=75)


def test_violation_counts_match_baseline_sql(spark, messy_data):
    baseline_counts = run_sql(messy_data, load_baseline_sql("violation_counts"))
    expected_errors = [
        (row["check_name"], "error", row["violations"], "FAIL")
        for row in baseline_counts.to_pylist()
    ]
    result_df = run_quality_checks(spark, messy_data).drop("description")
    assert collect_sorted_rows(result_df) == [
        ("data_is_current", "warn", 1, "WARN"),
        *sorted(expected_errors),
    ]


def test_violation_samples_are_first_rows_of_check_output(spark, messy_data):
    samples_df = check_violation_samples(spark, messy_data).where(
        "check_name = 'monthly_gaps'"
    )
    gaps = sorted(
        (str(vector_id), str(gap))
        for vector_id, gap in collect_sorted_rows(check_monthly_gaps(spark, messy_data))
    )
    sample_rows = [
        json.loads(row) for _, row in collect_sorted_rows(samples_df, "position", "row")
    ]
    assert [
        (str(row["vector_id"]), row["missing_month"]) for row in sample_rows
    ] == gaps[:5]


def test_empty_warehouse_passes_all_checks(spark, no_data):
    assert (
        collect_sorted_rows(run_quality_checks(spark, no_data), "status")
        == [("PASS",)] * 7
    )
