"""Test per-fetch run reporting: quality check results, errors, late responses and catalog changes."""

import json
from datetime import date

import pytest

from tallyhouse.operators.dimensions import DIMENSION_KEYS
from tallyhouse.plans.loads import load_after_catalog_change
from tallyhouse.warehouse import load
from tallyhouse.warehouse.run import RunReport, run
from tallyhouse.warehouse.store import FACTS, Warehouse
from tests.builders import (
    element,
    month,
    point,
    make_response,
    collect_sorted_rows,
    series,
)

AS_OF = date(2025, 8, 1)


def make_rate_response(
    fetch_id: int, rates_by_month: dict[int, float], number: int = 0
) -> dict:
    return make_response(
        fetch_id,
        [element(1, *(point(month(n), value) for n, value in rates_by_month.items()))],
        number,
    )


@pytest.fixture
def ran(spark, table, tmp_path):
    """Return a function that reopens the test warehouse and runs the pipeline on it, as a new job would."""

    def run_pipeline(responses, invalid_title_counts=None, **options) -> RunReport:
        warehouse = Warehouse.open(spark, tmp_path)
        delivery = warehouse.receive(table("api_responses", responses))
        return run(
            warehouse,
            delivery,
            table("series_catalog", [series(1)]),
            invalid_title_counts or {},
            AS_OF,
            **options
        )

    return run_pipeline


@pytest.mark.parametrize("group_size", [1, 64])
def test_later_correction_does_not_mask_earlier_check_failure(ran, group_size):
    report = ran(
        [
            make_rate_response(1, {4: 7.5}),
            make_rate_response(2, {4: 150}),
            make_rate_response(3, {4: 7.6, 5: 7, 6: 7}),
        ],
        fetches_per_commit=group_size,
    )
    summary = json.loads(report.to_json())
    violated_checks = [
        [check["check_name"] for check in fetch["verdicts"] if check["violations"]]
        for fetch in summary["fetches"]
    ]
    assert violated_checks == [
        ["data_is_current"],
        ["data_is_current", "rates_in_range"],
        [],
    ]
    assert (summary["ok"], summary["fetches_not_passed"]) == (False, [2])
    assert [check["status"] for check in summary["checks"]] == ["PASS"] * 7


def test_error_in_one_fetch_is_isolated_and_leaves_it_pending(ran, monkeypatch):
    def fail_on_third_fetch(points, batches, original=load._landing_rows):
        if any(batch.fetch_id == 3 for batch in batches):
            raise OSError("disk full")
        return original(points, batches)

    responses = [
        make_rate_response(1, {4: 1}),
        make_rate_response(2, {4: 2}),
        make_rate_response(3, {3: 3, 4: 3}),
        make_rate_response(4, {4: 4}),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(load, "_landing_rows", fail_on_third_fetch)
        report = ran(responses)
    assert [(outcome.batch_id, outcome.error) for outcome in report.outcomes] == [
        (1, None),
        (2, None),
        (3, "OSError: disk full"),
        (4, None),
    ]

    retry_report = ran(responses)
    assert (
        report.ok,
        retry_report.ok,
        [outcome.fetch_id for outcome in retry_report.outcomes],
    ) == (False, True, [3])
    assert collect_sorted_rows(
        retry_report.warehouse.read(FACTS), "date_key", "value"
    ) == [(202503, 3), (202504, 4)]


def test_late_responses_are_landed_or_reported_once(spark, ran, tmp_path):
    # The malformed response body is synthetic.
    on_time_responses = [
        make_rate_response(1, {4: 1}),
        make_rate_response(2, {4: 2}),
        make_rate_response(3, {5: 3}),
    ]
    late_responses = [
        make_rate_response(1, {5: 1, 6: 1}, number=1),
        make_response(3, "cut of", number=1),
    ]
    assert [outcome.status for outcome in ran(on_time_responses, {2: 1}).outcomes] == [
        "succeeded",
        "stopped",
        "succeeded",
    ]

    report = ran([*on_time_responses, *late_responses])
    outcomes = [
        (
            outcome.fetch_id,
            outcome.late,
            outcome.status,
            outcome.rows_landed,
            outcome.rows_superseded,
        )
        for outcome in report.outcomes
    ]
    assert (
        outcomes == [(1, True, "succeeded", 1, 1), (3, True, "failed", None, None)]
        and not report.ok
    )
    assert collect_sorted_rows(report.warehouse.read(FACTS), "date_key", "value") == [
        (202504, 1),
        (202505, 3),
        (202506, 1),
    ]
    reported_df = spark.read.json(
        str(tmp_path / json.loads(report.to_json())["late_responses"])
    )
    assert collect_sorted_rows(reported_df, "response_id", "status") == [
        (1001, "succeeded"),
        (3001, "failed"),
    ]

    rerun_report = ran([*on_time_responses, *late_responses])
    assert (
        rerun_report.ok
        and not rerun_report.outcomes
        and rerun_report.warehouse.version == report.warehouse.version
    )
