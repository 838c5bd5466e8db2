"""Test that jobs share scans of large tables without changing results for edge-case rows. All data is synthetic."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.loads import load_after_catalog_change
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.storage import commits
from tallyhouse.warehouse.build import build
from tallyhouse.warehouse.effects import facts_with_actions
from tallyhouse.warehouse.retraction import retract, retraction_effects
from tallyhouse.warehouse.run import run
from tallyhouse.warehouse.store import CALENDAR, FACTS, REVISIONS, Warehouse
from tallyhouse.warehouse.validation import ConstraintError, validate_constraints
from tests.builders import (
    element,
    landed,
    month,
    point,
    make_response,
    collect_sorted_rows,
    series,
)

AS_OF = date(2025, 8, 1)
SERIES, MONTHS = 50, 240
POINTS = SERIES * MONTHS
CATALOG = [
    series(vector_id, geography=f"Region {vector_id}") for vector_id in range(SERIES)
]
HISTORY = [
    landed(1, vector_id, month(-offset), 5.0)
    for vector_id in range(SERIES)
    for offset in range(MONTHS)
]


@pytest.fixture
def built(spark, tmp_path) -> Callable[..., Warehouse]:
    """Return a function that builds the test warehouse from a data directory."""

    def build_warehouse(data_dir: str, **options) -> Warehouse:
        catalog_df = read_table(spark, data_dir, "series_catalog")
        return build(
            Warehouse.open(spark, tmp_path),
            table_path(data_dir, "observations"),
            catalog_df,
            **options,
        )

    return build_warehouse


@pytest.fixture
def unmerged(monkeypatch):
    """Prevent upserts from being compacted into their year partition, as if the partition were large."""
    monkeypatch.setattr(commits, "MERGE_FACTOR", 0)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def test_relabeling_coverage_and_quality_checks_share_fact_scans(
    spark, data_folder, built, unmerged, tmp_path
):
    responses = [
        make_response(n, [element(n, point(month(0), 6.0), point(month(1), 6.0))])
        for n in (1, 2)
    ]
    updated_catalog = [series(0, geography="Elsewhere"), *CATALOG[1:]]
    data_dir = data_folder(
        observations=HISTORY,
        series_catalog=CATALOG,
        next_catalog=updated_catalog,
        api_responses=responses,
    )
    built(data_dir)
    action_counts = []

    def run_load():
        action_counts.extend(
            collect_sorted_rows(
                load_after_catalog_change(spark, data_dir, tmp_path)
                .groupBy("action")
                .count()
            )
        )

    assert POINTS < count_rows_read(spark, run_load) < 6 * POINTS
    assert action_counts == [("inserted", 2), ("kept", POINTS - 2), ("revised", 2)]


def test_build_shares_history_and_fact_scans(spark, data_folder, built):
    data_dir = data_folder(observations=HISTORY, series_catalog=CATALOG)
    assert POINTS < count_rows_read(spark, lambda: built(data_dir)) < 6 * POINTS


@pytest.mark.parametrize(
    ("history", "months", "last_batch_id"),
    [
        ([], [], 0),
        ([landed(3, 1, None, 1.0)], [], 3),
        ([landed(None, 9, month(1), 1.0)], [202501], 0),
        (
            [landed(1, 1, month(1), None), *[landed(4, 1, month(1), None)] * 2],
            [202501],
            4,
        ),
        (
            [landed(1, 1, month(2), 1.0), landed(7, None, date(2025, 4, 15), 1.0)],
            [202502, 202503, 202504],
            7,
        ),
    ],
)
def test_calendar_and_last_batch_id_include_rows_that_change_no_facts(
    data_folder, built, history, months, last_batch_id
):
    warehouse = built(data_folder(observations=history, series_catalog=[series(1)]))
    assert collect_sorted_rows(warehouse.read(CALENDAR), "date_key") == [
        (key,) for key in months
    ]
    assert warehouse.last_batch_id == last_batch_id


def test_validation_distinguishes_null_keys_from_duplicate_keys(data_folder, built):
    history = [landed(1, vector_id, month(vector_id), None) for vector_id in (1, 2)]
    warehouse = built(
        data_folder(observations=history, series_catalog=[series(1), series(2)])
    )
    facts_df = warehouse.read(FACTS)
    not_null_error = "facts has nulls in required columns"
    foreign_key_error = "dim_industry lacks values that facts have as industry_key"
    for column, value_expr, include_valid_rows, expected_errors in [
        ("vector_id", "BIGINT(NULL)", False, [not_null_error]),
        (
            "date_key",
            "INT(NULL)",
            False,
            ["dim_date lacks values that facts have as date_key", not_null_error],
        ),
        ("industry_key", "BIGINT(NULL)", False, [foreign_key_error, not_null_error]),
        (
            "industry_key",
            "-1L",
            True,
            ["facts repeats values of date_key, vector_id", foreign_key_error],
        ),
    ]:
        invalid_df = facts_df.withColumn(column, F.expr(value_expr))
        with pytest.raises(ConstraintError, match=f"^{'; '.join(expected_errors)}$"):
            validate_constraints(
                warehouse,
                [
                    warehouse.write(
                        FACTS,
                        (
                            invalid_df.union(facts_df)
                            if include_valid_rows
                            else invalid_df
                        ),
                    )
                ],
            )


@pytest.mark.parametrize("rows_per_task", [20, 200_000])
def test_retraction_scans_history_once_for_replay(
    spark, data_folder, built, small_tasks, rows_per_task
):
    # Series missing from the catalog enlarge the history while keeping the fact table small.
    uncataloged_rows = [
        landed(1, vector_id, month(1), 1.0) for vector_id in range(2, 2 + POINTS)
    ]
    refetched_rows = [
        landed(batch_id, 1, month(1), batch_id // 30 + 1.0) for batch_id in range(1, 61)
    ]
    warehouse = built(
        data_folder(
            observations=uncataloged_rows + refetched_rows, series_catalog=[series(1)]
        )
    )
    batch_ids_df = spark.range(60, 61).toDF("batch_id")
    results = []
    with small_tasks(rows_per_task):
        # Expect two scans: one to find the retracted points and one to find their other versions.
        assert (
            POINTS
            < count_rows_read(
                spark, lambda: results.append(retract(warehouse, batch_ids_df))
            )
            < 2.5 * POINTS
        )
    effects_df = retraction_effects(*results, batch_ids_df)
    assert collect_sorted_rows(
        effects_df, "old_value", "value", "last_changed_batch", "revisions"
    ) == [(3.0, 2.0, 30, 1)]


def test_retraction_replays_nulls_and_duplicates_and_deletes_fully_retracted_facts(
    spark, data_folder, built
):
    history = [
        *[landed(1, 1, month(1), None, status_code=None)] * 2,
        *[landed(2, 1, month(1), 2.0)] * 2,
        landed(3, 1, month(1), None, status_code=None),
        landed(2, 1, month(3), 3.0),
        landed(4, 1, month(2), 4.0),
        *(
            landed(n, *invalid_key, 9.0)
            for n in (2, 4)
            for invalid_key in ((None, month(1)), (1, None), (1, date(2025, 1, 15)))
        ),
    ]
    warehouse = built(data_folder(observations=history, series_catalog=[series(1)]))
    columns = ("date_key", "removed", "old_value", "last_changed_batch", "revisions")
    for batch_id_range, expected in [
        ((2, 3), [(202501, False, None, 1, 0), (202503, True, 3.0, None, 0)]),
        ((1, 4), [(202501, True, None, None, 0), (202503, True, 3.0, None, 0)]),
    ]:
        batch_ids_df = spark.range(*batch_id_range).toDF("batch_id")
        warehouse = retract(warehouse, batch_ids_df)
        assert (
            collect_sorted_rows(retraction_effects(warehouse, batch_ids_df), *columns)
            == expected
        )
    assert collect_sorted_rows(warehouse.read(FACTS), "date_key", "value") == [
        (202502, 4.0)
    ] and warehouse.is_empty(REVISIONS)
