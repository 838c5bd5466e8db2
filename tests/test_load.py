"""Test loading fetches into the warehouse: batches, revisions, failures and recovery."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.domain import FULL, INCREMENTAL, LABOUR_FORCE, UNEMPLOYMENT
from tallyhouse.plans import loads
from tallyhouse.plans.definitions import load_baseline_sql
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.tables import read_tables
from tallyhouse.storage import commits
from tallyhouse.storage.commits import ConcurrentCommitError
from tallyhouse.warehouse import store
from tallyhouse.warehouse.build import build
from tallyhouse.warehouse.load import Load, load
from tallyhouse.warehouse.retraction import retract
from tallyhouse.warehouse.store import (
    CALENDAR,
    FACTS,
    LANDING,
    MEMBERS,
    REVISIONS,
    TABLES,
    Warehouse,
)
from tallyhouse.warehouse.upkeep import merge_staged
from tallyhouse.warehouse.validation import ConstraintError
from tallyhouse.warehouse.views import register_views
from tests.builders import (
    element,
    landed,
    month,
    point,
    make_response,
    collect_sorted_rows,
    series,
)
from tests.comparing import assert_same_rows, run_sql

RATE_VECTOR_ID = 3
CATALOG = [series(1, LABOUR_FORCE), series(2, UNEMPLOYMENT), series(RATE_VECTOR_ID)]
SERIES_VALUES = {1: 400.0, 2: 30.0, RATE_VECTOR_ID: 7.5}
INITIAL_ELEMENTS = [
    element(vector_id, *(point(month(n), value) for n in (4, 5, 6)))
    for vector_id, value in SERIES_VALUES.items()
]
OUTCOME_COLUMNS = (
    "batch_id",
    "mode",
    "status",
    "rows_landed",
    "facts_inserted",
    "facts_revised",
)


def rate(period, value, **overrides) -> list[dict]:
    return [element(RATE_VECTOR_ID, point(period, value, **overrides))]


@pytest.fixture
def delivery(spark, table, tmp_path):
    """Return a factory that builds the test warehouse's pending delivery from response bodies keyed by fetch ID."""

    def make_delivery(bodies) -> Delivery:
        return Warehouse.open(spark, tmp_path).receive(
            table("api_responses", [make_response(*item) for item in bodies.items()])
        )

    return make_delivery


@pytest.fixture
def loaded(spark, table, delivery, tmp_path):
    """Return a function that reopens the test warehouse and loads fetches into it, as a new job would."""

    def run_load(bodies, catalog=CATALOG, mode=None) -> Warehouse:
        return load(
            Warehouse.open(spark, tmp_path),
            delivery(bodies),
            table("series_catalog", catalog),
            mode,
        )

    return run_load


def test_first_load_is_full_and_unchanged_refetch_only_appends_to_landing(loaded):
    first = loaded({1: INITIAL_ELEMENTS})
    second = loaded({1: INITIAL_ELEMENTS, 2: INITIAL_ELEMENTS})
    ledger_rows = collect_sorted_rows(second.ledger(), *OUTCOME_COLUMNS)
    assert ledger_rows == [
        (1, FULL, "succeeded", 9, 9, 0),
        (2, INCREMENTAL, "succeeded", 9, 0, 0),
    ]
    assert second.read(LANDING).count() == 18
    for table in (FACTS, REVISIONS, CALENDAR, *MEMBERS.values()):
        assert collect_sorted_rows(second.read(table)) == collect_sorted_rows(
            first.read(table)
        )


def test_revisions_are_logged_against_last_change(loaded):
    def make_release(day: int, value, **overrides) -> list[dict]:
        return rate(month(4), value, releaseTime=f"2025-05-0{day}T08:00", **overrides)

    versions = [
        (7.5, {}),
        (7.5, {}),
        (7.7, {}),
        (7.7, {"statusCode": 2}),
        (None, {}),
        (7.5, {}),
        (7.5, {}),
    ]
    warehouse = loaded(
        {
            day: make_release(day, value, **overrides)
            for day, (value, overrides) in enumerate(versions, 1)
        }
    )
    revisions_df = warehouse.read(REVISIONS).select(
        "batch_id",
        "old_value",
        "new_value",
        F.day("old_release_time"),
        F.day("new_release_time"),
    )
    assert collect_sorted_rows(revisions_df) == [
        (3, 7.5, 7.7, 1, 3),
        (4, 7.7, 7.7, 3, 4),
        (5, 7.7, None, 4, 5),
        (6, None, 7.5, 5, 6),
    ]
    fact_rows = collect_sorted_rows(
        warehouse.read(FACTS),
        "value",
        "release_time",
        "first_loaded_batch",
        "last_changed_batch",
    )
    assert fact_rows == [(7.5, datetime(2025, 5, 6, 8), 1, 6)]


def test_new_month_extends_calendar_without_gaps(loaded):
    warehouse = loaded({1: INITIAL_ELEMENTS, 2: rate(month(9), 7.0)})
    assert collect_sorted_rows(warehouse.ledger(), "facts_inserted") == [(1,), (9,)]
    assert collect_sorted_rows(warehouse.read(CALENDAR), "date_key") == [
        (key,) for key in range(202504, 202510)
    ]


def test_only_full_refresh_updates_periods_outside_lookback_window(loaded):
    def make_history(oldest_value: float) -> list[dict]:
        return [
            element(
                RATE_VECTOR_ID,
                point(month(-39), oldest_value),
                *(point(month(-offset), 5.0) for offset in range(39)),
            )
        ]

    loaded({1: make_history(5.0), 2: make_history(6.0)})
    ledger_df = loaded({3: make_history(6.0)}, mode=FULL).ledger()
    counts = collect_sorted_rows(
        ledger_df, "batch_id", "latest_n", "rows_landed", "facts_revised"
    )
    assert counts == [(1, 1000, 40, 0), (2, 36, 36, 0), (3, 1000, 40, 1)]


def test_invalid_fetch_only_records_failure_and_is_not_retried(loaded):
    invalid_bodies = {
        1: [*INITIAL_ELEMENTS, {"status": "FAILED"}],
        2: [*INITIAL_ELEMENTS, *rate(month(4), 7.5)],
    }
    loaded(invalid_bodies)
    warehouse = loaded(invalid_bodies)
    assert collect_sorted_rows(warehouse.ledger(), *OUTCOME_COLUMNS) == [
        (n, FULL, "failed", None, None, None) for n in (1, 2)
    ]
    assert all(
        warehouse.is_empty(table) for table in (LANDING, FACTS, REVISIONS, CALENDAR)
    )
    assert warehouse.read(store.CATALOG).count() == len(CATALOG)


def test_constraint_violation_commits_nothing_and_leaves_fetch_pending(
    spark, loaded, tmp_path
):
    with pytest.raises(
        ConstraintError, match="series_catalog repeats values of vector_id"
    ):
        loaded(
            {1: INITIAL_ELEMENTS},
            [*CATALOG, series(RATE_VECTOR_ID, geography="Westmark")],
        )
    assert Warehouse.open(spark, tmp_path).version == 0
    assert collect_sorted_rows(
        loaded({1: INITIAL_ELEMENTS}).ledger(), "batch_id", "status"
    ) == [(1, "succeeded")]


def test_interrupted_batch_is_invisible_to_readers_and_retry_loads_it_once(
    spark, loaded, delivery, tmp_path
):
    before = loaded({1: INITIAL_ELEMENTS})
    second_fetch = {
        2: [element(RATE_VECTOR_ID, point(month(6), 8.0), point(month(7), 8.1))]
    }
    uncommitted_load = Load.begin(before, delivery(second_fetch), INCREMENTAL).write()

    snapshot = Warehouse.open(spark, tmp_path)
    assert [snapshot.parts.get(table.name) for table in TABLES] == [
        before.parts.get(table.name) for table in TABLES
    ]
    assert collect_sorted_rows(snapshot.ledger(), "batch_id", "status") == [
        (1, "succeeded"),
        (2, "running"),
    ]

    after = loaded({1: INITIAL_ELEMENTS, **second_fetch})
    ledger_rows = collect_sorted_rows(
        after.ledger(), "batch_id", "fetch_id", "status", "error"
    )
    assert ledger_rows == [
        (1, 1, "succeeded", None),
        (2, 2, "failed", "interrupted"),
        (3, 2, "succeeded", None),
    ]
    assert collect_sorted_rows(
        after.read(REVISIONS), "batch_id", "old_value", "new_value"
    ) == [(3, 7.5, 8.0)]
    with pytest.raises(ConcurrentCommitError):
        uncommitted_load.commit()


def test_catalog_change_backfills_added_series_and_keeps_facts_of_removed_series(
    spark, loaded
):
    uncataloged_elements = [element(9, point(month(4), 1.0), point(month(5), 2.0))]
    before = loaded(
        {
            1: [*INITIAL_ELEMENTS, *uncataloged_elements],
            2: [*rate(month(4), 7.6), element(9, point(month(4), 1.5))],
        }
    )
    after = loaded(
        {3: [element(9, point(month(5), 2.5))]},
        [*CATALOG[:2], series(9, geography="Westmark")],
    )

    backfilled_df = after.read(FACTS).where("vector_id = 9")
    assert collect_sorted_rows(
        backfilled_df, "date_key", "value", "first_loaded_batch"
    ) == [(202504, 1.5, 3), (202505, 2.5, 3)]
    assert after.read(FACTS).count() == 11
    for dimension in MEMBERS.values():
        assert set(collect_sorted_rows(before.read(dimension))) <= set(
            collect_sorted_rows(after.read(dimension))
        )
    register_views(after)
    assert (
        spark.table("revisions").count(),
        spark.table("revision_report").count(),
    ) == (1, 0)
    assert collect_sorted_rows(
        merge_staged(after, after.read(LANDING)).select("action").distinct()
    ) == [("kept",)]


def test_series_added_during_failed_fetch_are_backfilled_by_next_successful_fetch(
    loaded,
):
    extended_catalog = [*CATALOG, series(9, geography="Westmark")]
    loaded({1: [*INITIAL_ELEMENTS, element(9, point(month(4), 1.0))]})
    assert (
        loaded({2: "no JSON"}, extended_catalog)
        .read(FACTS)
        .where("vector_id = 9")
        .isEmpty()
    )
    assert collect_sorted_rows(
        loaded({3: []}, extended_catalog).read(FACTS).where("vector_id = 9"),
        "value",
        "first_loaded_batch",
    ) == [(1, 3)]


def test_large_incremental_load_does_not_read_or_rewrite_older_partitions(
    loaded, tmp_path
):
    def make_history(start_year: int, value: float) -> list[dict]:
        return [
            element(
                vector_id,
                *(
                    point(month(n, start_year), value)
                    for n in range(1, 12 * (2026 - start_year) + 1)
                ),
            )
            for vector_id in SERIES_VALUES
        ]

    older_parts = loaded({1: make_history(2020, 5.0)}).parts[FACTS.name][:-2]
    original_files = {
        file: file.read_bytes()
        for part in older_parts
        for file in (tmp_path / part).glob("*.parquet")
    }
    # Temporarily corrupt the files so that any scan of these years fails.
    for file in original_files:
        file.write_bytes(b"no Parquet")
    after = loaded({2: make_history(2024, 6.0)})
    for file, content in original_files.items():
        file.write_bytes(content)

    assert len(older_parts) == 4 and after.parts[FACTS.name][:-2] == older_parts
    assert collect_sorted_rows(after.read(FACTS).groupBy("value").count()) == [
        (5.0, 3 * 48),
        (6.0, 3 * 24),
    ]


def test_retracted_batch_stays_in_landing_but_is_never_reapplied(spark, loaded):
    bad_elements = [
        element(RATE_VECTOR_ID, point(month(6), 150.0), point(month(7), 150.0)),
        element(9, point(month(4), 150.0)),
    ]
    initial = loaded({1: INITIAL_ELEMENTS})
    before = loaded({2: bad_elements, 3: rate(month(6), 7.5)})
    batch_ids_df = spark.range(2, 3).toDF("batch_id")
    after = retract(before, batch_ids_df)
    assert collect_sorted_rows(after.read(FACTS)) == collect_sorted_rows(
        initial.read(FACTS)
    ) and after.is_empty(REVISIONS)
    assert collect_sorted_rows(after.ledger(), "batch_id", "retracted_in") == [
        (1, None),
        (2, before.version + 1),
        (3, None),
    ]
    assert (
        after.parts[LANDING.name] == before.parts[LANDING.name]
        and retract(after, batch_ids_df) is after
    )
    after_catalog_change = loaded({4: []}, [*CATALOG, series(9, geography="Westmark")])
    assert collect_sorted_rows(after_catalog_change.read(FACTS)) == collect_sorted_rows(
        initial.read(FACTS)
    )


def test_load_builds_on_partitioned_history_read_in_place(
    spark, loaded, table, tmp_path
):
    history = [
        landed(batch_id, RATE_VECTOR_ID, month(4), value)
        for batch_id, value in ((5, 7.1), (9, 7.2))
    ]
    table("observations", history).write.partitionBy("batch_id").parquet(
        str(tmp_path / "history")
    )
    build(
        Warehouse.open(spark, tmp_path),
        tmp_path / "history",
        table("series_catalog", CATALOG),
    )
    warehouse = loaded({1: rate(month(4), 7.3)})
    assert collect_sorted_rows(warehouse.read(LANDING), "batch_id", "value") == [
        (5, 7.1),
        (9, 7.2),
        (10, 7.3),
    ]
    assert collect_sorted_rows(warehouse.read(REVISIONS), "batch_id", "old_value") == [
        (9, 7.1),
        (10, 7.2),
    ]


def test_bulk_load_matches_sequential_loads_and_rebuild(
    spark, messy_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_PARTS", 3)
    catalog_df, responses_df = read_tables(
        spark, messy_data, "series_catalog", "api_responses"
    )
    pending_delivery = Delivery.receive(responses_df)
    bulk = load(
        Warehouse.open(spark, tmp_path / "together"), pending_delivery, catalog_df
    )
    sequential = load(
        Warehouse.open(spark, tmp_path / "singly"),
        pending_delivery,
        catalog_df,
        fetches_per_commit=1,
    )
    bulk.read(LANDING).write.parquet(str(tmp_path / "landing"))
    rebuilt = build(
        Warehouse.open(spark, tmp_path / "rebuilt"), tmp_path / "landing", catalog_df
    )

    assert bulk.read(REVISIONS).count() > 100
    assert collect_sorted_rows(
        sequential.ledger(), *OUTCOME_COLUMNS
    ) == collect_sorted_rows(bulk.ledger(), *OUTCOME_COLUMNS)
    for warehouse in (sequential, rebuilt):
        for table in (LANDING, FACTS, REVISIONS, CALENDAR):
            assert_same_rows(
                warehouse.read(table).toArrow(), bulk.read(table).toArrow()
            )


def test_resumed_load_lands_each_valid_fetch_exactly_once(spark, messy_data, tmp_path):
    landed_df = loads.resume_interrupted_load(spark, messy_data, tmp_path)
    assert_same_rows(
        landed_df.drop("batch_id").toArrow(),
        run_sql(messy_data, load_baseline_sql("points_to_land")),
    )

    batch_ids = [
        batch_id
        for _, batch_id in collect_sorted_rows(
            landed_df.select("fetch_id", "batch_id").distinct()
        )
    ]
    assert (
        len(batch_ids) == 5
        and batch_ids == sorted(batch_ids)
        and batch_ids[0] > 6_000_000_004
    )
    ledger_df = Warehouse.open(spark, tmp_path).ledger()
    assert collect_sorted_rows(
        ledger_df.where("status = 'succeeded'").dropna(subset="fetch_id"), "fetch_id"
    ) == [(fetch_id,) for fetch_id in (1, 3, 5, 8, 9, 10)]
    assert collect_sorted_rows(
        ledger_df.where("error = 'interrupted'"), "fetch_id"
    ) == [(10,)]
