"""Tests that task sizes and shuffle volume stay small as tables grow. All data is synthetic."""

from collections.abc import Callable
from shutil import copytree
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas, sizing
from tallyhouse.operators import ranges
from tallyhouse.operators.versions import build_change_log
from tallyhouse.plans import loads
from tallyhouse.sources import tables
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.warehouse.build import build
from tallyhouse.warehouse.listing import commit_catalog
from tallyhouse.warehouse.load import backfill
from tallyhouse.warehouse.retraction import retract, retraction_effects
from tallyhouse.warehouse.store import FACTS, Warehouse
from tallyhouse.warehouse.validation import ConstraintError, validate_constraints
from tests.builders import landed, month, collect_sorted_rows, series, write_tables

SERIES, MONTHS = 100, 60
POINTS = SERIES * MONTHS


@pytest.fixture
def unaided(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    """Batch 1 lands every point, and batch 2 revises the oldest month of one series and the newest of another."""
    rows = [
        landed(1, vector_id, month(-offset), 5.0)
        for vector_id in range(SERIES)
        for offset in range(MONTHS)
    ]
    revisions = [landed(2, 0, month(1 - MONTHS), 6.0), landed(2, 1, month(0), 7.0)]
    catalog = [
        series(vector_id, geography=f"Region {vector_id}")
        for vector_id in range(SERIES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        observations=rows + revisions,
        series_catalog=catalog,
    )


@pytest.fixture(scope="module")
def built(spark, history, tmp_path_factory) -> Warehouse:
    empty_warehouse = Warehouse.open(spark, tmp_path_factory.mktemp("built"))
    return build(
        empty_warehouse,
        table_path(history, "observations"),
        read_table(spark, history, "series_catalog"),
    )


@pytest.fixture
def warehouse(unaided, built, tmp_path) -> Warehouse:
    return Warehouse.open(
        unaided,
        copytree(built.folder.uri().removeprefix("file:"), tmp_path / "warehouse"),
    )


@pytest.fixture
def short_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)


def count_shuffled_records(spark: SparkSession, action: Callable[[], object]) -> int:
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@pytest.mark.parametrize("count", [8_000, 32_000])
def test_rows_per_task_stay_bounded_as_table_grows(
    unaided, short_tasks, tmp_path, count
):
    path = str(tmp_path / "rows")
    unaided.range(0, count, 1, count // 500).selectExpr(
        "id AS vector_id"
    ).write.parquet(path)
    unaided.conf.set("spark.sql.adaptive.enabled", "false")
    original_conf = unaided.conf.getAll
    session = sizing.get_sized_session(unaided, path, schemas.OBSERVATIONS)
    source_df = session.read.parquet(path)
    for df in (source_df, source_df.distinct()):
        partition_sizes = (
            df.select(F.spark_partition_id().alias("task")).toPandas().value_counts()
        )
        assert (
            partition_sizes.sum() == count
            and partition_sizes.max() <= 1.5 * sizing.ROWS_PER_TASK
        )
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert unaided.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("limit", "inside"), [(2, [(1, 2), (1, 3), (1, 4), (2, 9)]), (1, None)]
)
def test_split_by_range_preserves_all_rows(spark, monkeypatch, limit, inside):
    monkeypatch.setattr(ranges, "MAX_BROADCAST_ROWS", limit)
    df = spark.sql(
        "VALUES (NULL, 3), (1, NULL), (1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 9), (3, 3), (3, 3)"
    )
    in_range_df, rest_df = ranges.split_by_range(
        df, spark.sql("VALUES (1, 2), (1, 4), (1, 4), (2, 9)"), "col1", "col2"
    )
    assert collect_sorted_rows(in_range_df) == (inside or collect_sorted_rows(df))
    assert collect_sorted_rows(in_range_df.union(rest_df)) == collect_sorted_rows(df)


def test_change_log_is_partitioned_by_series_and_year(unaided, history):
    unaided.conf.set("spark.sql.adaptive.enabled", "false")
    change_log = build_change_log(read_table(unaided, history, "observations"))
    assignments = set(
        collect_sorted_rows(
            change_log.selectExpr(
                "vector_id", "date_key DIV 100", "spark_partition_id()"
            )
        )
    )
    assert (
        len(assignments) == POINTS // 12
        and len({partition_id for *_, partition_id in assignments}) > 1
    )


def test_retraction_shuffles_only_facts_in_affected_months(unaided, warehouse):
    batches_df = unaided.range(2, 3).toDF("batch_id")
    actual = []

    def run_retraction():
        effects_df = retraction_effects(retract(warehouse, batches_df), batches_df)
        actual.extend(collect_sorted_rows(effects_df, "date_key", "old_value", "value"))

    assert 0 < count_shuffled_records(unaided, run_retraction) < POINTS / 10
    assert actual == [(202001, 6.0, 5.0), (202412, 7.0, 5.0)]


def test_new_series_is_backfilled_and_read_without_shuffling_existing_series(
    unaided, history, tmp_path
):
    catalog = read_table(unaided, history, "series_catalog")
    empty_warehouse = Warehouse.open(unaided, tmp_path)
    initial_catalog = catalog.where("vector_id > 0")
    updated = commit_catalog(
        build(empty_warehouse, table_path(history, "observations"), initial_catalog),
        catalog,
    )
    assert (
        0 < count_shuffled_records(unaided, lambda: backfill(updated, 3)) < POINTS / 3
    )
    facts_df = Warehouse.open(unaided, tmp_path).read(FACTS)
    assert count_shuffled_records(unaided, facts_df.collect) < POINTS / 10
    assert collect_sorted_rows(facts_df.groupBy("value").count()) == [
        (5.0, POINTS - 2),
        (6.0, 1),
        (7.0, 1),
    ]


def test_fact_validation_does_not_shuffle_every_row(unaided, warehouse):
    facts_df = warehouse.read(FACTS)
    valid_part = warehouse.write(FACTS, facts_df)
    assert (
        0
        < count_shuffled_records(
            unaided, lambda: validate_constraints(warehouse, [valid_part])
        )
        < POINTS / 2
    )
    with pytest.raises(
        ConstraintError, match="^facts repeats values of date_key, vector_id$"
    ):
        validate_constraints(
            warehouse,
            [warehouse.write(FACTS, facts_df.union(facts_df.where("value = 7")))],
        )
