"""Tests for the star schema build, constraint validation and job idempotency."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import DIMENSIONS, GEOGRAPHY, INDUSTRY
from tallyhouse.plans import history, star
from tallyhouse.plans.definitions import load_plan_sql, load_baseline_sql
from tallyhouse.sources.tables import read_members
from tallyhouse.warehouse.store import CALENDAR, FACTS, MEMBERS, REVISIONS, Warehouse
from tallyhouse.warehouse.validation import ConstraintError, validate_constraints
from tests.builders import landed, month, collect_sorted_rows, series
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def built(spark, messy_data, tmp_path_factory) -> Warehouse:
    folder = tmp_path_factory.mktemp("built")
    star.build_warehouse(spark, messy_data, folder)
    return Warehouse.open(spark, folder)


def test_build_commits_facts_revisions_and_calendar_atomically(built, messy_data):
    facts_df = built.read(FACTS)
    for dimension, members_df in built.members().items():
        facts_df = facts_df.join(members_df, dimension.key)
    expected = run_sql(messy_data, load_baseline_sql("facts_by_name"))
    assert built.version == 1
    assert_same_rows(facts_df.select(*expected.schema.names).toArrow(), expected)
    assert_same_rows(
        built.read(REVISIONS).toArrow(),
        run_sql(messy_data, load_plan_sql("revision_log")),
    )
    assert_same_rows(
        built.read(CALENDAR).toArrow(),
        run_sql(messy_data, load_plan_sql("month_calendar")),
    )


def test_build_preserves_surrogate_keys_and_assigns_higher_keys_to_new_members(
    spark, built, messy_data
):
    for dimension, existing_df in read_members(spark, messy_data).items():
        existing, members = collect_sorted_rows(existing_df), collect_sorted_rows(
            built.members()[dimension]
        )
        assert members[: len(existing)] == existing
        assert len({key for key, *_ in members}) == len(members) > len(existing)


def test_build_fails_if_warehouse_exists(spark, built, messy_data):
    with pytest.raises(ValueError, match="already"):
        star.build_warehouse(spark, messy_data, built.folder.uri())


@pytest.mark.parametrize(
    ("table", "spoilt", "complaint"),
    [
        (FACTS, {"date_key": "202401"}, "facts repeats values of date_key, vector_id"),
        (
            FACTS,
            {"first_loaded_batch": "BIGINT(NULL)"},
            "facts has nulls in required columns",
        ),
        (
            FACTS,
            {"industry_key": "-1L"},
            "dim_industry lacks values that facts have as industry_key",
        ),
        (
            FACTS,
            {"date_key": "date_key + 5000"},
            "dim_date lacks values that facts have as date_key",
        ),
        (
            MEMBERS[GEOGRAPHY],
            {"geography_key": "-geography_key"},
            "dim_geography repeats values of geography_name",
        ),
    ],
)
def test_validation_reports_violated_constraint(built, table, spoilt, complaint):
    part = built.write(
        table,
        built.read(table).withColumns(
            {name: F.expr(expr) for name, expr in spoilt.items()}
        ),
    )
    with pytest.raises(ConstraintError, match=f"^{complaint}$"):
        validate_constraints(built.adding(part), [part])


def test_merge_logs_updates_and_is_idempotent(spark, messy_data, tmp_path):
    first_run_df = star.merge_into_stored_facts(spark, messy_data, tmp_path)
    before = Warehouse.open(spark, tmp_path, version=1)
    after = Warehouse.open(spark, tmp_path)
    old_values_df = before.read(FACTS).select(
        "vector_id", "date_key", F.col("value").alias("old_value")
    )
    updates_df = first_run_df.where("action = 'updated'").join(
        old_values_df, ["vector_id", "date_key"]
    )
    revisions = collect_sorted_rows(
        after.read(REVISIONS), "vector_id", "date_key", "old_value", "new_value"
    )
    assert revisions and revisions == collect_sorted_rows(
        updates_df, "vector_id", "date_key", "old_value", "value"
    )

    assert all(
        collect_sorted_rows(after.members()[dim]) == collect_sorted_rows(df)
        for dim, df in read_members(spark, messy_data).items()
    )
    inserts_df = first_run_df.where("action = 'inserted'").select(
        "vector_id", "date_key"
    )
    joined_df = (
        after.facts()
        .labelled()
        .join(after.read(CALENDAR), "month_start")
        .join(inserts_df, inserts_df.columns)
    )
    assert joined_df.count() == inserts_df.count() > 0

    second_run_df = star.merge_into_stored_facts(spark, messy_data, tmp_path)
    assert_same_rows(
        second_run_df.toArrow(),
        first_run_df.withColumn("action", F.lit("kept")).toArrow(),
    )
    assert Warehouse.open(spark, tmp_path).version == after.version


def test_backfill_adds_only_fully_labelled_series_to_star_schema(
    spark, data_folder, tmp_path
):
    entries = [
        {"vector_id": key, "geography": name, "indicator": "Employment"}
        for key, name in ((2, "New"), (3, None))
    ]
    data_dir = data_folder(
        series_catalog=[series(1)],
        observations=[
            landed(batch_id, key, month(key), batch_id / 2)
            for batch_id in (1, 2)
            for key in (1, 2, 3)
        ],
        catalog_configs=[
            {"config_id": 7, "labour_force": {"table_id": "T1", "series": entries}}
        ],
    )
    star.build_warehouse(spark, data_dir, tmp_path)
    backfilled_df = star.backfill_newly_catalogued(spark, data_dir, tmp_path)
    assert collect_sorted_rows(
        backfilled_df, "vector_id", "config_id", "value", "first_loaded_batch"
    ) == [(2, 7, 1, 3), (3, 7, 1, 3)]
    warehouse = Warehouse.open(spark, tmp_path)
    assert collect_sorted_rows(
        warehouse.facts().labelled(), "vector_id", "geography"
    ) == [(1, "Eastmark"), (2, "New")]
    assert collect_sorted_rows(warehouse.read(REVISIONS), "vector_id") == [(1,)]


@pytest.mark.parametrize(
    "job", [star.backfill_newly_catalogued, history.revision_log, star.month_calendar]
)
def test_job_is_idempotent(spark, messy_data, tmp_path, job):
    first_result = job(spark, messy_data, tmp_path).toArrow()
    assert first_result.num_rows
    assert_same_rows(job(spark, messy_data, tmp_path).toArrow(), first_result)


def test_incremental_run_extends_calendar_without_gaps(spark, data_folder, tmp_path):
    for period in (month(11, 2024), month(2).replace(day=28)):
        calendar_df = star.month_calendar(
            spark, data_folder(observations=[landed(1, 1, period, 1.0)]), tmp_path
        )
    assert collect_sorted_rows(calendar_df, "date_key", "quarter", "month_name") == [
        (202411, 4, "November"),
        (202412, 4, "December"),
        (202501, 1, "January"),
        (202502, 1, "February"),
    ]


def test_dimension_load_inserts_new_members_once_and_skips_conflicts(
    spark, messy_data, tmp_path
):
    first_run_df = star.load_dimension_members(spark, messy_data, tmp_path)
    industries_df = first_run_df.where("dimension = 'industry'").withColumn(
        "above", F.col("member_key") > 8
    )
    assert collect_sorted_rows(
        industries_df, "member_name", "state", "above", "naics_code", "sector"
    ) == [
        ("Fishing, farming", "kept", False, "0", None),
        ("Total, all industries", "kept", False, None, None),
        ("Trade", "conflict", None, None, None),
        ("zoo keeping", "added", True, "4", None),
        ("Éducation", "conflict", None, None, None),
    ]
    stored_members = Warehouse.open(spark, tmp_path).members()
    assert stored_members[INDUSTRY].count() == 3
    for dimension in DIMENSIONS:
        keys = collect_sorted_rows(
            first_run_df.where(F.col("dimension") == dimension.label).dropna(
                subset="member_key"
            ),
            "member_key",
        )
        assert keys == sorted(
            set(collect_sorted_rows(stored_members[dimension], dimension.key))
        )

    second_run_df = star.load_dimension_members(spark, messy_data, tmp_path)
    assert collect_sorted_rows(second_run_df) == collect_sorted_rows(
        first_run_df.replace("added", "kept", "state")
    )
