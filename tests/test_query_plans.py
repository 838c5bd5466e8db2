"""Test physical plans: what is scanned, and what is pruned or aggregated before the first shuffle."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.operators import skew
from tallyhouse.plans import estimates, history, loads, quality, reporting, streams
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.store import FACTS, Warehouse
from tests.comparing import UNSCALABLE_OPERATORS, assert_same_rows


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def get_plan_lines(plan) -> list[str]:
        plan(spark, small_data).explain()
        return capsys.readouterr().out.splitlines()

    return get_plan_lines


@pytest.fixture
def large_catalog(spark):
    """Disable automatic broadcast joins, as if every table exceeded the broadcast threshold."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every written DataFrame, since loads and streams do their work in writes."""
    plans = []

    def spy_on(write_method):
        def record_and_write(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return plans


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_unaggregated_shuffles(plan: str) -> list[str]:
    """Return the first exchange above each scan of data points, unless an aggregate comes before it."""
    shuffles, operators_by_depth = [], {}
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        operators_by_depth = {
            level: op for level, op in operators_by_depth.items() if level < depth
        } | {depth: operator}
        if re.search(r"Scan \w+ ?\[[^]]*(ref_period|month_start)", operator):
            pre_aggregate_ops = takewhile(
                lambda op: "Aggregate" not in op, reversed(operators_by_depth.values())
            )
            shuffles += [op for op in pre_aggregate_ops if op.startswith("Exchange")][
                :1
            ]
    return shuffles


def get_pre_shuffle_operators(lines: list[str]) -> list[str]:
    """Return the plan text from each landing table scan up to the next exchange."""
    stages = re.split(r"\bExchange ", "\n".join(lines))
    return [
        stage
        for stage in stages
        if re.search(r"FileScan parquet \[[^]]*ref_period", stage)
    ]


FACT_PLANS = [
    quality.check_rates_in_range,
    quality.check_industries_sum_to_total,
    reporting.unemployment_trend,
    reporting.unemployment_records,
    reporting.region_vs_nation_rates,
    reporting.region_rate_ranking,
    reporting.annual_sector_rollup,
    reporting.industry_growth_ranking,
    reporting.suppression_spells,
    history.withdrawn_points,
]


@pytest.mark.parametrize("plan", FACT_PLANS)
def test_unused_series_and_columns_are_pruned_before_shuffle(plan_of, plan):
    stages = get_pre_shuffle_operators(plan_of(plan))
    assert stages
    for stage in stages:
        assert "LeftSemi" in stage and "partial_max_by" in stage
        assert "release_time" not in stage and "status_code" not in stage


@pytest.mark.parametrize("plan", FACT_PLANS)
def test_large_catalog_is_joined_after_versions_are_deduplicated(
    plan_of, large_catalog, plan
):
    lines = plan_of(plan)
    assert not any("Broadcast" in line for line in lines)
    assert all("partial_max_by" in stage for stage in get_pre_shuffle_operators(lines))


@pytest.mark.parametrize(
    "plan",
    [
        history.revision_report,
        history.value_validity_intervals,
        history.version_history,
    ],
)
def test_history_queries_use_single_shuffle(plan_of, plan):
    assert sum("Exchange hashpartitioning" in line for line in plan_of(plan)) == 1


def test_gap_check_aggregates_month_bitmaps_before_shuffle(plan_of):
    (stage,) = get_pre_shuffle_operators(plan_of(quality.check_monthly_gaps))
    assert "partial_bit_or" in stage and "value" not in stage


def test_fact_lookup_pushes_down_date_filter(spark, small_data, tmp_path, capsys):
    warehouse = Warehouse.open(spark, tmp_path)
    written_facts = warehouse.write_facts(read_table(spark, small_data, "stored_facts"))
    warehouse.adding(written_facts).adding(written_facts).matching(
        FACTS, written_facts.rows.where("value > 500")
    ).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_key", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "plan",
    [
        history.facts_as_of,
        history.vintage_diff,
        estimates.predict_revision_risk,
        streams.stream_revision_alerts,
        streams.stream_rate_consistency,
    ],
)
def test_unaggregated_rows_are_never_shuffled_by_series_or_batch_alone(
    spark, messy_data, large_catalog, written_plans, monkeypatch, plan
):
    expected = plan(spark, messy_data).toArrow()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    result_df = plan(spark, messy_data)
    shuffles = [
        shuffle
        for plan_text in (*written_plans, physical_plan(result_df))
        for shuffle in find_unaggregated_shuffles(plan_text)
    ]
    assert any("_route" in shuffle for shuffle in shuffles)
    assert not [
        shuffle
        for shuffle in shuffles
        if re.search(r"hashpartitioning\((vector|batch)_id#\d+L, \d+\)", shuffle)
    ]
    assert_same_rows(result_df.toArrow(), expected)


@pytest.mark.parametrize(
    "plan",
    [
        quality.run_quality_checks,
        quality.check_violation_samples,
        quality.geography_publish_verdict,
    ],
)
def test_quality_checks_share_single_history_scan(
    spark, small_data, written_plans, plan
):
    result_plan = physical_plan(plan(spark, small_data))
    assert (
        sum(
            len(re.findall(r"FileScan parquet \[[^]]*ref_period", plan_text))
            for plan_text in (*written_plans, result_plan)
        )
        == 1
    )


@pytest.mark.parametrize("plan", [loads.load_late_responses, loads.retract_batches])
def test_write_plans_contain_no_unscalable_operators(
    spark, messy_data, written_plans, plan
):
    plan(spark, messy_data)
    assert len(written_plans) > 10
    assert not [
        operator
        for plan_text in written_plans
        for operator in UNSCALABLE_OPERATORS
        if operator in plan_text
    ]
