"""Streams that get their rows in pieces, are stopped in between and have to replay a micro-batch."""

import os
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.domain import LABOUR_FORCE, UNEMPLOYMENT
from tallyhouse.plans import streams
from tallyhouse.plans.definitions import load_plan_sql
from tallyhouse.sources.tables import stream_table, table_path
from tallyhouse.storage import commits
from tallyhouse.streaming import current_facts
from tallyhouse.warehouse.store import LANDING, Warehouse
from tests import messy
from tests.builders import (
    landed,
    month,
    collect_sorted_rows,
    series,
    write_file,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql


class IncrementalFileSource:
    """A data folder in which one table grows file by file."""

    def __init__(self, folder: Path, name: str, catalog: list[dict]):
        self.name = name
        self.files = Path(table_path(str(folder), name))
        self.files.mkdir(parents=True)
        self.data_dir = write_tables(folder, series_catalog=catalog)

    def deliver(self, rows: list[dict]) -> str:
        """Add a file that is dated a year before the last one, as a restored copy might be."""
        number = len(list(self.files.iterdir()))
        hidden = self.files / ".arriving"
        dated = datetime(2025 - number, 1, 1).timestamp()
        write_file(hidden, self.name, rows)
        os.utime(hidden, (dated, dated))
        hidden.rename(self.files / f"{number}.parquet")
        return self.data_dir


@pytest.fixture(scope="module")
def tables():
    return messy.tables()


def run_with_injected_crash(
    spark, plan, feed, pieces, folder, monkeypatch, commits_before_crash=1
):
    """Restart the plan for each piece. On the second it dies after committing, before Spark notes that."""
    commit, done = commits.Snapshot.commit, []

    def commit_and_die(self, **marks):
        done.append(commit(self, **marks))
        if len(done) == commits_before_crash:
            raise OSError("power cut")
        return done[-1]

    first, second, *rest = pieces
    plan(spark, feed.deliver(first), folder)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(commits.Snapshot, "commit", commit_and_die)
        plan(spark, feed.deliver(second), folder)
    for piece in rest:
        result = plan(spark, feed.deliver(piece), folder)
    assert_same_rows(
        result.toArrow(), run_sql(feed.data_dir, load_plan_sql(plan.__name__))
    )
    return result


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_current_facts,
        streams.stream_release_day_counts,
        streams.stream_rate_consistency,
    ],
)
def test_rows_may_come_in_any_order_and_again(
    spark, tables, tmp_path, monkeypatch, plan
):
    monkeypatch.setattr(commits, "MAX_PARTS", 2)
    rows = random.Random(6).sample(tables["observations"], len(tables["observations"]))
    feed = IncrementalFileSource(
        tmp_path / "data", "observations", tables["series_catalog"]
    )
    pieces = [rows[0::3], rows[1::3], rows[2::3] + rows[:500]]
    assert run_with_injected_crash(
        spark, plan, feed, pieces, tmp_path / "out", monkeypatch
    ).count()


def test_alerts_are_neither_lost_nor_repeated(spark, tables, tmp_path, monkeypatch):
    rows = tables["observations"]
    ids = sorted({row["batch_id"] for row in rows})
    first, second, third = (
        [row for row in rows if row["batch_id"] in it]
        for it in (ids[:9], ids[9:10], ids[10:])
    )
    feed = IncrementalFileSource(
        tmp_path / "data", "observations", tables["series_catalog"]
    )
    pieces = [first, second + first[::2], third + second + first[::5]]
    assert run_with_injected_crash(
        spark,
        streams.stream_revision_alerts,
        feed,
        pieces,
        tmp_path / "out",
        monkeypatch,
    ).count()


def test_a_replayed_fetch_makes_no_second_batch(spark, tables, tmp_path, monkeypatch):
    rows = tables["api_responses"]
    pieces = [[row for row in rows if row["fetch_id"] <= last] for last in (3, 6, 11)]
    feed = IncrementalFileSource(
        tmp_path / "data", "api_responses", tables["series_catalog"]
    )
    ledger = run_with_injected_crash(
        spark,
        streams.stream_load_responses,
        feed,
        pieces,
        tmp_path / "out",
        monkeypatch,
        2,
    )
    landed_rows = Warehouse.open(spark, tmp_path / "out").read(LANDING).count()
    assert landed_rows == ledger.groupBy().sum("rows_landed").first()[0]


def test_a_violation_appears_with_its_last_operand_and_may_be_withdrawn(
    spark, tmp_path
):
    catalog = [series(1, LABOUR_FORCE), series(2, UNEMPLOYMENT), series(3), series(4)]
    feed = IncrementalFileSource(tmp_path / "data", "observations", catalog)

    def violating_rates(*rows) -> list[tuple]:
        return collect_sorted_rows(
            streams.stream_rate_consistency(
                spark, feed.deliver(list(rows)), tmp_path / "out"
            ),
            "rate",
        )

    assert (
        violating_rates(landed(1, 3, month(1), 5.0), landed(1, 1, month(1), 200.0))
        == []
    )
    assert violating_rates(
        landed(1, 2, month(1), 20.0), landed(2, 3, month(1), 10.0)
    ) == [(5.0,)]
    assert violating_rates(landed(1, 4, month(1), 10.0)) == []


def test_a_running_stream_takes_a_late_row_without_undoing_a_newer_one(
    spark, table, tmp_path
):
    feed = IncrementalFileSource(tmp_path / "data", "observations", [])
    folder = tmp_path / "out"
    landed_rows = stream_table(spark, feed.data_dir, "observations")
    query = current_facts.start(
        landed_rows, table("series_catalog", [series(1)]), folder, "100 milliseconds"
    )

    def fact_after(row: dict) -> list[tuple]:
        feed.deliver([row])
        # The first wait may end with a listing that began before the file came.
        for _ in range(2):
            query.processAllAvailable()
        facts = commits.Snapshot.open(spark, folder).read(current_facts.CURRENT_FACTS)
        return collect_sorted_rows(facts, "batch_id", "value", "first_loaded_batch")

    try:
        assert fact_after(landed(5, 1, month(1), None)) == [(5, None, 5)]
        assert fact_after(landed(2, 1, month(1), 7.0)) == [(5, None, 2)]
    finally:
        query.stop()
