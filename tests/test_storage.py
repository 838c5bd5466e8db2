"""Tests for commits, upserts and scratch space."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tallyhouse.frames import records_to_df
from tallyhouse.schemas import BIGINT, STRING, optional_fields, required_fields
from tallyhouse.session import run_concurrently
from tallyhouse.storage import commits
from tallyhouse.storage.commits import ConcurrentCommitError, Snapshot, Table
from tallyhouse.storage.scratch import materialize, scratch_path, work_folder
from tests.builders import collect_sorted_rows

SCHEMA = StructType(required_fields(id=BIGINT) + optional_fields(text=STRING))
APPEND_TABLE = Table("notes", SCHEMA, ("id",))
UPSERT_TABLE = Table("states", SCHEMA, ("id",), upserted=True)
PARTITIONED_TABLE = Table(
    "by_fours", SCHEMA, ("id",), upserted=True, partition="id DIV 4"
)


def part(snapshot, table, text_by_id):
    records = [SimpleNamespace(id=key, text=text) for key, text in text_by_id.items()]
    return snapshot.write(table, records_to_df(snapshot.spark, records, SCHEMA))


def test_commits_are_atomic(spark, tmp_path):
    empty = Snapshot.open(spark, tmp_path)
    staged = empty.adding(
        part(empty, APPEND_TABLE, {1: "a"}), part(empty, UPSERT_TABLE, {1: "b"})
    )
    assert Snapshot.open(spark, tmp_path).is_empty(APPEND_TABLE)

    staged.commit(progress=5)
    committed = Snapshot.open(spark, tmp_path)
    assert (
        collect_sorted_rows(committed.read(APPEND_TABLE)),
        collect_sorted_rows(committed.read(UPSERT_TABLE)),
    ) == ([(1, "a")], [(1, "b")])
    assert committed.marks == {"progress": 5}


def test_time_travel_reads_earlier_version(spark, tmp_path):
    snapshot = Snapshot.open(spark, tmp_path)
    for text in ("old", "new"):
        snapshot = snapshot.replacing(part(snapshot, APPEND_TABLE, {1: text})).commit()
    assert collect_sorted_rows(Snapshot.open(spark, tmp_path).read(APPEND_TABLE)) == [
        (1, "new")
    ]
    assert collect_sorted_rows(
        Snapshot.open(spark, tmp_path, version=1).read(APPEND_TABLE)
    ) == [(1, "old")]


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Snapshot.open(spark, tmp_path)
    second_writer = Snapshot.open(spark, tmp_path)
    first_writer.adding(part(first_writer, APPEND_TABLE, {1: "first"})).commit()
    with pytest.raises(ConcurrentCommitError):
        second_writer.adding(part(second_writer, APPEND_TABLE, {1: "second"})).commit()
    assert collect_sorted_rows(Snapshot.open(spark, tmp_path).read(APPEND_TABLE)) == [
        (1, "first")
    ]


@pytest.mark.parametrize(
    ("table", "merge_factor"),
    [
        (UPSERT_TABLE, 0),
        (PARTITIONED_TABLE, 0),
        (PARTITIONED_TABLE, commits.MERGE_FACTOR),
    ],
)
def test_upserts_and_compaction_keep_latest_value_per_key(
    spark, tmp_path, monkeypatch, table, merge_factor
):
    monkeypatch.setattr(commits, "MERGE_FACTOR", merge_factor)
    monkeypatch.setattr(commits, "MAX_PARTS", 3)
    rng, snapshot, expected = random.Random(5), Snapshot.open(spark, tmp_path), {}
    for step in range(7):
        updates = {
            key: rng.choice([None, f"step {step}"]) for key in rng.sample(range(12), 5)
        }
        expected |= updates
        snapshot = (
            snapshot.adding(part(snapshot, table, updates)).compacting(table).commit()
        )
        assert len(snapshot.parts[table.name]) <= (9 if table.partition else 3)
        assert collect_sorted_rows(snapshot.read(table)) == sorted(expected.items())
        expected_matches = [
            (key, expected[key]) for key in range(3, 10, 2) if key in expected
        ]
        assert (
            collect_sorted_rows(snapshot.matching(table, spark.range(3, 10, 2)))
            == expected_matches
        )


def test_rewrite_deletes_keys_and_preserves_unaffected_partitions(spark, tmp_path):
    empty = Snapshot.open(spark, tmp_path)
    snapshot = empty.adding(
        part(empty, PARTITIONED_TABLE, {1: "a", 5: "b", 6: "c", 9: "d"})
    )
    keys_df = spark.range(6, 10)
    replacement_df = spark.range(7, 8).selectExpr("id", "'e' AS text")
    rewritten = snapshot.rewriting(PARTITIONED_TABLE, keys_df, replacement_df)
    assert collect_sorted_rows(rewritten.read(PARTITIONED_TABLE)) == [
        (1, "a"),
        (5, "b"),
        (7, "e"),
    ]
    assert set(rewritten.parts[PARTITIONED_TABLE.name]) & set(
        snapshot.parts[PARTITIONED_TABLE.name]
    ) == {snapshot.parts[PARTITIONED_TABLE.name][0]}


def test_compaction_skips_large_and_external_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "MAX_PARTS", 2)
    snapshot = Snapshot.open(spark, tmp_path / "tables")
    large_part = snapshot.write(
        UPSERT_TABLE, spark.range(20_000).selectExpr("id", "md5(string(id)) AS text")
    )
    spark.range(1).selectExpr("id", "'elsewhere' AS text").write.parquet(
        str(tmp_path / "elsewhere")
    )
    external_part = snapshot.adopt(APPEND_TABLE, tmp_path / "elsewhere")
    snapshot = snapshot.adding(large_part, external_part)
    for key in (1, 2):
        snapshot = snapshot.adding(
            part(snapshot, UPSERT_TABLE, {key: "new"}),
            part(snapshot, APPEND_TABLE, {key: "new"}),
        )

    snapshot = snapshot.compacting(UPSERT_TABLE, APPEND_TABLE)
    assert [(paths[0], len(paths)) for paths in snapshot.parts.values()] == [
        (*large_part.paths, 2),
        (*external_part.paths, 2),
    ]
    assert collect_sorted_rows(
        snapshot.read(UPSERT_TABLE).where("text = 'new'"), "id"
    ) == [(1,), (2,)]
    assert (
        snapshot.read(UPSERT_TABLE).count(),
        snapshot.read(APPEND_TABLE).count(),
    ) == (20_000, 3)


def test_work_folder_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3), "kept")
    paths_before = set(checkpoint_dir.iterdir())
    with work_folder(spark):
        (temp_df,) = run_concurrently(
            spark, lambda: materialize(retained_df, "passing")
        )
        assert temp_df.count() == 3
        assert list(checkpoint_dir.glob("work-*/passing-*"))
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=sc), "any")
