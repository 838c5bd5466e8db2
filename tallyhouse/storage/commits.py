"""Parquet tables with atomic multi-table commits.

A write adds a new directory of files, a *part*, to each partition it has rows for. Existing parts are immutable.
A commit is a small, versioned manifest that lists the parts of every table, and readers see only committed parts.
A failed job therefore exposes no partial writes, and readers keep a consistent snapshot while a load is running.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from io import BytesIO
from itertools import groupby, zip_longest
from typing import Self
from uuid import uuid4

from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import records_to_arrow, create_empty_df, union_by_name
from tallyhouse.operators.ranges import split_by_range
from tallyhouse.storage.files import PARQUET_CODEC, Folder
from tallyhouse.storage.scratch import materialize

COMMITS_DIR = "_commits"
# When a partition exceeds MAX_PARTS, its newest parts are compacted, stopping at the first part that is more than
# MERGE_FACTOR times their combined size. Upserts are also compacted into their partition's base part as soon as
# it is at most MERGE_FACTOR times their combined size.
MAX_PARTS = 12
MERGE_FACTOR = 4
PARTITION_FOLDER = "partition"


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed since this snapshot was opened."""


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table.

    In an ``upserted`` table, a row replaces the row with the same ``key`` in earlier parts, and files are
    sorted by the first key column to enable data skipping on lookups. ``partition`` is a low-cardinality integer
    SQL expression over the key, such as a year. Partitions are read and rewritten independently.
    ``series`` names another key column. Joins against a set of keys shuffle only the rows that fall within
    the range of those keys for each series.
    """

    name: str
    layout: StructType
    key: tuple[str, ...]
    upserted: bool = False
    partition: str | None = None
    series: str | None = None


@dataclass(frozen=True)
class Part:
    """Data files written for a table, invisible to readers until committed."""

    table: Table
    paths: Sequence[str]
    rows: DataFrame


@dataclass(frozen=True)
class Snapshot:
    """The tables in a directory as of one commit, or an uncommitted draft of the next version.

    ``marks`` holds integer metadata committed with the tables, such as a job's high-water mark.
    """

    spark: SparkSession
    folder: Folder
    version: int = 0
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str, version: int | None = None) -> Self:
        """Open the given version, or the latest by default. All tables are empty before the first commit."""
        folder = Folder(spark, path)
        if version is None:
            version = int(
                (folder.last_name(f"{COMMITS_DIR}/*.json") or "0").removesuffix(".json")
            )
        manifest = (
            json.loads(folder.read_text(_commit_file(version))) if version else {}
        )
        return cls(spark, folder, version, **manifest)

    def read(self, table: Table) -> DataFrame:
        """Read a table, merging any upserts into their partition's base part. Other partitions are scanned directly."""
        return self._read(table, self.parts.get(table.name, ()))

    def resolved(self, table: Table, *columns: str) -> DataFrame:
        """Read columns for repeated use. Any upserts are merged once and the result is materialized in scratch space."""
        df = self.read(table).select(*columns)
        layers = _group_into_layers(
            _group_by_partition(table, self.parts.get(table.name, ())).values()
        )
        return (
            materialize(df, f"resolved-{table.name}")
            if table.upserted and len(layers) > 1
            else df
        )

    def has_parts(self, table: Table) -> bool:
        """Return whether a table has any parts, even empty ones. Does not trigger a Spark job."""
        return bool(self.parts.get(table.name))

    def is_empty(self, table: Table) -> bool:
        """Return whether a table has no rows. Partitioned tables need no scan, since partitions are never empty."""
        if table.partition or not self.has_parts(table):
            return not self.has_parts(table)
        return self._scan(table, self.parts[table.name]).isEmpty()

    def matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Look up the rows of an upserted table whose key is in ``keys_df``.

        Unrelated partitions are pruned, and the scan skips rows that sort before the smallest requested key.
        """
        paths = self._paths_holding(table, keys_df)
        if not paths:
            return create_empty_df(self.spark, table.layout)
        # Use only a lower bound: Spark would merge two subqueries into one that cannot be pushed down to the scan.
        lower_bound_filter = (
            F.col(table.key[0]) >= keys_df.agg(F.min(table.key[0])).scalar()
        )
        layers = _group_into_layers(_group_by_partition(table, paths).values())
        in_range_df, _ = _split_by_keys(
            table, self._numbered(table, layers).where(lower_bound_filter), keys_df
        )
        matched_df = in_range_df.join(keys_df, list(table.key), "left_semi")
        return (
            _deduplicate_by_key(matched_df, table)
            if len(layers) > 1
            else matched_df.drop("_layer")
        )

    def write(self, table: Table, rows: DataFrame) -> Part:
        """Write rows as a new part in each partition they belong to."""
        path = self._new_path(table)
        rows = rows.selectExpr(*table.layout.names)
        if table.partition:
            with_partition_df = rows.withColumn(
                PARTITION_FOLDER, F.expr(table.partition)
            )
            output_df = with_partition_df.sortWithinPartitions(
                PARTITION_FOLDER, table.key[0]
            )
            output_df.write.partitionBy(PARTITION_FOLDER).parquet(
                self.folder.uri(path), compression=PARQUET_CODEC
            )
            paths = [
                f"{path}/{name}"
                for name in self.folder.names(f"{path}/{PARTITION_FOLDER}=*")
            ]
        else:
            output_df = (
                rows.sortWithinPartitions(table.key[0]) if table.upserted else rows
            )
            output_df.write.parquet(self.folder.uri(path), compression=PARQUET_CODEC)
            paths = [path]
        return Part(table, paths, self._scan(table, paths))

    def write_records(self, table: Table, records: Iterable[object]) -> Part:
        """Write a few job metadata records as a new part from the driver. Works even if no executor is available."""
        path, buffer = self._new_path(table), BytesIO()
        parquet.write_table(records_to_arrow(records, table.layout), buffer)
        self.folder.write_bytes(f"{path}/records.parquet", buffer.getvalue())
        return Part(table, [path], self._scan(table, [path]))

    def adopt(self, table: Table, path: str) -> Part:
        """Reference external Parquet files as a part without copying them. The files must never change."""
        uri = Folder(self.spark, path).uri()
        return Part(table, [uri], self._scan(table, [uri]))

    def adding(self, *parts: Part) -> Self:
        """Return a draft with each part appended to its table."""
        updated_parts = {
            part.table.name: [*self.parts.get(part.table.name, ()), *part.paths]
            for part in parts
        }
        return replace(self, parts={**self.parts, **updated_parts})

    def replacing(self, *parts: Part) -> Self:
        """Return a draft in which each part overwrites its entire table."""
        return self.emptying(*(part.table for part in parts)).adding(*parts)

    def emptying(self, *tables: Table) -> Self:
        """Return a draft with the given tables truncated."""
        return replace(
            self, parts={**self.parts, **{table.name: [] for table in tables}}
        )

    def inserting(self, table: Table, rows: DataFrame) -> Self:
        """Return a draft that inserts only rows with new keys, making reruns idempotent."""
        return self.adding(
            self.write(table, rows.join(self.read(table), list(table.key), "left_anti"))
        )

    def rewriting(self, table: Table, keys_df: DataFrame, rows: DataFrame) -> Self:
        """Return a draft that deletes the given keys and inserts ``rows``. Only the keys' partitions are rewritten."""
        paths = self._paths_holding(table, keys_df)
        unchanged_df = _without(table, self._read(table, paths), keys_df)
        return self._exchanging(
            paths, self.write(table, union_by_name([unchanged_df, rows]))
        )

    def compacting(self, *tables: Table) -> Self:
        """Return a draft that compacts partitions with too many parts or oversized upserts. The data is unchanged."""
        draft = self
        for table in tables:
            partitions = _group_by_partition(
                table, self.parts.get(table.name, ())
            ).values()
            if to_compact := [
                path
                for paths in partitions
                for path in self._due_for_merging(table, paths)
            ]:
                draft = draft._exchanging(
                    to_compact, self.write(table, self._read(table, to_compact))
                )
        return draft

    def commit(self, **marks: int) -> Self:
        """Atomically commit this draft, making it visible to readers."""
        committed = replace(
            self, version=self.version + 1, marks={**self.marks, **marks}
        )
        manifest = json.dumps(
            {"parts": committed.parts, "marks": committed.marks}, indent=2
        )
        if not self.folder.claim(_commit_file(committed.version), manifest):
            raise ConcurrentCommitError(
                f"{self.folder.uri()} already has a commit {committed.version}"
            )
        return committed

    def _new_path(self, table: Table) -> str:
        return f"{table.name}/{self.version + 1:06d}-{uuid4().hex[:12]}"

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, table.layout)
        # An external part may contain partition directories, which Spark must read separately from other paths.
        return union_by_name(
            self.spark.read.schema(table.layout).parquet(
                *map(self.folder.uri, path_group)
            )
            for _, path_group in groupby(
                paths, lambda path: _is_external_part(table, path)
            )
        )

    def _numbered(self, table: Table, layers: Sequence[Sequence[str]]) -> DataFrame:
        return union_by_name(
            self._scan(table, paths).withColumn("_layer", F.lit(n))
            for n, paths in enumerate(layers)
        )

    def _read(self, table: Table, paths: Sequence[str]) -> DataFrame:
        partitions = _group_by_partition(table, paths).values()
        multi_part_partitions = [parts for parts in partitions if len(parts) > 1]
        if not (table.upserted and multi_part_partitions):
            return self._scan(table, paths)
        base_layer, *upsert_layers = _group_into_layers(multi_part_partitions)
        upserts_df = self._numbered(table, upsert_layers)
        unchanged_df = _without(
            table, self._scan(table, base_layer), upserts_df.select(*table.key)
        )
        base_only_df = self._scan(
            table, [parts[0] for parts in partitions if len(parts) == 1]
        )
        return union_by_name(
            [
                base_only_df,
                unchanged_df,
                (
                    _deduplicate_by_key(upserts_df, table)
                    if len(upsert_layers) > 1
                    else upserts_df.drop("_layer")
                ),
            ]
        )

    def _paths_holding(self, table: Table, keys_df: DataFrame) -> Sequence[str]:
        """Return the part paths of the partitions that the given keys belong to."""
        paths = self.parts.get(table.name, ())
        if not (table.partition and paths):
            return paths
        target_partitions = {
            f"{PARTITION_FOLDER}={row[0]}"
            for row in keys_df.selectExpr(table.partition).distinct().collect()
        }
        return [
            path
            for name, parts in _group_by_partition(table, paths).items()
            if name in target_partitions
            for path in parts
        ]

    def _exchanging(self, paths: Sequence[str], part: Part) -> Self:
        retained_paths = [
            path for path in self.parts.get(part.table.name, ()) if path not in paths
        ]
        return replace(
            self, parts={**self.parts, part.table.name: [*retained_paths, *part.paths]}
        )

    def _due_for_merging(self, table: Table, paths: Sequence[str]) -> Sequence[str]:
        """Select the newest parts of a partition to compact, keeping write amplification to a small factor."""
        if table.upserted and len(paths) > 1:
            base_bytes, *upsert_bytes = map(self.folder.size, paths)
            if base_bytes <= MERGE_FACTOR * sum(upsert_bytes):
                return paths
        if len(paths) <= MAX_PARTS:
            return []
        start_index = len(paths) - 2
        merged_bytes = sum(map(self.folder.size, paths[start_index:]))
        for path in reversed(paths[:start_index]):
            if (
                _is_external_part(table, path)
                or self.folder.size(path) > MERGE_FACTOR * merged_bytes
            ):
                break
            start_index = start_index - 1
            merged_bytes = merged_bytes + self.folder.size(path)
        return paths[start_index:]


def _group_by_partition(table: Table, paths: Sequence[str]) -> dict[str, list[str]]:
    """Group part paths by partition, oldest first. An unpartitioned table is treated as a single partition."""
    partitions = {}
    for path in paths:
        partitions.setdefault(
            path.rpartition("/")[2] if table.partition else "", []
        ).append(path)
    return partitions


def _group_into_layers(partitions: Iterable[Sequence[str]]) -> list[list[str]]:
    """Group part paths into layers, where layer n holds the nth part of every partition that has one."""
    return [list(filter(None, layer)) for layer in zip_longest(*partitions)]


def _split_by_keys(
    table: Table, rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key range into those that may match ``keys_df`` and those that cannot."""
    if {table.series, table.key[0]} <= set(keys_df.columns):
        return split_by_range(rows, keys_df, table.series, table.key[0])
    return rows, rows.limit(0)


def _without(table: Table, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    in_range_df, out_of_range_df = _split_by_keys(table, rows, keys_df)
    return union_by_name(
        [out_of_range_df, in_range_df.join(keys_df, keys_df.columns, "left_anti")]
    )


def _is_external_part(table: Table, path: str) -> bool:
    return not path.startswith(f"{table.name}/")


def _commit_file(version: int) -> str:
    return f"{COMMITS_DIR}/{version:012d}.json"


def _deduplicate_by_key(layered_df: DataFrame, table: Table) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(F.desc("_layer"))
    )
    return (
        layered_df.withColumn("_place", row_number)
        .where(F.col("_place") == 1)
        .drop("_layer", "_place")
    )
