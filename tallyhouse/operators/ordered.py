"""Skew-aware window functions for ordered groups that may be too large for one task.

A point that every load re-reads has as many versions as there are loads, and a plain window
would sort them all in one task. :class:`OrderedGroups` detects skewed groups by sampling and splits
them into ranges on the sort column. Each range gets its own window, and one summary row per
range carries state across range boundaries. Sampling only affects how the work is
partitioned: results are exact and do not depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import materialize

# A group is not split if it has at most this many rows, or fills less than this share of an average task.
SMALL_GROUP_ROWS = 200_000
TASK_SHARE = 0.5
# Expected sample size for a group of SMALL_GROUP_ROWS rows; enough to estimate its size within 20%.
SAMPLE_PER_GROUP = 100
# Keeps the query plan small. Beyond this limit, more skewed rows produce larger ranges.
MAX_RANGES = 8192
# Ranges are hash-partitioned across tasks, so several small ranges balance better than one large one.
RANGES_PER_TASK = 8
# Broadcast limit for the list of unchanged ranges. A longer list is not used, which only affects performance.
MAX_UNCHANGED_RANGES = 2_000_000

_RANGE_COL = "_stretch"


@dataclass(frozen=True)
class WindowLookup:
    """A value computed for each row from the other rows in its group.

    ``over`` evaluates it over a window, ``summary`` aggregates a range into one summary row,
    and ``combine`` merges the result from the row's own range with the result from the other ranges.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = lambda local, others: local


def previous(column: str) -> WindowLookup:
    """Look up the column in the previous row; null for a group's first row."""
    return WindowLookup(
        F.col(column), lambda value, window: F.lag(value).over(window), F.max_by
    )


def next_value(column: str) -> WindowLookup:
    """Look up the column in the next row; null for a group's last row."""
    return WindowLookup(
        F.col(column), lambda value, window: F.lead(value).over(window), F.min_by
    )


def min_before(value: Column) -> WindowLookup:
    """Look up the minimum over the preceding rows; null if there are none."""
    return _running_aggregate(value, F.min, F.least)


def max_before(value: Column) -> WindowLookup:
    """Look up the maximum over the preceding rows; null if there are none."""
    return _running_aggregate(value, F.max, F.greatest)


def sum_before(value: Column) -> WindowLookup:
    """Look up the sum over the preceding rows; null if there are none."""
    return _running_aggregate(
        value, F.sum, lambda local, others: F.coalesce(local + others, local, others)
    )


def _running_aggregate(
    value: Column, aggregate: Callable, combine: Callable
) -> WindowLookup:
    def over(column: Column, window: WindowSpec) -> Column:
        return aggregate(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowLookup(value, over, lambda column, order: aggregate(column), combine)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by a numeric ``order``; rows that tie on both must be exact duplicates."""

    keys: tuple[str, ...]
    order: str
    usual: DataFrame
    crowded: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        watched: Sequence[str] = (),
        together: Sequence[str] = (),
    ) -> OrderedGroups:
        """Sample the rows and separate the skewed groups that would overload a task.

        The split filters on the first key, so it is pushed down to the file scan. Callers that only need
        changes can pass ``watched`` columns: rows in which these are unchanged may then be dropped.
        Groups that share the leading keys named in ``together`` are co-located and sized as one group.
        """

        def colocate(df: DataFrame) -> DataFrame:
            return df.repartition(*together) if together else df

        sample = rows.select(*keys, order).sample(_sample_fraction(), seed=0)
        ranges_per_key = _find_skewed_keys(sample, together or keys)
        if not ranges_per_key:
            return cls(tuple(keys), order, colocate(rows))

        is_skewed = F.col(keys[0]).isin(*ranges_per_key)
        bucketizer = _build_range_bucketizer(
            sample.where(is_skewed), order, sum(ranges_per_key.values())
        )
        skewed_df = bucketizer.transform(rows.where(is_skewed))
        if watched:
            skewed_df = _collapse_unchanged_ranges(
                skewed_df, [*keys, _RANGE_COL], order, watched
            )
        # Duplicates cannot be split across ranges, so deduplicate them before the shuffle.
        return cls(
            tuple(keys),
            order,
            colocate(rows.where(~is_skewed | F.isnull(keys[0]))),
            skewed_df.distinct(),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        if self.crowded is None:
            return self.usual
        return self.usual.unionByName(self.crowded.drop(_RANGE_COL))

    def apply(self, step: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a filter or projection. ``step`` must process each row independently."""
        skewed_df = None if self.crowded is None else step(self.crowded)
        return replace(self, usual=step(self.usual), crowded=skewed_df)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by a condition. Subsequent lookups see only the remaining rows."""
        return self.apply(lambda rows: rows.where(condition))

    def without_copies(self) -> OrderedGroups:
        """Deduplicate rows, sharing the shuffle and sort with subsequent lookups."""
        window = Window.partitionBy(*self.keys).orderBy(self.order)
        flagged_df = self.usual.withColumn(
            "_copy", F.lag(self.order).over(window).eqNullSafe(F.col(self.order))
        )
        return replace(self, usual=flagged_df.where(~F.col("_copy")).drop("_copy"))

    def annotate(self, **lookups: WindowLookup) -> OrderedGroups:
        """Add one column per lookup."""
        window = Window.partitionBy(*self.keys).orderBy(self.order)
        regular_df = self.usual.withColumns(
            {name: spec.over(spec.value, window) for name, spec in lookups.items()}
        )
        skewed_df = (
            None if self.crowded is None else self._annotate_in_stretches(lookups)
        )
        return replace(self, usual=regular_df, crowded=skewed_df)

    def _annotate_in_stretches(self, lookups: dict[str, WindowLookup]) -> DataFrame:
        skewed_df = materialize(self.crowded, "crowded-groups")
        order = F.col(self.order)
        within_range = Window.partitionBy(*self.keys, _RANGE_COL).orderBy(order)
        across_ranges = Window.partitionBy(*self.keys).orderBy(_RANGE_COL)

        summaries_df = skewed_df.groupBy(*self.keys, _RANGE_COL).agg(
            *(
                spec.summary(spec.value, order).alias(name)
                for name, spec in lookups.items()
            )
        )
        boundary_state = F.struct(
            *(
                spec.over(F.col(name), across_ranges).alias(name)
                for name, spec in lookups.items()
            )
        )
        boundary_df = summaries_df.select(
            *self.keys, _RANGE_COL, boundary_state.alias("_others")
        )

        def combine_ranges(name: str, lookup: WindowLookup) -> Column:
            others = F.col("_others")[name]
            is_boundary = lookup.over(F.lit(1), within_range).isNull()
            local = lookup.over(lookup.value, within_range)
            return F.when(is_boundary, others).otherwise(lookup.combine(local, others))

        return (
            skewed_df.join(boundary_df, [*self.keys, _RANGE_COL], "left")
            .withColumns(
                {name: combine_ranges(name, lookup) for name, lookup in lookups.items()}
            )
            .drop("_others")
        )


def _sample_fraction() -> float:
    return min(1.0, SAMPLE_PER_GROUP / SMALL_GROUP_ROWS)


def _find_skewed_keys(sample: DataFrame, keys: Sequence[str]) -> dict[object, int]:
    """Map each value of the first key that has an oversized group to the number of ranges it needs.

    Each fills more than ``TASK_SHARE`` of a task, so the task count bounds the number of skewed keys.
    """
    min_size = SMALL_GROUP_ROWS * _sample_fraction()
    num_tasks = _task_count(sample)
    sizes = (
        sample.groupBy(*keys)
        .count()
        .rollup(keys[0])
        .agg(
            F.grouping_id().alias("overall"),
            F.max("count").alias("largest"),
            F.sum("count").alias("rows"),
        )
        .where(F.col("largest") > min_size)
        .orderBy(F.desc("overall"), F.desc("largest"))
        .take(1 + math.ceil(num_tasks / TASK_SHARE))
    )
    if not sizes:
        return {}
    overall, *by_key = sizes
    threshold = max(min_size, TASK_SHARE * overall.rows / num_tasks)
    return {
        key: math.ceil(max(row_count, RANGES_PER_TASK * largest) / threshold)
        for key, _, largest, row_count in by_key
        if key is not None and largest > threshold
    }


def _task_count(rows: DataFrame) -> int:
    """Return the number of shuffle partitions."""
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _build_range_bucketizer(
    sample: DataFrame, order: str, target_ranges: int
) -> Bucketizer:
    """Split the sort column at quantiles, so ranges are balanced regardless of its distribution."""
    num_ranges = min(MAX_RANGES, target_ranges)
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = sorted(set(sample.approxQuantile(order, quantiles, 0.1 / num_ranges)))
    return Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order, outputCol=_RANGE_COL
    )


def _collapse_unchanged_ranges(
    rows: DataFrame, stretch: list[str], order: str, watched: Sequence[str]
) -> DataFrame:
    """Keep only the first row of each range in which the ``watched`` columns are constant.

    Points that are re-read this often are rarely revised, so few of their rows are left to shuffle.
    """
    is_constant = (
        F.count(c).isin(F.lit(0), F.count("*")) & F.min(c).eqNullSafe(F.max(c))
        for c in watched
    )
    ranges_df = rows.groupBy(*stretch).agg(
        F.when(reduce(and_, is_constant), F.min(order)).alias("_only")
    )
    unchanged_df = materialize(ranges_df.dropna(subset="_only"), "steady-stretches")
    if not 0 < unchanged_df.count() <= MAX_UNCHANGED_RANGES:
        return rows
    joined_df = rows.join(F.broadcast(unchanged_df), stretch, "left")
    return joined_df.where(F.isnull("_only") | (F.col(order) == F.col("_only"))).drop(
        "_only"
    )
