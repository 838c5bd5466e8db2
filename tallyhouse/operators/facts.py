"""Access to current facts and their labels, shared by all reports and checks."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_from_key
from tallyhouse.operators.month_sets import build_month_sets
from tallyhouse.operators.versions import get_latest_versions, filter_month_starts
from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class Facts:
    """Fact values and their catalogue, joined only when a query needs both.

    Labels are long strings and the catalogue grows with the data, so labels are joined after values
    are shuffled, and none of these joins uses a broadcast hint.

    ``points`` has one row per ``vector_id`` and ``month_start``, with its ``value``. ``sightings`` has the
    same keys but may include earlier versions; use it to avoid a shuffle when only existence matters.
    Both join many-to-one to ``catalog`` on ``key``.
    """

    points: DataFrame
    sightings: DataFrame
    catalog: DataFrame
    key: tuple[str, ...] = ("vector_id",)

    @classmethod
    def from_landing(cls, landing_df: DataFrame, catalog: DataFrame) -> Facts:
        """Build facts from a landing table, keeping the latest batch's value for each series and month."""
        versions = filter_month_starts(landing_df).select(
            "vector_id", F.col("ref_period").alias("month_start"), "value", "batch_id"
        )
        return cls(
            get_latest_versions(versions, ("vector_id", "month_start")).drop(
                "batch_id"
            ),
            versions,
            catalog,
        )

    @classmethod
    def from_table(
        cls,
        fact_table: DataFrame,
        catalog: DataFrame,
        key: tuple[str, ...] = ("vector_id",),
    ) -> Facts:
        """Build facts from a loaded fact table, which has one row per series and ``date_key``."""
        points = fact_table.select(
            *key, month_from_key(F.col("date_key")).alias("month_start"), "value"
        )
        return cls(points, points, catalog, key)

    def written(self) -> Facts:
        """Materialize only the current values, for jobs that read the facts repeatedly."""
        points = materialize(self.values(), "current-facts")
        return replace(self, points=points, sightings=points)

    def written_for(self, *conditions: Column) -> list[Facts]:
        """Materialize the :meth:`where` subset for each condition in one pass, each in its own partition."""
        partition_ids = F.array_compact(
            F.array(*(F.when(condition, i) for i, condition in enumerate(conditions)))
        )
        selected = self.points.join(
            self.catalog.select(*self.key, F.explode(partition_ids).alias("part")),
            list(self.key),
        )
        materialized = materialize(selected, "selected-facts", partition_by="part")
        partitions = (
            materialized.where(F.col("part") == i).drop("part")
            for i in range(len(conditions))
        )
        return [
            Facts(df, df, self.catalog.where(condition), self.key)
            for df, condition in zip(partitions, conditions)
        ]

    def folded(self) -> Facts:
        """Materialize the facts with :meth:`written` if each read would otherwise have to deduplicate versions."""
        return self if self.points is self.sightings else self.written()

    def where(self, condition: Column) -> Facts:
        """Filter to the series whose catalogue row matches ``condition``."""
        return self.of_series(self.catalog.where(condition))

    def of_series(self, catalog: DataFrame) -> Facts:
        """Return the facts for the series in ``catalog``, using all of its columns as labels."""
        return replace(self, catalog=catalog)

    def ever(self, condition: Column) -> Facts:
        """Filter to the series where any version matches a highly selective ``condition`` on ``value``.

        Finding them costs a scan, but the small result then filters out all other series before any shuffle.
        """
        matching_ids = self.sightings.where(condition).select("vector_id").distinct()
        return self.of_series(
            materialize(
                self.catalog.join(matching_ids, "vector_id", "left_semi"), "suspects"
            )
        )

    def in_months(self, condition: Column) -> Facts:
        """Filter facts by a ``condition`` on ``month_start``, which may also reference their series' labels."""
        join_conditions = [self.points[name] == self.catalog[name] for name in self.key]
        points = self.points.join(
            self.catalog, [*join_conditions, condition], "left_semi"
        )
        return replace(self, points=points, sightings=points)

    def values(self) -> DataFrame:
        """Return one row per fact, without labels.

        Spark pushes this semi-join below the aggregation when the catalogue is small enough to broadcast.
        Otherwise it runs afterwards, once skewed series are reduced to one row per month. A filter on
        ``value`` alone would also block the pushdown, so queries mask values here and drop them later.
        """
        return self.points.join(self.catalog, list(self.key), "left_semi")

    def labelled(self) -> DataFrame:
        """Return one row per fact, with its series' catalogue columns."""
        should_prefilter = self.points is not self.sightings
        return self.with_labels(self.values() if should_prefilter else self.points)

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Join the catalogue columns to a DataFrame derived from :meth:`values` that still has the ``key`` columns."""
        return df.join(self.catalog, list(self.key))

    def cells(self, *label_cols: str) -> DataFrame:
        """Return one row per month and label combination, taking the maximum value if several series share it."""
        return (
            self.labelled()
            .groupBy(*label_cols, "month_start")
            .agg(F.max("value").alias("value"))
        )

    def spans(self) -> DataFrame:
        """Return the catalogue with each series' ``last_month``, or null if it has no facts."""
        if self._knows_coverage:
            return self.catalog
        last_months = self.sightings.groupBy(*self.key).agg(
            F.max("month_start").alias("last_month")
        )
        return self.catalog.join(last_months, list(self.key), "left")

    def coverage(self) -> DataFrame:
        """Return the catalogue with the columns from :func:`build_month_sets`, null for series with no facts."""
        if self._knows_coverage:
            return self.catalog
        return self.catalog.join(
            build_month_sets(self.sightings, "month_start", *self.key),
            list(self.key),
            "left",
        )

    def with_coverage(self) -> Facts:
        """Materialize :meth:`coverage` as the catalogue, so later calls do not rescan the facts."""
        return (
            self
            if self._knows_coverage
            else self.of_series(materialize(self.coverage(), "coverage"))
        )

    @property
    def _knows_coverage(self) -> bool:
        return "month_set" in self.catalog.columns

    def with_window_end(self, *label_cols: str) -> Facts:
        """Add ``window_end``, the latest month per ``label_cols`` group, to each series that has facts.

        The new catalogue is materialized because Spark would otherwise estimate it to be larger than the facts.
        """
        loaded_series = self.spans().where(F.isnotnull("last_month"))
        window_ends = loaded_series.groupBy(*label_cols).agg(
            F.max("last_month").alias("window_end")
        )
        return self.of_series(
            materialize(
                loaded_series.join(window_ends, list(label_cols)), "window-ends"
            )
        )
