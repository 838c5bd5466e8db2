"""Load fetches into the warehouse, each as one atomic batch.

A backlog of fetches shares one pass over the fact table and one commit, and produces the same tables
as loading them one at a time. A load has three steps:

1. :meth:`Load.begin` commits a ``running`` ledger row for each fetch.
2. :meth:`Load.write` writes and validates all changes from the valid fetches.
3. :meth:`Load.commit` publishes those changes together with the finished ledger rows.

If a load is interrupted at any point, the next one marks its running batches as failed and retries their
fetches. Late-arriving responses form a separate batch that excludes points already landed by a newer fetch.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.domain import FAILED, FULL, INCREMENTAL, POINT_KEY, SUCCEEDED
from tallyhouse.frames import union_by_name
from tallyhouse.operators.dimensions import missing_months
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.operators.upsert import (
    conform_versions,
    compute_fact_changes,
    with_date_key,
)
from tallyhouse.operators.versions import get_latest_versions, get_latest_periods
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.storage.commits import Part
from tallyhouse.storage.scratch import materialize, work_folder
from tallyhouse.warehouse.ledger import Batch
from tallyhouse.warehouse.listing import commit_catalog
from tallyhouse.warehouse.store import (
    CALENDAR,
    CATALOG,
    CONSUMED,
    FACTS,
    LANDING,
    LEDGER,
    OPEN_BATCHES,
    TABLES,
    PENDING_BACKFILL,
    Warehouse,
)
from tallyhouse.warehouse.validation import validate_constraints

FETCHES_PER_COMMIT = 64

# Per batch: rows landed, facts inserted, facts revised, and rows superseded by a newer fetch.
BatchCounts = Mapping[int, Sequence[int]]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """The state of a load of consecutive fetches, with one batch per fetch.

    ``warehouse`` is the snapshot visible to readers, and ``draft`` is what they will see after the commit.
    ``error`` is set if the write failed.
    """

    warehouse: Warehouse
    draft: Warehouse
    delivery: Delivery
    batches: Sequence[Batch]
    counts: BatchCounts = field(default_factory=dict)
    error: Exception | None = None

    @classmethod
    def begin(cls, warehouse: Warehouse, delivery: Delivery, mode: str) -> Load:
        """Assign the next batch id to each fetch and record the batch as running."""
        first_id = warehouse.last_batch_id + 1
        batches = [
            Batch.start(n, fetch.fetch_id, mode)
            for n, fetch in enumerate(delivery.fetches, first_id)
        ]
        running_part = warehouse.write_records(OPEN_BATCHES, batches)
        committed = (
            _fail_interrupted_batches(warehouse)
            .replacing(running_part)
            .commit(last_batch_id=batches[-1].batch_id)
        )
        return cls(committed, committed, delivery, batches)

    def write(self) -> Load:
        """Write the changes from valid fetches and record the consumed responses, without committing."""
        valid_batches = [
            batch
            for batch, fetch in zip(self.batches, self.delivery.fetches)
            if not fetch.fault
        ]
        is_accepted = F.col("fetch_id").isin(
            [batch.fetch_id for batch in valid_batches]
        )
        with work_folder(self.warehouse.spark):
            (draft, counts), consumed_part = run_concurrently(
                self.warehouse.spark,
                lambda: (
                    _write_batches(self.warehouse, valid_batches, self.delivery)
                    if valid_batches
                    else (self.warehouse, {})
                ),
                lambda: self.warehouse.write(
                    CONSUMED,
                    self.delivery.responses.withColumn("accepted", is_accepted),
                ),
            )
        return replace(
            self, draft=draft.adding(consumed_part).compacting(*TABLES), counts=counts
        )

    def commit(self) -> Load:
        """Finalize the batches and publish their writes in one atomic commit."""
        batches = [
            (
                batch.failed(fetch.fault)
                if fetch.fault
                else batch.succeeded(*self.counts.get(batch.batch_id, ()))
            )
            for batch, fetch in zip(self.batches, self.delivery.fetches)
        ]
        fetch_ids = [
            self.warehouse.last_fetch_id,
            *(batch.fetch_id for batch in batches),
        ]
        committed = _record_finished_batches(self.draft, batches).commit(
            last_fetch_id=max(n for n in fetch_ids if n is not None)
        )
        for batch in batches:
            log.info("%s", batch)
        return replace(self, warehouse=committed, draft=committed, batches=batches)

    def fail(self, error: Exception) -> Load:
        """Record the batches as failed after a write error. Their responses remain pending."""
        batches = [
            batch.failed(f"{type(error).__name__}: {error}".splitlines()[0])
            for batch in self.batches
        ]
        committed = _record_finished_batches(self.warehouse, batches).commit()
        return replace(
            self, warehouse=committed, draft=committed, batches=batches, error=error
        )

    def withdraw(self) -> Warehouse:
        """Roll back :meth:`begin`, releasing this load's batch ids, and return the resulting warehouse."""
        return self.warehouse.emptying(OPEN_BATCHES).commit(
            last_batch_id=self.batches[0].batch_id - 1
        )


def iter_loads(
    warehouse: Warehouse,
    delivery: Delivery,
    mode: str | None = None,
    fetches_per_commit: int = FETCHES_PER_COMMIT,
) -> Iterator[Load]:
    """Load a delivery's fetches in groups, yielding each load when it finishes.

    If ``mode`` is not set, loads are full while the fact table is empty and incremental afterwards. A group that fails
    to write is retried in smaller groups, so a write error is only recorded for a fetch that fails on its own.
    """
    pending = list(delivery.fetches)
    group_size = fetches_per_commit
    while fetches := pending[:group_size]:
        load_mode = mode or (FULL if warehouse.is_empty(FACTS) else INCREMENTAL)
        if not mode and load_mode == FULL:
            # The first valid fetch may populate the fact table, which makes the remaining loads incremental.
            fetches = fetches[
                : next(
                    (
                        position
                        for position, fetch in enumerate(fetches, 1)
                        if not fetch.fault
                    ),
                    None,
                )
            ]
        started_load = Load.begin(warehouse, delivery.only(fetches), load_mode)
        try:
            written_load = started_load.write()
        except Exception as error:
            log.exception(
                "fetches %d to %d could not be written",
                fetches[0].fetch_id,
                fetches[-1].fetch_id,
            )
            if len(fetches) > 1:
                warehouse, group_size = started_load.withdraw(), len(fetches) // 2
                continue
            finished_load, group_size = started_load.fail(error), fetches_per_commit
        else:
            finished_load = written_load.commit()
        yield finished_load
        warehouse = finished_load.warehouse
        pending = pending[len(fetches) :]


def load(
    warehouse: Warehouse,
    delivery: Delivery,
    catalog: DataFrame,
    mode: str | None = None,
    fetches_per_commit: int = FETCHES_PER_COMMIT,
) -> Warehouse:
    """Commit the catalog, load the delivery and return the updated warehouse. Raise if a fetch cannot be written."""
    warehouse = commit_catalog(warehouse, catalog)
    for finished_load in iter_loads(warehouse, delivery, mode, fetches_per_commit):
        if finished_load.error:
            raise finished_load.error
        warehouse = finished_load.warehouse
    return warehouse


def backfill(warehouse: Warehouse, batch_id: int) -> Warehouse:
    """Backfill newly cataloged series from the landing table as a separate batch, without waiting for a fetch."""
    if warehouse.is_empty(PENDING_BACKFILL):
        return warehouse
    with work_folder(warehouse.spark):
        draft, counts = _upsert_landed_rows(
            warehouse, warehouse.write_records(LANDING, []), batch_id
        )
    batch = Batch.start(batch_id, None, FULL).succeeded(*counts.get(batch_id, ()))
    final_draft = draft.adding(draft.write_records(LEDGER, [batch])).compacting(*TABLES)
    return final_draft.commit(last_batch_id=max(batch_id, warehouse.last_batch_id))


def _record_finished_batches(draft: Warehouse, batches: Sequence[Batch]) -> Warehouse:
    return draft.emptying(OPEN_BATCHES).adding(draft.write_records(LEDGER, batches))


def _fail_interrupted_batches(warehouse: Warehouse) -> Warehouse:
    """Mark the batches of an unfinished load as failed. If that load is still running, its commit is rejected."""
    if not warehouse.has_parts(OPEN_BATCHES):
        return warehouse
    failure_columns = {
        "status": F.lit(FAILED),
        "finished_at": F.current_timestamp(),
        "error": F.lit("interrupted"),
    }
    return warehouse.adding(
        warehouse.write(
            LEDGER, warehouse.read(OPEN_BATCHES).withColumns(failure_columns)
        )
    )


def _write_batches(
    warehouse: Warehouse, batches: Sequence[Batch], delivery: Delivery
) -> tuple[Warehouse, BatchCounts]:
    """Write the batches and return a validated draft with the per-batch counts."""
    incoming_df, superseded_counts = _landing_rows(delivery.points, batches), {}
    if warehouse.is_late(batches[0].fetch_id):
        incoming_df = materialize(
            _flag_superseded(incoming_df, warehouse, batches[0].fetch_id), "late-points"
        )
        superseded_counts = dict(
            incoming_df.where("superseded").groupBy("batch_id").count().collect()
        )
        incoming_df = incoming_df.where(~F.col("superseded"))
    draft, counts = _upsert_landed_rows(
        warehouse, warehouse.write(LANDING, incoming_df), batches[0].batch_id
    )
    return draft, {
        n: (*counts.get(n, (0, 0, 0)), superseded_counts.get(n, 0))
        for n in (batch.batch_id for batch in batches)
    }


def _upsert_landed_rows(
    warehouse: Warehouse, landing_part: Part, first_batch_id: int
) -> tuple[Warehouse, BatchCounts]:
    """Apply newly landed rows to the facts, revision log and date dimension. Return a validated draft and counts."""
    versions_df = _add_backfill_rows(landing_part.rows, warehouse, first_batch_id)
    incoming_df = conform_versions(versions_df, warehouse.read(CATALOG))
    existing_df = warehouse.matching(FACTS, with_date_key(versions_df)).drop("row_hash")
    changes_df, calendar_part = run_concurrently(
        warehouse.spark,
        lambda: materialize(compute_fact_changes(existing_df, incoming_df), "changes"),
        lambda: warehouse.write(
            CALENDAR, missing_months(warehouse.read(CALENDAR), versions_df)
        ),
    )
    change_parts, counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write_changes(changes_df),
        lambda: _count_batches(landing_part.rows, changes_df),
    )
    draft = warehouse.adding(landing_part, calendar_part, *change_parts).emptying(
        PENDING_BACKFILL
    )
    validate_constraints(draft, [landing_part, calendar_part, *change_parts])
    return draft, counts


def _landing_rows(points: DataFrame, batches: Sequence[Batch]) -> DataFrame:
    """Return the latest periods per series from each batch's fetch, tagged with the batch id."""
    batch_by_fetch = {batch.fetch_id: batch.batch_id for batch in batches}
    batch_id_map = F.create_map(
        *(
            F.lit(value).cast("long")
            for pair in batch_by_fetch.items()
            for value in pair
        )
    )
    fetched_df = points.where(F.col("fetch_id").isin(*batch_by_fetch)).withColumn(
        "batch_id", batch_id_map[F.col("fetch_id")]
    )
    return get_latest_periods(fetched_df, batches[0].latest_n, "vector_id", "batch_id")


def _flag_superseded(
    incoming_df: DataFrame, warehouse: Warehouse, oldest_fetch_id: int
) -> DataFrame:
    """Flag points already landed by a newer fetch. Older batches are not scanned."""
    newer_batches_df = warehouse.read(LEDGER).where(
        (F.col("fetch_id") > oldest_fetch_id) & (F.col("status") == SUCCEEDED)
    )
    recent_df = warehouse.landed().where(
        F.col("batch_id") >= newer_batches_df.agg(F.min("batch_id")).scalar()
    )
    point_fetches_df = skew_aware_join(
        recent_df.select("batch_id", *POINT_KEY),
        newer_batches_df.select("batch_id", "fetch_id"),
        "batch_id",
    )
    latest_fetch_df = point_fetches_df.groupBy(*POINT_KEY).agg(
        F.max("fetch_id").alias("newest_fetch_id")
    )
    is_superseded = F.coalesce(
        F.col("newest_fetch_id") > F.col("fetch_id"), F.lit(False)
    )
    return incoming_df.join(latest_fetch_df, list(POINT_KEY), "left").withColumn(
        "superseded", is_superseded
    )


def _add_backfill_rows(
    incoming_df: DataFrame, warehouse: Warehouse, batch_id: int
) -> DataFrame:
    """Add previously landed rows of newly cataloged series to a batch, skipping points it already contains."""
    if warehouse.is_empty(PENDING_BACKFILL):
        return incoming_df
    backfill_df = (
        get_latest_versions(
            skew_aware_join(
                warehouse.landed(), warehouse.read(PENDING_BACKFILL), "vector_id"
            )
        )
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .join(incoming_df, ["batch_id", *POINT_KEY], "left_anti")
    )
    return incoming_df.unionByName(materialize(backfill_df, "backlog"))


def _count_batches(landed_df: DataFrame, changes_df: DataFrame) -> BatchCounts:
    event_dfs = [
        landed_df.select("batch_id"),
        changes_df.select(F.col("last_changed_batch").alias("batch_id"), "is_revision"),
    ]
    is_revision = F.col("is_revision")
    conditions = (is_revision.isNull(), ~is_revision, is_revision)
    counts_df = (
        union_by_name(event_dfs).groupBy("batch_id").agg(*map(F.count_if, conditions))
    )
    return {batch_id: counts for batch_id, *counts in counts_df.collect()}
