"""Ledger records that track the lifecycle of each batch."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from tallyhouse.domain import (
    FAILED,
    FULL,
    FULL_PERIODS,
    INCREMENTAL_PERIODS,
    RUNNING,
    SUCCEEDED,
)


@dataclass(frozen=True)
class Batch:
    """A single attempt to load a fetch. Row counts are set only for successful batches."""

    batch_id: int
    fetch_id: int | None
    mode: str
    latest_n: int
    started_at: datetime
    status: str = RUNNING
    finished_at: datetime | None = None
    rows_landed: int | None = None
    facts_inserted: int | None = None
    facts_revised: int | None = None
    rows_superseded: int | None = None
    error: str | None = None

    @classmethod
    def start(cls, batch_id: int, fetch_id: int | None, mode: str) -> Batch:
        """Create a running batch with the current time as its start time."""
        latest_n = FULL_PERIODS if mode == FULL else INCREMENTAL_PERIODS
        return cls(batch_id, fetch_id, mode, latest_n, datetime.now(UTC))

    def succeeded(
        self, landed: int = 0, inserted: int = 0, revised: int = 0, superseded: int = 0
    ) -> Batch:
        """Return a copy marked as succeeded at the current time, with the given row counts."""
        with_counts = replace(
            self, rows_landed=landed, facts_inserted=inserted, facts_revised=revised
        )
        return replace(
            with_counts,
            rows_superseded=superseded,
            status=SUCCEEDED,
            finished_at=datetime.now(UTC),
        )

    def failed(self, error: str) -> Batch:
        """Return a copy marked as failed at the current time, with the given error message."""
        return replace(self, status=FAILED, finished_at=datetime.now(UTC), error=error)

    @property
    def changed(self) -> bool | None:
        """Whether the batch inserted or revised any facts, or ``None`` if it has not succeeded."""
        return (
            bool(self.facts_inserted or self.facts_revised)
            if self.status == SUCCEEDED
            else None
        )
