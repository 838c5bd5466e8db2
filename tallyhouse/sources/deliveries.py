"""Prepare responses for loading by parsing them once and validating each fetch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.domain import RESPONSE_KEY
from tallyhouse.sources.responses import (
    FAULT_COLUMNS,
    explode_data_points,
    fetch_verdicts,
    parse_responses,
    get_pending_responses,
)
from tallyhouse.storage.scratch import materialize

PREVIOUSLY_REJECTED_REASON = "earlier responses of this fetch were rejected"


@dataclass(frozen=True)
class Fetch:
    """Summary of one download: its number of new ``responses`` and its rejection reason (``fault``), if any."""

    fetch_id: int
    responses: int
    fault: str | None = None


@dataclass(frozen=True)
class Delivery:
    """The new, parsed ``responses`` for a set of fetches, with one summary per fetch, oldest first."""

    responses: DataFrame
    fetches: Sequence[Fetch]

    @classmethod
    def receive(
        cls, responses: DataFrame, consumed: DataFrame | None = None
    ) -> Delivery:
        """Parse raw responses not yet ``consumed`` and validate each together with the rest of its fetch."""
        pending = (
            responses
            if consumed is None
            else get_pending_responses(responses, consumed)
        )
        parsed = materialize(parse_responses(pending), "responses")
        validation_results = sorted(
            fetch_verdicts(parsed).collect(), key=lambda row: row.fetch_id
        )
        delivery = cls(
            parsed,
            [
                Fetch(row.fetch_id, row.responses, describe_faults(row))
                for row in validation_results
            ],
        )
        return delivery if consumed is None else delivery._without(consumed)

    def _without(self, consumed: DataFrame) -> Delivery:
        already_consumed = consumed.where(
            F.col("fetch_id").isin([fetch.fetch_id for fetch in self.fetches])
        )
        accepted_by_fetch = dict(
            already_consumed.groupBy("fetch_id").agg(F.bool_and("accepted")).collect()
        )
        if not accepted_by_fetch:
            return self
        new_responses = self.responses.join(
            already_consumed, list(RESPONSE_KEY), "left_anti"
        )
        counts = dict(new_responses.groupBy("fetch_id").count().collect())
        rejection_reasons = {
            fetch_id: PREVIOUSLY_REJECTED_REASON
            for fetch_id, accepted in accepted_by_fetch.items()
            if not accepted
        }
        return Delivery(
            new_responses,
            [
                Fetch(
                    fetch.fetch_id,
                    counts[fetch.fetch_id],
                    fetch.fault or rejection_reasons.get(fetch.fetch_id),
                )
                for fetch in self.fetches
            ],
        )

    def only(self, fetches: Iterable[Fetch]) -> Delivery:
        """Return a delivery filtered to the given fetches and their responses."""
        fetches = list(fetches)
        return Delivery(
            self.responses.where(
                F.col("fetch_id").isin([fetch.fetch_id for fetch in fetches])
            ),
            fetches,
        )

    @property
    def points(self) -> DataFrame:
        """The responses exploded to one row per data point."""
        return explode_data_points(self.responses)

    @property
    def last_good(self) -> Fetch | None:
        """The latest fetch that passed validation, if any."""
        return next(
            (fetch for fetch in reversed(self.fetches) if not fetch.fault), None
        )


def describe_faults(result: Row) -> str | None:
    """Format the error counts and first failed elements of a :func:`fetch_verdicts` row; ``None`` if accepted."""
    counts = (
        f"{column.replace('_', ' ')}: {result[column]}"
        for column in FAULT_COLUMNS
        if result[column]
    )
    return "; ".join([*counts, *(result.failure_examples or ())]) or None
