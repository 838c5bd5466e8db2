"""Run the pipeline over pending fetches: validate titles, load, and check data quality as of each fetch."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.domain import RESPONSE_KEY, SUCCEEDED
from tallyhouse.operators.dimensions import LABELLING_KEY, labellings
from tallyhouse.operators.month_sets import merge_month_sets
from tallyhouse.quality.suite import (
    Verdict,
    describe,
    may_publish,
    run_checks,
    standard_checks,
)
from tallyhouse.quality.timeline import (
    compute_batch_deltas,
    inserted_months,
    reconstruct_verdicts,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import Delivery, Fetch
from tallyhouse.storage.scratch import keep, materialize, work_folder
from tallyhouse.warehouse.ledger import Batch
from tallyhouse.warehouse.listing import disputed_members, commit_catalog
from tallyhouse.warehouse.load import FETCHES_PER_COMMIT, iter_loads
from tallyhouse.warehouse.store import CONSUMED, FACTS, REVISIONS, Warehouse

STOPPED = "stopped"
SUMMARY = "last_run.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchOutcome:
    """The result of loading a fetch's new ``responses``, with the quality ``verdicts`` as of that load.

    A fetch stopped by title validation has no batch.
    """

    fetch_id: int
    status: str
    responses: int
    late: bool
    batch_id: int | None = None
    mode: str | None = None
    rows_landed: int | None = None
    rows_superseded: int | None = None
    facts_inserted: int | None = None
    facts_revised: int | None = None
    changed: bool | None = None
    error: str | None = None
    verdicts: Sequence[Verdict] = ()

    @property
    def passed(self) -> bool:
        """Whether the fetch was loaded and no error-level check failed afterwards."""
        return self.status == SUCCEEDED and may_publish(self.verdicts)


@dataclass(frozen=True)
class RunReport:
    """The warehouse after a run, the outcome of each pending fetch and the check results for the final facts.

    ``disputed_members`` are new dimension members with conflicting catalog rows. ``late_responses`` is a
    warehouse folder with one JSON line per late response, if there were any. ``labels`` are the :func:`labellings`
    of the final facts, persisted in scratch space.
    """

    warehouse: Warehouse
    outcomes: Sequence[FetchOutcome]
    verdicts: Sequence[Verdict]
    disputed_members: Sequence[str] = ()
    late_responses: str | None = None
    labels: DataFrame | None = None

    @property
    def ok(self) -> bool:
        """Whether every fetch and the final facts passed. A bad load fails the run even if a later one corrects it."""
        return all(outcome.passed for outcome in self.outcomes) and may_publish(
            self.verdicts
        )

    def to_json(self) -> str:
        """Serialize the run summary as JSON for a scheduler."""

        def serialize_verdicts(verdicts: Sequence[Verdict]) -> list[dict]:
            return [
                {**asdict(verdict), "status": verdict.status} for verdict in verdicts
            ]

        summary = {
            "ok": self.ok,
            "changed": any(outcome.changed for outcome in self.outcomes),
            "version": self.warehouse.version,
            "fetches_not_passed": [
                outcome.fetch_id for outcome in self.outcomes if not outcome.passed
            ],
            "disputed_members": self.disputed_members,
            "late_responses": self.late_responses,
            "fetches": [
                {
                    **asdict(outcome),
                    "passed": outcome.passed,
                    "verdicts": serialize_verdicts(outcome.verdicts),
                }
                for outcome in self.outcomes
            ],
            "checks": serialize_verdicts(self.verdicts),
        }
        return json.dumps(summary, indent=2)


def run(
    initial_warehouse: Warehouse,
    delivery: Delivery,
    catalog: DataFrame,
    invalid_title_counts: Mapping[int, int],
    as_of: date,
    mode: str | None = None,
    fetches_per_commit: int = FETCHES_PER_COMMIT,
) -> RunReport:
    """Store the catalogue, load and check the waiting fetches, and leave ``last_run.json`` behind.

    ``wrong_titles`` counts, per fetch, the series that failed verification. A fetch that has any is never loaded,
    and if all have, the warehouse is not touched. A fetch that fails, or fails a check, fails the run but undoes
    nothing and holds back no other. No outcome depends on ``fetches_per_commit``.
    """
    stopped = delivery.only(
        fetch for fetch in delivery.fetches if invalid_title_counts.get(fetch.fetch_id)
    )
    verified = delivery.only(
        fetch
        for fetch in delivery.fetches
        if not invalid_title_counts.get(fetch.fetch_id)
    )
    outcomes = [
        _build_outcome(
            initial_warehouse,
            fetch,
            status=STOPPED,
            error=f"series without their expected title: {invalid_title_counts[fetch.fetch_id]}",
        )
        for fetch in stopped.fetches
    ]
    warehouse = (
        commit_catalog(initial_warehouse, catalog)
        if verified.fetches or not stopped.fetches
        else initial_warehouse
    )
    conflicting_members = (
        []
        if warehouse is initial_warehouse
        else disputed_members(initial_warehouse, catalog)
    )
    for finished_load in iter_loads(warehouse, verified, mode, fetches_per_commit):
        outcomes.extend(
            _build_outcome(initial_warehouse, fetch, **_get_outcome_fields(batch))
            for fetch, batch in zip(
                finished_load.delivery.fetches, finished_load.batches
            )
        )
        warehouse = finished_load.warehouse

    loaded_batch_ids = [
        outcome.batch_id for outcome in outcomes if outcome.status == SUCCEEDED
    ]
    (verdicts, verdicts_by_batch, labels_df), late_responses_path, warehouse = (
        run_concurrently(
            warehouse.spark,
            lambda: _run_quality_checks(warehouse, catalog, loaded_batch_ids, as_of),
            lambda: _list_late_responses(warehouse, delivery, outcomes),
            lambda: _reject_superseded_fetches(warehouse, stopped),
        )
    )
    checked_outcomes = [
        replace(outcome, verdicts=verdicts_by_batch.get(outcome.batch_id, ()))
        for outcome in sorted(outcomes, key=lambda outcome: outcome.fetch_id)
    ]
    report = RunReport(
        warehouse,
        checked_outcomes,
        verdicts,
        conflicting_members,
        late_responses_path,
        labels_df,
    )
    warehouse.folder.write_text(SUMMARY, report.to_json())
    return report


def _run_quality_checks(
    warehouse: Warehouse, catalog: DataFrame, batch_ids: Sequence[int], as_of: date
) -> tuple[list[Verdict], dict[int, list[Verdict]], DataFrame]:
    """Return the check results for the current facts, the results as of each batch in the run, and the fact labels.

    A single aggregation by series provides the labels, the months covered and each batch's inserts.
    """
    key_columns = list(LABELLING_KEY)
    first_batch_id = batch_ids[0] if batch_ids else warehouse.last_batch_id
    with work_folder(warehouse.spark):
        facts_df = warehouse.resolved(
            FACTS,
            *key_columns,
            "date_key",
            "value",
            "first_loaded_batch",
            "last_changed_batch",
        )
        inserts_df = materialize(
            inserted_months(facts_df, first_batch_id), "inserted-months"
        )
        coverage_df = labellings(inserts_df, warehouse.members(), catalog).join(
            merge_month_sets(inserts_df, key_columns), key_columns, "left"
        )
        labels_df = keep(coverage_df, "labellings")
        facts = warehouse.facts(table=facts_df, labels=labels_df)
        history_dfs = facts_df, warehouse.read(REVISIONS), inserts_df
        verdicts, batch_deltas = run_concurrently(
            warehouse.spark,
            lambda: run_checks(facts, standard_checks(as_of)),
            lambda: (
                compute_batch_deltas(facts, *history_dfs, first_batch_id)
                if len(batch_ids) > 1
                else []
            ),
        )
    log.info("checks of commit %d:\n%s", warehouse.version, describe(verdicts))
    earlier_verdicts = {
        batch_id: reconstruct_verdicts(batch_id, verdicts, batch_deltas, as_of)
        for batch_id in batch_ids[:-1]
    }
    return (
        verdicts,
        earlier_verdicts | dict.fromkeys(batch_ids[-1:], verdicts),
        labels_df,
    )


def _list_late_responses(
    warehouse: Warehouse, delivery: Delivery, outcomes: Sequence[FetchOutcome]
) -> str | None:
    late_outcomes = [outcome for outcome in outcomes if outcome.late]
    if not late_outcomes:
        return None
    path = f"late_responses/{warehouse.version:06d}-{uuid4().hex[:12]}"
    status = F.coalesce(
        *(
            F.when(F.col("fetch_id") == outcome.fetch_id, outcome.status)
            for outcome in late_outcomes
        )
    ).alias("status")
    late_responses_df = delivery.responses.select(
        *RESPONSE_KEY, "received_at", status
    ).dropna(subset="status")
    late_responses_df.write.json(warehouse.folder.uri(path))
    return path


def _reject_superseded_fetches(warehouse: Warehouse, stopped: Delivery) -> Warehouse:
    """Permanently reject stopped fetches superseded by a newer fetch. The rest stay pending for a title fix."""
    superseded = stopped.only(
        fetch for fetch in stopped.fetches if warehouse.is_late(fetch.fetch_id)
    )
    if not superseded.fetches:
        return warehouse
    rejected_part = warehouse.write(
        CONSUMED, superseded.responses.withColumn("accepted", F.lit(False))
    )
    return warehouse.adding(rejected_part).commit()


def _build_outcome(
    initial_warehouse: Warehouse, fetch: Fetch, **kwargs: object
) -> FetchOutcome:
    return FetchOutcome(
        fetch.fetch_id,
        responses=fetch.responses,
        late=initial_warehouse.is_late(fetch.fetch_id),
        **kwargs,
    )


def _get_outcome_fields(batch: Batch) -> dict[str, object]:
    field_names = (
        field.name for field in fields(FetchOutcome) if field.name != "fetch_id"
    )
    return {name: getattr(batch, name) for name in field_names if hasattr(batch, name)}
