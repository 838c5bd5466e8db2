"""Publish runs that pass the quality gate, and report the steps of each release."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from tallyhouse.domain import NATION
from tallyhouse.publishing.dashboard import publish_warehouse
from tallyhouse.publishing.site import Site
from tallyhouse.quality.suite import Verdict, may_publish
from tallyhouse.warehouse.run import RunReport


class ReleaseStep(NamedTuple):
    """One row of the release report. ``amount`` counts landed rows, violations or published files."""

    step: str
    subject: str
    status: str
    amount: int | None
    detail: str | None


def release(site: Site, report: RunReport, nation: str = NATION) -> int:
    """Publish the commit validated by a run and return the number of published files.

    If an error-level check failed, nothing is published and the site keeps its last valid content.
    """
    if not may_publish(report.verdicts):
        return 0
    publish_warehouse(site, report.warehouse, lambda _: report.verdicts, nation)
    return sum(map(len, site.index()["datasets"].values()))


def release_steps(report: RunReport, file_count: int) -> Iterator[ReleaseStep]:
    """Yield the outcome of each fetch, each check and the publish step."""
    for outcome in report.outcomes:
        detail = (
            outcome.error
            or f"{outcome.facts_inserted} facts inserted, {outcome.facts_revised} revised"
        )
        yield ReleaseStep(
            "load",
            f"fetch {outcome.fetch_id}",
            outcome.status,
            outcome.rows_landed,
            detail,
        )
        if failed_fetch_checks := _format_failed_checks(outcome.verdicts):
            yield ReleaseStep(
                "check", f"fetch {outcome.fetch_id}", "FAIL", None, failed_fetch_checks
            )
    for verdict in report.verdicts:
        yield ReleaseStep(
            "check",
            verdict.check_name,
            verdict.status,
            verdict.violations,
            verdict.description,
        )
    failed_checks = _format_failed_checks(report.verdicts)
    yield ReleaseStep(
        "publish",
        "site",
        "withheld" if failed_checks else "published",
        file_count,
        failed_checks or None,
    )


def _format_failed_checks(verdicts: Sequence[Verdict]) -> str:
    return ", ".join(
        verdict.check_name for verdict in verdicts if not may_publish([verdict])
    )
