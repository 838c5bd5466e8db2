"""Expose a warehouse as temporary views for ad-hoc SQL."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame

from tallyhouse.domain import NATION
from tallyhouse.operators.dimensions import to_long_format
from tallyhouse.operators.versions import stage_versions
from tallyhouse.reports import industries, rates, revisions
from tallyhouse.warehouse.store import CATALOG, LEDGER, REVISIONS, TABLES, Warehouse


def register_views(
    warehouse: Warehouse, nation: str = NATION, mentioned_in: str | None = None
) -> None:
    """Register the tables, staging layer and reports as temporary views in the warehouse's Spark session.

    Building some views triggers a Spark job. Pass a SQL statement as ``mentioned_in`` to register only those it names.
    """
    get_facts = cache(warehouse.facts)
    view_builders: dict[str, Callable[[], DataFrame]] = {
        **{table.name: partial(warehouse.read, table) for table in TABLES},
        LEDGER.name: warehouse.ledger,
        "staged_observations": lambda: stage_versions(warehouse.landed()),
        "monthly_series": lambda: to_long_format(get_facts().labelled()),
        "region_vs_nation": lambda: rates.region_vs_nation(get_facts(), nation),
        "unemployment_trend": lambda: rates.unemployment_trend(get_facts()),
        "industry_employment": lambda: industries.industry_employment(get_facts()),
        "revision_report": lambda: revisions.labelled_revisions(
            warehouse.read(REVISIONS), warehouse.read(CATALOG), warehouse.ledger()
        ),
    }
    for name, build_view in view_builders.items():
        if mentioned_in is None or name in mentioned_in.lower():
            build_view().createOrReplaceTempView(name)
