"""Default as-of date, output folders and session sizing for plans."""

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.publishing.site import Site
from tallyhouse.schemas import OBSERVATIONS
from tallyhouse.sizing import get_sized_session
from tallyhouse.sources.tables import table_path
from tallyhouse.storage.scratch import scratch_path
from tallyhouse.warehouse.store import Warehouse

# Freshness is evaluated as of a fixed date, so the same tables always give the same result.
DEFAULT_AS_OF_DATE = date(2025, 8, 1)


def open_target_warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    """Open the warehouse in ``folder``, defaulting to an empty one in scratch space."""
    return Warehouse.open(spark, folder or scratch_path(spark, "warehouse"))


def open_target_site(spark: SparkSession, folder: str | None) -> Site:
    """Open the site in ``folder``, defaulting to an empty one in scratch space."""
    return Site(spark, folder or scratch_path(spark, "site"))


def sized(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a plan to run with parallelism sized to its landing table; see :func:`get_sized_session`."""

    @wraps(plan)
    def run_in_sized_session(
        spark: SparkSession, data_dir: str, *args, **kwargs
    ) -> DataFrame:
        session = get_sized_session(
            spark, table_path(data_dir, "observations"), OBSERVATIONS
        )
        return plan(session, data_dir, *args, **kwargs)

    return run_in_sized_session
