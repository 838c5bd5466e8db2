"""Load pending fetches into a warehouse initialised from the data folder's landing history."""

from datetime import UTC, date, datetime, timedelta
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.domain import FULL, INCREMENTAL, NATION, SUCCEEDED
from tallyhouse.frames import records_to_df, union_by_name
from tallyhouse.plans.defaults import (
    DEFAULT_AS_OF_DATE,
    sized,
    open_target_site,
    open_target_warehouse,
)
from tallyhouse.publishing.release import release, release_steps
from tallyhouse.quality.suite import ERROR_CHECKS, error_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.responses import filter_on_time_responses
from tallyhouse.sources.tables import read_members, read_table, read_tables, table_path
from tallyhouse.sources.titles import count_invalid_titles
from tallyhouse.warehouse import effects
from tallyhouse.warehouse.build import build
from tallyhouse.warehouse.load import Load, load
from tallyhouse.warehouse.retraction import retract, retraction_effects
from tallyhouse.warehouse.run import RunReport, run
from tallyhouse.warehouse.store import Warehouse


def _ensure_built(target: Warehouse, data_dir: str, **build_options) -> Warehouse:
    """Return the warehouse, building it first if it has no committed version."""
    catalog = read_table(target.spark, data_dir, "series_catalog")
    return (
        target
        if target.version
        else build(
            target, table_path(data_dir, "observations"), catalog, **build_options
        )
    )


def _prepare_run(
    target: Warehouse, data_dir: str, **build_options
) -> tuple[Warehouse, Delivery, DataFrame]:
    """Return the built warehouse, its pending fetches and the catalogue."""
    catalog, responses = read_tables(
        target.spark, data_dir, "series_catalog", "api_responses"
    )
    warehouse, delivery = run_concurrently(
        target.spark,
        lambda: _ensure_built(target, data_dir, **build_options),
        lambda: target.receive(responses),
    )
    return warehouse, delivery, catalog


@sized
def incremental_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each series' latest 36 observations from the pending fetches and return the changed facts."""
    warehouse, delivery, catalog = _prepare_run(
        open_target_warehouse(spark, folder), data_dir
    )
    return effects.facts_changed_by_fetches(
        load(warehouse, delivery, catalog, INCREMENTAL)
    )


@sized
def full_refresh_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the pending fetches as a full refresh and return the change counts per fetch and series."""
    warehouse, delivery, catalog = _prepare_run(
        open_target_warehouse(spark, folder), data_dir
    )
    return effects.series_counts_by_fetch(load(warehouse, delivery, catalog, FULL))


@sized
def idempotent_reload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the pending fetches, replay the last valid one and return the table sizes at each stage."""
    before, delivery, catalog = _prepare_run(
        open_target_warehouse(spark, folder), data_dir
    )
    loaded = reloaded = load(before, delivery, catalog, INCREMENTAL)
    if delivery.last_good:
        reloaded = (
            Load.begin(loaded, delivery.only([delivery.last_good]), INCREMENTAL)
            .write()
            .commit()
            .warehouse
        )
    return effects.table_sizes(
        {"before": before, "loaded": loaded, "reloaded": reloaded}
    )


@sized
def resume_interrupted_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Simulate a crash just before the last valid fetch commits, then restart the load.

    The restart relies only on the warehouse folder and the inputs. Returns the rows landed by the fetches.
    """
    ledger = read_table(spark, data_dir, "load_batches")
    warehouse, delivery, catalog = _prepare_run(
        open_target_warehouse(spark, folder), data_dir, ledger=ledger
    )
    if last_fetch := delivery.last_good:
        earlier_fetches = delivery.only(
            fetch for fetch in delivery.fetches if fetch.fetch_id < last_fetch.fetch_id
        )
        warehouse = load(warehouse, earlier_fetches, catalog, INCREMENTAL)
        Load.begin(warehouse, delivery.only([last_fetch]), INCREMENTAL).write()

    warehouse, delivery, catalog = _prepare_run(
        Warehouse.open(spark, warehouse.folder.uri()), data_dir
    )
    return effects.landed_by_fetch(load(warehouse, delivery, catalog, INCREMENTAL))


def _run(
    target: Warehouse,
    data_dir: str,
    as_of: date,
    mode: str | None = None,
    **build_options,
) -> RunReport:
    catalog, info, responses = read_tables(
        target.spark, data_dir, "series_catalog", "series_info", "api_responses"
    )
    invalid_title_counts = count_invalid_titles(
        catalog, info, target.unconsumed(responses)
    )
    return run(
        *_prepare_run(target, data_dir, **build_options),
        invalid_title_counts,
        as_of,
        mode,
    )


@sized
def run_load_and_check(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    full_refresh: bool = False,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Validate, land, load and check the pending fetches, and return the outcome of each.

    Batch IDs continue from the ledger and the landing table. The ``run`` command does the same and sets an exit code.
    """
    ledger = read_table(spark, data_dir, "load_batches")
    report = _run(
        open_target_warehouse(spark, folder),
        data_dir,
        as_of,
        FULL if full_refresh else None,
        ledger=ledger,
    )
    return records_to_df(spark, report.outcomes, schemas.OUTCOMES)


@sized
def scheduled_release(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    out: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
    nation: str = NATION,
) -> DataFrame:
    """Run the weekly job and return its steps: validate, load, check, and publish unless an error-level check fails."""
    ledger = read_table(spark, data_dir, "load_batches")
    members = read_members(spark, data_dir)
    report = _run(
        open_target_warehouse(spark, folder),
        data_dir,
        as_of,
        ledger=ledger,
        members=members,
    )
    file_count = release(open_target_site(spark, out), report, nation)
    return records_to_df(
        spark, release_steps(report, file_count), schemas.RELEASE_STEPS
    )


@sized
def check_after_each_fetch(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Load a backlog and return the violation counts after each fetch, so later corrections cannot mask a bad load."""
    report = run(
        *_prepare_run(open_target_warehouse(spark, folder), data_dir),
        {},
        as_of,
        INCREMENTAL,
    )
    check_results = (
        SimpleNamespace(
            fetch_id=outcome.fetch_id,
            **error_counts(outcome.verdicts),
            passed=outcome.passed,
        )
        for outcome in report.outcomes
        if outcome.status == SUCCEEDED
    )
    bigint_fields = dict.fromkeys(("fetch_id", *ERROR_CHECKS), schemas.BIGINT)
    return records_to_df(
        spark,
        check_results,
        StructType(schemas.required_fields(**bigint_fields, passed=schemas.BOOLEAN)),
    )


@sized
def load_late_responses(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    grace: timedelta = timedelta(hours=12),
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Load the on-time responses, rerun with all responses and return the outcome per run and fetch.

    The second run relies only on the warehouse folder and the inputs. It lands the late-arriving
    observations that no newer fetch has superseded.
    """
    catalog, responses = read_tables(spark, data_dir, "series_catalog", "api_responses")
    folder = _ensure_built(open_target_warehouse(spark, folder), data_dir).folder.uri()

    def run_load(run_number: int, available_responses: DataFrame) -> DataFrame:
        warehouse = Warehouse.open(spark, folder)
        report = run(
            warehouse,
            warehouse.receive(available_responses),
            catalog,
            {},
            as_of,
            INCREMENTAL,
        )
        return records_to_df(spark, report.outcomes, schemas.LATE_OUTCOMES).select(
            F.lit(run_number).alias("run"), "*"
        )

    return union_by_name(
        [
            run_load(1, filter_on_time_responses(responses, grace)),
            run_load(2, responses),
        ]
    )


@sized
def load_after_catalog_change(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Load with the next catalogue version and return every fact with its labels, keys and load action.

    Facts keep the labels they were inserted with. Facts of series missing from the catalogue are left unchanged.
    """
    warehouse, delivery, _ = _prepare_run(
        open_target_warehouse(spark, folder),
        data_dir,
        members=read_members(spark, data_dir),
    )
    report = run(
        warehouse,
        delivery,
        read_table(spark, data_dir, "next_catalog"),
        {},
        as_of,
        INCREMENTAL,
    )
    return effects.facts_with_actions(report.warehouse, report.labels)


@sized
def retract_batches(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    since: datetime = datetime(2025, 5, 15, tzinfo=UTC),
    before: datetime = datetime(2025, 6, 15, tzinfo=UTC),
) -> DataFrame:
    """Roll back the batches started in ``[since, before)`` and return the facts that had a version in them."""
    warehouse = _ensure_built(
        open_target_warehouse(spark, folder),
        data_dir,
        ledger=read_table(spark, data_dir, "load_batches"),
    )
    batches = warehouse.ledger().where(
        (F.col("started_at") >= since) & (F.col("started_at") < before)
    )
    return retraction_effects(retract(warehouse, batches), batches)
