"""CLI for the warehouse jobs. Exits with 0 on success, or 1 if a fetch, title validation or quality check failed."""

import argparse
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain import FULL, NATION
from tallyhouse.publishing.dashboard import publish_warehouse
from tallyhouse.publishing.release import release, release_steps
from tallyhouse.publishing.site import Site
from tallyhouse.quality.suite import describe, may_publish, run_checks, standard_checks
from tallyhouse.session import create_cluster_session, create_local_session
from tallyhouse.sources import titles
from tallyhouse.sources.catalog import load_catalog_from_files
from tallyhouse.sources.responses import read_response_files
from tallyhouse.sources.tables import (
    read_facts,
    read_members,
    read_table,
    read_tables,
    stream_table,
    table_path,
)
from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import work_folder
from tallyhouse.streaming import response_loader
from tallyhouse.warehouse.build import build
from tallyhouse.warehouse.load import FETCHES_PER_COMMIT
from tallyhouse.warehouse.retraction import retract, retraction_effects
from tallyhouse.warehouse.run import RunReport, run
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.views import register_views

MAX_DISPLAY_ROWS = 20

Options = argparse.Namespace


def _read_catalog(spark: SparkSession, options: Options) -> DataFrame:
    if options.catalog:
        return load_catalog_from_files(spark, options.catalog)
    return read_table(spark, _get_data_dir(options), "series_catalog")


def _read_responses(spark: SparkSession, options: Options) -> DataFrame:
    if options.responses:
        return read_response_files(spark, options.responses)
    return read_table(spark, _get_data_dir(options), "api_responses")


def _read_series_info(spark: SparkSession, options: Options) -> DataFrame:
    if options.series_info:
        return titles.parse_series_info(read_response_files(spark, options.series_info))
    return read_table(spark, _get_data_dir(options), "series_info")


def _get_data_dir(options: Options) -> str:
    if not options.data:
        raise SystemExit("--data is needed for the inputs that no other option names")
    return options.data


def _open_existing_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    warehouse = Warehouse.open(spark, options.warehouse)
    if not warehouse.version:
        raise SystemExit(f"there is no warehouse in {options.warehouse}")
    return warehouse


def _run_pipeline(spark: SparkSession, options: Options) -> RunReport:
    catalog = _read_catalog(spark, options)
    responses = _read_responses(spark, options)
    warehouse = Warehouse.open(spark, options.warehouse)
    delivery = warehouse.receive(responses)
    mode = FULL if options.full_refresh else None
    invalid_title_counts = titles.count_invalid_titles(
        catalog, _read_series_info(spark, options), delivery.responses
    )
    report = run(
        warehouse,
        delivery,
        catalog,
        invalid_title_counts,
        options.as_of,
        mode,
        options.fetches_per_commit,
    )
    if options.summary:
        directory, filename = posixpath.split(options.summary)
        Folder(spark, directory or ".").write_text(filename, report.to_json())
    return report


def build_command(spark: SparkSession, options: Options) -> bool:
    """Build a new warehouse from a data directory's landing table, batch ledger, catalog and dimensions."""
    data_dir = _get_data_dir(options)
    catalog, ledger = read_tables(spark, data_dir, "series_catalog", "load_batches")
    warehouse = Warehouse.open(spark, options.warehouse)
    build(
        warehouse,
        table_path(data_dir, "observations"),
        catalog,
        ledger,
        read_members(spark, data_dir),
    )
    return True


def verify_command(spark: SparkSession, options: Options) -> bool:
    """Validate the title of every series in the catalog against its labels."""
    catalog = _read_catalog(spark, options)
    series_info = _read_series_info(spark, options)
    if series_info.isEmpty():
        print("there are no answers to check the titles against")
        return False
    problems = titles.find_title_problems(catalog, series_info)
    problem_count = problems.count()
    if problem_count:
        problems.orderBy("fetch_id", "vector_id").show(MAX_DISPLAY_ROWS, truncate=False)
    print(f"series checked: {catalog.count()}, problems: {problem_count}")
    return not problem_count


def run_command(spark: SparkSession, options: Options) -> bool:
    """Validate and load pending fetches, run the quality checks and print a JSON summary."""
    report = _run_pipeline(spark, options)
    print(report.to_json())
    return report.ok


def check_command(spark: SparkSession, options: Options) -> bool:
    """Run the quality checks on a warehouse or, with --data, on a landing table."""
    facts = (
        read_facts(spark, options.data)
        if options.data
        else _open_existing_warehouse(spark, options).facts()
    )
    check_results = run_checks(facts, standard_checks(options.as_of))
    print(describe(check_results))
    return may_publish(check_results)


def publish_command(spark: SparkSession, options: Options) -> bool:
    """Publish a warehouse's downloads and dashboard data, even if quality checks fail."""
    checker = partial(run_checks, suite=standard_checks(options.as_of))
    publish_warehouse(
        Site(spark, options.out),
        _open_existing_warehouse(spark, options),
        checker,
        options.nation,
    ).show()
    return True


def release_command(spark: SparkSession, options: Options) -> bool:
    """Run the pipeline, then publish unless an error-severity check failed."""
    report = _run_pipeline(spark, options)
    files = release(Site(spark, options.out), report, options.nation)
    for step in release_steps(report, files):
        print(*("" if field is None else field for field in step), sep="\t")
    return report.ok


def retract_command(spark: SparkSession, options: Options) -> bool:
    """Roll back batches from the fact table and revision log, and show the affected facts."""
    batches = spark.range(1).select(
        F.explode(F.lit(options.batches).cast("array<bigint>")).alias("batch_id")
    )
    retraction_effects(
        retract(_open_existing_warehouse(spark, options), batches), batches
    ).show(options.rows)
    return True


def stream_command(spark: SparkSession, options: Options) -> bool:
    """Stream a data directory's response table into the warehouse, without title validation or quality checks."""
    responses = stream_table(spark, _get_data_dir(options), "api_responses")
    response_loader.start(
        responses, _read_catalog(spark, options), options.warehouse, options.every
    ).awaitTermination()
    return True


def sql_command(spark: SparkSession, options: Options) -> bool:
    """Run a SQL statement against a warehouse's tables and reporting views, and show the result."""
    register_views(
        _open_existing_warehouse(spark, options),
        options.nation,
        mentioned_in=options.statement,
    )
    spark.sql(options.statement).show(options.rows, truncate=False)
    return True


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(UTC).date()
    arg_specs = {
        "--warehouse": {"default": "warehouse", "help": "the warehouse folder"},
        "--data": {"help": "a folder of input tables, each stored as <name>.parquet"},
        "--catalog": {"help": "catalogue files in YAML or JSON, in place of the table"},
        "--responses": {
            "help": "data responses as fetch_id=<n>/*.json, in place of the table"
        },
        "--series-info": {
            "help": "title responses as fetch_id=<n>/*.json, in place of the table"
        },
        "--full-refresh": {
            "action": "store_true",
            "help": "land whole histories, not only recent periods",
        },
        "--fetches-per-commit": {
            "type": _parse_positive_int,
            "default": FETCHES_PER_COMMIT,
            "help": "only affects speed",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": today,
            "help": "the day on which freshness is judged",
        },
        "--summary": {
            "help": "a file for the run's summary, beside the one in the warehouse folder"
        },
        "--out": {"default": "site", "help": "the folder to publish to"},
        "--nation": {
            "default": NATION,
            "help": "the geography that regions are compared with",
        },
        "--every": {
            "help": "keep looking at this interval, such as '10 minutes', instead of ending"
        },
        "--rows": {
            "type": _parse_positive_int,
            "default": MAX_DISPLAY_ROWS,
            "help": "how many rows to show",
        },
        "batches": {"type": int, "nargs": "+", "help": "the ids of the batches"},
        "statement": {"help": "a query in Spark SQL"},
    }
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    parser.add_argument(
        "--cores",
        type=_parse_positive_int,
        help="run on this many cores of this machine",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable[[SparkSession, Options], bool], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])

    verify_args = ("--data", "--catalog", "--series-info")
    load_args = ("--responses", "--warehouse", "--full-refresh", "--fetches-per-commit")
    run_args = (*verify_args, *load_args, "--as-of", "--summary")
    add_command("build", build_command, "--data", "--warehouse")
    add_command("verify-series", verify_command, *verify_args)
    add_command("run", run_command, *run_args)
    add_command("check", check_command, "--warehouse", "--data", "--as-of")
    add_command(
        "publish", publish_command, "--warehouse", "--out", "--as-of", "--nation"
    )
    add_command("release", release_command, *run_args, "--out", "--nation")
    add_command("retract", retract_command, "batches", "--warehouse", "--rows")
    add_command(
        "stream", stream_command, "--data", "--catalog", "--warehouse", "--every"
    )
    add_command("sql", sql_command, "statement", "--warehouse", "--nation", "--rows")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or (
        create_local_session(options.cores)
        if options.cores
        else create_cluster_session()
    )
    with work_folder(spark):
        return 0 if options.job(spark, options) else 1
