"""Build the star schema, extend its dimensions and merge into its fact table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.domain import FACT_KEY
from tallyhouse.frames import union_by_name
from tallyhouse.operators import dimensions
from tallyhouse.operators.upsert import get_latest_conformed
from tallyhouse.plans.defaults import sized, open_target_warehouse
from tallyhouse.sources.catalog import explode_catalog_entries, newly_listed
from tallyhouse.sources.tables import read_members, read_table, read_tables, table_path
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse import upkeep
from tallyhouse.warehouse.build import build, get_max_batch_id
from tallyhouse.warehouse.store import CALENDAR, FACTS, LANDING


@sized
def build_warehouse(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the dimensions, calendar, facts and revision log from the landing history, and return the facts."""
    catalog = read_table(spark, data_dir, "series_catalog")
    members = read_members(spark, data_dir)
    warehouse = build(
        open_target_warehouse(spark, folder),
        table_path(data_dir, "observations"),
        catalog,
        members=members,
    )
    return warehouse.read(FACTS).select(*schemas.STORED_FACTS.names)


def conform_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each observation whose labels exist in the dimensions, with fact table keys."""
    landed, catalog = read_tables(spark, data_dir, "observations", "series_catalog")
    keyed_catalog = materialize(
        dimensions.with_surrogate_keys(catalog, read_members(spark, data_dir)),
        "keyed-catalog",
    )
    return get_latest_conformed(landed, keyed_catalog)


def merge_into_stored_facts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the staged values into a copy of the stored facts and return every row with its merge action."""
    landed, facts, catalog, ledger = read_tables(
        spark,
        data_dir,
        "observations",
        "stored_facts",
        "series_catalog",
        "load_batches",
    )
    warehouse = open_target_warehouse(spark, folder)
    if not warehouse.version:
        warehouse = upkeep.import_facts(
            warehouse, facts, read_members(spark, data_dir), catalog, ledger
        )
    return upkeep.merge_staged(warehouse, landed)


def backfill_newly_catalogued(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill and return the facts of series that were landed before a catalogue file listed them.

    If the folder has no warehouse, one is created with the landing history and only these series.
    """
    catalog, ledger, configs = read_tables(
        spark, data_dir, "series_catalog", "load_batches", "catalog_configs"
    )
    new_series = materialize(
        newly_listed(explode_catalog_entries(configs), catalog), "newly-listed"
    )
    warehouse = open_target_warehouse(spark, folder)
    batch_id = max(warehouse.last_batch_id, get_max_batch_id(ledger)) + 1
    if not warehouse.version:
        history = warehouse.adopt(LANDING, table_path(data_dir, "observations"))
        warehouse = warehouse.adding(history).commit(
            last_batch_id=get_max_batch_id(history.rows, ledger)
        )
    facts = upkeep.add_series(warehouse, new_series, batch_id)
    return facts.join(new_series, "vector_id").select(
        *FACT_KEY, "config_id", *facts.drop(*FACT_KEY).columns
    )


def load_dimension_members(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add new dimension members from the catalogue and return each member's status: kept, added or in conflict."""
    warehouse = open_target_warehouse(spark, folder)
    existing_members = (
        warehouse.members() if warehouse.version else read_members(spark, data_dir)
    )
    return upkeep.add_members(
        warehouse, existing_members, read_table(spark, data_dir, "series_catalog")
    )


def dimension_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator and industry attributes that differ between the catalogue and the dimension tables."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return union_by_name(
        dimensions.find_attribute_conflicts(
            dimension, read_table(spark, data_dir, dimension.table), catalog
        )
        for dimension in dimensions.DIMENSIONS
        if dimension.attributes
    )


def month_calendar(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extend the stored month calendar to cover the full landing history, and return it."""
    warehouse = open_target_warehouse(spark, folder)
    new_months = dimensions.missing_months(
        warehouse.read(CALENDAR), read_table(spark, data_dir, "observations")
    )
    return (
        warehouse.adding(warehouse.write(CALENDAR, new_months)).commit().read(CALENDAR)
    )


def monthly_series_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts in long format, with their surrogate keys resolved to labels."""
    facts = read_table(spark, data_dir, "stored_facts").select(
        *FACT_KEY, *dimensions.DIMENSION_KEYS, "value"
    )
    return dimensions.monthly_series(facts.distinct(), read_members(spark, data_dir))
