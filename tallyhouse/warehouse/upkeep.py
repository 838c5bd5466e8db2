"""Maintenance jobs that update part of the star schema outside the regular loads."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.domain import FACT_KEY, FULL
from tallyhouse.frames import union_by_name
from tallyhouse.functions.dates import is_date_key, month_from_key
from tallyhouse.functions.hashing import row_hash
from tallyhouse.operators.dimensions import (
    Dimension,
    Members,
    extend_dimension,
    missing_months,
    with_surrogate_keys,
)
from tallyhouse.operators.upsert import with_date_key, get_latest_conformed, merge_facts
from tallyhouse.operators.versions import get_latest_versions, extract_revisions
from tallyhouse.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    LOCAL_TIME,
    SERIES_CATALOG,
    STORED_FACTS,
    STRING,
    optional_fields,
    required_fields,
    required_columns,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.commits import Part, Table
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.build import get_max_batch_id
from tallyhouse.warehouse.ledger import Batch
from tallyhouse.warehouse.listing import commit_catalog
from tallyhouse.warehouse.load import backfill
from tallyhouse.warehouse.store import (
    CALENDAR,
    CATALOG,
    FACTS,
    LEDGER,
    MEMBERS,
    REVISIONS,
    Warehouse,
)

# The fact table with audit columns for each row's merge action. These columns are hidden from fact table readers.
_MERGE_AUDIT_FIELDS = optional_fields(
    action=STRING, is_revision=BOOLEAN, old_value=DOUBLE, old_release_time=LOCAL_TIME
)
_MERGED_FACTS = replace(
    FACTS, layout=StructType(FACTS.layout.fields + _MERGE_AUDIT_FIELDS)
)

# Landed rows of new series with a label missing from their source file, staged here until the catalog provides it.
UNLABELLED_FACTS = Table(
    "unlabelled_facts",
    StructType(
        required_fields(vector_id=BIGINT, date_key=INT)
        + optional_fields(
            value=DOUBLE, status_code=INT, symbol_code=INT, release_time=LOCAL_TIME
        )
        + required_fields(first_loaded_batch=BIGINT)
    ),
    FACT_KEY,
)


def import_facts(
    warehouse: Warehouse,
    facts_df: DataFrame,
    members: Members,
    catalog_df: DataFrame,
    ledger_df: DataFrame,
) -> Warehouse:
    """Commit a copy of another warehouse's facts and dimensions, dropping exact duplicate facts with no other cleanup.

    The catalog is filtered to series with matching dimension members. Batch ids continue from the ledger's highest id.
    """
    *parts, last_batch_id = run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.write, MEMBERS[dimension], df)
            for dimension, df in members.items()
        ),
        lambda: _write_missing_months(warehouse, facts_df),
        lambda: warehouse.write_facts(facts_df.distinct()),
        lambda: warehouse.write(CATALOG, with_surrogate_keys(catalog_df, members)),
        lambda: get_max_batch_id(ledger_df),
    )
    return warehouse.replacing(*parts).commit(last_batch_id=last_batch_id)


def merge_staged(warehouse: Warehouse, landed_df: DataFrame) -> DataFrame:
    """Upsert the latest landed version of each point into the fact table as one batch, logging the updates.

    The whole fact table is rewritten, which suits a source that affects most rows. No rows are
    deleted. Return the merged table with the ``action`` taken for each row. If nothing changed,
    no commit is made.
    """
    batch = Batch.start(warehouse.last_batch_id + 1, None, FULL)
    staged_df = get_latest_conformed(landed_df, warehouse.read(CATALOG))
    merged_df = merge_facts(
        warehouse.read(FACTS).drop("row_hash"), staged_df, batch.batch_id
    )
    facts_part = warehouse.write(
        _MERGED_FACTS, merged_df.withColumn("row_hash", row_hash())
    )
    calendar_part, revisions_part, action_counts = run_concurrently(
        warehouse.spark,
        lambda: _write_missing_months(warehouse, facts_part.rows),
        lambda: warehouse.write(REVISIONS, extract_revisions(facts_part.rows)),
        lambda: dict(facts_part.rows.groupBy("action").count().collect()),
    )
    batch = batch.succeeded(
        inserted=action_counts.get("inserted", 0),
        revised=action_counts.get("updated", 0),
    )
    if batch.changed:
        ledger_part = warehouse.write_records(LEDGER, [batch])
        warehouse.replacing(facts_part).adding(
            calendar_part, revisions_part, ledger_part
        ).commit(last_batch_id=batch.batch_id)
    return facts_part.rows.select(*STORED_FACTS.names, "action")


def _write_missing_months(warehouse: Warehouse, facts_df: DataFrame) -> Part:
    periods_df = facts_df.where(is_date_key(F.col("date_key"))).select(
        month_from_key(F.col("date_key")).alias("ref_period")
    )
    return warehouse.write(
        CALENDAR, missing_months(warehouse.read(CALENDAR), periods_df)
    )


def add_series(warehouse: Warehouse, series_df: DataFrame, batch_id: int) -> DataFrame:
    """Add series to the catalog, backfill their landed rows as one batch and return their facts.

    A series with a missing label cannot be loaded into the star schema, so its rows go to ``UNLABELLED_FACTS``.
    They are loaded normally once a catalog provides the label. Reruns are idempotent.
    """
    new_series_df = series_df.join(warehouse.read(CATALOG), "vector_id", "left_anti")
    labelled_df = new_series_df.dropna(subset=required_columns(SERIES_CATALOG))
    with_catalog = commit_catalog(
        warehouse,
        union_by_name([warehouse.read(CATALOG), labelled_df]).select(
            *SERIES_CATALOG.names
        ),
    )
    backfilled = backfill(with_catalog, batch_id)

    # Materialize so that a small series list can filter the landing table before the shuffle.
    unlabelled_df = materialize(
        series_df.join(backfilled.read(CATALOG), "vector_id", "left_anti"), "unlabelled"
    )
    latest_df = with_date_key(
        get_latest_versions(backfilled.landed()).join(
            unlabelled_df, "vector_id", "left_semi"
        )
    )
    audited_df = latest_df.withColumn(
        "first_loaded_batch", F.lit(batch_id).cast("long")
    )
    backfilled = backfilled.inserting(UNLABELLED_FACTS, audited_df).commit()
    loaded_facts_df = backfilled.read(FACTS).join(series_df, "vector_id", "left_semi")
    pending_facts_df = backfilled.read(UNLABELLED_FACTS).join(
        unlabelled_df, "vector_id", "left_semi"
    )
    return union_by_name([loaded_facts_df, pending_facts_df]).select(
        *UNLABELLED_FACTS.layout.names
    )


def add_members(
    warehouse: Warehouse, existing_members: Members, catalog_df: DataFrame
) -> DataFrame:
    """Commit dimension tables containing the existing members and any new ones from the catalog.

    A new member whose series have conflicting attributes is excluded for manual resolution. Return
    every member name with its ``state``: kept, added or conflict.
    """

    def write_dimension(dimension: Dimension) -> tuple[Part, DataFrame]:
        members_df = materialize(
            extend_dimension(dimension, existing_members[dimension], catalog_df),
            dimension.table,
        )
        no_conflict = F.col("state") != "conflict"
        report_df = members_df.select(
            F.lit(dimension.label).alias("dimension"),
            F.col(dimension.name).alias("member_name"),
            "state",
            F.when(no_conflict, F.col(dimension.key)).alias("member_key"),
            *(
                F.when(no_conflict, F.col(attribute)).alias(attribute)
                for attribute in dimension.attributes
            ),
        )
        return (
            warehouse.write(MEMBERS[dimension], members_df.where(no_conflict)),
            report_df,
        )

    parts, report_dfs = zip(
        *run_concurrently(
            warehouse.spark,
            *(partial(write_dimension, dimension) for dimension in existing_members),
        )
    )
    warehouse.replacing(*parts).commit()
    return union_by_name(report_dfs)
