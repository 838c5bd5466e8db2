"""Bootstrap a warehouse from an existing landing history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.operators.dimensions import DIMENSION_KEYS, Members, missing_months
from tallyhouse.operators.ranges import broadcast_if_few_rows
from tallyhouse.operators.versions import join_catalog, drop_superseded_inserts
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize, work_folder
from tallyhouse.warehouse.store import CALENDAR, CATALOG, LANDING, LEDGER, Warehouse
from tallyhouse.warehouse.validation import validate_constraints


def build(
    empty: Warehouse,
    landing_path: str,
    catalog: DataFrame,
    ledger: DataFrame | None = None,
    members: Members | None = None,
) -> Warehouse:
    """Build and commit the same star schema that loading the landing table's batches sequentially would produce.

    The full history is processed in one shuffle, and the landing table is referenced in place. Existing ``members``
    keep their surrogate keys. Later batch IDs continue from the highest ID in the landing table or ledger.
    """
    if empty.version:
        raise ValueError(f"{empty.folder.uri()} holds a warehouse already")
    landing_part = empty.adopt(LANDING, landing_path)
    ledger_df = (
        empty.read(LEDGER)
        if ledger is None
        else union_by_name([empty.read(LEDGER), ledger])
    )

    with work_folder(empty.spark):
        # Pre-aggregate to one row per date for steps that need only the date range and the highest batch ID.
        periods_df = materialize(
            landing_part.rows.groupBy("ref_period").agg(
                F.max("batch_id").alias("batch_id")
            ),
            "periods",
        )
        changes_df, catalog_parts, calendar_part, ledger_part, max_batch_id = (
            run_concurrently(
                empty.spark,
                lambda: materialize(
                    drop_superseded_inserts(landing_part.rows), "changes"
                ),
                lambda: empty.write_catalog(catalog, members or empty.members()),
                lambda: empty.write(
                    CALENDAR, missing_months(empty.read(CALENDAR), periods_df)
                ),
                lambda: empty.write(LEDGER, ledger_df),
                lambda: get_max_batch_id(periods_df, ledger_df),
            )
        )
        draft = empty.adding(landing_part, *catalog_parts, calendar_part, ledger_part)
        keys_df = broadcast_if_few_rows(
            draft.read(CATALOG).select("vector_id", *DIMENSION_KEYS)
        )
        change_parts = empty.write_changes(
            join_catalog(changes_df, keys_df, *DIMENSION_KEYS)
        )
    draft = draft.adding(*change_parts)
    validate_constraints(
        draft, [*catalog_parts, calendar_part, ledger_part, *change_parts]
    )
    return draft.commit(last_batch_id=max_batch_id, built_up_to=max_batch_id)


def get_max_batch_id(*dfs: DataFrame) -> int:
    """Return the maximum ``batch_id`` across the DataFrames, or 0 if they are all empty."""
    batch_ids_df = union_by_name(df.select("batch_id") for df in dfs)
    return batch_ids_df.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
