"""Replace a warehouse's catalog. This is committed before any fetches are loaded, regardless of their outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.operators.dimensions import extend_dimension
from tallyhouse.schemas import SERIES_CATALOG
from tallyhouse.warehouse.store import CATALOG, LANDING, PENDING_BACKFILL, Warehouse
from tallyhouse.warehouse.validation import validate_constraints


def commit_catalog(warehouse: Warehouse, catalog: DataFrame) -> Warehouse:
    """Commit a catalog and its new dimension members if it differs from the stored catalog. Facts are unchanged.

    New series are recorded in ``PENDING_BACKFILL``, since their rows may have landed before they were in the catalog.
    """
    if warehouse.has_parts(CATALOG) and _catalogs_match(
        warehouse.read(CATALOG), catalog
    ):
        return warehouse
    catalog_parts = warehouse.write_catalog(catalog, warehouse.members())
    draft = warehouse.replacing(*catalog_parts)
    validate_constraints(draft, catalog_parts)
    if warehouse.has_parts(LANDING):
        backfilled_df = warehouse.read(CATALOG).join(
            warehouse.read(PENDING_BACKFILL), "vector_id", "left_anti"
        )
        draft = draft.replacing(
            warehouse.write(
                PENDING_BACKFILL, catalog.join(backfilled_df, "vector_id", "left_anti")
            )
        )
    return draft.commit()


def disputed_members(warehouse: Warehouse, catalog: DataFrame) -> list[str]:
    """List the new indicators and industries that have conflicting attributes in the catalog.

    Each such member takes its attributes from the series with the lowest ID. The size of the collected
    result is bounded by the classifications.
    """
    conflicts_df = union_by_name(
        extend_dimension(dimension, existing_df, catalog)
        .where(F.col("state") == "conflict")
        .select(F.concat(F.lit(f"{dimension.label}: "), dimension.name).alias("member"))
        for dimension, existing_df in warehouse.members().items()
        if dimension.attributes
    )
    return sorted(row.member for row in conflicts_df.collect())


def _catalogs_match(stored_df: DataFrame, catalog: DataFrame) -> bool:
    signed_dfs = [
        catalog.withColumn("side", F.lit(1)),
        stored_df.withColumn("side", F.lit(-1)),
    ]
    diff_df = (
        union_by_name(signed_dfs)
        .groupBy(*SERIES_CATALOG.names)
        .agg(F.sum("side").alias("surplus"))
    )
    return diff_df.where(F.col("surplus") != 0).isEmpty()
