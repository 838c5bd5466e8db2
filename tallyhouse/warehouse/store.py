"""Table definitions and read/write access for a warehouse folder."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.domain import FACT_KEY, POINT_KEY, RESPONSE_KEY
from tallyhouse.functions.dates import is_date_key
from tallyhouse.functions.hashing import row_hash
from tallyhouse.operators.dimensions import (
    GEOGRAPHY,
    INDICATOR,
    INDUSTRY,
    LABELLING_KEY,
    Dimension,
    Members,
    extend_dimension,
    labellings,
    with_surrogate_keys,
)
from tallyhouse.operators.facts import Facts
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.operators.versions import extract_revisions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.storage.commits import Part, Snapshot, Table
from tallyhouse.storage.scratch import materialize

LANDING = Table("observations", schemas.OBSERVATIONS, ("batch_id", *POINT_KEY))
COMPACTED_LANDING = Table("compacted_observations", LANDING.layout, LANDING.key)
LEDGER = Table("load_batches", schemas.LEDGER, ("batch_id",))
# Ledger rows for the load in progress. They move to the ledger when it finishes.
OPEN_BATCHES = Table("open_batches", schemas.LEDGER, ("batch_id",))
CATALOG = Table("series_catalog", schemas.KEYED_CATALOG, ("vector_id",))
# Newly cataloged series whose landed history is not in the fact table yet. The next valid batch backfills it.
PENDING_BACKFILL = Table(
    "unfilled_series", StructType([schemas.SERIES_CATALOG["vector_id"]]), ("vector_id",)
)
# Every response that was loaded or rejected. All others are pending, regardless of the age of their fetch.
CONSUMED = Table("consumed_responses", schemas.CONSUMED_RESPONSES, RESPONSE_KEY)
# Partitioned by year and sorted by month, so that a load reads and rewrites only the affected partitions.
FACTS = Table(
    "facts",
    schemas.FACTS,
    ("date_key", "vector_id"),
    upserted=True,
    partition="date_key DIV 100",
    series="vector_id",
)
# Retracted batches and the affected facts, each with the commit version of the retraction.
RETRACTED = Table("retracted_batches", schemas.RETRACTED_BATCHES, ("batch_id",))
RETRACTED_FACTS = Table(
    "retracted_facts", schemas.RETRACTED_FACTS, ("retracted_in", *FACT_KEY)
)
REVISIONS = Table("revisions", schemas.REVISIONS, ("batch_id", *FACT_KEY))
CALENDAR = Table("dim_date", schemas.DIM_DATE, ("date_key",))
MEMBERS = {
    GEOGRAPHY: Table(GEOGRAPHY.table, schemas.DIM_GEOGRAPHY, (GEOGRAPHY.key,)),
    INDICATOR: Table(INDICATOR.table, schemas.DIM_INDICATOR, (INDICATOR.key,)),
    INDUSTRY: Table(INDUSTRY.table, schemas.DIM_INDUSTRY, (INDUSTRY.key,)),
}
TABLES = (
    LANDING,
    LEDGER,
    CATALOG,
    FACTS,
    REVISIONS,
    CALENDAR,
    *MEMBERS.values(),
    CONSUMED,
    RETRACTED,
    RETRACTED_FACTS,
)


class Warehouse(Snapshot):
    """A snapshot of the landing table, ledger, catalog, star schema and revision log at a single commit."""

    @property
    def last_batch_id(self) -> int:
        """The highest batch id assigned so far."""
        return self.marks.get("last_batch_id", 0)

    @property
    def built_up_to(self) -> int:
        """The last batch id in the history the warehouse was built from. Later batches came from loads."""
        return self.marks.get("built_up_to", 0)

    @property
    def last_fetch_id(self) -> int | None:
        """The high-water mark of loaded or rejected fetch ids. New responses at or below it are late."""
        return self.marks.get("last_fetch_id")

    def unconsumed(self, responses_df: DataFrame) -> DataFrame:
        """Return the raw responses that have been neither loaded nor rejected."""
        return responses_df.join(self.read(CONSUMED), list(RESPONSE_KEY), "left_anti")

    def receive(self, responses_df: DataFrame) -> Delivery:
        """Parse and validate the :meth:`unconsumed` responses."""
        return Delivery.receive(
            responses_df, self.read(CONSUMED) if self.has_parts(CONSUMED) else None
        )

    def is_late(self, fetch_id: int) -> bool:
        """Return whether responses from this fetch or a newer one have already been consumed."""
        return self.last_fetch_id is not None and fetch_id <= self.last_fetch_id

    def ledger(self) -> DataFrame:
        """Return one row per batch, including running ones. ``retracted_in`` is the commit that retracted it."""
        return (
            self.read(LEDGER)
            .unionByName(self.read(OPEN_BATCHES))
            .join(self.read(RETRACTED), "batch_id", "left")
        )

    def landed(self) -> DataFrame:
        """Return the landing table, excluding retracted batches."""
        if not self.has_parts(RETRACTED):
            return self.read(LANDING)
        joined_df = skew_aware_join(
            self.read(LANDING), self.read(RETRACTED), "batch_id", required=False
        )
        return joined_df.where(F.isnull("retracted_in")).drop("retracted_in")

    def members(self) -> Members:
        """Return the geography, indicator and industry dimension tables."""
        return {dimension: self.read(table) for dimension, table in MEMBERS.items()}

    def facts(
        self,
        catalog_df: DataFrame | None = None,
        *,
        table: DataFrame | None = None,
        labels: DataFrame | None = None
    ) -> Facts:
        """Return the facts with their insert-time labels, as used by all reports, checks and views.

        The catalog defines which series should have facts and defaults to the stored one. Callers that already have
        the fact ``table`` or its :func:`labellings` (``labels``) can pass them to avoid recomputation.
        """
        valid_facts_df = (self.read(FACTS) if table is None else table).where(
            is_date_key(F.col("date_key"))
        )
        if labels is None:
            series_df = self.read(CATALOG) if catalog_df is None else catalog_df
            labels = materialize(
                labellings(valid_facts_df, self.members(), series_df), "labellings"
            )
        return Facts.from_table(valid_facts_df, labels, LABELLING_KEY)

    def write_catalog(
        self, catalog_df: DataFrame, existing_members: Members
    ) -> list[Part]:
        """Write the dimensions extended with the catalog's new members, then the catalog with their surrogate keys."""

        def write_dimension(dimension: Dimension) -> Part:
            return self.write(
                MEMBERS[dimension],
                extend_dimension(dimension, existing_members[dimension], catalog_df),
            )

        dimension_parts = run_concurrently(
            self.spark,
            *(partial(write_dimension, dimension) for dimension in existing_members)
        )
        keyed_df = with_surrogate_keys(
            catalog_df,
            {
                dimension: part.rows
                for dimension, part in zip(existing_members, dimension_parts)
            },
        )
        return [*dimension_parts, self.write(CATALOG, keyed_df)]

    def write_facts(self, facts_df: DataFrame) -> Part:
        """Write fact rows with their row hash."""
        return self.write(FACTS, facts_df.withColumn("row_hash", row_hash()))

    def write_changes(self, changes_df: DataFrame) -> list[Part]:
        """Write revisions and current facts from the same change log, so that the two tables stay consistent."""
        return run_concurrently(
            self.spark,
            lambda: self.write(REVISIONS, extract_revisions(changes_df)),
            lambda: self.write_facts(changes_df.where("is_current")),
        )
