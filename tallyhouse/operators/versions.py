"""Latest-version selection and change detection for data points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.domain import POINT_KEY, TRACKED_COLUMNS
from tallyhouse.functions.dates import date_key, is_month_start
from tallyhouse.functions.hashing import row_hash
from tallyhouse.operators.ordered import (
    WindowLookup,
    OrderedGroups,
    next_value,
    min_before,
    previous,
)


def get_latest_versions(
    landing_df: DataFrame, keys: Sequence[str] = POINT_KEY, order: str = "batch_id"
) -> DataFrame:
    """Return the row with the highest ``order`` per key, preserving nulls. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so any number of versions of a point are combined before the shuffle.
    """
    value_cols = [name for name in landing_df.columns if name not in keys]
    return landing_df.groupBy(*keys).agg(
        *(F.max_by(name, order).alias(name) for name in value_cols)
    )


def stage_versions(landing_df: DataFrame) -> DataFrame:
    """Build the staging layer: the latest landed version of every point, with its row hash."""
    return get_latest_versions(landing_df).select(
        *POINT_KEY, *TRACKED_COLUMNS, "release_time", row_hash().alias("row_hash")
    )


def with_period_rank(points_df: DataFrame, *series_keys: str) -> DataFrame:
    """Rank each series' periods as ``position``, 1 for the latest. Periods must be unique within a series."""
    newest_first = Window.partitionBy(*series_keys).orderBy(F.desc("ref_period"))
    return points_df.withColumn("position", F.row_number().over(newest_first))


def get_latest_periods(
    points_df: DataFrame, num_periods: int, *series_keys: str
) -> DataFrame:
    """Return each series' latest periods with their ``position``. Gaps extend the window further back."""
    return with_period_rank(points_df, *series_keys).where(
        F.col("position") <= num_periods
    )


def filter_month_starts(landing_df: DataFrame) -> DataFrame:
    """Keep rows dated the first of a month; only these can become facts."""
    return landing_df.where(is_month_start("ref_period"))


def join_catalog(df: DataFrame, catalog_df: DataFrame, *catalog_cols: str) -> DataFrame:
    """Add the named catalogue columns, dropping series that are not in the catalogue."""
    return df.join(catalog_df.select("vector_id", *catalog_cols), "vector_id")


def group_version_histories(
    landing_df: DataFrame, *columns: str, watched: Sequence[str] = ()
) -> OrderedGroups:
    """Group each point's versions in batch order, keeping the named columns.

    If some columns are ``watched``, versions that change none of them may be dropped.
    """
    return OrderedGroups.of(
        landing_df.select(*POINT_KEY, "batch_id", *columns),
        POINT_KEY,
        "batch_id",
        watched,
    )


def tracked_fields_struct(prefix: str = "") -> Column:
    """Pack the fields that define a revision into a struct for null-safe comparison."""
    return F.struct(*(F.col(prefix + name).alias(name) for name in TRACKED_COLUMNS))


def classify_versions(
    versions: OrderedGroups, **lookups: WindowLookup
) -> OrderedGroups:
    """Compare each version with the previous one, adding ``is_first``, ``is_revision`` and the ``old_`` fields.

    A duplicate row is neither a first version nor a revision, and has its own batch as ``old_batch_id``.
    Additional lookups are evaluated in the same pass.
    """
    lag_lookups = {
        f"old_{name}": previous(name) for name in ("batch_id", *TRACKED_COLUMNS)
    }
    is_first = F.isnull("old_batch_id")
    flags = {
        "is_first": is_first,
        "is_revision": ~is_first
        & (tracked_fields_struct() != tracked_fields_struct("old_")),
    }
    return versions.annotate(**lag_lookups, **lookups).apply(
        lambda df: df.withColumns(flags)
    )


def changes(landing_df: DataFrame, *extra_cols: str) -> OrderedGroups:
    """Return first versions and revisions with their ``ref_year``, dropping duplicates and unchanged re-reads.

    Rows are co-located by series and year: they are similar, so they compress well in the shuffle and output files.
    """
    df = landing_df.select(
        *POINT_KEY,
        "batch_id",
        *TRACKED_COLUMNS,
        *extra_cols,
        F.year("ref_period").alias("ref_year"),
    )
    year_key = ("vector_id", "ref_year")
    versions = OrderedGroups.of(
        df, (*year_key, "ref_period"), "batch_id", TRACKED_COLUMNS, together=year_key
    )
    return classify_versions(versions).where(F.col("is_first") | F.col("is_revision"))


def compact_versions(landing_df: DataFrame) -> DataFrame:
    """Keep only the landing rows that the facts and revision log depend on, with all their columns."""
    extra_cols = [
        name
        for name in landing_df.columns
        if name not in (*POINT_KEY, "batch_id", *TRACKED_COLUMNS)
    ]
    return changes(landing_df, *extra_cols).rows.select(*landing_df.columns)


def build_change_log(landing_df: DataFrame) -> DataFrame:
    """Return every insert and update that loading the batches in order would make, regardless of the catalogue.

    The ``old_`` fields come from the point's previous change, which is the fact's state before
    this one. ``is_current`` marks the change that holds the fact's current state.
    """
    change_log = changes(filter_month_starts(landing_df), "release_time").annotate(
        old_release_time=previous("release_time"),
        first_batch=min_before(F.col("batch_id")),
        next_batch=next_value("batch_id"),
    )
    return change_log.rows.select(
        "vector_id",
        date_key("ref_period").alias("date_key"),
        *TRACKED_COLUMNS,
        "release_time",
        F.coalesce("first_batch", "batch_id").alias("first_loaded_batch"),
        F.col("batch_id").alias("last_changed_batch"),
        "old_value",
        "old_release_time",
        "is_revision",
        F.isnull("next_batch").alias("is_current"),
    )


def drop_superseded_inserts(landing_df: DataFrame) -> DataFrame:
    """Return the current facts and revisions from :func:`build_change_log`, dropping inserts that were later revised."""
    return build_change_log(landing_df).where(
        F.col("is_current") | F.col("is_revision")
    )


def extract_revisions(change_log_df: DataFrame) -> DataFrame:
    """Select the updates from a change log, using the revision table's schema."""
    return change_log_df.where("is_revision").select(
        "vector_id",
        "date_key",
        F.col("last_changed_batch").alias("batch_id"),
        "old_value",
        F.col("value").alias("new_value"),
        "old_release_time",
        F.col("release_time").alias("new_release_time"),
    )
