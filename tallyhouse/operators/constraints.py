"""Queries for violations of unique, not-null and foreign key constraints, which plain files do not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. As in SQL, rows with a null key column are exempt."""
    key_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.where(F.col("row_count") > 1)


def find_duplicate_rows(
    df: DataFrame, key_cols: Sequence[str], candidates: DataFrame
) -> DataFrame:
    """Like :func:`find_duplicate_keys`, but also count ``distinct_rows`` per key; 1 means exact duplicates only.

    Only rows that match ``candidates`` on all of its columns are counted. Spark filters out the rest
    before the shuffle if ``candidates`` is small enough to broadcast.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .join(candidates, candidates.columns, "left_semi")
        .dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``total_rows`` and ``null_rows`` for each column in a single scan, even if the table is empty."""
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in columns)
    )
    return counts.unpivot("total_rows", list(columns), "column_name", "null_rows")


def unpivot_keys(df: DataFrame, key_cols: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot numeric key columns into ``column_name`` and ``key_value``, dropping null keys."""
    wide_df = df.select(*id_cols, *(F.col(name).cast("long") for name in key_cols))
    long_df = wide_df.unpivot(list(id_cols), list(key_cols), "column_name", "key_value")
    return long_df.where(F.isnotnull("key_value"))


def find_orphan_keys(
    foreign_keys: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign keys, in :func:`unpivot_keys` format, that are missing from their parent table."""
    parent_keys = union_by_name(
        unpivot_keys(parent, [column]) for column, parent in parents.items()
    )
    return foreign_keys.join(parent_keys, ["column_name", "key_value"], "left_anti")
