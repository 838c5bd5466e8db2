"""Skew-aware joins to a lookup table with one row per key, where a hot key may dominate the other side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
HOT_KEY_PARTS = 10_000
MIN_HOT_ROWS = 100


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a table can be broadcast. Scans it, as Spark's estimate after a filter is not a reliable bound."""
    return (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) < MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast the table if it passes :func:`is_broadcastable`; otherwise leave it to a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    uses: Column,
    total_uses: int,
    salt: Column,
) -> DataFrame:
    """Left-join a lookup table without sending all rows of a hot key to one task.

    ``uses`` is an upper bound on the rows matching each lookup row, and sums to at most ``total_uses``. Fewer than
    ``HOT_KEY_PARTS`` keys can exceed ``total_uses / HOT_KEY_PARTS``, so these hot keys are broadcast. Rows with
    a hot or null key are distributed by ``salt`` in the shuffle join that handles the remaining keys.
    """
    values = F.struct(*(name for name in table.columns if name != key))
    is_hot = uses > max(MIN_HOT_ROWS, total_uses // HOT_KEY_PARTS)
    hot_df = table.where(is_hot).select(key, values.alias("_hot"))
    cold_df = table.where(~is_hot).select(
        key, F.xxhash64(key).alias("_route"), values.alias("_cold")
    )
    salted_key = F.when(
        F.col("_hot").isNull() & F.col(key).isNotNull(), F.xxhash64(key)
    ).otherwise(F.xxhash64(salt))
    joined_df = (
        rows.join(F.broadcast(hot_df), key, "left")
        .withColumn("_route", salted_key)
        .join(cold_df, [key, "_route"], "left")
    )
    return joined_df.withColumn("_hot", F.coalesce("_hot", "_cold")).select(
        *rows.columns, "_hot.*"
    )


def skew_aware_join(
    rows: DataFrame, table: DataFrame, key: str, *, required: bool = True
) -> DataFrame:
    """Join unaggregated rows to a lookup table: an inner join if ``required``, otherwise a left join.

    A small table is broadcast. For a large one, rows are first counted per key so that :func:`salted_lookup_join`
    can salt the hot keys.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, "inner" if required else "left")
    # Keys missing from the lookup table can also be hot, so include every key in the input.
    key_counts_df = rows.groupBy(key).agg(F.count("*").alias("_uses"))
    lookup_df = materialize(
        key_counts_df.join(table.withColumn("_listed", F.lit(True)), key, "left"),
        "used-keys",
    )
    total = lookup_df.agg(F.sum("_uses")).first()[0] or 0
    joined_df = salted_lookup_join(
        rows,
        lookup_df,
        key,
        uses=F.col("_uses"),
        total_uses=total,
        salt=F.struct(*rows.columns),
    )
    return (joined_df.where("_listed") if required else joined_df).drop(
        "_uses", "_listed"
    )
