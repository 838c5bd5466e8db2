"""Random ordering and prefix sums that keep partitions balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import quoted_col

COPIES_PER_TASK = 4096


def has_duplicate_ids(rows: DataFrame, id_col: str) -> bool:
    """Return whether any id occurs more than once, treating nulls as equal. Only the id column is read."""
    return (
        not rows.groupBy(quoted_col(id_col).alias("id"))
        .count()
        .where("count > 1")
        .isEmpty()
    )


def with_random_keys(rows: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Wrap each row in a ``record`` struct and add ``lot``, a seeded random 64-bit key.

    Keys depend only on the rows and the seed, so they are stable across task retries. If there are duplicate ids,
    the key is hashed from the whole row, and identical rows are numbered so that they also get different keys.
    """
    records = rows.select(F.struct("*").alias("record"))
    if not has_duplicate_ids(rows, id_col):
        return records.withColumn(
            "lot", F.xxhash64(F.lit(seed), F.col("record")[id_col])
        )

    counts = records.groupBy("record").count()
    chunks = counts.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(COPIES_PER_TASK))),
    )
    chunks = chunks.where("first = 0").unionByName(
        chunks.where("first > 0").repartition("first")
    )
    last_index = F.least(F.col("first") + COPIES_PER_TASK, F.col("count")) - 1
    copies = chunks.select(
        "record", F.explode(F.sequence("first", last_index)).alias("copy")
    )
    return copies.select(
        "record", F.xxhash64(F.lit(seed), F.to_json("record"), "copy").alias("lot")
    )


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    *,
    by: Sequence[str],
    stretch: Column,
    order: Sequence[str]
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group, ordered by ``stretch`` and then ``order``.

    ``stretch`` splits each group into ranges. A window partition holds either one range or one subtotal per range,
    never the whole group. Keys must not be null, and the input is read twice.
    """
    keys = [*by, "_stretch"]
    rows = rows.withColumns({"_stretch": stretch, "_amount": amount})

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - F.col("_amount")

    subtotals = rows.groupBy(*keys).agg(F.sum("_amount").alias("_amount"))
    offsets = subtotals.select(*keys, sum_preceding(by, ["_stretch"]).alias("_base"))
    local_sums = rows.withColumn(output_col, sum_preceding(keys, order)).join(
        offsets, keys
    )
    return local_sums.withColumn(output_col, F.col("_base") + F.col(output_col)).drop(
        "_stretch", "_amount", "_base"
    )
