"""Range pruning that keeps rows that cannot match out of a join's shuffle.

A load or retraction affects a range of months in some series. It has too many keys to broadcast, but the min and max
of each series' range are small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limit for tables with a few numeric columns. Larger tables are not broadcast, which only affects performance.
MAX_BROADCAST_ROWS = 3_000_000


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Broadcast a table with a few numeric columns unless it exceeds ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def split_by_range(
    rows: DataFrame, keys_df: DataFrame, group_col: str, order: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match a key and those outside their group's key range.

    If there are too many groups to broadcast, all rows are treated as possible matches.
    """
    bounds_df = keys_df.groupBy(group_col).agg(
        F.min(order).alias("_lowest"), F.max(order).alias("_highest")
    )
    if bounds_df.count() > MAX_BROADCAST_ROWS:
        return rows, rows.limit(0)
    joined_df = rows.join(F.broadcast(bounds_df), group_col, "left")
    in_range = F.coalesce(
        F.col(order).between(F.col("_lowest"), F.col("_highest")), F.lit(False)
    )
    return joined_df.where(in_range).select(*rows.columns), joined_df.where(
        ~in_range
    ).select(*rows.columns)
