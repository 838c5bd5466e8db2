"""Exact sets of periods, stored as bitmaps with 64 months per word.

Finding which periods are present would otherwise shuffle every row to deduplicate them.
Bitwise OR supports partial aggregation, so duplicates and hot series are combined before the shuffle,
which then carries one row per five years of a series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_from_number, month_number

WORD_SHIFT = 6


def _word_index(month: Column) -> Column:
    return F.shiftright(month, WORD_SHIFT)


def _place(month: Column) -> Column:
    return F.pmod(month, F.lit(1 << WORD_SHIFT))


def _bit_mask(month: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), _place(month))


def pack_period_bitmaps(df: DataFrame, period_col: str, *keys: str) -> DataFrame:
    """Pack each key's distinct dates into bitmap rows of ``day`` (of the month), ``word`` and ``bits``.

    For each bitmap, ``periods`` is the distinct date count, ``row_count`` is the input row count, and
    ``first_period`` and ``last_period`` are the earliest and latest dates.
    """
    numbered_df = df.withColumn("_month", month_number(period_col))
    month = F.col("_month")
    return (
        numbered_df.groupBy(
            *keys,
            F.dayofmonth(period_col).alias("day"),
            _word_index(month).alias("word"),
        )
        .agg(
            F.bit_or(_bit_mask(month)).alias("bits"),
            F.count("*").alias("row_count"),
            F.min(period_col).alias("first_period"),
            F.max(period_col).alias("last_period"),
        )
        .withColumn("periods", F.bit_count("bits"))
    )


def unpack_period_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    """Explode :func:`pack_period_bitmaps` output to one row per date, identified by ``day``, ``word`` and ``place``."""
    positions_df = bitmaps_df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit((1 << WORD_SHIFT) - 1)))
    )
    return positions_df.where(F.bit_get("bits", "place") == 1)


def count_rows_per_batch(landing_df: DataFrame) -> DataFrame:
    """Count each batch's landing rows as ``rows_landed``, counting duplicates once."""
    bitmaps_df = pack_period_bitmaps(landing_df, "ref_period", "batch_id", "vector_id")
    return bitmaps_df.groupBy("batch_id").agg(F.sum("periods").alias("rows_landed"))


def build_month_sets(df: DataFrame, month_col: str, *keys: str) -> DataFrame:
    """Aggregate first-of-month dates into one month set per key.

    Returns ``first_month``, ``last_month``, the number of ``months`` present, the number
    ``skipped`` in between, and the ``month_set`` itself, whose size is bounded by the date range.
    """
    month_sets_df = (
        pack_period_bitmaps(df, month_col, *keys)
        .groupBy(*keys)
        .agg(
            F.min("first_period").alias("first_month"),
            F.max("last_period").alias("last_month"),
            F.sum("periods").alias("months"),
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                "month_set"
            ),
        )
    )
    return _with_missing_count(month_sets_df)


def merge_month_sets(
    month_sets_df: DataFrame, key: str | list[str], *extra_cols: str
) -> DataFrame:
    """Merge disjoint :func:`build_month_sets` rows into one per key, taking ``extra_cols`` from the latest set."""

    def union_bitmaps(left: Column, right: Column) -> Column:
        return F.map_zip_with(
            left, right, lambda _, a, b: F.coalesce(a.bitwiseOR(b), a, b)
        )

    empty_set = F.create_map().cast("map<int, bigint>")
    merged_df = (
        month_sets_df.where(F.isnotnull("month_set"))
        .groupBy(key)
        .agg(
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
            F.sum("months").alias("months"),
            F.aggregate(F.collect_list("month_set"), empty_set, union_bitmaps).alias(
                "month_set"
            ),
            *(F.max_by(name, "last_month").alias(name) for name in extra_cols),
        )
    )
    return _with_missing_count(merged_df)


def _with_missing_count(month_sets_df: DataFrame) -> DataFrame:
    span = month_number("last_month") - month_number("first_month") + 1
    return month_sets_df.withColumn("skipped", span - F.col("months"))


def explode_present_months(month_sets_df: DataFrame, *keys: str) -> DataFrame:
    """Explode :func:`build_month_sets` output to one row per key and ``month_start``."""
    return (
        _explode_month_range(month_sets_df)
        .where("present")
        .select(*keys, "month_start")
    )


def find_missing_months(month_sets_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key and ``missing_month`` between the first and last month of its month set."""
    months_df = _explode_month_range(month_sets_df.where(F.col("skipped") > 0))
    return months_df.where(~F.col("present")).select(
        *keys, F.col("month_start").alias("missing_month")
    )


def _explode_month_range(month_sets_df: DataFrame) -> DataFrame:
    month_range = F.sequence(month_number("first_month"), month_number("last_month"))
    month = F.col("_month")
    bits = F.coalesce(F.try_element_at("month_set", _word_index(month)), F.lit(0))
    return month_sets_df.withColumn("_month", F.explode(month_range)).withColumns(
        {
            "month_start": month_from_number(month),
            "present": bits.bitwiseAND(_bit_mask(month)) != 0,
        }
    )


def count_months_from(month_set: Column, start: Column) -> Column:
    """Count the months in a set that fall in or after the month of ``start``."""
    month = month_number(start)

    def count_in_word(entry: Column) -> Column:
        word, bits = entry["key"], entry["value"]
        from_start = F.call_function("shiftrightunsigned", bits, _place(month))
        in_range = (
            F.when(word > _word_index(month), bits)
            .when(word == _word_index(month), from_start)
            .otherwise(0)
        )
        return F.bit_count(in_range)

    return F.aggregate(
        F.map_entries(month_set),
        F.lit(0),
        lambda total, entry: total + count_in_word(entry),
    )
