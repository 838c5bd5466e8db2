"""Audits of tables that were written without anything enforcing their constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.domain import FACT_KEY
from tallyhouse.frames import union_by_name
from tallyhouse.functions.dates import is_date_key
from tallyhouse.operators.constraints import (
    find_orphan_keys,
    unpivot_keys,
    count_nulls,
    find_duplicate_keys,
    find_duplicate_rows,
)
from tallyhouse.operators.dimensions import DIMENSION_KEYS, Members
from tallyhouse.operators.month_sets import pack_period_bitmaps
from tallyhouse.schemas import required_columns
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize


def find_unique_key_violations(landed: DataFrame, facts: DataFrame) -> DataFrame:
    """The key values held by several rows: the landing key, the fact key and the fact's grain.

    A first pass over the keys alone finds the suspects. Written out they have a known size, and when
    they are few, their whole rows are fetched and compared without shuffling any others.
    """

    def breaches(
        rule: str, rows: DataFrame, key: Sequence[str], suspects: DataFrame
    ) -> DataFrame:
        return find_duplicate_rows(
            rows, key, materialize(suspects.drop("row_count"), rule)
        ).select(
            F.lit(rule).alias("rule"),
            F.concat_ws("|", *key).alias("key_text"),
            "row_count",
            "distinct_rows",
        )

    read = ("batch_id", "vector_id")
    grain = ("date_key", *DIMENSION_KEYS)
    overfull_reads = (
        pack_period_bitmaps(landed, "ref_period", *read)
        .where("row_count > periods")
        .select(*read)
    )
    return union_by_name(
        run_concurrently(
            landed.sparkSession,
            lambda: breaches(
                "observation_key", landed, (*read, "ref_period"), overfull_reads
            ),
            lambda: breaches(
                "fact_key", facts, FACT_KEY, find_duplicate_keys(facts, FACT_KEY)
            ),
            lambda: breaches(
                "fact_grain", facts, grain, find_duplicate_keys(facts, grain)
            ),
        )
    )


def count_required_column_nulls(
    tables: Mapping[str, DataFrame], layouts: Mapping[str, StructType]
) -> DataFrame:
    """The nulls in every column that a table's layout requires."""
    counts = union_by_name(
        count_nulls(rows, required_columns(layouts[name])).withColumn(
            "table_name", F.lit(name)
        )
        for name, rows in tables.items()
    )
    return counts.select(
        "table_name",
        "column_name",
        "total_rows",
        "null_rows",
        (F.col("null_rows") == 0).alias("passed"),
    )


def find_foreign_key_violations(facts: DataFrame, members: Members) -> DataFrame:
    """The dimension keys and months that facts point at but that do not exist."""
    identified = facts.withColumn("month", F.col("date_key"))
    fact = ("vector_id", "month")
    parents = {dimension.key: rows for dimension, rows in members.items()}
    unknown_members = find_orphan_keys(
        unpivot_keys(identified, DIMENSION_KEYS, *fact), parents
    )
    impossible_months = unpivot_keys(
        identified.where(~is_date_key(F.col("date_key"))), ["date_key"], *fact
    )
    return (
        unknown_members.unionByName(impossible_months)
        .groupBy("column_name", "key_value")
        .agg(
            F.count_distinct(*fact).alias("fact_rows"),
            F.count_distinct("vector_id").alias("series"),
        )
    )
