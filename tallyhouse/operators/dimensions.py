"""Star schema dimensions: members, surrogate keys and the monthly date dimension."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.functions.dates import (
    date_key,
    is_date_key,
    month_from_key,
    format_month,
)

# Surrogate keys are generated in this many interleaved sequences, so no single task processes all new members.
KEY_BUCKETS = 256


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: its catalogue label column and attribute columns."""

    label: str
    attributes: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.label}"

    @property
    def key(self) -> str:
        return f"{self.label}_key"

    @property
    def name(self) -> str:
        return f"{self.label}_name"


GEOGRAPHY = Dimension("geography")
INDICATOR = Dimension("indicator", ("unit", "is_rate"))
INDUSTRY = Dimension("industry", ("naics_code", "sector"))
DIMENSIONS = (GEOGRAPHY, INDICATOR, INDUSTRY)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
# Join key between the fact table and the output of labellings().
LABELLING_KEY = ("vector_id", *DIMENSION_KEYS)

Members = Mapping[Dimension, DataFrame]


def extend_dimension(
    dimension: Dimension, dim_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Merge new catalogue members into a dimension, returning one row per name with its ``state``.

    Existing members are ``kept`` unchanged. A new member gets a surrogate key above the current maximum and
    the attributes of its series with the lowest ID; it is ``added``, or a ``conflict`` if its other series
    disagree. New keys are not consecutive but are deterministic, so task retries are safe.
    """
    name = dimension.name
    attributes = dimension.attributes
    sources = [
        dim_df.select(name, F.struct(dimension.key, *attributes).alias("stored")),
        catalog.select(
            F.col(dimension.label).alias(name),
            "vector_id",
            F.struct(dimension.label, *attributes).alias("listed"),
        ),
    ]
    merged = (
        union_by_name(sources)
        .groupBy(name)
        .agg(
            F.min("stored").alias("stored"),
            F.min_by("listed", "vector_id").alias("listed"),
            (F.min("listed") != F.max("listed")).alias("disputed"),
        )
    )
    is_new = F.isnull("stored")
    bucket = F.pmod(F.xxhash64(name), F.lit(KEY_BUCKETS))
    index_in_bucket = (
        F.count_if(is_new).over(Window.partitionBy(bucket).orderBy(name)) - 1
    )
    max_key = dim_df.agg(F.coalesce(F.max(dimension.key), F.lit(0))).scalar()

    def merge_column(column: str, new_value: Column) -> Column:
        return (
            F.when(is_new, new_value).otherwise(F.col("stored")[column]).alias(column)
        )

    return merged.select(
        merge_column(
            dimension.key, max_key + 1 + index_in_bucket * KEY_BUCKETS + bucket
        ),
        name,
        *(
            merge_column(attribute, F.col("listed")[attribute])
            for attribute in attributes
        ),
        F.when(~is_new, "kept")
        .when(F.col("disputed"), "conflict")
        .otherwise("added")
        .alias("state"),
    )


def find_attribute_conflicts(
    dimension: Dimension, dim_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return attribute mismatches between the catalogue and existing members, which loads never update."""
    catalog_attributes = catalog.groupBy(dimension.label, *dimension.attributes).agg(
        F.count("*").alias("series"), F.min("vector_id").alias("first_vector_id")
    )
    comparisons = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col(f"listed.{attribute}").cast("string").alias("catalog_value"),
            F.col(f"stored.{attribute}").cast("string").alias("stored_value"),
        )
        for attribute in dimension.attributes
    ]
    return (
        catalog_attributes.alias("listed")
        .join(dim_df.alias("stored"), F.col(dimension.label) == F.col(dimension.name))
        .select(
            dimension.name, "series", "first_vector_id", F.inline(F.array(*comparisons))
        )
        .where(~F.col("catalog_value").eqNullSafe(F.col("stored_value")))
        .groupBy(
            F.lit(dimension.label).alias("dimension"),
            F.col(dimension.name).alias("member_name"),
            "attribute",
            "catalog_value",
            "stored_value",
        )
        .agg(
            F.sum("series").alias("series"),
            F.min("first_vector_id").alias("first_vector_id"),
        )
    )


def with_surrogate_keys(catalog: DataFrame, members: Members) -> DataFrame:
    """Add surrogate keys to the catalogue, keeping only series that match all three dimensions.

    Keys are looked up once per series, so facts need only one join on ``vector_id`` and none on strings.
    """
    for dimension, dim_df in members.items():
        key_lookup = dim_df.select(
            dimension.key, F.col(dimension.name).alias(dimension.label)
        )
        catalog = catalog.join(key_lookup, dimension.label)
    return catalog


def labellings(
    fact_table: DataFrame, members: Members, catalog: DataFrame
) -> DataFrame:
    """Return the labels for each distinct combination of series and dimension keys in the fact table.

    A catalogued series with no facts gets one row with null keys. Facts keep the names they were inserted with,
    even if their series is later relabelled or removed from the catalogue. Attributes come from the series'
    catalogue row while its name still matches, and otherwise from the dimension.
    """
    series_df = fact_table.select("vector_id", *DIMENSION_KEYS).distinct()
    for dimension, dim_df in members.items():
        series_df = series_df.join(dim_df, dimension.key)
    catalog_row = F.col("listed")

    def resolve_columns(dimension: Dimension) -> list[Column]:
        name = F.coalesce(dimension.name, catalog_row[dimension.label])
        matches_catalog = name == catalog_row[dimension.label]
        attributes = (
            F.when(matches_catalog, catalog_row[attr])
            .otherwise(F.col(attr))
            .alias(attr)
            for attr in dimension.attributes
        )
        return [name.alias(dimension.label), *attributes]

    joined = series_df.join(
        catalog.select("vector_id", F.struct("*").alias("listed")), "vector_id", "full"
    )
    return joined.select(
        "vector_id",
        *DIMENSION_KEYS,
        *(col for dimension in DIMENSIONS for col in resolve_columns(dimension)),
    )


def monthly_series(facts: DataFrame, members: Members) -> DataFrame:
    """Denormalize the star schema into long format, dropping facts with an invalid foreign key."""
    labelled = facts.where(is_date_key(F.col("date_key")))
    for dimension, dim_df in members.items():
        labelled = labelled.join(
            dim_df.withColumnRenamed(dimension.name, dimension.label), dimension.key
        )
    return to_long_format(
        labelled.withColumn("month_start", month_from_key(F.col("date_key")))
    )


def to_long_format(labelled: DataFrame) -> DataFrame:
    """Select the columns of the long-format reporting view from labelled facts."""
    return labelled.select(
        "vector_id",
        "month_start",
        format_month("month_start").alias("year_month"),
        *(dimension.label for dimension in DIMENSIONS),
        "sector",
        "unit",
        "is_rate",
        "value",
    )


def missing_months(calendar: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Return the rows to add to the date dimension so that it also covers the landed periods, with no gaps."""
    dates = landing_df.select(F.col("ref_period").alias("day")).union(
        calendar.select("month_start")
    )
    date_bounds = dates.agg(
        F.trunc(F.min("day"), "month").alias("first"), F.max("day").alias("last")
    )
    month_sequence = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    months = date_bounds.select(F.explode(month_sequence).alias("month_start"))
    return months.join(calendar, "month_start", "left_anti").select(
        date_key("month_start").alias("date_key"),
        "month_start",
        F.year("month_start").alias("year"),
        F.quarter("month_start").alias("quarter"),
        F.month("month_start").alias("month"),
        F.date_format("month_start", "MMMM").alias("month_name"),
        format_month("month_start").alias("year_month"),
    )
