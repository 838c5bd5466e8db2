"""Read and validate hand-written catalogue files and flatten them into a series table."""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.domain import (
    ALL_INDUSTRIES,
    COUNT_UNIT,
    LABEL_COLUMNS,
    RATE_INDICATORS,
    RATE_UNIT,
)
from tallyhouse.functions.labels import has_indicator
from tallyhouse.sources.responses import CORRUPT_RECORD_COLUMN, STRICT_JSON_OPTIONS
from tallyhouse.storage.commits import Snapshot, Table
from tallyhouse.storage.scratch import materialize

SECTIONS = {
    "labour_force": schemas.HEADLINE_SECTION,
    "employment_by_industry": schemas.INDUSTRY_SECTION,
}
REQUIRED_FIELDS = ("vector_id", "table_id", *LABEL_COLUMNS)

LISTED_SERIES = Table("listed_series", schemas.LISTED_SERIES, ("vector_id",))
REJECTED_FILES = Table("rejected_files", schemas.REJECTED_FILES, ("config_id",))


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON and YAML catalogue files into the ``catalog_configs`` schema, plus a ``file`` column.

    A section may specify its source table as ``table`` or ``table_id``. A file that does not match the
    schema raises an error, since skipping it would silently drop its series. YAML files require PyYAML.
    """

    def read_documents(pattern: str) -> DataFrame:
        files = spark.read.text(
            str(path), wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
        )
        return files.select(F.col("_metadata.file_path").alias("file"), "value")

    def normalize_section(name: str) -> Column:
        section = F.col("config")[name]
        normalized = section.withField(
            "table_id", F.coalesce(section["table_id"], section["table"])
        ).dropFields("table")
        parse_error = F.raise_error(F.concat(F.lit("not a catalogue file: "), "file"))
        return (
            F.when(F.col("config")[CORRUPT_RECORD_COLUMN].isNotNull(), parse_error)
            .otherwise(normalized)
            .alias(name)
        )

    section_schemas = {
        name: StructType(schema.fields + schemas.optional_fields(table=schemas.STRING))
        for name, schema in SECTIONS.items()
    }
    file_schema = StructType(
        schemas.optional_fields(
            **section_schemas, **{CORRUPT_RECORD_COLUMN: schemas.STRING}
        )
    )
    converted_yaml = read_documents("*.{yaml,yml}").withColumn(
        "value", F.pandas_udf(_yaml_to_json, "string")("value")
    )
    return (
        read_documents("*.json")
        .unionByName(converted_yaml)
        .withColumn("config", F.from_json("value", file_schema, STRICT_JSON_OPTIONS))
        .select(
            F.xxhash64("file").alias("config_id"),
            *map(normalize_section, SECTIONS),
            "file",
        )
    )


def _yaml_to_json(documents: pd.Series) -> pd.Series:
    import yaml

    return documents.map(lambda text: json.dumps(yaml.safe_load(text), default=str))


def explode_catalog_entries(configs: DataFrame) -> DataFrame:
    """Explode configs into one row per series entry, with its ``config_id`` and section-level fields."""
    headline, by_industry = map(F.col, SECTIONS)
    null_string = F.lit(None).cast("string")

    def build_headline_entry(entry: Column) -> Column:
        return F.struct(
            entry["vector_id"].alias("vector_id"),
            headline["table_id"].alias("table_id"),
            entry["geography"].alias("geography"),
            entry["indicator"].alias("indicator"),
            F.lit(ALL_INDUSTRIES).alias("industry"),
            null_string.alias("naics_code"),
            null_string.alias("sector"),
        )

    def build_industry_entry(entry: Column) -> Column:
        return F.struct(
            entry["vector_id"].alias("vector_id"),
            by_industry["table_id"].alias("table_id"),
            by_industry["geography"].alias("geography"),
            by_industry["indicator"].alias("indicator"),
            entry["industry"].alias("industry"),
            entry["naics"].alias("naics_code"),
            entry["sector"].alias("sector"),
        )

    entry_arrays = F.array(
        F.transform(headline["series"], build_headline_entry),
        F.transform(by_industry["series"], build_industry_entry),
    )
    return configs.select(
        "config_id", F.inline(F.flatten(F.array_compact(entry_arrays)))
    )


def find_duplicate_ids(entries: DataFrame) -> DataFrame:
    """Find series ids that are duplicated within a file or across files."""
    return (
        entries.where(F.isnotnull("vector_id"))
        .groupBy("vector_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("config_id").alias("files"),
            F.min("config_id").alias("first_config_id"),
        )
        .where(F.col("entries") > 1)
    )


def rejected_files(entries: DataFrame) -> DataFrame:
    """Return the files that fail validation, each with its ``reasons`` and ``faulty_entries`` count."""
    duplicates = find_duplicate_ids(entries).select(
        "vector_id", F.lit("repeated vector_id").alias("repeated")
    )
    missing_field_reasons = (
        F.when(F.isnull(name), f"missing {name}") for name in REQUIRED_FIELDS
    )
    return (
        entries.join(duplicates, "vector_id", "left")
        .select(
            "config_id",
            F.array_compact(F.array(*missing_field_reasons, "repeated")).alias(
                "reasons"
            ),
        )
        .where(F.array_size("reasons") > 0)
        .groupBy("config_id")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias(
                "reasons"
            ),
            F.count("*").alias("faulty_entries"),
        )
    )


def build_series_table(entries: DataFrame, rejected: DataFrame) -> DataFrame:
    """Build catalogue rows with a unit and rate flag, excluding entries from rejected files."""
    return _entries_to_series(entries.join(rejected, "config_id", "left_anti"))


def _entries_to_series(entries: DataFrame) -> DataFrame:
    is_rate = has_indicator(*RATE_INDICATORS)
    return entries.select(
        "vector_id",
        "config_id",
        "table_id",
        *LABEL_COLUMNS,
        "naics_code",
        "sector",
        F.when(is_rate, RATE_UNIT).otherwise(COUNT_UNIT).alias("unit"),
        is_rate.alias("is_rate"),
    )


def refresh_catalog_tables(snapshot: Snapshot, entries: DataFrame) -> Snapshot:
    """Overwrite ``LISTED_SERIES`` with the series from valid files and ``REJECTED_FILES`` with the invalid files."""
    rejected = snapshot.write(REJECTED_FILES, rejected_files(entries))
    listed = snapshot.write(LISTED_SERIES, build_series_table(entries, rejected.rows))
    return snapshot.replacing(listed, rejected).commit()


def load_catalog_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Load a run's catalogue from files. Raise if any file is rejected, since its series would be dropped."""
    configs = materialize(read_catalog_files(spark, path), "catalog-files")
    entries = explode_catalog_entries(configs)
    rejected = rejected_files(entries)
    if (
        first_rejected := rejected.join(configs, "config_id")
        .select("file", "reasons")
        .orderBy("file")
        .first()
    ):
        raise ValueError(
            f"{first_rejected.file} is rejected: {', '.join(first_rejected.reasons)}"
        )
    return materialize(
        build_series_table(entries, rejected).drop("config_id"), "catalog"
    )


def newly_listed(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the series not yet in the catalogue, keeping the entry with the lowest ``config_id`` for each."""
    new_entries = entries.where(F.isnotnull("vector_id")).join(
        catalog, "vector_id", "left_anti"
    )
    first_entry = F.min(
        F.struct(
            "config_id",
            *(
                name
                for name in entries.columns
                if name not in ("config_id", "vector_id")
            ),
        )
    )
    return _entries_to_series(
        new_entries.groupBy("vector_id")
        .agg(first_entry.alias("first"))
        .select("vector_id", "first.*")
    )
