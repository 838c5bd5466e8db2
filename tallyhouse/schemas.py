"""Explicit schemas for all tables. No schema is inferred from data.

Plain files do not enforce ``nullable=False``; the loads and audits enforce it based on these schemas.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BOOLEAN = StringType(), BooleanType()
DATE = DateType()
INSTANT = TimestampType()
LOCAL_TIME = TimestampNTZType()


def required_fields(**columns: DataType) -> list[StructField]:
    """Build non-nullable fields from column names and types."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def optional_fields(**columns: DataType) -> list[StructField]:
    """Build nullable fields from column names and types."""
    return [StructField(name, data_type) for name, data_type in columns.items()]


def required_columns(schema: StructType) -> list[str]:
    """Return the names of a schema's non-nullable columns."""
    return [field.name for field in schema if not field.nullable]


OBSERVATIONS = StructType(
    required_fields(batch_id=BIGINT, vector_id=BIGINT, ref_period=DATE)
    + optional_fields(
        value=DOUBLE,
        decimals=INT,
        scalar_factor_code=INT,
        symbol_code=INT,
        status_code=INT,
    )
    + optional_fields(release_time=LOCAL_TIME)
)

LOAD_BATCHES = StructType(
    required_fields(batch_id=BIGINT, started_at=INSTANT)
    + optional_fields(finished_at=INSTANT)
    + required_fields(mode=STRING, latest_n=INT, status=STRING)
)

LEDGER = StructType(
    LOAD_BATCHES.fields
    + optional_fields(
        fetch_id=BIGINT, rows_landed=BIGINT, facts_inserted=BIGINT, facts_revised=BIGINT
    )
    + optional_fields(rows_superseded=BIGINT, error=STRING)
)

SERIES_CATALOG = StructType(
    required_fields(
        vector_id=BIGINT,
        table_id=STRING,
        geography=STRING,
        indicator=STRING,
        industry=STRING,
    )
    + optional_fields(naics_code=STRING, sector=STRING)
    + required_fields(unit=STRING, is_rate=BOOLEAN)
)

PARTNER_CATALOG = StructType(SERIES_CATALOG.fields + required_fields(nation=STRING))

API_RESPONSES = StructType(
    required_fields(response_id=BIGINT, fetch_id=BIGINT, received_at=INSTANT)
    + optional_fields(body=STRING)
)

SERIES_INFO = StructType(
    required_fields(info_id=BIGINT, fetch_id=BIGINT)
    + optional_fields(status=STRING, vector_id=BIGINT, series_title=STRING)
)

_HEADLINE_ENTRY = StructType(
    optional_fields(vector_id=BIGINT, geography=STRING, indicator=STRING)
)
_INDUSTRY_ENTRY = StructType(
    optional_fields(vector_id=BIGINT, industry=STRING, naics=STRING, sector=STRING)
)
HEADLINE_SECTION = StructType(
    optional_fields(table_id=STRING, series=ArrayType(_HEADLINE_ENTRY))
)
INDUSTRY_SECTION = StructType(
    optional_fields(
        table_id=STRING,
        geography=STRING,
        indicator=STRING,
        series=ArrayType(_INDUSTRY_ENTRY),
    )
)
CATALOG_CONFIGS = StructType(
    required_fields(config_id=BIGINT)
    + optional_fields(
        labour_force=HEADLINE_SECTION, employment_by_industry=INDUSTRY_SECTION
    )
)

KEYED_CATALOG = StructType(
    SERIES_CATALOG.fields
    + required_fields(geography_key=BIGINT, indicator_key=BIGINT, industry_key=BIGINT)
)

LISTED_SERIES = StructType(
    required_fields(vector_id=BIGINT, config_id=BIGINT) + SERIES_CATALOG.fields[1:]
)

REJECTED_FILES = StructType(
    required_fields(config_id=BIGINT, reasons=ArrayType(STRING), faulty_entries=BIGINT)
)

STORED_FACTS = StructType(
    required_fields(
        vector_id=BIGINT,
        date_key=INT,
        geography_key=BIGINT,
        indicator_key=BIGINT,
        industry_key=BIGINT,
    )
    + optional_fields(
        value=DOUBLE, status_code=INT, symbol_code=INT, release_time=LOCAL_TIME
    )
    + required_fields(first_loaded_batch=BIGINT, last_changed_batch=BIGINT)
)

FACTS = StructType(STORED_FACTS.fields + required_fields(row_hash=STRING))

REVISIONS = StructType(
    required_fields(vector_id=BIGINT, date_key=INT, batch_id=BIGINT)
    + optional_fields(
        old_value=DOUBLE,
        new_value=DOUBLE,
        old_release_time=LOCAL_TIME,
        new_release_time=LOCAL_TIME,
    )
)

DIM_DATE = StructType(
    required_fields(date_key=INT, month_start=DATE, year=INT, quarter=INT, month=INT)
    + required_fields(month_name=STRING, year_month=STRING)
)

DIM_GEOGRAPHY = StructType(required_fields(geography_key=BIGINT, geography_name=STRING))

DIM_INDICATOR = StructType(
    required_fields(
        indicator_key=BIGINT, indicator_name=STRING, unit=STRING, is_rate=BOOLEAN
    )
)

DIM_INDUSTRY = StructType(
    required_fields(industry_key=BIGINT, industry_name=STRING)
    + optional_fields(naics_code=STRING, sector=STRING)
)

CONSUMED_RESPONSES = StructType(
    required_fields(fetch_id=BIGINT, response_id=BIGINT, accepted=BOOLEAN)
)

RETRACTED_BATCHES = StructType(required_fields(batch_id=BIGINT, retracted_in=BIGINT))

RETRACTED_FACTS = StructType(
    required_fields(vector_id=BIGINT, date_key=INT, retracted_in=BIGINT)
    + optional_fields(old_value=DOUBLE)
)

OUTCOMES = StructType(
    required_fields(fetch_id=BIGINT, status=STRING)
    + optional_fields(
        batch_id=BIGINT,
        rows_landed=BIGINT,
        facts_inserted=BIGINT,
        facts_revised=BIGINT,
        changed=BOOLEAN,
    )
)

LATE_OUTCOMES = StructType(
    required_fields(fetch_id=BIGINT, responses=BIGINT, status=STRING)
    + optional_fields(
        rows_landed=BIGINT,
        rows_superseded=BIGINT,
        facts_inserted=BIGINT,
        facts_revised=BIGINT,
    )
)

PUBLISHED_DOWNLOADS = StructType(
    required_fields(release=INT, download=STRING, path=STRING, row_count=BIGINT)
)

RELEASE_STEPS = StructType(
    required_fields(step=STRING, subject=STRING, status=STRING)
    + optional_fields(amount=BIGINT, detail=STRING)
)

VERDICTS = StructType(
    required_fields(
        check_name=STRING,
        severity=STRING,
        violations=BIGINT,
        status=STRING,
        description=STRING,
    )
)
