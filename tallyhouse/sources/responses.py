"""Read, parse, flatten and validate responses from the publisher's API.

A *response* is one JSON body: an array of ``{status, object}`` elements with one series each. A
*fetch* consists of all responses from one download and is loaded atomically.
"""

from datetime import timedelta
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.domain import POINT_KEY, RESPONSE_KEY, SUCCESS
from tallyhouse.frames import records_to_df, union_by_name
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.schemas import BIGINT, required_fields
from tallyhouse.storage.files import Folder

# Maps each JSON key of a data point to its landing column name and type.
POINT_FIELDS = {
    "refPer": ("ref_period", "date"),
    "value": ("value", "double"),
    "decimals": ("decimals", "int"),
    "scalarFactorCode": ("scalar_factor_code", "int"),
    "symbolCode": ("symbol_code", "int"),
    "statusCode": ("status_code", "int"),
    "releaseTime": ("release_time", "timestamp_ntz"),
}
_POINT_SCHEMA = ", ".join(
    f"{key} {data_type}" for key, (_, data_type) in POINT_FIELDS.items()
)
# Spark coerces any JSON value into a string field, so read the coordinate as a variant and check its type later.
SERIES_SCHEMA = (
    "responseStatusCode int, productId int, coordinate variant, vectorId bigint, "
    f"vectorDataPoint array<struct<{_POINT_SCHEMA}>>"
)

# Column where the parser stores input that does not match the schema.
CORRUPT_RECORD_COLUMN = "_corrupt_record"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm",
    "enableDateTimeParsingFallback": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

FAULT_COLUMNS = (
    "unreadable_bodies",
    "failed_elements",
    "incomplete_points",
    "repeated_pairs",
)
MAX_REPORTED_FAILURES = 3

_FOLDER_SCHEMA = StructType(required_fields(fetch_id=BIGINT, files=BIGINT))


def read_response_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses stored as ``fetch_id=<n>/<response id>.json`` into the ``api_responses`` schema.

    Each file holds one body, which may be multiline. Its modification time is used as ``received_at``.
    Empty files produce no rows, which is harmless when only the data points are needed.
    """
    files = spark.read.schema("body string").text(
        str(folder), wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    received_at = F.col("_metadata.file_modification_time").alias("received_at")
    return files.select(
        *_response_key(F.col("_metadata.file_path")), received_at, "body"
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read like :func:`read_response_bodies`, adding a null body per empty file so its fetch fails validation.

    Spark skips empty files, so they are inferred from the file count in each fetch's folder.
    """
    bodies = read_response_bodies(spark, folder)
    root = Folder(spark, folder)
    file_counts = (
        SimpleNamespace(
            fetch_id=int(name.removeprefix("fetch_id=")),
            files=root.count(f"{name}/[!._]*.json"),
        )
        for name in root.names("fetch_id=*")
    )
    non_empty_files = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    non_empty_counts = (
        non_empty_files.select(*_response_key(F.col("path")))
        .groupBy("fetch_id")
        .count()
    )
    empty_file_markers = F.array_repeat(
        F.lit(0), (F.col("files") - F.zeroifnull("count")).cast("int")
    )
    placeholders = (
        records_to_df(spark, file_counts, _FOLDER_SCHEMA)
        .join(non_empty_counts, "fetch_id", "left")
        .select("fetch_id", F.posexplode(empty_file_markers))
    )
    return union_by_name(
        [
            bodies,
            placeholders.select(
                "fetch_id", F.xxhash64("fetch_id", "pos").alias("response_id")
            ),
        ]
    )


def _response_key(path: Column) -> list[Column]:
    def extract_id(pattern: str) -> Column:
        return F.regexp_extract(path, pattern, 1).try_cast("long")

    invalid_path_error = F.raise_error(
        F.concat(path, F.lit(" lies in no folder named fetch_id=<n>"))
    )
    return [
        F.coalesce(
            extract_id(r"/(-?\d+)\.json$"), F.xxhash64(F.substring_index(path, "/", -2))
        ).alias("response_id"),
        F.coalesce(extract_id(r"/fetch_id=(-?\d+)/[^/]+$"), invalid_path_error).alias(
            "fetch_id"
        ),
    ]


def get_pending_responses(responses: DataFrame, consumed: DataFrame) -> DataFrame:
    """Return all responses of fetches with at least one unconsumed response. Other bodies are not read."""
    pending_fetches = (
        responses.join(consumed, list(RESPONSE_KEY), "left_anti")
        .select("fetch_id")
        .distinct()
    )
    return responses.where(
        F.col("fetch_id").isin([row.fetch_id for row in pending_fetches.collect()])
    )


def filter_on_time_responses(
    responses: DataFrame, grace_period: timedelta
) -> DataFrame:
    """Keep responses received within ``grace_period`` of the earliest response in their fetch."""
    received_micros = F.unix_micros("received_at")
    deadlines = responses.groupBy("fetch_id").agg(
        (F.min(received_micros) + grace_period // timedelta(microseconds=1)).alias(
            "due"
        )
    )
    return (
        skew_aware_join(responses, deadlines, "fetch_id")
        .where(received_micros <= F.col("due"))
        .select(*responses.columns)
    )


def elements(body: Column, object_type: str = "string") -> Column:
    """Parse a body's elements, leaving each ``object`` as JSON text by default; null on any schema mismatch."""
    return _parse_json_strict(
        body, f"array<struct<status string, object {object_type}>>"
    )


def _parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse JSON text as ``data_type``, returning null unless it is exactly one value of that type.

    Spark's parser accepts a single object as an array and ignores trailing content. Wrapping the text in an
    envelope object with a final sentinel field prevents both, unless the trailing content is a valid continuation
    of the envelope. Such content is never valid in an array, so the text must also parse as an array's only element.
    """
    envelope = F.concat(F.lit('{"content":'), text, F.lit(',"closed":true}'))
    parsed = F.array(
        F.from_json(
            envelope,
            f"content {data_type}, closed boolean, {CORRUPT_RECORD_COLUMN} string",
            STRICT_JSON_OPTIONS,
        )
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.get(
        F.filter(
            parsed,
            lambda x: x["closed"] & x[CORRUPT_RECORD_COLUMN].isNull() & is_single_value,
        ),
        0,
    )["content"]


def _is_failed(element: Column) -> Column:
    return ~element["status"].eqNullSafe(SUCCESS)


def _is_malformed(series: Column) -> Column:
    coordinate = series["coordinate"]
    return series.isNull() | (
        coordinate.isNotNull() & ~F.schema_of_variant(coordinate).isin("STRING", "VOID")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse each into its ``series``, its ``failures`` and an ``unreadable`` flag.

    Unreadable bodies have null series and failures; malformed JSON never raises. A valid body with no failures is
    parsed once. Others are parsed element by element, because a failed element's object can have any type.
    """
    series_type = f"struct<{SERIES_SCHEMA}>"
    typed_elements = F.col("whole")
    raw_elements = F.col("loose")
    all_succeeded = typed_elements.isNotNull() & ~F.exists(typed_elements, _is_failed)
    has_failures = F.exists(raw_elements, _is_failed) & ~F.exists(
        raw_elements, lambda x: x.isNull()
    )
    successful_series = F.transform(
        F.filter(raw_elements, lambda x: ~_is_failed(x)),
        lambda x: _parse_json_strict(x["object"], series_type),
    )
    is_readable = ~F.col("unreadable")
    return (
        responses.dropDuplicates(["fetch_id", "response_id"])
        .withColumn("whole", elements(F.col("body"), series_type))
        .withColumn("loose", F.when(~all_succeeded, elements(F.col("body"))))
        .withColumn(
            "typed",
            F.when(all_succeeded, typed_elements["object"]).when(
                has_failures, successful_series
            ),
        )
        .withColumn("unreadable", F.isnull("typed") | F.exists("typed", _is_malformed))
        .select(
            "response_id",
            "fetch_id",
            "received_at",
            "unreadable",
            F.when(
                is_readable, F.transform("typed", lambda x: x.dropFields("coordinate"))
            ).alias("series"),
            F.when(is_readable, F.filter(raw_elements, _is_failed)).alias("failures"),
        )
    )


def explode_data_points(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per data point in the landing schema, including incomplete points."""
    # An inner explode would add a filter that parses every body a second time.
    series = parsed.select("response_id", "fetch_id", F.inline_outer("series"))
    return series.withColumn("point", F.explode("vectorDataPoint")).select(
        "response_id",
        "fetch_id",
        F.col("vectorId").alias("vector_id"),
        *(
            F.col("point")[key].alias(column)
            for key, (column, _) in POINT_FIELDS.items()
        ),
    )


def flatten(responses: DataFrame) -> DataFrame:
    """Flatten raw responses into data points, dropping those with a null series id or period."""
    return explode_data_points(parse_responses(responses)).dropna(
        subset=list(POINT_KEY)
    )


def fetch_verdicts(parsed: DataFrame) -> DataFrame:
    """Validate each fetch, returning its error counts, ``accepted`` flag and first failed elements.

    The parsed responses are scanned three times, so they should be materialized first.
    """
    response_stats = parsed.groupBy("fetch_id").agg(
        F.count("*").alias("responses"),
        F.max("received_at").alias("last_received_at"),
        F.count_if("unreadable").alias("unreadable_bodies"),
        F.sum(F.array_size("failures")).alias("failed_elements"),
    )
    is_complete = F.isnotnull("vector_id") & F.isnotnull("ref_period")
    occurrences = F.col("count")
    point_stats = (
        explode_data_points(parsed)
        .groupBy("fetch_id", *POINT_KEY)
        .count()
        .groupBy("fetch_id")
        .agg(
            F.sum(occurrences).alias("points"),
            F.sum(F.when(~is_complete, occurrences)).alias("incomplete_points"),
            F.count_if(is_complete & (occurrences > 1)).alias("repeated_pairs"),
        )
    )
    fetch_window = Window.partitionBy("fetch_id").orderBy("response_id", "pos")
    failure_message = F.concat_ws(
        " ", F.coalesce("col.status", F.lit("(no status)")), "col.object"
    )
    failure_examples = (
        parsed.select("fetch_id", "response_id", F.posexplode("failures"))
        .withColumn("place", F.row_number().over(fetch_window))
        .where(F.col("place") <= MAX_REPORTED_FAILURES)
        .groupBy("fetch_id")
        .agg(F.sort_array(F.collect_list(failure_message)).alias("failure_examples"))
    )
    return (
        response_stats.join(point_stats, "fetch_id", "left")
        .fillna(0, ["points", *FAULT_COLUMNS])
        .withColumn("accepted", F.greatest(*FAULT_COLUMNS) == 0)
        .join(failure_examples, "fetch_id", "left")
    )
