"""Validate series ids against their titles.

Ids are opaque numbers, so a reassigned id would silently load the wrong series.
To detect this, the title of every catalogued id is requested from the publisher before each fetch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.domain import SUCCESS
from tallyhouse.functions.labels import is_headline
from tallyhouse.sources.responses import STRICT_JSON_OPTIONS, elements

# The publisher's title formats, filled with (geography, indicator) and (geography, industry) respectively.
HEADLINE_TITLE_FORMAT = (
    "%s;%s;Total - Gender;15 years and over;Estimate;Seasonally adjusted"
)
INDUSTRY_TITLE_FORMAT = "%s;%s;Estimate;Seasonally adjusted"


def expected_title() -> Column:
    """Build the expected series title from a catalogue row's labels."""
    return F.when(
        is_headline(), F.format_string(HEADLINE_TITLE_FORMAT, "geography", "indicator")
    ).otherwise(F.format_string(INDUSTRY_TITLE_FORMAT, "geography", "industry"))


def parse_series_info(responses: DataFrame) -> DataFrame:
    """Parse raw series metadata responses into the ``series_info`` columns.

    ``info_id`` orders the records by response id, then by position within the response.
    """
    metadata = F.from_json(
        "col.object", "vectorId bigint, SeriesTitleEn string", STRICT_JSON_OPTIONS
    )
    return responses.select(
        "fetch_id", "response_id", F.posexplode_outer(elements(F.col("body")))
    ).select(
        F.struct("response_id", "pos").alias("info_id"),
        "fetch_id",
        "col.status",
        metadata["vectorId"].alias("vector_id"),
        metadata["SeriesTitleEn"].alias("series_title"),
    )


def _validate_series_info(catalog: DataFrame, series_info: DataFrame) -> DataFrame:
    """Validate the latest metadata record per fetch and catalogued series; ``problem`` is null if it is valid."""
    latest_record = F.max_by(F.struct("status", "series_title"), "info_id")
    problem = F.when(~F.col("last.status").eqNullSafe(SUCCESS), "failed").when(
        ~F.col("last.series_title").eqNullSafe(expected_title()), "mismatch"
    )
    return (
        series_info.groupBy("fetch_id", "vector_id")
        .agg(latest_record.alias("last"))
        .join(catalog, "vector_id")
        .select(
            "fetch_id",
            "vector_id",
            problem.alias("problem"),
            F.col("last.series_title").alias("got_title"),
        )
    )


def find_title_problems(catalog: DataFrame, series_info: DataFrame) -> DataFrame:
    """For each fetch, find catalogued series with missing metadata, a failed status or a mismatched title."""
    # The collected set stays small: one id per fetch, regardless of catalogue size.
    fetch_ids = series_info.agg(F.collect_set("fetch_id")).scalar()
    expected = catalog.select(
        F.explode(fetch_ids).alias("fetch_id"),
        "vector_id",
        expected_title().alias("expected_title"),
    )
    actual = _validate_series_info(catalog, series_info).withColumn(
        "answered", F.lit(True)
    )
    return (
        expected.join(actual, ["fetch_id", "vector_id"], "left")
        .withColumn(
            "problem", F.when(F.col("answered"), F.col("problem")).otherwise("missing")
        )
        .where(F.isnotnull("problem"))
        .select("fetch_id", "vector_id", "problem", "expected_title", "got_title")
    )


def summarize_title_checks(
    catalog: DataFrame, series_info: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Count the checked and invalid series for each ``fetch_id`` in ``fetches``."""
    valid_series = (
        _validate_series_info(catalog, series_info)
        .where(F.isnull("problem"))
        .select("fetch_id", "vector_id")
    )
    series_count = catalog.agg(F.count("*")).scalar()
    return (
        valid_series.unionByName(fetches.select("fetch_id"), allowMissingColumns=True)
        .groupBy("fetch_id")
        .agg(F.count("vector_id").alias("confirmed"))
        .select(
            "fetch_id",
            series_count.alias("series_checked"),
            (series_count - F.col("confirmed")).alias("problems"),
        )
    )


def count_invalid_titles(
    catalog: DataFrame, series_info: DataFrame, fetches: DataFrame
) -> dict[int, int]:
    """Map each fetch that fails validation to its invalid series count. Metadata from older fetches is skipped."""
    summary = summarize_title_checks(
        catalog,
        series_info.where(F.col("fetch_id") >= fetches.agg(F.min("fetch_id")).scalar()),
        fetches,
    )
    return dict(
        summary.where(F.col("problems") > 0).select("fetch_id", "problems").collect()
    )
