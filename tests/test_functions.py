"""Test column expressions against pure Python equivalents."""

import hashlib
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.hashing import row_hash
from tallyhouse.functions.numbers import plain_text, rounded
from tests.builders import landed, month, collect_sorted_rows


def evaluate(spark, column_fn, values) -> list:
    df = spark.createDataFrame(pa.table({"x": values}))
    return df.select(column_fn(F.col("x")).alias("y")).toArrow()["y"].to_pylist()


def test_plain_text_uses_shortest_decimal_without_exponent(spark):
    rng = random.Random(1)
    values = [
        12.0,
        0.001,
        0.002,
        1e-5,
        1e7,
        -12345678.9,
        2e23,
        1e23,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    values += [
        float(f"{rng.randint(-99999, 99999)}e{rng.randint(-40, 40)}")
        for _ in range(3000)
    ]
    formatted = [format(Decimal(repr(value)), "f") for value in values]
    assert evaluate(spark, plain_text, values) == [
        text if "." in text else f"{text}.0" for text in formatted
    ]


def test_plain_text_round_trips_doubles(spark):
    rng = random.Random(2)
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(3000)]
    assert list(map(float, evaluate(spark, plain_text, values))) == values


def test_plain_text_handles_signed_zeros_and_null(spark):
    assert evaluate(spark, plain_text, [0.0, -0.0, None]) == ["0.0", "0.0", None]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    values = [0.25, -0.25, 8.35 - 8.3, 8.3 - 8.35, 0.0499, None]
    assert evaluate(spark, rounded, values) == [0.3, -0.3, 0.1, -0.1, 0.0, None]


def test_row_hash_encodes_nulls_and_ignores_release_time(table):
    rows = [
        landed(1, 1, month(1), 12.0, symbol_code=None),
        landed(
            2, 1, month(1), 12.0, symbol_code=None, release_time=datetime(2025, 2, 7)
        ),
        landed(3, 1, month(1), None, status_code=7),
    ]
    hashes = collect_sorted_rows(
        table("observations", rows).select("batch_id", row_hash())
    )
    payloads = (b"12.0|0|null", b"12.0|0|null", b"null|7|0")
    assert hashes == [
        (batch_id, hashlib.md5(payload).hexdigest())
        for batch_id, payload in enumerate(payloads, 1)
    ]


def test_month_numbers_and_date_keys_round_trip_to_month_start(spark):
    days = [
        date(1976, 1, 31),
        date(2024, 2, 29),
        date(2024, 12, 1),
        date(9999, 12, 31),
        date(987, 6, 5),
    ]
    month_starts = [day.replace(day=1) for day in days]
    assert (
        evaluate(
            spark, lambda day: dates.month_from_number(dates.month_number(day)), days
        )
        == month_starts
    )
    assert (
        evaluate(spark, lambda day: dates.month_from_key(dates.date_key(day)), days)
        == month_starts
    )


def test_date_key_requires_four_digit_year_and_valid_month(spark):
    keys = [100001, 999912, 202313, 202300, 99912, 1000001, -202301]
    assert evaluate(spark, dates.is_date_key, keys) == [True, True] + [False] * 5


def test_utc_functions_ignore_session_time_zone(spark):
    sunday_night = [datetime(2025, 1, 5, 23, 59, 59, 999999, tzinfo=UTC)]
    assert evaluate(spark, dates.utc_day, sunday_night) == [date(2025, 1, 5)]
    assert evaluate(spark, dates.utc_week, sunday_night) == [date(2024, 12, 30)]
    assert evaluate(spark, dates.utc_minute_text, [*sunday_night, None]) == [
        "2025-01-05 23:59 UTC",
        None,
    ]
