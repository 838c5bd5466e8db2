"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_text_col(name: str) -> Column:
    """Cast a column to string, mapping nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal, sending the values to the JVM in one call instead of one per element as ``lit`` does."""
    return F.split(F.lit(",".join(map(repr, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing any existing columns with the same names."""
    temp_name = temp_column_name()
    struct_df = df.select("*", struct_col.alias(temp_name))
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def powers_of_two(count: Column) -> Column:
    """Return the shortest array 1, 2, 4, ... whose sum is at least ``count``."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(count)) - 1)
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(n log n), avoiding the O(n^2) cost of repeated appends."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    return let(
        values, lambda arr: F.aggregate(powers_of_two(F.size(arr)), arr, scan_step)
    )


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def search_step(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(
        F.reverse(powers_of_two(F.size(sorted_values))), F.lit(0), search_step
    )
