"""Row hash for detecting changes between versions of a point, reproducible outside Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import plain_text


def row_hash() -> Column:
    """Return the MD5 hash of ``value|status_code|symbol_code``.

    Nulls are encoded as ``null``, so suppressing a value changes the hash and every field keeps
    its position.
    """
    fields = [
        plain_text(F.col("value")),
        *(F.col(c).cast("string") for c in ("status_code", "symbol_code")),
    ]
    return F.md5(
        F.concat_ws("|", *(F.coalesce(field, F.lit("null")) for field in fields))
    )
