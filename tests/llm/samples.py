"""Shared test helpers: small corpora with edge cases, and pure-Python reference implementations."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "\n\nlines\r\n\nlines\r\n \n",
    "no\u00a0break\u2003em\u3000wide \u00a0 x  \u00a0y\x1c\x85z",
    "\ufeff😀 ÉCOLE école Ωμέγα Привет мир 漢字 かな。",
    "nul\x00byte it's we'll   <|endoftext|> 12345",
]


def make_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples; omitted trailing fields are null."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, a map column, and columns whose names tend to collide or need quoting."""
    extra_columns = dict.fromkeys(
        [*names, "record", "lot", "count", "key", "id", "a.b", "back`tick"],
        F.lit("extra"),
    )
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))})


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table from Parquet as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_ascii_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random lowercase words, grouped into lines that end with a period."""
    words = [
        "".join(
            rng.choices(
                ["ba", "ne", "ti", "ro", "su", "la", "mé", "ko"], k=rng.randint(1, 4)
            )
        )
        for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 14]) + "." for i in range(0, n_words, 14))


def brute_force_components(ids: list[int], is_linked) -> list[tuple[int, int, int]]:
    """Return each row's (ID, degree, smallest reachable ID), given an edge predicate on two row indices."""
    neighbors = [
        [j for j in range(len(ids)) if j != i and is_linked(i, j)]
        for i in range(len(ids))
    ]
    labels = list(ids)
    while labels != (
        next_labels := [
            min(labels[j] for j in [i, *neighbors[i]]) for i in range(len(ids))
        ]
    ):
        labels = next_labels
    return sorted(zip(ids, map(len, neighbors), labels))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
