"""Pre-commit validation of written parts against their table constraints.

All constraints reduce to one check, so they share one shuffle: every key value that occurs must be
defined by exactly one row. A row defines its own unique keys and only references its foreign keys.
The fact table is by far the largest, so its keys are pre-aggregated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.operators.dimensions import DIMENSION_KEYS
from tallyhouse.schemas import DATE, STRING, required_columns
from tallyhouse.storage.commits import Part, Table
from tallyhouse.warehouse.store import CALENDAR, FACTS, MEMBERS, TABLES, Warehouse

# Tables referenced by the fact table, each mapped to its unique natural key column.
PARENT_TABLES = {
    CALENDAR: "month_start",
    **{table: dimension.name for dimension, table in MEMBERS.items()},
}
_NUMERIC_KEY_COLUMNS = [
    f"number_{i}" for i in range(max(len(table.key) for table in TABLES))
]


class ConstraintError(ValueError):
    """Raised when rows about to be committed violate a key or not-null constraint."""


@dataclass(frozen=True)
class _KeyConstraint:
    """A unique key of a table. Not-null violations are represented as references to a key with no columns."""

    table: Table
    columns: tuple[str, ...] = ()

    def complaint(self, is_duplicate: bool) -> str:
        if not self.columns:
            return f"{self.table.name} has nulls in required columns"
        problem = (
            "repeats values of" if is_duplicate else "lacks values that facts have as"
        )
        return f"{self.table.name} {problem} {', '.join(self.columns)}"


_UNIQUE_CONSTRAINTS = [
    *(_KeyConstraint(table, table.key) for table in TABLES),
    *(_KeyConstraint(table, (name,)) for table, name in PARENT_TABLES.items()),
]
_CONSTRAINTS = [*_UNIQUE_CONSTRAINTS, *map(_KeyConstraint, TABLES)]


def validate_constraints(draft: Warehouse, parts: Sequence[Part]) -> None:
    """Raise if a draft's new parts violate a not-null, primary key, unique or foreign key constraint.

    Dimensions are validated in full. For other tables, checking the new part is enough, because either their key
    includes the batch id or a later part replaces the earlier row.
    """
    dfs_by_table = {part.table: part.rows for part in parts} | {
        table: draft.read(table) for table in PARENT_TABLES
    }
    definition_count = F.col("holders")
    violations = (
        union_by_name(_key_occurrences(table, df) for table, df in dfs_by_table.items())
        .where(F.isnotnull("key"))
        .groupBy("key", "text", *_NUMERIC_KEY_COLUMNS)
        .agg(F.sum("held").alias("holders"))
        .where(definition_count != 1)
        .select("key", definition_count > 1)
        .distinct()
        .collect()
    )
    if violations:
        raise ConstraintError(
            "; ".join(
                _CONSTRAINTS[index].complaint(is_duplicate)
                for index, is_duplicate in sorted(violations)
            )
        )


def _key_occurrences(table: Table, df: DataFrame) -> DataFrame:
    null_condition = " OR ".join(
        f"{name} IS NULL" for name in required_columns(table.layout)
    )
    null_check_expr = _key_occurrence_sql(_KeyConstraint(table), 0, null_condition)
    if table is FACTS:
        return union_by_name(
            [
                _listed(df.where(null_condition), null_check_expr),
                _fact_key_occurrences(df),
            ]
        )
    return _listed(
        df,
        *(
            _key_occurrence_sql(constraint, 1)
            for constraint in _UNIQUE_CONSTRAINTS
            if constraint.table is table
        ),
        null_check_expr,
    )


def _fact_key_occurrences(facts_df: DataFrame) -> DataFrame:
    """Return the distinct foreign keys, plus an occurrence with a count of 2 for duplicate primary keys, in one scan.

    Each ``date_key`` of a series sets one bit in a 64-bit word, so a word with more rows than set bits has a duplicate.
    """
    bitmap_key = ("vector_id", "word")
    columns = (*bitmap_key, *CALENDAR.key, *DIMENSION_KEYS)
    distinct_date_count = F.coalesce(F.bit_count(F.bit_or("bit")), F.lit(1))
    aggregated_df = (
        facts_df.withColumns(
            {
                "word": F.shiftright("date_key", 6),
                "bit": F.expr("shiftleft(1L, date_key & 63)"),
            }
        )
        .groupingSets([bitmap_key, CALENDAR.key, DIMENSION_KEYS], *columns)
        .agg(
            (F.count("*") > distinct_date_count).alias("repeats"),
            *((F.grouping(name) == 0).alias(f"by_{name}") for name in columns),
        )
    )
    foreign_key_exprs = (
        _key_occurrence_sql(
            _KeyConstraint(parent, parent.key), 0, f"by_{parent.key[0]}"
        )
        for parent in PARENT_TABLES
    )
    return _listed(
        aggregated_df,
        _key_occurrence_sql(_KeyConstraint(FACTS, FACTS.key), 2, "by_word AND repeats"),
        *foreign_key_exprs,
    )


def _listed(df: DataFrame, *exprs: str) -> DataFrame:
    return df.selectExpr(
        f"stack({len(exprs)}, {', '.join(exprs)}) AS (key, held, text, {', '.join(_NUMERIC_KEY_COLUMNS)})"
    )


def _key_occurrence_sql(
    constraint: _KeyConstraint, definition_count: int, condition: str = "true"
) -> str:
    """Build SQL for a key's index in ``_CONSTRAINTS`` (null unless ``condition`` holds), definition count and value."""
    return f"IF({condition}, {_CONSTRAINTS.index(constraint)}, NULL), {definition_count}, {_key_value_sql(constraint)}"


def _key_value_sql(constraint: _KeyConstraint) -> str:
    """Build SQL that encodes a key as one string and a fixed number of bigints, so that all keys share a schema."""
    data_types = {
        name: constraint.table.layout[name].dataType for name in constraint.columns
    }
    text_expr = next((name for name in data_types if data_types[name] == STRING), "''")
    numeric_exprs = [
        f"unix_date({name})" if dtype == DATE else name
        for name, dtype in data_types.items()
        if dtype != STRING
    ]
    padded_exprs = numeric_exprs + ["0"] * (
        len(_NUMERIC_KEY_COLUMNS) - len(numeric_exprs)
    )
    return ", ".join([text_expr, *(f"BIGINT({expr})" for expr in padded_exprs)])
