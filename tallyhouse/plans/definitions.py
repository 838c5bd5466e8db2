"""Reference SQL for plan results, written in DuckDB's dialect and not optimized for scale.

A plan with a fixed result has a *definition* of the same name. For plans whose keys or estimates
may vary, *baselines* (in ``sql/yardsticks``) give the exact figures to compare against. The tests validate
each plan against these queries, which all read the input tables as views of the same names.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"
_SHARED_SQL_FILE = "_shared.sql"


def list_defined_plans() -> list[str]:
    """List the names of the plans that have a SQL definition."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.is_file() and f.name != _SHARED_SQL_FILE
    )


def load_plan_sql(plan_name: str) -> str:
    """Load the SQL statement that produces a plan's expected result."""
    return _build_statement(_SQL_DIR / f"{plan_name}.sql")


def load_baseline_sql(name: str) -> str:
    """Load the SQL statement that computes the exact figures for the named baseline."""
    return _build_statement(_SQL_DIR / "yardsticks" / f"{name}.sql")


def _build_statement(sql_file: Traversable) -> str:
    shared, query = (
        f.read_text(encoding="utf-8") for f in (_SQL_DIR / _SHARED_SQL_FILE, sql_file)
    )
    return f"{shared}SELECT * FROM (\n{query})"
