"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallyhouse.operators import ordered
from tallyhouse.session import create_local_session
from tallyhouse.sources.tables import read_table
from tests import builders, messy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "2",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
        "spark.driver.memory": "4g",
    }
    session = create_local_session(4, conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("messy"), **messy.tables())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_folder(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a data directory from rows keyed by table name; other tables are empty."""
    return lambda **tables: builders.write_tables(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def table(spark, data_folder) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds an input table's DataFrame from rows."""
    return lambda name, rows: read_table(spark, data_folder(**{name: rows}), name)


@pytest.fixture(scope="session")
def small_tasks():
    """Return a context manager under which groups above a given row count are too large for a single task."""

    @contextmanager
    def limit_task_rows(max_rows: int):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(ordered, "SMALL_GROUP_ROWS", max_rows)
            patch.setattr(ordered, "TASK_SHARE", 1e-5)
            yield

    return limit_task_rows
