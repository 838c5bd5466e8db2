"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

They survive the loss of any executor. Those from which a returned DataFrame still reads are left in
place for the folder's retention policy to expire.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return _unique_path(_shared_folder(spark), prefix)


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame and read it back, truncating its lineage and giving Spark accurate size statistics.

    Filters on the ``partition_by`` column then benefit from partition pruning.
    """
    return _write_and_read_back(
        df,
        _unique_path(_work_folder.get() or _shared_folder(df.sparkSession), prefix),
        partition_by,
    )


def keep(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, for a result that must outlive the enclosing :func:`work_folder` block."""
    return _write_and_read_back(df, scratch_path(df.sparkSession, prefix))


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized in this block in a temporary directory that is deleted on exit."""
    with Folder(spark, _shared_folder(spark)).temporary_subfolder() as path:
        token = _work_folder.set(path)
        try:
            yield
        finally:
            _work_folder.reset(token)


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
