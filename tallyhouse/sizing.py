"""Partition sizing that keeps the row count per task stable as the input grows.

Spark splits scans and coalesces shuffle partitions by compressed size. A landing row takes a few bytes on disk but
about a hundred in a sort or hash table, so default-sized tasks exceed their memory and spill.
"""

import math

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.storage.files import Folder

ROWS_PER_TASK = 2_000_000
# Approximate shuffle size of ROWS_PER_TASK rows.
SHUFFLE_BYTES_PER_TASK = 16 << 20
FILES_PER_TASK = 32
# Tables below this size do not justify the cost of a row count.
SMALL_TABLE_BYTES = 8 << 20


def get_sized_session(
    spark: SparkSession, path: str, layout: StructType
) -> SparkSession:
    """Return a session that limits scan and shuffle tasks to about ``ROWS_PER_TASK`` rows of a Parquet table.

    Small tables reuse the caller's session. Large tables get a new session that copies the caller's settings and
    overrides only those that would make tasks too large. The caller's other jobs are not affected.
    """
    size = Folder(spark, path).size("")
    if size < SMALL_TABLE_BYTES:
        return spark
    num_tasks = math.ceil(
        spark.read.schema(layout).parquet(path).count() / ROWS_PER_TASK
    )
    if num_tasks <= 1:
        return spark

    session = spark.newSession()
    conf = session.conf
    for name, value in spark.conf.getAll.items() - conf.getAll.items():
        conf.set(name, value)
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": math.ceil(size / num_tasks),
        "spark.sql.files.openCostInBytes": math.ceil(size / num_tasks / FILES_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
    }
    for name, limit in byte_limits.items():
        conf.set(name, min(limit, _parse_byte_size(conf.get(name))))
    for name in (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ):
        if configured_partitions := conf.get(name):
            conf.set(name, max(num_tasks, int(configured_partitions)))
    return session


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string such as ``4096``, ``32m`` or ``64MB`` to bytes."""
    text = size.strip().lower().removesuffix("b")
    return (
        int(text)
        if text.isdigit()
        else int(text[:-1]) << 10 * ("kmgtp".index(text[-1]) + 1)
    )
