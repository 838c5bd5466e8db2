"""Make this library importable on Spark's Python workers."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library root to the workers' ``PYTHONPATH``.

    Remote executors still need the library installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])
