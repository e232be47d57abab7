"""Storage checks done through Spark's own data sources, so they work on any
file system Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one file."""
    try:
        found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(path).select("path").limit(1).collect())
    except AnalysisException:
        return False
    return bool(found)
