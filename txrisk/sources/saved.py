"""Results that later runs reuse, such as the schema of a feed or a trained model.

Every result has a fresh folder of its own. Once it is complete, a line in a small
append-only log under the shared folder names it; the latest line counts. A reset
adds a line that names nothing, so no earlier result is overwritten or deleted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txrisk.session import shared_folder
from txrisk.sources.storage import path_exists


def _log(spark: SparkSession, purpose: str, source: str) -> str:
    shared = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    return f"{shared.rstrip('/')}/txrisk-saved/{purpose}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def remember(spark: SparkSession, purpose: str, source: str, folder: str | None) -> None:
    """Name ``folder`` as the result of ``purpose`` for the data in ``source``; None resets it."""
    (spark.createDataFrame([(folder,)], "folder string").withColumn("saved_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(_log(spark, purpose, source)))


def recall(spark: SparkSession, purpose: str, source: str) -> str | None:
    """The folder last remembered, or None."""
    log = _log(spark, purpose, source)
    if not path_exists(spark, log):
        return None
    return spark.read.parquet(log).orderBy(F.col("saved_at").desc()).first().folder
