"""Written intermediate tables and flat files in the session's shared folder.

Intermediate tables are Parquet, so a lost executor costs one task and not the
whole lineage. Flat binary files are opened through ``pyarrow.fs``, which
resolves the address's own scheme (local or mounted folder, HDFS, S3, GCS).
Tasks name their files with a fresh random suffix, and only the rows of tasks
that succeeded enter the manifest, so files of failed attempts are never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import new_run_folder

SENT_IDS = 1_000_000


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return it read back."""
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def select_documents(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """``docs``, with all columns: only those whose doc_id is in ``ids``, or only the others.

    The ids are written and counted first. Up to ``SENT_IDS`` of them go to every task,
    so the texts stay where they are; more are joined by a shuffle."""
    ids = materialize(ids.select(F.col("doc_id").alias("listed_id")).distinct(), "listed-ids")
    listed = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    return docs.join(listed, docs["doc_id"] == listed["listed_id"], "left_semi" if keep else "left_anti")


def open_folder(address: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder address; local files are memory-mapped when read."""
    local = re.sub(r"^file:/*", "/", address)
    if local.startswith("/"):
        return pafs.LocalFileSystem(use_mmap=True), local
    return pafs.FileSystem.from_uri(address)


def fresh_name(prefix: str, suffix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}{suffix}"
