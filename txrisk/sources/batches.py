"""Many small JSON Lines files, written and read back by parallel tasks.

A feed in batches of 50 rows has a file for every 50 rows, so the time per file counts,
not the time per row. Tasks therefore write the files directly through ``pyarrow.fs``
(which resolves local or mounted folders, HDFS, S3 and GCS), and read each one whole.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.sources.storage import path_exists

ROWS_PER_FILE = 50


def write_json_batches(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write JSON Lines files of at most ``rows_per_file`` rows, none of them empty.

    Each attempt of a task writes to a hidden folder of its own. Once all tasks are done, the
    files of those that succeeded are moved into place, so readers see only whole files and
    every row once."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(path)
    local = re.sub(r"^file:/*", "/", path)

    def open_folder() -> tuple[pafs.FileSystem, str]:
        return (pafs.LocalFileSystem(), local) if local.startswith("/") else pafs.FileSystem.from_uri(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder()
        folder, part = f"_writing/{uuid.uuid4().hex}", TaskContext.get().partitionId()
        names, rest = 0, []

        def put(lines: list[str]) -> None:
            nonlocal names
            if not names:
                files.create_dir(f"{root}/{folder}", recursive=True)
            with files.open_output_stream(f"{root}/{folder}/part-{part:05d}-{names:06d}.json") as out:
                out.write(("\n".join(lines) + "\n").encode())
            names += 1

        for batch in batches:
            rest += batch.column(0).to_pylist()
            full = len(rest) - len(rest) % rows_per_file
            for start in range(0, full, rows_per_file):
                put(rest[start:start + rows_per_file])
            rest = rest[full:]
        if rest:
            put(rest)
        if names:
            yield pa.RecordBatch.from_pydict({"folder": [folder], "part": [part], "files": [names]})

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder()
        for batch in batches:
            for row in batch.to_pylist():
                name = f"part-{row['part']:05d}-{row['number']:06d}.json"
                written = f"{root}/{row['folder']}/{name}"
                if files.get_file_info(written).type != pafs.FileType.NotFound:  # else moved by an earlier attempt
                    files.move(written, f"{root}/{name}")
        yield from ()

    files, root = open_folder()
    files.create_dir(root, recursive=True)
    lines = df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("line"))
    written = lines.mapInArrow(write, "folder string, part long, files long").collect()  # a row per task
    if written:
        (df.sparkSession.createDataFrame(written, "folder string, part long, files long")
         .select("folder", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("files") - 1)).alias("number"))
         .mapInArrow(publish, "folder string").count())


def read_json_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the JSON Lines files in ``path``.

    Spark plans a task for every 32 files, however small they are; here each reads about a thousand."""
    files = spark.read.format("binaryFile").load(path)
    files = files.coalesce(max(spark.sparkContext.defaultParallelism, files.rdd.getNumPartitions() // 32))
    lines = files.select(F.explode(F.split(F.col("content").cast("string"), "\n")).alias("line")).where("line <> ''")
    return lines.select(F.from_json("line", schema).alias("row")).select("row.*")
