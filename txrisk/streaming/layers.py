"""Tables, checkpoints and saved schema of the bronze, silver and gold layers.

Each stream-fed table is an external Parquet table whose files, and whose
stream checkpoint, live in a *generation* folder of its layer:
``<root>/<layer>/gen=<n>/data`` and ``<root>/<layer>/gen=<n>/checkpoint``.
A reset appends a new generation to an append-only log and drops the table
from the catalog, so the layer restarts empty with a fresh checkpoint while
no file is ever deleted. Table and checkpoint always move together, which
rules out the silent row loss of a fresh checkpoint on an old sink table;
``guard`` refuses to start when only one of the two exists.

The bronze and quarantine tables are views of one table of landed lines, so both
show the same committed runs. Keys beyond the nine transaction fields are stored
with each line. When a run brings a key for the first time, a log next to the
checkpoint names its column, and the bronze view shows it, empty for earlier rows.

The customer table is replaced whole on each load: the snapshot is written
to a new version folder and the table is pointed at it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.config import LayerConfig
from txrisk.schemas import BRONZE_SCHEMA, CUSTOMER_SCHEMA
from txrisk.sources.storage import path_exists

STREAM_LAYERS = ("landed", "silver", "gold")


class Layers:
    def __init__(self, spark: SparkSession, config: LayerConfig):
        self.spark = spark
        self.config = config
        self.root = config.root.rstrip("/")

    # -- layout ----------------------------------------------------------
    def table(self, layer: str) -> str:
        return self.config.qualified(layer)

    def generation(self, layer: str) -> int:
        log = f"{self.root}/_generations"
        if not path_exists(self.spark, log):
            return 0
        found = (self.spark.read.parquet(log).where(F.col("layer") == layer)
                 .agg(F.max("generation")).first()[0])
        return int(found or 0)

    def data_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/gen={self.generation(layer)}/data"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/{layer}/gen={self.generation(layer)}/checkpoint"

    def schema_dir(self) -> str:
        """Where the columns that the feed's other keys gave are kept; it follows the landed lines."""
        return f"{self.root}/landed/gen={self.generation('landed')}/schema"

    # -- lifecycle -------------------------------------------------------
    def init(self) -> "Layers":
        """Create the three layer namespaces if they are missing."""
        for db in {self.config.bronze_db, self.config.silver_db, self.config.gold_db}:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{db}.db'")
        return self

    def register(self, layer: str) -> bool:
        """Make the catalog table of ``layer`` point at its current files."""
        path = self.data_path(layer)
        if not path_exists(self.spark, path):
            return False
        name = self.table(layer)
        if self.spark.catalog.tableExists(name):
            location = (self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
                        .where(F.col("col_name") == "Location").select("data_type").first())
            if location is not None and location[0].rstrip("/").endswith(path.split(":", 1)[-1]):
                return True
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} USING {self.config.table_format} LOCATION '{path}'")
        return True

    def started_marker(self, layer: str) -> str:
        return f"{self.root}/{layer}/gen={self.generation(layer)}/started"

    def mark_started(self, layer: str) -> None:
        """Record that the layer's table has had its first committed run."""
        (self.spark.createDataFrame([(layer,)], "layer string").coalesce(1)
         .write.mode("ignore").parquet(self.started_marker(layer)))

    def guard(self, layer: str) -> None:
        """Refuse to start when only one of table and checkpoint exists.

        A run may stop between its first data and its first commit entry, or before
        either; Spark resumes both from the checkpoint's own records."""
        has_table = (path_exists(self.spark, self.started_marker(layer))
                     or path_exists(self.spark, self.data_path(layer)))
        has_checkpoint = path_exists(self.spark, f"{self.checkpoint(layer)}/metadata")
        has_commits = path_exists(self.spark, f"{self.checkpoint(layer)}/commits")
        if has_table and not has_checkpoint or has_commits and not has_table:
            raise RuntimeError(
                f"{self.table(layer)}: table and checkpoint disagree "
                f"(table {'present' if has_table else 'missing'}, checkpoint "
                f"{'present' if has_checkpoint else 'missing'}); reset the layer first")

    def reset(self, layers: tuple[str, ...] = STREAM_LAYERS) -> None:
        """Start the given layers afresh: new generation, table dropped from the
        catalog. The customer table is kept."""
        rows = [(layer, self.generation(layer) + 1) for layer in layers]
        (self.spark.createDataFrame(rows, "layer string, generation int")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_generations"))
        if "landed" in layers:
            for view in ("bronze", "quarantine"):
                self.spark.sql(f"DROP VIEW IF EXISTS {self.table(view)}")
        for layer in layers:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(layer)}")

    # -- bronze columns --------------------------------------------------
    def feed_columns(self) -> dict[str, str]:
        """Column name of each JSON key beyond the nine fields, in order of appearance."""
        if not path_exists(self.spark, self.schema_dir()):
            return {}
        log = self.spark.read.parquet(self.schema_dir()).where("key is not null")
        return {r.key: r.column_name for r in log.orderBy("version", "key").collect()}

    def grow_bronze(self) -> None:
        """Add a bronze column for every JSON key that has landed since the last call."""
        known, landed, since, version = self.feed_columns(), self.spark.table(self.table("landed")), "", 0
        if path_exists(self.spark, self.schema_dir()):
            since, version = self.spark.read.parquet(self.schema_dir()).agg(F.max("seen_until"), F.max("version")).first()
        new = landed.where(F.col("reason").isNull() & (F.col("ingestion_timestamp") >= since))
        until = new.agg(F.max("ingestion_timestamp")).first()[0] or since
        keys = new.select(F.explode(F.map_keys("other_fields")).alias("key")).distinct().where(~F.col("key").isin(*known))
        taken = {name.lower() for name in (*BRONZE_SCHEMA.names, *known.values())}
        rows = [(version + 1, None, None, until)]
        for key in sorted(r.key for r in keys.collect()):
            name, tries = key, 1
            while name.lower() in taken or not name:  # column names ignore case, JSON keys don't
                tries += 1
                name = f"{key}_{tries}"
            taken.add(name.lower())
            rows.append((version + 1, key, name, until))
        (self.spark.createDataFrame(rows, "version int, key string, column_name string, seen_until string")
         .coalesce(1).write.mode("append").parquet(self.schema_dir()))

    def register_bronze(self) -> None:
        """Make the bronze and quarantine views show the landed lines with their current columns."""
        def text(key: str) -> str:
            return "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"

        def name(column: str) -> str:
            return "`" + column.replace("`", "``") + "`"

        own = [name(c) for c in BRONZE_SCHEMA.names]
        grown = [f"other_fields[{text(key)}] AS {name(column)}" for key, column in self.feed_columns().items()]
        landed = self.table("landed")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table('bronze')} AS "
                       f"SELECT {', '.join(own + grown)} FROM {landed} WHERE reason IS NULL")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table('quarantine')} AS "
                       f"SELECT source_file, line_no, reason, landed_at, line FROM {landed} WHERE reason IS NOT NULL")

    # -- customer snapshot ----------------------------------------------
    def load_customers(self, snapshot: DataFrame) -> DataFrame:
        """Replace the whole customer table with ``snapshot``."""
        path = f"{self.root}/customers/v={uuid.uuid4().hex}"
        snapshot.write.format(self.config.table_format).save(path)
        name = self.table("customers")
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} USING {self.config.table_format} LOCATION '{path}'")
        return self.spark.table(name)

    def load_customer_files(self, path: str) -> DataFrame:
        """Replace the customer table with the JSON Lines snapshot at ``path``.

        Column types are fixed, keys match by exact name, and other keys are ignored."""
        return self.load_customers(self.spark.read.schema(CUSTOMER_SCHEMA).json(path))
