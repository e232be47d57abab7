"""Streaming jobs over the landed tables.

Each job gets a fresh run folder under the shared folder (``spark.checkpoint.dir``)
for its tables and checkpoints, runs its streams until everything available
is processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.config import LayerConfig
from txrisk.operators import accounts, feed_json, scoring
from txrisk.plans import inputs
from txrisk.plans.feed import BRONZE_SQL
from txrisk.plans.inputs import SILVER_GOLD_SQL, TIMED_LINES_SQL
from txrisk.schemas import FEED_FIELDS, GOLD_COLUMNS, SILVER_COLUMNS
from txrisk.session import new_run_folder
from txrisk.sources.tables import table_path
from txrisk.streaming import aggregates, medallion, stateful
from txrisk.streaming.layers import STREAM_LAYERS, Layers


def layers_for_run(spark: SparkSession, purpose: str) -> Layers:
    """Layers of one run: own folder and own namespaces."""
    root = new_run_folder(spark, purpose)
    tag = root.rsplit("-", 1)[-1]
    config = LayerConfig(root=root, bronze_db=f"bronze_{tag}", silver_db=f"silver_{tag}",
                         gold_db=f"gold_{tag}")
    return Layers(spark, config).init()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table, one file or a folder of part files, read as a stream.

    The address is a pattern that only the table matches: a stream source takes
    a folder or a pattern, and the folder itself holds all other tables too."""
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")


def feed_as_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed as a bronze stream (its nine transaction fields)."""
    return stream_table(spark, data_dir, "payment_feed").select(*FEED_FIELDS)


def init_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layer namespaces and checkpoint storage; list what exists."""
    layers = layers_for_run(spark, "init")
    layers.load_customers(inputs.customers(spark, data_dir))
    rows = [(layer, layers.table(layer), layers.checkpoint(layer), spark.catalog.databaseExists(layers.table(layer).split(".")[0]))
            for layer in STREAM_LAYERS]
    return spark.createDataFrame(rows, "layer string, table_name string, checkpoint string, namespace_exists boolean")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw lines; return the quarantine table, which has one row per problem of a line."""
    layers = layers_for_run(spark, "quarantine")
    medallion.land(layers, stream_table(spark, data_dir, "feed_lines"))
    return spark.table(layers.table("quarantine"))


def load_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer snapshot twice; the table holds it once."""
    layers = layers_for_run(spark, "customers")
    layers.load_customers(inputs.customers(spark, data_dir))
    return layers.load_customers(inputs.customers(spark, data_dir))


def enrich_and_flag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the silver layer against the loaded customers."""
    layers = layers_for_run(spark, "silver")
    layers.load_customers(inputs.customers(spark, data_dir))
    medallion.run_silver(spark, layers, feed_as_bronze(spark, data_dir))
    return spark.table(layers.table("silver")).select(*SILVER_COLUMNS)


def score_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through silver and gold; return the gold table."""
    layers = layers_for_run(spark, "gold")
    layers.load_customers(inputs.customers(spark, data_dir))
    medallion.run_silver(spark, layers, feed_as_bronze(spark, data_dir))
    medallion.run_gold(spark, layers)
    return spark.table(layers.table("gold")).select(*[f"`{c}`" for c in GOLD_COLUMNS])


def rescore_history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed once, reload customers, then rescore everything: silver
    and gold are replaced and their checkpoints start afresh."""
    layers = layers_for_run(spark, "rescore")
    customers = inputs.customers(spark, data_dir)
    layers.load_customers(customers.withColumn("spending_level", F.lit(None).cast("bigint")))
    medallion.run_silver(spark, layers, feed_as_bronze(spark, data_dir))
    medallion.run_gold(spark, layers)
    layers.load_customers(customers)
    medallion.rescore(spark, layers, feed_as_bronze(spark, data_dir))
    return spark.table(layers.table("gold")).select(*[f"`{c}`" for c in GOLD_COLUMNS])


def _customers_loaded(spark: SparkSession, data_dir: str, purpose: str) -> Layers:
    layers = layers_for_run(spark, purpose)
    layers.load_customers(inputs.customers(spark, data_dir))
    return layers


def _gold_stream(spark: SparkSession, data_dir: str, layers: Layers) -> DataFrame:
    customers = spark.table(layers.table("customers"))
    return scoring.gold(scoring.silver(feed_as_bronze(spark, data_dir), customers))


def _run_and_read(spark: SparkSession, layers: Layers, name: str, updates: DataFrame,
                  keys: list[str]) -> DataFrame:
    changelog = f"{layers.root}/{name}/changelog"
    aggregates.run_update_stream(updates, changelog, f"{layers.root}/{name}/checkpoint")
    return aggregates.latest(spark, changelog, keys)


def hourly_alert_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly alerts and locks by severity, by event time; late rows included."""
    layers = _customers_loaded(spark, data_dir, "hourly-alerts")
    counts = aggregates.hourly_alert_counts(_gold_stream(spark, data_dir, layers))
    return _run_and_read(spark, layers, "hourly", counts, ["window_start", "severity"])


def customer_spend_daily_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily spend per customer, updated as lines land."""
    layers = layers_for_run(spark, "daily-spend")
    spend = aggregates.daily_spend(stream_table(spark, data_dir, "payment_feed", max_files_per_trigger))
    return _run_and_read(spark, layers, "daily", spend, ["customer_id", "day"])


def customer_velocity_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding one-hour windows (every 10 minutes) with more than ten lines of a customer."""
    layers = layers_for_run(spark, "velocity")
    counts = aggregates.slot_counts(stream_table(spark, data_dir, "payment_feed"))
    slots = _run_and_read(spark, layers, "velocity", counts, ["customer_id", "slot"])
    return aggregates.sliding_hour_counts(slots).where(F.col("lines") > 10).select("customer_id", "window_start", "lines")


def lock_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer lock state over streams of alerts and verifications."""
    layers = _customers_loaded(spark, data_dir, "lock-state")
    updates = aggregates.lock_state_updates(_gold_stream(spark, data_dir, layers),
                                            stream_table(spark, data_dir, "verifications"))
    state = _run_and_read(spark, layers, "locks", updates, ["customer_id"])
    return accounts.lock_table(state)


def customer_sessions_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity sessions per customer, split by 30 minutes without a line."""
    layers = layers_for_run(spark, "sessions")
    lines = aggregates.stream_lines(stream_table(spark, data_dir, "payment_feed", max_files_per_trigger))
    records = _run_and_read(spark, layers, "sessions", stateful.session_updates(lines),
                            ["customer_id", "session_start"])
    return stateful.current_sessions(records)


def dedupe_feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw lines into bronze rows, dropping copies resent within 48 hours."""
    layers = layers_for_run(spark, "dedupe")
    lines = feed_json.parse_feed_lines(stream_table(spark, data_dir, "feed_lines", max_files_per_trigger))
    rows = _run_and_read(spark, layers, "bronze", stateful.drop_resent_copies(lines), ["source_file", "line_no"])
    return rows.where("kept").select(*FEED_FIELDS, "source_file", "line_no", "landed_at")


HOURLY_ALERT_WINDOWS_STREAM_SQL = SILVER_GOLD_SQL + """
SELECT date_trunc('hour', transaction_timestamp) AS window_start, severity, count(*) AS alerts,
       count(*) FILTER (WHERE "2FA_account_locked") AS locked
FROM gold WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_SPEND_DAILY_STREAM_SQL = TIMED_LINES_SQL + """
SELECT customer_id, CAST(event_time AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE tx_succesful) AS succeeded,
       CAST(coalesce(sum(TRY_CAST(amount AS DECIMAL(20,2))), 0) AS DECIMAL(22,2)) AS total_amount,
       max(amount) FILTER (WHERE NOT isnan(amount) AND NOT isinf(amount)) AS max_amount
FROM timed WHERE customer_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_VELOCITY_WINDOWS_STREAM_SQL = TIMED_LINES_SQL + """
, w AS (
  SELECT customer_id,
         make_timestamp(CAST((floor(epoch_us(event_time) / 600000000) - k) * 600000000 AS BIGINT)) AS window_start
  FROM timed, range(0, 6) r(k) WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT customer_id, window_start, count(*) AS lines FROM w GROUP BY 1, 2 HAVING count(*) > 10
"""

CUSTOMER_SESSIONS_STREAM_SQL = TIMED_LINES_SQL + """
, ok AS (SELECT customer_id, event_time, amount, source_file, line_no FROM timed
        WHERE customer_id IS NOT NULL AND event_time IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTES
                 THEN 1 ELSE 0 END AS new
  FROM ok WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, source_file, line_no)
),
s AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY event_time, source_file, line_no
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS lines,
       CAST(coalesce(sum(TRY_CAST(amount AS DECIMAL(20,2))), 0) AS DECIMAL(22,2)) AS total_amount
FROM s GROUP BY customer_id, sid
"""

DEDUPE_FEED_STREAM_SQL = "WITH " + BRONZE_SQL + """
SELECT transaction_id, customer_id, city, country, category, amount, "timestamp", pin_mistakes, tx_succesful,
       source_file, line_no, landed_at
FROM (
  SELECT *, lag(landed_at) OVER (
      PARTITION BY transaction_id, customer_id, city, country, category, amount, "timestamp", pin_mistakes, tx_succesful
      ORDER BY landed_at, source_file, line_no) AS prev
  FROM bronze
) WHERE prev IS NULL OR landed_at - prev > INTERVAL 48 HOURS
"""
