"""Streaming aggregations kept current as micro-batches arrive.

An aggregation runs in update mode: each micro-batch emits the keys whose
values changed. Those rows are appended to a changelog table, tagged with the
micro-batch id, and the current result is the latest row of every key. The
changelog is append-only; a micro-batch that is retried after a failure
writes identical rows again, which the latest-row view absorbs. Aggregation
state lives in the query's checkpoint.

No watermark is set, so late rows are never dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.money import money_of_parts, money_parts
from txrisk.functions.parsing import event_time, is_finite, micros
from txrisk.operators import accounts
from txrisk.session import session_settings
from txrisk.streaming import stateful


STATE_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(f"{path}/attempt={uuid.uuid4().hex}"))
    return write


def run_update_stream(aggregated: DataFrame, changelog: str, checkpoint: str) -> None:
    """Run an update-mode aggregation until all available input is processed.

    State with timers would ask for one empty micro-batch after the other, so the query
    starts without those; timers that are due fire with the next rows. State is kept in
    RocksDB, on local disk, because it grows with the keys and would fill the heap."""
    with session_settings(aggregated.sparkSession, STATE_SETTINGS):
        query = (aggregated.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(_changelog_writer(changelog))
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest(spark: SparkSession, changelog: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key: its row of the latest micro-batch."""
    log = spark.read.parquet(changelog).drop("attempt")
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    newest = F.max_by(F.struct(*values), F.col("_batch"))
    return log.groupBy(*keys).agg(newest.alias("v")).select(*keys, *[F.col("v")[c].alias(c) for c in values])


def stream_lines(feed_stream: DataFrame) -> DataFrame:
    """Distinct lines of a feed stream, with their event time.

    Copies share (source_file, line_no). Files may be taken up in any order, so
    there is no watermark, which would discard lines; the state keeps the keys.
    """
    return (feed_stream.dropDuplicates(["source_file", "line_no"])
            .withColumn("event_time", event_time("timestamp")))


def hourly_alert_counts(gold_stream: DataFrame) -> DataFrame:
    """Alerts and locks per event-time hour and severity."""
    timed = gold_stream.where(F.col("transaction_timestamp").isNotNull())
    return (timed.groupBy(F.window("transaction_timestamp", "1 hour").start.alias("window_start"),
                          "severity")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count(F.when(F.col("`2FA_account_locked`"), 1)).alias("locked")))


def _timed_feed(feed_stream: DataFrame) -> DataFrame:
    """Feed rows of a customer with an event time, copies included, and their ``event_day`` as a number."""
    return (feed_stream.withColumn("event_time", event_time("timestamp"))
            .where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
            .withColumn("event_day", F.unix_date(F.to_date("event_time")).cast("long")))


def daily_spend(feed_stream: DataFrame) -> DataFrame:
    """Per customer and event day: lines, successes, exact total and largest amount."""
    high, low = money_parts("amount")
    rows = _timed_feed(feed_stream).withColumns({
        "lines": F.lit(1).cast("long"), "succeeded": F.when(F.col("tx_succesful"), 1).otherwise(0).cast("long"),
        "high": high, "low": low, "max_amount": F.when(is_finite(F.col("amount")), F.col("amount"))})
    totals = stateful.running_totals(rows, ["customer_id", "event_day"], ["lines", "succeeded", "high", "low"], ["max_amount"])
    return totals.select("customer_id", F.date_from_unix_date(F.col("event_day").cast("int")).alias("day"), "lines", "succeeded",
                         money_of_parts("high", "low").alias("total_amount"),
                         F.when(~F.isnan("max_amount"), F.col("max_amount")).alias("max_amount"))


def slot_counts(feed_stream: DataFrame) -> DataFrame:
    """Lines per customer and 10 minutes, the parts that sliding windows are made of."""
    slot = F.floor(micros("event_time") / F.lit(600_000_000)).cast("long")
    rows = _timed_feed(feed_stream).withColumns({"slot": slot, "lines": F.lit(1).cast("long")})
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (stateful.running_totals(rows, ["customer_id", "slot"], ["lines"])
            .withColumn("slot", F.timestamp_add("MINUTE", F.col("slot") * 10, epoch)))


def sliding_hour_counts(slots: DataFrame) -> DataFrame:
    """Lines per customer in one-hour windows starting every 10 minutes, from current slot counts."""
    starts = F.array(*[F.timestamp_add("MINUTE", F.lit(-10 * k), F.col("slot")) for k in range(6)])
    return (slots.select("customer_id", F.explode(starts).alias("window_start"), "lines")
            .groupBy("customer_id", "window_start").agg(F.sum("lines").alias("lines")))


def lock_state_updates(gold_stream: DataFrame, verification_stream: DataFrame) -> DataFrame:
    """Per-customer lock state from interleaved alerts and verifications."""
    locks = accounts.lock_events(gold_stream).select(
        "customer_id", F.lit(1).alias("locks"), F.col("transaction_timestamp").alias("lock_t"),
        F.lit(None).cast("timestamp_ntz").alias("ver_t"))
    ver = accounts.passed_verifications(verification_stream).select(
        "customer_id", F.lit(0).alias("locks"), F.lit(None).cast("timestamp_ntz").alias("lock_t"),
        F.col("verified_at").alias("ver_t"))
    return accounts.combine_lock_state(locks.unionByName(ver))
