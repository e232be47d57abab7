"""Test-data jobs: synthetic customers and transactions sized from the landed
tables, planted fraud, new transaction ids, and JSON Lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import synth
from txrisk.plans import inputs
from txrisk.schemas import FEED_FIELDS, FEED_SCHEMA
from txrisk.session import new_run_folder
from txrisk.sources.batches import read_json_batches, write_json_batches

def synth_customers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic customers as the snapshot has distinct ids."""
    n = inputs.customers(spark, data_dir).select("customer_id").distinct().count()
    return synth.synth_customers(spark, n, seed)


def synth_transactions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """As many ordinary synthetic transactions as the feed has rows."""
    n = inputs.feed(spark, data_dir).count()
    m = inputs.customers(spark, data_dir).select("customer_id").distinct().count()
    return synth.synth_transactions(spark, n, m, seed)


def assign_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ids 'TX' plus the running number of each landed row in landing order."""
    order = ["landed_at", "source_file", "line_no"]
    numbered = synth.assign_positions(inputs.feed(spark, data_dir).select(*order), order)
    return numbered.select(synth.transaction_id(F.col("position")).alias("new_transaction_id"),
                           "source_file", "line_no")


def inject_fraud(spark: SparkSession, data_dir: str, seed: int = 42, rate: float = 0.05) -> DataFrame:
    """The landed feed with labelled suspicious patterns planted into 5% of rows."""
    return synth.inject_fraud(inputs.feed(spark, data_dir), seed, rate)


def export_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed's nine columns as small JSON Lines files and read them back."""
    path = f"{new_run_folder(spark, 'export')}/feed"
    write_json_batches(inputs.feed(spark, data_dir).select(*FEED_FIELDS), path)
    return read_json_batches(spark, path, FEED_SCHEMA)


def synth_feed_with_fraud(spark: SparkSession, data_dir: str, seed: int = 42,
                          per_customer: int = 10) -> DataFrame:
    """A synthetic feed of ``per_customer`` transactions per known customer, with
    planted fraud, written as JSON Lines files of at most 50 rows; returns the
    rows read back with their labels."""
    m = inputs.customers(spark, data_dir).select("customer_id").distinct().count()
    tx = synth.synth_transactions(spark, m * per_customer, m, seed)
    planted = synth.inject_fraud(tx, seed, key=["transaction_id"], unique=True)
    path = f"{new_run_folder(spark, 'synthetic-feed')}/feed"
    write_json_batches(planted, path)
    return read_json_batches(spark, path, planted.schema)


# Positions in landing order; rows equal in the three order columns are
# interchangeable, so this SQL may number them in any order among themselves.
ASSIGN_TRANSACTION_IDS_SQL = """
SELECT printf('TX%04d', row_number() OVER (ORDER BY landed_at, source_file, line_no)) AS new_transaction_id,
       source_file, line_no
FROM payment_feed
"""

EXPORT_JSON_BATCHES_SQL = """
SELECT transaction_id, customer_id, city, country, category, amount, "timestamp", pin_mistakes, tx_succesful
FROM payment_feed
"""
