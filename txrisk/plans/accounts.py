"""Account-lock jobs: status, latency to verification, contacts, funnel, merge."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import accounts
from txrisk.plans import inputs
from txrisk.plans.inputs import SILVER_GOLD_SQL
from txrisk.session import new_run_folder
from txrisk.sources.tables import read_table

LOCK_EVENT_COLUMNS = ("customer_id", "transaction_timestamp", "`2FA_account_locked`")
LOCK_EVENT_SCHEMA = "customer_id long, transaction_timestamp timestamp_ntz, `2FA_account_locked` boolean"
LOCK_STATE_SCHEMA = "customer_id long, locks long, lock_t timestamp_ntz, ver_t timestamp_ntz"
LOCK_LOG_SCHEMA = "batch_id string, bucket int, folder string"


def verifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "verifications")


def account_lock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer ever locked, with whether the account is still locked."""
    return accounts.account_lock_status(inputs.gold_rows(spark, data_dir),
                                        verifications(spark, data_dir))


LOCK_STATUS_SQL = SILVER_GOLD_SQL + """
, locks AS (
  SELECT customer_id, count(*) AS lock_count, max(transaction_timestamp) AS last_lock
  FROM gold WHERE "2FA_account_locked" AND customer_id IS NOT NULL GROUP BY customer_id
),
ver AS (
  SELECT customer_id, max(verified_at) AS last_verification FROM verifications
  WHERE outcome = 'passed' AND verified_at IS NOT NULL GROUP BY customer_id
),
status AS (
  SELECT l.customer_id, l.lock_count, l.last_lock, v.last_verification,
         NOT coalesce(l.last_lock IS NOT NULL AND v.last_verification IS NOT NULL
                      AND v.last_verification > l.last_lock, false) AS locked
  FROM locks l LEFT JOIN ver v USING (customer_id)
)
"""

ACCOUNT_LOCK_STATUS_SQL = LOCK_STATUS_SQL + "SELECT * FROM status"


def lock_to_verification_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lock with the first passed verification after it and the minutes it took."""
    return accounts.lock_to_verification(inputs.gold_rows(spark, data_dir),
                                         verifications(spark, data_dir))


LOCK_TO_VERIFICATION_LATENCY_SQL = SILVER_GOLD_SQL + """
, locks AS (
  SELECT transaction_id, customer_id, transaction_timestamp FROM gold
  WHERE "2FA_account_locked" AND customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
),
ver AS (SELECT customer_id, verified_at FROM verifications WHERE outcome = 'passed' AND verified_at IS NOT NULL),
nxt AS (
  SELECT l.*, (SELECT min(v.verified_at) FROM ver v WHERE v.customer_id = l.customer_id
                 AND v.verified_at > l.transaction_timestamp) AS verified_at
  FROM locks l
)
SELECT transaction_id, customer_id, transaction_timestamp, verified_at,
       CAST(floor(date_diff('microsecond', transaction_timestamp, verified_at) / 60000000.0) AS BIGINT) AS minutes
FROM nxt
"""


def verification_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locked customers with their contact details for the unlock challenge."""
    status = account_lock_status(spark, data_dir)
    return accounts.contact_list(status, inputs.customers(spark, data_dir))


VERIFICATION_CONTACT_LIST_SQL = LOCK_STATUS_SQL + """
SELECT DISTINCT s.customer_id, s.last_lock, c.phone_number, c.email_address
FROM status s LEFT JOIN bank_customers c USING (customer_id) WHERE s.locked
"""


def verification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and 2FA method: attempts and outcomes."""
    return accounts.verification_funnel(verifications(spark, data_dir))


VERIFICATION_FUNNEL_SQL = """
WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY verification_id) AS rn
                             FROM verifications) WHERE rn = 1)
SELECT CAST(verified_at AS DATE) AS day, lower(method) AS method, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'passed') AS passed,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'expired') AS expired,
       count(*) FILTER (WHERE outcome IS NULL OR outcome NOT IN ('passed', 'failed', 'expired')) AS no_outcome
FROM once GROUP BY 1, 2
"""


def bucket_folders(spark: SparkSession, state: str) -> dict[int, str | None]:
    """The folder that holds each hash bucket of customers in an account-lock state; None while it is empty."""
    return {r.bucket: r.folder for r in spark.read.schema(LOCK_LOG_SCHEMA).parquet(f"{state}/log")
            .where("bucket is not null").collect()}


def read_lock_buckets(spark: SparkSession, folders: list[str | None]) -> DataFrame:
    folders = [folder for folder in folders if folder]
    return spark.read.schema(LOCK_STATE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LOCK_STATE_SCHEMA)


def read_lock_state(spark: SparkSession, state: str) -> DataFrame:
    """Partial lock state of every customer met so far."""
    return read_lock_buckets(spark, list(bucket_folders(spark, state).values()))


def merge_lock_batch(spark: SparkSession, state_root: str, state: str | None, batch_id: str,
                     gold_batch: DataFrame, verification_batch: DataFrame, buckets: int = 16) -> str:
    """Upsert one batch into the account-lock state; returns the folder of the new state.

    Customers are kept in hash buckets, whose number the first merge sets: more of them
    suit many customers and small, frequent batches. The log in a state folder lists
    where each bucket is and which batches were merged so far. A merge reads and writes only the
    buckets of its own customers; all others stay where an earlier merge put them, so
    earlier folders must be kept. Each attempt writes to a folder of its own and never
    touches ``state``, so a merge that stopped halfway can simply be repeated.
    A batch whose id was merged before changes nothing.
    """
    held, log = dict.fromkeys(range(buckets)), None
    if state is not None:
        log = spark.read.schema(LOCK_LOG_SCHEMA).parquet(f"{state}/log")
        rows = log.where(F.col("bucket").isNotNull() | (F.col("batch_id") == batch_id)).collect()
        if any(r.bucket is None for r in rows):
            return state
        held = {r.bucket: r.folder for r in rows}
    folder = f"{state_root}/state-{uuid.uuid4().hex}"
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(len(held))).cast("int").alias("bucket")
    accounts.lock_state_delta(gold_batch, verification_batch).write.parquet(f"{folder}/changes")
    changes = spark.read.schema(LOCK_STATE_SCHEMA).parquet(f"{folder}/changes")
    touched = [r.bucket for r in changes.select(bucket).distinct().collect()]
    before = read_lock_buckets(spark, [held[b] for b in touched])
    (accounts.combine_lock_state(before.unionByName(changes)).select("*", bucket).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(f"{folder}/customers"))
    held |= {b: f"{folder}/customers/bucket={b}" for b in touched}
    rows = spark.createDataFrame([(batch_id, None, None), *((None, *item) for item in held.items())], LOCK_LOG_SCHEMA)
    if log is not None:
        rows = rows.unionByName(log.where("batch_id is not null"))
    rows.coalesce(1).write.parquet(f"{folder}/log")
    return folder


def account_lock_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the account-lock table current with weekly merges.

    Alerts are batched by the week their file landed and verifications by the
    week they happened (undated ones form their own batch). The locks are written
    once, partitioned by week, so each merge reads its own week only. Batches are
    merged in order and the last one is replayed once, which changes nothing.
    """
    root = new_run_folder(spark, "account-locks")

    def week(time: str) -> Column:
        return F.coalesce(F.date_format(F.date_trunc("week", time), "yyyy-MM-dd"), F.lit("undated")).alias("week")

    gold = inputs.gold_rows(spark, data_dir, keep=("landed_at",))
    (accounts.lock_events(gold).select(*LOCK_EVENT_COLUMNS, week("landed_at"))
     .write.partitionBy("week").parquet(f"{root}/locks"))
    locks = spark.read.schema(f"{LOCK_EVENT_SCHEMA}, week string").parquet(f"{root}/locks")
    checks = verifications(spark, data_dir).select("*", week("verified_at"))
    weeks = sorted(r.week for r in locks.select("week").union(checks.select("week")).distinct().collect())
    state = None
    for name in [*weeks, *weeks[-1:]] or ["none"]:
        state = merge_lock_batch(spark, root, state, f"week-{name}",
                                 locks.where(F.col("week") == name), checks.where(F.col("week") == name))
    return accounts.lock_table(read_lock_state(spark, state))
