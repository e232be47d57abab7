"""Account-lock state from gold alerts and 2FA verifications.

A lock is a gold row with ``2FA_account_locked`` true and a known customer.
An account stays locked until a passed verification strictly later than its
last lock. Lock counts and latest times are commutative (count, max), so the
state does not depend on the order in which alerts and verifications arrive;
that is what lets batch, merge and streaming versions agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.parsing import minutes_between

LOCK_COLUMNS = ("customer_id", "lock_count", "last_lock", "last_verification", "locked")


def lock_events(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("`2FA_account_locked`") & F.col("customer_id").isNotNull())


def passed_verifications(verifications: DataFrame) -> DataFrame:
    return verifications.where((F.col("outcome") == "passed") & F.col("verified_at").isNotNull())


def locked_flag(last_lock: F.Column, last_verification: F.Column) -> F.Column:
    """False only when a verification is strictly later than the last lock."""
    unlocked = last_lock.isNotNull() & last_verification.isNotNull() & (last_verification > last_lock)
    return ~F.coalesce(unlocked, F.lit(False))


def account_lock_status(gold: DataFrame, verifications: DataFrame) -> DataFrame:
    """One row per customer ever locked: lock count, last lock, last passed
    verification and whether the account is still locked."""
    locks = (lock_events(gold).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("lock_count"),
                  F.max("transaction_timestamp").alias("last_lock")))
    verified = (passed_verifications(verifications).groupBy("customer_id")
                .agg(F.max("verified_at").alias("last_verification")))
    return (locks.join(verified, "customer_id", "left")
            .withColumn("locked", locked_flag(F.col("last_lock"), F.col("last_verification")))
            .select(*LOCK_COLUMNS))


def lock_to_verification(gold: DataFrame, verifications: DataFrame) -> DataFrame:
    """Each lock with the customer's first passed verification strictly after it.

    Two levels keep a hot customer from landing in one task: within a
    customer-day, a backward-running minimum over the day's events finds the
    next verification of the same day; otherwise the first verification of a
    later day comes from a small customer-by-day table.
    """
    locks = (lock_events(gold).where(F.col("transaction_timestamp").isNotNull())
             .select("transaction_id", "customer_id",
                     F.col("transaction_timestamp").alias("t"), F.lit(1).alias("kind")))
    ver = (passed_verifications(verifications)
           .select(F.lit(None).cast("string").alias("transaction_id"), "customer_id",
                   F.col("verified_at").alias("t"), F.lit(0).alias("kind")))
    events = locks.unionByName(ver).withColumn("day", F.to_date("t"))
    # Descending time, locks before verifications at equal times, so the
    # preceding rows of a lock are exactly the verifications strictly after it.
    later_in_day = (Window.partitionBy("customer_id", "day")
                    .orderBy(F.col("t").desc(), F.col("kind").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    ver_t = F.when(F.col("kind") == 0, F.col("t"))
    local = (events.withColumn("next_same_day", F.min(ver_t).over(later_in_day))
             .where(F.col("kind") == 1))
    first_per_day = (ver.groupBy("customer_id", F.to_date("t").alias("day"))
                     .agg(F.min("t").alias("first_t")))
    later_days = (Window.partitionBy("customer_id").orderBy(F.col("day").desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
    lock_days = locks.select("customer_id", F.to_date("t").alias("day")).distinct()
    days = (first_per_day.select("customer_id", "day", "first_t")
            .unionByName(lock_days.withColumn("first_t", F.lit(None).cast("timestamp_ntz")))
            .groupBy("customer_id", "day").agg(F.min("first_t").alias("first_t")))
    next_day = days.select("customer_id", "day",
                           F.min("first_t").over(later_days).alias("next_later_day"))
    joined = local.join(next_day, ["customer_id", "day"], "left")
    verified_at = F.coalesce(F.col("next_same_day"), F.col("next_later_day"))
    return joined.select("transaction_id", "customer_id",
                         F.col("t").alias("transaction_timestamp"),
                         verified_at.alias("verified_at"),
                         minutes_between(F.col("t"), verified_at).alias("minutes"))


def contact_list(status: DataFrame, customers: DataFrame) -> DataFrame:
    """Locked customers with each distinct (phone, e-mail) on file, as stored."""
    contacts = customers.select("customer_id", "phone_number", "email_address")
    return (status.where(F.col("locked")).select("customer_id", "last_lock")
            .join(contacts, "customer_id", "left")
            .distinct())


def verification_funnel(verifications: DataFrame) -> DataFrame:
    """Per verification day and method: attempts and outcomes; redelivered rows count once."""
    once = verifications.dropDuplicates(["verification_id"])
    outcome = F.col("outcome")
    return (once.groupBy(F.to_date("verified_at").alias("day"), F.lower("method").alias("method"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(outcome == "passed", 1)).alias("passed"),
                 F.count(F.when(outcome == "failed", 1)).alias("failed"),
                 F.count(F.when(outcome == "expired", 1)).alias("expired"),
                 F.count(F.when(outcome.isNull() | ~outcome.isin("passed", "failed", "expired"), 1))
                 .alias("no_outcome")))


# State kept per customer between merges: locks so far and the latest times.
# Customers with verifications but no lock yet are kept too (lock_count 0),
# because a later lock must still see their verification.
def lock_state_delta(gold: DataFrame, verifications: DataFrame) -> DataFrame:
    """Per-customer partial state of one batch of alerts and verifications."""
    locks = lock_events(gold).select(
        "customer_id", F.lit(1).alias("locks"), F.col("transaction_timestamp").alias("lock_t"),
        F.lit(None).cast("timestamp_ntz").alias("ver_t"))
    ver = passed_verifications(verifications).select(
        "customer_id", F.lit(0).alias("locks"), F.lit(None).cast("timestamp_ntz").alias("lock_t"),
        F.col("verified_at").alias("ver_t"))
    return combine_lock_state(locks.unionByName(ver))


def combine_lock_state(parts: DataFrame) -> DataFrame:
    """Combine partial states (columns locks, lock_t, ver_t) per customer."""
    return (parts.groupBy("customer_id")
            .agg(F.sum("locks").cast("long").alias("locks"),
                 F.max("lock_t").alias("lock_t"), F.max("ver_t").alias("ver_t")))


def lock_table(state: DataFrame) -> DataFrame:
    """The visible account-lock table of a per-customer state."""
    return (state.where(F.col("locks") > 0)
            .select("customer_id", F.col("locks").alias("lock_count"),
                    F.col("lock_t").alias("last_lock"), F.col("ver_t").alias("last_verification"),
                    locked_flag(F.col("lock_t"), F.col("ver_t")).alias("locked")))
