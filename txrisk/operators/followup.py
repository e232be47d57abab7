"""Following up alerts: latency, backlog, repeat offenders, and payments a lock would stop.

Rows are counted per file, day or hour before any running total, so the windows
here run over small series and a hot customer's lines are spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.parsing import minutes_between
from txrisk.operators.accounts import lock_events, passed_verifications
from txrisk.operators.feed_checks import nearest_rank, with_ranks
from txrisk.operators.synth import assign_positions

LINE_KEY = ("source_file", "line_no")
SEVERITIES = ("low", "medium", "high")


def alert_latency(alerts: DataFrame, commits: DataFrame) -> DataFrame:
    """Per landing day: alerts, alerts still waiting, and minutes from landing to gold.

    A file's alerts reach gold at its first commit; later commits are replays.
    """
    reached = commits.groupBy("source_file").agg(F.min("committed_at").alias("reached_at"))
    per_file = alerts.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("k"))
    minutes = (per_file.join(reached, "source_file", "left")
               .groupBy(F.to_date("landed_at").alias("day"),
                        minutes_between("landed_at", "reached_at").alias("minutes"))
               .agg(F.sum("k").alias("k")))
    return (with_ranks(minutes, "day", "minutes", "k").groupBy("day")
            .agg(F.sum("k").alias("alerts"),
                 F.coalesce(F.sum(F.when(F.col("minutes").isNull(), F.col("k"))), F.lit(0)).alias("waiting"),
                 nearest_rank("minutes", 0.5).alias("p50"), nearest_rank("minutes", 0.95).alias("p95"),
                 F.max("minutes").alias("max_minutes")))


def repeat_offenders(gold: DataFrame, days: int = 30, min_alert_days: int = 3) -> DataFrame:
    """Customers with alerts on several days of one period, ranked by the worst period.

    The period of an alert day is that day and the ``days - 1`` days before it; of
    equally bad periods the earliest counts.
    """
    daily = (gold.where(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
             .groupBy("customer_id", F.to_date("transaction_timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("severity") == "high", 1)).alias("n_high"))
             .withColumn("day_no", F.unix_date("day")))
    period = Window.partitionBy("customer_id").orderBy("day_no").rangeBetween(1 - days, 0)
    worst = (daily.select("customer_id", F.count(F.lit(1)).over(period).alias("alert_days"), "day", "day_no",
                          F.sum("n").over(period).alias("alerts"), F.sum("n_high").over(period).alias("high"))
             .where(F.col("alert_days") >= min_alert_days)
             .groupBy("customer_id")
             .agg(F.max_by(F.struct("alert_days", "day", "alerts", "high"),
                           F.struct("alert_days", -F.col("day_no"))).alias("worst"))
             .select("customer_id", "worst.*"))
    best_first = ["alert_days", "high", "alerts"]
    ranked = assign_positions(worst.withColumns({f"less_{c}": -F.col(c) for c in best_first}),
                              [*(f"less_{c}" for c in best_first), "customer_id"])
    return ranked.select(F.col("position").alias("rank"), "customer_id", "alert_days",
                         F.col("day").alias("last_day"), "alerts", "high")


def review_backlog(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per day and severity: alerted lines landed, reviewed, and open at the day's end.

    A line has the highest severity of its alerts and counts as reviewed at its
    first review. A line reviewed by the end of its landing day is never open.
    """
    level = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity"))
    lines = alerts.groupBy(*LINE_KEY).agg(F.max(level).cast("int").alias("level"),
                                          F.min(F.to_date("landed_at")).alias("landed"))
    first_review = reviews.groupBy(*LINE_KEY).agg(F.min(F.to_date("reviewed_at")).alias("reviewed"))
    waits = F.when(F.col("reviewed").isNull() | (F.col("reviewed") > F.col("landed")), 1).otherwise(0)
    events = (lines.join(first_review, list(LINE_KEY), "left")
              .select("level", F.explode(F.array(
                  F.struct(F.col("landed").alias("day"), F.lit(1).alias("landed"), F.lit(0).alias("reviewed"),
                           waits.alias("opened")),
                  F.struct(F.col("reviewed").alias("day"), F.lit(0).alias("landed"), F.lit(1).alias("reviewed"),
                           (-waits).alias("opened")))).alias("event"))
              .select("level", "event.*").where(F.col("day").isNotNull()))
    until = Window.partitionBy("level").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (events.groupBy("day", "level")
            .agg(*[F.sum(c).alias(c) for c in ("landed", "reviewed", "opened")])
            .select("day", F.element_at(F.array(*map(F.lit, SEVERITIES)), F.col("level")).alias("severity"),
                    "landed", "reviewed", F.sum("opened").over(until).alias("open")))


def travel_savings(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Per event day: alerts and locks that travel notices clear, and the fraud among them.

    ``scored`` holds silver rows with ``flag_count`` and ``exempt``. Clearing the
    country flag of an exempt row clears an alert of one flag and lifts a lock of three.
    """
    saved = scored.where(F.col("exempt") & (F.col("flag_country") == 1) & F.col("flag_count").isin(1, 3))
    cleared, fraud = F.col("flag_count") == 1, F.col("label")
    return (saved.join(labels, list(LINE_KEY), "left").groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.when(cleared, 1)).alias("alerts_cleared"),
                 F.count(F.when(cleared & fraud.isNotNull(), 1)).alias("cleared_reviewed"),
                 F.count(F.when(cleared & fraud, 1)).alias("cleared_fraud"),
                 F.count(F.when(~cleared, 1)).alias("locks_lifted"),
                 F.count(F.when(~cleared & fraud, 1)).alias("lifted_fraud")))


def payments_while_locked(lines: DataFrame, gold: DataFrame, verifications: DataFrame) -> DataFrame:
    """Lines made after a lock that no passed verification had lifted by then.

    Only the latest lock and verification before a line matter. They come from the
    line's own hour, or else from the totals of the customer's earlier hours.
    """
    def events(rows: DataFrame, time: str, kind: int) -> DataFrame:
        return rows.select("customer_id", F.col(time).alias("t"), F.lit(kind).alias("kind"))

    paid = lines.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    locks = events(lock_events(gold).where(F.col("transaction_timestamp").isNotNull()), "transaction_timestamp", 2)
    unlocks = events(passed_verifications(verifications).where(F.col("customer_id").isNotNull()), "verified_at", 0)
    changes = locks.unionByName(unlocks).distinct()
    # At equal times a verification comes before the line and a lock after it.
    timeline = (paid.withColumns({"t": F.col("event_time"), "kind": F.lit(1)})
                .unionByName(changes, allowMissingColumns=True)
                .withColumn("hour", F.date_trunc("hour", "t").cast("timestamp_ntz")))
    lock_t, unlock_t = (F.when(F.col("kind") == kind, F.col("t")) for kind in (2, 0))
    in_hour = Window.partitionBy("customer_id", "hour").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (timeline.groupBy("customer_id", "hour").agg(F.max(lock_t).alias("lock"), F.max(unlock_t).alias("unlock"))
             .select("customer_id", "hour", F.max("lock").over(earlier).alias("lock_before"),
                     F.max("unlock").over(earlier).alias("unlock_before")))
    return (timeline.withColumns({"lock": F.max(lock_t).over(in_hour), "unlock": F.max(unlock_t).over(in_hour)})
            .where(F.col("kind") == 1).join(hours, ["customer_id", "hour"])
            .withColumns({"last_lock": F.coalesce("lock", "lock_before"),
                          "last_unlock": F.coalesce("unlock", "unlock_before")})
            .where(F.col("last_lock").isNotNull()
                   & (F.col("last_unlock").isNull() | (F.col("last_unlock") <= F.col("last_lock"))))
            .select(*LINE_KEY, "customer_id", "event_time", "last_lock", "amount", "tx_succesful"))


def case_timeline(gold: DataFrame, verifications: DataFrame, notices: DataFrame, reviews: DataFrame,
                  lines: DataFrame) -> DataFrame:
    """Every alert, 2FA attempt, travel notice and verdict of the customers ever locked."""
    def events(rows: DataFrame, kind: str, at: str, reference: str, detail: F.Column) -> DataFrame:
        return rows.select("customer_id", F.col(at).alias("at"), F.lit(kind).alias("kind"),
                           F.col(reference).cast("string").alias("reference"), detail.alias("detail"))

    verdict = F.when(F.col("confirmed_fraud"), "fraud").otherwise("no fraud")
    reviewed = reviews.join(lines.select(*LINE_KEY, "customer_id"), list(LINE_KEY))
    everything = (events(gold, "alert", "transaction_timestamp", "transaction_id", F.col("severity"))
                  .unionByName(events(verifications.dropDuplicates(["verification_id"]), "verification",
                                      "verified_at", "verification_id", F.col("outcome")))
                  .unionByName(events(notices, "travel", "created_at", "notice_id", F.col("destination")))
                  .unionByName(events(reviewed, "review", "reviewed_at", "review_id", verdict)))
    return everything.join(lock_events(gold).select("customer_id").distinct(), "customer_id", "left_semi")
