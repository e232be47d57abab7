"""Jobs that follow up alerts: latency, review backlog, repeat offenders, travel
savings, payments made while locked, and full case histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import followup, scoring, travel
from txrisk.plans import inputs
from txrisk.plans.accounts import verifications
from txrisk.plans.inputs import SILVER_GOLD_SQL, TIMED_LINES_SQL
from txrisk.plans.outcomes import SCORED_SQL
from txrisk.plans.travel import TRAVEL_EXEMPT_SQL, travel_notice_merge
from txrisk.sources.tables import read_table

# Alerts with the landing time of their line.
ALERTS_SQL = SILVER_GOLD_SQL + """
, landings AS (SELECT DISTINCT source_file, line_no, landed_at FROM payment_feed),
alerts AS (SELECT g.*, l.landed_at FROM gold g JOIN landings l USING (source_file, line_no))
"""


def alert_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many minutes pass per landing day until a file's alerts reach gold?"""
    return followup.alert_latency(inputs.gold_rows(spark, data_dir, keep=("source_file", "landed_at")),
                                  read_table(spark, data_dir, "gold_commits"))


ALERT_LATENCY_REPORT_SQL = ALERTS_SQL + """
, reached AS (SELECT source_file, min(committed_at) AS at FROM gold_commits GROUP BY 1),
timed AS (
  SELECT CAST(a.landed_at AS DATE) AS day,
         CAST(floor(date_diff('microsecond', a.landed_at, r.at) / 60000000.0) AS BIGINT) AS m
  FROM alerts a LEFT JOIN reached r USING (source_file)
)
SELECT day, count(*) AS alerts, count(*) - count(m) AS waiting, quantile_disc(m, 0.5) AS p50,
       quantile_disc(m, 0.95) AS p95, max(m) AS max_minutes
FROM timed GROUP BY day
"""


def repeat_offender_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers have alerts on three or more days within 30 days, worst first?"""
    return followup.repeat_offenders(inputs.gold_rows(spark, data_dir))


REPEAT_OFFENDER_CUSTOMERS_SQL = SILVER_GOLD_SQL + """
, daily AS (
  SELECT customer_id, CAST(transaction_timestamp AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE severity = 'high') AS h
  FROM gold WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL GROUP BY 1, 2
),
periods AS (
  SELECT d.customer_id, d.day, count(*) AS alert_days, sum(p.n) AS alerts, sum(p.h) AS high
  FROM daily d JOIN daily p ON p.customer_id = d.customer_id AND p.day BETWEEN d.day - 29 AND d.day
  GROUP BY 1, 2
),
worst AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY alert_days DESC, day) AS rn
  FROM periods WHERE alert_days >= 3
)
SELECT row_number() OVER (ORDER BY alert_days DESC, high DESC, alerts DESC, customer_id) AS rank,
       customer_id, alert_days, day AS last_day, CAST(alerts AS BIGINT) AS alerts, CAST(high AS BIGINT) AS high
FROM worst WHERE rn = 1
"""


def alert_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alerted lines landed, were reviewed and stay open per day and severity?"""
    return followup.review_backlog(inputs.gold_rows(spark, data_dir, keep=(*inputs.LINE_KEY, "landed_at")),
                                   read_table(spark, data_dir, "case_outcomes"))


ALERT_REVIEW_BACKLOG_SQL = ALERTS_SQL + """
, worst AS (
  SELECT source_file, line_no, CAST(min(landed_at) AS DATE) AS landed,
         CASE max(CASE severity WHEN 'high' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END)
              WHEN 3 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS severity
  FROM alerts GROUP BY 1, 2
),
seen AS (
  SELECT w.*, r.reviewed FROM worst w LEFT JOIN (
    SELECT source_file, line_no, CAST(min(reviewed_at) AS DATE) AS reviewed FROM case_outcomes GROUP BY 1, 2
  ) r USING (source_file, line_no)
),
days AS (SELECT landed AS day, severity FROM seen UNION SELECT reviewed, severity FROM seen WHERE reviewed IS NOT NULL)
SELECT d.day, d.severity, count(*) FILTER (WHERE s.landed = d.day) AS landed,
       count(*) FILTER (WHERE s.reviewed = d.day) AS reviewed,
       count(*) FILTER (WHERE s.landed <= d.day AND (s.reviewed IS NULL OR s.reviewed > d.day)) AS open
FROM days d JOIN seen s USING (severity) GROUP BY 1, 2
"""


def travel_exemption_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which alerts and locks would travel notices clear per day, and how many were fraud?"""
    scored = scoring.score(inputs.silver_rows(spark, data_dir, keep=inputs.LINE_KEY, lines=True))
    exempt = travel.travel_exempt(scored, travel_notice_merge(spark, data_dir))
    return followup.travel_savings(exempt, inputs.latest_labels(spark, data_dir))


TRAVEL_EXEMPTION_SAVINGS_SQL = SCORED_SQL + TRAVEL_EXEMPT_SQL.format(source="scored") + """
SELECT CAST(e."timestamp" AS DATE) AS day, count(*) FILTER (WHERE flag_count = 1) AS alerts_cleared,
       count(*) FILTER (WHERE flag_count = 1 AND label IS NOT NULL) AS cleared_reviewed,
       count(*) FILTER (WHERE flag_count = 1 AND label) AS cleared_fraud,
       count(*) FILTER (WHERE flag_count = 3) AS locks_lifted,
       count(*) FILTER (WHERE flag_count = 3 AND label) AS lifted_fraud
FROM ex e LEFT JOIN labels l USING (source_file, line_no)
WHERE exempt AND flag_country = 1 AND flag_count IN (1, 3) GROUP BY 1
"""


def payments_while_locked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payments would enforcing the account lock have stopped?"""
    return followup.payments_while_locked(
        inputs.timed_lines(spark, data_dir, "customer_id", "timestamp", "amount", "tx_succesful"),
        inputs.gold_rows(spark, data_dir), verifications(spark, data_dir))


PAYMENTS_WHILE_LOCKED_SQL = SILVER_GOLD_SQL.replace("WITH typed", "WITH " + TIMED_LINES_SQL.replace("WITH ", "", 1)
                                                    + ", typed", 1) + """
, locks AS (SELECT DISTINCT customer_id, transaction_timestamp AS t FROM gold WHERE "2FA_account_locked"),
unlocks AS (SELECT DISTINCT customer_id, verified_at AS t FROM verifications WHERE outcome = 'passed'),
latest AS (
  SELECT p.source_file, p.line_no, p.customer_id, p.event_time, max(l.t) AS last_lock,
         any_value(p.amount) AS amount, any_value(p.tx_succesful) AS tx_succesful
  FROM timed p JOIN locks l ON l.customer_id = p.customer_id AND l.t < p.event_time GROUP BY 1, 2, 3, 4
)
SELECT * FROM latest x WHERE NOT EXISTS (
  SELECT 1 FROM unlocks u WHERE u.customer_id = x.customer_id AND u.t > x.last_lock AND u.t <= x.event_time)
"""


def customer_case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened, event by event, to every customer ever locked?"""
    return followup.case_timeline(
        inputs.gold_rows(spark, data_dir), verifications(spark, data_dir),
        read_table(spark, data_dir, "travel_notices"), read_table(spark, data_dir, "case_outcomes"),
        inputs.distinct_lines(spark, data_dir, "customer_id"))


CUSTOMER_CASE_TIMELINE_SQL = SILVER_GOLD_SQL + """
, everything AS (
  SELECT customer_id, transaction_timestamp AS at, 'alert' AS kind, transaction_id AS reference, severity AS detail
  FROM gold
  UNION ALL
  SELECT customer_id, verified_at, 'verification', CAST(verification_id AS VARCHAR), outcome FROM (
    SELECT *, row_number() OVER (PARTITION BY verification_id) AS rn FROM verifications) WHERE rn = 1
  UNION ALL
  SELECT customer_id, created_at, 'travel', CAST(notice_id AS VARCHAR), destination FROM travel_notices
  UNION ALL
  SELECT f.customer_id, r.reviewed_at, 'review', CAST(r.review_id AS VARCHAR),
         CASE WHEN r.confirmed_fraud THEN 'fraud' ELSE 'no fraud' END
  FROM case_outcomes r JOIN (SELECT DISTINCT source_file, line_no, customer_id FROM payment_feed) f
    USING (source_file, line_no)
)
SELECT * FROM everything WHERE customer_id IN (SELECT customer_id FROM gold WHERE "2FA_account_locked")
"""
