"""Data-quality and volume jobs over the landed feed and the customer snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import estimates, feed_checks
from txrisk.plans import inputs
from txrisk.plans.inputs import TIMED_LINES_SQL
from txrisk.sources.tables import read_table


def dedupe_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction, from its first landing."""
    return feed_checks.dedupe_landed_rows(inputs.feed(spark, data_dir))


DEDUPE_LANDED_ROWS_SQL = """
SELECT transaction_id, customer_id, city, country, category, amount, "timestamp", pin_mistakes,
       tx_succesful, source_file, line_no, landed_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id, customer_id, city, country, category, amount, "timestamp",
                   pin_mistakes, tx_succesful
      ORDER BY landed_at, source_file, line_no) AS rn
  FROM payment_feed
) WHERE rn = 1
"""


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids found on more than one landed line."""
    return feed_checks.duplicate_transaction_ids(
        inputs.distinct_lines(spark, data_dir, "transaction_id", "customer_id"))


DUPLICATE_TRANSACTION_IDS_SQL = TIMED_LINES_SQL + """
SELECT transaction_id, count(*) AS lines, count(DISTINCT source_file) AS files,
       count(DISTINCT customer_id) AS customers
FROM lines GROUP BY transaction_id HAVING count(*) >= 2
"""


def unknown_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows naming a customer id that the customer table lacks."""
    return feed_checks.unknown_customer_rows(inputs.feed(spark, data_dir),
                                             inputs.customers(spark, data_dir))


UNKNOWN_CUSTOMER_TRANSACTIONS_SQL = """
SELECT source_file, line_no, transaction_id, customer_id FROM payment_feed f
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.customer_id = f.customer_id)
"""


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that never made a landed transaction."""
    return feed_checks.inactive_customers(inputs.customers(spark, data_dir),
                                          inputs.feed(spark, data_dir))


INACTIVE_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM bank_customers c
WHERE NOT EXISTS (SELECT 1 FROM payment_feed f WHERE f.customer_id = c.customer_id)
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: how late lines arrive relative to their event time."""
    return feed_checks.late_arrival_report(inputs.timed_lines(spark, data_dir, "timestamp", "landed_at"))


LATE_ARRIVAL_REPORT_SQL = TIMED_LINES_SQL + """
, lagged AS (
  SELECT CAST(landed_at AS DATE) AS day,
         CAST(floor(date_diff('microsecond', event_time, landed_at) / 60000000.0) AS BIGINT) AS lag
  FROM timed
),
ranked AS (
  SELECT day, lag, count(*) OVER (PARTITION BY day ORDER BY lag RANGE UNBOUNDED PRECEDING) AS cum,
         count(*) OVER (PARTITION BY day) AS n
  FROM lagged WHERE lag IS NOT NULL
),
pct AS (
  SELECT day, min(lag) FILTER (WHERE cum * 2 >= n) AS p50,
         min(lag) FILTER (WHERE cum * 100 >= n * 99) AS p99
  FROM ranked GROUP BY day
)
SELECT l.day, count(*) AS lines, count(lag) AS timed, count(*) FILTER (WHERE lag > 60) AS late_1h,
       any_value(p.p50) AS p50, any_value(p.p99) AS p99, max(lag) AS max_lag
FROM lagged l LEFT JOIN pct p ON l.day = p.day
GROUP BY l.day
"""


def customer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues of the customer snapshot per customer id, before it is loaded."""
    return feed_checks.customer_quality_report(inputs.customers(spark, data_dir),
                                               read_table(spark, data_dir, "country_codes"))


CUSTOMER_QUALITY_REPORT_SQL = r"""
WITH rows AS (
  SELECT c.*, (SELECT count(*) FROM country_codes k WHERE k.country_name = c.country) > 0 AS known
  FROM bank_customers c
),
per_id AS (
  SELECT customer_id, count(*) AS n,
         count(DISTINCT (customer_id, firstname, lastname, address, city, country, phone_number,
                         email_address, birthdate, spending_level)) AS versions,
         count(*) FILTER (WHERE spending_level IS NULL) AS missing_spending_level,
         count(*) FILTER (WHERE spending_level IS NOT NULL AND spending_level NOT IN (1, 2, 3)) AS bad_spending_level,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(birthdate, '\d{4}-\d{2}-\d{2}')
                                             AND try_strptime(birthdate, '%Y-%m-%d') IS NOT NULL, false)) AS bad_birthdate,
         count(*) FILTER (WHERE NOT known) AS unknown_country
  FROM rows GROUP BY customer_id
),
issues AS (
  SELECT customer_id, CASE WHEN n >= 2 THEN n ELSE 0 END AS repeated_id,
         CASE WHEN versions >= 2 THEN n ELSE 0 END AS conflicting_versions,
         missing_spending_level, bad_spending_level, bad_birthdate, unknown_country
  FROM per_id
)
SELECT customer_id, issue, rows FROM (
  UNPIVOT issues ON repeated_id, conflicting_versions, missing_spending_level, bad_spending_level,
                    bad_birthdate, unknown_country INTO NAME issue VALUE rows
) WHERE rows > 0
"""


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: lines and an estimate of distinct customers."""
    return estimates.distinct_customers_daily(inputs.timed_lines(spark, data_dir, "timestamp", "customer_id"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: estimated median, 90th and 99th percentile of amounts."""
    return estimates.amount_quantiles(inputs.feed(spark, data_dir))


def landing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer: estimated median and tail of landing lag in minutes."""
    return estimates.landing_lag_quantiles(inputs.timed_lines(spark, data_dir, "timestamp", "landed_at"))


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter customers with their line counts."""
    return estimates.heavy_hitters(inputs.distinct_lines(spark, data_dir, "customer_id"))
