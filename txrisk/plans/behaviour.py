"""Customer-behaviour jobs over each customer's own history of landed lines.

All of them count a line once: feed rows are made distinct in
(source_file, line_no) first, and the event time is the parsed ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import history
from txrisk.plans import inputs
from txrisk.plans.inputs import PIN_COUNT_SQL, TIMED_LINES_SQL


def repeated_pin_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """PIN failures with another failure of the customer within 24 hours."""
    return history.repeated_pin_failures(
        inputs.timed_lines(spark, data_dir, "customer_id", "timestamp", "pin_mistakes"))


REPEATED_PIN_FAILURES_SQL = TIMED_LINES_SQL + f"""
, fails AS (
  SELECT * FROM timed
  WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND {PIN_COUNT_SQL.format(c='pin_mistakes')} >= 2
)
SELECT source_file, line_no, customer_id, event_time, prior_failures FROM (
  SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY event_time
                           RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) - 1 AS prior_failures
  FROM fails
) WHERE prior_failures >= 1
"""


def tx_velocity_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose customer made more than ten lines within the preceding hour."""
    return history.tx_velocity(
        inputs.timed_lines(spark, data_dir, "customer_id", "timestamp"))


TX_VELOCITY_PER_CUSTOMER_SQL = TIMED_LINES_SQL + """
, ok AS (SELECT * FROM timed WHERE customer_id IS NOT NULL AND event_time IS NOT NULL)
SELECT a.source_file, a.line_no, a.customer_id, a.event_time, count(*) AS tx_last_hour
FROM ok a JOIN ok b ON a.customer_id = b.customer_id
 AND b.event_time > a.event_time - INTERVAL 1 HOUR AND b.event_time <= a.event_time
GROUP BY a.source_file, a.line_no, a.customer_id, a.event_time
HAVING count(*) > 10
"""


def country_hop_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive lines in different countries less than two hours apart."""
    return history.country_hops(
        inputs.timed_lines(spark, data_dir, "customer_id", "timestamp", "country"))


COUNTRY_HOP_SEQUENCES_SQL = TIMED_LINES_SQL + r"""
, ok AS (
  SELECT *, upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS cn FROM timed
  WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND country IS NOT NULL
),
seq AS (
  SELECT *, lag(source_file) OVER w AS pf, lag(line_no) OVER w AS pl, lag(cn) OVER w AS pc,
         lag(event_time) OVER w AS pt
  FROM ok WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, source_file, line_no)
)
SELECT customer_id, pf AS from_file, pl AS from_line, source_file AS to_file, line_no AS to_line,
       pc AS from_country, cn AS to_country,
       CAST(floor(epoch_us(event_time - pt) / 60000000) AS BIGINT) AS gap_minutes
FROM seq WHERE pf IS NOT NULL AND pc <> cn AND event_time - pt < INTERVAL 120 MINUTES
"""


def amount_outlier_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts far above the customer's own spending over the previous 30 days."""
    return history.amount_outliers(
        inputs.timed_lines(spark, data_dir, "customer_id", "timestamp", "amount"))


AMOUNT_OUTLIER_VS_HISTORY_SQL = TIMED_LINES_SQL + """
, ok AS (
  SELECT * FROM timed WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount)
),
hist AS (
  SELECT source_file, line_no, customer_id, amount,
         count(amount) OVER w AS prior_count, avg(amount) OVER w AS prior_mean,
         stddev_samp(amount) OVER w AS prior_stddev
  FROM ok WINDOW w AS (PARTITION BY customer_id ORDER BY event_time
                       RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT * FROM hist WHERE prior_count >= 5 AND amount > prior_mean + 3 * prior_stddev
"""


def new_country_for_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of each customer in each country."""
    return history.first_country_use(
        inputs.timed_lines(spark, data_dir, "customer_id", "timestamp", "country"))


NEW_COUNTRY_FOR_CUSTOMER_SQL = TIMED_LINES_SQL + r"""
, ok AS (
  SELECT *, upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS cn FROM timed
  WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND country IS NOT NULL
)
SELECT customer_id, cn AS country, min(event_time) AS first_seen,
       arg_min(source_file, (event_time, source_file, line_no)) AS first_file,
       arg_min(line_no, (event_time, source_file, line_no)) AS first_line,
       count(*) AS lines
FROM ok GROUP BY customer_id, cn
"""


def spending_level_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose 90th-percentile payment exceeds their level's limit."""
    return history.spending_level_breach(inputs.distinct_lines(spark, data_dir, "customer_id", "amount"),
                                         inputs.customers(spark, data_dir))


SPENDING_LEVEL_BREACH_SQL = TIMED_LINES_SQL + """
, levels AS (
  SELECT customer_id, max(spending_level) AS spending_level FROM bank_customers
  WHERE spending_level IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT spending_level) = 1
),
amts AS (
  SELECT customer_id, amount,
         count(*) OVER (PARTITION BY customer_id ORDER BY amount RANGE UNBOUNDED PRECEDING) AS cum,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM timed WHERE customer_id IS NOT NULL AND amount > 0 AND NOT isnan(amount) AND NOT isinf(amount)
),
p AS (SELECT customer_id, min(amount) AS p90, max(n) AS lines FROM amts WHERE cum * 10 >= n * 9 GROUP BY customer_id)
SELECT p.customer_id, l.spending_level, p.lines, p.p90, 1000.0 * power(l.spending_level, 2) AS "limit"
FROM p JOIN levels l USING (customer_id)
WHERE p.lines >= 10 AND p.p90 > 1000.0 * power(l.spending_level, 2)
"""
