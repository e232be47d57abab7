"""Dashboard and analyst reports over the landed feed, as batch jobs.

Each job takes (spark, data_dir), where data_dir holds the landed tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in SQL
over the landed tables, as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import reports, scoring
from txrisk.plans import inputs
from txrisk.plans.inputs import SILVER_GOLD_SQL


def enrich_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: every feed row joined to its customers and flagged."""
    return inputs.silver_rows(spark, data_dir)


def score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: silver rows with at least one flag, with severity and lock."""
    return inputs.gold_rows(spark, data_dir)


def severity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows with the numeric severity level next to the word."""
    return scoring.severity_level(inputs.gold_rows(spark, data_dir))


SEVERITY_LEVEL_SQL = SILVER_GOLD_SQL + """
SELECT severity, "2FA_account_locked", transaction_id, customer_id, transaction_timestamp,
       pin_mistakes, country, category, amount,
       CAST(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END AS INTEGER) AS severity_level
FROM gold
"""


def alert_feed(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The dashboard's live list: latest k alerts, newest first."""
    return reports.alert_feed(inputs.gold_rows(spark, data_dir), k)


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.severity_summary(inputs.gold_rows(spark, data_dir))


SEVERITY_SUMMARY_SQL = SILVER_GOLD_SQL + """
SELECT severity, count(*) AS alerts, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE "2FA_account_locked") AS locked,
       CAST(coalesce(sum(TRY_CAST(amount AS DECIMAL(20,2))), 0) AS DECIMAL(22,2)) AS total_amount
FROM gold GROUP BY severity
"""


def signal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.signal_breakdown(inputs.silver_rows(spark, data_dir))


SIGNAL_BREAKDOWN_SQL = SILVER_GOLD_SQL + """
SELECT severity, flag, CAST(sum(v) AS BIGINT) AS alerts FROM (
  UNPIVOT (SELECT severity, flag_night_time, flag_high_amount, flag_pin_mistake, flag_category, flag_country
           FROM scored WHERE flag_count >= 1)
  ON flag_night_time, flag_high_amount, flag_pin_mistake, flag_category, flag_country
  INTO NAME flag VALUE v
) GROUP BY severity, flag
"""


def daily_alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_alert_trend(inputs.gold_rows(spark, data_dir))


DAILY_ALERT_TREND_SQL = SILVER_GOLD_SQL + """
SELECT CAST(transaction_timestamp AS DATE) AS day, severity, count(*) AS alerts,
       count(*) FILTER (WHERE "2FA_account_locked") AS locked,
       count(DISTINCT customer_id) AS customers
FROM gold GROUP BY 1, 2
"""


def top_alerted_customers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.top_alerted_customers(inputs.gold_rows(spark, data_dir), k)


TOP_ALERTED_CUSTOMERS_SQL = SILVER_GOLD_SQL + """
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, high DESC, customer_id) AS INTEGER) AS rank,
       customer_id, alerts, high
FROM (SELECT customer_id, count(*) AS alerts, count(*) FILTER (WHERE severity = 'high') AS high
      FROM gold WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY rank LIMIT 20
"""


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_risk_profile(inputs.gold_rows(spark, data_dir))


CUSTOMER_RISK_PROFILE_SQL = SILVER_GOLD_SQL + """
SELECT customer_id, count(*) AS alerts,
       count(*) FILTER (WHERE severity = 'low') AS low,
       count(*) FILTER (WHERE severity = 'medium') AS medium,
       count(*) FILTER (WHERE severity = 'high') AS high,
       count(*) FILTER (WHERE "2FA_account_locked") AS locked,
       CAST(coalesce(sum(TRY_CAST(amount AS DECIMAL(20,2))), 0) AS DECIMAL(22,2)) AS total_amount,
       min(transaction_timestamp) AS first_alert, max(transaction_timestamp) AS last_alert
FROM gold WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def rolling_7d_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_7d_alerts(inputs.gold_rows(spark, data_dir))


ROLLING_7D_ALERTS_SQL = SILVER_GOLD_SQL + """
, daily AS (
  SELECT customer_id, CAST(transaction_timestamp AS DATE) AS day, count(*) AS alerts_day,
         count(*) FILTER (WHERE severity = 'high') AS high_day
  FROM gold WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT d.customer_id, d.day, d.alerts_day,
       CAST((SELECT sum(e.alerts_day) FROM daily e WHERE e.customer_id = d.customer_id
             AND e.day BETWEEN d.day - 6 AND d.day) AS BIGINT) AS alerts_7d,
       CAST((SELECT sum(e.high_day) FROM daily e WHERE e.customer_id = d.customer_id
             AND e.day BETWEEN d.day - 6 AND d.day) AS BIGINT) AS high_7d
FROM daily d
"""


def flag_pivot_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_pivot_by_day(inputs.silver_rows(spark, data_dir))


FLAG_PIVOT_BY_DAY_SQL = SILVER_GOLD_SQL + """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS transactions,
       CAST(sum(flag_night_time) AS BIGINT) AS flag_night_time,
       CAST(sum(flag_high_amount) AS BIGINT) AS flag_high_amount,
       CAST(sum(flag_pin_mistake) AS BIGINT) AS flag_pin_mistake,
       CAST(sum(flag_category) AS BIGINT) AS flag_category,
       CAST(sum(flag_country) AS BIGINT) AS flag_country
FROM silver GROUP BY 1
"""


def flag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_cooccurrence(inputs.silver_rows(spark, data_dir))


FLAG_COOCCURRENCE_SQL = SILVER_GOLD_SQL + """
, long_flags AS (
  SELECT row_id, flag, v FROM (
    UNPIVOT (SELECT row_number() OVER () AS row_id, flag_night_time, flag_high_amount,
                    flag_pin_mistake, flag_category, flag_country FROM silver)
    ON flag_night_time, flag_high_amount, flag_pin_mistake, flag_category, flag_country
    INTO NAME flag VALUE v)
),
names AS (SELECT DISTINCT flag FROM long_flags)
SELECT a.flag AS flag_a, b.flag AS flag_b,
       (SELECT count(*) FROM long_flags x JOIN long_flags y ON x.row_id = y.row_id
        WHERE x.flag = a.flag AND y.flag = b.flag AND x.v = 1 AND y.v = 1) AS rows
FROM names a JOIN names b ON a.flag <= b.flag
"""


def alert_rate_by_spending_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_rate_by_spending_level(inputs.silver_rows(spark, data_dir))


ALERT_RATE_BY_SPENDING_LEVEL_SQL = SILVER_GOLD_SQL + """
SELECT spending_level, count(*) AS transactions,
       count(*) FILTER (WHERE flag_count >= 1) AS alerts,
       count(*) FILTER (WHERE flag_count >= 3) AS locked,
       (count(*) FILTER (WHERE flag_count >= 1)) / count(*) AS alert_rate
FROM scored GROUP BY spending_level
"""


def alert_rate_by_birth_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = scoring.type_feed(inputs.feed(spark, data_dir))
    joined = scoring.enrich_customers(tx, inputs.customers(spark, data_dir), extra=["birthdate"])
    return reports.alert_rate_by_birth_decade(scoring.add_flags(joined))


ALERT_RATE_BY_BIRTH_DECADE_SQL = SILVER_GOLD_SQL.replace(
    "c.spending_level, t.category", "c.spending_level, c.birthdate, t.category") + r"""
SELECT CAST(floor(year(CASE WHEN regexp_full_match(birthdate, '\d{4}-\d{2}-\d{2}')
                            THEN try_strptime(birthdate, '%Y-%m-%d') END) / 10) * 10 AS INTEGER) AS decade,
       count(*) AS transactions, count(*) FILTER (WHERE flag_count >= 1) AS alerts,
       (count(*) FILTER (WHERE flag_count >= 1)) / count(*) AS alert_rate
FROM scored GROUP BY 1
"""


def volume_rollup_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_rollup_country_category(inputs.feed(spark, data_dir))


VOLUME_ROLLUP_COUNTRY_CATEGORY_SQL = """
SELECT CASE grouping(country, category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, category, count(*) AS transactions,
       CAST(coalesce(sum(TRY_CAST(amount AS DECIMAL(20,2))), 0) AS DECIMAL(22,2)) AS total_amount
FROM payment_feed GROUP BY ROLLUP (country, category)
"""


def review_sample_by_severity(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Reproducible stratified sample of alerts: all high, 1/5 medium, 1/20 low."""
    gold = inputs.gold_rows(spark, data_dir, keep=inputs.LINE_KEY)
    return reports.review_sample(gold, seed)
