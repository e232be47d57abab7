"""Opt-in country rules: residence country, travel mode, and merged travel periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import scoring, travel
from txrisk.plans import inputs
from txrisk.plans.inputs import SILVER_GOLD_SQL
from txrisk.sources.tables import read_table


def travel_notice_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel notices merged into non-overlapping periods per customer."""
    return travel.merge_travel_notices(read_table(spark, data_dir, "travel_notices"))


TRAVEL_NOTICE_MERGE_SQL = """
WITH v AS (
  SELECT customer_id, travel_start AS s, coalesce(travel_end, TIMESTAMP '9999-12-31 00:00:00') AS e
  FROM travel_notices WHERE travel_end IS NULL OR travel_end >= travel_start
),
r AS (
  SELECT *, max(e) OVER (PARTITION BY customer_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM v
),
n AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS period
  FROM r
)
SELECT customer_id, min(s) AS period_start,
       CASE WHEN max(e) <> TIMESTAMP '9999-12-31 00:00:00' THEN max(e) END AS period_end, count(*) AS notices
FROM n GROUP BY customer_id, period
"""


def _enriched_with_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows joined to customers (level and residence country)."""
    tx = scoring.type_feed(inputs.feed(spark, data_dir))
    cust = inputs.customers(spark, data_dir).withColumnRenamed("country", "customer_country")
    joined = scoring.enrich_customers(tx, cust, extra=["customer_country"])
    return travel.residence_codes(joined, read_table(spark, data_dir, "country_codes"))


def flag_country_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions outside the customer's own country of residence."""
    rows = _enriched_with_residence(spark, data_dir)
    return rows.select("source_file", "line_no", "customer_id", "country", "residence_code",
                       travel.residence_flag().alias("flag_country_residence"))


RESIDENCE_SQL = SILVER_GOLD_SQL.replace(
    "t.ev AS \"timestamp\", t.tx_succesful, t.source_file, t.line_no",
    "t.ev AS \"timestamp\", t.tx_succesful, t.source_file, t.line_no, c.country AS customer_country") + r"""
, codes AS (SELECT lower(country_name) AS nm, min(country_code) AS code FROM country_codes GROUP BY 1),
res AS (
  SELECT s.*, k.code AS residence_code,
         CAST(CASE WHEN k.code IS NOT NULL AND s.country IS NOT NULL
                    AND upper(regexp_replace(s.country, '^\s+|\s+$', '', 'g')) <> k.code THEN 1 ELSE 0 END AS INTEGER)
           AS flag_country_residence
  FROM scored s LEFT JOIN codes k ON lower(regexp_replace(s.customer_country, '^\s+|\s+$', '', 'g')) = k.nm
)
"""

FLAG_COUNTRY_RESIDENCE_SQL = RESIDENCE_SQL + """
SELECT source_file, line_no, customer_id, country, residence_code, flag_country_residence FROM res
"""


def travel_mode_exemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country flag cleared for transactions made during announced travel."""
    silver = inputs.silver_rows(spark, data_dir)
    periods = travel_notice_merge(spark, data_dir)
    exempt = travel.travel_exempt(silver, periods)
    return exempt.select("transaction_id", "customer_id", "timestamp", "country", "flag_country",
                         F.when(F.col("exempt"), F.lit(0)).otherwise(F.col("flag_country"))
                         .alias("flag_country_travel"))


TRAVEL_EXEMPT_SQL = """
, notices AS (SELECT * FROM travel_notices WHERE travel_end IS NULL OR travel_end >= travel_start),
ex AS (
  SELECT s.*, s.customer_id IS NOT NULL AND s."timestamp" IS NOT NULL AND EXISTS (
      SELECT 1 FROM notices n WHERE n.customer_id = s.customer_id AND n.travel_start <= s."timestamp"
        AND (n.travel_end IS NULL OR s."timestamp" < n.travel_end)) AS exempt
  FROM {source} s
)
"""

TRAVEL_MODE_EXEMPTION_SQL = SILVER_GOLD_SQL + TRAVEL_EXEMPT_SQL.format(source="silver") + """
SELECT transaction_id, customer_id, "timestamp", country, flag_country,
       CASE WHEN exempt THEN 0 ELSE flag_country END AS flag_country_travel
FROM ex
"""


def score_with_optional_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold computed with the residence and travel rules in place of the home-country rule."""
    rows = _enriched_with_residence(spark, data_dir)
    flagged = scoring.add_flags(rows)
    periods = travel_notice_merge(spark, data_dir)
    exempt = travel.travel_exempt(flagged, periods)
    replaced = exempt.withColumn(
        "flag_country",
        F.when((travel.residence_flag() == 1) & ~F.col("exempt"), F.lit(1)).otherwise(F.lit(0)))
    return scoring.gold(scoring.project_silver(replaced))


SCORE_WITH_OPTIONAL_RULES_SQL = RESIDENCE_SQL + TRAVEL_EXEMPT_SQL.format(source="res") + """
, rescored AS (
  SELECT *, flag_night_time + flag_high_amount + flag_pin_mistake + flag_category
            + CASE WHEN flag_country_residence = 1 AND NOT exempt THEN 1 ELSE 0 END AS n
  FROM ex
)
SELECT CASE WHEN n >= 3 THEN 'high' WHEN n = 2 THEN 'medium' ELSE 'low' END AS severity,
       n >= 3 AS "2FA_account_locked", transaction_id, customer_id, "timestamp" AS transaction_timestamp,
       pin_mistakes, country, category, amount
FROM rescored WHERE n > 0
"""
