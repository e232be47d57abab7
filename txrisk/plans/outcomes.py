"""Rule quality measured against analysts' confirmed fraud labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import labels, scoring
from txrisk.plans import inputs
from txrisk.plans.inputs import LABELS_SQL, SILVER_GOLD_SQL


def scored_reviewed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of distinct reviewed lines with their latest verdict."""
    return inputs.reviewed_silver_rows(spark, data_dir).withColumn("flag_count", scoring.flag_count())


def rule_hit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.rule_hit_quality(scored_reviewed_lines(spark, data_dir))


def severity_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.severity_vs_outcome(scored_reviewed_lines(spark, data_dir))


def detection_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.detection_by_pattern(scored_reviewed_lines(spark, data_dir))


def amount_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.amount_threshold_sweep(scored_reviewed_lines(spark, data_dir))


# Silver over distinct lines, joined to the latest verdict of each line.
SCORED_SQL = SILVER_GOLD_SQL.replace(
    "FROM payment_feed f",
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn "
    "FROM payment_feed) WHERE rn = 1) f") + ", " + LABELS_SQL + """
, lab AS (SELECT s.*, l.label, l.reason_codes FROM scored s JOIN labels l USING (source_file, line_no))
"""

RULE_HIT_QUALITY_SQL = SCORED_SQL + """
, fires AS (
  SELECT label, 'flag_night_time' AS rule, flag_night_time = 1 AS f FROM lab
  UNION ALL SELECT label, 'flag_high_amount', flag_high_amount = 1 FROM lab
  UNION ALL SELECT label, 'flag_pin_mistake', flag_pin_mistake = 1 FROM lab
  UNION ALL SELECT label, 'flag_category', flag_category = 1 FROM lab
  UNION ALL SELECT label, 'flag_country', flag_country = 1 FROM lab
  UNION ALL SELECT label, 'locked', flag_count >= 3 FROM lab
),
c AS (
  SELECT rule, count(*) FILTER (WHERE f AND label) AS tp, count(*) FILTER (WHERE f AND NOT label) AS fp,
         count(*) FILTER (WHERE NOT f AND label) AS fn
  FROM fires GROUP BY rule
)
SELECT rule, tp, fp, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""

SEVERITY_VS_OUTCOME_SQL = SCORED_SQL + """
SELECT severity, label AS confirmed_fraud, count(*) AS rows FROM lab GROUP BY 1, 2
"""

DETECTION_BY_PATTERN_SQL = SCORED_SQL + """
SELECT reason_code, count(*) AS rows, count(*) FILTER (WHERE flag_count >= 1) AS alerted,
       count(*) FILTER (WHERE flag_count >= 3) AS locked
FROM (SELECT *, unnest(list_distinct(reason_codes)) AS reason_code FROM lab WHERE label)
GROUP BY reason_code
"""

AMOUNT_THRESHOLD_SWEEP_SQL = SCORED_SQL + """
, sweep AS (
  SELECT CAST(b AS INTEGER) AS base, label,
         coalesce(amount > b * power(spending_level, 2), false) AS f
  FROM lab, range(500, 5001, 500) r(b)
),
c AS (
  SELECT base, count(*) FILTER (WHERE f AND label) AS tp, count(*) FILTER (WHERE f AND NOT label) AS fp,
         count(*) FILTER (WHERE NOT f AND label) AS fn
  FROM sweep GROUP BY base
),
pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c
)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""
