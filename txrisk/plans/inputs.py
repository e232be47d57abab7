"""The inputs most jobs share: the feed, the customers, silver and gold.

``silver_rows`` and ``gold_rows`` compute the layers in batch with exactly the
functions the streaming layers use, so a report over them equals the report
over the streamed tables.

``SILVER_GOLD_SQL`` states the same layers in plain SQL over the landed
tables; the reference queries of the reports build on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.config import RuleConfig
from txrisk.functions.parsing import event_time
from txrisk.operators import scoring
from txrisk.operators.joins import drop_most_unmatched
from txrisk.sources.tables import read_table

LINE_KEY = ("source_file", "line_no")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_feed")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_customers")


def distinct_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Feed rows distinct in (source_file, line_no), with the given columns or all.

    Rows equal in the two key columns are copies, so ``distinct`` keeps one row per
    key. It plans as a hash aggregate that drops repeats before the shuffle.
    """
    rows = feed(spark, data_dir)
    return (rows.select(*LINE_KEY, *columns) if columns else rows).distinct()


def timed_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct lines with their parsed ``event_time``; ``columns`` must include ``timestamp``."""
    return distinct_lines(spark, data_dir, *columns).withColumn("event_time", event_time("timestamp"))


def silver_rows(spark: SparkSession, data_dir: str, keep: Sequence[str] = (),
                rules: RuleConfig = scoring.DEFAULT_RULES, lines: bool = False) -> DataFrame:
    """Silver rows of every feed row (or of every distinct line with ``lines``)."""
    tx = distinct_lines(spark, data_dir) if lines else feed(spark, data_dir)
    return scoring.silver(tx, customers(spark, data_dir), rules, keep=keep)


def reviewed_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the distinct lines that analysts reviewed, with line key, ``label`` and ``reason_codes``.

    Most other lines are dropped before the join moves any, and one join both picks the
    reviewed lines and gives their latest verdict. Only columns that the caller goes on to
    read are moved, because repeats are told by the line key alone."""
    reviewed = read_table(spark, data_dir, "case_outcomes").select(*LINE_KEY)
    likely = drop_most_unmatched(feed(spark, data_dir), reviewed, LINE_KEY)
    tx = likely.join(latest_labels(spark, data_dir), list(LINE_KEY)).dropDuplicates(list(LINE_KEY))
    return scoring.silver(tx, customers(spark, data_dir), keep=(*LINE_KEY, "label", "reason_codes"))


def gold_rows(spark: SparkSession, data_dir: str, keep: Sequence[str] = (),
              rules: RuleConfig = scoring.DEFAULT_RULES) -> DataFrame:
    return scoring.gold(silver_rows(spark, data_dir, keep, rules), rules, keep=keep)


def latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each reviewed line: the verdict of its latest review.

    Latest means largest reviewed_at, then largest review_id. One partial
    aggregation per line, so a line reviewed many times costs no extra pass.
    """
    reviews = read_table(spark, data_dir, "case_outcomes")
    return (reviews.groupBy(*LINE_KEY)
            .agg(F.max_by(F.struct("confirmed_fraud", "reason_codes"),
                          F.struct("reviewed_at", "review_id")).alias("latest"))
            .select(*LINE_KEY, F.col("latest.confirmed_fraud").alias("label"),
                    F.col("latest.reason_codes").alias("reason_codes")))


# Event time of the producers' text, in DuckDB: same accepted forms as
# txrisk.functions.parsing.event_time.
EVENT_TIME_SQL = (r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}(:\d{{2}})?') "
                  r"THEN try_strptime(replace({c}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END")

PIN_COUNT_SQL = (r"CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '[+-]?\d+') "
                 r"THEN TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS BIGINT) END")

# Silver and gold over payment_feed and bank_customers; each row keeps its
# source_file and line_no for the reports that need them.
SILVER_GOLD_SQL = f"""
WITH typed AS (
  SELECT f.*, {EVENT_TIME_SQL.format(c='f."timestamp"')} AS ev, {PIN_COUNT_SQL.format(c='f.pin_mistakes')} AS pin
  FROM payment_feed f
),
silver AS (
  SELECT t.transaction_id, t.customer_id,
         CAST(CASE WHEN hour(t.ev) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS INTEGER) AS flag_night_time,
         CAST(CASE WHEN t.amount > 1000 * power(c.spending_level, 2) THEN 1 ELSE 0 END AS INTEGER) AS flag_high_amount,
         CAST(CASE WHEN t.pin > 1 THEN 1 ELSE 0 END AS INTEGER) AS flag_pin_mistake,
         CAST(CASE WHEN t.category IN ('GAMBLING', 'BLACK-MARKET', 'LUXURY') THEN 1 ELSE 0 END AS INTEGER) AS flag_category,
         CAST(CASE WHEN t.country <> 'NL' THEN 1 ELSE 0 END AS INTEGER) AS flag_country,
         t.amount, c.spending_level, t.category, t.country, t.pin AS pin_mistakes,
         t.ev AS "timestamp", t.tx_succesful, t.source_file, t.line_no
  FROM typed t LEFT JOIN bank_customers c ON t.customer_id = c.customer_id
),
scored AS (
  SELECT *, flag_night_time + flag_high_amount + flag_pin_mistake + flag_category + flag_country AS flag_count,
         CASE WHEN flag_night_time + flag_high_amount + flag_pin_mistake + flag_category + flag_country >= 3 THEN 'high'
              WHEN flag_night_time + flag_high_amount + flag_pin_mistake + flag_category + flag_country = 2 THEN 'medium'
              WHEN flag_night_time + flag_high_amount + flag_pin_mistake + flag_category + flag_country = 1 THEN 'low'
              ELSE 'none' END AS severity
  FROM silver
),
gold AS (
  SELECT severity, flag_count >= 3 AS "2FA_account_locked", transaction_id, customer_id,
         "timestamp" AS transaction_timestamp, pin_mistakes, country, category, amount,
         source_file, line_no
  FROM scored WHERE flag_count > 0
)
"""

SILVER_SQL = SILVER_GOLD_SQL + """
SELECT transaction_id, customer_id, flag_night_time, flag_high_amount, flag_pin_mistake,
       flag_category, flag_country, amount, spending_level, category, country, pin_mistakes,
       "timestamp", tx_succesful
FROM silver
"""

GOLD_SQL = SILVER_GOLD_SQL + """
SELECT severity, "2FA_account_locked", transaction_id, customer_id, transaction_timestamp,
       pin_mistakes, country, category, amount
FROM gold
"""

# Feed rows distinct in (source_file, line_no), with their event time.
TIMED_LINES_SQL = f"""
WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM payment_feed
  ) WHERE rn = 1
),
timed AS (
  SELECT *, {EVENT_TIME_SQL.format(c='"timestamp"')} AS event_time FROM lines
)
"""

# Label of each reviewed line: verdict of the latest review.
LABELS_SQL = """
labels AS (
  SELECT source_file, line_no, confirmed_fraud AS label, reason_codes FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no
                                 ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM case_outcomes
  ) WHERE rn = 1
)
"""
