"""Rule quality against analysts' confirmed fraud labels.

Scored rows are silver rows of distinct lines joined to the latest review
verdict of their line. Each measure is a single aggregation pass with
conditional counts; sweeps and per-rule tables are unpivoted afterwards
instead of joining the data with a parameter list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.config import FLAG_COLUMNS, RuleConfig
from txrisk.operators.scoring import DEFAULT_RULES, lock_of, severity_of

def _confusion(fires: Column, label: Column, name: str) -> list[Column]:
    return [F.count(F.when(fires & label, 1)).alias(f"{name}__tp"),
            F.count(F.when(fires & ~label, 1)).alias(f"{name}__fp"),
            F.count(F.when(~fires & label, 1)).alias(f"{name}__fn")]


def _per_name(counts: DataFrame, names: list[str], name_col: str, name_type: str = "string"
              ) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).cast(name_type).alias(name_col),
                 F.col(f"{n}__tp").alias("tp"), F.col(f"{n}__fp").alias("fp"),
                 F.col(f"{n}__fn").alias("fn"))
        for n in names]))
    out = counts.select(rows.alias("r")).select("r.*")
    precision = F.when(F.col("tp") + F.col("fp") > 0,
                       F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    return out.withColumns({"precision": precision, "recall": recall})


def rule_hit_quality(scored: DataFrame, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per rule (five flags and 'locked'): tp, fp, fn, precision and recall."""
    label = F.col("label")
    rules = {f: F.col(f) == 1 for f in FLAG_COLUMNS}
    rules["locked"] = lock_of(F.col("flag_count"), config)
    counts = scored.agg(*[c for name, fires in rules.items() for c in _confusion(fires, label, name)])
    return _per_name(counts, list(rules), "rule").select(
        "rule", "tp", "fp", "fn", "precision", "recall")


def severity_vs_outcome(scored: DataFrame, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Scored rows of reviewed lines by severity ('none' included) and verdict."""
    return (scored.groupBy(severity_of(F.col("flag_count"), config).alias("severity"),
                           F.col("label").alias("confirmed_fraud"))
            .agg(F.count(F.lit(1)).alias("rows")))


def detection_by_pattern(scored: DataFrame, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per confirmed-fraud reason code: scored rows, alerted and locked."""
    return (scored.where(F.col("label"))
            .withColumn("reason_code", F.explode(F.array_distinct("reason_codes")))
            .groupBy("reason_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("flag_count") >= 1, 1)).alias("alerted"),
                 F.count(F.when(lock_of(F.col("flag_count"), config), 1)).alias("locked")))


# Bases of the high-amount rule to try: 500, 1000, ..., 5000.
SWEEP_BASES = tuple(range(500, 5001, 500))


def amount_threshold_sweep(scored: DataFrame, bases=SWEEP_BASES) -> DataFrame:
    """Per base: tp, fp, fn, precision, recall and F1 of amount > base x level^2."""
    label = F.col("label")
    level_sq = F.pow(F.col("spending_level"), 2)
    counts = scored.agg(*[c for b in bases
                          for c in _confusion(F.coalesce(F.col("amount") > F.lit(float(b)) * level_sq,
                                                         F.lit(False)), label, str(b))])
    out = _per_name(counts, [str(b) for b in bases], "base", "int")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).select("base", "tp", "fp", "fn", "precision", "recall", "f1")
