"""Learned scores next to the fixed rules: a fraud classifier and spending segments.

Features come only from a line's own values, its silver flags and its
customer (never from the review). Models are Spark ML pipelines trained and
applied as distributed jobs; lines are split into train and holdout by a hash
of the line, so the split is reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.config import FLAG_COLUMNS, HIGH_RISK_CATEGORIES
from txrisk.functions.draws import uniform_draw
from txrisk.functions.parsing import is_finite, normalized_country
from txrisk.operators.scoring import flag_count

KEY = ["source_file", "line_no"]
FEATURES = [*FLAG_COLUMNS, "flag_count", "log_amount", "amount_missing", "level", "amount_to_limit",
            "hour", "pins", "risky_category", "abroad", "failed", "known_customer"]
HOLDOUT_SHARE = 0.2


def line_features(silver_with_key: DataFrame) -> DataFrame:
    """One feature row per line (a line with two customer rows takes the
    larger value of each feature); every feature is a non-NULL double."""
    amount_ok = is_finite(F.col("amount"))
    limit = F.lit(1000.0) * F.pow(F.col("spending_level"), 2)
    row = silver_with_key.select(
        *KEY, *[F.col(f).cast("double").alias(f) for f in FLAG_COLUMNS],
        flag_count().cast("double").alias("flag_count"),
        F.when(amount_ok, F.log1p(F.greatest(F.col("amount"), F.lit(0.0)))).otherwise(0.0).alias("log_amount"),
        F.when(amount_ok, 0.0).otherwise(1.0).alias("amount_missing"),
        F.coalesce(F.col("spending_level").cast("double"), F.lit(0.0)).alias("level"),
        F.coalesce(F.when(amount_ok, F.try_divide(F.col("amount"), limit)), F.lit(0.0)).alias("amount_to_limit"),
        F.coalesce(F.hour("timestamp").cast("double"), F.lit(-1.0)).alias("hour"),
        F.coalesce(F.col("pin_mistakes").cast("double"), F.lit(-1.0)).alias("pins"),
        F.when(F.col("category").isin(*HIGH_RISK_CATEGORIES), 1.0).otherwise(0.0).alias("risky_category"),
        F.when(normalized_country("country") != "NL", 1.0).otherwise(0.0).alias("abroad"),
        F.when(F.col("tx_succesful") == F.lit(False), 1.0).otherwise(0.0).alias("failed"),
        F.when(F.col("spending_level").isNotNull(), 1.0).otherwise(0.0).alias("known_customer"))
    return row.groupBy(*KEY).agg(*[F.max(f).alias(f) for f in FEATURES])


def with_split(lines: DataFrame, seed: int) -> DataFrame:
    """Add ``split``: about 80% 'train' and 20% 'holdout', by a hash of the line."""
    draw = uniform_draw(seed, "split", *KEY)
    return lines.withColumn("split", F.when(draw < HOLDOUT_SHARE, "holdout").otherwise("train"))


def train_classifier(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on the line features of the 'train' split."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label_num", maxIter=40, maxDepth=4,
                        seed=seed)
    train = labelled.where(F.col("split") == "train").withColumn("label_num", F.col("label").cast("double"))
    return Pipeline(stages=[assembler, gbt]).fit(train)


def fraud_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Lines with ``fraud_probability`` in [0, 1]."""
    scored = model.transform(features)
    return scored.withColumn("fraud_probability", vector_to_array("probability")[1])


def auc_by_split(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Rows and area under the ROC curve per split (computed by Spark ML)."""
    scored = fraud_probability(model, labelled).withColumn("label_num", F.col("label").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label_num",
                                              metricName="areaUnderROC")
    rows = []
    for split in ("train", "holdout"):
        part = scored.where(F.col("split") == split)
        n = part.count()
        rows.append((split, n, float(evaluator.evaluate(part)) if n else None))
    return labelled.sparkSession.createDataFrame(rows, "split string, rows long, auc double")


SEGMENT_FEATURES = ["log_mean_amount", "log_max_amount", "log_lines", "night_share", "abroad_share"]


def spending_profiles(silver_rows: DataFrame) -> DataFrame:
    """Per customer with an id: observed spending behaviour and assigned level."""
    amount = F.when(is_finite(F.col("amount")) & (F.col("amount") > 0), F.col("amount"))
    return (silver_rows.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.log1p(F.coalesce(F.avg(amount), F.lit(0.0))).alias("log_mean_amount"),
                 F.log1p(F.coalesce(F.max(amount), F.lit(0.0))).alias("log_max_amount"),
                 F.log1p(F.count(F.lit(1)).cast("double")).alias("log_lines"),
                 F.avg(F.col("flag_night_time").cast("double")).alias("night_share"),
                 F.avg(F.col("flag_country").cast("double")).alias("abroad_share"),
                 F.max("spending_level").alias("spending_level")))


def spending_segments(profiles: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """K-means segments of the profiles, compared with the assigned levels."""
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    segmented = model.transform(profiles)
    return (segmented.groupBy("segment", "spending_level")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.round(F.avg(F.expm1("log_mean_amount")), 2).alias("avg_amount"),
                 F.round(F.avg(F.expm1("log_lines")), 1).alias("avg_lines")))
