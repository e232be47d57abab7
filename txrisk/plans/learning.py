"""Learned scores and customer groups: fraud classifier, spending segments and
phone-linked identity clusters."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import identity, model
from txrisk.plans import inputs
from txrisk.session import new_run_folder, shared_folder
from txrisk.sources.saved import recall, remember

SEED = 7


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every distinct reviewed line, with its label and split."""
    silver = inputs.reviewed_silver_rows(spark, data_dir).drop("label", "reason_codes")
    features = model.line_features(silver)
    labels = inputs.latest_labels(spark, data_dir).select(*inputs.LINE_KEY, "label")
    return model.with_split(features.join(labels, list(inputs.LINE_KEY)), SEED)


def train(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Train on the 'train' split and save the model and the split of each line for
    later runs; returns their folder and the labelled lines."""
    folder = new_run_folder(spark, "classifier")
    labelled = labelled_lines(spark, data_dir).checkpoint()
    model.train_classifier(labelled, SEED).write().save(f"{folder}/model")
    labelled.select(*inputs.LINE_KEY, "split").write.parquet(f"{folder}/splits")
    remember(spark, "classifier", data_dir, folder)
    return folder, labelled


def train_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and report rows and AUC per split."""
    folder, labelled = train(spark, data_dir)
    return model.auc_by_split(PipelineModel.load(f"{folder}/model"), labelled)


def score_with_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every distinct landed line from the model last trained
    on this data (trained now if there is none)."""
    folder = recall(spark, "classifier", data_dir) or train(spark, data_dir)[0]
    silver = inputs.silver_rows(spark, data_dir, keep=inputs.LINE_KEY)  # copies of a line have the same features
    scored = model.fraud_probability(PipelineModel.load(f"{folder}/model"), model.line_features(silver))
    return scored.select(*inputs.LINE_KEY, "fraud_probability")


def spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments by observed spending, against assigned spending levels."""
    profiles = model.spending_profiles(inputs.silver_rows(spark, data_dir, lines=True))
    shared_folder(spark)  # names where checkpoint() saves the profiles, which every step of the clustering reads
    return model.spending_segments(profiles.checkpoint(), seed=SEED)


def shared_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through shared phone numbers, directly or in chains."""
    return identity.phone_clusters(inputs.customers(spark, data_dir))


SHARED_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT customer_id,
         CASE WHEN starts_with(p, '06') THEN '+316' || substr(p, 3) ELSE p END AS phone
  FROM (SELECT customer_id, regexp_replace(phone_number, '^\s+|\s+$', '', 'g') AS p FROM bank_customers)
  WHERE p IS NOT NULL AND p <> ''
),
pairs AS (
  SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM edges a JOIN edges b USING (phone)
),
reach(x, y) AS (
  SELECT x, y FROM pairs
  UNION
  SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x
),
groups AS (SELECT x AS customer_id, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size FROM reach GROUP BY x)
SELECT customer_id, cluster_id, cluster_size FROM groups WHERE cluster_size >= 2
"""
