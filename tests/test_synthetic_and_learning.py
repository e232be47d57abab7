"""Property checks for jobs whose output no SQL can state exactly."""

import glob
import math

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txrisk.operators.identity import phone_clusters
from txrisk.plans import learning, streams, synthetic
from txrisk.sources.batches import read_json_batches, write_json_batches


def test_assign_transaction_ids(spark, small_dir):
    assert_same_rows(synthetic.assign_transaction_ids(spark, small_dir),
                     synthetic.ASSIGN_TRANSACTION_IDS_SQL, small_dir)


def test_phone_clusters_brute_force(spark):
    # Made-up customers and phone numbers for the test.
    rows = [(1, "+31600000001"), (2, "0600000001"), (3, "+31600000002"), (4, " +31600000002 "),
            (4, "+31600000003"), (5, "+31600000003"), (6, None), (7, ""), (8, "+31600000009")]
    customers = spark.createDataFrame(rows, "customer_id long, phone_number string")
    got = {tuple(r) for r in phone_clusters(customers).collect()}
    assert got == {(1, 1, 2), (2, 1, 2), (3, 3, 3), (4, 3, 3), (5, 3, 3)}


def test_classifier_quality(spark, data_root):
    report = {r["split"]: r for r in learning.train_fraud_classifier(spark, f"{data_root}/sf0.01").collect()}
    total = report["train"]["rows"] + report["holdout"]["rows"]
    assert abs(report["holdout"]["rows"] / total - 0.2) < 0.02
    assert report["holdout"]["auc"] >= 0.85


def test_review_sample_counts(spark, small_dir):
    from txrisk.plans import dashboard, inputs
    gold = inputs.gold_rows(spark, small_dir)
    counts = {r["severity"]: r["count"] for r in gold.groupBy("severity").count().collect()}
    sample = dashboard.review_sample_by_severity(spark, small_dir, seed=11)
    kept = {r["severity"]: r["count"] for r in sample.groupBy("severity").count().collect()}
    assert kept.get("high", 0) == counts.get("high", 0)
    for sev, p in (("medium", 0.2), ("low", 0.05)):
        n = counts.get(sev, 0)
        assert abs(kept.get(sev, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    again = dashboard.review_sample_by_severity(spark, small_dir, seed=11)
    assert again.exceptAll(sample).count() == 0


def test_phone_clusters_follow_a_chain_of_300(spark):
    # Made-up phone numbers: each customer shares one with the next.
    rows = [(i, f"+316{n:08d}") for i in range(300) for n in (i, i + 1)]
    got = phone_clusters(spark.createDataFrame(rows, "customer_id long, phone_number string")).collect()
    assert sorted(map(tuple, got)) == [(i, 0, 300) for i in range(300)]


def test_json_batches_hold_rows_and_no_file_is_empty(spark, scratch):
    rows = spark.range(0, 400, 1, 8).where("id >= 130")  # the first partitions have none
    synthetic.write_json_batches(rows, f"{scratch}/batches")
    files = [open(path).read().splitlines() for path in glob.glob(f"{scratch}/batches/*.json")]
    assert sum(map(len, files)) == 270 and all(0 < len(lines) <= 50 for lines in files)


def test_json_batches_read_back_in_few_tasks(spark, scratch):
    rows = spark.range(0, 20_000, 1, 2).selectExpr("id", "if(id % 3 = 0, null, concat('é\\n', id)) AS text")
    write_json_batches(rows, f"{scratch}/batches")
    back = read_json_batches(spark, f"{scratch}/batches", rows.schema)
    assert len(glob.glob(f"{scratch}/batches/*.json")) == 400
    assert back.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert back.count() == 20_000 and back.exceptAll(rows).count() == 0


def test_synthetic_feed_has_ten_payments_for_each_customer(spark, small_dir):
    feed = synthetic.synth_feed_with_fraud(spark, small_dir)
    customers = spark.read.parquet(f"{small_dir}/bank_customers.parquet").select("customer_id").distinct().count()
    counts = feed.agg(F.count("*"), F.count_distinct("transaction_id"), F.avg(F.col("is_fraud").cast("int"))).first()
    assert counts[0] == counts[1] == 10 * customers and 0.03 < counts[2] < 0.07


def test_layers_exist_after_init(spark, small_dir):
    rows = streams.init_layers(spark, small_dir).collect()
    assert {r.layer for r in rows} == {"landed", "silver", "gold"} and all(r.namespace_exists for r in rows)
    assert len({r.checkpoint for r in rows}) == 3


def test_segments_cover_every_customer_with_payments(spark, small_dir):
    segments = learning.spending_segments(spark, small_dir)
    payers = spark.read.parquet(f"{small_dir}/payment_feed.parquet").where("customer_id is not null").select("customer_id").distinct()
    assert segments.agg(F.sum("customers")).first()[0] == payers.count()
    assert segments.select("segment").distinct().count() == 3


def test_segments_read_saved_profiles(spark, small_dir, capsys):
    learning.spending_segments(spark, small_dir).explain()
    assert "FileScan" not in capsys.readouterr().out
