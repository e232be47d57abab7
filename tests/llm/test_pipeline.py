from corpus_pipeline import STAGES
from tests.llm.rows import documents, edited, prose
from txrisk.llm.storage import materialize


def test_each_stage_drops_what_it_should_and_nothing_else(spark):
    # Made-up documents: ordinary prose, some of it with insults, copies and benchmark items.
    plain = [" ".join(prose(i, 60)) for i in range(60)]
    toxic = [" ".join(prose(100 + i, 30) + ["moron", "scum"] + prose(200 + i, 30)) for i in range(25)]
    copies = [" ".join(edited(plain[i].split(), i, 1)) for i in range(5)]
    items = [" ".join(prose(300 + i, 20)) for i in range(4)]
    leaks = [" ".join(prose(400 + i, 40)) + " " + item for i, item in enumerate(items)]
    texts = plain + [None, ""] + toxic + copies + leaks
    folder = materialize(spark.range(1), "pipeline-tables").inputFiles()[0].rsplit("/", 1)[0] + "-tables"
    spark.createDataFrame([(i, int(t in toxic), 1) for i, t in enumerate(texts) if i % 7], "doc_id long, toxic int, quality int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, want = documents(spark, texts), set(range(len(texts)))
    for (name, stage), gone in zip(STAGES, (toxic, copies, leaks, [])):
        columns = docs.columns
        docs = materialize(stage(spark, docs, folder), "stage")
        want -= {i for i, t in enumerate(texts) if t in gone}
        assert {r.doc_id for r in docs.select("doc_id").collect()} == want, name
        assert docs.columns == columns or stage is STAGES[-1][1]
    assert docs.where("same_ids and same_text").count() == len(want)
