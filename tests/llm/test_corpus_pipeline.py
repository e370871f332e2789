"""Every stage of the pipeline does its part, on made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from batchlens.llm.storage import stored

PROSE = "the quick brown fox number {0} jumps over lazy dog {0} while rain falls on town {0} and people walk home {0} again"
QUESTION = "which of these seven rivers flows north through the old capital city"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, PROSE.format(i), "src", 10) for i in range(40)]
    docs += [(100, PROSE.format(3) + " yes", "src", 10), (3, PROSE.format(3), "src", 10)]
    docs += [(101, "so " + QUESTION + " now", "src", 10), (102, "write to ann@example.com today", None, None)]
    docs += [(None, None, None, None), (None, "", None, 0)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars int").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test")
        kept[name] = docs.collect()
    assert len(kept["quality"]) == 46  # no labels: all stay
    ids = [r.doc_id for r in kept["near_duplicates"]]
    assert len(ids) == 44 and sum(i in (3, 100) for i in ids) == 1 and ids.count(None) == 2
    assert {*ids} - {r.doc_id for r in kept["benchmark_passages"]} == {101}
    mail = next(r for r in kept["personal_data"] if r.doc_id == 102)
    assert (mail.text, mail.n_chars) == ("write to [EMAIL] today", 22)
    assert len(kept["token_ids"]) == len(kept["personal_data"]) == 43


def test_rows_keep_their_numbers_when_cores_come_and_go(spark, tmp_path):
    docs = spark.range(0, 60, 1, 6).select("id", F.col("id").cast("string").alias("text"))
    docs.write.parquet(f"{tmp_path}/docs")
    docs, cores = spark.read.parquet(f"{tmp_path}/docs"), "spark.sql.leafNodeDefaultParallelism"

    def rejected(texts):
        found = stored(texts.where("text % 3 = 0"), "test")
        spark.conf.set(cores, 2)
        return found

    spark.conf.set(cores, 6)
    try:
        kept = corpus_pipeline.without(docs, rejected).collect()
    finally:
        spark.conf.unset(cores)
    assert sorted(r.id for r in kept) == [i for i in range(60) if i % 3]


def test_run_on_small_tables(spark, data_root):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert found.columns == ["doc_id", "ids", "decoded"] and 100 < found.count() < 200
