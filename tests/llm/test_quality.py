"""The quality classifier: accuracy on labels that it has not seen, and odd rows."""

from pyspark.sql import functions as F

from batchlens.llm.quality import LEAST, fit_quality, with_quality

LABELS = "doc_id long, quality int, toxic int"


def test_accuracy_on_unseen_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.col("doc_id") % 4 == 1
    scored = with_quality(docs, fit_quality(docs, labels.where(~unseen)), "score").join(labels.where(unseen), "doc_id")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    r = scored.agg(F.avg(F.when(good, (F.col("score") >= LEAST).cast("int"))).alias("kept"),
                   F.avg(F.when(~good, (F.col("score") < LEAST).cast("int"))).alias("caught")).first()
    assert r.kept > 0.98 and r.caught > 0.93


def test_without_labels_all_stay(spark):
    docs = spark.createDataFrame([(1, "a b", 5.0), (None, None, 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None, 0), (None, 1, 1)], LABELS)
    assert fit_quality(docs, labels) is None
    assert {tuple(r) for r in with_quality(docs, None, "score").collect()} == {(1, "a b", 1.0), (None, None, 1.0)}


def test_odd_rows(spark):
    # Made-up texts: the bad ones consist of marks.
    rows = [(i, "some plain words here" if i % 2 else "### @@@ %%% $$$", f"s{i % 3}") for i in range(60)]
    odd = [(None, None, None), (7, "", "s1"), (7, "", "s1"), (8, "word " * 60_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)] * 2, LABELS)
    scored = with_quality(docs, fit_quality(docs, labels)).collect()
    assert len(scored) == len(rows) + len(odd)
    assert all((r.quality_score >= LEAST) == (r.doc_id % 2 == 1) for r in scored if r.doc_id not in (None, 7, 8))
