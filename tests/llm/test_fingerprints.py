"""Fingerprints: likeness is close to the true share of common shingles; the next document is the right one."""

import hashlib
import random

from pyspark.sql import functions as F

from batchlens.llm.fingerprints import beside_next, document_fingerprints, likeness, with_fingerprint


def shingles(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))}


def test_likeness_is_close_to_the_true_one(spark):
    r = random.Random(1)
    rows = []
    for n in (3, 20, 80, 300, 2000):
        for share in (0, 0.2, 0.5, 0.9, 1):
            for _ in range(4):
                a = [str(r.random()) for _ in range(n)]
                b = a[:int(n * share)] + [str(r.random()) for _ in range(n - int(n * share))]
                rows.append((" ".join(a), " ".join(b)))
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    off = [abs(len(shingles(p.a) & shingles(p.b)) / len(shingles(p.a) | shingles(p.b)) - p.near)
           for p in df.select("a", "b", likeness("x", "y").alias("near")).collect()]
    assert max(off) < 0.25 and sum(off) / len(off) < 0.05


def test_next_row(spark):
    ids = [None, 5, 4095, 4096, 9000, 1 << 40, -7]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, text string")
    got = {r.id: r.next_text for r in beside_next(df, "id", ["text"]).collect()}
    order = [None, *sorted(ids[1:])]
    assert got == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}
    one = beside_next(df.where("id = 5"), "id", ["text"]).first()
    assert (one.text, one.next_text) == ("5", "5")
    assert beside_next(df.where("id = 0"), "id", ["text"]).count() == 0
    twice = beside_next(df.where("id = 5").union(df.where("id = 5")), "id", ["text"])
    assert twice.count() == 2


def test_odd_texts(spark):
    df = spark.createDataFrame([(None,), ("",), ("x",), ("x",), ("w " * 60_000,)], "text string")
    rows = with_fingerprint(df, "text", "f").select("text", F.col("f").cast("string").alias("f")).collect()
    assert len({r.f for r in rows}) == 3 and all(r.f for r in rows)


def test_job_on_small_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    got = {r.doc_id: r for r in document_fingerprints(spark, folder).collect()}
    assert len(got) == len(docs)
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and (text != after or got[i].near_next == 1)
