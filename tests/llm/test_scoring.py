"""Text scores: the base equals plain counting; the model needs few bits for texts that it has not seen."""

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchlens.llm.scoring import score_texts, text_scores


def tokens(text):
    return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


def check(rows, got):
    """``rows``: doc_id, text, held_out."""
    counts = Counter(t for _, text, out in rows if not out for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((str(i), out, len(tokens(t)), sum(x in counts for x in tokens(t)), n,
                       sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in tokens(t))) for i, t, out in rows)
    found = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], rel=1e-9)


def test_odd_rows(spark):
    rows = [(1, None, False), (2, "", False), (3, "Ä ä A\x0ba\ta", False), (4, "new A words", True), (None, "x", False),
            (None, "x", False), (5, "long" * 100_000, True), (6, "a " * 60_000, False)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, out boolean, score double")
    check(rows, score_texts(docs, F.col("out")).collect())
    assert score_texts(docs.where("doc_id = 0"), F.col("out")).count() == 0


def test_order_of_words_counts(spark):
    rows = [(i, "red fox saw blue hen", False) for i in range(200)] + [(i, "hen", False) for i in range(200, 300)]
    rows += [(1000, "red fox saw blue hen", True), (1001, "hen saw red blue fox", True), (1002, "ZQ%7" * 5000, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("out")).collect()}
    assert got[1000] > got[1001] + 3
    assert got[1002] < -400  # a probability that no double holds


def test_job_on_small_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = text_scores(spark, folder).collect()
    check([(d.doc_id, d.text, zlib.crc32(str(d.doc_id).encode()) % 7 == 2) for d in docs], got)
    unseen = [r for r in got if r.held_out]
    assert all(r.score < 0 for r in got)
    size = {d.doc_id: len(d.text.encode()) for d in docs}
    assert -sum(r.score for r in unseen) * math.log2(10) / sum(size[r.doc_id] for r in unseen) < 3  # bits per byte
