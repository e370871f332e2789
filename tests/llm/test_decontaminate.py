"""Benchmark passages: equal to looking up every window of every document."""

import hashlib
import random
import re

import pytest

from batchlens.llm.decontaminate import benchmark_hits, find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    """(doc_id, n_words, n_hit, items) of each document, every window at every position."""
    windows = {}
    for item_id, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).update([] if item_id is None else [str(item_id)])
    found = []
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for n in range(1, 11):
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= windows[tuple(w[i:i + n])]
        found.append((doc_id, len(w), len(hit), sorted(ids)))
    return found


def check(spark, docs, items):
    got = find_passages(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, n_words string"),
                        spark.createDataFrame(items, "item_id long, text string"))
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in got.collect()), key=key) == sorted(
        brute_force(docs, items), key=key)


@pytest.mark.parametrize("seed", range(3))
def test_equals_every_window(spark, seed):
    r = random.Random(seed)
    word = lambda: r.choice(["The", "a", "é", "x1", "of", "B", "ça", *map(str, range(20))])
    texts = [" ".join(word() for _ in range(r.choice([1, 3, 9, 10, 11, 40]))) for _ in range(30)]
    docs = []
    for i in range(60):
        parts = [word() for _ in range(r.choice([0, 5, 60]))]
        for t in r.sample(texts, 2):
            cut = t.split()[r.randrange(3):]
            parts += [x + r.choice([",", "", "!"]) for x in cut] + [word() for _ in range(r.randrange(4))]
        docs.append((i // 2, " ".join(parts)))
    check(spark, docs, [(i % 25, t) for i, t in enumerate(texts) if len(t.split()) > 3])


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "..."), (None, "one two three"), (None, "one two three"), (4, "x " * 50_000 + "one TWO three")]
    check(spark, docs, [(5, "one two three"), (6, None), (7, ""), (5, "one two three"), (None, "x x"),
                       (None, "one")])
    none = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([], "item_id long, text string"))
    assert [r.n_hit for r in none.collect()] == [0] * len(docs)


def test_job_on_small_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {t: [tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()]
            for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))}
    got = {r.doc_id: r for r in benchmark_hits(spark, folder).collect()}
    for doc_id, n_words, n_hit, ids in brute_force(rows["documents"], rows["benchmark"]):
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(ids), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
