"""Near copies: equal to comparing all pairs of documents."""

import random
import re

import numpy as np

from batchlens.llm import near_duplicates as job
from batchlens.llm.near_duplicates import bands, near_duplicates, registers, shingle_set


def brute_force(docs):
    """{row number: (set size, smallest doc_id reachable)} with every pair compared."""
    sets = []
    for _, text in docs:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    low = {x: min(d[0] for d, y in zip(docs, label) if y == x) for x in set(label)}
    return sorted((d[0], len(s), low[x], d[0] == low[x]) for d, s, x in zip(docs, sets, label))


def check(spark, docs):
    got = near_duplicates(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, sketch int"))
    assert sorted(map(tuple, got.collect())) == brute_force(docs)


def test_equals_all_pairs(spark):
    r = random.Random(3)
    docs = []
    for size in (2, 4, 8, 12, 30, 60, 200):
        for _ in range(8):
            words = [str(r.randrange(5000)) for _ in range(size)]
            for _ in range(r.choice([1, 2, 6, 12])):
                docs.append(" ".join(words))
                if r.random() < 0.8:  # each copy is made from the last one, so groups form chains
                    words[r.randrange(len(words))] = str(r.randrange(5000))
                    if len(words) > 1 and r.random() < 0.4:
                        words = words[:-1]
    r.shuffle(docs)
    check(spark, [(i, t) for i, t in enumerate(docs)])


def test_few_pairs_just_below_the_limit_are_compared(spark, monkeypatch):
    r = random.Random(8)
    docs = []
    for i in range(300):
        words = [f"w{j}" for j in range(150)]
        for at in r.sample(range(150), r.choice([3, 4, 5])):
            words[at] = f"new{r.random()}"
        docs.append((i, " ".join(words)))
    compared, likely = [], job.likely

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return likely(pairs, *rest)

    monkeypatch.setattr(job, "likely", counted)
    check(spark, docs)
    assert compared[1] < len(docs)  # after each text was compared with one of each group


def test_odd_rows(spark):
    long = " ".join(map(str, range(60_000)))
    check(spark, [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (5, "one"), (6, "one two"), (7, long),
                  (8, long + " end"), (9, "a a a a a a a a"), (10, "A\x0ba a a a\ta")])
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    alone = near_duplicates(spark.createDataFrame([(None, "x y")], "doc_id long, text string")).first()
    assert (alone.component_id, alone.kept) == (None, True)


def test_registers_estimate_similarity():
    words = np.arange(4000).astype(str)
    a, b = (registers(shingle_set(" ".join(w).encode())) for w in (words[:3600], words[400:]))
    assert abs((a == b).mean() - 0.8) < 0.12
    assert len(set(bands(a)) & set(bands(b))) > 5


def test_texts_without_an_id_keep_their_links(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (None, " ".join([*words, "end"])), (7, "something else that stands alone here")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(1, 1, True), (None, 1, False), (7, 7, True)}
