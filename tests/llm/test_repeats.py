"""Repeated passages: equal to looking up every string of 100 bytes."""

import hashlib
import itertools
import os
import random

import pytest

from batchlens.llm import repeats, storage
from batchlens.llm.repeats import remove_repeats, repeated_passages


def brute_force(docs):
    """(doc_id, n_bytes, n_removed, n_spans, kept) of documents in order."""
    seen, found = set(), []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - 99):
            s = data[i:i + 100]
            if s in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(s)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        found.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return found


def check(spark, docs):
    got = remove_repeats(spark.createDataFrame([(*d, 3) for d in docs], "doc_id long, text string, row int").coalesce(1))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(docs), key=str)


@pytest.mark.parametrize("seed", range(2))
def test_equals_every_string(spark, seed):
    r = random.Random(seed)
    fresh = lambda n: "".join(r.choices("abé \nABC", k=n))
    parts = [fresh(n) for n in (60, 90, 99, 100, 101, 130, 250, 400, 900)]
    docs = []
    for i in range(120):
        text = "".join(r.choice([fresh(r.randrange(200)), r.choice(parts), r.choice(parts)]) for _ in range(4))
        if docs and r.random() < 0.4:
            text = r.choice(docs)[1]
            at = r.randrange(len(text) + 1)
            text = text[:at] + fresh(r.randrange(3)) + text[at + r.randrange(2):]
        docs.append((i * 7, text))
    check(spark, docs)


def test_odd_rows(spark):
    long = "".join(map(str, range(200_000)))
    check(spark, [(None, None), (None, "x" * 150), (1, ""), (2, "x" * 99), (3, "x" * 100), (3, "x" * 100), (4, long),
                  (5, "y" + long), (6, "ab" * 300)])
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spans_stay_with_their_texts_when_cores_come_and_go(spark, tmp_path, monkeypatch):
    docs = [(i, f"{i} " * 60 + "x" * (100 + i) * (i % 3 == 0)) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string").repartitionByRange(6, "doc_id").write.parquet(f"{tmp_path}/docs")
    cores, sizes = "spark.sql.leafNodeDefaultParallelism", itertools.cycle([2, 6, 3])

    def stored(df, name):
        found = storage.stored(df, name)
        spark.conf.set(cores, next(sizes))
        return found

    monkeypatch.setattr(repeats, "stored", stored)
    spark.conf.set(cores, 6)
    try:
        got = remove_repeats(spark.read.parquet(f"{tmp_path}/docs")).collect()
    finally:
        spark.conf.unset(cores)
    assert sorted(map(tuple, got)) == brute_force(docs)


def test_near_copies_take_no_row_per_string(spark, monkeypatch):
    r = random.Random(5)
    text = "".join(r.choices("abcdefgh ", k=3000))
    docs = [(i, text[:i * 20] + "#" * (1 + i % 3) + text[i * 20:]) for i in range(100)]
    rows = []

    def stored(df, name):
        found = storage.stored(df, name)
        rows.append(found.count())
        return found

    monkeypatch.setattr(repeats, "stored", stored)
    check(spark, docs)
    assert max(rows) < 2000


def test_job_on_small_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    got = sorted(map(tuple, repeated_passages(spark, folder).collect()))
    assert got == [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in brute_force(docs)]


def test_texts_kept_until_the_end_are_packed_well(spark, monkeypatch):
    r, files, stored = random.Random(4), {}, repeats.stored

    def noted(df, name):
        table = stored(df, name)
        files[name] = sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
        return table

    monkeypatch.setattr(repeats, "stored", noted)
    words = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randrange(2, 10))) for _ in range(2000)]
    rows = [(i, " ".join(r.choices(words, k=2000))) for i in range(100)]
    remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert files["numbered_documents"] < 0.5 * sum(len(text) for _, text in rows)
