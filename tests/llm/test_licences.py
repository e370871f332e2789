"""Licence notices: equal to looking for every phrase at every word."""

import random
import re

from batchlens.llm.licences import BASE, NOTICES, find_licences, licence_notices

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text):
    """The starts of each key phrase, in order of ``NOTICES``."""
    w = words(text)
    return [[i for i in range(len(w)) if w[i:i + len(p.split())] == p.split()] for _, p, _ in NOTICES]


def check(spark, docs):
    got = find_licences(spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, n_words int"))
    found = sorted(((r.doc_id, r.n_words, [sorted(x.starts) for x in r.notices]) for r in got.collect()), key=str)
    assert found == sorted(((i, len(words(t)), places(t)) for i, t in docs), key=str)


def test_equals_every_position(spark):
    r = random.Random(2)
    parts = ["GNU", "General", "public", "license", "apache", "cc", "by", "BY-NC", "mit", "é", "x", "granted", "free",
             "hereby", "the", "GNU General Public License,", "CC BY", "the MIT License."]
    check(spark, [(i, r.choice(["", " ", "("]) + " ".join(r.choices(parts, k=r.choice([1, 2, 9, 50]))))
                  for i in range(300)])


def test_odd_rows(spark):
    check(spark, [(1, None), (2, ""), (3, "..."), (None, "mit license"), (None, "mit license"),
                  (4, "word " * 60_000 + "CC BY")])
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_notice_scores_highest(spark):
    docs = [(1, "Licensed under the Apache License, Version 2.0."), (2, "an apache license"), (3, "apache"), (4, "x")]
    got = {r.doc_id: max(x.score for x in r.notices)
           for r in find_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[1] > 0.99 and 0 < got[2] < 0.9 and got[3] == got[4] == 0


def test_job_on_small_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.doc_id: r for r in licence_notices(spark, folder).collect()}
    for d in spark.read.parquet(f"{folder}/documents.parquet").collect():
        base, r = places(d.text)[:BASE], got[d.doc_id]
        at = [i for p in base for i in p]
        assert (r.n_words, r.n_base) == (len(words(d.text)), len(at))
        assert (r.first_word, r.last_word) == ((min(at), max(at)) if at else (None, None))
        assert r.base_labels == ",".join(sorted(NOTICES[i][0] for i, p in enumerate(base) if p))
