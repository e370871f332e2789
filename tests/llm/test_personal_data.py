"""Personal data spans: equal to plain regular expressions in Python. All addresses and numbers are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from batchlens.llm.personal_data import PATTERNS, masked, personal_data_spans, with_personal_data
from batchlens.llm.spans import matches

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(d) <= 19 and luhn(d), "phone": 10 <= len(d) <= 15}[kind]:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [x[-1] for x in sorted(found)]


def base_spans(row):
    return [f"{s.kind}:{s.start}:{s.stop}" for s in row.personal_data if s.kind in PLAIN]


def test_random_texts_equal_plain_patterns(spark):
    r = random.Random(1)
    parts = ["a", "b.c", "@", ".", "-", "+", " ", "é", "\U0001f600", "1", "22", "255", "256", "007", "4111111111111111",
             "(", ")", "x@y.zz", "1.2.3.4", "+1 (743) 555-3824", "%", "\n", "4000 0000 0000 002"]
    rows = [(i, "".join(r.choice(parts) for _ in range(r.randrange(25)))) for i in range(3000)]
    for row in with_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert base_spans(row) == plain_spans(row.text), row.text


def test_odd_and_long_rows(spark):
    rows = [(1, None, 1), (1, "", 1), (2, "a" * 200_000, 1), (3, "1" * 200_000, 1), (4, "a@b" + ".c" * 60_000, 1),
            (5, "1.2." * 40_000, 1), (6, "+1 " + "(" * 100_000, 1), (7, "x@y.zz " * 500, 1)]
    got = with_personal_data(spark.createDataFrame(rows, "doc_id long, text string, personal_data int")).collect()
    assert [base_spans(r) for r in got] == [plain_spans(r[1]) if r[0] not in (2, 3) else [] for r in rows]


def test_checksums_and_context_add_spans_and_masks_hide_them(spark):
    rows = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now", "phone 555-123-4567 ok",
            "part 555-123-4567 ok", "é x@y.zz, +1 (743) 555-3824.", "none", None]
    docs = with_personal_data(spark.createDataFrame([(x,) for x in rows], "text string"))
    got = docs.select(masked(F.col("text"), F.col("personal_data"))).collect()
    assert [r[0] for r in got] == ["pay [IBAN] now", "pay GB83 WEST 1234 5698 7654 32 now", "phone [LOCAL_PHONE] ok",
                                   "part 555-123-4567 ok", "é [EMAIL], [PHONE].", "none", None]


def test_neighbours_hide_no_account_or_number(spark):
    rows = {"DE89370400440532013000 BIC COBADEFFXXX": "[IBAN] BIC COBADEFFXXX",
            "to DE89 3704 0044 0532 0130 00 12 EUR": "to [IBAN] 12 EUR",
            "GB82WEST12345698765432 DE89370400440532013000": "[IBAN] [IBAN]",
            "Call 212-555-0100 or 212-555-0199": "Call [LOCAL_PHONE] or [LOCAL_PHONE]",
            "Call 212-555-0100" + " " * 40 + "212-555-0199": "Call [LOCAL_PHONE]" + " " * 40 + "212-555-0199"}
    docs = with_personal_data(spark.createDataFrame([(x,) for x in rows], "text string"))
    assert [r[0] for r in docs.select(masked(F.col("text"), F.col("personal_data"))).collect()] == [*rows.values()]


def test_secrets_need_a_name_a_quote_and_a_digit(spark):
    # Made-up keys.
    rows = {'token = "0a1b2c3d4e5f60718293" x': 'token = "[SECRET]" x', "api_key:'AbCd-0123456789_xyz'": "api_key:'[SECRET]'",
            'title = "0a1b2c3d4e5f60718293"': 'title = "0a1b2c3d4e5f60718293"', 'token = "short1"': 'token = "short1"',
            'token = "only-letters-in-this-name"': 'token = "only-letters-in-this-name"'}
    docs = with_personal_data(spark.createDataFrame([(x,) for x in rows], "text string"))
    assert [r[0] for r in docs.select(masked(F.col("text"), F.col("personal_data"))).collect()] == [*rows.values()]


def test_very_many_matches(spark):
    text = "é x@y.zz, call 212-555-0100 " * 30_000
    docs = with_personal_data(spark.createDataFrame([(text,)], "text string"))
    spans = docs.select("personal_data").first()[0]
    assert len(spans) == 60_000
    assert {text[s.start:s.stop] for s in spans} == {"x@y.zz", "212-555-0100"}


def test_matches_of_odd_texts(spark):
    texts = [(None,), ("",), ("none",), ("@",), ("é a@b a@b.",), ("a@b",)]
    got = spark.createDataFrame(texts, "text string").select(matches(F.col("text"), "[a-z]@[a-z]", "@").alias("m")).collect()
    assert [r.m and [tuple(x) for x in r.m] for r in got] == [
        None, [("", None)], [("none", None)], [("@", None)], [("é ", "a@b"), (" ", "a@b"), (".", None)], [("", "a@b"), ("", None)]]


def test_texts_without_a_match_are_searched_once(spark):
    docs = with_personal_data(spark.createDataFrame([("none",)], "text string"))
    plan = docs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("NOT RLIKE(") == len(PATTERNS)


def test_job_on_small_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.doc_id: r for r in personal_data_spans(spark, folder).collect()}
    for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
        want, r = plain_spans(doc.text), got[doc.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in PLAIN]
        assert set(want) <= set(r.spans.split(",")) | {""}
