"""Property tests on random small inputs: splitting, counting and positions do not depend on layout."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from batchlens.functions.text import split_fields
from batchlens.operators.positional import with_index
from batchlens.operators.skew import salted_count
from batchlens.operators.text import word_count

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
LINES = st.lists(st.text(alphabet=st.sampled_from(list("ab,, Hä计\n\r")), max_size=12), min_size=1, max_size=30)


def java_split(s: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty fields dropped, "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(lines=LINES)
def test_split_matches_java_semantics(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.f for r in df.select("i", split_fields("value", ",").alias("f")).collect()}
    assert got == {i: java_split(v, ",") for i, v in enumerate(lines)}


@SETTINGS
@given(lines=LINES, parts=st.integers(min_value=1, max_value=7))
def test_word_count_is_layout_free_and_salting_changes_nothing(spark, lines, parts):
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(parts)
    want = Counter(t for v in lines for t in java_split(v, ","))
    assert dict(word_count(df).collect()) == dict(want)
    tokens = df.select(F.explode(split_fields("value", ",")).alias("word"), F.monotonically_increasing_id().alias("r"))
    assert dict(salted_count(tokens, ["word"], 3, salt_from=["r"]).collect()) == dict(want)


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60, unique=True),
       parts=st.integers(min_value=1, max_value=6))
def test_positions_equal_row_number_for_any_partition_count(spark, keys, parts):
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k int, g int")
    got = {r.k: r.idx for r in with_index(df, ["k"], partitions=parts).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}
    grouped = {r.k: r.idx for r in with_index(df, ["k"], group_by=["g"], partitions=parts).collect()}
    want = {r.k: r.i for r in df.select("k", (F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
                                         .alias("i")).collect()}
    assert grouped == want


CELL = st.tuples(st.sampled_from([b"\x00\x01", b"\x00\x02", b"\xff\x00"]), st.sampled_from(["o1", "o2", "o3"]),
                 st.sampled_from(["a", "b"]))


@SETTINGS
@given(current=st.dictionaries(CELL, st.binary(min_size=0, max_size=3), max_size=8),
       puts=st.lists(st.tuples(CELL, st.one_of(st.none(), st.binary(max_size=3)), st.integers(0, 3)), max_size=12))
def test_upserts_equal_a_plain_merge_and_are_idempotent(spark, current, puts):
    from batchlens.operators.cells import put_cells

    cur = spark.createDataFrame([(bytearray(k[0]), k[1], k[2], bytearray(v)) for k, v in current.items()],
                                "row_key binary, family string, qualifier string, value binary")
    upd = spark.createDataFrame(
        [(i, bytearray(c[0]), c[1], c[2], None if v is None else bytearray(v), ts) for i, (c, v, ts) in enumerate(puts)],
        "put_id long, row_key binary, family string, qualifier string, value binary, put_ts long")
    want = dict(current)
    best = {}
    for i, (c, v, ts) in enumerate(puts):
        if v is not None and (c not in best or (ts, i) > best[c][0]):
            best[c] = ((ts, i), v)
    want.update({c: v for c, (_, v) in best.items()})
    once = put_cells(cur, upd)
    got = {(bytes(r.row_key), r.family, r.qualifier): bytes(r.value) for r in once.collect()}
    assert got == want
    twice = {(bytes(r.row_key), r.family, r.qualifier): bytes(r.value) for r in put_cells(once, upd).collect()}
    assert twice == want


@SETTINGS
@given(days=st.lists(st.tuples(st.sampled_from(["u1", "u2", "U1"]), st.integers(0, 120)), min_size=1, max_size=80))
def test_streaks_equal_brute_force_runs(spark, days):
    import datetime as dt

    from batchlens.operators.streaks import distinct_days, longest_streak, parse_days, streaks

    start = dt.date(2023, 12, 10)  # 121 days from here cross the year end and include 2024-02-29
    rows = [(n, (start + dt.timedelta(days=d)).strftime("%Y%m%d")) for n, d in days]
    parsed = parse_days(spark.createDataFrame(rows, "name string, day string"))
    got = {(r.name, r.start, r.end, r.days) for r in streaks(distinct_days(parsed)).collect()}
    want = set()
    by_name = {}
    for n, d in rows:
        by_name.setdefault(n, set()).add(dt.datetime.strptime(d, "%Y%m%d").date())
    for n, ds in by_name.items():
        ordered = sorted(ds)
        run_start = prev = ordered[0]
        for d in ordered[1:] + [None]:
            if d is not None and d - prev == dt.timedelta(days=1):
                prev = d
                continue
            want.add((n, run_start, prev, (prev - run_start).days + 1))
            if d is not None:
                run_start = prev = d
    assert got == want
    per_year = {(r.name, r.year): r.max_days for r in longest_streak(distinct_days(parsed), per_year=True).collect()}
    for (n, year), longest in per_year.items():
        inside = sorted(d for d in by_name[n] if d.year == year)
        best = run = 1
        for a, b in zip(inside, inside[1:]):
            run = run + 1 if b - a == dt.timedelta(days=1) else 1
            best = max(best, run)
        assert longest == best


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from([10.0, 20.0, 30.0]))),
                     min_size=1, max_size=40))
def test_group_rankings_equal_python_sorting(spark, rows):
    from batchlens.operators.ranking import first_last, top_n_per_group

    data = [(i, g, p) for i, (g, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "offer_id long, id int, price double")
    priced = df.where(F.col("price").isNotNull())
    got = {(r.id, r.rank, r.offer_id) for r in
           top_n_per_group(priced, ["id"], [F.desc("price"), F.asc("offer_id")], 2).collect()}
    want = set()
    for g in {g for _, g, _ in data}:
        members = sorted((-p, i) for i, gg, p in data if gg == g and p is not None)
        want |= {(g, rank, i) for rank, (_, i) in enumerate(members[:2], start=1)}
    assert got == want
    fl = {r.id: (r.first, r.last) for r in first_last(df, ["id"], "offer_id", ["price", "offer_id"]).collect()}

    def key(row):
        return (row[2] is not None, row[2] or 0.0, row[0])

    for g in {g for _, g, _ in data}:
        members = sorted((row for row in data if row[1] == g), key=key)
        assert fl[g] == (members[0][0], members[-1][0])


TRAFFIC_FIELD = st.sampled_from(["", " ", "  ", "12", "0", "xx5", " 7", "7 ", "n/a", "99999999999", "1\t2"])


@SETTINGS
@given(lines=st.lists(st.tuples(st.integers(1, 5), TRAFFIC_FIELD, st.booleans()), min_size=1, max_size=30))
def test_traffic_parse_follows_the_rule(spark, lines):
    from batchlens.operators.logs import parse_traffic_log

    texts = []
    for n_fields, traffic, trailing in lines:
        fields = ["2026-06-01 10:00:00", "192.0.2.9", "/a"][:min(n_fields, 3)]
        if n_fields >= 4:
            fields.append(traffic)
        if n_fields >= 5:
            fields.append("extra")
        texts.append("\t".join(fields) + ("\t\t" if trailing else ""))
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    got = {r.line_id: (r.reject_reason, r.traffic) for r in parse_traffic_log(df).collect()}
    for i, text in enumerate(texts):
        f = java_split(text, "\t")
        if len(f) < 4:
            want = ("short", None)
        elif f[3].strip(" ") == "":
            want = (None, 0)
        elif f[3].isascii() and f[3].isdigit():
            want = (None, int(f[3]))
        else:
            want = ("bad_number", None)
        assert got[i] == want, text


@SETTINGS
@given(lines=st.lists(st.tuples(st.booleans(), st.integers(0, 2**40), st.integers(0, 2**40), st.booleans()),
                      min_size=1, max_size=30))
def test_access_parse_counts_from_the_end(spark, lines):
    from batchlens.operators.logs import parse_access_log

    texts = []
    for ragged, up, down, trailing in lines:
        middle = ["192.0.2.1", "h.example", "news"] if not ragged else ["192.0.2.1"]
        # Made-up access line: time, phone, access point, middle fields, packets, bytes up/down, status.
        fields = ["1780000000000 ", "p1", "ap:NET", *middle, "3", "4", str(up), str(down), "200"]
        texts.append("\t".join(fields) + ("\t" if trailing else ""))
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    got = {r.line_id: (r.phone, r.up, r.down) for r in parse_access_log(df).collect()}
    for i, text in enumerate(texts):
        f = java_split(text, "\t")
        assert got[i] == (f[1], int(f[-3]), int(f[-2]))


@SETTINGS
@given(keys=st.lists(st.text(alphabet=st.sampled_from(list("ab1. 计")), max_size=6), min_size=1, max_size=50))
def test_filter_never_loses_a_key(spark, keys):
    from batchlens.operators.bloom import bloom_build, bloom_probe

    df = spark.createDataFrame([(k,) for k in keys], "key string")
    bf = bloom_build(df, "key", 0.01)
    assert bf.n == len({k for k in keys if k})
    present = {r.key for r in bloom_probe(df.where("length(key) > 0"), "key", bf).collect()}
    assert present == {k for k in keys if k}


@SETTINGS
@given(words=st.lists(st.sampled_from(["hadoop", "Hadoop", "", "spark", "计算"]), min_size=1, max_size=60),
       salts=st.integers(1, 6))
def test_salted_counts_do_not_depend_on_the_salt_count(spark, words, salts):
    from batchlens.operators.skew import salted_count

    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "row_id long, word string")
    assert dict(salted_count(df, ["word"], salts, salt_from=["row_id"]).collect()) == dict(Counter(words))
