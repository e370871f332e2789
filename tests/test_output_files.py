"""Jobs whose output files must be laid out in a given way."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from batchlens.plans import offers


def files_of(df) -> list[str]:
    return sorted(df.inputFiles())


def test_secondary_sort_keeps_each_id_in_one_file_in_order(spark, data_root):
    df = offers.offers_secondary_sort(spark, os.path.join(data_root, "sf0.01"))
    seen = {}
    for path in files_of(df):
        rows = pq.read_table(path.replace("file:", "")).to_pylist()
        keys = [(r["id"], r["pos"]) for r in rows]
        assert keys == sorted(keys)
        for r in rows:
            assert seen.setdefault(r["id"], path) == path


def test_sorted_offers_files_in_name_order_hold_the_total_order(spark, data_root):
    df = offers.sorted_offers(spark, os.path.join(data_root, "sf0.01"))
    positions = []
    for path in files_of(df):
        positions += [r["pos"] for r in pq.read_table(path.replace("file:", "")).to_pylist()]
    assert positions == list(range(1, len(positions) + 1))


def newest_run(spark, job: str) -> str:
    import glob

    from batchlens.workspace import shared_root

    runs = glob.glob(os.path.join(shared_root(spark).replace("file:", ""), "batchlens", f"{job}-*"))
    return max(runs, key=os.path.getmtime)


def read_text(path: str) -> list[str]:
    with open(path, encoding="utf-8", newline="") as f:
        return [ln for ln in f.read().split("\n") if ln]


def test_word_count_part_files_are_sorted_by_word(spark, data_root):
    from batchlens.plans import words

    counts = dict(words.word_count(spark, os.path.join(data_root, "sf0.01")).collect())
    folder = os.path.join(newest_run(spark, "word_count"), "counts")
    written = {}
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            keys = [ln.rsplit("\t", 1)[0] for ln in read_text(os.path.join(folder, name))]
            assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
            written.update(ln.rsplit("\t", 1) for ln in read_text(os.path.join(folder, name)))
    assert {k: int(v) for k, v in written.items()} == counts


def test_traffic_totals_are_written_as_labelled_lines(spark, data_root):
    from batchlens.plans import traffic

    totals = dict(traffic.ip_traffic_totals(spark, os.path.join(data_root, "sf0.01")).collect())
    folder = os.path.join(newest_run(spark, "ip_traffic_totals"), "totals")
    lines = [ln for name in sorted(os.listdir(folder)) if name.startswith("part-")
             for ln in read_text(os.path.join(folder, name))]
    assert sorted(lines) == sorted(f"IP:{ip} Traffic:{n}" for ip, n in totals.items())
    rejects = spark.read.parquet(os.path.join(newest_run(spark, "ip_traffic_totals"), "rejects"))
    assert rejects.columns == ["line_id", "time", "reason"] and rejects.count() > 0


def test_salted_stage_one_files_hold_word_salt_count(spark, data_root):
    from batchlens.plans import words

    final = dict(words.salted_word_count(spark, os.path.join(data_root, "sf0.01")).collect())
    folder = os.path.join(newest_run(spark, "salted_word_count"), "stage1")
    partial = {}
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            for ln in read_text(os.path.join(folder, name)):
                word, salt, n = ln.rsplit("\t", 2)
                assert 0 <= int(salt) < 3
                partial[word] = partial.get(word, 0) + int(n)
    assert partial == final
    hot_salts = {ln.rsplit("\t", 2)[1] for name in os.listdir(folder) if name.startswith("part-")
                 for ln in read_text(os.path.join(folder, name)) if ln.rsplit("\t", 2)[0] == "hadoop"}
    assert len(hot_salts) > 1


def test_grouped_top_offers_labelled_lines(spark, data_root):
    top = offers.grouped_top_offers(spark, os.path.join(data_root, "sf0.01"))
    folder = os.path.join(newest_run(spark, "grouped_top_offers"), "top")
    lines = [ln for name in os.listdir(folder) if name.startswith("part-") for ln in read_text(os.path.join(folder, name))]
    assert len(lines) == top.count() and all(ln.startswith("Offer{id=") for ln in lines)


def test_bulk_load_files_are_sorted_across_files(spark, data_root):
    from batchlens.plans import members

    members.bulk_load_members(spark, os.path.join(data_root, "sf0.01"))
    folder = os.path.join(newest_run(spark, "bulk_load_members"), "cells")
    keys = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        keys += [(r["row_key"], r["family"], r["qualifier"]) for r in pq.read_table(os.path.join(folder, name)).to_pylist()]
    assert keys == sorted(keys) and len(keys) == len(set(keys))


def test_subscriber_labelled_lines(spark, data_root):
    from batchlens.plans import access

    totals = {r.phone: r for r in access.subscriber_traffic_totals(spark, os.path.join(data_root, "sf0.01")).collect()}
    folder = os.path.join(newest_run(spark, "subscriber_traffic_totals"), "totals")
    lines = sorted(ln for name in os.listdir(folder) if name.startswith("part-") for ln in read_text(os.path.join(folder, name)))
    want = sorted(f"Access{{phone='{p}', up={r.up}, down={r.down}, sum={r.total}}}" for p, r in totals.items())
    assert lines == want


def test_login_quarantine_keeps_every_bad_row(spark, data_root):
    from pyspark.sql import functions as F

    from batchlens.plans import logins

    data_dir = os.path.join(data_root, "odd")
    logins.login_streaks(spark, data_dir)
    bad = spark.read.parquet(os.path.join(newest_run(spark, "login_streaks"), "quarantine"))
    raw = spark.read.parquet(os.path.join(data_dir, "logins.parquet"))
    valid = raw.where(F.col("day").rlike(r"\A[0-9]{8}\z") & F.try_to_date("day", "yyyyMMdd").isNotNull())
    expected = raw.where(F.col("day").isNotNull()).count() - valid.count()
    assert bad.agg(F.sum("rows")).first()[0] == expected


def test_saved_filter_reports_every_key(spark, data_root):
    from pyspark.sql import functions as F

    from batchlens.operators.bloom import BloomFilter, bloom_probe
    from batchlens.plans import traffic

    data_dir = os.path.join(data_root, "sf0.01")
    summary = traffic.bloom_filter_build(spark, data_dir).first()
    words = spark.read.parquet(os.path.join(newest_run(spark, "bloom_filter_build"), "filter"))
    assert {tuple(r) for r in words.select("m", "k").distinct().collect()} == {(summary.m, summary.k)}
    keys = spark.read.parquet(os.path.join(data_dir, "watch_keys.parquet")).where(F.length("key") > 0)
    bf = BloomFilter(summary.n, summary.m, summary.k, words, keys.select("key").distinct())
    assert bloom_probe(keys, "key", bf).count() == keys.count()
