"""Physical plan shapes that matter at scale: partial aggregation, pushdown, pruning, shuffle counts."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from batchlens.operators.cells import put_cells
from batchlens.plans import logins, traffic, words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return [ln.strip() for ln in plan.split("\n") if "Exchange " in ln and "Broadcast" not in ln]


def test_traffic_totals_aggregate_before_the_shuffle(spark, data_root):
    df = traffic.top_ips_by_traffic(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_text(df)
    assert re.search(r"partial_sum\(traffic", plan)
    assert any("hashpartitioning(ip" in e for e in exchanges(plan))


def test_first_last_aggregates_partially(spark, data_root):
    plan = plan_text(traffic.first_last_url_per_ip(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_min_by" in plan and "partial_max_by" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(traffic.parse_traffic_log(spark, os.path.join(data_root, "sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("src_file" not in s and "line_no" not in s for s in schemas)


def test_directory_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(words.tree_word_count(spark, os.path.join(data_root, "sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*StringStartsWith\(src_file,words/p00/d03/\)", plan)


def test_streaks_shuffle_once_per_stage_after_partial_dedup(spark, data_root):
    from batchlens.operators.streaks import classify_days, parse_days

    logins_df = spark.read.parquet(os.path.join(data_root, "sf0.01", "logins.parquet"))
    classify_plan = plan_text(classify_days(parse_days(logins_df)))
    assert len(exchanges(classify_plan)) == 1 and "partial_count" in classify_plan
    streak_plan = plan_text(logins.login_streaks(spark, os.path.join(data_root, "sf0.01")))
    assert len(exchanges(streak_plan)) == 1


def test_upserts_collapse_hot_cells_partially_and_leave_the_table_in_place(spark):
    cells = spark.createDataFrame([(bytearray(b"k"), "f", "q", bytearray(b"v"))],
                                  "row_key binary, family string, qualifier string, value binary")
    puts = spark.createDataFrame([(1, bytearray(b"k"), "f", "q", bytearray(b"w"), 5)],
                                 "put_id long, row_key binary, family string, qualifier string, value binary, put_ts long")
    plan = plan_text(put_cells(cells, puts))
    assert "partial_max_by" in plan
    assert "LeftAnti" in plan
    assert put_cells(cells, puts).select(F.decode("value", "UTF-8")).first()[0] == "w"


def test_positions_never_window_the_data_in_one_partition(spark):
    from batchlens.operators.positional import with_index

    df = spark.range(0, 5000, 1, 4).select((F.col("id") * 31 % 5000).alias("k"))
    plan = plan_text(with_index(df, ["k"], partitions=4))
    single = [i for i, ln in enumerate(plan.split("\n")) if "SinglePartition" in ln]
    broadcast = [i for i, ln in enumerate(plan.split("\n")) if "BroadcastExchange" in ln]
    assert single and broadcast and min(broadcast) < min(single)
    assert plan.count("Window ") + plan.count("Window [") >= 1


def test_hot_join_key_is_split_by_adaptive_execution(spark):
    from batchlens.operators.relational import inner_join

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        big = spark.range(0, 400000).select(
            F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 997).cast("string")).alias("k"), "id")
        small = spark.range(0, 997).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v")).union(
            spark.createDataFrame([("hot", 2)], "k string, v long"))
        ids = inner_join(big, small, "k").select("id")
        assert len(ids.collect()) == 400000
        assert "SortMergeJoin(skew=true)" in plan_text(ids)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
