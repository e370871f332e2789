"""Every main operator accepts an empty input and returns an empty (or zero) result."""

from __future__ import annotations

from pyspark.sql import functions as F

from batchlens.operators.cells import put_cells, scan_cells
from batchlens.operators.files import suffix_report, underfilled_blocks
from batchlens.operators.logs import parse_access_log, parse_traffic_log, traffic_by_ip, valid_traffic
from batchlens.operators.positional import line_batches, with_index
from batchlens.operators.ranking import first_last, top_n, top_n_per_group
from batchlens.operators.scores import class_gender_means, student_counts
from batchlens.operators.streaks import distinct_days, longest_streak, parse_days
from batchlens.operators.text import word_count


def test_empty_inputs(spark):
    lines = spark.createDataFrame([], "line_id long, line string")
    assert traffic_by_ip(valid_traffic(parse_traffic_log(lines))).count() == 0
    assert parse_access_log(lines).count() == 0
    assert word_count(spark.createDataFrame([], "value string")).count() == 0
    logins = spark.createDataFrame([], "name string, day string")
    assert longest_streak(distinct_days(parse_days(logins))).count() == 0
    scores = spark.createDataFrame([], "grade int, name string, age int, gender string, course string, score int")
    assert tuple(student_counts(scores).first()) == (0,) * 7
    assert class_gender_means(scores).count() == 0
    offers = spark.createDataFrame([], "offer_id long, id long, price double")
    assert top_n(offers, [F.desc("price")], 3).count() == 0
    assert top_n_per_group(offers, ["id"], [F.desc("price")], 2).count() == 0
    assert first_last(offers, ["id"], "offer_id", ["price"]).count() == 0
    assert with_index(offers, ["offer_id"]).count() == 0
    files = spark.createDataFrame([], "src_file string, line_no long")
    assert line_batches(files, "src_file", "line_no").count() == 0
    cells = spark.createDataFrame([], "row_key binary, family string, qualifier string, value binary")
    puts = spark.createDataFrame([], "put_id long, row_key binary, family string, qualifier string, value binary, put_ts long")
    assert put_cells(cells, puts).count() == 0 and scan_cells(cells).count() == 0
    listing = spark.createDataFrame([], "path string, length long, block_size long, is_dir boolean")
    stats = underfilled_blocks(listing).first()
    assert (stats.underfilled, stats.blocks, stats.ratio) == (0, 0, None)
    assert suffix_report(listing, "sh").count() == 0
