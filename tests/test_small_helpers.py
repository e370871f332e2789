"""Small public helpers: total sort, overwriting writes, in-memory rows, sorted cell files, file names."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from batchlens.operators.cells import write_sorted_cells
from batchlens.operators.ranking import sort_by_key
from batchlens.sources.sinks import overwrite_output
from batchlens.sources.text import from_range, from_rows, read_tree


def test_total_sort_and_in_memory_rows(spark):
    df = from_rows(spark, [(3, "c"), (1, "a"), (2, "b"), (2, "a")], "k int, v string", partitions=3)
    assert df.rdd.getNumPartitions() == 3
    assert [tuple(r) for r in sort_by_key(df, F.desc("k"), "v").collect()] == [(3, "c"), (2, "a"), (2, "b"), (1, "a")]


def test_overwrite_output_replaces(spark, tmp_dir):
    out = os.path.join(tmp_dir, "o")
    overwrite_output(spark.range(5), out)
    overwrite_output(spark.range(2), out)
    assert spark.read.parquet(out).count() == 2


def test_sorted_cell_files(spark, tmp_dir):
    rows = [(bytes([b, 0, 0, i]), fam, q, b"v") for b in (255, 0, 1) for i in (2, 1) for fam, q in (("o2", "x"), ("o1", "y"))]
    cells = spark.createDataFrame(rows, "row_key binary, family string, qualifier string, value binary")
    out = write_sorted_cells(cells, os.path.join(tmp_dir, "c"), partitions=2)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    stored = []
    for f in files:
        stored += [(bytes(r.row_key), r.family, r.qualifier) for r in spark.read.parquet(os.path.join(out, f)).collect()]
    assert stored == sorted(stored) and stored[-1][0][0] == 255


def test_tree_lines_carry_their_file(spark, tmp_dir):
    for rel, text in (("a.txt", "x\n"), ("d/b.txt", "y\nz\n")):
        path = os.path.join(tmp_dir, "t", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    got = sorted((os.path.basename(r.src_file), r.value) for r in read_tree(spark, os.path.join(tmp_dir, "t"), True).collect())
    assert got == [("a.txt", "x"), ("b.txt", "y"), ("b.txt", "z")]


def test_number_range_as_table(spark):
    df = from_range(spark, 1, 11, 1, 3, name="n")
    assert df.columns == ["n"] and df.rdd.getNumPartitions() == 3
    assert [r.n for r in df.collect()] == list(range(1, 11))
