"""Jobs over comma-separated token lines (``word_lines``: src_file, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.checks import strict_long
from batchlens.operators.positional import line_batches as batch_lines
from batchlens.operators.skew import salted_partial_counts, sum_partials
from batchlens.operators.text import (
    approx_distinct_tokens as approx_tokens,
    lines_below,
    map_reduce_lines,
    tokenize,
    vocabulary as distinct_tokens,
    word_count as count_words,
    word_count_folded,
)
from batchlens.plans.common import materialise, read_table, run_dir
from batchlens.sources.published import show_latest
from batchlens.sources.sinks import write_kv_text
from batchlens.sources.text import read_kv_text, read_lines
from batchlens.sources.trees import list_tree, read_written_tree, write_tree

# Directory whose files the tree word count covers by default.
TREE_ROOT = "words/p00/d03"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts every distinct token and writes ``word<TAB>n`` part files sorted by word; returns ``word, n``.

    The view ``word_count_text`` shows the files of the latest run.
    """
    out = run_dir(spark, "word_count")
    counts = materialise(count_words(_lines(spark, data_dir)))
    write_kv_text(counts, "word", "n", f"{out}/counts")
    show_latest(spark, "word_count_text", f"{out}/counts", "text")
    return counts


def kv_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the word counts as sorted ``word<TAB>n`` files and reads them back through a glob."""
    out = run_dir(spark, "kv_text_round_trip")
    write_kv_text(count_words(_lines(spark, data_dir)), "word", "n", f"{out}/counts")
    return read_kv_text(spark, f"{out}/counts/part-*", key="word", value="n")


def word_count_folded_batches(spark: SparkSession, data_dir: str, batch: int = 3) -> DataFrame:
    """Lower-cased word counts over lines processed as work units of three consecutive lines per file.

    Each unit's tokens are counted on their own, then the units' counts are summed per word, so the
    batch size never changes the result.
    """
    out = run_dir(spark, "word_count_folded_batches")
    units = batch_lines(read_table(spark, data_dir, "word_lines"), "src_file", "line_no", batch, "batch_no")
    counts = materialise(word_count_folded(units, "value", ",", unit=["src_file", "batch_no"]))
    write_kv_text(counts, "word", "n", f"{out}/counts")
    return counts


def salted_word_count(spark: SparkSession, data_dir: str, salts: int = 3) -> DataFrame:
    """Two-stage word count: partial counts per (word, salt) saved as text, then summed per word.

    Salts hash from the token's (file, line, position), so retries repeat them. Stage two reads stage
    one's part files through a glob, as a separate job would. The view ``salted_word_count_text`` shows the final
    files of the latest run.
    """
    out = run_dir(spark, "salted_word_count")
    tokens = tokenize(_lines(spark, data_dir), "value", ",", keep=["src_file", "line_no"], token="word")
    partial = salted_partial_counts(tokens, ["word"], salts, salt_from=["src_file", "line_no", "pos"])
    (partial.select(F.concat_ws("\t", "word", F.col("salt").cast("string"), F.col("n").cast("string")).alias("v"))
     .write.option("lineSep", "\n").text(f"{out}/stage1"))
    pattern = r"(?s)\A(.*)\t([0-9]+)\t([0-9]+)\z"
    stage1 = read_lines(spark, f"{out}/stage1/part-*").select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        strict_long(F.regexp_extract("value", pattern, 3), "partial count").alias("n"))
    counts = materialise(sum_partials(stage1, ["word"]))
    write_kv_text(counts, "word", "n", f"{out}/counts")
    show_latest(spark, "salted_word_count_text", f"{out}/counts", "text")
    return counts


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word``: the distinct tokens of all lines."""
    return distinct_tokens(_lines(spark, data_dir))


def tree_word_count(spark: SparkSession, data_dir: str, root: str = TREE_ROOT, mapper=None,
                    py_mapper=None) -> DataFrame:
    """``word, n`` over the lines of files at any depth below ``root``.

    The line mapper is the caller's: ``mapper`` maps the line column to an array of keys with built-in
    expressions, ``py_mapper`` maps one line in Python; by default lines split on commas like
    :func:`word_count`.
    """
    return map_reduce_lines(lines_below(_lines(spark, data_dir), root), "value", mapper, py_mapper=py_mapper,
                            key="word")


def line_batches(spark: SparkSession, data_dir: str, batch: int = 3) -> DataFrame:
    """``src_file, line_no, batch_no``: work units of three consecutive lines within each file."""
    lines = read_table(spark, data_dir, "word_lines").select("src_file", "line_no")
    return batch_lines(lines, "src_file", "line_no", batch, "batch_no")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src_file, line_no, pos, token``: one row per token with its 1-based position."""
    return tokenize(_lines(spark, data_dir), "value", ",", keep=["src_file", "line_no"])


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row, ``approx_distinct``: HyperLogLog++ estimate of distinct tokens."""
    return approx_tokens(_lines(spark, data_dir))


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, src_file, n, files, weight``: how often each word occurs in each file, and how typical it is of it.

    ``weight`` is ``n * ln(F / files)`` with ``files`` of all ``F`` files holding the word. The lines are first written as
    text files in nested folders, about half of them compressed, and everything is read from there.
    """
    root = f"{run_dir(spark, 'word_file_index')}/tree"
    some = F.xxhash64("src_file") % 2 == 0
    write_tree(_lines(spark, data_dir), root, "src_file", ["line_no"], gzip=some, plain_names=False)
    lines = read_written_tree(spark, root)
    counts = materialise(tokenize(lines, "value", ",", keep=["src_file"], pos=None, token="word")
                         .groupBy("word", "src_file").agg(F.count("*").alias("n")))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    total = lines.agg(F.count_distinct("src_file")).first()[0]
    return counts.join(spread, "word").select(
        "word", "src_file", "n", "files", (F.col("n") * F.log(F.lit(float(total)) / F.col("files"))).alias("weight"))


def text_tree_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, length`` of every file of a directory tree, listed from storage.

    The tree holds the lines as text files, and two empty files, ``_SUCCESS`` and ``.done``, in each folder with files.
    """
    root = f"{run_dir(spark, 'text_tree_inventory')}/tree"
    lines = _lines(spark, data_dir).select("src_file", "line_no", "value")
    folder = F.regexp_replace("src_file", r"[^/]*\z", "")
    marks = lines.select(folder.alias("folder")).distinct().select(
        F.explode(F.array(*[F.concat("folder", F.lit(x)) for x in ("_SUCCESS", ".done")])).alias("src_file"),
        F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("string").alias("value"))
    write_tree(lines.unionByName(marks), root, "src_file", ["line_no"])
    return list_tree(spark, root).select("path", "length")
