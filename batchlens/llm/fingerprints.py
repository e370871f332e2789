"""Document fingerprints by one-permutation MinHash.

Each 5-word shingle is hashed once. The hash picks one of 128 bins, and each bin keeps its smallest hash. An empty
bin takes over the value of a full one, which it picks by an order of its own, the same in every document (optimal
densification). A fingerprint holds the low 8 bits of each bin; likeness is the share of equal bins, corrected for
those that agree by chance.

Everything is a column expression, so texts never leave the JVM. Columns that an expression reads for each element
of an array are computed in a step before it, so that Spark computes them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.storage import stored
from batchlens.operators.positional import with_index
from batchlens.sources.text import read_table

WORDS = 5
BIN_BITS = 7
SHIFT = 64 - BIN_BITS
REST = (1 << SHIFT) - 1
BLOCK = 4096  # ids whose documents are put side by side
FIRST = -(1 << 63)  # stands for a NULL id, which comes first


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the fingerprint of the column ``text``, an array of 128 tinyints.

    A text of fewer than 5 words is one shingle. NULL counts as empty, and all empty texts are alike.
    """
    # The largest hash of each bin marks it as empty, if no shingle fell into it.
    marks = F.array(*(F.lit((b << SHIFT) | REST) for b in range(-(1 << BIN_BITS - 1), 1 << BIN_BITS - 1)))
    empty = lambda x: x.bitwiseAND(F.lit(REST)) == REST
    low = lambda x: x.bitwiseAND(F.lit(255))
    words = docs.withColumn("_words", F.split(F.coalesce(text, F.lit("")), r"\s+"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - WORDS + 1, F.lit(1)))
    hashes = words.withColumn("_hashes", F.sort_array(F.concat(
        F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WORDS))), marks))).drop("_words")
    bins = hashes.withColumn("_bins", F.filter("_hashes", lambda x, i: (i == 0) | (
        F.shiftright(x, SHIFT) != F.shiftright(F.get("_hashes", i - 1), SHIFT)))).drop("_hashes")
    full = bins.withColumn("_full", F.filter("_bins", lambda x: ~empty(x)))

    def borrowed(i: Column) -> Column:
        ranked = F.transform("_full", lambda y: F.xxhash64(i, F.shiftright(y, SHIFT)).bitwiseAND(F.lit(~255)).bitwiseOR(low(y)))
        return low(F.array_min(ranked))

    value = F.transform("_bins", lambda x, i: (F.when(empty(x), borrowed(i)).otherwise(low(x)) - 128).cast("tinyint"))
    return full.withColumn(name, F.when(F.size("_full") > 0, value)).drop("_bins", "_full")


def likeness(a: str, b: str) -> Column:
    """Estimated share of shingles that two texts have in common, from their fingerprints."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / (1 << BIN_BITS)
    return F.greatest((agree - 1 / 256) / (1 - 1 / 256), F.lit(0.0))


def written(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, two for each bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("int") + 128), 2, "0")), ""))


def beside_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows in ``order``; the first row follows the last.

    ``order`` is a column of long integers; rows that share one follow each other by the hash of ``columns``. Rows
    are put together in blocks of ids, each with a copy of the first row of the next block. If ids lie so far
    apart that most blocks hold one row, the copies double what is shuffled; the result is the same.
    """
    place = F.coalesce(order, F.lit(FIRST))
    block = F.floor(place / BLOCK)
    heads = with_index(docs.select(place.alias("head")).groupBy(F.floor(F.col("head") / BLOCK).alias("block"))
                       .agg(F.min("head").alias("head")), ["block"], "at")
    n = heads.count()
    before = heads.select("block", ((F.col("at") + 1) % max(n, 1)).alias("at"))
    heads = stored(heads.select("head", "at").join(before, "at").select("head", F.col("block").alias("_before")), "block_heads")
    copies = (docs.withColumns({"_place": place, "_own": block}).join(heads, F.col("_place") == F.col("head"), "left")
              .select("*", F.posexplode(F.array("_own", "_before")).alias("_copy", "_block")).where("_block is not null"))
    ordered = Window.partitionBy("_block").orderBy("_copy", "_place", F.xxhash64(*columns))
    return (copies.withColumns({f"next_{c}": F.lead(c).over(ordered) for c in columns}).where("_copy = 0")
            .select(*docs.columns, *(f"next_{c}" for c in columns)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose second half comes from the next document.

    Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint``, and the likeness of the document
    to its edited version (``near_edited``) and to the next document (``near_next``).
    """
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = beside_next(with_fingerprint(docs, "text", "own"), "doc_id", ["text", "own"])
    half = F.expr("length(text) div 2").cast("int")
    edited = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "own", "next_own", F.concat(
        F.left("text", F.length("text") - half), F.left("next_text", half)).alias("edited"))
    return with_fingerprint(edited, "edited", "changed").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("own").alias("fingerprint"),
        written("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"))
