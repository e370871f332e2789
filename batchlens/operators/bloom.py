"""Bloom-filter membership: build a filter from a key set, probe large inputs without shuffling them.

Sizing follows the classic formulas for ``n`` distinct keys and false-positive rate ``p``:
``m = floor(-n ln p / (ln 2)^2)`` bits and ``k = round(m / n * ln 2)`` hash functions (n = 10 and
p = 0.01 give m = 95 and k = 7). Bit positions use double hashing, ``(h1 + i * h2) mod m`` for
``i < k``, with Spark's built-in 64-bit xxHash and 32-bit Murmur3 hashes, all inside generated code.

The filter is stored as a table of 64-bit words. To probe, the words are folded into one array and
attached to the plan as a scalar subquery, the same way Spark ships its own runtime filters: every task
gets the array and tests rows locally, so the probed side is never shuffled. An array holds at most
``max_bits`` (64 Mi bits = 8 MiB by default): the keys are dealt by hash over as many arrays as that
takes, and the probe makes one pass over its input for each.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import col_of
from batchlens.workspace import shared_root

DEFAULT_MAX_BITS = 1 << 26


def bloom_parameters(n: int, fpp: float) -> tuple[int, int]:
    """``(m, k)`` for ``n`` keys at false-positive rate ``fpp``; ``(0, 0)`` for no keys."""
    if n <= 0:
        return 0, 0
    m = int(math.floor(-n * math.log(fpp) / (math.log(2) ** 2)))
    k = int(math.floor(m / n * math.log(2) + 0.5))
    return m, max(k, 1)


def _hashes(key: str | Column, m: int) -> tuple[Column, Column]:
    text = col_of(key).cast("string")
    return F.pmod(F.xxhash64(text), F.lit(m)), F.pmod(F.hash(text).cast("bigint"), F.lit(m))


def bit_positions(key: str | Column, m: int, k: int) -> Column:
    """``array<bigint>`` of the ``k`` bit positions of ``key`` (as text) in an ``m``-bit filter."""
    h1, h2 = _hashes(key, m)
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.pmod(h1 + i.cast("bigint") * h2, F.lit(m)))


def part_of(key: str | Column, parts: int) -> Column:
    """The array, ``0 .. parts-1``, that holds the bits of ``key``."""
    return F.pmod(F.xxhash64(F.lit("part"), col_of(key).cast("string")), F.lit(parts)).cast("int")


@dataclass
class BloomFilter:
    """A built filter: key count ``n``, ``m`` bits in ``parts`` arrays, ``k`` hashes and its saved ``words`` table."""

    n: int
    m: int
    k: int
    words: DataFrame
    keys: DataFrame
    parts: int = 1

    @property
    def part_bits(self) -> int:
        """Bits of each array."""
        return math.ceil(self.m / self.parts)

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row ``n, m, k``."""
        return spark.createDataFrame([(self.n, self.m, self.k)], "n bigint, m bigint, k int")


def bloom_build(keys: DataFrame, col: str, fpp: float = 0.01, out: str | None = None,
                max_bits: int = DEFAULT_MAX_BITS) -> BloomFilter:
    """Builds a filter over the distinct non-empty values of ``col`` (exact text).

    The distinct keys are materialised once (reliable checkpoint) because they are counted to size the
    filter and then hashed into it. With ``out`` the words are saved there as Parquet with ``m`` and
    ``k`` on every row; the returned filter reads them back from that table.
    """
    distinct = (keys.select(col_of(col).cast("string").alias("key"))
                .where(F.col("key").isNotNull() & (F.length("key") > 0)).distinct())
    shared_root(keys.sparkSession)
    distinct = distinct.checkpoint(eager=True)
    n = distinct.count()
    m, k = bloom_parameters(n, fpp)
    parts = max(1, math.ceil(m / max_bits))
    if m == 0:
        words = keys.sparkSession.createDataFrame([], "part int, word_id bigint, bits bigint, m bigint, k int")
    else:
        bits = bit_positions("key", math.ceil(m / parts), k)
        pos = distinct.select(part_of("key", parts).alias("part"), F.explode(bits).alias("pos"))
        words = (pos.groupBy("part", F.shiftright("pos", 6).alias("word_id"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(pos & 63 AS INT)))").alias("bits"))
                 .withColumn("m", F.lit(m).cast("bigint")).withColumn("k", F.lit(k)))
    if out is not None:
        words.write.parquet(out)
        words = keys.sparkSession.read.parquet(out)
    return BloomFilter(n, m, k, words, distinct, parts)


def _dense_bits(bf: BloomFilter, part: int) -> Column:
    """The words of one array of the filter as a dense ``array<bigint>`` scalar (word i at index i)."""
    spark = bf.words.sparkSession
    slots = spark.range((bf.part_bits + 63) // 64).withColumnRenamed("id", "word_id")
    words = bf.words.where(F.col("part") == part).select("word_id", "bits")
    dense = slots.join(words, "word_id", "left").select(
        F.struct("word_id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits")).alias("w"))
    return dense.agg(F.sort_array(F.collect_list("w")).getField("bits").alias("bits")).scalar()


def might_contain(bf: BloomFilter, key: str | Column, part: int = 0) -> Column:
    """True when array ``part`` of the filter may hold ``key``; some array does for every key that was added."""
    if bf.m == 0:
        return F.lit(False)
    bits = _dense_bits(bf, part)
    h1, h2 = _hashes(key, bf.part_bits)
    test = col_of(key).isNotNull()
    if bf.parts > 1:
        test = test & (part_of(key, bf.parts) == part)
    # k is known here, so the k bit tests are unrolled into one conjunction of built-in expressions.
    for i in range(bf.k):
        p = F.pmod(h1 + F.lit(i).cast("bigint") * h2, F.lit(bf.part_bits))
        test = test & (F.bit_get(F.get(bits, F.shiftright(p, 6).cast("int")), p.bitwiseAND(63).cast("int")) == 1)
    return test


def bloom_probe(df: DataFrame, key: str, bf: BloomFilter) -> DataFrame:
    """Rows of ``df`` whose ``key`` passes the filter: no false negatives, rare false positives.

    Map-only: one pass over ``df`` for each array of the filter, which is one up to about 7 million keys.
    """
    return reduce(DataFrame.unionAll, [df.where(might_contain(bf, key, part)) for part in range(bf.parts)])


def bloom_join(big: DataFrame, other: DataFrame, big_key: str, other_key: str, bf: BloomFilter,
               how: str = "inner") -> DataFrame:
    """Exact ``inner`` or ``left_semi`` join after pruning ``big`` with the filter built on ``other``."""
    pruned = bloom_probe(big, big_key, bf)
    return pruned.join(other, pruned[big_key] == other[other_key], how)
