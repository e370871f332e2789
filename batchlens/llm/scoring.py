"""Probabilities of texts by online logistic context mixing.

A text is a sequence of words and an end. Each word is predicted bit by bit: several predictors look up how often
a one followed the same context (the last one, two or three bytes of the word, or all of it so far) in tables of
hashed contexts. Their log-odds are added with weights, which a gate picks by how much the longest contexts have
been seen. The weights are learned online, and the result is refined by how often a one really followed such a
prediction. Words of the training texts are also predicted as a whole, by their share of the tokens; the bits get
the share that new words have (Good-Turing). Both are then mixed with how often the word followed the one before it.
How much that counts is learned for preceding words of about the same frequency, with each pair left out of its own
counts. The sum over all words, in their order, is the text's log-probability.

What a word's bits depend on lies within the word, so each distinct word is learned and scored once, with its
count. Pairs of words are counted over the whole corpus, scored once each and joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.chunks import slices
from batchlens.llm.storage import stored
from batchlens.llm.words import mixed, powers, word_hashes
from batchlens.sources.text import read_table

SLOT_BITS = 19  # slots of a table; memory stays the same for any corpus
ORDERS = 4
GATES = 64
STEPS = 33  # of log-odds, for the refinement
RATE = 0.5
SHARES = (0, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.97)  # of the preceding word in the mix
TOKENS = 1 << 20  # pairs of words that a task hands on at once
BATCH = 500_000  # characters of words that are worked on at once
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words, each with a space after it; the word of each byte; a hash per context and byte."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    at = np.arange(len(data)) - starts[word]
    power, inverse = powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    found = np.empty((ORDERS, len(data)), np.uint64)
    for k in range(ORDERS):
        back = at if k == ORDERS - 1 else np.minimum(at, k + 1)
        first = np.arange(len(data)) - back
        found[k] = mixed((sums[first + back] - sums[first]) * inverse[first] + np.uint64(k))
    return data, word, found


def bits(data: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the 8 bits of the bytes: its value, and the slot of each context with the bits before it."""
    for j in range(8):
        node = (data.astype(np.uint64) | np.uint64(256)) >> np.uint64(8 - j)
        slots = ((hashes ^ (node * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)
        yield (data >> (7 - j)) & 1, slots.astype(np.int64)


def inputs(table: np.ndarray, slots: np.ndarray, own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of a one by each context, and the gate. ``own`` bits are taken out of the counts first."""
    odds, seen = np.empty((ORDERS, slots.shape[1]), np.float32), []
    for k in range(ORDERS):
        n, ones = table[k, slots[k], 0], table[k, slots[k], 1]
        if own is not None:
            n, ones = np.maximum(n - 1, 0), np.maximum(ones - own, 0)
        odds[k] = np.log((ones + 0.05) / (np.maximum(n - ones, 0) + 0.05))
        if k >= ORDERS - 2:
            seen.append(np.minimum(np.log2(n + 1) / 2, 7).astype(np.int64))
    return odds, seen[1] * 8 + seen[0]


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -16, 16)))


def step_of(odds: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(odds, -8, 8) + 8) * (STEPS - 1) / 16).astype(np.int64)


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, pa.RecordBatch]]:
    """Words as bytes, their counts, and the rows they come from, a bounded number of characters at a time."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        for a, b in slices(words, BATCH):
            part = batch.slice(a, b - a)
            yield [w.encode() for w in words[a:b]], part.column(1).to_numpy(zero_copy_only=False), part


def context_table(words: DataFrame) -> np.ndarray:
    """How often each slot was met, and how often with a one, weighted by the words' counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((ORDERS, 2, 1 << SLOT_BITS))
        for texts, counts, _ in word_batches(batches):
            data, word, hashes = contexts(texts)
            weight = counts[word].astype(np.float64)
            for ones, slots in bits(data, hashes):
                for k in range(ORDERS):
                    table[k, 0] += np.bincount(slots[k], weight, 1 << SLOT_BITS)
                    table[k, 1] += np.bincount(slots[k], weight * ones, 1 << SLOT_BITS)
        for k in range(ORDERS):
            slot = np.flatnonzero(table[k, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot + (k << SLOT_BITS)), pa.array(table[k, 0, slot]), pa.array(table[k, 1, slot])],
                names=["slot", "n", "ones"])

    summed = (words.select("word", "n").where("n > 0").mapInArrow(count, "slot long, n double, ones double")
              .groupBy("slot").agg(F.sum("n").cast("float").alias("n"), F.sum("ones").cast("float").alias("ones")))
    table = np.zeros((ORDERS << SLOT_BITS, 2), np.float32)
    for part in range(ORDERS):  # a fixed number of slots, fetched in parts
        rows = summed.where(F.shiftright("slot", SLOT_BITS) == part) if part else (summed := stored(summed, "contexts")).where(
            F.shiftright("slot", SLOT_BITS) == 0)
        got = rows.toArrow()
        at = got.column("slot").to_numpy()
        table[at, 0], table[at, 1] = got.column("n").to_numpy(), got.column("ones").to_numpy()
    return table.reshape(ORDERS, 1 << SLOT_BITS, 2)


def learned_weights(words: DataFrame, table: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the contexts by gate, learned online in each task and averaged; and the refined chances."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.full((GATES, ORDERS), 1 / ORDERS)
        seen, ones_seen, met = np.zeros(GATES * STEPS), np.zeros(GATES * STEPS), np.zeros(GATES)
        for texts, counts, _ in word_batches(batches):
            data, word, hashes = contexts(texts)
            weight = counts[word].astype(np.float64)
            for ones, slots in bits(data, hashes):
                odds, gate = inputs(table.value, slots, ones)
                total = np.einsum("kn,nk->n", odds, weights[gate])
                p = chance(total)
                error, bend = weight * (ones - p), weight * p * (1 - p) * ORDERS
                n = np.bincount(gate, weight, GATES)
                for k in range(ORDERS):
                    size = np.bincount(gate, bend * odds[k] ** 2, GATES) + n / 20 + 1
                    weights[:, k] += RATE * np.bincount(gate, error * odds[k], GATES) / size
                cell = gate * STEPS + step_of(total)
                met += n
                seen += np.bincount(cell, weight, len(seen))
                ones_seen += np.bincount(cell, weight * ones, len(seen))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(GATES)), pa.array(met), pa.array(list(weights * met[:, None])),
             pa.array(list(seen.reshape(GATES, STEPS))), pa.array(list(ones_seen.reshape(GATES, STEPS)))],
            names=["gate", "met", "weights", "seen", "ones"])

    kind = "gate long, met double, weights array<double>, seen array<double>, ones array<double>"
    total = lambda name, size: F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(size))).alias(name)
    rows = words.select("word", "n").where("n > 0").mapInArrow(learn, kind).groupBy("gate").agg(
        F.sum("met").alias("met"), total("weights", ORDERS), total("seen", STEPS), total("ones", STEPS)).collect()
    weights, refined = np.full((GATES, ORDERS), 1 / ORDERS), np.empty((GATES, STEPS))
    refined[:] = chance(np.linspace(-8, 8, STEPS))
    for r in rows:  # one per gate
        if r.met:
            weights[r.gate] = np.array(r.weights) / r.met
        refined[r.gate] = (np.array(r.ones) + 20 * refined[r.gate]) / (np.array(r.seen) + 20)
    return weights, refined


def with_word_scores(words: DataFrame) -> DataFrame:
    """``words`` (``word, n``: its count in the training texts) with ``score``, the word's log10 probability."""
    context = words.sparkSession.sparkContext
    seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") == 1).alias("once")).first()
    new = (seen.once + 1) / (seen.n + 2)
    table = context.broadcast(context_table(words))
    model = context.broadcast(learned_weights(words, table))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, refined = model.value
        for texts, counts, rows in word_batches(batches):
            data, word, hashes = contexts(texts)
            logs = np.zeros(len(data))
            for ones, slots in bits(data, hashes):
                odds, gate = inputs(table.value, slots, None)
                total = np.einsum("kn,nk->n", odds, weights[gate])
                p = np.clip((chance(total) + refined[gate, step_of(total)]) / 2, 1e-7, 1 - 1e-7)
                logs += np.log10(np.where(ones, p, 1 - p))
            by_bits = np.bincount(word, logs, len(texts)) + np.log10(new)
            with np.errstate(divide="ignore"):  # new words have no share
                whole = np.log10((1 - new) * counts / max(seen.n, 1))
            both = np.logaddexp(by_bits * np.log(10), whole * np.log(10)) / np.log(10)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(both)],
                                             names=["word", "n", "score"])

    return words.select("word", "n").mapInArrow(score, "word string, n long, score double")


def tokens(text: Column) -> Column:
    """The words of a text, and an empty one for its end. Capitals stay."""
    return F.concat(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""), F.array(F.lit("")))


def with_ids(words: DataFrame) -> DataFrame:
    """``words`` (``word, n, score``) with ``id``, the hash that ``word_pairs`` gives a word, in its place."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [w.encode() for w in batch.column(0).to_pylist()]
            ids = np.zeros(len(texts), np.uint64)
            ids[[len(w) > 0 for w in texts]] = word_hashes(b" ".join(texts))
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), *batch.columns[1:]],
                                             names=["id", "n", "score"])

    return words.mapInArrow(scan, "id long, n long, score double")


def word_pairs(texts: DataFrame) -> DataFrame:
    """``before, word`` for each word of ``text`` and for its end, with the other columns of ``texts``.

    Words are hashes, in which A-Z count as a-z; 0 stands for the start and the end of a text.
    """
    others = [c for c in texts.columns if c != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, found, rows, size = batch.select(others), [], [], 0
            for i, text in enumerate(batch.column("text")):
                found.append(np.append(word_hashes(text.as_buffer()), np.uint64(0)))
                rows.append(i)
                size += len(found[-1])
                if size >= TOKENS or i == batch.num_rows - 1:
                    word = np.concatenate(found)
                    before = np.concatenate([np.roll(f, 1) for f in found])
                    row = pa.array(np.repeat(rows, [len(f) for f in found]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(before.view(np.int64)), pa.array(word.view(np.int64)), *(c.take(row) for c in rest.columns)],
                        names=["before", "word", *others])
                    found, rows, size = [], [], 0

    kinds = "".join(f", {c} {texts.schema[c].dataType.simpleString()}" for c in others)
    return texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(scan, f"before long, word long{kinds}")


def pair_scores(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``pair, n, score``: a hash per pair of words, the second one's count and log10 probability after the first."""
    counted = word_pairs(texts.select("held_out", "text")).groupBy("before", "word").agg(
        F.count_if(~F.col("held_out")).alias("both"))
    first = words.select(F.col("id").alias("before"), F.col("n").alias("n_before"))
    pairs = stored(counted.join(words.withColumnRenamed("id", "word"), "word").join(first, "before").select(
        F.xxhash64("before", "word").alias("pair"), "both", "n_before", "n", F.col("score").cast("float").alias("alone")),
        "word_pairs")

    # Chances are taken relative to that of the word alone, which may be too small for a number.
    gate, least = F.floor(F.log2(F.col("n_before") + 1)).cast("int"), F.greatest(F.col("alone"), F.lit(-250.0))
    left_out = (F.col("both") - 1) / (F.col("n_before") - 1) * F.pow(F.lit(10.0), -least)
    fits = pairs.where("both > 0 and n_before > 1").groupBy(gate.alias("gate")).agg(
        *(F.sum(F.col("both") * F.log10(share * left_out + (1 - share))).alias(f"fit{i}") for i, share in enumerate(SHARES)))
    best = {r.gate: SHARES[int(np.argmax(r[1:]))] for r in fits.collect()}  # a gate per power of two
    share = F.coalesce(F.get(F.array(*(F.lit(float(best.get(g, 0))) for g in range(64))), gate), F.lit(0.0))
    followed = share * F.col("both") / F.greatest("n_before", F.lit(1)) * F.pow(F.lit(10.0), -least)
    score = F.when(followed > 0, least).otherwise(F.col("alone")) + F.log10(followed + 1 - share)
    return pairs.select("pair", "n", score.alias("score"))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of texts, learned from those that are not ``held_out``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per row of ``docs``: ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score``. ``base_score`` is that of single tokens with one
    added to each count; ``n_known`` counts tokens that occur in the training texts. A-Z count as a-z. NULL and
    empty texts consist of the end alone.
    """
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    raws = texts.select("held_out", F.explode(tokens(F.col("text"))).alias("raw")).groupBy("raw").agg(
        F.count_if(~F.col("held_out")).alias("n"))
    words = stored(raws.groupBy(F.translate("raw", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")), "words")
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    pairs = pair_scores(texts, stored(with_ids(with_word_scores(words)), "word_scores"))

    # Rows are numbered in the only scan that uses the numbers.
    each = word_pairs(texts.withColumn("row", F.monotonically_increasing_id())).withColumn("pair", F.xxhash64("before", "word"))
    base = F.log10((F.col("n") + 1) / F.lit(float(known.n + known.v + 1)))
    return each.drop("before", "word").join(pairs, "pair").groupBy("row", "doc_id", "held_out").agg(
        F.count("*").alias("n_tokens"), F.count_if(F.col("n") > 0).alias("n_known"),
        F.lit(known.n).cast("long").alias("train_tokens"), F.sum(base).alias("base_score"),
        F.sum("score").alias("score")).drop("row")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, picked by the checksum of ``doc_id``, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents"), held_out)
