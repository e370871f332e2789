"""Licence notices in texts, found through a positional index of rare words.

Each notice has a mandatory key phrase. A file's licence words are kept with their positions; the notices'
postings are intersected by relative position, starting from the word that the fewest documents hold, so most
files are done after one lookup. What remains are the places where a key phrase stands in full. The other words
of the notice, if they stand where it has them, raise the score of the place.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.storage import stored
from batchlens.sources.text import read_table

# Label, key phrase and whole notice, in lower case.
NOTICES = (
    ("gpl", "gnu general public license", "licensed under the gnu general public license version"),
    ("apache", "apache license", "licensed under the apache license version"),
    ("cc-by", "cc by", "licensed under cc by"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "hereby granted free", "permission is hereby granted free of charge"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    ("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version"),
    ("agpl", "gnu affero general public license", "licensed under the gnu affero general public license version"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("bsd", "bsd license", "released under the bsd license"),
)
BASE = 4  # the first notices, whose places are counted one by one
UNINDEXED = {"the", "of", "is", "to"}  # too common to tell anything, and in no key phrase
WORDS = sorted({w for _, _, notice in NOTICES for w in notice.split()} - UNINDEXED)
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_postings(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``postings``: of each licence word its position * 64 + its number."""
    # No licence word holds a letter to which lower() turns anything but its own capital.
    split = docs.withColumn("_words", F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS, -1))
    before = (F.element_at("_words", 1) == "").cast("int")  # a separator at either end leaves an empty piece
    after = (F.element_at("_words", -1) == "").cast("int")
    number = F.array(*map(F.lit, WORDS))
    hits = F.transform("_words", lambda w, i: F.when(w.isin(WORDS), i.cast("long") * 64 + F.array_position(number, w)))
    return (split.withColumns({"n_words": F.greatest(F.size("_words") - before - after, F.lit(0)).cast("long"),
                               "postings": F.filter(hits, lambda x: x.isNotNull()), "_before": before})
            .withColumn("postings", F.when(F.col("_before") == 0, F.col("postings"))
                        .otherwise(F.transform("postings", lambda x: x - 64)))
            .drop("_words", "_before"))


def starts_by(word: str, offset: int) -> Column:
    """Where a phrase would start that has ``word`` at ``offset``."""
    own = F.filter("postings", lambda p: p.bitwiseAND(F.lit(63)) == WORDS.index(word) + 1)
    return F.transform(own, lambda p: F.shiftright(p, 6) - offset)


def phrase_starts(phrase: str, rarity: dict[str, float]) -> Column:
    """Word positions at which ``phrase`` stands in full."""
    first, *rest = sorted(enumerate(phrase.split()), key=lambda x: -rarity[x[1]])
    found = starts_by(first[1], first[0])
    for offset, word in rest:
        found = F.array_intersect(found, starts_by(word, offset))
    there = F.exists("postings", lambda p: p.bitwiseAND(F.lit(63)) == WORDS.index(first[1]) + 1)
    return F.when(there, found).otherwise(F.array().cast("array<long>"))


def notice_score(phrase: str, notice: str, starts: Column, rarity: dict[str, float]) -> Column:
    """Share of the notice, its words weighted by rarity, that stands around the places of its key phrase."""
    words, key = notice.split(), phrase.split()
    at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    rest = [(i - at, w) for i, w in enumerate(words) if w in rarity and not at <= i < at + len(key)]
    total = sum(rarity[w] for w in key) + sum(rarity[w] for _, w in rest)
    score = F.lit(sum(rarity[w] for w in key) / total)
    for offset, word in rest:
        score += F.when(F.arrays_overlap(starts_by(word, offset), starts), rarity[word] / total).otherwise(0.0)
    return F.when(F.size(starts) > 0, F.least(score, F.lit(1.0))).otherwise(0.0)


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and every row gives one row: ``doc_id,
    n_words, notices``, with one element of ``label, starts, score`` for each of ``NOTICES``. NULL and empty texts
    have no words and no places.
    """
    scanned = stored(with_postings(docs.select("doc_id", "text")).drop("text"), "licence_words")
    held = F.array_distinct(F.transform("postings", lambda p: p.bitwiseAND(F.lit(63))))
    holders = {WORDS[r.word - 1]: r.n for r in scanned.select(F.explode(held).alias("word")).groupBy("word").agg(
        F.count("*").alias("n")).collect()}  # at most a row per licence word
    total = scanned.count()
    rarity = {w: math.log((total + 2) / (holders.get(w, 0) + 1)) for w in WORDS}
    placed = scanned.withColumns({f"_{i}": phrase_starts(phrase, rarity) for i, (_, phrase, _) in enumerate(NOTICES)})
    notices = [F.struct(F.lit(label).alias("label"), F.col(f"_{i}").alias("starts"),
                        notice_score(phrase, notice, F.col(f"_{i}"), rarity).alias("score"))
               for i, (label, phrase, notice) in enumerate(NOTICES)]
    return placed.select("doc_id", "n_words", F.array(*notices).alias("notices"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document.

    Columns: ``doc_id, n_words``; of the four best-known licences' names, ``n_base`` places, the ``first_word`` and
    ``last_word`` at which one starts, and ``base_labels``; ``labels`` of all notices; ``score``, the best one's.
    """
    found = find_licences(read_table(spark, data_dir, "documents"))
    base = F.slice("notices", 1, BASE)
    starts = F.flatten(F.transform(base, lambda x: x["starts"]))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(
        F.filter(notices, lambda x: F.size(x["starts"]) > 0), lambda x: x["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                        F.array_max(F.transform("notices", lambda x: x["score"])).alias("score"))
