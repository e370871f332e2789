"""From raw documents to token ids for training a language model.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept. Every stage's result is
written as Parquet and read again, so a lost executor never costs more than one stage. All stages but the last
return the columns of ``documents``.

Documents that share a ``doc_id``, or have none, are treated one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.decontaminate import find_passages
from batchlens.llm.near_duplicates import near_duplicates
from batchlens.llm.personal_data import masked, with_personal_data
from batchlens.llm.pieces import encode_pieces
from batchlens.llm.quality import LEAST, fit_quality, with_quality
from batchlens.llm.storage import stored
from batchlens.sources.text import read_table

ROW, SCORE = "_pipeline_row", "_pipeline_score"


def without(docs: DataFrame, rejected) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names, given ``doc_id, text`` with a row's number as its id.

    The numbers are written with the rows: computed anew, they would change with how Spark splits the files.
    """
    rows = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered_documents")
    gone = stored(rejected(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW)), "rejected")
    return rows.join(gone, ROW, "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; it learns from the table ``labels``."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model, SCORE).where(F.col(SCORE) >= LEAST).drop(SCORE)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without(docs, lambda texts: near_duplicates(texts).where("not kept"))


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return without(docs, lambda texts: find_passages(texts, read_table(spark, data_dir, "benchmark")).where("n_hit > 0"))


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets and ``n_chars`` counted anew."""
    found = with_personal_data(docs.select(F.struct("*").alias("doc"), "text"))
    changed = found.select("doc", masked(F.col("text"), F.col("personal_data")).alias("text"))
    new = {"text": F.col("text")} | {c: F.length("text").cast(kind) for c, kind in docs.dtypes if c == "n_chars"}
    return changed.select(*(
        F.when(F.col("text") != F.col("doc.text"), new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new
        else F.col("doc")[c].alias(c) for c in docs.columns))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents and the texts they decode to: ``doc_id, ids, decoded``."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_passages", clean_documents),
    ("personal_data", masked_documents),
    ("token_ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
