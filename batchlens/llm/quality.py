"""A quality classifier that learns from few labels by co-training.

Two classifiers look at a document from different sides: one at its text (telling words and the shape of the
text), one at its page metadata (source, language, length). In each round, either one labels the unlabelled
documents of which it is sure, and the other learns from those too. At the end both are calibrated on labelled
documents that neither has seen, which also says how much each of them counts.

The fit uses a sample of at most about ``rows`` labelled documents and as many unlabelled ones, whatever the size of
the corpus. All documents are scored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.storage import stored
from batchlens.sources.text import read_table

ROWS = 20_000
ROUNDS = 2
SURE = 0.97  # probability from which a classifier's own label is passed on
LEAST = 0.5  # score from which a document is kept
CALIBRATION = 5  # every fifth labelled document is kept for the calibration
VIEWS = ("content", "metadata")
# A telling word stands in this share of the bad documents, and is so many times rarer in good ones.
TELLING_SHARE = 0.004
TELLING_TIMES = 10


@dataclass
class QualityModel:
    """Words that tell bad documents, the two classifiers, and the weights of their log-odds and a constant."""

    words: list[str]
    views: dict[str, LogisticRegressionModel]
    weights: tuple[float, float, float]


def with_traits(docs: DataFrame, *kept: Column) -> DataFrame:
    """The columns ``kept``, a document's words and its other traits. Missing columns and NULLs count as unknown."""
    text = F.coalesce("text", F.lit(""))
    known = lambda name: F.col(name).cast("string") if name in docs.columns else F.lit(None).cast("string")
    return docs.select(
        *kept, F.split(F.lower(text), r"[\x00-\x60\x7B-\x7F]+").alias("words"),
        (F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'()?!-]")) / F.greatest(F.length(text), F.lit(1))).alias("marks"),
        known("source").alias("source"), known("lang").alias("lang"),
        F.floor(F.log2(F.length(text) + 1)).cast("string").alias("length"))


def with_views(traits: DataFrame, words: list[str]) -> DataFrame:
    """``traits`` with a vector for each view in their place."""
    told = F.size(F.array_distinct(F.filter("words", lambda w: w.isin(words)))) if words else F.lit(0)
    # On a logarithmic scale, since long texts repeat words anyway.
    variety = F.log(F.size(F.array_distinct("words")) + 1) / F.log(F.size("words") + 1)
    plain = traits.withColumns({"told": told, "variety": variety}).withColumn("any", (F.col("told") > 0).cast("double"))
    steps = PipelineModel([
        VectorAssembler(inputCols=["told", "any", "marks", "variety"], outputCol="content"),
        FeatureHasher(numFeatures=256, inputCols=["source", "lang", "length"], outputCol="metadata")])
    return steps.transform(plain).drop("words", "told", "any", "marks", "variety", "source", "lang", "length")


def telling_words(taught: DataFrame) -> list[str]:
    """Words that many bad documents hold and hardly any good ones; ``taught`` has ``words`` and ``label``."""
    n = {r.label: r.n for r in taught.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = (F.count_if(F.col("label") == x) for x in (0, 1))
    counts = taught.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        bad.alias("bad"), good.alias("good"))
    told = counts.where((F.col("bad") >= max(5, TELLING_SHARE * n[0]))
                        & (F.col("bad") / n[0] >= TELLING_TIMES * (F.col("good") + 1) / n[1]))
    return sorted(r.word for r in told.select("word").collect())  # as many as fit into 1 / TELLING_SHARE documents


def log_odds(df: DataFrame, views: dict[str, LogisticRegressionModel]) -> DataFrame:
    """``df`` with the log-odds of a good document by each view."""
    for name, model in views.items():
        model = model.setFeaturesCol(name).setRawPredictionCol(f"{name}_raw").setProbabilityCol("").setPredictionCol("")
        df = model.transform(df).withColumn(f"{name}_odds", vector_to_array(f"{name}_raw")[1]).drop(f"{name}_raw")
    return df


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = ROWS, rounds: int = ROUNDS) -> QualityModel | None:
    """Learns what good documents are: ``quality`` 1 and ``toxic`` 0 in ``labels``.

    ``labels`` needs ``doc_id, quality, toxic``; a row with a NULL says nothing, and a document with several rows
    is good if all of them say so. Returns None if the sample lacks good or bad documents.
    """
    good = (labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id")
            .agg(F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")).alias("label")))
    def drawn(column: str, n: int) -> Column:
        """Whether a row is among about ``rows`` of ``n``, by the hash of its id."""
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(1 << 30)) < min(1.0, rows / max(n, 1)) * (1 << 30)

    # At most about ``rows`` labels go to every task, so no text is moved to meet its label.
    taught = F.broadcast(good.where(drawn("doc_id", good.count())).select(F.col("doc_id").alias("labelled"), "label"))
    chosen = docs.join(taught, F.col("doc_id").cast("long") == F.col("labelled"), "left").where(
        F.col("label").isNotNull() | drawn("doc_id", docs.count()))
    sample = stored(with_traits(chosen, F.col("doc_id").cast("long").alias("doc_id"), F.col("label")).withColumn(
        "fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(CALIBRATION))), "quality_sample").coalesce(6)
    known = sample.where("label is not null and fold > 0")
    if known.agg(F.count_distinct("label")).first()[0] < 2:
        return None

    words = telling_words(known)
    sample = stored(with_views(sample, words), "quality_views").coalesce(6)
    known = sample.where("label is not null and fold > 0")
    fit = lambda name, taught: LogisticRegression(featuresCol=name, regParam=1e-4, maxIter=15).fit(
        taught.select(name, "label"))
    views = {name: fit(name, known) for name in VIEWS}
    sure = math.log(SURE / (1 - SURE))
    for _ in range(rounds):
        guessed = log_odds(sample.where("label is null"), views)
        by = {name: F.col(f"{name}_odds") for name in VIEWS}
        views = {name: fit(name, known.select(name, "label").union(
            guessed.where(F.abs(by[other]) >= sure).select(name, (by[other] > 0).cast("double"))))
            for name, other in (VIEWS, VIEWS[::-1])}

    held = log_odds(sample.where("label is not null and fold = 0"), views)
    if held.agg(F.count_distinct("label")).first()[0] < 2:
        return QualityModel(words, views, (1.0, 0.0, 0.0))
    both = VectorAssembler(inputCols=[f"{name}_odds" for name in VIEWS], outputCol="both").transform(held)
    mix = LogisticRegression(featuresCol="both", regParam=1e-3, maxIter=15).fit(both.select("both", "label"))
    return QualityModel(words, views, (*map(float, mix.coefficients), float(mix.intercept)))


def with_quality(docs: DataFrame, model: QualityModel | None, score: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``score``: the probability of a good document, 1 without a model.

    ``docs`` needs ``text`` and may have ``source`` and ``lang``. All its columns stay; one named like ``score``
    is replaced. NULL and empty texts are scored like any other.
    """
    if model is None:
        return docs.withColumn(score, F.lit(1.0))
    content, metadata, constant = model.weights
    odds = log_odds(with_views(with_traits(docs, F.struct("*").alias("doc")), model.words), model.views)
    value = 1 / (1 + F.exp(-(F.col("content_odds") * content + F.col("metadata_odds") * metadata + constant)))
    return odds.select(*(F.col("doc").getField(c).alias(c) for c in docs.columns if c != score), value.alias(score))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, score`` (0 to 1) and ``kept``."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = with_quality(docs, model, "score")
    return scored.select("doc_id", "score", (F.col("score") >= LEAST).alias("kept"))
