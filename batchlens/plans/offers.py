"""Jobs over priced offers (``offers``: offer_id, id, thing, price)."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.extend import map_partitions
from batchlens.operators.positional import with_index, zip_rows
from batchlens.operators.ranking import position_in_group, secondary_sort, top_n, top_n_distinct, top_n_per_group
from batchlens.operators.relational import filter_rows
from batchlens.plans.common import materialise, read_table, run_dir
from batchlens.sources.sinks import write_formatted

# Text line written for each kept offer by the grouped top-n job.
OFFER_LABEL = "Offer{id=%d, rank=%d, offer_id=%d, thing='%s', price=%s}"


def _price_order() -> list:
    """Price descending with NULL last, then offer_id ascending."""
    return [F.desc_nulls_last("price"), F.asc("offer_id")]


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offers")


def grouped_top_offers(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The two dearest priced offers of each id (ties cut by offer_id), also written as labelled lines."""
    out = run_dir(spark, "grouped_top_offers")
    priced = _offers(spark, data_dir).where(F.col("price").isNotNull())
    top = materialise(top_n_per_group(priced, ["id"], [F.desc("price"), F.asc("offer_id")], n)
                      .select("id", "rank", "offer_id", "thing", "price"))
    write_formatted(top, OFFER_LABEL, ["id", "rank", "offer_id", "thing", F.col("price").cast("string")],
                    f"{out}/top", sort_by=["id", "rank"])
    return top


def top_distinct_prices(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """``rank, price, offer_id, thing``: one offer (greatest thing, then offer_id) per top distinct price."""
    return top_n_distinct(_offers(spark, data_dir), "price", ["thing", "offer_id"], n).select(
        "rank", "price", "offer_id", "thing")


def top_offers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """``rank, offer_id, thing, price``: the three dearest offers, equal prices on separate ranks."""
    priced = _offers(spark, data_dir).where(F.col("price").isNotNull())
    return top_n(priced, [F.desc("price"), F.desc("thing"), F.asc("offer_id")], n).select(
        "rank", "offer_id", "thing", "price")


def offers_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, pos, offer_id, price`` written as files clustered by id, price descending within each."""
    out = run_dir(spark, "offers_secondary_sort")
    clustered = secondary_sort(_offers(spark, data_dir), ["id"], _price_order())
    ranked = position_in_group(clustered, ["id"], _price_order()).select("id", "pos", "offer_id", "price")
    ranked.write.parquet(f"{out}/sorted")
    return spark.read.parquet(f"{out}/sorted")


def sorted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pos, offer_id, price`` in (price descending, NULL last, offer_id) order, written so that the
    files in name order hold the rows in that order."""
    out = run_dir(spark, "sorted_offers")
    offers = _offers(spark, data_dir).select("offer_id", "price")
    indexed = with_index(offers, _price_order(), "idx")
    ordered = indexed.select((F.col("idx") + 1).alias("pos"), "offer_id", "price").sortWithinPartitions("pos")
    ordered.write.parquet(f"{out}/sorted")
    return spark.read.parquet(f"{out}/sorted")


def filtered_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers of even ids priced above 100, by chained filters."""
    return filter_rows(_offers(spark, data_dir), F.col("id") % 2 == 0, F.col("price") > 100)


def offer_counts_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, n, priced, total, mean`` of the offers of each id; NULL prices count in ``n`` only."""
    return (_offers(spark, data_dir).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"), F.count("price").alias("priced"),
                 F.sum("price").alias("total"))
            .withColumn("mean", F.when(F.col("priced") > 0, F.col("total") / F.col("priced"))))


def _factor() -> pa.Scalar:
    """Per-task setup: the multiplier, built once per task rather than once per batch."""
    return pa.scalar(2.0, pa.float64())


def _double_prices(batch: pa.RecordBatch, factor: pa.Scalar) -> pa.RecordBatch:
    price2 = pc.multiply(batch.column("price"), factor)
    return pa.RecordBatch.from_arrays([batch.column("offer_id"), price2], names=["offer_id", "price2"])


def _release(_factor: pa.Scalar) -> None:
    """Per-task cleanup; the multiplier holds no resources, so there is nothing to close."""


def per_task_price_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """``offer_id, price2``: price times 2, computed batch by batch in each task's Arrow transform."""
    offers = _offers(spark, data_dir).select("offer_id", "price")
    return map_partitions(offers, _double_prices, "offer_id bigint, price2 double",
                          setup=_factor, cleanup=_release)


def zip_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``idx, left_offer_id, right_offer_id``: offers by id zipped with offers by price."""
    offers = _offers(spark, data_dir)
    left = offers.select(F.col("offer_id").alias("left_offer_id"))
    right = offers.select(F.col("offer_id").alias("right_offer_id"), F.col("price").alias("right_price"))
    zipped = zip_rows(left, right, ["left_offer_id"],
                      [F.desc_nulls_last("right_price"), F.asc("right_offer_id")])
    return zipped.select("idx", "left_offer_id", "right_offer_id")
