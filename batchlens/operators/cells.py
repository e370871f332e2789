"""Wide-column cell tables as plain DataFrames and catalog tables.

A cell table has the columns ``row_key binary, family string, qualifier string, value binary`` and is
unique on the first three. Families are fixed when a table is created (kept in its table properties);
any qualifier may be written. Upserts, lookups and scans are DataFrame transforms, so every step keeps
Spark's pushdown, partial aggregation and spill handling; tables are ordinary Parquet tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.binary import decode_utf8, encode_utf8
from batchlens.functions.text import col_of
from batchlens.workspace import sql_string

CELL_COLUMNS = ("row_key", "family", "qualifier", "value")
CELL_KEY = ("row_key", "family", "qualifier")


def rows_to_cells(df: DataFrame, key: Column, families: Mapping[str, Sequence[str]],
                  value_of=encode_utf8) -> DataFrame:
    """One cell per mapped column: ``families`` maps a family to the columns stored in it.

    Values are encoded with ``value_of`` (UTF-8 text bytes by default). A SQL NULL gives no cell.
    """
    entries = [F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), value_of(F.col(q)).alias("value"))
               for fam, quals in families.items() for q in quals]
    cells = df.select(key.alias("row_key"), F.inline(F.array(*entries)))
    return cells.where(F.col("value").isNotNull())


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per cell key; identical copies collapse, and a conflicting key keeps its greatest value."""
    return cells.groupBy(*CELL_KEY).agg(F.max("value").alias("value"))


def rejected_puts(updates: DataFrame) -> DataFrame:
    """Puts that change nothing because their value is NULL."""
    return updates.where(F.col("value").isNull())


def latest_puts(updates: DataFrame, order_by: Sequence[str] = ("put_ts", "put_id")) -> DataFrame:
    """The winning value per cell of a batch of puts: the latest valid put by ``order_by``.

    ``max_by`` aggregates partially, so many puts to one hot cell collapse inside each task.
    """
    valid = updates.where(F.col("value").isNotNull())
    return valid.groupBy(*CELL_KEY).agg(F.max_by("value", F.struct(*order_by)).alias("value"))


def put_cells(current: DataFrame, updates: DataFrame, order_by: Sequence[str] = ("put_ts", "put_id")) -> DataFrame:
    """Inserts or replaces cells; the row's other cells survive.

    Per cell the latest valid put by ``order_by`` wins, else the current value stays. Only the puts are
    aggregated: the current table keeps every cell no put touches through an anti-join on the cell key,
    which Spark runs as a broadcast (the current table does not move) whenever the batch of puts is
    small, and the winning puts are added. Idempotent: applying the same puts again gives the same
    table.
    """
    winners = latest_puts(updates, order_by)
    untouched = current.select(*CELL_COLUMNS).join(winners.select(*CELL_KEY), list(CELL_KEY), "left_anti")
    return untouched.unionByName(winners.select(*CELL_COLUMNS))


def get_cells(cells: DataFrame, family: str, qualifier: str, keys: DataFrame | None = None,
              key_col: str = "row_key") -> DataFrame:
    """``row_key, value`` of one column for the given rows (all rows without ``keys``).

    The family and qualifier tests push down to the scan; the key list is a semi-join, so repeated keys
    never duplicate cells and missing cells give no rows.
    """
    picked = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select("row_key", "value")
    if keys is None:
        return picked
    wanted = keys.select(F.col(key_col).alias("_k"))
    return picked.join(wanted, picked["row_key"] == wanted["_k"], "left_semi")


def scan_cells(cells: DataFrame, as_rows: bool = True) -> DataFrame:
    """Every cell decoded as text; with ``as_rows`` one row per key with a ``family:qualifier`` map.

    A row's cells are few (one per column), so each map is small; entries are sorted by name.
    """
    named = cells.select("row_key", F.concat_ws(":", "family", "qualifier").alias("name"),
                         decode_utf8("value").alias("text"))
    if not as_rows:
        return named.orderBy("row_key", "name")
    return named.groupBy("row_key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("name", "text")))).alias("cells"))


def cells_to_columns(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """``row_key`` plus one text column per qualifier of ``family`` (a pivot by conditional max)."""
    fam = cells.where(F.col("family") == family)
    return fam.groupBy("row_key").agg(*[
        F.max(F.when(F.col("qualifier") == q, decode_utf8("value"))).alias(q) for q in qualifiers])


def headcount_by_cell(cells: DataFrame, family: str, qualifier: str, out: str = "value") -> DataFrame:
    """``out, n``: distinct row keys per decoded value of one column (e.g. employees per department).

    A cell table is unique on (row key, family, qualifier), so within one column every row key occurs
    once and a plain count - one shuffle of partial counts - is the distinct count.
    """
    picked = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return picked.groupBy(decode_utf8("value").alias(out)).agg(F.count(F.lit(1)).alias("n"))


def sorted_cells(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cells range-partitioned by row key and sorted by (row key, family, qualifier) within each part.

    Binary row keys compare as unsigned bytes, so the files come out in key order.
    """
    ranged = cells.repartitionByRange(partitions, "row_key") if partitions else cells.repartitionByRange("row_key")
    return ranged.sortWithinPartitions(*CELL_KEY)


def write_sorted_cells(cells: DataFrame, out: str, partitions: int | None = None,
                       mode: str = "errorifexists") -> str:
    """Writes existing cells as Parquet files sorted by cell key; returns ``out``."""
    sorted_cells(cells, partitions).select(*CELL_COLUMNS).write.mode(mode).parquet(out)
    return out


def bulk_load(rows: DataFrame, key: Column, families: Mapping[str, Sequence[str]], out: str,
              partitions: int | None = None, value_of=encode_utf8, mode: str = "errorifexists") -> str:
    """Loads rows as cell files sorted by (row key, family, qualifier); returns ``out``.

    Rows are range-partitioned on the key once; each key keeps one row (identical copies collapse, and
    rows that disagree keep the greatest), which the aggregation does without another shuffle because
    the range layout already clusters keys. Rows are then sorted by key inside each partition and
    expanded into cells in (family, qualifier) order, so the cells come out sorted without sorting the
    five-times larger cell set. Only the rows - not the cells - cross the network.
    """
    ordered = {fam: sorted(quals) for fam, quals in sorted(families.items())}
    fields = [q for quals in ordered.values() for q in quals]
    keyed = rows.select(key.alias("row_key"), *fields)
    # Without an explicit count, adaptive execution sizes the ranges from the data.
    keyed = keyed.repartitionByRange(partitions, "row_key") if partitions else keyed.repartitionByRange("row_key")
    one_per_key = (keyed.groupBy("row_key").agg(F.max(F.struct(*fields)).alias("_r"))
                   .select("row_key", *[F.col(f"_r.{q}").alias(q) for q in fields]))
    cells = rows_to_cells(one_per_key.sortWithinPartitions("row_key"), F.col("row_key"), ordered, value_of)
    cells.select(*CELL_COLUMNS).write.mode(mode).parquet(out)
    return out


def create_cell_table(spark: SparkSession, name: str, families: Sequence[str], location: str,
                      namespace: str | None = None) -> str:
    """Creates ``[namespace.]name`` if missing, with its families; returns the qualified name.

    Creating an existing namespace or table changes nothing.
    """
    if not families:
        raise ValueError("a cell table needs at least one family")
    full = f"{namespace}.{name}" if namespace else name
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    fams = ",".join(families)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} (row_key BINARY, family STRING, qualifier STRING, value BINARY) "
              f"USING parquet LOCATION {sql_string(location)} TBLPROPERTIES ('cell.families' = {sql_string(fams)})")
    return full


def cell_table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def cell_table_families(spark: SparkSession, name: str) -> list[str]:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return [f for f in props.get("cell.families", "").split(",") if f]


def save_cells(spark: SparkSession, cells: DataFrame, name: str, overwrite: bool = False) -> None:
    """Appends (or with ``overwrite`` replaces) cells in a cell table; unknown families fail the job."""
    families = cell_table_families(spark, name)
    checked = cells.select(
        "row_key",
        F.when(~F.col("family").isin(*families),
               F.raise_error(F.concat(F.lit(f"family not in table {name}: "), F.col("family"))))
        .otherwise(F.col("family")).alias("family"),
        "qualifier", "value")
    checked.write.insertInto(name, overwrite=overwrite)


def drop_cell_table(spark: SparkSession, name: str) -> None:
    """Drops the table if it exists; a missing table changes nothing."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass
class CellTable:
    """A named cell table in the catalog, with its families fixed at creation."""

    spark: SparkSession
    name: str
    families: Sequence[str]
    location: str
    namespace: str | None = None

    @property
    def qualified(self) -> str:
        return f"{self.namespace}.{self.name}" if self.namespace else self.name

    def create(self) -> CellTable:
        """Creates the table (and namespace) if missing; an existing one is left as it is."""
        create_cell_table(self.spark, self.name, self.families, self.location, self.namespace)
        return self

    def exists(self) -> bool:
        return cell_table_exists(self.spark, self.qualified)

    def save(self, cells: DataFrame, overwrite: bool = False) -> None:
        save_cells(self.spark, cells, self.qualified, overwrite)

    def read(self) -> DataFrame:
        return self.spark.table(self.qualified)

    def drop(self) -> None:
        drop_cell_table(self.spark, self.qualified)


def text_cells(df: DataFrame, key_text: str | Column, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Cells of text columns under a UTF-8 text row key in one family."""
    return rows_to_cells(df, encode_utf8(col_of(key_text)), {family: list(qualifiers)})
