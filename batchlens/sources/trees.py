"""Directory trees of real files: written from lines, and listed completely.

Both go through Arrow's file systems inside Spark tasks, so they reach local and shared folders, HDFS and object stores
alike. One task writes a file from start to end, as a stream; many files are written at once.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import col_of
from batchlens.sources.text import read_tree
from batchlens.workspace import shared_root

# One folder of a tree: its files with their sizes, and its subfolders to list next.
LISTING = "path string, length long, modified timestamp, is_dir boolean"


def as_uri(path: str) -> str:
    """``path`` with a scheme, as Arrow's file systems ask for."""
    return path if "://" in path else "file://" + path.removeprefix("file:")


def disk_name(path: str) -> str:
    """``path`` with every part written so that Spark's readers take it: they skip names that start with _ or a dot."""
    parts = [quote(p, safe="").replace("~", "%7E") for p in path.split("/")]
    return "/".join(f"%{ord(p[0]):02X}{p[1:]}" if p[:1] in ("_", ".") else p for p in parts)


def write_tree(lines: DataFrame, root: str, file, order_by: list[str], value: str = "value", gzip=None,
               plain_names: bool = True) -> str:
    """Writes ``value`` of each row as a line of the text file named by ``file``, at that path below ``root``.

    A file's lines go by ``order_by``, each followed by a line feed; a NULL is no line but makes the file. ``gzip``, a condition on the file, compresses
    it; files named ``.gz`` always are. Without ``plain_names``, names are escaped, and ``~.gz`` marks other compressed
    files, so that :func:`read_written_tree` takes every file. A task that is repeated replaces the file it wrote before.
    Returns ``root``.
    """
    target = as_uri(root).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(target)
        now = stream = attempt = final = None

        def close() -> None:
            stream.close()
            store.create_dir(posixpath.dirname(final), recursive=True)
            store.move(attempt, final)

        for batch in batches:
            for name, packed, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != now:
                    if stream is not None:
                        close()
                    now = name
                    # Unfinished files lie beside the tree, so that it never holds any.
                    store.create_dir(f"{base}.unfinished", recursive=True)
                    attempt = f"{base}.unfinished/{uuid.uuid4().hex}"
                    shown = name if plain_names else disk_name(name)
                    final = f"{base}/{shown}" + ("~.gz" if packed and not name.endswith(".gz") else "")
                    stream = store.open_output_stream(attempt, compression="gzip" if packed else None)
                if text is not None:
                    stream.write(text.encode() + b"\n")
        if stream is not None:
            close()
        yield from ()

    packed = col_of(file).endswith(".gz") | F.coalesce(F.lit(False) if gzip is None else gzip, F.lit(False))
    rows = lines.select(col_of(file).alias("_file"), packed.alias("_gzip"), F.col(value).alias("_value"),
                        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(order_by)])
    laid = rows.repartition("_file").sortWithinPartitions("_file", *[f"_by{i}" for i in range(len(order_by))])
    laid.select("_file", "_gzip", "_value").mapInArrow(write, "done int").write.format("noop").mode("overwrite").save()
    return root


def read_written_tree(spark: SparkSession, root: str) -> DataFrame:
    """``value, src_file`` of every line below ``root``, with the names that :func:`write_tree` was given."""
    above = "/" + "/".join(root.rstrip("/").rsplit("/", 2)[1:]) + "/"
    # A file's address is escaped once more than its name.
    name = F.substring_index(F.url_decode("src_file"), above, -1)
    return read_tree(spark, root, with_file=True).select(
        "value", F.url_decode(F.regexp_replace(name, r"~\.gz\z", "")).alias("src_file"))


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, modified`` of every file at any depth below ``root``, ``path`` relative to it.

    Empty files and names that start with ``_`` or a dot are listed like any other; folders give no row, nor do the
    ``.name.crc`` files that Hadoop's local file system adds beside ``name``. The folders of one level are spread over
    tasks, so a tree takes as many passes as it has levels. A missing ``root`` fails the job.
    """
    target = as_uri(root).rstrip("/")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(target)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                names = {x.base_name for x in found}
                found = [x for x in found if not (x.base_name.startswith(".") and x.base_name.endswith(".crc")
                                                  and x.base_name[1:-4] in names)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{x.base_name}".lstrip("/") for x in found], pa.string()),
                     pa.array([None if x.type == fs.FileType.Directory else x.size for x in found], pa.int64()),
                     pa.array([x.mtime for x in found], pa.timestamp("us", "UTC")),
                     pa.array([x.type == fs.FileType.Directory for x in found], pa.bool_())],
                    names=["path", "length", "modified", "is_dir"])

    shared_root(spark)
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while True:
        level = folders.repartition("path").mapInArrow(scan, LISTING).checkpoint(eager=True)
        own = level.where("not is_dir").select("path", "length", "modified")
        files = own if files is None else files.union(own)
        folders = level.where("is_dir").select("path")
        if folders.isEmpty():
            return files
