"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record frames one document's ids::

    length    8 bytes  payload size in bytes, little-endian
    checksum  4 bytes  masked CRC-32 of the 8 length bytes
    payload   n bytes  ids, little-endian, 2 or 4 bytes each
    checksum  4 bytes  masked CRC-32 of the payload

Checksums are masked (rotated, plus a constant) so that a payload which itself holds checksums stays safe.
The index is a Parquet table beside the record files with one row per record: ``doc_id, file_no, file, offset,
file_start, n_tokens, width``. A trainer shuffles the index and reads records by offset.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.chunks import ALL_SPACED, ArrayCache, Chunks, byte_slices, id_lists
from batchlens.sources.text import read_table
from batchlens.workspace import run_dir

INDEX_SCHEMA = "doc_id long, file_no int, file string, offset long, file_start long, n_tokens long, width int"
BLOCK_BYTES = 64 << 20
ENCODED_AT_ONCE = 1 << 20  # bytes of words
# A word of letters that no normalisation splits, and the punctuation after it.
MARKS = r"[!-&(-/:-@\[-`{-~]"
PLAIN = f"^ *[a-zß-öø-ÿά-ώа-џ一-鿿가-힣]+{MARKS}*$"
_code = np.arange(256, dtype=np.uint8)
ONE_SPACE = np.where(np.isin(_code, list(b"\t\n\r")), np.uint8(0x20), _code)
LOWER = np.where((_code >= ord("A")) & (_code <= ord("Z")), _code + np.uint8(32), ONE_SPACE)
LETTER, DIGIT = (np.isin(_code, list(x)) for x in (b"abcdefghijklmnopqrstuvwxyz", b"0123456789"))
MARK = (_code > 0x20) & (_code < 0x7F) & ~LETTER & ~DIGIT & (LOWER == _code)
# Also around words, numbers and marks, which are encoded apart; but an apostrophe may belong to what follows it.
WORDS = ALL_SPACED | (LETTER | DIGIT)[:, None] & MARK | (MARK & (_code != ord("'")))[:, None] & (LETTER | DIGIT) \
    | LETTER[:, None] & DIGIT | DIGIT[:, None] & LETTER


def masked(data: bytes) -> int:
    """CRC-32 of ``data``, rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join((head, struct.pack("<I", masked(head)), payload, struct.pack("<I", masked(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ValueError if a length or checksum does not hold."""
    if len(record) < 16 or struct.unpack_from("<I", record, 8)[0] != masked(record[:8]):
        raise ValueError("damaged record: its length does not match its checksum")
    size = struct.unpack_from("<Q", record)[0]
    payload = record[12:12 + size]
    if len(record) != size + 16 or struct.unpack_from("<I", record, 12 + size)[0] != masked(payload):
        raise ValueError("damaged record: its payload does not match its checksum")
    return payload


@functools.cache
def text_encoder(tokenizer_file: str, width: int) -> ArrayCache:
    """Ids of chunks by the tokenizers library, ``width`` bytes each; one per process.

    The vocabulary must drop white space, read capitals as small letters, and never join across white space or between
    words, numbers and marks, so that a text's ids are those of its chunks in turn; others are refused. Plain words are
    encoded many at a time where the vocabulary marks the last token of a word.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    kind = np.dtype(f"<u{width}")
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    last[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=kind) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(chunks: pa.StringArray) -> list[pa.Array]:
        plain = pa.compute.match_substring_regex(chunks, PLAIN).to_numpy(zero_copy_only=False) & bool(suffix)
        words, found = chunks.filter(pa.array(plain)), [np.empty(0, kind)]
        for a, b in byte_slices(words, ENCODED_AT_ONCE):
            found += ids([" ".join(words.slice(a, b - a).to_pylist())])
        of_words = np.concatenate(found)
        ends = np.flatnonzero(last[of_words]) + 1
        parts = np.cumsum(1 + pa.compute.match_substring_regex(words, MARKS + "$").to_numpy(zero_copy_only=False))
        if len(ends) != (parts[-1] if len(parts) else 0):
            raise ValueError("this vocabulary does not encode words apart from each other")
        ends = ends[parts - 1]
        others = ids(chunks.filter(pa.array(~plain)).to_pylist())
        both = pa.concat_arrays([id_lists(of_words, ends), pa.array([x.tobytes() for x in others], pa.binary())])
        return [both.take(pa.array(np.argsort(np.argsort(~plain, kind="stable"))))]

    probe = ["one", " two", ",", " (", "three", ")-", "x", " 4", "th", "_'s", ".", "5"]
    if np.concatenate(ids(probe)).tolist() != ids(["One \n TWO, (three)-x 4th_'s.5"])[0].tolist():
        raise ValueError("this vocabulary does not encode words apart from each other")
    return ArrayCache(encode)


def write_records(docs: DataFrame, tokenizer_file: str, out: str, end_id: int = 1) -> DataFrame:
    """Encodes each text, appends ``end_id`` and writes records to ``out`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL or empty text is a record of
    ``end_id`` alone. Rows that share a ``doc_id`` each get a record, in the order of their texts' hashes; rows
    with a NULL ``doc_id`` come first. An empty table writes an empty index. ``out`` must be a folder that all
    executors share. A retried task writes a new file, and only the files of tasks that ended well are in the
    index. Returns the index.
    """
    spark = docs.sparkSession
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Copies of a row get numbers of their own, so that a much repeated row spreads over partitions.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text")).withColumn("copy", F.monotonically_increasing_id())
    order = ["doc_id", "text_hash", "copy"]
    ranged = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        width = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        cache, end = text_encoder(tokenizer_file, width), end_id.to_bytes(width, "little")
        file_no = TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(out)
        path = f"{folder}/records/part-{file_no:06d}-{uuid.uuid4().hex}"
        offset = tokens = 0
        target = None
        for batch in batches:
            ids, texts, rows = batch.column(0), batch.column(1), []
            for a, b in byte_slices(texts, 8 << 20):
                # The vocabulary has lower case only, but special tokens are found as they are written.
                special = pa.compute.any(pa.compute.match_substring(texts.slice(a, b - a), "<|")).as_py()
                how = (ALL_SPACED, ONE_SPACE) if special else (WORDS, LOWER)
                chunks = Chunks(texts.slice(a, b - a), *how)
                for payload in chunks.joined(*cache.find(chunks.distinct)):
                    payload = payload.as_py()
                    record = frame(payload + end)
                    if target is None:
                        store.create_dir(f"{folder}/records", recursive=True)
                        target = store.open_output_stream(path)
                    target.write(record)
                    n = len(payload) // width + 1
                    rows.append((offset, tokens, n))
                    offset, tokens = offset + len(record), tokens + n
            at, start, n = (pa.array([r[i] for r in rows], pa.int64()) for i in range(3))
            same = len(rows)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([file_no] * same, pa.int32()), pa.array([path] * same, pa.string()), at, start, n,
                 pa.array([width] * same, pa.int32())],
                names=["doc_id", "file_no", "file", "offset", "file_start", "n_tokens", "width"])
        if target is not None:
            target.close()

    ranged.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """The records below ``out``: ``doc_id``, ``start`` (ids in all records before), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A damaged record fails the job.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{out}/index")
    # One row per file: how many ids all earlier files hold.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("held")).select(
        "file_no", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = index.join(files, "file_no").withColumn("block", F.expr(f"offset div {BLOCK_BYTES}"))
    runs = placed.repartition(parts, "file_no", "block").sortWithinPartitions("file_no", "offset").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "file", "offset", "width")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(out)
        source = path = None
        for batch in batches:
            done, size, found = 0, 0, []
            places = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4, 5)), strict=True)
            for i, (n, file, offset, width) in enumerate(places):
                if file != path:
                    source, path = store.open_input_file(file), file
                payload = unframe(source.read_at(n * width + 16, offset))
                found.append(np.frombuffer(payload, dtype=f"<u{width}").astype("<u4").tobytes())
                size += len(found[-1])
                if size > BLOCK_BYTES // 4 or i == batch.num_rows - 1:
                    head = batch.slice(done, len(found))
                    yield pa.RecordBatch.from_arrays([*head.columns[:3], pa.array(found, pa.binary())],
                                                     names=["doc_id", "start", "n_tokens", "ids"])
                    done, size, found = i + 1, 0, []

    return runs.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes every document as a token record, reads the files back and returns a digest of each record.

    Columns: ``doc_id``, ``start``, ``n_tokens`` (with the end id) and ``ids_crc32``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    out = run_dir(spark, "token_records")
    write_records(read_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json", as_uri(out))
    return read_records(spark, as_uri(out)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def as_uri(path: str) -> str:
    """``path`` with a scheme, as Arrow's file systems ask for."""
    return path if "://" in path else "file://" + path.removeprefix("file:")
