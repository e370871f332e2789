"""Framed token records: exact round trips, order, damage, and the odd rows."""

import functools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from batchlens.llm.chunks import SPACED, ArrayCache, Chunks
from batchlens.llm.records import LOWER, WORDS, as_uri, frame, read_records, text_encoder, unframe, write_records

WORD_FILE = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@functools.cache
def library():
    return Tokenizer.from_file(WORD_FILE)


def expected_ids(texts):
    tokenizer = library()
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_frame_round_trip_and_damage():
    record = frame(b"some payload")
    assert unframe(record) == b"some payload"
    assert unframe(frame(b"")) == b""
    for i in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])
    with pytest.raises(ValueError):
        unframe(record[:-1])


texts = st.text(st.one_of(st.sampled_from(" \n\tabIZ.,'(_)-9İक़é\u0301\u0307"), st.characters(exclude_categories=["Cs"])),
                max_size=40)


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, min_size=1, max_size=5))
def test_chunks_join_to_the_ids_of_whole_texts(found):
    found = ["İ. Hakkı", "क़. x", *found]
    for breaks in (SPACED, WORDS):
        chunks = Chunks(pa.array(found), breaks, read_as=LOWER)
        got = chunks.joined(*text_encoder(WORD_FILE, 4).find(chunks.distinct)).to_pylist()
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == [x[:-1] for x in expected_ids(found)]


def test_words_share_one_encoding_whatever_marks_surround_them():
    chunks = Chunks(pa.array(["Some word (word) word, word. word-word, it's"]), WORDS, LOWER)
    assert sorted(chunks.distinct.to_pylist()) == [" (", " it", " word", "'s", ")", ",", "-", ".", "some", "word"]


def test_chunks_beyond_the_limit_are_encoded_again():
    asked = []
    cache = ArrayCache(lambda chunks: [asked.append(chunks.to_pylist()) or pa.compute.binary_length(chunks)], limit=3)
    for chunks in (["a", "bb"], ["bb", "ccc", "dddd"], ["a", "ccc"], ["dddd", "ccc"], ["a", "bb", "ccc", "dddd"]):
        assert cache.find(pa.array(chunks))[0].to_pylist() == [len(c) for c in chunks]
    assert asked == [[], ["a", "bb"], ["ccc", "dddd"], ["a"], ["dddd"], ["bb"]]


def test_refuses_a_vocabulary_that_keeps_spaces():
    with pytest.raises(ValueError, match="apart"):
        text_encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", 4)


def test_texts_round_trip_in_ascending_order(spark, tmp_dir):
    texts = ["It's A  test,\n\nof 12 Words!", None, "", "ééń naïve\t<|endoftext|> x<|endoftext|>y", "a\x1cb   c",
             "long words " * 20_000, "same", "same", "ab" * 5000]
    rows = [(90 - 10 * i, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, offset int").repartition(4)
    write_records(docs, WORD_FILE, as_uri(tmp_dir) + "/out")
    got = read_records(spark, as_uri(tmp_dir) + "/out").orderBy("doc_id").collect()
    want = expected_ids(texts[::-1])
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want
    assert [r.n_tokens for r in got] == [len(x) for x in want]
    assert [r.start for r in got] == [sum(map(len, want[:i])) for i in range(len(want))]


def test_repeated_ids_and_empty_table(spark, tmp_dir):
    docs = spark.createDataFrame([(7, "b"), (7, "a"), (7, "a"), (None, "c")], "doc_id long, text string")
    write_records(docs, WORD_FILE, as_uri(tmp_dir) + "/some")
    got = read_records(spark, as_uri(tmp_dir) + "/some").collect()
    assert sorted(r.start for r in got) == [0, 2, 4, 6]
    assert [r.doc_id for r in got].count(7) == 3
    write_records(docs.limit(0), WORD_FILE, as_uri(tmp_dir) + "/none")
    assert read_records(spark, as_uri(tmp_dir) + "/none").count() == 0


def test_job_digest_equals_the_library(spark, data_root):
    from batchlens.llm.records import token_records

    folder = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    start = 0
    got = {r.doc_id: r for r in token_records(spark, folder).collect()}
    assert got.keys() == docs.keys()
    for doc_id, ids in zip(sorted(docs), expected_ids([docs[i] for i in sorted(docs)])):
        r = got[doc_id]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.asarray(ids, "<u4").tobytes())
        start += len(ids)
