"""Merge-type encoding equals the sentencepiece library on whole texts, and decodes back."""

import hashlib
import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from batchlens.llm.pieces import SPACE, MergeVocabulary, encode_pieces, encode_texts, piece_digests, piece_encoder

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
LIBRARY = SentencePieceProcessor(model_file=MODEL)

texts = st.text(st.one_of(st.sampled_from(" \n\tabcdeorst.,(){}\r"), st.characters(exclude_categories=["Cs"])), max_size=60)


@settings(max_examples=300, deadline=None)
@given(st.lists(texts, min_size=1, max_size=5))
def test_chunks_join_to_the_ids_of_whole_texts(found):
    cache, _ = piece_encoder(MODEL)
    texts = pa.array([" " + t.replace(SPACE, " ") if t else "" for t in found])
    got = [np.frombuffer(x, "<u4").tolist() for x in encode_texts(cache, texts).to_pylist()]
    assert got == LIBRARY.encode(found)


def test_short_chunks_merge_together():
    vocabulary = MergeVocabulary(MODEL)
    chunks = [" the", "      deeply", " antidisestablishmentarian", "   ", " f(x)[i]", " aaaaaaa", " a", " ", " naïve"]
    alone = [np.array(vocabulary.merge(c.replace(" ", SPACE)), "<u4").tobytes() for c in chunks]
    vocabulary.merge = None  # one at a time would take too long for the words of a corpus
    assert vocabulary.encode(pa.array(chunks))[0].to_pylist() == alone


def test_rows_keep_their_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "  two  spaces  ", "x"), (3, "naïve ▁ über 漢字 \U0001f600", "x"),
            (4, "a" * 30_000 + " b" * 30_000, "x")]
    got = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"), MODEL).collect()
    assert len(got) == len(rows)
    for r, (doc_id, text, _) in zip(got, rows):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.doc_id, ids) == (doc_id, [1, *LIBRARY.encode(text or ""), 2])
        assert r.decoded == LIBRARY.decode(ids)


def test_job_digest_equals_the_library(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.doc_id: r for r in piece_digests(spark, folder).collect()}
    for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = LIBRARY.encode(doc.text or "", add_bos=True, add_eos=True)
        r = got.pop(doc.doc_id)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest()
    assert not got
