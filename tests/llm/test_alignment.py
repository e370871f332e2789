"""Alignment figures equal those counted link by link on whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from batchlens.llm import alignment as module
from batchlens.llm.alignment import align_tokenizers, byte_level, token_pair, tokenizer_alignment
from batchlens.llm.pair_hash import PairHash, build, bucket_of

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
FIGURES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def by_hand(texts):
    """The figures of (doc_id, text) rows, from whole texts and all pairs of tokens."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    code = byte_level()
    rows = []
    for doc_id, text in texts:
        if not text:
            rows.append((doc_id, [], [], [], []))
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(code[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append((doc_id, [], [], [], []))
            continue
        spans = [np.cumsum([0, *map(len, x)]).tolist() for x in (bytes_a, bytes_b)]
        links, j = [], 0
        for i in range(len(ids_a)):
            while spans[1][j + 1] <= spans[0][i]:
                j += 1
            k = j
            while k < len(ids_b) and spans[1][k] < spans[0][i + 1]:
                links.append((ids_a[i], ids_b[k]))
                k += 1
        common = sorted(set(spans[0]) & set(spans[1]))
        groups = [",".join(str(x) for x, e in zip(ids_a, spans[0][1:]) if s < e <= t) + "|" +
                  ",".join(str(x) for x, e in zip(ids_b, spans[1][1:]) if s < e <= t)
                  for s, t in zip(common, common[1:])] if len(ids_a) < 3000 else None
        rows.append((doc_id, ids_a, ids_b, groups, links))
    counts = Counter(x for r in rows for x in r[4])
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return sorted((i, len(x), len(y), None if g is None else len(g), len(links), sum(counts[p] == best[p[1]] for p in links),
                   sum(counts[p] for p in links),
                   None if g is None else hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
                  for i, x, y, g, links in rows)


def same(got, expected):
    assert len(got) == len(expected)
    for one, other in zip(got, expected):
        assert tuple(a for a, b in zip(one, other) if b is not None) == tuple(b for b in other if b is not None)


# Made-up texts with odd spaces, marks and scripts.
ODD = ["", None, " ", "  ", "a ", " a", "a  b\n\n c \n", "line\n  next\t tab   nbsp　wide", "naïve über 漢字かな \U0001f600!",
       "lower ▁ one eighth block", "<|endoftext|> <s> </s> <unk>", "don't we'll I'M 12345 3.14", "é ́ combining",
       "a\x00b \x1f \x85 c", "x" * 3000 + " y" * 50, "same words here", "same words here", "͸ unassigned �"]


@pytest.mark.parametrize("at_once", [1 << 22, 40])
def test_equals_links_counted_one_by_one(spark, monkeypatch, at_once):
    monkeypatch.setattr(module, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(module, "BLOCK", 64)
    monkeypatch.setattr(module, "FAN", 2)
    rows = [(i, t, "x") for i, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, "doc_id long, text string, a string").repartition(5)
    got = align_tokenizers(df, *FILES).select(FIGURES).collect()
    same(sorted(map(tuple, got)), by_hand([r[:2] for r in rows]))


def test_only_chunks_that_end_in_space_are_encoded_alone(monkeypatch):
    pair, asked = token_pair(*FILES), []
    chunks = [" some", " words,", " at the end ", "  here.", " naïve", " 12"]
    each = pair.encode_each(chunks)
    alone = pair.encode_each
    monkeypatch.setattr(pair, "encode_each", lambda found: asked.append(found) or alone(found))
    assert list(zip(*(x.to_pylist() for x in pair.encode(pa.array(chunks))))) == each
    assert asked == [[" at the end "]]


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []


def test_job_equals_links_counted_one_by_one(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    got = tokenizer_alignment(spark, f"{data_root}/sf0.001")
    assert got.columns == FIGURES
    same(sorted(map(tuple, got.collect())), by_hand(docs))


def test_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-1 << 63, 1 << 63, 20_000))
    bucket = bucket_of(keys)
    numbering = PairHash(10, [build(keys[bucket == i]) for i in range(10, 60)])
    own = keys[numbering.held(keys)]
    assert len(own) == ((bucket >= 10) & (bucket < 60)).sum()
    assert sorted(numbering.numbers(own)) == list(range(len(own)))
    with pytest.raises(KeyError):
        numbering.numbers((own + 1)[numbering.held(own + 1)])
