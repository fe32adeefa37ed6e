"""Byte-level BPE against the public library, on made-up texts and on documents."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from relnorm.llm.byte_pairs import RANK_FILE, BytePairCoder, encode_documents, encode_texts
from relnorm.llm.spans import text_chunks
from tests.conftest import data_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "b", "é", " ", "  ", "\n", "'s", "'re", "'ll", "'v", "1", "٣", "你好", "🙂", "́", "the", "!!", " ' ",
         "\t", " ", "'", "T", "\x85", "　", "\x1c", "don't", "l", "e"]


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def public(rank_file) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def coder(rank_file) -> BytePairCoder:
    with open(rank_file, "rb") as lines:
        return BytePairCoder(lines)


def test_ids_match_the_public_library_and_decode_exactly(coder, public):
    draw = random.Random(3)
    texts = ["", None, "x" * 3000] + ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(8000)]
    row = 0
    for first, data, bounds in text_chunks(pa.array(texts, pa.string())):
        assert first == row
        ids, between = coder.encode(data, bounds)
        decoded, edges = coder.decode(ids, between)
        for i in range(len(bounds) - 1):
            text = texts[row] or ""
            assert ids[between[i] : between[i + 1]].tolist() == public.encode_ordinary(text), repr(text)
            assert decoded[edges[i] : edges[i + 1]].tobytes() == text.encode()
            row += 1
    assert row == len(texts)


def test_perfect_hash_is_one_to_one(coder):
    slots = coder.whole.slots(coder.slot_code)
    assert np.array_equal(np.sort(slots), np.arange(len(coder.ranks)))


def test_odd_rows(spark, rank_file):
    rows = [(1, None, "x"), (1, None, "x"), (None, "it's", "y"), (2, "", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(encode_texts(table, rank_file).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    nothing = hashlib.sha256(b"").hexdigest()
    assert [(r.doc_id, r.n_tokens, r.decoded_sha256 == nothing) for r in got] == [(1, 0, True), (1, 0, True), (2, 0, True), (None, 2, False)]
    assert encode_texts(table.limit(0), rank_file).count() == 0


def test_documents_round_trip(spark, public):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = encode_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = np.array(public.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
