"""Packing: every id in exactly one piece, all limits kept, hardly any padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from relnorm.llm.packing import TOKENIZER_FILE, Limits, Packer, pack_documents, pack_texts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(path) -> Tokenizer:
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


@pytest.mark.parametrize("limits", [Limits(), Limits(256, 4, 100), Limits(64, 200, 64)])
def test_limits_hold_and_nothing_is_lost(limits):
    draw = np.random.default_rng(4)
    lengths = draw.choice([1, 2, 3, 50, 300, 5000], 3000)
    trained = draw.random(3000) < 0.6
    packer, placed = Packer(limits), []
    for part in np.array_split(np.arange(3000), 7):
        packer.add(part, lengths[part], trained[part])
        placed += packer.pack(keep=200)
    placed += packer.pack()
    sequences, texts = defaultdict(list), defaultdict(list)
    for text, start, length, sequence, offset in placed:
        sequences[sequence].append((offset, length, length * trained[text]))
        texts[text].append((start, length))
    for text, pieces in texts.items():
        at = 0
        for start, length in sorted(pieces):
            assert start == at and length > 0
            at += length
        assert at == lengths[text]
    assert len(texts) == 3000
    for pieces in sequences.values():
        total = sum(p[1] for p in pieces)
        assert len(pieces) <= limits.segments and sum(p[2] for p in pieces) <= limits.loss_tokens
        assert total == limits.tokens or total & (total - 1) == 0
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces[:-1]]).tolist()


def check_pieces(rows, texts: dict, tokenizer) -> None:
    pieces, ends = defaultdict(list), defaultdict(int)
    for row in rows:
        pieces[row.doc_id].append(row)
        ends[row.sequence_id] += row.length
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : at].tobytes())
        assert at == len(ids)
    assert all(n <= 4096 for n in ends.values())


def test_odd_texts(spark, path, tokenizer):
    # Made-up texts: white space of many kinds, combining marks, contractions, a special token's name.
    parts = ["a", "The", " ", "\n", "\x85", "　", "é", "́", "'s", "don't", "İ", "ΟΣ", "12", "!?", "🙂", "<|endoftext|>", "\x1c", "한", "ᅡ"]
    draw = random.Random(2)
    texts = dict(enumerate([None, "", " \n"] + ["".join(draw.choices(parts, k=draw.randint(1, 20))) for _ in range(2000)]))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check_pieces(pack_texts(table, path).collect(), texts, tokenizer)
    assert pack_texts(table.limit(0), path).count() == 0
    twice = spark.createDataFrame([(None, "x", None, 1), (None, "x", True, 1)], "doc_id long, text string, said boolean, length int")
    assert sorted(r.ids[0] for r in pack_texts(twice, path, trained="said").where("start = 0").collect())


def test_documents(spark, tokenizer):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    check_pieces(pack_documents(spark, folder).collect(), texts, tokenizer)
