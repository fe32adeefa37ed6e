"""The loss difference against a plain Python version, and against labels that weren't used."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from relnorm.llm.target_loss import SMOOTHING, score_documents, score_texts
from tests.conftest import data_dir


def plain_loss(texts: list[str], text: str, vocabulary: set[str]) -> float:
    known = lambda t: [w if w in vocabulary else None for w in t.lower().split()]
    pairs = Counter(p for t in texts for p in zip(known(t), known(t)[1:]))
    size, total = len(vocabulary) + 1, sum(pairs.values())
    alone = lambda w: (sum(n for (_, b), n in pairs.items() if b == w) + 1) / (total + size)
    after = lambda a, w: (pairs[a, w] + SMOOTHING * alone(w)) / (sum(n for (x, _), n in pairs.items() if x == a) + SMOOTHING)
    words = known(text)
    return sum(-math.log(after(words[i - 1], w) if i else alone(w)) for i, w in enumerate(words)) / len(words)


def test_losses_equal_a_plain_version(spark):
    texts = ["The cat sat on the mat", "the dog sat on the log", "A cat and a dog", "the", "on and on and on"]
    target = ["the cat sat on the log", "the owl sat on the cat"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    vocabulary = {w for t in texts for w in t.lower().split()}
    for row in score_texts(table, spark.createDataFrame([(t,) for t in target], "text string")).collect():
        wanted, general = plain_loss(target, texts[row.doc_id], vocabulary), plain_loss(texts, texts[row.doc_id], vocabulary)
        assert (row.target_loss, row.corpus_loss, row.score) == pytest.approx((wanted, general, general - wanted), abs=1e-5)


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, None, 3), (1, None, 3), (None, "a b", 1), (2, " ", 1)], "doc_id long, text string, score int")
    rows = score_texts(table, table.limit(0)).collect()
    assert sorted(r.n_words for r in rows) == [0, 0, 0, 2] and all(r.score == 0 for r in rows if not r.n_words)
    assert score_texts(table.limit(0), table).count() == 0


def test_unseen_labels(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in score_documents(spark, folder).collect() if r.doc_id in labels and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    scores, good = np.array([r.score for r in rows]), np.array([labels[r.doc_id] == 1 for r in rows])
    ranks = scores.argsort().argsort()
    assert (ranks[good].mean() - ranks[~good].mean()) / len(rows) + 0.5 > 0.9  # area under the curve


def test_rare_words_tell_texts_apart(spark):
    common = [f"common{i}" for i in range(3000)]
    texts = [" ".join(common)] * 3 + ["quince medlar", "sorrel tansy"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(table, spark.createDataFrame([("quince medlar",)], "text string")).collect()}
    assert scores[3] > scores[4] + 0.1


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    texts = [f"w{i % 7} w{i % 5} w{i % 3} w{i}" for i in range(60)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    scores = lambda: [tuple(r) for r in score_texts(table, table.where("doc_id % 4 = 0")).orderBy("doc_id").collect()]
    whole = scores()
    monkeypatch.setattr("relnorm.llm.target_loss.BLOCK_WORDS", 20)
    assert [x for row in scores() for x in row] == pytest.approx([x for row in whole for x in row])
