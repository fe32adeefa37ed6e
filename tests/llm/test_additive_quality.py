"""The quality model: features, parts of the fit, and accuracy on unseen labels."""

from __future__ import annotations

import numpy as np

from relnorm.llm.additive_quality import fit, score_documents, score_quality
from tests.conftest import data_dir


def test_pairs_learn_what_single_features_cannot():
    draw = np.random.default_rng(1)
    x = draw.random((4000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x, y)
    assert (0, 1) in model.pairs
    assert np.mean((model.scores(x) > 0.5) == y) > 0.9


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (None, "a b", 0.1), (3, "", 0.2)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 1), (3, 0), (9, 1)], "doc_id long, quality int")
    rows = score_quality(documents, labels).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id}) == 1
    assert {r.score for r in score_quality(documents, labels.limit(0)).collect()} == {0.5}
    assert score_quality(documents.limit(0), labels).count() == 0


def test_accuracy_on_unseen_labels(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in score_documents(spark, folder).collect() if r.held_out and r.doc_id in labels]
    truth, guess = np.array([labels[r.doc_id] for r in rows]), np.array([r.predicted for r in rows])
    good, bad = guess[truth == 1].mean(), 1 - guess[truth == 0].mean()
    assert good > 0.98 and bad > 0.9
