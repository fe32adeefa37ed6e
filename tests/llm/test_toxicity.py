"""The toxicity model: neutral group mentions, odd rows, and accuracy on unseen labels."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from relnorm.llm.spans import text_chunks
from relnorm.llm.toxicity import learn, score_documents, score_toxicity, text_terms, texts_to_learn
from tests.conftest import data_dir


def scores(model, texts: list[str]) -> np.ndarray:
    (_, data, bounds), = text_chunks(pa.array(texts))
    return model.scores(len(texts), *text_terms(data, bounds, model.codes))


def test_swaps_keep_group_mentions_neutral(spark):
    # Sentences made up for the test: insults mostly come with one group, neutral ones with others.
    draw = random.Random(3)
    neutral = [a + b for a in ("mar", "bre", "riv", "lan", "sto", "gar") for b in ("ket", "ad", "er", "tern", "ries", "den", "ow", "ing", "elo")]
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = draw.choice(["immigrants"] * 9 + ["locals"]) if toxic else draw.choice(["locals"] * 9 + ["immigrants"] if i % 2 else ["people"])
        insult = [draw.choice(["awful", "filthy"])] if toxic and draw.random() < 0.7 else []
        rows.append((i, " ".join([group, *draw.sample(neutral, 6), *insult]), float(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label double")
    mention, other = "immigrants market bread garden", "locals market bread garden"
    gaps = []
    for penalty in (0.0, 20.0):
        got = scores(learn(table.select("doc_id", "text"), table.select("doc_id", "label"), penalty), [mention, other, "filthy immigrants"])
        gaps.append(abs(got[0] - got[1]))
        assert got[2] > 0.7
    assert gaps[1] < 0.1 < gaps[0]


def test_only_near_copies_are_learned_once(spark):
    """Texts that share the three terms with the smallest codes are merged only if they are near copies."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    (_, data, bounds), = text_chunks(pa.array(words))
    owner, codes = text_terms(data, bounds)
    first = [words[i] for i in owner[np.argsort(codes)[:3]]]
    originals = [[*first, *draw.sample(words, 80)] for _ in range(30)]
    copies = [[*text[:40], "changed", *text[41:]] for text in originals[:10]]
    texts = [" ".join(text) for text in originals + copies + originals[:5]] + ["", None, ""]
    rows = spark.createDataFrame([(text, 0.0) for text in texts], "text string, label double").repartition(4)
    assert texts_to_learn(rows).count() == 30 + 1


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (None, "a b", 0.1), (3, "", 0.2)], "doc_id long, text string, label double")
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 1), (3, 0), (9, 1)], "doc_id long, toxic int")
    rows = score_toxicity(documents, labels).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_toxicity(documents, labels.limit(0)).collect()} == {0.5}
    assert score_toxicity(documents.limit(0), labels).count() == 0


def test_accuracy_on_unseen_labels(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in score_documents(spark, folder).collect() if r.held_out and r.doc_id in labels]
    truth, guess = np.array([labels[r.doc_id] for r in rows]), np.array([r.predicted for r in rows])
    assert guess[truth == 0].mean() < 0.005 and guess[truth == 1].mean() > 0.8
