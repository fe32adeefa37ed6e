"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and a lookup table gives the bin's part of the score.
Boosting visits the features in turn, again and again, and each time adds a shallow tree on
that one feature to its table. Afterwards the pairs of features that explain most of what is
left get tables of their own in the same way. Scoring adds up the bins' values, so every part of
a score can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.labelled import MOST_ROWS, fold, training_rows
from relnorm.llm.spans import lower_ascii, mixed, span_hashes, text_chunks, word_spans
from relnorm.session import materialize

FEATURES = (
    "words", "word_length", "symbols", "separators", "exclamations", "capitals", "digits",
    "distinct_words", "repeated_neighbours", "repeated_passages", "line_words", "ending_marks",
)
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3


def _kind(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SYMBOLS, _SEPARATORS, _SHOUTS = _kind("#*$%&<>@^~=_\\{}"), _kind("|"), _kind("!?")
_CAPITALS, _DIGITS, _ENDS, _LINE = _kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kind("0123456789"), _kind(".,;:"), _kind("\n")


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of `FEATURES` for each whole text of a chunk; zeros for a text without words."""
    texts = len(bounds) - 1
    starts, ends, text = word_spans(data, bounds)
    words = np.bincount(text, minlength=texts)
    visible = np.maximum(np.bincount(text, ends - starts, minlength=texts), 1)
    per = np.maximum(words, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[bounds]) / visible

    codes = span_hashes(lower_ascii(data), starts, ends)

    def distinct(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        return np.bincount(owner[new], minlength=texts)

    same = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    last = max(len(codes) - 4, 0)
    within = text[:last] == text[4 : last + 4]
    passages = mixed(sum(codes[k : last + k] * np.uint64(2 * k + 3) for k in range(5)) if last else codes[:0])[within]
    n_passages = np.maximum(words - 4, 0)
    columns = (
        np.log1p(words), visible / per, share(_SYMBOLS), share(_SEPARATORS), share(_SHOUTS), share(_CAPITALS), share(_DIGITS),
        distinct(codes, text) / np.sqrt(per), np.bincount(text[1:][same], minlength=texts) / per,
        1 - np.where(n_passages, distinct(passages, text[:last][within]) / np.maximum(n_passages, 1), 1),
        np.log1p(words / (1 + np.diff(np.concatenate([[0], np.cumsum(_LINE[data])])[bounds]))),
        np.bincount(text, _ENDS[data[ends - 1]] if len(ends) else None, minlength=texts) / per,
    )
    return np.where(words[:, None] > 0, np.stack(columns, axis=1), 0).astype(np.float32)


def _best_cut(g: np.ndarray, h: np.ndarray, least: float) -> tuple[float, int]:
    """Gain and place of the best cut of bins with gradients g and weights h."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    gain = np.where((left_h >= least) & (right_h >= least), gain, -1)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (-1.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int, least: float = 2.0) -> np.ndarray:
    """Values that a shallow tree gives to the bins of one feature."""
    gain, at = _best_cut(g, h, least) if depth else (-1.0, 0)
    if gain <= 0:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray, least: float = 2.0) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts one feature, then the other on each side."""
    best = (-1.0, np.zeros_like(g))
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for at in range(1, len(a)):
            values, gain = np.zeros_like(a), 0.0
            for part in (slice(0, at), slice(at, None)):
                own_g, own_h = a[part].sum(axis=0), b[part].sum(axis=0)
                leaves = _tree(own_g, own_h, 1, least)
                values[part] = leaves
                gain += float((leaves * own_g).sum())
            if gain > best[0]:
                best = gain, values.T if turned else values
    return best


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; `coarse` edges serve the pairs."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, column], "right")]
        for (a, b), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.coarse[k], features[:, k], "right") for k in (a, b))]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, *, rounds: int = 120, rate: float = 0.15, bins: int = 48, pairs: int = 6) -> AdditiveModel:
    """Fit tables by cyclic boosting of the logistic loss. Without both labels, the score is constant."""
    n, k = features.shape
    cuts = lambda column, count: np.unique(np.quantile(column, np.linspace(0, 1, count + 1)[1:-1])) if n else np.zeros(0)
    edges, coarse = ([cuts(features[:, c], count) for c in range(k)] for count in (bins, 8))
    share = (labels.sum() + 1) / (n + 2)
    model = AdditiveModel(edges, coarse, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(labels)) < 2:
        return model
    place = [np.searchsorted(e, features[:, c], "right") for c, e in enumerate(edges)]
    rough = [np.searchsorted(e, features[:, c], "right") for c, e in enumerate(coarse)]
    total = np.full(n, model.base)

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for c, table in enumerate(model.tables):
            step = rate * _tree(*slopes(place[c], len(table)), depth=2)
            table += step
            total += step[place[c]]

    def grid(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        return rough[a] * shape[1] + rough[b], shape

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        at, shape = grid(a, b)
        return _pair_tree(*(x.reshape(shape) for x in slopes(at, shape[0] * shape[1])))

    strongest = sorted(combinations(range(k), 2), key=lambda pair: -pair_tree(*pair)[0])[:pairs]
    model.pairs = {pair: np.zeros(grid(*pair)[1]) for pair in strongest}
    for _ in range(rounds // 4):
        for pair, table in model.pairs.items():
            step = rate * pair_tree(*pair)[1]
            table += step
            total += step.ravel()[grid(*pair)[0]]
    return model


def measure(documents: DataFrame) -> DataFrame:
    """(doc_id, features) of each text; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                values = text_features(data, bounds)
                stops = np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)
                ids = batch.column("doc_id").slice(row, len(values))
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "features": pa.ListArray.from_arrays(stops, pa.array(values.ravel()))})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, features array<float>")


def score_quality(documents: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Score each (doc_id, text) by a model fitted on labels (doc_id, quality 0 or 1).

    Returns doc_id, held_out (the label, if any, wasn't learned from), score (0 to 1, higher for
    quality 1) and predicted (1 from `THRESHOLD` on). At most `most_rows` labelled rows are
    learned from. Only the text enters a score: a NULL text scores as an empty one, equal texts
    score alike, and repeated rows each give a row. A NULL doc_id is not held out. Without
    labels every score is 0.5; an empty table gives no rows.
    """
    measured = materialize(measure(documents))
    seen = training_rows(labels, "quality", fold("doc_id", FOLDS) != HELD_OUT, most_rows)
    learned = measured.join(F.broadcast(seen), "doc_id").orderBy("doc_id", "label", "features").limit(2 * most_rows).toPandas()
    features = np.array(learned["features"].tolist(), np.float32).reshape(-1, len(FEATURES))
    model = measured.sparkSession.sparkContext.broadcast(fit(features, learned["label"].to_numpy(float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(model.value.scores(values))})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(run, f"doc_id {doc_id}, score double").select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
