"""Toxicity classifier that doesn't hold the mention of a group against a text.

A logistic model over the words of a text, and their beginnings, is fitted with a counterfactual penalty: in each
labelled text, terms that name a group are swapped for others of their kind, and any change of
the score is penalised. A group that is often insulted in the labelled texts thus keeps the
weight of a neutral word, and neutral mentions of it aren't taken for insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.labelled import MOST_ROWS, fold, training_rows
from relnorm.llm.shingle_join import shingle_sets
from relnorm.llm.spans import lower_ascii, span_hashes, text_chunks, word_spans
from relnorm.session import materialize

#: Terms that name a group, or people at large, in lists of terms that can stand for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("black", "white", "asian", "african", "latino", "arab", "european", "american"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals", "people"),
    ("disabled", "blind", "deaf", "old", "young"),
)
FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
#: Words that the model knows at most.
MOST_TERMS = 1000
#: Labelled texts that must hold a word for it to count: so many, and such a share. Words that only
#: a group of copies holds fall below it.
LEAST_TEXTS, LEAST_SHARE = 5, 0.002
#: Standard deviations between a word's share of toxic texts and the usual one, for it to count.
LEAST_SURPRISE = 5.0
#: Lengths of the beginnings of words that count as terms.
STEM_BYTES = (5, 6, 7)
_WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def text_terms(data: np.ndarray, bounds: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of each distinct word and beginning of a longer word.

    Words are runs of letters and digits, with A-Z in lower case. Beginnings let inflected and
    compound forms count like their stem; terms for groups of people have none, so that a swap
    changes one term only. `known` (sorted) limits the terms to these codes.
    """
    data = lower_ascii(data)
    starts, ends, text = word_spans(data, bounds, _WORD)
    codes = span_hashes(data, starts, ends).astype(np.int64)
    plain = ~np.isin(codes, _identity_codes()) if len(codes) else np.zeros(0, bool)
    longer = [np.flatnonzero(plain & (ends - starts > size)) for size in STEM_BYTES]
    stems = [span_hashes(data, starts[rows], starts[rows] + size).astype(np.int64) for rows, size in zip(longer, STEM_BYTES)]
    codes, text = np.concatenate([codes, *stems]), np.concatenate([text, *(text[rows] for rows in longer)])
    if known is not None:
        held = np.isin(codes, known)
        codes, text = codes[held], text[held]
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return text[new], codes[new]


@cache
def _term_codes(terms: tuple[str, ...]) -> np.ndarray:
    data, ends = np.frombuffer("".join(terms).encode(), np.uint8), np.cumsum([len(term) for term in terms])
    return span_hashes(data, ends - [len(term) for term in terms], ends).astype(np.int64)


def _identity_codes() -> np.ndarray:
    return _term_codes(tuple(term for group in IDENTITY_TERMS for term in group))


def identity_swaps() -> dict[int, list[int]]:
    """For the code of each identity term, the codes of the terms it can be swapped for."""
    swaps: dict[int, set[int]] = {}
    for group in IDENTITY_TERMS:
        codes = _term_codes(group).tolist()
        for code in codes:
            swaps.setdefault(code, set()).update(set(codes) - {code})
    return {code: sorted(others) for code, others in swaps.items()}


@dataclass
class TermModel:
    """Weights of words, by sorted code."""

    codes: np.ndarray
    weights: np.ndarray
    base: float

    def scores(self, texts: int, owner: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Scores of texts 0, 1 ..., given the text number and code of each known term."""
        total = self.base + np.bincount(owner, self.weights[np.searchsorted(self.codes, codes)], texts)
        return 1 / (1 + np.exp(-total))


def fit(
    rows: list[np.ndarray], labels: np.ndarray, codes: np.ndarray, *, swap_penalty: float = 1.0, decay: float = 1e-5, steps: int = 800
) -> TermModel:
    """Fit weights of the words `codes` (sorted) to texts given by the codes they hold.

    The penalty is the mean squared change of a text's score over all swaps of identity terms,
    times `swap_penalty`. Without both labels, the score is constant.
    """
    n, share = len(rows), (labels.sum() + 1) / (len(rows) + 2)
    weights, base = np.zeros(len(codes)), float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2 or not len(codes):
        return TermModel(codes, weights, base)
    row = np.repeat(np.arange(n), [len(r) for r in rows])
    column = np.searchsorted(codes, np.concatenate(rows))
    place, swaps = {int(c): i for i, c in enumerate(codes)}, []
    for term, others in identity_swaps().items():
        if term in place:
            held = int(np.count_nonzero(column == place[term]))
            swaps += [(place[term], place[other], held / len(others)) for other in others if other in place and held]
    old, new, times = (np.array(x) for x in zip(*swaps)) if swaps else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    slope, curve = np.zeros(len(codes) + 1), np.zeros(len(codes) + 1)
    for step in range(1, steps + 1):  # Adam over all rows
        error = 1 / (1 + np.exp(-(base + np.bincount(row, weights[column], n)))) - labels
        change = swap_penalty * times * (weights[new] - weights[old])
        gradient = np.bincount(column, error[row], len(codes)) + np.bincount(new, change, len(codes)) - np.bincount(old, change, len(codes))
        gradient = np.append(gradient / n + decay * weights, error.mean())
        slope, curve = 0.9 * slope + 0.1 * gradient, 0.99 * curve + 0.01 * gradient**2
        move = 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(curve / (1 - 0.99**step)) + 1e-8)
        weights, base = weights - move[:-1], base - float(move[-1])
    return TermModel(codes, weights, base)


def _unlike_rows(group: pa.Table) -> pa.Table:
    """Rows whose shingles are no near copy (a Jaccard similarity of 0.75 or more) of a row already kept."""
    sets = [row.values.to_numpy() for row in group["shingles"]]
    labels = group["label"].to_pylist()
    kept: list[int] = []
    for row in sorted(range(len(sets)), key=lambda i: (sets[i].tobytes(), labels[i])):
        shared = (np.intersect1d(sets[row], sets[i], assume_unique=True).size for i in kept)
        if all(175 * n < 75 * (len(sets[row]) + len(sets[i])) for n, i in zip(shared, kept)):
            kept.append(row)
    return group.select(["label", "terms"]).take(kept)


def texts_to_learn(texts: DataFrame) -> DataFrame:
    """(label, terms) of labelled texts (text, label), near copies once.

    Near copies mostly share the smallest codes of their terms, so only texts that do are compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                lists = []
                for owner, codes in (text_terms(data, bounds), shingle_sets(data, bounds)):
                    stops = pa.array(np.searchsorted(owner, np.arange(len(bounds))).astype(np.int32))
                    lists.append(pa.ListArray.from_arrays(stops, pa.array(codes.astype(np.int64))))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(row, len(bounds) - 1), *lists], ["label", "terms", "shingles"])

    terms = texts.select("text", "label").mapInArrow(run, "label double, terms array<long>, shingles array<long>")
    same = F.xxhash64(F.slice("terms", 1, 3), F.when(F.size("terms") < 3, F.col("label")))
    return terms.groupBy(same.alias("same")).applyInArrow(_unlike_rows, "label double, terms array<long>")


def _telling_terms(texts: DataFrame) -> np.ndarray:
    """Codes of the words that tell the labels apart best, and of all identity terms; sorted."""
    total = texts.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    share = (total.toxic or 0) / max(total.n, 1)
    counts = texts.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    surprise = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share) + 1e-9))
    top = counts.where((F.col("n") >= max(LEAST_TEXTS, LEAST_SHARE * total.n)) & (surprise >= LEAST_SURPRISE)).orderBy(surprise.desc(), "term").limit(MOST_TERMS).toPandas()
    return np.union1d(top["term"].to_numpy(np.int64), np.array(list(identity_swaps()), np.int64))


def learn(documents: DataFrame, labelled: DataFrame, swap_penalty: float = 1.0) -> TermModel:
    """Fit the model on the texts of `labelled` (doc_id, label), a table of bounded size."""
    texts = materialize(texts_to_learn(documents.join(F.broadcast(labelled), "doc_id")))
    codes = _telling_terms(texts)
    known = F.array_intersect("terms", F.array(*map(F.lit, codes.tolist())))
    rows = texts.select("label", F.array_sort(known).alias("terms")).orderBy(F.xxhash64("terms", "label")).toPandas()
    return fit([np.array(terms, np.int64) for terms in rows["terms"]], rows["label"].to_numpy(float), codes, swap_penalty=swap_penalty)


def score_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Score each (doc_id, text) by a model fitted on labels (doc_id, toxic 0 or 1).

    Returns doc_id, held_out (the label, if any, wasn't learned from), score (0 to 1, higher for
    toxic 1) and predicted (1 from `THRESHOLD` on). At most `most_rows` labelled rows are
    learned from, near copies among them once, and the model knows at most `MOST_TERMS` words.
    Only the text enters a score: a NULL text scores as an empty one, equal texts score alike, and
    repeated rows each give a row. A NULL doc_id is not held out. Without labels every score is
    0.5; an empty table gives no rows.
    """
    texts = documents.select("doc_id", "text")
    labelled = training_rows(labels, "toxic", fold("doc_id", FOLDS) != HELD_OUT, most_rows)
    model = documents.sparkSession.sparkContext.broadcast(learn(texts, labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                scores = model.value.scores(len(bounds) - 1, *text_terms(data, bounds, model.value.codes))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(row, len(scores)), "score": pa.array(scores)})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {doc_id}, score double").select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
