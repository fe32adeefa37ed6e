"""Cross-entropy difference: how much better a target model predicts a text than a general one.

Two word-pair models of the same form, one of target texts and one of the whole corpus, know every
word of the corpus. The loss of each word under both models is compared, and the mean difference
scores the text. Texts of the kind that the target texts are score high, whatever their length.

The models grow with the corpus, so no machine holds them whole. The texts are dealt into blocks.
Each block sends the counts of its distinct words and word pairs to the shares of the model that
these belong to, and gets back how often each occurs in all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.candidates import is_marked, marked_ids
from relnorm.llm.labelled import fold
from relnorm.llm.spans import lower_ascii, mixed, span_hashes, text_chunks, word_spans

#: Weight of the single-word model in a word-pair model, in words.
SMOOTHING = 50.0
FOLDS, HELD_OUT = 5, 0
#: Words of a block of texts, on average; a share of the model has about as many entries.
BLOCK_WORDS = 2_000_000
_HELD_WORDS = 4_000_000
_ALL_PAIRS = np.zeros(1, np.uint64)  # the key that all word pairs count for
_COUNTS = "share int, block int, n int, keys binary, times binary"


def _word_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    starts, ends, text = word_spans(data, bounds)
    return span_hashes(data, starts, ends), text


def _held_words(columns: Iterator[pa.Array], most: float = np.inf) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and text numbers of the words of all texts, about `most` words at a time."""
    codes, texts, held, row = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0, 0
    for column in columns:
        for _, data, bounds in text_chunks(column):
            code, text = _word_codes(data, bounds)
            codes.append(code)
            texts.append(text + row)
            row, held = row + len(bounds) - 1, held + len(code)
            if held > most:
                yield np.concatenate(codes), np.concatenate(texts)
                codes, texts, held = codes[:1], texts[:1], 0
    yield np.concatenate(codes), np.concatenate(texts)


def vocabulary_size(texts: DataFrame) -> tuple[int, int]:
    """Distinct words of all texts, and words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, _ in _held_words((batch.column("text") for batch in batches), _HELD_WORDS):
            codes, times = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_pydict({"code": pa.array(codes.view(np.int64)), "n": pa.array(times.astype(np.int64))})

    counts = texts.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    found = counts.agg(F.count("*").alias("distinct"), F.sum("n").alias("words")).first()
    return found.distinct, found.words or 0


class _Terms:
    """What a model counts in some texts: all pairs, each word after and before another, and each pair."""

    def __init__(self, codes: np.ndarray, text: np.ndarray):
        words, self.word = np.unique(codes, return_inverse=True)
        self.size = len(words)
        self.later = np.flatnonzero(text[1:] == text[:-1]) + 1
        self.before = self.word[self.later - 1]
        pairs, self.pair = np.unique(self.before * self.size + self.word[self.later], return_inverse=True)
        one, other = np.divmod(pairs, max(self.size, 1))
        self.keys = np.concatenate([_ALL_PAIRS, mixed(words + np.uint64(1)), mixed(mixed(words[one]) * np.uint64(3) + words[other])])
        self.times = np.zeros((2, len(self.keys)), np.int64)  # the second row has how often each word is followed by another
        self.times[0] = np.concatenate([
            [len(self.later)], np.bincount(self.word[self.later], minlength=self.size), np.bincount(self.pair, minlength=len(pairs))
        ])
        self.times[1, 1 : self.size + 1] = np.bincount(self.before, minlength=self.size)

    def losses(self, times: np.ndarray, vocabulary: int) -> np.ndarray:
        """Loss of each word in nats, if the keys occur so many times in the texts of a model."""
        after, pairs = np.split(times[0, 1:], [self.size])
        before = times[1, 1 : self.size + 1]
        alone = (after + 1) / (times[0, 0] + vocabulary + 1)  # one more, for all words that the corpus lacks
        chance = alone[self.word]
        chance[self.later] = (pairs[self.pair] + SMOOTHING * chance[self.later]) / (before[self.before] + SMOOTHING)
        return -np.log(chance)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed: first the lowest byte of each, then the next one, and so on."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u8").reshape(-1, 1).view(np.uint8).T), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _sent(terms: _Terms, shares: int, block: int | None) -> pa.RecordBatch:
    """The keys and counts of some texts, one row for each share of the model that has any.

    A share is a range of keys. They are sent in order, each as its distance from the one before.
    """
    order = np.argsort(terms.keys)
    keys, times = terms.keys[order], terms.times[:, order]
    share = ((keys >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int32)
    full, starts = np.unique(share, return_index=True)
    parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
    return pa.RecordBatch.from_pydict({
        "share": pa.array(full), "block": pa.array([block] * len(full), pa.int32()), "n": pa.array([p.stop - p.start for p in parts], pa.int32()),
        "keys": pa.array([_packed(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
        "times": pa.array([_packed(times[:, p]) for p in parts], pa.binary()),
    })


def _looked_up(counts: pa.Table) -> pa.Table:
    """For each block's row of a share: how often its keys occur in the corpus and in the target texts."""
    rows = counts.to_pylist()
    keys = np.concatenate([np.cumsum(_unpacked(row["keys"], row["n"]), dtype=np.uint64) for row in rows])
    times = np.concatenate([_unpacked(row["times"], 2 * row["n"]).reshape(2, -1) for row in rows], axis=1)
    lengths = [row["n"] for row in rows]
    _, place = np.unique(keys, return_inverse=True)
    target = np.repeat([row["block"] is None for row in rows], lengths)
    found = {"block": [], "share": [], "n": [], "corpus": [], "target": []}
    sums = {
        model: np.split(np.stack([np.bincount(place, own * of)[place] for own in times]), np.cumsum(lengths)[:-1], axis=1)
        for model, of in (("corpus", ~target), ("target", target))
    }
    for i, row in enumerate(rows):
        if row["block"] is not None:
            for name in ("block", "share", "n"):
                found[name].append(row[name])
            for model, parts in sums.items():
                found[model].append(_packed(parts[i]))
    kinds = [pa.int32()] * 3 + [pa.binary()] * 2
    return pa.table([pa.array(values, kind) for values, kind in zip(found.values(), kinds)], names=list(found))


def score_texts(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Score each (doc_id, text) by its likeness to the `text` column of `target`.

    Returns doc_id, n_words, target_loss and corpus_loss (mean nats per word) and score, their
    difference: positive if the target model predicts the text better. The general model and
    the vocabulary come from all of `documents`. A text without words, NULL included, has losses
    and a score of 0. Repeated rows count and are scored each; NULL ids stay; an empty table
    gives no rows, and without target texts only the frequency of words tells.
    """
    vocabulary, words = vocabulary_size(documents)
    blocks = words // BLOCK_WORDS + 1

    def count_block(key: tuple, texts: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_sent(_Terms(*next(_held_words(texts["text"].chunks))), blocks, key[0].as_py())])

    def count_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _held_words((batch.column("text") for batch in batches), _HELD_WORDS):
            yield _sent(_Terms(*held), blocks, None)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        codes, text = next(_held_words(texts["text"].chunks))
        terms = _Terms(codes, text)
        order, counts = np.argsort(terms.keys), counts.sort_by("share").to_pylist()
        n_words, means = np.bincount(text, minlength=len(texts)), []
        for model in ("target", "corpus"):
            times = np.zeros((2, len(order)))
            times[:, order] = np.concatenate([_unpacked(row[model], 2 * row["n"]).reshape(2, -1) for row in counts], axis=1)
            means.append(np.bincount(text, terms.losses(times, vocabulary), len(texts)) / np.maximum(n_words, 1))
        return pa.table({
            "doc_id": texts["doc_id"], "n_words": pa.array(n_words.astype(np.int64)),
            "target_loss": pa.array(means[0]), "corpus_loss": pa.array(means[1]), "score": pa.array(means[1] - means[0]),
        })

    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")
    dealt = documents.select("doc_id", "text", block).repartition("block")
    counts = dealt.groupBy("block").applyInArrow(count_block, _COUNTS).union(target.select("text").mapInArrow(count_target, _COUNTS))
    found = counts.groupBy("share").applyInArrow(_looked_up, "block int, share int, n int, corpus binary, target binary")
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        score, f"doc_id {doc_id}, n_words long, target_loss double, corpus_loss double, score double"
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by likeness to those labelled as good.

    A fifth of the ids is kept out of the target texts, so the score can be held against labels it hasn't seen.
    """
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    good = labels.where((F.col("quality") == 1) & (fold("doc_id", FOLDS) != HELD_OUT)).select("doc_id")
    bits = spark.sparkContext.broadcast(marked_ids(good.select(F.col("doc_id").cast("long").alias("id")).dropna()))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            yield batch.filter(pa.array(is_marked(bits.value, ids.fill_null(0).to_numpy(zero_copy_only=False))))

    texts = documents.select("doc_id", "text")
    likely = texts.mapInArrow(marked, texts.schema)  # so that few other texts are moved for the join
    # Always a merge join: the labels grow with the documents, so a broadcast would only do for few.
    return score_texts(documents, likely.join(good.hint("merge"), "doc_id", "left_semi"))
