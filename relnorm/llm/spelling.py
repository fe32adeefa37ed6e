"""Spelling variants: each word with the far more frequent word that it is one edit away from.

Two words are near if exactly one inserted, deleted or replaced character turns one into the
other. The edit lies in one half of a word, so the other half stands unchanged at the start of
both, or at their end. Words that share a half meet in one task. There an FM-index over the
vocabulary, with a delimiter between the words, matches the half exactly and then goes on across
the rest, allowing one edit; each state of the search is an interval of suffix ranks. The index
is built in both directions of reading: the second one finds edits in first halves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relnorm.llm.groups import whole_groups
from relnorm.session import materialize

#: Shorter words are near too many others by chance.
LEAST_CHARS = 7
#: Words that occur less often are left out.
LEAST_TIMES = 2
#: How many times as frequent as a word its form must be.
FORM_RATIO = 10
#: Different words that a task counts before it passes their counts on.
COUNTED = 200_000
#: Words of one FM-index; its rank table takes about 2 KB a word.
INDEXED = 10_000
#: Words searched for at once.
SEARCHED = 5_000

# A-Z become a-z; all other bytes of Latin-1 but a-z and U+00C0 to U+00FF become spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def count_words(documents: DataFrame, least_chars: int = LEAST_CHARS, least_times: int = LEAST_TIMES) -> DataFrame:
    """(word, n): how often each word of `least_chars` letters or more occurs in the column `text`.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case. NULL and empty texts
    have none, repeated rows count each time, and words with fewer than `least_times` are left out.
    """
    runs = re.compile(rb"[^ ]{%d,}" % least_chars).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.RecordBatch.from_pydict({"word": words, "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):  # one at a time: they can be long
                counts.update(runs((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS)))
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of `text` in order, each compared up to its first 0, then by where that stands.

    The text must end in 0. Ranks of doubled prefixes are sorted until all differ.
    """
    ends = np.cumsum(text == 0)
    rank, step = np.where(text == 0, ends - 1, text + ends[-1]).astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
        if rank[order[-1]] == len(text) - 1:
            return order
        step *= 2


class Vocabulary:
    """Different words as one array of letter numbers, each word followed by a 0."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(word + "\0" for word in words).encode("utf-32-le"), "<u4")
        letters, text = np.unique(points, return_inverse=True)
        self.text, self.letters = text.astype(np.int64), len(letters)
        ends = np.flatnonzero(self.text == 0)
        self.start = np.concatenate([[0], ends[:-1] + 1])
        self.length = ends - self.start


class WordIndex:
    """FM-index of some words of a vocabulary, searched letter by letter from their first one.

    An interval [low, high) of suffix ranks stands for the words that begin with what was read. The
    index is that of the text read backwards, so that reading on extends a suffix at its front.
    """

    def __init__(self, words: Vocabulary, first: int, last: int):
        self.words, self.last = words, last
        stop = words.start[last - 1] + words.length[last - 1] + 1
        text = np.concatenate([words.text[words.start[first] : stop][::-1], [0]])
        order = suffix_order(text)
        before = np.where(order > 0, text[order - 1], -1)
        smaller = np.searchsorted(np.sort(text), np.arange(words.letters))
        #: By rank and letter: where suffixes that have this letter in front begin.
        self.rank = np.zeros((len(text) + 1, words.letters), np.int32)
        np.cumsum(before[:, None] == np.arange(words.letters), axis=0, out=self.rank[1:])
        self.rank += smaller.astype(np.int32)
        whole = order[before == 0]
        self.whole = last - np.cumsum(text == 0)[whole]  # word of each suffix that holds a whole one

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word asked for, word indexed) that differ by one edit after the first half of the former."""
        words, rank = self.words, self.rank
        half = words.length // 2
        exact = asked, np.zeros(len(asked), np.int64), np.full(len(asked), len(self.whole) + 1)
        edited = tuple(np.zeros(0, np.int64) for _ in range(3))
        pairs = []
        place = 0
        while len(exact[0]) or len(edited[0]):
            # `place` letters of each word are read, in `edited` with one edit.
            word, low, high = (part[half[exact[0]] <= place] for part in exact)
            letter = words.text[words.start[word] + place]
            state, other = np.nonzero(rank[high, 1:] != rank[low, 1:])
            other += 1
            added = word[state], rank[low[state], other].astype(np.int64), rank[high[state], other].astype(np.int64)
            more = letter != 0
            changed = (other != letter[state]) & more[state]
            later = [tuple(part[changed] for part in added), (word[more], low[more], high[more])]

            word, low, high = (np.concatenate(parts) for parts in zip(edited, added))
            letter = words.text[words.start[word] + place]
            low, high = rank[low, letter], rank[high, letter]
            met, end = low < high, letter == 0
            pairs.append((word[met & end], self.whole[low[met & end]]))
            going = met & ~end
            edited = tuple(np.concatenate(parts) for parts in zip((word[going], low[going], high[going]), *later))

            word, low, high = exact
            letter = words.text[words.start[word] + place]
            low, high = rank[low, letter], rank[high, letter]
            going = (letter != 0) & (low < high)
            exact = word[going], low[going], high[going]
            place += 1
        one, other = (np.concatenate(parts) for parts in zip(*pairs))
        one, other = np.unique(np.stack([one, other]), axis=1) if len(one) else (one, other)
        return one, other


def _near_after_half(words: DataFrame) -> DataFrame:
    """(word, near, near_n): words one edit apart, where the edit comes after the first half of `word`."""
    length = F.length("word")
    halves = F.array_distinct(F.array(*(((length + more) / 2).cast("int") for more in (-1, 0, 1))))
    keyed = words.select("word", "n", F.explode(halves).alias("half")).select(
        "word", "n", (F.col("half") == (length / 2).cast("int")).alias("asks"), F.xxhash64(F.expr("left(word, half)")).alias("key")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", INDEXED):
            table = table.group_by("word").aggregate([("n", "max"), ("asks", "max")])
            names, counts = table["word"].combine_chunks(), table["n_max"].combine_chunks()
            vocabulary = Vocabulary(names.to_pylist())
            asked = np.flatnonzero(table["asks_max"].to_numpy())
            for first in range(0, len(names), INDEXED):
                index = WordIndex(vocabulary, first, min(first + INDEXED, len(names)))
                for at in range(0, len(asked), SEARCHED):
                    one, other = map(pa.array, index.near(asked[at : at + SEARCHED]))
                    yield pa.RecordBatch.from_arrays([names.take(one), names.take(other), counts.take(other)], ["word", "near", "near_n"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(search, "word string, near string, near_n long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of different words in (word, n) that are one edit apart, in both directions."""
    backwards = _near_after_half(words.select(F.reverse("word").alias("word"), "n"))
    found = _near_after_half(words).union(backwards.select(F.reverse("word"), F.reverse("near"), "near_n"))
    return found.groupBy("word", "near").agg(F.max("near_n").alias("near_n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): the last word that forms lead to.

    Each form is far more frequent than its word, so there are no circles and few steps.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        roots = found.select("word", "root")
        if found.where("further IS NOT NULL").isEmpty():
            return roots


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """For each row (word, n), with different words: form, root, n, n_near and form_n.

    n_near counts the near words. The form is the most frequent of them, the smallest in code
    point order among equals, if it has at least `ratio` times the word's n; otherwise form and
    form_n are NULL. The root is where forms lead to in the end, the word itself without one.
    Rows with a NULL or empty word are left out; an empty table gives no rows. Words must not
    hold U+0000.
    """
    words = materialize(words.select("word", "n").where("word != ''"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, -F.col("best.n")).alias("form_n"),
    ))
    roots = _with_roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
