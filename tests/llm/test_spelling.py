"""Spelling variants equal a brute-force comparison of all words."""

from __future__ import annotations

import random

import numpy as np

from relnorm.llm import spelling
from relnorm.llm.spelling import count_words, group_variants, suffix_order


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(words: dict[str, int]) -> set[tuple]:
    form, rows = {}, {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        best = near[0] if near and -near[0][0] >= 10 * n else None
        form[word] = best and best[1]
        rows[word] = (best and best[1], n, len(near), best and -best[0])
    found = set()
    for word, (named, *rest) in rows.items():
        root = word
        while form[root]:
            root = form[root]
        found.add((word, named, root, *rest))
    return found


def invented_words(letters: str, many: int, least: int, most: int) -> dict[str, int]:
    draw = random.Random(5)
    words = {}
    for _ in range(many):
        word = "".join(draw.choices(letters, k=draw.randint(least, most)))
        words[word] = draw.choice([2, 3, 30, 400, 5000])
        at = draw.randrange(len(word))
        words.setdefault(word[:at] + word[at + 1 :], 2)
    return words


def test_all_near_words_are_found(spark):
    words = invented_words("abé", 250, 2, 9) | {"a" * 3000: 2, "a" * 1500 + "b" + "a" * 1499: 40, "ß": 7}
    got = group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(row) for row in got.collect()} == by_hand({w: n for w, n in words.items() if w})


def test_words_of_one_half_in_several_indexes(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEXED", 7)
    monkeypatch.setattr(spelling, "SEARCHED", 5)
    words = {"common" + end: n for end, n in invented_words("xyz", 20, 1, 4).items()}
    table = spelling.Vocabulary(list(words))
    found = set()
    for first in range(0, len(words), 7):
        index = spelling.WordIndex(table, first, min(first + 7, len(words)))
        found |= {tuple(pair) for pair in np.transpose(index.near(np.arange(len(words))))}
    names = list(words)
    assert found == {(i, j) for i, a in enumerate(names) for j, b in enumerate(names)
                     if one_edit(a, b) and a[: len(a) // 2] == b[: len(a) // 2]}


def test_suffixes_are_compared_up_to_their_delimiter():
    text = np.array([2, 1, 0, 1, 0, 2, 1, 0])
    assert suffix_order(text).tolist() == [2, 4, 7, 1, 3, 6, 0, 5]


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Marvellous, MARVELLOUS\nmarvel", None, "", "x" * 200_000 + "1" + "x" * 200_000, "Ümlaute ümlaute Ümlaute", "once-only"]
    rows = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, word int")
    got = {(row.word, row.n) for row in count_words(rows).collect()}
    assert got == {("marvellous", 2), ("x" * 200_000, 2), ("Ümlaute", 2)}
    assert count_words(rows.limit(0)).isEmpty()
    assert group_variants(count_words(rows.limit(0))).isEmpty()
