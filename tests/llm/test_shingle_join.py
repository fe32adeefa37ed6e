"""The similarity join against all pairs of made-up texts, and of documents."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from relnorm.llm import shingle_join
from relnorm.llm.candidates import is_marked, marked_ids, shared_lists
from relnorm.llm.components import _nearest, connected_components, with_links
from relnorm.llm.shingle_join import group_documents, group_similar, small_boundary
from tests.conftest import data_dir


def shingles(text: str | None) -> frozenset:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(texts: dict) -> dict:
    """(size, smallest reachable id) by comparing all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations([i for i in texts if sets[i]], 2):
        n, m = len(sets[a]), len(sets[b])
        if 4 * min(n, m) >= 3 * max(n, m) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: (len(sets[i]), top(i)) for i in texts}


def edited(draw: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at : at + draw.randint(0, 1)] = draw.choices("abcdefghijk", k=draw.randint(0, 2))
        words = words or ["a"]
    return words


@pytest.mark.parametrize("boundary", [None, 0, 9])
def test_groups_equal_all_pairs(spark, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(shingle_join, "small_boundary", lambda sizes: boundary)
    draw = random.Random(8)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three four"]
    for length in [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16, 20, 40, 120] * 4:
        words = draw.choices(["the", "of", *map(str, range(60))], k=length)
        texts += [" ".join(edited(draw, words, draw.randint(0, 1 + length // 20))) for _ in range(6)]
    draw.shuffle(texts)
    texts = dict(enumerate(texts))
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, key int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(table).collect()}
    assert got == all_pairs(texts)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert group_similar(spark.createDataFrame([], schema)).count() == 0
    rows = group_similar(spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "A b"), (7, None), (None, "")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 7)]


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "node long, to long")
    rows = {r.node: r.component for r in connected_components(links).collect()}
    assert rows == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_more_links_join_components(spark):
    draw = random.Random(4)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    table = lambda rows: spark.createDataFrame(rows, "node long, to long")
    whole = {r.node: r.component for r in connected_components(table(links)).collect()}
    rows = with_links(connected_components(table(links[:120])), table(links[120:])).collect()
    assert {r.node: r.component for r in rows} == whole and len(rows) == len(whole)


def test_a_round_of_components_moves_links_three_times(spark, capsys):
    """However few links there are, each shuffle writes files for every partition."""
    _nearest(spark.createDataFrame([(2, 1), (3, 2)], "node long, to long")).explain("simple")
    assert 1 <= capsys.readouterr().out.count("Exchange hashpartitioning") <= 3


def test_few_ids_need_a_small_bitmap(spark):
    draw = random.Random(7)
    ids = [draw.randrange(-(1 << 63), 1 << 63) for _ in range(500)]
    bits = marked_ids(spark.createDataFrame([(i,) for i in ids], "id long"))
    assert is_marked(bits, np.array(ids)).all() and len(bits) <= 8192
    others = np.array([draw.randrange(-(1 << 63), 1 << 63) for _ in range(5000)])
    assert is_marked(bits, others).mean() < 0.05
    assert not is_marked(marked_ids(spark.createDataFrame([], "id long")), others).any()


def test_unlike_texts_of_a_long_list_never_become_pairs(spark, monkeypatch):
    """All texts share a passage, but too little for a link."""
    draw = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join(passage + [str(draw.random()) for _ in range(40)]) for _ in range(200)]
    compared, similar = [], shingle_join._similar
    monkeypatch.setattr(shingle_join, "_similar", lambda documents, pairs: compared.append(pairs.count()) or similar(documents, pairs))
    screened, screen = [], shingle_join._screened
    monkeypatch.setattr(shingle_join, "_screened", lambda sketches, pairs: screened.append(pairs.count()) or screen(sketches, pairs))
    monkeypatch.setattr(shingle_join, "COMMON", 1)
    rows = group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in rows) and len(rows) == 200
    assert sum(compared) < 200 and sum(screened) < 20 * 200


def test_texts_that_share_most_words_without_a_link_never_become_pairs(spark, monkeypatch):
    draw = random.Random(9)
    passage = [f"p{i}" for i in range(250)]
    texts = [" ".join(passage + [str(draw.random()) for _ in range(150)]) for _ in range(100)]
    screened, screen = [], shingle_join._screened
    monkeypatch.setattr(shingle_join, "_screened", lambda sketches, pairs: screened.append(pairs.count()) or screen(sketches, pairs))
    monkeypatch.setattr(shingle_join, "COMMON", 1)
    rows = group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in rows) and len(rows) == 100
    assert screened[1] < 100


def test_folded_sketches_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "LIST_BITS", 1024)
    draw = random.Random(10)
    words = [str(draw.random()) for _ in range(5000)]
    texts = {0: " ".join(words), 1: " ".join(words[600:]), 2: " ".join(words[1200:]), 3: " ".join(words[:2500])}
    rows = group_similar(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == all_pairs(texts)


def test_long_texts_with_a_shared_passage_are_not_compared_whole(spark, monkeypatch):
    draw = random.Random(6)
    passage = [f"p{i}" for i in range(1500)]
    texts = [" ".join(passage + [str(draw.random()) for _ in range(1500 + 40 * i)]) for i in range(12)]
    compared, similar = [], shingle_join._similar
    monkeypatch.setattr(shingle_join, "_similar", lambda documents, pairs: compared.append(pairs.count()) or similar(documents, pairs))
    texts.append(texts[3].replace("p700 ", ""))
    rows = group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i for i in range(12)} | {12: 3}
    assert 1 <= sum(compared) <= 2


def test_lists_with_the_same_entries_are_kept_once(spark):
    lists = {1: "ab", 2: "ab", 3: "abc", 4: "a", 5: "ab", 6: "cd"}
    rows = [(key, 0, 9, ord(name)) for key, names in lists.items() for name in names] + [(7, 0, 9, 97), (7, 1, 9, 98)]
    kept = shared_lists(spark.createDataFrame(rows, "key long, role byte, n int, id long")).collect()
    assert sorted((r.key, chr(r.id)) for r in kept) == [(1, "a"), (1, "b"), (3, "a"), (3, "b"), (3, "c"), (6, "c"), (6, "d"), (7, "a"), (7, "b")]


def test_boundary_follows_the_sizes():
    assert small_boundary({3: 1000}) >= 3 and small_boundary({500: 10}) >= 0


def test_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_documents(spark, folder).collect()}
    assert got == all_pairs(texts)
