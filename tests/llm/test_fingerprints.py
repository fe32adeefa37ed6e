"""Fingerprints against plain Python, and the search against all pairs."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from relnorm.llm.fingerprints import find_close, fingerprint_documents, fingerprint_texts, fingerprints
from relnorm.llm.spans import mixed, span_hashes
from tests.conftest import data_dir


def edits(rows: list[tuple]) -> list[tuple]:
    """(doc_id, n_chars, edited_sha256) for rows of (doc_id, text)."""
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    found = []
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        k = len(text) // 4
        found.append((i, len(text), hashlib.sha256((text[: len(text) - k] + after[:k]).encode()).hexdigest()))
    return sorted(found, key=repr)


def test_edited_texts_and_odd_rows(spark):
    draw = random.Random(1)
    words = ["é", "🙂", "over", "the", "hill", "\n", "b"]
    rows = [(draw.choice([None, *range(200)]), draw.choice([None, "", " ".join(draw.choices(words, k=draw.randint(1, 30)))])) for _ in range(300)]
    for part in (rows, [r for r in rows if r[0] is not None], rows[:1], [(7, "abcdefgh")], []):
        got = fingerprint_texts(spark.createDataFrame(part, "doc_id long, text string").repartition(3)).collect()
        assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=repr) == edits(part)


def test_search_finds_all_within_the_radius(spark):
    draw = random.Random(6)
    prints = []
    for _ in range(40):
        base = draw.getrandbits(128)
        prints += [base ^ sum(1 << b for b in draw.sample(range(128), draw.randint(0, 5))) for _ in range(5)]
    table = spark.createDataFrame([(i, f"{p:032x}") for i, p in enumerate(prints)], "doc_id long, fingerprint string")
    for radius in (0, 3, 5, 17, 40):
        got = {r.fingerprint: (r.n_close, r.least_close) for r in find_close(table, table.where("doc_id % 3 = 0"), radius).collect()}
        for i in range(0, len(prints), 3):
            close = [j for j, p in enumerate(prints) if (p ^ prints[i]).bit_count() <= radius]
            assert got[f"{prints[i]:032x}"] == (len(close), min(close))


def test_search_keeps_its_lookups_off_the_driver(spark):
    """A few queries become hundreds of rows each, so they must not be broadcast."""
    table = spark.createDataFrame([(i, f"{i * 7919:032x}") for i in range(200)], "doc_id long, fingerprint string").repartition(2)
    found = find_close(table, table.where("doc_id % 50 = 0"))
    assert len(found.collect()) == 4
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_bits_are_signs_of_weighted_votes():
    texts = ["", "one", "The hill, the hill and the river", " ".join(f"w{i % 700}" for i in range(40_000))]
    code = lambda word: int(span_hashes(np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word)]))[0])
    mix = lambda number: int(mixed(np.array([number % 2**64], np.uint64))[0])
    for text, row in zip(texts, fingerprints(pa.array(texts, pa.large_string()))):
        words = text.lower().split()
        terms = Counter((code(w), min(len(w), 16) ** 0.5) for w in words)
        terms += Counter((mix(code(a) * 3 + code(b)), (min(len(a), 16) * min(len(b), 16)) ** 0.25) for a, b in zip(words, words[1:]))
        votes = np.zeros(128)
        for (term, weight), times in terms.items():
            bits = np.unpackbits(np.array([term, mix(term + 7)], np.uint64).view(np.uint8))
            votes += weight * (1 + np.log(times)) * np.where(bits, 1, -1)
        clear = np.abs(votes) > 0.01  # rounding may decide the others
        assert (np.unpackbits(row.view(np.uint8))[clear] == (votes > 0)[clear]).all()


def test_search_finds_near_copies(spark):
    """Texts with one or two words replaced, which leaves three quarters of their shingles or more."""
    draw = random.Random(3)
    texts = []
    for _ in range(150):
        words = [f"{draw.choice('abcdefgh')}{int(draw.paretovariate(0.7)) % 5000}" for _ in range(draw.randint(80, 300))]
        copy = list(words)
        for at in draw.sample(range(len(words)), 2):
            copy[at] = "changed"
        texts += [" ".join(words), " ".join(copy)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS after", "3 AS head")
    prints = fingerprint_texts(documents).select("doc_id", "fingerprint")
    found = find_close(prints, prints.where("doc_id % 2 = 1")).collect()
    assert len(found) == 150 and max(r.n_close for r in found) == 2
    assert sum(r.n_close == 2 and r.least_close % 2 == 0 for r in found) >= 0.95 * 150


def test_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = {r.doc_id: r for r in fingerprint_documents(spark, folder).collect()}
    assert sorted(((i, r.n_chars, r.edited_sha256) for i, r in rows.items()), key=repr) == edits(list(texts.items()))
    by_text = {}
    for i, row in rows.items():
        assert by_text.setdefault(texts[i], row.fingerprint) == row.fingerprint
        assert (row.n_close is None) == (i % 50 != 0)
    long = [r for r in rows.values() if r.n_chars > 300]
    assert np.quantile([r.near_edited for r in long], 0.05) > np.quantile([r.near_next for r in long], 0.95)
