"""Line rules against a plain Python version, and against labelled documents."""

from __future__ import annotations

import re
from collections import Counter

from relnorm.llm.line_rules import clean_documents, judge_documents
from tests.conftest import data_dir

# Texts made up for the tests.
PROSE = "The miller of the old town walked down to the river every single morning."
TEXTS = [
    None, "", " \t\n\r ", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, PROSE, f"{PROSE}\n{PROSE}\n\n{PROSE}",
    "Home | News | Sport | Weather | Contact\n" + PROSE, "WIN!! NOW!! " * 12, "é ü à　b\x0bc\x1cd 你好 🙂",
    "q#w* e$ r% t& y| u< i> o\n" * 3, " ".join(f"w{i}" for i in range(12)) + " w3 w4 w5 w6 w7 w8 z",
    "\n".join(["a b", " a b", "a b", "", "", "a b "]), " ".join(str(i % 977) for i in range(30_000)),
    "All rights reserved.\n" + PROSE,
]


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def figures(row) -> tuple:
    return (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)


def test_figures_equal_plain_counts(spark):
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, n_words long")
    rows = clean_documents(table).collect()
    assert len(rows) == len(table.collect())
    for row in rows:
        assert figures(row) == plain(row.text), repr((row.text or "")[:60])
    by_text = {row.text: row for row in rows}
    assert by_text["All rights reserved.\n" + PROSE].clean_text == PROSE
    assert by_text["Home | News | Sport | Weather | Contact\n" + PROSE].clean_text == PROSE
    assert by_text[PROSE].kept and not by_text["WIN!! NOW!! " * 12].kept and not by_text[None].kept
    assert clean_documents(table.limit(0)).count() == 0


def test_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = {r.doc_id: r for r in judge_documents(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    assert all(figures(rows[i]) == plain(text) for i, text in texts.items())
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    clean = [rows[i].kept for i, quality in labels.items() if quality == 1 and not rows[i].base_failed]
    junk = [rows[i].kept for i, quality in labels.items() if quality == 0]
    assert sum(clean) > 0.97 * len(clean) and sum(junk) < 0.25 * len(junk), (sum(clean), len(clean), sum(junk), len(junk))
