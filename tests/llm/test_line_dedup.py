"""Near-duplicate lines against all pairs of made-up lines, and of documents."""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np

from relnorm.llm.line_dedup import EDITS, LEAST_CHARS, LEAST_WORDS, _TextLines, dedup_document_lines, drop_repeated_lines, edit_distance, repeated_lines
from relnorm.llm.spans import word_hashes
from tests.conftest import data_dir


def full_distance(a: str | list[str], b: str | list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(draw: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        at = draw.randrange(len(line) + 1)
        line = line[:at] + draw.choice(["", "x", "é"]) + line[at + draw.randint(0, 1) :]
    return line


def test_banded_distance_equals_the_full_table():
    draw = random.Random(7)
    for most in (1, 2, 3, 5):
        for _ in range(4000):
            a = "".join(draw.choices("abé", k=draw.randint(0, 14)))
            b = edited(draw, a, draw.randint(0, 6))
            assert edit_distance(a, b, most) == min(full_distance(a, b), most + 1), (a, b, most)


def edited_words(draw: random.Random, line: str, edits: int) -> str:
    words = line.split()
    for _ in range(edits):
        at = draw.randrange(len(words) + 1)
        words[at : at + draw.randint(0, 1)] = draw.choice([[], ["extraordinarily"], ["é"]])
    return " ".join(words)


def all_pairs(rows: list[tuple], least_chars: int = LEAST_CHARS) -> set[tuple]:
    """(doc_id, line_no, first doc_id, first line_no) of each repeated line, by comparing all pairs."""
    lines = [(i, k, line.strip(" \t\x0b\x0c\r")) for i, text in rows for k, line in enumerate((text or "").split("\n"), 1)]
    lines = sorted((i, k, tuple(line.split())) for i, k, line in lines if line and len(line) >= least_chars)
    root = list(range(len(lines)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    @cache
    def alike(a, b):
        return a == b or min(len(a), len(b)) >= LEAST_WORDS and abs(len(a) - len(b)) <= EDITS and full_distance(a, b) <= EDITS

    for i in range(len(lines)):
        for j in range(i):
            if alike(lines[j][2], lines[i][2]):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {(*lines[i][:2], *lines[top(i)][:2]) for i in range(len(lines)) if top(i) != i}


def test_groups_equal_all_pairs(spark):
    draw = random.Random(9)
    seeds = [" ".join(draw.choices(["the", "é", "old", "harbour", "b"], k=length)) for length in [1, 4, 9, 10, 11, 12, 13, 15, 20, 41] * 2]
    rows = []
    for i in range(80):
        lines = [edited_words(draw, draw.choice(seeds), draw.randint(0, 3)) for _ in range(draw.randint(0, 5))]
        rows.append((i, draw.choice(["\n", "\n\n", " \n\t"]).join(lines)))
    table = spark.createDataFrame([*rows, (99, None), (3, rows[3][1])], "doc_id long, text string").repartition(4)
    for least in (LEAST_CHARS, 1):
        got = {(r.doc_id, r.line_no, r.first_doc_id, r.first_line_no) for r in repeated_lines(table, least).collect()}
        assert got == all_pairs(rows, least)


def test_lines_one_word_apart_share_an_end():
    for size in range(LEAST_WORDS, 90):
        words = [f"w{i}" for i in range(size)]
        lines = [words[:at] + new + words[at + gone :] for at in range(size) for new, gone in ((["x"], 1), (["x"], 0), ([], 1))]
        lines = [words] + [line for line in lines if len(line) >= LEAST_WORDS]
        data = np.frombuffer("\n".join(map(" ".join, lines)).encode(), np.uint8)
        found = _TextLines(data, np.array([0, len(data)]), 1)
        keys = [set(k[c].tolist()) for k, c in zip(*found.ends(np.arange(len(lines))))]
        assert len(keys) == len(lines) and all(keys[0] & other for other in keys), size


def test_words_have_the_same_hash_only_if_equal():
    draw = random.Random(2)
    words = ["thbleble.", "thblebleble.", *("".join(draw.choices("abé", k=draw.randint(1, 40))) for _ in range(20_000))]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.append(np.flatnonzero(data == 0x20), len(data))
    codes = word_hashes(data, np.append(0, ends[:-1] + 1), ends).tolist()
    assert len(set(codes)) == len(set(words)) == len(set(zip(words, codes)))


def test_texts_are_read_twice_at_most(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join("x" if k == draw.randrange(40) else w for k, w in enumerate(words)) + f"\n{i} " * 20) for i in range(50)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_lines(table.mapInArrow(counted, table.schema)).count() > 0
    assert read.value <= 2 * len(rows)


def test_one_replaced_word_is_found_at_every_length(spark):
    draw = random.Random(5)
    rows = []
    for size in [*range(LEAST_WORDS, 80), 400, 20_000]:
        words = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        rows.append((2 * size, " ".join(words)))
        words[draw.randrange(size)] = "incomprehensibilities"
        rows.append((2 * size + 1, "  ".join(words)))
    got = {(r.doc_id, r.first_doc_id) for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i, i - 1) for i, _ in rows if i % 2}


def test_copies_with_several_changed_words_stay_apart(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    rows = [(0, " ".join(words))]
    for i in range(1, 400):
        changed = draw.sample(range(60), draw.choice([1, 4, 5]))
        rows.append((i, " ".join(f"x{i}" if k in changed else w for k, w in enumerate(words))))
    got = {(r.doc_id, r.first_doc_id) for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i, 0) for i, text in rows if text.count("x") == 1}


def test_removal_keeps_rows_and_whole_copies(spark):
    notice = "This page was printed by the town library in spring."
    own = ["The baker opened the shop before the sun was up again.", "Nobody had seen the old ferry since the storm last year."]
    rows = [(1, f"{own[0]}\n{notice}\n{own[1]}", "a"), (2, f"Bread, rolls and cakes were sold out by nine o'clock.\n{notice}!\nThe end", None),
            (3, f"{own[0]}\n{notice}\n{own[1]}", "c"), (4, None, "d"), (None, "", "e"), (2, None, "f")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, copy_id string")).collect()
    assert sorted(((r.doc_id or 0, r.text or "", r.copy_id or "") for r in got)) == sorted(
        (i or 0, (t or "").replace(f"\n{notice}!", ""), c or "") for i, t, c in rows
    )
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_made_of_lines_from_several_documents_lose_them(spark):
    lines = ["The baker opened the shop before the sun was up again.", "Nobody had seen the old ferry since the storm last year.",
             "All trains to the coast were late because of the snow.", "A letter from the lighthouse took three weeks to arrive."]
    rows = [(1, f"{lines[0]}\n{lines[1]}"), (2, f"{lines[2]}\n{lines[3]}"), (3, f"{lines[0]}\n{lines[2]}\nOwn words"),
            (4, f"{lines[0]}\nMine"), (5, f"{lines[2]}\n{lines[3]}"), (6, "\n".join(["Over and over and over again."] * 3))]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {3: "Own words", 4: "Mine", 6: "Over and over and over again."}


def test_repeats_are_listed_without_moving_texts(spark, capsys):
    dedup_document_lines(spark, data_dir("sf0.001")).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not any(re.search(r"\btext#", columns) for columns in moved)


def test_documents(spark):
    folder = data_dir("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows = dedup_document_lines(spark, folder).collect()
    assert len(rows) == documents.count() and all(r.n_repeated == len(r.repeats) for r in rows)
    got = {(r.doc_id, x.line_no, x.first_doc_id, x.first_line_no) for r in rows for x in r.repeats}
    exact: dict = {}
    for r in documents.orderBy("doc_id").collect():
        for k, line in enumerate((r.text or "").split("\n"), 1):
            if len(line.strip(" \t\x0b\x0c\r")) >= LEAST_CHARS and exact.setdefault(line.strip(" \t\x0b\x0c\r"), r.doc_id) != r.doc_id:
                assert any(g[:2] == (r.doc_id, k) for g in got)
