"""Secret scanning against a plain Python scan. All credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from relnorm.llm.secrets import BASE_RULES, MORE_RULES, find_secrets, mask_secrets, scan_documents, trigram_query
from tests.conftest import data_dir

PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
PARTS = ["password", "PassWD", "secret", "token", "api_key", "APIKEY", "=", ": ", '"', "'", " ", "\n", "é", "🙂", "abcdefgh", "x1",
         "0123456789abcdef" * 2, "AKIA", "ABCDEFGH12345", "ab", "-----BEGIN RSA PRIVATE KEY-----", "ſecret=abcdefghij"]


def plain(text: str | None) -> list[tuple]:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or "", re.ASCII):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                found.append((m.start(), order, m.end(), kind))
    return sorted(found)


def test_base_spans_equal_a_plain_scan(spark):
    draw = random.Random(5)
    texts = [None, "", 'token = "secret" = "longer-value"'] + ["".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(3000)]
    table = spark.createDataFrame([(i // 2 if i % 5 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kinds string")
    rows = find_secrets(table).collect()
    assert len(rows) == len(texts) and {r.kinds for r in rows} == {"x"}
    for row in rows:
        assert [tuple(s) for s in row.secrets if s.order < 3] == plain(row.text), repr(row.text)
    assert any(s.kind == "private_key" for row in rows for s in row.secrets)
    assert find_secrets(table.limit(0)).count() == 0


def test_queries_hold_for_all_matches():
    assert trigram_query(r"[0-9a-f]{32,}") == set()
    assert trigram_query("AKIA[A-Z0-9]+") == {frozenset({frozenset({"aki", "kia"})})}
    made = {"github": "ghp_" + "a1" * 20, "slack": "xoxb-1234567890ab", "google": "AIza" + "b" * 35,
            "jwt": ".".join(["eyJ" + "a" * 12, "b" * 12, "c" * 12]), "private_key": "-----BEGIN PRIVATE KEY-----"}
    for rule in MORE_RULES:
        text = made[rule.kind].lower()
        assert re.search(rule.pattern, made[rule.kind])
        query = trigram_query(rule.pattern)
        assert query and all(any(all(t in text for t in choice) for choice in clause) for clause in query)


def test_masking(spark):
    rows = [("🙂 password=abcdefgh12 end",), ("nothing",), (None,), ("AKIA" + "A" * 12 + " and AKIA" + "B" * 12,)]
    table = spark.createDataFrame([(i, *r, "kept") for i, r in enumerate(rows)], "doc_id long, text string, secrets string")
    found = mask_secrets(table).orderBy("doc_id").collect()
    assert {r.secrets for r in found} == {"kept"}
    assert [r.text for r in found] == ["🙂 <assign> end", "nothing", None, "<access> and <access>"]


def test_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = scan_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain(texts[row.doc_id])
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest()
    assert len(BASE_RULES) == 3 and sum(r.n_assign for r in rows) > 0


def test_private_keys_are_masked_whole(spark):
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIEmadeUp+/" + "aB3/" * 13] * 25 + ["c2hvcnQ="]  # made up for the test, not a key
    body, info = "\n".join(lines), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    texts = {
        f"a\n{begin}\n{body}\n{end}\nb": "a\n<private_key>\nb",
        f"a {begin}\r\n{info}{body}\r\n{end} b": "a <private_key> b",
        f"a\n{begin}\n{body}\nThe next line": "a\n<private_key>\nThe next line",
        f"a\n{begin}\n{info}{body}": "a\n<private_key>",
        f"{begin}\n{body}\n\nwell then\n{begin}\n{body}\n{end}.": "<private_key>\n\nwell then\n<private_key>.",
        'k = "' + f"{begin}\n{body}\n".replace("\n", "\\n") + '"': 'k = "<private_key>\\n"',
        f"The line {begin} starts a key": "The line <private_key> starts a key",
        f"{begin}\n" + "no - end " * 50_000: "<private_key>\n" + "no - end " * 50_000,
    }
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in mask_secrets(table).orderBy("doc_id").collect()] == [*texts.values()]
