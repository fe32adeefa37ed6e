"""Secret scanning over a trigram inverted index.

Every rule is a regular expression. From each one a Boolean query over three-character strings
is derived that any match must satisfy. An inverted index lists the documents that hold each of
these trigrams; intersecting its postings leaves the candidates on which the expression itself
has to run. Rules that no trigram is mandatory for scan every text. All work on rows is done
by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.columns import let


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has `least` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
_BREAK = r"(?:\s|\\[nr])++"  # in program text, line breaks may be written as escapes
#: A key up to its END line; if that is missing, up to the end of its base64 lines, the last of which may be short.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/]{{40,}}+={{0,2}})++"
    rf"(?:{_BREAK}[A-Za-z0-9+/]+={{0,2}}(?![ \t]*[^\s\\\"']))?|)"
)
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
#: Strings a part of an expression may stand for before it counts as free text.
MOST_STRINGS = 32

Clause = frozenset[frozenset[str]]


def trigram_query(pattern: str) -> set[Clause]:
    """Clauses that each match meets, in lower case: of a clause's trigram sets it holds one whole.

    An empty result means that no trigram is mandatory.
    """
    clauses: set[Clause] = set()

    def close(strings: set[str]) -> None:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            clauses.add(frozenset(sets))

    def strings_of(op, value) -> set[str] | None:
        """All strings that a part can stand for, or None if they are many."""
        if op is ops.LITERAL:
            return {chr(value).lower()}
        if op is ops.SUBPATTERN:
            return joined(value[3])
        if op is ops.BRANCH:
            found = [joined(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            return {chr(code).lower() for _, code in value}
        if op is ops.MAX_REPEAT and value[1] == 1:
            once = joined(value[2])
            return once if value[0] else once and once | {""}
        return None

    def joined(parts) -> set[str] | None:
        total = {""}
        for part in parts:
            own = strings_of(*part)
            if own is None or len(own) * len(total) > MOST_STRINGS:
                return None
            total = {a + b for a in total for b in own}
        return total

    run = {""}
    for part in regex_parser.parse(pattern):
        own = strings_of(*part)
        if own is not None and len(own) * len(run) <= MOST_STRINGS:
            run = {a + b for a in run for b in own}
        else:
            close(run)
            run = own or {""}
    close(run)
    return clauses


def _candidates(documents: DataFrame, queries: dict[str, set[Clause]]) -> DataFrame:
    """doc_id and the kinds whose trigram query the document meets, from the inverted index."""
    wanted = [
        (kind, c, s, trigram, len(trigrams), len(clauses))
        for kind, clauses in queries.items()
        for c, clause in enumerate(clauses)
        for s, trigrams in enumerate(clause)
        for trigram in trigrams
    ]
    terms = documents.sparkSession.createDataFrame(
        wanted, "kind string, clause int, choice int, trigram string, n_trigrams int, n_clauses int"
    )
    lexicon = F.array(*map(F.lit, sorted({row[3] for row in wanted})))
    held = let(F.lower("text"), lambda text: F.filter(lexicon, lambda trigram: F.contains(text, trigram)))
    index = documents.select("doc_id", F.explode(held).alias("trigram")).distinct()
    return (
        index.join(F.broadcast(terms), "trigram")  # one row for each trigram of the rules
        .groupBy("doc_id", "kind", "n_clauses", "clause", "choice", "n_trigrams").count()
        .where("count = n_trigrams")
        .groupBy("doc_id", "kind", "n_clauses").agg(F.countDistinct("clause").alias("met"))
        .where("met = n_clauses")
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))  # as many as there are rules at most
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as (start, order, end, kind), in code points, end exclusive."""
    kind = "array<struct<start:int,order:int,end:int,kind:string>>"
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def walk(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.coalesce(step["hit"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(step["value"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    spans = F.aggregate(steps, start, walk, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(kind))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add `secrets` to each row: an array of (start, order, end, kind), sorted by start, then rule.

    Positions count code points and ends are exclusive. A NULL text counts as empty. All other
    columns pass through, but one named `secrets` is replaced. Rows that share a doc_id, or have none, are each scanned on their own
    text; an empty table stays empty.
    """
    texts = documents.withColumn("text", F.coalesce("text", F.lit("")))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    candidates = _candidates(texts, {kind: query for kind, query in queries.items() if query})
    candidates = candidates.select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    looked_up = documents.join(candidates, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    text = F.coalesce("text", F.lit(""))
    found = [
        F.when(F.array_contains("_kinds", rule.kind), _spans(text, rule, i)) if queries[rule.kind] else _spans(text, rule, i)
        for i, rule in enumerate(rules)
    ]
    every = F.filter(F.array(*found), lambda spans: spans.isNotNull())
    return looked_up.withColumn("secrets", F.array_sort(F.flatten(every))).drop("_candidate", "_kinds")


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Replace each secret of the texts by its kind in angle brackets; other columns stay.

    Spans that overlap an earlier one are masked together with it. Texts without secrets,
    NULL ones included, stay as they are.
    """
    found = find_secrets(documents.select("doc_id", "text", F.struct(*documents.columns).alias("_row")), rules)

    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        masked = F.concat(state["text"], between, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], masked).otherwise(state["text"]).alias("text"),
        )

    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", empty, step, rest)).otherwise(F.col("text"))
    return found.select(*(clean.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_secrets(documents).select(
        "doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(listed(F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
