"""Line-first quality cleaning: bad lines go first, then documents that lose too much text.

Each line is judged on its own by rules on punctuation, navigation and boilerplate. Lines that
fail are removed. A document is rejected when a base rule fails (too few words, or too many
words in repeated passages) or when the removed lines held more than `MOST_LOST` of its
characters. Everything runs in Spark's own expressions, row by row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.columns import WORD_BREAKS, array_total, let, occurrences

SYMBOLS = "#*$%&|<>"
#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED = 20  # percent of the words
#: Lines with more symbols, or more exclamation and question marks, per visible character.
MOST_SYMBOLS = MOST_SHOUTS = 0.15
#: Lines with at least so many separators, and so many per visible character, are menus.
NAVIGATION_MARKS, LEAST_MARKS, MOST_MARKS = "|»›·•", 3, 0.05
BOILERPLATE = (
    r"(?i)^\W*(all rights reserved|copyright (\(c\)|©|\d{4})|©|licensed under|released under the|this work is licensed"
    r"|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies|sign (in|up)\b|log ?in\b"
    r"|subscribe to|share (this|on)\b|click here|read more|skip to (main )?content|enable javascript)"
)
#: Boilerplate lines are short; longer ones are prose that happens to begin like one.
BOILERPLATE_CHARS = 120
#: Share of a document's visible characters that may be removed before it is rejected.
MOST_LOST = 0.5


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more, the first one included."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW)))
    )

    def covered(codes: Column) -> Column:
        placed = F.array_sort(F.transform(codes, lambda code, i: F.struct(code.alias("code"), i.alias("at"))))

        def again(pairs: Column) -> Column:
            same = lambda pair, k: (k >= 0) & (k < F.size(pairs)) & (F.get(pairs, k)["code"] == pair["code"])
            found = F.filter(pairs, lambda pair, k: same(pair, k - 1) | same(pair, k + 1))
            return F.array_sort(F.transform(found, lambda pair: pair["at"]))

        gaps = lambda at: F.transform(
            at, lambda here, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), here - F.get(at, k - 1))).cast("long")
        )
        return let(let(placed, again), lambda at: array_total(gaps(at)))

    count = let(windows, lambda codes: F.when(F.size(F.array_distinct(codes)) < F.size(codes), covered(codes)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0).cast("long")


def _line_facts(line: Column) -> Column:
    """The line, its visible characters and symbols, and whether it passes every line rule."""
    visible = F.length(F.translate(line, WORD_BREAKS, ""))

    def judged(chars: Column) -> Column:
        symbols = occurrences(line, SYMBOLS)

        def fact(marks: Column) -> Column:
            menus = occurrences(line, NAVIGATION_MARKS)
            failed = (
                (marks > chars * MOST_SYMBOLS)
                | (occurrences(line, "!?") > chars * MOST_SHOUTS)
                | let(menus, lambda n: (n >= LEAST_MARKS) & (n > chars * MOST_MARKS))
                | (chars <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)
            )
            return F.struct(
                line.alias("line"), chars.cast("long").alias("chars"), marks.cast("long").alias("symbols"),
                ((chars == 0) | ~failed).alias("good"),
            )

        return let(symbols, fact)

    return let(visible, judged)


def clean_documents(documents: DataFrame) -> DataFrame:
    """Judge the whole text of each row; all input columns but those named below pass through.

    Adds (and replaces, where a column has the same name): n_words, word_chars, n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words, base_failed,
    clean_text (the lines that pass, in order), lost_chars (visible characters of removed
    lines) and kept. A NULL text has no words, so it fails, with an empty clean_text. Repeated rows
    are judged alike, each on its own; NULLs in other columns don't matter; an empty table
    stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.transform(F.split(text, "\n"), _line_facts)

    def line_totals(facts: Column) -> Column:
        spoken = F.transform(F.filter(facts, lambda f: f["chars"] > 0), lambda f: f["line"])
        return F.struct(
            array_total(facts["chars"]).alias("word_chars"),
            array_total(facts["symbols"]).alias("n_symbols"),
            let(spoken, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            array_total(F.filter(facts, lambda f: ~f["good"])["chars"]).alias("lost_chars"),
            F.array_join(F.filter(facts, lambda f: f["good"])["line"], "\n").alias("clean_text"),
        )

    of_words = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    judged = documents.withColumns({"_words": of_words, "_lines": let(lines, line_totals)})
    judged = judged.withColumns(
        {c: F.col(f"_words.{c}") for c in ("n_words", "n_repeat_words")}
        | {c: F.col(f"_lines.{c}") for c in ("word_chars", "n_symbols", "n_dup_lines", "lost_chars", "clean_text")}
    ).drop("_words", "_lines")
    base = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", base).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_chars") <= F.col("word_chars") * MOST_LOST)
    )


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures and the verdict for every document."""
    return clean_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
