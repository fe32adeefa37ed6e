"""Column helpers shared by the operators that run inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and U+0009 to U+000D, which separate words.
WORD_BREAKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def occurrences(text: Column, characters: str) -> Column:
    """How many characters of `text` are among `characters`."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def array_total(values: Column) -> Column:
    """Sum of an array of long values; 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + value)
