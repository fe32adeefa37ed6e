"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay.

    Spark's ``trim`` strips exactly the ASCII space, which is the rule the
    shop's loads use everywhere.
    """
    return F.trim(_c(c))


def blank_or_null(c: ColumnOrName) -> Column:
    """True when the text is NULL or empty after trimming spaces."""
    t = trim_spaces(c)
    return t.isNull() | (t == F.lit(""))


def fold_case(c: ColumnOrName) -> Column:
    """Trim spaces, then Unicode lower case: the key under which spellings are alike."""
    return F.lower(trim_spaces(c))


# Unicode white space characters (the White_Space property), as a regex class.
WHITESPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                    r"\x{202F}\x{205F}\x{3000}]")


def squeeze_whitespace(c: ColumnOrName) -> Column:
    """Make every run of Unicode white space one U+0020 and strip the ends."""
    squeezed = F.regexp_replace(_c(c), WHITESPACE_CLASS + "+", " ")
    return F.regexp_replace(squeezed, r"^ | \z", "")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form (Arrow-batched; Spark has no built-in normaliser)."""
    return s.map(lambda x: x if x is None else unicodedata.normalize("NFC", x))


def normalize_name(c: ColumnOrName) -> Column:
    """NFC, white space runs to one space, ends stripped; case is kept."""
    return squeeze_whitespace(nfc(_c(c)))


def column_name_from_caption(c: ColumnOrName) -> Column:
    """Header caption to column name: trim spaces, then spaces and hyphens to ``_``."""
    return F.translate(trim_spaces(c), " -", "__")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))
