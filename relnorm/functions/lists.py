"""Packed list cells: ``article, quantity, article, quantity, ...`` in one text.

Unpacking needs no shuffle, no window and no self-join. ``explode_pairs``
walks each list once with an anchored regular expression that takes two
tokens at a time (so an unpaired last token is left over), explodes the
pairs, and cleans the tokens with ordinary column expressions that run in
whole-stage code generation. The array forms below serve callers that keep
pairs inside the row.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relnorm.functions.parse import parse_quantity
from relnorm.functions.text import ColumnOrName, _c

# Longest token kept from a packed list, in characters.
TOKEN_CHARS = 100


def split_tokens(items: ColumnOrName, sep: str = ",", max_chars: int = TOKEN_CHARS) -> Column:
    """Split at every separator, cut each token to ``max_chars``, trim spaces.

    Empty tokens keep their place, so a missing token shifts later pairs.
    A NULL list gives NULL.
    """
    parts = F.split(_c(items), re.escape(sep), -1)
    return F.transform(parts, lambda t: F.trim(F.substring(t, 1, max_chars)))


def pair_tokens(tokens: ColumnOrName) -> Column:
    """Pair tokens 1-2, 3-4, ... into ``struct(pair_no, first, second)``.

    An unpaired last token forms no pair. Tokens at even and odd places are
    filtered apart and zipped, so the work is linear in the list length.
    """
    toks = _c(tokens)
    firsts = F.filter(toks, lambda t, i: i % 2 == 0)
    seconds = F.filter(toks, lambda t, i: i % 2 == 1)
    zipped = F.arrays_zip(firsts.alias("first"), seconds.alias("second"))
    complete = F.slice(zipped, 1, F.size(seconds))
    return F.transform(complete, lambda p, i: F.struct(
        (i + 1).cast("int").alias("pair_no"), p["first"].alias("first"),
        p["second"].alias("second")))


def unpack_pairs(items: ColumnOrName, sep: str = ",") -> Column:
    """Array of ``struct(pair_no, article, quantity_text, quantity)`` for a packed list.

    ``quantity`` is 0 for an empty token, the int value for integer text in
    range, and NULL otherwise. Use with ``inline`` to get one row per pair.
    """
    pairs = pair_tokens(split_tokens(items, sep))
    return F.transform(
        pairs,
        lambda p: F.struct(
            p["pair_no"].alias("pair_no"),
            p["first"].alias("article"),
            p["second"].alias("quantity_text"),
            parse_quantity(p["second"]).alias("quantity"),
        ),
    )


def pair_pattern(sep: str = ",") -> str:
    """Regex matching the next two tokens from where the last match ended."""
    if len(sep) != 1:
        raise ValueError("packed lists use a one-character separator")
    s = re.escape(sep)
    n = "\\" + sep if sep in "]\\^-" else sep
    return rf"\G([^{n}]*{s}[^{n}]*)(?:{s}|\z)"


def explode_pairs(df: DataFrame, items: str, keep: Sequence[str], sep: str = ",",
                  max_chars: int = TOKEN_CHARS) -> DataFrame:
    """One row per pair of each packed list: ``keep`` columns plus pair_no,
    article, quantity_text and quantity (0 for an empty token, NULL when not
    an int). NULL lists give no rows.
    """
    pairs = F.regexp_extract_all(F.col(items), F.lit(pair_pattern(sep)), 1)
    rows = df.select(*keep, F.posexplode(pairs).alias("_pos", "_pair"))
    first = F.trim(F.substring(F.substring_index("_pair", sep, 1), 1, max_chars))
    second = F.trim(F.substring(F.substring_index("_pair", sep, -1), 1, max_chars))
    return (rows.select(*keep, (F.col("_pos") + 1).cast("int").alias("pair_no"),
                        first.alias("article"), second.alias("quantity_text"))
            .withColumn("quantity", parse_quantity(F.col("quantity_text"))))
