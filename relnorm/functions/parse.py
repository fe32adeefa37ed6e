"""Strict and lenient parsing of typed values held as text.

Every parser validates the text with a pattern first and only then casts with
``try_cast``: Spark's casts forgive padding and other forms the loads must
reject, and ``try_cast`` turns out-of-range values into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relnorm.functions.text import ColumnOrName, _c, trim_spaces

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DAY_FIRST_DATE_TEXT = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
# Digit grouping characters removed from prices: space and no-break space.
GROUPING_CHARS = "\u0020\u00a0"


def is_integer_text(c: ColumnOrName) -> Column:
    """Optionally signed run of ASCII digits, after trimming spaces."""
    return trim_spaces(c).rlike(INTEGER_TEXT)


def _integer(c: ColumnOrName, sql_type: str) -> Column:
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(sql_type))


def parse_int(c: ColumnOrName) -> Column:
    """Trimmed, optionally signed integer text in int range, else NULL."""
    return _integer(c, "int")


def parse_bigint(c: ColumnOrName) -> Column:
    """Trimmed, optionally signed integer text in bigint range, else NULL."""
    return _integer(c, "bigint")


def parse_quantity(token: ColumnOrName) -> Column:
    """Quantity token of a packed list: empty is 0, else an int, else NULL."""
    t = trim_spaces(token)
    return F.when(t == F.lit(""), F.lit(0)).otherwise(parse_int(t))


def degrouped(c: ColumnOrName) -> Column:
    """Delete digit-grouping spaces and no-break spaces anywhere in the text."""
    return F.translate(_c(c), GROUPING_CHARS, "")


def is_plain_decimal_text(c: ColumnOrName) -> Column:
    """Optional sign, digits, optional point and digits, once grouping is removed."""
    return degrouped(c).rlike(PLAIN_DECIMAL_TEXT)


def parse_grouped_decimal(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Price text such as ``1 250`` or ``314.871`` as a decimal rounded half up.

    A comma is never a decimal mark. Values that do not fit the type are NULL.
    """
    d = degrouped(c)
    return F.when(d.rlike(PLAIN_DECIMAL_TEXT), d.try_cast(f"decimal({precision},{scale})"))


def parse_day_first_date(c: ColumnOrName) -> Column:
    """Exact ``dd.MM.yyyy`` text naming a real calendar day, else NULL.

    The pattern check rejects ISO dates and single-digit days; the strict
    parser rejects impossible days such as 30.02; year 0000 is no calendar year.
    """
    t = trim_spaces(c)
    ok = t.rlike(DAY_FIRST_DATE_TEXT) & (F.substring(t, 7, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_date(t, "dd.MM.yyyy"))
