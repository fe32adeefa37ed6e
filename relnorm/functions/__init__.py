"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from relnorm.functions.lists import explode_pairs, pair_tokens, split_tokens, unpack_pairs
from relnorm.functions.parse import (
    parse_bigint,
    parse_day_first_date,
    parse_grouped_decimal,
    parse_int,
    parse_quantity,
    is_integer_text,
    is_plain_decimal_text,
)
from relnorm.functions.text import (
    blank_or_null,
    column_name_from_caption,
    fold_case,
    nfc,
    normalize_name,
    squeeze_whitespace,
    trim_spaces,
    utc_date,
)

__all__ = [
    "blank_or_null", "column_name_from_caption", "explode_pairs", "fold_case", "is_integer_text",
    "is_plain_decimal_text", "nfc", "normalize_name", "pair_tokens", "parse_bigint", "parse_day_first_date",
    "parse_grouped_decimal", "parse_int", "parse_quantity", "split_tokens",
    "squeeze_whitespace", "trim_spaces", "unpack_pairs", "utc_date",
]
