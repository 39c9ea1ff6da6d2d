"""Column-level building blocks: text rules, lenient parsers and exact decimal ratios."""

from martforge.functions.text import (
    blank_to_null, default_if_blank, imputed_email, is_blank, lower_or_default, sentence_case, trim_spaces,
    upper_or_null,
)
from martforge.functions.parsing import parse_day, parse_percent, parse_price, parse_quantity
from martforge.functions.arithmetic import date_key, round_ratio

__all__ = [
    "blank_to_null", "default_if_blank", "imputed_email", "is_blank", "lower_or_default",
    "sentence_case", "trim_spaces", "upper_or_null",
    "parse_day", "parse_percent", "parse_price", "parse_quantity",
    "date_key", "round_ratio",
]
