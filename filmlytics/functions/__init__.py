"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from filmlytics.functions.numbers import (first_digits, parse_decimal, parse_integer,
                                          parse_grouped_decimal, parse_grouped_integer,
                                          parse_whole_number)
from filmlytics.functions.text import (flatten_lines, keyword_tokens, main_genre,
                                       normalize_genre_list, strip_text, word_count)

__all__ = [
    "first_digits", "parse_decimal", "parse_integer", "parse_grouped_decimal",
    "parse_grouped_integer", "parse_whole_number", "flatten_lines", "keyword_tokens",
    "main_genre", "normalize_genre_list", "strip_text", "word_count",
]
