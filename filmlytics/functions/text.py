"""Text expressions: Unicode-aware stripping, word counts, keyword tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab..carriage return, space, next line,
# no-break space, ogham space mark, en quad..hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = ("\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
                      "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                      "\u2028\u2029\u202f\u205f\u3000")

# A keyword token: a maximal run of Unicode letters, digits and underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# A word for counting: a maximal run of characters that are not white space.
WORD_PATTERN = r"(?U)\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.trim(_col(c), F.lit(UNICODE_WHITESPACE))


def flatten_lines(c: Column | str) -> Column:
    """Turn each line feed into a space, then strip. Carriage returns stay."""
    return strip_text(F.replace(_col(c), F.lit("\n"), F.lit(" ")))


def normalize_genre_list(c: Column | str) -> Column:
    """Replace every ``", "`` with ``","``; nothing else changes."""
    return F.replace(_col(c), F.lit(", "), F.lit(","))


def main_genre(c: Column | str) -> Column:
    """The text before the first comma, or the whole value when it has none."""
    return F.substring_index(_col(c), ",", 1)


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_col(c), F.lit(WORD_PATTERN))


def keyword_tokens(c: Column | str, min_length: int = 3) -> Column:
    """Lower-cased word tokens of ``min_length`` or more characters, in text order with repeats.

    Tokens are runs of letters, digits and underscores.
    """
    tokens = F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)
    return F.filter(tokens, lambda t: F.length(t) >= min_length)
