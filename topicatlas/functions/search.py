"""Title search predicates.

The map front ends search titles with a case-insensitive regular
expression, unanchored.  Java needs the `u` flag as well as `i` for
non-ASCII letters such as É/é to fold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_FLAGS = "(?iu)"


def quote_literal(text: str) -> str:
    """Regex matching `text` literally, every metacharacter escaped."""
    return "".join("\\" + ch if not ch.isalnum() and ch != " " and ord(ch) < 128 else ch for ch in text)


def title_matches(title, pattern: str, literal: bool = False) -> Column:
    """True where the title holds a match of `pattern`; the empty pattern keeps all.

    A null title never matches a non-empty pattern.  With `literal`, the
    pattern is plain text and characters like '(' or '+' mean themselves.
    """
    title = F.col(title) if isinstance(title, str) else title
    if pattern == "":
        return F.lit(True)
    regex = quote_literal(pattern) if literal else pattern
    return F.coalesce(title.rlike(CASE_FLAGS + regex), F.lit(False))


def title_matches_column(title, pattern) -> Column:
    """Like `title_matches`, with the pattern taken from a column per row."""
    title = F.col(title) if isinstance(title, str) else title
    pattern = F.col(pattern) if isinstance(pattern, str) else pattern
    hit = title.isNotNull() & F.coalesce(F.regexp_like(title, F.concat(F.lit(CASE_FLAGS), pattern)), F.lit(False))
    return (pattern == F.lit("")) | hit


def is_valid_pattern(pattern) -> Column:
    """Whether a pattern column holds a valid regular expression; a null one isn't."""
    pattern = F.col(pattern) if isinstance(pattern, str) else pattern
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.concat(F.lit(CASE_FLAGS), pattern))
    return pattern.isNotNull() & compiled.isNotNull()
