"""Column -> Column helpers shared by every map and report.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python counts these characters as whitespace: tab to carriage return,
# the four information separators U+001C-U+001F, next line U+0085 and every
# Unicode separator (category Z).  Java's \s misses most of them.
WHITESPACE_RUN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"

# Placeholder texts shown by the map front ends.
UNKNOWN_CLUSTER = "Unknown Cluster"
UNTITLED = "Untitled"
NOT_AVAILABLE = "N/A"
TOPIC_PREFIX = "Topic "
TREND_UNIT = "abstracts"
UP_ARROW = "↑"
DOWN_ARROW = "↓"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A floating value with NaN read as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def fill_int(c, default: int = 0) -> Column:
    """Missing (null or NaN) becomes `default`, then truncate toward zero.

    Goes through double so that text such as '2019.0' converts under ANSI
    mode, where a direct cast to long would fail.
    """
    d = _col(c).cast("double")
    return F.coalesce(F.nanvl(d, F.lit(float(default))), F.lit(float(default))).cast("long")


def fill_zero(c) -> Column:
    """A whole-number column with null read as 0."""
    return F.coalesce(_col(c), F.lit(0).cast("long"))


def as_whole_number(c) -> Column:
    """A floating year as long, keeping null; NaN also gives null."""
    return nan_to_null(_col(c).cast("double")).cast("long")


def fallback_label(name, topic_id, prefix: str = TOPIC_PREFIX) -> Column:
    """Missing topic name built from the unpadded topic number: 'Topic 7'."""
    return F.coalesce(_col(name), F.concat(F.lit(prefix), _col(topic_id).cast("string")))


def fill_blank(c, value: str) -> Column:
    """Null or empty text replaced by a placeholder; blanks of spaces stay."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(value))


def zero_pad(c, width: int = 2) -> Column:
    """Integer topic id as decimal text padded with zeros to `width`.

    Never cuts wider numbers (100 stays '100'); null reads as 0.
    """
    return F.format_string(f"%0{width}d", fill_zero(c))


def round_coord(c, digits: int = 4) -> Column:
    """Round half to even on the scaled value, as NumPy does.

    `rint(x * 10^d) / 10^d` reproduces NumPy exactly, where Spark's
    `round`/`bround` on decimals do not.  Adding 0.0 turns -0.0 into 0.0.
    NaN gives null.
    """
    scale = float(10 ** digits)
    return F.rint(nan_to_null(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def collapse_whitespace(c) -> Column:
    """Every whitespace run becomes one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def title_normal_form(c) -> Column:
    """Trimmed, whitespace runs made one space, lower-cased."""
    return F.lower(collapse_whitespace(c))


def clamp(c, lo, hi) -> Column:
    """Limit to [lo, hi]; null stays null (greatest/least would not)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def clamp_scale(c, lo: float = -25, hi: float = 25) -> Column:
    """Position of a clamped value on a 0-1 diverging scale."""
    return (clamp(c, lo, hi) - F.lit(lo)).cast("double") / F.lit(float(hi - lo))


def trend_label(c, unit: str = TREND_UNIT) -> Column:
    """Arrow and absolute size: '↑ 0 abstracts', '↓ 8 abstracts'.

    Zero counts as up.
    """
    c = _col(c)
    arrow = F.when(c >= 0, F.lit(UP_ARROW)).otherwise(F.lit(DOWN_ARROW))
    return F.concat(arrow, F.lit(" "), F.abs(c).cast("string"), F.lit(" "), F.lit(unit))


def code_points(c) -> Column:
    """Length in Unicode code points (Spark counts code points, not UTF-16 units)."""
    return F.char_length(_col(c)).cast("long")


def null_safe_key(*cols) -> Column:
    """A struct of key columns whose plain equality also matches nulls.

    Joining and grouping on the same struct lets Spark reuse one hash
    partitioning for both, where `eqNullSafe` would reshuffle.
    """
    return F.struct(*[_col(c) for c in cols])
