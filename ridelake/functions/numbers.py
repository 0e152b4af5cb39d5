"""Numeric parsing and clipping expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.text import strip_ws
from ridelake.functions.util import col

# A plain number: optional sign, digits with an optional fraction (or a
# leading-point fraction), optional exponent. Spark's own cast also accepts
# forms such as '1d' or 'Infinity', so the pattern guards it.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def finite_or_null(x: Column) -> Column:
    """NaN and infinities become null, the only missing value Spark sorts sanely."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


NUMBER_CHARS = "0123456789.+-eE"


def plain_number_text(t: Column) -> Column:
    """True when ``t`` holds only digits, '.', signs and exponent marks.

    With Spark's strict cast this accepts exactly ``NUMBER_PATTERN``: the
    cast rejects malformed arrangements of those characters, and the
    character check rejects the extra forms the cast allows ('1d', 'NaN',
    'Infinity', hex). A character translation is far cheaper than a regex.
    """
    return (F.length(t) > 0) & (F.translate(t, NUMBER_CHARS, "") == "")


def parse_number(c) -> Column:
    """Text to double: trimmed plain numbers only, anything else null."""
    t = strip_ws(col(c))
    return finite_or_null(F.when(plain_number_text(t), t.try_cast("double")))


def clip(c, lo=None, hi=None) -> Column:
    """Clamp into [lo, hi]; null stays null (``least``/``greatest`` skip nulls)."""
    x = col(c)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    return out.cast("double")
