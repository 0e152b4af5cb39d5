"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridelake.functions.util import col

# Unicode white space (the White_Space property): tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space, en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
# The same set in Java regular expressions.
EDGE_WS = r"(?U)^\s+|\s+$"
ALL_WS = r"(?U)^\s*$"
WS_RUN = r"(?U)\s+"
# Straight and curly quote characters removed by free-text normalisation:
# " “ ” ‘ ’ '
QUOTE_CHARS = "[\"“”‘’']"


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (``F.trim`` alone
    keeps tabs). A character-set trim, no regular expression."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """True for an empty or all-white-space string, null for null."""
    return col(c).rlike(ALL_WS)


def blank_to_null(c) -> Column:
    """Empty or white-space-only text becomes null; other text is unchanged."""
    c = col(c)
    return F.when(~is_blank(c), c)


def lower_strip(c) -> Column:
    """Lowercase and strip edge white space, the form of dimension keys."""
    return F.lower(strip_ws(c))


def name_or_null(c) -> Column:
    """Lowercased, stripped name; null when the cell is null or blank."""
    s = lower_strip(c)
    return F.when(s != "", s)


@F.pandas_udf(StringType())
def ascii_fold(s: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition followed by dropping non-ASCII characters.

    Spark has no Unicode normalisation function, so this one step runs in an
    Arrow-batched Python worker.
    """
    def fold(x):
        if x is None:
            return None
        return unicodedata.normalize("NFKD", x).encode("ascii", "ignore").decode("ascii")

    return s.map(fold, na_action="ignore")


def normalize_text(c) -> Column:
    """Drop quotes, strip, collapse white space, lowercase, fold to ASCII."""
    s = F.regexp_replace(col(c), QUOTE_CHARS, "")
    s = strip_ws(s)
    s = F.regexp_replace(s, WS_RUN, " ")
    return ascii_fold(F.lower(s))
