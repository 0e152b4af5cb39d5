"""Date, time and calendar expressions. Timestamps are TIMESTAMP_NTZ and
never shifted by a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.text import strip_ws
from ridelake.functions.util import col

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HMS_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
HM_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})$"
# H:M:S, or H:M when the seconds group is absent.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?$"
# The line ends that ``$`` in a Java pattern lets stand after the last part.
LINE_ENDS = "\n\r\x85\u2028\u2029"


def parse_iso_date(c) -> Column:
    """A real calendar date written YYYY-MM-DD (edge white space allowed).

    Ten characters of which eight digits and two dashes, at the places the
    strict ``yyyy-MM-dd`` parse then checks; no regular expression.
    """
    t = strip_ws(col(c))
    shape = (F.length(t) == 10) & (F.translate(t, "0123456789", "") == "--") \
        & (F.substring(t, 5, 1) == "-") & (F.substring(t, 8, 1) == "-")
    return F.when(shape, F.try_to_date(t, "yyyy-MM-dd"))


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def parse_time_parts(c, allow_hour_minute: bool = True) -> Column:
    """Struct (h, m, s) from H:M:S text, else H:M with seconds 0; null when
    the text does not parse or a part is out of range."""
    c = col(c)
    hms = c.rlike(HMS_PATTERN)
    h = F.when(hms, _part(c, HMS_PATTERN, 1))
    m = F.when(hms, _part(c, HMS_PATTERN, 2))
    s = F.when(hms, _part(c, HMS_PATTERN, 3))
    if allow_hour_minute:
        hm = ~hms & c.rlike(HM_PATTERN)
        h = F.when(hm, _part(c, HM_PATTERN, 1)).otherwise(h)
        m = F.when(hm, _part(c, HM_PATTERN, 2)).otherwise(m)
        s = F.when(hm, F.lit(0)).otherwise(s)
    ok = (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, F.struct(h.alias("h"), m.alias("m"), s.alias("s")))


def format_time(parts: Column) -> Column:
    """HH:mm:ss text of a parsed time struct."""
    return F.when(parts.isNotNull(),
                  F.format_string("%02d:%02d:%02d", parts["h"], parts["m"], parts["s"]))


def combine_date_time(date: Column, parts: Column) -> Column:
    """Exact timestamp from a date and a time struct; null if either is null."""
    return F.when(
        date.isNotNull() & parts.isNotNull(),
        F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                             parts["h"], parts["m"], parts["s"]),
    )


def floor_hour(ts) -> Column:
    """Truncate to the hour without any time-zone round trip."""
    ts = col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def weekday_monday0(ts) -> Column:
    """Weekday with Monday 0 ... Sunday 6."""
    return F.weekday(col(ts))


def weekend_flag(ts) -> Column:
    return (F.weekday(col(ts)) >= 5).cast("int")


def calendar_columns(ts, prefix_hour: bool = True) -> dict[str, Column]:
    """hour, dow (Monday 0), is_weekend, month of a timestamp column."""
    ts = col(ts)
    return {
        "hour": F.hour(ts),
        "dow": weekday_monday0(ts),
        "is_weekend": weekend_flag(ts),
        "month": F.month(ts),
    }


def add_hours(ts, n) -> Column:
    """``ts`` plus ``n`` hours (``n`` an int column or literal)."""
    return F.timestamp_add("HOUR", n if isinstance(n, Column) else F.lit(n), col(ts))
