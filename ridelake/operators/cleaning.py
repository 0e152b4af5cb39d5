"""Cleaning of staged booking rows: text, numbers, dates, bounds, status."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import numbers, text, timeparse
from ridelake.functions.util import where_once
from ridelake.operators.keys import number_rows
from ridelake.sources.bookings import MEASURE_NAMES

# Plausible ranges kept for modelling: (low, high, low end open).
TRIP_BOUNDS = {
    "ride_distance_km": (0.0, 60.0, True),
    "booking_value": (0.0, 2000.0, False),
    "avg_ctat_min": (0.0, 240.0, True),
}
TRIMMED_TEXT = ["pickup_location", "drop_location", "vehicle_type", "booking_status"]
FREE_TEXT = ["pickup_location", "drop_location", "vehicle_type", "booking_status",
             "customer_cancel_reason", "driver_cancel_reason", "incomplete_reason"]


def blank_cells_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Empty and white-space-only text cells become null."""
    columns = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: text.blank_to_null(c) for c in columns})


def trim_text(df: DataFrame, columns: Iterable[str] = TRIMMED_TEXT) -> DataFrame:
    """Strip edge white space (tabs included); case and inner spaces stay."""
    return df.withColumns({c: text.strip_ws(c) for c in columns})


def normalize_free_text(df: DataFrame, columns: Iterable[str] = FREE_TEXT) -> DataFrame:
    return df.withColumns({c: text.normalize_text(c) for c in columns})


def coerce_measures(df: DataFrame, names: dict[str, str] = MEASURE_NAMES,
                    drop_source: bool = True) -> DataFrame:
    """Parse the numeric booking cells into doubles under their measure names.

    Written as staged projections (strip, then cast, then finiteness) so
    each regular expression runs once per cell and the generated code of
    the stage stays small.
    """
    tmp = {src: f"__num_{i}" for i, src in enumerate(names)}
    out = df.withColumns({t: text.strip_ws(src) for src, t in tmp.items()})
    out = out.withColumns({t: F.when(numbers.plain_number_text(F.col(t)), F.col(t).try_cast("double"))
                           for t in tmp.values()})
    if drop_source:
        out = out.drop(*[s for s, d in names.items() if s != d])
    out = out.withColumns({names[src]: numbers.finite_or_null(F.col(t)) for src, t in tmp.items()})
    return out.drop(*tmp.values())


def parse_date_time(df: DataFrame, date_col: str = "booking_date",
                    time_col: str = "booking_time") -> DataFrame:
    """Add ``date``, ``time`` (HH:mm:ss) and ``ts_exact``.

    The time is matched once and then cut at its colons, as a pattern search for
    each part and a formatter cost more than all other parsing. A final line
    end, which the pattern allows, is dropped before the cut.
    """
    t = F.col(time_col)
    out = df.withColumns({
        "date": timeparse.parse_iso_date(date_col),
        "__parts": F.when(t.rlike(timeparse.TIME_PATTERN), F.split(F.translate(t, timeparse.LINE_ENDS, ""), ":")),
    })
    out = out.withColumns({"__th": F.get("__parts", F.lit(0)), "__tm": F.get("__parts", F.lit(1)),
                           "__ts": F.when(F.col("__parts").isNotNull(), F.coalesce(F.get("__parts", F.lit(2)), F.lit("00")))})
    ok = (F.col("__th").try_cast("int") <= 23) & (F.col("__tm").try_cast("int") <= 59) & (F.col("__ts").try_cast("int") <= 59)
    out = out.withColumn("time", F.when(ok, F.concat_ws(":", *[F.lpad(c, 2, "0") for c in ("__th", "__tm", "__ts")])))
    out = out.withColumn("ts_exact", F.when(F.col("time").isNotNull() & F.col("date").isNotNull(), F.make_timestamp_ntz(
        F.year("date"), F.month("date"), F.dayofmonth("date"), *[F.col(c).try_cast("int") for c in ("__th", "__tm", "__ts")])))
    return out.drop("__parts", "__th", "__tm", "__ts")


def calendar_features(df: DataFrame, ts_col: str = "ts_exact") -> DataFrame:
    """ts_hour, hour, dow (Monday 0), is_weekend, month and year."""
    ts = F.col(ts_col)
    return df.withColumns({
        "ts_hour": timeparse.floor_hour(ts),
        "hour": F.hour(ts),
        "dow": timeparse.weekday_monday0(ts),
        "is_weekend": timeparse.weekend_flag(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    })


def bounds_condition(bounds: dict = TRIP_BOUNDS):
    cond = F.lit(True)
    for c, (lo, hi, open_low) in bounds.items():
        low = F.col(c) > lo if open_low else F.col(c) >= lo
        cond = cond & low & (F.col(c) <= hi)
    # A null comparison is null, which ``where`` treats as false.
    return cond


def filter_bounds(df: DataFrame, bounds: dict = TRIP_BOUNDS) -> DataFrame:
    return where_once(df, bounds_condition(bounds), carry=list(bounds))


def completed_condition(status_col: str = "booking_status", strip: bool = True):
    s = text.strip_ws(status_col) if strip else F.col(status_col)
    return F.lower(s) == "completed"


def filter_completed(df: DataFrame, status_col: str = "booking_status",
                     strip: bool = True) -> DataFrame:
    """Keep completed bookings whatever their case (and padding if ``strip``)."""
    return df.where(completed_condition(status_col, strip))


def trip_order() -> list:
    """Booking time, then booking id (nulls last), file and line: a total
    order of the export rows."""
    return [F.col("ts_exact").asc(), F.col("booking_id").asc_nulls_last(),
            F.col("source_file").asc(), F.col("line_no").asc()]


def assign_trip_id(df: DataFrame, id_col: str = "trip_id") -> DataFrame:
    """Number rows 1..n by booking time with a total tie-break, so trip
    numbers depend on the data only, never on partitioning."""
    return number_rows(df, trip_order(), id_col=id_col)


def fallback_booking_id(df: DataFrame, order: list, id_col: str = "booking_id") -> DataFrame:
    """When the export has no booking-id column, use the 0-based row position
    (in ``order``) as the id text."""
    if id_col in df.columns:
        return df
    return (number_rows(df, order, id_col="__pos", start=0)
            .withColumn(id_col, F.col("__pos").cast("string")).drop("__pos"))


CLEAN_TRIP_COLUMNS = [
    "trip_id", "source_file", "line_no", "booking_id", "booking_status", "customer_id",
    "vehicle_type", "pickup_location", "drop_location", "date", "time", "ts_exact",
    "ts_hour", "hour", "dow", "is_weekend", "month", "year", "ride_distance_km",
    "booking_value", "avg_ctat_min", "avg_vtat_min", "driver_ratings", "customer_rating",
]


# Columns derived from the date and time text: the costly part of parsing.
TIME_DERIVED = ["date", "time", "ts_exact", "ts_hour", "hour", "dow", "is_weekend", "month", "year"]


def with_timestamp(parsed: DataFrame) -> DataFrame:
    """Rows whose date and time both parsed."""
    return where_once(parsed, F.col("ts_exact").isNotNull(), carry=TIME_DERIVED)


def parse_bookings(raw: DataFrame) -> DataFrame:
    """Staged rows with parsed date, time, timestamp, calendar and measures."""
    return calendar_features(coerce_measures(parse_date_time(raw)))


def valid_completed_trips(raw: DataFrame, bounds: dict = TRIP_BOUNDS) -> DataFrame:
    """Clean trips before numbering: a timestamp, within bounds, completed.

    The status needs no parsing, so other bookings are dropped before their
    times and numbers are parsed.
    """
    parsed = trim_text(parse_bookings(filter_completed(raw)))
    keep = F.col("ts_exact").isNotNull() & bounds_condition(bounds)
    return where_once(parsed, keep, carry=TIME_DERIVED)


# Columns that ``trip_order`` sorts by.
TRIP_ORDER_COLUMNS = ["ts_exact", "booking_id", "source_file", "line_no"]


def clean_trips(raw: DataFrame, bounds: dict = TRIP_BOUNDS, columns: Iterable[str] = CLEAN_TRIP_COLUMNS) -> DataFrame:
    """Raw booking rows to the clean staging table of valid completed trips, or those ``columns`` of it.

    Filters run before the numbering shuffle so only kept rows move, and only with the columns asked for.
    """
    columns = list(columns)
    missing = [c for c in ("booking_date", "booking_time", *MEASURE_NAMES) if c not in raw.columns]
    if missing:
        raise ValueError(f"booking rows lack columns: {missing}")
    moved = dict.fromkeys(c for c in [*TRIP_ORDER_COLUMNS, *columns] if c != "trip_id")
    kept = valid_completed_trips(raw, bounds).select(*moved)
    return assign_trip_id(kept).select(*columns)
