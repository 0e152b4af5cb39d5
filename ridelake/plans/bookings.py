"""Jobs over staged booking export rows: cell cleaning, parsing, filtering,
deduplication, trip numbering, the clean staging table and hourly counts.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import cleaning, timeseries
from ridelake.plans.reference_sql import (PARSED_BOOKINGS_SQL, VALID_TRIPS_SQL, WS_CLASS,
                                          strip_sql)
from ridelake.session import limit_scans, read_table, spread, widen_shuffles
from ridelake.sources.bookings import BOOKING_COLUMNS, MEASURES

log = logging.getLogger(__name__)


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged booking rows, spread over the cluster for parsing.

    A task scans at most ``SCAN_BYTES``, so that a larger table means more tasks, not
    larger ones. A lower limit of the session stays; a higher one is lowered.
    Shuffles get at least as many tasks as the scan.
    """
    limit_scans(spark)
    rows = read_table(spark, data_dir, "ride_bookings")
    widen_shuffles(rows)
    return spread(rows)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and white-space-only cells of every text column become null."""
    return cleaning.blank_cells_to_null(bookings(spark, data_dir))


BLANK_TO_NULL_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"CASE WHEN regexp_full_match({c}, '{WS_CLASS}*') THEN NULL ELSE {c} END AS {c}" for c in BOOKING_COLUMNS
) + " FROM ride_bookings"


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge white space removed from locations, vehicle type and status."""
    df = bookings(spark, data_dir).select("source_file", "line_no", *cleaning.TRIMMED_TEXT)
    return cleaning.trim_text(df)


TRIM_TEXT_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"{strip_sql(c)} AS {c}" for c in cleaning.TRIMMED_TEXT) + " FROM ride_bookings"


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-free, white-space-collapsed, lowercase ASCII text columns."""
    df = bookings(spark, data_dir).select("source_file", "line_no", *cleaning.FREE_TEXT)
    return cleaning.normalize_free_text(df)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six numeric cells as doubles; unparseable text is null."""
    df = cleaning.coerce_measures(bookings(spark, data_dir))
    return df.select("source_file", "line_no", *MEASURES)


COERCE_NUMERIC_SQL = "WITH " + PARSED_BOOKINGS_SQL + " SELECT source_file, line_no, " + ", ".join(MEASURES) + " FROM parsed"


def parse_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.parse_date_time(bookings(spark, data_dir))
    return df.select("source_file", "line_no", "date", "time", "ts_exact")


PARSE_DATE_TIME_SQL = "WITH " + PARSED_BOOKINGS_SQL + " SELECT source_file, line_no, date, time, ts_exact FROM parsed"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.with_timestamp(cleaning.parse_date_time(bookings(spark, data_dir)))
    return cleaning.calendar_features(df).select(
        "source_file", "line_no", "ts_exact", "ts_hour", "hour", "dow", "is_weekend", "month", "year")


CALENDAR_FEATURES_SQL = ("WITH " + PARSED_BOOKINGS_SQL + " SELECT source_file, line_no, ts_exact, ts_hour, "
                         "hour, dow, is_weekend, month, year FROM parsed WHERE ts_exact IS NOT NULL")


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.coerce_measures(bookings(spark, data_dir))
    return cleaning.filter_bounds(df).select("source_file", "line_no", "ride_distance_km",
                                             "booking_value", "avg_ctat_min")


FILTER_BOUNDS_SQL = ("WITH " + PARSED_BOOKINGS_SQL + " SELECT source_file, line_no, ride_distance_km, "
                     "booking_value, avg_ctat_min FROM parsed WHERE ride_distance_km > 0 AND ride_distance_km <= 60 "
                     "AND booking_value >= 0 AND booking_value <= 2000 AND avg_ctat_min > 0 AND avg_ctat_min <= 240")


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_completed(bookings(spark, data_dir))


FILTER_COMPLETED_SQL = f"SELECT * FROM ride_bookings WHERE lower({strip_sql('booking_status')}) = 'completed'"


def drop_duplicates(df: DataFrame, columns=BOOKING_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``columns`` (nulls equal), with
    ``copies``. Map-side partial aggregation collapses hot duplicates before
    the shuffle."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def removed_rows(deduped: DataFrame) -> int:
    """How many input rows the deduplication removed."""
    return int(deduped.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)


def drop_duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct booking records across all export files with their copy count;
    logs how many rows were removed."""
    deduped = drop_duplicates(bookings(spark, data_dir)).persist()
    log.info("duplicates: %d rows removed", removed_rows(deduped))
    return deduped


DROP_DUPLICATES_SQL = ("SELECT " + ", ".join(BOOKING_COLUMNS) + ", count(*) AS copies FROM ride_bookings GROUP BY ALL")


def assign_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.with_timestamp(cleaning.parse_date_time(bookings(spark, data_dir)))
    df = df.select("source_file", "line_no", "booking_id", "ts_exact")
    return cleaning.assign_trip_id(df).select("trip_id", "source_file", "line_no", "booking_id", "ts_exact")


ASSIGN_TRIP_ID_SQL = ("WITH " + PARSED_BOOKINGS_SQL + " SELECT row_number() OVER (ORDER BY ts_exact, booking_id "
                      "NULLS LAST, source_file, line_no) AS trip_id, source_file, line_no, booking_id, ts_exact "
                      "FROM parsed WHERE ts_exact IS NOT NULL")


def clean_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean staging table of valid completed trips."""
    return cleaning.clean_trips(bookings(spark, data_dir))


CLEAN_TRIPS_SQL = "WITH " + VALID_TRIPS_SQL + " SELECT " + ", ".join(cleaning.CLEAN_TRIP_COLUMNS) + " FROM clean"


def hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean completed trips per observed hour, with calendar fields.

    The trip number is not needed for counting, so the numbering shuffle is
    skipped and Spark prunes every unused column at the scan.
    """
    trips = cleaning.valid_completed_trips(bookings(spark, data_dir))
    return timeseries.hourly_trips(trips)


HOURLY_TRIPS_SQL = ("WITH " + VALID_TRIPS_SQL + " SELECT ts_hour, count(booking_id) AS trips, "
                    "CAST(hour(ts_hour) AS INT) AS hour, CAST(isodow(ts_hour) - 1 AS INT) AS dow, "
                    "CAST(CASE WHEN isodow(ts_hour) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend, "
                    "CAST(month(ts_hour) AS INT) AS month FROM valid GROUP BY ts_hour")
