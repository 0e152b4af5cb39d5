"""Profiling jobs over the booking export and the stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import cleaning, profiling
from ridelake.plans.bookings import bookings
from ridelake.plans.reference_sql import PARSED_BOOKINGS_SQL
from ridelake.session import read_table
from ridelake.sources.bookings import BOOKING_COLUMNS, MEASURES

_MEASURE_LIST = ", ".join(MEASURES)


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_measures(bookings(spark, data_dir)).select("source_file", "line_no", *MEASURES)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quality_report(bookings(spark, data_dir))


_BOOKING_TABLE_COLUMNS = ["source_file", "line_no", *BOOKING_COLUMNS]

QUALITY_REPORT_SQL = "WITH per AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{'bigint' if c == 'line_no' else 'string'}' AS dtype, count({c}) AS non_null, "
    f"count(*) - count({c}) AS nulls, round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS null_pct, "
    f"count(DISTINCT {c}) AS n_unique FROM ride_bookings" for c in _BOOKING_TABLE_COLUMNS
) + """) SELECT *, CAST(row_number() OVER (ORDER BY null_pct DESC, n_unique, "column") AS INT) AS rank FROM per"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(bookings(spark, data_dir))


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_quantiles(measures(spark, data_dir), MEASURES)


_LONG_MEASURES_SQL = "WITH " + PARSED_BOOKINGS_SQL + ", long AS (UNPIVOT (SELECT " + _MEASURE_LIST + \
    " FROM parsed) ON " + _MEASURE_LIST + " INTO NAME column_name VALUE value), names AS (SELECT unnest(" + \
    "['" + "', '".join(MEASURES) + "']) AS column_name)"

COLUMN_QUANTILES_SQL = _LONG_MEASURES_SQL + """,
qv AS (SELECT column_name, quantile_cont(value, [0.01, 0.25, 0.5, 0.75, 0.99]) AS vals FROM long GROUP BY 1),
qs AS (SELECT unnest([0.01, 0.25, 0.5, 0.75, 0.99]) AS q, unnest([1, 2, 3, 4, 5]) AS i)
SELECT n.column_name, q, vals[i] AS value FROM names n CROSS JOIN qs LEFT JOIN qv USING (column_name)"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quantiles(measures(spark, data_dir), MEASURES)


def describe_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(measures(spark, data_dir), MEASURES)


DESCRIBE_COLUMN_SQL = _LONG_MEASURES_SQL + """
SELECT n.column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM names n LEFT JOIN long l USING (column_name) GROUP BY n.column_name"""


def value_counts(spark: SparkSession, data_dir: str, column: str = "pickup_location") -> DataFrame:
    return profiling.value_counts(bookings(spark, data_dir), column)


VALUE_COUNTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INT) AS rank, value, count FROM (
  SELECT pickup_location AS value, count(*) AS count FROM ride_bookings WHERE pickup_location IS NOT NULL
  GROUP BY 1 ORDER BY count DESC, value LIMIT 10)"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(read_table(spark, data_dir, "prediction_store"))


NULL_COUNTS_SQL = """SELECT column_name AS "column", missing, rows FROM (
  SELECT 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS missing, count(*) AS rows FROM prediction_store
  UNION ALL SELECT 'booking_id', count(*) FILTER (WHERE booking_id IS NULL), count(*) FROM prediction_store
  UNION ALL SELECT 'ts_exact', count(*) FILTER (WHERE ts_exact IS NULL), count(*) FROM prediction_store
  UNION ALL SELECT 'ride_distance_km', count(*) FILTER (WHERE ride_distance_km IS NULL OR isnan(ride_distance_km)), count(*) FROM prediction_store
  UNION ALL SELECT 'booking_value', count(*) FILTER (WHERE booking_value IS NULL OR isnan(booking_value)), count(*) FROM prediction_store
  UNION ALL SELECT 'avg_ctat_min', count(*) FILTER (WHERE avg_ctat_min IS NULL OR isnan(avg_ctat_min)), count(*) FROM prediction_store
  UNION ALL SELECT 'fare_pred', count(*) FILTER (WHERE fare_pred IS NULL OR isnan(fare_pred)), count(*) FROM prediction_store
  UNION ALL SELECT 'duration_pred_min', count(*) FILTER (WHERE duration_pred_min IS NULL OR isnan(duration_pred_min)), count(*) FROM prediction_store)"""


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.winsorize(measures(spark, data_dir), MEASURES)


WINSORIZE_SQL = "WITH " + PARSED_BOOKINGS_SQL + ", b AS (SELECT " + ", ".join(
    f"count({c}) AS n_{c}, quantile_cont({c}, 0.01) AS lo_{c}, quantile_cont({c}, 0.99) AS hi_{c}" for c in MEASURES
) + " FROM parsed) SELECT source_file, line_no, " + ", ".join(
    f"CASE WHEN n_{c} >= 20 AND {c} < lo_{c} THEN lo_{c} WHEN n_{c} >= 20 AND {c} > hi_{c} THEN hi_{c} ELSE {c} END AS {c}" for c in MEASURES
) + " FROM parsed CROSS JOIN b"


IMPUTE_TEXT = ["vehicle_type", "pickup_location", "drop_location", "booking_status"]


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.coerce_measures(bookings(spark, data_dir)).select("source_file", "line_no", *MEASURES, *IMPUTE_TEXT)
    return profiling.impute_missing(df, MEASURES, IMPUTE_TEXT)


IMPUTE_MISSING_SQL = "WITH " + PARSED_BOOKINGS_SQL + ", m AS (SELECT " + ", ".join(
    f"median({c}) AS m_{c}" for c in MEASURES) + " FROM parsed) SELECT source_file, line_no, " + ", ".join(
    f"coalesce({c}, m_{c}) AS {c}" for c in MEASURES) + ", " + ", ".join(
    f"coalesce({c}, 'unknown') AS {c}" for c in IMPUTE_TEXT) + " FROM parsed CROSS JOIN m"


def narrow_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.integer_profile(measures(spark, data_dir), MEASURES)


NARROW_INTEGERS_SQL = "WITH " + PARSED_BOOKINGS_SQL + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count(*) FILTER (WHERE least(({c} % 1 + 1) % 1, 1 - ({c} % 1 + 1) % 1) > 1e-8) = 0 "
    f"THEN 'bigint' ELSE 'double' END AS spark_type, "
    f"count(*) FILTER (WHERE least(({c} % 1 + 1) % 1, 1 - ({c} % 1 + 1) % 1) > 1e-8) AS non_integral FROM parsed"
    for c in MEASURES)


PREDICTION_TARGETS = {"fare": ("fare_pred", "booking_value"),
                      "duration": ("duration_pred_min", "avg_ctat_min")}


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and R² of stored fare and duration predictions."""
    return profiling.regression_metrics(read_table(spark, data_dir, "prediction_store"), PREDICTION_TARGETS)


REGRESSION_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS target, count(*) AS n, avg(abs({p} - {y})) AS mae, "
    f"CASE WHEN var_pop({y}) > 0 THEN 1 - sum(({y} - {p}) ^ 2) / (var_pop({y}) * count(*)) END AS r2 "
    f"FROM prediction_store WHERE {p} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({p}) AND NOT isnan({y})"
    for t, (p, y) in PREDICTION_TARGETS.items())

