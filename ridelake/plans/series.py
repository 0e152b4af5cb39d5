"""Demand-series jobs: hourly history (overall and per pickup zone), lag and
rolling features, tails, horizons, gap filling and recursive forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.text import name_or_null
from ridelake.operators import cleaning, forecast, timeseries
from ridelake.plans.bookings import bookings
from ridelake.plans.reference_sql import VALID_TRIPS_SQL, strip_sql

_CAL_SQL = ("CAST(hour(ts_hour) AS INT) AS hour, CAST(isodow(ts_hour) - 1 AS INT) AS dow, "
            "CAST(CASE WHEN isodow(ts_hour) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend, "
            "CAST(month(ts_hour) AS INT) AS month")

_HISTORY_SQL = "WITH " + VALID_TRIPS_SQL + ", hist AS (SELECT ts_hour, count(booking_id) AS trips FROM valid GROUP BY ts_hour)"
_ZONE_SQL = "WITH " + VALID_TRIPS_SQL + f""", zone AS (
  SELECT CASE WHEN lower({strip_sql('pickup_location')}) = '' THEN NULL ELSE lower({strip_sql('pickup_location')}) END
         AS pickup_name, ts_hour, count(*) AS trips FROM valid GROUP BY ALL)"""


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly history of clean completed trips, one row per observed hour."""
    return timeseries.hourly_trips(cleaning.valid_completed_trips(bookings(spark, data_dir)))


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.zone_trips(cleaning.valid_completed_trips(bookings(spark, data_dir)))


def hourly_demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_history(spark, data_dir)


HOURLY_DEMAND_BY_ZONE_SQL = _ZONE_SQL + " SELECT * FROM zone"


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.lag_features(history(spark, data_dir)).select(
        "ts_hour", "trips", "trips_lag24", "trips_lag168")


LAG_FEATURES_SQL = _HISTORY_SQL + """ SELECT ts_hour, trips,
  CAST(lag(trips, 24) OVER (ORDER BY ts_hour) AS DOUBLE) AS trips_lag24,
  CAST(lag(trips, 168) OVER (ORDER BY ts_hour) AS DOUBLE) AS trips_lag168 FROM hist"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_mean(history(spark, data_dir)).select("ts_hour", "trips", "trips_roll24")


ROLLING_MEAN_SQL = _HISTORY_SQL + """ SELECT ts_hour, trips,
  avg(trips) OVER (ORDER BY ts_hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS trips_roll24 FROM hist"""


def demand_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the demand model; fails when none is left."""
    rows = timeseries.demand_feature_rows(timeseries.add_lags(history(spark, data_dir)))
    if rows.isEmpty():
        raise ValueError("no demand history row has every lag feature")
    return rows


DEMAND_FEATURE_ROWS_SQL = _HISTORY_SQL + f""", f AS (SELECT ts_hour, trips, {_CAL_SQL},
  lag(trips, 24) OVER (ORDER BY ts_hour) AS l24, lag(trips, 168) OVER (ORDER BY ts_hour) AS l168,
  avg(trips) OVER (ORDER BY ts_hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS r24 FROM hist)
SELECT ts_hour, [CAST(hour AS DOUBLE), dow, is_weekend, month, l24, l168, r24] AS features, CAST(trips AS DOUBLE) AS label
FROM f WHERE l24 IS NOT NULL AND l168 IS NOT NULL AND r24 IS NOT NULL"""


def series_tail_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.series_tail_stats(history(spark, data_dir))


SERIES_TAIL_STATS_SQL = _HISTORY_SQL + """ SELECT (SELECT max(ts_hour) FROM hist) AS last_ts_hour,
  (SELECT avg(trips) FROM (SELECT trips FROM hist ORDER BY ts_hour DESC LIMIT 24)) AS tail_mean,
  (SELECT count(*) FROM hist) AS n_rows"""


def last_rows(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    return timeseries.last_rows(zone_history(spark, data_dir), n=n, series_cols=["pickup_name"]).select(
        "pickup_name", "ts_hour", "trips", F.col("pos").cast("int"))


LAST_ROWS_SQL = _ZONE_SQL + """ SELECT * FROM (SELECT pickup_name, ts_hour, trips,
  CAST(row_number() OVER (PARTITION BY pickup_name ORDER BY ts_hour DESC) AS INT) AS pos FROM zone) WHERE pos <= 168"""


def future_hours(spark: SparkSession, data_dir: str, horizon: int = 168) -> DataFrame:
    return timeseries.future_hours(history(spark, data_dir), horizon).select(
        F.col("step").cast("int"), "ts_hour", "hour", "dow", "is_weekend", "month")


FUTURE_HOURS_SQL = _HISTORY_SQL + f""", s AS (SELECT CAST(step AS INT) AS step,
  (SELECT max(ts_hour) FROM hist) + step * INTERVAL 1 HOUR AS ts_hour FROM range(1, 169) t(step))
SELECT step, ts_hour, {_CAL_SQL} FROM s"""


def fill_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.fill_hour_gaps(history(spark, data_dir))


FILL_HOUR_GAPS_SQL = _HISTORY_SQL + f""", spine AS (SELECT unnest(generate_series((SELECT min(ts_hour) FROM hist),
  (SELECT max(ts_hour) FROM hist), INTERVAL 1 HOUR)) AS ts_hour)
SELECT s.ts_hour, coalesce(h.trips, 0) AS trips, h.trips IS NULL AS filled, {_CAL_SQL.replace('ts_hour', 's.ts_hour')}
FROM spine s LEFT JOIN hist h USING (ts_hour)"""


def lag_features_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.add_lags(zone_history(spark, data_dir), series_cols=["pickup_name"])


LAG_FEATURES_BY_ZONE_SQL = _ZONE_SQL + """ SELECT pickup_name, ts_hour, trips,
  CAST(lag(trips, 24) OVER w AS DOUBLE) AS trips_lag24, CAST(lag(trips, 168) OVER w AS DOUBLE) AS trips_lag168,
  avg(trips) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS trips_roll24
FROM zone WINDOW w AS (PARTITION BY pickup_name ORDER BY ts_hour)"""


def forecast_recursive(spark: SparkSession, data_dir: str, horizon: int = 168,
                       predictor=forecast.LinearPredictor()) -> DataFrame:
    """168-hour recursive forecast of the hourly history with a fixed linear
    model (weights on lag24, lag168 and roll24)."""
    return forecast.forecast_recursive(history(spark, data_dir), predictor, horizon=horizon)


def forecast_by_zone(spark: SparkSession, data_dir: str, horizon: int = 168,
                     predictor=forecast.LinearPredictor()) -> DataFrame:
    """The recursive forecast run separately per pickup-zone series."""
    return forecast.forecast_recursive(zone_history(spark, data_dir), predictor, horizon=horizon,
                                       series_cols=["pickup_name"])


def hourly_demand_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean completed trips per vehicle type and booking hour: the
    per-product demand series (vehicle type lowercased and trimmed,
    'unknown' when blank), for capacity planning per product."""
    trips = cleaning.valid_completed_trips(bookings(spark, data_dir))
    prod = F.coalesce(name_or_null("vehicle_type"), F.lit("unknown"))
    return trips.groupBy(prod.alias("product_name"), "ts_hour").agg(F.count(F.lit(1)).alias("trips"))


HOURLY_DEMAND_BY_PRODUCT_SQL = "WITH " + VALID_TRIPS_SQL + f""" SELECT
  coalesce(CASE WHEN lower({strip_sql('vehicle_type')}) = '' THEN NULL ELSE lower({strip_sql('vehicle_type')}) END, 'unknown')
  AS product_name, ts_hour, count(*) AS trips FROM valid GROUP BY ALL"""
