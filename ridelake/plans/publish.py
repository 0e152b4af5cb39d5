"""Publishing jobs: merge new forecast and prediction batches into the
stored tables by key and commit each result as a new table version.

The stored table starts as the given ``forecast_store`` / ``prediction_store``
table, and starts anew when that input is replaced; every run merges the batch into the current version. The merge is
idempotent, so a rerun (also after a stop mid-write) yields the same rows. All jobs
on one input folder publish into the same tables, unless a ``scope`` sets a job's tables apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import sinks
from ridelake.plans.common import store
from ridelake.session import read_table, table_path
from ridelake.sources import schemas
from ridelake.sources.tables import VersionedTable, files_mark

PREDICTION_COLUMNS = ["trip_id", "booking_id", "ts_exact", "ride_distance_km", "booking_value",
                      "avg_ctat_min", "fare_pred", "duration_pred_min"]


SCHEMAS = {"forecast_store": schemas.FORECAST, "forecast_store_int": schemas.WHOLE_FORECAST, "prediction_store": schemas.PREDICTIONS}


def stored_table(spark: SparkSession, data_dir: str, name: str, scope: str = "") -> VersionedTable:
    """The published table ``name``, started from the input table and again whenever that one's files change."""
    table = store(spark, data_dir, name, scope, SCHEMAS[name])
    given = name.removesuffix("_int")
    rows = read_table(spark, data_dir, given)
    table.seed(truncate_forecast(rows) if name != given else rows, files_mark(spark, table_path(data_dir, given)))
    return table


def truncate_forecast(df: DataFrame) -> DataFrame:
    """Predictions truncated toward zero to whole trips."""
    return df.withColumn("trips_pred", F.col("trips_pred").cast("bigint"))


def upsert_forecast(spark: SparkSession, data_dir: str, scope: str = "") -> DataFrame:
    table = stored_table(spark, data_dir, "forecast_store", scope)
    batch = read_table(spark, data_dir, "forecast_batch")
    return table.update(lambda current: sinks.upsert(current, batch, ["ts_hour"], "batch_seq"))


_LATEST_FORECAST_SQL = """WITH w AS (SELECT ts_hour, arg_max(trips_pred, batch_seq) AS trips_pred FROM forecast_batch GROUP BY ts_hour)"""

UPSERT_FORECAST_SQL = _LATEST_FORECAST_SQL + """
SELECT ts_hour, trips_pred FROM forecast_store WHERE ts_hour NOT IN (SELECT ts_hour FROM w)
UNION ALL SELECT ts_hour, trips_pred FROM w"""


def upsert_forecast_truncated(spark: SparkSession, data_dir: str, scope: str = "") -> DataFrame:
    """The forecast upsert storing whole trips (truncated toward zero)."""
    table = stored_table(spark, data_dir, "forecast_store_int", scope)
    batch = truncate_forecast(read_table(spark, data_dir, "forecast_batch"))
    return table.update(lambda current: sinks.upsert(current, batch, ["ts_hour"], "batch_seq"))


UPSERT_FORECAST_TRUNCATED_SQL = _LATEST_FORECAST_SQL + """
SELECT ts_hour, CAST(trunc(trips_pred) AS BIGINT) AS trips_pred FROM forecast_store WHERE ts_hour NOT IN (SELECT ts_hour FROM w)
UNION ALL SELECT ts_hour, CAST(trunc(trips_pred) AS BIGINT) FROM w"""


def upsert_trip_predictions(spark: SparkSession, data_dir: str, scope: str = "") -> DataFrame:
    table = stored_table(spark, data_dir, "prediction_store", scope)
    batch = read_table(spark, data_dir, "prediction_batch")
    return table.update(lambda current: sinks.upsert(current, batch, ["trip_id"], "batch_seq"))


_BATCH_ROWS = ", ".join(PREDICTION_COLUMNS)
UPSERT_TRIP_PREDICTIONS_SQL = f"""WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY batch_seq DESC) AS r
  FROM prediction_batch) WHERE r = 1)
SELECT {_BATCH_ROWS} FROM prediction_store WHERE trip_id NOT IN (SELECT trip_id FROM w)
UNION ALL SELECT {_BATCH_ROWS} FROM w"""


def insert_if_absent(spark: SparkSession, data_dir: str, scope: str = "") -> DataFrame:
    """Append the first batch row of each trip not stored yet."""
    table = stored_table(spark, data_dir, "prediction_store", scope)
    batch = read_table(spark, data_dir, "prediction_batch")
    return table.update(lambda current: sinks.insert_if_absent(current, batch, ["trip_id"], "batch_seq"))


INSERT_IF_ABSENT_SQL = f"""WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY batch_seq) AS r
  FROM prediction_batch) WHERE r = 1)
SELECT {_BATCH_ROWS} FROM prediction_store UNION ALL
SELECT {_BATCH_ROWS} FROM f WHERE trip_id NOT IN (SELECT trip_id FROM prediction_store)"""
