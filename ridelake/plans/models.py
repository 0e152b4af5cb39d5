"""Model jobs: trip and demand model inputs, splits, folds, scaling, ridge
search, forests, trip scoring."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numbers import clip
from ridelake.functions.util import where_once
from ridelake.operators import cleaning, forecast, models, profiling, star, timeseries
from ridelake.operators.timeseries import DEMAND_FEATURES
from ridelake.plans.bookings import bookings, clean_trip_table
from ridelake.plans.common import published, store
from ridelake.plans.reference_sql import VALID_TRIPS_SQL
from ridelake.plans.series import DEMAND_FEATURE_ROWS_SQL, demand_feature_rows, history
from ridelake.sources.kept_models import KeptModel, ModelStore

log = logging.getLogger(__name__)

# Fixed linear stand-ins for the trip models: intercept and distance weight.
FARE_LINE = (50.0, 13.0)
DURATION_LINE = (4.0, 2.5)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip feature matrix; fails when no row is left."""
    rows = models.assemble_trip_features(clean_trip_table(spark, data_dir)).drop("ts_hour")
    models.require_rows(rows, "the trip models")
    return rows


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    return models.split_rows(assemble_features(spark, data_dir), "trip_id", seed, test_share).select("trip_id", "split")


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.time_folds(demand_feature_rows(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_scaling(demand_feature_rows(spark, data_dir), DEMAND_FEATURES)


def ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time-fold R² per ridge penalty, with the chosen one flagged."""
    rows = demand_feature_rows(spark, data_dir).cache()
    table, _ = models.ridge_search(rows, models.feature_scaling(rows, DEMAND_FEATURES))
    rows.unpersist()
    return spark.createDataFrame(table, "alpha double, mean_r2 double, chosen boolean")


def random_forest(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams()) -> DataFrame:
    """Duration forest on distance, hour and weekday; predictions of the
    training rows."""
    rows = assemble_features(spark, data_dir)
    model = models.fit_forest(rows, "duration", params)
    return models.predict_forest(model, rows).select("trip_id", "prediction")


def fit_kept(rows: DataFrame, labels: list[str], features: list[str], key: str, params: models.ForestParams) -> dict[str, KeptModel]:
    """A forest for each label, fitted on one seeded 80% of ``rows`` and measured on the rest.

    ``rows`` has ``key``, ``features``, the labels and ``ts_hour``.
    """
    models.require_rows(rows, "the models of " + " and ".join(labels))
    split = models.split_rows(rows, key).cache()
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    n_train, n_test, until = split.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test"), F.max("ts_hour")).first()
    fitted = {}
    for label in labels:
        model = models.fit_forest(train, label, params)
        error = profiling.regression_metrics(models.predict_forest(model, test), {label: ("prediction", label)}).first()
        fitted[label] = KeptModel(model, features, until, n_train, n_test, error["mae"], error["r2"])
        log.info("%s forest: MAE %s, R2 %s", label, error["mae"], error["r2"])
    split.unpersist()
    return fitted


def trip_models(rows: DataFrame, params: models.ForestParams) -> dict[str, KeptModel]:
    """Fare and duration forests on one shared split."""
    return fit_kept(rows, ["fare", "duration"], models.TRIP_FEATURES, "trip_id", params)


def kept_trip_models(spark: SparkSession, data_dir: str, scope: str = "") -> ModelStore:
    return ModelStore(spark, published(spark, data_dir, "trip_models", scope))


def train_trip_models(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams(), scope: str = "") -> DataFrame:
    """Fit the fare and duration models, keep them for later jobs, and report their holdout errors."""
    fitted = trip_models(models.assemble_trip_features(clean_trip_table(spark, data_dir)), params)
    kept_trip_models(spark, data_dir, scope).keep(fitted)
    rows = [(target, m.n_train, m.n_test, m.mae, m.r2) for target, m in fitted.items()]
    return spark.createDataFrame(rows, "target string, n_train bigint, n_test bigint, mae double, r2 double")


def kept_demand_model(spark: SparkSession, data_dir: str, scope: str = "") -> ModelStore:
    return ModelStore(spark, published(spark, data_dir, "demand_model", scope))


def keep_demand_model(spark: SparkSession, data_dir: str, hourly: DataFrame, params: models.ForestParams, scope: str = "") -> tuple[KeptModel, DataFrame]:
    """Fit the demand forest on an hourly series; keep it and the whole series with its lags. Returns both."""
    history = store(spark, data_dir, "demand_history", scope).write(timeseries.add_lags(hourly))
    model = fit_kept(timeseries.demand_feature_rows(history), ["label"], DEMAND_FEATURES, "ts_hour", params)["label"]
    kept_demand_model(spark, data_dir, scope).keep({"trips": model})
    return model, history


def train_demand_model(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams(), scope: str = "") -> DataFrame:
    """Demand forest on a seeded 80% of the feature rows, test MAE and R²; keeps the model and its history."""
    m, _ = keep_demand_model(spark, data_dir, history(spark, data_dir), params, scope)
    return spark.createDataFrame([(m.n_train, m.n_test, m.mae, m.r2)], "n_train bigint, n_test bigint, mae double, r2 double")


def forecast_from_kept_model(spark: SparkSession, data_dir: str, scope: str = "", horizon: int = 168) -> DataFrame:
    """Recursive forecast ``(step, ts_hour, trips_pred)`` from the kept demand model and history, without training."""
    model = kept_demand_model(spark, data_dir, scope).load("trips")["trips"].model
    past = store(spark, data_dir, "demand_history", scope).read().select("ts_hour", "trips")
    trees = forecast.forest_node_arrays(spark, model, published(spark, data_dir, f"forest-{uuid.uuid4().hex}", scope))
    return forecast.forecast_recursive(past, forecast.ForestPredictor(spark.sparkContext.broadcast(trees)), horizon=horizon)


def train_on_old_files(spark: SparkSession, data_dir: str, before: str, params: models.ForestParams = models.ForestParams(), scope: str = "") -> dict[str, KeptModel]:
    """Fit and keep the trip models from export files whose path sorts before ``before``."""
    clean = cleaning.clean_trips(bookings(spark, data_dir).where(F.col("source_file") < before), columns=[*models.TRIP_NEEDED, "ts_hour"])
    fitted = trip_models(models.assemble_trip_features(clean), params)
    kept_trip_models(spark, data_dir, scope).keep(fitted)
    return fitted


def score_files(spark: SparkSession, data_dir: str, since: str, scope: str = "") -> DataFrame:
    """Predict fare and minutes of the bookings in export files from ``since`` on, with the kept models alone.

    One row for each line with a time and a distance in (0, 60], whatever
    became of the booking. Fails if no trained models are kept.
    """
    kept = kept_trip_models(spark, data_dir, scope).load("fare", "duration")
    rows = star.staged_rows(bookings(spark, data_dir).where(F.col("source_file") >= since))
    low, high, _ = cleaning.TRIP_BOUNDS["ride_distance_km"]
    rows = where_once(rows, (F.col("ride_distance_km") > low) & (F.col("ride_distance_km") <= high), carry=["ts_exact", "ride_distance_km", "hour", "dow"])
    rows = rows.select("source_file", "line_no", "booking_id", "ts_exact", "ride_distance_km", "hour", "dow").dropDuplicates(["source_file", "line_no"])
    for target, model in kept.items():
        rows = rows.withColumn("features", F.array(*[F.col(c).cast("double") for c in model.features]))
        rows = models.predict_forest(model.model, rows, out=f"_{target}")
    return rows.select("source_file", "line_no", "booking_id", "ts_exact", "ride_distance_km",
                       clip("_fare", 0, 2000).alias("fare_pred"), clip("_duration", 0, 240).alias("duration_pred_min"))


def score_new_bookings(spark: SparkSession, data_dir: str, since: str = "exports/2024/12/", params: models.ForestParams = models.ForestParams(), scope: str = "") -> DataFrame:
    """Train on the files before ``since``, then score the later ones in a second step that only reads the kept models."""
    train_on_old_files(spark, data_dir, since, params, scope)
    return score_files(spark, data_dir, since, scope)


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip of the feature matrix scored by the fixed linear
    stand-ins, clipped to [0, 2000] and [0, 240]."""
    clean = models.with_trip_features(clean_trip_table(spark, data_dir))
    d = F.col("ride_distance_km")
    return clean.select(
        "trip_id", "booking_id", "ts_exact", "ride_distance_km", "booking_value", "avg_ctat_min",
        clip(F.lit(FARE_LINE[0]) + FARE_LINE[1] * d, 0, 2000).alias("fare_pred"),
        clip(F.lit(DURATION_LINE[0]) + DURATION_LINE[1] * d, 0, 240).alias("duration_pred_min"))


_FEATURE_TRIPS_SQL = "WITH " + VALID_TRIPS_SQL + """, ft AS (SELECT * FROM clean WHERE trip_id IS NOT NULL
  AND booking_id IS NOT NULL AND ride_distance_km IS NOT NULL AND booking_value IS NOT NULL
  AND avg_ctat_min IS NOT NULL AND hour IS NOT NULL AND dow IS NOT NULL)"""

ASSEMBLE_FEATURES_SQL = _FEATURE_TRIPS_SQL + """ SELECT trip_id,
  [ride_distance_km, CAST(hour AS DOUBLE), CAST(dow AS DOUBLE)] AS features,
  booking_value AS fare, avg_ctat_min AS duration FROM ft"""

SCORE_TRIPS_SQL = _FEATURE_TRIPS_SQL + f""" SELECT trip_id, booking_id, ts_exact, ride_distance_km, booking_value,
  avg_ctat_min, least(greatest({FARE_LINE[0]} + {FARE_LINE[1]} * ride_distance_km, 0), 2000) AS fare_pred,
  least(greatest({DURATION_LINE[0]} + {DURATION_LINE[1]} * ride_distance_km, 0), 240) AS duration_pred_min FROM ft"""

_DEMAND_ROWS_SQL = DEMAND_FEATURE_ROWS_SQL.replace(
    "SELECT ts_hour, [CAST(hour AS DOUBLE)", ", rows AS (SELECT ts_hour, [CAST(hour AS DOUBLE)", 1) + ")"

STANDARDIZE_SQL = _DEMAND_ROWS_SQL + """, long AS (SELECT CAST(i - 1 AS INT) AS position, features[i] AS x
  FROM rows, range(1, 8) t(i)),
names AS (SELECT CAST(i AS INT) AS position, name AS feature FROM (SELECT unnest(range(0, 7)) AS i,
  unnest(['hour', 'dow', 'is_weekend', 'month', 'trips_lag24', 'trips_lag168', 'trips_roll24']) AS name))
SELECT position, feature, avg(x) AS mean,
  CASE WHEN stddev_pop(x) > 0 THEN stddev_pop(x) ELSE 1.0 END AS scale FROM long JOIN names USING (position)
GROUP BY position, feature"""

TIME_SERIES_FOLDS_SQL = _DEMAND_ROWS_SQL + """, pos AS (SELECT ts_hour, row_number() OVER (ORDER BY ts_hour) AS p,
  count(*) OVER () AS n FROM rows),
folds AS (SELECT CAST(fold AS INT) AS fold, ts_hour, p, n - (5 - fold) * (n // 6) AS train_end, n // 6 AS t
  FROM pos, range(0, 5) r(fold))
SELECT fold, ts_hour, CASE WHEN p <= train_end THEN 'train' ELSE 'test' END AS role FROM folds
WHERE p <= train_end + t"""
