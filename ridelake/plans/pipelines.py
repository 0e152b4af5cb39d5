"""End-to-end pipelines.

* ETL: raw booking rows → clean staging table → demand forest and recursive
  168-hour forecast → forecast upsert; fare and duration forests → score
  every clean trip → prediction upsert.
* Mart: staged rows → star schema → ridge demand model with time-ordered
  cross-validation and a direct forecast → truncated forecast upsert; fare
  and duration forests on completed facts → four-column prediction upsert.

Each returns the published rows; metrics are logged and kept on the result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numbers import clip
from ridelake.functions.util import where_once
from ridelake.operators import cleaning, forecast, models, profiling, sinks, timeseries
from ridelake.plans.bookings import bookings
from ridelake.plans.common import store
from ridelake.plans.models import forecast_from_kept_model, keep_demand_model, kept_trip_models, trip_models
from ridelake.plans.publish import stored_table, truncate_forecast
from ridelake.plans.star import current_star
from ridelake.sources.kept_models import KeptModel

log = logging.getLogger(__name__)


def stage_clean_trips(spark: SparkSession, data_dir: str, scope: str = "") -> DataFrame:
    """Clean the daily exports and overwrite the staging table (a new table
    version); logs input and output row counts."""
    raw = bookings(spark, data_dir)
    staged = store(spark, data_dir, "staging_trips", scope).write(cleaning.clean_trips(raw))
    log.info("clean trips: %d input rows, %d staged trips", raw.count(), staged.count())
    return staged


def publish_demand_forecast(spark: SparkSession, data_dir: str, clean: DataFrame, params: models.ForestParams, scope: str = "") -> tuple[DataFrame, DataFrame, KeptModel]:
    """Train and keep the demand forest, and upsert its recursive forecast.

    Returns the forecast, the published table and the model.
    """
    model, _ = keep_demand_model(spark, data_dir, timeseries.hourly_trips(clean), params, scope)
    fc = forecast_from_kept_model(spark, data_dir, scope).cache()
    batch = fc.select("ts_hour", "trips_pred", F.col("step").cast("bigint").alias("batch_seq"))
    table = stored_table(spark, data_dir, "forecast_store", scope)
    return fc, table.update(lambda current: sinks.upsert(current, batch, ["ts_hour"], "batch_seq")), model


def etl_demand_forecast(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams(), scope: str = "") -> DataFrame:
    """Demand forest on clean trips; recursive 168-hour forecast upserted
    into the stored forecast by ts_hour. Returns the forecast rows."""
    clean = cleaning.valid_completed_trips(bookings(spark, data_dir))
    return publish_demand_forecast(spark, data_dir, clean, params, scope)[0].select("ts_hour", "trips_pred")


def score_clean_trips(clean: DataFrame, fitted: dict[str, KeptModel]) -> DataFrame:
    """Every clean trip scored by both forests, predictions clipped."""
    feats = clean.withColumn("features", F.array(*[F.col(c).cast("double") for c in models.TRIP_FEATURES]))
    scored = models.predict_forest(fitted["fare"].model, feats, out="__fare")
    scored = models.predict_forest(fitted["duration"].model, scored, out="__dur")
    return scored.select("trip_id", "booking_id", "ts_exact", "ride_distance_km", "booking_value", "avg_ctat_min",
                         clip("__fare", 0, 2000).alias("fare_pred"), clip("__dur", 0, 240).alias("duration_pred_min"))


def publish_trip_predictions(spark: SparkSession, data_dir: str, clean: DataFrame, params: models.ForestParams, scope: str = "") -> tuple[DataFrame, DataFrame, dict[str, KeptModel]]:
    """Train and keep the trip models, score every clean trip and upsert the predictions.

    Returns the scored trips, the published table and the models.
    """
    fitted = trip_models(models.assemble_trip_features(clean), params)
    kept_trip_models(spark, data_dir, scope).keep(fitted)
    scored = score_clean_trips(clean, fitted).cache()
    table = stored_table(spark, data_dir, "prediction_store", scope)
    batch = scored.withColumn("batch_seq", F.lit(0).cast("bigint"))
    return scored, table.update(lambda current: sinks.upsert(current, batch, ["trip_id"], "batch_seq")), fitted


def etl_trip_predictions(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams(), scope: str = "") -> DataFrame:
    """Fare and duration forests; every clean trip scored and upserted into
    the stored predictions by trip_id. Returns the scored trips."""
    clean = cleaning.clean_trips(bookings(spark, data_dir), columns=[*models.TRIP_NEEDED, "ts_exact", "ts_hour"])
    return publish_trip_predictions(spark, data_dir, clean, params, scope)[0]


def etl_run(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams(), scope: str = "") -> DataFrame:
    """The scheduled batch: stage, forecast and publish, predict and
    publish. Returns one report row per step."""
    clean = stage_clean_trips(spark, data_dir, scope)
    _, forecasts, demand = publish_demand_forecast(spark, data_dir, clean, params, scope)
    _, predictions, trips = publish_trip_predictions(spark, data_dir, clean, params, scope)
    report = [("clean_trips", clean.count(), None, None), ("demand_forecast", forecasts.count(), demand.mae, demand.r2)]
    report += [(f"{target}_model", m.n_train + m.n_test, m.mae, m.r2) for target, m in trips.items()]
    report.append(("trip_predictions", predictions.count(), None, None))
    return spark.createDataFrame(report, "step string, rows bigint, mae double, r2 double")


def mart_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 168, scope: str = "") -> DataFrame:
    """Ridge demand model on the star's hourly demand (time-fold alpha
    search, refit on all rows), direct forecast, truncated upsert."""
    star = current_star(spark, data_dir)
    hist = timeseries.with_calendar(star["vw_hourly_demand"].select("ts_hour", F.col("trips").cast("bigint")))
    rows = timeseries.demand_feature_rows(timeseries.add_lags(hist)).cache()
    models.require_rows(rows, "the demand model")
    scaling = models.feature_scaling(rows, timeseries.DEMAND_FEATURES)
    _, model = models.ridge_search(rows, scaling)
    fit = profiling.regression_metrics(rows.withColumn("p", model.score()), {"trips": ("p", "label")}).first()
    log.info("ridge alpha %.4g: in-sample MAE %s, R2 %s", model.alpha, fit["mae"], fit["r2"])
    w, b = model.raw_coefficients()
    fc = forecast.forecast_direct(hist, tuple(float(x) for x in w), b, horizon).cache()
    table = stored_table(spark, data_dir, "forecast_store_int", scope)
    batch = truncate_forecast(fc.select("ts_hour", "trips_pred", F.col("step").cast("bigint").alias("batch_seq")))
    table.update(lambda current: sinks.upsert(current, batch, ["ts_hour"], "batch_seq"))
    rows.unpersist()
    return fc.select("ts_hour", "trips_pred")


MART_BOUNDS = {"ride_distance_km": (0.0, 60.0, True), "booking_value": (0.0, 2000.0, False),
               "duration_min": (0.0, 240.0, True)}


def mart_trip_predictions(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams(), scope: str = "") -> DataFrame:
    """Fare and duration forests on completed facts of the star; every
    training row scored; four-column predictions upserted by trip_id."""
    fact = current_star(spark, data_dir)["fact_trip"]
    rows = where_once(fact.where(F.lower("booking_status") == "completed"), cleaning.bounds_condition(MART_BOUNDS),
                      carry=list(MART_BOUNDS))
    rows = rows.withColumns({"hour": F.hour("ts_exact"), "dow": F.weekday("ts_exact")})
    rows = rows.where(F.col("hour").between(0, 23) & F.col("dow").between(0, 6)).select(
        "trip_id", "booking_id", F.array(*[F.col(c).cast("double") for c in ("ride_distance_km", "hour", "dow")])
        .alias("features"), F.col("booking_value").alias("fare"), F.col("duration_min").alias("duration"), "ts_hour")
    fitted = trip_models(rows, params)
    scored = models.predict_forest(fitted["fare"].model, rows, out="__fare")
    scored = models.predict_forest(fitted["duration"].model, scored, out="__dur")
    out = scored.select("trip_id", "booking_id", clip("__fare", 0, 2000).alias("fare_pred"),
                        clip("__dur", 0, 240).alias("duration_pred_min")).cache()
    table = stored_table(spark, data_dir, "prediction_store", scope)
    batch = out.withColumn("batch_seq", F.lit(0).cast("bigint"))
    table.update(lambda current: sinks.upsert(current, batch, ["trip_id"], "batch_seq"))
    return out
