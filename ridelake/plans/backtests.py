"""Which demand model forecasts better: both retrained on the past at several cutoffs."""

from __future__ import annotations

import logging
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import forecast, models, timeseries
from ridelake.operators.timeseries import DEMAND_FEATURES
from ridelake.plans.common import published
from ridelake.plans.series import history
from ridelake.session import cut_lineage

log = logging.getLogger(__name__)


def forest_forecast(spark: SparkSession, past: DataFrame, rows: DataFrame, horizon: int, params: models.ForestParams, folder: str) -> DataFrame:
    """A forest on 80% of the feature rows, and its recursive forecast."""
    train = models.split_rows(rows, "ts_hour").where("split = 'train'")
    trees = forecast.forest_node_arrays(spark, models.fit_forest(train, "label", params), folder)
    return forecast.forecast_recursive(past, forecast.ForestPredictor(spark.sparkContext.broadcast(trees)), horizon=horizon)


def ridge_forecast(past: DataFrame, rows: DataFrame, horizon: int) -> DataFrame:
    """The ridge model with the best penalty over time folds, and its direct forecast."""
    _, model = models.ridge_search(rows, models.feature_scaling(rows, DEMAND_FEATURES))
    weights, intercept = model.raw_coefficients()
    return forecast.forecast_direct(past, tuple(float(w) for w in weights), intercept, horizon)


def backtest(spark: SparkSession, hourly: DataFrame, folder: str, params: models.ForestParams = models.ForestParams(), cutoffs: int = 5, horizon: int = 168) -> DataFrame:
    """Forecasts of each model from each cutoff beside what happened: ``(model, cutoff, step, ts_hour, trips, trips_pred)``.

    Cutoffs lie one ``horizon`` apart and end that long before the last hour of
    ``hourly``. Models see only hours up to their cutoff. ``last_week`` repeats the trips of 168 hours before.
    A cutoff with no complete training row before it is left out. Hours without trips have no row in ``hourly`` and count as 0.
    """
    hourly = cut_lineage(hourly.select("ts_hour", F.col("trips").cast("bigint").alias("trips")))
    last, found = hourly.agg(F.max("ts_hour")).first()[0], []
    for k in range(1, cutoffs + 1) if last else ():
        cutoff = last - timedelta(hours=k * horizon)
        past = timeseries.with_calendar(hourly.where(F.col("ts_hour") <= F.lit(cutoff).cast("timestamp_ntz")))
        rows = cut_lineage(timeseries.demand_feature_rows(timeseries.add_lags(past)))
        if rows.isEmpty():
            continue
        # Models forecast from the last hour with trips, which may lie before the cutoff.
        steps = horizon + int((cutoff - past.agg(F.max("ts_hour")).first()[0]) / timedelta(hours=1))
        ahead = spark.range(1, horizon + 1).select((F.lit(cutoff).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("ts_hour"))
        week = hourly.select((F.col("ts_hour") + F.expr("INTERVAL 168 HOURS")).alias("ts_hour"), F.col("trips").cast("double").alias("trips_pred"))
        forecasts = {"forest": forest_forecast(spark, past, rows, steps, params, f"{folder}/forest-{uuid.uuid4().hex}"), "ridge": ridge_forecast(past, rows, steps),
                     "last_week": ahead.join(week, "ts_hour", "left").fillna(0.0, ["trips_pred"])}
        for name, predicted in forecasts.items():
            found.append(ahead.join(predicted, "ts_hour").select(F.lit(name).alias("model"), F.lit(cutoff).cast("timestamp_ntz").alias("cutoff"), "ts_hour", "trips_pred"))
    if not found:
        return spark.createDataFrame([], "model string, cutoff timestamp_ntz, step int, ts_hour timestamp_ntz, trips bigint, trips_pred double")
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    step = (F.timestamp_diff("HOUR", F.col("cutoff"), F.col("ts_hour"))).cast("int")
    return cut_lineage(every.join(hourly, "ts_hour", "left").select("model", "cutoff", step.alias("step"), "ts_hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "trips_pred"))


def model_errors(tested: DataFrame) -> DataFrame:
    """Mean absolute error and bias of each model over all its forecasts."""
    miss = F.col("trips_pred") - F.col("trips")
    return tested.groupBy("model").agg(F.avg(F.abs(miss)).alias("mae"), F.avg(miss).alias("bias"))


def backtest_demand_models(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams()) -> DataFrame:
    """Five weekly forecasts of the forest, the ridge model and last week's trips; logs how far each was off."""
    tested = backtest(spark, history(spark, data_dir), published(spark, data_dir, "backtests"), params)
    for row in model_errors(tested).collect():
        log.info("%s: mean absolute error %.2f, bias %.2f", *row)
    return tested
