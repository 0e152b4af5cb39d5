"""Demand forecasts: recursive (each prediction feeds the next step's lags)
and direct (all steps at once from known lags, no feedback).

The recursive forecast cannot batch its steps, so it runs per series inside
``applyInPandas``: each series ships only its last 168 rows (the longest lag)
to one Python task, and series run in parallel. The model travels as a small
predictor object: a linear model, or a forest whose node arrays are
broadcast once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType, TimestampNTZType

from ridelake.operators import timeseries as ts_ops

# Features in model order: calendar fields, then lags and rolling mean.
FEATURES = ts_ops.DEMAND_FEATURES
DEFAULT_WEIGHTS = (0.0, 0.0, 0.0, 0.0, 0.5, 0.25, 0.25)


@dataclass(frozen=True)
class LinearPredictor:
    """prediction = intercept + weights · x."""
    weights: tuple = DEFAULT_WEIGHTS
    intercept: float = 0.0

    def predict(self, x: np.ndarray) -> float:
        return float(self.intercept + np.dot(np.asarray(self.weights, dtype=float), x))


class ForestPredictor:
    """Average of regression trees held as flat node arrays (broadcast)."""

    def __init__(self, broadcast_trees):
        self._trees = broadcast_trees

    def predict(self, x: np.ndarray) -> float:
        total = 0.0
        trees = self._trees.value
        for feat, thr, left, right, value in trees:
            node = 0
            while left[node] >= 0:
                node = left[node] if x[feat[node]] <= thr[node] else right[node]
            total += value[node]
        return total / len(trees)


def recursive_steps(values: np.ndarray, last_ts: pd.Timestamp, predictor, horizon: int = 168,
                    lags: Sequence[int] = (24, 168), roll: int = 24) -> pd.DataFrame:
    """Run the one-step-ahead recursion over a history tail ``values``.

    lag L is the value L rows before the new hour, roll is the mean of the
    last ``roll-1`` values (the new hour's own value is missing), and a
    missing feature takes the mean of the last ``roll`` values.
    """
    v = [float(x) for x in values]
    rows = []
    for step in range(1, horizon + 1):
        t = last_ts + pd.Timedelta(hours=step)
        dow = t.weekday()
        feats = [float(t.hour), float(dow), float(1 if dow >= 5 else 0), float(t.month)]
        m = len(v)
        for lag in lags:
            feats.append(v[m - lag] if m >= lag else np.nan)
        prev = v[-(roll - 1):] if m else []
        feats.append(float(np.mean(prev)) if prev else np.nan)
        x = np.asarray(feats, dtype=float)
        if np.isnan(x).any():
            fill = float(np.mean(v[-roll:])) if v else 1.0
            x = np.where(np.isnan(x), fill, x)
        y = max(0.0, predictor.predict(x))
        rows.append((step, t, y))
        v.append(y)
    return pd.DataFrame(rows, columns=["step", "ts_hour", "trips_pred"])


def forecast_recursive(history: DataFrame, predictor, horizon: int = 168,
                       series_cols: Sequence[str] = (), tail: int = 168) -> DataFrame:
    """Recursive forecast per series. ``history`` has (series_cols…, ts_hour,
    trips). Only the last ``tail`` rows of each series reach Python."""
    series_cols = list(series_cols)
    state = ts_ops.last_rows(history.select(*series_cols, "ts_hour", "trips"), n=tail,
                             series_cols=series_cols)
    key_fields = [history.schema[c] for c in series_cols]
    schema = StructType([*[StructField(f.name, f.dataType, True) for f in key_fields],
                         StructField("step", IntegerType(), False),
                         StructField("ts_hour", TimestampNTZType(), False),
                         StructField("trips_pred", DoubleType(), False)])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts_hour")
        out = recursive_steps(pdf["trips"].to_numpy(dtype=float), pd.Timestamp(pdf["ts_hour"].iloc[-1]),
                              predictor, horizon=horizon)
        for c in series_cols:
            out.insert(0, c, pdf[c].iloc[0])
        out["step"] = out["step"].astype("int32")
        return out[[f.name for f in schema.fields]]

    if not series_cols:
        state = state.withColumn("__series", F.lit(0))
        return state.groupBy("__series").applyInPandas(run, schema)
    return state.groupBy(*series_cols).applyInPandas(run, schema)


def forecast_direct(history: DataFrame, weights=DEFAULT_WEIGHTS, intercept: float = 0.0,
                    horizon: int = 168, medians: DataFrame | None = None) -> DataFrame:
    """Direct forecast over a single history (ts_hour, trips, …).

    Future hours are appended with missing trips; lags and the rolling mean
    are computed over the joined series, so a cell exists only where its
    source rows are observed history. Other cells take the training medians
    (one row, broadcast).
    """
    hist = history.select("ts_hour", F.col("trips").cast("double").alias("trips"))
    if medians is None:
        train = ts_ops.add_lags(hist)
        train = ts_ops.with_calendar(train)
        cond = F.lit(True)
        for c in [*FEATURES, "trips"]:
            cond = cond & F.col(c).isNotNull()
        medians = train.where(cond).agg(*[F.median(F.col(c).cast("double")).alias(c) for c in FEATURES])
    future = ts_ops.future_hours(hist, horizon).select("step", "ts_hour")
    series = (hist.withColumn("step", F.lit(None).cast("int"))
                  .unionByName(future.withColumn("trips", F.lit(None).cast("double"))))
    series = ts_ops.with_calendar(ts_ops.add_lags(series))
    fut = series.where(F.col("step").isNotNull()).crossJoin(
        F.broadcast(medians.select(*[F.col(c).alias(f"med_{c}") for c in FEATURES])))
    fut = fut.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"med_{c}")) for c in FEATURES})
    score = ts_ops.linear_score(FEATURES, weights, intercept)
    return fut.select(F.col("step").cast("int"), "ts_hour",
                      F.greatest(F.lit(0.0), score).alias("trips_pred"))


def forest_node_arrays(spark, model, folder: str):
    """Save an MLlib forest and read its node table back as per-tree arrays
    (feature, threshold, left, right, prediction). Go left when
    ``x <= threshold``. Leaves have left = -1."""
    model.write().overwrite().save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).toPandas()
    trees = []
    for _, g in nodes.groupby("treeID"):
        g = g.sort_values("id")
        trees.append((g["featureIndex"].to_numpy(dtype=np.int64),
                      g["threshold"].fillna(0.0).to_numpy(dtype=float),
                      g["leftChild"].to_numpy(dtype=np.int64),
                      g["rightChild"].to_numpy(dtype=np.int64),
                      g["prediction"].to_numpy(dtype=float)))
    return trees
