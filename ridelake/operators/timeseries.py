"""Hourly demand series: counts, calendar fields, lags, rolling means,
gap filling, tails and forecast horizons.

A series is one row per observed hour, optionally per ``series_cols`` (for
example a pickup zone). Lags count rows, not hours, as in the demand model;
``fill_hour_gaps`` makes them count hours. Windows are partitioned by the
series columns; a series holds one row per hour, so its length is bounded by
the time span, not by the number of bookings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import timeparse
from ridelake.functions.text import name_or_null

DEMAND_FEATURES = ["hour", "dow", "is_weekend", "month",
                   "trips_lag24", "trips_lag168", "trips_roll24"]


def _series_window(series_cols: Sequence[str], order_col: str = "ts_hour"):
    w = Window.orderBy(order_col)
    return w.partitionBy(*series_cols) if series_cols else w


def with_calendar(df: DataFrame, ts_col: str = "ts_hour") -> DataFrame:
    return df.withColumns(timeparse.calendar_columns(ts_col))


def hourly_trips(trips: DataFrame, series_cols: Sequence[str] = (),
                 count_col: str = "booking_id", calendar: bool = True) -> DataFrame:
    """Trips per observed hour: counts non-null ``count_col`` (so an hour can
    hold 0). Partial aggregation runs before the shuffle, so a hot hour or
    zone costs one row per task."""
    out = (trips.groupBy(*series_cols, "ts_hour")
                .agg(F.count(count_col).alias("trips")))
    return with_calendar(out) if calendar else out


def zone_trips(trips: DataFrame) -> DataFrame:
    """Clean trips per pickup zone (lowercased, trimmed, null when blank)."""
    return (trips.withColumn("pickup_name", name_or_null("pickup_location"))
                 .groupBy("pickup_name", "ts_hour").agg(F.count(F.lit(1)).alias("trips")))


def add_lags(df: DataFrame, col: str = "trips", lags: Sequence[int] = (24, 168),
             rolls: Sequence[int] = (24,), series_cols: Sequence[str] = (),
             order_col: str = "ts_hour", include_current: bool = True) -> DataFrame:
    """Add ``{col}_lag{L}`` (value L rows earlier) and ``{col}_roll{R}`` (mean
    of the non-null values among this row and the R-1 before it; with
    ``include_current=False`` the R rows before it)."""
    w = _series_window(series_cols, order_col)
    new = {f"{col}_lag{n}": F.lag(col, n).over(w).cast("double") for n in lags}
    for r in rolls:
        frame = w.rowsBetween(-(r - 1), 0) if include_current else w.rowsBetween(-r, -1)
        new[f"{col}_roll{r}"] = F.avg(F.col(col).cast("double")).over(frame)
    return df.withColumns(new)


def lag_features(df: DataFrame, series_cols: Sequence[str] = ()) -> DataFrame:
    return add_lags(df, lags=(24, 168), rolls=(), series_cols=series_cols)


def rolling_mean(df: DataFrame, series_cols: Sequence[str] = ()) -> DataFrame:
    return add_lags(df, lags=(), rolls=(24,), series_cols=series_cols)


def demand_feature_rows(history: DataFrame, features: Sequence[str] = DEMAND_FEATURES,
                        label: str = "trips") -> DataFrame:
    """Rows where every feature and the label exist, as (ts_hour, features
    array<double>, label)."""
    cond = F.lit(True)
    for c in [*features, label]:
        cond = cond & F.col(c).isNotNull()
    return history.where(cond).select(
        "ts_hour",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def number_series(df: DataFrame, series_cols: Sequence[str] = (), order_col: str = "ts_hour",
                  out: str = "position", descending: bool = False) -> DataFrame:
    w = _series_window(series_cols, order_col)
    if descending:
        w = (Window.partitionBy(*series_cols) if series_cols else Window).orderBy(F.col(order_col).desc())
    return df.withColumn(out, F.row_number().over(w))


def last_rows(df: DataFrame, n: int = 168, series_cols: Sequence[str] = (),
              order_col: str = "ts_hour", pos_col: str = "pos") -> DataFrame:
    """The ``n`` latest rows of each series; ``pos`` 1 is the latest. Spark
    applies the limit per partition before the shuffle (window group limit)."""
    base = Window.partitionBy(*series_cols) if series_cols else Window
    w = base.orderBy(F.col(order_col).desc())
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= n)


def series_tail_stats(history: DataFrame, n: int = 24) -> DataFrame:
    """Last hour, mean of the last ``n`` rows (rows, not hours) and length."""
    tail = history.orderBy(F.col("ts_hour").desc()).limit(n).agg(F.avg("trips").alias("tail_mean"))
    whole = history.agg(F.max("ts_hour").alias("last_ts_hour"), F.count(F.lit(1)).alias("n_rows"))
    return whole.crossJoin(tail).select("last_ts_hour", "tail_mean", "n_rows")


def future_hours(history: DataFrame, horizon: int = 168, series_cols: Sequence[str] = ()) -> DataFrame:
    """The ``horizon`` hours after each series' last hour, with calendar fields."""
    last = history.groupBy(*series_cols).agg(F.max("ts_hour").alias("__last"))
    steps = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    out = steps.withColumn("ts_hour", timeparse.add_hours("__last", F.col("step"))).drop("__last")
    return with_calendar(out)


def fill_hour_gaps(history: DataFrame, series_cols: Sequence[str] = ()) -> DataFrame:
    """One row per clock hour between each series' first and last hour;
    added hours get ``trips`` 0 and ``filled`` true."""
    span = history.groupBy(*series_cols).agg(F.min("ts_hour").alias("__a"), F.max("ts_hour").alias("__b"))
    spine = span.select(*series_cols, F.explode(
        F.sequence("__a", "__b", F.expr("INTERVAL 1 HOUR"))).alias("ts_hour"))
    joined = spine.join(history.select(*series_cols, "ts_hour", "trips"), [*series_cols, "ts_hour"], "left")
    out = joined.select(*series_cols, "ts_hour",
                        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                        F.col("trips").isNull().alias("filled"))
    return with_calendar(out)


def linear_score(features: Sequence[str], weights: Sequence[float], intercept: float) -> Column:
    expr = F.lit(float(intercept))
    for c, w in zip(features, weights):
        expr = expr + F.lit(float(w)) * F.col(c).cast("double")
    return expr
