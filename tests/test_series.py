import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.operators import forecast, models, timeseries
from ridelake.plans import series as jobs
from tests.oracle import assert_same

START = dt.datetime(2024, 1, 1, 0, 0)


def ramp(spark, n=200):
    """n consecutive hours where row i (from 1) holds i trips."""
    return spark.createDataFrame([(START + dt.timedelta(hours=i - 1), i) for i in range(1, n + 1)],
                                 "ts_hour timestamp_ntz, trips bigint")


def test_lags_and_rolling_mean_on_ramp(spark):
    out = timeseries.add_lags(ramp(spark)).orderBy("ts_hour").collect()
    r = out[168]
    assert (r.trips, r.trips_lag24, r.trips_lag168, r.trips_roll24) == (169, 145.0, 1.0, 157.5)
    assert out[0].trips_roll24 == 1.0 and out[0].trips_lag24 is None


def test_demand_rows_and_split_sizes(spark):
    hist = timeseries.with_calendar(ramp(spark))
    rows = timeseries.demand_feature_rows(timeseries.add_lags(hist))
    assert rows.count() == 32
    split = models.split_rows(rows, "ts_hour")
    assert split.where("split = 'test'").count() == 7
    again = models.split_rows(rows.repartition(5), "ts_hour")
    assert sorted(tuple(r) for r in split.select("ts_hour", "split").collect()) == \
        sorted(tuple(r) for r in again.select("ts_hour", "split").collect())


def test_time_folds_on_32_rows(spark):
    hist = timeseries.with_calendar(ramp(spark))
    rows = timeseries.demand_feature_rows(timeseries.add_lags(hist))
    folds = models.time_folds(rows).groupBy("fold", "role").count().collect()
    got = {(r.fold, r.role): r["count"] for r in folds}
    assert [got[(i, "train")] for i in range(5)] == [7, 12, 17, 22, 27]
    assert all(got[(i, "test")] == 5 for i in range(5))


def brute_recursive(values, last_ts, weights, b=0.0, horizon=168):
    v = list(map(float, values))
    out = []
    for s in range(1, horizon + 1):
        t = last_ts + pd.Timedelta(hours=s)
        m = len(v)
        x = [t.hour, t.weekday(), int(t.weekday() >= 5), t.month,
             v[m - 24] if m >= 24 else np.nan, v[m - 168] if m >= 168 else np.nan,
             np.mean(v[-23:]) if m else np.nan]
        x = [np.mean(v[-24:]) if (isinstance(a, float) and np.isnan(a)) else a for a in x]
        y = max(0.0, b + float(np.dot(weights, x)))
        out.append((s, t, y))
        v.append(y)
    return out


def test_recursive_forecast_matches_brute_force(spark):
    hist = ramp(spark)
    got = forecast.forecast_recursive(hist, forecast.LinearPredictor()).orderBy("step").collect()
    want = brute_recursive(range(1, 201), pd.Timestamp(START + dt.timedelta(hours=199)), forecast.DEFAULT_WEIGHTS)
    assert len(got) == 168
    for g, (s, t, y) in zip(got, want):
        assert g.step == s and g.ts_hour == t.to_pydatetime() and g.trips_pred == pytest.approx(y)
    first = 0.5 * 177 + 0.25 * 33 + 0.25 * 189
    assert got[0].trips_pred == pytest.approx(first)


def test_recursive_forecast_short_history_uses_fallback(spark):
    hist = ramp(spark, 5)
    got = forecast.forecast_recursive(hist, forecast.LinearPredictor(), horizon=3).orderBy("step").collect()
    want = brute_recursive(range(1, 6), pd.Timestamp(START + dt.timedelta(hours=4)), forecast.DEFAULT_WEIGHTS, horizon=3)
    assert [g.trips_pred for g in got] == pytest.approx([w[2] for w in want])


def test_zone_forecast_uses_only_own_history(spark):
    a = ramp(spark, 50).withColumn("pickup_name", F.lit("a"))
    b = ramp(spark, 30).withColumn("pickup_name", F.lit(None).cast("string")).withColumn("trips", F.col("trips") * 3)
    both = a.unionByName(b).repartition(4)
    got = forecast.forecast_recursive(both, forecast.LinearPredictor(), horizon=5, series_cols=["pickup_name"])
    alone = forecast.forecast_recursive(ramp(spark, 50), forecast.LinearPredictor(), horizon=5)
    za = sorted((r.step, r.trips_pred) for r in got.where("pickup_name = 'a'").collect())
    assert za == sorted((r.step, r.trips_pred) for r in alone.collect())
    assert got.where(F.col("pickup_name").isNull()).count() == 5


def test_direct_forecast_cells(spark):
    hist = ramp(spark)
    fc = forecast.forecast_direct(hist, weights=(0, 0, 0, 0, 0, 0, 1.0), horizon=30).orderBy("step").collect()
    train = timeseries.demand_feature_rows(timeseries.add_lags(timeseries.with_calendar(hist))).toPandas()
    med_roll = float(np.median([f[6] for f in train["features"]]))
    assert fc[22].trips_pred == pytest.approx(200.0)
    assert fc[23].trips_pred == pytest.approx(med_roll)
    lag_only = forecast.forecast_direct(hist, weights=(0, 0, 0, 0, 1.0, 0, 0), horizon=30).orderBy("step").collect()
    med_lag = float(np.median([f[4] for f in train["features"]]))
    assert lag_only[23].trips_pred == pytest.approx(200.0 - 24 + 24)
    assert lag_only[24].trips_pred == pytest.approx(med_lag)


def test_fill_gaps_and_future_hours(spark):
    hist = ramp(spark, 10).where("trips != 4 AND trips != 5")
    filled = timeseries.fill_hour_gaps(hist).orderBy("ts_hour").collect()
    assert len(filled) == 10 and [r.filled for r in filled].count(True) == 2
    assert filled[3].trips == 0
    fut = timeseries.future_hours(hist, 3).orderBy("step").collect()
    assert fut[0].ts_hour == START + dt.timedelta(hours=10) and fut[2].step == 3


@pytest.mark.parametrize("name", ["hourly_demand_by_zone", "lag_features", "rolling_mean", "series_tail_stats",
                                  "last_rows", "future_hours", "fill_hour_gaps", "lag_features_by_zone",
                                  "demand_feature_rows"])
def test_series_jobs_match_sql(spark, sf_mid, name):
    assert_same(getattr(jobs, name)(spark, sf_mid), getattr(jobs, name.upper() + "_SQL"), sf_mid)


def test_product_demand_matches_sql(spark, sf_small):
    assert_same(jobs.hourly_demand_by_product(spark, sf_small), jobs.HOURLY_DEMAND_BY_PRODUCT_SQL, sf_small)


@pytest.mark.parametrize("name", ["hourly_demand_by_zone", "lag_features", "last_rows", "fill_hour_gaps"])
def test_series_jobs_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), getattr(jobs, name.upper() + "_SQL"), odd_dir)
