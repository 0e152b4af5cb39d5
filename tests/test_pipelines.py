from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ridelake.operators import models, timeseries
from ridelake.operators.models import ForestParams
from ridelake.plans import bookings, models as model_jobs, pipelines
from ridelake.plans.common import store
from tests.conftest import booking_rows

SMALL = ForestParams(num_trees=20, max_depth=8)


def test_etl_demand_forecast_laws_and_upsert(spark, sf_mid):
    fc = pipelines.etl_demand_forecast(spark, sf_mid, SMALL).toPandas()
    assert len(fc) == 168 and (fc.trips_pred >= 0).all()
    hist = bookings.hourly_trips(spark, sf_mid).orderBy(F.col("ts_hour").desc()).limit(168).toPandas()
    assert 0.5 * hist.trips.mean() <= fc.trips_pred.mean() <= 2.0 * hist.trips.mean()
    stored = store(spark, sf_mid, "forecast_store").read()
    got = {r.ts_hour: r.trips_pred for r in stored.join(spark.createDataFrame(fc), "ts_hour", "left_semi").collect()}
    assert len(got) == 168
    first = stored.count()
    pipelines.etl_demand_forecast(spark, sf_mid, SMALL)
    assert store(spark, sf_mid, "forecast_store").read().count() == first


def test_etl_trip_predictions_laws(spark, sf_small):
    scored = pipelines.etl_trip_predictions(spark, sf_small, SMALL).toPandas()
    clean = bookings.clean_trip_table(spark, sf_small).count()
    assert len(scored) == clean and scored.trip_id.is_unique
    assert scored.fare_pred.between(0, 2000).all() and scored.duration_pred_min.between(0, 240).all()
    assert scored.fare_pred.notna().all() and scored.duration_pred_min.notna().all()
    model_mae = (scored.duration_pred_min - scored.avg_ctat_min).abs().mean()
    const_mae = (scored.avg_ctat_min - scored.avg_ctat_min.mean()).abs().mean()
    assert model_mae < const_mae


def test_trip_and_demand_model_metrics(spark, sf_small):
    trips = {r.target: r for r in model_jobs.train_trip_models(spark, sf_small, SMALL).collect()}
    assert trips["duration"].r2 > 0
    n = trips["fare"].n_train + trips["fare"].n_test
    assert trips["fare"].n_test == -(-n // 5)
    demand = model_jobs.train_demand_model(spark, sf_small, SMALL).first()
    assert demand.mae >= 0 and demand.r2 <= 1


def test_mart_pipelines(spark, sf_small):
    fc = pipelines.mart_demand_forecast(spark, sf_small).toPandas()
    assert len(fc) == 168 and (fc.trips_pred >= 0).all()
    stored = store(spark, sf_small, "forecast_store_int").read()
    assert dict(stored.dtypes)["trips_pred"] == "bigint"
    preds = pipelines.mart_trip_predictions(spark, sf_small, SMALL).toPandas()
    assert preds.fare_pred.between(0, 2000).all() and preds.duration_pred_min.between(0, 240).all()
    assert preds.notna()[["fare_pred", "duration_pred_min"]].all().all()


def test_etl_run_reports_every_step(spark, sf_small):
    steps = [r.step for r in pipelines.etl_run(spark, sf_small, SMALL).collect()]
    assert steps == ["clean_trips", "demand_forecast", "fare_model", "duration_model", "trip_predictions"]


def test_jobs_share_what_they_publish(spark, sf_small):
    forecast = pipelines.etl_demand_forecast(spark, sf_small, SMALL, scope="shared")
    before = store(spark, sf_small, "forecast_store", "shared").read().count()
    steps = {r.step: r.rows for r in pipelines.etl_run(spark, sf_small, SMALL, scope="shared").collect()}
    assert steps["demand_forecast"] == before and forecast.count() == 168


def test_kept_demand_model_forecasts_without_training(spark, sf_small, monkeypatch):
    with pytest.raises(FileNotFoundError, match="run the training job first"):
        model_jobs.forecast_from_kept_model(spark, sf_small, scope="kept")
    model_jobs.train_demand_model(spark, sf_small, SMALL, scope="kept")
    kept = model_jobs.kept_demand_model(spark, sf_small, "kept").load("trips")["trips"]
    hourly = bookings.hourly_trips(spark, sf_small)
    last = hourly.agg(F.max("ts_hour")).first()[0]
    assert kept.features == timeseries.DEMAND_FEATURES and kept.trained_until == last and kept.mae >= 0
    assert store(spark, sf_small, "demand_history", "kept").read().count() == hourly.count()
    monkeypatch.setattr(models, "fit_forest", None)
    first = model_jobs.forecast_from_kept_model(spark, sf_small, scope="kept").orderBy("step").first()
    assert first.ts_hour == last + timedelta(hours=1) and first.trips_pred >= 0


def test_new_bookings_are_scored_by_kept_models_alone(spark, scratch_dir, monkeypatch):
    # Made-up bookings: minutes and fare follow the distance in old files, and are missing in new ones.
    def row(month, n, **cells):
        return {"source_file": f"exports/2024/{month}/a.csv", "line_no": n, "booking_date": f"2024-{month}-{1 + n % 28:02d}", "booking_time": f"{n % 24:02d}:00",
                "booking_status": "Completed", "booking_id": f"B{n}", "booking_value": str(50 + 10 * (n % 20)), "avg_ctat": str(5 + 2 * (n % 20)), "ride_distance": str(1 + n % 20), **cells}

    fares = {}
    for name, fare in (("plain", "9"), ("changed", None)):
        new = [row("12", n, booking_value=fare, avg_ctat=fare, booking_status="Incomplete") for n in range(40)]
        odd = [row("12", 50, ride_distance="0"), row("12", 51, ride_distance="x"), row("12", 52, booking_time="99:00")]
        rows = booking_rows(spark, [row("11", n) for n in range(300)] + new + new[:3] + odd)
        rows.write.parquet(f"{scratch_dir}/{name}/ride_bookings.parquet")
        scored = model_jobs.score_new_bookings(spark, f"{scratch_dir}/{name}", params=SMALL).collect()
        assert sorted(r.line_no for r in scored) == list(range(40))
        fares[name] = {(r.line_no, r.fare_pred, r.duration_pred_min) for r in scored}
        assert max(abs(minutes - 5 - 2 * (n % 20)) for n, _, minutes in fares[name]) < 4
    assert fares["plain"] == fares["changed"]
    monkeypatch.setattr(models, "fit_forest", None)
    assert model_jobs.score_files(spark, f"{scratch_dir}/plain", "exports/2024/12/").count() == 40
    with pytest.raises(FileNotFoundError):
        model_jobs.score_files(spark, f"{scratch_dir}/plain", "exports/2024/12/", scope="untrained")


def test_hourly_stream_goes_through_its_state_once_a_batch(spark, scratch_dir, monkeypatch):
    from ridelake.sources.tables import VersionedTable
    from ridelake.streaming import bookings as streams
    from tests.conftest import booking_rows
    trip = dict(booking_date="2024-03-25", booking_status="Completed", ride_distance="5", booking_value="100", avg_ctat="10")
    rows = booking_rows(spark, [trip | dict(booking_id=f"B{i}", booking_time=t) for i, t in enumerate(("10:01", "10:59", "11:00"))])
    rows.write.parquet(f"{scratch_dir}/landing")
    lineages, upsert = [], streams.sinks.upsert
    monkeypatch.setattr(streams.sinks, "upsert", lambda store, batch, *a: lineages.append(batch._jdf.queryExecution().toRdd().toDebugString()) or upsert(store, batch, *a))
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch_dir}/landing")
    streams.hourly_trips_stream(stream, f"{scratch_dir}/hourly", f"{scratch_dir}/checkpoint").awaitTermination()
    assert sorted((r.ts_hour.hour, r.trips) for r in VersionedTable(spark, f"{scratch_dir}/hourly").read().collect()) == [(10, 2), (11, 1)]
    assert lineages and not any("StateStore" in x for x in lineages)
