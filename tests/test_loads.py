"""Incremental loads, profiles that add up, and backtests, on bookings made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators import timeseries
from ridelake.operators.models import ForestParams
from ridelake.plans import backtests, exports, loads
from ridelake.sources.csv_files import read_csv_lines
from ridelake.sources.tables import TableSet
from tests.conftest import booking_rows
from tests.oracle import assert_same


def lines(spark, name, count, place="Airport", distance=None):
    return booking_rows(spark, [{"source_file": f"exports/2024/{name}", "line_no": n + 2, "booking_id": f"{name}-{n}", "booking_date": "2024-03-05", "booking_time": f"{n % 24}:00:00",
                                 "booking_status": "Completed", "pickup_location": place, "drop_location": "Zoo", "ride_distance": distance or str(n)} for n in range(count)])


def test_loads_match_sql(spark, odd_dir):
    assert_same(loads.load_new_exports(spark, odd_dir), loads.LOAD_NEW_EXPORTS_SQL, odd_dir)


def test_late_file_leaves_loaded_facts_alone(spark, scratch_dir, monkeypatch):
    tables = TableSet(spark, f"{scratch_dir}/star")
    first = lines(spark, "02/b.csv", 4).union(lines(spark, "02/b.csv", 1))
    before = loads.load_star(tables, first).get("fact_trip").collect()
    parsed = []
    staged_rows = loads.star.staged_rows
    monkeypatch.setattr(loads.star, "staged_rows", lambda rows: parsed.append({r[0] for r in rows.select("source_file").distinct().collect()}) or staged_rows(rows))
    draft = loads.load_star(tables, first.union(lines(spark, "01/late.csv", 3, "Harbour")))
    facts = draft.get("fact_trip").collect()
    assert parsed == [{"exports/2024/01/late.csv"}]
    assert sorted(r.trip_id for r in facts) == list(range(1, 8)) and set(before) <= set(facts)
    assert {(r.trip_id, r.load_no) for r in facts if "late" in r.source_file} == {(5, 2), (6, 2), (7, 2)}
    names = {r.location_name: r.location_id for r in draft.get("dim_location").where("location_type = 'pickup'").collect()}
    assert set(names) == {"airport", "harbour"} and names["airport"] == before[0].pickup_location_id
    again = loads.load_star(tables, first.union(lines(spark, "01/late.csv", 3, "Harbour")))
    assert again.folders == draft.folders and len(parsed) == 1


def test_stopped_load_can_run_again(spark, scratch_dir, monkeypatch):
    tables = TableSet(spark, f"{scratch_dir}/star")
    loads.load_star(tables, lines(spark, "01/a.csv", 2))
    both = lines(spark, "01/a.csv", 2).union(lines(spark, "01/b.csv", 2))
    check = loads.check_draft

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(loads, "check_draft", stop)
    with pytest.raises(KeyboardInterrupt):
        loads.load_star(tables, both)
    assert tables.current().get("fact_trip").count() == 2
    monkeypatch.setattr(loads, "check_draft", check)
    assert sorted(r.trip_id for r in loads.load_star(tables, both).get("fact_trip").collect()) == [1, 2, 3, 4]


def test_profiles_add_up(spark, scratch_dir, monkeypatch):
    tables = TableSet(spark, f"{scratch_dir}/profiles")
    rows = lines(spark, "01/a.csv", 300).union(lines(spark, "01/b.csv", 200)).union(lines(spark, "02/c.csv", 3, distance="x"))
    loads.profile_new_files(tables, lines(spark, "01/a.csv", 300))
    seen = []
    profiles = loads.file_profiles
    monkeypatch.setattr(loads, "file_profiles", lambda new: seen.append(new.count()) or profiles(new))
    stored = loads.profile_new_files(tables, rows)
    assert seen == [203]
    merged = loads.merged_profiles(stored, F.regexp_extract("source_file", "^(.*)/[^/]*$", 1)).where("column_name = 'ride_distance_km'")
    found = {r.period: r for r in merged.collect()}
    january, empty = found["exports/2024/01"], found["exports/2024/02"]
    assert (january.n_rows, january.n_values, january.min_value, january.max_value) == (500, 500, 0, 299)
    assert abs(january.q50 - 124.5) <= 4 and january.q01 <= 5 and january.q99 >= 290 and abs(january.n_unique_approx - 300) <= 15
    assert tuple(empty)[2:] == (3, 0, None, None, None, None, None, 0)


def test_trips_after_a_cutoff_change_no_forecast(spark, scratch_dir):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(hours=h), 5 + h % 24) for h in range(24 * 30) if h % 50]
    hourly = spark.createDataFrame(rows, "ts_hour timestamp_ntz, trips long")
    small = ForestParams(num_trees=3, max_depth=4)
    tested = {(r.model, r.step): r for r in backtests.backtest(spark, hourly, scratch_dir, small, cutoffs=1).collect()}
    assert len(tested) == 3 * 168 and min(r.trips_pred for r in tested.values()) >= 0
    cutoff = tested["ridge", 1].cutoff
    assert all(r.ts_hour == cutoff + dt.timedelta(hours=s) and r.trips == dict(rows).get(r.ts_hour, 0) for (_, s), r in tested.items())
    assert all(r.trips_pred == dict(rows).get(r.ts_hour - dt.timedelta(hours=168), 0) for (m, _), r in tested.items() if m == "last_week")
    changed = hourly.withColumn("trips", F.when(F.col("ts_hour") > F.lit(cutoff).cast("timestamp_ntz"), 99).otherwise(F.col("trips")))
    again = {(r.model, r.step): r.trips_pred for r in backtests.backtest(spark, changed, scratch_dir, small, cutoffs=1).collect()}
    assert again == pytest.approx({k: r.trips_pred for k, r in tested.items()})
    assert backtests.backtest(spark, timeseries.with_calendar(hourly.limit(20)), scratch_dir, small).count() == 0


TRIP_FILE = """﻿Booking ID,Pickup Datetime,Dropoff Datetime,Fare Amount,Trip Distance\r
T1,2024-01-02 10:00:00,2024-01-02T10:30:00,"$1,234.50",3.5\r
" T2 ",2024-01-02 10:00:00,2024-01-02 09:00:00,$2.00,-1\r
"""
BOOKING_FILE = "Time,Date,Booking ID,Avg CTAT,Booking Value,Ride Distance,Pickup Location\n9:05,2024-02-03,B1,12.5,-7,1e1,Café\n25:00:00,2024-02-03,,x,5,,\n"


def test_folder_of_real_files(spark, scratch_dir):
    from pathlib import Path
    folder = Path(scratch_dir, "in coming")
    (folder / "a/late").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        exports.stage_export_files(spark, str(folder))
    (folder / "trips.csv").write_text(TRIP_FILE, newline="")
    (folder / "a/late/old.csv").write_bytes(BOOKING_FILE.encode("latin-1"))
    (folder / "notes.txt").write_text("no export")
    staged = exports.stage_export_files(spark, str(folder))
    ten = dt.datetime(2024, 1, 2, 10)
    assert sorted(tuple(r) for r in staged.collect()) == [
        ("a/late/old.csv", 2, "B1", None, None, "Café", dt.datetime(2024, 2, 3, 9, 5), 10.0, -7.0, 12.5),
        ("a/late/old.csv", 3, None, None, None, None, None, None, 5.0, None),
        ("trips.csv", 2, "T1", None, None, None, ten, 3.5, 1234.5, 30.0),
        ("trips.csv", 3, "T2", None, None, None, ten, None, 2.0, None)]


def test_lines_of_a_large_file_are_numbered_by_many_tasks(spark, scratch_dir):
    text = "".join(f"{n},{'x' * (n % 7)}\n" for n in range(1, 2001))
    with open(f"{scratch_dir}/big.csv", "w") as file:
        file.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_csv_lines(spark, scratch_dir)
        assert found.rdd.getNumPartitions() > 10
        assert all(r.line.decode().split(",")[0] == str(r.line_no) for r in found.collect()) and found.count() == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_a_load_numbers_the_lines_it_holds(spark, sf_small, scratch_dir, monkeypatch):
    from ridelake.operators.joins import is_held
    from ridelake.plans import loads
    from ridelake.plans.bookings import bookings
    from ridelake.sources.tables import TableSet
    numbered, number_rows = [], loads.number_rows

    def watch(df, *args, **more):
        numbered.append((is_held(df), df.columns))
        return number_rows(df, *args, **more)

    monkeypatch.setattr(loads, "number_rows", watch)
    loads.load_star(TableSet(spark, f"{scratch_dir}/loaded"), bookings(spark, sf_small))
    (held, columns), = numbered
    assert held and not {"customer_id", "driver_cancel_reason", "pickup_location_id"} & set(columns)
