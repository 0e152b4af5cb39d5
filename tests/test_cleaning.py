import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions import numbers, text
from ridelake.operators import cleaning
from ridelake.plans import bookings
from tests.conftest import booking_rows
from tests.oracle import assert_same


def trip(date, time, status, dist, value, ctat, **kw):
    return dict(booking_date=date, booking_time=time, booking_status=status, ride_distance=dist,
                booking_value=value, avg_ctat=ctat, booking_id=kw.get("booking_id", "B1"), **{
                    k: v for k, v in kw.items() if k != "booking_id"})


def test_clean_trips_edge_cases(spark):
    rows = [
        trip("2024-03-23", "12:29:38", "Completed", "10.5", "250", "25", line_no=2),
        trip("2024-03-23", "12:29:38", "Completed", "10.5", "250", "25", line_no=3),
        trip("2024-03-24", "08:05", "  COMPLETED \t", "60", "0", "240", line_no=4),
        trip("2024-03-25", "00:00:00", "completed", "0.1", "2000", "0.1", line_no=5),
        trip("2024-02-30", "10:00:00", "Completed", "5", "100", "10", line_no=6),
        trip("2024-03-25", "25:61:00", "Completed", "5", "100", "10", line_no=7),
        trip("2024-03-25", "10:00:00", "Completed", "0", "100", "10", line_no=8),
        trip("2024-03-25", "10:00:00", "Completed", "abc", "100", "10", line_no=9),
        trip("2024-03-25", "10:00:00", "Completed", "5", "2000.01", "10", line_no=10),
        trip("2024-03-25", "10:00:00", None, "5", "100", "10", line_no=11),
    ]
    out = cleaning.clean_trips(booking_rows(spark, rows)).orderBy("trip_id").collect()
    assert [r.line_no for r in out] == [2, 3, 4, 5]
    assert [r.trip_id for r in out] == [1, 2, 3, 4]
    first, _, third, fourth = out
    assert first.dow == 5 and first.is_weekend == 1
    assert third.time == "08:05:00" and third.dow == 6 and third.booking_status == "COMPLETED"
    assert fourth.dow == 0 and fourth.is_weekend == 0
    assert first.ts_hour == dt.datetime(2024, 3, 23, 12, 0)


def test_only_completed_bookings_are_parsed(spark):
    rows = [trip("2024-03-23", "12:29:38", " Completed", "10.5", "250", "25", line_no=2),
            trip("2024-03-23", "12:29:38", "Cancelled", "10.5", "250", "25", line_no=3),
            trip("2024-03-23", "12:29:38", None, "10.5", "250", "25", line_no=4)]
    trips = cleaning.valid_completed_trips(booking_rows(spark, rows))
    assert [r.line_no for r in trips.collect()] == [2]
    # The plan's lower steps come last.
    plan = trips._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("= completed") > plan.rindex("make_timestamp_ntz")


@pytest.mark.parametrize("cell,expected", [
    ("  85 ", 85.0), ("1e1", 10.0), ("-3.5", -3.5), (".5", 0.5), ("5.", 5.0), ("+2", 2.0),
    ("1d", None), ("inf", None), ("Infinity", None), ("1,250", None), ("4,5", None), ("12 km", None),
    ("₹320", None), ("NaN", None), ("", None), (None, None), ("1e999", None)])
def test_parse_number(spark, cell, expected):
    got = spark.createDataFrame([(cell,)], "c string").select(numbers.parse_number("c").alias("x")).first().x
    assert got == expected


def test_text_normalisation(spark):
    # made-up place names with quotes, ligatures and odd spacing
    df = spark.createDataFrame([("“São   Paulo”",), ("Straße",), ("ﬁn",), (" 'Café' \tRow ",), (None,), ("",)], "c string")
    got = [r.x for r in df.select(text.normalize_text("c").alias("x")).collect()]
    assert got == ["sao paulo", "strae", "fin", "cafe row", None, ""]


def test_blank_and_trim(spark):
    df = spark.createDataFrame([(" \t ",), ("",), (" a b ",), ("NaN",), (None,), (" x ",)], "c string")
    rows = df.select(text.blank_to_null("c").alias("b"), text.strip_ws("c").alias("t")).collect()
    assert [r.b for r in rows] == [None, None, " a b ", "NaN", None, " x "]
    assert [r.t for r in rows] == ["", "", "a b", "NaN", None, "x"]


def test_time_rules(spark):
    rows = [trip("2024-03-25", t, "Completed", "5", "100", "10") for t in
            ["7:5:3", "07:05", "23:59:59", "24:00:00", "12:60", "7 pm", "--:--", None]]
    rows.append(trip(" 2024-03-25 ", "10:00:00", "Completed", "5", "100", "10"))
    rows.append(trip("25/03/2024", "10:00:00", "Completed", "5", "100", "10"))
    got = cleaning.parse_date_time(booking_rows(spark, rows)).orderBy("line_no").collect()
    assert [r.time for r in got[:8]] == ["07:05:03", "07:05:00", "23:59:59", None, None, None, None, None]
    assert got[8].date == dt.date(2024, 3, 25) and got[9].date is None


@pytest.mark.parametrize("name", ["blank_to_null", "trim_text", "coerce_numeric", "parse_date_time",
                                  "calendar_features", "filter_bounds", "filter_completed", "clean_trips",
                                  "hourly_trips", "assign_trip_id"])
def test_booking_jobs_match_sql(spark, sf_small, name):
    job = {"clean_trips": bookings.clean_trip_table}.get(name, getattr(bookings, name, None))
    assert_same(job(spark, sf_small), getattr(bookings, name.upper() + "_SQL"), sf_small)


def test_booking_jobs_on_odd_rows(spark, odd_dir):
    for name in ["clean_trips", "hourly_trips", "filter_completed"]:
        job = {"clean_trips": bookings.clean_trip_table}.get(name, getattr(bookings, name, None))
        assert_same(job(spark, odd_dir), getattr(bookings, name.upper() + "_SQL"), odd_dir)


def test_drop_duplicates_reports_removed(spark):
    rows = [dict(booking_id="B1"), dict(booking_id="B1"), dict(booking_id="B1", booking_status="x"), dict()]
    dd = bookings.drop_duplicates(booking_rows(spark, rows))
    assert dd.count() == 3
    assert bookings.removed_rows(dd) == 1
    assert sorted(r.copies for r in dd.collect()) == [1, 1, 2]


def test_fallback_booking_id_uses_position(spark):
    df = spark.createDataFrame([("f", 3), ("f", 1), ("g", 2)], "file string, line bigint")
    out = cleaning.fallback_booking_id(df, ["file", "line"]).orderBy("file", "line").collect()
    assert [r.booking_id for r in out] == ["0", "1", "2"]
    assert cleaning.fallback_booking_id(df.withColumn("booking_id", F.lit("x")), ["file"]).first().booking_id == "x"


def test_times_are_parsed_without_a_pattern_search_for_each_part(spark, capsys):
    times = {"1:2": "01:02:00", "12:30:5": "12:30:05", "12:30\n": "12:30:00", "23:59:59\u2028": "23:59:59",
             "24:00": None, "12:60": None, "1:2:": None, "1:2:3:4": None, " 1:2": None, "7 pm": None, "": None, None: None}
    rows = booking_rows(spark, [dict(booking_date="2024-03-25", booking_time=t) for t in times])
    parsed = cleaning.parse_date_time(rows)
    got = {r["booking_time"]: (r["time"], r["ts_exact"]) for r in parsed.collect()}
    assert got == {t: (want, want and dt.datetime.fromisoformat(f"2024-03-25T{want}")) for t, want in times.items()}
    capsys.readouterr()
    parsed.explain()
    plan = capsys.readouterr().out
    assert "regexp_extract" not in plan and "format_string" not in plan


def test_trips_are_numbered_with_the_columns_asked_for_alone(spark, monkeypatch):
    moved, number_rows = [], cleaning.number_rows
    monkeypatch.setattr(cleaning, "number_rows", lambda df, *args, **more: moved.append(df.columns) or number_rows(df, *args, **more))
    row = {"booking_date": "2024-03-25", "booking_time": "10:00", "booking_status": "Completed", "booking_id": "B1", "ride_distance": "5", "booking_value": "100", "avg_ctat": "20"}
    trips = cleaning.clean_trips(booking_rows(spark, [row]), columns=["trip_id", "ride_distance_km"])
    assert [tuple(r) for r in trips.collect()] == [(1, 5.0)]
    assert moved == [["ts_exact", "booking_id", "source_file", "line_no", "ride_distance_km"]]
    cleaning.clean_trips(booking_rows(spark, [row]))
    assert "driver_cancel_reason" not in moved[1]
