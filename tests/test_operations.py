import datetime as dt

import pytest
from ridelake.plans import operations as jobs
from tests.conftest import booking_rows
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", ["latest_bookings", "rejected_bookings", "service_report", "forecast_accuracy", "zone_travel_times", "customer_retention"])
def test_operations_jobs_match_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), getattr(jobs, name.upper() + "_SQL"), data_dir)


def test_last_line_of_a_booking_wins(spark):
    rows = booking_rows(spark, [
        {"booking_id": '"B1"', "source_file": "b.csv", "line_no": 2, "booking_status": "Completed"},
        {"booking_id": " B1 ", "source_file": "a.csv", "line_no": 9, "booking_status": "Incomplete"},
        {"booking_id": "B1", "source_file": "b.csv", "line_no": 2, "booking_status": "Completed"},
        {"booking_id": '""', "line_no": 5}, {"line_no": 6}])
    got = sorted((r.booking_id or "", r.line_no, r.booking_status or "", r.versions) for r in jobs.current_bookings(rows).collect())
    assert got == [("", 5, "", 1), ("", 6, "", 1), ("B1", 2, "Completed", 2)]


def test_accuracy_leaves_out_unseen_hours_and_missing_predictions(spark):
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    issued = spark.createDataFrame([(hour(0), hour(1), 5.0), (hour(1), hour(2), 1.0), (hour(0), hour(2), float("nan")), (hour(0), hour(9), 3.0)],
                                   "last_hour timestamp_ntz, ts_hour timestamp_ntz, trips_pred double")
    observed = spark.createDataFrame([(hour(1), 3), (hour(2), 4)], "ts_hour timestamp_ntz, trips bigint")
    assert [tuple(r) for r in jobs.accuracy_by_step(issued, observed).collect()] == [(1, 2, 2.5, -0.5)]


def test_current_bookings_shuffle_whole_rows_once(spark, capsys):
    import re

    from ridelake.plans.operations import current_bookings
    from ridelake.sources.bookings import BOOKING_COLUMNS
    # Made-up lines: one booking sent three times (its last line twice over), one sent once, two without an id.
    lines = [("f1", 1, '"B1" ', "a"), ("f1", 2, "B1", "b"), ("f2", 1, "B1", "c"), ("f2", 1, "B1", "c"), ("f1", 3, "B2", None), ("f1", 4, " ", "d"), ("f1", 5, None, "e")]
    rest = {c: None for c in BOOKING_COLUMNS}
    rows = spark.createDataFrame([(f, n, *(rest | {"booking_id": b, "booking_status": s}).values()) for f, n, b, s in lines],
                                 "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in BOOKING_COLUMNS))
    latest = current_bookings(rows)
    got = {(r["source_file"], r["line_no"], r["booking_id"], r["booking_status"], r["versions"]) for r in latest.collect()}
    assert got == {("f2", 1, "B1", "c", 3), ("f1", 3, "B2", None, 1), ("f1", 4, None, "d", 1), ("f1", 5, None, "e", 1)}
    capsys.readouterr()
    current_bookings(rows).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len([x for x in moved if re.search("(?i)max|extremum", x)]) == 1


def test_reports_shuffle_only_the_columns_they_need(spark, sf_small, capsys):
    from ridelake.plans import operations
    for job in (operations.service_report, operations.zone_travel_times):
        capsys.readouterr()
        job(spark, sf_small).explain("formatted")
        plan = capsys.readouterr().out
        assert "pickup_location" in plan and "ReadSchema" in plan
        assert not any(c in read for read in plan.split("ReadSchema")[1:] for c in ("customer_cancel_reason", "driver_ratings", "customer_id") if c in read.split("\n")[0])


def test_reports_without_version_counts_read_and_shuffle_bookings_once(spark, sf_small, capsys):
    from ridelake.plans import operations
    for job in (operations.service_report, operations.zone_travel_times):
        capsys.readouterr()
        job(spark, sf_small).explain("simple")
        plan = capsys.readouterr().out
        # One shuffle finds the last lines and one groups the report; a small table is also dealt to all cores.
        assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning") == 2
