import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ridelake-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("ridelake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.ridelake.output.dir", os.path.join(scratch, "out"))
               .getOrCreate())
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ridelake-run-")


BOOKING_COLUMNS = [
    "booking_date", "booking_time", "booking_id", "booking_status", "customer_id",
    "vehicle_type", "pickup_location", "drop_location", "avg_vtat", "avg_ctat",
    "cancelled_by_customer", "customer_cancel_reason", "cancelled_by_driver",
    "driver_cancel_reason", "incomplete_ride", "incomplete_reason", "booking_value",
    "ride_distance", "driver_ratings", "customer_rating",
]


def booking_rows(spark, rows):
    """Staged booking rows from dicts; unspecified cells are null. The rows
    are made up for the tests."""
    schema = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in BOOKING_COLUMNS)
    data = []
    for i, r in enumerate(rows):
        data.append(tuple([r.get("source_file", "exports/2024/03/bookings_20240325_000.csv"), r.get("line_no", i + 2)]
                          + [r.get(c) for c in BOOKING_COLUMNS]))
    return spark.createDataFrame(data, schema)
