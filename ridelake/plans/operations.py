"""Jobs for running the service: each booking's current state, the rows that
cleaning rejects, the daily report, and how good issued forecasts were."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.text import blank_to_null, lower_strip, name_or_null, strip_ws
from ridelake.functions.util import where_once
from ridelake.operators import cleaning, star, timeseries
from ridelake.operators.joins import small_side
from ridelake.plans.bookings import bookings
from ridelake.plans.common import store
from ridelake.plans.reference_sql import PARSED_BOOKINGS_SQL, VALID_TRIPS_SQL, strip_sql
from ridelake.plans.series import history
from ridelake.session import cut_lineage, read_table
from ridelake.sources.bookings import BOOKING_COLUMNS

log = logging.getLogger(__name__)

_WHEN = ["booking_date", "booking_time"]
OUTCOMES = {
    "completed": "completed", "cancelled_by_driver": "cancelled by driver", "cancelled_by_customer": "cancelled by customer",
    "no_driver_found": "no driver found", "incomplete": "incomplete",
}


def _counted_lines(rows: DataFrame) -> DataFrame:
    """A count of 1 for each line of a booking, however often it was delivered."""
    places = rows.where("booking_id IS NOT NULL").select("booking_id", "source_file", "line_no").distinct()
    return places.select("booking_id", F.lit(None).alias("_line"), F.lit(None).alias("_row"), F.lit(1).cast("bigint").alias("_n"))


def current_bookings(rows: DataFrame, columns: Sequence[str] = BOOKING_COLUMNS, versions: bool = True) -> DataFrame:
    """The last line of each booking, by file and line, with its number of ``versions``.

    Later exports may send a booking again or correct it. Bookings are matched by
    id without double quotes and edge white space; lines without an id
    stay as they are. The last line is a maximum, which tasks take over
    their own rows first, so a booking sent very often is no burden. Lines are
    told apart by their place alone, so that whole rows are shuffled only once.
    Only the booking ``columns`` asked for are shuffled; the others are null. Without ``versions``
    that column is left out, and lines needn't be told apart at all.
    """
    bare = strip_ws(F.regexp_replace("booking_id", '"', ""))
    rows = rows.withColumn("booking_id", F.when(bare != "", bare))
    line = F.struct("source_file", "line_no")
    whole = F.struct("source_file", "line_no", *[c for c in BOOKING_COLUMNS if c in columns and c != "booking_id"])
    lines = rows.select("booking_id", F.when(F.col("booking_id").isNull(), line).alias("_line"), whole.alias("_row"))
    last = F.max("_row").alias("_last")
    if versions:
        lines = lines.withColumn("_n", F.lit(None).cast("bigint")).unionByName(_counted_lines(rows))
        latest = lines.groupBy("booking_id", "_line").agg(last, F.coalesce(F.sum("_n"), F.lit(1)).alias("versions"))
    else:
        latest = lines.groupBy("booking_id", "_line").agg(last)
    current = latest.select("_last.*", "booking_id", *(["versions"] if versions else []))
    absent = {c: F.lit(None).cast("string") for c in BOOKING_COLUMNS if c not in current.columns}
    return current.withColumns(absent).select("source_file", "line_no", *BOOKING_COLUMNS, *(["versions"] if versions else []))


def latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per booking over all exports."""
    return current_bookings(bookings(spark, data_dir))


_LATEST_SQL = f"""lines AS (SELECT DISTINCT * REPLACE (nullif({strip_sql("replace(booking_id, chr(34), '')")}, '') AS booking_id) FROM ride_bookings),
latest AS (SELECT * EXCLUDE (place, n), CASE WHEN booking_id IS NULL THEN 1 ELSE n END AS versions FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY source_file DESC, line_no DESC) AS place,
         count(*) OVER (PARTITION BY booking_id) AS n FROM lines) WHERE place = 1 OR booking_id IS NULL)"""

LATEST_BOOKINGS_SQL = f"WITH {_LATEST_SQL} SELECT * FROM latest"

_REJECTED = ["source_file", "line_no", "booking_id", "booking_date", "booking_time", "booking_status", "ride_distance", "booking_value", "avg_ctat"]


def rejected_rows(raw: DataFrame) -> DataFrame:
    """The rows that trip cleaning drops, as they came, with a flag per failed rule."""
    parsed = cleaning.coerce_measures(cleaning.parse_date_time(raw.withColumn("_raw", F.struct(*_REJECTED))), drop_source=False)
    passes = {"bad_time": F.col("ts_exact").isNotNull(), "not_completed": cleaning.completed_condition("_raw.booking_status")}
    for flag, measure in (("bad_distance", "ride_distance_km"), ("bad_fare", "booking_value"), ("bad_duration", "avg_ctat_min")):
        passes[flag] = cleaning.bounds_condition({measure: cleaning.TRIP_BOUNDS[measure]})
    flags = ["bad_time", "bad_distance", "bad_fare", "bad_duration", "not_completed"]
    flagged = parsed.select("_raw", *[(~F.coalesce(passes[f], F.lit(False))).alias(f) for f in flags])
    failed = F.col("bad_time") | F.col("bad_distance") | F.col("bad_fare") | F.col("bad_duration") | F.col("not_completed")
    return where_once(flagged, failed, carry=flags).select("_raw.*", *flags)


def rejected_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rejected rows in a quarantine table; logs the number of rows per failed rule."""
    kept = store(spark, data_dir, "rejected_bookings").write(rejected_rows(bookings(spark, data_dir)))
    flags = [c for c in kept.columns if c not in _REJECTED]
    log.info("rejected bookings: %s", kept.agg(*[F.count_if(F.col(f)).alias(f) for f in flags]).first().asDict())
    return kept


REJECTED_BOOKINGS_SQL = f"""WITH {PARSED_BOOKINGS_SQL.replace('FROM ride_bookings', 'FROM (SELECT *, booking_value AS fare_text FROM ride_bookings)')},
flagged AS (SELECT source_file, line_no, booking_id, booking_date, booking_time, booking_status, ride_distance, fare_text AS booking_value, avg_ctat,
  ts_exact IS NULL AS bad_time, NOT coalesce(ride_distance_km > 0 AND ride_distance_km <= 60, false) AS bad_distance,
  NOT coalesce(parsed.booking_value BETWEEN 0 AND 2000, false) AS bad_fare, NOT coalesce(avg_ctat_min > 0 AND avg_ctat_min <= 240, false) AS bad_duration,
  NOT coalesce(lower({strip_sql('booking_status')}) = 'completed', false) AS not_completed FROM parsed)
SELECT * FROM flagged WHERE bad_time OR bad_distance OR bad_fare OR bad_duration OR not_completed"""


def service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, outcomes, revenue and waiting time per day, pickup zone and vehicle type.

    Each booking counts once, in its latest state.
    """
    latest = current_bookings(bookings(spark, data_dir), [*_WHEN, "booking_status", "pickup_location", "vehicle_type", "booking_value", "avg_vtat"], versions=False)
    facts = star.fact_natural(star.staged_rows(latest)).withColumn("_status", lower_strip("booking_status"))
    done = F.col("_status") == OUTCOMES["completed"]
    return (facts.groupBy(F.to_date("ts_exact").alias("date"), "pickup_name", "product_name")
            .agg(F.count("*").alias("bookings"), *[F.count_if(F.col("_status") == status).alias(name) for name, status in OUTCOMES.items()],
                 F.sum(F.when(done, F.col("booking_value"))).alias("revenue"), F.avg("arrive_time_min").alias("mean_wait_min")))


_STATUS_SQL = f"lower({strip_sql('booking_status')})"
SERVICE_REPORT_SQL = f"""WITH {_LATEST_SQL}, {PARSED_BOOKINGS_SQL.replace('FROM ride_bookings', 'FROM latest')}
SELECT date, nullif(lower({strip_sql('pickup_location')}), '') AS pickup_name,
  coalesce(nullif(lower({strip_sql('vehicle_type')}), ''), 'unknown') AS product_name, count(*) AS bookings,
  {', '.join(f"count(*) FILTER ({_STATUS_SQL} = '{status}') AS {name}" for name, status in OUTCOMES.items())},
  sum(nullif(booking_value, 0)) FILTER ({_STATUS_SQL} = 'completed') AS revenue, avg(nullif(avg_vtat_min, 0)) AS mean_wait_min
FROM parsed WHERE ts_exact IS NOT NULL GROUP BY ALL"""


def accuracy_by_step(issued: DataFrame, observed: DataFrame) -> DataFrame:
    """Mean absolute error and bias of issued forecasts per hour of lead time.

    ``observed`` has one row per hour; forecasts for other hours, and those
    without a number, are left out.
    """
    scored = (issued.where(F.col("trips_pred").isNotNull() & ~F.isnan("trips_pred"))
              .join(small_side(observed.select("ts_hour", "trips")), "ts_hour")
              .select(F.timestamp_diff("HOUR", F.col("last_hour"), F.col("ts_hour")).cast("int").alias("step"), (F.col("trips_pred") - F.col("trips")).alias("error")))
    return scored.groupBy("step").agg(F.count("*").alias("n"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged forecasts against the demand seen later; an hour without trips counts as 0."""
    return accuracy_by_step(read_table(spark, data_dir, "forecast_log"), timeseries.fill_hour_gaps(history(spark, data_dir)))


FORECAST_ACCURACY_SQL = f"""WITH {VALID_TRIPS_SQL}, hist AS (SELECT ts_hour, count(booking_id) AS trips FROM valid GROUP BY ts_hour),
span AS (SELECT min(ts_hour) AS a, max(ts_hour) AS b FROM hist),
scored AS (SELECT CAST(date_diff('hour', last_hour, f.ts_hour) AS INT) AS step, trips_pred - coalesce(trips, 0) AS error
  FROM forecast_log f CROSS JOIN span LEFT JOIN hist USING (ts_hour) WHERE f.ts_hour BETWEEN a AND b AND trips_pred IS NOT NULL AND NOT isnan(trips_pred))
SELECT step, count(*) AS n, avg(abs(error)) AS mae, avg(error) AS bias FROM scored GROUP BY step"""


def current_trips(raw: DataFrame, columns: Sequence[str] = BOOKING_COLUMNS) -> DataFrame:
    """Valid completed trips, each booking once, in its latest state, with the ``columns`` asked for and those that decide what is valid."""
    return cleaning.valid_completed_trips(current_bookings(raw, [*_WHEN, "booking_status", "ride_distance", "booking_value", "avg_ctat", *columns], versions=False))


_TRIPS_SQL = f"WITH {_LATEST_SQL}, " + VALID_TRIPS_SQL.replace("ride_bookings", "latest")


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from each zone to each other: how many, and their usual minutes, distance and fare.

    Quantiles are exact. Trips are within the plausible bounds and their measures have few digits, so a pair of
    zones holds a few thousand distinct values, however many its trips.
    """
    trips = current_trips(bookings(spark, data_dir), ["pickup_location", "drop_location"]).select(
        name_or_null("pickup_location").alias("pickup_name"), name_or_null("drop_location").alias("drop_name"), "avg_ctat_min", "ride_distance_km", "booking_value")
    return trips.groupBy("pickup_name", "drop_name").agg(
        F.count("*").alias("trips"), F.percentile("avg_ctat_min", 0.5).alias("median_min"), F.percentile("avg_ctat_min", 0.9).alias("p90_min"),
        F.percentile("ride_distance_km", 0.5).alias("median_km"), F.percentile("booking_value", 0.5).alias("median_fare"))


_ZONE = "nullif(lower({}), '')"
ZONE_TRAVEL_TIMES_SQL = _TRIPS_SQL + f""" SELECT {_ZONE.format(strip_sql('pickup_location'))} AS pickup_name, {_ZONE.format(strip_sql('drop_location'))} AS drop_name,
  count(*) AS trips, quantile_cont(avg_ctat_min, 0.5) AS median_min, quantile_cont(avg_ctat_min, 0.9) AS p90_min,
  quantile_cont(ride_distance_km, 0.5) AS median_km, quantile_cont(booking_value, 0.5) AS median_fare FROM valid GROUP BY 1, 2"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first trip, and how many of them ride and spend in each later month.

    A customer's trips are first added up per month, so the busiest one is as
    small as the number of months.
    """
    month = F.trunc(F.to_date("ts_exact"), "month")
    customer = blank_to_null(strip_ws("customer_id"))
    trips = current_trips(bookings(spark, data_dir), ["customer_id"]).select(customer.alias("customer"), month.alias("month"), "booking_value").where("customer IS NOT NULL")
    monthly = trips.groupBy("customer", "month").agg(F.count("*").alias("trips"), F.sum("booking_value").alias("revenue"))
    seen = monthly.groupBy("customer").agg(F.min("month").alias("cohort"), F.collect_list(F.struct("month", "trips", "revenue")).alias("months"))
    later = F.months_between("m.month", "cohort").cast("int")
    active = (seen.select("cohort", F.explode("months").alias("m")).groupBy("cohort", later.alias("months_later"))
              .agg(F.count("*").alias("active"), F.sum("m.trips").alias("trips"), F.sum("m.revenue").alias("revenue")))
    active = cut_lineage(active)
    last = active.agg(F.max(F.add_months("cohort", F.col("months_later"))).alias("last"))
    cohorts = active.where("months_later = 0").select("cohort", F.col("active").alias("customers")).crossJoin(F.broadcast(last))
    every = cohorts.select("cohort", "customers", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))).alias("months_later"))
    return every.join(active, ["cohort", "months_later"], "left").select(
        "cohort", "months_later", "customers", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("active", "trips")], F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


CUSTOMER_RETENTION_SQL = _TRIPS_SQL + f""", t AS (SELECT nullif({strip_sql('customer_id')}, '') AS customer, CAST(date_trunc('month', ts_exact) AS DATE) AS month, booking_value FROM valid),
c AS (SELECT customer, min(month) AS cohort FROM t WHERE customer IS NOT NULL GROUP BY customer),
size AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort),
spine AS (SELECT cohort, customers, CAST(k AS INT) AS months_later FROM size, range(0, 240) r(k) WHERE cohort + to_months(CAST(k AS INT)) <= (SELECT max(month) FROM t WHERE customer IS NOT NULL))
SELECT s.cohort, months_later, customers, count(DISTINCT t.customer) AS active, count(t.customer) AS trips, coalesce(sum(booking_value), 0) AS revenue
FROM spine s LEFT JOIN (SELECT * FROM t JOIN c USING (customer)) t ON t.cohort = s.cohort AND t.month = s.cohort + to_months(months_later) GROUP BY ALL"""
