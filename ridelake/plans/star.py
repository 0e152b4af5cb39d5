"""Star-schema jobs: dimensions, the trip fact, the hourly demand view and
the model inputs read back from the star."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.util import where_once
from ridelake.operators import constraints, forecast, star, timeseries
from ridelake.plans.bookings import bookings
from ridelake.plans.common import published, store
from ridelake.plans.reference_sql import PARSED_BOOKINGS_SQL, strip_sql
from ridelake.session import read_table, table_path
from ridelake.sources import schemas
from ridelake.sources.tables import Draft, TableSet, files_mark

log = logging.getLogger(__name__)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.staged_rows(bookings(spark, data_dir))


def _update_dimension(spark, data_dir, name, build) -> DataFrame:
    return store(spark, data_dir, name).update(build)


class BrokenStar(ValueError):
    """A new star breaks a rule, so it wasn't published."""


def star_tables(spark: SparkSession, data_dir: str, scope: str = "") -> TableSet:
    return TableSet(spark, published(spark, data_dir, "star", scope))


def write_star(draft: Draft, rows: DataFrame) -> None:
    """Write the four tables of the star and its checked rules into ``draft``.

    Dimensions gain only new members, so old keys stay. Fails if a rule is broken.
    """
    rows = star.star_columns(rows).cache()
    hours = draft.replace("dim_datetime_hour", star.dim_datetime_hour(rows, existing=draft.get("dim_datetime_hour")), schemas.HOURS)
    locations = draft.replace("dim_location", star.dim_location(rows, existing=draft.get("dim_location")), schemas.LOCATIONS)
    products = draft.replace("dim_product", star.dim_product(rows, existing=draft.get("dim_product")), schemas.PRODUCTS)
    facts = draft.replace("fact_trip", star.fact_trip(rows, hours, locations, products), schemas.FACTS)
    rows.unpersist()
    check_draft(draft, hours, locations, products, facts)


def check_draft(draft: Draft, hours: DataFrame, locations: DataFrame, products: DataFrame, facts: DataFrame) -> None:
    """Store the counted rules with the star; fail if one is broken, which keeps the draft from being published."""
    rules = draft.replace("rules", constraints.star_rules(hours, locations, products, facts), schemas.RULES)
    broken = rules.where("violations > 0").collect()
    if broken:
        raise BrokenStar("the star was not published: " + ", ".join(f"{r['table_name']}.{r['rule']} {r['violations']} times" for r in broken))


def _with_demand_view(draft: Draft) -> dict[str, DataFrame]:
    tables = {name: draft.get(name) for name in draft.folders}
    tables["vw_hourly_demand"] = star.hourly_demand(tables["fact_trip"], tables["dim_datetime_hour"])
    tables["vw_hourly_demand"].createOrReplaceTempView("vw_hourly_demand")
    return tables


def publish_star(spark: SparkSession, data_dir: str, scope: str = "") -> dict[str, DataFrame]:
    """Build the star anew and publish its tables together, if no rule is broken; also sets the temp view ``vw_hourly_demand``."""
    mark = files_mark(spark, table_path(data_dir, "ride_bookings"))

    def build(draft: Draft) -> None:
        write_star(draft, staged(spark, data_dir))
        draft.origin = mark

    return _with_demand_view(star_tables(spark, data_dir, scope).publish(build))


def current_star(spark: SparkSession, data_dir: str, scope: str = "") -> dict[str, DataFrame]:
    """The published star, built first if there is none or the bookings have changed since."""
    draft = star_tables(spark, data_dir, scope).current()
    if draft.origin != files_mark(spark, table_path(data_dir, "ride_bookings")):
        return publish_star(spark, data_dir, scope)
    return _with_demand_view(draft)


def check_star(spark: SparkSession, data_dir: str, scope: str = "") -> DataFrame:
    """Build and publish the star, and report how many rows each of its rules was checked on; fails if one is broken."""
    return publish_star(spark, data_dir, scope)["rules"]


def dim_datetime_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _update_dimension(spark, data_dir, "dim_datetime_hour", lambda old: star.dim_datetime_hour(staged(spark, data_dir), existing=old))


_STAGED_SQL = "WITH " + PARSED_BOOKINGS_SQL + ", staged AS (SELECT * FROM parsed WHERE ts_exact IS NOT NULL)"

DIM_DATETIME_HOUR_SQL = _STAGED_SQL + """ SELECT DISTINCT
  CAST(strftime(ts_hour, '%Y%m%d%H') AS BIGINT) AS datetime_hour_id, ts_hour, CAST(ts_hour AS DATE) AS date,
  CAST(year(ts_hour) AS INT) AS year, CAST(month(ts_hour) AS INT) AS month, CAST(day(ts_hour) AS INT) AS day,
  CAST(hour(ts_hour) AS INT) AS hour, CAST(isodow(ts_hour) - 1 AS INT) AS dow,
  CAST(CASE WHEN isodow(ts_hour) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend FROM staged"""


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _update_dimension(spark, data_dir, "dim_location", lambda old: star.dim_location(staged(spark, data_dir), existing=old))


def _name_sql(c):
    return f"CASE WHEN lower({strip_sql(c)}) = '' THEN NULL ELSE lower({strip_sql(c)}) END"


DIM_LOCATION_SQL = _STAGED_SQL + f""", m AS (
  SELECT DISTINCT {_name_sql('pickup_location')} AS location_name, 'pickup' AS location_type FROM staged
  UNION SELECT DISTINCT {_name_sql('drop_location')}, 'drop' FROM staged)
SELECT row_number() OVER (ORDER BY location_type, location_name) AS location_id, location_name, location_type
FROM m WHERE location_name IS NOT NULL"""


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _update_dimension(spark, data_dir, "dim_product", lambda old: star.dim_product(staged(spark, data_dir), existing=old))


DIM_PRODUCT_SQL = _STAGED_SQL + f""", m AS (
  SELECT {_name_sql('vehicle_type')} AS product_name FROM staged UNION SELECT 'unknown')
SELECT row_number() OVER (ORDER BY product_name) AS product_id, product_name FROM m WHERE product_name IS NOT NULL"""

_FACT_COLUMNS = ["booking_id", "ts_exact", "ts_hour", "pickup_name", "drop_name", "product_name",
                 *star.FACT_MEASURES.values(), "booking_status", *star.FLAGS]


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published fact shown by natural keys."""
    return current_star(spark, data_dir)["fact_trip"].select(*_FACT_COLUMNS)


FACT_SQL = _STAGED_SQL + f""", fact AS (SELECT booking_id, ts_exact, ts_hour,
  {_name_sql('pickup_location')} AS pickup_name, {_name_sql('drop_location')} AS drop_name,
  coalesce({_name_sql('vehicle_type')}, 'unknown') AS product_name,
  nullif(ride_distance_km, 0) AS ride_distance_km, nullif(booking_value, 0) AS booking_value,
  nullif(avg_ctat_min, 0) AS duration_min, nullif(avg_vtat_min, 0) AS arrive_time_min,
  nullif(driver_ratings, 0) AS driver_ratings, nullif(customer_rating, 0) AS customer_rating,
  booking_status, cancelled_by_customer, cancelled_by_driver, incomplete_ride FROM staged)"""

FACT_TRIP_SQL = FACT_SQL + " SELECT * FROM fact"


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole star and return the keyed fact."""
    return publish_star(spark, data_dir)["fact_trip"].drop("ts_hour")


def _fact_in_memory(spark, data_dir) -> DataFrame:
    return star.fact_natural(staged(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed facts per hour with the hour's time key (the demand view)."""
    counts = star.completed_per_hour(_fact_in_memory(spark, data_dir))
    return counts.select(star.hour_key("ts_hour").alias("datetime_hour_id"), "ts_hour", "trips")


HOURLY_DEMAND_SQL = FACT_SQL + """ SELECT CAST(strftime(ts_hour, '%Y%m%d%H') AS BIGINT) AS datetime_hour_id, ts_hour,
  CAST(count(*) AS INT) AS trips FROM fact WHERE lower(booking_status) = 'completed' GROUP BY ts_hour"""


def hourly_demand_exact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand view over a time dimension of exact timestamps."""
    rows = staged(spark, data_dir)
    return star.hourly_demand_exact(star.fact_natural(rows), star.dim_datetime_hour(rows, grain="exact"))


HOURLY_DEMAND_EXACT_GRAIN_SQL = FACT_SQL + """, c AS (SELECT ts_hour, CAST(count(*) AS INT) AS trips FROM fact
  WHERE lower(booking_status) = 'completed' GROUP BY ts_hour),
m AS (SELECT DISTINCT ts_exact FROM staged)
SELECT CAST(strftime(ts_exact, '%Y%m%d%H%M%S') AS BIGINT) AS datetime_hour_id, c.ts_hour, trips
FROM c JOIN m ON date_trunc('hour', m.ts_exact) = c.ts_hour"""


def demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand view read back with calendar fields and positions."""
    hd = hourly_demand(spark, data_dir)
    out = timeseries.with_calendar(hd.select("ts_hour", F.col("trips").cast("bigint")))
    return timeseries.number_series(out, out="position").select(
        F.col("position").cast("bigint"), "ts_hour", "trips", "hour", "dow", "is_weekend", "month")


_CAL = ("CAST(hour(ts_hour) AS INT) AS hour, CAST(isodow(ts_hour) - 1 AS INT) AS dow, "
        "CAST(CASE WHEN isodow(ts_hour) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend, CAST(month(ts_hour) AS INT) AS month")

_DEMAND_HISTORY_SQL = FACT_SQL + f""", hd AS (SELECT ts_hour, count(*) AS trips FROM fact
  WHERE lower(booking_status) = 'completed' GROUP BY ts_hour),
dh AS (SELECT row_number() OVER (ORDER BY ts_hour) AS position, ts_hour, trips, {_CAL} FROM hd)"""

DEMAND_HISTORY_SQL = _DEMAND_HISTORY_SQL + " SELECT * FROM dh"


def add_lags(spark: SparkSession, data_dir: str, col: str = "trips", lags=(24, 168), rolls=(24,)) -> DataFrame:
    dh = demand_history(spark, data_dir).drop("position")
    return timeseries.add_lags(dh, col=col, lags=lags, rolls=rolls)


ADD_LAGS_SQL = _DEMAND_HISTORY_SQL + """ SELECT ts_hour, trips, hour, dow, is_weekend, month,
  CAST(lag(trips, 24) OVER w AS DOUBLE) AS trips_lag24, CAST(lag(trips, 168) OVER w AS DOUBLE) AS trips_lag168,
  avg(trips) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS trips_roll24 FROM dh WINDOW w AS (ORDER BY ts_hour)"""


def forecast_direct(spark: SparkSession, data_dir: str, weights=forecast.DEFAULT_WEIGHTS,
                    intercept: float = 0.0, horizon: int = 168) -> DataFrame:
    """Direct 168-hour forecast of the star's demand history with a fixed
    linear model; unknown lag cells take training medians."""
    return forecast.forecast_direct(demand_history(spark, data_dir), weights, intercept, horizon)


FORECAST_DIRECT_SQL = _DEMAND_HISTORY_SQL + f""",
lg AS (SELECT *, lag(trips, 24) OVER w AS l24, lag(trips, 168) OVER w AS l168,
  avg(trips) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS r24 FROM dh WINDOW w AS (ORDER BY ts_hour)),
med AS (SELECT median(hour) AS m_hour, median(dow) AS m_dow, median(is_weekend) AS m_we, median(month) AS m_month,
  median(l24) AS m24, median(l168) AS m168, median(r24) AS mr FROM lg
  WHERE l24 IS NOT NULL AND l168 IS NOT NULL AND r24 IS NOT NULL),
n AS (SELECT count(*) AS n, max(ts_hour) AS last FROM dh),
fut AS (SELECT CAST(s AS INT) AS step, last + s * INTERVAL 1 HOUR AS ts_hour, n FROM n, range(1, 169) t(s)),
feat AS (SELECT f.step, f.ts_hour,
  CASE WHEN f.step <= 24 THEN (SELECT trips FROM dh WHERE position = f.n + f.step - 24) END AS l24,
  (SELECT trips FROM dh WHERE position = f.n + f.step - 168) AS l168,
  (SELECT avg(trips) FROM dh WHERE position BETWEEN f.n + f.step - 23 AND f.n + f.step) AS r24 FROM fut f)
SELECT step, ts_hour, greatest(0.0, 0.5 * coalesce(l24, m24) + 0.25 * coalesce(l168, m168) + 0.25 * coalesce(r24, mr))
  AS trips_pred FROM feat, med"""


def trip_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed facts with distance, fare and duration, plus calendar fields."""
    measures = ["ride_distance_km", "booking_value", "duration_min"]
    cond = F.col(measures[0]).isNotNull() & F.col(measures[1]).isNotNull() & F.col(measures[2]).isNotNull()
    fact = where_once(star.completed_facts(_fact_in_memory(spark, data_dir)), cond, carry=measures)
    fact = timeseries.with_calendar(fact)
    return fact.select("booking_id", "booking_value", "duration_min", "ride_distance_km", "arrive_time_min",
                       "hour", "dow", "is_weekend", "month", "product_name")


TRIP_TRAINING_SET_SQL = FACT_SQL + f""" SELECT booking_id, booking_value, duration_min, ride_distance_km,
  arrive_time_min, {_CAL}, product_name FROM fact WHERE lower(booking_status) = 'completed'
  AND ride_distance_km IS NOT NULL AND booking_value IS NOT NULL AND duration_min IS NOT NULL"""


def export_day(source_file) -> F.Column:
    """The export date in a daily file name ``bookings_YYYYMMDD_NNN.csv``."""
    return F.try_to_date(F.regexp_extract(source_file, r"bookings_([0-9]{8})_", 1), "yyyyMMdd")


def surrogate_key_continuation(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Load the location dimension from the files exported before ``cutoff``,
    then load all files into it: old members keep their keys, new members
    are numbered after the old maximum. Loading twice changes nothing."""
    rows = staged(spark, data_dir)
    old_rows = rows.where(export_day("source_file") < F.lit(cutoff).cast("date"))
    old = star.dim_location(old_rows)
    new = star.dim_location(rows, existing=old)
    return star.dim_location(rows, existing=new)


SURROGATE_KEY_CONTINUATION_SQL = _STAGED_SQL + f""", m AS (
  SELECT {_name_sql('pickup_location')} AS location_name, 'pickup' AS location_type, source_file FROM staged
  UNION ALL SELECT {_name_sql('drop_location')}, 'drop', source_file FROM staged),
old AS (SELECT DISTINCT location_name, location_type FROM m WHERE location_name IS NOT NULL
  AND strptime(regexp_extract(source_file, 'bookings_([0-9]{{8}})_', 1), '%Y%m%d') < DATE '{{cutoff}}'),
oldk AS (SELECT row_number() OVER (ORDER BY location_type, location_name) AS location_id, * FROM old),
newm AS (SELECT DISTINCT location_name, location_type FROM m WHERE location_name IS NOT NULL
  EXCEPT SELECT location_name, location_type FROM old)
SELECT * FROM oldk UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM oldk) + row_number() OVER (ORDER BY location_type, location_name),
  location_name, location_type FROM newm""".replace("{cutoff}", "2024-07-01")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violation counts of the incoming prediction and forecast batches."""
    return (constraints.prediction_batch_rules(read_table(spark, data_dir, "prediction_batch"))
            .unionByName(constraints.forecast_batch_rules(read_table(spark, data_dir, "forecast_batch"))))


CHECK_CONSTRAINTS_SQL = """
WITH pr AS (SELECT trip_id, batch_seq, count(*) AS n FROM prediction_batch WHERE trip_id IS NOT NULL GROUP BY ALL),
pk AS (SELECT sum(n) - arg_min(n, batch_seq) AS rep FROM pr GROUP BY trip_id),
fr AS (SELECT ts_hour, batch_seq, count(*) AS n FROM forecast_batch WHERE ts_hour IS NOT NULL GROUP BY ALL),
fk AS (SELECT sum(n) - arg_min(n, batch_seq) AS rep FROM fr GROUP BY ts_hour)
SELECT 'prediction_batch' AS table_name, 'trip_id_null' AS rule, (SELECT count(*) FROM prediction_batch WHERE trip_id IS NULL) AS violations
UNION ALL SELECT 'prediction_batch', 'trip_id_repeated', (SELECT coalesce(sum(rep), 0) FROM pk)
UNION ALL SELECT 'prediction_batch', 'fare_pred_range', (SELECT count(*) FROM prediction_batch WHERE fare_pred IS NULL OR NOT (fare_pred BETWEEN 0 AND 2000))
UNION ALL SELECT 'prediction_batch', 'duration_pred_range', (SELECT count(*) FROM prediction_batch WHERE duration_pred_min IS NULL OR NOT (duration_pred_min BETWEEN 0 AND 240))
UNION ALL SELECT 'forecast_batch', 'ts_hour_null', (SELECT count(*) FROM forecast_batch WHERE ts_hour IS NULL)
UNION ALL SELECT 'forecast_batch', 'ts_hour_repeated', (SELECT coalesce(sum(rep), 0) FROM fk)
UNION ALL SELECT 'forecast_batch', 'ts_hour_not_on_hour', (SELECT count(*) FROM forecast_batch WHERE ts_hour <> date_trunc('hour', ts_hour))
UNION ALL SELECT 'forecast_batch', 'trips_pred_negative', (SELECT count(*) FROM forecast_batch WHERE trips_pred < 0)
"""
