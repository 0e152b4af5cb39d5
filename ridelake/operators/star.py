"""Trip star schema: time, location and product dimensions, the trip fact,
and the hourly demand view.

Dimension members come from a distinct over the staged rows (partial
aggregation first, so a hot place name costs one row per task). Keys:

* time: the hour itself as yyyymmddhh (``grain="hour"``) or the exact second
  as yyyymmddhhmmss (``grain="exact"``); stable under any rebuild.
* location and product: dense numbers in natural-key order; new members of a
  rebuild continue after the current maximum.

The fact looks up its keys with joins against the dimensions, which are
broadcast when their checked size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import timeparse
from ridelake.functions.text import lower_strip, name_or_null
from ridelake.operators import cleaning
from ridelake.operators.joins import small_side
from ridelake.operators.keys import extend_keys, number_rows

FACT_MEASURES = {
    "ride_distance_km": "ride_distance_km", "booking_value": "booking_value",
    "avg_ctat_min": "duration_min", "avg_vtat_min": "arrive_time_min",
    "driver_ratings": "driver_ratings", "customer_rating": "customer_rating",
}
FLAGS = ["cancelled_by_customer", "cancelled_by_driver", "incomplete_ride"]
UNKNOWN_PRODUCT = "unknown"


def staged_rows(raw: DataFrame) -> DataFrame:
    """Booking rows whose date and time parse, any status, repeats kept."""
    return cleaning.with_timestamp(cleaning.parse_bookings(raw))


def hour_key(ts) -> F.Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts).cast("bigint") * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100 + F.hour(ts))


def second_key(ts) -> F.Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return hour_key(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)


def dim_datetime_hour(staged: DataFrame, grain: str = "hour", week_start: str = "monday",
                      existing: DataFrame | None = None) -> DataFrame:
    """One member per distinct hour (or exact timestamp with ``grain="exact"``)
    with its date parts, weekday (Monday 0, or Sunday 0 with
    ``week_start="sunday"``) and weekend flag."""
    src = "ts_hour" if grain == "hour" else "ts_exact"
    members = staged.select(F.col(src).alias("ts_hour")).distinct()
    if existing is not None:
        members = members.join(existing.select("ts_hour"), "ts_hour", "left_anti")
    key = hour_key("ts_hour") if grain == "hour" else second_key("ts_hour")
    dow = timeparse.weekday_monday0("ts_hour") if week_start == "monday" else F.dayofweek("ts_hour") - 1
    out = members.select(
        key.alias("datetime_hour_id"), "ts_hour", F.to_date("ts_hour").alias("date"),
        F.year("ts_hour").alias("year"), F.month("ts_hour").alias("month"),
        F.dayofmonth("ts_hour").alias("day"), F.hour("ts_hour").alias("hour"),
        dow.cast("int").alias("dow"), timeparse.weekend_flag("ts_hour").alias("is_weekend"))
    return out if existing is None else existing.unionByName(out)


def location_members(staged: DataFrame) -> DataFrame:
    """Distinct (location_name, location_type) over both roles."""
    roles = F.explode(F.array(
        F.struct(name_or_null("pickup_location").alias("location_name"), F.lit("pickup").alias("location_type")),
        F.struct(name_or_null("drop_location").alias("location_name"), F.lit("drop").alias("location_type"))))
    return (staged.select(roles.alias("r")).select("r.*")
                  .where(F.col("location_name").isNotNull()).distinct())


def dim_location(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Location members under dense keys ordered by (type, name); with an
    ``existing`` dimension, old members keep their keys."""
    members = location_members(staged)
    order = ["location_type", "location_name"]
    if existing is None:
        return number_rows(members, order, id_col="location_id").select(
            "location_id", "location_name", "location_type")
    return extend_keys(existing, members, ["location_name", "location_type"], "location_id", order)


def product_members(staged: DataFrame) -> DataFrame:
    names = staged.select(name_or_null("vehicle_type").alias("product_name")).where(
        F.col("product_name").isNotNull())
    unknown = staged.sparkSession.createDataFrame([(UNKNOWN_PRODUCT,)], "product_name string")
    return names.unionByName(unknown).distinct()


def dim_product(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Vehicle types (lowercased, stripped) plus 'unknown', under dense keys."""
    members = product_members(staged)
    if existing is None:
        return number_rows(members, ["product_name"], id_col="product_id").select("product_id", "product_name")
    return extend_keys(existing, members, ["product_name"], "product_id")


def star_columns(staged: DataFrame) -> DataFrame:
    """Staged rows with only the columns that the star is built from, to be held or shuffled."""
    return staged.select("source_file", "line_no", "booking_id", "ts_exact", "ts_hour", "pickup_location", "drop_location", "vehicle_type",
                         *FACT_MEASURES, "booking_status", *FLAGS)


def fact_natural(staged: DataFrame, *also: str) -> DataFrame:
    """The fact by natural keys: names, measures with 0 as missing, flags, and ``also`` these columns as they are."""
    measures = {dst: F.nullif(F.col(src), F.lit(0.0)) for src, dst in FACT_MEASURES.items()}
    prod = lower_strip("vehicle_type")
    return staged.select(
        "source_file", "line_no", "booking_id", "ts_exact", "ts_hour",
        name_or_null("pickup_location").alias("pickup_name"),
        name_or_null("drop_location").alias("drop_name"),
        F.when(prod.isNull() | (prod == ""), F.lit(UNKNOWN_PRODUCT)).otherwise(prod).alias("product_name"),
        *[m.alias(k) for k, m in measures.items()],
        "booking_status", *FLAGS, *also)


def keyed_facts(staged: DataFrame, dim_time: DataFrame, dim_loc: DataFrame, dim_prod: DataFrame,
                grain: str = "hour") -> DataFrame:
    """Facts of numbered rows with their ``trip_id``, natural names and the surrogate keys of the three dimensions.

    Rows are numbered before they get their keys, so the rows that the dimensions were
    built from are shuffled as they are held, and needn't be held again with their keys.
    """
    fact = fact_natural(staged, "trip_id")
    time_key = "ts_hour" if grain == "hour" else "ts_exact"
    t = small_side(dim_time.select(F.col("ts_hour").alias("__tk"), "datetime_hour_id"))
    pick = small_side(dim_loc.where(F.col("location_type") == "pickup").select(
        F.col("location_name").alias("pickup_name"), F.col("location_id").alias("pickup_location_id")))
    drop = small_side(dim_loc.where(F.col("location_type") == "drop").select(
        F.col("location_name").alias("drop_name"), F.col("location_id").alias("drop_location_id")))
    prod = small_side(dim_prod)
    return (fact.join(t, fact[time_key] == t["__tk"], "left").drop("__tk")
                .join(pick, "pickup_name", "left")
                .join(drop, "drop_name", "left")
                .join(prod, "product_name", "left"))


def fact_trip(staged: DataFrame, dim_time: DataFrame, dim_loc: DataFrame, dim_prod: DataFrame,
              grain: str = "hour") -> DataFrame:
    """The trip fact with surrogate keys of the three dimensions.

    ``trip_id`` numbers facts by booking time with a total tie-break.
    """
    numbered = number_rows(staged, cleaning.trip_order(), id_col="trip_id")
    return keyed_facts(numbered, dim_time, dim_loc, dim_prod, grain).select(
        "trip_id", "booking_id", "datetime_hour_id", "pickup_location_id", "drop_location_id", "product_id",
        "pickup_name", "drop_name", "product_name", "ts_exact", "ts_hour",
        *FACT_MEASURES.values(), "booking_status", *FLAGS)


def completed_facts(fact: DataFrame) -> DataFrame:
    """Completed means the status equals 'completed' ignoring case only."""
    return fact.where(F.lower("booking_status") == "completed")


def completed_per_hour(fact: DataFrame) -> DataFrame:
    """Completed facts per hour, null booking ids included."""
    return completed_facts(fact).groupBy("ts_hour").agg(F.count(F.lit(1)).cast("int").alias("trips"))


def hourly_demand(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Completed facts per hour (null booking ids included) with the hour's
    time key. Aggregates before the join."""
    counts = completed_per_hour(fact)
    return counts.join(small_side(dim_time.select("ts_hour", "datetime_hour_id")), "ts_hour", "inner").select(
        "datetime_hour_id", "ts_hour", "trips")


def hourly_demand_exact(fact: DataFrame, dim_exact: DataFrame) -> DataFrame:
    """The demand view over an exact-timestamp time dimension: each hourly
    count repeats once per member timestamp inside that hour."""
    counts = completed_per_hour(fact)
    members = dim_exact.select("datetime_hour_id", timeparse.floor_hour("ts_hour").alias("ts_hour"))
    return counts.join(members, "ts_hour", "inner").select("datetime_hour_id", "ts_hour", "trips")
