"""Declared column types of the stored tables, and strict casts to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType


FORECAST = "ts_hour timestamp_ntz NOT NULL, trips_pred double"
WHOLE_FORECAST = "ts_hour timestamp_ntz NOT NULL, trips_pred bigint"
PREDICTIONS = ("trip_id bigint NOT NULL, booking_id string, ts_exact timestamp_ntz, ride_distance_km double, "
               "booking_value double, avg_ctat_min double, fare_pred double, duration_pred_min double")
HOURS = ("datetime_hour_id bigint NOT NULL, ts_hour timestamp_ntz NOT NULL, date date, year int, month int, day int, "
         "hour int, dow int, is_weekend int")
LOCATIONS = "location_id bigint NOT NULL, location_name string NOT NULL, location_type string NOT NULL"
PRODUCTS = "product_id bigint NOT NULL, product_name string NOT NULL"
FACTS = ("trip_id bigint NOT NULL, booking_id string, datetime_hour_id bigint, pickup_location_id bigint, "
         "drop_location_id bigint, product_id bigint, pickup_name string, drop_name string, product_name string, "
         "ts_exact timestamp_ntz NOT NULL, ts_hour timestamp_ntz NOT NULL, ride_distance_km double, booking_value double, "
         "duration_min double, arrive_time_min double, driver_ratings double, customer_rating double, "
         "booking_status string, cancelled_by_customer string, cancelled_by_driver string, incomplete_ride string")

LOADED_FACTS = FACTS + ", load_no int NOT NULL, source_file string NOT NULL, line_no bigint NOT NULL"
STAGED_EXPORTS = ("file_path string NOT NULL, line_no bigint NOT NULL, booking_id string, booking_status string, vehicle_type string, "
                  "pickup_location string, ts_exact timestamp_ntz, ride_distance_km double, booking_value double, duration_min double")
RULES = "table_name string NOT NULL, rule string NOT NULL, rows_checked bigint NOT NULL, violations bigint NOT NULL"


def _fitted(field: StructField, given: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    cast = value if given.dataType == field.dataType else value.try_cast(field.dataType)
    fits = value.isNull() | cast.isNotNull()
    if isinstance(given.dataType, NumericType) and isinstance(field.dataType, NumericType) and cast is not value:
        # A number that changes on its way back has lost something.
        fits = value.isNull() | F.coalesce(cast.try_cast(given.dataType) == value, F.lit(False))
    wrong = F.concat(F.lit(f"{field.name} must be {field.dataType.simpleString()}{'' if field.nullable else ' and not null'}, not "),
                     F.coalesce(value.cast("string"), F.lit("null")))
    if not field.nullable:
        fits = fits & value.isNotNull()
    elif cast is value:
        return value
    return F.when(fits, cast).otherwise(F.raise_error(wrong)).alias(field.name)


def strictly_typed(df: DataFrame, schema: StructType | str) -> DataFrame:
    """``df`` with exactly the declared columns and types.

    A missing or unknown column fails at once. A value that doesn't fit its
    type, would lose digits, or is null where that isn't allowed fails the job that reads it.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if set(df.columns) != set(schema.names) or len(df.columns) != len(schema.names):
        raise ValueError(f"columns {df.columns} don't match the declared ones {schema.names}")
    return df.select(*[_fitted(f, df.schema[f.name]) for f in schema.fields])
