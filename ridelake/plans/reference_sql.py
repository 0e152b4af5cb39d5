"""Shared DuckDB SQL fragments that state the booking parsing rules, used to
build the reference SQL that tests compare the Spark jobs against.

Input tables are registered as views under their own names.
"""

# Unicode white space in RE2 syntax (RE2's \s alone is ASCII only).
WS_CLASS = "[\\s\\p{Z}\\x{85}\\x{0B}]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def number_sql(x: str) -> str:
    t = strip_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def date_sql(x: str) -> str:
    t = strip_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def _time_parts(x: str):
    hms = "'([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})'"
    hm = "'([0-9]{1,2}):([0-9]{1,2})'"
    h = (f"(CASE WHEN regexp_full_match({x}, {hms}) THEN CAST(regexp_extract({x}, {hms}, 1) AS INT) "
         f"WHEN regexp_full_match({x}, {hm}) THEN CAST(regexp_extract({x}, {hm}, 1) AS INT) END)")
    m = (f"(CASE WHEN regexp_full_match({x}, {hms}) THEN CAST(regexp_extract({x}, {hms}, 2) AS INT) "
         f"WHEN regexp_full_match({x}, {hm}) THEN CAST(regexp_extract({x}, {hm}, 2) AS INT) END)")
    s = (f"(CASE WHEN regexp_full_match({x}, {hms}) THEN CAST(regexp_extract({x}, {hms}, 3) AS INT) "
         f"WHEN regexp_full_match({x}, {hm}) THEN 0 END)")
    return h, m, s


def time_sql(x: str) -> str:
    h, m, s = _time_parts(x)
    return (f"(CASE WHEN {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
            f"THEN printf('%02d:%02d:%02d', {h}, {m}, {s}) END)")


# Booking rows with parsed date, time, timestamp, calendar fields and measures.
PARSED_BOOKINGS_SQL = f"""
parsed0 AS (
  SELECT *, {date_sql('booking_date')} AS date, {time_sql('booking_time')} AS time,
         {number_sql('ride_distance')} AS ride_distance_km,
         {number_sql('booking_value')} AS booking_value_num,
         {number_sql('avg_ctat')} AS avg_ctat_min,
         {number_sql('avg_vtat')} AS avg_vtat_min,
         {number_sql('driver_ratings')} AS driver_ratings_num,
         {number_sql('customer_rating')} AS customer_rating_num
  FROM ride_bookings
),
parsed AS (
  SELECT * EXCLUDE (booking_value, driver_ratings, customer_rating, booking_value_num,
                    driver_ratings_num, customer_rating_num),
         booking_value_num AS booking_value, driver_ratings_num AS driver_ratings,
         customer_rating_num AS customer_rating,
         CAST(date + CAST(time AS TIME) AS TIMESTAMP) AS ts_exact,
         date_trunc('hour', CAST(date + CAST(time AS TIME) AS TIMESTAMP)) AS ts_hour,
         CAST(hour(CAST(date + CAST(time AS TIME) AS TIMESTAMP)) AS INT) AS hour,
         CAST(isodow(date) - 1 AS INT) AS dow,
         CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
         CAST(month(date) AS INT) AS month, CAST(year(date) AS INT) AS year
  FROM parsed0
)"""

# Clean trips before numbering: valid timestamp, bounds, completed status.
VALID_TRIPS_SQL = PARSED_BOOKINGS_SQL + f""",
valid AS (
  SELECT * REPLACE ({strip_sql('booking_status')} AS booking_status,
                    {strip_sql('vehicle_type')} AS vehicle_type,
                    {strip_sql('pickup_location')} AS pickup_location,
                    {strip_sql('drop_location')} AS drop_location)
  FROM parsed
  WHERE ts_exact IS NOT NULL
    AND ride_distance_km > 0 AND ride_distance_km <= 60
    AND booking_value >= 0 AND booking_value <= 2000
    AND avg_ctat_min > 0 AND avg_ctat_min <= 240
    AND lower({strip_sql('booking_status')}) = 'completed'
),
clean AS (
  SELECT row_number() OVER (ORDER BY ts_exact, booking_id NULLS LAST, source_file, line_no) AS trip_id, *
  FROM valid
)"""
