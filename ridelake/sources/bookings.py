"""Booking export rows: the daily CSV exports, every cell read as text.

The staged form of an export is one row per data line with ``source_file``
and ``line_no`` plus the twenty booking columns in snake case.
"""

from __future__ import annotations

# The twenty booking columns of a daily export, in header order.
BOOKING_COLUMNS = [
    "booking_date", "booking_time", "booking_id", "booking_status", "customer_id",
    "vehicle_type", "pickup_location", "drop_location", "avg_vtat", "avg_ctat",
    "cancelled_by_customer", "customer_cancel_reason", "cancelled_by_driver",
    "driver_cancel_reason", "incomplete_ride", "incomplete_reason", "booking_value",
    "ride_distance", "driver_ratings", "customer_rating",
]

# The six numeric booking cells and the names they take once parsed.
MEASURE_NAMES = {
    "ride_distance": "ride_distance_km",
    "booking_value": "booking_value",
    "avg_ctat": "avg_ctat_min",
    "avg_vtat": "avg_vtat_min",
    "driver_ratings": "driver_ratings",
    "customer_rating": "customer_rating",
}
MEASURES = list(MEASURE_NAMES.values())
