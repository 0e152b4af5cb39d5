"""Ride-booking analytics on Apache Spark.

Cleans raw booking exports, profiles them, builds a trip star schema, derives
hourly demand series, forecasts demand, predicts fare and trip duration, and
publishes results with keyed upserts. Every step is a DataFrame transformation
that Spark plans and runs across the cluster.
"""

__version__ = "0.1.0"
