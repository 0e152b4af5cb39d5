"""Constraint checks before a write: one violation count per rule.

All rules of a table are counted in a single aggregate. Repeated-key rules
aggregate (key, order) pairs first, which combines map-side, rather than a
window over a possibly hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.timeparse import floor_hour


def repeated_key_rows(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows whose key also occurs in a row with a lower ``order_col``."""
    per = df.where(F.col(key).isNotNull()).groupBy(key, order_col).agg(F.count(F.lit(1)).alias("n"))
    per_key = per.groupBy(key).agg(F.sum("n").alias("total"), F.min_by("n", order_col).alias("first"))
    return per_key.agg(F.coalesce(F.sum(F.col("total") - F.col("first")), F.lit(0)).alias("v"))


def _rules(table: str, counts: DataFrame, names: list[str]) -> DataFrame:
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations"))
        for n in names])).alias("r")).select("r.*")


def prediction_batch_rules(batch: DataFrame) -> DataFrame:
    def outside(c, lo, hi):
        return F.col(c).isNull() | ~F.col(c).between(lo, hi)

    counts = batch.agg(F.count_if(F.col("trip_id").isNull()).alias("trip_id_null"),
                       F.count_if(outside("fare_pred", 0, 2000)).alias("fare_pred_range"),
                       F.count_if(outside("duration_pred_min", 0, 240)).alias("duration_pred_range"))
    rep = repeated_key_rows(batch, "trip_id", "batch_seq").select(F.col("v").alias("trip_id_repeated"))
    return _rules("prediction_batch", counts.crossJoin(rep),
                  ["trip_id_null", "trip_id_repeated", "fare_pred_range", "duration_pred_range"])


def forecast_batch_rules(batch: DataFrame) -> DataFrame:
    counts = batch.agg(F.count_if(F.col("ts_hour").isNull()).alias("ts_hour_null"),
                       F.count_if(F.col("ts_hour") != floor_hour("ts_hour")).alias("ts_hour_not_on_hour"),
                       F.count_if(F.col("trips_pred") < 0).alias("trips_pred_negative"))
    rep = repeated_key_rows(batch, "ts_hour", "batch_seq").select(F.col("v").alias("ts_hour_repeated"))
    return _rules("forecast_batch", counts.crossJoin(rep),
                  ["ts_hour_null", "ts_hour_repeated", "ts_hour_not_on_hour", "trips_pred_negative"])


def _member_rule(dimension: DataFrame, table: str, rule: str, member: list[str]) -> DataFrame:
    """Rows beyond the first of each member."""
    sizes = dimension.groupBy(*member).count()
    return sizes.agg(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows_checked"),
                     F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations"))


def star_rules(hours: DataFrame, locations: DataFrame, products: DataFrame, facts: DataFrame) -> DataFrame:
    """Eight rules of a trip star: ``(table_name, rule, rows_checked, violations)``.

    Members are unique, location types known, and each key of the fact that
    isn't null exists in its dimension. The fact is read once: its keys are
    counted before they meet the dimensions.
    """
    types = locations.agg(F.lit("dim_location").alias("table_name"), F.lit("type_allowed").alias("rule"), F.count("*").alias("rows_checked"),
                          F.count_if(~F.coalesce(F.col("location_type").isin("pickup", "drop"), F.lit(False))).alias("violations"))
    keys = {"datetime_hour_key": ("datetime_hour_id", hours), "pickup_key": ("pickup_location_id", locations.where("location_type = 'pickup'")),
            "drop_key": ("drop_location_id", locations.where("location_type = 'drop'")), "product_key": ("product_id", products)}
    used = (facts.select(F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(key).alias("key")) for rule, (key, _) in keys.items()])).alias("k")).select("k.*")
            .where("key IS NOT NULL").groupBy("rule", "key").count())
    known = None
    for rule, (key, dimension) in keys.items():
        part = dimension.select(F.lit(rule).alias("rule"), F.col(key if key in dimension.columns else "location_id").alias("key"))
        known = part if known is None else known.unionByName(part)
    checked = used.join(known.distinct().withColumn("known", F.lit(True)), ["rule", "key"], "left").groupBy("rule").agg(
        F.sum("count").alias("rows_checked"), F.sum(F.when(F.col("known").isNull(), F.col("count")).otherwise(0)).alias("violations"))
    all_keys = facts.sparkSession.createDataFrame([(rule,) for rule in keys], "rule string").join(checked, "rule", "left").select(
        F.lit("fact_trip").alias("table_name"), "rule", F.coalesce("rows_checked", F.lit(0)).alias("rows_checked"), F.coalesce("violations", F.lit(0)).alias("violations"))
    return (_member_rule(hours, "dim_datetime_hour", "hour_unique", ["ts_hour"])
            .unionByName(_member_rule(locations, "dim_location", "member_unique", ["location_name", "location_type"])).unionByName(types)
            .unionByName(_member_rule(products, "dim_product", "product_unique", ["product_name"])).unionByName(all_keys))
