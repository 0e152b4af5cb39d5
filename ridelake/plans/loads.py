"""Jobs that take in new export files only: star loads, and profiles that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import cleaning, star
from ridelake.operators.joins import small_side
from ridelake.operators.keys import number_rows
from ridelake.plans.bookings import bookings
from ridelake.plans.common import published
from ridelake.plans.star import FACT_SQL, check_draft
from ridelake.session import cut_lineage, read_table
from ridelake.sources import schemas
from ridelake.sources.bookings import MEASURES
from ridelake.sources.tables import Draft, TableSet


def unread_files(rows: DataFrame, known: DataFrame | None) -> tuple[DataFrame, DataFrame] | None:
    """The ``source_file`` names that ``known`` lacks, and their rows; None if there are none.

    The names come from one column of the table. Rows are then read from
    the range that the new names span, so stored blocks with old files only are skipped.
    """
    files = rows.select("source_file").distinct()
    files = cut_lineage(files if known is None else files.join(known.select("source_file"), "source_file", "left_anti"))
    low, high = files.agg(F.min("source_file"), F.max("source_file")).first()
    if low is None:
        return None
    return files, rows.where(F.col("source_file").between(low, high)).join(small_side(files), "source_file", "left_semi")


def load_star(tables: TableSet, rows: DataFrame) -> Draft:
    """Add the export files among ``rows`` that the star doesn't hold yet, as one load.

    Dimensions gain new members, and old ones keep their keys. New facts
    are numbered after the last one by file and line, and written beside the old facts, which are
    neither read nor changed. The record of loaded files is published together with
    them, so a load that stops leaves nothing behind and can run again.
    """
    def build(draft: Draft) -> None:
        new = unread_files(rows, draft.get("loaded_files"))
        if new is None:
            return
        files, lines = new
        loads = draft.get("loads")
        last_load, last_trip = loads.agg(F.max("load_no"), F.max("last_trip_id")).first() if loads else (0, 0)
        staged = star.star_columns(star.staged_rows(lines.dropDuplicates(["source_file", "line_no"]))).cache()
        hours = draft.replace("dim_datetime_hour", star.dim_datetime_hour(staged, existing=draft.get("dim_datetime_hour")), schemas.HOURS)
        locations = draft.replace("dim_location", star.dim_location(staged, existing=draft.get("dim_location")), schemas.LOCATIONS)
        products = draft.replace("dim_product", star.dim_product(staged, existing=draft.get("dim_product")), schemas.PRODUCTS)
        numbered = number_rows(staged, ["source_file", "line_no"], id_col="trip_id", start=last_trip + 1)
        facts = draft.append("fact_trip", star.keyed_facts(numbered, hours, locations, products).withColumn("load_no", F.lit(last_load + 1)), schemas.LOADED_FACTS)
        staged.unpersist()
        check_draft(draft, hours, locations, products, facts)
        draft.append("loaded_files", files.withColumn("load_no", F.lit(last_load + 1)))
        draft.append("loads", facts.agg(F.lit(last_load + 1).alias("load_no"), F.coalesce(F.max("trip_id"), F.lit(last_trip)).alias("last_trip_id")))

    return tables.publish(build)


LOADED_COLUMNS = ["trip_id", "load_no", "source_file", "line_no", "booking_id", "ts_exact", "ts_hour", "pickup_name", "drop_name", "product_name",
                  *star.FACT_MEASURES.values(), "booking_status", *star.FLAGS]


def load_new_exports(spark: SparkSession, data_dir: str, cut: str = "exports/2024/12/", scope: str = "") -> DataFrame:
    """Fill the star in two loads, the files before ``cut`` and then all others; returns the facts of both."""
    tables = TableSet(spark, published(spark, data_dir, "loaded_star", scope))
    rows = bookings(spark, data_dir)
    load_star(tables, rows.where(F.col("source_file") < cut))
    return load_star(tables, rows).get("fact_trip").select(*LOADED_COLUMNS)


LOAD_NEW_EXPORTS_SQL = FACT_SQL.replace("fact AS (SELECT booking_id", "fact AS (SELECT DISTINCT source_file, line_no, booking_id") + """,
loaded AS (SELECT *, CASE WHEN source_file < 'exports/2024/12/' THEN 1 ELSE 2 END AS load_no FROM fact)
SELECT row_number() OVER (ORDER BY load_no, source_file, line_no) AS trip_id, * FROM loaded"""

# Values that a stored quantile sketch keeps at most, in effect: ranks are off by about 0.1 %.
QUANTILE_SIZE = 4096
# Sketches of distinct values have 2^14 places: counts are off by about 0.8 %.
DISTINCT_BITS = 14


def file_profiles(rows: DataFrame) -> DataFrame:
    """One profile per export file and measure: counts, extremes, and sketches that can be merged."""
    parsed = cleaning.coerce_measures(rows)
    long = parsed.select("source_file", F.explode(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("value")) for m in MEASURES])).alias("m")).select("source_file", "m.*")
    return long.groupBy("source_file", "column_name").agg(
        F.count("*").alias("n_rows"), F.count("value").alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.kll_sketch_agg_double("value", F.lit(QUANTILE_SIZE)).alias("quantiles"), F.hll_sketch_agg(F.xxhash64("value"), F.lit(DISTINCT_BITS)).alias("distinct"))


def merged_profiles(profiles: DataFrame, period: F.Column) -> DataFrame:
    """Stored profiles added up per ``period``: exact counts and extremes, approximate quantiles and distinct counts."""
    merged = profiles.groupBy(period.alias("period"), "column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_values").alias("n_values"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"), F.hll_union_agg("distinct").alias("distinct"))
    held = F.col("n_values") > 0
    quantile = {name: F.when(held, F.kll_sketch_get_quantile_double("quantiles", F.lit(q))).alias(name) for name, q in (("q01", 0.01), ("q50", 0.5), ("q99", 0.99))}
    return merged.select("period", "column_name", "n_rows", "n_values", "min_value", "max_value", *quantile.values(),
                         F.when(held, F.hll_sketch_estimate("distinct")).otherwise(0).cast("bigint").alias("n_unique_approx"))


def profile_new_files(tables: TableSet, rows: DataFrame) -> DataFrame:
    """Store a profile of each export file that has none yet, and return all stored profiles."""
    def build(draft: Draft) -> None:
        new = unread_files(rows, draft.get("profiles"))
        if new:
            draft.append("profiles", file_profiles(new[1]))

    return tables.publish(build).get("profiles")


def profile_periods(spark: SparkSession, data_dir: str, scope: str = "") -> DataFrame:
    """Profiles of the measures per folder of export files, and over all, from stored file profiles alone."""
    tables = TableSet(spark, published(spark, data_dir, "profiles", scope))
    profiles = profile_new_files(tables, bookings(spark, data_dir))
    if profiles is None:
        profiles = file_profiles(read_table(spark, data_dir, "ride_bookings"))
    folder = F.regexp_extract("source_file", "^(.*)/[^/]*$", 1)
    return merged_profiles(profiles, folder).unionByName(merged_profiles(profiles, F.lit("all")))
