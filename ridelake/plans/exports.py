"""Jobs over raw CSV export files of mixed layouts and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import inference
from ridelake.operators.keys import number_rows
from ridelake.plans.common import store
from ridelake.session import read_table, spread
from ridelake.sources import exports, schemas
from ridelake.sources.csv_files import read_csv_lines


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines, spread over the cluster for decoding and parsing."""
    return spread(read_table(spark, data_dir, "export_lines"))


def _require_files(lines: DataFrame, where: str) -> None:
    if lines.isEmpty():
        raise FileNotFoundError(f"no CSV export file found in {where}")


def read_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export file as one all-text long table aligned by header name."""
    lines = export_lines(spark, data_dir)
    _require_files(lines, data_dir)
    return exports.long_cells(exports.export_rows(lines))


def csv_scan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The files directly inside one folder (default: the folder of the
    smallest file path); nested folders are not read."""
    lines = export_lines(spark, data_dir)
    if folder is None:
        first = lines.agg(F.min("file_path")).first()[0]
        if first is None:
            raise FileNotFoundError(f"no CSV export file found in {data_dir}")
        folder = first.rsplit("/", 1)[0] if "/" in first else ""
    picked = lines.where(exports.folder_of("file_path") == folder)
    _require_files(picked, folder)
    return exports.long_cells(exports.export_rows(picked))


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: 'utf-8' or 'latin-1', and the decoded header line."""
    decoded = exports.decoded_lines(export_lines(spark, data_dir))
    return exports.file_headers(decoded).select("file_path", "encoding", "header")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows and header fields per file, plus a total row (null path)
    whose column count is the number of distinct header names."""
    decoded = exports.decoded_lines(export_lines(spark, data_dir))
    heads = exports.file_headers(decoded)
    rows = decoded.where(F.col("line_no") > 1).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
    per_file = heads.join(rows, "file_path", "left").select(
        "file_path", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.size("names").cast("bigint").alias("n_cols"))
    distinct_names = heads.select(F.explode("names").alias("n")).distinct().agg(F.count(F.lit(1)).alias("d"))
    total = per_file.agg(F.sum("n_rows").alias("n_rows")).crossJoin(distinct_names).select(
        F.lit(None).cast("string").alias("file_path"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("d").cast("bigint").alias("n_cols"))
    return per_file.unionByName(total)


def _raw_header_names(spark, data_dir) -> DataFrame:
    decoded = exports.decoded_lines(export_lines(spark, data_dir))
    return exports.file_headers(decoded)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw header and its canonical booking column name."""
    heads = _raw_header_names(spark, data_dir)
    raw = heads.select(F.explode("names").alias("raw_name")).distinct()
    return raw.select("raw_name", inference.canonical_name(F.col("raw_name")).alias("name"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw header and its safe snake-case name; fails when two
    headers of one file give the same name."""
    heads = _raw_header_names(spark, data_dir)
    clash = inference.name_collisions(heads).limit(5).collect()
    if clash:
        raise ValueError(f"headers collide after normalisation: {[tuple(r) for r in clash]}")
    raw = heads.select(F.explode("names").alias("raw_name")).distinct()
    return raw.select("raw_name", inference.normalized_name(F.col("raw_name")).alias("name"))


def _cells(spark, data_dir) -> DataFrame:
    return exports.long_cells(exports.export_rows(export_lines(spark, data_dir)))


def infer_money(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.money_cells(_cells(spark, data_dir))


def infer_plain_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of every purely numeric column as numbers."""
    return inference.plain_number_cells(_cells(spark, data_dir))


def infer_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.boolean_cells(_cells(spark, data_dir))


def infer_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.datetime_cells(_cells(spark, data_dir))


def _named_rows(spark, data_dir) -> DataFrame:
    return inference.with_normalized_names(exports.export_rows(export_lines(spark, data_dir)))


def auto_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.time_features(_named_rows(spark, data_dir)).select(
        "file_path", "line_no", "ts", "hour", "dow", "is_we", "month")


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.trip_durations(_named_rows(spark, data_dir))


def null_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.non_negative_values(_cells(spark, data_dir))


def fallback_booking_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking id per data line; files without a booking-id column use the
    0-based position of the line in the stacked files (path, line order)."""
    rows = _named_rows(spark, data_dir)
    numbered = number_rows(rows.select("file_path", "line_no", "fields", "norm"),
                           ["file_path", "line_no"], id_col="position", start=0)
    own = inference.named_cell(F.col("fields"), F.col("norm"), "booking_id")
    has_col = F.array_contains("norm", "booking_id")
    return numbered.select("file_path", "line_no",
                           F.when(has_col, own).otherwise(F.col("position").cast("string")).alias("booking_id"),
                           (~has_col).alias("from_position"))


def stage_export_files(spark: SparkSession, folder: str, scope: str = "") -> DataFrame:
    """Load every CSV export file below ``folder`` into one stored booking table with declared column types.

    Fails, and leaves the stored table as it was, if there is no file or a value doesn't fit its type.
    """
    lines = read_csv_lines(spark, folder)
    rows = inference.with_normalized_names(exports.export_rows(lines))
    return store(spark, folder, "staged_exports", scope, schemas.STAGED_EXPORTS).write(inference.staged_bookings(rows))
