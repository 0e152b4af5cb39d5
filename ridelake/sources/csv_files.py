"""Real CSV files as numbered raw lines, for the export readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.joins import small_side
from ridelake.session import cut_lineage


def read_csv_lines(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """``(file_path, line_no, line)`` of every ``*.csv`` file below ``folder`` as raw bytes; fails if there is none.

    ``file_path`` is relative to ``folder``. ``line`` lacks its ``\\n``, and the first one a UTF-8 byte-order mark. A large file is read by many
    tasks. Spark tells where in the file each of them started, so the lines before it
    are known from one count for each such part.
    """
    lines = (spark.read.option("recursiveFileLookup", recursive).option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("line")))
    if not lines.inputFiles():
        raise FileNotFoundError(f"no CSV file found in {folder}")
    parts = lines.groupBy("uri", "start").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("uri").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("uri", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getRawPath().rstrip("/") + "/"
    path = F.expr("substring(uri, locate(:root, uri) + length(:root))".replace(":root", "'" + root.replace("'", "\\'") + "'"))
    return lines.join(small_side(cut_lineage(parts)), ["uri", "start"]).select(path.alias("file_path"), (F.col("place") + F.col("shift")).alias("line_no"), "line")
