"""Incremental processing of booking export rows as export files arrive.

Every job reads a streaming DataFrame of staged booking rows (for example
``spark.readStream.schema(...).parquet(landing_folder)``) and keeps its
progress in a checkpoint folder, so a restart neither loses nor repeats
input:

* ``dedup_lines``: drops second deliveries of a (source_file, line_no) line,
  however late, with the seen keys in the state store (use the RocksDB
  provider at scale); the Parquet file sink is exactly-once.
* ``clean_trips_stream``: the clean-trip rules per micro-batch, appended to a
  staging table one batch folder at a time. A re-run batch overwrites its
  own folder, so each row lands once and keeps the trip id it got.
* ``hourly_trips_stream``: running completed-trip counts per hour in the
  state store (one small counter per hour, however late the rows), merged
  into a versioned hourly table after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators import cleaning, sinks, timeseries
from ridelake.operators.keys import number_rows
from ridelake.session import cut_lineage
from ridelake.sources.tables import VersionedTable

STREAM_TRIP_COLUMNS = ["trip_id", "source_file", "line_no", "booking_id", "booking_status", "ts_exact", "ts_hour",
                       "ride_distance_km", "booking_value", "avg_ctat_min"]


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def dedup_lines(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first delivery of every export line."""
    out = stream.dropDuplicates(["source_file", "line_no"])
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(sink)


def _highest_trip_id(spark: SparkSession, sink: str, before: int) -> int:
    """The highest trip id of the batches before batch ``before``; 0 without any."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sink)
    if before == 0 or not jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        return 0
    return spark.read.schema("trip_id bigint, batch_id bigint").parquet(sink).where(F.col("batch_id") < before).agg(F.max("trip_id")).first()[0] or 0


def clean_trips_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append valid completed trips of each micro-batch to the staging table.

    Trip ids go on from the highest of earlier batches, in booking order, so
    a batch that is written again gives its trips the same ids.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        trips = cleaning.valid_completed_trips(batch)
        earlier = _highest_trip_id(batch.sparkSession, sink, batch_id)
        trips = number_rows(trips, cleaning.trip_order(), id_col="trip_id", start=earlier + 1)
        trips.select(*STREAM_TRIP_COLUMNS).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def hourly_trips_stream(stream: DataFrame, table_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running trips per hour, updated in a versioned table after each batch."""
    trips = cleaning.valid_completed_trips(stream)
    counts = timeseries.hourly_trips(trips, calendar=False)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        none = spark.createDataFrame([], "ts_hour timestamp_ntz, trips bigint")
        # The merge reads its rows more than once, and each time would go through the whole state again.
        updates = cut_lineage(batch.withColumn("batch_seq", F.lit(batch_id).cast("bigint")))
        VersionedTable(spark, table_root).update(lambda current: sinks.upsert(none if current is None else current, updates, ["ts_hour"], "batch_seq"))

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_stream_trips(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch_id")
