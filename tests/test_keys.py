from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.operators.keys import extend_keys, number_rows


def test_number_rows_matches_row_number_under_any_partitioning(spark):
    # a hot leading key: a third of all rows share one value
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50).alias("k"),
                                  (F.col("id") * 7919 % 3001).alias("t"))
    want = df.withColumn("n", F.row_number().over(Window.orderBy("k", "t"))).collect()
    for parts in (1, 3, 16):
        got = number_rows(df.repartition(parts), ["k", "t"], id_col="n", num_partitions=parts).collect()
        assert sorted((r.k, r.t, r.n) for r in got) == sorted((r.k, r.t, r.n) for r in want)


def test_number_rows_start(spark):
    got = number_rows(spark.range(5), ["id"], id_col="n", start=0).orderBy("id").collect()
    assert [r.n for r in got] == [0, 1, 2, 3, 4]


def test_extend_keys_keeps_old_and_is_idempotent(spark):
    old = spark.createDataFrame([(1, "b"), (2, "d")], "id bigint, name string")
    cand = spark.createDataFrame([("a",), ("d",), ("c",), ("a",)], "name string")
    new = extend_keys(old, cand, ["name"], "id")
    assert sorted(tuple(r) for r in new.collect()) == [(1, "b"), (2, "d"), (3, "a"), (4, "c")]
    again = extend_keys(new, cand, ["name"], "id")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in new.collect())


def test_cluster_settings_scale_with_input():
    from ridelake.session import PARTITION_BYTES, cluster_settings
    small = cluster_settings(10 * 1024 * 1024)
    big = cluster_settings(100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 * 3 // PARTITION_BYTES + 1
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_booking_scans_are_split_by_size_unless_the_session_says_otherwise(spark, tmp_path):
    from ridelake.plans.bookings import bookings
    from ridelake.session import SCAN_BYTES
    spark.createDataFrame([("a", 1)], "source_file string, line_no bigint").write.parquet(f"{tmp_path}/ride_bookings.parquet")
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        assert bookings(spark, str(tmp_path)).count() == 1
        assert spark.conf.get(key) == str(SCAN_BYTES)
        spark.conf.set(key, "1000000")
        bookings(spark, str(tmp_path))
        assert spark.conf.get(key) == "1000000"
    finally:
        spark.conf.set(key, old)


def test_a_high_scan_limit_of_the_session_is_lowered_for_bookings(spark, tmp_path):
    from ridelake.plans.bookings import bookings
    from ridelake.session import SCAN_BYTES
    spark.createDataFrame([("a", 1)], "source_file string, line_no bigint").write.parquet(f"{tmp_path}/ride_bookings.parquet")
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "64m")
        bookings(spark, str(tmp_path))
        assert spark.conf.get(key) == str(SCAN_BYTES)
    finally:
        spark.conf.set(key, old)


def test_numbering_partitions_follow_the_rows(spark, monkeypatch):
    from ridelake.operators import keys
    monkeypatch.setattr(keys, "PARTITION_ROWS", 100)
    numbered = number_rows(spark.range(3000), ["id"], id_col="n")
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > int(spark.conf.get("spark.sql.shuffle.partitions")) and max(sizes) < 300
    assert numbered.where("n != id + 1").isEmpty()


def test_shuffles_of_bookings_get_as_many_tasks_as_their_scan(spark, tmp_path):
    from ridelake.plans.bookings import bookings
    spark.range(3).selectExpr("'a' AS source_file", "id AS line_no").repartition(3, "line_no").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/ride_bookings.parquet")
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "1")
        scans = spark.read.parquet(f"{tmp_path}/ride_bookings.parquet").rdd.getNumPartitions()
        assert bookings(spark, str(tmp_path)).count() == 3 and scans > 1
        assert spark.conf.get(key) == str(scans)
        spark.conf.set(key, "50")
        bookings(spark, str(tmp_path))
        assert spark.conf.get(key) == "50"
    finally:
        spark.conf.set(key, old)
