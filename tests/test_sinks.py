from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelake.operators import constraints, sinks
from ridelake.operators.joins import is_held, small_side
from ridelake.operators.keys import number_rows
from ridelake.plans import publish
from ridelake.sources.tables import VersionedTable
from tests.oracle import assert_same


def kv(spark, rows, seq=False):
    if seq:
        return spark.createDataFrame(rows, "k bigint, v string, batch_seq bigint")
    return spark.createDataFrame(rows, "k bigint, v string")


def test_upsert_and_rerun(spark):
    store = kv(spark, [(1, "a"), (2, "b")])
    batch = kv(spark, [(2, "c", 1), (3, "d", 2)], seq=True)
    once = sinks.upsert(store, batch, ["k"], "batch_seq")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "c"), (3, "d")]
    twice = sinks.upsert(once, batch, ["k"], "batch_seq")
    assert sorted(tuple(r) for r in twice.collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_upsert_last_batch_row_wins_and_insert_first_wins(spark):
    store = kv(spark, [(1, "a"), (2, "b")])
    batch = kv(spark, [(3, "x", 5), (3, "y", 9), (2, "c", 1), (3, None, 7)], seq=True)
    up = dict(tuple(r) for r in sinks.upsert(store, batch, ["k"], "batch_seq").collect())
    assert up == {1: "a", 2: "c", 3: "y"}
    ins = dict(tuple(r) for r in sinks.insert_if_absent(store, batch, ["k"], "batch_seq").collect())
    assert ins == {1: "a", 2: "b", 3: "x"}


def test_truncated_forecast(spark):
    df = spark.createDataFrame([(2.9,), (-1.5,), (None,)], "trips_pred double")
    assert [r.trips_pred for r in publish.truncate_forecast(df).collect()] == [2, -1, None]


def test_versioned_table_ignores_unfinished_write(spark, scratch_dir):
    t = VersionedTable(spark, f"{scratch_dir}/t")
    t.write(kv(spark, [(1, "a")]))
    # What writers leave that stop before their rows are a version.
    spark.range(1).write.parquet(f"{scratch_dir}/t/data-stopped")
    open(f"{scratch_dir}/t/data-stopped.name", "w").close()
    assert t.read().count() == 1
    t.write(kv(spark, [(1, "a"), (2, "b")]))
    assert t.read().count() == 2


def test_writers_at_once_lose_no_row(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t")
    def publish(k):
        for i in range(3):
            row = kv(spark, [(10 * k + i, "x")])
            table.update(lambda current: row if current is None else current.unionByName(row))
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(publish, range(3)))
    assert sorted(r[0] for r in table.read().collect()) == [0, 1, 2, 10, 11, 12, 20, 21, 22]


def test_upsert_keeps_columns_the_batch_lacks(spark):
    store = spark.createDataFrame([(1, "a", 5.0), (2, "b", 6.0)], "k int, v string, kept double")
    batch = spark.createDataFrame([(1, "new", 0), (3, "c", 0)], "k int, v string, batch_seq int")
    assert {tuple(r) for r in sinks.upsert(store, batch, ["k"], "batch_seq").collect()} == {(1, "new", 5.0), (2, "b", 6.0), (3, "c", None)}


def test_small_sides_are_measured_and_callers_keep_their_cache(spark):
    rows = spark.range(1000).persist()
    assert small_side(rows, limit=10) is rows and is_held(rows)
    number_rows(rows, ["id"]).count()
    assert is_held(rows)
    rows.unpersist()


def test_constraint_rules(spark):
    batch = spark.createDataFrame(
        [(1, 1, 10.0, 10.0), (1, 2, 3000.0, 10.0), (None, 3, None, 250.0), (2, 4, 1.0, 1.0), (2, 4, 1.0, 1.0)],
        "trip_id bigint, batch_seq bigint, fare_pred double, duration_pred_min double")
    got = {r.rule: r.violations for r in constraints.prediction_batch_rules(batch).collect()}
    assert got == {"trip_id_null": 1, "trip_id_repeated": 1, "fare_pred_range": 2, "duration_pred_range": 1}


@pytest.mark.parametrize("name", ["upsert_forecast", "upsert_forecast_truncated", "upsert_trip_predictions",
                                  "insert_if_absent"])
def test_publish_jobs_match_sql_and_are_idempotent(spark, sf_small, name):
    job = getattr(publish, name)
    assert_same(job(spark, sf_small, scope=name), getattr(publish, name.upper() + "_SQL"), sf_small)
    assert_same(job(spark, sf_small, scope=name), getattr(publish, name.upper() + "_SQL"), sf_small)


def test_publish_on_odd_tables(spark, odd_dir):
    assert_same(publish.upsert_trip_predictions(spark, odd_dir, scope="upsert"), publish.UPSERT_TRIP_PREDICTIONS_SQL, odd_dir)
    assert_same(publish.insert_if_absent(spark, odd_dir, scope="insert"), publish.INSERT_IF_ABSENT_SQL, odd_dir)


def test_replaced_input_store_shows_up(spark, scratch_dir):
    hour = "timestamp_ntz'2024-01-0{} 10:00:00'"
    def given(name, day, trips):
        rows = spark.sql(f"SELECT {hour.format(day)} AS ts_hour, {trips}D AS trips_pred" + (", 1L AS batch_seq" if name == "forecast_batch" else ""))
        rows.write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
    given("forecast_store", 1, 5)
    given("forecast_batch", 2, 7)
    def published():
        return sorted((r.ts_hour.day, r.trips_pred) for r in publish.upsert_forecast(spark, scratch_dir).collect())
    assert published() == [(1, 5.0), (2, 7.0)]
    given("forecast_batch", 3, 8)
    assert published() == [(1, 5.0), (2, 7.0), (3, 8.0)]
    given("forecast_store", 1, 6)
    assert published() == [(1, 6.0), (3, 8.0)]


@pytest.mark.parametrize("rows, types", [([(1, "x")], "k int, v string"), ([(None, "1")], "k int, v string"), ([(1, 2.5)], "k int, v double"), ([(1, 3_000_000_000)], "k int, v bigint")])
def test_value_that_does_not_fit_changes_nothing(spark, scratch_dir, rows, types):
    table = VersionedTable(spark, f"{scratch_dir}/t", "k bigint NOT NULL, v int")
    assert table.write(spark.createDataFrame([(1, "2"), (2, None)], "k int, v string")).dtypes == [("k", "bigint"), ("v", "int")]
    with pytest.raises(Exception, match="must be"):
        table.write(spark.createDataFrame(rows, types))
    with pytest.raises(ValueError, match="declared"):
        table.write(spark.createDataFrame([(1,)], "k int"))
    assert sorted(map(tuple, table.read().collect())) == [(1, 2), (2, None)]
