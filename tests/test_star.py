import pytest
from pyspark.sql import functions as F

from ridelake.operators import star
from ridelake.plans import star as jobs
from tests.conftest import booking_rows
from tests.oracle import assert_same


def staged(spark, rows):
    return star.staged_rows(booking_rows(spark, rows))


def test_grain_hour_and_exact(spark):
    rows = [dict(booking_date="2024-03-25", booking_time=t, booking_status=s, booking_id=f"B{i}")
            for i, (t, s) in enumerate([("10:05:00", "Completed"), ("10:20:00", "completed"), ("10:40:00", "Cancelled by Driver")])]
    st = staged(spark, rows)
    fact = star.fact_natural(st)
    hourly = star.hourly_demand(fact, star.dim_datetime_hour(st)).collect()
    assert [(r.trips,) for r in hourly] == [(2,)]
    exact = star.hourly_demand_exact(fact, star.dim_datetime_hour(st, grain="exact")).collect()
    assert len(exact) == 3 and {r.trips for r in exact} == {2}


def test_roles_blanks_and_zeros(spark):
    rows = [dict(booking_date="2024-03-25", booking_time="10:00:00", pickup_location=" Airport ",
                 drop_location="airport", vehicle_type="  ", booking_value="0", booking_status="Completed"),
            dict(booking_date="2024-03-25", booking_time="11:00:00", pickup_location="\t", drop_location="Zoo",
                 vehicle_type="SEDAN ", booking_value="12")]
    st = staged(spark, rows)
    loc = star.dim_location(st)
    assert sorted((r.location_name, r.location_type) for r in loc.collect()) == \
        [("airport", "drop"), ("airport", "pickup"), ("zoo", "drop")]
    assert loc.select("location_id").distinct().count() == 3
    prod = sorted(r.product_name for r in star.dim_product(st).collect())
    assert prod == ["sedan", "unknown"]
    fact = star.fact_trip(st, star.dim_datetime_hour(st), loc, star.dim_product(st)).orderBy("ts_exact").collect()
    assert fact[0].product_name == "unknown" and fact[0].booking_value is None
    assert fact[1].pickup_location_id is None and fact[1].pickup_name is None
    assert fact[0].pickup_location_id != fact[0].drop_location_id


def test_week_start_option(spark):
    st = staged(spark, [dict(booking_date="2024-03-24", booking_time="10:00:00")])
    assert star.dim_datetime_hour(st).first().dow == 6
    assert star.dim_datetime_hour(st, week_start="sunday").first().dow == 0


def test_published_star_has_no_orphans_and_rebuild_is_idempotent(spark, sf_small):
    first = jobs.publish_star(spark, sf_small)
    fact = first["fact_trip"]
    for key, dim, dkey in [("datetime_hour_id", "dim_datetime_hour", "datetime_hour_id"),
                           ("pickup_location_id", "dim_location", "location_id"),
                           ("drop_location_id", "dim_location", "location_id"),
                           ("product_id", "dim_product", "product_id")]:
        orphans = fact.where(F.col(key).isNotNull()).join(first[dim].select(F.col(dkey).alias(key)), key, "left_anti")
        assert orphans.count() == 0
    assert first["dim_product"].where("product_name = 'unknown'").count() == 1
    assert fact.count() == jobs.staged(spark, sf_small).count()
    again = jobs.publish_star(spark, sf_small)
    for name in ("dim_location", "dim_product", "dim_datetime_hour"):
        assert sorted(tuple(r) for r in again[name].collect()) == sorted(tuple(r) for r in first[name].collect())
    assert spark.table("vw_hourly_demand").count() > 0


@pytest.mark.parametrize("name", ["dim_datetime_hour", "dim_product", "dim_location", "fact_trip", "hourly_demand",
                                  "hourly_demand_exact_grain", "demand_history", "add_lags", "forecast_direct",
                                  "trip_training_set", "surrogate_key_continuation", "check_constraints"])
def test_star_jobs_match_sql(spark, sf_small, name):
    assert_same(getattr(jobs, name)(spark, sf_small), getattr(jobs, name.upper() + "_SQL"), sf_small)


@pytest.mark.parametrize("name", ["dim_location", "fact_trip", "hourly_demand", "trip_training_set"])
def test_star_jobs_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), getattr(jobs, name.upper() + "_SQL"), odd_dir)


def test_every_rule_of_the_star_is_checked(spark, sf_small):
    found = {(r.table_name, r.rule): (r.rows_checked, r.violations) for r in jobs.check_star(spark, sf_small).collect()}
    fact = jobs.current_star(spark, sf_small)["fact_trip"]
    assert len(found) == 8 and {v for _, v in found.values()} == {0}
    assert found["fact_trip", "pickup_key"][0] == fact.where("pickup_location_id IS NOT NULL").count()


def test_broken_star_is_not_published(spark, sf_small):
    before = jobs.publish_star(spark, sf_small, scope="broken")
    tables = jobs.star_tables(spark, sf_small, scope="broken")
    version = tables.current_version()

    def spoil(draft):
        places, hours = draft.get("dim_location"), draft.get("dim_datetime_hour")
        gone = places.where("location_type = 'drop'").orderBy("location_id").first().location_id
        places = draft.replace("dim_location", places.where(F.col("location_id") != gone).withColumn("location_type", F.when(F.col("location_id") == gone + 1, "dorp").otherwise(F.col("location_type"))))
        jobs.check_draft(draft, draft.replace("dim_datetime_hour", hours.union(hours.limit(2))), places, draft.get("dim_product"), draft.get("fact_trip"))

    with pytest.raises(jobs.BrokenStar, match="hour_unique 2 times") as error:
        tables.publish(spoil)
    assert "drop_key" in str(error.value) and "type_allowed 1 times" in str(error.value)
    assert tables.current_version() == version
    assert tables.current().get("dim_location").count() == before["dim_location"].count()


def test_published_star_is_read_again(spark, sf_small, monkeypatch):
    jobs.publish_star(spark, sf_small)
    monkeypatch.setattr(jobs, "write_star", None)
    assert jobs.current_star(spark, sf_small)["vw_hourly_demand"].count() > 0


def test_star_rows_are_held_once_with_the_columns_of_the_star_alone(spark, sf_small, scratch_dir, monkeypatch):
    from ridelake.operators.joins import is_held
    from ridelake.sources.tables import TableSet
    numbered, number_rows = [], star.number_rows

    def watch(df, order, id_col="row_id", **more):
        numbered.append((id_col, is_held(df), df.columns))
        return number_rows(df, order, id_col=id_col, **more)

    monkeypatch.setattr(star, "number_rows", watch)
    TableSet(spark, f"{scratch_dir}/star").publish(lambda draft: jobs.write_star(draft, jobs.staged(spark, sf_small)))
    held, columns = next((held, columns) for id_col, held, columns in numbered if id_col == "trip_id")
    assert held and "pickup_location" in columns and not {"customer_id", "driver_cancel_reason", "pickup_location_id"} & set(columns)
