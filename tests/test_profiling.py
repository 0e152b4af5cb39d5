import math
import random

import pytest
from pyspark.sql import functions as F

from ridelake.operators import profiling
from ridelake.plans import profiling as jobs
from tests.oracle import assert_same


def test_winsorize_clips_to_interpolated_quantiles(spark):
    a = spark.createDataFrame([(float(i), float(i) if i < 20 else None) for i in range(1, 101)], "x double, y double")
    out = profiling.winsorize(a, ["x", "y"])
    r = out.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count("y")).first()
    assert r[0] == pytest.approx(1.99) and r[1] == pytest.approx(99.01)
    assert (r[2], r[3], r[4]) == (1.0, 19.0, 19)


def test_impute_median_and_text(spark):
    df = spark.createDataFrame([(1.0, "a", None), (2.0, None, None), (None, "", None)], "x double, t string, z double")
    rows = profiling.impute_missing(df, ["x", "z"], ["t"]).collect()
    assert [r.x for r in rows] == [1.0, 2.0, 1.5]
    assert [r.t for r in rows] == ["a", "unknown", ""]
    assert all(r.z is None for r in rows)


def test_integer_profile(spark):
    df = spark.createDataFrame([(1.0, 1.0, None), (-2.0, -1.5, None), (None, 3.0, None), (0.999999999999, 2.0, None)],
                               "a double, b double, c double")
    got = {r.column_name: (r.spark_type, r.non_integral) for r in profiling.integer_profile(df, ["a", "b", "c"]).collect()}
    assert got == {"a": ("bigint", 0), "b": ("double", 1), "c": ("bigint", 0)}
    narrowed = profiling.narrow_integers(df, ["a", "b"])
    assert dict(narrowed.dtypes)["a"] == "bigint" and dict(narrowed.dtypes)["b"] == "double"


def test_quality_report_ranks_worst_first(spark):
    df = spark.createDataFrame([("x", None, 1), ("y", None, 1), ("x", "k", None)], "a string, b string, c bigint")
    rows = {r.column: r for r in profiling.quality_report(df).collect()}
    assert rows["b"].nulls == 2 and rows["b"].null_pct == pytest.approx(66.67) and rows["b"].rank == 1
    assert rows["c"].rank == 2 and rows["a"].rank == 3
    assert rows["a"].n_unique == 2 and rows["c"].dtype == "bigint"


def test_value_counts_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", "c", None, None, None]], "v string")
    got = [tuple(r) for r in profiling.value_counts(df, "v", k=2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_null_counts_counts_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, "x")], "d double, s string")
    got = {r.column: (r.missing, r.rows) for r in profiling.null_counts(df).collect()}
    assert got == {"d": (1, 2), "s": (1, 2)}


def test_approx_distinct_within_tolerance(spark, sf_small):
    exact = {r.column: r.n_unique for r in jobs.quality_report(spark, sf_small).collect()}
    for r in jobs.approx_distinct_counts(spark, sf_small).collect():
        assert abs(r.n_unique_approx - exact[r.column]) <= 0.05 * exact[r.column]


def test_approx_quantiles_rank_error(spark, sf_small):
    m = jobs.measures(spark, sf_small).toPandas()
    for r in jobs.approx_quantiles(spark, sf_small).collect():
        vals = m[r.column_name].dropna().sort_values().to_numpy()
        n = len(vals)
        lo = (vals < r.value).sum()
        hi = (vals <= r.value).sum()
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("name", ["column_quantiles", "describe_column", "value_counts", "null_counts", "winsorize",
                                  "impute_missing", "narrow_integers", "regression_metrics"])
def test_profiling_jobs_match_sql(spark, sf_small, name):
    assert_same(getattr(jobs, name)(spark, sf_small), getattr(jobs, name.upper() + "_SQL"), sf_small)


def test_quality_report_matches_sql(spark, sf_small):
    assert_same(jobs.quality_report(spark, sf_small), jobs.QUALITY_REPORT_SQL, sf_small)


def _brute_quantile(values, q):
    xs = sorted(values)
    pos = q * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or xs[lo] == xs[hi]:
        return xs[lo]
    return (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = ([("hot", float(rng.randint(0, 40))) for _ in range(4000)]
            + [("wide", rng.uniform(-5, 5)) for _ in range(300)]
            + [("one", 2.5), ("pair", 1.0), ("pair", 4.0), ("zeros", -0.0), ("zeros", 0.0), ("zeros", 3.0)])
    df = spark.createDataFrame(rows, "column_name string, value double")
    qs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["column_name"]: r for r in profiling.exact_quantiles(df, qs, num_partitions=6).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        assert got[g]["vals"] == pytest.approx([_brute_quantile(vs, q) for q in qs], rel=1e-12, abs=1e-12)
    same = df.groupBy("column_name").agg(F.percentile("value", qs).alias("vals")).collect()
    assert {r["column_name"]: r["vals"] for r in same} == {g: r["vals"] for g, r in got.items()}
