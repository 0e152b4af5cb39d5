import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.operators import models


def planted(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 7))
    x[:, 3] = 5.0  # a constant feature: scale 1
    y = 3 + x @ np.array([1.0, -2.0, 0.5, 0.0, 0.3, 0.0, 1.5]) + rng.normal(scale=0.5, size=n)
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "ts_hour bigint, features array<double>, label double"), x, y


def closed_form_ridge(x, y, alpha):
    m, s = x.mean(0), x.std(0)
    s[s == 0] = 1
    z = (x - m) / s
    zc, yc = z - z.mean(0), y - y.mean()
    w = np.linalg.solve(zc.T @ zc + alpha * np.eye(z.shape[1]), zc.T @ yc)
    return w, y.mean() - z.mean(0) @ w, m, s


def test_ridge_search_matches_closed_form(spark):
    rows, x, y = planted(spark)
    scaling = models.feature_scaling(rows, [f"f{i}" for i in range(7)])
    table, model = models.ridge_search(rows, scaling)
    n, t = len(y), len(y) // 6
    best, best_r2 = None, -np.inf
    for a in models.RIDGE_ALPHAS:
        scores = []
        for i in range(5):
            end = n - (5 - i) * t
            m, s = x.mean(0), x.std(0)
            s[s == 0] = 1
            z = (x - m) / s
            ztr, ytr = z[:end], y[:end]
            mu, yb = ztr.mean(0), ytr.mean()
            w = np.linalg.solve((ztr - mu).T @ (ztr - mu) + a * np.eye(7), (ztr - mu).T @ (ytr - yb))
            pred = yb + (z[end:end + t] - mu) @ w
            yt = y[end:end + t]
            scores.append(1 - ((yt - pred) ** 2).sum() / ((yt - yt.mean()) ** 2).sum())
        got = [r for r in table if r[0] == a][0][1]
        assert got == pytest.approx(np.mean(scores), abs=1e-9)
        if np.mean(scores) > best_r2:
            best, best_r2 = a, np.mean(scores)
    assert model.alpha == best and sum(r[2] for r in table) == 1
    w, b, _, _ = closed_form_ridge(x, y, best)
    assert model.weights == pytest.approx(w, abs=1e-8) and model.intercept == pytest.approx(b, abs=1e-8)
    pred = np.array([r.p for r in rows.select(model.score().alias("p")).collect()])
    z = (x - x.mean(0)) / np.where(x.std(0) == 0, 1, x.std(0))
    assert pred == pytest.approx(b + z @ w, abs=1e-8)


def test_scaling_population_deviation(spark):
    rows, x, _ = planted(spark)
    got = models.feature_scaling(rows, [f"f{i}" for i in range(7)]).orderBy("position").collect()
    assert [r.scale for r in got][3] == 1.0
    assert got[0].scale == pytest.approx(x[:, 0].std())


def test_forest_beats_mean_and_is_repeatable(spark):
    rng = np.random.default_rng(3)
    d = rng.uniform(1, 50, 400)
    rows = spark.createDataFrame([(i, [float(d[i]), float(i % 24), float(i % 7)], float(4 + 2.5 * d[i] + rng.normal()))
                                  for i in range(400)], "trip_id bigint, features array<double>, duration double")
    params = models.ForestParams(num_trees=10, max_depth=6)
    m1 = models.fit_forest(rows, "duration", params)
    p1 = models.predict_forest(m1, rows).orderBy("trip_id").toPandas()
    p2 = models.predict_forest(models.fit_forest(rows, "duration", params), rows).orderBy("trip_id").toPandas()
    assert (p1.prediction == p2.prediction).all()
    for parts in (2, 5):
        dealt = models.predict_forest(models.fit_forest(rows.repartition(parts), "duration", params), rows).orderBy("trip_id").toPandas()
        assert (p1.prediction == dealt.prediction).all()
    assert p1.prediction.between(p1.duration.min(), p1.duration.max()).all()
    assert (p1.prediction - p1.duration).abs().mean() < (p1.duration - p1.duration.mean()).abs().mean()


def test_forest_node_arrays_reproduce_predictions(spark, scratch_dir):
    from ridelake.operators import forecast
    rows = spark.createDataFrame([([float(i % 24), float(i % 7), float(i % 5)], float((i % 24) * 2 + (i % 7)))
                                  for i in range(300)], "features array<double>, label double")
    m = models.fit_forest(rows, "label", models.ForestParams(num_trees=4, max_depth=5))
    pred = forecast.ForestPredictor(spark.sparkContext.broadcast(forecast.forest_node_arrays(spark, m, f"{scratch_dir}/f")))
    got = models.predict_forest(m, rows).toPandas()
    for f, p in zip(got["features"], got["prediction"]):
        assert pred.predict(np.array(f)) == pytest.approx(p)


def test_trip_features_require_columns_and_rows(spark):
    df = spark.createDataFrame([(1,)], "trip_id bigint")
    with pytest.raises(ValueError):
        models.assemble_trip_features(df)
    with pytest.raises(ValueError):
        models.require_rows(df.where(F.lit(False)), "x")


def test_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(1001).withColumnRenamed("id", "trip_id")
    a = models.split_rows(df, "trip_id")
    b = models.split_rows(df.repartition(7).orderBy(F.rand(5)), "trip_id")
    assert a.where("split = 'test'").count() == 201
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    assert sorted(tuple(r) for r in models.split_rows(df, "trip_id", seed=7).collect()) != sorted(tuple(r) for r in a.collect())


@pytest.mark.parametrize("name", ["assemble_features", "score_trips", "standardize", "time_series_folds"])
def test_model_jobs_match_sql(spark, sf_mid, name):
    from ridelake.plans import models as jobs
    from tests.oracle import assert_same
    assert_same(getattr(jobs, name)(spark, sf_mid), getattr(jobs, name.upper() + "_SQL"), sf_mid)


def test_forest_training_sorts_its_rows_once(spark, monkeypatch):
    given = []
    fit = models.RandomForestRegressor.fit
    monkeypatch.setattr(models.RandomForestRegressor, "fit", lambda self, data: given.append((data, data.storageLevel)) or fit(self, data))
    rows = spark.range(50).select(F.array(F.col("id").cast("double")).alias("features"), F.col("id").alias("y"))
    models.fit_forest(rows, "y", models.ForestParams(num_trees=2, max_depth=2))
    (data, held), = given
    assert held.useMemory and not data.storageLevel.useMemory
