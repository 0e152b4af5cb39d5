"""Model inputs, splits, folds, scaling, ridge search and forests.

Only sufficient statistics and model parameters reach the driver: the ridge
search aggregates feature moments per time block in one Spark pass and
solves the 7x7 systems locally; forests are MLlib estimators.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.keys import number_rows

TRIP_FEATURES = ["ride_distance_km", "hour", "dow"]
TRIP_NEEDED = ["trip_id", "booking_id", "ride_distance_km", "booking_value", "avg_ctat_min", "hour", "dow"]
RIDGE_ALPHAS = tuple(float(10 ** (-2 + 4 * k / 14)) for k in range(15))


def require_columns(df: DataFrame, needed: Sequence[str]) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns for the model: {missing}")


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise ValueError(f"no rows left for {what}")


def with_trip_features(clean: DataFrame) -> DataFrame:
    """Clean trips with every needed value, plus the ``features`` array
    [distance, hour, dow]."""
    require_columns(clean, TRIP_NEEDED)
    cond = F.lit(True)
    for c in TRIP_NEEDED:
        cond = cond & F.col(c).isNotNull()
    return clean.where(cond).withColumn(
        "features", F.array(*[F.col(c).cast("double") for c in TRIP_FEATURES]))


def assemble_trip_features(clean: DataFrame) -> DataFrame:
    """(trip_id, features [distance, hour, dow], fare, duration, ts_hour) for
    clean trips with every needed value."""
    return with_trip_features(clean).select(
        "trip_id", "features",
        F.col("booking_value").cast("double").alias("fare"), F.col("avg_ctat_min").cast("double").alias("duration"), "ts_hour")


def split_rows(df: DataFrame, key: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Add ``split``: exactly ceil(test_share·n) rows are 'test'.

    Rows are shuffled by a seeded hash of their key (key as tie-break), so
    the split depends on seed and data only, never on partitioning.
    """
    n = df.count()
    n_test = int(np.ceil(test_share * n))
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = number_rows(df.withColumn("__h", h), [F.col("__h").asc(), F.col(key).asc()], id_col="__rank")
    return ranked.withColumn("split", F.when(F.col("__rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))) \
                 .drop("__h", "__rank")


def time_folds(rows: DataFrame, order_col: str = "ts_hour", n_splits: int = 5) -> DataFrame:
    """Expanding time-ordered folds: with t = n // (n_splits+1), fold i
    trains on positions 1..n-(n_splits-i)·t and tests on the next t."""
    n = rows.count()
    t = n // (n_splits + 1)
    pos = number_rows(rows.select(order_col), [order_col], id_col="__p")
    folds = pos.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    train_end = F.lit(n) - (F.lit(n_splits) - F.col("fold")) * t
    role = F.when(F.col("__p") <= train_end, F.lit("train")).when(F.col("__p") <= train_end + t, F.lit("test"))
    return folds.withColumn("role", role).where(F.col("role").isNotNull()).select(
        F.col("fold").cast("int"), order_col, "role")


def feature_scaling(rows: DataFrame, names: Sequence[str], features_col: str = "features") -> DataFrame:
    """(position, feature, mean, scale): population deviation, 1 when 0."""
    long = rows.select(F.posexplode(features_col).alias("position", "x"))
    agg = long.groupBy("position").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    names_df = rows.sparkSession.createDataFrame(list(enumerate(names)), "position int, feature string")
    return names_df.join(agg, "position", "left").select(
        F.col("position").cast("int"), "feature", "mean",
        F.when(F.col("sd") > 0, F.col("sd")).otherwise(F.lit(1.0)).alias("scale"))


@dataclass
class LinearModel:
    """prediction = intercept + weights · ((x - mean) / scale)."""
    weights: np.ndarray
    intercept: float
    mean: np.ndarray
    scale: np.ndarray
    alpha: float

    def raw_coefficients(self) -> tuple[np.ndarray, float]:
        w = self.weights / self.scale
        return w, float(self.intercept - np.dot(w, self.mean))

    def score(self, features_col: str = "features"):
        w, b = self.raw_coefficients()
        expr = F.lit(b)
        for i, wi in enumerate(w):
            expr = expr + F.lit(float(wi)) * F.col(features_col)[i]
        return expr


def _block_moments(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, block: F.Column, k: int):
    """Per block: n, Σx, Σy, Σxxᵀ, Σxy, Σy² of standardized features."""
    xs = [((F.col("features")[i] - float(mean[i])) / float(scale[i])) for i in range(k)]
    df = rows.select(block.alias("block"), *[x.alias(f"x{i}") for i, x in enumerate(xs)], F.col("label").alias("y"))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy")]
    aggs += [F.sum(f"x{i}").alias(f"sx{i}") for i in range(k)]
    aggs += [F.sum(F.col(f"x{i}") * F.col("y")).alias(f"sxy{i}") for i in range(k)]
    aggs += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"sxx{i}_{j}") for i in range(k) for j in range(i, k)]
    out = {}
    for r in df.groupBy("block").agg(*aggs).collect():
        sxx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        out[int(r["block"])] = dict(n=r["n"], sy=r["sy"], syy=r["syy"], sx=np.array([r[f"sx{i}"] for i in range(k)]),
                                    sxy=np.array([r[f"sxy{i}"] for i in range(k)]), sxx=sxx)
    return out


def _add(ms):
    tot = dict(n=0, sy=0.0, syy=0.0, sx=0.0, sxy=0.0, sxx=0.0)
    for m in ms:
        for key in tot:
            tot[key] = tot[key] + m[key]
    return tot


def _ridge_fit(m, alpha: float, k: int):
    mu, ybar = m["sx"] / m["n"], m["sy"] / m["n"]
    c = m["sxx"] - m["n"] * np.outer(mu, mu)
    cy = m["sxy"] - m["n"] * mu * ybar
    w = np.linalg.solve(c + alpha * np.eye(k), cy)
    return w, float(ybar - mu @ w)


def _r2(m, w, b):
    sse = (m["syy"] - 2 * b * m["sy"] - 2 * w @ m["sxy"] + m["n"] * b * b + 2 * b * (w @ m["sx"]) + w @ m["sxx"] @ w)
    sst = m["syy"] - m["sy"] ** 2 / m["n"]
    return float(1 - sse / sst) if sst > 0 else float("nan")


def ridge_search(rows: DataFrame, scaling: DataFrame, alphas: Sequence[float] = RIDGE_ALPHAS,
                 n_splits: int = 5, order_col: str = "ts_hour"):
    """Ridge with an unpenalized intercept over standardized features:
    pick alpha by mean R² over expanding time folds, refit on all rows.

    Returns (per-alpha DataFrame rows as tuples, fitted LinearModel).
    """
    sc = scaling.orderBy("position").collect()
    mean = np.array([r["mean"] for r in sc], dtype=float)
    scale = np.array([r["scale"] for r in sc], dtype=float)
    k = len(sc)
    n = rows.count()
    t = n // (n_splits + 1)
    pos = number_rows(rows, [order_col], id_col="__p")
    first = n - n_splits * t
    block = F.when(F.col("__p") <= first, F.lit(0)).otherwise(F.ceil((F.col("__p") - first) / F.lit(max(t, 1))))
    blocks = _block_moments(pos, mean, scale, block, k)
    results = []
    for a in alphas:
        scores = []
        for i in range(n_splits):
            train = _add([blocks[b] for b in range(i + 1) if b in blocks])
            test = blocks.get(i + 1)
            w, b = _ridge_fit(train, a, k)
            scores.append(_r2(test, w, b) if test else float("nan"))
        results.append((float(a), float(np.mean(scores))))
    best = max(results, key=lambda r: (r[1], -r[0]))[0]
    w, b = _ridge_fit(_add(blocks.values()), best, k)
    table = [(a, r2, a == best) for a, r2 in results]
    return table, LinearModel(weights=w, intercept=b, mean=mean, scale=scale, alpha=best)


# Least partitions of a forest's training rows, and rows in each beyond them.
FOREST_PARTITIONS, FOREST_ROWS = 8, 250_000


@dataclass(frozen=True)
class ForestParams:
    """Bootstrap regression forest; every feature is tried at every split."""
    num_trees: int = 300
    max_depth: int = 16
    seed: int = 42
    max_bins: int = 32


def fit_forest(train: DataFrame, label: str, params: ForestParams = ForestParams(),
               features_col: str = "features"):
    """Fit a forest that depends on the rows alone, not on how they are partitioned.

    Bootstrap draws follow a row's partition and place, so rows are dealt
    by a hash of their values into a number of partitions set by their count, and sorted.
    """
    rows = train.select(F.col(features_col).alias("__f"), F.col(label).cast("double").alias("__y"))
    parts = max(FOREST_PARTITIONS, rows.count() // FOREST_ROWS)
    data = (rows.repartition(parts, "__f", "__y").sortWithinPartitions("__f", "__y")
            .select(array_to_vector("__f").alias("__fv"), "__y")).persist()
    est = RandomForestRegressor(featuresCol="__fv", labelCol="__y", predictionCol="prediction",
                                numTrees=params.num_trees, maxDepth=params.max_depth, seed=params.seed,
                                featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0,
                                maxBins=params.max_bins)
    # Training reads its rows several times before it keeps its own form of them.
    model = est.fit(data)
    data.unpersist()
    return model


def predict_forest(model, df: DataFrame, out: str = "prediction", features_col: str = "features") -> DataFrame:
    """Score with a fitted forest; keeps every input column."""
    scored = model.setFeaturesCol("__fv").setPredictionCol(out).transform(
        df.withColumn("__fv", array_to_vector(F.col(features_col))))
    return scored.drop("__fv")
