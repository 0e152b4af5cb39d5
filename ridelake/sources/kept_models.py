"""Fitted models kept between jobs, with the features they take and the data they saw."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from ridelake.sources.tables import VersionedTable

KEPT_MODELS = ("target string NOT NULL, folder string NOT NULL, features array<string>, trained_until timestamp_ntz, "
               "n_train bigint, n_test bigint, mae double, r2 double")


@dataclass(frozen=True)
class KeptModel:
    """A forest, the names of its features in order, the last hour it learned from, and its error on held-out rows."""

    model: RandomForestRegressionModel
    features: list[str]
    trained_until: object
    n_train: int
    n_test: int
    mae: float | None
    r2: float | None


class ModelStore:
    """The models of one training job. A new training replaces all of them at once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root, KEPT_MODELS)

    def keep(self, models: dict[str, KeptModel]) -> None:
        rows = []
        for target, kept in models.items():
            folder = f"{self.table.root}/model-{uuid.uuid4().hex}"
            kept.model.write().save(folder)
            rows.append((target, folder, kept.features, kept.trained_until, kept.n_train, kept.n_test, kept.mae, kept.r2))
        self.table.write(self.spark.createDataFrame(rows, KEPT_MODELS.replace(" NOT NULL", "")))

    def load(self, *targets: str) -> dict[str, KeptModel]:
        """The kept models by target; fails if one of ``targets`` was never trained."""
        rows = {r["target"]: r for r in self.table.read().collect()} if self.table.exists() else {}
        missing = [t for t in targets if t not in rows]
        if missing:
            raise FileNotFoundError(f"no kept model for {', '.join(missing)} under {self.table.root}; run the training job first")
        return {t: KeptModel(RandomForestRegressionModel.load(rows[t]["folder"]), *[rows[t][c] for c in ("features", "trained_until", "n_train", "n_test", "mae", "r2")])
                for t in targets or rows}
