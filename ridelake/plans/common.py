"""Where jobs keep the tables they publish."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from ridelake.session import output_root
from ridelake.sources.tables import VersionedTable


def dataset_tag(data_dir: str) -> str:
    """A short, stable name for an input folder, so tables published from
    different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def published(spark: SparkSession, data_dir: str, name: str, scope: str = "") -> str:
    """Where ``name`` is published for an input folder. Jobs share it unless a ``scope`` sets theirs apart."""
    return "/".join(filter(None, (output_root(spark), dataset_tag(data_dir), scope, name)))


def store(spark: SparkSession, data_dir: str, name: str, scope: str = "", schema: str | None = None) -> VersionedTable:
    return VersionedTable(spark, published(spark, data_dir, name, scope), schema)
