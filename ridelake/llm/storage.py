"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import ensure_checkpoint_dir

# A side of a join is sent to every task only up to this many bytes.
BROADCAST_BYTES = 64 * 1024 * 1024


def new_folder(spark, purpose: str) -> str:
    """A fresh path below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and return the reread table.

    The result is computed once, survives lost executors, and has a known
    size, so Spark plans later joins from facts.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast when ``df`` (a stored table) holds at most
    ``BROADCAST_BYTES``, measured as JSON text; a larger table is left to a
    shuffled join, in which Spark splits large groups."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
