"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side of up to this many bytes (as JSON text) is shipped to every task.
BROADCAST_BYTES = 64 * 1024 * 1024


def is_held(df: DataFrame) -> bool:
    """Whether the caller has persisted ``df``."""
    level = df.storageLevel
    return level.useMemory or level.useDisk


def small_side(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``limit`` bytes, else ``df``
    unchanged, leaving Spark to shuffle (and AQE to split skewed keys).

    The side is persisted before it is measured, so the rows measured are the
    rows broadcast. Tasks add up their own rows and send one number each. A
    side over the limit is released again, unless the caller holds it.
    """
    held = is_held(df)
    kept = df if held else df.persist()
    size = kept.agg(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in kept.columns]))))).first()[0] or 0
    if size <= limit:
        return F.broadcast(kept)
    if not held:
        kept.unpersist()
    return df
