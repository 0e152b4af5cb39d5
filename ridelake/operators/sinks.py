"""Keyed merges into stored tables: upsert, insert-if-absent, truncation.

Batches may repeat a key; the winning row is chosen with ``max_by`` /
``min_by`` aggregates, which combine map-side, so a hot key never gathers
all its rows in one task. The merge is an anti join of the store against the
batch keys plus a union, a plan Spark runs fully in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import small_side


def winner_per_key(batch: DataFrame, key: Sequence[str], order_col: str, last: bool = True) -> DataFrame:
    """One row per key: the row with the highest (``last``) or lowest
    ``order_col``. Ties in ``order_col`` must be copies."""
    key = list(key)
    rest = [c for c in batch.columns if c not in key]
    pick = F.max_by if last else F.min_by
    agg = batch.groupBy(*key).agg(pick(F.struct(*rest), F.col(order_col)).alias("__w"))
    return agg.select(*key, *[F.col("__w")[c].alias(c) for c in rest])


def upsert(store: DataFrame, batch: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Batch rows replace stored rows with the same key; other stored rows
    survive. Columns that the batch lacks keep their stored values, and are
    null in new rows. ``order_col`` is dropped from the result."""
    key = list(key)
    win = winner_per_key(batch, key, order_col, last=True).drop(order_col)
    rest = [c for c in store.columns if c not in win.columns]
    if rest:
        win = win.join(store.select(*key, *rest), key, "left")
    keep = store.join(small_side(win.select(*key)), key, "left_anti")
    return keep.unionByName(win.select(*store.columns))


def insert_if_absent(store: DataFrame, batch: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Append the first batch row of each key not stored yet; stored rows
    never change."""
    key = list(key)
    first = winner_per_key(batch, key, order_col, last=False).drop(order_col)
    new = first.join(store.select(*key), key, "left_anti")
    return store.unionByName(new.select(*store.columns))
