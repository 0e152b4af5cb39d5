"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def where_once(df, cond: Column, carry=()):
    """``df.where(cond)`` that evaluates the expressions behind ``cond``'s
    columns once per row.

    A plain ``where`` over computed columns is pushed below the projections
    that compute them, with every column reference replaced by its full
    expression, so parsing that feeds several conditions runs several times
    (and again in the projection). Here the condition drives a generator
    that emits zero or one row per input row, which keeps it above the
    projection. The ``carry`` columns are re-emitted by the generator, so
    no later filter on them (written or inferred by Spark, such as
    ``isnotnull`` on a join key) can move below it either; list the
    expensive derived columns there. All other columns pass through and are
    still pruned from the scan when unused.
    """
    carry = [c for c in carry if c in df.columns]
    rest = [F.col(f"`{c}`") for c in df.columns if c not in carry]
    payload = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(True)
    kept = df.select(*rest, F.explode(F.when(cond, F.array(payload))).alias("__keep"))
    if carry:
        kept = kept.select(*rest, *[F.col("__keep")[c].alias(c) for c in carry])
    else:
        kept = kept.drop("__keep")
    return kept.select(*[F.col(f"`{c}`") for c in df.columns])
