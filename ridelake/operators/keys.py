"""Dense row numbering and surrogate keys that scale past one task.

``row_number()`` over an unpartitioned window pulls every row into a single
task. Here rows are range-partitioned on the full ordering (so even a hot
leading key is split across tasks), numbered within each partition, and
shifted by the running row counts of the earlier partitions. The numbered
rows are checkpointed once so that the numbers are computed exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.joins import is_held
from ridelake.session import cut_lineage

# Rows in a partition at most, about, while they are sorted and numbered.
PARTITION_ROWS = 500_000

_PID = "__pid"
_MID = "__mid"


def _order_columns(order: Sequence) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence, id_col: str = "row_id",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order``.

    ``order`` must be a total order of the rows (or ties must be harmless),
    so that the numbering depends only on the data. Unless ``num_partitions`` is given,
    partitions follow the number of rows beyond the session's shuffle partitions, so no task grows with the table.
    """
    cols = _order_columns(order)
    # Range partitioning samples its input and then shuffles it: persist
    # the input so it is computed once for both passes.
    held = is_held(df)
    df = df if held else df.persist()
    if num_partitions is None:
        num_partitions = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // PARTITION_ROWS)
    ranged = (df.repartitionByRange(num_partitions, *cols)
                .sortWithinPartitions(*cols)
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_MID, F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    if not held:
        df.unpersist()
    # One row per partition: a size bounded by the partition count.
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), _PID)
                  .withColumn(id_col, (F.col("__off") + local_index + F.lit(start)).cast("bigint"))
                  .drop(_PID, _MID, "__off"))


def extend_keys(existing: DataFrame, candidates: DataFrame, key_cols: Sequence[str],
                id_col: str, order: Sequence | None = None) -> DataFrame:
    """Insert-if-new for a dimension: old members keep their ids, new ones
    get ids after the current maximum, numbered in ``order``.

    Returns the whole new dimension (old members plus new ones). Running it
    again with the same candidates changes nothing.
    """
    key_cols = list(key_cols)
    order = list(order) if order is not None else key_cols
    new_members = (candidates.select(*key_cols).dropDuplicates(key_cols)
                   .join(existing.select(*key_cols), key_cols, "left_anti"))
    start = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = number_rows(new_members, order, id_col=id_col, start=int(start) + 1)
    cols = [id_col, *key_cols]
    return existing.select(*cols).unionByName(numbered.select(*cols))
