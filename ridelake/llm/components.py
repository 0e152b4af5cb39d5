"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links`` (``a``, ``b``).

    ``component`` is the smallest node reachable. Rounds of large-star and
    small-star steps move links towards the smallest neighbour until every
    node links to its component alone. Each step is a minimum per node,
    partly taken in the tasks, and a join, so no component is gathered in
    one place. Each round is stored, which keeps the plan short.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = (both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct())
        root = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (large.join(root, "hi").select(F.explode(F.array(F.struct(F.col("hi"), F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("x"))
                 .select("x.*").where("hi <> lo").distinct())
        links = stored(small, "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    members = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.union(links.select("lo", "lo")).distinct()
