"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.storage import broadcast_if_small, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), UPPER, UPPER.lower())


def _hash(key: Column) -> Column:
    """128 bits of a key, so that rare lines don't meet frequent ones by chance."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_frequent_lines(df: DataFrame, text: str = "text", min_documents: int = 10, min_key_chars: int = 1) -> DataFrame:
    """Drop each line whose key stands in at least ``min_documents`` rows.

    Returns the columns of ``df`` with ``text`` cleaned, and ``n_lines``
    (before) and ``n_dropped``, which replace columns of these names. Each
    row counts as a document of its own, repeated rows too. A null or empty
    text is one empty line; a null text becomes empty. Keys of fewer than
    ``min_key_chars`` characters are never dropped.

    Lines are exploded as hashes and counted with a partial sum in each task.
    The frequent ones go back to the places where they stand: to every task
    while they are few, so that a very common line gathers nowhere. Texts are then put
    together again from the places that are left, and are
    joined by their own hash, so copies of one text share one entry. Only
    this last join moves whole texts, and Spark can split its large groups.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.split(body, "\n", -1)
    text_id = F.struct(F.xxhash64(body).alias("a"), F.xxhash64(F.lit(1), body).alias("b"))
    def hashes(keys: Column) -> Column:
        return F.transform(keys, lambda k: F.when(F.char_length(k) >= min_key_chars, _hash(k)))

    # Spark finds distinct strings in one go, but compares each hash pair with all others.
    keys = F.transform(lines, line_key)
    frequent = (df.select(F.explode(hashes(F.array_distinct(keys))).alias("line")).where("line IS NOT NULL")
                .groupBy("line").count().where(F.col("count") >= min_documents).select("line"))
    # The text is hashed before its lines are exploded, or it would be hashed again for each of them.
    placed = df.select(text_id.alias("text_id"), hashes(keys).alias("lines")).select("text_id", F.posexplode("lines").alias("place", "line"))
    drops = placed.join(broadcast_if_small(stored(frequent, "frequent-lines")), "line").groupBy("text_id").agg(F.collect_set("place").alias("drop"))
    others = [c for c in df.columns if c not in ("n_lines", "n_dropped")]
    # All columns travel in one struct, so none can clash with those made here.
    joined = df.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), text_id.alias("text_id")).join(drops, "text_id", "left")
    # Split once into a column: inside the function over places it would be split for each of them.
    joined = joined.withColumn("lines", F.split(F.coalesce(F.col("row").getField(text), F.lit("")), "\n", -1))
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drop"), lambda place: F.get("lines", place))
    return (joined.withColumn("kept", F.when(F.col("drop").isNull(), F.col("lines")).otherwise(left))
            .select(*[(F.array_join("kept", "\n") if c == text else F.col("row").getField(c)).alias(c) for c in others],
                    F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped")))
