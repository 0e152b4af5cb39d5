"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BYTES = 8
# Rows of one index entry compared in one block; larger entries are split.
BLOCK = 1_000
SEED = 42
_HASHES = 100_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is 1 if more than half of the shingle hashes have it.

    Words are runs without ASCII white space, A-Z in lower case; a shorter
    text is one shingle, and a text without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = memoryview(b" ".join(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(found))
    starts, ends = starts[:len(found) - size + 1].tolist(), ends[size - 1:].tolist()
    one_hash, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), _HASHES):
        values = np.array([one_hash(joined[i:j], SEED) for i, j in zip(starts[k:k + _HASHES], ends[k:k + _HASHES])], np.uint64)
        ones += np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def index_positions(matches: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``matches`` equal bytes include one set.

    An index on single bytes would put 1/256 of all fingerprints in one
    entry. Sets of three make entries 65,536 times smaller. For four or
    more equal bytes 20 sets suffice: with the positions in three groups,
    those with all three in one group, or two in one and one in the next.
    """
    size = min(3, matches)
    sets = list(combinations(range(BYTES), size))
    if matches < 4:
        return sets
    def fits(found):
        held = [sum(p % 3 == g for p in found) for g in range(3)]
        return 3 in held or any(held[g] == 2 and held[(g + 1) % 3] == 1 for g in range(3))
    return [x for x in sets if fits(x)]


def _linked(entry: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each entry (a sorted run), all prints near each other.

    Rows are compared with their next, second next, ... row in the run. Links
    between prints that are connected already are dropped at once, so a dense
    group takes memory for one link per print and not one per pair.
    """
    rows, root, step = np.arange(len(entry)), np.arange(len(entry)), 1
    while True:
        rows = rows[rows + step < len(entry)]
        rows = rows[entry[rows] == entry[rows + step]]
        if not len(rows):
            break
        fresh = rows[root[rows] != root[rows + step]]
        unlike = prints[fresh] ^ prints[fresh + step]
        shared = (unlike.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
        near = fresh[(shared >= BYTES - max_distance) & (np.bitwise_count(unlike) <= max_distance)]
        if len(near):
            root = _joined(root, near, near + step)
        step += 1
    child = np.flatnonzero(root != np.arange(len(entry)))
    return child, root[child]


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row of each row's component, once ``a`` and ``b`` are linked."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        root = new
    return root


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints (``print``, distinct) within ``max_distance`` bits.

    Fingerprints within d bits share at least 8 - d bytes at their places.
    An inverted index on byte positions brings such pairs together; a pair is
    kept if it shares that many bytes, then verified bit by bit. Entries
    of over ``BLOCK`` prints are cut into blocks, and each pair of blocks is
    compared on its own, so a large entry spreads over many tasks.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError("max_distance must be between 0 and 7")
    byte = lambda p: F.shiftrightunsigned("print", 8 * p).bitwiseAND(F.lit(255))
    keys = [sum((byte(p) * (1 << 8 * k) for k, p in enumerate(places)), F.lit(n << 32)) for n, places in enumerate(index_positions(BYTES - max_distance))]
    index = prints.select("print", F.explode(F.array(*keys)).alias("entry"))
    shared = index.groupBy("entry").count().where("count > 1").select("entry", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    cells = (index.join(shared, "entry").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("print", "entry", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cell; a cell that a batch cuts off waits for the next."""
        held = pd.DataFrame({"print": np.zeros(0, np.int64), "cell": np.zeros(0, np.int64)})
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            whole = int(np.searchsorted(held["cell"].to_numpy(), held["cell"].iloc[-1])) if len(held) else 0
            yield links(held.iloc[:whole])
            held = held.iloc[whole:]
        yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["print"].to_numpy(np.int64)
        a, b = _linked(rows["cell"].to_numpy(np.int64), values.view(np.uint64), max_distance)
        return pd.DataFrame({"a": values[a], "b": values[b]})

    return (cells.select("print", F.xxhash64("entry", "i", "j").alias("cell")).repartition("cell").sortWithinPartitions("cell", "print")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``df``.

    Rows whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are linked, those of texts without words (0) too. A null
    id stays null and is never a component's id unless all its ids are null.
    """
    prints = stored(df.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    parts = connected_components(near_links(distinct.select("print"), max_distance)).withColumnRenamed("node", "print")
    placed = distinct.join(parts, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(least, "component").select("print", "component_id")
    return prints.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``df`` without all but the smallest id of each near-duplicate group.

    Rows that share an id are one document, and stay or go together. Rows
    without an id stay.
    """
    groups = near_duplicate_groups(df, doc_id, text, **options)
    extra = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_extra")).distinct(), "duplicates")
    return df.join(extra, F.col(doc_id) == F.col("_extra"), "left_anti")
