"""I-Match document fingerprints over randomised lexicons."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.textcodes import mixed, word_hashes

# Terms share this many places for their document counts.
PLACES = 1 << 18
# Inverse document frequencies (nats) of the terms that identify a text.
BAND = (3.0, 16.0)
LEXICONS = 48
_TERMS = 20_000


@dataclass(frozen=True)
class Lexicon:
    """For each place whether its terms lie in the band."""

    in_band: np.ndarray

    def terms(self, text: str | None) -> np.ndarray:
        """Sorted distinct terms in the band; without any, all terms; without words, the text as one term."""
        found = np.unique(word_hashes(text))
        band = found[self.in_band[(found & np.uint64(PLACES - 1)).astype(np.int64)]]
        if len(band):
            return band
        return found if len(found) else np.array([zlib.crc32((text or "").encode("utf-8", "replace")) + 1], np.uint64)

    def fingerprint(self, text: str | None) -> str:
        """A level, then one 16-bit hash per lexicon at that level and the next, in hex.

        At level n a random lexicon holds each term with a chance of 1 in 2^n. The
        level follows the number of terms, so that a lexicon holds about one
        term of a text of any length: its hash stays if that term stays. Texts of like
        length share a level. A lexicon without any term of the text has hash 0.
        """
        terms = self.terms(text)
        level = int(np.log2(len(terms))) + 1
        sums = np.zeros((2, LEXICONS), np.uint64)
        seeds = mixed(np.arange(1, LEXICONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for start in range(0, len(terms), _TERMS):
            drawn = mixed(terms[start:start + _TERMS, None] ^ seeds)
            for row in (0, 1):
                chosen = drawn >> np.uint64(64 - level - row) == 0
                sums[row] += np.where(chosen, mixed(drawn), 0).sum(0, dtype=np.uint64)
        hashes = np.where(sums == 0, 0, 1 + sums % np.uint64(65535)).astype(">u2")
        return f"{level:02x}{hashes.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among the lexicons that hold a term of either text, at the levels both have."""
    if a == b:
        return 1.0
    shift = int(b[:2], 16) - int(a[:2], 16)
    if abs(shift) > 1:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(s[2:]), ">u2").reshape(2, -1) for s in (a, b))
    x, y = x[max(shift, 0):2 + min(shift, 0)], y[max(-shift, 0):2 - max(shift, 0)]
    held = (x > 0) | (y > 0)
    return float((x == y)[held].mean()) if held.any() else 0.0


def fit(df: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> Lexicon:
    """Count in how many rows each term stands, over all rows, and mark the terms in the band.

    Terms are counted at ``PLACES`` places. Terms that share one add up,
    which at any corpus size shifts frequencies by less than a thousandth of the
    rows or so, far below the band's common end.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, rows = np.zeros(PLACES, np.int64), 0
        for batch in batches:
            for value in batch["text"]:
                sums[np.unique(word_hashes(value) & np.uint64(PLACES - 1)).astype(np.int64)] += 1
            rows += len(batch)
        seen = np.flatnonzero(sums)
        yield pd.DataFrame({"place": np.append(seen, -1).astype(np.int32), "n": np.append(sums[seen], rows)})

    summed = df.select(F.col(text).alias("text")).mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total = summed["n"][summed["place"] < 0].sum()
    seen = summed[summed["place"] >= 0]
    counts = np.zeros(PLACES)
    counts[seen["place"].to_numpy()] = seen["n"]
    rarity = np.log(max(total, 1) / np.maximum(counts, 1))
    return Lexicon((rarity >= band[0]) & (rarity <= band[1]))


def fingerprints(df: DataFrame, lexicon: Lexicon, text: Column) -> Column:
    """The fingerprint of a text column of ``df``. Equal texts have equal fingerprints; null counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.fingerprint(t) for t in texts], dtype=object)

    return of(text)


def near(a: Column, b: Column) -> Column:
    """Likeness (0 to 1) of two fingerprint columns."""

    @F.pandas_udf("double")
    def of(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(*pair) for pair in zip(x, y)], dtype="float64")

    return of(a, b)
