"""Cross-entropy difference scores from matched n-gram models."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.decontamination import text_key
from ridelake.llm.storage import broadcast_if_small, stored
from ridelake.llm.textcodes import mixed, word_hashes

# Words that a task gathers before it sends their distinct n-grams on.
CHUNK = 1 << 21
# A shard holds the n-grams of about so many letters of the corpus; a small corpus still has this many shards.
SHARD_LETTERS = 1 << 25
SHARDS = 128
# Comes before the first word of a text.
START = np.uint64(0)
_PAIR = np.uint64(0xA0761D6478BD642F)
_ONE = np.uint64(1)


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with the lowest byte of each first, as most are small; their count leads."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _packed_sorted(grams: np.ndarray) -> bytes:
    return packed(np.diff(grams, prepend=START))


def _unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def _pairs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A key for each word with the one before it; texts of ``sizes`` words follow each other in ``words``."""
    before = np.concatenate(([START], words[:-1]))[:len(words)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    return mixed(before * _PAIR + words) | _ONE


def _counted(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order, and how often each occurs. Words have even keys, pairs odd ones."""
    grams = np.concatenate((np.zeros(np.count_nonzero(sizes), np.uint64), words, _pairs(words, sizes)))
    grams.sort()
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))[:len(grams)])
    return grams[first], np.diff(first, append=len(grams))


def _edges(grams: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins in sorted n-grams, and the end."""
    starts = np.array([(k << 64) // shards for k in range(shards)], np.uint64)
    return np.append(np.searchsorted(grams, starts), len(grams))


def _chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows without their text, all their words, and the number of words of each."""
    rows, words, held = [], [], 0
    for batch in batches:
        others, start = batch.drop(columns="text"), 0
        for end, text in enumerate(batch["text"], 1):
            words.append(word_hashes(text) & ~_ONE)
            held += len(words[-1])
            if held >= size or end == len(batch):
                rows.append(others.iloc[start:end])
                start = end
            if held >= size:
                yield pd.concat(rows), np.concatenate(words), np.array([len(w) for w in words])
                rows, words, held = [], [], 0
    if words:
        yield pd.concat(rows), np.concatenate(words), np.array([len(w) for w in words])


@dataclass(frozen=True)
class MatchedModels:
    """Target and background bigram models over one vocabulary.

    ``counts`` is a table with exact counts of every word and pair, by shard; it is
    computed when texts are scored. ``n_words`` counts the vocabulary. Background counts are scaled to the target's total, so both models
    rest on as many tokens and smoothing moves both alike. A pair's
    probability leans on the word's own with a weight of ``lean`` tokens.
    """

    counts: DataFrame
    shards: int
    n_words: int
    target_words: int
    background_words: int
    lean: float = 4.0


def _added(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of a shard in order, with their counts in target and background over all tasks."""
    if not len(rows):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = np.concatenate([_unpacked_sorted(x) for x in rows["grams"]])
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], *(np.add.reduceat(np.concatenate([unpacked(x) for x in rows[c]])[order], first) for c in ("target", "background"))


def fit(df: DataFrame, in_target: Column, text: str = "text", chunk: int = CHUNK) -> MatchedModels:
    """Count words and pairs over all rows of ``df``, apart for rows in the target.

    Every row counts for the background, a row where ``in_target`` is true
    for the target as well. Tasks count what they read, ``chunk`` words at a
    time; sums are taken per shard, of which a larger corpus has more.
    """
    letters = df.agg(F.sum(F.char_length(F.col(text)))).first()[0] or 0
    shards = max(SHARDS, letters // SHARD_LETTERS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, sizes in _chunks(batches, chunk):
            chosen = rows["target"].to_numpy(bool)
            grams, background = _counted(words, sizes)
            own, n = _counted(words[np.repeat(chosen, sizes)], sizes[chosen])
            target = np.zeros(len(grams), np.int64)
            target[np.searchsorted(grams, own)] = n
            edges = _edges(grams, shards)
            yield pd.DataFrame([(k, _packed_sorted(grams[a:b]), packed(target[a:b]), packed(background[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b],
                               columns=["shard", "grams", "target", "background"])

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, sizes in _chunks(batches, chunk):
            known = np.unique(words)
            edges = _edges(known, shards)
            found = pd.DataFrame([(k, _packed_sorted(known[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b], columns=["shard", "words"])
            # The chunk's tokens are counted along with its first part.
            first = np.arange(len(found)) == 0
            yield found.assign(target=first * sizes[rows["target"].to_numpy(bool)].sum(), background=first * len(words))

    def distinct(rows: pd.DataFrame) -> pd.DataFrame:
        known = np.unique(np.concatenate([_unpacked_sorted(x) for x in rows["words"]]))
        return pd.DataFrame({"n_words": [len(known)], "target": [rows["target"].sum()], "background": [rows["background"].sum()]})

    rows = df.select(F.col(text).alias("text"), F.coalesce(in_target, F.lit(False)).alias("target"))
    known = rows.mapInPandas(vocabulary, "shard int, words binary, target long, background long").groupBy("shard").applyInPandas(distinct, "n_words long, target long, background long")
    totals = known.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in known.columns]).first()
    return MatchedModels(rows.mapInPandas(count, "shard int, grams binary, target binary, background binary"), shards, *totals)


def text_losses(df: DataFrame, models: MatchedModels, text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``(text_id, n_tokens, target_loss, background_loss)`` for each distinct text; losses are means per token, in nats.

    Tasks ask the shards for the counts of the distinct n-grams of ``chunk`` words at a time, each
    shard only for those it holds. The words themselves are read again and go straight to where the answers meet.
    """
    shards, lean = models.shards, models.lean
    n_words, target_words, background_words = models.n_words, models.target_words, models.background_words

    def named_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, pd.DataFrame, np.ndarray, np.ndarray]]:
        for k, (rows, words, sizes) in enumerate(_chunks(batches, chunk)):
            yield f"{rows['part'].iloc[0]}-{k}-{zlib.crc32(words)}", rows, words, sizes

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, _, words, sizes in named_chunks(batches):
            grams, _ = _counted(words, sizes)
            edges = _edges(grams, shards)
            yield pd.DataFrame([(name, k, _packed_sorted(grams[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b], columns=["chunk", "shard", "grams"])

    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, rows, words, sizes in named_chunks(batches):
            known, places, n = np.unique(words, return_inverse=True, return_counts=True)
            common = np.argsort(-n)
            known, places = known[common], np.argsort(common)[places]
            body = {"a": rows["a"].to_numpy(), "b": rows["b"].to_numpy(), "sizes": sizes, "known": known, "places": places}
            yield pd.DataFrame({"chunk": [name], **{column: [packed(values)] for column, values in body.items()}})

    def answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        grams, *counts = _added(held)
        grams, counts, found = np.append(grams, START), [np.append(c, 0) for c in counts], []
        for data in asked["grams"]:
            wanted = _unpacked_sorted(data)
            place = np.searchsorted(grams[:-1], wanted)
            place[grams[place] != wanted] = len(grams) - 1
            found.append([packed(c[place]) for c in counts])
        return asked.drop(columns="grams").assign(target=[f[0] for f in found], background=[f[1] for f in found])

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        told = rows["known"].notna()
        answers = rows[~told].sort_values("shard")
        if told.sum() != 1:
            raise RuntimeError("the texts changed between two readings")
        body = rows[told].iloc[0]
        sizes, known, places = unpacked(body["sizes"]), unpacked(body["known"], np.uint64), unpacked(body["places"])
        words = known[places]
        grams, _ = _counted(words, sizes)
        total = max(target_words, 1)
        scale, floor = total / max(background_words, 1), 0.1 * (n_words + 1)
        word, pair = np.searchsorted(grams, known)[places], np.searchsorted(grams, _pairs(words, sizes))
        before = np.concatenate(([0], word[:-1]))[:len(word)]
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
        text_of, losses = np.repeat(np.arange(len(sizes)), sizes), []
        for column, factor in (("target", 1.0), ("background", scale)):
            counts = np.concatenate([np.zeros(0, np.int64), *(unpacked(x) for x in answers[column])]) * factor
            single = (counts[word] + 0.1) / (total + floor)
            chance = (counts[pair] + lean * single) / (counts[before] + lean)
            losses.append(np.bincount(text_of, -np.log(chance), len(sizes)) / np.maximum(sizes, 1))
        return pd.DataFrame({"a": unpacked(body["a"]), "b": unpacked(body["b"]), "n_tokens": sizes, "target_loss": losses[0], "background_loss": losses[1]})

    texts = df.select(text_key(F.col(text)).alias("id"), F.col(text).alias("text"), F.spark_partition_id().alias("part")).select("id.*", "text", "part")
    asked = texts.mapInPandas(ask, "chunk string, shard int, grams binary")
    told = texts.mapInPandas(tell, "chunk string, a binary, b binary, sizes binary, known binary, places binary")
    answers = asked.groupBy("shard").cogroup(models.counts.groupBy("shard")).applyInPandas(answer, "chunk string, shard int, target binary, background binary")
    scored = answers.unionByName(told, allowMissingColumns=True).groupBy("chunk").applyInPandas(score, "a long, b long, n_tokens long, target_loss double, background_loss double")
    return scored.dropDuplicates(["a", "b"]).select(F.struct("a", "b").alias("text_id"), "n_tokens", "target_loss", "background_loss")


def with_scores(df: DataFrame, models: MatchedModels, text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Add ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``, their difference.

    The lower the score, the more a text is like the target. Columns of
    these names are replaced. A text without words has 0 in all four.
    """
    losses = broadcast_if_small(stored(text_losses(df, models, text, chunk).withColumnRenamed("text_id", "_text_id"), "losses"))
    made = ("n_tokens", "target_loss", "background_loss", "score")
    kept = [F.col(f"`{c}`") for c in df.columns if c not in made]
    return (df.select(*kept, text_key(F.col(text)).alias("_text_id")).join(losses, "_text_id").drop("_text_id")
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))
