"""Toxicity by a support vector machine on a gapped-subsequence string kernel."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.storage import stored
from ridelake.llm.textcodes import PIECE, SPACE, letters, squeezed

# Bounds of the training sample: labelled documents, words of either kind, landmarks.
TOXIC_DOCS, CLEAN_DOCS = 3_000, 6_000
TOXIC_WORDS, CLEAN_WORDS, HARD_WORDS = 2_000, 20_000, 5_000
LANDMARKS = 250
# A word is toxic if it is this many times as frequent in toxic as in clean sentences.
TYPICAL = 100
THRESHOLD = 0.7
# Subsequences are three letters within five places; each letter skipped costs DECAY.
SPAN, DECAY = 5, 0.6
FEATURES = 1 << 18
_PLACES = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


@functools.cache
def _classes() -> np.ndarray:
    """Letters as 6-bit classes: 0 between words, a to z on their own, others by remainder."""
    codes = np.arange(0x110000)
    table = np.where((codes >= 97) & (codes < 123), codes - 96, 27 + codes % 37).astype(np.uint8)
    table[SPACE] = 0
    return table


def word_codes(text: str | None) -> np.ndarray:
    """A text's words as letter classes, with a 0 before, between and after them.

    Symbols and digits inside words vanish and single letters in a row
    become one word, so ``i.d.i.o.t`` and ``i d i o t`` read as ``idiot``.
    """
    codes = letters(text, symbols=0)
    codes = squeezed(codes[codes != 0])
    gap = codes == SPACE
    if len(codes) > 4:
        spelled = np.zeros(len(codes), bool)
        spelled[2:-2] = gap[2:-2] & gap[:-4] & gap[4:]
        codes = codes[~spelled]
    return _classes()[codes]


@dataclass
class Subsequences:
    """Every gapped subsequence in a run of words, as places of a feature table."""

    index: list[np.ndarray]
    weight: list[np.ndarray]
    starts: np.ndarray
    norm: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> Subsequences:
        """``codes`` as ``word_codes`` gives them. No subsequence reaches over a word's end."""
        starts = np.flatnonzero(codes[:-1] == 0)
        padded = np.concatenate((codes, np.zeros(SPAN, np.uint8))).astype(np.int32)
        size, ends = len(codes) - 1, np.cumsum(padded == 0)
        index, weight, total = [], [], np.zeros(size, np.float32)
        inside = {b: (ends[b - 1:b - 1 + size] == ends[:size]) & (np.arange(size) + b < len(codes)) for b in range(2, SPAN)}
        for a, b in _PLACES:
            index.append((padded[:size] << 12) | (padded[a:a + size] << 6) | padded[b:b + size])
            weight.append(inside[b] * np.float32(DECAY ** (b - 2)))
            total += weight[-1] ** 2
        norm = np.sqrt(np.add.reduceat(total, starts)) if len(starts) else np.zeros(0, np.float32)
        return cls(index, weight, starts, np.maximum(norm, 1e-6))

    def dot(self, table: np.ndarray) -> np.ndarray:
        """For each word the sum of its subsequences' values in ``table``, over its length."""
        value = sum(w * table[i] for i, w in zip(self.index, self.weight))
        return np.add.reduceat(value, self.starts) / self.norm if len(self.starts) else np.zeros(0, np.float32)


def feature_table(word: bytes) -> np.ndarray:
    """The features of one word, so that ``dot`` with them is the kernel."""
    found = Subsequences.of(np.frombuffer(b"\0" + word + b"\0", np.uint8))
    table = np.zeros(FEATURES, np.float32)
    for i, w in zip(found.index, found.weight):
        np.add.at(table, i, w)
    return table / found.norm[0]


@dataclass
class ToxicityModel:
    """A linear function of subsequences, and the slope and offset that make it a probability."""

    table: np.ndarray
    bias: float
    slope: float = 4.0
    offset: float = 0.0

    def margin(self, text: str | None) -> float:
        """The largest value of any word; -1 for a text without words."""
        codes, best, start = word_codes(text), -1.0, 0
        while start < len(codes) - 2:
            part = codes[start:start + PIECE]
            if start + PIECE < len(codes):
                last = int(np.flatnonzero(part == 0)[-1])
                part = part[:last + 1] if last else part
            best = max(best, float(Subsequences.of(part).dot(self.table).max(initial=-1)) + self.bias)
            start += len(part) - 1
        return best

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _svm(features: np.ndarray, label: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights (the last is the bias) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weigh = cost * np.where(label > 0, (label < 0).sum() / max(1, (label > 0).sum()), 1.0)
    w, ridge = np.zeros(x.shape[1]), np.diag([1.0] * features.shape[1] + [1e-3])
    for _ in range(30):
        active = label * (x @ w) < 1
        part = x[active] * weigh[active, None]
        new = np.linalg.solve(ridge + part.T @ x[active], part.T @ label[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _word_counts(labelled: DataFrame) -> DataFrame:
    """How often each word stands in different toxic and clean sentences.

    Sentences take their document's label. One that many documents repeat counts
    once, and one found in a clean document is clean.
    """
    sentences = (labelled.select(F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"), "toxic")
                 .groupBy("sentence").agg(F.min("toxic").alias("toxic")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Counter(word_codes("\n".join(batch["sentence"][batch["toxic"] == kind])).tobytes().split(b"\0")) for kind in (0, 1)]
            words = [w for w in found[0].keys() | found[1].keys() if w]
            yield pd.DataFrame({"word": words, "toxic": [found[1][w] for w in words], "clean": [found[0][w] for w in words]}).astype({"toxic": "int64", "clean": "int64"})

    return sentences.mapInPandas(count, "word binary, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _witnesses(toxic_docs: DataFrame, surprise: dict[bytes, float]) -> list[bytes]:
    """The words that give toxic documents away: of each document the most surprising one."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [max(surprise.keys() & set(word_codes(t).tobytes().split(b"\0")), key=surprise.get, default=None) for t in batch["text"]]
            yield pd.DataFrame({"word": [w for w in found if w]})

    return [bytes(r["word"]) for r in toxic_docs.select("text").mapInPandas(pick, "word binary").distinct().collect()]


def _disguised(words: list[bytes]) -> list[bytes]:
    """Words of five letters or more, with a letter put in at every second place."""
    rng = np.random.default_rng(7)
    return [w[:at] + bytes([int(rng.integers(1, 27))]) + w[at:] for w in words if len(w) > 4 for at in range(2, len(w) - 1, 2)]


def _machine(bad: list[bytes], good: list[bytes]) -> ToxicityModel:
    """Train on words of both kinds, in the kernel space that landmarks from both span (Nyström).

    Toxic words also count with a letter put in, so that the machine learns to look past gaps.
    """
    marks, bad = bad, bad + _disguised(bad)
    examples = Subsequences.of(np.frombuffer(b"\0" + b"\0".join(bad + good) + b"\0", np.uint8))
    # A landmark has few features; its table is filled for one kernel column and dropped.
    kernel, held = [], []
    for word in (*marks[:LANDMARKS // 2], *good[:LANDMARKS // 2]):
        table = feature_table(word)
        kernel.append(examples.dot(table))
        held.append({int(k): float(table[k]) for k in np.flatnonzero(table)})
    places = sorted(set().union(*held))
    landmarks = np.array([[x.get(k, 0.0) for k in places] for x in held])
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    weights = _svm(np.stack(kernel, axis=1) @ root, np.repeat([1.0, -1.0], [len(bad), len(good)]))
    table = np.zeros(FEATURES, np.float32)
    table[places] = (root @ weights[:-1]) @ landmarks
    return ToxicityModel(table, float(weights[-1]))


def _hardest(words: DataFrame, model: ToxicityModel) -> list[bytes]:
    """The clean words that the model finds most toxic."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def margin(batch: pd.Series) -> pd.Series:
        found = Subsequences.of(np.frombuffer(b"\0" + b"\0".join(batch) + b"\0", np.uint8))
        return pd.Series(found.dot(shared.value.table).astype(np.float64))

    return [bytes(r["word"]) for r in words.select("word", margin("word").alias("m")).orderBy(F.desc("m"), "word").limit(HARD_WORDS).collect()]


def fit(df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel | None:
    """Fit on labelled rows; None if one of the two labels is missing.

    At most ``TOXIC_DOCS`` and ``CLEAN_DOCS`` labels are drawn by a hash of
    the id and meet their texts in a broadcast join. Words far more frequent
    in toxic sentences than in clean ones are candidates; of each toxic
    document the most surprising candidate is a positive example. Words
    of clean sentences are the negative ones, with those that a first machine
    takes for toxic.
    """
    drawn = [labels.where(F.col(toxic) == kind).select(F.col(doc_id).alias("_id"), F.lit(kind).alias("toxic")).dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(n)
             for kind, n in ((1, TOXIC_DOCS), (0, CLEAN_DOCS))]
    chosen = df.sparkSession.createDataFrame([tuple(r) for part in drawn for r in part.collect()], f"_id {dict(labels.dtypes)[doc_id]}, toxic int")
    sample = stored(df.join(F.broadcast(chosen), F.col(doc_id) == F.col("_id")).select(F.coalesce(F.col(text), F.lit("")).alias("text"), chosen["toxic"]), "labelled")
    counts = stored(_word_counts(sample), "words")
    totals = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    if not totals[0] or not totals[1]:
        return None
    share = totals[0] / (totals[0] + totals[1])
    expected = (F.col("toxic") + F.col("clean")) * share
    surprise = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 1)
    typical = F.col("toxic") > TYPICAL * totals[0] / totals[1] * (F.col("clean") + 0.2)
    candidates = counts.where(typical & (surprise > 3)).select("word", surprise.alias("z")).orderBy(F.desc("z"), "word").limit(TOXIC_WORDS).collect()
    bad = sorted(_witnesses(sample.where("toxic = 1"), {bytes(r["word"]): r["z"] for r in candidates}))
    clean = counts.where("clean > 0").join(F.broadcast(df.sparkSession.createDataFrame([(w,) for w in bad], "word binary")), "word", "left_anti")
    good = [bytes(r["word"]) for r in clean.orderBy(F.xxhash64("word")).limit(CLEAN_WORDS).collect()]
    if not bad or not good:
        return None
    good = good + sorted(set(_hardest(clean, _machine(bad, good))) - set(good))
    return _calibrated(_machine(bad, good), sample)


def _calibrated(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit slope and offset to the labels of the sample."""
    rows = sample.select(_margins(sample, model, "text").alias("margin"), "toxic").toPandas()
    x, y = rows["margin"].to_numpy(), rows["toxic"].to_numpy()
    size = np.bincount(y, minlength=2)
    goal, weigh = np.where(y == 1, (size[1] + 1) / (size[1] + 2), 1 / (size[0] + 2)), 1 / len(y)
    basis, line = np.stack([x, np.ones(len(x))], 1), np.array([model.slope, model.offset])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(basis @ line, -30, 30)))
        curve = (basis * (weigh * p * (1 - p))[:, None]).T @ basis + 1e-5 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, basis.T @ (weigh * (p - goal)) + 1e-5 * line), -2, 2)
    model.slope, model.offset = max(float(line[0]), 0.1), float(line[1])
    return model


def _margins(df: DataFrame, model: ToxicityModel, text: str):
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def margins(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.margin(t) for t in texts], dtype="float64")

    return margins(F.col(text))


def with_toxicity(df: DataFrame, model: ToxicityModel | None, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic likelier) and ``predicted`` (1 from ``threshold`` on).

    Columns of these names are replaced. A text is as toxic as its worst
    word; a null text, or one without words, scores low. With no model
    all scores are 0.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("score", "predicted")]
    if model is None:
        return df.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    line = F.least(F.lit(30.0), F.greatest(F.lit(-30.0), _margins(df, model, text) * model.slope + model.offset))
    return df.select(*kept, (1 / (1 + F.exp(-line))).alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
