"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.textcodes import PIECE, SPACE, letters, squeezed

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
# The model is fitted on about this many labelled documents of each language.
TRAINING_DOCS = 4_000
_STEP = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # BUCKETS x languages


def ngram_buckets(codes: np.ndarray) -> np.ndarray:
    """The bucket of every n-gram of ``codes``, for all orders together."""
    out, rolling = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        rolling = (rolling[:len(codes) - n + 1] + codes[n - 1:]) * _STEP
        rolling = rolling ^ (rolling >> np.uint32(15))
        if n in ORDERS:
            out.append(rolling & np.uint32(BUCKETS - 1))
    return np.concatenate(out)


def _pieces(text: str | None) -> Iterator[np.ndarray]:
    codes = squeezed(letters(text))
    for start in range(0, max(len(codes) - 1, 1), PIECE):
        yield codes[start:start + PIECE + max(ORDERS) - 1]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = TRAINING_DOCS,
        smoothing: float = 0.5) -> LanguageModel | None:
    """Fit on rows with a text and a language; None if there are none.

    A language with more than ``docs_per_language`` rows gives a sample of
    about that size, drawn by a hash of the text. Tasks count n-grams, Spark
    sums the counts, and the driver gets one number per bucket and language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, docs_per_language / sizes[name]))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch["lang"], batch["text"]):
                sums = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for codes in _pieces(value):
                    if len(codes) > 1:
                        sums += np.bincount(ngram_buckets(codes), minlength=BUCKETS)
        for name, sums in totals.items():
            seen = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": name, "bucket": seen.astype(np.int32), "n": sums[seen]})

    summed = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[summed["bucket"].to_numpy(), summed["lang"].map(languages.index).to_numpy(dtype=np.int64)] = summed["n"]
    log_prob = np.log((counts + smoothing) / (counts.sum(0) + smoothing * BUCKETS))
    prior = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), log_prob.astype(np.float32))


def score_texts(texts: list[str | None], model: LanguageModel | None) -> tuple[list[str], np.ndarray]:
    """Language and posterior probability of each text.

    Each letter counts once per n-gram that holds it, so the evidence is
    divided by that number before it becomes a probability.
    """
    total = np.zeros((len(texts), len(model.languages) if model else 1))
    has_letters = np.zeros(len(texts), bool)
    for row, text in enumerate(texts if model else []):
        for codes in _pieces(text):
            if (codes != SPACE).any():
                has_letters[row] = True
                # The sum over a text's sparse n-gram counts, as one gather of the matrix.
                total[row] += model.log_prob[ngram_buckets(codes)].sum(0, dtype=np.float64)
    if not model:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    total = total / sum(ORDERS) + model.log_prior
    odds = np.exp(total - total.max(1, keepdims=True))
    best = total.argmax(1)
    score = np.where(has_letters, 1 / odds.sum(1), 0.0)
    return [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, has_letters)], score


def with_language(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    Columns of these names are replaced. A text that is null or has no
    letter gets ``und`` and 0, as does every row if ``model`` is None.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, score = score_texts(texts.tolist(), shared.value)
        return pd.DataFrame({"lang_pred": names, "score": score})

    kept = [c for c in df.columns if c not in ("lang_pred", "score")]
    return df.select(*[F.col(f"`{c}`") for c in kept], predict(F.col(text)).alias("_found")).select(*[F.col(f"`{c}`") for c in kept], "_found.lang_pred", "_found.score")
