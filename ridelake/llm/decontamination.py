"""Benchmark passages in documents, found with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.storage import broadcast_if_small, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    """A hash of every five words in a row.

    ``words`` must be a column that is there: the lambda would make an expression anew for every shingle.
    """
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, SHINGLE_WORDS)))


def _content(value: Column) -> Column:
    """A key for equal contents."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def _counted(texts: DataFrame, key: str, size: str, weight: str) -> DataFrame:
    """Each distinct shingle ``h`` of a text with its count, and the number of all its shingles."""
    return (texts.select(key, (F.size("words") - SHINGLE_WORDS + 1).alias(size), F.explode(_shingles(F.col("words"))).alias("h"))
            .groupBy(key, size, "h").agg(F.count("*").alias(weight)))


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Benchmark items in texts: ``(text_id, item_id, similarity, start_word, n_words)``, best window per text and item.

    ``text_id`` is ``text_key`` of the text, so copies of a text are searched
    once. Windows are as long as an item and lie where a five-word shingle of
    the benchmark stands; any other window has similarity 0. An index of the items'
    shingles gives each window all items that share one and are not too long or short to be
    alike. Similarity is the exact Jaccard similarity of their shingles, weighted by
    count, so no window that reaches ``min_similarity`` is missed.
    Items of fewer than five words, and null texts, match nothing.
    """
    items = (benchmark.select(F.col(item_id).alias("item_id"), _words(F.col(item_text)).alias("words"))
             .where(F.size("words") >= SHINGLE_WORDS).withColumn("item", _content(F.col("words"))))
    passages = stored(items.dropDuplicates(["item"]).drop("item_id"), "items")
    anchors = stored(passages.select(F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"))).alias("at", "h"))
                     .groupBy("h").agg(F.collect_set(F.struct("at", "n_words")).alias("places")), "anchors")
    found = (docs.select(text_key(F.col(text)).alias("text_id"), _words(F.col(text)).alias("words"))
             .select("text_id", F.posexplode(_shingles(F.col("words"))).alias("pos", "h")))
    places = (found.join(broadcast_if_small(anchors), "h").select("text_id", "pos", F.explode("places").alias("p"))
              .select("text_id", F.struct(F.greatest(F.col("pos") - F.col("p.at"), F.lit(0)).alias("start"), F.col("p.n_words").alias("n_words")).alias("place"))
              .groupBy("text_id").agg(F.collect_set("place").alias("places")))
    places = stored(places, "places")
    marked = docs.select(text_key(F.col(text)).alias("text_id"), F.col(text).alias("text")).join(broadcast_if_small(places), "text_id").dropDuplicates(["text_id"])
    windows = stored(marked.withColumn("words", _words(F.col("text"))).select("text_id", F.explode(F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), F.least(p["n_words"], F.size("words") - p["start"]).alias("n_words"), F.slice("words", p["start"] + 1, p["n_words"]).alias("words")))).alias("w"))
        .select("text_id", "w.*").withColumn("window", _content(F.col("words"))), "windows")
    contents = windows.dropDuplicates(["window"]).select("window", "words")
    index = broadcast_if_small(stored(_counted(passages, "item", "b", "own"), "index"))
    alike = (_counted(contents, "window", "a", "weight").join(index, "h").where(F.least("a", "b") / F.greatest("a", "b") >= min_similarity)
             .groupBy("window", "item", "a", "b").agg(F.sum(F.least("weight", "own")).alias("shared"))
             .withColumn("similarity", F.col("shared") / (F.col("a") + F.col("b") - F.col("shared"))).where(F.col("similarity") >= min_similarity)
             .select("window", "item", "similarity"))
    best = windows.join(alike, "window").groupBy("text_id", "item").agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best"))
    return (best.join(items.select("item", "item_id").distinct(), "item")
            .select("text_id", "item_id", "best.similarity", (-F.col("best")["col2"]).alias("start_word"), "best.n_words"))


def text_key(text: Column) -> Column:
    """A key for texts; a null text has that of the empty one."""
    return _content(F.coalesce(text, F.lit("")))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document and benchmark item that it holds, with where and how like; other documents have no row."""
    passages = stored(find_passages(docs, benchmark, text=text, **options), "passages")
    ids = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_id"))
    return ids.join(passages, "text_id").drop("text_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    texts = stored(find_passages(docs, benchmark, text=text, **options).select("text_id").distinct(), "contaminated")
    return docs.withColumn("_text_id", text_key(F.col(text))).join(texts.withColumnRenamed("text_id", "_text_id"), "_text_id", "left_anti").drop("_text_id")
