"""Phrases whose words stand together more often than apart, from a weighted de Bruijn graph.

Nodes are runs of words, and an edge is one word longer than the nodes it joins. Each
word of the corpus begins one edge, or one shorter end where its piece of text stops, so
the corpus is counted once at the longest length. A shorter phrase occurs as often as
the edges and ends that begin with it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.storage import broadcast_if_small, stored

BREAKS = b".,;:!?\n\x0b\x0c\r"
# Bytes of text that a task takes apart at a time; a longer text is taken whole.
CHUNK = 1 << 22
# Least and most places at which phrases are counted to leave out rare ones early, and bytes of text for each in between.
PLACES, BYTES_A_PLACE = (1 << 20, 1 << 28), 4
BLOCK = 1 << 20
_FOLD = bytes.maketrans(BREAKS + b"\t" + bytes(range(65, 91)), b"\n" * len(BREAKS) + b" " + bytes(range(97, 123)))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, pa.Array]]:
    """``(language, words, last of its piece, vocabulary)`` for about ``CHUNK`` bytes at a time; words are places in the vocabulary."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            held.setdefault(lang, []).append(text.as_py())
            size += len(held[lang][-1])
            if size >= CHUNK:
                yield from (_words(*item) for item in held.items())
                held, size = {}, 0
    yield from (_words(*item) for item in held.items())


def _words(lang: str, texts: list[bytes]) -> tuple[str, np.ndarray, np.ndarray, pa.Array]:
    data = b"\n".join(texts).translate(_FOLD)
    whole = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([0, len(data)], np.int64)), pa.py_buffer(data)])
    parts = pc.ascii_split_whitespace(pc.split_pattern(whole, "\n").values)
    words = parts.values
    piece = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
    real = pc.not_equal(pc.binary_length(words), 0)
    words, piece = words.filter(real).dictionary_encode(), piece[real.to_numpy(zero_copy_only=False)]
    last = np.append(piece[1:] != piece[:-1], True)[:len(piece)]
    return lang, words.indices.to_numpy().astype(np.int64), last, words.dictionary


def _places(lang: str, words: np.ndarray, last: np.ndarray, vocabulary: pa.Array, longest: int, places: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... ``longest`` words: which words begin one inside their piece, and its counting place."""
    seed, shift = zlib.crc32(lang.encode()), np.uint64(64 - places.bit_length() + 1)
    single = np.array([zlib.crc32(w, seed) for w in vocabulary.cast(pa.large_binary()).to_pylist()], np.uint64)[words]
    fits, key = np.ones(len(words), bool), np.zeros(len(words), np.uint64)
    for k in range(longest):
        key[:len(words) - k] = (key[:len(words) - k] + single[k:]) * _MIX
        yield fits.copy(), (key >> shift).astype(np.uint32)
        fits[:len(words) - k] &= ~last[k:]


def _frequent_places(texts: DataFrame, longest: int, min_count: int, places: int) -> np.ndarray:
    """One bit for each place where phrases occur ``min_count`` times in sum.

    A place can hold several phrases. Its bit may then be set for rare ones, but it is
    never missing for a frequent one.
    """
    top = min(min_count, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for chunk in _chunks(batches):
            counts = np.zeros(places, np.uint8) if counts is None else counts
            found = np.sort(np.concatenate([at[fits] for fits, at in _places(*chunk, longest, places)]))
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
            n, at = np.diff(first, append=len(found)), found[first]
            counts[at] = np.minimum(counts[at] + n, top)
        for start in range(0, places if counts is not None else 0, BLOCK):
            yield pa.RecordBatch.from_pydict({"block": pa.array([start // BLOCK], pa.int32()), "counts": [pa.compress(counts[start:start + BLOCK].tobytes(), codec="zstd", asbytes=True)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(pa.decompress(data.as_py(), BLOCK, codec="zstd", asbytes=True), np.uint8)
                old = sums.get(block, np.zeros(1, np.uint8))
                sums[block] = np.minimum(counts.astype(np.uint16) + old, top).astype(np.uint8)
        for block, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": [np.packbits(counts >= top).tobytes()]})

    rows = texts.mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(add, "block int, bits binary").collect()
    bits = np.zeros(places // 8, np.uint8)
    for row in rows:
        start = row["block"] * BLOCK // 8
        bits[start:start + BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _grams(chunk: tuple, bits: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counted edges and ends of a chunk; one begins at each word and goes on until ``longest`` words, the piece's end or a rare phrase."""
    lang, words, _, vocabulary = chunk
    size, more = np.zeros(len(words), np.int8), np.ones(len(words), bool)
    for fits, at in _places(*chunk, longest, len(bits) * 8):
        more &= fits & (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1)
        size += more
    for n_words in range(longest + 1):
        starts = np.flatnonzero(size == n_words)
        if not len(starts):
            continue
        key = np.zeros(len(starts), np.int64)
        for k in range(n_words):
            key = np.unique(key, return_inverse=True)[1] * len(vocabulary) + words[starts + k]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        parts = [vocabulary.take(pa.array(words[starts[first] + k])) for k in range(n_words)]
        gram = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if parts else pa.array([""], pa.large_string())
        yield from pa.table({"lang": pa.array([lang] * len(first), pa.string()), "n_words": pa.array(np.full(len(first), n_words, np.int32)), "gram": gram.cast(pa.string()), "n": counts}).to_batches()


def _first(phrase: str, n_words: Column) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n_words.cast("int"))


def _last(phrase: str, n_words: Column) -> Column:
    return _first(phrase, -n_words)


def count_phrases(df: DataFrame, lang: str = "lang", text: str = "text", longest: int = 4, min_count: int = 30, places: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words that occur ``min_count`` times, and the words of each language.

    Returns ``(lang, n_words, phrase, n)`` and ``(lang, n)``. An edge ends early where
    going on would make it rare for certain, as it then adds to no frequent phrase beyond. That only saves room and never changes a
    count. The more distinct phrases share one of the ``places`` (a power of two), the fewer edges end early. Their number follows the
    corpus within the bounds of ``PLACES``; each takes a byte in a task and a bit in the broadcast.
    """
    texts = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    if not places:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        places = min(max(PLACES[0], 1 << (size // BYTES_A_PLACE).bit_length()), PLACES[1])
    bits = df.sparkSession.sparkContext.broadcast(_frequent_places(texts, longest, min_count, places))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield from _grams(chunk, bits.value, longest)

    edges = stored(texts.mapInArrow(count, "lang string, n_words int, gram string, n long").groupBy("lang", "n_words", "gram").agg(F.sum("n").alias("n")), "edges")
    flows = edges.where("n_words > 0").select("lang", "n", "gram", F.explode(F.sequence(F.lit(1), F.least("n_words", F.lit(longest - 1)))).alias("n_words"))
    nodes = flows.groupBy("lang", "n_words", _first("gram", F.col("n_words")).alias("phrase")).agg(F.sum("n").alias("n"))
    phrases = nodes.unionByName(edges.where(F.col("n_words") == longest).withColumnRenamed("gram", "phrase"))
    return stored(phrases.where(F.col("n") >= min_count), "phrases"), edges.groupBy("lang").agg(F.sum("n").alias("n"))


def fixed_passages(phrases: DataFrame, longest: int = 4) -> DataFrame:
    """The path of each edge: ``(lang, phrase, head, place, path_words)``.

    Where all that enters a node leaves it by one edge, both edges belong to one path: a
    passage whose words always follow each other. ``head`` is the path's first edge, ``place``
    counts from it. Each round doubles how far an edge looks back. Every occurrence of
    a path's first edge goes through all of it, so no path is longer than a text.
    """
    edges = phrases.where(F.col("n_words") == longest).select("lang", "phrase", "n")
    nodes = phrases.where(F.col("n_words") == longest - 1).select("lang", F.col("phrase").alias("node"), "n")
    enters = edges.select("lang", "n", F.col("phrase").alias("before"), _last("phrase", F.lit(longest - 1)).alias("node"))
    leaves = edges.select("lang", "n", "phrase", _first("phrase", F.lit(longest - 1)).alias("node"))
    links = leaves.join(nodes, ["lang", "node", "n"]).join(enters, ["lang", "node", "n"]).select("lang", "phrase", "before")
    paths = edges.join(links, ["lang", "phrase"], "left").select("lang", "phrase", F.coalesce("before", "phrase").alias("head"), F.col("before").isNotNull().cast("long").alias("place"))
    reached = None
    while True:
        paths = stored(paths, "paths")
        now = paths.agg(F.sum("place")).first()[0]
        if now == reached:
            break
        reached = now
        back = paths.select("lang", F.col("phrase").alias("head"), F.col("head").alias("further"), F.col("place").alias("steps"))
        paths = paths.join(back, ["lang", "head"]).select("lang", "phrase", F.col("further").alias("head"), (F.col("place") + F.col("steps")).alias("place"))
    return paths.join(paths.groupBy("lang", "head").agg((F.count("*") + longest - 1).alias("path_words")), ["lang", "head"])


def collocations(df: DataFrame, lang: str = "lang", text: str = "text", longest: int = 4, min_count: int = 30, top: int = 2000, covered_percent: int = 80, places: int | None = None) -> DataFrame:
    """The phrases of each language that hold together best: ``(lang, rank, phrase, a, l, r, n, score, path_words)``.

    A phrase that occurs ``a`` times is cut in two where its parts, which occur ``l`` and ``r``
    times, go together least; its score is 2,000,000 * a / (l + r), rounded down. A phrase is left out if one
    longer phrase around it has ``covered_percent`` of its occurrences. ``n`` counts the language's
    words. ``path_words`` is the length of the fixed passage in which a phrase of ``longest`` words stands, else null.

    Texts are cut at punctuation and line ends, A-Z count as a-z, and words lie between
    spaces or tabs. A null text is empty, a null language ``und``; each row counts, repeated
    ones too. Equal scores go by ``a``, then by the phrase's bytes. No texts, no rows.
    """
    phrases, words = count_phrases(df, lang, text, longest, min_count, places)
    paths = fixed_passages(phrases, longest).select("lang", "phrase", "path_words")
    exact = "decimal(38,0)"
    shorter = F.array(_first("phrase", F.col("n_words") - 1), _last("phrase", F.col("n_words") - 1))
    around = phrases.where("n_words > 2").select("lang", "n", F.explode(shorter).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    free = (phrases.where("n_words > 1").join(around, ["lang", "phrase"], "left")
            .where(F.col("most").isNull() | (F.col("most").cast(exact) * 100 < F.col("n").cast(exact) * covered_percent)))
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "n_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    known = broadcast_if_small(phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n")))
    for side, part in (("l", _first("phrase", F.col("k"))), ("r", _last("phrase", F.col("n_words") - F.col("k")))):
        cuts = cuts.withColumn("part", part).join(known, ["lang", "part"]).withColumnRenamed("part_n", side).drop("part")
    score = F.expr("CAST(2000000BD * CAST(a AS decimal(20,0)) AS decimal(38,0)) div CAST(CAST(l AS decimal(20,0)) + r AS decimal(38,0))")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (ranked.join(words, "lang").join(paths, ["lang", "phrase"], "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "path_words"))
