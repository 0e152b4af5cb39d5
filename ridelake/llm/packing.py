"""Packing of tokenised documents into training sequences."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WINDOW = 4096
END_OF_DOCUMENT = 2
# Words whose ids a worker remembers, at about 250 bytes each.
REMEMBERED = 800_000
# White space for Python that the tokenizers take for symbols.
_ODD_SPACE = "\x1c\x1d\x1e\x1f"
# Latin words in composed letters, perhaps with a mark after them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


def pack_ids(*ids: int) -> bytes:
    """Little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class DocumentEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    Byte-pair merging is the costly part, and a tokenizer that drops white
    space merges within words only. For such a tokenizer the ids of a text
    are those of its words, and each word is merged once while it is
    remembered. Other tokenizers encode texts as they are.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        probe = ["größe", "Thing.", "l'été", "x1"]
        self.by_word = self._ids(" \n".join(probe)) == b"".join(map(self._ids, probe))
        self.plain = self.by_word and all(self._plain([w])[0] == self._ids(w) for w in ("größe", "thing", "été", "a", "naïveté"))

    def _ids(self, text: str) -> bytes:
        return pack_ids(*self.whole.encode(text, add_special_tokens=False).ids)

    def _plain(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words that are single tokens to the splitter, by the merge model alone."""
        merge = self.whole.model.tokenize
        mapped = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(" ".join(words))[0][0].split("Ġ")
        return [pack_ids(*[t.id for t in merge(w)]) for w in mapped]

    def _learn(self, words: set[str]) -> None:
        known, later = self.known, []
        plain = _PLAIN.fullmatch if self.plain else lambda word: None
        cores = set()
        for word in words:
            if found := plain(word):
                core = found[1].lower()
                later.append((word, core, found[2]))
                if core not in known:
                    cores.add(core)
            else:
                known[word] = self._ids(word)
        if cores:
            fresh = list(cores)
            known.update(zip(fresh, self._plain(fresh)))
        for word, core, mark in later:
            if mark and mark not in known:
                known[mark] = self._ids(mark)
            known[word] = known[core] + known[mark] if mark else known[core]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or any(c in text for c in _ODD_SPACE):
            return self._ids(text)
        words = text.split()
        # Not a difference with the known words, which would go through all of them.
        if new := {w for w in set(words) if w not in self.known}:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@cache
def _encoder(path: str) -> DocumentEncoder:
    return DocumentEncoder(path)


class OpenWindows:
    """Open windows by free room: a segment tree over capacities finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << (capacity + 1).bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = {}

    def add(self, room: int, window: int) -> None:
        self.windows.setdefault(room, []).append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``need``, as (room, window)."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: Iterator[np.ndarray], capacity: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Window number and offset of each piece; lengths must come in decreasing order."""
    open_windows, made = OpenWindows(capacity), 0
    for batch in lengths:
        window, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for k, length in enumerate(batch.tolist()):
            room, number = open_windows.take(length) or (capacity, made)
            made += number == made
            window[k], offset[k] = number, capacity - room
            if room > length:
                open_windows.add(room - length, number)
        yield window, offset


def pack(df: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = WINDOW,
         end_id: int = END_OF_DOCUMENT, with_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens by best-fit decreasing.

    ``tokenizer`` is the path of a tokenizers file on every machine, or the
    name of one sent with ``SparkContext.addFile``. Each text's ids, then
    ``end_id``, are cut into full windows and a rest; a null text counts as
    empty. One row per piece: ``doc_id``, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``, and ``ids``
    if asked for. Other columns are left out.

    Tasks turn texts into piece lengths; only those are shuffled (with
    the ids, if asked for). Each partition packs its own pieces, longest first,
    and holds nothing but its open windows. The order within a partition is
    total, so a repeated task packs alike.
    """
    kind = "array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long" + (",ids:array<int>" if with_ids else "") + ">>"

    @F.pandas_udf(kind)
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(tokenizer if "/" in tokenizer else SparkFiles.get(tokenizer))
        end = pack_ids(end_id)
        for batch in texts:
            rows = []
            for value in batch:
                ids = encoder.encode(value) + end
                total, cut = len(ids) // 4, []
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    piece = {"start": start, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": total}
                    cut.append(piece | {"ids": np.frombuffer(part, "<i4")} if with_ids else piece)
                rows.append(cut)
            yield pd.Series(rows)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        for window, offset in best_fit((x.to_numpy() for x in lengths), capacity):
            yield pd.DataFrame({"sequence_id": first + window, "offset": offset})

    cut = df.select(F.col(doc_id).alias("doc_id"), F.explode(pieces(F.col(text))).alias("piece")).select("doc_id", "piece.*")
    ordered = cut.repartition("doc_id", "start", "ids_crc32").sortWithinPartitions(F.desc("length"), "doc_id", "start", "ids_crc32")
    return ordered.withColumn("_place", place.asNondeterministic()(F.col("length"))).select(*cut.columns, "_place.*")
