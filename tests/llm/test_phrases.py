"""Phrase mining against plain counting, on small texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.llm import phrases


def plain_collocations(rows, min_count, top):
    """The same result from counts of every run of words."""
    counts, words = defaultdict(Counter), Counter()
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(fold)):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {g: a for g, a in f.items() if len(g) > 1 and a >= min_count}
        around = Counter()
        for g, a in frequent.items():
            for part in {g[i:j] for i in range(len(g)) for j in range(i + 2, len(g) + 1)} - {g}:
                around[part] = max(around[part], a)
        ranked = []
        for g, a in frequent.items():
            if 100 * around[g] < 80 * a:
                score, k = min((2_000_000 * a // (f[g[:k]] + f[g[k:]]), k) for k in range(1, len(g)))
                ranked.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        for rank, (score, a, g, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, g.decode(), -a, left, right, words[lang], -score))
    return found


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(3)
    vocabulary = ["The", "the", "of", "New", "york", "é", "a,", "b.c", "x y", "\t", "\n"]
    texts = [" ".join(dice.choice(vocabulary) for _ in range(dice.randrange(60))) for _ in range(150)]
    texts += ["one two three four five six seven"] * 9 + ["a a a a a a"] * 4 + [None, "", "  \t", ".,;"]
    return [(dice.choice(["en", "fr", None, "und"]), text) for text in texts] + [("en", "one two three four five six seven")] * 6


def test_phrases_equal_plain_counts(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    found = phrases.collocations(docs, min_count=4, top=40).drop("path_words").collect()
    assert {tuple(r) for r in found} == plain_collocations(rows, 4, 40) and len(found) > 40


def test_counts_do_not_depend_on_leaving_out_rare_pairs(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string")
    counted = phrases.count_phrases(docs, min_count=4)[0].collect()
    assert sorted(counted) == sorted(phrases.count_phrases(docs, min_count=4, places=1 << 22)[0].collect())
    monkeypatch.setattr(phrases, "_frequent_places", lambda *_: np.full(phrases.PLACES[0] // 8, 255, np.uint8))
    assert sorted(counted) == sorted(phrases.count_phrases(docs, min_count=4)[0].collect())


def test_fixed_passages_are_whole(spark):
    texts = ["start one two three four five six seven eight end"] * 3 + ["one two three four five nine ten"] * 2
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    paths = phrases.fixed_passages(phrases.count_phrases(docs, min_count=2)[0]).collect()
    places = {r["phrase"]: (r["head"], r["place"], r["path_words"]) for r in paths}
    assert places["five six seven eight"] == ("three four five six", 2, 7)
    assert places["two three four five"] == ("one two three four", 1, 5)
    assert places["four five nine ten"] == ("three four five nine", 1, 5)


def test_phrases_of_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
