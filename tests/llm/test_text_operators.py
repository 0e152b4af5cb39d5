"""Language, quality, toxicity and fingerprints: learned results on held-out rows, and odd texts."""

import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import imatch, language_id, line_dedup, lm_scoring, queries, toxicity
from ridelake.llm.reference_sql import LINE_DEDUP_SQL
from ridelake.llm.textcodes import word_hashes

ODD_TEXTS = [None, "", " ", "\n\n", "123 !?", "a", "ü" * 5000, "x y " * 3000]


def odd_docs(spark, extra="source string"):
    """Rows with texts made up for the test: empty, long, repeated; and a clashing column name."""
    rows = [(i if i else None, t, None) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}")


def test_word_hashes_depend_on_the_word_alone():
    whole = word_hashes("The cat, the CAT; élan")
    assert len(whole) == 5 and whole[0] == whole[2] and whole[1] == whole[3] and len(set(whole.tolist())) == 3
    assert word_hashes("a " * 700_000 + "cat")[-1] == word_hashes("cat")[0]
    assert len(word_hashes("z" * 2_500_000)) == 3 and not len(word_hashes(None))


def test_languages_of_held_out_documents(spark, sf_mid):
    found = queries.identify_languages(spark, sf_mid).where("held_out")
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "lang", "text")
    right = found.join(docs, "doc_id").where(F.length("text") > 40).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    train = spark.createDataFrame([("the house is on the hill", "en"), ("das haus steht auf dem berg", "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = language_id.fit(train)
    rows = language_id.with_language(odd_docs(spark, "score string"), model).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    for r in rows:
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] in ("en", "de")) == letters and 0 <= r["score"] <= 1
    assert language_id.fit(train.where("false")) is None
    assert {r["lang_pred"] for r in language_id.with_language(odd_docs(spark), None).collect()} == {"und"}


def test_line_dedup_equals_sql(spark, sf_mid):
    duck = duckdb.connect()
    path = os.path.join(sf_mid, "documents.parquet")
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}{'/*.parquet' if os.path.isdir(path) else ''}'")
    assert {tuple(r) for r in queries.dedup_lines(spark, sf_mid).collect()} == set(duck.execute(LINE_DEDUP_SQL).fetchall())


def test_line_dedup_of_odd_rows(spark):
    rows = [(None, " Same Line \nown %d" % i) for i in range(4)] + [(1, None), (1, ""), (2, "\t\x0bsame line\r\n\nSAME LINE\nÄ")]
    given = spark.createDataFrame(rows, "n_lines int, text string").withColumns({c: F.lit(1) for c in ("_text", "text_id", "row", "drop", "kept", "a.b")})
    clean = line_dedup.drop_frequent_lines(given, min_documents=5).collect()
    assert sorted((r["text"], r["n_lines"], r["n_dropped"]) for r in clean) == sorted([(f"own {i}", 2, 1) for i in range(4)] + [("", 1, 0), ("", 1, 0), ("\nÄ", 4, 2)])
    assert line_dedup.drop_frequent_lines(spark.createDataFrame([], "text string")).count() == 0


def test_scores_tell_the_target_from_the_rest(spark):
    rng = np.random.default_rng(1)
    words = {kind: [f"{kind}{a}{b}" for a in "abcdef" for b in "ghijkl"] for kind in ("good", "other")}
    rows = [(i, " ".join(rng.choice(words["good" if i % 4 == 0 else "other"], 60)), i % 4 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    models = lm_scoring.fit(docs, F.col("good") & (F.col("doc_id") < 100))
    scored = lm_scoring.with_scores(docs.where("doc_id >= 100"), models).collect()
    assert max(r["score"] for r in scored if r["good"]) < min(r["score"] for r in scored if not r["good"])
    odd = lm_scoring.with_scores(odd_docs(spark, "score string"), models).collect()
    assert all((r["n_tokens"] == 0) == (r["score"] == 0) for r in odd if not r["n_tokens"]) and len(odd) == 2 * len(ODD_TEXTS)


def test_losses_equal_exact_counts(spark):
    """Against counts of words and pairs kept by name, with more pairs than tasks hold at once."""
    rng = np.random.default_rng(7)
    texts = [[f"{'abcdefghij'[a]}{'klmnopqrst'[b]}{'uvwxyz'[c]}" for a, b, c in rng.integers(0, (10, 10, 6), (rng.integers(0, 400), 3))] for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t), i % 3 == 0) for i, t in enumerate(texts)], "doc_id long, text string, good boolean")
    counts = []
    for chosen in (texts[::3], texts):
        words, pairs = Counter(w for t in chosen for w in t), Counter(p for t in chosen for p in zip([None, *t], t))
        words[None] = sum(1 for t in chosen if t)
        counts.append((words, pairs, sum(map(len, chosen))))
    total, vocabulary = counts[0][2], len(counts[1][0]) - 1
    got = lm_scoring.with_scores(docs, lm_scoring.fit(docs, F.col("good"), chunk=5000), chunk=3000).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r["doc_id"]]
        for (words, pairs, n), loss in zip(counts, (r["target_loss"], r["background_loss"])):
            scale = total / n
            chance = [(pairs[b, w] * scale + 4 * (words[w] * scale + 0.1) / (total + 0.1 * (vocabulary + 1))) / (words[b] * scale + 4) for b, w in zip([None, *text], text)]
            assert r["n_tokens"] == len(text) and loss == pytest.approx(-np.log(chance).mean() if text else 0, abs=1e-9)


def test_subsequence_kernel_by_hand():
    """Against a plain loop over all triples of letters within five places."""
    def features(word):
        codes, out = [0, *word, 0], {}
        for i in range(len(codes)):
            for k in range(i + 2, min(i + 5, len(codes))):
                for j in range(i + 1, k):
                    key = codes[i] << 12 | codes[j] << 6 | codes[k]
                    out[key] = out.get(key, 0) + 0.6 ** (k - i - 2)
        norm = sum(0.6 ** (2 * (k - i - 2)) for i in range(len(codes)) for k in range(i + 2, min(i + 5, len(codes))) for j in range(i + 1, k))
        return out, norm ** 0.5
    words = [bytes([1, 2, 3, 4]), bytes([1, 2, 9, 3, 4]), bytes([7, 7, 7, 7, 7]), bytes([5])]
    got = toxicity.Subsequences.of(np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8))
    for z in words[:3]:
        zf, zn = features(z)
        want = [sum(v * zf.get(k, 0) for k, v in f.items()) / (n or 1) / zn for f, n in map(features, words)]
        assert np.allclose(got.dot(toxicity.feature_table(z)), want, atol=1e-5)


def test_toxicity_of_held_out_and_disguised_insults(spark):
    """Mild insults stand for toxic words in texts made up for the test."""
    rng = np.random.default_rng(2)
    plain = ["".join(rng.choice(list("aeionrstlhm"), rng.integers(2, 9))) for _ in range(400)]
    rows = []
    for i in range(900):
        words = list(rng.choice(plain, 40))
        if i % 3 == 0:
            words[rng.integers(40)] = ["nitwit", "dumbbell", "blockhead"][i % 9 // 3]
        rows.append((i, " ".join(words[:20]) + ". " + " ".join(words[20:]), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    wrong = toxicity.with_toxicity(docs.where("doc_id >= 600"), model).where("toxic <> predicted").count()
    assert wrong <= 3
    probability = lambda t: float(model.probability(np.array(model.margin(t))))
    assert min(map(probability, ["such a n i t w i t", "you block.head!", "a dumbxbell"])) > 0.7 > max(map(probability, ["", None, "rain on the moor"]))
    assert toxicity.with_toxicity(odd_docs(spark, "score string"), model).where("score between 0 and 1").count() == 2 * len(ODD_TEXTS)
    assert toxicity.fit(docs.drop("toxic"), docs.where("toxic = 0").select("doc_id", "toxic")) is None


def test_fingerprints_follow_likeness(spark, sf_mid):
    rows = queries.fingerprint_documents(spark, sf_mid).collect()
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).collect()}
    order = sorted(docs, reverse=True)
    import hashlib
    after = dict(zip(order, order[1:] + order[:1]))
    prints = {}
    for r in rows:
        text, other = docs[r["doc_id"]], docs[after[r["doc_id"]]]
        cut = len(text) // 3
        assert hashlib.sha256((text[:len(text) - cut] + other[:cut]).encode()).hexdigest() == r["edited_sha256"] and r["n_chars"] == len(text)
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
    assert len(rows) == len(docs) and np.median([r["near_edited"] for r in rows]) > 0.3
    assert np.mean([r["near_edited"] > r["near_next"] for r in rows]) > 0.95 and np.median([r["near_next"] for r in rows]) < 0.02


def test_rows_find_their_next_across_stretches(spark):
    docs = spark.createDataFrame([(i * i, str(i)) for i in range(40)], "doc_id long, text string")
    got = {r["doc_id"]: r["next_text"] for r in queries.with_next(docs, ["text"], rows=50).collect()}
    assert got == {i * i: str((i - 1) % 40) for i in range(40)}


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_fingerprint_of_odd_texts(text):
    lexicon = imatch.Lexicon(np.ones(imatch.PLACES, bool))
    mark = lexicon.fingerprint(text)
    assert mark == lexicon.fingerprint(text) and imatch.likeness(mark, mark) == 1.0
