"""Duplicates, leaks, packing, archives and urls against plain versions of the same rules."""

import os
import zlib
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm import components, decontamination, packing, queries, simhash_dedup, url_filter, warc
from ridelake.llm.reference_sql import WARC_SQL


def roots(nodes, links):
    root = {n: n for n in nodes}
    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_random_links_and_a_long_chain(spark):
    rng = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in rng.integers(-60, 60, (50, 2))] + [(k, k + 1) for k in range(100, 160)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots({n for link in links for n in link}, links)
    assert all(want[n] == c for n, c in got.items()) and got.keys() >= {n for a, b in links if a != b for n in (a, b)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_any_shared_bytes_meet_in_the_index():
    for matches in range(1, 9):
        sets = [set(x) for x in simhash_dedup.index_positions(matches)]
        assert all(any(s <= set(held) for s in sets) for held in combinations(range(8), matches))


@pytest.mark.parametrize("block", [1000, 7])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    rng = np.random.default_rng(4)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", "one", "One", "a b c"]
    for _ in range(6):
        base = list(rng.choice(words, 300))
        for _ in range(12):
            copy = base.copy()
            copy[rng.integers(300)] = "new"
            texts.append(" ".join(copy))
    texts += texts[:9]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: simhash_dedup.fingerprint(t) for i, t in rows}
    want = roots(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4])
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows + [(None, "one")], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in kept} == set(want.values()) | {None}


def test_packing_is_exact_and_tight(spark, sf_mid):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = [r["text"] for r in spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).limit(150).collect()]
    # Made-up texts that try the splitting of words.
    texts += [None, "", "It's we'll THEY'RE", "a\x1cb\u2028c\u3000d", "<|endoftext|> x<|startoftext|>y", "e\u0301te\u0301 ŒUVRE İstanbul ΣΑΣ ß", "1234 !?... a,b", "naïve, Größe! 'tis", "\u0301 x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(docs, path, with_ids=True).collect()
    whole, filled = {}, {}
    for r in rows:
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        whole.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(whole[i]) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2], text
    used = 0
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
        used += end
    assert used / (4096 * len(filled)) > 0.95


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(5)
    lengths = np.sort(rng.integers(1, 101, 500))[::-1]
    windows, want = [], []
    for length in lengths.tolist():
        fits = [w for w in windows if w[0] >= length]
        best = min(fits, key=lambda w: w[0])[0] if fits else 100
        if not fits:
            windows.append([100])
        next(w for w in windows if w[0] == best)[0] -= length
        want.append(100 - best)
    (_, offset), = packing.best_fit(iter([lengths]), 100)
    assert offset.tolist() == want


def test_archives_round_trip(spark, sf_mid, tmp_path):
    duck = duckdb.connect()
    path = os.path.join(sf_mid, "pages.parquet")
    duck.execute(f"CREATE VIEW pages AS SELECT * FROM '{path}{'/*.parquet' if os.path.isdir(path) else ''}'")
    got = queries.archive_pages(spark, sf_mid).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    assert {tuple(r) for r in got} == set(duck.execute(WARC_SQL).fetchall())
    # Payloads made up to look like parts of an archive.
    rows = [(1, "http://a/", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (2, None, None), (3, "http://b/\r\nX: y", ""), (4, "", "é\n"), (5, "u", "é\n"), (6, "u", "é\n")]
    folder = str(tmp_path / "archive")
    warc.write_captures(spark.createDataFrame(rows, "id long, url string, body string"), folder, "id", "url", "body", min_revisit_bytes=1)
    found = {r["metadata"][0]["fields"]["capture-key"]: r for r in warc.assemble_transactions(warc.read_records(spark, folder)).collect()}
    for key, _, body in rows[:4]:
        record = found[str(key)]["response"]
        assert (record["type"], bytes(record["content"]).decode()) == ("response", body or "") and found[str(key)]["request"]["type"] == "request"
    assert found["5"]["response"]["refers_to"] == found["6"]["response"]["refers_to"] == found["4"]["capture_id"]
    assert found["5"]["response"]["payload_digest"] == found["4"]["response"]["payload_digest"]


def test_url_rules_and_parts(spark):
    urls = {"https://A.Example.org/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://x.com/de/#a": ("x.com", "/de/", "com/de/", "block"), "http://x.com?/fr/": ("x.com", "", None, None),
            "x.com/fr/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None), "a://b.org": ("b.org", "", None, None)}
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(u, "x") for u in urls] * 2, "url string, rule string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path, rule, verdict = urls[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in ("allow", "block")


def test_reputation_shrinks_towards_the_domain(spark):
    rows = [("a.bad.com", True)] * 40 + [("b.bad.com", True)] * 30 + [("c.bad.com", None)] + [("a.good.com", False)] * 50 + [("b.good.com", True)] + [("new.net", None)]
    got = {r["host"]: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert len(got) == 6 and got["a.bad.com"]["bad_share"] > 0.9 and got["c.bad.com"]["bad_share"] > 0.8
    assert got["b.good.com"]["bad_share"] < 0.9 and got["a.good.com"]["bad_share"] < 0.1 < got["new.net"]["bad_share"] < 0.9


def test_leaks_equal_a_search_over_all_windows(spark):
    rng = np.random.default_rng(6)
    words = [f"v{k}" for k in range(400)]
    items = [(k, " ".join(rng.choice(words, n))) for k, n in enumerate([12, 30, 45, 60, 4])] + [(9, None), (0, "x")]
    docs = [(None, None, 0), (1, "", 0), (2, items[4][1], 0)]
    for i in range(3, 60):
        text = list(rng.choice(words, 80))
        if i % 3 == 0:
            passage = items[i % 4][1].upper().split(" ")
            if i % 2 and len(passage) > 40:
                passage[20] = "changed"
            text[i:i] = passage
        docs.append((i, ", ".join(text), 0))
    docs.append(docs[-1])
    got = decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string, similarity int"), spark.createDataFrame(items, "item_id long, text string"))
    shingles = lambda ws: {tuple(ws[k:k + 5]) for k in range(len(ws) - 4)}
    want = set()
    for doc, text, _ in docs:
        found = (text or "").lower().replace(",", "").split()
        for item, passage in items:
            own = (passage or "").lower().split()
            if len(own) >= 5 and any(len(shingles(found[k:k + len(own)]) & shingles(own)) >= 0.8 * len(shingles(found[k:k + len(own)]) | shingles(own)) for k in range(max(1, len(found) - 4))):
                want.add((doc, item))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want and len(want) > 15
    assert decontamination.drop_contaminated(spark.createDataFrame(docs, "doc_id long, text string, similarity int"), spark.createDataFrame(items, "item_id long, text string")).count() == len(docs) - len([d for d in docs if d[0] in {w[0] for w in want}])


def test_leaks_with_their_end_changed_as_far_as_allowed(spark):
    """Copies with one long changed stretch, at a similarity of 0.8 or just above; the words are made up."""
    rng = np.random.default_rng(8)
    items, docs = [], []
    for k in range(600):
        words = [f"w{x}" for x in rng.integers(0, 10**9, (40, 58, 200)[k % 3])]
        changed = (len(words) - 4) // 9
        items.append((k, " ".join(words)))
        docs.append((k, " ".join(words[:-changed] + [f"x{x}" for x in rng.integers(0, 10**9, changed)])))
    got = decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(k, k) for k in range(600)} and min(r["similarity"] for r in got) == 0.8


def test_leaks_use_no_python_in_tasks(spark, sf_small):
    plan = queries.find_benchmark_leaks(spark, sf_small)._jdf.queryExecution().toString() + queries.filter_urls(spark, sf_small)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
