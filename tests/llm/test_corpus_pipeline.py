"""The corpus pipeline stage by stage, on a small corpus made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COMMON = "All rights reserved by the makers of this test."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    dice = random.Random(11)
    words = ["".join(dice.choice("bcdfglmnprst") + dice.choice("aeiou") for _ in range(dice.randrange(1, 4))) for _ in range(900)]

    def prose(n):
        return " ".join(dice.choice(words) for _ in range(n))

    item = prose(40)
    # "grubsnak" stands for an insult; it is made up.
    docs = {k: prose(120) for k in range(60)} | {k: f"{prose(40)} grubsnak {prose(20)} grubsnak you grubsnak {prose(30)}" for k in range(60, 90)}
    docs |= {100 + k: f"{prose(90)}\n{COMMON}" for k in range(12)}
    docs |= {200: docs[3], 201: docs[3] + " end", 300: f"{prose(60)} {item} {prose(60)}", 400: None, 401: "", 402: ""}
    root = tmp_path_factory.mktemp("corpus")
    rows = [(k, text, "en", "made up", len(text or "")) for k, text in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, 1, int(60 <= k < 90)) for k in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_every_stage_takes_effect(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        left[name] = {r["doc_id"]: r for r in docs.collect()}
    clean = set(range(60)) | {100 + k for k in range(12)}
    assert clean | {200, 201, 300, 400, 401, 402} == set(left["toxicity"])
    lines = left["line dedup"]
    assert set(lines) == set(left["toxicity"]) and not any(COMMON in (r["text"] or "") for r in lines.values())
    assert all(r["n_chars"] == len(r["text"] or "") for r in lines.values())
    kept = set(left["near-duplicate removal"])
    assert clean <= kept and 200 not in kept and len(kept & {400, 401, 402}) == 1
    assert set(left["benchmark decontamination"]) == kept - {300}


def test_last_stage_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.columns[:7] == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    ends = pieces.groupBy("sequence_id").agg(F.max(F.col("offset") + F.col("length")).alias("end"), F.sum("length").alias("tokens"))
    assert ends.where("end <> tokens OR end > 4096").count() == 0 and pieces.where("doc_id BETWEEN 60 AND 89 OR doc_id = 300").count() == 0
