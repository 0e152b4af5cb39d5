"""Jobs over the corpus tables: each takes the session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm import decontamination, imatch, language_id, line_dedup, lm_scoring, main_text, packing, phrases, simhash_dedup, toxicity, url_filter, warc
from ridelake.llm.storage import broadcast_if_small, new_folder, stored
from ridelake.session import read_table

TOKENIZER = "word_bpe_49k.json"
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return language_id.with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    clean = line_dedup.drop_frequent_lines(docs)
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document is like those labelled good than like the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    models = lm_scoring.fit(docs.join(broadcast_if_small(stored(good, "good")), "doc_id", "left"), F.col("good"))
    return lm_scoring.with_scores(docs, models).drop("text")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel | None:
    """A model learned from the labels of two of three folds."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.fit(docs, labels.where(fold_of(F.col("doc_id"), 3) != 1))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    held_out = F.coalesce(fold_of(F.col("doc_id"), 3) == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return toxicity.with_toxicity(docs, toxicity_model(spark, data_dir)).drop("text")


def with_next(docs: DataFrame, columns: list[str], rows: int = 8192) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``doc_id``; the last row takes the first one's.

    Ids are unique, so a stretch of ``rows`` ids holds no more rows than that. Each stretch
    is ordered on its own. Its last row needs the first of the next stretch, which
    therefore goes to both.
    """
    own = F.floor(F.col("doc_id") / rows)
    tops = docs.groupBy(own.alias("own")).agg(F.max("doc_id").alias("top"))
    order = Window.orderBy("own")
    guests = tops.select("top", F.coalesce(F.lead("own").over(order), F.min("own").over(Window.partitionBy())).alias("guest_of"))
    guests = broadcast_if_small(stored(guests, "stretches"))
    both = (docs.join(guests, F.col("doc_id") == F.col("top"), "left")
            .withColumn("_in", F.explode(F.array_compact(F.array(F.struct(F.lit(False).alias("guest"), own.alias("stretch")), F.when(F.col("guest_of").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("guest_of").alias("stretch")))))))
            .select(*docs.columns, "_in.*"))
    down = Window.partitionBy("stretch").orderBy("guest", F.desc("doc_id"))
    return both.select(*docs.columns, "guest", *[F.lead(c).over(down).alias(f"next_{c}") for c in columns]).where(~F.col("guest")).drop("guest")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near it is to an edited copy and to the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = imatch.fit(docs)
    pairs = with_next(docs.withColumn("fingerprint", imatch.fingerprints(docs, lexicon, F.col("text"))), ["text", "fingerprint"])
    size, cut = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    edited = pairs.select("doc_id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
                          F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut)).alias("edited"))
    return (edited.withColumn("edited_fingerprint", imatch.fingerprints(docs, lexicon, F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    imatch.near(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), imatch.near(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and list what each capture holds."""
    folder = new_folder(spark, "warc")
    warc.write_captures(read_table(spark, data_dir, "pages"), folder, key="page_id", url="url", payload="html")
    captures = warc.assemble_transactions(warc.read_records(spark, folder, with_content=False))
    page = F.col("metadata")[0]["fields"]["capture-key"].cast("long")
    found = captures.select(page.alias("page_id"), "capture_id", F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest"),
                            F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("original"))
    found = stored(found, "captures")
    again = found.where("original IS NOT NULL")
    named = found.where("record_type = 'response'").select(F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"))
    named = broadcast_if_small(stored(named.join(again.select("original").distinct(), "original"), "originals"))
    all_pages = found.where("original IS NULL").withColumn("refers_to", F.lit(None).cast("long")).unionByName(again.join(named, "original", "left"))
    return all_pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
