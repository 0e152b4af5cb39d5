"""Web archives (WARC files): writing captures, reading records, assembling transactions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import broadcast_if_small, stored

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 30_000
_END = "\r\n"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
          "payload_bytes long, payload_digest string, content binary, fields map<string,string>")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32: 5 hex digits give 4 characters."""
    digest = F.sha1(payload)
    groups = [F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int") for k in range(8)]
    return F.concat(*[F.substr(F.lit(BASE32), F.shiftright(g, 5 * (3 - k)).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for g in groups for k in range(4)])


def _record_id(key: Column, kind: str) -> Column:
    """The same id whenever a record is written again."""
    digest = F.md5(F.concat(F.lit(kind + ":"), F.coalesce(key.cast("string"), F.lit(""))))
    cuts = [F.substring(digest, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(kind: str | Column, headers: dict[str, Column], block: Column) -> Column:
    """Headers, empty line and block; null headers are left out. The writer adds what ends a record."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind)]
    lines += [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " ")) for name, value in headers.items()]
    return F.concat(F.concat_ws(_END, *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block))), F.lit(2 * _END), block)


def write_captures(pages: DataFrame, path: str, key: str, url: str, payload: str, min_revisit_bytes: int = 0) -> None:
    """Write a request, a response or revisit, and a metadata record for each row into ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest key is a response and the others are revisits, which
    refer to it and hold no payload. A null payload is empty. Keys must be unique;
    the metadata record carries them as ``capture-key``. Only the first keys of
    repeated payloads are looked up, so payloads themselves aren't gathered by digest.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), body.alias("body"), base32_sha1(body).alias("digest"))
    first = rows.where(F.octet_length("body") >= min_revisit_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    first = broadcast_if_small(stored(first.where("n > 1").drop("n"), "repeated"))
    rows = rows.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("first") != F.col("key"), F.lit(False)))
    main = _record_id(F.col("key"), "capture")
    common = {"WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.octet_length("body"), F.lit(2 * _END))
    asked = _record("request", {"WARC-Record-ID": _record_id(F.col("key"), "request"), "WARC-Concurrent-To": main, **common,
                                "Content-Type": F.lit("application/http; msgtype=request")}, F.lit(f"GET / HTTP/1.1{2 * _END}"))
    got = _record(F.when(F.col("again"), "revisit").otherwise("response"), {
        "WARC-Record-ID": main, **common, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(F.col("again"), _record_id(F.col("first"), "capture")),
        "WARC-Profile": F.when(F.col("again"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "Content-Type": F.lit("application/http; msgtype=response")}, F.concat(http, F.when(F.col("again"), "").otherwise(F.col("body"))))
    noted = _record("metadata", {"WARC-Record-ID": _record_id(F.col("key"), "metadata"), "WARC-Concurrent-To": main, **common,
                                 "Content-Type": F.lit("application/warc-fields")}, F.concat(F.lit("capture-key: "), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(_END)))
    (rows.select(F.explode(F.array(asked, got, noted)).alias("value")).write.option("lineSep", 2 * _END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path))


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    out = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def parse_records(archive: bytes, with_content: bool = True) -> Iterator[dict]:
    """The records of one archive, compressed or not, one in memory at a time."""
    raw = io.BytesIO(archive)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if archive[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(iter(stream.readline, b""))
        block = stream.read(int(head.get("content-length", 0)))
        kind, size, digest, fields, content = head.get("warc-type"), None, head.get("warc-payload-digest", "").removeprefix("sha1:") or None, {}, block
        if "application/http" in head.get("content-type", ""):
            top, _, content = block.partition(b"\r\n\r\n")
            fields = _headers(iter(top.split(b"\r\n")[1:]))
        elif head.get("content-type") == "application/warc-fields":
            fields = _headers(iter(block.splitlines()))
        if kind == "revisit":  # its payload is that of the record it refers to
            size = int(fields["content-length"]) if "content-length" in fields else None
        elif kind in ("response", "resource"):
            size, digest = len(content), base64.b32encode(hashlib.sha1(content).digest()).decode()
        yield {"record_id": head.get("warc-record-id"), "type": kind, "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
               "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"), "payload_bytes": size, "payload_digest": digest,
               "content": content if with_content else None, "fields": fields}


def read_records(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``; a file is read by one task.

    The digest and size of a response are taken from its payload, those of a
    revisit from its headers.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                held, size = [], 0
                for record in parse_records(archive, with_content):
                    held.append(record)
                    size += len(record["content"] or b"")
                    if len(held) == 10_000 or size > 1 << 24:
                        yield frame(held)
                        held, size = [], 0
                yield frame(held)

    def frame(rows: list[dict]) -> pd.DataFrame:
        names = [x.split()[0] for x in RECORD.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``request`` and ``metadata`` (a list).

    Requests and metadata belong to the response or revisit with which they
    are concurrent, whichever of the two names the other. A capture without them has
    a null request and no metadata; records that name no capture are left out.
    If a capture has several requests, the one with the smallest id stays.
    """
    main = records.where(F.col("type").isin("response", "revisit", "resource"))
    side = records.where(F.col("type").isin("request", "metadata"))
    names = side.select("record_id", F.col("concurrent_to").alias("capture_id")).union(main.select("concurrent_to", "record_id")).dropna().distinct()
    whole = F.struct(*records.columns)
    request = F.min_by(F.when(F.col("type") == "request", whole), F.when(F.col("type") == "request", F.col("record_id")))
    around = (side.join(names, "record_id").groupBy("capture_id")
              .agg(request.alias("request"), F.collect_list(F.when(F.col("type") == "metadata", whole)).alias("metadata")))
    return (main.select(F.col("record_id").alias("capture_id"), whole.alias("response")).join(around, "capture_id", "left")
            .withColumn("metadata", F.coalesce("metadata", F.array())))
