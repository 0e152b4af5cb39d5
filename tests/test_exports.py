import csv
import io

import duckdb
import pytest

from ridelake.plans import exports as jobs
from ridelake.session import table_path


def brute_force_cells(data_dir):
    """Decode every file with Python and parse it with the csv module."""
    con = duckdb.connect()
    df = con.execute(f"SELECT file_path, line_no, line FROM read_parquet('{table_path(data_dir, 'export_lines')}') "
                     "ORDER BY file_path, line_no").fetchdf()
    cells, encodings = {}, {}
    for path, g in df.groupby("file_path"):
        raw = b"\n".join(bytes(x) for x in g["line"])
        try:
            text = raw.decode("utf-8")
            encodings[path] = "utf-8"
            if text.startswith("﻿"):
                text = text[1:]
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
            encodings[path] = "latin-1"
        lines = text.split("\n")
        header = next(csv.reader(io.StringIO(lines[0].rstrip("\r"))))
        for line_no, line in zip(g["line_no"].iloc[1:], lines[1:]):
            fields = next(csv.reader(io.StringIO(line.rstrip("\r"))), [])
            for i, name in enumerate(header):
                v = fields[i] if i < len(fields) else None
                cells[(path, int(line_no), name)] = v if v != "" else None
    return cells, encodings


@pytest.fixture(scope="module")
def truth(data_root):
    return brute_force_cells(f"{data_root}/sf0.001")


def test_read_export_folder_matches_csv_module(spark, sf_small, truth):
    cells, _ = truth
    got = {(r.file_path, r.line_no, r.column_name): r.value for r in jobs.read_export_folder(spark, sf_small).collect()}
    assert got == cells


def test_encodings_and_headers(spark, sf_small, truth):
    _, encodings = truth
    got = {r.file_path: (r.encoding, r.header) for r in jobs.csv_encoding_fallback(spark, sf_small).collect()}
    assert {k: v[0] for k, v in got.items()} == encodings
    assert all(not h.startswith("﻿") and not h.endswith("\r") for _, h in got.values())
    assert "latin-1" in {e for e, _ in got.values()}


def test_ingest_counts(spark, sf_small, truth):
    cells, _ = truth
    rows = {r.file_path: (r.n_rows, r.n_cols) for r in jobs.ingest_counts(spark, sf_small).collect()}
    per_file_lines = {}
    for (path, line, _name) in cells:
        per_file_lines.setdefault(path, set()).add(line)
    for path, lines in per_file_lines.items():
        assert rows[path][0] == len(lines)
    assert rows[None][0] == sum(len(v) for v in per_file_lines.values())
    assert rows[None][1] == len({name for (_, _, name) in cells})


def test_csv_scan_reads_one_folder_only(spark, sf_small):
    got = jobs.csv_scan(spark, sf_small).select("file_path").distinct().collect()
    folders = {r.file_path.rsplit("/", 1)[0] for r in got}
    assert len(folders) == 1
    with pytest.raises(FileNotFoundError):
        jobs.csv_scan(spark, sf_small, folder="no/such/folder")


def cells_df(spark, rows):
    return spark.createDataFrame([("f.csv", i + 2, "c", v) for i, v in enumerate(rows)],
                                 "file_path string, line_no bigint, column_name string, value string")


def test_duration_and_negative_values(spark, sf_small):
    rows = jobs.trip_duration(spark, sf_small).collect()
    assert rows and all(r.duration_min is None or r.duration_min >= 0 for r in rows)
    neg = jobs.null_negatives(spark, sf_small).collect()
    assert neg and all(r.value is None or r.value >= 0 for r in neg)


def test_time_features_follow_source(spark, sf_small):
    rows = jobs.auto_time_features(spark, sf_small).collect()
    for r in rows:
        if r.ts is not None:
            assert r.ts.minute == 0 and r.ts.second == 0 and 0 <= r.dow <= 6 and r.is_we == (1 if r.dow >= 5 else 0)


def test_auto_clean_types_and_dedups(spark, sf_small):
    from ridelake.plans import auto_clean
    out = auto_clean.auto_clean(spark, sf_small)
    types = dict(out.dtypes)
    assert types["fare_amount"] in ("double", "bigint") and types["shared_ride"] == "boolean"
    assert types["pickup_datetime"] == "timestamp_ntz" and "duration_min" in types
    data = [c for c in out.columns if c not in ("file_path", "line_no")]
    assert out.count() == out.dropDuplicates(data).count()
    assert out.where("shared_ride IS NULL").count() == 0
    assert out.where("fare_amount < 0").count() == 0


def export_lines(spark, files):
    """Export lines made up for the test, from whole files by path."""
    return spark.createDataFrame([(path, k, line.encode()) for path, text in files.items() for k, line in enumerate(text.split("\n"), 1)],
                                 "file_path string, line_no bigint, line binary")


def test_very_long_quoted_cells(spark):
    from pyspark.sql import functions as F
    from ridelake.sources.exports import FIELD_PATTERN
    long, doubled = "x" * 1_000_000, '""' * 50_000
    row = spark.createDataFrame([(f',"{long}",b,"{doubled}"',)], "line string")
    assert [len(x) for x in row.select(F.regexp_extract_all("line", F.lit(FIELD_PATTERN), F.lit(1))).first()[0]] == [1_000_002, 1, 100_002]


def test_auto_clean_of_two_layouts(spark):
    from ridelake.plans.auto_clean import auto_clean_table
    notes = "\n".join(f"{k},2024-05-01 0{k % 10}:00:00,{k}.5,{k}" for k in range(120))
    lines = export_lines(spark, {"a.csv": "Note,Pickup Datetime,Weight,Code\n" + notes + "\nlate,2024-05-02 09:30:00,7,1", "b.csv": "Date,Time\n2024-05-04,07:15:00\n2024-05-05,08:15:00"})
    out = auto_clean_table(lines)
    rows = out.collect()
    assert {r["hour"] for r in rows if r["file_path"] == "a.csv"} == set(range(10)) and dict(out.dtypes)["weight"] == "double"
    assert {(str(r["ts"]), r["hour"]) for r in rows if r["file_path"] == "b.csv"} == {("2024-05-04 00:00:00", 7), ("2024-05-05 00:00:00", 8)}
    assert [r["note"] for r in rows if r["file_path"] == "a.csv" and str(r["ts"]).startswith("2024-05-02")] == ["late"]
