"""Raw CSV export files stored line by line (``file_path, line_no, line``).

Files come in mixed layouts, encodings and line endings. Reading them:

1. One aggregate per file decides the encoding: UTF-8 when every line is
   valid UTF-8, else Latin-1 (a whole-file decision, never per line).
2. Lines are decoded, a leading byte-order mark and a trailing carriage
   return are dropped, and each line is split into CSV fields (quoted
   fields, doubled quotes) by a JVM regular expression.
3. Line 1 of each file is its header. The per-file header arrays (one small
   row per file, broadcast after a size check) are attached to the data
   lines, so a column lookup is an array index, not a join per cell.

The result is "wide" (one row per data line with parallel header and field
arrays) or "long" (one row per data line and header name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import small_side

# Each field follows a comma once the line is prefixed with one: a quoted
# field with doubled quotes inside, or a run of non-comma characters. The
# quantifiers never give back, so a long cell needs no stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
BOM = "﻿"


def file_encodings(lines: DataFrame) -> DataFrame:
    """(file_path, encoding): 'utf-8' when all the file's bytes are valid
    UTF-8, else 'latin-1'."""
    valid = F.is_valid_utf8(F.col("line").cast("string"))
    return lines.groupBy("file_path").agg(F.bool_and(valid).alias("__utf8")).select(
        "file_path", F.when(F.col("__utf8"), F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"))


def decoded_lines(lines: DataFrame) -> DataFrame:
    """(file_path, line_no, text, encoding) with the BOM and the trailing
    carriage return removed."""
    enc = small_side(file_encodings(lines))
    df = lines.join(enc, "file_path")
    text = F.when(F.col("encoding") == "utf-8", F.col("line").cast("string")) \
        .otherwise(F.decode(F.col("line"), "ISO-8859-1"))
    df = df.withColumn("text", text)
    bom = (F.col("line_no") == 1) & (F.col("encoding") == "utf-8") & F.col("text").startswith(BOM)
    df = df.withColumn("text", F.when(bom, F.expr("substring(text, 2)")).otherwise(F.col("text")))
    df = df.withColumn("text", F.regexp_replace("text", "\r$", ""))
    return df.select("file_path", "line_no", "text", "encoding")


def split_fields(text) -> Column:
    """CSV fields of a line: quotes around a field removed, doubled quotes
    inside it unescaped. Cells keep their exact text otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')
    ).otherwise(x))


def file_headers(decoded: DataFrame) -> DataFrame:
    """(file_path, encoding, header, names): line 1 and its fields."""
    first = decoded.where(F.col("line_no") == 1).dropDuplicates(["file_path"])
    return first.select("file_path", "encoding", F.col("text").alias("header"), split_fields("text").alias("names"))


def export_rows(lines: DataFrame) -> DataFrame:
    """Wide form: (file_path, line_no, names, fields) per data line."""
    decoded = decoded_lines(lines)
    headers = small_side(file_headers(decoded).select("file_path", "names"))
    data = decoded.where(F.col("line_no") > 1).select("file_path", "line_no", split_fields("text").alias("fields"))
    return data.join(headers, "file_path")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def long_cells(rows: DataFrame, names_col: str = "names") -> DataFrame:
    """Long form: (file_path, line_no, column_name, value), value null when
    the cell is empty or missing from a short line."""
    out = rows.select("file_path", "line_no", "fields", F.posexplode(names_col).alias("__i", "column_name"))
    return out.select("file_path", "line_no", "column_name",
                      empty_to_null(F.get(F.col("fields"), F.col("__i"))).alias("value"))


def folder_of(path) -> Column:
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
