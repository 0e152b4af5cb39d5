"""Generic cleaning of export files of any layout.

Order of steps: header names normalised; blank cells to null; free text
normalised (quotes, white space, case, ASCII); datetime-named columns parsed;
money and yes/no columns detected per file; files stacked by column name;
duplicate records removed; impossible negatives nulled; numbers winsorized;
time features and trip duration derived; missing values imputed; whole-number
columns narrowed to integers.

A Spark column has one type, so a column becomes a number (or boolean) only
when every file holding values in it was detected as money (or yes/no);
otherwise it stays text. The wide table is built with one ``pivot`` over the
long cells, keyed by file and line, so no key can be hot.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.text import blank_to_null, normalize_text
from ridelake.operators import inference, profiling
from ridelake.operators.joins import small_side
from ridelake.plans.exports import export_lines
from ridelake.sources import exports

log = logging.getLogger(__name__)

# Datetime cells after text normalisation are lowercase ('t' separator).
_LOWER_TS = inference.TIMESTAMP_PATTERN.replace("[ T]", "[ Tt]")


def _parse_ts_any_case(c):
    p = _LOWER_TS
    g = [F.regexp_extract(c, p, i) for i in range(1, 7)]
    part = [x.cast("int") for x in g[:3]] + [F.when(x == "", F.lit(0)).otherwise(x.cast("int")) for x in g[3:]]
    return F.when(c.rlike(p), F.try_make_timestamp_ntz(*part))


# A column is a number only if every cell is money or a plain number, so that no text is lost.
PLAIN_NUMBER = r"^[+-]?[0-9]+([.][0-9]+)?$"


def typed_cells(lines: DataFrame) -> DataFrame:
    """Long cells with normalised names, cleaned text and per-file types."""
    cells = exports.long_cells(exports.export_rows(lines))
    cells = cells.withColumn("column", inference.normalized_name(F.col("column_name")))
    cells = cells.withColumn("value", normalize_text(blank_to_null(F.col("value"))))
    cells = cells.withColumn("value", F.when(F.col("value") != "", F.col("value"))).persist()
    money = small_side(inference.money_columns(cells.select("file_path", "line_no", "column_name", "value"), sample=None, share=-1))
    boolean = small_side(inference.boolean_columns(cells).withColumn("__bool", F.lit(True)))
    cells = (cells.join(money, ["file_path", "column_name"], "left")
                  .join(boolean, ["file_path", "column_name"], "left"))
    lowered = F.col("value")
    return cells.select(
        "file_path", "line_no", "column", "value",
        F.when(~F.col("value").isin(inference.NULL_WORDS), F.col("value").rlike(inference.MONEY_PATTERN) | F.col("value").rlike(PLAIN_NUMBER)).alias("is_money"), F.coalesce("__bool", F.lit(False)).alias("is_bool"),
        inference.money_amount(F.col("value"), F.coalesce("decimal_comma", F.lit(False))).alias("num"),
        F.when(lowered.isin(inference.TRUE_WORDS), True).when(lowered.isin(inference.FALSE_WORDS), False).alias("flag"),
        _parse_ts_any_case(F.col("value")).alias("ts"),
        inference.parse_clock(F.col("value")).alias("clock"))


def column_kinds(cells: DataFrame) -> dict[str, str]:
    """One kind per column: time, timestamp, number, boolean or text."""
    per = cells.where(F.col("value").isNotNull()).groupBy("column").agg(
        F.bool_and("is_money").alias("money"), F.bool_and("is_bool").alias("bool"))
    names = cells.select("column").distinct().join(per, "column", "left").collect()
    kinds = {}
    for r in names:
        c = r["column"]
        if c == "time":
            kinds[c] = "time"
        elif any(p in c for p in inference.DATETIME_NAME_PARTS):
            kinds[c] = "timestamp"
        elif r["money"]:
            kinds[c] = "number"
        elif r["bool"]:
            kinds[c] = "boolean"
        else:
            kinds[c] = "text"
    return kinds


# The column names of a row's own file.
LAYOUT = "__layout"


def wide_table(cells: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """One row per data line with one typed column per name.

    Each line gathers its own cells (as many as its file has columns, so the
    list is bounded) and every output column picks its typed value from
    them: one small aggregate per line instead of a pivot with an aggregate
    per column and type.
    """
    value = {"time": "clock", "timestamp": "ts", "number": "num", "boolean": "flag", "text": "value"}
    rows = cells.groupBy("file_path", "line_no").agg(
        F.collect_list(F.struct("column", "value", "num", "flag", "ts", "clock")).alias("cells"))

    def pick(name: str):
        hit = F.get(F.filter("cells", lambda x: x["column"] == F.lit(name)), 0)
        return hit[value[kinds[name]]].alias(name)

    names = F.transform("cells", lambda x: x["column"]).alias(LAYOUT)
    return rows.select("file_path", "line_no", names, *[pick(n) for n in sorted(kinds)])


def auto_clean_table(lines: DataFrame, exclude: tuple = ()) -> DataFrame:
    cells = typed_cells(lines).persist()
    kinds = column_kinds(cells)
    wide = wide_table(cells, kinds)
    data_cols = [c for c in wide.columns if c not in ("file_path", "line_no", LAYOUT)]
    # Several statistics read the deduplicated table: materialise it once.
    deduped = wide.dropDuplicates(data_cols).persist()
    numbers = [c for c, k in kinds.items() if k == "number" and c not in exclude]
    out = deduped.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in numbers
                               if c in inference.NON_NEGATIVE_COLUMNS})
    out = profiling.winsorize(out, numbers).persist()
    sources = [c for c in inference.TIMESTAMP_SOURCES if kinds.get(c) == "timestamp"]
    if sources:
        # Each file gives its own first source, and its own clock time if it has one.
        src = F.coalesce(*[F.when(F.get(F.array_intersect(F.array(*map(F.lit, sources)), F.col(LAYOUT)), F.lit(0)) == c, F.col(c)) for c in sources])
        ts = F.make_timestamp_ntz(F.year(src), F.month(src), F.dayofmonth(src), F.hour(src), F.lit(0), F.lit(0))
        out = out.withColumn("ts", ts).withColumns({
            "hour": F.hour("ts"), "dow": F.weekday("ts"), "is_we": (F.weekday("ts") >= 5).cast("int"),
            "month": F.month("ts")})
        if "time" in kinds:
            out = out.withColumn("hour", F.when(F.array_contains(LAYOUT, "time"), F.substring("time", 1, 2).cast("int")).otherwise(F.col("hour")))
        if kinds.get(inference.DROPOFF_COLUMN) == "timestamp":
            dur = F.timestamp_diff("SECOND", src, F.col(inference.DROPOFF_COLUMN)).cast("double") / 60.0
            out = out.withColumn("duration_min", F.when(dur >= 0, dur))
    out = out.drop(LAYOUT)
    numeric = numbers + [c for c in ("hour", "dow", "is_we", "month", "duration_min") if c in out.columns]
    texts = [c for c, k in kinds.items() if k in ("text", "time") and c not in exclude]
    bools = [c for c, k in kinds.items() if k == "boolean" and c not in exclude]
    out = profiling.impute_missing(out, numeric, texts, bools)
    return profiling.narrow_integers(out, numeric)


def auto_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export file cleaned generically into one typed table."""
    lines = export_lines(spark, data_dir)
    if lines.isEmpty():
        raise FileNotFoundError(f"no CSV export file found in {data_dir}")
    return auto_clean_table(lines)
