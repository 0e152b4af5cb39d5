"""Column profiling: quality report, quantiles, summaries, value counts,
null counts, winsorizing, median imputation and integer narrowing.

Every statistic over many columns is computed in one aggregate pass (or one
group-by over an unpivoted long form), never one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import cut_lineage

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _long_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for the given numeric columns, nulls dropped."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).cast("double").alias("value")) for c in columns]))
    return df.select(stacked.alias("kv")).select("kv.*").where(F.col("value").isNotNull())


def exact_quantiles(long: DataFrame, qs: Sequence[float], group: str = "column_name",
                    value: str = "value", num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles per group with ``percentile``'s definition (linear
    interpolation at position q·(n-1)), without holding a group in one task.

    Rows are counted per (group, value) with a map-side combine. The counts
    are range-partitioned on (group, value), so a group with many distinct
    values spans many tasks; each count learns its rank interval from a
    running sum inside its partition plus the totals of the earlier
    partitions of its group (a table of at most partitions × groups rows).
    Every count row then checks, by expression alone, whether one of the two
    ranks each quantile needs falls in its interval; only those rows (at
    most two per quantile and group) reach the final aggregate.

    Returns (group, n, vals) with ``vals[i]`` the ``qs[i]`` quantile.
    """
    spark = long.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    g, v = F.col(group), F.col(value)
    counts = long.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c")).persist()
    ranged = cut_lineage(counts.repartitionByRange(num_partitions, g.asc(), v.asc())
                               .withColumn("__pid", F.spark_partition_id()))
    counts.unpersist()
    totals = ranged.groupBy(group, "__pid").agg(F.sum("__c").alias("__t"))
    earlier = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "__pid",
                            F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias("__off"),
                            F.sum("__t").over(Window.partitionBy(group)).alias("n"))
    running = Window.partitionBy("__pid", group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (ranged.withColumn("__end", F.sum("__c").over(running))
                    .join(offsets, [group, "__pid"])
                    .withColumn("__hi", F.col("__off") + F.col("__end"))
                    .withColumn("__lo", F.col("__hi") - F.col("__c")))
    # 0-based ranks below and above each quantile position.
    pos = [F.lit(float(q)) * (F.col("n") - 1).cast("double") for q in qs]

    def inside(r):
        return (F.col("__lo") <= r) & (r < F.col("__hi"))

    hits = F.array(*[F.struct(F.lit(i).alias("i"), inside(F.floor(p)).alias("at_lo"),
                              inside(F.ceil(p)).alias("at_hi")) for i, p in enumerate(pos)])
    hit = (ranked.select(group, value, "n", F.explode(
                F.filter(hits, lambda h: h["at_lo"] | h["at_hi"])).alias("h"))
                 .select(group, value, "n", "h.*"))
    per_q = hit.groupBy(group, "n", "i").agg(
        F.max(F.when(F.col("at_lo"), v)).alias("lo_v"), F.max(F.when(F.col("at_hi"), v)).alias("hi_v"))
    q_of = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1)
    p = q_of * (F.col("n") - 1).cast("double")
    lo, hi = F.floor(p), F.ceil(p)
    interp = F.when((lo == hi) | (F.col("lo_v") == F.col("hi_v")), F.col("lo_v")).otherwise(
        (hi - p) * F.col("lo_v") + (p - lo) * F.col("hi_v"))
    return per_q.groupBy(group, "n").agg(
        F.array_sort(F.collect_list(F.struct("i", interp.alias("x")))).alias("__s")) \
        .select(group, F.col("n").cast("bigint").alias("n"), F.transform("__s", lambda e: e["x"]).alias("vals"))


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: type, non-null and null counts, null share (2 decimals,
    half to even), exact distinct non-null count and a worst-first rank.

    Distinct counts come from one group-by over (column, value) pairs rather
    than one ``countDistinct`` per column, so each column's distinct values
    are spread across the cluster instead of buffered by one task.
    """
    cols = df.columns
    dtypes = dict(df.dtypes)
    totals = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(cols)])
    stacked = totals.select("__rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(dtypes[c]).alias("dtype"),
                 F.col(f"nn_{i}").alias("non_null")) for i, c in enumerate(cols)])).alias("s")).select("__rows", "s.*")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("v")) for c in cols])).alias("p")
    ).select("p.*").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"))
    out = (stacked.join(distinct, "column", "left")
           .select("column", "dtype", F.col("non_null").cast("bigint"),
                   (F.col("__rows") - F.col("non_null")).cast("bigint").alias("nulls"),
                   F.when(F.col("__rows") > 0, F.bround(100.0 * (F.col("__rows") - F.col("non_null")) / F.col("__rows"), 2))
                    .alias("null_pct"),
                   F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique")))
    w = Window.orderBy(F.col("null_pct").desc(), F.col("n_unique").asc(), F.col("column").asc())
    # One row per column: the unpartitioned window sorts a handful of rows.
    return out.withColumn("rank", F.row_number().over(w))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of every column in one pass.

    The columns are unpivoted to (column, value) and grouped by column: one
    sketch per group aggregates far faster than dozens of sketches side by
    side in one wide aggregate.
    """
    cols = df.columns
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("v")) for c in cols])).alias("p")
    ).select("p.*")
    est = pairs.groupBy("column").agg(F.approx_count_distinct("v", rsd).cast("bigint").alias("n_unique_approx"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(est, "column", "left").select(
        "column", F.coalesce("n_unique_approx", F.lit(0)).cast("bigint").alias("n_unique_approx"))


def column_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float] = QUANTILES) -> DataFrame:
    """Exact, linearly interpolated quantiles per column (position q·(n-1)),
    computed by :func:`exact_quantiles` so no column is held in one task."""
    agg = exact_quantiles(_long_numbers(df, columns), qs)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(agg, "column_name", "left")
    return out.select("column_name", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "vals") \
              .select("column_name", "q", F.col("vals")[F.col("i")].alias("value"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float] = QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """One-pass Greenwald-Khanna quantiles (rank error about 1/accuracy)."""
    long = _long_numbers(df, columns)
    agg = long.groupBy("column_name").agg(F.percentile_approx("value", list(qs), accuracy).alias("vals"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(agg, "column_name", "left")
    return out.select("column_name", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "vals") \
              .select("column_name", "q", F.col("vals")[F.col("i")].alias("value"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles, max per column."""
    long = _long_numbers(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(long, [0.25, 0.5, 0.75]).select("column_name", F.col("vals").alias("p"))
    agg = moments.join(quartiles, "column_name")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(agg, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                      F.col("p")[0].alias("p25"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p75"), "max")


def value_counts(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values (ties by value); a top-k, so
    Spark keeps only ``k`` rows per task before the final merge."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("value").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("value").asc())
    return top.select(F.row_number().over(w).alias("rank"), "value", "count")


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls (and floating-point NaN) per column, with the row count."""
    exprs = []
    for i, (c, t) in enumerate(df.dtypes):
        miss = F.col(f"`{c}`").isNull()
        if t in ("double", "float"):
            miss = miss | F.isnan(F.col(f"`{c}`"))
        exprs.append(F.count_if(miss).alias(f"m_{i}"))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *exprs)
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("missing"), F.col("rows").alias("rows"))
        for i, c in enumerate(df.columns)])).alias("s")).select("s.*")


def _column_map(per_column: DataFrame) -> DataFrame:
    """One row: ``__q`` maps each column name to its (n, vals) struct. Its
    size is bounded by the number of columns."""
    entry = F.struct("column_name", F.struct("n", "vals"))
    return per_column.agg(F.map_from_entries(F.collect_list(entry)).alias("__q"))


def winsorize(df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99,
              min_count: int = 20) -> DataFrame:
    """Clip each column with at least ``min_count`` values to its exact
    interpolated ``lower``/``upper`` quantiles. The bounds are one row (a
    map with one entry per column), broadcast to every task."""
    bounds = _column_map(exact_quantiles(_long_numbers(df, columns), [lower, upper]))
    joined = df.crossJoin(F.broadcast(bounds))
    clipped = {}
    for c in columns:
        x = F.col(c).cast("double")
        entry = F.col("__q")[F.lit(c)]
        lo, hi = entry["vals"][0], entry["vals"][1]
        clipped[c] = F.when(entry["n"] >= min_count,
                            F.when(x < lo, lo).when(x > hi, hi).otherwise(x)).otherwise(x)
    return joined.withColumns(clipped).select(*df.columns)


def impute_missing(df: DataFrame, numeric: Sequence[str], textual: Sequence[str] = (),
                   boolean: Sequence[str] = (), fill_text: str = "unknown") -> DataFrame:
    """Nulls become the column's exact median (numbers), ``fill_text``
    (text) or false (booleans). An all-null number column stays null."""
    out = df
    if numeric:
        meds = _column_map(exact_quantiles(_long_numbers(df, numeric), [0.5]))
        out = df.crossJoin(F.broadcast(meds))
    fills = {c: F.coalesce(F.col(c).cast("double"), F.col("__q")[F.lit(c)]["vals"][0]) for c in numeric}
    fills.update({c: F.coalesce(F.col(c), F.lit(fill_text)) for c in textual})
    fills.update({c: F.coalesce(F.col(c), F.lit(False)) for c in boolean})
    return out.withColumns(fills).select(*df.columns)


def integer_profile(df: DataFrame, columns: Sequence[str], tol: float = 1e-8) -> DataFrame:
    """Per column: 'bigint' when every non-null value is within ``tol`` of a
    whole number, else 'double', with the count of non-integral values."""
    def frac_off(c):
        x = F.col(c).cast("double")
        r = F.pmod(x, F.lit(1.0))
        return F.least(r, F.lit(1.0) - r) > tol

    agg = df.agg(*[F.count_if(frac_off(c)).alias(f"k_{i}") for i, c in enumerate(columns)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(f"k_{i}") == 0, F.lit("bigint")).otherwise(F.lit("double")).alias("spark_type"),
                 F.col(f"k_{i}").cast("bigint").alias("non_integral"))
        for i, c in enumerate(columns)])).alias("s")).select("s.*")


def narrow_integers(df: DataFrame, columns: Sequence[str], tol: float = 1e-8) -> DataFrame:
    """Cast whole-number columns to bigint and the rest to double (one
    profiling action decides the types)."""
    prof = {r["column_name"]: r["spark_type"] for r in integer_profile(df, columns, tol).collect()}
    return df.withColumns({c: F.round(F.col(c)).cast("bigint") if prof[c] == "bigint" else F.col(c).cast("double")
                           for c in columns})


def regression_metrics(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """MAE and R² per target over rows where prediction and truth exist.
    ``pairs`` maps target → (prediction column, recorded column)."""
    parts = []
    for target, (pred, truth) in pairs.items():
        ok = df.where(F.col(pred).isNotNull() & F.col(truth).isNotNull()
                      & ~F.isnan(pred) & ~F.isnan(truth))
        parts.append(ok.select(F.lit(target).alias("target"), F.col(pred).cast("double").alias("p"),
                               F.col(truth).cast("double").alias("y")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    agg = long.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("p") - F.col("y"))).alias("mae"),
        F.sum((F.col("y") - F.col("p")) ** 2).alias("ss_res"),
        F.var_pop("y").alias("var_y"))
    names = df.sparkSession.createDataFrame([(t,) for t in pairs], "target string")
    out = names.join(agg, "target", "left")
    return out.select("target", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mae",
                      F.when(F.col("var_y") > 0, 1.0 - F.col("ss_res") / (F.col("var_y") * F.col("n"))).alias("r2"))
