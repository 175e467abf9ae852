"""Profiling aggregates: null counts, completeness, descriptive statistics, correlations,
histograms and cross-tabs. Each is one or two aggregates (partial + final), so cost is a scan
plus a shuffle of at most one row per group and partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordered import ordered_index
from quarry.sources.answers import round_half_up


def missing(col: str, nan_is_missing: bool = True, dtype=None) -> Column:
    c = F.col(col)
    if nan_is_missing and isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts_by(df: DataFrame, cols: Sequence[str], by: str, labels: Mapping[str, str]) -> DataFrame:
    """Null cells per column and per value of ``by`` (one pass), plus a ``__total__`` row whose
    ``cols_with_nulls`` counts the columns with any null. NaN is a value, not a null."""
    aggs = [F.count_if((F.col(by) == F.lit(v)) & F.col(c).isNull()).alias(f"{c}@{out}")
            for c in cols for v, out in labels.items()]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', " + ", ".join(f"`{c}@{out}`" for out in labels.values()) for c in cols)
    outs = list(labels.values())
    long = wide.selectExpr(f"stack({len(cols)}, {stack}) AS (`column`, {', '.join(outs)})")
    total = long.agg(F.lit("__total__").alias("column"), *[F.sum(o).alias(o) for o in outs],
                     F.count_if(sum((F.col(o) for o in outs), F.lit(0)) > 0).cast("bigint").alias("cols_with_nulls"))
    return long.withColumn("cols_with_nulls", F.lit(None).cast("bigint")).unionByName(total)


def completeness(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Percent of non-null cells per row (2 dp, half away from zero) and a summary row (id null)
    with the rounded mean percent and the share of rows at the maximum."""
    k = len(cols)
    filled = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    rows = df.select(F.col(id_col), (F.lit(100.0) * filled / F.lit(k)).alias("_p"))
    rows = rows.withColumn("pct", round_half_up("_p", 2).cast("double"))
    top = rows.agg(F.max("pct")).first()[0]
    summary = rows.agg(round_half_up(F.avg("_p"), 2).cast("double").alias("pct"),
                       F.avg((F.col("pct") == F.lit(top)).cast("double")).alias("share_at_max")) \
        .select(F.lit(None).cast(df.schema[id_col].dataType).alias(id_col), "pct", "share_at_max")
    return rows.select(id_col, "pct", F.lit(None).cast("double").alias("share_at_max")).unionByName(summary)


def describe(df: DataFrame, cols: Sequence[str], nan_is_missing: bool = True) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max, distinct and missing counts per column.

    The columns are unpivoted to (column, value) and summarised by one grouped aggregate: a
    single distinct aggregate (no per-column expansion), partial aggregation for the moments, and
    exact quartiles whose buffers hold one count per distinct value, not one entry per row.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot([], list(cols), "column", "v")
    if nan_is_missing:
        long = long.withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    out = long.groupBy("column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.percentile("v", [0.25, 0.5, 0.75]).alias("q"), F.max("v").alias("max"),
        F.count_distinct("v").cast("bigint").alias("n_distinct"), F.count_if(F.col("v").isNull()).cast("bigint").alias("n_missing"))
    return out.select("column", "count", "mean", "std", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"), "max", "n_distinct", "n_missing")


def average_rank_table(df: DataFrame, col: str, out: str) -> DataFrame:
    """(value, average rank) for each distinct non-null value of ``col``: ties share the mean of
    their 1-based positions. Built from per-value counts with a balanced ordered scan, so the
    cost is one aggregate plus a scan over the distinct values, at any data size."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    summed = ordered_index(counts, [], [F.col("_v")], name="_p", sums={"_cum": "_n"})
    return summed.select(F.col("_v").alias(col), ((F.col("_cum") - F.col("_n")) + (F.col("_n") + F.lit(1)) / F.lit(2.0)).alias(out))


def rank_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per input row with the average (tie-averaged) rank of each column's value.

    All columns are handled together in long form: (column, value) counts, one balanced ordered
    scan keyed by column, one running sum, one lookup join and one regrouping by row -- a fixed
    number of stages however many columns there are.
    """
    rows = df.select(F.monotonically_increasing_id().alias("_rid"), *[F.col(c).cast("double").alias(c) for c in cols])
    long = rows.unpivot("_rid", list(cols), "_col", "_v").filter(F.col("_v").isNotNull())
    counts = long.groupBy("_col", "_v").agg(F.count(F.lit(1)).alias("_n"))
    summed = ordered_index(counts, ["_col"], [F.col("_v")], name="_p", sums={"_cum": "_n"})
    table = summed.select("_col", "_v", ((F.col("_cum") - F.col("_n")) + (F.col("_n") + F.lit(1)) / F.lit(2.0)).alias("_rank"))
    ranked = long.join(table, ["_col", "_v"])
    return ranked.groupBy("_rid").agg(*[F.max(F.when(F.col("_col") == F.lit(c), F.col("_rank"))).alias(c) for c in cols])


def correlation_pairs(df: DataFrame, cols: Sequence[str], method: str = "pearson") -> DataFrame:
    """Correlation of every ordered pair (a, b), a = b included; a constant column gives null.

    Pearson is one aggregate of covariances over standard deviations; Spearman is Pearson of
    average ranks from ``rank_columns``.
    """
    data = rank_columns(df, cols) if method == "spearman" else df
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            aggs.append(F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias(f"{a}|{b}"))
    wide = data.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{a}|{b}" if j >= i else f"{b}|{a}"
            rows.append(f"'{a}', '{b}', `{key}`")
    out = wide.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) AS (col_a, col_b, r)")
    # rounding can push |r| marginally past 1; a zero variance gives null
    return out.select("col_a", "col_b", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r"))).alias(method))


def histogram(df: DataFrame, col: str, bins: int, by: Column | None = None, by_name: str = "group") -> DataFrame:
    """Equal-width bins between the overall min and max; the maximum falls in the last bin.
    Empty bins are included with count 0 (bins x groups is small, so the grid is generated)."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    width = (hi - lo) / bins if (lo is not None and hi != lo) else 1.0
    idx = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1)) if lo is not None else F.lit(0)
    data = df.filter(F.col(col).isNotNull()).withColumn("bin", idx)
    keys = ["bin"]
    if by is not None:
        data = data.withColumn(by_name, by)
        keys = [by_name, "bin"]
    counts = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    if by is not None:
        grid = data.select(by_name).distinct().select(
            by_name, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    filled = grid.join(counts, keys, "left").withColumn("count", F.coalesce("count", F.lit(0).cast("bigint")))
    lo_v = lo if lo is not None else 0.0
    return filled.withColumns({"lo": F.lit(lo_v) + F.col("bin") * F.lit(width),
                               "hi": F.lit(lo_v) + (F.col("bin") + 1) * F.lit(width)})


def crosstab_with_total(df: DataFrame, key: Column, label: str, total_label: str = "All") -> DataFrame:
    """Positive and negative counts per key value, plus one total row labelled ``total_label``."""
    data = df.select(key.alias("key"), F.col(label).alias("_y"))
    per = data.groupBy("key").agg(F.count_if(F.col("_y") == 1).alias("n_pos"), F.count_if(F.col("_y") == 0).alias("n_neg"))
    total = per.agg(F.lit(total_label).alias("key"), F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))
    return per.unionByName(total)
