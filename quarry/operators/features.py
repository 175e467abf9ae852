"""Fitted feature transforms.

Each ``fit_*`` runs one aggregate over the training rows and returns model-sized state (a dict
of statistics or a small vocabulary DataFrame); each ``apply_*`` is a projection or a join that
works on any table, train or test, so statistics never leak from the rows being scored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalise_category(col: Column | str, case: str = "lower") -> Column:
    """Trim white space, then lower- or title-case a categorical value."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.initcap(c) if case == "title" else F.lower(c)


def fit_medians(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Interpolated medians of non-null values (one aggregate)."""
    row = train.agg(*[F.median(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fit_modes(train: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value per column; ties go to the smallest value."""
    row = train.agg(*[F.mode(c, True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def apply_fill(df: DataFrame, fills: dict[str, object], indicators: bool = True, suffix: str = "_isna") -> DataFrame:
    """Constant fill per column, with a 0/1 flag per column recording that it was missing."""
    flags = {f"{c}{suffix}": F.col(c).isNull().cast("int") for c in fills} if indicators else {}
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()}
    return df.withColumns(flags).withColumns(filled)


def fit_standard(train: DataFrame, cols: Sequence[str], ddof: int = 0) -> dict[str, tuple[float, float]]:
    """Mean and standard deviation (population by default) per column; a zero std becomes 1."""
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[std(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if (s is None or s == 0 or math.isnan(s)) else s)
    return out


def apply_standard(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def fit_minmax(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = train.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def apply_minmax(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    out = {}
    for c, (lo, hi) in ranges.items():
        width = (hi - lo) if hi is not None and lo is not None and hi != lo else 1.0
        out[c] = (F.col(c) - F.lit(lo)) / F.lit(width)
    return df.withColumns(out)


def frequency_table(train: DataFrame, key: Column, name: str = "freq") -> DataFrame:
    """Training count per key value (nulls excluded): the fitted state of a frequency encoder."""
    return train.select(key.alias("_key")).filter(F.col("_key").isNotNull()) \
        .groupBy("_key").agg(F.count(F.lit(1)).alias(name))


def frequency_encode(train: DataFrame, df: DataFrame, key: Column, name: str = "freq") -> DataFrame:
    """Attach the training count of each row's key; unseen or null keys get 0."""
    table = frequency_table(train, key, name)
    return df.withColumn("_key", key).join(table, "_key", "left") \
        .withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long"))).drop("_key")


def target_encode(train: DataFrame, df: DataFrame, key: str, target: str, default: float = -1.0,
                  rate: str = "rate", count: str = "freq") -> DataFrame:
    """Per-key training mean of ``target`` (no smoothing) and training count; unseen keys get defaults."""
    table = train.filter(F.col(target).isNotNull()).groupBy(key).agg(
        F.avg(target).alias(rate), F.count(F.lit(1)).alias(count))
    return df.join(table, key, "left").withColumns({
        rate: F.coalesce(F.col(rate), F.lit(default)),
        count: F.coalesce(F.col(count), F.lit(0).cast("long"))})


def fit_quantiles(train: DataFrame, col: str, qs: Sequence[float]) -> list[float]:
    """Exact linearly interpolated quantiles of non-null values."""
    row = train.agg(F.percentile(col, list(qs)).alias("q")).first()
    return list(row["q"]) if row["q"] is not None else [None] * len(qs)


def band(col: Column | str, edges: Sequence[float], closed: str = "right") -> Column:
    """Band index 0..len(edges) by thresholds; ``closed='right'`` puts x == edge in the lower band."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(len(edges))
    for i in range(len(edges) - 1, -1, -1):
        cond = c <= F.lit(edges[i]) if closed == "right" else c < F.lit(edges[i])
        expr = F.when(cond, F.lit(i)).otherwise(expr)
    return F.when(c.isNull(), F.lit(None)).otherwise(expr).cast("int")


def fit_vocabulary(train: DataFrame, col: str, order: str = "sorted") -> DataFrame:
    """Dense 0-based codes of the distinct non-null values (sorted or by descending frequency)."""
    counts = train.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    from quarry.operators.ordered import ordered_index
    order_cols = [F.col(col)] if order == "sorted" else [F.col("_n").desc(), F.col(col)]
    return ordered_index(counts, [], order_cols, name="code").select(col, (F.col("code") - 1).alias("code"))


def one_hot_columns(col: Column | str, values: Sequence[str], prefix: str, other: bool = False) -> list[Column]:
    """Indicator columns over a vocabulary fixed at fit time; unseen values give all zeros (or ``other``)."""
    c = F.col(col) if isinstance(col, str) else col
    cols = [F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}{v}") for v in values]
    if other:
        cols.append(F.coalesce((~c.isin(list(values))).cast("int"), F.lit(0)).alias(f"{prefix}__other"))
    return cols


def cyclic(col: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of 2*pi*x/period."""
    angle = F.lit(2.0 * math.pi) * col / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
