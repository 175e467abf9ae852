"""Splits, folds, resampling and pair construction driven by seeded hashes of row keys, so every
choice is reproducible on any partitioning and needs no driver-side random state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import ordered_index


def hash_unit(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) from a seeded 64-bit hash of the columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def split_random(df: DataFrame, id_col: str, fraction: float, seed: int = 42, stratify: str | None = None) -> DataFrame:
    """Add ``is_test``. Without strata: a hash threshold. With strata: within each class the rows
    ordered by hash are cut at round(fraction * class size), so class shares are kept exactly."""
    if stratify is None:
        return df.withColumn("is_test", hash_unit(seed, id_col) < fraction)
    ranked = ordered_index(df.withColumn("_h", hash_unit(seed, id_col)), [stratify], ["_h", id_col], name="_p")
    sizes = df.groupBy(stratify).agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(sizes, stratify, "left").withColumn(
        "is_test", F.col("_p") <= F.round(F.col("_n") * F.lit(fraction))).drop("_h", "_p", "_n")


def split_by(df: DataFrame, rule: Column) -> DataFrame:
    """Holdout by an explicit rule (time cut-off, named groups, id range): ``is_test = rule``."""
    return df.withColumn("is_test", F.coalesce(rule, F.lit(False)))


def repeat_rows(df: DataFrame, times: int) -> DataFrame:
    """Each row ``times`` times, with a ``copy`` number (an explode, not a join)."""
    return df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(times - 1))))


def negative_pairs(positives: DataFrame, vocab: DataFrame, a: str, b: str, n: int, seed: int = 1,
                   symmetric: bool = True) -> DataFrame:
    """``n`` random (a, b) pairs of different items that are not known positives (both operand orders
    count as positive when ``symmetric``), or all such pairs if there are fewer. Pairs are drawn by
    hashed indexes into the indexed vocabulary, more of them until enough are left; where ``n`` or the
    positives are a large part of all pairs, every pair is listed and ordered by hash instead."""
    spark = vocab.sparkSession
    items = ordered_index(vocab.select(F.col(vocab.columns[0]).alias("item")).distinct(), [], ["item"], name="idx")
    size = items.count()
    pa = items.select(F.col("idx").alias("ia"), F.col("item").alias(a))
    pb = items.select(F.col("idx").alias("ib"), F.col("item").alias(b))
    known = positives.select(a, b)
    if symmetric:
        known = known.unionByName(positives.select(F.col(b).alias(a), F.col(a).alias(b)))

    def fresh(draws: DataFrame) -> DataFrame:
        return draws.join(pa, "ia").join(pb, "ib").filter(F.col(a) != F.col(b)).join(known, [a, b], "left_anti") \
            .groupBy(a, b).agg(F.min("draw").alias("draw"))

    if size * size <= 8 * n + 4 * known.count() + 64:
        every = spark.range(size * size)
        found = fresh(every.select(F.xxhash64(F.lit(seed), F.col("id")).alias("draw"),
                                   (F.floor(F.col("id") / size) + 1).alias("ia"), (F.col("id") % size + 1).alias("ib")))
    else:
        tries = 3 * n
        while True:
            found = fresh(spark.range(tries).select(
                F.col("id").alias("draw"), *[(F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(side)), F.lit(size)) + 1).alias("i" + side)
                                             for side in ("a", "b")]))
            if found.count() >= n:
                break
            tries *= 2
    return found.orderBy("draw").limit(n).select(a, b, F.lit(0).alias("label"))


def class_weights(df: DataFrame, label: str, norm: str = "balanced") -> DataFrame:
    """(label, count, weight): n/(K*count), or inverse counts rescaled to sum to K."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    n, k, inv = counts.agg(F.sum("count"), F.count(F.lit(1)), F.sum(1 / F.col("count"))).first()
    w = F.lit(float(n)) / (F.lit(float(k)) * F.col("count")) if norm == "balanced" else (1 / F.col("count")) * F.lit(k / inv)
    return counts.withColumn("weight", w)


def score_candidates(queries: DataFrame, candidates: DataFrame, key: str, template: str, cols: Sequence[str]) -> DataFrame:
    """Each query against its own candidates (equi-join on ``key``) with the pair text rendered
    by ``format_string(template, cols...)``, ready for a scoring model."""
    pairs = queries.join(candidates, key)
    return pairs.withColumn("pair_text", F.format_string(template, *[F.col(c) for c in cols]))
