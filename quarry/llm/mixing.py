"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to a power between 0 (every source weighs the same)
and 1 (as in the corpus). The power is found by bisection: the flattest mix that repeats no source
more often than allowed, or the one whose weights have a wanted entropy. The weights are then
realised as a token budget per source: whole random passes over the source, and the start of one
more pass that ends where the budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scans import block_bits, ranked, written
from quarry.sources.tables import read_table

#: Up to so many sources their shares are broadcast to the rows; beyond, they are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def tempered(tokens: list[int], power: float) -> list[float]:
    """Weights, adding up to 1, in proportion to each source's token share to the ``power``."""
    most = max(tokens)
    raised = [(t / most) ** power for t in tokens]
    return [r / sum(raised) for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def full_budget(tokens: list[int], weights: list[float]) -> float:
    """The fewest tokens in a mix of these weights that uses every document at least once."""
    return max(t / w for t, w in zip(tokens, weights))


def passes(tokens: list[int], weights: list[float], budget: float | None) -> list[float]:
    """How often the mix goes through each source."""
    total = budget if budget is not None else full_budget(tokens, weights)
    return [w * total / t for t, w in zip(tokens, weights)]


def smallest_power(fits: Callable[[float], bool]) -> float:
    """The least power in [0, 1] that ``fits``, given that all larger ones do; 1 if none does."""
    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (low, mid) if fits(mid) else (mid, high)
    return high


@dataclass
class Share:
    """A source in the mix: ``rows`` and ``size`` (tokens) of a pass, its ``weight``, and the ``tokens`` it gets."""
    source: str | None
    rows: int
    size: int
    weight: float
    tokens: float


def plan_shares(rows: DataFrame, max_repeats: float, target_entropy: float | None, budget: float | None) -> list[Share]:
    """What each source (``of``) of ``rows`` gets, by their ``size`` in tokens."""
    found = rows.groupBy("of").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    if not found:
        return []
    sizes = [r["size"] for r in found]
    if target_entropy is None:
        power = smallest_power(lambda p: max(passes(sizes, tempered(sizes, p), budget)) <= max_repeats)
    else:
        power = smallest_power(lambda p: entropy(tempered(sizes, p)) <= target_entropy)
    weights = tempered(sizes, power)
    return [Share(r["of"], r["n"], r["size"], w, float(round(e * r["size"]))) for r, w, e in zip(found, weights, passes(sizes, weights, budget))]


def mix_sources(df: DataFrame, source: str = "source", tokens: str = "tokens", max_repeats: float = 2.0,
                target_entropy: float | None = None, budget: float | None = None, seed: int = 0) -> DataFrame:
    """The rows of the mix: those of ``df`` as often as it takes, with ``epoch``, ``position``, ``weight``.

    ``tokens`` is a positive integer column. Without ``budget`` (in tokens) the mix is as small as it can
    be with every row in it, so none is lost and small sources repeat, at most ``max_repeats`` times. With
    ``target_entropy`` (in nats) the power meets that instead. With a ``budget`` below a source's size,
    only the start of a random pass over that source is taken.

    ``epoch`` counts the passes from 0; sorted by ``position`` (0 to 1), any stretch of the mix has about
    the target ``weight`` of each source. A null source is a source of its own. Repeated rows count each.
    An empty table gives an empty mix. The list of sources passes through the Spark driver.
    """
    own = [c for c in df.columns if c not in ("epoch", "position", "weight")]
    rows = written(df.select(F.struct(*own).alias("row"), F.col(source).cast("string").alias("of"),
                             F.col(tokens).cast("long").alias("size"), F.monotonically_increasing_id().alias("id")), "mix-rows")
    plan = df.sparkSession.createDataFrame(
        [(s.source, s.rows, s.size, s.weight, s.tokens, math.ceil(s.tokens / s.size))
         for s in plan_shares(rows, max_repeats, target_entropy, budget)],
        "to string, n long, whole long, weight double, share double, epochs int")
    drawn = rows.join(plan, F.col("of").eqNullSafe(F.col("to"))).select(
        "row", "of", "size", "id", "weight", "share", "whole", block_bits(F.col("n")).alias("bits"),
        F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")) \
        .withColumn("key", F.xxhash64("id", "epoch", F.lit(seed)))
    before = F.col("epoch") * F.col("whole") + F.col("before")
    return ranked(drawn, ["of", "epoch"], "key", "bits", ties=["id"], total="size") \
        .filter(before < F.col("share")) \
        .select("row.*", "epoch", (before / F.col("share")).alias("position"), "weight")


def repeat_rows(df: DataFrame, source: str = "source", tokens: str = "tokens", max_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """The same mix as that of ``mix_sources``, in no order, for rows with large texts, which stay where they are.

    Every row's place in the last, partial pass over its source is a hash of the row. The hash at which the source's
    budget ends is found from hashes and sizes alone, so a row can tell how often it is in the mix. Equal rows
    are in it equally often.
    """
    # 63 bits, so that all hashes are positive and compare as they rank.
    keyed = df.withColumn("_key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 1)).withColumn("_of", F.col(source).cast("string"))
    rows = written(keyed.select(F.col("_of").alias("of"), F.col("_key").alias("key"), F.col(tokens).cast("long").alias("size")), "mix-keys")
    shares = plan_shares(rows, max_repeats, None, None)
    if not shares:
        return df
    spark = df.sparkSession
    partial = spark.createDataFrame([(s.source, s.rows, s.tokens % s.size) for s in shares], "to string, n long, rest double")
    ends = ranked(rows.join(partial, F.col("of").eqNullSafe(F.col("to"))).withColumn("bits", block_bits(F.col("n"))),
                  ["of"], "key", "bits", total="size").filter(F.col("before") >= F.col("rest")).groupBy("of").agg(F.min("key").alias("end"))
    ends = {r["of"]: r["end"] for r in ends.collect()}
    plan = spark.createDataFrame([(s.source, int(s.tokens // s.size), ends.get(s.source, (1 << 63) - 1)) for s in shares], "_to string, _whole int, _end long")
    plan = F.broadcast(plan) if len(shares) <= BROADCAST_SOURCES else plan
    times = F.col("_whole") + (F.col("_key") < F.col("_end")).cast("int")
    return keyed.join(plan, F.col("_of").eqNullSafe(F.col("_to"))) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*df.columns)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all document sources in which no source repeats more than twice and no document is lost.

    A document's tokens are its words (runs of characters that aren't white space) and an end mark.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    docs = read_table(spark, root, "documents").select("doc_id", "source", (words + 1).cast("long").alias("tokens"))
    return mix_sources(docs)
