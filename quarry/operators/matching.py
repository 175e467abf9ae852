"""Greedy one-to-one matching of a scored pair table, in rounds of joins.

Visiting pairs by descending score and taking a pair when both ends are free gives the same
matching as repeatedly taking every pair that is the best remaining pair of *both* its ends
(with a strict total order on pairs, such a locally dominant pair is exactly the one the greedy
visit would reach first among its competitors). Each round is two grouped maxima, a join and
two anti-joins, so no round needs the whole pair table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def greedy_match(pairs: DataFrame, left: str, right: str, score: str) -> tuple[DataFrame, int]:
    """Pairs (left, right, score) taken by the greedy rule: higher score first, ties by smaller
    left id then smaller right id. Returns (matches, rounds)."""
    checkpoint_dir(pairs.sparkSession)
    key = F.struct(F.col(score), -F.col(left), -F.col(right))
    remaining = pairs.select(left, right, score).withColumn("_k", key).checkpoint()
    taken = None
    rounds = 0
    while True:
        rounds += 1
        best_l = remaining.groupBy(left).agg(F.max("_k").alias("_bl"))
        best_r = remaining.groupBy(right).agg(F.max("_k").alias("_br"))
        dominant = remaining.join(best_l, left).join(best_r, right) \
            .filter((F.col("_k") == F.col("_bl")) & (F.col("_k") == F.col("_br"))).select(left, right, score).checkpoint()
        if dominant.limit(1).count() == 0:
            break
        taken = dominant if taken is None else taken.unionByName(dominant)
        remaining = remaining.join(dominant.select(left), left, "left_anti") \
            .join(dominant.select(right), right, "left_anti").checkpoint()
        if remaining.limit(1).count() == 0:
            break
    if taken is None:
        taken = pairs.select(left, right, score).limit(0)
    return taken, rounds
