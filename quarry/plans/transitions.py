"""Jobs over ``state_transitions``: a shuffled log of (state, action, reward, next state) of an
agent in an unknown Markov decision process. Every row counts, repeats included."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.reporting import report
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table


def transitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_transitions", ["current_state", "action", "reward", "next_state"])


def estimate_model(log_df: DataFrame) -> DataFrame:
    """(current_state, action, next_state, n, prob, mean_reward, n_pair): empirical transition
    probabilities and mean rewards. Two partial aggregates; the pair totals join back by key."""
    triples = log_df.groupBy("current_state", "action", "next_state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reward").alias("_r"))
    pairs = triples.groupBy("current_state", "action").agg(F.sum("n").alias("n_pair"), F.sum("_r").alias("_rs"))
    out = triples.join(pairs, ["current_state", "action"])
    return out.select("current_state", "action", "next_state", "n", (F.col("n") / F.col("n_pair")).alias("prob"),
                      (F.col("_rs") / F.col("n_pair")).alias("mean_reward"), "n_pair")


def transition_model_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Empirical transition distribution and mean reward of every observed state-action pair."""
    return estimate_model(transitions(spark, root))


TRANSITION_MODEL_ESTIMATE_SQL = """
WITH p AS (SELECT current_state, action, count(*) AS n_pair, avg(reward) AS mean_reward FROM state_transitions GROUP BY 1, 2)
SELECT current_state, action, next_state, count(*) AS n, count(*) / any_value(n_pair) AS prob,
       any_value(mean_reward) AS mean_reward, any_value(n_pair) AS n_pair
FROM state_transitions JOIN p USING (current_state, action) GROUP BY 1, 2, 3"""


#: Up to so many states the driver passes their values on between sweeps, 8 bytes for each; beyond, both sides are shuffled.
BROADCAST_STATES = 4_000_000
#: Sweeps over more states than these run so many at a time as one Spark job, between two checkpoints.
SWEEPS_AT_ONCE = 10
#: Sweeps between two checkpoints of the values of fewer states.
SWEEPS_PER_CHECKPOINT = 500


def value_iteration(model: DataFrame, gamma: float = 0.99, tol: float = 1e-6, max_iter: int = 10000,
                    tie_tol: float = 1e-9) -> tuple[DataFrame, int]:
    """Optimal state values by synchronous value iteration on an estimated model.

    V(s) = max_a R(s,a) + gamma * sum_s' P(s'|s,a) V(s'); states without outgoing pairs keep 0.
    The edges are partitioned by state once, so a sweep only sends out the current values and aggregates
    in place. Stops when the values change by less than ``tol``, which a ``gamma`` below 1 ensures; past ``max_iter``
    sweeps it raises an error. Returns (values(state_id, value, best_action), sweeps).
    """
    checkpoint_dir(model.sparkSession)
    edges = model.select(F.col("current_state").alias("s"), "action", F.col("next_state").alias("t"), "prob",
                         F.col("mean_reward").alias("r")).repartition("s").checkpoint()
    start = edges.select("s").distinct().withColumn("value", F.lit(0.0)).checkpoint()

    def action_values(values: DataFrame) -> DataFrame:
        return edges.join(values.select(F.col("s").alias("t"), "value"), "t", "left").groupBy("s", "action").agg(
            (F.max("r") + F.lit(gamma) * F.sum(F.col("prob") * F.coalesce("value", F.lit(0.0)))).alias("q"))

    few = start.count() <= BROADCAST_STATES
    values, sweeps = _sweep_blocks(edges, start, gamma, tol, max_iter) if few else _sweep_tables(action_values, start, tol, max_iter)
    q = action_values(values)
    best = q.join(q.groupBy("s").agg(F.max("q").alias("most")), "s").filter(F.col("q") >= F.col("most") - F.lit(tie_tol)) \
        .groupBy("s").agg(F.min("action").cast("int").alias("best_action"))
    states = edges.select(F.col("s").alias("state_id")).union(edges.select("t")).distinct()
    out = states.join(values.join(best, "s").withColumnRenamed("s", "state_id"), "state_id", "left") \
        .select(F.col("state_id").cast("int"), F.coalesce("value", F.lit(0.0)).alias("value"), "best_action")
    return out, sweeps


def _sweep_tables(action_values: Callable[[DataFrame], DataFrame], values: DataFrame, tol: float, max_iter: int) -> tuple[DataFrame, int]:
    """Sweeps by joins. A checkpoint after every ``SWEEPS_AT_ONCE`` keeps plans small."""
    sweeps, change = 0, tol
    while change >= tol:
        if sweeps >= max_iter:
            raise RuntimeError(f"values still change by {change} after {sweeps} sweeps")
        new = values
        for _ in range(SWEEPS_AT_ONCE):
            new = action_values(new).groupBy("s").agg(F.max("q").alias("value"))
        new = new.checkpoint()
        sweeps += SWEEPS_AT_ONCE
        change = new.join(values.withColumnRenamed("value", "old"), "s").agg(F.max(F.abs(F.col("value") - F.col("old")))).first()[0] or 0.0
        values = new
    return values, sweeps


def _sweep_blocks(edges: DataFrame, values: DataFrame, gamma: float, tol: float, max_iter: int) -> tuple[DataFrame, int]:
    """Sweeps over blocks of edges that stay with the executors as arrays; only the values of the states travel."""
    spark, sc = edges.sparkSession, edges.sparkSession.sparkContext
    ids = np.sort(values.select("s").toPandas()["s"].to_numpy(dtype=np.int64))
    known = sc.broadcast(ids)

    def block(batches):
        rows = pd.concat(list(batches) or [pd.DataFrame(columns=["s", "action", "t", "prob", "r"])]).sort_values(["s", "action"])
        if len(rows) == 0:
            return
        s, t = (rows[c].to_numpy(dtype=np.int64) for c in ("s", "t"))
        new_state = np.r_[True, s[1:] != s[:-1]]
        pairs = np.flatnonzero(new_state | np.r_[True, np.diff(rows["action"].to_numpy()) != 0])
        place = np.minimum(np.searchsorted(known.value, t), len(known.value) - 1)
        ahead = np.where(known.value[place] == t, place, len(known.value))  # the place after the last holds 0, for states without a way on
        arrays = {"ahead": ahead, "prob": rows["prob"].to_numpy(dtype=np.float64), "pairs": pairs, "reward": rows["r"].to_numpy(dtype=np.float64)[pairs],
                  "first": np.flatnonzero(new_state[pairs]), "state": np.searchsorted(known.value, s[new_state])}
        yield pd.DataFrame({name: [a.tobytes()] for name, a in arrays.items()})

    names = ["ahead", "prob", "pairs", "reward", "first", "state"]
    kinds = [np.float64 if name in ("prob", "reward") else np.int64 for name in names]
    blocks = edges.mapInPandas(block, ", ".join(f"{name} binary" for name in names)).rdd.coalesce(sc.defaultParallelism) \
        .map(lambda row: [np.frombuffer(bytes(a), kind) for a, kind in zip(row, kinds)]).persist(StorageLevel.MEMORY_AND_DISK)

    def sweep(current: np.ndarray) -> np.ndarray:
        sent = sc.broadcast(current)

        def best(arrays):
            ahead, prob, pairs, reward, first, state = arrays
            q = reward + gamma * np.add.reduceat(prob * sent.value[ahead], pairs)
            return state, np.maximum.reduceat(q, first)

        new = np.zeros(len(current))
        for state, value in blocks.map(best).collect():  # one number for each state
            new[state] = value
        sent.destroy()
        return new

    current, sweeps, change = np.zeros(len(ids) + 1), 0, tol
    while change >= tol:
        if sweeps >= max_iter:
            raise RuntimeError(f"values still change by {change} after {sweeps} sweeps")
        new = sweep(current)
        sweeps, change, current = sweeps + 1, float(np.abs(new - current).max()), new
        if change < tol or sweeps % SWEEPS_PER_CHECKPOINT == 0:
            values = spark.createDataFrame(pd.DataFrame({"s": ids, "value": current[:-1]}), "s long, value double").checkpoint()
    blocks.unpersist()
    return values, sweeps


def mdp_value_iteration(spark: SparkSession, root: str, gamma: float = 0.99) -> DataFrame:
    """Optimal state values and best actions of the logged MDP (gamma 0.99, tolerance 1e-6)."""
    values, sweeps = value_iteration(estimate_model(transitions(spark, root)), gamma)
    report("mdp_value_iteration", iterations=sweeps, converged=True)
    return values
