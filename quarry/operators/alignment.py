"""Projection heads that bring matching vectors of two kinds together, learnt by contrast with the pairs beside them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored


def unit_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    lengths[lengths == 0] = 1.0
    return rows / lengths, lengths


def contrast(heads: np.ndarray, which: np.ndarray, queries: np.ndarray, targets: np.ndarray, ids: np.ndarray,
             temperature: float) -> tuple[float, np.ndarray]:
    """Loss of a batch of pairs, and its gradient for all heads; the last head is that of the targets.

    The loss of a pair is the cross-entropy of finding its target among those of the batch by cosine similarity.
    Other pairs with the same target don't count against it.
    """
    projected = np.einsum("nd,nde->ne", queries, heads[which])
    (q, q_length), (t, t_length) = unit_rows(projected), unit_rows(targets @ heads[-1])
    scores = q @ t.T / temperature
    own = np.eye(len(ids), dtype=bool)
    scores[(ids[:, None] == ids[None, :]) & ~own] = -np.inf
    scores -= scores.max(axis=1, keepdims=True)
    shares = np.exp(scores)
    shares /= shares.sum(axis=1, keepdims=True)
    loss = -np.log(np.maximum(shares[own], 1e-300)).sum()
    error = (shares - own) / temperature
    to_q, to_t = error @ t, error.T @ q
    to_q = (to_q - (to_q * q).sum(axis=1, keepdims=True) * q) / q_length
    to_t = (to_t - (to_t * t).sum(axis=1, keepdims=True) * t) / t_length
    gradient = np.zeros_like(heads)
    for head in np.unique(which):
        gradient[head] = queries[which == head].T @ to_q[which == head]
    gradient[-1] = targets.T @ to_t
    return float(loss), gradient


def contrastive_heads(pairs: DataFrame, group: str, query: str, target: str, target_id: str, steps: int = 40, rate: float = 0.05,
                      temperature: float = 0.1, batch: int = 256, shrink: float = 10.0) -> tuple[dict[object, np.ndarray], np.ndarray]:
    """A square matrix for the ``query`` vectors of each ``group``, and one for all ``target`` vectors.

    A row of ``pairs`` is a match; pairs without a vector, or whose vectors hold null, teach nothing. Pairs are dealt once, by
    hash, into batches of about ``batch``, so that no group or target is too large for a task. Each of the ``steps``
    sums the gradients of all batches on the executors; only the sums, as large as the heads, reach the driver.
    Heads start as the identity, and half of ``shrink`` times their squared distance from it counts as loss, so that few
    pairs change little.
    """
    usable = pairs.filter(f"{query} is not null and {target} is not null and not exists({query}, x -> x is null) and not exists({target}, x -> x is null)")
    groups = [r[0] for r in usable.select(group).distinct().orderBy(group).collect()]
    if not groups:
        return {}, np.zeros((0, 0))
    numbered = F.coalesce(*[F.when(F.col(group).eqNullSafe(F.lit(g)), F.lit(i)) for i, g in enumerate(groups)])
    batches = usable.count() // batch + 1
    rows = usable.select(numbered.alias("head"), F.col(query).alias("q"), F.col(target).alias("t"), F.xxhash64(target_id).alias("id")) \
        .groupBy(F.pmod(F.xxhash64("q", "id"), F.lit(batches)).alias("batch")).agg(F.collect_list(F.struct("head", "q", "t", "id")).alias("rows"))
    dealt = stored(rows.select(*[F.col(f"rows.{c}").alias(c) for c in ("head", "q", "t", "id")]), "matching-pairs")
    dim = len(usable.select(query).first()[0])
    heads = np.tile(np.eye(dim), (len(groups) + 1, 1, 1))
    mean, square = np.zeros_like(heads), np.zeros_like(heads)
    for step in range(1, steps + 1):
        def gradients(frames: Iterator[pd.DataFrame], heads: np.ndarray = heads) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(heads)
            for frame in frames:
                for which, q, t, ids in frame.itertuples(index=False):
                    total += contrast(heads, np.asarray(which), np.stack(q), np.stack(t), np.asarray(ids), temperature)[1]
            yield pd.DataFrame({"gradient": [total.ravel()]})

        summed = dealt.mapInPandas(gradients, "gradient array<double>").select(F.posexplode("gradient").alias("place", "value")) \
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        gradient = np.zeros(heads.size)
        gradient[summed["place"]] = summed["value"]
        gradient = gradient.reshape(heads.shape) + shrink * (heads - np.eye(dim))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        heads = heads - rate * (1 - (step - 1) / steps) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return dict(zip(groups, heads)), heads[-1]


def project(df: DataFrame, key: str, vec: str, heads: dict[object, np.ndarray] | np.ndarray, group: str | None = None) -> DataFrame:
    """``key`` and ``vec`` of each row, projected by the head of its ``group``, or by the only head. Without one, vectors stay."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            names = frame["head"] if group else [None] * len(frame)
            found = [heads.get(n) if group else heads for n in names]
            frame[vec] = [v if v is None or h is None or not h.size else np.asarray(v, dtype=float) @ h for v, h in zip(frame[vec], found)]
            yield frame[[key, vec]]

    columns = df.select(key, vec, *([F.col(group).alias("head")] if group else []))
    return columns.mapInPandas(run, columns.select(key, vec).schema)
