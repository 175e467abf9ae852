"""Exact search for the vectors with the largest inner products, over an index of pivots and distances.

One additional dimension gives all indexed vectors the same length, so the largest inner products are the
nearest neighbours. Every vector is filed under its nearest pivot, by its distance from it. Vectors of one
pivot and of similar distance form an annulus. By the triangle inequality, an annulus can hold nothing
nearer to a query than the difference of their distances from the pivot. So a query first looks into its
own annulus, then into others in the order of that bound, until none can beat what it has found.

Annuli and groups of queries have a bounded size, also where many vectors are equal: rows of one distance
are cut further by their number. Only annuli that some query of a group may need travel to that group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.scans import written
from quarry.sources.tables import read_table

#: Vectors of an annulus, annuli that a task searches at a time, and queries that search together.
ANNULUS, SLAB, GROUP = 1024, 8, 4096
#: Pivots, and the vectors, about, from which they are learnt.
PIVOTS, SAMPLE = 64, 8192
LONG = np.iinfo(np.int64)


def padded(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of whole numbers as rows of ``dims`` columns, missing ones being 0."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; those beyond 64 bits stop at the largest or smallest number."""
    largest = [np.abs(x.astype(float)).max(initial=0) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:  # doubles hold every sum exactly
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), LONG.min, LONG.max).astype(np.int64)


class Space:
    """The pivots, and distances from them in the space with the additional dimension."""

    def __init__(self, sample: np.ndarray, longest: float, pivots: int, seed: int):
        self.longest = longest  # squared length that all indexed vectors get
        points = self.lifted(sample)
        rng = np.random.default_rng(seed)
        self.pivots = points[rng.permutation(len(points))[:pivots]]
        for _ in range(8):
            nearest = self.distances(points).argmin(axis=1)
            held = np.unique(nearest)
            self.pivots[held] = [points[nearest == p].mean(axis=0) for p in held]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        return np.c_[vectors, np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0))]

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points ** 2).sum(axis=1)[:, None] - 2 * points @ self.pivots.T + (self.pivots ** 2).sum(axis=1)
        return np.sqrt(np.maximum(squares, 0))

    def of_queries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances of queries from each pivot, and twice the largest product that any vector could have, at distance 0."""
        points = np.c_[vectors.astype(float), np.zeros(len(vectors))]
        return self.distances(points), (points ** 2).sum(axis=1) + self.longest

    def slack(self, most: np.ndarray) -> np.ndarray:
        """More than the rounding errors of a squared distance."""
        return 1e-6 + 1e-9 * (most + self.longest)


def kth_best(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest product of each query, given by its row, with the other rows; the smallest number if there are fewer."""
    if len(vectors) <= k:
        return np.full(len(queries), LONG.min)
    scores = products(vectors[queries], vectors)
    scores[np.arange(len(queries)), queries] = LONG.min
    return np.partition(scores, -k, axis=1)[:, -k]


def annuli(rows: DataFrame, space: Space, dims: int, k: int) -> DataFrame:
    """``rows`` in the order of pivot and distance, cut into annuli, with the score that each query reaches in its own."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = space.distances(space.lifted(padded(batch["vector"], dims)))
            pivot = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot, pa.int32()), pa.array(distances[np.arange(len(pivot)), pivot])],
                                             [*batch.schema.names, "pivot", "distance"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annulus = TaskContext.get().partitionId() << 32
        for batch in batches:
            pivot, asks = batch["pivot"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            ends = [*(np.flatnonzero(pivot[1:] != pivot[:-1]) + 1), len(pivot)]
            starts = [at for a, b in zip([0, *ends], ends) for at in range(a, b, ANNULUS)]
            for at, end in zip(starts, [*starts[1:], len(pivot)]):
                some, queries = batch.slice(at, end - at), np.flatnonzero(asks[at:end])
                least = np.full(end - at, LONG.min)
                if len(queries):
                    least[queries] = kth_best(padded(some["vector"], dims), queries, k)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(np.full(end - at, annulus)), pa.array(least)],
                                                 [*some.schema.names, "annulus", "least"])
                annulus += 1

    own = "key long, id long, asks boolean, vector array<long>, pivot int, distance double"
    placed = rows.mapInArrow(place, own).repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    return placed.mapInArrow(cut, own + ", annulus long, least long")


def reaches(queries: DataFrame, space: Space, dims: int) -> DataFrame:
    """For each group of queries and pivot, the distances from it at which a query may find something."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances, most = space.of_queries(padded(batch["vector"], dims))
            reach = np.sqrt(np.maximum(most - 2.0 * batch["least"].to_numpy(), 0) + space.slack(most))[:, None]
            groups, of = np.unique(batch["group"].to_numpy(), return_inverse=True)
            for i, group in enumerate(groups):
                low, high = (distances - reach)[of == i].min(axis=0), (distances + reach)[of == i].max(axis=0)
                yield pa.RecordBatch.from_pydict({"group": np.full(len(low), group), "pivot": np.arange(len(low), dtype=np.int32), "low": low, "high": high})

    return queries.select("group", "vector", "least").mapInArrow(run, "group long, pivot int, low double, high double") \
        .groupBy("group", "pivot").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def best_in(queries: pa.Table, rows: pa.Table, space: Space, dims: int, k: int) -> pa.Table:
    """The best ``k`` of ``rows`` for each of ``queries``, as far as they can be among the best of all."""
    asking = padded(queries["vector"].combine_chunks(), dims)
    least, own = queries["least"].to_numpy().copy(), queries["id"].to_numpy()
    distances, most = space.of_queries(asking)
    slack = space.slack(most)
    vectors, ids, keys, far = padded(rows["vector"].combine_chunks(), dims), *(rows[c].to_numpy() for c in ("id", "key", "distance"))
    order = np.argsort(rows["annulus"].to_numpy(), kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(rows["annulus"].to_numpy()[order])) + 1)
    pivot = rows["pivot"].to_numpy()
    # What each query can reach at best in each annulus, by the triangle inequality.
    limits = []
    for some in members:
        away = distances[:, pivot[some[0]]]
        gap = np.maximum(np.maximum(away - far[some].max(), far[some].min() - away), 0)
        limits.append((most - gap ** 2 + slack) / 2)
    best = np.empty((4, 0), np.int64)  # query, score, key, id
    for at in sorted(range(len(members)), key=lambda i: -(limits[i] - least).max()):
        open_ = np.flatnonzero(limits[at] >= least)
        if not len(open_):
            continue
        some = members[at]
        scores = products(asking[open_], vectors[some])
        q, v = np.nonzero((scores >= least[open_, None]) & (ids[some] != own[open_, None]))
        best = np.concatenate([best, [open_[q], scores[q, v], keys[some[v]], ids[some[v]]]], axis=1)
        best = best[:, np.lexsort((best[3], best[2], ~best[1], best[0]))]
        place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        least[best[0, place == k - 1]] = best[1, place == k - 1]
        best = best[:, place < k]
    return pa.table({"query": own[best[0]], "query_id": queries["key"].to_numpy()[best[0]], "vec_id": best[2], "id": best[3], "score": best[1]})


def largest_products(df: DataFrame, asks: Column, key: str = "vec_id", vector: str = "vector", k: int = 20,
                     pivots: int = PIVOTS, seed: int = 0) -> DataFrame:
    """For each row of ``df`` where ``asks`` is true, the ``k`` other rows with the largest inner products:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``vector`` is an array of whole numbers. Of equal scores the smaller key comes first. A query has fewer
    than ``k`` rows only if there are no more. Rows whose key or vector is null, or whose vector holds a null,
    take no part. A shorter vector counts as if zeros followed. Equal vectors, and rows with the same key, are
    rows of their own. Scores are exact; those beyond 64 bits are given as the largest or smallest number.
    """
    whole = F.col(key).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    rows = written(df.filter(whole).select(F.col(key).cast("long").alias("key"), F.monotonically_increasing_id().alias("id"),
                                           F.coalesce(asks, F.lit(False)).alias("asks"), F.col(vector).cast("array<long>").alias("vector")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, dims, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first()
    dims, longest = dims or 0, longest or 0.0
    sampled = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 32)) < F.lit(int(SAMPLE / max(n, 1) * (1 << 32)))
    sample = padded(pa.array([r["vector"] for r in rows.filter(sampled).select("vector").collect()] or [[0]], pa.list_(pa.int64())), max(dims, 1))[:, :dims]
    space = Space(sample, longest, pivots, seed)
    index = written(annuli(rows, space, dims, k), "annuli")

    # Queries of neighbouring pivots search together; a pivot with many has several groups.
    groups, first, held = [], 0, 0
    for pivot, count in sorted(tuple(r) for r in index.filter("asks").groupBy("pivot").agg(F.count(F.lit(1))).collect()):
        if held and held + count > GROUP:
            first, held = first + 1, 0
        parts = -(-count // GROUP)
        groups.append((pivot, first, parts))
        first, held = (first, held + count) if parts == 1 else (first + parts, 0)
    spark = df.sparkSession
    dealt = spark.createDataFrame(groups, "pivot int, first long, parts int")
    queries = written(index.filter("asks").join(F.broadcast(dealt), "pivot").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).alias("group"), "key", "id", "vector", "least"), "vector-queries")

    rings = index.groupBy("annulus", "pivot").agg(F.min("distance").alias("near"), F.max("distance").alias("far"))
    slabs = max(1, -(-rings.count() // SLAB))
    needed = written(rings.join(reaches(queries, space, dims), "pivot").filter("far >= low and near <= high")
                     .select("group", "annulus", F.pmod(F.xxhash64("annulus"), F.lit(slabs)).alias("slab")), "annuli-needed")
    tasks = needed.select(F.col("group").alias("asking"), F.col("slab").alias("part")).distinct()
    asked = queries.join(tasks, F.col("group") == F.col("asking")).groupBy("asking", "part")
    given = index.select("annulus", "pivot", "distance", "key", "id", "vector").join(needed, "annulus").groupBy("group", "slab")

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return best_in(queries, rows, space, dims, k)

    found = asked.cogroup(given).applyInArrow(search, "query long, query_id long, vec_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, components counted in 64ths."""
    rows = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    counted = rows.filter(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return largest_products(counted, F.col("vec_id") % 20 == 0)
