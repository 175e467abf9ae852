"""Near-duplicate embeddings by p-stable hashing.

Vectors are scaled to length 1, so a cosine is a distance. Random projections with normally distributed weights
keep distances, and cutting each projection into steps puts near vectors into the same bucket often and far
ones seldom. Several such tables, of several projections each, find nearly every close pair. Inside a
bucket all cosines are computed exactly, in blocks of bounded size.

Only counts and one link for each vector and block leave a task, so a large group of copies doesn't become a table
of its pairs. A pair that meets in several tables counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scans import written
from quarry.operators.graph import connected_components
from quarry.sources.tables import read_table

#: Vectors of a bucket that are compared with each other, or with as many others, at a time.
BLOCK = 1024


def projections(dims: int, tables: int, per_table: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(dims, tables * per_table)), rng.random(tables * per_table)


def bucket_hashes(unit: np.ndarray, tables: int, per_table: int, step: float, seed: int) -> np.ndarray:
    """The bucket of each vector in each table: a hash of its projections, counted in steps."""
    directions, shift = projections(unit.shape[1], tables, per_table, seed)
    cells = np.floor(unit @ directions / step + shift).astype(np.int64).reshape(len(unit), tables, per_table)
    odd = np.random.default_rng(seed + 1).integers(0, 1 << 62, (tables, per_table)) * 2 + 1
    return (cells * odd).sum(axis=2)


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def hashed(rows: DataFrame, tables: int, per_table: int, step: float, seed: int) -> DataFrame:
    """``rows`` (``id``, ``unit``, ``copies``) with ``buckets``, one in each table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column(1)).to_numpy()
            for dims in np.unique(lengths):
                some = batch.filter(pa.array(lengths == dims))
                buckets = bucket_hashes(matrix(some.column(1)), tables, per_table, step, seed)
                ends = pa.array(np.arange(len(buckets) + 1) * tables, pa.int32())
                yield pa.RecordBatch.from_arrays([*some.columns, pa.ListArray.from_arrays(ends, buckets.ravel())], ["id", "unit", "copies", "buckets"])

    return rows.mapInArrow(run, "id long, unit array<double>, copies long, buckets array<long>")


def links_in_block(table: int, one: tuple, other: tuple | None, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, links, linked id) of a block of a bucket with itself or with another block.

    A link counts as often as the linked vector occurs. Links that an earlier table finds are not counted, and each vector with a link names the smallest id
    that it reaches inside these blocks.
    """
    ids, units, buckets, copies = one if other is None else (np.concatenate(x) for x in zip(one, other))
    close = units @ units.T >= least
    np.fill_diagonal(close, False)
    if other is not None:
        own = np.arange(len(ids)) < len(one[0])
        close &= own[:, None] != own[None, :]
    a, b = np.nonzero(close)
    new = np.ones(len(a), bool)
    for earlier in range(table):
        new &= buckets[a, earlier] != buckets[b, earlier]
    counts = np.bincount(a[new], copies[b[new]], len(ids)).astype(np.int64)
    lowest = ids.copy()
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        if (lowest == before).all():
            return ids, counts, lowest


def compare(rows: DataFrame, least: float) -> DataFrame:
    """``id``, ``n`` and ``to`` of the blocks in ``rows``, which is sorted by ``key``, one for each comparison.

    ``side`` is 0 for a block to compare with itself, else 1 and 2 for the two to compare with each other.
    """
    def block(group: pa.Table, side: int) -> tuple | None:
        some = group.filter(pa.compute.equal(group["side"], side)).combine_chunks()
        if not len(some):
            return None
        return (some["id"].to_numpy(), matrix(some["unit"].combine_chunks()), matrix(some["buckets"].combine_chunks()), some["copies"].to_numpy())

    def links(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(parts)
        both = (block(group, 0), None) if group["side"][0].as_py() == 0 else (block(group, 1), block(group, 2))
        if both[0] is not None and (both[1] is not None or group["side"][0].as_py() == 0):
            ids, n, to = links_in_block(group["at"][0].as_py(), *both, least)
            some = (n > 0) | (to != ids)
            yield pa.RecordBatch.from_pydict({"id": ids[some], "n": n[some], "to": to[some]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else []
            for start, end in zip(cuts[:-1], cuts[1:]):
                if held and held[0].column(0)[0].as_py() != keys[start]:
                    yield from links(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield from links(held)

    return rows.mapInArrow(run, "id long, n long, to long")


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95,
                 tables: int = 32, per_table: int = 12, step: float = 2.0, seed: int = 0) -> DataFrame:
    """For each row ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine, in double precision, is ``least`` or more. ``n_links`` counts the rows
    that a row is linked with, ``component_id`` is the smallest key that links lead to, and ``kept`` is true where
    that is the row's own. Vectors that are null, zero, or hold a null or non-finite component have no links; nor do
    vectors of different lengths. Equal vectors, and rows with the same key, are rows of their own.
    With the default tables a pair at the limit of 0.95 is found in 999 of 1000 cases, closer ones more often.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    most = F.array_max(F.transform(values, F.abs))
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("id"), F.when(whole & (most > 0), F.transform(
        values, lambda x: x / most)).alias("scaled"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    rows = written(rows.select("key", "id", F.transform("scaled", lambda x: x / norm).alias("unit")), "vectors")
    # Equal vectors are compared once: the first stands for all.
    copies = written(rows.filter(F.col("unit").isNotNull()).groupBy("unit")
                     .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "unit", "copies"), "vector-copies")
    placed = written(hashed(copies, tables, per_table, step, seed), "vector-buckets")
    members = placed.select("id", F.posexplode("buckets").alias("at", "bucket"))
    full = members.groupBy("at", "bucket").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
    # Each block meets itself and every other block of its bucket once.
    dealt = members.join(full, ["at", "bucket"]).withColumn("own", F.pmod(F.xxhash64("id", "at"), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select("id", "at", F.xxhash64("at", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))
    dealt = dealt.join(placed, "id").select("key", "at", "side", "id", "unit", "buckets", "copies") \
        .repartition("key").sortWithinPartitions("key")
    found = written(compare(dealt, least), "vector-links")
    labels, _ = connected_components(
        found.select("id").distinct(), found.select(F.col("id").alias("src"), F.col("to").alias("dst")))
    linked = copies.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(labels, "id", "left") \
        .select(F.col("unit").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("of"))
    out = rows.join(linked, F.col("unit") == F.col("same"), "left") \
        .select("key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("of", "id").alias("of"))
    first = out.groupBy("of").agg(F.min("key").alias("component_id"))
    return out.join(first, "of").select(F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and component of every embedding, and whether it is kept, whatever its label."""
    return near_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
