"""Uniform shuffle of a corpus into shards of exactly equal size.

A plain hash spreads rows over shards only nearly evenly. Here the numbers of rows that each
input partition sends to each shard are drawn first, from the distribution that a uniform shuffle
of all rows has (a matrix with fixed row and column sums, multivariate hypergeometric). Each
partition then permutes its own rows and cuts them by its counts, the rows are exchanged, and each
shard permutes what it got. Every assignment of rows to places is equally likely, shard sizes
differ by at most one, and only that small matrix passes through the Spark driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scans import block_bits, ranked, written
from quarry.sources.tables import read_table

#: Up to so many input partitions the matrix is broadcast; beyond, it is joined by a shuffle.
BROADCAST_PARTITIONS = 20_000


def draw_hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` items taken without replacement are among ``good``, not ``bad``.

    Inverts the distribution over 12 standard deviations around its mode, so counts of any size
    work and a draw takes time in proportion to the deviation only.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    spread = math.sqrt(drawn * (good / total) * (bad / total) * (total - drawn) / max(1, total - 1))
    reach = int(12 * spread) + 12
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=float)
    steps = np.log(good - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[1:]) - np.log(bad - drawn + k[1:])
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(k[min(len(k) - 1, np.searchsorted(weight, rng.random() * weight[-1], side="right"))])


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Counts by input partition and shard of a uniform shuffle; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        counts, others = [], sum(left)
        for s in range(shards):
            others -= left[s]
            counts.append(draw_hypergeometric(left[s], others, n, rng))
            n -= counts[-1]
            left[s] -= counts[-1]
        matrix.append(counts)
    return matrix


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place from 0 in its shard.

    Repeated rows and rows with nulls are rows like any other; an empty table gives none. Columns
    named ``shard`` or ``slot`` are replaced. Rows are written once to the checkpoint folder, so
    pass only the columns to keep.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = df.sparkSession
    own = [c for c in df.columns if c not in ("shard", "slot")]
    # The row ids that Spark gives out hold the partition and, after the local sort, the place in its permutation.
    local = df.select(F.struct(*own).alias("row"), F.rand(seed).alias("u")).sortWithinPartitions("u")
    local = written(local.select("row", F.monotonically_increasing_id().alias("id")), "shard-rows") \
        .withColumn("part", F.shiftright("id", 33))
    sizes = sorted((r["part"], r["n"]) for r in local.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    cuts = spark.createDataFrame([(p, [int(x) for x in np.cumsum(c)]) for (p, _), c in zip(sizes, matrix)],
                                 "from_part long, cuts array<long>")
    if len(sizes) <= BROADCAST_PARTITIONS:
        cuts = F.broadcast(cuts)
    place = F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    sent = local.join(cuts, F.col("part") == F.col("from_part")).select(
        "row", "id", F.size(F.filter("cuts", lambda c: c <= place)).alias("shard"),
        F.xxhash64("id", F.lit(seed + 1)).alias("key"),
        block_bits(F.lit(sum(n for _, n in sizes) / shards)).alias("bits"))
    return ranked(sent, ["shard"], "key", "bits", ties=["id"]).select("row.*", "shard", F.col("rank").alias("slot"))


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, with its size (UTF-8 bytes plus 1) and the CRC-32 of its text.

    The law that holds is ``rows``: shard sizes in rows differ by at most one. A null text counts as
    no bytes. ``grown_shard`` is null, as adding a shard draws a new shuffle.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"))
    return shard_rows(docs, shards).withColumn("grown_shard", F.lit(None).cast("int"))
