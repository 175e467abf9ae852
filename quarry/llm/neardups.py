"""Near-duplicate texts by DartMinHash.

Each element of a weighted set (here a text's word shingles) owns a region as high as its weight. Darts are
thrown at the regions by hashing, so equal elements get equal darts in every text. A dart has a rank and
hits one coordinate of the signature, and each coordinate keeps the element whose dart has the lowest
rank. Two texts agree on a coordinate as often as their (weighted) Jaccard similarity says. Few darts are
thrown at a long text's elements and many at a short one's, so a signature takes about the same number
for any text, besides one look at each element.

Equal texts are merged first. Signatures are cut into bands, and texts that share a band are compared with
two of them by their exact shingle sets: the most central one, and one drawn anew for each band. That links
most classes. Where a band still holds texts of different classes, all its texts are compared with each
other, in blocks of bounded size; only links leave a task, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.scans import written
from quarry.llm.shingles import BASE, mixed, shingle_hashes, text_chunks
from quarry.operators.graph import connected_components
from quarry.session import shuffle_partitions
from quarry.sources.tables import read_table

EMPTY = np.iinfo(np.uint64).max
#: Texts, and shingles in them, that are compared with each other, or with as many others, at a time.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 20


def dart_minhash(elements: np.ndarray, rows: np.ndarray, n_rows: int, k: int,
                 weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures (``n_rows`` x ``k``) of weighted sets: ``elements`` are 64-bit hashes, ``rows`` says whose.

    Each coordinate holds 32 bits of its element's hash; a row without elements has none (``EMPTY``).
    An element given twice counts once. Without ``weights`` every element weighs 1.
    """
    height = np.ones(len(elements))
    if weights is not None:
        units = np.ceil(weights).astype(np.int64)
        level = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
        height = np.minimum(1.0, np.repeat(weights, units) - level)
        elements, rows = mixed(np.repeat(elements, units) + BASE * level.astype(np.uint64)), np.repeat(rows, units)
    best = np.full(n_rows * k, EMPTY, np.uint64)
    size = np.bincount(rows, height, n_rows)
    # Darts up to this rank are thrown: k (ln k + 3) a row, which miss a coordinate in one row of 20.
    reach = k * (np.log(k) + 3) / np.maximum(size, 1e-9)
    todo = np.arange(len(elements))
    while len(todo):
        rank, number, live = np.zeros(len(todo)), 0, todo
        while len(live):
            # After three darts, whoever is still in gets the rest at once.
            n = np.ones(len(live), np.int64) if number < 3 else \
                np.ceil((left := reach[rows[live]] - rank) + 6 * np.sqrt(left) + 6).astype(np.int64)
            first = np.cumsum(n) - n
            of = np.repeat(np.arange(len(live)), n)
            nth = np.arange(len(of)) - first[of] + number + 1
            dart = mixed(elements[live][of] + BASE * nth.astype(np.uint64))
            gaps = -np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
            if number < 3:
                ranks = rank + gaps
            else:
                run = np.cumsum(gaps)
                ranks = rank[of] + run - (run[first] - gaps[first])[of]
            again = mixed(dart)
            row = rows[live][of]
            hit = (ranks < reach[row]) & ((again >> np.uint64(40)).astype(float) / 2.0**24 < height[live][of])
            place = row[hit] * k + ((again[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(k)).astype(np.int64)
            scaled = (ranks[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32))
            np.minimum.at(best, place, scaled | (elements[live][of][hit] >> np.uint64(32)))
            if number >= 3:
                break
            stay = ranks < reach[row]
            live, rank, number = live[stay], ranks[stay], number + 1
        missing = (best.reshape(n_rows, k) == EMPTY).any(axis=1) & (size > 0)
        reach = np.where(missing, reach * 2, reach)
        todo = np.flatnonzero(missing[rows])
    signature = best.reshape(n_rows, k)
    return np.where(signature == EMPTY, EMPTY, signature & np.uint64(0xFFFFFFFF))


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each band of each signature, different for equal bands at different places."""
    parts = signature.reshape(len(signature), bands, -1)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        out = mixed(out * BASE + parts[:, :, i])
    return out


def sketches(df: DataFrame, text: str, words: int, bands: int, per_band: int) -> DataFrame:
    """``df`` without ``text``, with ``bands`` (empty if there are no words) and ``shingles``, distinct 32-bit hashes."""
    kept = [c for c in df.columns if c != text]
    schema = T.StructType([df.schema[c] for c in kept] + [
        T.StructField("bands", T.ArrayType(T.LongType(), False)), T.StructField("shingles", T.ArrayType(T.IntegerType(), False))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n, data, offsets in text_chunks(batch.column(len(kept))):
                elements, rows = shingle_hashes(data, offsets, words)
                signature = band_hashes(dart_minhash(elements, rows, n, bands * per_band), bands)
                some = np.bincount(rows, minlength=n) > 0
                own = np.unique(rows.astype(np.uint64) << np.uint64(32) | elements & np.uint64(0xFFFFFFFF))
                ends = np.searchsorted(own, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
                yield pa.RecordBatch.from_arrays([c.slice(at, n) for c in batch.columns[:len(kept)]] + [
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32),
                                             signature[some].ravel().view(np.int64)),
                    pa.ListArray.from_arrays(ends.astype(np.int32), own.astype(np.uint32).view(np.int32))], schema.names)

    return df.select(*kept, text).mapInArrow(sketch, schema)


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose shingle sets have a Jaccard similarity of ``least`` or more."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(other, "b").join(one, "a") \
        .filter(shared >= least * (F.size("x") + F.size("y") - shared)).select("a", "b")


def shared_shingles(one: pa.ListArray, other: pa.ListArray) -> np.ndarray:
    """How many elements each set in ``one`` shares with each in ``other``."""
    n, m = len(one), len(other)
    row, col = (np.repeat(np.arange(len(x)), pa.compute.list_value_length(x).to_numpy()) for x in (one, other))
    flat = [x.flatten().to_numpy() for x in (one, other)]
    kinds, of = np.unique(np.concatenate(flat), return_inverse=True)
    x, y = of[:len(row)], of[len(row):]
    order = np.argsort(y, kind="stable")
    y, col = y[order], col[order]
    in_x, in_y = np.bincount(x, minlength=len(kinds)), np.bincount(y, minlength=len(kinds))
    # Rare elements are counted pair by pair, frequent ones by products of matrices.
    often = in_x * in_y > 64
    few = ~often[x]
    each = in_y[x[few]]
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    partner = col[np.repeat((np.cumsum(in_y) - in_y)[x[few]], each) + nth]
    shared = np.bincount(np.repeat(row[few], each) * m + partner, minlength=n * m).reshape(n, m).astype(np.float32)
    place = np.where(often, np.cumsum(often) - 1, -1)
    for at in range(0, int(often.sum()), 4096):
        parts = []
        for size, rows, elements in ((n, row, x), (m, col, y)):
            some = (place[elements] >= at) & (place[elements] < at + 4096)
            parts.append(np.zeros((size, 4096), np.float32))
            parts[-1][rows[some], place[elements[some]] - at] = 1
        shared += parts[0] @ parts[1].T
    return shared


def links_in_block(group: pa.Table, least: float) -> pa.RecordBatch:
    """Links ``a``, ``b`` from each text to the smallest id that it reaches inside a block, or between two."""
    sides = [group.filter(pa.compute.equal(group["side"], side)).combine_chunks() for side in (0, 1, 2)]
    one, other = (sides[0], sides[0]) if len(sides[0]) else sides[1:]
    a = b = lowest = ids = np.zeros(0, np.int64)
    if len(one) and len(other):
        x, y = (t["shingles"].combine_chunks() for t in (one, other))
        shared = shared_shingles(x, y)
        size, sizes = (pa.compute.list_value_length(t).to_numpy() for t in (x, y))
        a, b = np.nonzero(shared >= least * (size[:, None] + sizes[None, :] - shared.astype(float)))
        a, b = one["id"].to_numpy()[a], other["id"].to_numpy()[b]
        ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        a, b = at[:len(a)], at[len(a):]
        lowest, before = ids.copy(), None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, a, before[b])
            np.minimum.at(lowest, b, before[a])
    some = lowest != ids
    return pa.RecordBatch.from_pydict({"a": ids[some], "b": lowest[some]})


def links_between_classes(shared: DataFrame, texts: DataFrame, labels: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` among all texts of each band that holds more than one class.

    ``shared`` has ``band``, ``node`` and ``n``, the texts in the band; ``texts`` the ``size`` of each ``node``.
    """
    # With two texts in a band, their pair has been compared. Of bands that hold the same texts, one is enough.
    members = shared.filter("n > 2").select("band", "node").join(texts.select("node", "size"), "node") \
        .join(labels.select(F.col("id").alias("node"), "component"), "node", "left") \
        .withColumn("of", F.coalesce("component", "node"))
    mixed_bands = members.groupBy("band").agg(
        F.min("of").alias("low"), F.max("of").alias("high"), F.count(F.lit(1)).alias("rows"), F.sum("size").alias("total"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")) \
        .filter("low <> high").groupBy("x", "y", "rows", "total").agg(F.min("band").alias("band"))
    blocks = F.greatest(F.ceil(F.col("rows") / BLOCK), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    # Each block meets itself and every other block of its band once.
    dealt = written(members.select("band", "node").join(mixed_bands.select("band", blocks.alias("blocks")), "band")
                    .withColumn("own", F.pmod(F.xxhash64("node", "band"), "blocks").cast("int"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("node", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")), "blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else []
            for start, end in zip(cuts[:-1], cuts[1:]):
                if held and held[0].column(0)[0].as_py() != keys[start]:
                    yield links_in_block(pa.Table.from_batches(held), least)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield links_in_block(pa.Table.from_batches(held), least)

    rows = dealt.join(sets, F.col("node") == F.col("id")).select("block", "side", "id", "shingles")
    return written(rows.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long"), "links")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8,
                    words: int = 5, bands: int = 30, per_band: int = 6) -> DataFrame:
    """For each row ``key``, ``class_id``, ``kept`` and ``digest``, the MD5 of its text.

    Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of ``least`` or
    more; linked texts, directly or through others, are a class. ``class_id`` is its smallest key, and ``kept``
    is true for one row of each class. A text of fewer words is one shingle. Texts without words, or null, are
    classes of their own. With the default bands a pair of similarity 0.8 shares one, and so is compared, in 9,998 of
    10,000 cases.
    """
    blank = F.coalesce(F.col(text), F.lit(""))
    docs = df.select(F.col(key).alias("key"), F.unhex(F.md5(F.encode(blank, "UTF-8"))).alias("digest"),
                     F.monotonically_increasing_id().alias("id"), blank.alias("text"))
    docs = written(sketches(docs, "text", words, bands, per_band).withColumn("size", F.size("shingles")), "sketches")
    texts = written(docs.filter(F.size("bands") > 0).groupBy("digest")
                    .agg(F.min("id").alias("node"), F.first("bands").alias("bands"), F.first("size").alias("size")), "texts")
    members = texts.select("node", F.explode("bands").alias("band"))
    # A random member of each band: the one whose id is closest to the band's hash.
    full = members.groupBy("band").agg(F.min(F.col("node").bitwiseXOR(F.col("band"))).alias("any"), F.count(F.lit(1)).alias("n")) \
        .filter("n > 1").select("band", "n", F.col("any").bitwiseXOR(F.col("band")).alias("any"))
    shared = written(members.join(full, "band"), "bands")
    # And its most central one, who shares bands with most others: the text that a group's copies derive from.
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    central = shared.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("most"))
    pairs = written(shared.join(central, "band").select("node", F.explode(F.array(
        F.struct(F.col("most.weight").alias("weight"), F.col("most.node").alias("lead")),
        F.struct(F.lit(0).cast("long").alias("weight"), F.col("any").alias("lead")))).alias("to"))
        .select("node", "to.lead", "to.weight").filter("node <> lead")
        .groupBy(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b"))
        .agg(F.max("weight").alias("weight"), F.max("node").alias("node")), "pairs")
    # All comparisons look up sets by id, so the sets are dealt by id once and stay there.
    needed = shared.select(F.col("node").alias("id")).distinct()
    sets = docs.select("id", "shingles").repartition(shuffle_partitions(df.sparkSession), "id").join(needed, "id", "left_semi").persist()
    # Most texts of a class are linked by one comparison each; other pairs matter only between classes.
    best = pairs.groupBy("node").agg(F.max(F.struct("weight", "a", "b")).alias("best")).select("best.a", "best.b").distinct()
    links = written(similar(best, sets, least), "links")
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    labels, _ = connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    known = pairs.join(labels.select(F.col("id").alias("a"), F.col("component").alias("of_a")), "a", "left") \
        .join(labels.select(F.col("id").alias("b"), F.col("component").alias("of_b")), "b", "left") \
        .select("a", "b", F.coalesce("of_a", "a").alias("of_a"), F.coalesce("of_b", "b").alias("of_b")) \
        .filter("of_a <> of_b")
    more = written(similar(known.join(best, ["a", "b"], "left_anti").select("a", "b"), sets, least), "links")
    links = links.union(more.select("a", "b"))
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    labels, _ = connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    rest = links_between_classes(shared, texts, labels, sets, least)
    if not rest.isEmpty():
        links = links.union(rest)
        ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
        labels, _ = connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sets.unpersist()
    nodes = texts.select("digest", "node").join(labels.withColumnRenamed("id", "node"), "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("of"))
    rows = docs.select("key", "digest", "id").join(nodes, "digest", "left").withColumn("of", F.coalesce("of", "id"))
    first = rows.groupBy("of").agg(F.min(F.struct(F.col("key").isNull(), "key", "id")).alias("first"))
    return rows.join(first, "of").select(F.col("key").alias(key), F.col("first.key").alias("class_id"),
                                         (F.col("id") == F.col("first.id")).alias("kept"), "digest")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text")).drop("digest")
