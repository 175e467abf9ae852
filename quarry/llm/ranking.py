"""Lexical search the other way round: the documents stream through an index of the queries.

A set of items to search for is much smaller than the documents. So the inverted index is built over the
terms of the items and broadcast, and each document's term counts are looked up in it. A first pass over the
texts counts the terms that items have; these small counts give the statistics of the corpus and are then
scored. Each task keeps the best documents of each item in a heap of bounded size, and the heaps are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.scans import written
from quarry.sources.tables import read_table

#: Items, and bytes of their texts, about, that one index holds; more items are searched for in several passes.
ITEMS, ITEM_BYTES = 4096, 1 << 24
#: Documents scored together.
TEXTS_AT_ONCE = 512
#: What each byte of UTF-8 stands for in terms: ASCII letters in lower case, digits and all bytes
#: of other characters count, the rest separates.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The runs of ASCII letters, digits and characters beyond ASCII in a UTF-8 text; only A to Z are lower-cased."""
    return text.translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each row of ``docs`` (``key``, ``text``): ``key``, ``n``, how many terms it has, and ``terms`` and ``times``,
    the numbers and counts of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            n, found = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = terms(text or b"")
                counts = Counter(map(number, words))
                counts.pop(None, None)
                n.append(len(words))
                found.append(counts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                                              pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))], ["key", "n", "terms", "times"])

    return docs.mapInArrow(run, "key long, n long, terms array<int>, times array<long>")


class ItemIndex:
    """For each term the items that have it, with the term's weight times its occurrences in the item."""

    def __init__(self, items: list[Counter], weights: dict[int, int], terms: int):
        entries = sorted((term, item, times * weights.get(term, 0)) for item, counts in enumerate(items) for term, times in counts.items())
        of, self.items, self.weights = np.array(entries, np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(of, np.arange(terms + 1))
        self.size = len(items)

    def scores(self, sizes: np.ndarray, terms: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Scores of documents, one a row, for each item. ``sizes`` says how many of ``terms`` each document has,
        ``parts`` what each adds per unit of weight."""
        each = self.starts[terms + 1] - self.starts[terms]
        entry = np.repeat(self.starts[terms] - np.cumsum(each) + each, each) + np.arange(each.sum())
        row = np.repeat(np.repeat(np.arange(len(sizes)), sizes), each)
        out = np.zeros(len(sizes) * self.size, np.int64)
        np.add.at(out, row * self.size + self.items[entry], self.weights[entry] * np.repeat(parts, each))
        return out.reshape(len(sizes), self.size)


def best_documents(counts: DataFrame, index: ItemIndex, documents: int, length: int, k: int) -> DataFrame:
    """The best ``k`` rows of each task for each item: ``item``, ``key`` and ``score``."""
    shared = counts.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.size)]
        least = np.ones(index.size, np.int64)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            keys, n = batch["key"].to_numpy(), batch["n"].to_numpy()
            sizes = pc.list_value_length(batch["terms"]).to_numpy()
            found, times = (batch[c].flatten().to_numpy() for c in ("terms", "times"))
            norm = np.repeat(75 + 25 * n * documents // length, sizes)
            scores = index.scores(sizes, found, 1_000_000_000 * times // (1000 * times + 12 * norm))
            for row, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                entry, heap = (int(scores[row, item]), -int(keys[row])), heaps[item]
                if len(heap) < k:
                    heappush(heap, entry)
                else:
                    heappushpop(heap, entry)
                if len(heap) == k:
                    least[item] = heap[0][0]
        best = [(item, -key, score) for item, heap in enumerate(heaps) for score, key in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*best) if best else ((), (), ()))], ["item", "key", "score"])

    return counts.mapInArrow(run, "item long, key long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` rows of ``docs`` that match each row of ``items`` best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Scores are whole numbers in the manner of BM25: rare terms count more, repeats ever less, and long documents
    need more of them. A term that an item repeats counts as often. Equal scores rank by the smaller key; documents
    that share no weighty term with an item aren't listed, so an item may have fewer than ``k``, or none.
    Null and empty texts have no terms. A document without a key counts in the statistics but isn't listed. Documents
    that repeat a key are listed each; of items that are equal in all, one stays. Keys are whole numbers.
    """
    spark = docs.sparkSession
    corpus = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    wanted = items.select(F.col(item).cast("long").alias("item"), F.col(text).alias("text")).distinct()
    count, size = wanted.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-count // ITEMS), -(-size // ITEM_BYTES))
    found = []
    for nth in range(passes):
        some = wanted.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == nth).collect()
        named = [Counter(terms((r["text"] or "").encode())) for r in some]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*named)))}
        counts = written(term_counts(corpus, vocabulary), "term-counts")
        documents, length = counts.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
        holding = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()
        weights = {r["term"]: math.floor(1000 * math.log((2 * documents + 2) / (2 * r["n"] + 1))) for r in holding}
        index = ItemIndex([Counter({vocabulary[t]: n for t, n in c.items()}) for c in named], weights, len(vocabulary))
        ids = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(some)], "item long, item_id long")
        best = best_documents(counts.filter("key is not null and size(terms) > 0"), index, documents, length, k)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
        found.append(best.withColumn("rank", rank).filter(F.col("rank") <= k).join(F.broadcast(ids), "item")
                     .select("item_id", "rank", F.col("key").alias("doc_id"), "score"))
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents most like each benchmark item, as candidates for contamination."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
