"""Packing of tokenised documents into as few sequences of fixed length as possible.

Best-fit packing looks for the fullest sequence that still has room for a piece. That search
needs the lengths only, of which there are no more than tokens in a sequence. So the plan is made
over the histogram of lengths, which is of bounded size, and says where the first, second, ...
piece of each length goes. The pieces are then ranked within their length and take their places
by a join.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.scans import written
from quarry.sources.tables import read_table

#: Words whose ids a task remembers; when full, it starts afresh.
REMEMBERED_WORDS = 400_000
#: Characters that split words in Python but are symbols to the tokenizer, and the mark between words.
MARK = "\x01"
SEPARATORS = MARK + "\x1c\x1d\x1e\x1f"
#: Texts that are encoded together.
TEXTS_AT_ONCE = 256
#: Counts of pieces by length and partition that are broadcast, about 100 MB; 4096 lengths in 500 partitions.
BROADCAST_COUNTS = 1 << 21


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, encoded when first met.

    The tokenizer never merges across white space, so a text's ids are those of its words in a row,
    and looking up the many repeated words is much faster than encoding them again.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.mark = self.encode(MARK)
        self.letters = byte_letters()
        self.tails = {t: self.encode(t).tobytes() for t in ("", ",", ".")}
        # Whether this file's normaliser and splitter do what plain() assumes.
        self.is_plain = all(self.plain(w) == self.encode(w).tobytes() for w in ("Plain", "\u00c9t\u00e9,", "\u00dcber.", "a"))

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def plain(self, word: str) -> bytes | None:
        """Ids of a word of letters, maybe with a comma or full stop, from the vocabulary's merges alone."""
        core = word.rstrip(",.")
        tail, small = self.tails.get(word[len(core):]), core.lower()
        if tail is None or not core.isalpha() or not small.isalpha():
            return None
        if not core.isascii():
            if unicodedata.normalize("NFC", core) != core or "\u03a3" in core:
                return None
            small = small.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(small)]).tobytes() + tail

    def learn(self, words: set[str]) -> None:
        """Encodes new words; those that aren't plain many at a time, with a mark to tell their ids apart."""
        odd = []
        for word in words:
            ids = self.plain(word) if self.is_plain else None
            if ids is None:
                odd.append(word)
            else:
                self[word] = ids
        if len(self.mark) != 1:
            self.update((w, self.encode(w).tobytes()) for w in odd)
            return
        for at in range(0, len(odd), 512):
            some = odd[at:at + 512]
            ids = self.encode(f" {MARK} ".join(some))
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids)).tolist()
            raw, start = ids.tobytes(), 0
            for word, end in zip(some, ends, strict=True):
                self[word] = raw[4 * start:4 * end]
                start = end + 1

    def of(self, texts: list[str]) -> list[bytes]:
        plain = [None if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self.learn(set().union(*filter(None, plain)).difference(self))
        return [self.encode(t).tobytes() if words is None else b"".join(map(self.__getitem__, words))
                for t, words in zip(texts, plain)]


def tokenize(df: DataFrame, tokenizer: str, text: str = "text", capacity: int = 4096, end_id: int = 1,
             with_ids: bool = True, count: bool = False) -> DataFrame:
    """A row for each piece of each row's ids: the other columns of ``df``, then ``piece`` (from 0),
    ``start`` (ids before it), ``length``, ``ids_crc32`` and, if ``with_ids``, ``ids``.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read, whose words end at
    white space. ``end_id`` closes each document, so a null or empty text makes one piece of one id.
    Texts of more than ``capacity`` ids are cut into pieces of that many, the last being the rest.
    With ``count`` there is also ``nth``, how many pieces ahead in the same partition have the same length.
    """
    made = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType()}
    if with_ids:
        made["ids"] = T.ArrayType(T.IntegerType(), False)
    if count:
        made["nth"] = T.LongType()
    kept = [c for c in df.columns if c != text and c not in made]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(k, v) for k, v in made.items()])
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = WordIds(tokenizer), np.zeros(capacity + 1, np.int64)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            row, piece, start, length, crc, parts = [], [], [], [], [], []
            for i, ids in enumerate(words.of([t or "" for t in batch.column(len(kept)).to_pylist()])):
                ids += end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        parts.append(part)
            columns = [c.take(pa.array(row, pa.int64())) for c in batch.columns[:len(kept)]]
            columns += [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4"))))
            if count:
                columns.append(pa.array(number(np.array(length, np.int64), seen)))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *made])

    return df.select(*kept, text).mapInArrow(pieces, schema)


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit placing of ``counts[length]`` pieces of each length, longest first.

    Returns runs (length, first rank, pieces per sequence, first sequence, offset): from its first rank
    on, a run fills consecutive sequences with so many pieces of that length each, from that offset.
    The fullest sequence with room for a piece stays so until it has no more room for such pieces, so
    equally full sequences are dealt with together.
    """
    runs, free, levels, sequences = [], {}, [], 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in free:
                insort(levels, room)
            free.setdefault(room, []).append((first, n))

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(levels, length)
            if at < len(levels):
                room = levels[at]
                first, n = free[room].pop()
                if not free[room]:
                    del free[room], levels[at]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(left, room // length)
            used = min(n, left // each)
            runs.append((length, rank, each, first, capacity - room))
            put(room - each * length, first, used)
            put(room, first + used, n - used)
            rank, left = rank + each * used, left - each * used
    return runs


def number(sizes: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many rows ahead of each have the same size. ``seen`` holds the counts so far, by size, and takes in ``sizes``."""
    some = pd.Series(sizes)
    out = some.groupby(some).cumcount().to_numpy() + seen[sizes]
    seen += np.bincount(sizes, minlength=len(seen))
    return out


def numbered(size: str, capacity: int) -> Column:
    """How many rows ahead in the same partition have the same ``size``. Rows stay where they are."""
    def count(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(capacity + 1, np.int64)
        for some in sizes:
            yield pd.Series(number(some.to_numpy(), seen))

    return F.pandas_udf(count, "long")(size)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence where each begins.

    ``pieces`` has a column ``length`` of 1 to ``capacity``. No sequence holds more than ``capacity``
    tokens, and none has a gap before its last piece. An empty table gives an empty one.

    Pieces are ranked within their length by their number in their partition and the pieces of that length in earlier
    ones. These counts are broadcast if there are no more than ``BROADCAST_COUNTS``, so the pieces themselves, with their ids,
    needn't move. More of them are joined as Spark sees fit.
    """
    return placed(pieces.withColumn("nth", numbered("length", capacity)), capacity)


def pack_texts(df: DataFrame, tokenizer: str, capacity: int = 4096, **how) -> DataFrame:
    """``tokenize`` and ``pack`` in one, which counts the pieces as they are made."""
    return placed(tokenize(df, tokenizer, capacity=capacity, count=True, **how), capacity)


def placed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pack`` for pieces that are already numbered by ``nth`` within partition and length."""
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset", "nth")]
    rows = written(pieces.select(F.struct(*own).alias("row"), F.col("length").cast("int").alias("size"), F.spark_partition_id().alias("part"), "nth"), "pieces")
    held = written(rows.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r["size"]: r["n"] for r in held.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    by_length: dict[int, list] = {}
    for length, *run in plan_best_fit(counts, capacity):
        by_length.setdefault(length, []).append(tuple(run))
    plan = pieces.sparkSession.createDataFrame(list(by_length.items()), "of int, runs array<struct<rank:long,each:long,first:long,at:long>>")
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    run = F.element_at(F.filter("runs", lambda r: r["rank"] <= F.col("rank")), -1)
    place = F.col("rank") - F.col("run.rank")
    return rows.join(F.broadcast(before) if held.count() <= BROADCAST_COUNTS else before, ["size", "part"]) \
        .withColumn("rank", F.col("before") + F.col("nth")) \
        .join(F.broadcast(plan), F.col("size") == F.col("of")).withColumn("run", run) \
        .select("row.*", (F.col("run.first") + F.floor(place / F.col("run.each"))).alias("sequence_id"),
                (F.col("run.at") + place % F.col("run.each") * F.col("size")).alias("offset"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 4096 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pack_texts(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), with_ids=False)
