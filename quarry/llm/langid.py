"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over a text's UTF-8 bytes, each keeps its strongest response in a window
(max pooling), and a softmax layer turns these into language probabilities. The network is trained in
numpy on the Spark driver from a bounded sample of labelled texts, then applied to every text in tasks,
window by window, and the windows' probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.shingles import text_chunks
from quarry.sources.tables import read_table

#: Bytes in a window.
WINDOW = 256
#: Filters of these widths in bytes, so many each.
WIDTHS, FILTERS = (2, 4, 6), 12
#: Labelled texts of each language that the network learns from, at most.
SAMPLE = 600
#: Characters of each of these that it learns from: a random stretch of longer texts.
STRETCH = 1 << 14
UNKNOWN = "und"


def small(data: np.ndarray) -> np.ndarray:
    """Bytes with ASCII capitals made small, and all that is neither a letter nor beyond ASCII made a space."""
    out = np.where((data >= 65) & (data <= 90), data + 32, data)
    return np.where((out >= 128) | ((out >= 97) & (out <= 122)), out, 32).astype(np.uint8)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of ``WINDOW`` bytes (the last filled up with spaces), and whose each is."""
    sizes = np.diff(offsets)
    n = -(-sizes // WINDOW)
    out = np.full(n.sum() * WINDOW, 32, np.uint8)
    shift = np.cumsum(n * WINDOW) - n * WINDOW - offsets[:-1]
    out[np.arange(len(data)) + np.repeat(shift, sizes)] = small(data)
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), n)


@dataclass
class ByteNetwork:
    """``filters``: for each width an array (width, 256, filters) of weights by place and byte."""
    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, x: np.ndarray, with_places: bool = False):
        """The pooled response of every filter to each window, and where it was strongest."""
        pooled, places = [], []
        for f in self.filters:
            width = len(f)
            # Two neighbouring bytes are one index, so a filter takes half as many look-ups.
            two = (f[0::2, :, None, :] + f[1::2, None, :, :]).reshape(width // 2, 65536, -1)
            code = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
            n = WINDOW - width + 1
            total = two[0][code[:, :n]]
            for j in range(1, width // 2):
                total += two[j][code[:, 2 * j:2 * j + n]]
            if with_places:
                places.append(total.argmax(axis=1))
            pooled.append(total.max(axis=1))
        return (np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0), places) if with_places \
            else np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        scores = (self.responses(x) @ self.weights + self.offset).astype(float)
        share = np.exp(scores - scores.max(axis=1, keepdims=True))
        return share / share.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], steps: int = 700, batch: int = 96, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fits a network to random windows of the texts by Adam; every language counts alike."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    x, owner = [], []
    for _, _, data, offsets in text_chunks(pa.array(texts, pa.string())):
        some, of = windows(data, offsets)
        x.append(some)
        owner.append(of + (owner[-1].max() + 1 if owner and len(owner[-1]) else 0))
    x, owner = np.concatenate(x), np.concatenate(owner)
    y = np.array([names.index(v) for v in languages])[owner]
    by_language = [np.flatnonzero(y == i) for i in range(len(names))]
    hidden = FILTERS * len(WIDTHS)
    net = ByteNetwork(names, [rng.normal(0, 0.3 / w, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.zeros(hidden, np.float32), rng.normal(0, 0.1, (hidden, len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    values = [*net.filters, net.bias, net.weights, net.offset]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(rows, -(-batch // len(names))) for rows in by_language if len(rows)])
        some, truth = x[pick], y[pick]
        pooled, places = net.responses(some, with_places=True)
        scores = pooled @ net.weights + net.offset
        share = np.exp(scores - scores.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        share[np.arange(len(pick)), truth] -= 1
        share /= len(pick)
        back = (share @ net.weights.T) * (pooled > 0)
        slopes = []
        for i, (f, at) in enumerate(zip(net.filters, places)):
            slope, own = np.zeros_like(f), back[:, i * FILTERS:(i + 1) * FILTERS]
            for j in range(len(f)):
                np.add.at(slope[j], (some[np.arange(len(pick))[:, None], at + j], np.arange(FILTERS)), own)
            slopes.append(slope)
        slopes += [back.sum(axis=0), pooled.T @ share, share.sum(axis=0)]
        for v, g, m, s in zip(values, slopes, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def sample(df: DataFrame, text: str, language: str, most: int) -> list:
    """About ``most`` labelled texts of each language, by a hash of the text, repeated texts once."""
    known = df.filter(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(language).agg(F.count_distinct(F.xxhash64(text))).collect()}
    if not counts:
        return []
    rates = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, most / n))])
    chance = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64(text, F.lit(1)), F.greatest(F.length(text) - STRETCH, F.lit(1))) + 1
    return known.filter(chance < F.element_at(rates, F.col(language))) \
        .select(F.substring(F.col(text), start.cast("int"), F.lit(STRETCH)).alias("text"), F.col(language).alias("language")).distinct() \
        .orderBy(F.xxhash64("text"), "language").limit(2 * most * len(counts)).collect()


def identify(df: DataFrame, net: ByteNetwork | None, text: str = "text") -> DataFrame:
    """The other columns of ``df`` with ``lang_pred`` and ``score``, the network's mean confidence in it (0 to 1).

    A null text, one without letters, and every text if there is no network, get ``und`` and 0.
    """
    kept = [c for c in df.columns if c not in (text, "lang_pred", "score")]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n, data, offsets in text_chunks(batch.column(len(kept))):
                best, score = [UNKNOWN] * n, np.zeros(n)
                if net is not None and len(data):
                    x, owner = windows(data, offsets)
                    each = np.concatenate([net.probabilities(x[i:i + 512]) for i in range(0, len(x), 512)])
                    share = np.zeros((n, len(net.languages)))
                    np.add.at(share, owner, each)
                    share /= np.maximum(1, np.bincount(owner, minlength=n))[:, None]
                    best, score = [net.languages[i] for i in share.argmax(axis=1)], share.max(axis=1)
                yield pa.RecordBatch.from_arrays([c.slice(at, n) for c in batch.columns[:len(kept)]]
                                                 + [pa.array(best, pa.string()), pa.array(score)], schema.names)

    has_letter = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    out = df.select(*kept, F.when(has_letter, F.col(text)).alias(text)).withColumn("_letters", has_letter)
    kept, schema = [*kept, "_letters"], T.StructType([*schema.fields[:-2], T.StructField("_letters", T.BooleanType()), *schema.fields[-2:]])
    out = out.select(*kept, text).mapInArrow(predict, schema)
    return out.select(*kept[:-1], F.when(F.col("_letters"), F.col("lang_pred")).otherwise(F.lit(UNKNOWN)).alias("lang_pred"),
                      F.when(F.col("_letters"), F.col("score")).otherwise(F.lit(0.0)).alias("score"))


def learn(df: DataFrame, text: str = "text", language: str = "lang", most: int = SAMPLE) -> ByteNetwork | None:
    """A network for the languages in ``df``, from about ``most`` texts each; None without any labelled text."""
    rows = sample(df, text, language, most)
    return train([r["text"] for r in rows], [r["language"] for r in rows]) if rows else None


def held_out(key: Column) -> Column:
    """A fixed quarter of the documents, which training leaves out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    docs = read_table(spark, root, "documents")
    net = learn(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), net)
