"""Spelling variants, vector search and lexical search against plain loops over all pairs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import ranking, spelling, topk


def one_edit(a, b):
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[same + 1:] in (b[same:], b[same + 1:]) or a[same:] == b[same + 1:])


def variants(counts):
    """The expected rows of ``spelling_variants``."""
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if abs(len(w) - len(word)) < 2 and one_edit(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    rows = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, counts[word], len(near[word]), counts[form] if form else None))
    return sorted(rows)


@pytest.fixture(scope="module")
def vocabulary():
    """Made-up words, many of them one edit apart, one of them very long."""
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 8))): int(5 * 3 ** rng.randint(0, 7)) for _ in range(700)}
    return counts | {"a" * n: 5 ** (n - 4) for n in range(6, 14)} | {"long" * 500: 5, "long" * 500 + "s": 50}


@pytest.mark.parametrize("words_of_an_index", [1 << 16, 150])
def test_variants_equal_a_loop_over_all_pairs(spark, vocabulary, monkeypatch, words_of_an_index):
    monkeypatch.setattr(spelling, "WORDS", words_of_an_index)  # 150: groups are cut into several indexes
    rows = [(w, n - 1) for w, n in vocabulary.items()] + [(w, 1) for w in vocabulary] + [("short", 900), ("", 9), (None, 9)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert sorted(tuple(r) for r in got.collect()) == variants(vocabulary)


def test_index_finds_either_half():
    index = spelling.WordIndex(["master", "masters", "matter", "muster"])
    found = {side: [index.words[i] for i in index.one_error(["master"], side)[1]] for side in (True, False)}
    assert found == {True: ["masters"], False: ["matter", "muster"]} or found == {True: ["masters"], False: ["muster"]}


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße straße STRAßE; Émile émile_émile", None, "", "short ЖlettersЖ letters2letters", "letters " * 30_000]
    got = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.word: r.n for r in got.collect()} == {"straße": 3, "letters": 30_003}
    assert spelling.spelling_variants(got.filter("false")).count() == 0


def best_products(rows, k):
    """``rows`` are (key, asks, vector), vectors of one length."""
    vectors = np.array([v for *_, v in rows], object)
    out = []
    for i, (key, asks, vector) in enumerate(rows):
        if asks:
            scores = [(-min(max(int(s), -2**63), 2**63 - 1), rows[j][0]) for j, s in enumerate(vectors @ np.array(vector, object)) if j != i]
            out += [(key, rank, other, -score) for rank, (score, other) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("largest", [20, 1 << 40])
def test_products_equal_a_loop_over_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(topk, "ANNULUS", 64)
    monkeypatch.setattr(topk, "GROUP", 16)
    rng = np.random.default_rng(5)
    centres = rng.integers(-largest, largest + 1, (6, 8))
    rows = [(i, i % 10 == 0, (centres[i % 6] + rng.integers(-2, 3, 8)).tolist()) for i in range(900)]
    rows += [(1000 + i, i < 3, rows[0][2]) for i in range(200)] + [(2000, True, [0] * 8)]  # many copies, a zero vector
    table = spark.createDataFrame(rows, "vec_id long, asks boolean, vector array<long>").repartition(5)
    without = spark.createDataFrame([(None, True, [1] * 8), (3000, True, None), (3001, True, [None] * 8)], table.schema)
    got = topk.largest_products(table.union(without), F.col("asks"), k=7, pivots=9)
    assert sorted(tuple(r) for r in got.collect()) == best_products(rows, 7)


def test_far_annuli_are_not_searched(monkeypatch):
    """Two distant clusters: a query of one never compares itself with the other."""
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-3, 4, (50, 4)) + c for c in ([900, 0, 0, 0], [0, 900, 0, 0])])
    space = topk.Space(vectors, float((vectors ** 2).sum(axis=1).max()), 2, 0)
    distances = space.distances(space.lifted(vectors))
    rows = pa.table({"vector": vectors.tolist(), "id": np.arange(100), "key": np.arange(100), "pivot": distances.argmin(axis=1),
                     "distance": distances.min(axis=1), "annulus": np.arange(100) // 50})
    queries = pa.table({"vector": vectors[:1].tolist(), "id": [0], "key": [0], "least": topk.kth_best(vectors[:50], np.array([0]), 5)})
    seen = []
    monkeypatch.setattr(topk, "products", lambda a, b: seen.append(len(b)) or a @ b.T)
    assert topk.best_in(queries, rows, space, 4, 5).num_rows == 5
    assert seen == [50]


def test_few_vectors_and_short_ones(spark):
    rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.largest_products(table, F.col("vec_id") == 1)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, 0)]
    assert topk.largest_products(table.filter("false"), F.lit(True)).count() == 0


def ranked(docs, items, k):
    """The expected rows of ``rank_documents``."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(key, Counter(terms(text))) for key, text in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scores = []
        for key, c in counts:
            m = 75 + 25 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0 and key is not None:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("items_of_an_index", [4096, 2])
def test_ranking_equals_a_loop_over_all_documents(spark, monkeypatch, items_of_an_index):
    monkeypatch.setattr(ranking, "ITEMS", items_of_an_index)  # 2: several passes
    rng = random.Random(2)
    words = ["Ärger", "ärger", "x y", "KELVINK", "l m", "1st", "e-mail", "a_b"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(300)]
    docs = list(enumerate(texts)) + [(400 + i, texts[0]) for i in range(30)] + [(500, None), (501, ""), (502, "?!"), (None, "w1 w2"), (503, "w1 w5 " * 40_000)]
    items = [(i, " ".join(rng.choices(words, k=9))) for i in range(6)] + [(7, "unheard"), (8, None), (9, "")]
    got = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit(1)).repartition(6),
                                 spark.createDataFrame(items + items[:1], "item_id long, text string"), k=12)
    assert sorted(tuple(r) for r in got.collect()) == ranked(docs, items, 12)


def test_ranking_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.filter("false"), items).count() == 0
    assert ranking.rank_documents(docs, items.filter("false")).count() == 0
