"""Near-duplicate texts and vectors against comparisons of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import neardups, shingles, vectordups


def classes(keys, linked):
    """The smallest key that each key reaches through links."""
    low = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != low[b]
            low[a] = low[b] = least
    return low


def shingle_set(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_signatures_agree_as_often_as_sets_overlap():
    elements = shingles.mixed(np.arange(1, 5, dtype=np.uint64))
    weights = np.array([2.5, 1, 0.3, 1.2, 1, 0.3])
    signature = neardups.dart_minhash(elements[[0, 1, 2, 0, 1, 2]], np.array([0, 0, 0, 1, 1, 1]), 3, 20_000, weights)
    assert abs((signature[0] == signature[1]).mean() - 2.5 / 3.8) < 0.02
    assert (signature[2] == neardups.EMPTY).all()
    assert len(shingles.shingle_hashes(np.frombuffer(b"two words", np.uint8), np.array([0, 9]), 5)[0]) == 1
    few, many = shingles.mixed(np.arange(6, dtype=np.uint64)), shingles.mixed(np.arange(3000, dtype=np.uint64))
    signature = neardups.dart_minhash(np.concatenate([few[:4], few[2:], many, many[1000:]]), np.repeat([0, 1, 2, 3], [4, 4, 3000, 2000]), 4, 4000)
    assert abs((signature[0] == signature[1]).mean() - 1 / 3) < 0.04
    assert abs((signature[2] == signature[3]).mean() - 2 / 3) < 0.04


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    shared = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 40, 200])) + shared * rng.randint(0, 1)
        for _ in range(rng.randint(1, 12)):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.05]) else w for w in base]
            texts.append(" ".join(copy))
    texts += ["", None, " \n", "three short words", "three  short words", "word " * 30_000, "word " * 30_001]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    out = neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = [shingle_set(t or "") for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = classes(range(len(texts)), links)
    assert len(out) == len(rows) and {r.doc_id: r.class_id for r in out} == want
    assert sum(r.kept for r in out) == len(set(want.values()))


@pytest.mark.parametrize("block", [1024, 16])
def test_pairs_among_texts_of_one_form_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(neardups, "BLOCK", block)
    form = [f"form{i}" for i in range(400)]
    rows = []
    for i in range(60):  # letters i and i + 100 share half of what they add to the form
        own = [f"own{i}x{j}" for j in range(52)]
        rows += [(i, " ".join(form + own)), (i + 100, " ".join(form + own[:26] + [f"other{i}x{j}" for j in range(26)]))]
    sets = {i: shingle_set(t) for i, t in rows}
    close = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert close == {(i, i + 100) for i in range(60)}
    out = neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in out} == {i: i % 100 for i in sets}


def test_no_texts_no_classes(spark):
    df = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert [(r.doc_id, r.kept) for r in neardups.near_duplicates(df).collect()] == [(None, True)]
    assert neardups.near_duplicates(df.limit(0)).count() == 0


def test_vectors_link_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectordups, "BLOCK", 16)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 24))
    rows = [(base[i % 12] + rng.normal(size=24) * rng.choice([0.01, 0.1, 0.2])).tolist() for i in range(150)]
    rows += [rows[0], rows[0], (2 * np.array(rows[1])).tolist()]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, unit string")
    out = {r.vec_id: r for r in vectordups.near_vectors(df).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    cosine = unit @ unit.T
    close = cosine >= 0.95
    np.fill_diagonal(close, False)
    low = classes(range(len(rows)), np.argwhere(close).tolist())
    assert len(out) == len(rows) + len(odd)
    found = np.array([out[i].n_links for i in range(len(rows))])
    assert (found <= close.sum(axis=1)).all() and found.sum() >= 0.995 * close.sum()
    assert sum(out[i].component_id == low[i] for i in low) >= 0.99 * len(low)
    assert all(out[i].n_links == 0 and out[i].kept for i in range(len(rows), len(out)))
    assert vectordups.near_vectors(df.filter(F.lit(False))).count() == 0
