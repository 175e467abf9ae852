"""Sharding, mixing and packing: exact sizes, nothing lost, nothing twice."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import mixing, packing, scans, sharding

DOCS = "doc_id long, text string, source string, shard string, _block string"
#: Odd rows: nulls everywhere, repeated rows and keys, an empty and a long text, columns named like results.
ROWS = [(1, "one two", "a", "x", "y"), (1, "one two", "a", "x", "y"), (None, None, None, None, None), (2, "", "a", None, "z"),
        (3, "word " * 9000, "b", "x", "y"), (1, "other", "b", "x", "y")]


@pytest.fixture(scope="module")
def tokenizer():
    return packing.tokenizer_path("word_bpe_49k.json")


def test_matrix_has_the_wanted_sums():
    rows = [0, 5, 1000, 3, 123457]
    matrix = np.array(sharding.communication_matrix(rows, 7, seed=3))
    assert matrix.sum(axis=1).tolist() == rows
    assert np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_draws_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    draws = np.bincount([sharding.draw_hypergeometric(6, 9, 5, rng) for _ in range(20_000)], minlength=6) / 20_000
    truth = np.bincount(np.random.default_rng(1).hypergeometric(6, 9, 5, 200_000), minlength=6) / 200_000
    assert np.abs(draws - truth).max() < 0.015
    assert abs(sharding.draw_hypergeometric(10**12, 10**12, 10**10, rng) - 5 * 10**9) < 10**6


def test_shards_are_gapless_and_equal(spark, monkeypatch):
    monkeypatch.setattr(scans, "ROWS_PER_BLOCK", 16)
    df = spark.range(1003, numPartitions=5).select(F.col("id").alias("doc_id"), F.lit("old").alias("slot"))
    rows = sharding.shard_rows(df, 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251]
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    in_order = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert abs(np.corrcoef([r.doc_id for r in in_order], range(1003))[0, 1]) < 0.15


def test_shards_of_odd_rows(spark):
    df = spark.createDataFrame(ROWS, DOCS)
    assert Counter(r.shard for r in sharding.shard_rows(df, 3).collect()) == {0: 2, 1: 2, 2: 2}
    assert sharding.shard_rows(df.limit(0), 3).count() == 0


def test_power_meets_the_target():
    tokens = [900, 90, 10]
    power = mixing.smallest_power(lambda p: mixing.entropy(mixing.tempered(tokens, p)) <= 0.7)
    assert mixing.entropy(mixing.tempered(tokens, power)) == pytest.approx(0.7, abs=1e-6)
    assert mixing.smallest_power(lambda p: True) == 0 and mixing.smallest_power(lambda p: False) == 1


def test_mix_loses_nothing_and_follows_weights(spark, monkeypatch):
    monkeypatch.setattr(scans, "ROWS_PER_BLOCK", 16)
    df = spark.range(1000).select("id", F.when(F.col("id") < 900, "big").when(F.col("id") < 990, "mid").alias("source"),
                                  (F.col("id") % 7 + 1).alias("tokens"))
    rows = mixing.mix_sources(df, max_repeats=3).collect()
    seen = Counter(r.id for r in rows)
    assert len(seen) == 1000 and max(seen.values()) == 3
    assert all(n == 1 for i, n in seen.items() if i < 900)
    total = sum(r.tokens for r in rows)
    for source in ("big", "mid", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.tokens for r in own) / total == pytest.approx(own[0].weight, abs=0.01)
        assert all(0 <= r.position < 1 for r in own)


def test_rows_repeat_as_in_the_mix(spark, monkeypatch):
    monkeypatch.setattr(scans, "ROWS_PER_BLOCK", 16)
    df = spark.range(1000).select("id", F.when(F.col("id") < 700, "big").when(F.col("id") < 900, "mid").alias("source"), F.lit(3).alias("tokens"))
    for most in (1, 1.5, 3):
        rows = mixing.repeat_rows(df, max_repeats=most).collect()
        want = Counter(r.source for r in mixing.mix_sources(df, max_repeats=most).collect())
        assert Counter(r.source for r in rows) == want and len({r.id for r in rows}) == 1000
    assert mixing.repeat_rows(df.limit(0)).count() == 0


def test_mix_within_a_budget(spark):
    df = spark.range(1000).select("id", F.lit("a").alias("source"), F.lit(10).alias("tokens"))
    rows = mixing.mix_sources(df, budget=2500).collect()
    assert len(rows) == len({r.id for r in rows}) == 250
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_plan_fills_sequences():
    rng = np.random.default_rng(0)
    counts = Counter(rng.integers(1, 101, 5000).tolist())
    used, ranks = Counter(), Counter()
    for length, rank, each, first, offset in packing.plan_best_fit(counts, 100):
        assert rank == ranks[length]
        n = next((r for l, r, *_ in sorted(packing.plan_best_fit(counts, 100)) if l == length and r > rank), counts[length]) - rank
        for i in range(n):
            assert offset + i % each * length == used[first + i // each]
            used[first + i // each] += length
        ranks[length] += n
    assert ranks == counts and max(used.values()) <= 100
    assert len(used) <= 1.01 * sum(k * n for k, n in counts.items()) / 100 + 1


def test_packing_keeps_all_tokens(spark, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    df = spark.createDataFrame(ROWS, DOCS).select("doc_id", "text", "shard")
    rows = packing.pack_texts(df, tokenizer).collect()
    assert len({r.sequence_id for r in rows}) == len({r.sequence_id for r in packing.pack(packing.tokenize(df, tokenizer)).collect()})
    want = Counter()
    for _, text, _, shard, _ in ROWS:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        want.update((shard, i, tuple(ids[at:at + 4096])) for i, at in enumerate(range(0, len(ids), 4096)))
    assert Counter((r.shard, r.piece, tuple(r.ids)) for r in rows) == want
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and r.length == len(r.ids)
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and len(ends) == 3
    assert packing.pack(packing.tokenize(df.limit(0), tokenizer)).count() == 0


def test_words_encode_as_whole_texts_do(tokenizer):
    words = packing.WordIds(tokenizer)
    texts = ["It's ÉTÉ, naïve. İx ΣΑΣ", "a\x1cb c\x01 \x01", "é #*$ 12,5 <|endoftext|>", "", " \n", "中文 \U0001f600."]
    assert words.of(texts) == [words.encode(t).tobytes() for t in texts] and words.is_plain


def test_jobs_cover_every_document(spark, odd_dir):
    n = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
    assert sharding.shard_documents(spark, odd_dir).count() == n
    assert mixing.mix_documents(spark, odd_dir).select("doc_id").distinct().count() == n
    assert packing.pack_documents(spark, odd_dir).filter("piece = 0").count() == n
