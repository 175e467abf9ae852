"""Error rates of long texts."""

import random
import time

import pytest

from pyspark.sql import functions as F

from quarry.operators.textdata import char_error_rate, edit_distance


def test_error_rate_counts_edits(spark):
    rows = [("kitten", "sitting", 3 / 6), ("abcdef", "bcdefa", 2 / 6), ("", "", 0.0), ("", "ab", 2.0), ("ab", None, 1.0), ("aéb", "aeb", 1 / 3), ("same", "same", 0.0)]
    df = spark.createDataFrame(rows, "truth string, pred string, want double")
    for r in df.select("want", char_error_rate(F.col("truth"), F.col("pred")).alias("got")).collect():
        assert r["got"] == pytest.approx(r["want"])


def test_distances_match_the_plain_table():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ("".join(rng.choices("abé", k=rng.randrange(12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        assert edit_distance(a, b) == row[-1], (a, b)


def test_long_texts_are_quick():
    text = "some words of a long text " * 3000
    start = time.monotonic()
    assert edit_distance(text, "S" + text[1:-1]) == 2
    assert time.monotonic() - start < 20  # comparing every place with every other takes minutes
