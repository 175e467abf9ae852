"""Boosted models against their quality bars and the laws their results keep."""

import pytest
from pyspark.sql import functions as F
from quarry.operators.metrics import log_loss, matthews_correlation
from quarry.plans import comments
from quarry.reporting import LATEST
from quarry.sources.tables import read_table


def test_comments_get_their_language(spark, sf001):
    rows = comments.comment_language_identifier(spark, sf001).collect()
    langs = {"en", "fr", "ro", "ru"}
    assert len(rows) == read_table(spark, sf001, "comments").filter("split = 'test'").count()
    assert {r.predicted_lang for r in rows} == langs and all(1 / 4 <= r.probability <= 1 for r in rows)
    assert LATEST["comment_language_identifier"]["test_macro_f1"] >= 0.9
    assert LATEST["comment_language_identifier"]["holdout_log_loss"] < 0.5


@pytest.mark.parametrize("pairs,expected", [([(0, 0)] * 4 + [(1, 1)] * 4, 1.0), ([(0, 1), (1, 0)], -1.0), ([(0, 0), (1, 0)], 0.0),
                                            ([(0, 0)] * 6 + [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2, 0.4780914)])
def test_matthews_correlation(spark, pairs, expected):
    assert abs(matthews_correlation(spark.createDataFrame(pairs, "y int, p int"), "y", "p") - expected) < 1e-6


def test_log_loss(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (0.0,)], "p double")
    assert abs(log_loss(df, F.col("p")) - (0.6931472 + 34.5387764) / 3) < 1e-6
