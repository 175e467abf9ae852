"""Inputs that jobs and helpers once got wrong, with answers worked out by hand."""

import os

from pyspark.sql import functions as F

from quarry.functions import scalars, text
from quarry.functions.records import record_from_struct, render_record
from quarry.operators.models import TabularFeatures
from quarry.operators.sampling import negative_pairs
from quarry.plans import  reading, sensors, server_logs, structured
from quarry.reporting import LATEST


def one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def test_helpers(spark):
    assert one(spark, scalars.zero_padded(F.lit(123456), 4)) == "123456" and one(spark, scalars.zero_padded(F.lit(7), 4)) == "0007"
    assert [one(spark, scalars.arrival_hour(F.lit(a), F.lit(b))) for a, b in ((600, 30), (600, 0), (1400, 40), (1400, 41))] == [11, 10, 24, 1]
    assert one(spark, scalars.parse_points(F.lit(""))) == [] and one(spark, scalars.parse_points(F.lit("7"))) == []
    assert [tuple(p) for p in one(spark, scalars.parse_points(F.lit("(1, 2), (3.5, -4)")))] == [(1, 2), (3.5, -4)]
    assert one(spark, text.expand_lexicon(F.lit("plain"), [("x", "cross")])) == "plain" and one(spark, text.expand_lexicon(F.lit("x"), [("x", "cross")])) == "x cross"
    assert one(spark, reading.syllable_estimate(F.lit("mŏdŭl"))) == 2 and one(spark, reading.syllable_estimate(F.lit("ũ"))) == 1


def test_rendered_json_parses(spark):
    import json
    value = 'a "b"\n\\c\td\r'
    df = spark.createDataFrame([((value,),)], "fields struct<name:string>")
    got = df.select(render_record(record_from_struct("fields", ["name"], []), F.lit("json")).alias("v")).first()["v"]
    assert json.loads(got) == {"name": value}


def test_huge_age_scores_as_wrong(spark, sf001):
    data = structured.samples(spark, sf001, ["sample_id", "format", "fields", "output"]).filter("format = 'json' and fields.age is not null").limit(1)
    wrong = data.withColumn("prediction", F.regexp_replace("output", r'("age": )\d+', "${1}1e30".replace("${1}", "$1")))
    assert structured.score_predictions(wrong).count() == 1


def test_negative_pairs_are_as_many_as_there_are(spark):
    items = spark.createDataFrame([(c,) for c in "abcde"], "item string")
    known = spark.createDataFrame([("a", "b")], "x string, y string")
    rows = negative_pairs(known, items, "x", "y", 10).collect()
    assert len({(r.x, r.y) for r in rows}) == 10 and not {(r.x, r.y) for r in rows} & {("a", "b"), ("b", "a")}
    assert negative_pairs(known, items, "x", "y", 100).count() == 18


def test_every_level_is_encoded(spark):
    rows = spark.range(80).select(F.concat(F.lit("make"), "id").alias("make"))
    features = TabularFeatures([], ["make"]).fit(rows)
    assert len(features.levels["make"]) == 80 and features.transform(rows).select("features").distinct().count() == 80


def test_trend_counts_quiet_weeks(spark, sf001):
    rows = server_logs.log_title_trend(spark, sf001).collect()
    by_title = {}
    for r in rows:
        by_title.setdefault(r.title, {})[r.week] = r.n
    for r in rows:
        before = sorted(by_title[r.title].get(w, 0) for w in range(max(0, r.week - 4), r.week))
        middle = len(before) // 2
        want = None if not before else before[middle] if len(before) % 2 else (before[middle - 1] + before[middle]) / 2
        assert r.baseline == want


def test_boosted_classes(spark, sf001):
    rows = sensors.sensor_boosted_classification(spark, sf001).collect()
    test = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet")).filter("split = 'test'").count()
    assert len(rows) == test and all(0.25 <= r.probability <= 1 for r in rows)
    assert LATEST["sensor_boosted_classification"]["holdout_macro_f1"] >= 0.9
