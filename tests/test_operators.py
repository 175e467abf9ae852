"""Hand-computed cases for the reusable operators, including ties, nulls and empty groups."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.records import parse_record, record_get, trim_generation
from quarry.functions.text import drop_prefixed_tokens, strip_bracket_spans
from quarry.operators.features import apply_standard, fit_medians, fit_standard
from quarry.operators.matching import greedy_match
from quarry.operators.metrics import roc_auc
from quarry.operators.ordered import count_at_least, find_runs, ordered_index, top_k_per_group
from quarry.operators.profile import average_rank_table
from quarry.plans.detections import iou_sql, nms_sql


def test_count_at_least(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (5.0,), (None,)], "v double")
    probes = spark.createDataFrame([(0.0,), (2.0,), (6.0,), (None,)], "p double")
    got = {r["p"]: r["n"] for r in count_at_least(train, probes, "v", "p", out="n").collect()}
    assert got == {0.0: 4, 2.0: 3, 6.0: 0}


def test_ordered_index_hot_key_and_partitioning(spark):
    # one key holds most rows; positions must be 1..n per key whatever the partitioning
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t long")
    for parts in (1, 5, 13):
        got = ordered_index(df.repartition(parts), ["k"], [F.col("t").desc()], name="pos").collect()
        for r in got:
            n = {"hot": 500, "cold": 7, None: 3}[r["k"]]
            assert r["pos"] == n - r["t"]


def test_find_runs(spark):
    df = spark.createDataFrame([(i + 1, f) for i, f in enumerate([0, 1, 1, 0, 1])], "pos long, f int") \
        .withColumn("k", F.lit("a"))
    runs = sorted((r["start_pos"], r["end_pos"], r["length"]) for r in find_runs(df, ["k"], "pos", F.col("f") == 1).collect())
    assert runs == [(2, 3, 2), (5, 5, 1)]


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, 4.0), ("b", 4, 1.0)], "g string, id long, s double")
    got = sorted((r["g"], r["rank"], r["id"]) for r in top_k_per_group(df, ["g"], [F.col("s").desc(), "id"], 2).collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("b", 1, 4)]


def test_average_ranks_with_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (5.0,)], "v double")
    got = {r["v"]: r["r"] for r in average_rank_table(df, "v", "r").collect()}
    assert got == {1.0: 1.0, 2.0: 2.5, 5.0: 4.0}


def test_scale_and_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    got = [r["x"] for r in apply_standard(df, fit_standard(df, ["x"])).orderBy("x").collect()]
    assert [round(v, 4) for v in got] == [-1.2247, 0.0, 1.2247]
    med = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert fit_medians(med, ["x"]) == {"x": 2.5}


def test_roc_auc_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert roc_auc(df, "y", "s") == pytest.approx(0.875)


def test_greedy_match_is_greedy_not_optimal(spark):
    pairs = spark.createDataFrame([(1, 1, 10.0), (1, 2, 9.0), (2, 1, 9.0), (2, 2, 1.0)], "q long, c long, s double")
    got, _ = greedy_match(pairs, "q", "c", "s")
    assert sum(r["s"] for r in got.collect()) == 11.0


def test_text_cleaning(spark):
    # made-up alert text for the test
    df = spark.createDataFrame([("a[x]b]c[d", "  Disk  srv_01 FULL (dup of srv_02) SRV_3 ")], "log string, title string")
    row = df.select(strip_bracket_spans("log").alias("l"), F.lower(drop_prefixed_tokens("title", "srv_")).alias("t")).first()
    assert row["l"] == "ab]c"
    assert row["t"] == "disk full (dup of srv_3"


def test_box_iou_and_nms(spark):
    df = spark.createDataFrame([(0.0, 0.0, 2.0, 2.0, 1.0, 1.0, 3.0, 3.0)], "ax1 double, ay1 double, ax2 double, ay2 double, "
                               "bx1 double, by1 double, bx2 double, by2 double")
    df = df.selectExpr("named_struct('x1', ax1, 'y1', ay1, 'x2', ax2, 'y2', ay2) AS a",
                       "named_struct('x1', bx1, 'y1', by1, 'x2', bx2, 'y2', by2) AS b")
    assert df.select(F.expr(iou_sql("a", "b")).alias("i")).first()["i"] == pytest.approx(1 / 7)
    boxes = spark.createDataFrame([([(0, 0.0, 0.0, 4.0, 1.0, 0.99), (1, 2.0, 0.0, 6.0, 1.0, 0.985), (2, 4.0, 0.0, 8.0, 1.0, 0.98)],)],
                                  "p array<struct<idx:int, x1:double, y1:double, x2:double, y2:double, score:double>>")
    kept = boxes.select(F.expr(nms_sql("p", 0.97, 0.3)).alias("k")).first()["k"]
    assert [b["idx"] for b in kept] == [0, 2]


def test_structured_parse_and_trim(spark):
    # made-up model outputs for the test
    df = spark.createDataFrame([('{"age": 30.9, "city": "X"}', "json"),
                                ('name: Ana\nage: 3', "yaml"),
                                ('{"age": 1} trailing', "json"),
                                ('<record><age>4</age></record>', "xml"),
                                ('age,city\n5,"Oslo, N"', "csv"),
                                ('age = 6\ncity = "Rome"', "toml")], "t string, f string")
    rows = df.select(parse_record(F.col("t"), F.col("f")).alias("r")).collect()
    assert record_get_value(spark, rows[0]["r"], "age") == "30.9"
    assert rows[1]["r"] is not None and rows[2]["r"] is None
    assert [e["value"] for e in rows[4]["r"]] == ["5", "Oslo, N"]
    assert [e["value"] for e in rows[5]["r"]] == ["6", "Rome"]
    gen = spark.createDataFrame([("  {\"a\": 1}} more", "json"), ("k: v\n<|im_end|>\nuser: hi", "yaml"), (None, "csv")],
                                "p string, f string")
    got = [r["trimmed"] for r in trim_generation(gen, "p", "f").collect()]
    assert got == ['{"a": 1}', "k: v\n<|", None]


def record_get_value(spark, rec, key):
    for e in rec:
        if e["key"] == key:
            return e["value"]
    return None


def test_record_get(spark):
    df = spark.createDataFrame([([("a", "1", False), ("b", "2", False)],)], "r array<struct<key:string, value:string, numeric:boolean>>")
    assert df.select(record_get(F.col("r"), "b").alias("v")).first()["v"] == "2"
    assert math.isclose(1.0, 1.0)
