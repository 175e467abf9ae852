"""Hand-computed cases for the general table, scalar, sampling and pixel operators."""

import pytest
from pyspark.sql import functions as F

from quarry.functions import scalars
from quarry.operators import tables, vision
from quarry.operators.sampling import split_random


def test_range_dispersion(spark):
    values = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "pos long, v long")
    ranges = spark.createDataFrame([(1, 3), (2, 2)], "l long, r long")
    got = sorted((r["l"], int(r["dispersion"])) for r in tables.range_dispersion(values, ranges, "pos", "v", "l", "r").collect())
    assert got == [(1, 6), (2, 0)]


def test_bin_density(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (9.0,), (10.0,)], "t double")
    got = sorted((r["t"], r["density"]) for r in tables.bin_density(df, "t", 2).collect())
    assert [d for _, d in got] == [2, 2, 3, 3, 3]


def test_bits_softmax_argmax(spark):
    df = spark.createDataFrame([([1, 1, 1, 0], [1.0, 3.0, 3.0])], "b array<int>, s array<double>")
    row = df.select(scalars.bits_to_signed("b").alias("v"), scalars.argmax("s").alias("a"),
                    scalars.softmax("s").alias("p")).first()
    assert row["v"] == -2 and row["a"] == 1 and sum(row["p"]) == pytest.approx(1.0)


def test_parsers(spark):
    df = spark.createDataFrame([("1,6L", "12:30", "(1, 2), (3, 4)", "35.2,33.1")], "e string, c string, p string, l string")
    lat, lon = scalars.split_pair("l", ",")
    row = df.select(scalars.decimal_comma("e", "L").alias("e"), scalars.clock_minutes("c").alias("m"),
                    scalars.parse_points("p").alias("pts"), lat.alias("lat")).first()
    assert row["e"] == 1.6 and row["m"] == 750 and row["pts"][1]["y"] == 4.0 and row["lat"] == 35.2


def test_mask_iou_and_centroid(spark):
    df = spark.createDataFrame([([0.9, 0.1, 0.6, 0.0], [1.0, 0.0, 0.0, 1.0])], "p array<double>, t array<double>")
    tp, fp, fn = vision.mask_iou(F.col("p"), F.col("t"))
    row = df.select(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), *[c.alias(n) for c, n in zip(vision.weighted_centroid(F.col("t"), 2, 2), ("r", "c"))]).first()
    assert (row["tp"], row["fp"], row["fn"]) == (1, 1, 1)
    assert (row["r"], row["c"]) == (1, 1)


def test_stratified_split_keeps_shares(spark):
    df = spark.range(1000).withColumn("y", (F.col("id") % 4 == 0).cast("int"))
    out = split_random(df, "id", 0.2, stratify="y").groupBy("y").agg(F.avg(F.col("is_test").cast("double")).alias("s")).collect()
    assert all(abs(r["s"] - 0.2) < 0.002 for r in out)


def test_group_collect_and_template(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "x")], "k string, v string")
    keys = spark.createDataFrame([("a",), ("b",)], "k string")
    got = {r["k"]: r["v"] for r in tables.group_collect(df, "k", "v", sep=",", all_keys=keys).collect()}
    assert got == {"a": "x,y", "b": ""}
    tpl = spark.createDataFrame([(1,), (2,)], "id int")
    ans = spark.createDataFrame([(2, "b"), (3, "c")], "id int, a string")
    status = {r["id"]: r["status"] for r in tables.fill_template(tpl, ans, ["id"], "a").collect()}
    assert status == {1: "missing", 2: "ok", 3: "extra"}


def test_capped_weighted_sum(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, 1.0), (2, 2.0, 3.0, 2.0), (3, 0.0, 5.0, 1.0)], "id long, q double, k double, v double")
    got = {r["id"]: r["capped_sum"] for r in tables.capped_weighted_sum(df, "q", "k", "v", 4.0, "id").collect()}
    # brute force: sum_j min(q_i * k_j, 4) * v_j
    rows = [(1, 1.0, 1.0, 1.0), (2, 2.0, 3.0, 2.0), (3, 0.0, 5.0, 1.0)]
    for i, qi, _, _ in rows:
        assert got[i] == pytest.approx(sum(min(qi * kj, 4.0) * vj for _, _, kj, vj in rows))


def test_text_helpers(spark):
    from quarry.functions import text
    from quarry.operators.metrics import tune_threshold
    df = spark.createDataFrame([("one two three", "Hello there. Bye now!", "Answer: C", "catdogcat")], "a string, b string, c string, d string")
    first, last = text.boundary_sentences("b")
    row = df.select(text.words_to_digits("a").alias("w"), first.alias("f"), last.alias("l"),
                    text.extract_choice("c").alias("x"), text.segment_keywords("d", ["cat", "dog"]).alias("s")).first()
    assert (row["w"], row["f"], row["l"], row["x"]) == ("123", "Hello there.", "Bye now!", 2)
    assert row["s"] == ["cat", "dog", "cat"]
    scores = spark.createDataFrame([(i / 10,) for i in range(10)], "s double")
    assert tune_threshold(scores, "s", 0.3) == pytest.approx(0.61)  # every cut in (0.6, 0.7] gives 30%; the lowest wins


def test_ridge_classifier_recovers_planted_classes(spark):
    import numpy as np
    from quarry.operators.models import ridge_classifier
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((3, 4)) * 4
    rows = [(i, [float(x) for x in centres[i % 3] + rng.standard_normal(4) * 0.3], i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, vec array<double>, y int")
    predict = ridge_classifier(df, "vec", "y", [0, 1, 2], alpha=1.0)
    acc = predict(df).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    assert acc > 0.95


def test_sequence_steps(spark):
    df = spark.createDataFrame([("ADD 2 0 ; NEG 4",)], "s string")
    steps = df.select(scalars.sequence_steps("s").alias("x")).first()["x"]
    assert [s["op_arity"] for s in steps] == ["ADD_2", "NEG_1"]
    assert steps[0]["reciprocals"] == [0.5, 0.0]


def test_kernel_classifier_separates_rings(spark):
    import numpy as np
    from quarry.operators.models import kernel_classifier
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        r = 1.0 if i % 2 == 0 else 3.0  # two concentric rings: not linearly separable
        a = rng.uniform(0, 2 * np.pi)
        rows.append((i, [float(r * np.cos(a) + rng.normal(0, 0.1)), float(r * np.sin(a) + rng.normal(0, 0.1))], float(i % 2)))
    df = spark.createDataFrame(rows, "id long, vec array<double>, y double")
    predict = kernel_classifier(df, "vec", "y", dim=128, gamma=0.5)
    acc = predict(df).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    assert acc > 0.95


def test_mlp_regressor_fits_nonlinear_target(spark):
    import numpy as np
    from quarry.operators.models import mlp_regressor
    rng = np.random.default_rng(4)
    X = rng.uniform(-2, 2, size=(400, 2))
    y = np.abs(X[:, 0]) + X[:, 1] ** 2  # not linear in the inputs
    df = spark.createDataFrame([(i, [float(a), float(b)], float(t)) for i, ((a, b), t) in enumerate(zip(X, y))],
                               "id long, vec array<double>, y double").repartition(4)
    predict, losses = mlp_regressor(df, "vec", "y", hidden=(16,), steps=120, lr=0.03)
    assert losses[-1] < 0.2 * losses[0]
    mse = predict(df).agg(F.avg((F.col("prediction") - F.col("y")) ** 2)).first()[0]
    assert mse < 0.25 * float(np.var(y))


def test_track_centroids_follows_moving_clusters(spark):
    import numpy as np
    from quarry.operators.cluster import track_centroids
    rng = np.random.default_rng(6)
    rows = []
    for t in range(6):
        for j, (x0, y0, vx) in enumerate([(0.0, 0.0, 1.0), (10.0, 10.0, -1.0)]):
            for _ in range(20):
                rows.append((t, x0 + vx * t + rng.normal(0, 0.2), y0 + rng.normal(0, 0.2)))
    df = spark.createDataFrame(rows, "t int, x double, y double")
    out = track_centroids(df, "t", "x", "y", [(0.0, 0.0), (10.0, 10.0)], steps=3).filter("t = 0").collect()
    slopes = sorted(round(r["slope_x"]) for r in out)
    assert slopes == [-1, 1]


def test_read_tensors_round_trip(spark, tmp_path):
    import numpy as np
    from quarry.sources.tables import read_tensors
    arr = np.arange(24, dtype=np.float32).reshape(4, 2, 3)
    np.save(tmp_path / "shard0.npy", arr)
    rows = sorted(read_tensors(spark, str(tmp_path)).collect(), key=lambda r: r["idx"])
    assert [r["idx"] for r in rows] == [0, 1, 2, 3]
    assert rows[2]["values"] == [float(v) for v in arr[2].ravel()]


def test_subspace_inliers_finds_planted_line(spark):
    import numpy as np
    from quarry.operators.cluster import subspace_inliers
    rng = np.random.default_rng(8)
    rows = []
    for i in range(300):
        if i < 200:  # on the line x = t*(1, 2, -1) + (0, 1, 0), small noise
            t = rng.uniform(-3, 3)
            v = np.array([t, 2 * t + 1, -t]) + rng.normal(0, 0.01, 3)
        else:
            v = rng.uniform(-6, 6, 3)
        rows.append((i, [float(a) for a in v]))
    df = spark.createDataFrame(rows, "id long, vec array<double>")
    out = subspace_inliers(df, "id", "vec", dim=1, keep=200, trials=40, tol=0.1)
    picked = {r["id"] for r in out.filter("inlier").collect()}
    assert len(picked) == 200 and len(picked & set(range(200))) >= 195
