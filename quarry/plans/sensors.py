"""Jobs over ``sensor_readings``: air-quality readings in four classes (normal, smoke, fire, steam).

``gas_raw`` carries NaN rather than NULL for missing values; every statistic here treats NaN as
missing. Statistics that decide something for test rows are fitted on ``split = 'train'``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import band, fit_quantiles
from quarry.operators.ordered import ordered_index
from quarry.operators.profile import correlation_pairs, describe
from quarry.sources.tables import read_table, stored

MEASURES = ["temp_c", "humidity", "tvoc_ppb", "eco2_ppm", "raw_h2", "raw_ethanol", "pressure_hpa", "pm25", "gas_raw"]
LABELS = ["normal", "smoke", "fire", "steam"]


def readings(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "sensor_readings", columns)


def present(col: str):
    return F.col(col).isNotNull() & ~F.isnan(col)


def all_present(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(c)
    return cond


# ---------------------------------------------------------------------------------------------

def sensor_mahalanobis(spark: SparkSession, root: str, cols=("temp_c", "humidity", "tvoc_ppb"),
                       ridge: float = 1e-6) -> DataFrame:
    """Distance of every reading from the normal training class: sqrt((x-m)' S^-1 (x-m)) with the
    sample covariance S plus ``ridge`` on the diagonal; null when an input is missing.

    The d x d moments are one aggregate; the inverse is model-sized and enters as literals.
    """
    cols = list(cols)
    data = readings(spark, root, ["reading_id", "split", "label", *cols])
    ref = data.filter((F.col("split") == "train") & (F.col("label") == "normal") & all_present(cols))
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_samp(a, b).alias(f"c{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = ref.agg(*aggs).first()
    d = len(cols)
    mean = [row[f"m{i}"] for i in range(d)]
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    inv = np.linalg.inv(cov + ridge * np.eye(d))
    diffs = [F.col(c) - F.lit(mean[i]) for i, c in enumerate(cols)]
    quad = sum((diffs[i] * diffs[j] * F.lit(float(inv[i, j])) for i in range(d) for j in range(d)), F.lit(0.0))
    dist = F.when(all_present(cols), F.sqrt(F.greatest(quad, F.lit(0.0))))
    return data.select("reading_id", dist.alias("distance"))


def sensor_quantile_bands(spark: SparkSession, root: str) -> DataFrame:
    """Temperature band by training quartiles (right-closed) and eCO2 band by terciles (left-closed)."""
    data = readings(spark, root, ["reading_id", "split", "temp_c", "eco2_ppm"])
    train = data.filter(F.col("split") == "train")
    t_edges = fit_quantiles(train.filter(present("temp_c")), "temp_c", [0.25, 0.5, 0.75])
    e_edges = fit_quantiles(train.filter(present("eco2_ppm")), "eco2_ppm", [0.33, 0.66])
    return data.select("reading_id", band("temp_c", t_edges, "right").alias("temp_band"),
                       band("eco2_ppm", e_edges, "left").alias("eco2_band"))


SENSOR_QUANTILE_BANDS_SQL = """
WITH q AS (SELECT quantile_cont(temp_c, [0.25, 0.5, 0.75]) AS t, quantile_cont(eco2_ppm, [0.33, 0.66]) AS e
           FROM sensor_readings WHERE split = 'train')
SELECT reading_id,
  CAST(CASE WHEN temp_c IS NULL THEN NULL WHEN temp_c <= t[1] THEN 0 WHEN temp_c <= t[2] THEN 1 WHEN temp_c <= t[3] THEN 2 ELSE 3 END AS INT) AS temp_band,
  CAST(CASE WHEN eco2_ppm IS NULL THEN NULL WHEN eco2_ppm < e[1] THEN 0 WHEN eco2_ppm < e[2] THEN 1 ELSE 2 END AS INT) AS eco2_band
FROM sensor_readings, q"""


def sensor_feature_selection(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """The ``k`` measurement columns with the largest absolute Spearman correlation to the fire flag."""
    data = readings(spark, root, ["split", "label", *MEASURES]) \
        .filter((F.col("split") == "train") & all_present(MEASURES)) \
        .withColumn("is_fire", F.coalesce((F.col("label") == "fire").cast("int"), F.lit(0)))
    corr = correlation_pairs(data, ["is_fire", *MEASURES], method="spearman") \
        .filter((F.col("col_a") == "is_fire") & (F.col("col_b") != "is_fire"))
    rows = sorted(corr.collect(), key=lambda r: (-(abs(r["spearman"]) if r["spearman"] is not None else -1), r["col_b"]))
    out = [(i + 1, r["col_b"], r["spearman"]) for i, r in enumerate(rows[:k])]
    return spark.createDataFrame(out, "rank int, column string, spearman double")


def _nan_sql(c: str) -> str:
    """NaN test for the SQL statements; DuckDB folds ``isnan`` to false on Parquet scans whose
    statistics do not record NaN, so the value's text form is compared instead."""
    return f"(lower(CAST({c} AS VARCHAR)) = 'nan')"


def _avg_rank_sql(c: str) -> str:
    return f"(rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0)"


SENSOR_FEATURE_SELECTION_SQL = ("WITH t AS (SELECT coalesce(CAST(label = 'fire' AS INT), 0) AS y, * FROM sensor_readings WHERE split = 'train' AND "
                                + " AND ".join(f"{c} IS NOT NULL AND NOT {_nan_sql(c)}" for c in MEASURES) + "),\n"
                                + "r AS (SELECT " + _avg_rank_sql("y") + " AS ry, "
                                + ", ".join(f"{_avg_rank_sql(c)} AS r_{c}" for c in MEASURES) + " FROM t),\n"
                                + "c AS (" + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", corr(ry, r_{c}) AS spearman FROM r" for c in MEASURES) + ")\n"
                                + "SELECT CAST(row_number() OVER (ORDER BY abs(spearman) DESC, \"column\") AS INT) AS rank, \"column\", spearman "
                                + "FROM c QUALIFY rank <= 6")


def sensor_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights n / (K * count) for the labelled readings."""
    data = readings(spark, root, ["label"]).filter(F.col("label").isNotNull())
    counts = data.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    n, k = counts.agg(F.sum("count"), F.count(F.lit(1))).first()
    return counts.select("label", "count", (F.lit(float(n)) / (F.lit(float(k)) * F.col("count"))).alias("weight"))


SENSOR_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT label, count(*) AS count FROM sensor_readings WHERE label IS NOT NULL GROUP BY 1)
SELECT label, count, (SELECT sum(count) FROM c) / ((SELECT count(*) FROM c) * count) AS weight FROM c"""


def sensor_class_profile(spark: SparkSession, root: str) -> DataFrame:
    """Class shares, and per class and column the mean and interpolated median (NaN is missing)."""
    data = readings(spark, root, ["label", *MEASURES]).filter(F.col("label").isNotNull())
    shares = data.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = shares.agg(F.sum("n")).first()[0]
    share_rows = shares.select(F.lit("share").alias("kind"), "label", F.lit(None).cast("string").alias("column"),
                               (F.col("n") / F.lit(float(total))).alias("share"),
                               F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("median"))
    clean = {c: F.when(~F.isnan(c), F.col(c)) for c in MEASURES}
    stats = data.groupBy("label").agg(*[F.avg(v).alias(f"m_{c}") for c, v in clean.items()],
                                      *[F.median(v).alias(f"d_{c}") for c, v in clean.items()])
    stack = ", ".join(f"'{c}', m_{c}, d_{c}" for c in MEASURES)
    stat_rows = stats.selectExpr("label", f"stack({len(MEASURES)}, {stack}) AS (`column`, mean, median)") \
        .select(F.lit("stat").alias("kind"), "label", "column", F.lit(None).cast("double").alias("share"), "mean", "median")
    return share_rows.unionByName(stat_rows)


SENSOR_CLASS_PROFILE_SQL = ("WITH l AS (SELECT * FROM sensor_readings WHERE label IS NOT NULL)\n"
                            "SELECT 'share' AS kind, label, CAST(NULL AS VARCHAR) AS \"column\", count(*) / (SELECT count(*) FROM l) AS share, "
                            "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median FROM l GROUP BY label\n"
                            + "".join(f"UNION ALL SELECT 'stat', label, '{c}', NULL, avg(CASE WHEN {_nan_sql(c)} THEN NULL ELSE {c} END), "
                                      f"median(CASE WHEN {_nan_sql(c)} THEN NULL ELSE {c} END) FROM l GROUP BY label\n" for c in MEASURES))


def sensor_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max, distinct and missing counts per measurement."""
    return describe(readings(spark, root, MEASURES), MEASURES, nan_is_missing=True)


SENSOR_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max, "
    f"count(DISTINCT v) AS n_distinct, count(*) - count(v) AS n_missing "
    f"FROM (SELECT CASE WHEN {_nan_sql(c)} THEN NULL ELSE {c} END AS v FROM sensor_readings)" for c in MEASURES)


def sensor_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman matrices over the complete rows (ordered pairs, diagonal included)."""
    data = readings(spark, root, MEASURES).filter(all_present(MEASURES))
    pearson = correlation_pairs(data, MEASURES, "pearson")
    spearman = correlation_pairs(data, MEASURES, "spearman")
    return pearson.join(spearman, ["col_a", "col_b"])


SENSOR_CORRELATION_SQL = ("WITH t AS (SELECT * FROM sensor_readings WHERE "
                          + " AND ".join(f"{c} IS NOT NULL AND NOT {_nan_sql(c)}" for c in MEASURES) + "),\n"
                          + "r AS (SELECT *, " + ", ".join(f"{_avg_rank_sql(c)} AS r_{c}" for c in MEASURES) + " FROM t)\n"
                          + " UNION ALL ".join(
                              f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                              f"CASE WHEN stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL ELSE greatest(-1, least(1, corr({a}, {b}))) END AS pearson, "
                              f"CASE WHEN stddev_samp(r_{a}) = 0 OR stddev_samp(r_{b}) = 0 THEN NULL ELSE greatest(-1, least(1, corr(r_{a}, r_{b}))) END AS spearman FROM r"
                              for a in MEASURES for b in MEASURES))


def balanced_resample(spark: SparkSession, root: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """``n`` draws with replacement, each reading weighted 1 / count of its label.

    A draw picks a label uniformly, then a reading uniformly within it, both from hashes of
    (seed, draw): the same seed gives the same rows on any partitioning. Readings are indexed
    per label with a balanced ordered scan and joined to the draws on (label, index).
    """
    data = readings(spark, root, ["reading_id", "label"]).filter(F.col("label").isNotNull())
    counts = data.groupBy("label").agg(F.count(F.lit(1)).alias("cnt"))
    sizes = sorted((r["label"], r["cnt"]) for r in counts.collect())  # one row per class
    total = sum(c for _, c in sizes)
    n = total if n is None else n
    labels = F.array(*[F.lit(lbl) for lbl, _ in sizes])
    cnts = F.array(*[F.lit(c) for _, c in sizes])
    li = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("label")), F.lit(len(sizes))).cast("int")
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("draw"), F.element_at(labels, li + 1).alias("label"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("row")), F.element_at(cnts, li + 1)) + 1).alias("idx"))
    indexed = ordered_index(data, ["label"], ["reading_id"], name="idx")
    return draws.join(indexed, ["label", "idx"]).select("draw", "reading_id")


def sensor_dbscan(spark: SparkSession, root: str, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """DBSCAN of readings in the (temp_c, humidity) plane with a core flag; noise is cluster -1."""
    from quarry.operators.cluster import dbscan_2d
    pts = readings(spark, root, ["reading_id", "temp_c", "humidity"]).filter(present("temp_c") & present("humidity"))
    return dbscan_2d(pts, "reading_id", "temp_c", "humidity", eps, min_samples)


SENSOR_DBSCAN_SQL = """
WITH RECURSIVE p AS (SELECT reading_id AS id, temp_c AS x, humidity AS y FROM sensor_readings
                     WHERE temp_c IS NOT NULL AND humidity IS NOT NULL
                       AND lower(CAST(temp_c AS VARCHAR)) <> 'nan' AND lower(CAST(humidity AS VARCHAR)) <> 'nan'),
nb AS (SELECT a.id AS a, b.id AS b FROM p a JOIN p b
       ON floor(b.x / 0.5) BETWEEN floor(a.x / 0.5) - 1 AND floor(a.x / 0.5) + 1
      AND floor(b.y / 0.5) BETWEEN floor(a.y / 0.5) - 1 AND floor(a.y / 0.5) + 1
      AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 0.25),
core AS (SELECT a AS id FROM nb GROUP BY a HAVING count(*) >= 5),
ce AS (SELECT a, b FROM nb WHERE a IN (SELECT id FROM core) AND b IN (SELECT id FROM core)),
r(node, lbl) AS (SELECT id, id FROM core UNION SELECT ce.b, r.lbl FROM r JOIN ce ON ce.a = r.node),
cl AS (SELECT node AS id, min(lbl) AS cluster FROM r GROUP BY node),
bd AS (SELECT nb.a AS id, min(cl.cluster) AS cluster FROM nb JOIN cl ON cl.id = nb.b GROUP BY nb.a)
SELECT p.id AS reading_id, CAST(coalesce(cl.cluster, bd.cluster, -1) AS BIGINT) AS cluster, cl.cluster IS NOT NULL AS is_core
FROM p LEFT JOIN cl ON cl.id = p.id LEFT JOIN bd ON bd.id = p.id"""


def rolling_dispersion(spark: SparkSession, root: str, window: int = 100) -> DataFrame:
    """k*sum(x^2) - (sum x)^2 of each device's last ``window`` temperatures (x = temp_c*100, exact).

    Positions per device come from a balanced ordered scan; running sums of x and x^2 are
    bucketed; the window sum is a difference of running sums read at i and i - window through an
    equi-join, so no task holds a whole device and nothing is quadratic.
    """
    data = readings(spark, root, ["reading_id", "device_id", "read_at", "temp_c"]) \
        .withColumn("x", F.round(F.col("temp_c") * 100).cast("decimal(38,0)"))
    sums = ordered_index(data, ["device_id"], ["read_at", "reading_id"], name="pos",
                         sums={"s1": F.col("x"), "s2": F.col("x") * F.col("x")})
    prev = sums.select("device_id", (F.col("pos") + window).alias("pos"), F.col("s1").alias("p1"), F.col("s2").alias("p2"))
    joined = sums.join(prev, ["device_id", "pos"], "left")
    k = F.least(F.col("pos"), F.lit(window))
    s1 = F.col("s1") - F.coalesce("p1", F.lit(0))
    s2 = F.col("s2") - F.coalesce("p2", F.lit(0))
    disp = (k.cast("decimal(38,0)") * s2 - s1 * s1).cast("decimal(38,0)")
    return joined.select("reading_id", k.cast("int").alias("k"), disp.alias("dispersion"))


ROLLING_DISPERSION_SQL = """
WITH x AS (SELECT reading_id, CAST(round(temp_c * 100) AS HUGEINT) AS x,
                  row_number() OVER (PARTITION BY device_id ORDER BY read_at, reading_id) AS pos, device_id
           FROM sensor_readings)
SELECT reading_id, CAST(least(pos, 100) AS INT) AS k,
       CAST(least(pos, 100) * sum(x * x) OVER w - sum(x) OVER w * sum(x) OVER w AS DECIMAL(38,0)) AS dispersion
FROM x WINDOW w AS (PARTITION BY device_id ORDER BY pos ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)"""


def sensor_fire_classification(spark: SparkSession, root: str, trees: int = 60, depth: int = 8) -> DataFrame:
    """Class and class probabilities for every test reading from a random forest over the nine
    measurements (NaN treated as missing, filled with training medians); the job checks macro F1
    on a held-out fifth of the training rows. Ties in probability go to the first of normal,
    smoke, fire, steam."""
    from pyspark.ml.classification import RandomForestClassifier
    from quarry.operators.metrics import classification_report
    from quarry.operators.models import TabularFeatures, argmax_label, holdout, probability_columns
    from quarry.reporting import report
    data = readings(spark, root, ["reading_id", "split", "label", *MEASURES])
    index = F.create_map(*[x for i, n in enumerate(LABELS) for x in (F.lit(n), F.lit(float(i)))])
    train = data.filter((F.col("split") == "train") & F.col("label").isin(LABELS)).withColumn("y", index[F.col("label")])

    def fit(rows):
        feats = TabularFeatures(MEASURES, [], flags=False).fit(rows)
        rf = RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=trees, maxDepth=depth, seed=13)
        return feats, rf.fit(feats.transform(rows))

    def predict(feats, model, rows):
        out = probability_columns(model.transform(feats.transform(rows)), LABELS)
        return out.withColumn("pred", argmax_label(LABELS))

    feats, model = fit(train.filter(~holdout("reading_id")))
    held = predict(feats, model, train.filter(holdout("reading_id")))
    rep = classification_report(held, "label", "pred", LABELS)
    report("sensor_fire_classification", holdout_macro_f1=rep["macro_f1"], holdout_accuracy=rep["accuracy"])
    feats, model = fit(train)
    test = predict(feats, model, data.filter(F.col("split") == "test"))
    return stored(test.select("reading_id", F.col("pred").alias("label"), *[F.col(f"p_{n}") for n in LABELS]), "fire-classes")


def sensor_boosted_classification(spark: SparkSession, root: str) -> DataFrame:
    """Class of every test reading by gradient-boosted trees over the nine measurements, with its
    probability; macro F1 on a held-out fifth of the training rows is reported."""
    from quarry.operators.boosting import boosted_classes, likeliest
    from quarry.operators.metrics import classification_report
    from quarry.operators.models import TabularFeatures, holdout
    from quarry.reporting import report
    data = readings(spark, root, ["reading_id", "split", "label", *MEASURES])
    index = F.create_map(*[x for i, n in enumerate(LABELS) for x in (F.lit(n), F.lit(float(i)))])
    train = data.filter((F.col("split") == "train") & F.col("label").isin(LABELS)).withColumn("y", index[F.col("label")])

    def classify(fit_rows, rows):
        features = TabularFeatures(MEASURES, [], flags=False).fit(fit_rows)
        learnt = stored(features.transform(fit_rows).select("features", "y"), "sensor-features")
        scored = boosted_classes(learnt, "features", "y", len(LABELS))(features.transform(rows))
        name, probability = likeliest(LABELS)
        return scored.withColumn("pred", name).withColumn("probability", probability)

    scores = classification_report(classify(train.filter(~holdout("reading_id")), train.filter(holdout("reading_id"))), "label", "pred", LABELS)
    report("sensor_boosted_classification", holdout_macro_f1=scores["macro_f1"], holdout_accuracy=scores["accuracy"])
    classes = classify(train, data.filter(F.col("split") == "test")).select("reading_id", F.col("pred").alias("label"), "probability")
    return stored(classes, "sensor-classes")


def sensor_device_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per device and week since its first reading: mean temperature and humidity and their drift
    from the device's first week. Two grouped aggregates and joins on the device key (no window
    over a device's readings)."""
    data = readings(spark, root, ["device_id", "read_at", "temp_c", "humidity"])
    first = data.groupBy("device_id").agg(F.min("read_at").alias("first_at"))
    secs = F.unix_micros(F.col("read_at").cast("timestamp")) - F.unix_micros(F.col("first_at").cast("timestamp"))
    weekly = data.join(first, "device_id").withColumn("week", F.floor(secs / F.lit(7 * 86400 * 1_000_000)).cast("int")) \
        .groupBy("device_id", "week").agg(F.count(F.lit(1)).alias("n"), F.avg("temp_c").alias("temp_mean"),
                                          F.avg("humidity").alias("humidity_mean"))
    base = weekly.filter(F.col("week") == 0).select("device_id", F.col("temp_mean").alias("t0"), F.col("humidity_mean").alias("h0"))
    return weekly.join(base, "device_id", "left").select(
        "device_id", "week", "n", "temp_mean", "humidity_mean", (F.col("temp_mean") - F.col("t0")).alias("temp_drift"),
        (F.col("humidity_mean") - F.col("h0")).alias("humidity_drift"))


SENSOR_DEVICE_DRIFT_SQL = """
WITH f AS (SELECT device_id, min(read_at) AS first_at FROM sensor_readings GROUP BY 1),
w AS (SELECT s.device_id, CAST(floor((epoch_us(s.read_at) - epoch_us(f.first_at)) / (7 * 86400 * 1000000.0)) AS INT) AS week,
             s.temp_c, s.humidity FROM sensor_readings s JOIN f USING (device_id)),
g AS (SELECT device_id, week, count(*) AS n, avg(temp_c) AS temp_mean, avg(humidity) AS humidity_mean FROM w GROUP BY 1, 2),
b AS (SELECT device_id, temp_mean AS t0, humidity_mean AS h0 FROM g WHERE week = 0)
SELECT g.device_id, g.week, g.n, g.temp_mean, g.humidity_mean, g.temp_mean - b.t0 AS temp_drift, g.humidity_mean - b.h0 AS humidity_drift
FROM g LEFT JOIN b USING (device_id)"""


def sensor_label_drift(spark: SparkSession, root: str) -> DataFrame:
    """Share of each class among a device's labelled readings per week since the device's first
    reading, next to the class's overall share -- to find devices whose labelled mix moves over
    time. Grouped counts joined to their (device, week) totals."""
    data = readings(spark, root, ["device_id", "read_at", "label"])
    first = data.groupBy("device_id").agg(F.min("read_at").alias("first_at"))
    secs = F.unix_micros(F.col("read_at").cast("timestamp")) - F.unix_micros(F.col("first_at").cast("timestamp"))
    labelled = data.filter(F.col("label").isNotNull()).join(first, "device_id") \
        .withColumn("week", F.floor(secs / F.lit(7 * 86400 * 1_000_000)).cast("int"))
    counts = labelled.groupBy("device_id", "week", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("device_id", "week").agg(F.sum("n").alias("total"))
    overall = counts.groupBy("label").agg(F.sum("n").alias("_all"))
    n_all = overall.agg(F.sum("_all")).first()[0] or 0
    return counts.join(totals, ["device_id", "week"]).join(overall, "label") \
        .select("device_id", "week", "label", "n", (F.col("n") / F.col("total")).alias("share"),
                (F.col("_all") / F.lit(float(n_all) if n_all else None)).alias("overall_share"))


SENSOR_LABEL_DRIFT_SQL = """
WITH f AS (SELECT device_id, min(read_at) AS first_at FROM sensor_readings GROUP BY 1),
l AS (SELECT s.device_id, s.label, CAST(floor((epoch_us(s.read_at) - epoch_us(f.first_at)) / (7 * 86400 * 1000000.0)) AS INT) AS week
      FROM sensor_readings s JOIN f USING (device_id) WHERE s.label IS NOT NULL),
c AS (SELECT device_id, week, label, count(*) AS n FROM l GROUP BY 1, 2, 3),
t AS (SELECT device_id, week, sum(n) AS total FROM c GROUP BY 1, 2),
o AS (SELECT label, sum(n) / (SELECT sum(n) FROM c) AS overall_share FROM c GROUP BY 1)
SELECT device_id, week, label, n, n / total AS share, overall_share FROM c JOIN t USING (device_id, week) JOIN o USING (label)"""


def sensor_hazard_groups(spark: SparkSession, root: str) -> DataFrame:
    """Hazardous readings and their two kinds, found by clustering alone: cluster 0 or 1 and its name, -1 and null for the rest.

    All readings are split in two by k-means; the part with the lower share of normal readings is split again on its own.
    Labels only choose that part and name the two kinds. Missing measures take the median; all are scaled alike.
    """
    from quarry.operators.cluster import name_clusters
    from quarry.plans.phrases import kmeans
    data = readings(spark, root, ["reading_id", "label", *MEASURES]).withColumns({c: F.when(present(c), F.col(c)) for c in MEASURES})
    medians = data.agg(*[F.median(c).alias(c) for c in MEASURES]).first()
    filled = data.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c]), F.lit(0.0)) for c in MEASURES})
    spread = filled.agg(*[F.avg(c).alias(f"mean_{c}") for c in MEASURES], *[F.stddev_pop(c).alias(f"dev_{c}") for c in MEASURES]).first()
    scaled = F.array(*[(F.col(c) - F.lit(spread[f"mean_{c}"])) / F.lit(spread[f"dev_{c}"] or 1.0) for c in MEASURES])
    points = stored(filled.select("reading_id", "label", scaled.alias("measures")), "scaled-readings")
    if points.isEmpty():
        return points.select("reading_id", F.lit(-1).alias("cluster"), F.col("label").alias("kind"))
    halves = stored(kmeans(points, "measures", 2)[0].select("reading_id", "label", "measures", F.col("cluster").alias("half")), "halved-readings")
    normal = halves.groupBy("half").agg(F.avg((F.col("label") == "normal").cast("double")).alias("share"))
    hazard = normal.orderBy(F.coalesce("share", F.lit(1.0)), "half").first()["half"]  # two rows
    kinds = stored(kmeans(halves.filter(F.col("half") == hazard), "measures", 2)[0].select("reading_id", "label", "cluster"), "hazard-readings")
    every_label = halves.filter(F.col("half") != hazard).select(F.lit(None).cast("int").alias("cluster"), "label").distinct()
    names = name_clusters(kinds.select("cluster", "label").unionByName(every_label), "cluster", "label")
    kind = F.coalesce(*[F.when(F.col("cluster") == c, F.lit(name)) for c, name in names.items()], F.lit(None).cast("string"))
    matches = kinds.filter("label is not null").agg(F.avg((F.col("label") == kind).cast("double"))).first()[0]
    from quarry.reporting import report
    report("sensor_hazard_groups", matching_share=matches, names=names)
    rest = halves.filter(F.col("half") != hazard).select("reading_id", F.lit(-1).alias("cluster"), F.lit(None).cast("string").alias("kind"))
    return kinds.select("reading_id", F.col("cluster").cast("int").alias("cluster"), kind.alias("kind")).unionByName(rest)
