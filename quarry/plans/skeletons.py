"""Jobs over ``skeleton_frames``: pose frames per recorded sample (shuffled, with gaps and
repeated frame numbers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordered import ordered_index
from quarry.operators.similarity import knn_search
from quarry.sources.tables import read_table, stored

JOINTS = ["head_x", "head_y", "neck_x", "neck_y", "lhand_x", "lhand_y", "rhand_x", "rhand_y", "hip_x", "hip_y"]


def frames(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "skeleton_frames", columns)


def collapse_frames(df: DataFrame, cols) -> DataFrame:
    """One row per (sample_id, frame_number); repeated frame numbers become the mean per column."""
    return df.groupBy("sample_id", "frame_number").agg(*[F.avg(c).alias(c) for c in cols])


def frame_velocity(spark: SparkSession, root: str, cols=("head_x", "head_y")) -> DataFrame:
    """First differences of joint coordinates between consecutive frames of each sample.

    Consecutive frames are found by position (a balanced ordered scan) and an equi-join of each
    position with the one before it.
    """
    cols = list(cols)
    data = collapse_frames(frames(spark, root, ["sample_id", "frame_number", *cols]), cols)
    pos = ordered_index(data, ["sample_id"], ["frame_number"], name="pos")
    prev = pos.select("sample_id", (F.col("pos") + 1).alias("pos"), *[F.col(c).alias(f"p_{c}") for c in cols])
    joined = pos.join(prev, ["sample_id", "pos"])
    return joined.select("sample_id", "frame_number", *[(F.col(c) - F.col(f"p_{c}")).alias(f"d{c}") for c in cols])


FRAME_VELOCITY_SQL = """
WITH f AS (SELECT sample_id, frame_number, avg(head_x) AS hx, avg(head_y) AS hy FROM skeleton_frames GROUP BY 1, 2),
l AS (SELECT *, lag(hx) OVER w AS px, lag(hy) OVER w AS py, row_number() OVER w AS rn FROM f
      WINDOW w AS (PARTITION BY sample_id ORDER BY frame_number))
SELECT sample_id, frame_number, hx - px AS dhead_x, hy - py AS dhead_y FROM l WHERE rn > 1"""


def frame_pairs(df: DataFrame, max_gap_floor: int = 5, carry: str | None = None) -> DataFrame:
    """All ordered pairs (a, b) of distinct frame numbers of a sample at least
    min(``max_gap_floor``, m - 1) apart, m = distinct frames; label +1 if a > b else -1.

    The output is quadratic in a sample's frame count by definition; the pairs are produced by a
    self-join on the sample key (an equi-join, not a cross join). With ``carry``, a column of a table with one row per
    frame, pairs bring both frames' values along as ``<carry>_a`` and ``<carry>_b``, so that pairs needn't be shuffled to look them up.
    """
    carried = [carry] if carry else []
    distinct = df.select("sample_id", "frame_number", *carried) if carry else df.select("sample_id", "frame_number").distinct()
    m = distinct.groupBy("sample_id").agg(F.count(F.lit(1)).alias("m"))
    a = distinct.join(m, "sample_id").select("sample_id", F.col("frame_number").alias("frame_a"),
                                             F.least(F.lit(max_gap_floor), F.col("m") - 1).alias("gap"), *[F.col(c).alias(f"{c}_a") for c in carried])
    b = distinct.select("sample_id", F.col("frame_number").alias("frame_b"), *[F.col(c).alias(f"{c}_b") for c in carried])
    pairs = a.join(b, "sample_id").filter((F.col("frame_a") != F.col("frame_b"))
                                          & (F.abs(F.col("frame_a") - F.col("frame_b")) >= F.col("gap")))
    return pairs.select("sample_id", "frame_a", "frame_b",
                        F.when(F.col("frame_a") > F.col("frame_b"), 1).otherwise(-1).alias("label"), *[f"{c}_{side}" for c in carried for side in "ab"])


def ordered_frame_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ranking pairs of frames per pose sample, labelled by which frame is later."""
    return frame_pairs(frames(spark, root, ["sample_id", "frame_number"]))


ORDERED_FRAME_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT sample_id, frame_number AS f FROM skeleton_frames),
m AS (SELECT sample_id, count(*) AS m FROM d GROUP BY 1)
SELECT a.sample_id, a.f AS frame_a, b.f AS frame_b, CASE WHEN a.f > b.f THEN 1 ELSE -1 END AS label
FROM d a JOIN d b USING (sample_id) JOIN m USING (sample_id)
WHERE a.f <> b.f AND abs(a.f - b.f) >= least(5, m - 1)"""


def sequence_summary(df: DataFrame, cols) -> DataFrame:
    """Per sample: mean, sample std, min, max, first and last non-null value of each column
    (in frame order) and the frame count -- partial aggregates, no per-sample sort."""
    aggs = [F.count(F.lit(1)).alias("n_frames")]
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"), F.min(c).alias(f"{c}_min"),
                 F.max(c).alias(f"{c}_max"),
                 F.min_by(c, F.when(F.col(c).isNotNull(), F.col("frame_number"))).alias(f"{c}_first"),
                 F.max_by(c, F.when(F.col(c).isNotNull(), F.col("frame_number"))).alias(f"{c}_last")]
    return df.groupBy("sample_id").agg(*aggs)


# ---------------------------------------------------------------------------------------------
# models

ACTIONS = ["walk", "wave", "sit", "jump", "fall"]


def skeleton_action_classifier(spark: SparkSession, root: str, trees: int = 80, depth: int = 8) -> DataFrame:
    """Action and its probability for every unlabelled pose sample, by a random forest over per-
    sample sequence summaries (moments, extremes, first and last values of each joint); the job
    reports accuracy on a held-out fifth of the labelled samples."""
    from pyspark.ml.classification import RandomForestClassifier
    from quarry.operators.metrics import classification_report
    from quarry.operators.models import TabularFeatures, argmax_label, holdout, probability_columns
    from quarry.reporting import report
    raw = frames(spark, root, ["sample_id", "frame_number", "action", *JOINTS])
    summary = sequence_summary(collapse_frames(raw, JOINTS), JOINTS)
    # velocities: displacement between first and last frame per joint
    labels = raw.groupBy("sample_id").agg(F.max("action").alias("action"))
    data = summary.join(labels, "sample_id")
    cols = [c for c in summary.columns if c != "sample_id"]
    data = data.withColumns({f"{j}_span": F.col(f"{j}_last") - F.col(f"{j}_first") for j in JOINTS})
    cols += [f"{j}_span" for j in JOINTS]
    index = F.create_map(*[x for i, n in enumerate(ACTIONS) for x in (F.lit(n), F.lit(float(i)))])
    labelled = data.filter(F.col("action").isin(ACTIONS)).withColumn("y", index[F.col("action")])

    def fit(rows):
        feats = TabularFeatures(cols, [], flags=False).fit(rows)
        rf = RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=trees, maxDepth=depth, seed=21)
        return feats, rf.fit(feats.transform(rows))

    def predict(feats, model, rows):
        return probability_columns(model.transform(feats.transform(rows)), ACTIONS).withColumn("pred", argmax_label(ACTIONS))

    feats, model = fit(labelled.filter(~holdout("sample_id")))
    held = predict(feats, model, labelled.filter(holdout("sample_id")))
    report("skeleton_action_classifier", holdout_accuracy=classification_report(held, "action", "pred", ACTIONS)["accuracy"])
    feats, model = fit(labelled)
    out = predict(feats, model, data.filter(F.col("action").isNull()))
    prob = F.array_max(F.array(*[F.col(f"p_{a}") for a in ACTIONS]))
    return stored(out.select("sample_id", F.col("pred").alias("action"), prob.alias("probability")), "clip-actions")


def pairwise_frame_ranker(spark: SparkSession, root: str) -> DataFrame:
    """A linear frame score learnt with hinge loss (linear SVM without intercept) on feature
    differences of ordered frame pairs; each sample's frames sorted by it. Returns (sample_id,
    frame_number, score, predicted_rank); the job reports the share of pairs ordered correctly
    on held-out samples."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector
    from quarry.operators.models import holdout
    from quarry.reporting import report
    raw = frames(spark, root, ["sample_id", "frame_number", *JOINTS])
    pts = collapse_frames(raw, JOINTS).select("sample_id", "frame_number",
                                              F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in JOINTS]).alias("x"))
    diff = frame_pairs(pts, carry="x") \
        .select("sample_id", "label", array_to_vector(F.zip_with("x_a", "x_b", lambda u, v: u - v)).alias("features"),
                ((F.col("label") + 1) / 2).cast("double").alias("y"))
    svm = LinearSVC(featuresCol="features", labelCol="y", fitIntercept=False, regParam=0.01, maxIter=100)
    model = svm.fit(diff.filter(~holdout("sample_id")))
    held = model.transform(diff.filter(holdout("sample_id")))
    acc = held.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    report("pairwise_frame_ranker", holdout_pair_accuracy=acc)
    w = [float(v) for v in model.coefficients.toArray()]
    score = F.aggregate(F.zip_with("x", F.array(*[F.lit(v) for v in w]), lambda u, v: u * v), F.lit(0.0), lambda s, v: s + v)
    scored = pts.select("sample_id", "frame_number", score.alias("score"))
    ranked = ordered_index(scored, ["sample_id"], ["score", "frame_number"], name="predicted_rank")
    return ranked.select("sample_id", "frame_number", "score", F.col("predicted_rank").cast("int"))


def similar_pose_clips(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` other clips nearest to each pose clip, to spot near-copies and to label clips by example.

    A clip is described by the mean of each joint coordinate and by its first and last frame. Frames with a missing
    coordinate don't count.
    """
    data = frames(spark, root, ["sample_id", "frame_number", *JOINTS]).withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in JOINTS})
    whole = collapse_frames(data.dropna(subset=JOINTS), JOINTS).withColumn("pose", F.array(*JOINTS))
    clips = whole.groupBy("sample_id").agg(F.array(*[F.avg(c) for c in JOINTS]).alias("mean"), F.min_by("pose", "frame_number").alias("first"),
                                           F.max_by("pose", "frame_number").alias("last"))
    clips = stored(clips.select("sample_id", F.concat("mean", "first", "last").alias("clip")), "pose-clips")
    near = knn_search(clips, clips, k, "l2", q_id="sample_id", q_vec="clip", c_id="sample_id", c_vec="clip", exclude_self=True)
    return near.select(F.col("query_id").alias("sample_id"), "rank", F.col("corpus_id").alias("neighbour_id"), F.col("score").alias("distance"))


SIMILAR_POSE_CLIPS_SQL = f"""
WITH f AS (SELECT sample_id, frame_number, {", ".join(f"avg({c}) AS {c}" for c in JOINTS)} FROM skeleton_frames
           WHERE {" AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) <> 'nan'" for c in JOINTS)} GROUP BY 1, 2),
c AS (SELECT sample_id, list_concat([{", ".join(f"avg({c})" for c in JOINTS)}], arg_min([{", ".join(JOINTS)}], frame_number),
                                    arg_max([{", ".join(JOINTS)}], frame_number)) AS clip FROM f GROUP BY 1)
SELECT a.sample_id, CAST(row_number() OVER (PARTITION BY a.sample_id ORDER BY list_distance(a.clip, b.clip), b.sample_id) AS INT) AS rank,
       b.sample_id AS neighbour_id, list_distance(a.clip, b.clip) AS distance
FROM c a JOIN c b ON a.sample_id <> b.sample_id QUALIFY rank <= 5"""
