"""Jobs over ``image_detections``: per-image predicted boxes and scores and ground-truth boxes,
all JSON text in xyxy pixels.

Per-image sequential rules (greedy suppression, greedy matching) are folds over the image's
sorted box array with SQL higher-order functions: each image is one row, so the work is
parallel across images and stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, stored

BOX = "struct<idx:int, x1:double, y1:double, x2:double, y2:double, score:double>"


def detections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_detections", ["image_id", "pred_boxes", "pred_scores", "gt_boxes"])


def iou_sql(a: str, b: str) -> str:
    """IoU of two box structs; widths and heights clamped at 0, union at least 1e-6."""
    inter = (f"greatest(0D, least({a}.x2, {b}.x2) - greatest({a}.x1, {b}.x1)) * "
             f"greatest(0D, least({a}.y2, {b}.y2) - greatest({a}.y1, {b}.y1))")
    area_a = f"greatest(0D, {a}.x2 - {a}.x1) * greatest(0D, {a}.y2 - {a}.y1)"
    area_b = f"greatest(0D, {b}.x2 - {b}.x1) * greatest(0D, {b}.y2 - {b}.y1)"
    return f"(({inter}) / greatest(({area_a}) + ({area_b}) - ({inter}), 1e-6D))"


def parse_predictions(df: DataFrame) -> DataFrame:
    """Parsed prediction boxes with their original index, and a validity flag (null, malformed
    JSON, a box without four coordinates, or unequal list lengths are invalid)."""
    boxes = F.from_json("pred_boxes", "array<array<double>>")
    scores = F.from_json("pred_scores", "array<double>")
    parsed = df.withColumn("_b", boxes).withColumn("_s", scores)
    valid = (F.col("_b").isNotNull() & F.col("_s").isNotNull() & (F.size("_b") == F.size("_s"))
             & F.forall("_b", lambda b: b.isNotNull() & (F.size(b) == 4) & F.forall(b, lambda v: v.isNotNull()))
             & F.forall("_s", lambda v: v.isNotNull()))
    preds = F.expr(f"transform(_b, (b, i) -> named_struct('idx', i, 'x1', b[0], 'y1', b[1], 'x2', b[2], 'y2', b[3], "
                   f"'score', _s[i]))")
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))) \
        .withColumn("preds", F.when(F.col("valid"), preds)).drop("_b", "_s")


def nms_sql(preds: str, min_score: float, iou: float) -> str:
    """Greedy NMS: boxes above ``min_score`` by descending score (ties by lower index); a box is
    kept unless its IoU with an already kept box exceeds ``iou``."""
    ordered = (f"array_sort(filter({preds}, p -> p.score > {min_score}D), (l, r) -> "
               f"CASE WHEN l.score > r.score THEN -1 WHEN l.score < r.score THEN 1 ELSE l.idx - r.idx END)")
    return (f"aggregate({ordered}, CAST(array() AS array<{BOX}>), (acc, b) -> "
            f"IF(exists(acc, k -> {iou_sql('k', 'b')} > {iou}D), acc, concat(acc, array(b))))")


def with_survivors(df: DataFrame, min_score: float = 0.97, iou: float = 0.4) -> DataFrame:
    return parse_predictions(df).withColumn("kept", F.when(F.col("valid"), F.expr(nms_sql("preds", min_score, iou))))


def detection_nms(spark: SparkSession, root: str, min_score: float = 0.97, iou: float = 0.4) -> DataFrame:
    """Surviving predicted boxes per image after score filtering and greedy NMS, with their
    original indexes. Images with invalid predictions give no rows (see ``nms_quarantine``)."""
    kept = with_survivors(detections(spark, root), min_score, iou).filter("valid")
    return kept.select("image_id", F.explode("kept").alias("b")).select(
        "image_id", F.col("b.idx").alias("box_index"), "b.x1", "b.y1", "b.x2", "b.y2", "b.score")


def nms_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Images whose predictions are null, malformed or of unequal lengths, kept aside for review."""
    return parse_predictions(detections(spark, root)).filter(~F.col("valid")).select("image_id", "pred_boxes", "pred_scores")


def detection_box_filter(spark: SparkSession, root: str) -> DataFrame:
    """Ground-truth boxes exploded to rows and converted from xyxy to xywh."""
    gt = detections(spark, root).select("image_id", F.from_json("gt_boxes", "array<array<double>>").alias("g"))
    rows = gt.select("image_id", F.posexplode("g").alias("box_index", "b"))
    return rows.select("image_id", F.col("box_index").cast("int"), F.col("b")[0].alias("x"), F.col("b")[1].alias("y"),
                       (F.col("b")[2] - F.col("b")[0]).alias("w"), (F.col("b")[3] - F.col("b")[1]).alias("h"))


DETECTION_BOX_FILTER_SQL = """
WITH g AS (SELECT image_id, CAST(json(gt_boxes) AS DOUBLE[][]) AS g FROM image_detections),
e AS (SELECT image_id, unnest(g) AS b, unnest(generate_series(0, len(g) - 1)) AS i FROM g WHERE len(g) > 0)
SELECT image_id, CAST(i AS INT) AS box_index, b[1] AS x, b[2] AS y, b[3] - b[1] AS w, b[4] - b[2] AS h FROM e"""


#: The true boxes of an image in the form of predicted ones.
TRUTHS = ("transform(from_json(gt_boxes, 'array<array<double>>'), (b, i) -> named_struct('idx', i, "
          "'x1', b[0], 'y1', b[1], 'x2', b[2], 'y2', b[3], 'score', 0D))")
#: Within a fold over predictions ``p``: the overlap and negated index of the best true box that isn't in ``acc.matched`` yet.
BEST_TRUTH = (f"array_max(transform(filter(gts, g -> NOT array_contains(acc.matched, g.idx)), "
              f"g -> named_struct('iou', {iou_sql('p', 'g')}, 'neg', -g.idx)))")


def _f_beta(tp, fp, fn, beta2: float):
    p = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    r = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    return F.when(beta2 * p + r > 0, (1 + beta2) * p * r / (beta2 * p + r)).otherwise(0.0)


def detection_report(spark: SparkSession, root: str, match_iou: float = 0.5) -> DataFrame:
    """Greedy matching of NMS survivors to ground truth at IoU >= ``match_iou``; per-image and
    global tp, fp, fn, F1 and F2, and the global score 0.6*F1 + 0.4*F2."""
    base = with_survivors(detections(spark, root))
    data = base.withColumn("gts", F.expr(TRUTHS)).withColumn("kept", F.coalesce("kept", F.expr(f"CAST(array() AS array<{BOX}>)")))
    best = BEST_TRUTH
    fold = (f"aggregate(kept, named_struct('matched', CAST(array() AS array<int>), 'tp', 0L, 'fp', 0L), (acc, p) -> "
            f"IF(coalesce({best}.iou >= {match_iou}D, false), "
            f"named_struct('matched', concat(acc.matched, array(-{best}.neg)), 'tp', acc.tp + 1, 'fp', acc.fp), "
            f"named_struct('matched', acc.matched, 'tp', acc.tp, 'fp', acc.fp + 1)))")
    per = data.select("image_id", F.expr(fold).alias("m"), F.size("gts").alias("n_gt"))
    per = per.select("image_id", F.col("m.tp").alias("tp"), F.col("m.fp").alias("fp"), (F.col("n_gt") - F.col("m.tp")).alias("fn"))
    empty = (F.col("tp") + F.col("fp") + F.col("fn")) == 0
    images = per.select("image_id", "tp", "fp", "fn",
                        F.when(empty, 1.0).otherwise(_f_beta(F.col("tp"), F.col("fp"), F.col("fn"), 1.0)).alias("f1"),
                        F.when(empty, 1.0).otherwise(_f_beta(F.col("tp"), F.col("fp"), F.col("fn"), 4.0)).alias("f2"),
                        F.lit(None).cast("double").alias("score"))
    tot = per.agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    f1 = _f_beta(F.col("tp"), F.col("fp"), F.col("fn"), 1.0)
    f2 = _f_beta(F.col("tp"), F.col("fp"), F.col("fn"), 4.0)
    total = tot.select(F.lit("__all__").alias("image_id"), "tp", "fp", "fn", f1.alias("f1"), f2.alias("f2"),
                       (F.lit(0.6) * f1 + F.lit(0.4) * f2).alias("score"))
    return images.unionByName(total)


SCORE_THRESHOLDS = tuple(i / 20 for i in range(1, 20))
OVERLAP_THRESHOLDS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5)


def detection_threshold_search(spark: SparkSession, root: str, scores: tuple[float, ...] = SCORE_THRESHOLDS,
                               overlaps: tuple[float, ...] = OVERLAP_THRESHOLDS, match_iou: float = 0.5) -> DataFrame:
    """Errors and official score of every pair of a score and an overlap threshold, with the best pair marked.

    Suppression and matching both go through the boxes by falling score, so whatever happens to a box depends only on boxes
    above it. One pass at the lowest score threshold therefore settles all others: a higher one just drops the boxes below it.
    """
    scores = tuple(sorted(scores))
    images = parse_predictions(detections(spark, root)).withColumn("gts", F.expr(TRUTHS))
    truths = images.agg(F.sum(F.greatest(F.size("gts"), F.lit(0)))).first()[0] or 0
    kept = F.array(*[F.struct(F.lit(o).alias("overlap_threshold"), F.expr(nms_sql("preds", scores[0], o)).alias("kept")) for o in overlaps])
    per_overlap = images.filter("valid").select("gts", F.explode(kept).alias("k")).select("gts", "k.*")
    matched = f"coalesce({BEST_TRUTH}.iou >= {match_iou}D, false)"
    fold = (f"aggregate(kept, named_struct('matched', CAST(array() AS array<int>), 'boxes', CAST(array() AS array<struct<score:double,hit:boolean>>)), "
            f"(acc, p) -> IF({matched}, "
            f"named_struct('matched', concat(acc.matched, array(-{BEST_TRUTH}.neg)), 'boxes', concat(acc.boxes, array(named_struct('score', p.score, 'hit', true)))), "
            f"named_struct('matched', acc.matched, 'boxes', concat(acc.boxes, array(named_struct('score', p.score, 'hit', false))))))")
    passed = F.size(F.filter(F.array(*[F.lit(s) for s in scores]), lambda s: s < F.col("box.score")))
    boxes = per_overlap.select("overlap_threshold", F.explode(F.expr(fold)["boxes"]).alias("box")) \
        .groupBy("overlap_threshold", passed.alias("passed")).agg(F.count_if("box.hit").alias("hits"), F.count(F.lit(1)).alias("n"))
    counts = boxes.select("overlap_threshold", F.explode(F.sequence(F.lit(0), F.col("passed") - 1)).alias("i"), "hits", "n") \
        .groupBy("overlap_threshold", "i").agg(F.sum("hits").alias("tp"), F.sum(F.col("n") - F.col("hits")).alias("fp"))
    grid = spark.createDataFrame([(i, s, o) for i, s in enumerate(scores) for o in overlaps], "i int, score_threshold double, overlap_threshold double")
    settings = grid.join(counts, ["overlap_threshold", "i"], "left").fillna(0, ["tp", "fp"]).withColumn("fn", F.lit(truths) - F.col("tp"))
    f1, f2 = (_f_beta(F.col("tp"), F.col("fp"), F.col("fn"), beta2) for beta2 in (1.0, 4.0))
    scored = stored(settings.select("score_threshold", "overlap_threshold", "tp", "fp", "fn", f1.alias("f1"), f2.alias("f2"))
                    .withColumn("score", 0.6 * F.col("f1") + 0.4 * F.col("f2")), "thresholds")
    top = scored.agg(F.max("score")).first()[0]
    best = scored.filter(F.col("score") >= top - 1e-9).orderBy("score_threshold", "overlap_threshold").first()  # one row per setting
    return scored.withColumn("best", (F.col("score_threshold") == best["score_threshold"]) & (F.col("overlap_threshold") == best["overlap_threshold"]))
