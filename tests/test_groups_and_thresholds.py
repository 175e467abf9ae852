"""Clusters and their names, pooled prototypes, map areas and detection thresholds against planted answers and brute force."""

import json
import os

import numpy as np
import pytest

from quarry.operators.cluster import name_clusters
from quarry.operators.prototypes import nearest_prototype_shares, pooled_prototypes
from quarry.plans.detections import detection_threshold_search
from quarry.plans.sensors import sensor_hazard_groups
from quarry.reporting import LATEST


def counted(spark, counts):
    rows = [(c, name) for (c, name), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "cluster int, label string")


def test_names_are_chosen_together(spark):
    """'a' is the commonest label of both clusters, but only the second one needs it."""
    df = counted(spark, {(0, "a"): 6, (0, "b"): 5, (1, "a"): 9, (1, "b"): 1, (None, "a"): 3, (0, None): 8})
    assert name_clusters(df, "cluster", "label") == {0: "b", 1: "a"}
    assert name_clusters(counted(spark, {(0, "a"): 2, (1, "a"): 4}), "cluster", "label") == {0: None, 1: "a"}
    assert name_clusters(df.limit(0), "cluster", "label") == {}


def test_planted_permutation_is_found(spark):
    rng = np.random.default_rng(5)
    naming = dict(enumerate(rng.permutation(list("abcdef"))))
    counts = {(c, name): 7 if naming[c] == name else int(rng.integers(0, 5)) for c in naming for name in "abcdef"}
    assert name_clusters(counted(spark, counts), "cluster", "label") == naming


def test_pooled_prototypes_share_by_rows(spark):
    rows = [(0, "x", [0.0, 0.0]), (1, "x", [0.0, 2.0]), (2, "x", [0.0, 1.0]), (3, "y", [8.0, 1.0]), (4, None, [2.1, 1.0]), (5, None, [7.0, 1.0])]
    df = spark.createDataFrame(rows, "id long, label string, v array<double>")
    found = pooled_prototypes(df, "label", "v")
    assert [(p.labels, p.shares, p.centre.tolist()) for p in found] == [
        (("x",), (1.0,), [0.0, 1.0]), (("y",), (1.0,), [8.0, 1.0]), (("x", "y"), (0.75, 0.25), [2.0, 1.0])]
    out = nearest_prototype_shares(df.filter("label is null"), "id", "v", found).orderBy("id", "label").collect()
    assert [(r["id"], r["label"], r["share"]) for r in out] == [(4, "x", 0.75), (4, "y", 0.25), (5, "y", 1.0)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hazard_groups_match_their_kind(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    out = sensor_hazard_groups(spark, root)
    table = spark.read.parquet(f"{root}/sensor_readings.parquet")
    assert out.count() == table.count() == out.select("reading_id").distinct().count()
    assert LATEST["sensor_hazard_groups"]["matching_share"] >= 0.9
    kinds = {(r["cluster"], r["kind"]) for r in out.distinct().select("cluster", "kind").distinct().collect()}
    assert (-1, None) in kinds and len(kinds) == 3 and len({k for _, k in kinds}) == 3


def overlap(a, b):
    w, h = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    inter = max(0.0, w) * max(0.0, h)
    area = lambda r: max(0.0, r[2] - r[0]) * max(0.0, r[3] - r[1])
    return inter / max(area(a) + area(b) - inter, 1e-6)


def errors(images, min_score, most_overlap):
    """tp, fp and fn with a separate pass over all images for one pair of thresholds."""
    tp = fp = fn = 0
    for boxes, scores, truths in images:
        kept = []
        for i in sorted(range(len(boxes)), key=lambda i: (-scores[i], i)):
            if scores[i] > min_score and all(overlap(boxes[k], boxes[i]) <= most_overlap for k in kept):
                kept.append(i)
        free = list(range(len(truths)))
        for i in kept:
            best = max(free, key=lambda t: (overlap(boxes[i], truths[t]), -t), default=None)
            if best is not None and overlap(boxes[i], truths[best]) >= 0.5:
                free.remove(best)
                tp += 1
            else:
                fp += 1
        fn += len(free)
    return tp, fp, fn


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_thresholds_equal_separate_passes(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    images = []
    for r in spark.read.parquet(f"{root}/image_detections.parquet").collect():
        boxes, scores = parsed(r["pred_boxes"]), parsed(r["pred_scores"])
        valid = boxes is not None and scores is not None and len(boxes) == len(scores)
        images.append((boxes if valid else [], scores if valid else [], parsed(r["gt_boxes"]) or []))
    out = detection_threshold_search(spark, root).collect()
    assert len(out) == 114 and sum(r["best"] for r in out) == 1
    for r in out:
        assert (r["tp"], r["fp"], r["fn"]) == errors(images, r["score_threshold"], r["overlap_threshold"])
    best = min((r for r in out if r["score"] >= max(r["score"] for r in out) - 1e-9), key=lambda r: (r["score_threshold"], r["overlap_threshold"]))
    assert best["best"]
