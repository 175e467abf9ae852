"""Jobs without a SQL statement of their result, checked against brute-force Python on the
collected input (sf0.01 and the odd tables), or against the laws their contracts state."""

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import detections, sensors, server_logs, structured, transitions
from quarry.plans.comments import assign_folds


def roots(data_dir):
    return [os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")]


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _trim(text, fmt, cut_roles=True):
    if text is None:
        return None
    stops = ({"json": ["}"], "xml": ["</record>"]}.get(fmt, ["\n<|"])) + ["<|user|>", "<|assistant|>"]

    def cut(t):
        for s in stops:
            i = t.find(s)
            if i >= 0:
                return t[: i + len(s)]
        return t
    t = cut(text)
    if cut_roles:
        for w in ("user", "assistant"):
            i = t.find(w)
            if i >= 0:
                t = t[:i]
    return cut(t).strip()


@pytest.mark.parametrize("which", [0, 1])
def test_generation_trim_and_cer(spark, data_dir, which):
    root = roots(data_dir)[which]
    src = spark.read.parquet(f"{root}/format_samples.parquet").select("sample_id", "format", "output", "prediction").collect()
    got = {r["sample_id"]: r["trimmed"] for r in structured.generation_trim(spark, root).collect()}
    for r in src:
        assert got[r["sample_id"]] == _trim(r["prediction"], r["format"])
    cer = {}
    for r in src:
        t = _trim(r["prediction"], r["format"]) or ""
        cer.setdefault(r["format"], []).append(_lev(t, r["output"]) / max(len(r["output"]), 1))
    cer["__all__"] = [v for k, vs in cer.items() for v in vs]
    out = {r["format"]: (r["n"], r["cer"]) for r in structured.format_char_error_rate(spark, root).collect()}
    for k, vs in cer.items():
        assert out[k][0] == len(vs) and out[k][1] == pytest.approx(sum(vs) / len(vs))


def test_render_records_match_given_output(spark, data_dir):
    root = roots(data_dir)[0]
    out = structured.render_records(spark, root).join(
        spark.read.parquet(f"{root}/format_samples.parquet").select("sample_id", "output"), "sample_id")
    bad = out.filter(F.col("rendered") != F.col("output")).limit(5).collect()
    assert not bad, bad


def _py_parse(text, fmt):
    if text is None:
        return None
    t = text.strip()
    if fmt == "json":
        try:
            v = json.loads(t)
        except ValueError:
            return None
        return {k: v2 for k, v2 in v.items()} if isinstance(v, dict) and not any(isinstance(x, (dict, list)) for x in v.values()) else None
    return "skip"


def test_structured_scoring_json_rows(spark, data_dir):
    root = roots(data_dir)[0]
    src = {r["sample_id"]: r for r in spark.read.parquet(f"{root}/format_samples.parquet").collect()}
    got = structured.structured_output_scoring(spark, root).filter(F.col("sample_id").isNotNull()).collect()
    checked = 0
    for r in got:
        s = src[r["sample_id"]]
        if s["format"] != "json":
            continue
        parsed = _py_parse(_trim(s["prediction"], "json"), "json")
        assert r["valid"] == (parsed is not None)
        truth = {k: v for k, v in s["fields"].asDict().items() if v is not None}
        hits = 0
        for k, v in truth.items():
            if parsed is None or k not in parsed:
                continue
            p = parsed[k]
            try:
                num = float(str(p))
                hits += (int(num) == v) if k == "age" else (abs(num - v) < 0.01) if k == "score" else (str(p).strip().lower() == str(v).strip().lower())
            except ValueError:
                hits += str(p).strip().lower() == str(v).strip().lower()
        acc = hits / len(truth) if parsed is not None and truth else 0.0
        assert r["field_accuracy"] == pytest.approx(acc), (s["prediction"], truth)
        checked += 1
    assert checked > 0


def _iou(a, b):
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    area = lambda x: max(0.0, x[2] - x[0]) * max(0.0, x[3] - x[1])
    return inter / max(area(a) + area(b) - inter, 1e-6)


def _py_nms(boxes, scores):
    order = sorted([i for i in range(len(boxes)) if scores[i] > 0.97], key=lambda i: (-scores[i], i))
    kept = []
    for i in order:
        if all(_iou(boxes[k], boxes[i]) <= 0.4 for k in kept):
            kept.append(i)
    return kept


@pytest.mark.parametrize("which", [0, 1])
def test_detection_nms_and_report(spark, data_dir, which):
    root = roots(data_dir)[which]
    src = spark.read.parquet(f"{root}/image_detections.parquet").collect()
    want, per_image = set(), {}
    for r in src:
        gts = json.loads(r["gt_boxes"])
        try:
            boxes, scores = json.loads(r["pred_boxes"]), json.loads(r["pred_scores"])
            ok = isinstance(boxes, list) and isinstance(scores, list) and len(boxes) == len(scores) and all(len(b) == 4 for b in boxes)
        except (TypeError, ValueError):
            ok = False
        kept = _py_nms(boxes, scores) if ok else []
        want |= {(r["image_id"], i) for i in kept}
        matched, tp, fp = set(), 0, 0
        for i in kept:
            cands = [(_iou(boxes[i], g), -j) for j, g in enumerate(gts) if j not in matched]
            best = max(cands) if cands else None
            if best and best[0] >= 0.5:
                matched.add(-best[1])
                tp += 1
            else:
                fp += 1
        per_image[r["image_id"]] = (tp, fp, len(gts) - tp)
    got = {(r["image_id"], r["box_index"]) for r in detections.detection_nms(spark, root).collect()}
    assert got == want
    rep = {r["image_id"]: (r["tp"], r["fp"], r["fn"]) for r in detections.detection_report(spark, root).collect()}
    tot = tuple(sum(v[i] for v in per_image.values()) for i in range(3))
    assert rep.pop("__all__") == tot
    assert rep == per_image


def test_mahalanobis_matches_numpy(spark, data_dir):
    root = roots(data_dir)[0]
    cols = ["temp_c", "humidity", "tvoc_ppb"]
    pdf = spark.read.parquet(f"{root}/sensor_readings.parquet").toPandas()
    ref = pdf[(pdf.split == "train") & (pdf.label == "normal")][cols].dropna().to_numpy()
    m, S = ref.mean(0), np.cov(ref, rowvar=False) + 1e-6 * np.eye(3)
    inv = np.linalg.inv(S)
    got = {r["reading_id"]: r["distance"] for r in sensors.sensor_mahalanobis(spark, root).collect()}
    for _, r in pdf.head(200).iterrows():
        x = r[cols].to_numpy(dtype=float)
        want = None if np.isnan(x).any() else math.sqrt((x - m) @ inv @ (x - m))
        assert (got[r["reading_id"]] is None) if want is None else got[r["reading_id"]] == pytest.approx(want, rel=1e-9)


def test_value_iteration_matches_numpy(spark, data_dir):
    root = roots(data_dir)[0]
    pdf = spark.read.parquet(f"{root}/state_transitions.parquet").toPandas()
    g = pdf.groupby(["current_state", "action", "next_state"]).size().rename("n").reset_index()
    g["p"] = g.n / g.groupby(["current_state", "action"]).n.transform("sum")
    R = pdf.groupby(["current_state", "action"]).reward.mean()
    S = int(max(pdf.current_state.max(), pdf.next_state.max())) + 1
    V = np.zeros(S)
    for _ in range(100000):
        q = (R + 0.99 * (g.p * V[g.next_state]).groupby([g.current_state, g.action]).sum()).rename("q").reset_index()
        Vn = np.zeros(S)
        best = q.groupby("current_state").q.max()
        Vn[best.index] = best.values
        done = np.abs(Vn - V).max() < 1e-6
        V = Vn
        if done:
            break
    got = transitions.mdp_value_iteration(spark, root).collect()
    states = set(pdf.current_state) | set(pdf.next_state)
    assert {r["state_id"] for r in got} == states
    for r in got:
        assert r["value"] == pytest.approx(V[r["state_id"]], abs=1e-4)


def test_fold_and_resample_laws(spark, data_dir):
    root = roots(data_dir)[0]
    folds = assign_folds(spark, root).join(spark.read.parquet(f"{root}/comments.parquet").select("comment_id", "toxic"), "comment_id")
    sizes = folds.groupBy("toxic", "fold").count().toPandas()
    for _, grp in sizes.groupby("toxic", dropna=False):
        assert grp["count"].max() - grp["count"].min() <= 1 and len(grp) == 5
    again = assign_folds(spark, root).repartition(7).collect()
    assert {(r["comment_id"], r["fold"]) for r in again} == {(r["comment_id"], r["fold"]) for r in folds.collect()}
    draws = sensors.balanced_resample(spark, root).join(
        spark.read.parquet(f"{root}/sensor_readings.parquet").select("reading_id", "label"), "reading_id").toPandas()
    n = len(draws)
    assert n == spark.read.parquet(f"{root}/sensor_readings.parquet").filter("label IS NOT NULL").count()
    assert sorted(draws.draw) == list(range(1, n + 1))
    se = math.sqrt(0.25 * 0.75 / n)
    for share in draws.label.value_counts(normalize=True):
        assert abs(share - 0.25) <= 3 * se


def test_quantiles_within_rank_error(spark, data_dir):
    root = roots(data_dir)[0]
    logs = server_logs.server_logs(spark, root, ["log_id", "server_id", "anomaly_score"]) \
        .filter(F.col("anomaly_score").isNotNull()).toPandas()
    got = {r["server_id"]: r for r in server_logs.anomaly_quantiles_approx(spark, root).collect()}
    for sid, grp in logs.groupby("server_id"):
        vals = np.sort(grp.anomaly_score.to_numpy())
        n = len(vals)
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            v = got[sid][col]
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and np.abs(ranks - q * n).min() <= max(1.0, 0.01 * n) + 1
