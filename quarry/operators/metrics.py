"""Evaluation metrics as aggregates.

Each metric is one or two aggregates over (label, prediction) rows, so evaluating a held-out set
costs a scan; ranking metrics (ROC) count per distinct score and run a balanced ordered scan
over the distinct scores instead of sorting all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import ordered_index


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr, auc): one row per distinct score, predicting 1 when score >= it,
    and one row with null threshold holding the tie-averaged AUC."""
    per = df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n"))
    tp, tn = per.agg(F.sum("p"), F.sum("n")).first()
    tp, tn = (tp or 0), (tn or 0)
    cum = ordered_index(per, [], [F.col("s").desc()], name="_pos", sums={"cp": "p", "cn": "n"})
    curve = cum.select(F.col("s").alias("threshold"),
                       F.try_divide(F.col("cn").cast("double"), F.lit(tn).cast("double")).alias("fpr"),
                       F.try_divide(F.col("cp").cast("double"), F.lit(tp).cast("double")).alias("tpr"),
                       F.lit(None).cast("double").alias("auc"))
    wins = F.col("p") * ((F.lit(tn) - F.col("cn")) + F.lit(0.5) * F.col("n"))
    auc = cum.agg(F.try_divide(F.sum(wins), F.lit(float(tp) * float(tn)) if tp and tn else F.lit(None).cast("double")).alias("auc")) \
        .select(F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("double").alias("fpr"),
                F.lit(None).cast("double").alias("tpr"), "auc")
    return curve.unionByName(auc)


def roc_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Tie-averaged ROC AUC as a number."""
    row = roc_curve(df, label, score).filter(F.col("threshold").isNull()).first()
    return None if row is None else row["auc"]


def regression_report(df: DataFrame, y: str, pred: str) -> dict[str, float]:
    """MAE, MSE, RMSE, R^2, Pearson r and the composite 100*(|r| + max(0, R^2))/2 (undefined r -> 0)."""
    e = F.col(pred) - F.col(y)
    row = df.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.var_pop(y).alias("vy"),
                 F.corr(y, pred).alias("r"), F.count(F.lit(1)).alias("n")).first()
    mse = row["mse"]
    r2 = (1 - mse / row["vy"]) if (row["vy"] and mse is not None) else 0.0
    r = row["r"] if row["r"] is not None and row["r"] == row["r"] else 0.0
    return {"n": row["n"], "mae": row["mae"], "mse": mse, "rmse": None if mse is None else mse ** 0.5,
            "r2": r2, "pearson": r, "composite": 100 * (abs(r) + max(0.0, r2)) / 2}


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    return df.groupBy(F.col(label).alias("label"), F.col(pred).alias("pred")).agg(F.count(F.lit(1)).alias("n"))


def classification_report(df: DataFrame, label: str, pred: str, classes: Sequence | None = None) -> dict[str, float]:
    """Accuracy and per-class / macro / weighted / micro precision, recall and F1 from one
    confusion aggregate (a table of at most K x K counts); undefined ratios count as 0."""
    cells = {(r["label"], r["pred"]): r["n"] for r in confusion_counts(df, label, pred).collect()}
    ks = list(classes) if classes is not None else sorted({k for pair in cells for k in pair if k is not None})
    total = sum(cells.values())
    correct = sum(n for (a, b), n in cells.items() if a == b)
    out = {"n": total, "accuracy": correct / total if total else 0.0}
    f1s, ws, precs, recs = [], [], [], []
    for k in ks:
        tp = cells.get((k, k), 0)
        fp = sum(n for (a, b), n in cells.items() if b == k and a != k)
        fn = sum(n for (a, b), n in cells.items() if a == k and b != k)
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        out[f"precision[{k}]"], out[f"recall[{k}]"], out[f"f1[{k}]"] = p, r, f
        precs.append(p), recs.append(r), f1s.append(f), ws.append(tp + fn)
    out["macro_f1"] = sum(f1s) / len(f1s) if f1s else 0.0
    out["macro_precision"] = sum(precs) / len(precs) if precs else 0.0
    out["macro_recall"] = sum(recs) / len(recs) if recs else 0.0
    out["weighted_f1"] = sum(f * w for f, w in zip(f1s, ws)) / sum(ws) if sum(ws) else 0.0
    out["micro_f1"] = out["accuracy"]
    return out


def tolerance_credit(y: Column, pred: Column) -> Column:
    """Credit 1, 1, 0.5, 0.25 for an integer error of 0, 1, 2, 3; otherwise 0."""
    err = F.abs(F.round(pred).cast("long") - F.round(y).cast("long"))
    return (F.when(err <= 1, 1.0).when(err == 2, 0.5).when(err == 3, 0.25).otherwise(0.0))


def adjusted_rand(df: DataFrame, a: str, b: str) -> float:
    """Adjusted Rand index of two labelings, from the contingency table's pair counts."""
    cont = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    row = cont.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("sij"), F.sum("n").alias("n")).first()
    ra = cont.groupBy(a).agg(F.sum("n").alias("m")).agg(F.sum(F.col("m") * (F.col("m") - 1) / 2)).first()[0]
    rb = cont.groupBy(b).agg(F.sum("n").alias("m")).agg(F.sum(F.col("m") * (F.col("m") - 1) / 2)).first()[0]
    total = row["n"] * (row["n"] - 1) / 2.0
    expected = ra * rb / total if total else 0.0
    maximum = (ra + rb) / 2
    return 1.0 if maximum == expected else (row["sij"] - expected) / (maximum - expected)


def tune_threshold(df: DataFrame, score: str, target_rate: float, steps: int = 101) -> float:
    """Of ``steps`` evenly spaced cut-offs in [0, 1], the one whose positive rate (score >= cut)
    is nearest ``target_rate`` (ties to the lower cut-off); one aggregate for all cut-offs."""
    cuts = [i / (steps - 1) for i in range(steps)]
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(score) >= c).alias(f"c{i}") for i, c in enumerate(cuts)]).first()
    n = row["n"] or 1
    return min(cuts, key=lambda c: (abs(row[f"c{cuts.index(c)}"] / n - target_rate), c))


def log_loss(df: DataFrame, likelihood: Column) -> float | None:
    """Mean negative logarithm of ``likelihood``, the probability that a model gave to what was true; at least 1e-15."""
    return df.agg(F.avg(-F.log(F.greatest(likelihood, F.lit(1e-15))))).first()[0]


def matthews_correlation(df: DataFrame, label: str, pred: str) -> float:
    """Correlation of true and predicted classes, from -1 to 1, for any number of classes; 0 if either is constant."""
    cells = {(r["label"], r["pred"]): r["n"] for r in confusion_counts(df, label, pred).collect()}
    total, truth, said = sum(cells.values()), {}, {}
    for (a, b), n in cells.items():
        truth[a], said[b] = truth.get(a, 0) + n, said.get(b, 0) + n
    agreed = total * sum(n for (a, b), n in cells.items() if a == b) - sum(n * said.get(k, 0) for k, n in truth.items())
    spread = (total ** 2 - sum(n * n for n in truth.values())) * (total ** 2 - sum(n * n for n in said.values()))
    return agreed / spread ** 0.5 if spread else 0.0
