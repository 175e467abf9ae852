"""Model fitting helpers around MLlib.

Feature preparation is fitted on training rows (medians, category vocabularies) and applied as
plain projections; vectors enter MLlib through ``array_to_vector``. Held-out rows are chosen by a
seeded hash of the row id, so the split is the same on any partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.features import fit_medians

log = logging.getLogger(__name__)


def holdout(id_col: str, percent: int = 20, seed: int = 42) -> Column:
    """True for the ~``percent``% of rows held out for validation (seeded hash of the id)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(100)) < percent


def group_holdout(group_col: str, percent: int = 20, seed: int = 42) -> Column:
    """Hold out whole groups (every row of a group falls on the same side)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(group_col)), F.lit(100)) < percent


class TabularFeatures:
    """Numeric columns filled with training medians (plus missing flags) and categorical columns
    one-hot encoded over all levels seen in training (unseen values share an 'other' slot). Fitted state is a few small dicts."""

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str] = (),
                 flags: bool = True):
        self.numeric, self.categorical, self.flags = list(numeric), list(categorical), flags
        self.medians: dict = {}
        self.levels: dict = {}

    def fit(self, train: DataFrame) -> TabularFeatures:
        clean = train.select(*[F.when(~F.isnan(c), F.col(c).cast("double")).alias(c) for c in self.numeric],
                             *[F.lower(F.trim(F.col(c).cast("string"))).alias(c) for c in self.categorical])
        self.medians = fit_medians(clean, self.numeric) if self.numeric else {}
        for c in self.categorical:
            self.levels[c] = sorted(r[c] for r in clean.filter(F.col(c).isNotNull()).select(c).distinct().collect())
        return self

    def columns(self) -> list[Column]:
        out = []
        for c in self.numeric:
            v = F.when(~F.isnan(c), F.col(c).cast("double"))
            out.append(F.coalesce(v, F.lit(self.medians.get(c) or 0.0)))
            if self.flags:
                out.append(v.isNull().cast("double"))
        for c in self.categorical:
            v = F.lower(F.trim(F.col(c).cast("string")))
            for level in self.levels[c]:
                out.append(F.coalesce((v == F.lit(level)).cast("double"), F.lit(0.0)))
            out.append(F.coalesce((~v.isin(self.levels[c])).cast("double"), F.lit(0.0)))
            out.append(v.isNull().cast("double"))
        return out

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        return df.withColumn(out, array_to_vector(F.array(*self.columns())))


def probability_columns(df: DataFrame, names: Sequence[str], prob_col: str = "probability", prefix: str = "p_") -> DataFrame:
    arr = vector_to_array(F.col(prob_col))
    return df.withColumns({f"{prefix}{n}": arr[i] for i, n in enumerate(names)})


def argmax_label(names: Sequence[str], prefix: str = "p_") -> Column:
    """Name of the largest probability column; ties go to the first name in ``names``."""
    best = F.array_max(F.array(*[F.struct(F.col(f"{prefix}{n}").alias("p"), F.lit(-i).alias("neg"), F.lit(n).alias("name"))
                                 for i, n in enumerate(names)]))
    return best["name"]


def ridge_classifier(train: DataFrame, vec: str, label: str, classes: Sequence, alpha: float = 1.0):
    """Ridge regression on +-1 class indicators (one column per class), solved from the
    distributed moments X'X and X'Y (d x d and d x K, one pass), then argmax. Returns a function
    that adds ``prediction`` (the class) to a DataFrame holding ``vec``."""
    import numpy as np
    import pandas as pd
    ks = list(classes)

    def moments(batches):
        xx = xy = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.c_[np.ones(len(pdf)), np.stack(pdf[vec].to_numpy()).astype(np.float64)]
            Y = np.stack([np.where(pdf[label].to_numpy() == k, 1.0, -1.0) for k in ks], axis=1)
            xx = X.T @ X if xx is None else xx + X.T @ X
            xy = X.T @ Y if xy is None else xy + X.T @ Y
        if xx is not None:
            yield pd.DataFrame({"xx": [xx.ravel().tolist()], "xy": [xy.ravel().tolist()]})

    rows = train.select(vec, label).mapInPandas(moments, "xx array<double>, xy array<double>").collect()
    xx = np.sum([np.asarray(r["xx"]) for r in rows], axis=0)
    xy = np.sum([np.asarray(r["xy"]) for r in rows], axis=0)
    d = int(round(len(xx) ** 0.5))
    reg = alpha * np.eye(d)
    reg[0, 0] = 0.0  # the intercept is not penalised
    W = np.linalg.solve(xx.reshape(d, d) + reg, xy.reshape(d, len(ks)))

    def predict(df: DataFrame) -> DataFrame:
        scores = F.array(*[F.struct(F.aggregate(F.zip_with(F.col(vec), F.array(*[F.lit(float(w)) for w in W[1:, j]]),
                                                            lambda a, b: a * b), F.lit(float(W[0, j])), lambda s, v: s + v).alias("s"),
                                    F.lit(-j).alias("neg"), F.lit(ks[j]).alias("k")) for j in range(len(ks))])
        return df.withColumn("prediction", F.array_max(scores)["k"])
    return predict


def random_fourier_features(df: DataFrame, vec: str, out: str, dim: int = 256, gamma: float = 1.0, seed: int = 0) -> DataFrame:
    """Map ``vec`` to ``dim`` random Fourier features approximating the RBF kernel
    exp(-gamma * |x - y|^2): z(x) = sqrt(2/dim) * cos(W x + b), W ~ N(0, 2*gamma), b ~ U(0, 2*pi).
    The projection is seeded, so train and test rows get the same map; rows pass in Arrow batches."""
    import numpy as np
    import pandas as pd
    d = len(df.select(vec).first()[vec])
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(d, dim))
    b = rng.uniform(0.0, 2 * np.pi, size=dim)
    bw = df.sparkSession.sparkContext.broadcast((W, b))
    names = df.columns

    def project(batches):
        for pdf in batches:
            Wm, bv = bw.value
            X = np.stack(pdf[vec].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, Wm.shape[0]))
            Z = np.sqrt(2.0 / Wm.shape[1]) * np.cos(X @ Wm + bv)
            pdf = pdf.copy()
            pdf[out] = list(Z)
            yield pdf

    from pyspark.sql import types as T
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    return df.mapInPandas(project, schema).select(*names, out)


def kernel_classifier(train: DataFrame, vec: str, label: str, dim: int = 256, gamma: float = 1.0, reg: float = 0.01, seed: int = 0):
    """An approximate RBF-kernel classifier: random Fourier features and a multinomial logistic
    head. Returns a function adding ``prediction`` (the label index as double) and ``probability``."""
    from pyspark.ml.classification import LogisticRegression
    feats = random_fourier_features(train, vec, "_rff", dim, gamma, seed).withColumn("_features", array_to_vector("_rff"))
    model = LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg, maxIter=100).fit(feats)

    def predict(df: DataFrame) -> DataFrame:
        z = random_fourier_features(df, vec, "_rff", dim, gamma, seed).withColumn("_features", array_to_vector("_rff"))
        return model.transform(z).drop("_rff", "_features", "rawPrediction")
    return predict


def mlp_regressor(train: DataFrame, vec: str, target: str, hidden: Sequence[int] = (32,), steps: int = 150,
                  lr: float = 0.01, seed: int = 0):
    """Feed-forward ReLU regressor with squared loss, trained by full-batch Adam where every step
    is one Spark job: each partition computes the loss gradient of its rows for the broadcast
    weights (numpy on Arrow batches), only the summed gradients (model-sized) reach the driver.
    ``target`` may be a number or an array (vector output). Returns (predict function, losses)."""
    import numpy as np
    import pandas as pd
    sample = train.select(vec, target).first()
    d_in = len(sample[vec])
    d_out = len(sample[target]) if isinstance(sample[target], (list, tuple)) else 1
    sizes = [d_in, *hidden, d_out]
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        params += [rng.normal(0, np.sqrt(2.0 / a), size=(a, b)), np.zeros(b)]
    data = train.select(vec, target).persist()
    n = data.count()
    sc = train.sparkSession.sparkContext

    def forward(ps, X):
        acts = [X]
        for i in range(0, len(ps), 2):
            z = acts[-1] @ ps[i] + ps[i + 1]
            acts.append(np.maximum(z, 0) if i + 2 < len(ps) else z)
        return acts

    def grads_of(bparams):
        def part(batches):
            ps = bparams.value
            gs = [np.zeros_like(p) for p in ps]
            loss = 0.0
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                X = np.stack(pdf[vec].to_numpy()).astype(np.float64)
                Y = pdf[target].to_numpy()
                Y = np.stack(Y).astype(np.float64) if d_out > 1 else Y.astype(np.float64)[:, None]
                acts = forward(ps, X)
                delta = acts[-1] - Y
                loss += float((delta ** 2).sum())
                for i in range(len(ps) - 2, -1, -2):
                    gs[i] += acts[i // 2].T @ delta
                    gs[i + 1] += delta.sum(0)
                    if i > 0:
                        delta = (delta @ ps[i].T) * (acts[i // 2] > 0)
            yield pd.DataFrame({"loss": [loss], "g": [np.concatenate([g.ravel() for g in gs]).tolist()]})
        return part

    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    losses = []
    for t in range(1, steps + 1):
        bparams = sc.broadcast(params)
        rows = data.mapInPandas(grads_of(bparams), "loss double, g array<double>").collect()  # one row per partition
        bparams.unpersist()
        flat = np.sum([np.asarray(r["g"]) for r in rows], axis=0) * (2.0 / n)
        losses.append(sum(r["loss"] for r in rows) / n)
        grads, off = [], 0
        for p in params:
            grads.append(flat[off: off + p.size].reshape(p.shape))
            off += p.size
        for i, g in enumerate(grads):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.999 * v[i] + 0.001 * g * g
            params[i] = params[i] - lr * (m[i] / (1 - 0.9 ** t)) / (np.sqrt(v[i] / (1 - 0.999 ** t)) + 1e-8)
    data.unpersist()
    final = sc.broadcast(params)

    def predict(df: DataFrame, out: str = "prediction") -> DataFrame:
        from pyspark.sql import types as T
        kind = T.ArrayType(T.DoubleType()) if d_out > 1 else T.DoubleType()
        schema = T.StructType(list(df.schema.fields) + [T.StructField(out, kind)])

        def run(batches):
            for pdf in batches:
                X = np.stack(pdf[vec].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, d_in))
                Y = forward(final.value, X)[-1]
                pdf = pdf.copy()
                pdf[out] = list(Y) if d_out > 1 else Y[:, 0]
                yield pdf
        return df.mapInPandas(run, schema)
    return predict, losses
