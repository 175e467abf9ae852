"""Clustering on DataFrames: density clustering on a grid, and Lloyd refinement of centres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import checkpoint_dir


def dbscan_2d(points: DataFrame, id_col: str, x: str, y: str, eps: float, min_samples: int) -> DataFrame:
    """DBSCAN in the plane: (id, cluster, is_core); noise has cluster -1.

    A point counts as its own neighbour; cores have >= ``min_samples`` neighbours within ``eps`` (inclusive); clusters are
    connected components of core-core links, named by their smallest core id; a border point takes the smallest cluster
    among its core neighbours.

    Points lie in grid cells so small that all points of a cell are neighbours. A cell with ``min_samples`` points thus holds
    only cores, and just the few points of other cells are compared with the points around them: the work grows with the
    number of points, however dense they are.
    """
    checkpoint_dir(points.sparkSession)
    side = eps / 2 ** 0.5 * (1 - 1e-6)  # a little less than needed, so that rounding doesn't matter
    pts = points.select(F.col(id_col).alias("id"), F.col(x).alias("x"), F.col(y).alias("y"),
                        F.floor(F.col(x) / side).alias("cx"), F.floor(F.col(y) / side).alias("cy"))
    sizes = pts.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("size"))
    pts = pts.join(sizes, ["cx", "cy"]).withColumn("cell", _cell(F.col("cx"), F.col("cy"))).checkpoint()
    dense = F.col("size") >= min_samples
    counts = _neighbours(pts.filter(~dense), pts.select("cell", "x", "y"), eps).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    judged = pts.filter(~dense).join(counts, "id").withColumn("is_core", F.col("n") >= min_samples).drop("n") \
        .unionByName(pts.filter(dense).withColumn("is_core", F.lit(True))).checkpoint()

    cores = judged.filter("is_core")
    cells, links = _linked_cells(cores, eps, side)
    comps, _ = connected_components(cells.select(F.col("cell").alias("id")), links)
    comps = comps.withColumnRenamed("id", "cell").join(cells.select("cell", "first_core"), "cell")
    names = comps.groupBy("component").agg(F.min("first_core").alias("cluster"))
    named = cores.join(comps.join(names, "component").select("cell", "cluster"), "cell").select("id", "cell", "x", "y", "cluster")
    others = judged.filter("not is_core")
    border = _neighbours(others, named.select("cell", "x", "y", "cluster"), eps).groupBy("id").agg(F.min("cluster").alias("cluster"))
    out = named.select("id", "cluster", F.lit(True).alias("is_core")) \
        .unionByName(others.select("id").join(border, "id", "left").select("id", "cluster", F.lit(False).alias("is_core")))
    return out.select(F.col("id").alias(id_col), F.coalesce("cluster", F.lit(-1)).cast("bigint").alias("cluster"), "is_core")


def _cell(cx: Column, cy: Column) -> Column:
    return cx * F.lit(1 << 32) + cy


def _around(offsets: list[tuple[int, int]]) -> Column:
    return F.explode(F.array(*[_cell(F.col("cx") + dx, F.col("cy") + dy) for dx, dy in offsets]))


def _neighbours(few: DataFrame, points: DataFrame, eps: float) -> DataFrame:
    """The rows of ``points`` within ``eps`` of each of the ``few``, with the ``id`` of the latter."""
    reach = range(-2, 3)
    probes = few.select("id", F.col("x").alias("px"), F.col("y").alias("py"), _around([(dx, dy) for dx in reach for dy in reach]).alias("cell"))
    return probes.join(points, "cell").filter(_squares(F.col("px") - F.col("x"), F.col("py") - F.col("y")) <= eps * eps)


def _squares(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _linked_cells(cores: DataFrame, eps: float, side: float) -> tuple[DataFrame, DataFrame]:
    """The cells with cores, and the pairs (src, dst) of them that have two cores within ``eps`` of each other.

    Most pairs of dense cells show a link between a few of their points, one for each part of a cell. Only pairs without one
    are compared in smaller parts, and in the end by all points that lie near enough to the other cell.
    """
    cells = cores.groupBy("cell", "cx", "cy").agg(F.min("id").alias("first_core"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                                                  F.min("y").alias("y0"), F.max("y").alias("y1")).checkpoint()
    box = ("x0", "x1", "y0", "y1")
    ahead = [(dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)]
    pairs = cells.select(F.col("cell").alias("src"), *[F.col(c).alias(f"src_{c}") for c in box], _around(ahead).alias("dst")) \
        .join(cells.select(F.col("cell").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in box]), "dst")

    def gap(axis: str, low: Column, high: Column, other: str) -> Column:
        return F.greatest(F.lit(0.0), low - F.col(f"{other}_{axis}1"), F.col(f"{other}_{axis}0") - high)

    open_pairs = pairs.filter(_squares(*[gap(a, F.col(f"src_{a}0"), F.col(f"src_{a}1"), "dst") for a in "xy"]) <= eps * eps).checkpoint()
    links = None
    for parts in (4, 32, None):
        some = cores if parts is None else cores.groupBy("cell", *[F.floor(F.col(a) * (parts / side)).alias(f"part_{a}") for a in "xy"]) \
            .agg(F.min_by("x", "id").alias("x"), F.min_by("y", "id").alias("y"))
        ends = []
        for end, other in (("src", "dst"), ("dst", "src")):
            near = open_pairs.join(some.select(F.col("cell").alias(end), "x", "y"), end) \
                .filter(_squares(*[gap(a, F.col(a), F.col(a), other) for a in "xy"]) <= eps * eps)
            ends.append(near.select("src", "dst", F.col("x").alias(f"{end}_x"), F.col("y").alias(f"{end}_y")))
        found = ends[0].join(ends[1], ["src", "dst"]) \
            .filter(_squares(F.col("src_x") - F.col("dst_x"), F.col("src_y") - F.col("dst_y")) <= eps * eps) \
            .select("src", "dst").distinct().checkpoint()
        links = found if links is None else links.unionByName(found)
        open_pairs = open_pairs.join(found, ["src", "dst"], "left_anti").checkpoint()
    return cells, links


def align_clusters(df: DataFrame, cluster: str, label: str) -> DataFrame:
    """Name each cluster by the most frequent known label among its members (ties to the smaller
    label), from a clusters x labels count table; unlabelled rows are ignored."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(cluster, label).agg(F.count(F.lit(1)).alias("n"))
    names = counts.groupBy(cluster).agg(F.min_by(label, F.struct(-F.col("n"), F.col(label))).alias("name"))
    return df.join(names, cluster, "left")


def name_clusters(df: DataFrame, cluster: str, label: str) -> dict:
    """A different label for each cluster, so that as many labelled rows as possible carry the label of their cluster.

    Taking each cluster's commonest label can give two clusters the same name, or a name that another one needs more; here
    all one-to-one namings compete, by dynamic programming over the sets of labels used. Meant for up to about 15 labels.
    Only the table of counts reaches the driver. With more clusters than labels, those that would gain least get None.
    """
    counts = {(r[0], r[1]): r["n"] for r in df.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("n")).collect()}
    clusters = sorted({c for c, _ in counts if c is not None})
    labels = sorted({name for _, name in counts if name is not None})
    spare = [None] * max(0, len(clusters) - len(labels))
    best = {frozenset(): (0, [])}
    for c in clusters:
        following = {}
        for used, (total, names) in best.items():
            for i, name in enumerate(labels + spare):
                if i in used:
                    continue
                option = (total + (counts.get((c, name), 0) if name is not None else 0), [*names, i])
                key = used | {i}
                if key not in following or option[0] > following[key][0]:
                    following[key] = option
        best = following
    names = max(best.values(), key=lambda option: option[0])[1]
    return dict(zip(clusters, [(labels + spare)[i] for i in names]))


def track_centroids(points: DataFrame, time: str, x: str, y: str, start: list[tuple[float, float]],
                    steps: int | None = None, horizon: float | None = None) -> DataFrame:
    """Cluster the points of every ``time`` from the same starting centres, and fit each centre's linear motion over time.

    Every point joins the nearest centre (ties: the first), every centre moves to the mean of its points or stays if it has
    none, until no point changes its cluster or after ``steps`` rounds. Returns (cluster, time, n, cx, cy, slope_x, slope_y,
    pred_x, pred_y): pred_* is the line at ``time`` or at ``horizon``. The line goes through the centres that have points; a
    single one gives a level line, none gives null. The centres, one per cluster and time, are kept on the driver.
    """
    spark = points.sparkSession
    pts = points.select(F.col(time).alias("t"), F.col(x).alias("px"), F.col(y).alias("py"))
    place = "array<struct<cx:double,cy:double>>"
    schema = f"t {pts.schema['t'].dataType.simpleString()}, before {place}, now {place}"

    def nearest(centres: str):
        d2 = lambda e: (F.col("px") - e["cx"]) ** 2 + (F.col("py") - e["cy"]) ** 2
        return F.array_min(F.transform(centres, lambda e, i: F.struct(d2(e).alias("d"), i.alias("c"))))["c"]

    now = {r["t"]: [(float(cx), float(cy)) for cx, cy in start] for r in pts.select("t").distinct().collect()}
    before, counts, done = {}, {}, 0
    while now:
        centres = spark.createDataFrame([(t, before.get(t), c) for t, c in now.items()], schema)
        moved = pts.join(centres, "t").select("t", "px", "py", nearest("now").alias("c"), nearest("before").alias("old")).groupBy("t", "c") \
            .agg(F.count(F.lit(1)).alias("n"), F.avg("px").alias("cx"), F.avg("py").alias("cy"), F.count_if(~F.col("c").eqNullSafe(F.col("old"))).alias("changed")) \
            .collect()
        counts = {(r["t"], r["c"]): r["n"] for r in moved}
        before, now = now, {t: list(c) for t, c in now.items()}
        for r in moved:
            now[r["t"]][r["c"]] = (r["cx"], r["cy"])
        done += 1
        if done == steps or not any(r["changed"] for r in moved):
            break
    rows = [(j, t, counts.get((t, j), 0), cx, cy) for t, c in now.items() for j, (cx, cy) in enumerate(c)]
    found = spark.createDataFrame(rows, f"c int, t {pts.schema['t'].dataType.simpleString()}, n long, cx double, cy double")
    tnum = F.col("t").cast("double") if dict(found.dtypes)["t"] not in ("timestamp", "timestamp_ntz") \
        else F.unix_micros(F.col("t").cast("timestamp")).cast("double") / 1e6
    fitted = found.withColumn("tn", tnum)
    lines = fitted.filter("n > 0").groupBy("c").agg(
        F.avg("tn").alias("mid"), F.regr_slope("cx", "tn").alias("slope_x"), F.regr_slope("cy", "tn").alias("slope_y"),
        F.avg("cx").alias("mean_x"), F.avg("cy").alias("mean_y"))
    lines = lines.withColumns({f"slope_{a}": F.coalesce(f"slope_{a}", F.lit(0.0)) for a in "xy"})
    at = (F.lit(float(horizon)) if horizon is not None else F.col("tn")) - F.col("mid")
    return fitted.join(lines, "c", "left").select(
        F.col("c").alias("cluster"), F.col("t").alias(time), "n", "cx", "cy", "slope_x", "slope_y",
        (F.col("mean_x") + F.col("slope_x") * at).alias("pred_x"), (F.col("mean_y") + F.col("slope_y") * at).alias("pred_y"))


def _vector_moments(df: DataFrame, vec: str):
    """(count, sum, X'X) of an array column, summed from per-partition numpy blocks."""
    import numpy as np
    import pandas as pd

    def part(batches):
        n, s, g = 0, None, None
        for pdf in batches:
            if len(pdf):
                X = np.stack(pdf[vec].to_numpy()).astype(np.float64)
                n += len(X)
                s = X.sum(0) if s is None else s + X.sum(0)
                g = X.T @ X if g is None else g + X.T @ X
        if n:
            yield pd.DataFrame({"n": [n], "s": [s.tolist()], "g": [g.ravel().tolist()]})

    rows = df.select(vec).mapInPandas(part, "n long, s array<double>, g array<double>").collect()
    if not rows:
        return 0, None, None
    s = np.sum([np.asarray(r["s"]) for r in rows], axis=0)
    g = np.sum([np.asarray(r["g"]) for r in rows], axis=0).reshape(len(s), len(s))
    return sum(r["n"] for r in rows), s, g


def subspace_inliers(df: DataFrame, id_col: str, vec: str, dim: int, keep: int, trials: int = 50,
                     tol: float = 0.5, refine: int = 3, seed: int = 0) -> DataFrame:
    """The ``keep`` rows nearest one affine subspace of dimension ``dim``.

    ``trials`` candidate subspaces are spanned by hashed samples of dim + 1 rows (collected:
    trials x (dim+1) rows); the candidate with the most rows within ``tol`` wins (all candidates
    scored in one scan, broadcast); then ``refine`` rounds take the ``keep`` nearest rows (a
    balanced global order on the residual) and refit the subspace to them from their moments.
    Returns (id, residual, inlier)."""
    import numpy as np
    import pandas as pd
    from quarry.operators.ordered import ordered_index
    sc = df.sparkSession.sparkContext
    m = dim + 1
    pool = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col))).orderBy("_h", id_col) \
        .limit(trials * m).select(vec).collect()
    P = np.array([r[vec] for r in pool], dtype=np.float64)
    rng = np.random.default_rng(seed)
    cands = []
    for _ in range(trials):
        S = P[rng.choice(len(P), size=min(m, len(P)), replace=False)]
        mu = S.mean(0)
        _, _, vt = np.linalg.svd(S - mu, full_matrices=False)
        cands.append((mu, vt[:dim]))
    bc = sc.broadcast(cands)

    def residual(mu, basis, X):
        C = X - mu
        return np.sqrt(np.maximum((C * C).sum(1) - ((C @ basis.T) ** 2).sum(1), 0.0))

    def consensus(batches):
        counts = np.zeros(len(bc.value), dtype=np.int64)
        for pdf in batches:
            if len(pdf):
                X = np.stack(pdf[vec].to_numpy()).astype(np.float64)
                for j, (mu, basis) in enumerate(bc.value):
                    counts[j] += int((residual(mu, basis, X) <= tol).sum())
        yield pd.DataFrame({"c": [counts.tolist()]})

    totals = np.sum([np.asarray(r["c"]) for r in df.select(vec).mapInPandas(consensus, "c array<long>").collect()], axis=0)
    mu, basis = cands[int(np.argmax(totals))]

    def with_residuals(mu, basis):
        b = sc.broadcast((mu, basis))

        def run(batches):
            for pdf in batches:
                X = np.stack(pdf[vec].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, len(b.value[0])))
                yield pd.DataFrame({id_col: pdf[id_col], "residual": residual(b.value[0], b.value[1], X)})
        return df.select(id_col, vec).mapInPandas(run, f"{id_col} {df.schema[id_col].dataType.simpleString()}, residual double")

    for _ in range(refine):
        ranked = ordered_index(with_residuals(mu, basis), [], ["residual", id_col], name="_r")
        chosen = df.join(ranked.filter(F.col("_r") <= keep).select(id_col), id_col, "left_semi")
        n, s, g = _vector_moments(chosen, vec)
        if n <= dim:
            break
        mu = s / n
        vals, vecs = np.linalg.eigh(g / n - np.outer(mu, mu))  # refit from d x d moments, not rows
        basis = vecs[:, np.argsort(vals)[::-1][:dim]].T
    final = ordered_index(with_residuals(mu, basis), [], ["residual", id_col], name="_r")
    return final.select(id_col, "residual", (F.col("_r") <= keep).alias("inlier"))
