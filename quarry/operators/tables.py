"""General table operators: role selection, row filters, value counts, grouped statistics,
set operations, leakage audits, lookups and range queries -- each a plain DataFrame plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordered import ordered_index, top_k_per_group

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_roles(df: DataFrame, id_col: str | None = None, target: str | None = None,
                 text: Sequence[str] = (), max_levels: int | None = None) -> dict[str, list[str]]:
    """Split columns by schema into numeric, categorical and text roles (id and target excluded)."""
    roles = {"numeric": [], "categorical": [], "text": list(text)}
    for f in df.schema.fields:
        if f.name in (id_col, target) or f.name in text:
            continue
        if isinstance(f.dataType, NUMERIC_TYPES):
            roles["numeric"].append(f.name)
        elif isinstance(f.dataType, (T.StringType, T.BooleanType)):
            roles["categorical"].append(f.name)
    return roles


def drop_invalid(df: DataFrame, required: Sequence[str] = (), max_nulls: int | None = None,
                 patterns: Mapping[str, str] | None = None, flag: str | None = None) -> DataFrame:
    """Drop (or flag in ``flag``) rows with a null required column, too many nulls, or a value not
    matching its pattern."""
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    if max_nulls is not None:
        bad = bad | (sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0)) > max_nulls)
    for c, p in (patterns or {}).items():
        bad = bad | ~F.coalesce(F.col(c).rlike(p), F.lit(True))
    return df.withColumn(flag, bad) if flag else df.filter(~bad)


def filter_rare(df: DataFrame, col: str, min_count: int) -> DataFrame:
    """Rows whose value of ``col`` occurs at least ``min_count`` times (aggregate + semi-join)."""
    keep = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_count).select(col)
    return df.join(keep, col, "left_semi")


def filter_quantile(df: DataFrame, col: str, q: float) -> DataFrame:
    """Rows strictly above the interpolated ``q`` quantile of ``col``."""
    cut = df.agg(F.percentile(col, q)).first()[0]
    return df.filter(F.col(col) > F.lit(cut)) if cut is not None else df.limit(0)


def value_counts(df: DataFrame, col: str, normalize: bool = False, by: str | None = None) -> DataFrame:
    """Counts (or shares) per value, nulls excluded; per ``by`` group when given."""
    keys = [by, col] if by else [col]
    counts = df.filter(F.col(col).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    if not normalize:
        return counts
    from pyspark.sql import Window
    w = Window.partitionBy(*([by] if by else []))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def group_stats(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                stats: Sequence[str] = ("mean", "median", "min", "max", "sum", "size")) -> DataFrame:
    """Grouped statistics named ``col_stat`` (partial aggregation; median keeps value counts)."""
    fns = {"mean": F.avg, "median": F.median, "min": F.min, "max": F.max, "sum": F.sum, "std": F.stddev_samp}
    aggs = [fns[s](c).alias(f"{c}_{s}") for c in cols for s in stats if s in fns]
    if "size" in stats:
        aggs.append(F.count(F.lit(1)).alias("size"))
    return df.groupBy(*keys).agg(*aggs)


def conditional_stats(df: DataFrame, conditions: Mapping[str, Column], value: str) -> dict[str, tuple[int, float]]:
    """Count and mean of ``value`` under each named predicate, in one aggregate."""
    aggs = []
    for name, cond in conditions.items():
        aggs += [F.count_if(cond).alias(f"n_{name}"), F.avg(F.when(cond, F.col(value))).alias(f"m_{name}")]
    row = df.agg(*aggs).first()
    return {name: (row[f"n_{name}"], row[f"m_{name}"]) for name in conditions}


def multilabel_stats(df: DataFrame, labels: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Positives per label, and the distribution of label counts per row."""
    per_label = df.agg(*[F.sum(c).alias(c) for c in labels])
    per_row = df.groupBy(sum((F.col(c) for c in labels), F.lit(0)).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_label, per_row


def group_collect(df: DataFrame, key: str, col: str, order: str | None = None, sep: str | None = None,
                  all_keys: DataFrame | None = None, distinct: bool = True) -> DataFrame:
    """Values of ``col`` per key: the sorted distinct set, or members in ``order``; joined with
    ``sep`` when given; keys of ``all_keys`` without values get an empty list or ''."""
    if order:
        vals = df.groupBy(key).agg(F.transform(F.sort_array(F.collect_list(F.struct(order, col))), lambda e: e[col]).alias("v"))
    else:
        agg = F.collect_set(col) if distinct else F.collect_list(col)
        vals = df.groupBy(key).agg(F.array_sort(agg).alias("v"))
    if all_keys is not None:
        vals = all_keys.select(key).join(vals, key, "left").withColumn("v", F.coalesce("v", F.array().cast("array<string>")))
    return vals.withColumn("v", F.array_join("v", sep)) if sep is not None else vals


def nth_group(df: DataFrame, key: str, agg: Column, n: int = 1) -> DataFrame:
    """The group ranked ``n`` by the aggregate (descending, ties by key); n = 1 on count is the mode."""
    per = df.groupBy(key).agg(agg.alias("value"))
    return per.orderBy(F.col("value").desc(), F.col(key)).offset(n - 1).limit(1)


def union_splits(tables: Mapping[str, DataFrame], tag: str = "split") -> DataFrame:
    """Bag union by column name with a tag naming each table's split."""
    out = None
    for name, df in tables.items():
        part = df.withColumn(tag, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def distinct_values(tables: Sequence[DataFrame], cols: Sequence[str], op: str = "union") -> DataFrame:
    """Union, intersection or difference of the value sets of ``cols`` across tables."""
    sets = [t.select(F.explode(F.array(*[F.col(c).cast("string") for c in cols])).alias("value"))
            .filter(F.col("value").isNotNull()).distinct() for t in tables]
    out = sets[0]
    for s in sets[1:]:
        out = out.union(s).distinct() if op == "union" else out.intersect(s) if op == "intersect" else out.subtract(s)
    return out


def split_overlap(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, float]:
    """Rows of ``a`` whose ``cols`` occur in ``b`` (null-safe) and their share of ``a``."""
    keys = b.select(*cols).distinct()
    cond = None
    for c in cols:
        part = a[c].eqNullSafe(keys[c])
        cond = part if cond is None else cond & part
    hits = a.join(keys, cond, "left_semi")
    n = a.count()
    return hits, (hits.count() / n if n else 0.0)


def lookup_exact(query: DataFrame, labelled: DataFrame, cols: Sequence[str], label: str, order: str) -> DataFrame:
    """Label of the first (by ``order``) labelled row with identical ``cols`` (nulls equal)."""
    first = labelled.groupBy(*cols).agg(F.min_by(label, order).alias(label))
    cond = None
    for c in cols:
        part = query[c].eqNullSafe(first[c])
        cond = part if cond is None else cond & part
    return query.join(first, cond, "left").select(query["*"], first[label])


def deviation_from(train: DataFrame, df: DataFrame, col: str, stat: str = "mean") -> DataFrame:
    """|x - training mean| (``stat='mean'``) or an above-median flag (``stat='median'``)."""
    if stat == "mean":
        m = train.agg(F.avg(col)).first()[0]
        return df.withColumn(f"{col}_dev", F.abs(F.col(col) - F.lit(m)))
    m = train.agg(F.median(col)).first()[0]
    return df.withColumn(f"{col}_above_median", (F.col(col) > F.lit(m)).cast("int"))


def fill_template(template: DataFrame, answers: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Fill a sample output by key (full outer join); ``status`` marks missing and extra keys."""
    t = template.select(*keys, F.lit(True).alias("_t"))
    a = answers.select(*keys, value, F.lit(True).alias("_a"))
    out = t.join(a, list(keys), "full_outer")
    return out.withColumn("status", F.when(F.col("_a").isNull(), "missing").when(F.col("_t").isNull(), "extra")
                          .otherwise("ok")).drop("_t", "_a")


def range_dispersion(values: DataFrame, ranges: DataFrame, pos: str, value: str, lo: str, hi: str) -> DataFrame:
    """k*sum(x^2) - (sum x)^2 over inclusive 1-based position ranges [lo, hi], from running sums
    read at lo - 1 and hi by equi-joins (no per-range scan, exact in decimal)."""
    x = F.col(value).cast("decimal(38,0)")
    sums = ordered_index(values.withColumn("_x", x), [], [pos], name="_p", sums={"s1": F.col("_x"), "s2": F.col("_x") * F.col("_x")})
    s = sums.select(F.col(pos).alias("_at"), "s1", "s2")
    zero = F.lit(0).cast("decimal(38,0)")
    left = s.select(F.col("_at").alias("_l"), F.col("s1").alias("l1"), F.col("s2").alias("l2"))
    right = s.select(F.col("_at").alias("_r"), F.col("s1").alias("r1"), F.col("s2").alias("r2"))
    j = ranges.join(left, ranges[lo] - 1 == left["_l"], "left").join(right, ranges[hi] == right["_r"], "left")
    k = (F.col(hi) - F.col(lo) + 1).cast("decimal(38,0)")
    s1 = F.coalesce("r1", zero) - F.coalesce("l1", zero)
    s2 = F.coalesce("r2", zero) - F.coalesce("l2", zero)
    return j.select(*ranges.columns, (k * s2 - s1 * s1).cast("decimal(38,0)").alias("dispersion"))


def bin_density(df: DataFrame, col: str, bins: int = 1000) -> DataFrame:
    """Each row's equal-width bin over [min, max] (max in the last bin) and that bin's size."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    width = (hi - lo) / bins if lo is not None and hi != lo else None
    b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int") if width else F.lit(0)
    binned = df.withColumn("bin", b)
    return binned.join(binned.groupBy("bin").agg(F.count(F.lit(1)).alias("density")), "bin")


def first_difference(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """x[t] - x[t-1] per series, by position and an equi-join with the previous position."""
    pos = ordered_index(df, keys, [order], name="_p")
    prev = pos.select(*keys, (F.col("_p") + 1).alias("_p"), F.col(value).alias("_prev"))
    return pos.join(prev, [*keys, "_p"], "left").withColumn(f"d_{value}", F.col(value) - F.col("_prev")).drop("_p", "_prev")


def top_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Multi-key sort then the first ``k`` rows (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def rank_rows(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """1-based global ordinal rank (balanced ordered scan; make ``order`` total)."""
    return ordered_index(df, [], order, name=name)


def group_dispersion_split(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Mean of x^2 + y^2 per group; label 1 if above the median over groups."""
    per = df.groupBy(key).agg(F.avg(F.col(x) * F.col(x) + F.col(y) * F.col(y)).alias("spread"))
    med = per.agg(F.median("spread")).first()[0]
    return per.withColumn("label", (F.col("spread") > F.lit(med)).cast("int"))


def best_k(df: DataFrame, keys: Sequence[str], score: str, k: int) -> DataFrame:
    """Best ``k`` rows per key by score (ties by the remaining columns' natural order)."""
    return top_k_per_group(df, keys, [F.col(score).desc()], k)


def capped_weighted_sum(df: DataFrame, q: str, k: str, v: str, cap: float, id_col: str) -> DataFrame:
    """C_i = sum_j min(q_i * k_j, cap) * v_j for every row i, without forming pairs (q >= 0).

    For q_i > 0 the rows with k_j >= cap / q_i contribute cap * v_j and the rest q_i * k_j * v_j,
    so C_i = q_i * A(< t_i) + cap * B(>= t_i) with running sums A of k*v and B of v over the k
    order, read at each row's threshold t_i = cap / q_i by one ordered scan of the union of the
    k values and the thresholds. q_i = 0 gives 0.
    """
    tot_v = df.agg(F.sum(v)).first()[0] or 0.0
    ks = df.select(F.col(k).cast("double").alias("_x"), (F.col(k) * F.col(v)).cast("double").alias("_kv"),
                   F.col(v).cast("double").alias("_v"), F.lit(1).alias("_probe"), F.lit(None).cast(df.schema[id_col].dataType).alias("_id"))
    probes = df.filter(F.col(q) > 0).select((F.lit(float(cap)) / F.col(q)).alias("_x"), F.lit(0.0).alias("_kv"),
                                            F.lit(0.0).alias("_v"), F.lit(0).alias("_probe"), F.col(id_col).alias("_id"))
    # probes sort before equal k values, so a running sum at a probe covers k strictly below it
    scan = ordered_index(ks.unionByName(probes), [], ["_x", "_probe", "_id"], name="_p", sums={"_a": "_kv", "_b": "_v"})
    at = scan.filter(F.col("_probe") == 0).select(F.col("_id").alias(id_col), "_a", "_b")
    out = df.join(at, id_col, "left")
    return out.withColumn("capped_sum", F.when(F.col(q) > 0, F.col(q) * F.col("_a") + F.lit(float(cap)) * (F.lit(float(tot_v)) - F.col("_b")))
                          .otherwise(F.lit(0.0))).drop("_a", "_b")
