"""Order-dependent operators that stay balanced when one group holds much of the data.

A window partitioned by a key runs each key in one task, so a key holding a third of the rows
becomes a third of the job in one task. Here ordered work is split by *value ranges* of the
leading sort column instead: approximate quantiles cut it into similar-sized ranges (a hot key
spans many of them), each (key, range) is numbered in its own window, and a small per-(key,
range) table of counts supplies the offsets. Running sums reuse the positions: fixed-size buckets of positions are summed in
bounded windows and the bucket totals are added as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


#: Rows per bucket for bucketed running sums: bounds the rows one window task holds for a key.
DEFAULT_BUCKET_ROWS = 1 << 20


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column | None:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


#: Upper bound on the value ranges a sort key is cut into; a hot key spreads over up to this
#: many tasks. The default follows ``spark.sql.shuffle.partitions`` (at least 16).
MAX_RANGES = 256


def default_ranges(spark) -> int:
    return max(16, min(MAX_RANGES, int(spark.conf.get("spark.sql.shuffle.partitions", "200"))))


def _order_parts(item: str | Column) -> tuple[Column, bool]:
    """(column, descending) of an order item; descending items are passed as ``F.col(c).desc()``."""
    if isinstance(item, str):
        return F.col(item), False
    text = str(item._jc.toString())
    if text.endswith(" DESC NULLS LAST") or text.endswith(" DESC NULLS FIRST"):
        return F.expr(text.rsplit(" DESC", 1)[0]), True
    if text.endswith(" ASC NULLS FIRST") or text.endswith(" ASC NULLS LAST"):
        return F.expr(text.rsplit(" ASC", 1)[0]), False
    return item, False


def _as_number(df: DataFrame, col: Column) -> Column | None:
    dtype = df.select(col.alias("_k")).schema["_k"].dataType
    name = dtype.typeName()
    if name in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(col.cast("timestamp")).cast("double")
    if name == "date":
        return F.unix_date(col).cast("double")
    if name in ("byte", "short", "integer", "long", "float", "double") or name.startswith("decimal"):
        return col.cast("double")
    if name == "string":
        # the first 7 UTF-8 bytes read as a big-endian number: monotone in binary string order
        return F.conv(F.rpad(F.hex(F.substring(F.encode(col, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("double")
    return None


def _search(v: Column, bounds: list[float], lo: int, hi: int) -> Column:
    """Index of the first bound >= v among bounds[lo:hi] (a balanced comparison tree, depth log2)."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(v <= F.lit(bounds[mid]), _search(v, bounds, lo, mid)).otherwise(_search(v, bounds, mid + 1, hi))


def range_bucket(df: DataFrame, order: Sequence[str | Column], ranges: int | None = None) -> Column:
    """Deterministic bucket of the leading order column, increasing along ``order``.

    Bounds are approximate quantiles computed once (one small aggregate); equal values share a
    bucket, so buckets never split ties. Non-numeric leading keys get a single bucket.
    """
    ranges = ranges or default_ranges(df.sparkSession)
    col, desc = _order_parts(order[0])
    num = _as_number(df, col)
    if num is None or ranges <= 1:
        return F.lit(0)
    qs = [i / ranges for i in range(1, ranges)]
    got = df.select(num.alias("_k")).agg(F.percentile_approx("_k", qs, 1000).alias("q")).first()["q"]
    bounds = sorted(set(b for b in (got or []) if b is not None and b == b))
    if not bounds:
        return F.lit(0)
    idx = _search(num, bounds, 0, len(bounds))
    nb = len(bounds)
    if desc:
        return F.when(num.isNull(), F.lit(nb + 1)).otherwise(F.lit(nb) - idx)
    return F.when(num.isNull(), F.lit(-1)).otherwise(idx)


def ordered_index(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  name: str = "pos", ranges: int | None = None,
                  sums: dict[str, Column | str] | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``keys`` (all rows if empty) in ``order``,
    and optionally running totals (inclusive) of the ``sums`` columns in the same order.

    ``order`` must make the order total (end it with a unique column). Rows are numbered and
    summed inside (key, value range) windows -- bounded even for a hot key or a global order --
    and each range is offset by the totals of the earlier ranges of its key, taken from a small
    table. Every step is deterministic, so recomputing a lost partition gives the same result.
    """
    sums = {k: (F.col(v) if isinstance(v, str) else v) for k, v in (sums or {}).items()}
    base = df.withColumn("_rng", range_bucket(df, order, ranges)).withColumns({f"_v_{k}": v for k, v in sums.items()})
    w = Window.partitionBy(*keys, "_rng").orderBy(*_cols(order))
    wr = w.rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_rn", F.row_number().over(w)).withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(wr) for k in sums})
    spans = base.groupBy(*keys, "_rng").agg(F.count(F.lit(1)).alias("_cnt"), *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    ws = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*keys, "_rng", F.coalesce(F.sum("_cnt").over(ws), F.lit(0)).alias("_offset"),
                         *[F.coalesce(F.sum(f"_t_{k}").over(ws), F.lit(0)).alias(f"_o_{k}") for k in sums])
    cond = local["_rng"] == spans["_rng"]
    on = null_safe_on(local, spans, keys)
    cond = cond if on is None else cond & on
    joined = local.join(spans, cond, "inner")
    return joined.select(*[local[c] for c in df.columns], (spans["_offset"] + local["_rn"]).alias(name),
                         *[(local[f"_l_{k}"] + spans[f"_o_{k}"]).alias(k) for k in sums])


def running_sum(df: DataFrame, keys: Sequence[str], pos: str, values: dict[str, Column | str],
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running totals within ``keys`` along the 1-based contiguous position column ``pos``.

    ``values`` maps output name -> value column. Windows run per (key, bucket of positions), so no
    task holds more than ``bucket_rows`` rows of a key; bucket totals are added back as offsets.
    """
    vals = {k: (F.col(v) if isinstance(v, str) else v) for k, v in values.items()}
    b = F.floor((F.col(pos) - 1) / F.lit(bucket_rows)).alias("_bkt")
    base = df.withColumn("_bkt", b).withColumns({f"_v_{k}": v for k, v in vals.items()})
    w = Window.partitionBy(*keys, "_bkt").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(w) for k in vals})
    totals = base.groupBy(*keys, "_bkt").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in vals])
    wb = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bkt", *[F.coalesce(F.sum(f"_t_{k}").over(wb), F.lit(0)).alias(f"_o_{k}") for k in vals])
    cond = local["_bkt"] == totals["_bkt"]
    on = null_safe_on(local, totals, keys)
    cond = cond if on is None else cond & on
    joined = local.join(totals, cond, "inner")
    return joined.select(*[local[c] for c in df.columns],
                         *[(local[f"_l_{k}"] + totals[f"_o_{k}"]).alias(k) for k in vals])


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows per key as ranks 1..k (ties broken by ``order``, which should be total).

    ``row_number() <= k`` plans a partial ``WindowGroupLimit`` before the shuffle, so each map
    task forwards at most ``k`` rows per key and a hot key costs no more than any other.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def find_runs(df: DataFrame, keys: Sequence[str], pos: str, flag: Column, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Maximal runs of consecutive positions where ``flag`` holds (gaps and islands).

    Within a run, position minus the rank among flagged rows is constant, so runs are plain
    groups: one balanced ``ordered_index`` over the flagged rows plus one aggregate.
    """
    flagged = df.filter(flag)
    ranked = ordered_index(flagged, keys, [pos], name="_frank")
    grouped = ranked.withColumn("_island", F.col(pos) - F.col("_frank"))
    return grouped.groupBy(*keys, "_island").agg(
        F.min(pos).alias("start_pos"), F.max(pos).alias("end_pos"),
        F.count(F.lit(1)).alias("length"), *extra_aggs).drop("_island")


def count_at_least(train_values: DataFrame, probes: DataFrame, value: str, probe_value: str,
                   out: str = "n_at_least") -> DataFrame:
    """Number of training values ``>=`` each distinct probe value, without a theta join.

    Training values are counted per distinct value; training and probe values are put in one
    descending order (training first on ties, so equal values count) and a running total of the
    training counts is read off at each probe. NULL never counts. Returns (probe_value, out).
    """
    counts = (train_values.filter(F.col(value).isNotNull())
              .groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_probe", F.lit(0)))
    probe_rows = (probes.select(F.col(probe_value).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
                  .withColumn("_c", F.lit(0).cast("long")).withColumn("_probe", F.lit(1)))
    unioned = counts.unionByName(probe_rows)
    summed = ordered_index(unioned, [], [F.col("_v").desc(), F.col("_probe")], name="_p", sums={"_tally": "_c"})
    return summed.filter(F.col("_probe") == 1).select(F.col("_v").alias(probe_value), F.col("_tally").alias(out))


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, with linear interpolation: (keys..., one column per name in ``quantiles``).

    Null and NaN don't count; a group without any other value gives no row. Equal values are counted before they are
    shuffled, and a large group is ordered in ranges, so no task holds a whole group. Null keys form groups of their own.
    """
    checkpoint_dir(df.sparkSession)
    number = F.col(value).cast("double")
    counts = df.filter(number.isNotNull() & ~F.isnan(number)).groupBy(*keys, number.alias("_value")) \
        .agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    placed = ordered_index(counts, keys, ["_value"], name="_place", sums={"_upto": "_n"})
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    on = null_safe_on(placed, totals, keys)
    values = placed.join(totals, F.lit(True) if on is None else on).select(*[placed[k] for k in keys], "_value", "_n", "_upto", "_total")

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_n") <= place) & (place < F.col("_upto")), F.col("_value")))

    wanted = {name: F.lit(float(q)) * (F.col("_total") - 1) for name, q in quantiles.items()}
    ends = values.groupBy(*keys).agg(*[c for name, at in wanted.items() for c in (
        value_at(F.floor(at)).alias(f"_low_{name}"), value_at(F.ceil(at)).alias(f"_high_{name}"), F.max(at - F.floor(at)).alias(f"_part_{name}"))])
    return ends.select(*keys, *[(F.col(f"_low_{n}") + (F.col(f"_high_{n}") - F.col(f"_low_{n}")) * F.col(f"_part_{n}")).alias(n) for n in quantiles])
