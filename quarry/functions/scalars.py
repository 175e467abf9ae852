"""Column -> Column helpers for parsing, dates, keys, transforms and decisions.

Each returns an expression evaluated inside whole-stage code generation; nothing here calls
Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# -- parsing -----------------------------------------------------------------------------------

def split_pair(col: Column | str, sep: str) -> tuple[Column, Column]:
    """Typed halves of ``a<sep>b`` (e.g. "lat,long", "HxW"); null unless both halves are numeric."""
    parts = F.split(_c(col), sep)
    ok = F.size(parts) == 2
    a = F.when(ok, F.trim(F.get(parts, 0)).try_cast("double"))
    b = F.when(ok, F.trim(F.get(parts, 1)).try_cast("double"))
    both = a.isNotNull() & b.isNotNull()
    return F.when(both, a), F.when(both, b)


def range_midpoint(col: Column | str, sep: str = "-") -> tuple[Column, Column]:
    """Width and midpoint of a "lo - hi" range."""
    lo, hi = split_pair(col, sep)
    return hi - lo, (lo + hi) / 2


def decimal_comma(col: Column | str, suffix: str = "") -> Column:
    """"1,6L" -> 1.6: strip a suffix, read a decimal comma as a point."""
    c = F.trim(_c(col))
    if suffix:
        c = F.regexp_replace(c, f"{suffix}$", "")
    return F.replace(c, F.lit(","), F.lit(".")).try_cast("double")


def first_word(col: Column | str) -> Column:
    return F.get(F.filter(F.split(_c(col), r"(?U)\s+"), lambda t: t != ""), 0)


def parse_number_list(col: Column | str, sep: str = ",") -> Column:
    """Delimited numbers ("1, 2,3" or "[1,2,3]") -> array<double>; a bad item becomes null."""
    body = F.regexp_replace(_c(col), r"^\s*\[|\]\s*$", "")
    return F.transform(F.split(body, sep), lambda t: F.trim(t).try_cast("double"))


def parse_points(col: Column | str) -> Column:
    """"(x, y), (x, y)" or interleaved "x,y,x,y" -> array<struct<x,y>>; empty without a full point."""
    nums = F.transform(F.regexp_extract_all(_c(col), F.lit(r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"), 1),
                       lambda t: t.cast("double"))
    idx = F.filter(F.sequence(F.lit(0), F.floor(F.size(nums) / 2).cast("int")), lambda i: i * 2 + 1 < F.size(nums))
    return F.transform(idx, lambda i: F.struct(F.get(nums, i * 2).alias("x"), F.get(nums, i * 2 + 1).alias("y")))


def format_array(col: Column | str, sep: str = " ") -> Column:
    return F.array_join(F.transform(_c(col), lambda v: v.cast("string")), sep)


def bits_to_signed(bits: Column | str) -> Column:
    """Ordered bits, most significant first, as a two's-complement integer."""
    b = _c(bits)
    unsigned = F.aggregate(b, F.lit(0).cast("long"), lambda acc, x: acc * 2 + x.cast("long"))
    top = F.element_at(b, 1).cast("long")
    return unsigned - top * F.pow(F.lit(2.0), F.size(b)).cast("long")


# -- keys ---------------------------------------------------------------------------------------

def zero_padded(col: Column | str, width: int) -> Column:
    """The key with zeros in front up to ``width`` characters; a longer one stays whole."""
    key = _c(col).cast("string")
    return F.lpad(key, F.greatest(F.length(key), F.lit(width)), F.lit("0"))


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    return F.concat_ws(sep, *[_c(c).cast("string") for c in cols])


# -- dates and clocks -----------------------------------------------------------------------------

def datetime_parts(col: Column | str, origin: str | None = None) -> dict[str, Column]:
    """Calendar parts, season (month % 12) div 3 with season flags, and seconds since ``origin``."""
    ts = _c(col)
    month = F.month(ts)
    season = F.floor((month % 12) / 3).cast("int")
    out = {"year": F.year(ts), "month": month, "day": F.dayofmonth(ts), "day_of_year": F.dayofyear(ts),
           "hour": F.hour(ts), "minute": F.minute(ts), "second": F.second(ts), "season": season,
           "is_winter": (season == 0).cast("int"), "is_spring": (season == 1).cast("int"),
           "is_summer": (season == 2).cast("int"), "is_autumn": (season == 3).cast("int")}
    if origin:
        out["seconds_since"] = F.floor((F.unix_micros(ts.cast("timestamp")) - F.unix_micros(F.to_timestamp(F.lit(origin)))) / 1e6)
    return out


def clock_minutes(hhmm: Column | str) -> Column:
    """"HH:MM" -> minutes after midnight (null when malformed)."""
    m = F.regexp_extract(_c(hhmm), r"^\s*([0-9]{1,2}):([0-9]{2})\s*$", 0)
    return F.when(m != "", F.split(m, ":")[0].cast("int") * 60 + F.split(m, ":")[1].cast("int"))


def arrival_hour(start_minutes: Column, duration_minutes: Column) -> Column:
    """Hour of arrival modulo a day, rounded up to a full hour; exactly 1440 minutes maps to hour 24."""
    total = start_minutes + duration_minutes
    return F.when(total == 1440, F.lit(24)).otherwise(F.floor((F.pmod(total, F.lit(1440)) + 59) / 60)).cast("int")


def hour_rounded_up(minutes: Column) -> Column:
    return F.ceil(minutes / 60).cast("int")


def cyclic(col: Column | str, period: float) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * _c(col) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


# -- numeric transforms ---------------------------------------------------------------------------

def power_transform(col: Column | str, kind: str) -> Column:
    """sqrt, ln, ln1p or log10(100x + 1); undefined inputs give null."""
    c = _c(col)
    if kind == "sqrt":
        return F.when(c >= 0, F.sqrt(c))
    if kind == "ln":
        return F.when(c > 0, F.ln(c))
    if kind == "ln1p":
        return F.when(c > -1, F.log1p(c))
    if kind == "log10_100":
        return F.when(c * 100 + 1 > 0, F.log10(c * 100 + 1))
    raise ValueError(kind)


def inverse_power(col: Column | str, kind: str) -> Column:
    c = _c(col)
    return {"sqrt": c * c, "ln": F.exp(c), "ln1p": F.expm1(c), "log10_100": (F.pow(F.lit(10.0), c) - 1) / 100}[kind]


def polynomial(x: Column | str, y: Column | str) -> dict[str, Column]:
    a, b = _c(x), _c(y)
    return {"x": a, "y": b, "x2": a * a, "y2": b * b, "xy": a * b}


def derive_ratio(num: Column | str, den: Column | str) -> Column:
    """Ratio that is null, not an error, for a zero or null denominator."""
    return F.try_divide(_c(num), _c(den))


def map_values(col: Column | str, mapping: Mapping, default=None, keep_unmapped: bool = False) -> Column:
    """Dictionary recode; unmapped values become ``default`` (or stay unchanged)."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    got = F.try_element_at(lookup, _c(col))
    return F.coalesce(got, _c(col) if keep_unmapped else F.lit(default))


def ordinal(col: Column | str, ordered: Sequence) -> Column:
    """Position (0-based) of the value in an ordered list of levels; unknown -> null."""
    return map_values(col, {v: i for i, v in enumerate(ordered)})


def rule_score(rules: Sequence[tuple[Column, float]], threshold: float | None = None) -> Column:
    """Weighted sum of boolean rules (a missing input counts as false); optional 0/1 verdict."""
    total = sum((F.when(F.coalesce(p, F.lit(False)), F.lit(float(w))).otherwise(F.lit(0.0)) for p, w in rules), F.lit(0.0))
    return total if threshold is None else (total >= threshold).cast("int")


# -- decisions over score arrays --------------------------------------------------------------------

def softmax(scores: Column | str) -> Column:
    s = _c(scores)
    m = F.array_max(s)
    ex = F.transform(s, lambda v: F.exp(v - m))
    tot = F.aggregate(ex, F.lit(0.0), lambda a, v: a + v)
    return F.transform(ex, lambda v: v / tot)


def sigmoid(col: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(col)))


def argmax(scores: Column | str) -> Column:
    """0-based index of the largest score; the first wins on ties."""
    return (F.array_position(_c(scores), F.array_max(_c(scores))) - 1).cast("int")


def soft_vote(*prob_arrays: Column, weights: Sequence[float] | None = None) -> Column:
    """Weighted element-wise mean of class-probability arrays."""
    weights = list(weights) if weights else [1.0] * len(prob_arrays)
    acc = F.transform(prob_arrays[0], lambda v: v * F.lit(weights[0]))
    for arr, w in zip(prob_arrays[1:], weights[1:]):
        acc = F.zip_with(acc, arr, lambda a, b: a + b * F.lit(w))
    return F.transform(acc, lambda v: v / F.lit(sum(weights)))


# -- vectors ---------------------------------------------------------------------------------------

def l2_normalise(vec: Column | str) -> Column:
    v = _c(vec)
    n = F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    return F.transform(v, lambda x: F.when(n > 0, x / n).otherwise(x))


def fuse(*vecs: Column | str, mode: str = "concat", normalise: bool = True) -> Column:
    """Concatenate vectors, or multiply them element-wise; optionally L2-normalise the result."""
    cols = [_c(v) for v in vecs]
    if mode == "concat":
        out = F.concat(*cols)
    else:
        out = cols[0]
        for c in cols[1:]:
            out = F.zip_with(out, c, lambda a, b: a * b)
    return l2_normalise(out) if normalise else out


def project_to_hyperplane(vec: Column | str, w: Sequence[float], b: float, target: float,
                          scale: Sequence[float] | None = None) -> Column:
    """Smallest change of x making the linear model w'x/s + b output ``target``."""
    sc = list(scale) if scale else [1.0] * len(w)
    wp = [wi / si for wi, si in zip(w, sc)]
    warr = F.array(*[F.lit(float(v)) for v in wp])
    f = F.aggregate(F.zip_with(_c(vec), warr, lambda x, y: x * y), F.lit(float(b)), lambda a, v: a + v)
    nn = sum(v * v for v in wp)
    return F.zip_with(_c(vec), warr, lambda x, y: x - y * (f - F.lit(float(target))) / F.lit(nn))


def sequence_steps(col: Column | str) -> Column:
    """Split "OP a b ; OP c" into steps: operator, arity, the ``op_arity`` id, numeric operands and
    their reciprocals (0 stays 0)."""
    steps = F.filter(F.transform(F.split(_c(col), ";"), lambda s: F.trim(s)), lambda s: s != "")

    def step(s):
        toks = F.filter(F.split(s, r"\s+"), lambda t: t != "")
        args = F.transform(F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))), lambda t: t.try_cast("double"))
        op = F.get(toks, 0)
        arity = F.size(toks) - 1
        return F.struct(op.alias("op"), arity.alias("arity"), F.concat_ws("_", op, arity.cast("string")).alias("op_arity"),
                        args.alias("operands"),
                        F.transform(args, lambda a: F.when(a == 0, F.lit(0.0)).otherwise(F.lit(1.0) / a)).alias("reciprocals"))
    return F.transform(steps, step)
