"""Character-level text datasets: a context-based character corrector learnt from paired texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored

BOUNDARY = "\u0002"


def _chars_with_context(df: DataFrame, id_col: str, text: str, fixed: str | None = None) -> DataFrame:
    """(id, pos, prev, cur, next, and the character of ``fixed`` at that place, if given) for every character (code point) of ``text``.

    The (prev, cur, next) triples are zipped inside each row and only they are exploded, so an
    output row never carries the whole text (which would make long texts quadratic).
    """
    chars = F.split(F.col(text), "")
    n = F.size(chars)
    edge = F.array(F.lit(BOUNDARY))
    prevs = F.concat(edge, F.slice(chars, 1, F.greatest(n - 1, F.lit(1))))
    nexts = F.concat(F.slice(chars, 2, F.greatest(n - 1, F.lit(1))), edge)
    fixes = F.split(F.col(fixed or text), "")
    triples = F.arrays_zip(prevs.alias("prev"), chars.alias("cur"), nexts.alias("next"), fixes.alias("fix"))
    ex = df.filter(F.length(text) > 0).select(id_col, F.posexplode(triples).alias("pos", "t"))
    return ex.select(id_col, "pos", "t.prev", "t.cur", "t.next", *(["t.fix"] if fixed else [])).filter(F.col("cur").isNotNull())


def fit_char_corrector(pairs: DataFrame, id_col: str, noisy: str, clean: str) -> tuple[DataFrame, DataFrame]:
    """Learn, from equal-length (noisy, clean) pairs, the most frequent clean character for each
    noisy (previous, current, next) context and, as a back-off, for each noisy character alone
    (ties to the smallest character). Returns (context table, back-off table), both stored, so that
    joins know their sizes and leave the texts in place where the tables are small."""
    same = pairs.filter(F.length(noisy) == F.length(clean))
    ctx = _chars_with_context(same, id_col, noisy, clean)
    counts = stored(ctx.groupBy("prev", "cur", "next", "fix").agg(F.count(F.lit(1)).alias("n")), "character-counts")
    full = counts.groupBy("prev", "cur", "next").agg(F.min_by("fix", F.struct(-F.col("n"), F.col("fix"))).alias("fix"))
    single = counts.groupBy("cur", "fix").agg(F.sum("n").alias("n")) \
        .groupBy("cur").agg(F.min_by("fix", F.struct(-F.col("n"), F.col("fix"))).alias("fix1"))
    return stored(full, "character-fixes"), stored(single, "character-fallbacks")


def apply_char_corrector(df: DataFrame, id_col: str, text: str, model: tuple[DataFrame, DataFrame], out: str) -> DataFrame:
    """Replace each character by the learnt fix of its context (else of the character alone, else
    itself) and reassemble each text in order; empty and null texts pass through."""
    full, single = model
    ctx = _chars_with_context(df, id_col, text)
    fixed = ctx.join(full, ["prev", "cur", "next"], "left").join(single, "cur", "left") \
        .select(id_col, "pos", F.coalesce("fix", "fix1", "cur").alias("ch"))
    rebuilt = fixed.groupBy(id_col).agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "ch"))),
                                                                 lambda e: e["ch"]), "").alias(out))
    return df.join(rebuilt, id_col, "left").withColumn(out, F.when(F.col(text).isNull(), None)
                                                       .otherwise(F.coalesce(F.col(out), F.col(text))))


def edit_distance(a: str, b: str) -> int:
    """Fewest inserted, deleted or replaced code points that turn ``a`` into ``b``.

    A whole column of the usual table is kept as the bits of two integers (where it rises and where it falls), so long texts
    take one step per character instead of one per pair of characters.
    """
    if a == b or not a or not b:
        return 0 if a == b else max(len(a), len(b))
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, len(a) - 1, len(a)
    rises, falls = every, 0
    for c in b:
        same = places.get(c, 0)
        across = ((same & rises) + rises ^ rises) | same
        up, down = falls | every & ~(across | rises), rises & across
        distance += (up >> last & 1) - (down >> last & 1)
        up, down = up << 1 | 1, down << 1
        rises, falls = every & (down | ~(same | falls | up)), every & up & (same | falls)
    return distance


def char_error_rate(truth: Column, pred: Column) -> Column:
    """Edit distance (code points) over the truth length (at least 1)."""

    @F.pandas_udf("int")
    def distances(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else edit_distance(x, y) for x, y in zip(a, b)], dtype="Int32")

    return distances(truth, F.coalesce(pred, F.lit(""))) / F.greatest(F.char_length(truth), F.lit(1))
