"""Pixel tables and boxes as arrays: masks, centroids, tiles and augmentation, all with SQL
higher-order functions on one row per image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mask_iou(pred: Column, truth: Column, threshold: float = 0.5) -> tuple[Column, Column, Column]:
    """(tp, fp, fn) pixel counts of binarised masks; sum them and take tp/(tp+fp+fn) for micro IoU."""
    pairs = F.zip_with(pred, truth, lambda p, t: F.struct((p >= threshold).alias("p"), (t >= threshold).alias("t")))
    count = lambda cond: F.aggregate(pairs, F.lit(0).cast("long"), lambda a, e: a + F.when(cond(e), 1).otherwise(0))
    return (count(lambda e: e["p"] & e["t"]), count(lambda e: e["p"] & ~e["t"]), count(lambda e: ~e["p"] & e["t"]))


def weighted_centroid(pixels: Column, height: int, width: int) -> tuple[Column, Column]:
    """Intensity-weighted (row, column), 1-based, floored and clipped; a blank image gives the centre."""
    idx = F.sequence(F.lit(0), F.lit(height * width - 1))
    tot = F.aggregate(pixels, F.lit(0.0), lambda a, v: a + v)
    r = F.aggregate(F.zip_with(pixels, idx, lambda v, i: v * (F.floor(i / width) + 1)), F.lit(0.0), lambda a, v: a + v)
    c = F.aggregate(F.zip_with(pixels, idx, lambda v, i: v * (F.pmod(i, F.lit(width)) + 1)), F.lit(0.0), lambda a, v: a + v)
    row = F.when(tot > 0, F.least(F.greatest(F.floor(r / tot), F.lit(1)), F.lit(height))).otherwise(F.lit((height + 1) // 2))
    col = F.when(tot > 0, F.least(F.greatest(F.floor(c / tot), F.lit(1)), F.lit(width))).otherwise(F.lit((width + 1) // 2))
    return row.cast("int"), col.cast("int")


def tile_pixels(df: DataFrame, pixels: str, height: int, width: int, size: int) -> DataFrame:
    """Cut a row-major image into size x size tiles, one row per tile (row-major tile order)."""
    per_row, per_col = height // size, width // size
    tiles = df.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(per_row * per_col - 1))))
    ty, tx = F.floor(F.col("tile") / per_col), F.pmod(F.col("tile"), F.lit(per_col))
    local = F.sequence(F.lit(0), F.lit(size * size - 1))
    src = F.transform(local, lambda i: (ty * size + F.floor(i / size)) * width + tx * size + F.pmod(i, F.lit(size)) + 1)
    return tiles.withColumn("tile_pixels", F.transform(src, lambda j: F.element_at(F.col(pixels), j.cast("int"))))


def flip_horizontal(pixels: Column, height: int, width: int) -> Column:
    idx = F.sequence(F.lit(0), F.lit(height * width - 1))
    return F.transform(idx, lambda i: F.element_at(pixels, (F.floor(i / width) * width + (width - 1 - F.pmod(i, F.lit(width))) + 1).cast("int")))


def augment(df: DataFrame, pixels: str, height: int, width: int, copies: int, seed: int, key: str) -> DataFrame:
    """``copies`` augmented versions per image: a hashed choice of horizontal flip, brightness
    shift and contrast scale per copy (parameters are hashes of (seed, key, copy))."""
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    u = lambda tag: F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("copy"), F.lit(tag)), F.lit(1000)) / 1000.0
    flipped = F.when(u("flip") < 0.5, flip_horizontal(F.col(pixels), height, width)).otherwise(F.col(pixels))
    shift, scale = (u("bright") - 0.5) * 0.2, 0.8 + u("contrast") * 0.4
    return out.withColumn("augmented", F.transform(flipped, lambda v: v * scale + shift))


def perplexity(df: DataFrame, logprob: str, mask: str | None = None) -> float:
    """exp of the mean negative log-probability over (masked-in) tokens."""
    rows = df.filter(F.col(mask)) if mask else df
    return rows.agg(F.exp(-F.avg(logprob))).first()[0]
