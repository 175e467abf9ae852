"""Prototypes: mean vectors of classes and of classes taken together, with the share of each class in them."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Prototype(NamedTuple):
    labels: tuple
    shares: tuple[float, ...]
    centre: np.ndarray


def pooled_prototypes(df: DataFrame, label: str, vec: str, together: int = 2) -> list[Prototype]:
    """The mean vector of every class and of every set of up to ``together`` classes, over all of their rows.

    A prototype's soft label gives each of its classes the share of these rows. Rows without a label don't count. Smaller
    sets come first, then lower labels. Only one sum per class and dimension reaches the driver.
    """
    sums = df.filter(F.col(label).isNotNull()).select(label, F.posexplode(vec).alias("i", "x")).groupBy(label, "i") \
        .agg(F.sum(F.col("x").cast("double")).alias("total"), F.count("x").alias("n")).orderBy(label, "i").collect()
    totals, rows = {}, {}
    for r in sums:
        totals.setdefault(r[label], []).append(r["total"])
        rows[r[label]] = r["n"]
    out = []
    for size in range(1, together + 1):
        for labels in combinations(sorted(totals), size):
            n = sum(rows[c] for c in labels)
            out.append(Prototype(labels, tuple(rows[c] / n for c in labels), np.sum([totals[c] for c in labels], axis=0) / n))
    return out


def nearest_prototype_shares(df: DataFrame, id_col: str, vec: str, prototypes: list[Prototype], label: str = "label") -> DataFrame:
    """(id, label, share, distance): the classes in the prototype nearest to each row, by Euclidean distance; the first wins ties."""
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    shared = df.sparkSession.sparkContext.broadcast(prototypes)

    def nearest(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            rows = np.stack(pdf[vec].to_numpy()).astype(np.float64)
            best, found = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=int)
            for j, p in enumerate(shared.value):  # one prototype at a time keeps memory at the size of the batch
                d = np.sqrt(((rows - p.centre) ** 2).sum(axis=1))
                closer = d < best
                best[closer], found[closer] = d[closer], j
            yield pd.DataFrame({id_col: pdf[id_col], "prototype": found, "distance": best})

    near = df.select(id_col, vec).mapInPandas(nearest, f"{id_col} {types[id_col]}, prototype int, distance double")
    soft = F.array(*[F.array(*[F.struct(F.lit(c).alias(label), F.lit(s).alias("share")) for c, s in zip(p.labels, p.shares)]) for p in prototypes])
    return near.select(id_col, F.explode(F.get(soft, F.col("prototype"))).alias("part"), "distance").select(id_col, f"part.{label}", "part.share", "distance")
