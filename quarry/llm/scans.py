"""Helpers the operators share: tables written to cut lineage, and ranks and running totals
inside groups of any size."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Rows that one window task handles at a time; larger groups are cut into more blocks.
ROWS_PER_BLOCK = 1 << 14


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder.

    The table is computed once, and later steps read only the columns they need. It outlives the
    executors that wrote it, and rows keep their random keys whichever step reads them again.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_bits(rows: Column) -> Column:
    """How many leading bits of a uniform 64-bit key cut a group of ``rows`` rows into blocks of
    about ``ROWS_PER_BLOCK``."""
    return F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(rows, F.lit(1)) / F.lit(ROWS_PER_BLOCK)))).cast("int")


def ranked(rows: DataFrame, group: Sequence[str], key: str, bits: str, ties: Sequence[str] = (),
           total: str | None = None) -> DataFrame:
    """Adds ``rank``, the place from 0 of each row in its group when sorted by ``key``, and with
    ``total`` also ``before``, the sum of that column over the rows ahead of it.

    ``key`` is a uniform 64-bit hash, so its leading ``bits`` (a column, see ``block_bits``) cut a
    group into blocks of bounded size. Windows run inside blocks only; a small table of block
    totals adds what lies in earlier blocks. No task holds a whole group, however large it is.
    ``rows`` is read twice and must be deterministic.
    """
    block = F.expr(f"if({bits} = 0, 0L, shiftrightunsigned({key}, 64 - {bits}))")
    rows = rows.withColumn("_block", block)
    sums = [F.count(F.lit(1)).alias("_n")] + ([F.sum(total).alias("_t")] if total else [])
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*group, "_block").agg(*sums).select(
        *[F.col(g).alias(f"_{g}") for g in group], F.col("_block").alias("_at"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
        *([F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_total_before")] if total else []))
    same = F.col("_block") == F.col("_at")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    inside = Window.partitionBy(*group, "_block").orderBy(key, *ties)
    out = rows.join(offsets, same).withColumn("rank", F.col("_rows_before") + F.row_number().over(inside) - 1)
    if total:
        ahead = inside.rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("before", F.col("_total_before") + F.coalesce(F.sum(total).over(ahead), F.lit(0)))
    return out.drop("_block", "_at", "_rows_before", "_total_before", *[f"_{g}" for g in group])
