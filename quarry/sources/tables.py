"""Scans and sinks.

Every reader returns a lazy DataFrame, so Catalyst prunes columns and pushes filters into the
Parquet scan; callers pass the columns they need and nothing else is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet table ``<root>/<name>.parquet``; ``columns`` selects a subset at the scan."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new Parquet table in the shared checkpoint folder, and read from there.

    Jobs keep their results this way; ``inputFiles()`` names the files. The rows are computed once, and losing an
    executor later doesn't compute them again.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nan_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NaN compares greater than every number in Spark; missing values become NULL instead."""
    return df.withColumns({c: F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)) for c in columns})


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema=None,
                   columns: Sequence[str] | None = None, multiline: bool = True) -> DataFrame:
    """Header CSV (or ``;``/tab separated) with quoted multi-line cells.

    Pass ``schema`` in production: inference needs an extra pass over the files.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("multiLine", multiline) \
        .option("escape", '"').option("quote", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def read_json_lines(spark: SparkSession, path: str, schema=None, lines: bool = True) -> DataFrame:
    """JSON Lines (blank lines skipped) or, with ``lines=False``, files holding one array of records."""
    reader = spark.read.option("multiLine", not lines)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                sep: str = ",", quote_all: bool = False, compression: str | None = None,
                partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as Parquet, CSV with header, or JSON Lines. Returns ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer.option("header", True).option("sep", sep).option("quoteAll", quote_all) \
            .option("escape", '"').csv(path)
    elif fmt in ("json", "jsonl"):
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def read_media(spark: SparkSession, directory: str, glob: str = "*", id_pattern: str = r"([^/]+)\.[^./]+$",
               manifest: DataFrame | None = None, manifest_id: str = "id") -> DataFrame:
    """Files under ``directory`` as rows (path, id, length, content bytes); the id is taken from the
    path by ``id_pattern``; with a ``manifest`` only listed ids are kept and its columns attached.
    Bytes stay opaque: decoding belongs to a model applied in batches."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(directory)
    files = files.withColumn("id", F.regexp_extract("path", id_pattern, 1))
    if manifest is not None:
        files = files.join(manifest.withColumnRenamed(manifest_id, "id"), "id")
    return files


def read_tensors(spark: SparkSession, directory: str, glob: str = "*.npy") -> DataFrame:
    """Rows of ``.npy`` shards: (path, idx, values array<double>) with the first axis as rows and
    the rest flattened. Each file is decoded in its own task (numpy on the file bytes); rows of
    different shards line up by (shard, idx) joins."""
    import io

    import numpy as np
    import pandas as pd
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True) \
        .load(directory).select("path", "content")

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                arr = np.load(io.BytesIO(content), allow_pickle=False)
                arr = arr.reshape(arr.shape[0], -1) if arr.ndim > 1 else arr.reshape(-1, 1)
                yield pd.DataFrame({"path": path, "idx": np.arange(len(arr), dtype="int64"),
                                    "values": list(arr.astype(np.float64))})

    return files.mapInPandas(decode, "path string, idx long, values array<double>")
