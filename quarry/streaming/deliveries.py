"""Incremental jobs over log deliveries with Structured Streaming.

Both jobs read arriving log files with ``readStream`` and write through ``foreachBatch`` into
per-batch folders named by the micro-batch id. Spark's checkpoint records which batches are
done; a batch that is replayed after a failure overwrites its own folder, so a replay changes
nothing. Readers merge the batch folders with order-independent rules (latest delivery per key,
latest batch per output key), so the result does not depend on how input was cut into batches.
Storage is append-only -- no table is rewritten per batch -- which keeps each micro-batch's cost
proportional to its own size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.server_logs import LOG_COLUMNS, latest_deliveries

LOG_SCHEMA = ("log_id bigint, server_id string, logged_at timestamp_ntz, ingested_at timestamp_ntz, alert_title string, "
              "system_log string, failure int, anomaly_score double")


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def _stream(spark: SparkSession, source_dir: str, max_files: int | None):
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def start_delivery_merge(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                         checkpoint: str, max_files: int | None = None):
    """Start the merge stream: valid rows of each micro-batch are appended under ``table_dir``,
    rows with a null log_id or server_id under ``quarantine_dir``. Returns the StreamingQuery
    (run with ``availableNow`` semantics: it stops when the input is drained)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        bad = F.col("log_id").isNull() | F.col("server_id").isNull()
        batch.filter(~bad).write.mode("overwrite").parquet(_batch_dir(table_dir, batch_id))
        batch.filter(bad).write.mode("overwrite").parquet(_batch_dir(quarantine_dir, batch_id))

    return (_stream(spark, source_dir, max_files).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_merged_logs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed log table: one row per log_id, the delivery with the greatest ingested_at."""
    deltas = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(table_dir, "batch=*"))
    return latest_deliveries(deltas.select(*LOG_COLUMNS))


def compact_logs(spark: SparkSession, table_dir: str, out_dir: str) -> str:
    """Write the merged table once (e.g. daily) so readers scan one deduplicated copy."""
    read_merged_logs(spark, table_dir).write.mode("overwrite").parquet(out_dir)
    return out_dir


def start_hourly_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        lateness: str = "72 hours", max_files: int | None = None):
    """Start the hourly alert stream: per (server_id, event-time hour) the number of distinct log
    ids, of those whose latest delivery has failure 1, and of those with a null failure.

    Each micro-batch appends its deliveries to a store partitioned by event day, then recounts
    the hours of the days it touched from the latest delivery of every id in those day
    partitions (partition pruning keeps the read to the touched days), and writes the recounted
    hours (update mode) under ``out_dir``. A re-send that changes an id's failure therefore moves it
    between counts, and rows arriving late -- up to ``lateness`` behind the newest event, the
    watermark carried on the stream -- update their own hour.
    """
    store = os.path.join(out_dir, "_deliveries")
    logs = _stream(spark, source_dir, max_files).filter(F.col("log_id").isNotNull() & F.col("server_id").isNotNull())
    events = logs.withColumn("event_time", F.col("logged_at").cast("timestamp")).withWatermark("event_time", lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.drop("event_time").withColumn("ev_day", F.date_format("logged_at", "yyyyMMdd"))
        tagged.write.mode("overwrite").partitionBy("ev_day").parquet(_batch_dir(store, batch_id))
        touched = [r["ev_day"] for r in tagged.select("ev_day").distinct().collect()]  # days spanned by one batch
        if not touched:
            return
        stored = spark.read.option("basePath", store).parquet(store).filter(
            F.col("ev_day").isin(touched) & (F.col("batch") <= batch_id))
        latest = latest_deliveries(stored.select(*LOG_COLUMNS))
        counts = latest.groupBy("server_id", F.date_trunc("hour", "logged_at").cast("timestamp_ntz").alias("hour")).agg(
            F.count(F.lit(1)).alias("n_alerts"), F.count_if(F.col("failure") == 1).alias("n_failures"),
            F.count_if(F.col("failure").isNull()).alias("n_unlabelled"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    return (events.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hourly_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final hourly counts: for each (server_id, hour) the row written by the latest batch."""
    rows = spark.read.parquet(os.path.join(out_dir, "batch=*")).select("server_id", "hour", "n_alerts", "n_failures",
                                                                       "n_unlabelled", "batch_id")
    latest = rows.groupBy("server_id", "hour").agg(
        F.max(F.struct("batch_id", "n_alerts", "n_failures", "n_unlabelled")).alias("r"))
    return latest.select("server_id", "hour", "r.n_alerts", "r.n_failures", "r.n_unlabelled")
