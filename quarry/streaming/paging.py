"""Pages for the on-call engineer from a stream of alerts, with repeats of an alert muted for some hours.

Each micro-batch writes one folder: the pages that it sent or muted alerts for, and the latest page of every alert, from which
the next batch goes on. A batch that runs again after a failure starts from the same folder and overwrites its own, so
neither restarts nor the cut into batches change the result. A folder holds one row per kind of alert plus the new pages.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.groups import map_groups
from quarry.plans.server_logs import title_clean
from quarry.streaming.deliveries import _batch_dir, _stream

PAGE_SCHEMA = "log_id long, server_id string, title string, paged_at long, n_muted long, latest boolean"


def page_or_mute(pause: int):
    """For one kind of alert, in order of arrival: an alert pages unless the last page is less than ``pause`` microseconds old."""

    def run(key, pieces):
        page = None  # [log_id, paged_at, muted by it in this batch]
        for piece in pieces:
            ids, at, sent = (piece[c].to_numpy() for c in ("log_id", "at", "sent_before"))
            i = 0
            if sent[0]:  # the page that an earlier batch ended with comes first
                page, i = [ids[0], at[0], 0], 1
            while i < len(ids):
                following = i if page is None else max(i, int(np.searchsorted(at, page[1] + pause)))
                if page is not None:
                    page[2] += following - i
                i = following
                if i < len(ids):
                    if page is not None:
                        yield row(key, page, False)
                    page, i = [ids[i], at[i], 0], i + 1
        yield row(key, page, True)

    def row(key, page, latest):
        return int(page[0]), *key, int(page[1]), int(page[2]), latest

    return run


def start_alert_paging(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, mute_hours: float = 4.0,
                       max_files: int | None = None):
    """Start the paging stream over log files that arrive in ``ingested_at`` order; it stops when the input is drained.

    A log counts once, by its first delivery; the ids handled so far are kept next to the pages.
    """
    pages, seen = os.path.join(out_dir, "pages"), os.path.join(out_dir, "seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first = batch.filter("log_id is not null and server_id is not null") \
            .select("log_id", "server_id", title_clean().alias("title"), F.unix_micros(F.col("ingested_at").cast("timestamp")).alias("at")) \
            .groupBy("log_id").agg(F.min(F.struct("at", "server_id", "title")).alias("r")).select("log_id", "r.*")
        if batch_id > 0:
            handled = session.read.schema("log_id long, batch long").option("basePath", seen).parquet(seen).filter(F.col("batch") < batch_id)
            first = first.join(handled.select("log_id"), "log_id", "left_anti")
        first.write.mode("overwrite").parquet(_batch_dir(seen, batch_id))
        alerts = session.read.schema(first.schema).parquet(_batch_dir(seen, batch_id)).withColumn("sent_before", F.lit(False))
        if batch_id > 0:
            latest = session.read.schema(PAGE_SCHEMA).parquet(_batch_dir(pages, batch_id - 1)).filter("latest")
            alerts = alerts.unionByName(latest.select("log_id", "server_id", "title", F.col("paged_at").alias("at"), F.lit(True).alias("sent_before")))
        map_groups(alerts.withColumn("later", ~F.col("sent_before")), ["server_id", "title"], ["later", "at", "log_id"], PAGE_SCHEMA,
                   page_or_mute(int(mute_hours * 3_600_000_000))).write.mode("overwrite").parquet(_batch_dir(pages, batch_id))

    return (_stream(spark, source_dir, max_files).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alert_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per page: its alert's log_id, server_id and title, when it was sent, and how many alerts it muted."""
    rows = spark.read.schema(PAGE_SCHEMA).parquet(os.path.join(out_dir, "pages", "batch=*"))
    return rows.groupBy("log_id", "server_id", "title", "paged_at").agg(F.sum("n_muted").alias("n_muted")) \
        .withColumn("paged_at", F.timestamp_micros("paged_at").cast("timestamp_ntz"))
