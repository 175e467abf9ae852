"""Jobs over the times in ``server_logs``: when alerts were sent, when they arrived, and what was known by then.

One server holds a tenth of the rows and more, so whatever needs an order within a server goes through the range-split
scans of ``quarry.operators.ordered``; no task holds a whole server.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordered import group_quantiles, ordered_index
from quarry.plans.server_logs import DEDUP_SQL, server_logs
from quarry.reporting import report
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table, stored

DAY_MICROS = 24 * 3600 * 1_000_000


def micros(col: str) -> Column:
    return F.unix_micros(F.col(col).cast("timestamp"))


def first_deliveries(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """One row per ``log_id`` with ``ingested_at`` and ``columns`` of its earliest delivery."""
    logs = read_table(spark, root, "server_logs", ["log_id", "ingested_at", *columns])
    return logs.groupBy("log_id").agg(F.min(F.struct("ingested_at", *columns)).alias("first")).select("log_id", "first.*")


FIRST_SQL = """d AS (SELECT * FROM server_logs
      QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1)"""


def log_delivery_delays(spark: SparkSession, root: str, late_seconds: float = 3600.0) -> DataFrame:
    """How long log rows take to arrive, per datacenter and hour of day: count, median, 95% quantile and share of late rows.

    A log counts once, by its first delivery. The hour is rounded up: 10:01 belongs to 11, and only 00:00 to 0.
    """
    logs = first_deliveries(spark, root, ["server_id", "logged_at"])
    hour = F.ceil((F.hour("logged_at") * 60 + F.minute("logged_at")) / 60).cast("int")
    delays = logs.select("server_id", hour.alias("sent_hour"), ((micros("ingested_at") - micros("logged_at")) / 1e6).alias("delay")) \
        .join(read_table(spark, root, "servers", ["server_id", "datacenter"]), "server_id", "left")
    keys = ["datacenter", "sent_hour"]
    counts = delays.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_logs"), F.avg((F.col("delay") > late_seconds).cast("double")).alias("late_share"))
    typical = group_quantiles(delays, keys, "delay", {"median_delay": 0.5, "p95_delay": 0.95})
    same = counts["datacenter"].eqNullSafe(typical["datacenter"]) & (counts["sent_hour"] == typical["sent_hour"])
    return counts.join(typical, same, "left").select(*[counts[k] for k in keys], "n_logs", "median_delay", "p95_delay", "late_share")


LOG_DELIVERY_DELAYS_SQL = f"""WITH {FIRST_SQL},
t AS (SELECT s.datacenter, (hour(logged_at) * 60 + minute(logged_at) + 59) // 60 AS h, (epoch_us(ingested_at) - epoch_us(logged_at)) / 1e6 AS delay
      FROM d LEFT JOIN servers s USING (server_id))
SELECT datacenter, CAST(h AS INT) AS sent_hour, count(*) AS n_logs, quantile_cont(delay, 0.5) AS median_delay,
       quantile_cont(delay, 0.95) AS p95_delay, avg(CAST(delay > 3600 AS INT)) AS late_share FROM t GROUP BY 1, 2"""


def server_silence_gaps(spark: SparkSession, root: str, times_usual: float = 10.0) -> DataFrame:
    """Spells in which a server sent no alert for more than ``times_usual`` its median gap.

    The time from a server's last alert to the latest alert of all counts too, as an open gap without an end; it has no part
    in the median. A server with a single alert has no usual gap and gives no row.
    """
    checkpoint_dir(spark)
    times = server_logs(spark, root, ["log_id", "server_id", "logged_at"]).select("server_id", "logged_at").distinct().checkpoint()
    placed = ordered_index(times, ["server_id"], ["logged_at"], name="place")
    # each alert ends the gap before its place and starts the one that has its number
    gaps = placed.select("server_id", "logged_at", F.explode(F.array(F.col("place") - 1, "place")).alias("gap")).filter("gap > 0") \
        .groupBy("server_id", "gap").agg(F.min("logged_at").alias("silent_from"), F.max("logged_at").alias("last"), F.count(F.lit(1)).alias("n"))
    latest = times.agg(F.max(micros("logged_at"))).first()[0]
    until = F.when(F.col("n") == 2, F.col("last"))
    gaps = gaps.select("server_id", "silent_from", until.alias("silent_until")) \
        .withColumn("gap_seconds", (F.coalesce(micros("silent_until"), F.lit(latest)) - micros("silent_from")) / 1e6).checkpoint()
    usual = group_quantiles(gaps.filter("silent_until is not null"), ["server_id"], "gap_seconds", {"usual_seconds": 0.5})
    return gaps.join(usual, "server_id").filter(F.col("gap_seconds") > times_usual * F.col("usual_seconds"))


SERVER_SILENCE_GAPS_SQL = f"""WITH {DEDUP_SQL},
t AS (SELECT DISTINCT server_id, logged_at FROM d),
g AS (SELECT server_id, logged_at AS silent_from, lead(logged_at) OVER (PARTITION BY server_id ORDER BY logged_at) AS silent_until FROM t),
s AS (SELECT *, (epoch_us(coalesce(silent_until, (SELECT max(logged_at) FROM t))) - epoch_us(silent_from)) / 1e6 AS gap_seconds FROM g),
u AS (SELECT server_id, quantile_cont(gap_seconds, 0.5) AS usual_seconds FROM s WHERE silent_until IS NOT NULL GROUP BY 1)
SELECT server_id, silent_from, silent_until, gap_seconds, usual_seconds FROM s JOIN u USING (server_id) WHERE gap_seconds > 10 * usual_seconds"""


def log_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known about its server when each log was sent: logs that had arrived, those of the last day, their failure
    rate and the hours since the latest failure.

    Only the arrival decides what is known, so features never look ahead. Arrivals and the two moments that a log asks
    about (its own, and a day earlier) are put in one order per server, where running totals answer both.
    """
    checkpoint_dir(spark)
    logs = first_deliveries(spark, root, ["server_id", "logged_at", "failure"]) \
        .select("log_id", "server_id", "failure", micros("ingested_at").alias("arrived"), micros("logged_at").alias("sent"))

    def mark(kind: int, at: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), at.alias("at"))

    DAY_BEFORE, NOW, ARRIVAL = 0, 1, 2  # at equal times the questions come first: an arrival at that very time isn't known yet
    marks = logs.select("*", F.explode(F.array(mark(DAY_BEFORE, F.col("sent") - DAY_MICROS), mark(NOW, F.col("sent")),
                                               mark(ARRIVAL, F.col("arrived")))).alias("mark")).select("*", "mark.*").drop("mark").checkpoint()
    arrival = F.col("kind") == ARRIVAL
    failed = F.coalesce(F.col("failure") == 1, F.lit(False))
    placed = ordered_index(marks, ["server_id"], ["at", "kind", "log_id"], name="place", sums={
        "known": arrival.cast("long"), "labelled": (arrival & F.col("failure").isNotNull()).cast("long"),
        "failures": (arrival & failed).cast("long")}).checkpoint()
    now = F.col("kind") == NOW
    per_log = placed.groupBy("log_id", "server_id", "failure", "arrived", "sent").agg(
        F.max(F.when(now, F.col("known"))).alias("known"), F.max(F.when(now, F.col("labelled"))).alias("labelled"),
        F.max(F.when(now, F.col("failures"))).alias("failures"),
        F.max(F.when(F.col("kind") == DAY_BEFORE, F.col("known"))).alias("known_before"),
        F.max(F.when(arrival & failed, F.col("failures"))).alias("own_failure"))
    own = F.col("arrived") < F.col("sent")  # clocks may be wrong; a log never counts as known to itself
    own_day = own & (F.col("arrived") >= F.col("sent") - DAY_MICROS)
    features = per_log.select(
        "log_id", "server_id", "sent", (F.col("known") - own.cast("long")).alias("n_known"),
        (F.col("known") - F.col("known_before") - own_day.cast("long")).alias("n_known_day"),
        (F.col("labelled") - (own & F.col("failure").isNotNull()).cast("long")).alias("labelled"),
        (F.col("failures") - (own & failed).cast("long")).alias("n_failures"),
        (F.col("failures") - F.coalesce(own & (F.col("own_failure") == F.col("failures")), F.lit(False)).cast("long")).alias("latest"))
    failures = placed.filter(arrival & failed).select("server_id", F.col("failures").alias("latest"), F.col("at").alias("failed_at"))
    return features.join(failures, ["server_id", "latest"], "left").select(
        "log_id", "server_id", "n_known", "n_known_day",
        F.when(F.col("labelled") > 0, F.col("n_failures") / F.col("labelled")).otherwise(-1.0).alias("failure_rate"),
        ((F.col("sent") - F.col("failed_at")) / 3.6e9).alias("hours_since_failure"))


LOG_HISTORY_FEATURES_SQL = f"""WITH {FIRST_SQL}
SELECT a.log_id, a.server_id, count(b.log_id) AS n_known,
       count(b.log_id) FILTER (WHERE b.ingested_at >= a.logged_at - INTERVAL 24 HOURS) AS n_known_day, coalesce(avg(b.failure), -1.0) AS failure_rate,
       (epoch_us(a.logged_at) - epoch_us(max(b.ingested_at) FILTER (WHERE b.failure = 1))) / 3.6e9 AS hours_since_failure
FROM d a LEFT JOIN d b ON a.server_id = b.server_id AND b.ingested_at < a.logged_at AND a.log_id <> b.log_id
GROUP BY a.log_id, a.server_id, a.logged_at"""


def forecast_counts(daily: DataFrame, series: DataFrame, last: datetime.date, first: datetime.date, days: int, window: int) -> DataFrame:
    """(server_id, day, expected_alerts) for the ``days`` after ``last``: a server's mean daily count over the last ``window``
    days, times the weight of the weekday over all servers. Days without a row in ``daily`` count as 0."""
    span = min(window, (last - first).days + 1)
    weeks = max(1, ((last - first).days + 1) // 7)
    past = daily.filter(F.col("day") <= F.lit(last))
    level = past.filter(F.col("day") > F.lit(last - datetime.timedelta(days=span))).groupBy("server_id").agg((F.sum("n") / span).alias("level"))
    whole_weeks = past.filter(F.col("day") > F.lit(last - datetime.timedelta(days=7 * weeks)))
    totals = {r["weekday"]: r["n"] for r in whole_weeks.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("n")).collect()}  # 7 rows
    mean = sum(totals.values()) / 7
    weights = F.array(*[F.lit(totals.get(d, 0) / mean if mean and weeks >= 4 else 1.0) for d in range(7)])
    coming = F.sequence(F.lit(last + datetime.timedelta(days=1)), F.lit(last + datetime.timedelta(days=days)))
    return series.join(level, "server_id", "left").select("server_id", F.coalesce("level", F.lit(0.0)).alias("level"), F.explode(coming).alias("day")) \
        .select("server_id", "day", (F.col("level") * F.get(weights, F.weekday("day"))).alias("expected_alerts"))


def alert_volume_forecast(spark: SparkSession, root: str, days: int = 7, window: int = 28) -> DataFrame:
    """Alerts to expect from each server on each of the next ``days`` days.

    The same forecast is first made for the last ``days`` days from the logs before them; its error is reported next to that
    of repeating each server's count of a week before.
    """
    logs = server_logs(spark, root, ["log_id", "server_id", "logged_at"])
    daily = stored(logs.groupBy("server_id", F.to_date("logged_at").alias("day")).agg(F.count(F.lit(1)).alias("n")), "daily-alerts")
    series = daily.select("server_id").distinct()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.select("server_id", "day", F.col("n").cast("double").alias("expected_alerts"))
    cut = last - datetime.timedelta(days=days)
    if cut >= first:
        past = forecast_counts(daily, series, cut, first, days, window)
        week_before = daily.select("server_id", F.date_add("day", 7).alias("day"), F.col("n").alias("before"))
        judged = past.join(daily, ["server_id", "day"], "left").join(week_before, ["server_id", "day"], "left").fillna(0, ["n", "before"])
        error, naive = judged.agg(*[F.sqrt(F.avg((F.col(c) - F.col("n")) ** 2)) for c in ("expected_alerts", "before")]).first()
        report("alert_volume_forecast", rmse=error, repeated_week_rmse=naive)
    return stored(forecast_counts(daily, series, last, first, days, window), "alert-forecast")
