"""Jobs over ``server_logs`` (alert lines shipped from hosts) and the ``servers`` dimension.

Deliveries repeat: exact copies, and re-sends of the same ``log_id`` with a later ``ingested_at``.
Most jobs first keep the latest delivery per ``log_id`` -- a hash aggregate with map-side
combining, so repeated copies collapse before the shuffle. One server holds a large share of
the rows, so per-server ordered work uses the range-split scans of ``quarry.operators.ordered``
and per-server aggregates rely on partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import drop_prefixed_tokens, flatten_newlines, strip_bracket_spans
from quarry.operators.ordered import find_runs, ordered_index, top_k_per_group
from quarry.operators.profile import crosstab_with_total
from quarry.sources.tables import read_table, stored

LOG_COLUMNS = ["log_id", "server_id", "logged_at", "ingested_at", "alert_title", "system_log", "failure", "anomaly_score"]


def latest_deliveries(logs: DataFrame) -> DataFrame:
    """One row per ``log_id``: the delivery with the greatest ``ingested_at``.

    ``max`` of a struct led by ``ingested_at`` is an ordinary aggregate, so copies are combined
    map-side before the shuffle on ``log_id``; equal ``ingested_at`` means an exact copy.
    """
    rest = [c for c in logs.columns if c not in ("log_id", "ingested_at")]
    latest = logs.groupBy("log_id").agg(F.max(F.struct("ingested_at", *rest)).alias("_r"))
    return latest.select("log_id", *[F.col(f"_r.{c}").alias(c) for c in logs.columns if c != "log_id"])


def server_logs(spark: SparkSession, root: str, columns=None, dedupe: bool = True) -> DataFrame:
    cols = list(columns) if columns else LOG_COLUMNS
    if dedupe and "ingested_at" not in cols:
        cols = cols + ["ingested_at"]
    logs = read_table(spark, root, "server_logs", cols)
    return latest_deliveries(logs) if dedupe else logs


def title_clean(col="alert_title"):
    """Alert title without ``srv_`` host tokens, single-spaced, lowercased."""
    return F.lower(drop_prefixed_tokens(col, "srv_"))


def log_clean(col="system_log"):
    """Log text with newlines flattened, ``[...]`` spans removed, lowercased."""
    return F.lower(strip_bracket_spans(flatten_newlines(col)))


DEDUP_SQL = """d AS (SELECT * FROM server_logs
      QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at DESC) = 1)"""
TITLE_CLEAN_SQL = ("CASE WHEN alert_title IS NULL THEN NULL ELSE lower(array_to_string(list_filter("
                   "regexp_split_to_array(trim(alert_title), '\\s+'), lambda x: x <> '' AND NOT starts_with(x, 'srv_')), ' ')) END")


# ---------------------------------------------------------------------------------------------

def log_text_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned title and log text per distinct log."""
    logs = server_logs(spark, root, ["log_id", "alert_title", "system_log"])
    return logs.select("log_id", title_clean().alias("title_clean"), log_clean().alias("log_clean"))


LOG_TEXT_CLEANING_SQL = f"""WITH {DEDUP_SQL}
SELECT log_id, {TITLE_CLEAN_SQL} AS title_clean,
       lower(regexp_replace(replace(system_log, chr(10), ' '), '\\[[^\\]]*\\]?', '', 'g')) AS log_clean
FROM d"""


def failure_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Failure / non-failure counts per cleaned title (null title is its own group) plus an 'All' row."""
    logs = server_logs(spark, root, ["log_id", "alert_title", "failure"]).filter(F.col("failure").isNotNull())
    return crosstab_with_total(logs, title_clean(), "failure", "All").withColumnRenamed("key", "title")


FAILURE_CROSSTAB_SQL = f"""WITH {DEDUP_SQL},
c AS (SELECT {TITLE_CLEAN_SQL} AS title, count(*) FILTER (WHERE failure = 1) AS n_pos,
             count(*) FILTER (WHERE failure = 0) AS n_neg
      FROM d WHERE failure IS NOT NULL GROUP BY 1)
SELECT * FROM c UNION ALL SELECT 'All', sum(n_pos), sum(n_neg) FROM c"""


def server_failure_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Training failure rate and training row count of each row's server (defaults -1 and 0)."""
    from quarry.operators.features import target_encode
    logs = server_logs(spark, root, ["log_id", "server_id", "failure"])
    out = target_encode(logs, logs, "server_id", "failure", default=-1.0, rate="rate", count="freq")
    return out.select("log_id", "server_id", F.col("rate").cast("double"), "freq")


SERVER_FAILURE_ENCODING_SQL = f"""WITH {DEDUP_SQL},
s AS (SELECT server_id, avg(failure) AS rate, count(*) AS freq FROM d WHERE failure IS NOT NULL GROUP BY 1)
SELECT d.log_id, d.server_id, coalesce(s.rate, -1.0) AS rate, coalesce(s.freq, 0) AS freq
FROM d LEFT JOIN s USING (server_id)"""


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive failing labelled alerts per server in event-time order."""
    logs = server_logs(spark, root, ["log_id", "server_id", "logged_at", "failure"]).filter(F.col("failure").isNotNull())
    positioned = ordered_index(logs, ["server_id"], ["logged_at", "log_id"], name="pos")
    runs = find_runs(positioned, ["server_id"], "pos", F.col("failure") == 1,
                     extra_aggs=[F.min("logged_at").alias("start_at"), F.max("logged_at").alias("end_at")])
    return runs.select("server_id", "start_pos", "end_pos", "start_at", "end_at", "length")


FAILURE_STREAKS_SQL = f"""WITH {DEDUP_SQL},
p AS (SELECT server_id, logged_at, failure,
             row_number() OVER (PARTITION BY server_id ORDER BY logged_at, log_id) AS pos FROM d WHERE failure IS NOT NULL),
f AS (SELECT *, pos - row_number() OVER (PARTITION BY server_id ORDER BY pos) AS isl FROM p WHERE failure = 1)
SELECT server_id, min(pos) AS start_pos, max(pos) AS end_pos, min(logged_at) AS start_at, max(logged_at) AS end_at,
       count(*) AS length FROM f GROUP BY server_id, isl"""


def log_time_density(spark: SparkSession, root: str, bins: int = 1000) -> DataFrame:
    """Each log's equal-width event-time bin (``bins`` over the observed span) and that bin's size."""
    logs = server_logs(spark, root, ["log_id", "logged_at"])
    t = F.unix_micros(F.col("logged_at").cast("timestamp"))
    logs = logs.select("log_id", t.alias("t"))
    lo, hi = logs.agg(F.min("t"), F.max("t")).first()
    span = (hi - lo) if (lo is not None and hi != lo) else None
    if span:
        b = F.least(F.expr(f"({bins} * (t - {lo})) div {span}"), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    binned = logs.withColumn("bin", b)
    density = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("density"))
    return binned.join(density, "bin").select("log_id", "bin", "density")


LOG_TIME_DENSITY_SQL = f"""WITH {DEDUP_SQL},
t AS (SELECT log_id, epoch_us(logged_at) AS t FROM d),
m AS (SELECT min(t) AS lo, max(t) AS hi FROM t),
b AS (SELECT log_id, CAST(CASE WHEN hi = lo THEN 0 ELSE least((1000 * (t - lo)) // (hi - lo), 999) END AS INT) AS bin FROM t, m)
SELECT log_id, bin, count(*) OVER (PARTITION BY bin) AS density FROM b"""


def top_anomalies_per_server(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` highest anomaly scores per server (ties by smaller log id)."""
    logs = server_logs(spark, root, ["log_id", "server_id", "anomaly_score"]).filter(F.col("anomaly_score").isNotNull())
    top = top_k_per_group(logs, ["server_id"], [F.col("anomaly_score").desc(), F.col("log_id")], k)
    return top.select("server_id", F.col("rank").cast("int"), "log_id", "anomaly_score")


TOP_ANOMALIES_PER_SERVER_SQL = f"""WITH {DEDUP_SQL}
SELECT server_id, CAST(rank AS INT) AS rank, log_id, anomaly_score FROM (
  SELECT server_id, log_id, anomaly_score,
         row_number() OVER (PARTITION BY server_id ORDER BY anomaly_score DESC, log_id) AS rank
  FROM d WHERE anomaly_score IS NOT NULL) WHERE rank <= 3"""


def server_alert_titles(spark: SparkSession, root: str) -> DataFrame:
    """Per server of the dimension: its distinct cleaned titles, sorted and joined by ' | '."""
    servers = read_table(spark, root, "servers", ["server_id"])
    logs = read_table(spark, root, "server_logs", ["server_id", "alert_title"])
    titles = (logs.select("server_id", title_clean().alias("t")).filter(F.col("t").isNotNull())
              .groupBy("server_id").agg(F.array_sort(F.collect_set("t")).alias("ts")))
    out = servers.join(titles, "server_id", "left")
    return out.select("server_id", F.coalesce(F.array_join("ts", " | "), F.lit("")).alias("titles"),
                      F.coalesce(F.size("ts"), F.lit(0)).cast("bigint").alias("n_titles"))


SERVER_ALERT_TITLES_SQL = f"""WITH t AS (SELECT DISTINCT server_id, {TITLE_CLEAN_SQL} AS t FROM server_logs),
g AS (SELECT server_id, string_agg(t, ' | ' ORDER BY t) AS titles, count(*) AS n FROM t WHERE t IS NOT NULL GROUP BY 1)
SELECT s.server_id, coalesce(g.titles, '') AS titles, coalesce(g.n, 0) AS n_titles
FROM servers s LEFT JOIN g USING (server_id)"""


def failure_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per distinct score (predict 1 when score >= threshold) and the exact AUC.

    Scores are counted per distinct value; the curve is a running total over the distinct
    scores in descending order (a balanced range scan), and the AUC sums, over each score, its
    positives times the negatives strictly below plus half the tied negatives.
    """
    logs = server_logs(spark, root, ["log_id", "failure", "anomaly_score"]) \
        .filter(F.col("failure").isNotNull() & F.col("anomaly_score").isNotNull())
    from quarry.operators.metrics import roc_curve
    return roc_curve(logs, "failure", "anomaly_score")


FAILURE_AUC_SQL = f"""WITH {DEDUP_SQL},
s AS (SELECT anomaly_score AS s, count(*) FILTER (WHERE failure = 1) AS p, count(*) FILTER (WHERE failure = 0) AS n
      FROM d WHERE failure IS NOT NULL AND anomaly_score IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(p) AS tp, sum(n) AS tn FROM s),
c AS (SELECT s, p, n, sum(p) OVER (ORDER BY s DESC) AS cp, sum(n) OVER (ORDER BY s DESC) AS cn FROM s)
SELECT s AS threshold, cn / tn AS fpr, cp / tp AS tpr, CAST(NULL AS DOUBLE) AS auc FROM c, tot
UNION ALL
SELECT NULL, NULL, NULL, sum(p * ((tn - cn) + 0.5 * n)) / (max(tp) * max(tn)) FROM c, tot"""


def anomaly_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 50% and 99% anomaly-score quantiles per server.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error 1/accuracy) and
    merges sketches across partitions, so a hot server costs no more memory than any other.
    """
    logs = server_logs(spark, root, ["log_id", "server_id", "anomaly_score"]).filter(F.col("anomaly_score").isNotNull())
    q = F.percentile_approx("anomaly_score", [0.01, 0.5, 0.99], accuracy)
    return logs.groupBy("server_id").agg(q.alias("q")).select(
        "server_id", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))


def anomaly_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width anomaly-score histogram per failure class (0, 1, and -1 for unlabelled)."""
    logs = server_logs(spark, root, ["log_id", "failure", "anomaly_score"]).filter(F.col("anomaly_score").isNotNull())
    lo, hi = logs.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    width = (hi - lo) / bins if (lo is not None and hi != lo) else 1.0
    lo = lo if lo is not None else 0.0
    idx = F.least(F.floor((F.col("anomaly_score") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = logs.select(F.coalesce("failure", F.lit(-1)).alias("failure"), idx.alias("bin")) \
        .groupBy("failure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(f,) for f in (-1, 0, 1)], "failure int").select(
        "failure", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["failure", "bin"], "left")
    return out.select("failure", "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
                      F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))


ANOMALY_HISTOGRAM_SQL = f"""WITH {DEDUP_SQL},
x AS (SELECT coalesce(failure, -1) AS failure, anomaly_score AS s FROM d WHERE anomaly_score IS NOT NULL),
m AS (SELECT min(s) AS lo, (max(s) - min(s)) / 20 AS w FROM x),
c AS (SELECT failure, CAST(least(floor((s - lo) / w), 19) AS INT) AS bin, count(*) AS n FROM x, m GROUP BY ALL),
g AS (SELECT f AS failure, CAST(b AS INT) AS bin FROM (VALUES (-1), (0), (1)) v(f), range(20) r(b))
SELECT g.failure, g.bin, lo + g.bin * w AS lo, lo + (g.bin + 1) * w AS hi, coalesce(c.n, 0) AS count
FROM g CROSS JOIN m LEFT JOIN c ON c.failure = g.failure AND c.bin = g.bin"""


def log_datetime_features(spark: SparkSession, root: str, origin: str = "2025-03-01 00:00:00") -> DataFrame:
    """Calendar parts, season, time-of-day sine/cosine, seconds since ``origin`` and delivery lag."""
    logs = server_logs(spark, root, ["log_id", "logged_at", "ingested_at"])
    ts = F.col("logged_at")
    minutes = F.hour(ts) * 60 + F.minute(ts)
    angle = F.lit(2 * math.pi) * minutes / F.lit(1440.0)
    micros = F.unix_micros(ts.cast("timestamp"))
    return logs.select(
        "log_id", F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.dayofyear(ts).alias("day_of_year"), F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
        F.expr("(month(logged_at) % 12) div 3").cast("int").alias("season"),
        F.sin(angle).alias("day_sin"), F.cos(angle).alias("day_cos"),
        F.expr("(unix_micros(cast(logged_at AS timestamp)) - unix_micros(timestamp'" + origin + "')) div 1000000")
         .cast("bigint").alias("seconds_since"),
        ((F.unix_micros(F.col("ingested_at").cast("timestamp")) - micros) / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


LOG_DATETIME_FEATURES_SQL = f"""WITH {DEDUP_SQL}
SELECT log_id, CAST(year(logged_at) AS INT) AS year, CAST(month(logged_at) AS INT) AS month,
       CAST(day(logged_at) AS INT) AS day, CAST(dayofyear(logged_at) AS INT) AS day_of_year,
       CAST(hour(logged_at) AS INT) AS hour, CAST(minute(logged_at) AS INT) AS minute,
       CAST((month(logged_at) % 12) // 3 AS INT) AS season,
       sin(2 * pi() * (hour(logged_at) * 60 + minute(logged_at)) / 1440) AS day_sin,
       cos(2 * pi() * (hour(logged_at) * 60 + minute(logged_at)) / 1440) AS day_cos,
       (epoch_us(logged_at) - epoch_us(TIMESTAMP '2025-03-01 00:00:00')) // 1000000 AS seconds_since,
       CAST(trunc((epoch_us(ingested_at) - epoch_us(logged_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM d"""


# ---------------------------------------------------------------------------------------------
# models

def _title_words(df: DataFrame) -> DataFrame:
    from quarry.functions.text import word_tokens
    return df.withColumn("title_words", word_tokens(F.coalesce(title_clean(), F.lit(""))))


def _text_features(df: DataFrame, log_features: int = 1 << 10) -> DataFrame:
    """Title words (``title_words``) and hashed log-text term counts (``log_tf``, ``log_features``
    buckets): the title carries most of the signal, the log text is kept small to avoid noise."""
    from pyspark.ml.feature import HashingTF
    from quarry.functions.text import word_tokens
    with_terms = _title_words(df).withColumn("log_words", word_tokens(F.coalesce(log_clean(), F.lit(""))))
    return HashingTF(inputCol="log_words", outputCol="log_tf", numFeatures=log_features).transform(with_terms)


def _time_of_day(df: DataFrame) -> DataFrame:
    minutes = F.hour("logged_at") * 60 + F.minute("logged_at")
    angle = F.lit(2 * math.pi) * minutes / F.lit(1440.0)
    return df.withColumn("day_sin", F.sin(angle)).withColumn("day_cos", F.cos(angle))


def _log_pipeline(estimator, extra_inputs=(), log_text: bool = True):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, CountVectorizer, VectorAssembler
    text = ["log_idf"] if log_text else []
    stages = [CountVectorizer(inputCol="title_words", outputCol="title_tf", minDF=2.0)]
    if log_text:
        stages.append(IDF(inputCol="log_tf", outputCol="log_idf"))
    return Pipeline(stages=stages + [VectorAssembler(inputCols=["title_tf", *text, "day_sin", "day_cos", *extra_inputs],
                                                     outputCol="features"), estimator])


def log_failure_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability and flag for every unlabelled log row, by logistic regression on the
    cleaned title's words, hashed TF-IDF of the cleaned log text and time-of-day sine/cosine,
    fitted on labelled rows; the job reports ROC AUC on a held-out fifth of the labelled rows."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    from quarry.operators.metrics import roc_auc
    from quarry.operators.models import holdout
    from quarry.reporting import report
    logs = _time_of_day(_text_features(server_logs(spark, root, ["log_id", "logged_at", "alert_title", "system_log", "failure"])))
    labelled = logs.filter(F.col("failure").isNotNull()).withColumn("y", F.col("failure").cast("double"))
    pipe = _log_pipeline(LogisticRegression(featuresCol="features", labelCol="y", regParam=0.05, maxIter=50, tol=1e-5))
    model = pipe.fit(labelled.filter(~holdout("log_id")))
    held = model.transform(labelled.filter(holdout("log_id"))).withColumn("p", vector_to_array("probability")[1])
    report("log_failure_classifier", holdout_auc=roc_auc(held, "failure", "p"))
    model = pipe.fit(labelled)
    out = model.transform(logs.filter(F.col("failure").isNull())).withColumn("p", vector_to_array("probability")[1])
    return stored(out.select("log_id", F.col("p").alias("failure_prob"), (F.col("p") >= 0.5).cast("int").alias("failure")), "log-failures")


def log_anomaly_regression(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score for every unlabelled log row from the cleaned title's words, hour, time of day
    and server attributes, by ridge-regularised linear regression; the job reports RMSE on a
    held-out fifth against the training-mean baseline. The latest deliveries are found once and kept with their features,
    since every step of the training reads them."""
    from pyspark.ml.regression import LinearRegression
    from quarry.operators.metrics import regression_report
    from quarry.operators.models import TabularFeatures, holdout
    from quarry.reporting import report
    servers = read_table(spark, root, "servers", ["server_id", "datacenter", "os", "rack", "cpu_cores"])
    logs = server_logs(spark, root, ["log_id", "server_id", "logged_at", "alert_title", "failure", "anomaly_score"])
    logs = _time_of_day(_title_words(logs.join(servers, "server_id", "left"))).withColumn("hour", F.hour("logged_at").cast("double"))
    logs = stored(logs.drop("server_id", "logged_at", "ingested_at", "alert_title"), "log-features")
    train = logs.filter(F.col("anomaly_score").isNotNull())
    tab = TabularFeatures(["rack", "cpu_cores", "hour"], ["datacenter", "os"]).fit(train)
    logs = tab.transform(logs, "tab")
    train = logs.filter(F.col("anomaly_score").isNotNull())
    # the log text carries no signal for the score and only adds variance, so it is left out here
    pipe = _log_pipeline(LinearRegression(featuresCol="features", labelCol="anomaly_score", regParam=0.1, maxIter=100),
                         ["tab"], log_text=False)
    fit_part, held = train.filter(~holdout("log_id")), train.filter(holdout("log_id"))
    model = pipe.fit(fit_part)
    rep = regression_report(model.transform(held), "anomaly_score", "prediction")
    mean = fit_part.agg(F.avg("anomaly_score")).first()[0]
    base = held.agg(F.sqrt(F.avg((F.col("anomaly_score") - F.lit(mean)) ** 2))).first()[0]
    report("log_anomaly_regression", holdout_rmse=rep["rmse"], baseline_rmse=base)
    model = pipe.fit(train)
    return stored(model.transform(logs.filter(F.col("failure").isNull())).select("log_id", F.col("prediction").alias("anomaly_score")), "log-anomalies")


def server_hourly_failure_profile(spark: SparkSession, root: str, ratio: float = 2.0, sigmas: float = 2.0) -> DataFrame:
    """Failure share per server and hour of day against the server's own overall share, over
    labelled deliveries; an hour is flagged when its share is at least ``ratio`` times the server's
    and lies ``sigmas`` standard errors above it, which a few rows rarely do by chance. One grouped aggregate per level (partial
    aggregation keeps a hot server cheap) and a join of the two."""
    logs = server_logs(spark, root, ["log_id", "server_id", "logged_at", "failure"]).filter(F.col("failure").isNotNull())
    per_hour = logs.groupBy("server_id", F.hour("logged_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("failure").cast("double")).alias("share"))
    per_server = logs.groupBy("server_id").agg(F.avg(F.col("failure").cast("double")).alias("server_share"))
    out = per_hour.join(per_server, "server_id")
    base = F.col("server_share")
    error = F.sqrt(base * (1 - base) / F.col("n"))
    flag = (base > 0) & (F.col("share") >= ratio * base) & (F.col("share") >= base + sigmas * error)
    return out.select("server_id", F.col("hour").cast("int"), "n", "share", "server_share", flag.alias("flagged"))


SERVER_HOURLY_FAILURE_PROFILE_SQL = f"""WITH {DEDUP_SQL},
l AS (SELECT * FROM d WHERE failure IS NOT NULL),
h AS (SELECT server_id, CAST(hour(logged_at) AS INT) AS hour, count(*) AS n, avg(CAST(failure AS DOUBLE)) AS share FROM l GROUP BY 1, 2),
s AS (SELECT server_id, avg(CAST(failure AS DOUBLE)) AS server_share FROM l GROUP BY 1)
SELECT server_id, hour, n, share, server_share, (server_share > 0 AND share >= 2.0 * server_share
       AND share >= server_share + 2.0 * sqrt(server_share * (1 - server_share) / n)) AS flagged
FROM h JOIN s USING (server_id)"""


def log_title_trend(spark: SparkSession, root: str, baseline_weeks: int = 4, ratio: float = 1.5) -> DataFrame:
    """Weekly alert counts per cleaned title (weeks since the first event, deliveries deduplicated)
    against the median of the title's previous ``baseline_weeks`` calendar weeks, those without an alert
    counting as 0; a week is rising when its count is at least ``ratio`` times that median. The window
    runs over the small weekly table (titles x weeks), after the grouped count has reduced the logs."""
    from pyspark.sql import Window
    logs = server_logs(spark, root, ["log_id", "logged_at", "alert_title"])
    start = logs.agg(F.min("logged_at")).first()[0]
    week = F.floor((F.unix_micros(F.col("logged_at").cast("timestamp")) - F.unix_micros(F.lit(start).cast("timestamp")))
                   / F.lit(7 * 86400 * 1_000_000)).cast("int")
    weekly = logs.select(title_clean().alias("title"), week.alias("week")).filter(F.col("title").isNotNull()) \
        .groupBy("title", "week").agg(F.count(F.lit(1)).alias("n"))
    last = F.max("week").alias("last")
    weekly = weekly.groupBy("title").agg(last).select("title", F.explode(F.sequence(F.lit(0), "last")).alias("week")) \
        .join(weekly, ["title", "week"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy("title").orderBy("week").rowsBetween(-baseline_weeks, -1)
    out = weekly.withColumn("baseline", F.percentile(F.col("n"), 0.5).over(w))
    return out.filter("n > 0").withColumn("rising", F.coalesce(F.col("n") >= F.lit(ratio) * F.col("baseline"), F.lit(False)))


LOG_TITLE_TREND_SQL = f"""WITH {DEDUP_SQL},
s AS (SELECT min(logged_at) AS t0 FROM d),
t AS (SELECT {TITLE_CLEAN_SQL} AS title,
             CAST(floor((epoch_us(logged_at) - epoch_us(t0)) / (7 * 86400 * 1000000.0)) AS INT) AS week FROM d, s),
c AS (SELECT title, week, count(*) AS n FROM t WHERE title IS NOT NULL GROUP BY 1, 2),
g AS (SELECT title, CAST(unnest(range(0, max(week) + 1)) AS INT) AS week FROM c GROUP BY title),
w AS (SELECT title, week, coalesce(n, 0) AS n FROM g LEFT JOIN c USING (title, week)),
b AS (SELECT *, quantile_cont(n, 0.5) OVER (PARTITION BY title ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline FROM w)
SELECT title, week, n, baseline, coalesce(n >= 1.5 * baseline, false) AS rising FROM b WHERE n > 0"""
