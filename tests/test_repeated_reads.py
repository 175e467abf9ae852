"""Jobs that read their rows many times find them once."""

from pyspark.sql import functions as F

from quarry.plans import comments, server_logs


def counted(spark, monkeypatch, module, name, column):
    """Counts the rows that a function of a module hands over."""
    seen, fn = spark.sparkContext.accumulator(0), getattr(module, name)

    def count(value):
        seen.add(1)
        return value

    def run(*args, **names):
        out = fn(*args, **names)
        return out.withColumn(column, F.udf(count, out.schema[column].dataType).asNondeterministic()(column))

    monkeypatch.setattr(module, name, run)
    return seen


def test_logs_are_deduplicated_once_for_the_regression(spark, tmp_path, monkeypatch):
    rows = [(i, f"s{i % 3}", i % 24, "disk full" if i % 2 else "slow reply", i % 2 if i % 5 else None, float(i % 2) + i % 7 / 10) for i in range(200)]
    spark.createDataFrame(rows, "log_id long, server_id string, h int, alert_title string, failure int, anomaly_score double") \
        .selectExpr("log_id", "server_id", "timestamp_ntz'2025-03-01' + make_dt_interval(0, h) as logged_at", "timestamp_ntz'2025-03-02' as ingested_at",
                    "alert_title", "'text made up for the test' as system_log", "failure", "anomaly_score").write.parquet(str(tmp_path / "server_logs.parquet"))
    spark.createDataFrame([(f"s{i}", "north", "linux", i, 8) for i in range(3)], "server_id string, datacenter string, os string, rack int, cpu_cores int") \
        .write.parquet(str(tmp_path / "servers.parquet"))
    seen = counted(spark, monkeypatch, server_logs, "server_logs", "alert_title")
    assert server_logs.log_anomaly_regression(spark, str(tmp_path)).count() == 40
    assert seen.value == 200


def test_comments_are_cut_into_terms_once_for_all_labels(spark, tmp_path, monkeypatch):
    rows = [(i, "test" if i % 4 == 0 else "train", "made up bad words" if i % 3 else "made up kind words", *[(i % 3 > 0) * 1] * 6) for i in range(120)]
    spark.createDataFrame(rows, "comment_id long, split string, comment_text string, " + ", ".join(f"{x} int" for x in comments.LABELS)) \
        .write.parquet(str(tmp_path / "comments.parquet"))
    seen = counted(spark, monkeypatch, comments, "_with_terms", "terms")
    assert comments.comment_multilabel_classifier(spark, str(tmp_path)).count() == 30
    assert seen.value == 120
