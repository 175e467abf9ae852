"""Group quantiles against numpy, and the alert forecast on counts with a known answer."""

import datetime
import os

import numpy as np

from quarry.operators.ordered import group_quantiles
from quarry.plans.log_timing import alert_volume_forecast, forecast_counts
from quarry.reporting import LATEST


def test_group_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.integers(0, 9, 500).astype(float), None: rng.normal(size=40), "one": np.array([7.5])}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("a", None), ("a", float("nan")), ("empty", None)]
    out = group_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", {"mid": 0.5, "high": 0.95}).collect()
    assert {r["k"] for r in out} == set(groups)
    for r in out:
        assert np.allclose([r["mid"], r["high"]], np.quantile(groups[r["k"]], [0.5, 0.95]))


def test_group_quantiles_without_keys_or_rows(spark):
    df = spark.createDataFrame([(4.0,), (1.0,)], "v double")
    assert group_quantiles(df, [], "v", {"mid": 0.5}).collect()[0]["mid"] == 2.5
    assert group_quantiles(df.filter("v > 9"), ["v"], "v", {"mid": 0.5}).count() == 0


def test_forecast_follows_level_and_weekday(spark):
    """Two alerts on every Monday and one on other days; a server that has been quiet for long gets 0."""
    first = datetime.date(2025, 3, 3)
    days = [first + datetime.timedelta(days=i) for i in range(56)]
    daily = spark.createDataFrame([("busy", d, 2 if d.weekday() == 0 else 1) for d in days] + [("quiet", days[0], 5)], "server_id string, day date, n long")
    out = forecast_counts(daily, daily.select("server_id").distinct(), days[-1], days[1], 7, 28).collect()
    got = {(r["server_id"], r["day"].weekday()): r["expected_alerts"] for r in out}
    assert len(out) == 14 and all(got["quiet", d] == 0 for d in range(7))
    assert got["busy", 0] > 1.9 and all(0.85 < got["busy", d] < 1.1 for d in range(1, 7))


def test_forecast_beats_repeating_the_week(spark, data_dir):
    out = alert_volume_forecast(spark, os.path.join(data_dir, "sf0.01"))
    figures = LATEST["alert_volume_forecast"]
    assert figures["rmse"] <= 0.8 * figures["repeated_week_rmse"]
    assert out.filter("expected_alerts < 0 or expected_alerts is null").count() == 0
    assert out.count() == 7 * out.select("server_id").distinct().count()
