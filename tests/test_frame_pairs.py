"""Frame pairs bring their values along instead of being moved to look them up."""

from quarry.plans import skeletons


def test_frame_pairs_carry_values_without_moving_pairs(spark, capsys):
    rows = [(s, f, float(s * 100 + f)) for s in (1, 2) for f in (1, 3, 4, 9, 12)] + [(None, 1, 0.0), (3, 7, 1.0)]
    frames = spark.createDataFrame(rows, "sample_id long, frame_number int, x double")
    pairs = skeletons.frame_pairs(frames, carry="x")
    plain = skeletons.frame_pairs(frames)
    assert sorted(pairs.select(plain.columns).collect()) == sorted(plain.collect())
    assert all(r["x_a"] == r["sample_id"] * 100 + r["frame_a"] and r["x_b"] == r["sample_id"] * 100 + r["frame_b"] for r in pairs.collect())
    capsys.readouterr()
    pairs.explain()
    assert "frame_a#" not in "".join(line for line in capsys.readouterr().out.splitlines() if "Exchange" in line)
