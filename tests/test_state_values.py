import pytest

from quarry.plans import transitions


def test_sweeps_stop_as_soon_as_values_settle(spark, monkeypatch):
    # 1 -> 2 -> 1 for a reward of 1 each; action 1 leaves 1 for state 9, which has no way on
    rows = [(1, 0, 1.0, 2), (2, 3, 1.0, 1), (1, 1, 0.5, 9)]
    model = transitions.estimate_model(spark.createDataFrame(rows, "current_state int, action int, reward double, next_state int"))
    want, value, change = 0, 0.0, 1.0
    while change >= 1e-6:
        value, change, want = 1 + 0.8 * value, abs(1 + 0.8 * value - value), want + 1
    out, sweeps = transitions.value_iteration(model, gamma=0.8)
    got = {r["state_id"]: (r["value"], r["best_action"]) for r in out.collect()}
    assert sweeps == want
    assert got == {1: (pytest.approx(value), 0), 2: (pytest.approx(value), 3), 9: (0.0, None)}
    monkeypatch.setattr(transitions, "BROADCAST_STATES", 0)
    by_joins = {r["state_id"]: (r["value"], r["best_action"]) for r in transitions.value_iteration(model, gamma=0.8, tol=1e-3)[0].collect()}
    assert by_joins == {1: (pytest.approx(5, abs=5e-3), 0), 2: (pytest.approx(5, abs=5e-3), 3), 9: (0.0, None)}
    with pytest.raises(RuntimeError):
        monkeypatch.undo()
        transitions.value_iteration(model, gamma=0.8, max_iter=5)
