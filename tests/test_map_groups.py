"""Groups that arrive in many batches give the same as groups in one; pages don't depend on how alerts are cut."""

import pandas as pd

from quarry.operators.groups import map_groups
from quarry.streaming.paging import page_or_mute


def test_group_split_over_batches(spark):
    rows = [(k, i) for k in ("a", "b", None) for i in range(500 if k == "a" else 7)]
    df = spark.createDataFrame(rows, "k string, i int").repartition(5)

    def last_difference(key, pieces):
        """Carries the previous row across batches, and counts the batches."""
        before, total, n = None, 0, 0
        for piece in pieces:
            n += 1
            for i in piece["i"]:
                total += 0 if before is None else (i - before == 1)
                before = i
        yield key[0], int(total), n

    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = {}
    try:
        for batch in ("10000", "64"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            found[batch] = {r["k"]: (r["steps"], r["batches"]) for r in map_groups(df, ["k"], ["i"], "k string, steps int, batches int", last_difference).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    for out in found.values():
        assert {k: steps for k, (steps, _) in out.items()} == {"a": 499, "b": 6, None: 6}
    assert found["64"]["a"][1] >= 8 and found["10000"]["a"][1] == 1


def test_function_may_stop_early(spark):
    df = spark.createDataFrame([(k, i) for k in range(4) for i in range(50)], "k int, i int")
    first = map_groups(df, ["k"], ["i"], "k int, i int", lambda key, pieces: [(int(key[0]), int(next(pieces)["i"].iat[0]))])
    assert sorted(tuple(r) for r in first.collect()) == [(k, 0) for k in range(4)]


def test_pages_do_not_depend_on_pieces():
    alerts = pd.DataFrame({"log_id": range(9), "at": [0, 1, 3, 4, 5, 9, 9, 13, 20], "sent_before": False})
    for cut in range(1, 9):
        out = list(page_or_mute(4)(("srv", None), iter([alerts[:cut], alerts[cut:]])))
        assert [(log_id, muted, latest) for log_id, _, _, _, muted, latest in out] == [
            (0, 2, False), (3, 1, False), (5, 1, False), (7, 0, False), (8, 0, True)]
