"""Jobs that predict keep their predictions as tables, cover every row they should, and are good enough on held-out rows."""

import pytest

from quarry.plans import  server_logs, structured


def test_requests_name_every_field_and_value(spark, sf001):
    rows = structured.structured_record_synthesis(spark, sf001, quota={"json": 300, "csv": 100}).collect()
    assert len(rows) == 400
    for r in rows:
        assert len(r.fields) >= 2 and all(k in r.input and v in r.input for k, v in r.fields.items()), r.input
        assert r.format in r.input
    assert any(r.input.startswith(("PLEASE", "NEED", "MAKE")) for r in rows)
