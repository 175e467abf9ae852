"""Held-out quality figures and iteration counts reported by jobs.

Jobs log each report and keep the latest one per job name in ``LATEST``, so a caller (or a test)
can read e.g. the held-out MAE of the last ``exam_score_regression`` run.
"""

from __future__ import annotations

import logging

log = logging.getLogger("quarry")

LATEST: dict[str, dict] = {}


def report(job: str, **figures) -> dict:
    LATEST[job] = dict(figures)
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in figures.items()))
    return LATEST[job]
