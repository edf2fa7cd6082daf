"""Jobs compared with their DuckDB statements over the same tables."""

from __future__ import annotations

import math

import pytest

from genrecast.plans import catalog, models


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def test_confusion_agrees_with_accuracy(spark, sf001):
    confusion = models.model_class_confusion(spark, sf001).collect()
    acc = models.accuracy(spark, sf001).first()
    assert sum(r["n_rows"] for r in confusion) == acc["n_rows"]
    assert sum(r["n_rows"] for r in confusion if r["label"] == r["predicted"]) == acc["n_correct"]
    assert all(0 <= r["label"] < 8 and 0 <= r["predicted"] < 8 for r in confusion)


def test_weekly_shares_sum_to_one(spark, sf001):
    rows = models.genre_share_by_ingest_week(spark, sf001).collect()
    weeks = {}
    for r in rows:
        weeks[r["week"]] = weeks.get(r["week"], 0.0) + r["share"]
    assert weeks and all(abs(v - 1.0) < 1e-9 for v in weeks.values())
    scorable = models.predict(spark, sf001).where("status = 'ok'").count()
    assert sum(r["n_rows"] for r in rows) == scorable
