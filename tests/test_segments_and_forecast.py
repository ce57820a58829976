"""Customer segments and demand forecasts, checked against their definitions row by row."""

import os

import pytest

from fleetbite import jobs
from fleetbite.operators.customers import SEGMENT_RULES
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    path = data_dir("sf0.01")
    if not os.path.exists(os.path.join(path, "truck.parquet")):
        pytest.skip("no tables")
    return path


def _holds(rule, scores):
    """Evaluate a rule such as 'r_score >= 4 AND f_score <= 2'."""
    for term in rule.split(" AND "):
        name, op, value = term.split()
        left, right = scores[name], int(value)
        if not {">=": left >= right, "<=": left <= right}[op]:
            return False
    return True


def _segment(r, f, m):
    scores = {"r_score": r, "f_score": f, "m_score": m}
    for name, rule in SEGMENT_RULES:
        if _holds(rule, scores):
            return name
    return "regular"


def test_segments_follow_the_rules_in_order(spark, folder):
    rows = jobs.customer_segments(spark, folder).collect()
    assert rows and {r["segment"] for r in rows} >= {"champions", "regular"}
    for r in rows:
        assert r["segment"] == _segment(r["r_score"], r["f_score"], r["m_score"])
    rfm = {r["customer_id"]: r for r in jobs.customer_rfm(spark, folder).collect()}
    assert {r["customer_id"] for r in rows} == set(rfm)


def test_forecast_projects_each_items_trend(spark, folder):
    trend = {r["menu_item_id"]: r for r in jobs.weekly_demand_trend(
        spark, folder, min_weeks=1, as_of="2025-12-28").collect()}
    rows = jobs.demand_forecast(spark, folder, horizon=4, as_of="2025-12-28").collect()
    assert str(min(r["week_start"] for r in rows)) == "2025-12-29"
    weeks = sorted({r["week_index"] for r in rows})
    assert len(weeks) == 4 and weeks == list(range(weeks[0], weeks[0] + 4))
    assert {r["menu_item_id"] for r in rows} == set(trend)
    for r in rows:
        t = trend[r["menu_item_id"]]
        want = t["total_units"] if t["weeks"] == 1 else max(
            0.0, t["intercept"] + t["slope"] * r["week_index"])
        assert r["forecast_units"] == pytest.approx(want)
        assert r["week_start"].weekday() == 0
