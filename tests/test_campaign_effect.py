"""Targeted accounts against eligible ones left out, on accounts made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from spanmetrics.plans.statistics import campaign_effect


def test_counts_and_pooled_test(spark):
    day = dt.date
    eligible = [("A", i) for i in range(1, 11)] + [("B", 1), ("C", 2), ("D", 3)]
    assigned = [("A", i, "targeted") for i in (1, 2, 3, 4, 99)] + [("A", 1, "control"), ("C", 2, "targeted")]
    ends = [("A", day(2025, 1, 1)), ("B", day(2025, 1, 1)), ("C", None), ("E", day(2025, 1, 1))]
    check = day(2025, 4, 1)  # 90 days later
    spells = [(1, day(2024, 1, 1), None), (2, check, None), (3, day(2024, 1, 1), check), (4, day(2024, 1, 1), day(2025, 3, 31)), (4, day(2025, 4, 2), None)]
    spells += [(5, day(2024, 1, 1), None), (5, day(2024, 2, 1), None), (6, None, None), (99, day(2024, 1, 1), None)]
    frame = spark.createDataFrame
    found = campaign_effect(
        frame(eligible, "campaign_id string, restaurant_id long"),
        frame(assigned, "campaign_id string, restaurant_id long, assignment_group string"),
        frame(spells, "restaurant_id long, start_date date, end_date date"),
        frame(ends, "campaign_id string, end_date date"),
    )
    rows = {r.campaign_id: tuple(r)[1:] for r in found.collect()}
    assert set(rows) == {"A", "B"}
    assert rows["B"] == (0, 0, 1, 1, None, None)
    z = (3 / 4 - 1 / 6) / math.sqrt(0.4 * 0.6 * (1 / 4 + 1 / 6))
    assert rows["A"][:4] == (4, 3, 6, 1)
    assert rows["A"][4:] == pytest.approx((100 * (3 / 4 - 1 / 6), math.erfc(z / math.sqrt(2))), rel=1e-6)
