"""Reports over a small business that was made up for the test, with results worked out by hand.

Three accounts hold plans, which gives this MRR at month-ends:

    2025  Jan  Feb  Mar  Apr  May  Jun  Jul..Dec   2026
    1      50   50   50  100  100  100  100          60
    2            40   40   40              45         45
    3      90   90   90   90
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spanmetrics import jobs
from spanmetrics.session import shared_run_folder
from spanmetrics.sources.raw import RAW_SCHEMAS

UPDATED = dt.datetime(2026, 8, 31)


def _account(i: int, market: str, signup: str) -> tuple:
    return (i, f"Place {i}", market, "aarhus", "metro", "Pizza", 0, "Partner", signup, UPDATED)


def _order(i: int, account: int, day: str, value: str, channel: str, way: str, status: str = "completed", file: str | None = None) -> tuple:
    file = file or day[:7]
    loaded = dt.datetime(int(file[:4]), int(file[5:]), 28, 3)
    return (i, account, day, value, channel, way, status, f"orders_{file}.csv", loaded)


TABLES = {
    "restaurant_raw": [_account(1, "DK", "2025-01-10"), _account(2, "Denmark", "01/02/2025"), _account(3, "uk", "2025-01-15"), _account(4, "SE", "2026-06-20")],
    "plan_raw": [("PLN-1", "Basic", 50.0, 0.05), ("PLN-2", "Pro", 100.0, 0.1)],
    "subscription_raw": [
        (11, 1, "PLN-1", "2025-01-10", "2025-03-31", 0.0, "50", "upgrade", None),
        (12, 1, "PLN-2", "2025-04-01", "2025-12-31", 0.0, "100", "downgrade", None),
        (13, 1, "PLN-1", "2026-01-01", "", 0.0, "60", "active", None),
        (21, 2, " PLN-1", "2025-02-01", "2025-04-30", 20.0, "40,00 EUR", "churn", "Price"),
        (22, 2, "PLN-1", "2025-07-01", "NULL", 10.0, "45", "active", None),
        (31, 3, "PLN-2", "2025-01-15", "2025-05-20", 10.0, "90", "churn", ""),
    ],
    "order_raw": [
        _order(1, 1, "2025-01-12", "10", "app", "delivery"),
        _order(2, 1, "2025-02-03", "20,00", "web", "pickup"),
        _order(3, 3, "2025-02-04", "40", "app", "delivery"), _order(3, 3, "2025-02-04", "40", "app", "delivery"),
        _order(4, 3, "2025-02-05", "60", "web", "delivery"), _order(4, 3, "2025-02-05", "60", "web", "delivery", "cancelled", "2025-03"),
        _order(5, 2, "2025-05-06", "30", "app", "pickup"),
        _order(6, 9, "2026-08-03", "100", "app", "delivery"),
        _order(7, 1, "2026-08-04", "25", "app", "delivery"),
        _order(8, 3, "2025-01-14", "15", "web", "delivery"),
    ],
    "ticket_raw": [(1, 1, "2025-02-01", "billing", 1.0, 4), (2, 1, "2025-02-02", "billing", None, None), (3, 3, "2025-02-03", "payments", 2.0, 2)],
    "campaign_raw": [("C1", "Start", "onboarding", "2025-01-01", "2025-02-01", None, 1), ("C2", "Friends", "referral", "2025-01-01", "2025-02-01", 9.0, 0)],
    "assignment_raw": [("C1", 1, "control", "2025-01-10"), ("C1", 2, " Treatment", "2025-02-01"), ("C1", 2, "treatment", "2025-02-01")],
}


def m(year: int, month: int) -> dt.date:
    return dt.date(year, month, 1)


A, F, J = m(2025, 4), m(2025, 2), m(2025, 1)
MAY, LAST = m(2025, 5), m(2026, 8)
ALL = None

#: For each report its number of key columns, its number of rows, and known rows: key, then all other values.
EXPECTED = {
    "account_month_panel": (2, 62, [(1, m(2026, 1), 60, 1, 1, "PLN-1"), (1, A, 100, 1, 1, "PLN-2"), (3, m(2025, 6), 0, 0, 0, None), (4, LAST, 0, 0, 0, None)]),
    "mrr_movement": (1, 20, [
        (J, 140, 0, 0, 0, 0, 140, 140), (F, 40, 0, 0, 0, 0, 40, 180), (A, 0, 0, 50, 0, 0, 50, 230), (MAY, 0, 0, 0, 0, -130, -130, 100),
        (m(2025, 7), 0, 45, 0, 0, 0, 45, 145), (m(2026, 1), 0, 0, 0, -40, 0, -40, 105), (LAST, 0, 0, 0, 0, 0, 0, 105),
    ]),
    "churn_and_nrr": (1, 19, [
        (F, 2, 0, 0, 0, 100), (A, 3, 0, 0, 0, 100 * 230 / 180), (MAY, 3, 2, 200 / 3, 100 * 130 / 230, 100 * 100 / 230),
        (m(2025, 7), 1, 0, 0, 0, 100), (m(2026, 1), 2, 0, 0, 0, 100 * 105 / 145),
    ]),
    "mrr_bridge_sums": (2, 10, [
        (2025, "Q1", 180, 0, 0, 0, 0, 180), (2025, "Q2", 0, 0, 50, 0, -130, -80), (2025, ALL, 180, 45, 50, 0, -130, 145),
        (2026, ALL, 0, 0, 0, -40, 0, -40), (ALL, ALL, 180, 45, 50, -40, -130, 105),
    ]),
    "monthly_mrr_and_customers": (1, 20, [
        (J, 2, 140, 1680, 70, 2, 25, 12.5, None), (F, 3, 180, 2160, 60, 2, 60, 20, 100 * 40 / 140), (MAY, 1, 100, 1200, 100, 1, 30, 30, 100 * -130 / 230),
    ]),
    "total_revenue": (1, 20, [
        (J, 140, 25, 2, 142, 200 / 142), (F, 180, 60, 5, 185, 500 / 185), (MAY, 100, 0, 0, 100, 0), (LAST, 105, 25, 1.25, 106.25, 125 / 106.25),
    ]),
    "executive_summary": (0, 1, [(2, 105, 1260, 52.5, 2, 125, 0)]),
    "nrr_sliced": (2, None, [("DK", MAY, 2, 140, 100, 100 * 100 / 140), ("UK", MAY, 1, 90, 0, 0), ("ALL", MAY, 3, 230, 100, 100 * 100 / 230)]),
    "churn_measures": (2, None, [
        ("ALL", MAY, 1, 90, 3, 230, 100 / 3, 100 * 90 / 230, 100 * (1 - (2 / 3) ** 12)), ("DK", A, 1, 40, 2, 90, 50, 100 * 40 / 90, 100 * (1 - 0.5**12)),
    ]),
    "mrr_time_intelligence": (2, 60, [("DK", MAY, 100, 140, 100 * -40 / 140), ("UK", MAY, 0, 90, -100), ("UK", m(2025, 6), 0, 0, None), ("ALL", J, 140, None, None)]),
    "subscription_measures_cube": (4, None, [
        (A, ALL, ALL, 3, 3, 230, 2760, 230 / 3), (A, ALL, "Pro", 2, 2, 190, 2280, 95), (A, "DK", ALL, 1, 2, 140, 1680, 70), (A, "DK", "Basic", 0, 1, 40, 480, 40),
    ]),
    "long_term_retention": (3, 42, [
        ("2025-01", 2, 0, 2, 100, 140, 70), ("2025-01", 2, 3, 2, 100, 190, 95), ("2025-01", 2, 4, 1, 50, 100, 100),
        ("2025-02", 1, 3, 0, 0, 0, None), ("2025-02", 1, 5, 1, 100, 45, 45), ("2026-06", 1, 2, 0, 0, 0, None),
    ]),
    "retention_matrix": (1, 3, [
        ("2025-01", 2, 100, 100, 100, 50, 50, 50, 50, 50), ("2025-02", 1, 100, 100, 0, 0, 100, 100, 100, 100), ("2026-06", 1, 0, 0, *[None] * 6),
    ]),
    "mean_retention_by_age": (1, 20, [(0, 3, 200 / 3), (3, 2, 50), (19, 1, 50)]),
    "retention_measure": (3, 104, [("ALL", "2025-01", 4, 2, 1, 50), ("UK", "2025-01", 4, 1, 0, 0), ("DK", "2025-02", 5, 1, 1, 100)]),
    "survival_by_market": (1, 3, [("DK", 2, 50, 50, 50), ("UK", 1, 100, 0, 0), ("SE", 1, None, None, None)]),
    "churn_reasons": (1, 2, [("Price", 1, 40, 88 / 30.4, 50), (None, 1, 90, 125 / 30.4, 50)]),
    "churn_by_plan": (2, 2, [("Basic", "Price", 1, 40, 100), ("Pro", None, 1, 90, 100)]),
    "support_and_churn": (1, 2, [("0 tickets", 2, 1, 50, None), ("1-2 tickets", 2, 1, 50, 3)]),
    "customer_profile": (1, 2, [
        (1, "Place 1", "DK", "Aarhus", "Pizza", "Basic", 60, m(2026, 1), 3, 55, dt.date(2026, 8, 4)),
        (2, "Place 2", "DK", "Aarhus", "Pizza", "Basic", 45, m(2025, 7), 1, 30, dt.date(2025, 5, 6)),
    ]),
    "inactive_customers": (1, 1, [(2, "Place 2", "DK", "Basic", 45, dt.date(2025, 5, 6), 482)]),
    "campaign_coverage": (1, 2, [("C1", "Start", "onboarding", None, "Randomised experiment", 2, 2), ("C2", "Friends", "referral", 9, "Targeted campaign", 0, 0)]),
    "metrics_by_plan": (1, 2, [("Basic", 50, 2, 105, 52.5, 5, 25, 0.5, 1)]),
    "monthly_volume": (1, 4, [(J, 2, 25, 12.5, 2), (F, 2, 60, 30, 2), (MAY, 1, 30, 30, 1), (LAST, 2, 125, 62.5, 2)]),
    "order_value_bands": (1, 4, [
        ("A. Under EUR 15", 1, 10, 100 / 24), ("B. 15-30 EUR", 3, 60, 25), ("C. 30-50 EUR", 2, 70, 700 / 24), ("E. EUR 100 or more", 1, 100, 1000 / 24),
    ]),
    "market_and_channel": (1, 2, [("DK", "Denmark", 4, 85, 21.25, 75, 50), ("UK", "United Kingdom", 2, 55, 27.5, 50, 100)]),
    "weekday_by_market": (2, 4, [("DK", 1, 1, 20, 25), ("DK", 2, 2, 27.5, 50), ("DK", 7, 1, 10, 25), ("UK", 2, 2, 27.5, 100)]),
    "monthly_growth": (1, 4, [(J, 2, 25, None, None, 25, 25), (F, 2, 60, 25, 140, 42.5, 85), (MAY, 1, 30, 60, -50, 115 / 3, 115), (LAST, 2, 125, 30, 950 / 3, 215 / 3, 240)]),
    "first_order_by_market": (1, 2, [("DK", 2, 48, 20), ("UK", 1, -1, 15)]),
    "market_ranking": (3, 3, [("DK", 1, 1, "Place 1", 55, 5500 / 85), ("DK", 2, 2, "Place 2", 30, 3000 / 85), ("UK", 1, 3, "Place 3", 55, 100)]),
    "pareto_concentration": (1, 4, [(1, 1, 100, 1000 / 24, 1000 / 24), (2, 1, 55, 550 / 24, 1550 / 24), (4, 1, 30, 12.5, 100)]),
    "top_share": (0, 1, [(1, 100, 1000 / 24)]),
    "gmv_ytd": (1, 20, [(F, 60, 85), (m(2025, 12), 0, 115), (m(2026, 1), 0, 0), (LAST, 125, 125)]),
    "gmv_prior_year": (1, 20, [(J, 25, None, None), (m(2026, 1), 0, 25, -100), (LAST, 125, 0, None)]),
    "gmv_rolling_3m": (1, 20, [(J, 25, 25, 1, 25), (F, 60, 85, 2, 42.5), (m(2025, 3), 0, 85, 3, 85 / 3), (A, 0, 60, 3, 20)]),
    "order_measures_cube": (3, None, [(ALL, ALL, 3, 7, 240, 240 / 7, 1, 12.5), (F, "UK", 0, 1, 40, 40, 1, 50), (ALL, "UNKNOWN", 2, 1, 100, 100, 0, 0), (F, ALL, 1, 2, 60, 30, 1, 100 / 3)]),
    "late_and_resent_orders": (1, 5, [("orders_2025-02.csv", F, 4, 0, 1, 0), ("orders_2025-03.csv", m(2025, 3), 1, 1, 0, 1)]),
    "orders_before_signup": (1, 2, [("orders", 1, 1), ("tickets", 0, 0)]),
    "multiple_open_spells": (1, 0, []),
    "overlapping_spell_months": (2, 0, []),
}


@pytest.fixture(scope="module")
def business(spark) -> str:
    folder = shared_run_folder(spark, "business")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, business, name):
    keys, count, known = EXPECTED[name]
    plain = lambda row: tuple(float(v) if isinstance(v, Decimal) else v for v in row)
    found = {plain(row)[:keys]: plain(row)[keys:] for row in getattr(jobs, name)(spark, business).collect()}
    assert count is None or len(found) == count
    for row in known:
        assert row[:keys] in found
        for value, expected in zip(found[row[:keys]], row[keys:], strict=True):
            assert value == (pytest.approx(expected) if isinstance(expected, (int, float)) else expected), (row, found[row[:keys]])
