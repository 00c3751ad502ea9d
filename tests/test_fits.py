"""Fits from sums against numpy on all rows, and clusters against their definition."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from spanmetrics.plans import fits, segments
from spanmetrics.session import shared_run_folder

NUMBERS, CATEGORIES = ("a", "b", "flat"), ("kind",)


def _rows(n: int, churn: bool) -> list[tuple]:
    draw = random.Random(n)
    rows = []
    for i in range(n):
        month = draw.randint(1, 7)
        a, b, kind = draw.gauss(5000, 800), draw.choice([None, 0.1, 0.2, 0.9]), draw.choice("xyz" if month > 3 else "xy")
        signal = a / 800 - 6 + 3 * (b or 0) + (kind == "y") + draw.gauss(0, 1)
        rows.append((i, dt.date(2025, month, 1), a, b, 4.0, kind, float(signal > 2) if churn else signal * 100))
    return rows


def _table(spark, rows):
    return spark.createDataFrame(rows, "restaurant_id long, month date, a double, b double, flat double, kind string, label double").repartition(5)


def _design(train: list[tuple], rows: list[tuple], scaled: bool) -> np.ndarray:
    """1, the numbers and every level of ``train`` but the first, as one would write it for data in memory."""
    numbers = lambda some: np.array([[r[2], r[3] or 0.0, r[4]] for r in some])
    x = numbers(rows)
    if scaled:
        deviation = numbers(train).std(axis=0, ddof=1)
        x = (x - numbers(train).mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    levels = sorted({r[5] for r in train})[1:]
    return np.column_stack([np.ones(len(rows)), x, *(np.array([r[5] == level for r in rows], float) for level in levels)])


def test_linear_model_equals_numpy_and_survives_saving(spark):
    rows = _rows(600, churn=False)
    path = shared_run_folder(spark, "model")
    fits.fit_linear(_table(spark, rows[:400]), NUMBERS, CATEGORIES).save(spark, path)
    test = [*rows[400:], (999, dt.date(2025, 1, 1), 4000.0, None, 4.0, "unseen", 0.0)]
    found = {r[0]: r[1] for r in _table(spark, test).select("restaurant_id", fits.load_model(spark, path).prediction).collect()}
    exact = np.linalg.lstsq(_design(rows[:400], rows[:400], False), np.array([r[-1] for r in rows[:400]]), rcond=None)[0]
    assert [found[r[0]] for r in test] == pytest.approx(_design(rows[:400], test, False) @ exact, rel=1e-6)


def test_r_squared_of_growing_history(spark):
    rows = _rows(500, churn=False)
    found = fits.expanding_r_squared(_table(spark, rows), NUMBERS, CATEGORIES, folds=5)
    assert [(f[0], f[1].month) for f in found] == [(1, 3), (2, 4), (3, 5), (4, 6), (5, 7)]
    for _, month, count, r2 in found:
        train, test = [r for r in rows if r[1] < month], [r for r in rows if r[1] == month]
        exact = np.linalg.lstsq(_design(train, train, False), np.array([r[-1] for r in train]), rcond=None)[0]
        y = np.array([r[-1] for r in test])
        assert count == len(test)
        assert r2 == pytest.approx(1 - ((y - _design(train, test, False) @ exact) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-6)


def test_backtest_equals_a_model_for_each_month(spark):
    rows = [(*r[:-1], 0.0) if r[1].month == 1 else r for r in _rows(700, churn=True)]  # no churn in the first month
    counts, scored = fits.backtest_scores(_table(spark, rows), NUMBERS, CATEGORIES, penalty=2.0)
    found = {r.restaurant_id: r.score for r in scored.collect()}
    assert [c[0].month for c in counts] == [3, 4, 5, 6, 7]
    for month, train_rows, train_churns, accounts, churns in counts:
        train, test = [r for r in rows if r[1] < month], [r for r in rows if r[1] == month]
        y = np.array([r[-1] for r in train])
        assert (train_rows, train_churns, accounts, churns) == (len(train), y.sum(), len(test), sum(r[-1] for r in test))
        x = _design(train, train, True)
        weight = len(y) / 2 / np.where(y == 1, y.sum(), len(y) - y.sum())
        b, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [2.0] * (x.shape[1] - 1))
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ b))
            b -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (p - y)) + ridge @ b)
        expected = 1 / (1 + np.exp(-_design(train, test, True) @ b))
        assert [found[r[0]] for r in test] == pytest.approx(expected, abs=1e-5)


def test_clusters_rest_and_silhouettes_follow_their_definition(spark):
    draw = np.random.default_rng(6)
    x = np.concatenate([draw.normal(c, 0.7, (60, 2)) for c in ((0, 0), (5, 0), (0, 6))] + [np.full((5, 2), 9.0)])
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "restaurant_id long, u double, v double").repartition(4)
    centres = segments.fit_centres(rows, ["u", "v"], [2, 4])
    own = {r.restaurant_id: r.segment for r in segments.assign(rows, ["u", "v"], centres[4]).collect()}
    groups = [x[[i for i in own if own[i] == k]] for k in range(4)]
    assert sorted(map(len, groups)) == [5, 60, 60, 60]
    gaps = ((x[:, None] - centres[4]) ** 2).sum(axis=2)
    assert all(gaps[i, k] == gaps[i].min() for i, k in own.items())
    for k, group in enumerate(groups):
        assert centres[4][k] == pytest.approx(group.mean(axis=0))
    scores = []
    for i, k in own.items():
        mean = [((x[i] - g) ** 2).sum() / (len(g) - (j == k)) for j, g in enumerate(groups)]
        inner, outer = mean.pop(k), min(mean)
        scores.append((outer - inner) / max(inner, outer))
    assert dict(segments.silhouettes(rows, ["u", "v"], centres))[4] == pytest.approx(np.mean(scores))
