"""Exact AUC, average precision and top-share capture against brute force on built scores."""

from __future__ import annotations

import math
import random

from spanmetrics.plans.models import ranking_metrics


def _scores():
    rng = random.Random(3)
    rows = []
    for i in range(300):
        label = 1 if rng.random() < 0.2 else 0
        # Coarse scores give many ties across labels on purpose.
        score = round(min(max(rng.gauss(0.6 if label else 0.4, 0.2), 0.0), 1.0), 1)
        rows.append((i, 1, score, label))
    return rows


def _brute(rows, threshold=0.5, top_share=0.1):
    pos = [s for _, _, s, y in rows if y == 1]
    neg = [s for _, _, s, y in rows if y == 0]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    ap = 0.0
    for s in sorted(set(pos), reverse=True):
        at = [y for _, _, t, y in rows if t >= s]
        ap += sum(1 for _, _, t, y in rows if t == s and y == 1) / len(pos) * sum(at) / len(at)
    ordered = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    top = ordered[: math.ceil(top_share * len(rows))]
    capture = sum(y for *_, y in top) / len(pos)
    tp = sum(1 for *_, s, y in rows if s >= threshold and y == 1)
    return auc, ap, capture, tp


def test_ranking_metrics_equal_brute_force(spark):
    rows = _scores()
    df = spark.createDataFrame(rows, "restaurant_id int, month int, score double, label int").repartition(4)
    got = ranking_metrics(df).first()
    auc, ap, capture, tp = _brute(rows)
    assert math.isclose(got["auc"], auc, rel_tol=1e-12)
    assert math.isclose(got["average_precision"], ap, rel_tol=1e-12)
    assert math.isclose(got["capture"], capture, rel_tol=1e-12)
    assert got["tp"] == tp


def test_ranking_metrics_without_positives_are_null(spark):
    df = spark.createDataFrame([(1, 1, 0.3, 0), (2, 1, 0.7, 0)], "restaurant_id int, month int, score double, label int")
    got = ranking_metrics(df).first()
    assert got["auc"] is None and got["average_precision"] is None
