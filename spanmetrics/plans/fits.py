"""Regressions on the feature panel, fitted exactly from sums over its rows.

One pass over the rows gives the products of all features, month by month. Any span of months
then has its own least-squares fit and its own R squared, without reading the rows again. The
logistic models of all months advance together: each pass serves one Newton step of every
model, which differ only in how far their history reaches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmetrics.functions.dates import date_lit
from spanmetrics.operators.sums import array_sum, matrix
from spanmetrics.sources.sinks import read_stored, store_table

#: Directions in which the training rows vary less than this take no part in a fit.
SMALLEST = 1e-10
NEWTON_STEPS, CLOSE = 30, 1e-7


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("null"))


@dataclass(frozen=True)
class Term:
    """A feature: a number less ``mean``, over ``scale``; or with ``level`` whether a category has it."""

    column: str
    level: str | None = None
    mean: float = 0.0
    scale: float = 1.0

    @property
    def value(self) -> Column:
        if self.level is not None:
            return (_text(self.column) == self.level).cast("double")
        return (F.coalesce(F.col(self.column).cast("double"), F.lit(0.0)) - self.mean) / self.scale


def find_terms(rows: DataFrame, numeric: Sequence[str], categories: Sequence[str]) -> list[Term]:
    """Terms of all columns over ``rows``: scaled numbers, and every level of the categories."""
    number = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric}
    found = rows.agg(
        *(F.avg(x).alias(f"mean_{c}") for c, x in number.items()),
        *(F.stddev_pop(x).alias(f"scale_{c}") for c, x in number.items()),
        *(F.sort_array(F.collect_set(_text(c))).alias(f"levels_{c}") for c in categories),  # a few codes each
    ).first()
    scaled = [Term(c, None, found[f"mean_{c}"] or 0.0, found[f"scale_{c}"] or 1.0) for c in numeric]
    return scaled + [Term(c, level) for c in categories for level in found[f"levels_{c}"]]


def _months(rows: DataFrame) -> list[date]:
    return [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]


def _with_features(rows: DataFrame, terms: Sequence[Term], months: Sequence[date], *others: Column) -> DataFrame:
    """``x`` (1 and all terms), ``label`` and ``place``, the position of the row's month in ``months``."""
    place = F.array_position(F.array(*map(date_lit, months)), F.col("month")) - 1
    x = F.array(F.lit(1.0), *(t.value for t in terms))
    return rows.select(x.alias("x"), F.col("label").cast("double").alias("label"), place.cast("int").alias("place"), *others)


def products_by_month(rows: DataFrame, terms: Sequence[Term], months: Sequence[date]) -> np.ndarray:
    """For each month the summed products of 1, all terms and, last, the label."""
    shape = (len(months), len(terms) + 2, len(terms) + 2)

    def work(batch: pa.RecordBatch) -> np.ndarray:
        x, place, out = np.column_stack([matrix(batch, "x"), batch["label"].to_numpy()]), batch["place"].to_numpy(), np.zeros(shape)
        for k in np.unique(place):
            own = x[place == k]
            out[k] = own.T @ own
        return out

    return array_sum(_with_features(rows, terms, months), work, shape)


def takes_part(history: np.ndarray, terms: Sequence[Term]) -> np.ndarray:
    """Which of 1 and the terms take part in a fit on ``history``: all but each category's first level seen there."""
    out, known = np.ones(len(terms) + 1, bool), set()
    for i, term in enumerate(terms, start=1):
        if term.level is not None:
            out[i] = history[0, i] > 0 and term.column in known
            if history[0, i] > 0:
                known.add(term.column)
    return out


# ------------------------------------------------------------------ least squares


def solve(products: np.ndarray, terms: Sequence[Term]) -> np.ndarray:
    """Least-squares coefficients of 1 and the terms, from the products of the training rows.

    The first level of every category, and levels that the training rows lack, get 0.
    """
    free = takes_part(products, terms)
    out = np.zeros(len(free))
    out[free] = np.linalg.lstsq(products[:-1, :-1][np.ix_(free, free)], products[:-1, -1][free], rcond=SMALLEST)[0]
    return out


def r_squared(coefficients: np.ndarray, products: np.ndarray) -> float | None:
    """R squared over the rows behind ``products``; None without rows or if all labels are equal."""
    errors = np.append(coefficients, -1.0)
    count, total, squares = products[0, 0], products[0, -1], products[-1, -1]
    spread = squares - total**2 / count if count else 0.0
    return float(1 - errors @ products @ errors / spread) if spread > SMALLEST * squares else None


@dataclass(frozen=True)
class LinearModel:
    """A fitted regression with everything that scoring needs, category levels included."""

    intercept: float
    terms: tuple[Term, ...]
    coefficients: tuple[float, ...]

    @property
    def prediction(self) -> Column:
        """The prediction for a row that has the columns of all terms."""
        weighted = F.transform(F.arrays_zip(F.array(*(t.value for t in self.terms)), F.array(*map(F.lit, self.coefficients))), lambda x: x["0"] * x["1"])
        return F.aggregate(weighted, F.lit(self.intercept), lambda total, x: total + x)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model under ``path`` as a table with one row a term; ``load_model`` reads the last one."""
        rows = [(i, t.column, t.level, t.mean, t.scale, c) for i, (t, c) in enumerate(zip(self.terms, self.coefficients))]
        table = spark.createDataFrame([*rows, (-1, "intercept", None, 0.0, 1.0, self.intercept)], "place int, column string, level string, mean double, scale double, coefficient double")
        store_table(table.coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    first, *rows = read_stored(spark, path).orderBy("place").collect()  # one row a term
    return LinearModel(first["coefficient"], tuple(Term(r["column"], r["level"], r["mean"], r["scale"]) for r in rows), tuple(r["coefficient"] for r in rows))


def fit_linear(rows: DataFrame, numeric: Sequence[str], categories: Sequence[str]) -> LinearModel:
    """The exact least-squares model of ``label`` over all ``rows``."""
    terms = find_terms(rows, numeric, categories)
    found = solve(products_by_month(rows, terms, _months(rows)).sum(axis=0), terms).tolist()
    return LinearModel(found[0], tuple(terms), tuple(found[1:]))


def expanding_r_squared(rows: DataFrame, numeric: Sequence[str], categories: Sequence[str], folds: int) -> list[tuple[int, date, int, float | None]]:
    """Fold, month, rows and R squared of the last ``folds`` months, each fitted on all earlier ones."""
    months = _months(rows)
    terms = find_terms(rows, numeric, categories)
    products = products_by_month(rows, terms, months)
    tested = [k for k in range(len(months))[-folds:] if k > 0]
    return [
        (fold, months[k], int(products[k, 0, 0]), r_squared(solve(products[:k].sum(axis=0), terms), products[k]))
        for fold, k in enumerate(tested, start=1)
    ]


# ------------------------------------------------------------------ logistic models on growing history


def _own_scale(history: np.ndarray, terms: Sequence[Term]) -> np.ndarray:
    """Matrix from 1 and the common terms to those of a model that knows only ``history``.

    Numbers get the history's mean and deviation, and categories the levels that take part.
    """
    count = history[0, 0]
    out = np.diag(takes_part(history, terms).astype(float))
    for i, term in enumerate(terms, start=1):
        if term.level is None:
            mean = history[0, i] / count
            deviation = np.sqrt(max(history[i, i] / count - mean**2, 0) * count / max(count - 1, 1))
            out[i, i], out[i, 0] = (1 / deviation, -mean / deviation) if deviation > SMALLEST else (0, 0)
    return out


def backtest_scores(rows: DataFrame, numeric: Sequence[str], categories: Sequence[str], penalty: float) -> tuple[list[tuple], DataFrame]:
    """Scores of every month by a logistic model that was fitted on all earlier months.

    ``rows`` are stored rows with ``label`` 0 or 1. The classes weigh the same in each model, and
    ``penalty`` times half the squared coefficients of its scaled terms is added to its loss.
    Returns month, rows and churns before it, and rows and churns in it, for each month with
    both labels before it; and the scored rows of these months.
    """
    months = _months(rows)
    terms = find_terms(rows, numeric, categories)
    products = products_by_month(rows, terms, months)
    counts = [(int(p[0, 0]), round(p[0, -1])) for p in products]
    before = [tuple(map(sum, zip((0, 0), *counts[:k]))) for k in range(len(months))]
    tested = [k for k, (n, churns) in enumerate(before) if 0 < churns < n]
    width = len(terms) + 1
    scales = np.array([_own_scale(products[:k].sum(axis=0), terms) for k in tested]).reshape(-1, width, width)
    weights = {k: (before[k][0] / (2 * (before[k][0] - before[k][1])), before[k][0] / (2 * before[k][1])) for k in tested}
    featured = _with_features(rows, terms, months, F.col("restaurant_id"), F.col("month"))

    def step(coefficients: np.ndarray) -> np.ndarray:
        """For each model the loss, its gradient and its second derivatives, side by side."""

        def work(batch: pa.RecordBatch) -> np.ndarray:
            place = batch["place"].to_numpy()
            order = np.argsort(place, kind="stable")
            x, label, ends = matrix(batch, "x")[order], batch["label"].to_numpy()[order], np.searchsorted(place[order], tested)
            out = np.zeros((len(tested), width + 1, width))
            for i, (k, end) in enumerate(zip(tested, ends)):
                own, y = x[:end], label[:end]
                weight = np.where(y == 1, weights[k][1], weights[k][0])
                linear = own @ coefficients[i]
                chance = 1 / (1 + np.exp(-np.clip(linear, -500, 500)))
                out[i, 0] = own.T @ (weight * (chance - y))
                out[i, 1:] = (own * (weight * chance * (1 - chance))[:, None]).T @ own
            return out

        return array_sum(featured, work, (len(tested), width + 1, width))

    own = np.zeros((len(tested), width))  # coefficients of each model's own terms
    common = lambda: np.einsum("mij,mi->mj", scales, own)
    ridge = np.diag([0.0] + [penalty] * (width - 1))
    for _ in range(NEWTON_STEPS if tested else 0):
        found = step(common())
        moves = np.zeros_like(own)
        for i, scale in enumerate(scales):
            slope = scale @ found[i, 0] + ridge @ own[i]
            moves[i] = -np.linalg.lstsq(scale @ found[i, 1:] @ scale.T + ridge, slope, rcond=None)[0]
        # A long first step could overshoot; a bounded one still gets there.
        own += moves / np.maximum(1, np.abs(moves).max(axis=1, keepdims=True) / 2)
        if np.abs(moves).max() < CLOSE:
            break

    final = dict(zip(tested, common().tolist()))

    def score(batches):
        for batch in batches:
            linear = (matrix(batch, "x") * np.array([final[k] for k in batch["place"].to_pylist()]).reshape(batch.num_rows, -1)).sum(axis=1)
            chance = pa.array(1 / (1 + np.exp(-np.clip(linear, -500, 500))))
            yield pa.RecordBatch.from_arrays([batch["restaurant_id"], batch["month"], batch["label"].cast(pa.int32()), chance], names=["restaurant_id", "month", "label", "score"])

    scored = featured.where(F.col("place").isin(tested)).mapInArrow(score, "restaurant_id long, month date, label int, score double")
    return [(months[k], *before[k], *counts[k]) for k in tested], scored
