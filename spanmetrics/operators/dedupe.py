"""Resolve re-sent rows: keep one row per key by an explicit, total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COL = "_row_rank"


def rank_within_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = RANK_COL
) -> DataFrame:
    """Add ``rank_col``: 1 for the row to keep per key, 2.. for the rows it replaces.

    One hash shuffle on the key; keys of re-sent rows are near-unique, so no
    task receives a hot key. The order must be total (end with tie-breakers)
    so the kept row does not depend on file or task order.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows with rank 1 only, without the rank column."""
    return rank_within_key(df, keys, order).where(F.col(RANK_COL) == 1).drop(RANK_COL)


def greatest_first(columns: Sequence[str]) -> list[Column]:
    """Descending order over the columns, NULL lowest (so NULLs sort last)."""
    return [F.col(c).desc_nulls_last() for c in columns]
