"""Sums of numpy arrays over all rows of a table, for fits that need only such sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """An array column in which all rows have the same length, as a matrix."""
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def array_sum(rows: DataFrame, work: Callable[[pa.RecordBatch], np.ndarray], shape: Sequence[int]) -> np.ndarray:
    """The sum of ``work(batch)``, an array of ``shape``, over all batches of ``rows``.

    Tasks add up their own batches, and Spark adds up the tasks cell by cell, so the driver gets
    one number for each cell however many rows and tasks there are.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += work(batch)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "value"])

    total = np.zeros(int(np.prod(shape)))
    for row in rows.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row["cell"]] = row["value"]
    return total.reshape(shape)
