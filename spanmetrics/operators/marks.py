"""Tell apart, without a shuffle, the rows of a large table that may share a key with a smaller one.

Each key sets one bit in a table of at most ``WORDS`` numbers, which every task gets however many
keys there are. A row whose bit is not set has none of the keys. A row whose bit is set may have
one: the caller compares these few exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20
WORD, MARKED = "_word", "_marked"


def _word(key: str) -> Column:
    return F.xxhash64(key).bitwiseAND(WORDS - 1).alias(WORD)


def _bit(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 58).cast("int")


def key_marks(rows: DataFrame, key: str) -> DataFrame:
    """The bits that the keys of ``rows`` set."""
    return rows.groupBy(_word(key)).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(key))).alias("_bits"))


def with_marks(rows: DataFrame, key: str, marks: DataFrame) -> DataFrame:
    """``rows`` with a column ``MARKED``: false where no row behind ``marks`` has the row's key."""
    found = rows.withColumn(WORD, _word(key)).join(F.broadcast(marks), WORD, "left")
    return found.select(*rows.columns, F.coalesce(F.getbit("_bits", _bit(key)) == 1, F.lit(False)).alias(MARKED))
