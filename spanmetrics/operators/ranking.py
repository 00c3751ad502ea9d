"""Exact global positions and prefix sums without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one
task; a window partitioned by a hot group (a market holding a third of all
accounts, an experiment arm holding half of them) does nearly the same. The
operator here keeps the work spread out:

1. range-partition on (group, order) and sort within partitions, so each
   partition holds a contiguous, sorted slice of the total order;
2. tag rows with ``monotonically_increasing_id`` (partition index in the
   upper bits) and write a reliable checkpoint, so every later read sees
   exactly the same slices;
3. per partition, a vectorised pass computes positions and running sums
   local to the slice (Arrow batches, no shuffle);
4. a tiny table of per-(slice, group) totals, one row per slice and group,
   turns local values into global ones through an equi-join.

The only data that meets in one place is that totals table, whose size is
bounded by the number of range partitions times the groups they contain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanmetrics.session import require_checkpoint_location

_PART = "_slice"
_LOCAL = "_local_position"


def _local_pass(group_cols: Sequence[str], sum_cols: Sequence[str], local_col: str):
    """Positions and exclusive running sums within each group of a sorted slice.

    Rows arrive sorted by (group, order), so groups are contiguous runs; the
    last run of a batch may continue into the next batch, which the carried
    values account for. The returned function refers only to numpy and
    pandas, so executors need nothing else to run it.
    """
    group_cols = list(group_cols)
    sum_cols = list(sum_cols)

    def run(batches):
        import numpy as np
        import pandas as pd

        def row_key(pdf, i):
            return tuple(None if pd.isna(v) else v for v in (pdf[c].iloc[i] for c in group_cols))

        last_key = None
        carry_pos = 0
        carry_sum = {c: 0 for c in sum_cols}
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            starts = np.zeros(n, dtype=bool)
            for c in group_cols:
                col = pdf[c]
                prev = col.shift()
                same = (col == prev) | (col.isna() & prev.isna())
                starts |= ~same.to_numpy(dtype=bool)
            starts[0] = True
            run_id = np.cumsum(starts) - 1
            run_first = np.flatnonzero(starts)
            position = np.arange(n, dtype=np.int64) - run_first[run_id]
            continues = last_key is not None and row_key(pdf, 0) == last_key
            if continues:
                position[run_id == 0] += carry_pos
            pdf[local_col] = position
            for c in sum_cols:
                values = pdf[c].fillna(0).to_numpy()
                total = np.cumsum(values)
                before_run = np.concatenate([[0], total])[run_first][run_id]
                exclusive = total - values - before_run
                if continues:
                    exclusive = exclusive + np.where(run_id == 0, carry_sum[c], 0)
                pdf[f"_local_{c}"] = exclusive
                carry_sum[c] = exclusive[-1] + values[-1]
            carry_pos = int(position[-1]) + 1
            last_key = row_key(pdf, n - 1)
            yield pdf

    return run


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    position_col: str = "position",
    size_col: str = "group_size",
    prefix: str = "before_",
) -> DataFrame:
    """Add the exact 0-based position of each row within its group in ``order``.

    ``order`` must be a total order within the group (end it with a unique
    tie-breaker). Also adds ``size_col`` (rows in the group) and, for each
    numeric column ``c`` of ``sum_cols``, ``before_c``: the sum of ``c`` over
    the rows of the group that come earlier (NULL counts as 0), and
    ``total_c``: its sum over the whole group.
    """
    spark = df.sparkSession
    require_checkpoint_location(spark)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    sliced = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col("_row_tag"), 33).cast("int"))
        .drop("_row_tag")
        .checkpoint(eager=True)
    )
    out_schema = T.StructType(
        list(sliced.schema.fields)
        + [T.StructField(_LOCAL, T.LongType())]
        + [
            T.StructField(f"_local_{c}", sliced.schema[c].dataType)
            for c in sum_cols
        ]
    )
    local = sliced.mapInPandas(_local_pass(group_cols, sum_cols, _LOCAL), out_schema)
    totals = sliced.groupBy(_PART, *group_cols).agg(
        F.count(F.lit(1)).alias("_slice_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_slice_{c}") for c in sum_cols],
    )
    earlier = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        _PART,
        *group_cols,
        F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_offset_rows"),
        F.sum("_slice_rows").over(whole).alias(size_col),
        *[F.sum(f"_slice_{c}").over(whole).alias(f"total_{c}") for c in sum_cols],
        *[
            F.coalesce(F.sum(f"_slice_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}")
            for c in sum_cols
        ],
    )
    renamed = offsets.select(
        *[F.col(c).alias(f"_key_{c}") for c in [_PART, *group_cols]],
        *[c for c in offsets.columns if c not in (_PART, *group_cols)],
    )
    condition = None
    for c in [_PART, *group_cols]:
        same = local[c].eqNullSafe(renamed[f"_key_{c}"])
        condition = same if condition is None else condition & same
    joined = local.join(renamed, condition, "inner").drop(
        *[f"_key_{c}" for c in [_PART, *group_cols]]
    )
    result = joined.withColumn(position_col, F.col("_offset_rows") + F.col(_LOCAL))
    for c in sum_cols:
        result = result.withColumn(f"{prefix}{c}", F.col(f"_offset_{c}") + F.col(f"_local_{c}"))
    drop = [_PART, _LOCAL, "_offset_rows"] + [f"_offset_{c}" for c in sum_cols] + [f"_local_{c}" for c in sum_cols]
    return result.drop(*drop)


def ntile_of_position(position: Column, size: Column, buckets: int) -> Column:
    """NTILE bucket (1-based) from a 0-based position in a group of ``size`` rows.

    The first ``size mod buckets`` buckets get one extra row, as SQL NTILE does.
    """
    q = F.floor(size / buckets)
    r = size - q * buckets
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(position - big, q)) + 1
    ).cast("int")
