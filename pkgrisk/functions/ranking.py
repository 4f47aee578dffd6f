"""Ranks, percentiles and positions without sending a whole group to one task.

A window ``partitionBy(group).orderBy(value)`` puts every row of a group in
one task, and a group here can be a whole repository snapshot. Instead the
rows are first collapsed into a histogram of distinct values (with map-side
partial aggregation), the histogram is range-partitioned on
``(group, value)`` so that each task holds one contiguous slice of the order,
and the count of rows before each slice is added from a small per-slice
summary. Each window then spans one slice only, never a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_slice"
_IDX = "_slice_row"


def _order_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def cumulative_counts(
    hist: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    weight_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``before`` and ``through`` running sums of ``weight_col``.

    ``hist`` must hold one row per distinct ``(group, order)`` combination.
    ``before`` is the sum of ``weight_col`` over the rows of the same group
    that come strictly earlier in ``order``; ``through`` adds the row's own
    weight. Order expressions may carry ``asc``/``desc`` and null placement.

    The histogram is written to the shared work folder after range
    partitioning, so the slice of each row is fixed data and a retried task
    sees the same slices.
    """
    spark = hist.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _order_exprs(order)
    ranged = (
        hist.repartitionByRange(max(1, slices), *[F.col(g) for g in group_cols], *order_cols)
        .sortWithinPartitions(*[F.col(g) for g in group_cols], *order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id())
    )
    from ..tables import materialize

    ranged = materialize(ranged, "ranked-slices")

    per_slice = ranged.groupBy(_PID, *group_cols).agg(F.sum(weight_col).alias("_slice_weight"))
    offsets = per_slice.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_slice_weight").over(
                Window.partitionBy(*group_cols)
                .orderBy(_PID)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_slice_weight")

    within = Window.partitionBy(_PID, *group_cols).orderBy(_IDX)
    local_before = F.coalesce(
        F.sum(weight_col).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    out = (
        ranged.withColumn("_local_before", local_before)
        .join(offsets, [_PID, *group_cols], "inner")
        .withColumn("before", (F.col("_offset") + F.col("_local_before")).cast("bigint"))
        .withColumn("through", (F.col("before") + F.col(weight_col)).cast("bigint"))
        .drop(_PID, _IDX, "_offset", "_local_before")
    )
    return out


def positions(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    slices: int | None = None,
) -> DataFrame:
    """1-based position of each row within its group, in ``order``.

    ``order`` must be a total order within a group (no two rows equal).
    """
    weighted = rows.withColumn("_one", F.lit(1).cast("bigint"))
    out = cumulative_counts(weighted, group_cols, order, "_one", slices)
    return out.withColumnRenamed("through", name).drop("before", "_one")
