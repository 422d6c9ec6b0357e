"""Distributed ordering helpers: global positions without a single-partition window.

A ``row_number()`` over a window with no partition moves every row into one task.
``with_global_position`` instead range-partitions the rows on the sort keys,
sorts each partition, numbers rows inside their partition and adds the row count
of all earlier partitions. The only data reaching one task is one row per
partition (the partition sizes), whose count is bounded by the partition count.

The numbered partitions are checkpointed before their sizes are counted: range
bounds come from sampling, so two separate executions of the exchange may cut
the data differently, and sizes must describe exactly the partitions numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import cut_lineage

_PART, _LOCAL, _OFFSET = "__part", "__local", "__offset"


def with_global_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` should be a total order (end with a unique key) for a reproducible
    numbering; ties otherwise get distinct but arbitrary positions.
    """
    # Without an explicit count, adaptive execution sizes the range partitions from
    # the data (a ranking of a few thousand keys does not become thousands of tiny
    # partitions); the checkpoint below fixes whatever cut it makes.
    ranged = (
        (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # Within a sorted partition the generated id counts up from (partition << 33).
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33))
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def with_total_before(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come earlier in ``order``.

    Meant for tables already counted down to one row per key. As above, one row per
    partition carries the totals from range to range.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn(_PART, F.spark_partition_id()))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(_PART).agg(F.sum(value).alias("__sum"))
    offsets = sums.select(_PART, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias(_OFFSET))
    inside = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop(_PART, _OFFSET)
    )


def top_rows(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    Planned as a take-ordered (per-partition top-k, then a merge of at most
    ``k`` rows per partition), so the final numbering touches at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
