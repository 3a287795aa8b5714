"""Running totals within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, group: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows before, in the same ``group``.

    ``group`` must not be NULL. Rows follow each other by a hash of ``order``,
    then by ``order`` itself: a fixed shuffled order. They are dealt into about
    sqrt(rows) cells per group. Each cell is summed by its own window, and a
    second window runs over the cells' totals, so both grow with the square
    root of the largest group. ``rows`` is read three times: pass stored rows.
    """
    cells = max(1, math.isqrt(rows.count()))
    dealt = rows.withColumn("_value", value).withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    totals = dealt.groupBy(group, "_cell").agg(F.sum("_value").alias("_total"))
    earlier = F.sum("_total").over(Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(group, "_cell", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(offsets, [group, "_cell"])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_value", "_cell", "_offset", "_inside")
    )
