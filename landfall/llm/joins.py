"""Joins with a side that may or may not be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of at most so many short rows are broadcast; longer ones are joined by a shuffle.
BROADCAST_ROWS = 50_000


def if_small(df: DataFrame) -> DataFrame:
    """``df`` of short rows, to be broadcast if it has at most BROADCAST_ROWS of them."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
