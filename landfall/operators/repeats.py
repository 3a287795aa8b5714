"""Separating rows whose key repeats from rows whose key is unique.

Checking a narrow key first (a few columns, or a 64-bit hash of a wide row)
lets a job send only the rare repeated rows through an expensive wide
grouping. The result stays exact: the narrow key only chooses candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate keys broadcast to filter rows; beyond this many a shuffle join is used.
CANDIDATE_BROADCAST_KEYS = 1_000_000


def split_by_repeated_key(df: DataFrame, key: list) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, rows whose key occurs at least twice).

    Only the narrow key is shuffled to count; the repeated keys are then
    broadcast to split the rows, after checking how many there are, or
    joined by a shuffle when there are more than CANDIDATE_BROADCAST_KEYS.
    """
    keyed = df.select("*", *[(F.col(k) if isinstance(k, str) else k).alias(f"_k{i}") for i, k in enumerate(key)])
    names = [f"_k{i}" for i in range(len(key))]
    repeated = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(*names)
    if repeated.count() <= CANDIDATE_BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    once = keyed.join(repeated, names, "left_anti").drop(*names)
    more = keyed.join(repeated, names, "left_semi").drop(*names)
    return once, more


def rows_with_repeated_key(df: DataFrame, key: list) -> DataFrame:
    """Rows of ``df`` whose key (columns or expressions) occurs at least twice."""
    return split_by_repeated_key(df, key)[1]
