"""Snapshot choice and the developer cohort.

The cohort is the set of responses whose MainBranch names a current or former
developer and whose Gender holds the token Man or Woman, both as
whitespace-bounded, case-sensitive runs; a NULL answer never qualifies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import contains_phrase
from landfall.survey import DEVELOPER_PHRASES, GENDER_TOKENS


def is_developer(phrases: Sequence[str] = DEVELOPER_PHRASES) -> Column:
    """True where MainBranch names a current or former developer; NULL counts as false."""
    return F.coalesce(contains_phrase("MainBranch", phrases), F.lit(False))


def has_gender_token(tokens: Sequence[str] = GENDER_TOKENS) -> Column:
    """True where Gender holds the token Man or Woman; NULL counts as false."""
    return F.coalesce(contains_phrase("Gender", tokens), F.lit(False))


def in_cohort() -> Column:
    """Both cohort rules at once."""
    return is_developer() & has_gender_token()


def keep_matching(df: DataFrame, column: str, phrases: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` holds one of ``phrases`` as a whitespace-bounded run."""
    return df.where(contains_phrase(column, phrases))


def keep_developers(df: DataFrame, phrases: Sequence[str] = DEVELOPER_PHRASES) -> DataFrame:
    """Rows whose MainBranch names a current or former developer."""
    return keep_matching(df, "MainBranch", phrases)


def keep_gender_tokens(df: DataFrame, tokens: Sequence[str] = GENDER_TOKENS) -> DataFrame:
    """Rows whose Gender holds one of the tokens."""
    return keep_matching(df, "Gender", tokens)


def cohort(df: DataFrame) -> DataFrame:
    """Rows of the developer cohort; both filters fuse into one Filter node."""
    return keep_gender_tokens(keep_developers(df))


def newest_snapshot(df: DataFrame, column: str = "snapshot") -> DataFrame:
    """Rows of the greatest snapshot name (names carry a yyyyMMddHHmmss stamp).

    The greatest name is a scalar subquery, so on a table partitioned by
    snapshot it prunes partitions at run time instead of reading them all.
    """
    latest = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == latest)


def second_newest_snapshot(df: DataFrame, column: str = "snapshot") -> DataFrame:
    """Rows of the second greatest snapshot name."""
    latest = df.select(F.max(column)).scalar()
    before = df.where(F.col(column) < latest).select(F.max(column)).scalar()
    return df.where(F.col(column) == before)


def exclude_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` is NULL or exactly one of ``values``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values)))


def newest_population(responses: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct cohort rows of the newest snapshot: exact repeats count once.

    Reports that only count distinct respondents name the ``columns`` they
    need, so that no others are shuffled.

    A plain distinct over one snapshot: splitting rows by a narrow row hash
    first (see ``operators.repeats``) measured slower here, as it reads the
    snapshot three times to save one shuffle of it.
    """
    rows = cohort(newest_snapshot(responses))
    return (rows.select(*columns) if columns else rows).distinct()
