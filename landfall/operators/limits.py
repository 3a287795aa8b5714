"""The response table's column contract: column order and character limits.

Lengths are counted in Unicode code points. A load renders values as text
first, so only the rendered value is measured.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import render_text
from landfall.survey import RESPONSE_COLUMN_LIMITS, RESPONSE_TABLE, RESPONSE_TABLE_COLUMNS


@dataclass(frozen=True)
class TableContract:
    """Target columns in order, with the character limit of each bounded one."""

    columns: list[str]
    limits: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_limits_table(cls, column_limits: DataFrame, table: str = RESPONSE_TABLE) -> "TableContract":
        """Read a contract from a column-limits table.

        The limits table declares a few dozen columns, so it is read to the
        driver once to build literal expressions; ordinal 0 is the serial key.
        """
        rows = (
            column_limits.where((F.col("table_name") == table) & (F.col("ordinal") > 0))
            .select("column_name", "ordinal", "max_length")
            .distinct()
            .orderBy("ordinal")
            .collect()
        )
        columns = [r["column_name"] for r in rows]
        limits = {r["column_name"]: int(r["max_length"]) for r in rows if r["max_length"] is not None}
        return cls(columns, limits)

    @classmethod
    def responses(cls) -> "TableContract":
        """The response table as declared by its DDL."""
        return cls(list(RESPONSE_TABLE_COLUMNS), dict(RESPONSE_COLUMN_LIMITS))

    @property
    def limited(self) -> list[str]:
        return [c for c in self.columns if c in self.limits]


def is_too_long(error: Exception) -> bool:
    """Whether a job failed because a value broke its column's limit."""
    return re.search(r"\[USER_RAISED_EXCEPTION\] value too long for \w+ \(limit \d+\): ", str(error)) is not None


def rendered_lengths(contract: TableContract) -> Column:
    """Array of (column_name, rendered, length, max_length) for the limited columns."""
    return F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            render_text(c).alias("rendered"),
            F.char_length(render_text(c)).alias("length"),
            F.lit(contract.limits[c]).alias("max_length"),
        )
        for c in contract.limited
    ])


def length_violations(df: DataFrame, contract: TableContract, keep: list[str]) -> DataFrame:
    """One row per rendered value longer than its column's limit."""
    checks = F.filter(rendered_lengths(contract), lambda s: s["length"] > s["max_length"])
    return df.select(*keep, F.explode(checks).alias("v")).select(
        *keep,
        F.col("v.column_name").alias("column_name"),
        F.col("v.length").cast("int").alias("length"),
        F.col("v.max_length").cast("int").alias("max_length"),
    )


def checked_render(contract: TableContract) -> list[Column]:
    """The contract's columns rendered as text, each bounded one guarded by its limit.

    Evaluating a row with an over-long rendered value raises inside the task,
    which fails the whole job before anything it writes is committed.
    """
    out = []
    for c in contract.columns:
        text = render_text(c)
        if c in contract.limits:
            n = contract.limits[c]
            text = F.when(
                F.char_length(text) > F.lit(n),
                F.raise_error(F.concat(F.lit(f"value too long for {c} (limit {n}): "), text)),
            ).otherwise(text)
        out.append(text.alias(c))
    return out


def enforce_lengths(df: DataFrame, contract: TableContract) -> DataFrame:
    """Apply VARCHAR(n) rules to unrendered text.

    A value longer than its limit only because of trailing spaces (U+0020) is
    cut to the limit; a value still too long without them fails the job.
    Other values, NULLs and unbounded columns pass unchanged.
    """
    out = []
    for c in contract.columns:
        if c in contract.limits:
            n = contract.limits[c]
            col = F.col(c)
            out.append(
                F.when(
                    F.char_length(F.rtrim(col)) > F.lit(n),
                    F.raise_error(F.concat(F.lit(f"value too long for {c} (limit {n}): "), col)),
                )
                .when(F.char_length(col) > F.lit(n), F.substring(col, 1, n))
                .otherwise(col)
                .cast("string")
                .alias(c)
            )
        else:
            out.append(F.col(c))
    return df.where(_within_limits(contract)).select(*out)


def _within_limits(contract: TableContract) -> Column:
    """Always true, or an error for an over-long value: a filter runs even when no column is read."""
    kept = F.lit(True)
    for c, n in contract.limits.items():
        message = F.concat(F.lit(f"value too long for {c} (limit {n}): "), F.col(c))
        kept &= F.when(F.char_length(F.rtrim(F.col(c))) > F.lit(n), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return kept
