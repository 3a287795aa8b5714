"""Comparing consecutive snapshots.

Snapshot names carry a yyyyMMddHHmmss stamp, so name order is time order.
Rows are compared by fingerprints of 128 bits, so that a comparison shuffles a
few numbers for each wide row. Which snapshots hold a row is kept as bits of a few
long columns: the OR of the bits is a fixed-width aggregate that every task applies
to its own rows first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.keyfilter import LARGE, may_have_key_of
from landfall.workspace import shared_dir

#: Columns that ``fingerprint`` makes.
FINGERPRINT = ["_hash0", "_hash1"]


def fingerprint(columns: list[str]) -> list[Column]:
    """Two longs that are equal for rows with equal ``columns``, NULLs being equal, and differ for others."""
    # a hash skips NULLs, so it also takes where they are
    values = [*columns, *[F.isnull(c) for c in columns]]
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(FINGERPRINT)]


def snapshot_pairs(df: DataFrame, column: str = "snapshot") -> DataFrame:
    """(snapshot, previous) for every snapshot after the first.

    The window runs over the distinct snapshot names only, one row per export.
    """
    names = df.select(column).distinct()
    prev = F.lag(column).over(Window.orderBy(column))
    return names.select(F.col(column).alias("snapshot"), prev.alias("previous")).where(
        F.col("previous").isNotNull()
    )


# Snapshots per long of a presence mask.
WORD_BITS = 62


def snapshot_index(df: DataFrame) -> list[str]:
    """Snapshot names in order, read to the driver: one short name per export."""
    names = df.where(F.col("snapshot").isNotNull()).select("snapshot").distinct()
    return [r[0] for r in names.orderBy("snapshot").collect()]


def mask_columns(names: list[str]) -> list[str]:
    """The long columns that hold a presence mask, with a clear bit after the last snapshot."""
    return [f"m{w}" for w in range(len(names) // WORD_BITS + 1)]


def presence_masks(df: DataFrame, names: list[str], by: list[str]) -> DataFrame:
    """(*by, m0, m1, ..., first, last): bit i of the mask is set when the group occurs in ``names[i]``.

    ``first`` and ``last`` are the least and greatest such i. Any number of snapshots fits: each WORD_BITS
    of them add a column.
    """
    index = df.sparkSession.createDataFrame(list(enumerate(names)), "i int, snapshot string")
    bit = f"shiftleft(1L, i % {WORD_BITS})"
    words = [
        F.bit_or(F.expr(f"CASE WHEN i div {WORD_BITS} = {w} THEN {bit} ELSE 0L END")).alias(m)
        for w, m in enumerate(mask_columns(names))
    ]
    return df.join(F.broadcast(index), "snapshot").groupBy(*by).agg(*words, F.min("i").alias("first"), F.max("i").alias("last"))


def with_bits(condition: str, mask: str = "m") -> str:
    """SQL for ``condition``, in which ``bit(k)`` means bit k of the array of longs ``mask``."""
    word = rf"get({mask}, CAST((\1) div {WORD_BITS} AS INT))"
    return re.sub(r"bit\(([^()]*)\)", rf"((shiftright({word}, (\1) % {WORD_BITS}) & 1) = 1)", condition)


def per_snapshot_bits(masks: DataFrame, names: list[str], flags: dict[str, str], start: int = 0) -> DataFrame:
    """Count, per snapshot index i >= ``start``, the masks for which each flag holds.

    ``flags`` maps an output column to a SQL condition over ``first``, ``i`` and
    ``bit(k)``. Each mask explodes to the indices where some flag holds, at most
    one row per snapshot.
    """
    any_flag = " OR ".join(f"({with_bits(c)})" for c in flags.values())
    last = len(names) - 1
    exploded = masks.select("first", F.array(*mask_columns(names)).alias("m")).select(
        "first", "m", F.explode(F.expr(f"filter(sequence({start}, {max(last, start)}), i -> {any_flag})")).alias("i")
    )
    counts = exploded.groupBy("i").agg(*[F.count_if(F.expr(with_bits(c))).alias(name) for name, c in flags.items()])
    index = masks.sparkSession.createDataFrame(
        [(i, n) for i, n in enumerate(names) if i >= start], "i int, snapshot string"
    )
    return index.join(counts, "i", "left").select(
        "snapshot", *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in flags]
    )


def state_changes(df: DataFrame, key: str, compared: list[str], first_change: str = "changed") -> DataFrame:
    """Keys whose set of distinct compared tuples differs from the previous snapshot.

    Returns (snapshot, key, change) with change 'added', 'removed' or ``first_change``.

    A tuple's presence changes between snapshots j-1 and j where those bits of
    its mask differ. Per key, the OR of these change bits and of the presence
    bits tells added, removed or changed.
    """
    names = snapshot_index(df)
    index = df.sparkSession.createDataFrame(list(enumerate(names)), "i int, snapshot string")
    words = mask_columns(names)
    moved = []
    for w, m in enumerate(words):
        # Bit j is set where the tuple is in snapshot j but not j-1, or the reverse (j >= 1).
        compared_bits = sum(1 << b for b in range(WORD_BITS) if 1 <= w * WORD_BITS + b < len(names))
        carry = f"(shiftright(m{w - 1}, {WORD_BITS - 1}) & 1)" if w else "0L"
        moved.append(F.expr(f"({m} ^ (shiftleft({m}, 1) | {carry})) & {compared_bits}L"))
    tuples = df.select("snapshot", key, *fingerprint(compared))
    per_key = presence_masks(tuples, names, [key, *FINGERPRINT]).groupBy(key).agg(
        *[F.bit_or(m).alias(m) for m in words], *[F.bit_or(c).alias(f"c{w}") for w, c in enumerate(moved)]
    )
    masks = per_key.select(key, F.array(*words).alias("m"), F.array(*[f"c{w}" for w in range(len(words))]).alias("c"))
    steps = F.expr(with_bits(f"filter(sequence(1, {max(len(names) - 1, 1)}), j -> bit(j))", "c"))
    rows = masks.where(F.exists("c", lambda c: c != 0)).select(key, "m", F.explode(steps).alias("i"))
    now, before = F.expr(with_bits("bit(i)")), F.expr(with_bits("bit(i - 1)"))
    change = F.when(~before, F.lit("added")).when(~now, F.lit("removed")).otherwise(F.lit(first_change))
    return rows.join(F.broadcast(index), "i").select("snapshot", key, change.alias("change"))


def validity_periods(df: DataFrame, columns: list[str]) -> DataFrame:
    """(valid_from, valid_to, *columns): each distinct row with every run of snapshots that holds it.

    ``valid_to`` is the first snapshot after the run, NULL for a run that
    reaches the newest one. A row that disappears and returns has several runs.

    The columns are taken from the last snapshot that holds the row. For most
    rows that is the newest, so most older rows are left out while they are
    scanned, by the first column: it is best the one that names what a row is about.
    """
    names = snapshot_index(df)
    newest = F.lit(names[-1] if names else None)
    name = F.array(*map(F.lit, names)).cast("array<string>")
    key = ["snapshot", *FINGERPRINT]
    about = F.col(columns[0]).alias("_about")
    held = presence_masks(df.select("snapshot", about, *fingerprint(columns)), names, ["_about", *FINGERPRINT]).select(
        F.get(name, F.col("last")).alias("snapshot"), "_about", *FINGERPRINT, F.array(*mask_columns(names)).alias("m")
    )
    shared_dir(df.sparkSession)  # checkpoints need the shared folder
    held = held.checkpoint()
    ended = held.where(F.col("snapshot") != newest).select("snapshot", F.col("_about").alias(columns[0]))
    needed = (F.col("snapshot") == newest) | may_have_key_of(ended, ["snapshot", columns[0]], LARGE)
    texts = df.where(needed).select("snapshot", *columns, *fingerprint(columns))
    # dealt before they are compared: a task that scans many wide rows need not hold them
    masks = texts.repartition(*key).distinct().join(held, key).select(*columns, "m")
    every = f"sequence(0, {len(names)})"
    starts = F.expr(with_bits(f"filter({every}, i -> bit(i) AND (i = 0 OR NOT bit(i - 1)))")).alias("a")
    ends = F.expr(with_bits(f"filter({every}, i -> i > 0 AND bit(i - 1) AND NOT bit(i))")).alias("b")
    runs = masks.select(*columns, F.explode(F.arrays_zip(starts, ends)).alias("run"))
    return runs.select(F.get(name, F.col("run.a")).alias("valid_from"), F.get(name, F.col("run.b")).alias("valid_to"), *columns)
