"""Sharding by longest processing time: the largest groups first, each to the least-loaded shard.

Rows of a group stay together. The schedule runs through a heap, largest item
first. Only groups above a fixed share of the whole input are items of their
own; smaller groups travel in parcels by their hash. That bounds the schedule
to a few hundred items per shard whatever the input, and shards still end
within about one parcel of each other, unless one group exceeds a shard's share.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.running import with_running_total
from landfall.workspace import read_table, shared_dir

#: A group heavier than 1 / (shards * PARCELS) of the input is scheduled by itself.
PARCELS = 256
ROW_BYTES = 16


def schedule(items: list[tuple[int, int]], shards: int) -> list[int]:
    """The shard of each (size, key) item: by falling size, to the least-loaded shard."""
    heap = [(0, s) for s in range(shards)]
    placed = [0] * len(items)
    for i in sorted(range(len(items)), key=lambda i: (-items[i][0], items[i][1])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + items[i][0], shard))
        placed[i] = shard
    return placed


def assign_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """``rows`` with an int ``shard``, 0 to ``shards`` - 1, near equal in their sums of ``size``.

    ``group`` holds a 64-bit hash; rows of equal hash share a shard, NULL
    being a group too. Sizes must not be NULL. Repeated rows count each time. An existing
    ``shard`` column is replaced; others stay, whatever their names. ``rows`` is read twice before its result is.
    """
    sized = rows.drop("shard").select(F.struct("*").alias("row"), F.coalesce(F.col(group), F.lit(0)).alias("group"), F.col(size).alias("size"))
    return _scheduled(sized, shards).select("row.*", "shard")


def _scheduled(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (row, group, size) with their ``shard``."""
    parcels = shards * PARCELS
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") * parcels > total
    items = (
        groups.select(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(parcels))).alias("key"), "size")
        .groupBy("alone", "key")
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    placed = schedule([(r["size"], r["key"]) for r in items], shards)
    plan = rows.sparkSession.createDataFrame(
        [(r["alone"], r["key"], s) for r, s in zip(items, placed, strict=True)], "alone boolean, key long, to long"
    )
    # at most 2 * parcels rows, whatever the input
    own = F.broadcast(plan.where("alone").select(F.col("key").alias("group"), F.col("to").alias("own")))
    shared = F.broadcast(plan.where("not alone").select(F.col("key").alias("parcel"), F.col("to").alias("shared")))
    return (
        rows.withColumn("parcel", F.pmod("group", F.lit(parcels)))
        .join(own, "group", "left")
        .join(shared, "parcel", "left")
        .select("row", F.coalesce("own", "shared").cast("int").alias("shard"))
    )


def text_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``documents`` with a ``shard`` of near equal bytes; equal texts share one, a NULL text being empty.

    An existing ``shard`` column is replaced; others stay, whatever their names.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text) + F.lit(ROW_BYTES).cast("long")
    sized = documents.drop("shard").select(F.struct("*").alias("row"), F.xxhash64(text).alias("group"), size.alias("size"))
    return _scheduled(sized, shards).select("row.*", "shard")


def sharded_documents_job(spark, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard of near equal bytes, and its slot there, counted from 0 without gaps."""
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = (
        read_table(spark, tables_dir, "documents")
        .select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_BYTES).cast("long")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
        .checkpoint()
    )
    placed = assign_shards(rows, "text_hash", "size", shards)
    order = [F.col("doc_id"), F.col("text_hash")]
    return with_running_total(placed, "shard", order, F.lit(1), "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
