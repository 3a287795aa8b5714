"""Quotation linking: reply trees of messages, found by what they quote.

Lines that start with ``>`` are quoted, and each further ``>`` is one level
deeper. Paragraphs are normalised and hashed; a quoted paragraph's original is
the earliest message of the mailbox that wrote it itself. Where nobody wrote it
as a paragraph, its lines and sentences are looked up in the same way, so
trimmed quotes find what they were cut from. A message answers the original of
its shallowest quotes. Following the answers up gives each
conversation, whose messages are returned without quotes, in reply order.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.workspace import new_run_dir

_MARKS = r"^(?:[ \t]*>)*"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _at_level(lines: Column, level: Column) -> Column:
    """The text of one level; lines of other levels leave an empty line."""
    own = F.transform(lines, lambda x: F.when(_level(x) == level, F.regexp_replace(x, _MARKS, "")).otherwise(F.lit("")))
    return F.array_join(own, "\n")


def unquoted(text: Column) -> Column:
    """A message's own text: no quoted lines, no blank lines where they stood."""
    own = F.filter(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda x: _level(x) == 0)
    return F.regexp_replace(F.regexp_replace(F.array_join(own, "\n"), r"\n(?:[ \t]*\n){2,}", "\n\n"), r"^\s+|\s+$", "")


def _normal(text: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(text, r"\s+", " ")))


def _passages(messages: DataFrame) -> DataFrame:
    """Every paragraph of every level, as a hash that ignores case, line breaks and spacing.

    Its lines and sentences follow as passages that are not ``whole``, each
    with the hash of the ``paragraph`` it belongs to.
    """
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    rows = messages.select("key", "mailbox", "sent", lines.alias("lines"))
    rows = rows.withColumn("level", F.explode(F.array_distinct(F.transform("lines", _level))))
    paragraphs = F.split(_at_level(F.col("lines"), F.col("level")), r"\n\s*\n")
    pieces = F.concat(F.split("_text", r"\n"), F.split(F.regexp_replace("_text", r"\s+", " "), r"(?<=[.!?]) "))
    pieces = F.array_except(F.array_distinct(F.transform(pieces, _normal)), F.array(F.lit(""), "_normal"))
    return (
        rows.select("key", "mailbox", "sent", "level", F.explode(paragraphs).alias("_text"))
        .withColumn("_normal", _normal(F.col("_text")))
        .where("_normal <> ''")
        .withColumn("_passage", F.explode(F.concat(F.array("_normal"), pieces)))
        .select(
            "key",
            "sent",
            "level",
            (F.col("_passage") == F.col("_normal")).alias("whole"),
            F.xxhash64("mailbox", "_normal").alias("paragraph"),
            F.xxhash64("mailbox", "_passage").alias("passage"),
        )
        .distinct()
    )


def link_quotes(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations from ``messages`` (mailbox, message_id, sent, sender, text).

    Returns mailbox, conversation_id (its first message's id), depth,
    message_id, parent_id, sent, sender and text without quotes. Sorted by
    conversation_id, depth, sent and message_id, every message follows the one
    it answers. A message answers only earlier ones (by sent, NULL first, then
    by a hash); a quote of part of a paragraph counts where its level quotes no
whole one. Quotes of nothing in the mailbox are ignored, and a message
    without known quotes opens a conversation. Rows of one message_id
    and mailbox count as one message, the smallest of them. Other columns are
    dropped. A NULL text is empty.
    """
    spark = messages.sparkSession
    folder = new_run_dir(spark, "quotes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    single = messages.groupBy("mailbox", "message_id").agg(F.min(F.struct("sent", "sender", "text")).alias("_m"))
    single = stored(single.select(F.xxhash64("mailbox", "message_id").alias("key"), "mailbox", "message_id", "_m.*"), "messages")
    passages = stored(_passages(single), "passages")
    me = F.struct("sent", "key")
    originals = passages.where("level = 0").groupBy("passage").agg(F.min(F.when(F.col("whole"), me)).alias("wrote"), F.min(me).alias("held"))
    quoted = passages.where("level > 0").join(originals, "passage").where(F.col("held") < me)
    as_written = F.col("whole") & F.coalesce(F.col("wrote") < me, F.lit(False))
    quoted = (
        quoted.withColumn("exact", as_written)
        .withColumn("original", F.when(F.col("exact"), F.col("wrote")).otherwise(F.col("held")))
        .groupBy("key", "level", "exact", "original")
        .agg(F.countDistinct("paragraph").alias("n_paragraphs"), F.count(F.lit(1)).alias("n"))
    )
    # the shallowest level speaks first, then whole paragraphs, then the message quoted most, then the latest
    rank = F.struct(-F.col("level"), "exact", "n_paragraphs", "n", "original")
    parents = quoted.groupBy("key").agg(F.max(rank).alias("_best"))
    parents = parents.select("key", F.col("_best.original.key").alias("parent"))

    # each round doubles how far up a message has looked; those that have reached the top take no further part
    moving, done, step = stored(parents.select("key", F.col("parent").alias("top"), F.lit(1).alias("depth")), "paths-0"), [], 0
    while not moving.isEmpty():
        seen = reduce(DataFrame.unionByName, done, moving)
        above = seen.select(F.col("key").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_depth"))
        step += 1
        longer = stored(
            moving.join(above, "top", "left").select(
                "key",
                F.coalesce("_top", "top").alias("top"),
                (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
                F.col("_top").isNotNull().alias("moved"),
            ),
            f"paths-{step}",
        )
        done.append(longer.where("not moved").drop("moved"))
        moving = longer.where("moved").drop("moved")
    paths = reduce(DataFrame.unionByName, done, moving)
    ids = single.select(F.col("key").alias("_key"), F.col("message_id").alias("_id"))
    return (
        single.join(parents, "key", "left")
        .join(paths.select("key", "top", "depth"), "key", "left")
        .withColumn("top", F.coalesce("top", "key"))
        .join(ids.withColumnsRenamed({"_key": "top", "_id": "conversation_id"}), "top")
        .join(ids.withColumnsRenamed({"_key": "parent", "_id": "parent_id"}), "parent", "left")
        .select(
            "mailbox",
            "conversation_id",
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "message_id",
            "parent_id",
            "sent",
            "sender",
            unquoted(F.col("text")).alias("text"),
        )
        .repartitionByRange("mailbox", "conversation_id", "depth", "sent", "message_id")
        .sortWithinPartitions("mailbox", "conversation_id", "depth", "sent", "message_id")
    )
