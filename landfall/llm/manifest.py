"""Merkle manifest of a documents table: one root digest, and a proof for every document.

Each document is a leaf. Within a group (its language) leaves are ordered and
every eight neighbours become a parent, until one node is left; the groups'
last nodes form a tree of their own, whose last node is the root. A parent is
made by a pivot: conditional aggregates spread its children over one column per
slot. Their concatenation is what the parent hashes, and leaving out one slot
gives that child's siblings, which are its proof.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.workspace import new_run_dir, read_table, shared_dir

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ROW_BITS = 33
_SLOTS = [f"_slot{i}" for i in range(FANOUT)]


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in bytes and its text, so no two rows look alike."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (``_group``, ``_leaf`` and ``order``) with ``_at``, their place in their group from 0, and ``_size``, its row count.

    Rows are sorted by range over all tasks. A row's place is its distance from
    its group's first row in the task, plus the group's rows in earlier tasks.
    """
    shared_dir(leaves.sparkSession)  # checkpoints need the shared folder
    rows = leaves.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order).checkpoint(eager=True)
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_row", _ROW_BITS))
    # one row per group and task that holds some of it
    runs = rows.groupBy("_group", "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("_group")
    earlier = F.sum("_n").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select(
        "_group", "_task", F.sum("_n").over(group).alias("_size"), (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift")
    )
    placed = rows.join(starts, ["_group", "_task"])
    return placed.select("_group", (F.col("_row") + F.col("_shift")).alias("_at"), "_size", "_leaf")


def _pivoted(nodes: DataFrame, content: Column) -> DataFrame:
    """Parents of ``nodes`` that aren't the last of their group: one column per slot, holding a child's ``content``."""
    slot = F.col("_at") % FANOUT
    spread = [F.max(F.when(slot == i, content)).alias(name) for i, name in enumerate(_SLOTS)]
    parents = nodes.where("_size > 1").groupBy("_group", F.expr(f"_at div {FANOUT}").alias("_at"))
    return parents.agg(F.expr(f"(max(_size) + {FANOUT - 1}) div {FANOUT}").alias("_size"), *spread)


def _joined(digests: list[Column]) -> Column:
    """The digests one after the other; slots without a child add nothing."""
    return F.concat_ws("", *digests)


def _leaf_digest(slot: str) -> Column:
    return F.col(slot)["digest"]


def _children(parents: DataFrame, child_digest: Callable[[str], Column]) -> DataFrame:
    """The children of pivoted ``parents``: ``_child``, its place, and the steps from it to the root.

    A step holds the digests of the siblings before and after a node. The
    parent's own ``_steps`` follow the child's; ``_top`` is handed down.
    """
    digests = [child_digest(name) for name in _SLOTS]
    slots = [
        F.struct(
            (F.col("_at") * FANOUT + i).alias("_at"),
            F.col(name).alias("_child"),
            F.struct(_joined(digests[:i]).alias("before"), _joined(digests[i + 1 :]).alias("after")).alias("step"),
        )
        for i, name in enumerate(_SLOTS)
    ]
    each = parents.select("_group", "_top", "_steps", F.explode(F.array(*slots)).alias("slot")).where("slot._child IS NOT NULL")
    return each.select("_group", "slot._at", "slot._child", "_top", F.concat(F.array("slot.step"), "_steps").alias("_steps"))


def _tree(leaves: DataFrame, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """The last node of each group (``_group``, ``_digest``), and the pivoted parents of every level.

    ``leaves`` are numbered and have a struct ``_leaf`` with a ``digest``, which
    the lowest level of parents keeps whole.
    """
    spark = leaves.sparkSession
    tallest = leaves.agg(F.max("_size")).first()[0] or 0
    tops = leaves.where("_size = 1").select("_group", F.col("_leaf.digest").alias("_digest"))
    nodes, content, levels = leaves, F.col("_leaf"), []
    while tallest > 1:
        of = F.col if levels else _leaf_digest
        parents = _pivoted(nodes, content).withColumn("_digest", digest(_joined([of(name) for name in _SLOTS])))
        parents.write.parquet(f"{folder}/{len(levels)}")
        nodes = spark.read.parquet(f"{folder}/{len(levels)}")
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("_size = 1").select("_group", "_digest"))
        content, tallest = F.col("_digest"), -(-tallest // FANOUT)
    return tops, levels


def _proved(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every ``_leaf`` with its group's ``_top`` and the ``_steps`` that lead to the root.

    ``tops`` has them for the last node of each group (``_group``).
    """
    children = None
    for level in range(len(levels) - 1, -1, -1):
        parents = levels[level].where("_size = 1").join(tops, "_group")
        if children is not None:
            found = children.select("_group", "_at", "_top", "_steps")
            parents = parents.unionByName(levels[level].where("_size > 1").join(found, ["_group", "_at"]))
        children = _children(parents, _leaf_digest if level == 0 else F.col)
    single = leaves.where("_size = 1").join(tops, "_group").select("_leaf", "_top", "_steps")
    return single if children is None else single.unionByName(children.select(F.col("_child").alias("_leaf"), "_top", "_steps"))


def merkle_proofs(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """A Merkle tree over ``rows`` and the proof of each.

    ``rows`` has a struct column ``_leaf`` whose field ``digest`` is hashed; the
    struct must be sortable. Returns ``_leaf`` with ``subroot``, ``root`` and
    ``steps``: from the leaf to the root, the digests of the siblings before
    and after each node. Rows with a NULL ``group`` form a group, the first one.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "manifest")
    # as a struct, a NULL group equals itself in joins
    leaves = _numbered(rows.select(F.struct(group).alias("_group"), "_leaf", *order), order)
    subroots, levels = _tree(leaves, f"{folder}/groups")
    subroots.write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")

    top = F.struct(F.col("_digest").alias("digest"), F.col("_group").alias("group")).alias("_leaf")
    tops = _numbered(subroots.select(F.struct(F.lit(0)).alias("_group"), top, F.col("_group").alias("_order")), ["_order"])
    roots, top_levels = _tree(tops, f"{folder}/top")
    none = F.array().cast("array<struct<before:string,after:string>>")
    ends = _proved(tops, top_levels, roots.select("_group", F.col("_digest").alias("_top"), none.alias("_steps")))
    ends = ends.select("_leaf.group", F.struct(F.col("_leaf.digest").alias("subroot"), F.col("_top").alias("root")).alias("_top"), "_steps")
    proved = _proved(leaves, levels, ends.withColumnRenamed("group", "_group"))
    return proved.select("_leaf", "_top.subroot", "_top.root", F.col("_steps").alias("steps"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def document_manifest(documents: DataFrame, current: Column | None = None) -> DataFrame:
    """Merkle proofs of ``documents`` (doc_id, source, lang, n_chars, text), checked against their ``current`` texts.

    Returns per row: doc_id, leaf, subroot (of its language), root,
    proof_sha256 (all sibling digests, hashed), folded_root (the root that
    follows from the current text and the proof) and verified. Leaves of a
    language are ordered by doc_id; rows that repeat one, by digest. NULL fields
    are hashed as such, and an empty table gives no rows. Other columns are not
    part of the manifest.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "leaves")
    others = [F.col(c) for c in FIELDS[:-1]]
    leaf, now = (leaf_digest([*others, text]) for text in (F.col("text"), F.col("text") if current is None else current))
    documents.select("lang", "doc_id", F.struct(leaf.alias("digest"), "doc_id", now.alias("current")).alias("_leaf")).write.parquet(folder)
    leaves = spark.read.parquet(folder).withColumn("_digest", F.col("_leaf.digest"))
    proofs = merkle_proofs(leaves, "lang", ["doc_id", "_digest"])
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return proofs.select(
        "_leaf.doc_id",
        F.col("_leaf.digest").alias("leaf"),
        "subroot",
        "root",
        digest(siblings).alias("proof_sha256"),
        folded(F.col("_leaf.current"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def tampered_manifest_job(spark, tables_dir: str) -> DataFrame:
    """The manifest of all documents, verified after every third document lost its capital letters."""
    struck = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    current = F.when(struck, F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    return document_manifest(read_table(spark, tables_dir, "documents"), current)
