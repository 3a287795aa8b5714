"""Exact Jaccard self-join over word shingles, and the groups its links form.

Shingles have one global order: rare ones first, frequent ones last, by hash
within each class. Two similar sets share a shingle near the start of both, so
only such prefixes are indexed. A rare shingle is indexed by itself. Where a
prefix reaches frequent ones, it is extended and neighbouring frequent shingles
are indexed in pairs: few enough shingles differ that two common ones must
stand next to each other in both sets. Low thresholds don't ensure that, so
there frequent shingles are indexed by themselves, too.

Large sets are cut into ranges of the hash space, each indexed by itself: in
one of them at least, no more than its share of the differing shingles falls.
Candidates must pass a bound on how many shingles differ, from bit maps of these
parts, and are then verified exactly. At first each set only meets one random
neighbour at each key. The groups that these links form then meet through one
random member each. Only what stays apart meets at all keys it shares, so a
large group of near copies needs few of its pairs.

Frequency comes from a table of hashed counters over all shingles. It only
decides the order, so collisions cost time, never links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.graph import connected_components
from landfall.llm.texts import Texts, map_texts, scramble, shingles, text_slices
from landfall.operators.keyfilter import may_have_key_of
from landfall.workspace import new_run_dir, read_table

SHINGLE = 5
PERCENT = 80
#: Hashed frequency counters, and how far above their mean a counter marks its shingles as frequent.
COUNTERS = 1 << 20
_CHUNK = 1 << 14
#: From this percentage on, so few shingles differ that similar sets share a pair of neighbours.
PAIRS_FROM = 75
FREQUENT = 2.0
#: So many keys of a part tell whether it has met another one before; most pairs then meet once, not at each key.
_FIRST_KEYS = 4
_LANES = 8
_LANE_NAMES = [f"lane{i}" for i in range(_LANES)]


def shingle_hashes(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, repeats included, and the bounds of each text's.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    starts, ends, bounds = texts.words()
    words = texts.hasher()(starts, ends)
    hashes, first = shingles(words, bounds, length)
    owner = np.searchsorted(bounds, first, "right") - 1
    counts = np.diff(bounds)
    for i in np.flatnonzero((counts > 0) & (counts < length)):
        own = words[bounds[i] : bounds[i + 1]]
        whole = shingles(own, np.array([0, len(own)]), len(own))[0] + np.uint64(len(own))
        hashes, owner = np.append(hashes, whole), np.append(owner, i)
    order = np.argsort(owner, kind="stable")
    # one bit is left free to mark frequent shingles
    return hashes[order] >> np.uint64(1), np.searchsorted(owner[order], np.arange(len(texts) + 1))


def set_id(tokens: np.ndarray) -> int:
    """A 64-bit id of a set of distinct tokens, whatever their order."""
    mixed = scramble(tokens).sum(dtype=np.uint64, keepdims=True)
    return int(scramble(mixed ^ np.uint64(len(tokens))).view(np.int64)[0])


def parity_map(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Bits that tell where in the hash space an odd number of tokens falls.

    Two maps differ in at most as many bits as their sets differ in tokens.
    """
    return np.packbits(np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little")


def index_keys(rare: np.ndarray, frequent: np.ndarray, differing: int, pairs: bool = True) -> np.ndarray:
    """Keys of a set, one of which it shares with any other that differs by 1 to ``differing`` tokens.

    ``rare`` and ``frequent`` are its tokens, ascending. With ``pairs``, they must
    be more than twice ``differing``.
    """
    if not differing:
        return rare[:0]
    if len(rare) > differing:
        return rare[: differing + 1]
    if not pairs:
        return np.concatenate([rare, frequent[: differing - len(rare) + 1]])
    # if no rare token is shared, each one is a difference; with more common tokens than gaps, two are neighbours
    frequent = frequent[: 2 * (differing - len(rare)) + 2]
    return np.concatenate([rare, scramble(frequent[:-1] * np.uint64(31) + frequent[1:])])


def set_parts(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """The ranges of a set: how many there are, which one it is, its tokens and its index keys.

    Sets of 512 tokens or more are cut, so that a range holds 256 to 512 of
    them. A set is also cut as the smaller sets similar to it are.
    """
    n = len(tokens)
    differing = (100 - percent) * n // percent
    cut = []
    least, most = (max(0, size.bit_length() - 9) for size in (-(-percent * n // 100), n))
    for level in range(least, most + 1):
        edges = np.arange(1, 1 << level, dtype=np.uint64) << np.uint64(63 - level)
        bounds = [0, *np.searchsorted(tokens, edges).tolist(), n]
        for j, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own, often = tokens[a:b], frequent[a:b]
            keys = index_keys(own[~often], own[often], differing >> level, percent >= PAIRS_FROM)
            cut.append((1 << level, j, own, scramble(keys + np.uint64(((1 << level) + j) * 977))))
    return cut


def _frequent_counters(documents: DataFrame, length: int) -> np.ndarray:
    """Which hashed counters hold far more shingles than the mean."""

    def run(batches):
        counts = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for _, _, texts in text_slices(batch.column("text"), lower=True):
                hashes, _ = shingle_hashes(texts, length)
                np.add.at(counts, (hashes % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
        chunks = [c.tobytes() for c in np.minimum(counts, 65535).astype("<u2").reshape(-1, _CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks))), pa.array(chunks, pa.binary())], names=["chunk", "counts"])

    def add(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, chunk = np.zeros(_CHUNK, dtype="<i8"), None
        for batch in chunks:
            chunk = batch.column("chunk")[:1]
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_py(), "<u2")
        yield pa.RecordBatch.from_arrays([chunk, pa.array([total.tobytes()], pa.binary())], names=["chunk", "counts"])

    kinds = "chunk long, counts binary"
    counted = documents.select("text").mapInArrow(run, kinds).groupBy("chunk").applyInArrow(add, kinds).collect()
    counts = np.zeros((COUNTERS // _CHUNK, _CHUNK), dtype=np.int64)
    for row in counted:
        counts[row["chunk"]] = np.frombuffer(row["counts"], "<i8")
    return counts.ravel() > FREQUENT * counts.mean() + 10


def shingle_sets(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """The shingle set of each row, as one row for each of its parts.

    Every part has the row's doc_id, n_shingles and set_id, which equal sets
    share, its part_id, the number of parts that it is one of, its parity map as
    integers, and its index keys. ``whole`` marks a row's first part. Of equal
    sets in one task, the first one alone has keys.
    """
    frequent = _frequent_counters(documents, length)
    seen: set[int] = set()  # each task has its own
    names = ["doc_id", "n_shingles", "set_id", "whole", "part_id", "parts", *_LANE_NAMES, "keys"]
    kinds = ["long", "long", "long", "boolean", "long", "long", *["long"] * _LANES, "array<long>"]

    def make(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        hashes, bounds = shingle_hashes(texts, length)
        owner, sizes, ids, whole, parts, uses, lanes_of, keys = ([] for _ in range(8))
        for i in range(len(texts)):
            tokens = np.unique(hashes[bounds[i] : bounds[i + 1]])
            own_id = set_id(tokens)
            for count, j, own, own_keys in set_parts(tokens, frequent[tokens % np.uint64(COUNTERS)], percent):
                owner.append(i)
                sizes.append(len(tokens))
                ids.append(own_id)
                whole.append(owner[-2:-1] != [i])
                parts.append((own_id ^ (count + j) * 0x5851F42D4C957F2D) & (1 << 63) - 1)
                uses.append(count)
                lanes_of.append(parity_map(own, 64 * _LANES))
                keys.append(own_keys.view(np.int64)[: 0 if own_id in seen else None])
            seen.add(own_id)
        packed = np.stack(lanes_of).view(np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        columns = [batch.column("doc_id").cast(pa.int64()).take(pa.array(owner)), pa.array(sizes, pa.int64())]
        columns += [pa.array(ids, pa.int64()), pa.array(whole), pa.array(parts, pa.int64()), pa.array(uses, pa.int64())]
        columns += [pa.array(np.ascontiguousarray(packed[:, i])) for i in range(_LANES)]
        columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))))
        return pa.RecordBatch.from_arrays(columns, names=names)

    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))
    return map_texts(documents.select("doc_id", "text"), "text", make, schema, lower=True)


def _token_sets(documents: DataFrame, length: int) -> DataFrame:
    """Each row's set_id and its distinct shingle hashes."""

    def make(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        hashes, bounds = shingle_hashes(texts, length)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        tokens = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), tokens], names=["set_id", "tokens"])

    return map_texts(documents.select("text"), "text", make, "set_id long, tokens array<long>", lower=True)


def _index(parts: DataFrame) -> DataFrame:
    """Parts by the keys that other parts share: key, part_id, and a ``neighbour`` at that key, chosen at random.

    The last part of a key has no neighbour. Rows stream through a sort by key,
    so a frequent key is never held in memory.
    """
    entries = parts.select(F.explode("keys").alias("key"), "part_id")
    at_key = Window.partitionBy("key").orderBy(F.xxhash64("key", "part_id"), "part_id")
    # equal sets of several tasks stand side by side: the last one stays
    placed = entries.select("key", "part_id", F.lead("part_id").over(at_key).alias("neighbour"), F.first("part_id").over(at_key).alias("_first"))
    return placed.where((F.coalesce("neighbour", "_first") != F.col("part_id"))).drop("_first")


def _strangers(placed: DataFrame) -> DataFrame:
    """Pairs of parts that share a key, from groups that don't know each other: part_id, neighbour.

    ``placed`` has key, part_id and component. At each key the components stand
    in a random order, and each meets the next through a random part.
    """
    at_key = Window.partitionBy("key").orderBy(F.xxhash64("key", "component"), "component", F.xxhash64("key", "part_id"))
    before = placed.withColumns({"neighbour": F.lag("part_id").over(at_key), "_before": F.lag("component").over(at_key)})
    return before.where("_before <> component").select("part_id", "neighbour").distinct()


def _folded(placed: DataFrame) -> DataFrame:
    """``placed`` (key, part_id, component) with one key for all those at which the same parts stand.

    The new key is a hash of these parts. Should two sets of parts have the same
    one, their parts meet as well, so no pair is lost.
    """
    members = F.bit_xor(F.xxhash64("part_id")).over(Window.partitionBy("key"))
    return placed.select(members.alias("key"), "part_id", "component").distinct()


def _first_keys(placed: DataFrame) -> DataFrame:
    """The few smallest keys of each part: part_id, first_keys."""
    return placed.groupBy("part_id").agg(F.slice(F.sort_array(F.collect_set("key")), 1, _FIRST_KEYS).alias("first_keys"))


def _not_met_before():
    """False where two parts, of which one has prefixed columns, surely share a smaller key than this one."""
    return F.coalesce(F.array_min(F.array_intersect("first_keys", "_first_keys")), F.col("key")) >= F.col("key")


def _may_be_similar(percent: int):
    """Whether the sizes and lanes of two parts, of which one has prefixed columns, allow for similar sets."""
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"_{c}"))) for c in _LANE_NAMES), F.lit(0))
    fewer, more = F.least("n_shingles", "_n_shingles"), F.greatest("n_shingles", "_n_shingles")
    return (100 * fewer >= percent * more) & ((100 + percent) * differing * F.col("parts") <= (100 - percent) * (fewer + more))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("set_id", "_set_id").alias("a"), F.greatest("set_id", "_set_id").alias("b")).where("a < b").distinct()


def _verified(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that are similar by their shingles themselves."""
    return (
        pairs.join(tokens.select(F.col("set_id").alias("a"), "tokens"), "a")
        .join(tokens.select(F.col("set_id").alias("b"), F.col("tokens").alias("_tokens")), "b")
        .withColumn("_common", F.size(F.array_intersect("tokens", "_tokens")))
        .where(100 * F.col("_common") >= percent * (F.size("tokens") + F.size("_tokens") - F.col("_common")))
        .select("a", "b")
    )


def similar_groups(documents: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Each row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents link when the Jaccard similarity of their sets of
    ``length``-word shingles is at least ``percent``; ASCII case is ignored.
    component_id is the smallest doc_id that links reach. Texts without words,
    NULL included, link with nothing. Repeated rows are copies of each other. A
    row without doc_id can link others.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "similar")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    row = F.coalesce("doc_id", F.lit(0))
    every = stored(shingle_sets(documents, length, percent), "sets")
    sets = every.where("whole").select("doc_id", "n_shingles", "set_id")
    chosen = sets.groupBy("set_id").agg(F.min(row).alias("_row"))
    facts = every.select("part_id", "set_id", "n_shingles", "parts", *_LANE_NAMES).dropDuplicates(["part_id"])
    facts = stored(facts, "facts")
    others = facts.withColumnsRenamed({c: f"_{c}" for c in facts.columns})
    index = stored(_index(every), "index")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{name}-pairs")
        members = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        rows = stored(chosen.join(members, "set_id", "left_semi").select("_row").distinct(), f"{name}-rows")
        # few other texts pass the filter, so the join moves little more than it must
        texts = documents.select("text", row.alias("_row"))
        texts = texts.where(may_have_key_of(rows, ["_row"])).join(rows, "_row", "left_semi")
        tokens = stored(_token_sets(texts, length), f"{name}-tokens").groupBy("set_id").agg(F.first("tokens").alias("tokens"))
        return stored(_verified(pairs, tokens, percent), f"{name}-links")

    def similar(meetings: DataFrame, name: str) -> DataFrame:
        met = meetings.join(facts, "part_id").join(others, F.col("neighbour") == F.col("_part_id"))
        return verified(_pairs(met.where(_may_be_similar(percent))), name)

    def grouped(components: DataFrame) -> DataFrame:
        """The index with the component of each part, at keys that several components share."""
        of_part = facts.select("part_id", F.col("set_id").alias("node")).join(components, "node", "left")
        placed = index.select("key", "part_id").join(of_part.select("part_id", F.coalesce("component", "node").alias("component")), "part_id")
        at_key = Window.partitionBy("key")
        ends = {"_least": F.min("component").over(at_key), "_most": F.max("component").over(at_key)}
        return placed.withColumns(ends).where("_least < _most").select("key", "part_id", "component")

    def joined(components: DataFrame, links: DataFrame) -> DataFrame:
        """The components that more ``links`` leave. Each known one takes part with one link per member."""
        known = components.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        return connected_components(known.unionByName(links))

    links = similar(index.where("neighbour <> part_id").select("part_id", "neighbour").distinct(), "neighbours")
    components = connected_components(links)
    components = joined(components, similar(_strangers(grouped(components)), "strangers"))

    apart = stored(_folded(grouped(components)), "apart")
    left = apart.join(facts.join(_first_keys(apart), "part_id"), "part_id")
    right = left.withColumnsRenamed({c: f"_{c}" for c in left.columns})
    across = (F.col("key") == F.col("_key")) & (F.col("component") < F.col("_component"))
    rest = verified(_pairs(left.join(right, across & _may_be_similar(percent) & _not_met_before())), "rest")
    if not rest.isEmpty():
        components = joined(components, rest)

    placed = sets.withColumnRenamed("set_id", "node").join(components, "node", "left")
    placed = placed.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("_smallest"))
    return placed.join(smallest, "component").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("_smallest")).alias("component_id"),
    )


def similar_documents_job(spark, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % of their four-word shingles or more."""
    return similar_groups(read_table(spark, tables_dir, "documents"), length=4, percent=85)


def one_of_each_group(documents: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row of each group of similar ``documents`` (doc_id, text), columns as they are.

    The row with the smallest doc_id stays. Where an id repeats or is NULL, rows
    are told apart by their texts, so a text without a similar one is never
    lost. Rows without words stay.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "groups")
    key = F.xxhash64(documents["doc_id"], documents["text"])
    keyed = documents.select(key.alias("doc_id"), "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"))
    groups = similar_groups(keyed, length, percent).where("n_shingles > 0").groupBy("doc_id").agg(
        F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("copies")
    )
    groups.join(keyed.select("doc_id", "id").distinct(), "doc_id").write.parquet(folder)
    groups = spark.read.parquet(folder)
    first = groups.groupBy("component_id").agg(F.min(F.struct("id", "doc_id")).alias("kept")).select("kept.doc_id")
    gone = groups.join(first, "doc_id", "left_anti").select("doc_id")
    # rows equal in id and text share a key: they leave together, and one of them comes back
    repeated = groups.where("copies > 1").select("doc_id")
    gone, back = gone.unionByName(repeated).distinct(), repeated.join(first, "doc_id", "left_semi")
    alone = documents.join(gone, key == gone["doc_id"], "left_anti")
    one = documents.join(back, key == back["doc_id"], "left_semi")
    one = one.groupBy(key.alias("_key")).agg(F.first(F.struct(*documents.columns)).alias("_one")).select("_one.*")
    return alone.unionByName(one)
