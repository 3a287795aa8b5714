"""Removal of every byte string of a given length that occurs more than once in a corpus.

The corpus is parsed into phrases by a rolling hash: of the positions in a
stretch of half the length, the one with the smallest hash triggers a phrase.
Every string that can be removed holds such a trigger, and equal strings hold
it at the same place, so they can only start in phrases that the dictionary
counts twice. Two sorted orders then decide the rest. The first ranks the
dictionary and the parse: each phrase's own text, and its text with all that
follows it within reach. Phrases whose whole context recurs are done. The
second ranks the strings that start in the other phrases of which the text
recurs, beside one copy of each recurring context. Highly repetitive text so costs little more
than one copy of it.

The orders sort 64-bit fingerprints, not the strings themselves: equal strings
become neighbours all the same, in ranges that tasks sort independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.texts import Hasher, Texts, scramble, text_slices
from landfall.workspace import new_run_dir, read_table

LENGTH = 200
#: Text handled at once by a task, and text per range of the sorted orders.
BLOCK_BYTES = 2 << 20
RANGE_BYTES = 8 << 20
_GRAM = 8
_REPEATED, _FIRST = 1, 2


def _pack_blocks(documents: DataFrame) -> DataFrame:
    """Documents as blocks of compressed text: block, doc_ids, bounds, n_bytes, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b, texts in text_slices(batch.column("text"), limit=BLOCK_BYTES):
                packed = pa.compress(texts.data.tobytes(), "zstd", asbytes=True)
                ids = batch.column("doc_id").slice(a, b - a).cast(pa.int64())
                row = [[block], [ids.to_pylist()], [texts.bounds.tolist()], [len(texts.data)], [packed]]
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
                names = ["block", "doc_ids", "bounds", "n_bytes", "text"]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], names=names)
                block += 1

    return documents.select("doc_id", "text").mapInArrow(
        run, "block long, doc_ids array<long>, bounds array<long>, n_bytes long, text binary"
    )


def _unpack(row: dict) -> Texts:
    data = pa.decompress(row["text"], row["n_bytes"], "zstd", asbytes=True) if row["n_bytes"] else b""
    return Texts(np.frombuffer(data, np.uint8), np.array(row["bounds"], dtype=np.int64))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, so that one block's text is unpacked at once."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


class Phrases:
    """Where strings of ``length`` bytes can start, in runs that share a trigger.

    Run k starts at ``starts[first[k]]`` and ends before ``starts[first[k + 1]]``.
    """

    def __init__(self, texts: Texts, length: int):
        n = len(texts.data)
        room = np.maximum(np.diff(texts.bounds) - length + 1, 0)
        self.starts = np.repeat(texts.bounds[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room) + np.arange(room.sum())
        self.hasher = Hasher(texts.data)
        self.keys = self.first = np.zeros(0, np.int64)
        if not len(self.starts):
            return
        half = length // 2
        gram = min(_GRAM, length - half)
        at = np.arange(n - gram + 1)
        ranked = (self.hasher(at, at + gram) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
        triggers = (_sliding_minimum(ranked, half + 1)[self.starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # a run ends with its trigger or its text
        new = np.ones(len(self.starts), dtype=bool)
        new[1:] = (triggers[1:] != triggers[:-1]) | (self.starts[1:] != self.starts[:-1] + 1)
        self.first = np.flatnonzero(new)
        last = np.append(self.first[1:], len(self.starts)) - 1
        own = self.hasher(triggers[self.first], triggers[self.first] + length - half)
        context = self.hasher(self.starts[self.first], self.starts[last] + length)
        self.keys = np.concatenate([own, scramble(context + np.uint64(1))])

    def spread(self, per_run: np.ndarray) -> np.ndarray:
        """A value of each run, for each of its starts."""
        return np.repeat(per_run, np.diff(np.append(self.first, len(self.starts))))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width`` - 1 after it, as far as there are any."""
    size = -(-(len(values) + width) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[: len(values)], behind[width - 1 : width - 1 + len(values)])


def _rank(flags: bytes | None, keys: np.ndarray) -> np.ndarray:
    """The flags that ``_recurring`` found, for each key."""
    if not len(keys):
        return np.zeros(0, np.uint8)
    return np.frombuffer(flags, np.uint8)[np.unique(keys, return_inverse=True)[1]]


def _open_starts(phrases: Phrases, flags: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all starts: those known to recur, those to be ranked, and those left to be decided."""
    own, context = np.split(_rank(flags, phrases.keys), 2)
    again = (context & _REPEATED) > 0
    undecided = ~again & ((own & _REPEATED) > 0)
    ranked = undecided | (again & ((context & _FIRST) > 0))
    return phrases.spread(again), phrases.spread(ranked), phrases.spread(undecided)


def _by_range(block: int, keys: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """A block's distinct keys, cut into ranges; ``twice`` marks those that it holds more than once."""
    distinct, counts = np.unique(keys, return_counts=True)
    place = ((distinct >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    edges = np.searchsorted(place, np.arange(ranges + 1))
    used = np.flatnonzero(np.diff(edges))
    twice = (counts > 1).astype(np.uint8)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(used, pa.int32()),
            pa.array(np.full(len(used), block), pa.int64()),
            pa.array([distinct[edges[i] : edges[i + 1]].tobytes() for i in used], pa.binary()),
            pa.array([twice[edges[i] : edges[i + 1]].tobytes() for i in used], pa.binary()),
        ],
        names=["range", "block", "keys", "twice"],
    )


def _recurring(keys: DataFrame, name: str) -> DataFrame:
    """For each block, a byte per distinct key in ascending order: does it recur, and is this its first block?"""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        values = np.concatenate(parts)
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        new = np.ones(len(ranked), dtype=bool)
        new[1:] = ranked[1:] != ranked[:-1]
        alone = new & np.append(new[1:], True)
        flags = np.empty(len(ranked), np.uint8)
        flags[order] = np.where(alone, 0, _REPEATED) | np.where(new, _FIRST, 0)
        flags |= np.frombuffer(b"".join(table["twice"].to_pylist()), np.uint8)
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        found = pa.array([f.tobytes() for f in np.split(flags, cuts)], pa.binary())
        return pa.table([table["block"], table["range"], found], names=["block", "range", "flags"])

    found = keys.groupBy("range").applyInArrow(run, "block long, range int, flags binary")
    parts = F.array_sort(F.collect_list(F.struct("range", "flags")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["flags"]))
    return found.groupBy("block").agg(joined.alias(name))


def cut_repeated(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each row of ``documents`` (doc_id, text): doc_id, n_bytes, the removed ``spans`` and the ``kept`` bytes.

    Removes every byte covered by a string of ``length`` bytes that also starts
    elsewhere in the corpus, the same text included. Texts are UTF-8 bytes, so
    ``kept`` may cut a character; a NULL text is empty. Strings never cross
    texts. Repeated rows and ids are separate texts. ``length`` is at least 2.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "passages")
    _pack_blocks(documents).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    ranges = 16 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // RANGE_BYTES
    keyed = "range int, block long, keys binary, twice binary"

    def phrase_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield from _by_range(row["block"], Phrases(_unpack(row), length).keys, ranges)

    def string_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            phrases = Phrases(_unpack(row), length)
            starts = phrases.starts[_open_starts(phrases, row["phrases"])[1]]
            yield from _by_range(row["block"], phrases.hasher(starts, starts + length), ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts = _unpack(row)
            phrases = Phrases(texts, length)
            again, ranked, undecided = _open_starts(phrases, row["phrases"])
            starts = phrases.starts[ranked]
            found = _rank(row["strings"], phrases.hasher(starts, starts + length)) & _REPEATED
            again[np.flatnonzero(ranked)[found > 0]] = True
            yield _kept_texts(row["doc_ids"], texts, phrases.starts[again], length)

    blocks.select("block", "bounds", "n_bytes", "text").mapInArrow(phrase_keys, keyed).write.parquet(f"{folder}/phrases")
    _recurring(spark.read.parquet(f"{folder}/phrases"), "phrases").write.parquet(f"{folder}/ranked")
    ranked = spark.read.parquet(f"{folder}/ranked")
    strings = _recurring(blocks.join(ranked, "block", "left").mapInArrow(string_keys, keyed), "strings")
    return blocks.join(ranked.join(strings, "block", "left"), "block", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )


def _kept_texts(doc_ids: list, texts: Texts, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Spans covered by strings at the ascending ``starts``, and what they leave of each text."""
    new = np.ones(len(starts), dtype=bool)
    owner = np.searchsorted(texts.bounds, starts, "right")
    new[1:] = (starts[1:] > starts[:-1] + length) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    begin, end = starts[first], starts[np.append(first[1:], len(starts)) - 1] + length if len(starts) else starts
    per_text = np.searchsorted(begin, texts.bounds)
    data, spans, kept = texts.data.tobytes(), [], []
    for i, (a, b) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True)):
        own = list(zip(begin[per_text[i] : per_text[i + 1]].tolist(), end[per_text[i] : per_text[i + 1]].tolist(), strict=True))
        spans.append([{"start": s - a, "end": e - a} for s, e in own])
        cuts = [a, *(x for span in own for x in span), b]
        kept.append(b"".join(data[s:e] for s, e in zip(cuts[::2], cuts[1::2], strict=True)))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    columns = [pa.array(doc_ids, pa.int64()), pa.array(np.diff(texts.bounds)), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])


def repeated_passages_job(spark, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of 200 bytes, and a digest of what remains."""
    cut = cut_repeated(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
