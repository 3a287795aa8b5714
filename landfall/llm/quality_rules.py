"""Quality rules judged by an isolation forest over each document's rule statistics.

Every document gets a row of rule statistics (word counts, symbols, repeated
lines and phrases, letter case, digits). Documents that break a base rule are
rejected outright. The rest go through an isolation forest: random splits
separate an unusual row in few steps, so a short mean path marks an anomaly.
Junk is common and alike, so a plain sample would hide it in its own crowd:
trees grow on good documents with a few bad ones among them, split mostly on
statistics that tell the two apart, and both labels set the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.texts import Texts, map_texts, scramble, shingles
from landfall.workspace import read_table, shared_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TREES = 128
TREE_ROWS = 512
#: Labelled bad documents among a tree's rows: so few that they don't crowd together.
TREE_BAD_ROWS = 4
#: Share of the labelled good documents that the forest may reject.
GOOD_LOSS = 0.002

#: Steps in which features and path lengths are counted over all labelled documents.
FEATURE_STEPS = 4096
LENGTH_STEPS = 10_000

#: Columns of the forest's rows, which rule_statistics makes.
N_FEATURES = 9

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CLASSES = {
    "upper": np.isin(np.arange(256), list(range(65, 91))),
    "digit": np.isin(np.arange(256), list(range(48, 58))),
    "mark": np.isin(np.arange(256), list(b"!?\"'()[]{}:;,.-_/\\=+@^~`")),
    "line": np.arange(256) == 10,
}
_START = (np.arange(256) & 0xC0) != 0x80
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _owner(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def rule_statistics(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The rule counts of each text, and its row of forest features."""
    n = len(texts)
    hasher = texts.hasher()
    starts, ends, bounds = texts.words()
    n_words = np.diff(bounds)
    counts = {
        "n_words": n_words,
        "word_chars": texts.count((_START & ~_SPACE)[texts.data]),
        "n_symbols": texts.count(_SYMBOLS[texts.data]),
    }

    breaks = texts.data == 10
    line_starts = np.unique(np.concatenate([texts.bounds[:-1], np.flatnonzero(breaks) + 1]))
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.append(line_starts[1:], len(texts.data))
    line_ends = line_ends - breaks[line_ends - 1] if len(line_ends) else line_ends
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    owner = np.searchsorted(texts.bounds, line_starts, "right") - 1
    keys = scramble(hasher(line_starts, line_ends) + owner.astype(np.uint64))
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    counts["n_dup_lines"] = np.bincount(owner[again], minlength=n)

    words = hasher(starts, ends)
    runs, first = shingles(words, bounds, 3)
    owner = _owner(bounds)
    runs = scramble(runs + owner[first].astype(np.uint64))
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    found = np.zeros(len(runs), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[first[found] + k] = True
    counts["n_repeat_words"] = np.bincount(owner[covered], minlength=n)

    repeated = np.zeros(len(words), dtype=bool)
    repeated[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    size, some = np.maximum(counts["word_chars"], 1), np.maximum(n_words, 1)
    shares = {k: texts.count(c[texts.data]) / size for k, c in _CLASSES.items()}
    features = np.column_stack(
        [
            counts["word_chars"] / some,
            counts["n_symbols"] / some,
            shares["upper"],
            shares["digit"],
            shares["mark"],
            shares["line"],
            counts["n_dup_lines"] / (1 + texts.count(breaks)),
            counts["n_repeat_words"] / some,
            np.bincount(owner[repeated], minlength=n) / some,
        ]
    )
    return {k: np.asarray(v, np.int64) for k, v in counts.items()}, features


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or over half of them in repeated three-word phrases."""
    words, repeated = counts["n_words"], counts["n_repeat_words"]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


class IsolationForest(NamedTuple):
    """Trees as flat arrays: the split of each node, or -1 and the path length of a leaf."""

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    threshold: float

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that isolate each row; short for anomalies."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, depth in zip(self.feature, self.value, self.depth, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while (inner := feature[node] >= 0).any():
                right = rows[every, np.maximum(feature[node], 0)] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return total / len(self.feature)


def _unsuccessful(n: int) -> float:
    """Mean depth of an unsuccessful search in a binary tree of n rows, which a cut-off leaf adds."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def _steps(rows: np.ndarray) -> np.ndarray:
    """Features, none of them negative, as whole steps from 0 to FEATURE_STEPS in the same order."""
    return (FEATURE_STEPS * rows / (1 + rows)).astype(np.int64)


def separation(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Greatest distance between the distributions of good and bad rows, from 0 to 1.

    Both are counts of rows, one line per feature and one column per step of its value.
    """
    shares = [np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True) for counts in (good, bad)]
    return np.abs(shares[0] - shares[1]).max(axis=1)


def _threshold(lengths: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The path length with the least sum of both error rates that rejects at most GOOD_LOSS of the good.

    Without bad rows, the greatest such one. ``good`` and ``bad`` count the rows
    of each length; ``lengths`` ascend.
    """
    lost = (np.cumsum(good) - good) / good.sum()
    caught = (np.cumsum(bad) - bad) / max(bad.sum(), 1)
    allowed = np.flatnonzero((lost <= GOOD_LOSS) & (good > 0))
    if not bad.any():
        return float(lengths[allowed[-1]])
    return float(lengths[allowed[np.argmin((lost - caught)[allowed])]])


def fit_forest(
    rows: np.ndarray, good: np.ndarray, seed: int = 0, weights: np.ndarray | None = None
) -> IsolationForest:
    """Grow trees that isolate rows unlike the ``good`` ones, and set the threshold by both labels.

    Split features are drawn by ``weights``, or all alike. With one label only,
    trees grow on all rows. Without good rows, nothing is anomalous.
    """
    rng = np.random.default_rng(seed)
    usual, rare = rows, rows[:0]
    weights = np.ones(rows.shape[1]) if weights is None else weights
    if good.any() and not good.all():
        usual, rare = rows[good], rows[~good]
    n_rare = min(TREE_BAD_ROWS, len(rare))
    n_usual = min(TREE_ROWS - n_rare, len(usual))
    height = int(np.ceil(np.log2(TREE_ROWS)))
    shape = (TREES, 2 ** (height + 1) - 1)
    feature, value, depth = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
    for t in range(TREES if len(rows) else 0):
        parts = (usual, n_usual), (rare, n_rare)
        picked = np.vstack([part[rng.permutation(len(part))[:n]] for part, n in parts])
        open_nodes = [(0, 0, picked)]
        while open_nodes:
            node, level, part = open_nodes.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            split = np.flatnonzero(high > low)
            if level == height or not len(split):
                depth[t, node] = level + _unsuccessful(len(part))
                continue
            f = rng.choice(split, p=weights[split] / weights[split].sum())
            cut = rng.uniform(low[f], high[f])
            right = part[:, f] >= cut
            if right.all():
                cut, right = high[f], part[:, f] >= high[f]
            feature[t, node], value[t, node] = f, cut
            open_nodes += [(2 * node + 1, level + 1, part[~right]), (2 * node + 2, level + 1, part[right])]
    forest = IsolationForest(feature, value, depth, -np.inf)
    if not good.any():
        return forest
    lengths, place = np.unique(forest.path_lengths(rows), return_inverse=True)
    counts = [np.bincount(place[part], minlength=len(lengths)) for part in (good, ~good)]
    return forest._replace(threshold=_threshold(lengths, *counts))


def _labelled_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Whether it is ``good``, and the forest features, of every labelled document that passes the base rules."""

    def make(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        counts, features = rule_statistics(texts)
        use = ~base_failed(counts)
        ids = batch.column("doc_id").filter(pa.array(use))
        return pa.RecordBatch.from_arrays([ids, pa.array(list(features[use]), pa.list_(pa.float64()))], names=["doc_id", "features"])

    # texts stay where they are: the join moves their statistics only
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    schema = T.StructType([documents.schema["doc_id"], T.StructField("features", T.ArrayType(T.DoubleType()))])
    rows = map_texts(documents.select("doc_id", "text"), "text", make, schema)
    return rows.join(known, "doc_id").select((F.col("quality") == 1).alias("good"), "features")


def _tally(rows: DataFrame, count: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of ``count`` over the features of all ``rows``, ascending, with their good and bad rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(len(batch), N_FEATURES)
            values = count(features)
            good = np.repeat(batch.column("good").to_numpy(zero_copy_only=False), values.size // max(len(batch), 1))
            found, place = np.unique(values.ravel(), return_inverse=True)
            sides = [np.bincount(place[part], minlength=len(found)) for part in (good, ~good)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (found, *sides)], names=["value", "good", "bad"])

    counted = rows.mapInArrow(run, "value long, good long, bad long").groupBy("value")
    table = counted.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).orderBy("value").toArrow()
    return tuple(table[c].to_numpy() for c in ("value", "good", "bad"))


def _drawn(rows: DataFrame, good: bool, n: int) -> np.ndarray:
    """Features of ``n`` rows with one label, or all, in a fixed shuffled order."""
    part = rows.where(F.col("good") == good).select("features")
    found = part.orderBy(F.xxhash64("features"), "features").limit(n).toArrow()["features"]
    return np.array(found.to_pylist(), dtype=float).reshape(len(found), N_FEATURES)


def learn_forest(documents: DataFrame, labels: DataFrame) -> IsolationForest:
    """A forest whose split weights and threshold count every labelled document.

    Each tree grows on TREE_ROWS rows, as isolation needs; these are drawn from
    all labelled documents, enough for every tree to have its own.
    """
    shared_dir(documents.sparkSession)  # checkpoints need the shared folder
    rows = _labelled_rows(documents, labels).checkpoint()
    width = FEATURE_STEPS + 1
    values, good, bad = _tally(rows, lambda x: _steps(x) + width * np.arange(N_FEATURES))
    counts = np.zeros((2, N_FEATURES * width))
    counts[:, values] = good, bad
    weights = None
    if good.any() and bad.any():
        weights = separation(*counts.reshape(2, N_FEATURES, width)) ** 4 + 1e-9
    usual, rare = _drawn(rows, True, TREES * TREE_ROWS), _drawn(rows, False, TREES * TREE_ROWS)
    forest = fit_forest(np.vstack([usual, rare]), np.arange(len(usual) + len(rare)) < len(usual), weights=weights)
    if not good.any():
        return forest
    lengths, good, bad = _tally(rows, lambda x: (LENGTH_STEPS * forest.path_lengths(x)).astype(np.int64))
    return forest._replace(threshold=_threshold(lengths / LENGTH_STEPS, good, bad))


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with its rule counts, ``base_failed``, ``path_length`` and ``kept``.

    Columns of the same names are replaced; all others pass through. A NULL or
    empty text has no words and fails. Each row is judged by itself, so
    repeated rows and ids get equal verdicts. Without usable labels only the
    base rules reject. Every document is scored on its whole text.
    """
    forest = learn_forest(documents, labels)
    made = [*COUNTS, "base_failed", "path_length", "kept"]
    through = [f for f in documents.schema.fields if f.name not in made]
    schema = T.StructType(
        through
        + [T.StructField(c, T.LongType()) for c in COUNTS]
        + [
            T.StructField("base_failed", T.BooleanType()),
            T.StructField("path_length", T.DoubleType()),
            T.StructField("kept", T.BooleanType()),
        ]
    )

    def make(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        counts, features = rule_statistics(texts)
        failed = base_failed(counts)
        length = forest.path_lengths(features)
        columns = [batch.column(f.name) for f in through] + [pa.array(counts[c]) for c in COUNTS]
        columns += [pa.array(failed), pa.array(length), pa.array(~failed & (length >= forest.threshold))]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_texts(documents.select([f.name for f in through]), "text", make, schema)


def judged_documents_job(spark, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_documents(documents, read_table(spark, tables_dir, "labels")).drop("text")
