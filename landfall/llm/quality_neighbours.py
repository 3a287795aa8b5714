"""Quality classifier: labelled documents vote for their neighbours in a latent-semantic space.

A document's terms are its hashed byte trigrams, plus one term for words that
repeat the word before. Term weights (damped counts times inverse document
frequency) of a bounded sample of labelled documents are factorised, and every
document is projected on the leading singular vectors. Its cosine with every
labelled vector is computed exactly, in blocks, and the nearest labelled
documents vote with weights that grow with their similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.texts import Texts, map_texts
from landfall.workspace import read_table

#: Labelled documents that vote. With DIMENSIONS they bound the broadcast model to about 2 MB.
SAMPLE_ROWS = 6_000
DIMENSIONS = 48
TERMS = 2048
NEIGHBOURS = 15
#: Votes weigh exp(SHARPNESS * cosine).
SHARPNESS = 20.0
ACCEPTED = 0.3
#: One term stands against thousands of trigrams, so repeated words count this many times over.
REPEAT_WEIGHT = 12.0
_BLOCK = 1024


def term_counts(texts: Texts) -> np.ndarray:
    """Texts by terms: how often each term occurs in each text."""
    n, data = len(texts), texts.data.astype(np.int64)
    counts = np.zeros((n, TERMS), dtype=np.float32)
    if len(data) > 2:
        grams = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 2654435761 >> 7
        grams %= TERMS - 1
        owner = np.repeat(np.arange(n), np.diff(texts.bounds))
        inside = owner[:-2] == owner[2:]
        cells = (owner[:-2] * TERMS + grams)[inside]
        counts = np.bincount(cells, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    starts, ends, bounds = texts.words()
    words = texts.hasher()(starts, ends)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    counts[:, TERMS - 1] = np.bincount(owner[1:][again], minlength=n)
    return counts


class Neighbours(NamedTuple):
    """Labelled unit vectors, their labels, and how to project a row of term counts."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.rarity) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of good neighbours; without labelled vectors, one half."""
        k = min(NEIGHBOURS, len(self.good))
        out = np.full(len(counts), 0.5)
        for a in range(0, len(counts) if k else 0, _BLOCK):
            cosine = self.project(counts[a : a + _BLOCK]) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.exp(SHARPNESS * (np.take_along_axis(cosine, near, axis=1) - 1))
            out[a : a + _BLOCK] = (weight * self.good[near]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_neighbours(counts: np.ndarray, good: np.ndarray) -> Neighbours:
    """The latent space of the labelled rows of term counts, and their vectors in it."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rarity[-1] *= REPEAT_WEIGHT
    rows = _unit(np.log1p(counts) * rarity)
    values, axes = np.linalg.eigh(rows.T.astype(np.float64) @ rows)
    axes = axes[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    return Neighbours(rarity, axes, _unit(rows @ axes), good.astype(np.float32))


def _labelled_counts(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    picked = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(SAMPLE_ROWS)
    )

    def make(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        counts = np.minimum(term_counts(texts), 65535).astype("<u2")
        rows = pa.array([r.tobytes() for r in counts], pa.binary())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("quality"), rows], names=["doc_id", "quality", "counts"]
        )

    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = map_texts(sample, "text", make, "doc_id long, quality int, counts binary").toArrow().sort_by("doc_id")
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), "<u2").reshape(-1, TERMS)
    return counts.astype(np.float32), np.array(found["quality"].to_pylist(), dtype=int) == 1


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``score``: how likely the labels' ``quality`` would be 1, from 0 to 1.

    The score depends on the whole text alone, so equal texts score alike; a
    NULL text counts as empty. Other columns pass through; one named ``score``
    is replaced. At most SAMPLE_ROWS labelled documents are fitted and vote.
    """
    model = fit_neighbours(*_labelled_counts(documents, labels))
    # as plain arrays, which executors read without this package
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    through = [f for f in documents.schema.fields if f.name != "score"]
    schema = T.StructType([*through, T.StructField("score", T.DoubleType())])

    def make(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        score = Neighbours(*shared.value).score(term_counts(texts)).astype(float)
        return pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in through), pa.array(score)], names=schema.names)

    return map_texts(documents.select([f.name for f in through]), "text", make, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by the CRC of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores_job(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(documents, labels).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
