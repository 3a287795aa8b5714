"""Ranked lexical search: the best documents for each item of a query set, by weighted shared terms.

Terms are partitioned among owners, rare terms first. Items travel through the
owners one after the other, as bundles: an item's terms and weights, and the
scores that documents have gathered so far. At each stage a bundle meets the
owner's postings and adds their contributions. The last stage keeps the best.

Bundles are split by blocks of documents, so no task sees more than one block.
A document leaves its bundle once the terms ahead can't lift it over the ones
that lead its block; it may come back with a later term, but never to the top.
All scores are whole numbers, so their order of addition doesn't matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.texts import NO_TERM, Texts, map_texts
from landfall.workspace import new_run_dir, read_table

BEST = 10
#: Term owners. Each owns terms that up to this share of all documents hold, and that no earlier one owns.
OWNED = (1 / 128, 1 / 24, 1 / 6, 1.0)
#: Documents and items that meet in one task: blocks get smaller as the query set grows.
BLOCK_PAIRS = 1 << 21
#: Terms are looked up in tables of this fixed size by hash. Terms that share a place cost time only.
PLACES = 1 << 20
_SCALE = 1_000_000_000
#: No term adds more than its weight times this.
_CEILING = 1_000_000


def _places(keys: np.ndarray) -> np.ndarray:
    return keys & (PLACES - 1)


def term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms by hash, how often it holds them, their bounds by text, and all its terms' number."""
    starts, ends, bounds = texts.words(NO_TERM)
    sizes = np.diff(bounds)
    hashes, owner = texts.hasher()(starts, ends), np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)])
    counts = np.diff(np.append(first, len(hashes)))
    return hashes[first].view(np.int64), counts, np.searchsorted(owner[first], np.arange(len(texts) + 1)), sizes


def _item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item: item_id, key. Rows with one item_id are one item."""

    def make(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        keys, _, bounds, _ = term_counts(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        return pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(keys)], names=["item_id", "key"])

    kind = items.schema["item_id"].dataType.simpleString()
    return map_texts(items.select("item_id", "text"), "text", make, f"item_id {kind}, key long", lower=True).distinct()


def _table(keyed: DataFrame, value) -> np.ndarray:
    """A table of PLACES bytes: the greatest ``value`` (0 to 255) of the keys at each place."""
    found = keyed.groupBy(F.col("key").bitwiseAND(F.lit(PLACES - 1)).alias("place")).agg(F.max(value).alias("value")).toArrow()
    table = np.zeros(PLACES, dtype=np.uint8)
    table[found["place"].to_numpy()] = found["value"].to_numpy()
    return table


def _postings(documents: DataFrame, asked: np.ndarray) -> DataFrame:
    """Each document with terms: row (unique), doc_id, n (all its terms), and its terms in ``asked`` with their counts."""
    shared = documents.sparkSession.sparkContext.broadcast(asked)

    def make(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        keys, counts, bounds, sizes = term_counts(texts)
        wanted = np.flatnonzero(shared.value[_places(keys)])
        offsets = pa.array(np.searchsorted(wanted, bounds).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x[wanted])) for x in (keys, counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(sizes), *lists], names=["row", "doc_id", "n", "keys", "counts"]
        )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "row long, doc_id long, n long, keys array<long>, counts array<long>"
    return map_texts(rows, "text", make, schema, lower=True).where("n > 0")


def _by_owner(postings: DataFrame, owners: np.ndarray) -> DataFrame:
    """Postings split among the owners of their terms: a row for each document and owner that has some."""
    shared = postings.sparkSession.sparkContext.broadcast(owners)

    def run(batches):
        for batch in batches:
            lists = batch.column("keys")
            bounds = np.asarray(lists.offsets).astype(np.int64)
            keys, counts = (np.asarray(batch.column(c).flatten()) for c in ("keys", "counts"))
            bounds = bounds - bounds[0]
            owner_of = shared.value[_places(keys)]
            for owner in range(len(OWNED)):
                mine = np.flatnonzero(owner_of == owner)
                cuts = np.searchsorted(mine, bounds)
                some = np.flatnonzero(np.diff(cuts))
                offsets = pa.array(np.append(cuts[some], cuts[-1]).astype(np.int32))
                columns = [batch.column(c).take(pa.array(some)) for c in ("block", "row", "doc_id", "damping")]
                columns += [pa.ListArray.from_arrays(offsets, pa.array(x[mine])) for x in (keys, counts)]
                columns.append(pa.array(np.full(len(some), owner)))
                yield pa.RecordBatch.from_arrays(columns, names=["block", "row", "doc_id", "damping", "keys", "counts", "owner"])

    schema = "block long, row long, doc_id long, damping long, keys array<long>, counts array<long>, owner long"
    return postings.select("block", "row", "doc_id", "damping", "keys", "counts").mapInArrow(run, schema)


class Stage:
    """One owner's postings of one block, ready to be added to bundles."""

    def __init__(self, postings: pa.Table, best: int):
        self.best = best
        lists = postings["keys"].combine_chunks()
        sizes = np.diff(np.asarray(lists.offsets))
        self.rows, self.ids = (postings[c].to_numpy() for c in ("row", "doc_id"))
        order = np.argsort(self.rows)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        self.rows, self.ids = self.rows[order], self.ids[order]
        keys, counts = (np.asarray(postings[c].combine_chunks().flatten()) for c in ("keys", "counts"))
        gain = _SCALE * counts // (1000 * counts + 8 * np.repeat(postings["damping"].to_numpy(), sizes))
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.gain, self.at = keys[by_key], gain[by_key], np.repeat(rank, sizes)[by_key]

    def add(self, keys: np.ndarray, weights: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, ahead: int):
        """The rows, ids and scores of a bundle after this stage; ``ahead`` is what later terms can add at most."""
        total = np.zeros(len(self.rows), dtype=np.int64)
        for a, b, weight in zip(np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right"), weights, strict=True):
            # a document has one posting per term
            total[self.at[a:b]] += weight * self.gain[a:b]
        known = np.searchsorted(self.rows, rows)
        here = known < len(self.rows)
        here[here] = self.rows[known[here]] == rows[here]
        total[known[here]] += scores[here]
        found = np.flatnonzero(total)
        rows, ids, scores = (
            np.concatenate([old[~here], new[found]]) for old, new in ((rows, self.rows), (ids, self.ids), (scores, total))
        )
        if len(scores) > self.best:
            least = np.partition(scores, -self.best)[-self.best]
            kept = scores + ahead >= least
            rows, ids, scores = rows[kept], ids[kept], scores[kept]
        return rows, ids, scores


def _after_stage(bundles: DataFrame, postings: DataFrame, owners: np.ndarray, owner: int, best: int) -> DataFrame:
    """``bundles`` with what the ``owner``'s postings add to them."""
    shared = bundles.sparkSession.sparkContext.broadcast(owners)
    schema = bundles.schema

    def visit(left: pa.Table, right: pa.Table) -> pa.Table:
        stage = Stage(right, best)
        out: dict[str, list] = {name: [] for name in ("rows", "ids", "scores")}
        old = {name: left[name].combine_chunks() for name in ("keys", "weights", *out)}
        flat = {name: (np.asarray(lists.offsets), np.asarray(lists.values)) for name, lists in old.items()}
        for i in range(left.num_rows):
            keys, weights, *gathered = (values[offsets[i] : offsets[i + 1]] for offsets, values in flat.values())
            owned_by = shared.value[_places(keys)]
            mine, ahead = owned_by == owner, int(weights[owned_by > owner].sum()) * _CEILING
            for name, values in zip(out, stage.add(keys[mine], weights[mine], *gathered, ahead), strict=True):
                out[name].append(values)
        for name, values in out.items():
            offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))
            left = left.set_column(left.schema.get_field_index(name), name, column)
        return left

    return bundles.groupBy("block").cogroup(postings.where(F.col("owner") == owner).groupBy("block")).applyInArrow(visit, schema)


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII;
    A-Z match a-z. A term weighs floor(1000 * ln((2 N + 2) / (2 df + 1))), with
    N documents with terms and df holding this one. It adds its weight times
    10^9 tf div (1000 tf + 8 m), where m is 10 plus 90 times the document's
    length relative to the mean. Documents without a shared term of positive
    weight aren't returned; equal scores rank by doc_id. NULL and empty texts
    have no terms. Every row of ``documents`` is ranked, also if ids repeat.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    terms = stored(_item_terms(items), "item-terms")
    postings = stored(_postings(documents, _table(terms, F.lit(1))), "postings")
    n_documents, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = postings.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("df"))
    held = stored(terms.select("key").distinct().join(held, "key"), "terms")
    weight = F.floor(1000 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.when(F.col("df") > share * n_documents, 1).otherwise(0) for share in OWNED[:-1]), F.lit(0))
    owners = _table(held, owner)

    bundles = terms.join(held.select("key", weight.alias("weight")), "key").groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("key", "weight"))).alias("terms")
    )
    n_items = bundles.count()
    blocks = max(1, -(-n_documents * n_items // BLOCK_PAIRS))
    empty = F.array().cast("array<long>")
    bundles = bundles.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "item_id",
        F.col("terms.key").alias("keys"), F.col("terms.weight").alias("weights"),
        empty.alias("rows"), empty.alias("ids"), empty.alias("scores"),
    )
    damping = F.expr(f"10 + (90 * n * {n_documents}L) div {max(n_terms, 1)}L")
    dealt = postings.withColumns({"block": F.pmod(F.xxhash64("row"), F.lit(blocks)), "damping": damping})
    owned = stored(_by_owner(dealt, owners), "owned")
    for k in range(len(OWNED)):
        bundles = _after_stage(bundles, owned, owners, k, best)

    found = bundles.select("item_id", F.explode(F.arrays_zip("ids", "scores")).alias("found"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.select("item_id", F.col("found.ids").alias("doc_id"), F.col("found.scores").alias("score"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search_job(spark, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
