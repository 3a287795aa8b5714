"""Benchmark decontamination: passages of documents that repeat a benchmark item.

Passages are compared in windows of exactly an item's number of words. A
window can only resemble an item if runs of five words that both hold make up
most of the item's weight. Shared runs are therefore counted in stretches of
two item lengths, and windows are laid at every word of a stretch from which
they can reach enough of them. Each window and item gets a 64-bit SimHash of
its weighted shingles. Fingerprints are cut into RADIUS + 1 blocks: two within
RADIUS bits of each other agree in at least one block, so joins on the item and
single blocks find every such pair. Candidates are then verified by their exact
weighted shingle similarity.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.joins import if_small
from landfall.workspace import new_run_dir, read_table

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 fingerprints differ in about 10 bits; more than 25 lie over five standard deviations off.
RADIUS = 25
BITS = 64
#: Runs that many items share seed no windows while those of an item weigh at most this share of it.
UNSEEDED = 0.1
_ROUNDING = 1e-9


def split_words(text: Column) -> Column:
    """Lower-case words of a text, divided by ASCII whitespace; none in a NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def _runs(rows: DataFrame, words: str, length: int) -> DataFrame:
    """One row for every run of ``length`` words: its ``hash`` and position ``at``, beside the other columns."""
    shifted = [F.slice(words, k + 1, F.greatest(F.size(words), F.lit(1))).alias(f"w{k}") for k in range(length)]
    zipped = F.arrays_zip(*shifted) if length > 1 else F.transform(words, lambda w: F.struct(w.alias("w0")))
    others = [c for c in rows.columns if c != words]
    parts = [F.col("_run")[f"w{k}"] for k in range(length)]
    return (
        rows.select(*others, F.posexplode(zipped).alias("at", "_run"))
        .where(parts[-1].isNotNull())
        .select(*others, "at", F.xxhash64(*parts).alias("hash"))
    )


def _shingle_counts(passages: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """How often each shingle of ``run`` words occurs in each passage, ``run`` being one of ``lengths``."""
    shingles = [_runs(passages.where(F.col("run") == n).select(*keys, "words"), "words", n) for n in lengths]
    return reduce(DataFrame.unionByName, shingles).groupBy(*keys, "hash").agg(F.count(F.lit(1)).alias("n"))


def _fingerprints(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Weighted SimHash of each passage, and its total weight."""
    weight = F.col("n") * F.col("weight")
    votes = [
        F.sum(F.when(F.getbit("hash", F.lit(b)) == 1, weight).otherwise(-weight)).alias(f"b{b}") for b in range(BITS)
    ]
    voted = counts.groupBy(*keys).agg(F.sum(weight).alias("total"), *votes)
    bits = [F.when(F.col(f"b{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")) for b in range(BITS)]
    return voted.select(*keys, "total", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def _blocks(rows: DataFrame) -> DataFrame:
    """Every fingerprint once for each of its RADIUS + 1 blocks."""
    edges = [i * BITS // (RADIUS + 1) for i in range(RADIUS + 2)]
    cut = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    return rows.withColumn("_b", F.explode(F.array(*cut))).select(*rows.columns, "_b.block", "_b.value")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _apart(windows: DataFrame) -> DataFrame:
    """For each text and item, the best windows that overlap no better one that stays.

    Windows that overlap, directly or through others, are ranked together;
    those of other places in the text are not gathered with them.
    """
    along = Window.partitionBy("text_hash", "item_key").orderBy("first_word")
    starts = F.col("first_word") - F.lag("first_word").over(along) >= F.col("n_words")
    places = windows.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn("_place", F.sum("_starts").over(along))
    window = F.struct((-F.col("similarity")).alias("rank"), "first_word", "n_words", "similarity")

    def add(kept: Column, window: Column) -> Column:
        overlaps = F.exists(kept, lambda k: F.abs(k["first_word"] - window["first_word"]) < window["n_words"])
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(window)))

    ranked = places.groupBy("text_hash", "item_key", "_place").agg(F.sort_array(F.collect_list(window)).alias("_ranked"))
    kept = F.aggregate("_ranked", F.slice("_ranked", 1, 0), add)
    return ranked.select("text_hash", "item_key", F.explode(kept).alias("_window")).select("text_hash", "item_key", "_window.*").drop("rank")


def _stretches(texts: DataFrame, seeds: DataFrame, lengths: list[int]) -> DataFrame:
    """Where windows can resemble an item: ``starts`` of windows in each stretch of a text.

    Stretch s of an item of n words covers the windows that start at words
    s * n to s * n + n - 1, so it holds the shared runs of 2 * n words at most.
    """
    found = []
    for length in lengths:
        runs = _runs(texts.select("text_hash", F.size("words").alias("text_words"), "words"), "words", length)
        found.append(runs.join(if_small(seeds.where(F.col("run") == length)), "hash").drop("hash"))
    hits = reduce(DataFrame.unionByName, found).distinct()
    own = F.floor(F.col("at") / F.col("item_words")).cast("int")
    run = F.struct("at", "weight")
    keys = ["text_hash", "text_words", "item_key", "item_words", "run", "needed"]
    gathered = (
        hits.withColumn("stretch", F.explode(F.array(own - 1, own)))
        .where("stretch >= 0")
        .groupBy(*keys, "stretch")
        .agg(F.sum("weight").alias("_shared"), F.collect_list(run).alias("_shared_runs"))
        .where(F.col("_shared") >= F.col("needed"))
        .withColumn("first", F.col("stretch") * F.col("item_words"))
        .withColumn("n_words", F.least("item_words", "text_words"))
        # no window crosses the end of the text
        .withColumn("last", F.least(F.col("first") + F.col("item_words") - 1, F.col("text_words") - F.col("n_words")))
        .where("first <= last")
    )

    def reaches(start: Column) -> Column:
        inside = F.filter("_shared_runs", lambda r: r["at"].between(start, start + F.col("n_words") - F.col("run")))
        return F.aggregate(inside, F.lit(0.0), lambda total, r: total + r["weight"]) >= F.col("needed")

    starts = F.filter(F.sequence("first", "last"), reaches)
    return gathered.withColumn("starts", starts).where(F.size("starts") > 0).select(
        "text_hash", "item_key", "item_words", "run", "n_words", "first", "starts"
    )


def _leaking_texts(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaks by text: text_hash, item_id, first_word, n_words and similarity of each item's passages."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "leaks")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    items = benchmark.select("item_id", split_words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = items.withColumn("item_key", F.xxhash64("item_id", "words")).withColumn("item_words", F.size("words"))
    items = stored(items.withColumn("run", F.least("item_words", F.lit(SHINGLE))), "items")
    n_items = items.count()
    # an item below five words is a single shingle; there are at most five lengths
    lengths = sorted(r["run"] for r in items.select("run").distinct().collect()) or [SHINGLE]
    counts = _shingle_counts(items, ["item_key"], lengths)
    weights = counts.groupBy("hash").agg(F.log(1 + n_items / F.count(F.lit(1))).alias("weight"))
    item_counts = stored(counts.join(weights, "hash"), "shingles")

    weight = F.col("n") * F.col("weight")
    commonest_first = Window.partitionBy("item_key").orderBy("weight", "hash")
    whole = F.sum(weight).over(Window.partitionBy("item_key"))
    seeds = (
        item_counts.withColumn("_whole", whole)
        .withColumn("_up_to", F.sum(weight).over(commonest_first.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_up_to") > UNSEEDED * F.col("_whole"))
        .join(items.select("item_key", "item_words", "run"), "item_key")
        .select("hash", "item_key", "item_words", "run", "weight", ((SIMILARITY - UNSEEDED - _ROUNDING) * F.col("_whole")).alias("needed"))
    )
    texts = documents.select(_text_hash().alias("text_hash"), split_words(F.col("text")).alias("words"))
    stretches = stored(_stretches(texts, stored(seeds, "seeds"), lengths), "stretches")

    # a text that many documents hold gives its stretches once
    stretch = ["text_hash", "item_key", "first"]
    cut = texts.join(if_small(stretches), "text_hash").withColumn("words", F.slice("words", F.col("first") + 1, 2 * F.col("item_words")))
    windows = (
        cut.groupBy(*stretch)
        .agg(*(F.first(c).alias(c) for c in ("words", "starts", "n_words", "run")))
        .withColumn("first_word", F.explode("starts"))
        .withColumn("words", F.slice("words", F.col("first_word") - F.col("first") + 1, F.col("n_words")))
    )
    key = ["text_hash", "item_key", "first_word", "n_words"]
    unseen = F.log(F.lit(1.0 + n_items))
    window_counts = _shingle_counts(stored(windows.select(*key, "run", "words"), "windows"), key, lengths)
    window_counts = window_counts.join(if_small(weights), "hash", "left").withColumn("weight", F.coalesce("weight", unseen))
    window_counts = stored(window_counts, "window-shingles")

    item_prints = _fingerprints(item_counts, ["item_key"]).withColumn("item_print", F.col("fingerprint"))
    item_blocks = _blocks(item_prints.withColumnRenamed("total", "item_total")).drop("fingerprint")
    near = (
        _blocks(_fingerprints(window_counts, key))
        .join(item_blocks, ["item_key", "block", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select(*key, "total", "item_total")
        .distinct()
    )
    compared = (
        near.join(window_counts, key)
        .join(item_counts.select("item_key", "hash", F.col("n").alias("item_n")), ["item_key", "hash"])
        .groupBy(*key, "total", "item_total")
        .agg(F.sum(F.least("n", "item_n") * F.col("weight")).alias("_common"))
        .withColumn("similarity", F.least(F.col("_common") / (F.col("total") + F.col("item_total") - F.col("_common")), F.lit(1.0)))
        .where(F.col("similarity") >= SIMILARITY - _ROUNDING)
    )
    passages = _apart(compared.select(*key, F.round("similarity", 9).alias("similarity")))
    named = passages.join(items.select("item_key", "item_id"), "item_key").drop("item_key")
    return stored(named.select("text_hash", "item_id", "first_word", "n_words", "similarity"), "leaks")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that repeat an item of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, first_word, n_words and similarity: for each
    document and item, every window that overlaps no better one. Case and spacing don't matter. Items
    without words match nothing, and NULL texts count as empty. Equal texts are
    compared once; every row that holds them, with or without an id, gets the
    result. Other columns are ignored, whatever their names.
    """
    leaks = _leaking_texts(documents, benchmark)
    return documents.select("doc_id", _text_hash().alias("text_hash")).join(leaks, "text_hash").drop("text_hash")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The ``documents`` that repeat no benchmark item, with all their columns as they are, whatever their names."""
    leaks = if_small(_leaking_texts(documents, benchmark).select("text_hash").distinct())
    return documents.join(leaks, _text_hash() == leaks["text_hash"], "left_anti")


def benchmark_leaks_job(spark, tables_dir: str) -> DataFrame:
    """Every passage of the documents that repeats a benchmark item."""
    return find_leaks(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
