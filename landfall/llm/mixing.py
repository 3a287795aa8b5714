"""Mixing sources to target weights by capped water-filling.

Each source's target is its weight's share of the mix, but at most its size
times the maximum number of epochs. What capped sources can't take rises in
the others in proportion to their weights, until none is above its cap. That
water level has a closed form: with sources ordered by cap / weight, the capped
ones come first; the level that remains for the others rises up to the last
capped source and falls from there, so it is the largest of one running sum's levels. Targets become whole
repetitions of every document plus a seeded fraction repeated once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.running import with_running_total
from landfall.workspace import read_table, shared_dir

WORD = r"[^\x20\x09-\x0D]+"
MIX_SHARE = 1.5
MAX_EPOCHS = 2
WEIGHTS = (3, 1, 2)


def word_count(text: str) -> Column:
    """Words of a text; none in a NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = MIX_SHARE, epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source_size, weight above 0) with ``target``: its size in the mix.

    The mix takes ``share`` times all sizes, or all caps where they hold less.
    One row per source passes through one task.
    """
    ordered = Window.orderBy(F.col("_cap") / F.col("weight"), "source_number")
    filled = F.coalesce(F.sum("_cap").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sources.withColumn("_cap", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("_mix", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", (F.col("_mix") - filled) / open_weight)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_cap", F.col("_level") * F.col("weight")))
        .drop("_cap", "_mix", "_level")
    )


def mix_documents(
    rows: DataFrame, share: float = MIX_SHARE, epochs: int = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS, seed: int = 0
) -> DataFrame:
    """``rows`` (doc_id, source, size) with its source's ``source_size`` and ``target``, and ``copies``.

    Sources in code-point order, NULL last, take ``weights`` in turn. A
    document is repeated ``copies`` times, 0 to ``epochs``. A source's repeated
    sizes miss its target by half a document at most. The same rows and
    seed give the same copies. Rows of size 0 get copies like any others;
    repeated rows are separate documents. Other columns are dropped. ``rows`` is
    read several times: pass stored rows.
    """
    rows = rows.select("doc_id", "source", "size")
    names = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turns = F.array(*(F.lit(float(w)) for w in weights))
    sources = names.withColumn("source_number", number).withColumn(
        "weight", F.element_at(turns, F.pmod(F.col("source_number") - 1, F.lit(len(weights))) + 1)
    )
    targets = source_targets(sources, share, epochs).withColumnRenamed("source", "_source")
    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    order = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    run = with_running_total(joined, "source_number", order, F.col("size"), "_before")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    once_more = F.col("_before") + F.col("size") / 2 < F.col("target") - whole * F.col("source_size")
    return run.withColumn("copies", (whole + once_more.cast("int")).cast("int")).drop("_before", "source_number", "weight")


def mixed_documents_job(spark, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    shared_dir(spark)
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    return mix_documents(rows).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def repeat_to_mix(documents: DataFrame) -> DataFrame:
    """Whole rows of ``documents``, each as many times as ``mix_documents`` says; some not at all.

    Rows that are equal in doc_id, source and text get equal copies. Other
    columns stay as they are, whatever their names.
    """
    shared_dir(documents.sparkSession)
    row_id = F.xxhash64("doc_id", "source", "text")
    rows = documents.select(row_id.alias("doc_id"), "source", word_count("text").alias("size")).checkpoint()
    copies = mix_documents(rows).where("copies > 0").groupBy(F.col("doc_id").alias("row_id")).agg(F.max("copies").alias("copies"))
    repeated = documents.select(F.struct("*").alias("row"), row_id.alias("row_id")).join(copies, "row_id")
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
