"""From raw documents to a sharded training mix.

Each stage is a function of (spark, docs, tables_dir), where ``docs`` has the
columns of the documents table and ``tables_dir`` holds the labels and benchmark
tables. ``run`` applies all stages in order, storing what each returns in the
shared folder and reading it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.decontamination import without_leaks
from landfall.llm.mixing import repeat_to_mix
from landfall.llm.quality_rules import judge_documents
from landfall.llm.sharding import text_shards
from landfall.llm.similarity_join import one_of_each_group
from landfall.workspace import new_run_dir, read_table

SHARDS = 40


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = judge_documents(docs, read_table(spark, tables_dir, "labels"))
    return judged.where(F.col("kept")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources meet the mix's weights."""
    return repeat_to_mix(docs)


def assign_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard they are written to; copies of a text share one."""
    return text_shards(docs, SHARDS)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
