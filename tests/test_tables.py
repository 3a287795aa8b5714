"""Table targets: existing files as a base, writers and readers at the same time, and old versions."""

import os

import pytest
from pyspark.sql import functions as F

from landfall.operators.limits import TableContract
from landfall.plans.loads import fresh_targets, overlapping_loads_job, replace_under_readers_job, response_table
from landfall.workspace import new_run_dir

QUESTIONS = "qname string, question string"


def questions(spark, *names):
    return spark.createDataFrame([(n, "text") for n in names], QUESTIONS)


def names(df):
    return sorted(r["qname"] for r in df.collect())


def files_below(folder):
    return sorted(f"{d}/{f}" for d, _, found in os.walk(folder.removeprefix("file:")) for f in found if f.endswith(".parquet"))


def test_a_failed_check_before_publishing_leaves_the_table_as_it_was(spark):
    table = fresh_targets(spark).questions
    table.overwrite(questions(spark, "old"))

    def fail():
        raise ValueError("made-up failure")

    with pytest.raises(ValueError, match="made-up failure"):
        table.overwrite(questions(spark, "new"), before_publishing=fail)
    assert names(table.read()) == ["old"]


def test_overlapping_loads_and_readers_of_given_tables(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    loaded = overlapping_loads_job(spark, path).toPandas()
    highest = spark.read.parquet(f"{path}/response_store.parquet").agg(F.max("response_id")).first()[0]
    assert len(loaded) and loaded["response_id"].is_unique and loaded["response_id"].min() == highest + 1
    answers = loaded.drop(columns="response_id").value_counts()
    assert (answers % 2 == 0).all()

    seen = replace_under_readers_job(spark, path).collect()
    raw = spark.read.parquet(f"{path}/raw_questions.parquet")
    from landfall.plans.loads import question_rows

    last = [r["snapshot"] for r in raw.select("snapshot").distinct().orderBy(F.desc("snapshot")).limit(2).collect()]
    for reader, snapshot in zip(("after", "before"), last, strict=True):
        want = question_rows(raw.where(F.col("snapshot") == snapshot)).collect()
        assert sorted((r["qname"], r["question"] or "") for r in seen if r["reader"] == reader) == sorted((q, t or "") for q, t in want)


def test_each_version_is_read_once_for_its_greatest_id_and_snapshots(spark, monkeypatch):
    stored = spark.createDataFrame([(7, "s0"), (8, None)], "response_id long, snapshot string")
    path = new_run_dir(spark, "stored")
    stored.write.parquet(path)
    table = response_table(spark, new_run_dir(spark, "once"), TableContract.responses())
    table.start_from(path)
    read, versions = table._read, []
    monkeypatch.setattr(table, "_read", lambda numbers: versions.extend(numbers) or read(numbers))
    for n in range(3):
        assert table.max_value("response_id") == 8 + n
        table.append(spark.createDataFrame([(9 + n, f"a b:{n}.zip")], "response_id long, snapshot string"))
    assert versions == [1, 2, 3]
    assert [table.has_partition(s) for s in ("s0", "a b:0.zip", "a b:2.zip", "a b:3.zip")] == [True, True, True, False]
    table.overwrite(stored.where("response_id = 7"))
    assert table.max_value("response_id") == 7 and not table.has_partition("a b:0.zip")
