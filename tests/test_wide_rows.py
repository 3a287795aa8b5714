"""Comparisons of wide answer rows: what they shuffle, and rows that differ only in where a NULL is."""

import re

import pytest
from pyspark.sql import functions as F

from landfall.plans import history, store
from landfall.sinks.csv import export_csv, read_text_table
from landfall.survey import ANSWER_COLUMNS, RESPONSE_TABLE_COLUMNS
from landfall.workspace import PIECE_BYTES_CONF


def exports(spark, rows):
    """Rows (ResponseId, snapshot, Employment, RemoteWork) with all other answers alike."""
    df = spark.createDataFrame(rows, "ResponseId long, snapshot string, Employment string, RemoteWork string")
    return df.select("*", *[F.lit("x").alias(c) for c in ANSWER_COLUMNS if c not in df.columns])


@pytest.fixture
def responses(spark):
    made = [(1, "s1", "a", None), (1, "s2", None, "a"), (2, "s1", "b", "b"), (2, "s2", "b", "b"), (3, "s1", "c", "c")]
    return exports(spark, made + made[-1:])


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report", [history.latest_response_versions, history.response_history, history.response_snapshot_diff]
)
def test_no_task_holds_wide_rows_before_they_are_dealt(responses, report):
    assert not re.search(r"Exchange hashpartitioning\(.*Country.*\n.*HashAggregate", plan(report(responses)))


def test_verification_and_edit_rates_shuffle_fingerprints(spark, responses):
    stored = responses.select("ResponseId", "snapshot", *RESPONSE_TABLE_COLUMNS)
    assert not re.search(r"Exchange hashpartitioning\(.*Country", plan(store.verify_response_load(responses, stored)))
    assert "struct(MainBranch" not in plan(history.answer_edit_rates(responses))


def test_moved_null_is_a_change(responses):
    changes = {tuple(r) for r in history.response_snapshot_diff(responses).collect()}
    assert changes == {("s2", 1, "changed"), ("s2", 3, "removed")}
    rates = {r["column_name"]: (r["compared"], r["changed"]) for r in history.answer_edit_rates(responses).collect()}
    assert rates == {c: (2, int(c in ("Employment", "RemoteWork"))) for c in ANSWER_COLUMNS}
    latest = history.latest_response_versions(responses).select("ResponseId", "snapshot", "RemoteWork")
    assert sorted(map(tuple, latest.collect())) == [(1, "s2", "a"), (2, "s2", "b"), (3, "s1", "c")]
    periods = history.response_history(responses).select("ResponseId", "valid_from", "valid_to").collect()
    assert {tuple(r) for r in periods} == {(1, "s1", "s2"), (1, "s2", None), (2, "s1", None), (3, "s1", "s2")}


def test_compressed_export_reads_back_whole(spark, tmp_path):
    rows = spark.range(3000).select(F.col("id").cast("string").alias("a"), F.lit('q "x",\n').alias("b"))
    path = str(tmp_path / "out")
    export_csv(rows, path, compression="gzip")
    spark.conf.set(PIECE_BYTES_CONF, "500")
    try:
        back = read_text_table(spark, path, ["a", "b"])
    finally:
        spark.conf.unset(PIECE_BYTES_CONF)
    assert list((tmp_path / "out").glob("*.csv.gz"))
    assert back.exceptAll(rows).count() == 0 and back.count() == 3000
