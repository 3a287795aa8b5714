"""Serial ids, conflict skipping, length rules and snapshot comparison on small made-up batches."""

import pytest
from pyspark.sql import functions as F
from landfall.operators.history import state_changes
from landfall.operators.limits import TableContract, enforce_lengths
from landfall.plans.store import serial_id_gaps


def test_enforce_lengths(spark):
    contract = TableContract(["a", "b"], {"a": 10})
    ok = spark.createDataFrame([("é" * 10, "x" * 50), ("abcdefghij  ", None), (None, "y")], "a string, b string")
    got = enforce_lengths(ok, contract).collect()
    assert [r["a"] for r in got] == ["é" * 10, "abcdefghij", None]
    assert [r["b"] for r in got] == ["x" * 50, None, "y"]
    bad = spark.createDataFrame([("abcdefghijk",)], "a string").withColumn("b", F.lit("z"))
    with pytest.raises(Exception, match="value too long"):
        enforce_lengths(bad, contract).collect()


def test_state_changes(spark):
    rows = [
        ("s1", 1, "a"), ("s1", 1, "a"), ("s1", 2, "b"), ("s1", 3, None),
        ("s2", 1, "a"), ("s2", 3, None), ("s2", 3, None), ("s2", 4, "d"),
        ("s3", 1, "a"), ("s3", 1, "z"), ("s3", 4, "d"),
    ]
    df = spark.createDataFrame(rows, "snapshot string, k long, v string")
    got = sorted(tuple(r) for r in state_changes(df, "k", ["v"]).collect())
    assert got == [("s2", 2, "removed"), ("s2", 4, "added"), ("s3", 1, "changed"), ("s3", 3, "removed")]


def test_serial_id_gaps_across_buckets(spark):
    ids = [1, 2, 5, 6, (1 << 20) - 1, (1 << 20) + 3, 3 << 20, (3 << 20) + 1]
    df = spark.createDataFrame([(i,) for i in ids] + [(None,)], "response_id long")
    got = sorted(tuple(r) for r in serial_id_gaps(df).collect())
    expected = []
    present = sorted(ids)
    for a, b in zip(present, present[1:]):
        if b > a + 1:
            expected.append((a + 1, b - 1))
    assert got == expected


def test_newest_only_diff_equals_the_newest_slice(spark, data_dir):
    from landfall.plans.history import question_catalog_diff, response_snapshot_diff
    from landfall.workspace import read_table

    tables = f"{data_dir}/odd"
    for table, fn in (("raw_responses", response_snapshot_diff), ("raw_questions", question_catalog_diff)):
        df = read_table(spark, tables, table)
        newest = df.select(F.max("snapshot")).first()[0]
        full = sorted(tuple(r) for r in fn(df).where(F.col("snapshot") == newest).collect())
        assert full and sorted(tuple(r) for r in fn(df, newest_only=True).collect()) == full


def test_repeated_rows_without_broadcast(spark, data_dir, monkeypatch):
    import landfall.operators.repeats as repeats
    import landfall.plans.history as history
    from landfall.workspace import read_table

    raw = read_table(spark, f"{data_dir}/odd", "raw_responses")
    with_broadcast = {
        n: sorted(tuple(r) for r in getattr(history, n)(raw).collect())
        for n in ("duplicate_export_rows", "resubmitted_response_ids")
    }
    monkeypatch.setattr(repeats, "CANDIDATE_BROADCAST_KEYS", 0)
    for n, rows in with_broadcast.items():
        assert rows and sorted(tuple(r) for r in getattr(history, n)(raw).collect()) == rows
