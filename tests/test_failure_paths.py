"""Storage faults, half-finished appends and edge inputs. All values are made up."""

import re

import pytest
from pyspark.sql import functions as F

from landfall.functions.stamps import name_stamp
from landfall.functions.text import contains_phrase, is_blank
from landfall.operators.limits import TableContract, enforce_lengths
from landfall.sources.archives import _extract_one
from landfall.sources.members import QUOTED_FIELD
from tests.archive_fixtures import zip_bytes


def test_storage_fault_is_not_a_corrupt_archive(tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(OSError):
        _extract_one("a.zip", zip_bytes({"a.csv": b"x\n1\n"}), str(tmp_path / "file" / "below"))


def test_long_first_field_and_archive_without_members(tmp_path):
    long = b'"' + b"x" * 200_000 + b'",b\n'
    assert _extract_one("a.zip", zip_bytes({"a.csv": long}), str(tmp_path))[0]["archive_status"] == "read"
    assert _extract_one("b.zip", zip_bytes({}), str(tmp_path)) == [{"path": "b.zip", "archive_status": "read"}]


def test_length_check_runs_when_its_column_is_not_read(spark):
    contract = TableContract(["a", "b"], {"a": 3})
    df = enforce_lengths(spark.createDataFrame([("long value", "x")], "a string, b string"), contract)
    with pytest.raises(Exception, match="value too long"):
        df.count()
    with pytest.raises(Exception, match="value too long"):
        df.select("b").collect()


def test_line_breaks_do_not_end_a_value(spark):
    values = ["Man", "Man ", "Man\u0085", "Man\n", "data_20240101000000.zip", "data_20240101000000.zip\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    found = [tuple(r) for r in df.select(contains_phrase("v", ["Man"]), name_stamp("v").isNotNull()).collect()]
    assert found == [(True, False), (False, False), (False, False), (True, False), (False, True), (False, False)]


def test_blank_values(spark):
    values = ["", " ", "\t\n", "\x00", " a", "a", "!", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, True, True, False, False, False, False]


def test_many_doubled_quotes_are_one_field(spark):
    record = 'a,"' + '""' * 60_000 + '",b'
    df = spark.createDataFrame([(record,)], "v string")
    assert df.select(F.regexp_replace("v", QUOTED_FIELD, "")).first()[0] == "a,,b" == re.sub(QUOTED_FIELD, "", record)
