"""Predicates, rendering, item splitting, number reading and stamps on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.functions.stamps import name_stamp, stamp_name
from landfall.functions.text import answer_items, contains_phrase, is_blank, number_value, render_text
from landfall.operators.cohort import exclude_values
from landfall.survey import DEVELOPER_PHRASES, EXCLUDED_QUESTION_IDS, GENDER_TOKENS

BRANCHES = [
    ("I am a developer", True),
    ("Yes I am a developer by trade", True),
    ("I used to be a developer by trade, not now", True),
    ("I am a developer, sometimes", False),
    ("I am not a developer", False),
    ("i am a developer by profession", False),
    ("I am a developer\tby trade", True),
    ("x\nI am a developer", True),
    (None, None),
]

GENDERS = [
    ("Man", True),
    (" Woman ", True),
    ("Man or Woman", True),
    ("Man\tWoman", True),
    ("Man;Woman", False),
    ("woman", False),
    ("Manager", False),
    ("Wo-Man", False),
    ("", False),
    (None, None),
]


def _flags(spark, values, phrases):
    df = spark.createDataFrame([(v,) for v, _ in values], "v string")
    return [r["m"] for r in df.select(contains_phrase("v", phrases).alias("m")).collect()]


def test_developer_phrases(spark):
    assert _flags(spark, BRANCHES, DEVELOPER_PHRASES) == [k for _, k in BRANCHES]


def test_gender_tokens(spark):
    assert _flags(spark, GENDERS, GENDER_TOKENS) == [k for _, k in GENDERS]


def test_phrases_are_literal(spark):
    df = spark.createDataFrame([("a.c",), ("abc",)], "v string")
    got = [r["m"] for r in df.select(contains_phrase("v", ["a.c"]).alias("m")).collect()]
    assert got == [True, False]


def test_question_id_exclusion(spark):
    rows = [("QID16",), ("QID160",), ("qid16",), (" QID12",), (None,), ("QID131",), ("QID1",)]
    df = spark.createDataFrame(rows, "qid string")
    kept = [r["qid"] for r in exclude_values(df, "qid", EXCLUDED_QUESTION_IDS).collect()]
    assert kept == ["QID160", "qid16", " QID12", "QID1"]


def test_render_text(spark):
    # Made-up values with edge controls and inner spaces.
    rows = [(None,), ("   ",), ("\tx\t",), ("\x00a b\x1f",), ("NA",), (" x ",), ("a\nb",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r["t"] for r in df.select(render_text("v").alias("t")).collect()]
    assert got == ["", "", "x", "a b", "NA", " x ", "a\nb"]


def test_blank(spark):
    rows = [(None,), ("",), (" \t\n",), ("x",), (" ",)]
    df = spark.createDataFrame(rows, "v string")
    assert [r["b"] for r in df.select(is_blank("v").alias("b")).collect()] == [False, True, True, False, False]


def test_answer_items(spark):
    rows = [("Python;SQL;Python",), ("NA",), ("",), (None,), (";Go;;NA;go",), ("Developer, back-end;Designer",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r["i"] for r in df.select(answer_items("v").alias("i")).collect()]
    assert got == [["Python", "SQL"], [], [], None, ["Go", "go"], ["Developer, back-end", "Designer"]]


def test_number_value(spark):
    rows = [("5",), ("5.25",), (" 7 ",), ("NA",), (None,), ("1e5",), ("5.",), ("007",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r["n"] for r in df.select(number_value("v").alias("n")).collect()]
    assert got == [5.0, 5.25, None, None, None, None, None, 7.0]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_stamps_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [
            ("/d/data_20241210021320.zip",),
            ("/d/data_20240230000000.zip",),
            ("/d/DATA_20241210021320.ZIP",),
            ("/d/data_2024121002132.zip",),
        ]
        df = spark.createDataFrame(rows, "path string")
        got = df.select(F.unix_seconds(name_stamp("path")).alias("s")).collect()
        expected = int(dt.datetime(2024, 12, 10, 2, 13, 20, tzinfo=dt.timezone.utc).timestamp())
        assert [r["s"] for r in got] == [expected, None, None, None]
        ts = spark.createDataFrame([(expected,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert ts.select(stamp_name("t")).first()[0] == "data_20241210021320.zip"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_strict_utf8(spark):
    from landfall.functions.text import decode_utf8, is_utf8

    df = spark.createDataFrame([(bytearray("é ok".encode()),), (bytearray(b"bad \xff"),)], "b binary")
    assert [r[0] for r in df.select(is_utf8("b")).collect()] == [True, False]
    assert df.limit(1).select(decode_utf8("b")).first()[0] == "é ok"
    with pytest.raises(Exception, match="MALFORMED|Invalid"):
        df.select(decode_utf8("b")).collect()
