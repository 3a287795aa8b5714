"""Phrase matching and text rendering agree with plain Python on generated text."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.functions.text import CONTROL_CHARS, contains_phrase, render_text
from landfall.survey import DEVELOPER_PHRASES, GENDER_TOKENS

WS = "[ \t\n\x0b\f\r]"
PIECES = ["Man", "Woman", "man", "I am a developer", "I used to be a developer", " ", "\t", "\n", ";", ",", "x", "\x00", "é", " ", ""]
TEXT = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)


def python_match(value, phrases):
    if value is None:
        return None
    alternation = "|".join(re.escape(p) for p in phrases)
    return re.search(f"(?:^|{WS})(?:{alternation})(?:{WS}|\\Z)", value) is not None


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_phrase_match_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        contains_phrase("v", DEVELOPER_PHRASES).alias("d"), contains_phrase("v", GENDER_TOKENS).alias("g")
    ).collect()
    assert [r["d"] for r in got] == [python_match(v, DEVELOPER_PHRASES) for v in values]
    assert [r["g"] for r in got] == [python_match(v, GENDER_TOKENS) for v in values]


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_render_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(render_text("v")).collect()]
    assert got == ["" if v is None else v.strip(CONTROL_CHARS) for v in values]


ROWS = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "s3", "s4"]), st.integers(1, 4), st.sampled_from([None, "a", "b"]),
              st.sampled_from([None, "x"])),
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(rows=ROWS)
def test_state_changes_agree_with_python(spark, rows):
    from landfall.operators import history

    df = spark.createDataFrame(rows, "snapshot string, k long, v string, w string")
    got = sorted(tuple(r) for r in history.state_changes(df, "k", ["v", "w"]).collect())
    with pytest.MonkeyPatch.context() as patch:
        # the same snapshots spread over several mask columns
        patch.setattr(history, "WORD_BITS", 2)
        assert sorted(tuple(r) for r in history.state_changes(df, "k", ["v", "w"]).collect()) == got
    snaps = sorted({r[0] for r in rows})
    state = {}
    for s, k, v, w in rows:
        state.setdefault((s, k), set()).add((v, w))
    expected = []
    for prev, cur in zip(snaps, snaps[1:]):
        for k in sorted({k for (s, k) in state if s in (prev, cur)}):
            before, now = state.get((prev, k)), state.get((cur, k))
            if before is None:
                expected.append((cur, k, "added"))
            elif now is None:
                expected.append((cur, k, "removed"))
            elif before != now:
                expected.append((cur, k, "changed"))
    assert got == sorted(expected)


def test_growth_and_membership_agree_with_python(spark, monkeypatch):
    import random

    import landfall.plans.history as history
    from landfall.survey import ANSWER_COLUMNS

    rng = random.Random(7)
    snaps = ["s1", "s2", "s3", "s4", "s5"]
    rows = []
    for rid in range(1, 60):
        for s in snaps:
            if rng.random() < 0.6:
                dev = rng.random() < 0.7
                for _ in range(rng.choice([1, 1, 2])):
                    vals = {c: None for c in ANSWER_COLUMNS}
                    vals.update(MainBranch="I am a developer" if dev else "I am learning", Gender="Man")
                    rows.append((rid, s, *[vals[c] for c in ANSWER_COLUMNS]))
    schema = "ResponseId long, snapshot string, " + ", ".join(f"{c} string" for c in ANSWER_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    present = {s: {r[0] for r in rows if r[1] == s} for s in snaps}
    cohort = {s: {r[0] for r in rows if r[1] == s and r[2] == "I am a developer"} for s in snaps}
    growth = []
    for k, s in enumerate(snaps):
        earlier = set().union(*[present[x] for x in snaps[:k]]) if k else set()
        dropped = len(present[snaps[k - 1]] - present[s]) if k else 0
        growth.append((s, sum(1 for r in rows if r[1] == s), len(present[s]), len(present[s] - earlier), dropped))
    changes = [(s, len(cohort[s]), len(cohort[s] - cohort[p]), len(cohort[p] - cohort[s])) for p, s in zip(snaps, snaps[1:])]
    for bits in (62, 2, 1):
        monkeypatch.setattr("landfall.operators.history.WORD_BITS", bits)
        assert sorted(tuple(r) for r in history.snapshot_growth(df).collect()) == growth
        assert sorted(tuple(r) for r in history.cohort_membership_changes(df).collect()) == changes


def test_history_holds_every_snapshot(spark):
    """70 snapshots, more than one mask column holds; versions leave and return."""
    import random

    from landfall.operators.history import validity_periods

    rng = random.Random(3)
    snaps = [f"s{i:02d}" for i in range(70)]
    rows = [(s, k, v) for s in snaps for k in (1, 2, None) for v in ("a", None) if rng.random() < 0.7]
    df = spark.createDataFrame(rows + rows[:20], "snapshot string, k long, v string")
    periods = [tuple(r) for r in validity_periods(df, ["k", "v"]).collect()]
    for s in snaps:
        valid = [(k, v) for since, until, k, v in periods if since <= s and (until is None or until > s)]
        assert sorted(valid, key=repr) == sorted({(k, v) for t, k, v in rows if t == s}, key=repr)
    assert validity_periods(df.limit(0), ["k", "v"]).collect() == []


@settings(max_examples=10, deadline=None)
@given(ids=st.lists(st.integers(0, 1 << 22), min_size=1, max_size=60))
def test_serial_id_gaps_agree_with_python(spark, ids):
    from landfall.plans.store import serial_id_gaps

    df = spark.createDataFrame([(i,) for i in ids], "response_id long")
    present = sorted(set(ids))
    expected = [(a + 1, b - 1) for a, b in zip(present, present[1:]) if b > a + 1]
    assert sorted(tuple(r) for r in serial_id_gaps(df).collect()) == expected
