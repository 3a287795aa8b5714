"""Misspelled terms against edit distances, context, and accuracy on held-out labels.

Insults in these texts are made up for the tests.
"""

import itertools

import numpy as np
import pytest

from landfall.llm import toxicity
from landfall.llm.texts import Texts
from landfall.llm.toxicity import Term, build_automaton, context_scores, find_terms, score_toxicity, toxicity_scores_job


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def texts(*values):
    data = [v.encode() for v in values]
    return Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


def test_words_and_stems_up_to_one_edit_away():
    terms = [Term("abcab", False, 5, 3), Term("abc", False, 6, 0), Term("bacca", True, 4, 2)]
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("abc", repeat=n)]
    words += ["ABCAB", "abcäb", "abcab1", "xbacca", "baccaxyzxyz", "bacxayz"]
    owners, places, found, counts = find_terms(texts(" ".join(words), "abcab", "cab"), build_automaton(terms))

    def best(word):
        options = []
        for i, t in enumerate(terms):
            forms = [word[:n] for n in range(len(word) + 1)] if t.stem else [word]
            least = min(edits(f, t.text) for f in forms)
            if least == 0 or least == 1 and t.misspelt:
                options.append((least, -t.weight, 2 * i + least))
        return min(options)[2] if options else None

    starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]]).tolist()
    want = [(0, s, best(w.lower())) for s, w in zip(starts, words, strict=True) if best(w.lower()) is not None] + [(1, 0, 0)]
    assert list(zip(owners.tolist(), places.tolist(), found.tolist(), strict=True)) == want
    assert counts.tolist() == [len(words), 1, 1]


@pytest.mark.parametrize("gap", [" ", "-"])
def test_very_long_texts_are_scanned_whole(monkeypatch, gap):
    monkeypatch.setattr(toxicity, "_PIECE_BYTES", 64)
    text = gap.join(["größe", "abcab"] * 300)
    _, places, found, counts = find_terms(texts(text), build_automaton([Term("abcab", False, 5, 3)]))
    assert places.tolist() == [i for i in range(len(text)) if text.startswith("abcab", i)]
    assert set(found.tolist()) == {0} and counts.tolist() == [600]


def test_quotations_count_little():
    plain, quoted = 'you fool, you fool', 'they wrote "fool" and «fool»'

    def at(text):
        return [i for i in range(len(text)) if text.startswith("fool", i)]

    assert context_scores(plain, at(plain), [5.0, 5.0]) == (10.0, 10.0)
    assert context_scores(quoted, at(quoted), [5.0, 5.0]) == pytest.approx((1.0, 1.0))
    far = "fool" + " " * 500 + "fool"
    assert context_scores(far, at(far), [5.0, 5.0]) == (5.0, 10.0)


def test_learns_misspellings_and_context(spark):
    calm = "the garden has {} green trees and a small house by the lake"
    rude = "you are a blockhead number {} and a complete nincompoop"
    rows = [(i, (rude if i % 4 == 0 else calm).format(i), int(i % 4 == 0)) for i in range(200)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    new = {
        1000: "what a blokhead, what a nincompop", 1001: "a green house by the lake", 1002: None, 1003: "",
        1004: 'the word "nincompoop" is old, and has a small entry here', 1005: "BLOCKHEAD! NINCOMPOOP!",
    }
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in [*((i, t) for i, t, _ in rows), *new.items()]], "doc_id long, text string, toxicity double")
    scored = score_toxicity(docs, labels)
    assert scored.columns == ["doc_id", "text", "toxicity"]
    score = {r["doc_id"]: r["toxicity"] for r in scored.where("doc_id >= 1000").collect()}
    assert score[1000] > 0.7 and score[1005] > 0.7
    assert max(score[1001], score[1002], score[1003], score[1004]) < 0.5


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [round(r["toxicity"], 6) for r in score_toxicity(docs, none).collect()] == [0, 0]
    assert score_toxicity(docs.limit(0), none).count() == 0


def test_held_out_labels(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity_scores_job(spark, path)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    found = {(r["toxic"], r["predicted"]): r["count"] for r in scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] >= 0.85 * (found[1, 1] + found.get((1, 0), 0))
    assert found.get((0, 1), 0) <= 0.01 * found[0, 0]
