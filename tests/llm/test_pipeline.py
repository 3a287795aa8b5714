"""The stages from raw documents to a sharded mix, each by itself and all together."""

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents: prose, its copies, junk, a benchmark passage, NULLs and repeated ids."""
    rng = random.Random(6)
    words = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]
    prose = [" ".join(rng.choices(words, k=rng.randrange(80, 200))) for _ in range(60)]
    item = " ".join(rng.choices(words, k=40))
    texts = [*prose, prose[0], prose[1] + " end", prose[2], f"{prose[3][:300]} {item} {prose[4][:300]}", "short", "a b c " * 50, None, ""]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    rows.append((None, " ".join(rng.choices(words, k=90)), None, None, None))
    rows.append((5, " ".join(rng.choices(words, k=90)), "en", "s1", 0))
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(50)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, spark.createDataFrame(rows, SCHEMA)


def test_low_quality_goes_and_prose_stays(spark, tables):
    folder, rows, docs = tables
    kept = STAGES["quality rules"](spark, docs, folder)
    assert kept.columns == docs.columns
    left = [tuple(r) for r in kept.collect()]
    assert set(left) <= set(rows) and len(left) == len(set(left))
    assert not {r[0] for r in left} & {64, 65, 66, 67}
    assert len(left) >= 0.9 * (len(rows) - 4)


def test_one_document_of_each_group_stays(spark, tables):
    folder, rows, docs = tables
    kept = STAGES["near duplicates"](spark, docs, folder)
    assert kept.columns == docs.columns
    left = [r["text"] for r in kept.collect()]
    assert len(left) == len(rows) - 3
    assert {t for t in left if t} >= {r[1] for r in rows[3:60]}


def test_only_leaking_documents_go(spark, tables):
    folder, rows, docs = tables
    kept = STAGES["benchmark leaks"](spark, docs, folder)
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(repr(r) for r in rows if r[0] != 63)


def test_mix_repeats_whole_rows(spark, tables):
    folder, rows, docs = tables
    mixed = STAGES["source mix"](spark, docs, folder)
    assert mixed.columns == docs.columns
    taken = [tuple(r) for r in mixed.collect()]
    assert set(taken) <= set(rows) and max(map(taken.count, taken)) <= 2
    words = [sum(len((r[1] or "").split()) for r in part) for part in (taken, rows)]
    assert words[0] == pytest.approx(1.5 * words[1], rel=0.05)


def test_shards_hold_every_row(spark, tables):
    folder, rows, docs = tables
    placed = STAGES["shards"](spark, docs, folder).collect()
    assert sorted(repr(tuple(r)[:-1]) for r in placed) == sorted(map(repr, rows))
    assert {r["shard"] for r in placed} <= set(range(corpus_pipeline.SHARDS))


def test_all_stages_in_order(spark, tables):
    folder, rows, docs = tables
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard"]
    texts = {r["text"] for r in result.collect()}
    assert texts and texts <= {r[1] for i, r in enumerate(rows) if i not in (63, 64, 65, 66, 67)}
