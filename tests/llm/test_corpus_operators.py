"""Operators over whole corpora, against brute force or the laws of their results."""

import collections
import math
import random

import numpy as np
import pytest

from landfall.llm import decontamination, graph, mixing, quotes, repeated_passages, sharding, similarity_join, token_counts


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts with copies, near copies and shared passages; also NULL, empty and periodic ones."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "e", "io", "ou")]
    made = [" ".join(rng.choices(words, k=rng.randrange(20, 900))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    for i in range(30):
        near = made[i % 6].split()
        for _ in range(1 + i % 4):
            near[rng.randrange(len(near))] = "changed"
        made.append(" ".join(near))
    made += [f"{t[:50]} {passage} {t[50:200]}" for t in made[10:25]]
    made += [None, "", "  ", "one two", "One  TWO", "ab " * 300, "x" * 500, made[0], made[0]]
    rows = [(i * 3 % 1000 + 1, t, f"s{i % 4}" if i % 7 else None) for i, t in enumerate(made)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def shingle_set(text, length):
    words = (text or "").lower().split()
    if len(words) < length:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + length]) for i in range(len(words) - length + 1))


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_all_pairs(corpus, length, percent):
    rows, documents = corpus
    sets = {i: shingle_set(t, length) for i, t, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    found = similarity_join.similar_groups(documents, length, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_frequent_shingles_keep_a_shared_key():
    rng = np.random.default_rng(4)
    for _ in range(300):
        size = int(rng.integers(8, 300))
        tokens = np.unique(rng.integers(0, 1 << 62, size).astype(np.uint64))
        other = np.unique(np.concatenate([tokens[rng.random(len(tokens)) > 0.06], rng.integers(0, 1 << 62, size // 20).astype(np.uint64)]))
        differing = len(np.setxor1d(tokens, other))
        if not differing or 3 * differing + 2 > len(tokens):
            continue
        keys = [similarity_join.index_keys(t[t % 10 == 0], t[t % 10 > 0], differing) for t in (tokens, other)]
        assert len(np.intersect1d(*keys))


@pytest.mark.parametrize("percent", [30, 50, 70])
def test_low_thresholds_keep_a_shared_key(percent):
    rng = np.random.default_rng(5)
    for size in [*range(2, 60), *range(400, 2400, 100)]:
        tokens = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        common = tokens[np.sort(rng.permutation(size)[: -(-percent * size // 100)])]
        keys = [np.concatenate([p[3] for p in similarity_join.set_parts(t, t % 10 > 0, percent)]) for t in (tokens, common)]
        assert len(common) == size or len(np.intersect1d(*keys))


def test_parts_that_share_many_keys_meet_once(spark):
    # parts 1 and 2 share all keys, part 3 has the even ones only
    rows = [(key, part, part) for key in range(40) for part in (1, 2, 3) if part < 3 or key % 2 == 0]
    placed = spark.createDataFrame(rows, "key long, part_id long, component long")
    folded = similarity_join._folded(placed)
    assert folded.count() == 5
    for table in (placed, folded):
        left = table.join(similarity_join._first_keys(table), "part_id")
        right = left.toDF(*[f"_{c}" for c in left.columns])
        met = left.join(right, (left["key"] == right["_key"]) & (left["component"] < right["_component"]) & similarity_join._not_met_before())
        assert sorted((r["part_id"], r["_part_id"]) for r in met.collect()) == [(1, 2), (1, 3), (2, 3)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 260)}}


@pytest.mark.parametrize("length", [200, 31])
def test_repeated_passages_equal_brute_force(corpus, length):
    rows, documents = corpus
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    starts = collections.Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    expected = {}
    for i, t in texts:
        covered = {k + j for k in range(len(t) - length + 1) if starts[t[k : k + length]] > 1 for j in range(length)}
        expected[i] = bytes(b for k, b in enumerate(t) if k not in covered)
    found = repeated_passages.cut_repeated(documents, length).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["spans"]) for r in found)


def test_leaks_are_found_whole_and_slightly_changed(spark, corpus):
    rows, _ = corpus
    item = " ".join(rows[3][1].split()[:40])
    changed = item.split()
    changed[1] = "other"
    documents = [(1, f"before {item} after"), (2, f"{' '.join(changed)} end"), (3, rows[4][1]), (4, None), (5, "tiny"), (6, item.upper())]
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "")], "item_id long, text string")
    documents = spark.createDataFrame(documents, "doc_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert sorted(found) == [1, 2, 6]
    assert found[1]["similarity"] == pytest.approx(1) and found[1]["first_word"] == 1
    assert {r["doc_id"] for r in decontamination.without_leaks(documents, benchmark).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def weighted_leaks(text, items):
    """Each item's best similarity to a window of the text, over all windows."""
    def runs(words, n):
        return collections.Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))

    split = {i: t.lower().split() for i, t in items}
    own = {i: runs(w, min(5, len(w))) for i, w in split.items()}
    held = collections.Counter(r for c in own.values() for r in c)
    weight = {r: math.log(1 + len(items) / n) for r, n in held.items()}
    unseen, words, best = math.log(1 + len(items)), text.lower().split(), {}
    for i, w in split.items():
        for at in range(max(1, len(words) - len(w) + 1)):
            window = runs(words[at : at + len(w)], min(5, len(w)))
            common = sum(n * weight[r] for r, n in (window & own[i]).items())
            total = sum(n * weight.get(r, unseen) for r, n in (window | own[i]).items())
            best[i] = max(best.get(i, 0), common / total if total else 0)
    return {i: s for i, s in best.items() if s >= 0.8}


def test_leaks_equal_a_scan_of_all_windows(spark, corpus):
    rng = random.Random(8)
    vocabulary = sorted({w for _, t, _ in corpus[0][:60] for w in t.split()})
    head = rng.choices(vocabulary, k=9)
    items = [(i, " ".join([*head[: 3 * (i % 4)], *rng.choices(vocabulary, k=rng.randrange(10, 60))])) for i in range(12)]
    items += [(20, "three short words"), (21, "la " * 30), (22, items[0][1])]
    texts = []
    for i in range(120):
        passage = items[i % len(items)][1].split()
        for _ in range(i % 5):
            at = rng.randrange(len(passage))
            # words put in, left out or changed
            passage[at : at + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(3))
            passage = passage or ["la"]
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randrange(40)) + passage + rng.choices(vocabulary, k=rng.randrange(40))))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = collections.defaultdict(dict)
    for r in decontamination.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect():
        found[r["doc_id"]][r["item_id"]] = max(r["similarity"], found[r["doc_id"]].get(r["item_id"], 0))
    for i, text in enumerate(texts):
        assert found[i] == pytest.approx(weighted_leaks(text, items), abs=1e-6)


def test_every_copy_of_an_item_in_a_document_is_found(spark, corpus):
    item = " ".join(corpus[0][3][1].split()[:40])
    documents = spark.createDataFrame([(1, f"a {item} b c {item} d {item}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = decontamination.find_leaks(documents, benchmark).collect()
    assert sorted((r["first_word"], r["n_words"]) for r in found) == [(1, 40), (43, 40), (84, 40)]


def test_mix_meets_filled_targets(spark, corpus):
    _, documents = corpus
    rows = documents.select("doc_id", "source", mixing.word_count("text").alias("size")).checkpoint()
    mixed = mixing.mix_documents(rows).toPandas()
    sizes = mixed.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"))
    weights = dict(zip(sizes.index, [3, 1, 2, 3, 1], strict=True))
    left, open_sources, expected = 1.5 * sizes["size"].sum(), set(weights), {}
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * sizes["size"][s]}
        for s in full or open_sources:
            expected[s] = 2.0 * sizes["size"][s] if full else level * weights[s]
        left -= sum(expected[s] for s in full)
        open_sources = open_sources - full if full else set()
    for s, target in expected.items():
        assert sizes["target"][s] == pytest.approx(target)
    assert mixed["copies"].between(0, 2).all()
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed["source"].fillna("")).sum()
    assert all(abs(taken["" if s is None or s != s else s] - t) <= mixed["size"].max() / 2 + 1 for s, t in expected.items())
    again = mixing.mix_documents(rows.repartition(2)).toPandas()
    assert sorted(zip(mixed["doc_id"], mixed["copies"], strict=True)) == sorted(zip(again["doc_id"], again["copies"], strict=True))


def test_shards_are_even_and_keep_groups(corpus):
    rows, documents = corpus
    placed = sharding.text_shards(documents, 5).toPandas()
    load = placed["text"].fillna("").str.encode("utf-8").str.len().add(16).groupby(placed["shard"]).sum()
    assert load.max() - load.min() < 0.02 * load.sum()
    assert placed.groupby(placed["text"].fillna(""))["shard"].nunique().max() == 1
    assert len(placed) == len(rows)


def test_token_counts_across_blocks(spark, tmp_path):
    rng = random.Random(5)
    lengths = [[rng.choice([0, 1, 2, 3, 40]) for _ in range(50)], [7], []]
    for i, own in enumerate(lengths):
        tokens = [t for n in own for t in [*[9] * n, 0]]
        np.array(tokens[: -1 if i == 1 else None], "<u2").tofile(tmp_path / f"{i}.bin")
    found = token_counts.document_token_counts(spark, str(tmp_path), 0, block_tokens=8).collect()
    for i, own in enumerate(lengths):
        mine = sorted((r["document"], r["n_tokens"]) for r in found if r["path"].endswith(f"/{i}.bin"))
        assert mine == list(enumerate(own))


def test_quotes_rebuild_a_reply_tree(spark):
    # invented mail, for this test only
    mail = [
        ("m", "1", 1, "ann", "Shall we meet?\n\nOn Monday?"),
        ("m", "2", 2, "bob", "> On  monday?\n\nMonday suits me."),
        ("m", "3", 3, "cem", "> Shall we meet?\n\nNo."),
        ("m", "4", 4, "ann", "> > On Monday?\n>\n> Monday suits\n> me.\n\nGood."),
        ("m", "5", 5, "dee", "> never written\n\nHello"),
        ("n", "1", 9, None, None),
        ("m", "5", 5, "dee", "> never written\n\nHello"),
    ]
    linked = quotes.link_quotes(spark.createDataFrame(mail, "mailbox string, message_id string, sent int, sender string, text string"))
    found = {(r["mailbox"], r["message_id"]): (r["conversation_id"], r["depth"], r["parent_id"], r["text"]) for r in linked.collect()}
    assert found == {
        ("m", "1"): ("1", 0, None, "Shall we meet?\n\nOn Monday?"),
        ("m", "2"): ("1", 1, "1", "Monday suits me."),
        ("m", "3"): ("1", 1, "1", "No."),
        ("m", "4"): ("1", 2, "2", "Good."),
        ("m", "5"): ("5", 0, None, "Hello"),
        ("n", "1"): ("1", 0, None, ""),
    }


def test_one_text_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    # repeated and missing ids: a copy goes, a text of its own never does
    rows = [(1, long, "a"), (1, other, "b"), (2, long, "c"), (None, long, "d"), (None, "alone here", "e"), (3, other + " end", "f"),
            (4, "twice the same", "g"), (4, "twice the same", "g"), (5, None, "h"), (5, None, "h"), (6, "", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    kept = similarity_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["_key"] for r in kept.collect()) == ["a", "b", "e", "g", "h", "h", "i"]
    assert similarity_join.one_of_each_group(docs.limit(0)).count() == 0


def test_trimmed_quotes_find_their_paragraph(spark):
    # invented mail, for this test only
    mail = [
        ("1", 1, "The build is slow.\nThe tests are slower. Can we cut\nthem in half?"),
        ("2", 2, "Thanks."),
        ("3", 3, "> The tests are slower. Can we cut\n\nYes."),
        ("4", 4, "> Can we cut them in half?\n\nNo.\n\nThanks."),
        ("5", 5, "> No.\n> Thanks.\n\nWhy not?"),
        ("6", 6, "> > The build is slow.\n> Yes.\n\nIt is."),
        ("7", 7, "> the build\n\nParts of sentences are not looked up."),
    ]
    mail = spark.createDataFrame(mail, "message_id string, sent int, text string")
    linked = quotes.link_quotes(mail.selectExpr("'m' AS mailbox", "message_id", "sent", "'ann' AS sender", "text"))
    parents = {r["message_id"]: r["parent_id"] for r in linked.collect()}
    assert parents == {"1": None, "2": None, "3": "1", "4": "1", "5": "4", "6": "3", "7": None}


def test_columns_of_any_name_survive(spark):
    names = ["_row", "_copies", "row", "copies", "target", "_shard", "_own", "own", "group", "_leaking", "text_hash", "_text", "a.b"]
    rows = [(i, f"some words of text {i}", "s", *range(len(names))) for i in range(20)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    item = spark.createDataFrame([(1, rows[3][1])], "item_id long, text string")
    clean = decontamination.without_leaks(documents, item)
    assert sorted(map(tuple, clean.collect())) == rows[:3] + rows[4:]
    assert set(map(tuple, mixing.repeat_to_mix(documents).collect())) <= set(rows)
    placed = sharding.text_shards(documents, 3)
    assert placed.columns == [*documents.columns, "shard"]
    assert sorted(tuple(r)[:-1] for r in placed.collect()) == rows
