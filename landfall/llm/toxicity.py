"""Toxicity by a lexicon that also catches misspelled terms, and by the context of what it finds.

The lexicon is learnt from labelled documents: words and word stems that toxic
ones hold far more often than others. Its terms form a trie, and the trie is
intersected with Levenshtein automata: one table tells, letter by letter,
whether a word is a term or one edit away from it. All words of a batch walk
through that table side by side.

Hits add up within a window of text, where those in quotations count little,
so a text that reports an insult differs from one that insults. A document's
score follows from its worst window and from all its hits.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.texts import Texts, map_texts
from landfall.workspace import new_run_dir, read_table

#: Labelled documents that the lexicon and the scores are learnt from, and the longest lexicon.
SAMPLE_ROWS = 6_000
MAX_TERMS = 500
#: A term stands in this share of the toxic documents at least, and this much more often (log of the ratio) than elsewhere.
LEAST_SHARE = 0.03
LEAST_WEIGHT = 1.5
#: Lengths of stems. Terms of MISSPELT_FROM letters or more are also found one edit away.
STEMS = range(4, 9)
MISSPELT_FROM = 5
#: Weight of a misspelling that no labelled document holds.
UNSEEN = 3.0
#: Characters whose hits add up, and what a hit within a quotation counts.
WINDOW = 200
QUOTED = 0.1
ACCEPTED = 0.7
_QUOTATION = re.compile(r'"[^"\n]{1,300}"|“[^”\n]{1,300}”|„[^“\n]{1,300}“|«[^»\n]{1,300}»|^>.*$', re.M)
_PIECE_BYTES = 1 << 20
_CODES = 0x110000
_DEAD = 0


class Term(NamedTuple):
    """A word, or with ``stem`` the start of words, and its weight as it is and misspelled; 0 is never reported."""

    text: str
    stem: bool
    weight: float
    misspelt: float


class Automaton(NamedTuple):
    """States by symbols. ``found`` is 2 * term + edits of a word that ends in a state, or -1; no word leaves a ``final`` one."""

    symbols: np.ndarray
    steps: np.ndarray
    found: np.ndarray
    final: np.ndarray


def build_automaton(terms: list[Term]) -> Automaton:
    """The trie of ``terms``, intersected with the automata of all words at most one edit away."""
    letters = sorted({c for t in terms for c in t.text})
    symbol = {c: i + 2 for i, c in enumerate(letters)}
    children: list[dict[int, int]] = [{}]
    ends: dict[int, list[int]] = defaultdict(list)
    for i, term in enumerate(terms):
        node = 0
        for c in term.text:
            if symbol[c] not in children[node]:
                children[node][symbol[c]] = len(children)
                children.append({})
            node = children[node][symbol[c]]
        ends[node].append(i)
    stem_at = {node: i for node, owned in ends.items() for i in owned if terms[i].stem}

    def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Adds letters left out, and drops what an equal node with fewer edits covers."""
        every = states | {(child, 1) for node, edits in states if not edits for child in children[node].values()}
        every = {(node, edits) for node, edits in every if not edits or (node, 0) not in every}
        exact = {(node, edits) for node, edits in every if not edits and node in stem_at}
        return frozenset(exact or every)

    def after(states: frozenset[tuple[int, int]], letter: int) -> frozenset[tuple[int, int]]:
        following = set()
        for node, edits in states:
            if node in stem_at:
                following.add((node, edits))
            if letter in children[node]:
                following.add((children[node][letter], edits))
            if not edits:
                following.add((node, 1))
                following.update((child, 1) for child in children[node].values())
        return closed(following)

    def best(states: frozenset[tuple[int, int]]) -> int:
        hits = [(edits, i) for node, edits in states for i in ends.get(node, []) if (terms[i].misspelt if edits else terms[i].weight) > 0]
        return min(((edits, -terms[i].weight, 2 * i + edits) for edits, i in hits), default=(0, 0, -1))[2]

    known, waiting = {frozenset(): _DEAD}, [closed({(0, 0)})]
    known[waiting[0]] = 1
    steps, found, final = [[_DEAD] * (len(letters) + 2)], [-1], [True]
    for states in waiting:  # grows meanwhile
        row = [_DEAD]
        settled = all(node in stem_at and (not edits or not children[node]) for node, edits in states)
        for letter in range(1, len(letters) + 2):
            following = frozenset() if settled else after(states, letter)
            if following not in known:
                known[following] = len(known)
                waiting.append(following)
            row.append(known[following])
        steps.append(row)
        found.append(best(states))
        final.append(settled)
    symbols = np.array([chr(c).isalnum() for c in range(_CODES)], dtype=np.uint16)
    for c, s in symbol.items():
        for form in {c, c.upper(), c.title()}:
            if len(form) == 1:
                symbols[ord(form)] = s
    return Automaton(symbols, np.array(steps, dtype=np.int32), np.array(found, dtype=np.int32), np.array(final))


def _pieces(data: np.ndarray) -> list[tuple[int, int]]:
    """Cuts of a very long text, at spaces or line breaks."""
    cuts = [0]
    while len(data) - cuts[-1] > _PIECE_BYTES:
        end, size = cuts[-1], _PIECE_BYTES
        while end == cuts[-1]:
            breaks = np.flatnonzero(data[end : end + size] <= 32)
            end, size = end + (int(breaks[-1]) + 1 if len(breaks) else 0 if end + size < len(data) else size), 2 * size
        cuts.append(min(end, len(data)))
    return list(zip(cuts, [*cuts[1:], len(data)], strict=True))


def find_terms(texts: Texts, automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where words match: index of the text, place in it in code points, and what was ``found``; and each text's word count."""
    owners, places, hits = [], [], []
    words, before = np.zeros(len(texts), dtype=np.int64), 0
    for a, b in _pieces(texts.data):
        data = texts.data[a:b]
        bounds = np.clip(texts.bounds - a, 0, b - a)
        first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
        # each text is followed by a symbol that ends its last word
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        line = np.zeros(len(codes) + len(texts) + 1, dtype=np.uint16)
        line[np.arange(len(codes)) + owner + 1] = automaton.symbols[codes]
        starts = np.flatnonzero((line[1:] > 0) & (line[:-1] == 0)) + 1
        edges = first + np.arange(len(texts) + 1) + 1
        words += np.diff(np.searchsorted(starts, edges))
        at, state, step = starts, np.ones(len(starts), dtype=np.int32), 0
        while len(at):
            symbol = line[np.minimum(at + step, len(line) - 1)]
            over = automaton.final[state] | (symbol == 0)
            result = automaton.found[state[over]]
            mine = at[over][result >= 0]
            texts_of = np.searchsorted(edges, mine, "right") - 1
            owners.append(texts_of)
            places.append(mine - edges[texts_of] + before)
            hits.append(result[result >= 0])
            at, state, step = at[~over], automaton.steps[state[~over], symbol[~over]], step + 1
            alive = state != _DEAD
            at, state = at[alive], state[alive]
        before += len(codes) if len(texts) == 1 else 0
    owners, places, hits = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (owners, places, hits))
    order = np.lexsort((places, owners))
    return owners[order], places[order], hits[order], words


def context_scores(text: str, places: list[int], weights: list[float]) -> tuple[float, float]:
    """Weight of the worst window of ``text``, and of all hits; hits at ascending ``places``."""
    quotations = [m.span() for m in _QUOTATION.finditer(text)]
    counted, q = [], 0
    for place, weight in zip(places, weights, strict=True):
        while q < len(quotations) and quotations[q][1] <= place:
            q += 1
        quoted = q < len(quotations) and quotations[q][0] <= place
        counted.append(weight * (QUOTED if quoted else 1))
    worst = inside = 0.0
    start = 0
    for place, weight in zip(places, counted, strict=True):
        inside += weight
        while places[start] <= place - WINDOW:
            inside -= counted[start]
            start += 1
        worst = max(worst, inside)
    return worst, sum(counted)


class Lexicon(NamedTuple):
    terms: list[Term]
    automaton: Automaton
    #: Of the logistic function of a document's features.
    factors: np.ndarray

    def features(self, texts: Texts) -> np.ndarray:
        """Per text: 1, and the damped weights of its worst window, of all its hits, and of its hits by length."""
        owners, places, hits, words = find_terms(texts, self.automaton)
        out = np.zeros((len(texts), 4))
        out[:, 0] = 1
        weights = np.array([w for t in self.terms for w in (t.weight, t.misspelt)] or [0.0])[hits]
        for i in np.unique(owners):
            a, b = np.searchsorted(owners, [i, i + 1])
            text = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().decode("utf-8", "replace")
            worst, total = context_scores(text, places[a:b].tolist(), weights[a:b].tolist())
            out[i, 1:] = np.log1p([worst, total, 100 * total / words[i]])
        return out

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.factors, -30, 30)))


def _terms(sample: DataFrame, n_toxic: int, n_others: int) -> list[Term]:
    """Words and stems that mark toxic documents. Of a word and its stems, the one that tells most stays."""
    def forms(word: Column) -> Column:
        stems = [F.when(F.length(word) >= n, F.substring(word, 1, n)) for n in STEMS]
        # a word of more than twice a stem's length is no term as a whole
        return F.array(*stems, F.when(F.length(word).between(3, 2 * STEMS[-1]), F.concat(word, F.lit("$"))))

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1))
    each = sample.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(words, forms)))).alias("form"))
    found = (
        each.where("form IS NOT NULL")
        .groupBy("form")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("others"))
        .where(F.col("toxic") >= max(3, LEAST_SHARE * n_toxic))
    )
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("others") + 0.5) / (n_others + 1)))
    # at most a few dozen forms a term, so this keeps all that may matter
    best = found.withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc(F.col("weight") * F.col("toxic")), "form")
    rows = [(r["toxic"] * r["weight"], r["form"], r["weight"]) for r in best.limit(40 * MAX_TERMS).collect()]
    chosen: list[Term] = []
    taken: set[str] = set()
    # equal figures mean equal documents: then the longest form is the most precise
    for _, form, weight in sorted(rows, key=lambda r: (-round(r[0], 6), -len(r[1]), r[1])):
        stem = not form.endswith("$")
        starts = {form[:n] for n in range(1, len(form) + 1)}
        if starts.isdisjoint(t.text for t in chosen if t.stem) and form not in taken:
            text = form.rstrip("$")
            chosen.append(Term(text, stem, weight, UNSEEN if len(text) >= MISSPELT_FROM else 0.0))
            taken |= starts
        if len(chosen) == MAX_TERMS:
            break
    return chosen


def _logistic(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Factors of a logistic regression by Newton's method, kept small by a penalty."""
    factors = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ factors, -30, 30)))
        slope = features.T @ (p - toxic) + 0.01 * factors
        bend = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(len(factors))
        change = np.linalg.solve(bend, slope)
        factors -= change * min(1, 5 / max(1e-9, np.abs(change).max()))
    return factors


def learn_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit terms, the weights of their misspellings, and scores to at most SAMPLE_ROWS labelled documents."""
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "toxicity")
    picked = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(SAMPLE_ROWS)
    )
    documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").repartition(spark.sparkContext.defaultParallelism).write.parquet(folder)
    sample = spark.read.parquet(folder)
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_others = counts.get(1, 0), counts.get(0, 0)
    terms = _terms(sample, n_toxic, n_others) if n_toxic else []
    first = spark.sparkContext.broadcast(tuple(build_automaton(terms)))

    def misspelt(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        owners, _, hits, _ = find_terms(texts, Automaton(*first.value))
        pairs = np.unique(np.stack([owners, hits]), axis=1)
        pairs = pairs[:, pairs[1] % 2 == 1]
        return pa.RecordBatch.from_arrays([batch.column("toxic").take(pa.array(pairs[0])), pa.array(pairs[1] // 2)], names=["toxic", "term"])

    seen: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for row in map_texts(sample.select("toxic", "text"), "text", misspelt, "toxic int, term long").groupBy("toxic", "term").count().collect():
        seen[row["term"]][row["toxic"]] = row["count"]
    for i, (others, toxic) in seen.items():
        ratio = (toxic + 1) / (n_toxic + 1) / (others / (n_others + 1) + math.exp(-UNSEEN) / (n_toxic + 1))
        weight = min(math.log(ratio), terms[i].weight)
        terms[i] = terms[i]._replace(misspelt=weight if weight >= LEAST_WEIGHT else 0.0)
    lexicon = Lexicon(terms, build_automaton(terms), np.zeros(4))
    shared = _shared(spark, lexicon)

    def features(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        found = _received(shared.value).features(texts)
        return pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, found.T)], names=["toxic", "a", "b", "c", "d"])

    known = map_texts(sample.select("toxic", "text"), "text", features, "toxic int, a double, b double, c double, d double").toArrow()
    known = np.stack([known[c].to_numpy() for c in known.column_names], axis=1)
    known = known[np.lexsort(known.T)]
    return lexicon._replace(factors=_logistic(known[:, 1:], known[:, 0]) if len(known) else np.array([-30.0, 0, 0, 0]))


def _shared(spark, lexicon: Lexicon):
    """The lexicon as plain values, which executors read without this package."""
    return spark.sparkContext.broadcast(([tuple(t) for t in lexicon.terms], tuple(lexicon.automaton), lexicon.factors))


def _received(values: tuple) -> Lexicon:
    terms, automaton, factors = values
    return Lexicon([Term(*t) for t in terms], Automaton(*automaton), factors)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``toxicity``: how likely the labels' ``toxic`` would be 1, from 0 to 1.

    The score depends on the whole text alone; a NULL text counts as empty.
    Other columns pass through; one named ``toxicity`` is replaced. Without
    labelled documents every score is 0.
    """
    shared = _shared(documents.sparkSession, learn_lexicon(documents, labels))
    through = [f for f in documents.schema.fields if f.name != "toxicity"]
    schema = T.StructType([*through, T.StructField("toxicity", T.DoubleType())])

    def make(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        score = _received(shared.value).score(texts)
        return pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in through), pa.array(score)], names=schema.names)

    return map_texts(documents.select([f.name for f in through]), "text", make, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in three, by the CRC of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores_job(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(documents, labels).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= ACCEPTED).cast("int").alias("predicted"),
    )
