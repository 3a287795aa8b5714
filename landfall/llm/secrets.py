"""Secret scans: known credential patterns, and strings too random for their alphabet.

Beside three fixed patterns, every long unbroken token is a candidate. A
window slides over each candidate's runs of one character class (hex digits,
letters of one case with digits, or of both cases) while character counts are updated by one step at a
time; windows whose Shannon entropy reaches the class's threshold are merged
into ``entropy`` spans. An allow list suppresses random-looking strings that
are no secrets.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.workspace import read_table

#: Patterns with a fixed form, in the order that breaks ties between spans of one start.
KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20


class CharacterClass(NamedTuple):
    runs: re.Pattern
    window: int
    bits: float
    #: A run without a match of each of these is of another class.
    holds: tuple[re.Pattern, ...] = ()


_LOWER, _UPPER, _DIGIT = re.compile("[a-z]"), re.compile("[A-Z]"), re.compile("[0-9]")
#: Windows of one class count as random from this many bits a character on. About 99 of 100 random
#: strings of 20 characters reach the bits of their alphabet. The last class adds strings of one case
#: with separators, where long names are common and only high entropy tells keys apart.
CLASSES = (
    CharacterClass(re.compile(r"[0-9a-fA-F]{20,}"), 20, 2.9),
    CharacterClass(re.compile(r"[a-z0-9]{20,}"), 20, 3.4, (_DIGIT,)),
    CharacterClass(re.compile(r"[A-Z0-9]{20,}"), 20, 3.4, (_DIGIT,)),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 20, 3.64, (_LOWER, _UPPER)),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 4.2),
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Random-looking strings that are no secrets: UUIDs, and tokens without a digit, such as paths and long names.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"[A-Za-z/_=-]*"),
)


def random_windows(run: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Merged spans of ``run`` covered by windows of at least ``bits`` entropy a character.

    The sum of c * log2(c) over the window's character counts changes in two
    terms per step, and the entropy is log2(window) minus its mean. A step
    counts the new character before the old one leaves.
    """
    cost = [0.0] + [c * math.log2(c) for c in range(1, window + 2)]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(run, 1):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += cost[c + 1] - cost[c]
        start = end - window
        if start > 0:
            c = counts[run[start - 1]]
            counts[run[start - 1]] = c - 1
            total += cost[c - 1] - cost[c]
        if start >= 0 and math.log2(window) - total / window >= bits - 1e-9:
            if spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with overlapping or touching ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of every secret in ``text``, ordered; positions count code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    extra = []
    for m in _CANDIDATE.finditer(text):
        candidate = m[0]
        if any(a.fullmatch(candidate) for a in ALLOWED):
            continue
        for kind in CLASSES:
            for run in kind.runs.finditer(candidate):
                if not all(p.search(run[0]) for p in kind.holds):
                    continue
                offset = m.start() + run.start()
                extra.extend((offset + a, offset + b) for a, b in random_windows(run[0], kind.window, kind.bits))
    return sorted([*found, *((a, 3, b) for a, b in merged(extra))])


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: an array of (kind, start, end), ordered by start, then kind.

    Each row is scanned by itself over its whole text; a NULL or empty text
    has an empty array. Other columns pass through; one named ``secrets`` is
    replaced.
    """
    through = [f for f in documents.schema.fields if f.name != "secrets"]
    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long")
    schema = T.StructType([*through, T.StructField("secrets", T.ArrayType(span))])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "")]
                for t in batch.column(text)
            ]
            columns = [batch.column(f.name) for f in through]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, arrow)], names=schema.names)

    return documents.select([f.name for f in through]).mapInArrow(run, schema)


def secret_digests(scanned: DataFrame) -> DataFrame:
    """Counts of the fixed patterns' spans, their digest, and all spans as text, per document."""
    def rendered(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return scanned.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(rendered(base), 256).alias("base_sha256"),
        rendered("secrets").alias("spans"),
    )


def secret_scan_job(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document as counts, spans and a digest."""
    return secret_digests(scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
