"""Where the records of a CSV file end, so that one large file can be parsed by many tasks.

A line break ends a record unless it stands in a quoted field, which depends on
all quotes before it. Runs of quotes decide: one of even length changes
nothing. One of odd length closes an open field. Outside, it opens a field only
right after a comma or a line break; elsewhere it is plain text, as Spark's
reader takes it, so malformed files are cut where that reader ends a record.

Every run thus either toggles between inside and outside, or leaves the field
closed whatever came before. Blocks of a file can therefore be read in any
order: each tells whether it closes for certain, and how often it toggles. A
running sum over these answers gives the state in which each block starts.
"""

from __future__ import annotations

import codecs
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.sources.files import filesystem, opens

READ_BYTES = 1 << 20
_QUOTE, _COMMA, _LF = b'",\n'
_BLOCK_SCHEMA = "path string, block long, header long, closes boolean, toggles int, outside long, inside long"


class RecordScanner:
    """Follows the quotes of a file through its blocks, in order.

    ``inside`` tells whether the first block starts in a quoted field, ``before``
    is the byte before it.
    """

    def __init__(self, inside: bool = False, before: bytes = b"\n"):
        self.inside, self._held = inside, before
        #: Whether some quotes closed a field for certain, and how many toggles followed the last ones that did.
        self.closes, self.toggles = False, 0

    def ends(self, block: bytes) -> np.ndarray:
        """Places in ``block`` right after a line break that ends a record."""
        data = np.frombuffer(self._held + block, np.uint8)
        shift = len(self._held)
        # quotes at the end may go on in the next block; of these, only whether their number is odd matters
        text = np.flatnonzero(data != _QUOTE)[-1] + 1
        self._held = bytes(data[text - 1 : text]) + b'"' * ((len(data) - text) % 2)
        data = data[:text]
        quote = data == _QUOTE
        starts, stops = np.flatnonzero(quote[1:] & ~quote[:-1]) + 1, np.flatnonzero(quote[:-1] & ~quote[1:]) + 1
        odd = (stops - starts) % 2 == 1
        starts = starts[odd]
        toggle = np.isin(data[starts - 1], (_COMMA, _LF))
        count = np.cumsum(toggle)
        since = np.maximum.accumulate(np.where(toggle, -1, count)) if len(starts) else count
        closed = since >= 0
        after = np.where(closed, (count - since) % 2 == 1, (count % 2 == 1) ^ self.inside)
        breaks = np.flatnonzero(data[1:] == _LF) + 1
        run = np.searchsorted(starts, breaks)
        within = np.append(self.inside, after)[run]
        if len(starts):
            self.inside = bool(after[-1])
            self.toggles = int(count[-1] - since[-1]) if closed[-1] else self.toggles + int(count[-1])
            self.closes = self.closes or bool(closed[-1])
        return breaks[~within] + 1 - shift


def header_end(start: bytes) -> int | None:
    """Length of the header record at the ``start`` of a file.

    None if it doesn't end there, or if bare carriage returns end the records.
    """
    first = min((i for i in (start.find(b"\n"), start.find(b"\r")) if i >= 0), default=-1)
    if first < 0 or start[first : first + 1] == b"\r" and start[first + 1 : first + 2] != b"\n":
        return None
    bom = len(codecs.BOM_UTF8) if start.startswith(codecs.BOM_UTF8) else 0
    ends = RecordScanner().ends(start[bom:])
    return int(ends[0]) + bom if len(ends) else None


class Pieces:
    """Writes a CSV file fed in blocks as pieces that each start with its header record.

    A piece ends with the first record that reaches ``limit`` bytes. Pieces are
    written under hidden names and renamed when they are complete. A file whose
    header has no end within READ_BYTES stays whole.
    """

    def __init__(self, folder: str, name: str, limit: int):
        self._fs, self._root = filesystem(folder)
        self._name, self._limit = name, limit
        self._start, self._header, self._scanner = b"", None, RecordScanner()
        self._out, self._hidden, self._size = None, "", 0
        self.names: list[str] = []

    def feed(self, block: bytes) -> None:
        if self._header is None:
            self._start += block
            end = header_end(self._start)
            if end is None and len(self._start) < READ_BYTES:
                return
            self._header, block, self._start = self._start[: end or 0], self._start[end or 0 :], b""
            self._limit = self._limit if end else sys.maxsize
        done = 0
        for end in self._scanner.ends(block) if self._limit < sys.maxsize else ():
            if self._size + end - done >= self._limit:
                self._write(block[done:end])
                self._close()
                done = end
        self._write(block[done:])

    def _write(self, data: bytes) -> None:
        if data:
            self._open()
            self._out.write(data)
            self._size += len(data)

    def _open(self) -> None:
        if self._out is None:
            self.names.append(f"{self._name}_{len(self.names):05d}")
            self._hidden = f"{self._root}/.{self.names[-1]}.{uuid.uuid4().hex}.tmp"
            self._out, self._size = self._fs.open_output_stream(self._hidden), 0
            self._out.write(self._header)

    def _close(self) -> None:
        if self._out is not None:
            self._out.close()
            self._fs.move(self._hidden, f"{self._root}/{self.names[-1]}")
            self._out, self._size = None, 0

    def finish(self) -> list[str]:
        if self._header is None:
            self._header = self._start
        if not self.names:
            self._open()
        self._close()
        return self.names

    def abandon(self) -> None:
        """Release an open piece without publishing it."""
        if self._out is not None:
            self._out.close()
            self._out = None


def _read(path: str, start: int, end: int) -> Iterator[bytes]:
    fs, inner = filesystem(path)
    with fs.open_input_file(inner) as file:
        file.seek(start)
        while start < end and (block := file.read(min(READ_BYTES, end - start))):
            start += len(block)
            yield block


def _scan_block(path: str, block: int, size: int, length: int) -> dict:
    """How a block's quotes change the state, and its first record end for either state at its start.

    A run of quotes belongs to the block in which it begins.
    """
    start, end = block * size, min(length, (block + 1) * size)
    row = {"path": path, "block": block}
    before = next(_read(path, start - 1, start)) if start else b"\n"
    if start == 0:
        top = next(_read(path, 0, READ_BYTES), b"")
        row["header"], start = header_end(top), len(codecs.BOM_UTF8) if top.startswith(codecs.BOM_UTF8) else 0
    in_run = before == b'"'
    scanners = {"outside": RecordScanner(False, b"x" if in_run else before), "inside": RecordScanner(True, b"x" if in_run else before)}
    at, last = start, before
    for data in _read(path, start, end):
        skipped = len(data) - len(data.lstrip(b'"')) if in_run else 0
        in_run = in_run and skipped == len(data)
        for name, scanner in scanners.items():
            ends = scanner.ends(data[skipped:])
            if name not in row and len(ends):
                row[name] = at + skipped + int(ends[0])
        at, last = at + len(data), data[-1:]
    if last == b'"' and not in_run:
        for data in _read(path, end, length):
            more = len(data) - len(data.lstrip(b'"'))
            scanners["outside"].ends(data[:more])
            if more < len(data):
                break
        scanners["outside"].ends(b"x")
    return row | {"closes": scanners["outside"].closes, "toggles": scanners["outside"].toggles}


#: Names of files that Spark decompresses while it reads them.
COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"


def cut_files(spark: SparkSession, paths: list[str] | str, folder: str, size: int) -> list[str]:
    """Paths to read instead of CSV files at ``paths``: those over ``size`` bytes are cut into pieces below ``folder``.

    Every block of a file is read by a task of its own, twice: to find the
    record ends, and to copy the records that start in it. Files that only
    Spark can open stay whole, and so do compressed ones.
    """
    from pyspark import cloudpickle

    from landfall.sources import files

    for module in (sys.modules[__name__], files):
        cloudpickle.register_pickle_by_value(module)
    listed = spark.read.format("binaryFile").load(paths).select("path", "length")
    large = listed.where((F.col("length") > size) & ~F.lower("path").rlike(COMPRESSED))
    first = large.select("path").first()
    if first is None or not opens(first["path"]):
        return [paths] if isinstance(paths, str) else list(paths)
    blocks = large.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(length - 1) div {size}"))))
    whole = listed.join(large.select("path"), "path", "left_anti")
    return _cut(spark, blocks, folder, size) + [r["path"] for r in whole.select("path").collect()]


def _cut(spark: SparkSession, blocks: DataFrame, folder: str, size: int) -> list[str]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"path": pa.string(), "block": pa.int64(), "header": pa.int64(), "closes": pa.bool_(), "toggles": pa.int32()}
        schema = pa.schema(kinds | {"outside": pa.int64(), "inside": pa.int64()})
        for batch in batches:
            rows = [_scan_block(r["path"], r["block"], size, r["length"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    tasks = max(1, blocks.count())
    blocks.repartitionByRange(tasks, "path", "block").mapInArrow(scan, _BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    scanned = spark.read.parquet(f"{folder}/blocks").join(blocks.select("path", "length").distinct(), "path")

    # one row per block: the last one that closes for certain, and the toggles since then, tell how a block starts
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    spans = scanned.withColumn("span", F.coalesce(F.sum(F.col("closes").cast("int")).over(earlier), F.lit(0)))
    state = spans.withColumn("span", F.col("span") + F.col("closes").cast("int"))
    within = Window.partitionBy("path", "span").orderBy("block")
    state = state.withColumn("odd", F.sum("toggles").over(within) % 2 == 1)
    inside = F.coalesce(F.lag("odd").over(Window.partitionBy("path").orderBy("block")), F.lit(False))
    # without a header to put before its pieces, a file stays whole
    header = F.max("header").over(Window.partitionBy("path"))
    first = F.when(F.col("block") == 0, F.lit(0)).when(header.isNotNull(), F.when(inside, F.col("inside")).otherwise(F.col("outside")))
    starts = state.select("path", "length", "block", header.alias("header"), first.alias("start")).where("start < length")
    end = F.coalesce(F.lead("start").over(Window.partitionBy("path").orderBy("block")), F.col("length"))
    parts = starts.select("path", "block", "header", "start", end.alias("end")).where("start < end")

    fs, root = filesystem(f"{folder}/pieces")
    fs.create_dir(root, recursive=True)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(f"{folder}/pieces")
        for batch in batches:
            names = []
            for row in batch.to_pylist():
                name = f"{uuid.uuid5(uuid.NAMESPACE_URL, row['path']).hex}_{row['block']:08d}"
                hidden = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(hidden) as out:
                    for a, b in ((0, row["header"] if row["start"] else 0), (row["start"], row["end"])):
                        for data in _read(row["path"], a, b):
                            out.write(data)
                fs.move(hidden, f"{root}/{name}")
                names.append(f"{folder}/pieces/{name}")
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["piece"])

    written = parts.repartitionByRange(tasks, "path", "block").mapInArrow(copy, "piece string")
    written.write.parquet(f"{folder}/written")
    return [r["piece"] for r in spark.read.parquet(f"{folder}/written").orderBy("piece").collect()]
