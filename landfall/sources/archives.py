"""Unpacking survey archives on executors.

Each task opens its archives (from the ``content`` bytes of a listing row, or
by path on shared storage), streams every member in fixed-size blocks, and
writes the member's bytes under the run's staging folder. While streaming it
computes the SHA-256 digest, checks the ZIP checksum, validates UTF-8 with an
incremental decoder (so a character split across blocks is still decoded
once) and counts characters. For CSV members it also parses the header record.

The result is a manifest with one row per member, plus one row with a NULL
member for an archive that is empty or cannot be read. The manifest is written
as a table under the staging folder; the staged members are then scanned with
Spark's own CSV reader.

CSV members of more than ``chunk_bytes`` are staged as several pieces of about
that size, cut where records end and each prefixed with the header record, so
Spark parses one large member in many tasks (see ``records``).

Staged names derive from a digest of the archive path and the member's index,
never from the member name. A member is written under a hidden temporary name
and renamed into place, so a retried or speculative task leaves one complete
copy.
"""

from __future__ import annotations

import codecs
import csv
import hashlib
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources import files, records
from landfall.sources.files import filesystem, opens
from landfall.sources.landing import with_content
from landfall.sources.records import Pieces

BLOCK_BYTES = 1 << 20

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("archive_status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("valid_utf8", T.BooleanType()),
    T.StructField("chars", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("pieces", T.ArrayType(T.StringType())),
])


def archive_key(path: str) -> str:
    """A stable digest of an archive path, used to name its staged members."""
    return hashlib.sha256(path.encode("utf-8")).hexdigest()[:32]


def _read_header(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> list[str]:
    with zf.open(info) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
        csv.field_size_limit(sys.maxsize)
        try:
            return next(csv.reader(text), [])
        except csv.Error:
            return []


class StorageError(Exception):
    """Storage failed while an archive was read, so nothing is known about the archive."""


class _Stored:
    """A file whose own errors can't be taken for damage inside the archive it holds."""

    def __init__(self, file):
        self._file = file

    def __getattr__(self, name: str):
        found = getattr(self._file, name)
        if not callable(found):
            return found

        def call(*args):
            try:
                return found(*args)
            except OSError as exc:
                raise StorageError(f"{name}: {exc}") from exc

        return call


def _member_blocks(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[bytes]:
    with zf.open(info) as member:
        while True:
            try:
                block = member.read(BLOCK_BYTES)
            except (OSError, lzma.LZMAError) as exc:
                # what bzip2 and LZMA raise for damaged data
                raise zipfile.BadZipFile(f"{info.filename}: {exc}") from exc
            if not block:
                return
            yield block


def _extract_one(path: str, data, staging: str, chunk_bytes: int | None = None, stage: bool = True) -> list[dict]:
    """Manifest rows for one archive; ``data`` is bytes or a seekable file."""
    base = {"path": path}
    if data is None or (isinstance(data, (bytes, bytearray)) and len(data) == 0):
        return [{**base, "archive_status": "empty", "error": "zero-byte file"}]
    key = archive_key(path)
    rows = []
    try:
        handle = io.BytesIO(data) if isinstance(data, (bytes, bytearray)) else _Stored(data)
        with zipfile.ZipFile(handle) as zf:
            for index, info in enumerate(zf.infolist()):
                digest = hashlib.sha256()
                decoder = codecs.getincrementaldecoder("utf-8")("strict")
                valid, chars, size = True, 0, 0
                name = f"{key}_{index:05d}"
                cut = chunk_bytes and info.filename.endswith(".csv") and info.file_size > chunk_bytes
                # a limit above any size keeps a member in one piece
                pieces = Pieces(staging, name, chunk_bytes if cut else sys.maxsize) if stage else None
                try:
                    for block in _member_blocks(zf, info):
                        size += len(block)
                        digest.update(block)
                        if pieces is not None:
                            pieces.feed(block)
                        if valid:
                            try:
                                chars += len(decoder.decode(block))
                            except UnicodeDecodeError:
                                valid = False
                except BaseException:
                    if pieces is not None:
                        pieces.abandon()
                    raise
                if valid:
                    try:
                        chars += len(decoder.decode(b"", final=True))
                    except UnicodeDecodeError:
                        valid = False
                names = pieces.finish() if pieces is not None else None
                header = None
                if valid and info.filename.endswith(".csv"):
                    header = _read_header(zf, info)
                rows.append({
                    **base,
                    "archive_status": "read",
                    "member": info.filename,
                    "member_index": index,
                    "size": size,
                    "sha256": digest.hexdigest(),
                    "valid_utf8": valid,
                    "chars": chars if valid else None,
                    "header": header,
                    "pieces": names,
                })
    except (
        zipfile.BadZipFile,
        zipfile.LargeZipFile,
        zlib.error,
        NotImplementedError,
        RuntimeError,
        EOFError,
        ValueError,
    ) as exc:
        # Truncated archives, bad checksums and damaged compressed streams.
        # Errors of storage, on either side, fail the task.
        return [{**base, "archive_status": "corrupt", "error": f"{type(exc).__name__}: {exc}"}]
    # an archive without members is sound, and known by a row without one
    return rows or [{**base, "archive_status": "read"}]


def _extractor(staging: str, by_path: bool, chunk_bytes: int | None, stage: bool):
    schema = pa.schema([
        ("path", pa.string()), ("archive_status", pa.string()), ("error", pa.string()),
        ("member", pa.string()), ("member_index", pa.int32()), ("size", pa.int64()),
        ("sha256", pa.string()), ("valid_utf8", pa.bool_()), ("chars", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("pieces", pa.list_(pa.string())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = {}
        for batch in batches:
            paths = batch.column("path").to_pylist()
            for i, path in enumerate(paths):
                if by_path:
                    fs, inner = filesystem(path)
                    fs_cache.setdefault(id(fs), fs)
                    with fs.open_input_file(inner) as handle:
                        rows = _extract_one(path, handle if handle.size() else None, staging, chunk_bytes, stage)
                else:
                    rows = _extract_one(path, batch.column("content")[i].as_py(), staging, chunk_bytes, stage)
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def spread_archives(archives: DataFrame) -> DataFrame:
    """``archives`` with their content, dealt over all cores if the scan leaves them in fewer tasks.

    A large listing already comes in enough tasks and is not shuffled.
    """
    spread = archives.select("path", F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)), F.count_distinct("task"))
    rows, tasks = spread.first()
    wanted = min(rows, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.repartition(wanted) if tasks < wanted else archives


def extract_archives(
    archives: DataFrame, staging_dir: str, chunk_bytes: int | None = None, stage: bool = True, spread: bool = True
) -> DataFrame:
    """Unpack every archive of ``archives`` into ``staging_dir`` and return the manifest.

    With ``stage`` false the members are only read and checked (digest,
    checksum, UTF-8, header) and nothing but the manifest is written, which is
    all a validation needs.

    ``spread`` deals archives with content over all cores, which a single one doesn't need.

    ``archives`` needs ``path`` and either ``content`` or paths that executors
    can open. The manifest is written once, as a table, before it is returned:
    staged members exist from then on, and later jobs read the table instead
    of unpacking again.
    """
    from pyspark import cloudpickle

    # The executor code needs only the standard library and pyarrow; shipping
    # this module by value spares executors an install of the package.
    for module in (sys.modules[__name__], files, records):
        cloudpickle.register_pickle_by_value(module)
    spark = archives.sparkSession
    members_dir = f"{staging_dir.rstrip('/')}/members"
    fs, root = filesystem(members_dir)
    fs.create_dir(root, recursive=True)
    first = None if "content" in archives.columns else archives.select("path").first()
    if first is not None and not opens(first["path"]):
        archives = with_content(archives)
    by_path = "content" not in archives.columns
    cols = ["path"] if by_path else ["path", "content"]
    source = archives.select(*cols)
    if by_path:
        # Only paths travel through this shuffle. Range partitioning with an
        # explicit count puts about one archive in each task; adaptive
        # execution would otherwise merge the tiny path-only shuffle into one.
        source = source.repartitionByRange(max(1, source.count()), "path")
    elif spread:
        source = spread_archives(source)
    manifest = source.mapInArrow(_extractor(members_dir, by_path, chunk_bytes, stage), MANIFEST_SCHEMA)
    out = f"{staging_dir.rstrip('/')}/manifest"
    # One archive per Arrow batch, so a task holds at most one archive's bytes
    # at a time; the setting is restored once the manifest is written.
    batch_conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(batch_conf, None)
    spark.conf.set(batch_conf, "1")
    try:
        manifest.write.mode("errorifexists").parquet(out)
    finally:
        if previous is None:
            spark.conf.unset(batch_conf)
        else:
            spark.conf.set(batch_conf, previous)
    prefix = F.lit(members_dir + "/")
    return (
        spark.read.schema(MANIFEST_SCHEMA).parquet(out)
        .withColumn("piece_paths", F.transform("pieces", lambda p: F.concat(prefix, p)))
    )


def readable_members(manifest: DataFrame) -> DataFrame:
    """Members of archives that opened as complete ZIPs."""
    return manifest.where((F.col("archive_status") == "read") & F.col("member").isNotNull()).select(
        "path", "member", "size", "sha256"
    )


def unreadable_archives(manifest: DataFrame) -> DataFrame:
    """Archives that are empty or not complete, readable ZIPs, with the reason."""
    return manifest.where(F.col("archive_status") != "read").select("path", "archive_status", "error")
