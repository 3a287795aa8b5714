"""Archive status and scans of staged CSV members.

A member is scanned by Spark's CSV reader with the export's dialect: a header
record, doubled quotes, quoted commas and line breaks, PERMISSIVE parsing. The
reader drops each file's header and reads fields by position; they are bound
to names afterwards with the header parsed during extraction, so archives
whose columns are reordered or missing still yield the right values.

Files are grouped by header width and each group is read with exactly that
many positional columns plus the corrupt-record column. Spark fills that
column only for records with too few or too many fields, which the ragged-row
report relies on; such records are still padded with NULLs or cut to width.

A large member was cut into header-prefixed pieces during extraction. They parse
exactly like the whole member, but in many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources.records import cut_files
from landfall.survey import (
    QUESTION_MEMBER,
    QUESTION_REQUIRED_COLUMNS,
    RESPONSE_MEMBER,
    RESPONSE_TABLE_COLUMNS,
)
from landfall.workspace import csv_piece_bytes, new_run_dir

CORRUPT = "_corrupt_record"
#: A field with doubled quotes is two or more quoted runs in a row.
QUOTED_FIELD = '"[^"]*"'


class UnusableArchiveError(RuntimeError):
    """The archive a load must read is empty, damaged, incomplete or not UTF-8."""


def csv_reader(spark: SparkSession):
    """The export's CSV dialect."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )


def read_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files in the export dialect, typed by ``schema`` or inferred from all values.

    Several files are bound to one header by position; to bind each file by
    its own header names, scan staged members with ``scan_members``. Large files
    are cut first, so that many tasks parse them.
    """
    paths = cut_files(spark, paths, new_run_dir(spark, "csv"), csv_piece_bytes(spark))
    reader = csv_reader(spark)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(paths)


def archive_catalogue(manifest: DataFrame) -> DataFrame:
    """One row per archive: read status, both members' state, headers and staged files."""
    m = F.col("member")

    def of(member: str, col: str) -> Column:
        return F.first(F.when(m == member, F.col(col)), ignorenulls=True)

    return manifest.groupBy("path").agg(
        F.first("archive_status").alias("archive_status"),
        F.coalesce(F.max((m == QUESTION_MEMBER).cast("int")), F.lit(0)).alias("has_questions"),
        F.coalesce(F.max((m == RESPONSE_MEMBER).cast("int")), F.lit(0)).alias("has_responses"),
        of(QUESTION_MEMBER, "valid_utf8").alias("questions_utf8"),
        of(RESPONSE_MEMBER, "valid_utf8").alias("responses_utf8"),
        of(QUESTION_MEMBER, "header").alias("questions_header"),
        of(RESPONSE_MEMBER, "header").alias("responses_header"),
        of(QUESTION_MEMBER, "piece_paths").alias("questions_pieces"),
        of(RESPONSE_MEMBER, "piece_paths").alias("responses_pieces"),
    )


def _lacks_any(header: str, names: list[str]) -> Column:
    return ~F.forall(F.array(*[F.lit(n) for n in names]), lambda x: F.array_contains(F.col(header), x))


def archive_status(catalogue: DataFrame, response_columns: list[str] = RESPONSE_TABLE_COLUMNS) -> Column:
    """The first defect of an archive, or 'ok'."""
    return (
        F.when(F.col("archive_status") == "empty", F.lit("empty"))
        .when(F.col("archive_status") != "read", F.lit("corrupt"))
        .when((F.col("has_questions") == 0) | (F.col("has_responses") == 0), F.lit("missing_member"))
        .when(~F.col("questions_utf8") | ~F.col("responses_utf8"), F.lit("bad_utf8"))
        .when(
            _lacks_any("responses_header", response_columns) | _lacks_any("questions_header", QUESTION_REQUIRED_COLUMNS),
            F.lit("missing_column"),
        )
        .otherwise(F.lit("ok"))
    )


def is_usable() -> Column:
    """Complete ZIP holding both members, both valid UTF-8."""
    return (
        (F.col("archive_status") == "read")
        & (F.col("has_questions") == 1)
        & (F.col("has_responses") == 1)
        & F.col("questions_utf8")
        & F.col("responses_utf8")
    )


@dataclass(frozen=True)
class MemberFile:
    """A staged member: its header and its files, several if it was cut."""

    path: str
    header: list[str]
    pieces: list[str]


def member_files(catalogue: DataFrame, member: str, usable_only: bool = True) -> list[MemberFile]:
    """Staged files of one member, one entry per archive.

    This reads file metadata only, one row per archive, to plan the scans.
    """
    prefix = "questions" if member == QUESTION_MEMBER else "responses"
    rows = catalogue.where(is_usable()) if usable_only else catalogue
    rows = rows.where(F.col(f"{prefix}_pieces").isNotNull() & F.col(f"{prefix}_header").isNotNull())
    return [MemberFile(*r) for r in rows.select("path", f"{prefix}_header", f"{prefix}_pieces").collect()]


def scan_members(spark: SparkSession, files: list[MemberFile]) -> DataFrame:
    """All records of the given staged members, from their pieces where they were cut.

    Columns: path, header, width, fields (array of text by position), fields_read
    (the record's own field count) and the record's raw text when it is ragged.
    """
    out_schema = "path string, header array<string>, width int, fields array<string>, fields_read int, ragged string"
    if not files:
        return spark.createDataFrame([], out_schema)
    by_width: dict[int, list[MemberFile]] = {}
    for f in files:
        by_width.setdefault(max(len(f.header), 1), []).append(f)
    scans = []
    for width, group in sorted(by_width.items()):
        schema = T.StructType(
            [T.StructField(f"c{i}", T.StringType()) for i in range(width)]
            + [T.StructField(CORRUPT, T.StringType())]
        )
        paths = [p for f in group for p in f.pieces]
        df = (
            csv_reader(spark)
            .schema(schema)
            .option("columnNameOfCorruptRecord", CORRUPT)
            .csv(paths)
        )
        # Spark refuses scans that need only the corrupt-record column, so the
        # ragged marker is defined together with the first field.
        ragged = F.when(F.col("c0").isNull() | F.col("c0").isNotNull(), F.col(CORRUPT))
        scans.append(
            df.select(
                F.col("_metadata.file_name").alias("staged_file"),
                F.lit(width).alias("width"),
                F.array(*[F.col(f"c{i}") for i in range(width)]).alias("fields"),
                ragged.alias("ragged"),
            )
        )
    records = scans[0]
    for s in scans[1:]:
        records = records.unionByName(s)
    # One row per archive: a bounded lookup from staged file to archive and header.
    lookup = spark.createDataFrame(
        [
            (p.rsplit("/", 1)[-1], f.path, f.header)
            for f in files
            for p in f.pieces
        ],
        "staged_file string, path string, header array<string>",
    )
    joined = records.join(F.broadcast(lookup), "staged_file")
    unquoted = F.regexp_replace("ragged", QUOTED_FIELD, "")
    fields_read = F.when(F.col("ragged").isNull(), F.col("width")).otherwise(F.size(F.split(unquoted, ",", -1)))
    return joined.select("path", "header", "width", "fields", fields_read.cast("int").alias("fields_read"), "ragged")


def value_by_name(name: str) -> Column:
    """The field under header ``name`` as text, CR LF folded to LF; NULL when absent."""
    pos = F.array_position("header", F.lit(name)).cast("int")
    value = F.when(pos > 0, F.element_at("fields", pos))
    return F.regexp_replace(value, "\r\n", "\n").alias(name)


def values_by_name(records: DataFrame, names: list[str], keep: list[str] = ()) -> DataFrame:
    """Records as text columns chosen by header name, with ``keep`` columns first."""
    return records.select(*keep, *[value_by_name(n) for n in names])
