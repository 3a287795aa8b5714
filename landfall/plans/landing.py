"""Jobs over the landing area: listing, choosing, validating and reading archives."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.archives import extract_archives, readable_members, unreadable_archives
from landfall.sources.landing import (
    newest_archive,
    newest_archive_by_stamp,
    out_of_order_landings,
    snapshot_stamps,
    survey_archives,
)
from landfall.sources.members import (
    UnusableArchiveError,
    archive_catalogue,
    archive_status,
    is_usable,
    member_files,
    scan_members,
    values_by_name,
)
from landfall.survey import (
    DEFAULT_LANDING_DIR,
    QUESTION_MEMBER,
    RESPONSE_HEADER,
    RESPONSE_MEMBER,
    RESPONSE_TABLE_COLUMNS,
)
from landfall.workspace import csv_piece_bytes, new_run_dir, read_table

log = logging.getLogger(__name__)

INT_TEXT = r"^[+-]?[0-9]+\z"
DOUBLE_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
#: An archive read by itself is cut into pieces of about this size, or all cores but one would wait.
NEWEST_PIECE_BYTES = 4 << 20


class ExtractedArchives:
    """Archives unpacked into one run's staging folder, with their catalogue.

    With ``stage`` false the members are only checked and cannot be scanned.
    ``chunk_bytes`` defaults to the session's ``spark.landfall.csvPieceBytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        archives: DataFrame,
        purpose: str = "extract",
        chunk_bytes: int | None = None,
        stage: bool = True,
        spread: bool = True,
    ):
        self.spark = spark
        self.run_dir = new_run_dir(spark, purpose)
        if chunk_bytes is None:
            chunk_bytes = csv_piece_bytes(spark)
        self.staged = stage
        self.manifest = extract_archives(archives, self.run_dir, chunk_bytes, stage, spread)
        self.catalogue = archive_catalogue(self.manifest)

    def records(self, member: str, usable_only: bool = True) -> DataFrame:
        """All CSV records of ``member`` in the (usable) archives, by position."""
        if not self.staged:
            raise ValueError("members were only checked, not staged; extract with stage=True to scan them")
        return scan_members(self.spark, member_files(self.catalogue, member, usable_only))


def landing_archives(spark: SparkSession, tables_dir: str, directory: str = DEFAULT_LANDING_DIR) -> DataFrame:
    """The survey archives of ``landing_files`` in the landing directory."""
    return survey_archives(read_table(spark, tables_dir, "landing_files"), directory)


def resolve_newest(spark: SparkSession, archives: DataFrame) -> str:
    """Path of the archive a load reads; fails when nothing has landed."""
    row = newest_archive(archives).first()
    if row is None:
        raise UnusableArchiveError("no survey archive has landed")
    return row["path"]


def extract_newest(
    spark: SparkSession, archives: DataFrame, path: str | None = None, member: str | None = None
) -> tuple[str, ExtractedArchives]:
    """Unpack only the newest archive and fail clearly if it cannot be loaded.

    With ``member``, only that member has to be there and readable.
    """
    path = path or resolve_newest(spark, archives)
    pieces = min(csv_piece_bytes(spark), NEWEST_PIECE_BYTES)
    extracted = ExtractedArchives(spark, archives.where(F.col("path") == path), "newest", pieces, spread=False)
    # one row, which the scans of both members look up
    found = extracted.catalogue.withColumn("status", archive_status(extracted.catalogue)).toArrow()
    extracted.catalogue = spark.createDataFrame(found.drop_columns("status"))
    state = found["status"][0].as_py() if found.num_rows else "missing"
    readable = member is not None and bool(member_files(extracted.catalogue, member, usable_only=False))
    if state not in ("ok", "missing_column") and not readable:
        raise UnusableArchiveError(f"newest archive {path} cannot be loaded: {state}")
    return path, extracted


def read_newest_member(spark: SparkSession, archives: DataFrame, member: str, columns: list[str]) -> DataFrame:
    """One member of the newest archive as text columns bound by header name.

    Fails clearly when the newest archive cannot be loaded; never falls back
    to an older archive.
    """
    path, extracted = extract_newest(spark, archives, member=member)
    files = member_files(extracted.catalogue, member, usable_only=False)
    return values_by_name(scan_members(spark, files), columns)


def require_columns(header: list[str], names: list[str], path: str, member: str) -> None:
    """Fail clearly when a member's header lacks any of ``names``."""
    absent = [n for n in names if n not in header]
    if absent:
        raise UnusableArchiveError(f"{member} of {path} lacks column(s): {', '.join(absent)}")


# ---------------------------------------------------------------- listing


def list_snapshot_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_archives(spark, tables_dir).select("path", "modification_time", "length")


def newest_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newest_archive(landing_archives(spark, tables_dir))


def newest_archive_by_stamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newest_archive_by_stamp(landing_archives(spark, tables_dir))


def snapshot_stamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_stamps(read_table(spark, tables_dir, "landing_files"))


def out_of_order_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_order_landings(landing_archives(spark, tables_dir))


# ---------------------------------------------------------------- extraction


def extract_archive_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every readable archive, staged in shared storage; unreadable ones are logged."""
    manifest = ExtractedArchives(spark, landing_archives(spark, tables_dir)).manifest
    for row in unreadable_archives(manifest).collect():
        log.warning("archive %s is unreadable (%s): %s", row["path"], row["archive_status"], row["error"])
    return readable_members(manifest)


def strict_utf8_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = ExtractedArchives(spark, landing_archives(spark, tables_dir), "check", stage=False).manifest
    csv_members = manifest.where(
        (F.col("archive_status") == "read") & F.col("member").endswith(".csv")
    )
    return csv_members.select("path", "member", F.col("valid_utf8").alias("valid"), "chars")


def landing_validation(archives: DataFrame, extracted: ExtractedArchives) -> DataFrame:
    """Every archive with its first defect, or 'ok' when it can be loaded."""
    status = extracted.catalogue.select("path", archive_status(extracted.catalogue).alias("status"))
    return archives.select("path", "modification_time", "length").join(status, "path", "left").select(
        "path", "modification_time", "length", F.coalesce("status", F.lit("corrupt")).alias("status")
    )


def landing_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    archives = landing_archives(spark, tables_dir)
    return landing_validation(archives, ExtractedArchives(spark, archives, "check", stage=False))


def unloaded_archives(archives: DataFrame, extracted: ExtractedArchives, store: DataFrame) -> DataFrame:
    """Loadable archives whose snapshot the response table does not hold yet: the load lag."""
    status = extracted.catalogue.select("path", archive_status(extracted.catalogue).alias("status"))
    ok = archives.select("path", "modification_time").join(status.where(F.col("status") == "ok"), "path")
    named = ok.select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("snapshot"), "modification_time")
    loaded = store.select("snapshot").where(F.col("snapshot").isNotNull()).distinct()
    return named.join(loaded, "snapshot", "left_anti").select("path", "snapshot", "modification_time")


def unloaded_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    archives = landing_archives(spark, tables_dir)
    checked = ExtractedArchives(spark, archives, "check", stage=False)
    return unloaded_archives(archives, checked, read_table(spark, tables_dir, "response_store"))


# ---------------------------------------------------------------- member scans


def member_row_counts(extracted: ExtractedArchives) -> DataFrame:
    """CSV records after the header in both members of every usable archive."""
    usable = extracted.catalogue.where(is_usable()).select("path")
    counts = []
    for member in (QUESTION_MEMBER, RESPONSE_MEMBER):
        recs = extracted.records(member).groupBy("path").agg(F.count(F.lit(1)).alias("records"))
        counts.append(
            usable.join(recs, "path", "left").select(
                "path", F.lit(member).alias("member"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
            )
        )
    return counts[0].unionByName(counts[1])


def member_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_row_counts(ExtractedArchives(spark, landing_archives(spark, tables_dir)))


def header_drift(catalogue: DataFrame, expected: list[str] = RESPONSE_HEADER) -> DataFrame:
    """Per usable archive: expected response columns missing, unexpected ones, and whether the shared ones moved."""
    exp = F.array(*[F.lit(c) for c in expected])
    header = F.col("responses_header")
    present_in_file = F.filter(header, lambda x: F.array_contains(exp, x))
    present_in_expected = F.filter(exp, lambda x: F.array_contains(header, x))
    return catalogue.where(is_usable()).select(
        "path",
        F.filter(exp, lambda x: ~F.array_contains(header, x)).alias("missing"),
        F.filter(header, lambda x: ~F.array_contains(exp, x)).alias("unexpected"),
        (present_in_file != present_in_expected).alias("reordered"),
    )


def header_drift_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_drift(ExtractedArchives(spark, landing_archives(spark, tables_dir), "check", stage=False).catalogue)


def malformed_rows(extracted: ExtractedArchives) -> DataFrame:
    """Per usable archive: response records, and how many have too few or too many fields."""
    recs = extracted.records(RESPONSE_MEMBER)
    per = recs.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("fields_read") < F.col("width")).alias("short_records"),
        F.count_if(F.col("fields_read") > F.col("width")).alias("long_records"),
    )
    usable = extracted.catalogue.where(is_usable()).select("path")
    return usable.join(per, "path", "left").select(
        "path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "short_records", "long_records")]
    )


def malformed_row_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_rows(ExtractedArchives(spark, landing_archives(spark, tables_dir)))


def archive_response_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    extracted = ExtractedArchives(spark, landing_archives(spark, tables_dir))
    return values_by_name(extracted.records(RESPONSE_MEMBER), RESPONSE_HEADER, ["path"])


def infer_column_types(records: DataFrame, catalogue_headers: DataFrame) -> DataFrame:
    """Type of each header column from all of its non-empty values.

    The first of int, bigint, double, boolean and string that holds every
    value; text with edge spaces is not a number.
    """
    cells = records.select("path", F.posexplode("fields").alias("pos", "v")).where(F.col("v").isNotNull())
    v = F.col("v")
    is_int = v.rlike(INT_TEXT) & F.expr("try_cast(v AS INT)").isNotNull()
    is_long = v.rlike(INT_TEXT) & F.expr("try_cast(v AS BIGINT)").isNotNull()
    is_double = v.rlike(DOUBLE_TEXT)
    is_bool = F.lower(v).isin("true", "false")
    agg = cells.groupBy("path", "pos").agg(
        F.bool_and(is_int).alias("all_int"),
        F.bool_and(is_long).alias("all_long"),
        F.bool_and(is_double).alias("all_double"),
        F.bool_and(is_bool).alias("all_bool"),
    )
    cols = catalogue_headers.select("path", F.posexplode("header").alias("pos", "column_name"))
    t = (
        F.when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_long"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .when(F.col("all_bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return cols.join(agg, ["path", "pos"], "left").select(
        "path", (F.col("pos") + 1).cast("int").alias("ordinal"), "column_name", t.alias("data_type")
    )


def csv_schema_inference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    extracted = ExtractedArchives(spark, landing_archives(spark, tables_dir))
    headers = extracted.catalogue.where(is_usable()).select("path", F.col("responses_header").alias("header"))
    return infer_column_types(extracted.records(RESPONSE_MEMBER), headers)


def latest_snapshot_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_newest_member(spark, landing_archives(spark, tables_dir), RESPONSE_MEMBER, RESPONSE_HEADER)


def text_table_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path, extracted = extract_newest(spark, landing_archives(spark, tables_dir))
    files = member_files(extracted.catalogue, RESPONSE_MEMBER)
    require_columns(files[0].header, RESPONSE_TABLE_COLUMNS, path, RESPONSE_MEMBER)
    recs = scan_members(spark, files)
    vals = values_by_name(recs, RESPONSE_TABLE_COLUMNS)
    return vals.select(*[F.coalesce(c, F.lit("")).alias(c) for c in RESPONSE_TABLE_COLUMNS])
