"""Staged tables: the records of every usable archive, as the reports read them.

``raw_responses`` and ``raw_questions`` hold one row per CSV record and are
partitioned by snapshot, so a report on one export reads one partition. Each
run adds the archives that are not staged yet. A snapshot is written aside
and then moved into place as a whole, responses last: it counts as staged
once its responses are there, and a run that stops midway is completed by the next.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.stamps import base_name
from landfall.plans.landing import ExtractedArchives, landing_archives
from landfall.sources.files import filesystem
from landfall.sources.members import values_by_name
from landfall.survey import ANSWER_COLUMNS, QUESTION_HEADER, QUESTION_MEMBER, RESPONSE_HEADER, RESPONSE_MEMBER
from landfall.workspace import new_run_dir, read_table

#: In the order they are moved into place: a snapshot's responses mark it as staged.
STAGED_TABLES = ("rejected_questions", "rejected_responses", "raw_questions", "raw_responses")
INTEGER = r"^-?[0-9]+\z"


def staged_snapshots(folder: str, table: str = "raw_responses") -> set[str]:
    """Snapshots that ``table`` below ``folder`` holds, from its partition folders."""
    fs, root = filesystem(f"{folder.rstrip('/')}/{table}.parquet")
    found = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    return {unquote(i.base_name.removeprefix("snapshot=")) for i in found if i.base_name.startswith("snapshot=")}


def stage_snapshots(
    spark: SparkSession, archives: DataFrame, folder: str, staged: dict[str, DataFrame] | None = None
) -> list[str]:
    """Add every usable archive that ``folder`` doesn't hold yet; returns the snapshots added.

    ``archives`` is a landing listing. Answers are text as exported. Responses
    whose ResponseId isn't a 64-bit integer go to ``rejected_responses`` as
    text, questions without a name to ``rejected_questions``. Unusable archives
    are left out, and tried again by the next run. ``staged`` names rows staged
    elsewhere, by table: their snapshots aren't added to that table again.
    """
    folder = folder.rstrip("/")
    done = {}
    for table in ("raw_questions", "raw_responses"):
        here = spark.createDataFrame([(s,) for s in staged_snapshots(folder, table)], "snapshot string")
        done[table] = here.unionByName(staged[table].select("snapshot")).distinct() if staged else here
    complete = done["raw_questions"].join(done["raw_responses"], "snapshot").select(F.col("snapshot").alias("_staged"))
    fresh = archives.join(complete, base_name("path") == F.col("_staged"), "left_anti")
    extracted = ExtractedArchives(spark, fresh, "stage")

    def records(member: str, header: list[str], table: str) -> DataFrame:
        rows = values_by_name(extracted.records(member), header, ["path"])
        return rows.select(base_name("path").alias("snapshot"), *header).join(done[table], "snapshot", "left_anti")

    questions = records(QUESTION_MEMBER, QUESTION_HEADER, "raw_questions")
    responses = records(RESPONSE_MEMBER, RESPONSE_HEADER, "raw_responses")
    number = F.when(F.col("ResponseId").rlike(INTEGER), F.col("ResponseId").try_cast("long"))
    rows = {
        "rejected_questions": questions.where(F.col("qname").isNull()),
        "rejected_responses": responses.where(number.isNull()),
        "raw_questions": questions.where(F.col("qname").isNotNull()),
        "raw_responses": responses.where(number.isNotNull()).withColumn("ResponseId", number),
    }
    aside = f"{folder}/_staging-{uuid.uuid4().hex}"
    for table in STAGED_TABLES:
        rows[table].write.partitionBy("snapshot").parquet(f"{aside}/{table}.parquet")
    added = []
    fs, root = filesystem(folder)
    _, written = filesystem(aside)
    for table in STAGED_TABLES:
        fs.create_dir(f"{root}/{table}.parquet", recursive=True)
        added = sorted(staged_snapshots(aside, table) - staged_snapshots(folder, table))
        for part in fs.get_file_info(pafs.FileSelector(f"{written}/{table}.parquet")):
            if part.base_name.startswith("snapshot=") and unquote(part.base_name.removeprefix("snapshot=")) in added:
                fs.move(part.path, f"{root}/{table}.parquet/{part.base_name}")
    fs.delete_dir(written)
    return added


def stage_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The responses that staging the landing area adds to ``raw_responses``, written to fresh tables."""
    folder = new_run_dir(spark, "staged")
    staged = {t: read_table(spark, tables_dir, t) for t in ("raw_questions", "raw_responses")}
    columns = ["ResponseId", "snapshot", *ANSWER_COLUMNS]
    if not stage_snapshots(spark, landing_archives(spark, tables_dir), folder, staged):
        return staged["raw_responses"].select(*columns).limit(0)
    return read_table(spark, folder, "raw_responses").select(*columns)
