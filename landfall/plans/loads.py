"""Loads of the question and response tables from the staged snapshot tables.

Targets are Parquet tables (see ``landfall.sinks.tables``). Unless a caller
passes its own, each job loads into fresh tables below the shared folder, the
response table starting with the rows of ``response_store`` where they are, and
returns what it wrote, read back from the target.

A response load renders the 20 columns as text, checks the character limits
inside the job that stages the batch, assigns dense serial ids above the
table's current maximum and appends in one Spark job, so a failing batch
publishes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import render_text
from landfall.operators.cohort import cohort, exclude_values, newest_snapshot, second_newest_snapshot
from landfall.operators.conflicts import skip_conflicts
from landfall.operators.keyfilter import LARGE, may_have_key_of
from landfall.operators.limits import TableContract, checked_render, enforce_lengths, is_too_long
from landfall.operators.serial import with_serial_ids
from landfall.plans.analytics import COHORT_PREDICATE_SQL
from landfall.plans.staged import render_sql
from landfall.sinks.csv import export_csv, read_text_table
from landfall.sinks.tables import ParquetTable, question_table_schema, response_table_schema
from landfall.survey import (
    EXCLUDED_QUESTION_IDS,
    QUESTION_TABLE,
    QUESTION_TABLE_COLUMNS,
    RESPONSE_TABLE,
    RESPONSE_TABLE_COLUMNS,
)
from landfall.workspace import new_run_dir, read_table, shared_dir, table_path


@dataclass
class Targets:
    questions: ParquetTable
    responses: ParquetTable


def response_table(spark: SparkSession, location: str, contract: TableContract) -> ParquetTable:
    """A response table partitioned by snapshot, so that reading one snapshot opens its files only."""
    return ParquetTable(spark, location, response_table_schema(contract.columns), partition_by="snapshot")


def fresh_targets(
    spark: SparkSession, store: DataFrame | str | None = None, contract: TableContract | None = None
) -> Targets:
    """New question and response tables below the shared folder.

    ``store`` holds the rows that earlier loads left in the response table: the
    path of Parquet files, which are read where they are, or rows to copy.
    """
    run = new_run_dir(spark, "tables")
    targets = Targets(
        ParquetTable(spark, f"{run}/{QUESTION_TABLE}", question_table_schema()),
        response_table(spark, f"{run}/{RESPONSE_TABLE}", contract or TableContract.responses()),
    )
    if isinstance(store, str):
        targets.responses.start_from(store)
    elif store is not None:
        targets.responses.append(store)
    return targets


# ---------------------------------------------------------------- operations


def question_rows(questions: DataFrame) -> DataFrame:
    """Catalogue rows the question table keeps: qid present and not excluded."""
    return exclude_values(questions, "qid", EXCLUDED_QUESTION_IDS).select(*QUESTION_TABLE_COLUMNS)


def replace_questions(table: ParquetTable, questions: DataFrame) -> int:
    """Replace the question table with the kept catalogue rows; returns the row count."""
    table.overwrite(question_rows(questions))
    return table.read().count()


def stage_responses(
    table: ParquetTable,
    batch: DataFrame,
    contract: TableContract,
    keys: list[str] | None = None,
    check_limits: bool = True,
    order_by: list[str] | None = None,
) -> tuple[DataFrame, int]:
    """Render, check and number a batch without writing it.

    ``batch`` carries the contract's columns and optionally ResponseId and
    snapshot, which are kept where the target declares them. Values are rendered as text and, with ``check_limits``, checked
    against the contract while the batch is checkpointed, so an over-long
    value fails here, before anything is written. With ``keys``, rows whose
    key is in the table or earlier in the batch are skipped. With
    ``order_by`` the ids follow that ordering. Returns the staged rows and the
    greatest id before them.
    """
    declared = table.schema.fieldNames()
    carried = [c for c in ("ResponseId", "snapshot") if c in batch.columns and c in declared]
    render = checked_render(contract) if check_limits else [render_text(c).alias(c) for c in contract.columns]
    text = batch.select(*carried, *render)
    if keys:
        text = skip_conflicts(text, table.read(), keys)
    before = []

    def reserve(count: int) -> int:
        before.append(table.reserve_ids("response_id", count))
        return before[0]

    return with_serial_ids(text, "response_id", reserve, order_by), before[0]


def append_responses(
    table: ParquetTable,
    batch: DataFrame,
    contract: TableContract,
    keys: list[str] | None = None,
    check_limits: bool = True,
    order_by: list[str] | None = None,
) -> int:
    """Stage a batch and append it in one job; returns the greatest id before it."""
    staged, start = stage_responses(table, batch, contract, keys, check_limits, order_by)
    table.append(staged)
    return start


def appended_since(table: ParquetTable, start: int) -> DataFrame:
    """Rows of a response table with ids above ``start``: what a load appended."""
    return table.read().where(F.col("response_id") > start)


# ---------------------------------------------------------------- jobs


def _contract(spark: SparkSession, tables_dir: str) -> TableContract:
    return TableContract.from_limits_table(read_table(spark, tables_dir, "column_limits"))


def _setup(spark: SparkSession, tables_dir: str, with_store: bool = True):
    contract = _contract(spark, tables_dir)
    return contract, fresh_targets(spark, table_path(tables_dir, "response_store") if with_store else None, contract)


def staged_question_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    questions = newest_snapshot(read_table(spark, tables_dir, "raw_questions"))
    targets = fresh_targets(spark)
    replace_questions(targets.questions, questions)
    return targets.questions.read()


def staged_cohort_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract, targets = _setup(spark, tables_dir)
    batch = cohort(newest_snapshot(read_table(spark, tables_dir, "raw_responses")))
    start = append_responses(targets.responses, batch, contract)
    return appended_since(targets.responses, start).select("response_id", *contract.columns)


def keyed_response_reload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract, targets = _setup(spark, tables_dir)
    batch = cohort(newest_snapshot(read_table(spark, tables_dir, "raw_responses")))
    start = append_responses(targets.responses, batch, contract, keys=["ResponseId"])
    return appended_since(targets.responses, start).select("ResponseId", "response_id", *contract.columns)


def insert_skip_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract, targets = _setup(spark, tables_dir)
    batch = newest_snapshot(read_table(spark, tables_dir, "raw_responses"))
    start = append_responses(targets.responses, batch, contract, keys=["ResponseId"], check_limits=False)
    return appended_since(targets.responses, start).select("ResponseId", *contract.columns)


def serial_response_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract, targets = _setup(spark, tables_dir)
    responses = read_table(spark, tables_dir, "raw_responses")
    first = append_responses(targets.responses, cohort(second_newest_snapshot(responses)), contract, check_limits=False)
    second = targets.responses.max_value("response_id")
    append_responses(targets.responses, cohort(newest_snapshot(responses)), contract, check_limits=False)
    batch = F.when(F.col("response_id") > second, F.lit(2)).otherwise(F.lit(1)).cast("int")
    return appended_since(targets.responses, first).select(batch.alias("batch"), "response_id", "ResponseId")


def enforce_length_limits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract = _contract(spark, tables_dir)
    batch = cohort(newest_snapshot(read_table(spark, tables_dir, "raw_responses")))
    return enforce_lengths(batch, contract)


def overlapping_loads_job(spark: SparkSession, tables_dir: str, loads: int = 2) -> DataFrame:
    """The newest cohort, appended by several loads at the same time; all rows that they added."""
    contract, targets = _setup(spark, tables_dir)
    batch = cohort(newest_snapshot(read_table(spark, tables_dir, "raw_responses")))
    start = targets.responses.max_value("response_id")
    with ThreadPoolExecutor(loads) as pool:
        for load in [pool.submit(append_responses, targets.responses, batch, contract) for _ in range(loads)]:
            load.result()
    return appended_since(targets.responses, start).select("response_id", *contract.columns)


def replace_under_readers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the question table snapshot by snapshot while a report reads it; what two readers saw.

    ``before`` opened the table ahead of the last replacement and read it
    afterwards. Replaced versions are deleted once nobody reads them.
    """
    questions = read_table(spark, tables_dir, "raw_questions")
    table, seen = fresh_targets(spark).questions, new_run_dir(spark, "readers")
    snapshots = sorted(r["snapshot"] for r in questions.select("snapshot").distinct().collect())
    for snapshot in snapshots[:-1]:
        table.overwrite(question_rows(questions.where(F.col("snapshot") == snapshot)))
        table.retire()
    with table.reading() as rows:
        for snapshot in snapshots[-1:]:
            table.overwrite(question_rows(questions.where(F.col("snapshot") == snapshot)))
            table.retire()
        rows.withColumn("reader", F.lit("before")).write.parquet(f"{seen}/before")
    table.retire()
    table.read().withColumn("reader", F.lit("after")).write.parquet(f"{seen}/after")
    return spark.read.parquet(f"{seen}/before", f"{seen}/after").select("reader", *QUESTION_TABLE_COLUMNS)


def append_named_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract = _contract(spark, tables_dir)
    responses = read_table(spark, tables_dir, "raw_responses")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["snapshot", *contract.columns]])
    target = ParquetTable(spark, new_run_dir(spark, "named-append"), schema)
    text = [render_text(c).alias(c) for c in contract.columns]
    batch_a = cohort(newest_snapshot(responses)).select("snapshot", *text)
    batch_b = cohort(second_newest_snapshot(responses)).select("snapshot", *text)
    batch_b = batch_b.select(*reversed(batch_b.columns))
    target.append(batch_a)
    target.append(batch_b)
    return target.read()


def csv_export_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract = _contract(spark, tables_dir)
    responses = read_table(spark, tables_dir, "raw_responses")
    columns = ["snapshot", *contract.columns]
    rendered = responses.select(*[render_text(c).alias(c) for c in columns])
    path = f"{new_run_dir(spark, 'export')}/responses_csv"
    export_csv(rendered, path, min_files=spark.sparkContext.defaultParallelism, compression="gzip")
    return read_text_table(spark, path, columns)


def overwrite_question_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    questions = read_table(spark, tables_dir, "raw_questions")
    targets = fresh_targets(spark)
    targets.questions.overwrite(questions.select(*QUESTION_TABLE_COLUMNS))
    targets.questions.overwrite(question_rows(newest_snapshot(questions)))
    return targets.questions.read()


def upsert_from_snapshot(store: DataFrame, cohort_rows: DataFrame, contract: TableContract, target: ParquetTable) -> None:
    """Merge a cohort into a response table by ResponseId, published as one new version.

    ``store`` is the table's current content; ``target`` may be the same table,
    since the merge is written as a new version while the old one is read.

    Per ResponseId the source row with the greatest rendered values wins (one
    aggregate, partially applied per task). Stored rows of that respondent
    take its values and snapshot; a new respondent is inserted once with an
    id above every stored id; every other stored row is kept as it is.
    """
    cols = contract.columns
    src = cohort_rows.where(F.col("ResponseId").isNotNull()).select(
        "ResponseId", "snapshot", *[render_text(c).alias(c) for c in cols]
    )
    best = src.groupBy("ResponseId").agg(F.max(F.struct(*cols, "snapshot")).alias("v"))
    best = best.select("ResponseId", *[F.col(f"v.{c}").alias(c) for c in [*cols, "snapshot"]])
    incoming = best.select("ResponseId", *[F.col(c).alias(f"_new_{c}") for c in [*cols, "snapshot"]])
    # rows without a respondent match nothing: they stay out of the join, where they'd meet in one task
    keyed = store.where(F.col("ResponseId").isNotNull())
    updated = keyed.join(incoming, "ResponseId", "left").select(
        "response_id",
        "ResponseId",
        *[
            F.when(F.col("_new_snapshot").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            for c in ["snapshot", *cols]
        ],
    )
    stored_ids = store.select("ResponseId").where(F.col("ResponseId").isNotNull()).distinct()
    new = best.join(stored_ids, "ResponseId", "left_anti")
    start_row = store.agg(F.max("response_id").alias("m")).first()
    start = int(start_row["m"]) if start_row and start_row["m"] is not None else 0
    inserted = with_serial_ids(new, "response_id", start)
    legacy = store.where(F.col("ResponseId").isNull()).select(*updated.columns)
    target.overwrite(updated.unionByName(legacy).unionByName(inserted.select(*updated.columns)))


def upsert_store_from_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract = _contract(spark, tables_dir)
    rows = cohort(newest_snapshot(read_table(spark, tables_dir, "raw_responses")))
    targets = fresh_targets(spark, table_path(tables_dir, "response_store"), contract)
    upsert_from_snapshot(targets.responses.read(), rows, contract, targets.responses)
    return targets.responses.read()


def history_backfill(responses: DataFrame, table: ParquetTable, contract: TableContract) -> int:
    """Replay snapshots in stamp order, appending each respondent's first cohort row.

    Which respondent lands in which step is decided for all steps at once:
    a respondent belongs to the first snapshot whose cohort holds it, unless
    the table already holds it. The plan is checkpointed, then each step is
    appended as its own all-or-nothing job; a step with an over-long value
    fails and ends the replay with the earlier steps kept. Returns the
    greatest id before the replay.
    """
    cols = contract.columns
    rows = cohort(responses).where(F.col("ResponseId").isNotNull())
    first = rows.groupBy("ResponseId").agg(F.min("snapshot").alias("snapshot"))
    taken = table.read().select("ResponseId").where(F.col("ResponseId").isNotNull()).distinct()
    new, key = first.join(taken, "ResponseId", "left_anti"), ["ResponseId", "snapshot"]
    # most rows repeat a respondent of an earlier step: these are left out while they are scanned
    firsts = rows.select(*key, *cols).where(may_have_key_of(new, key, LARGE)).join(new, key, "left_semi")
    chosen = firsts.groupBy(*key).agg(F.max(F.struct(*cols)).alias("v"))
    plan = chosen.select("ResponseId", "snapshot", *[F.col(f"v.{c}").alias(c) for c in cols])
    shared_dir(plan.sparkSession)
    plan = plan.checkpoint(eager=True)
    start = table.max_value("response_id")
    steps = [r["snapshot"] for r in plan.select("snapshot").distinct().orderBy("snapshot").collect()]
    for step in steps:
        try:
            append_responses(table, plan.where(F.col("snapshot") == step), contract)
        except Exception as exc:
            if not is_too_long(exc):
                raise
            break
    return start


def snapshot_history_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract, targets = _setup(spark, tables_dir)
    start = history_backfill(read_table(spark, tables_dir, "raw_responses"), targets.responses, contract)
    return appended_since(targets.responses, start).select("ResponseId", "snapshot", *contract.columns)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the staged tables that state what the loads leave in
# their targets, for the loads whose output does not depend on id assignment.

_EXCLUDED = ", ".join(f"'{q}'" for q in EXCLUDED_QUESTION_IDS)
_NEWEST = "snapshot = (SELECT max(snapshot) FROM {t})"
_SECOND = "snapshot = (SELECT max(snapshot) FROM {t} WHERE snapshot < (SELECT max(snapshot) FROM {t}))"

STAGED_QUESTION_LOAD_SQL = f"""SELECT qname, question FROM raw_questions
WHERE {_NEWEST.format(t='raw_questions')} AND qid IS NOT NULL AND qid NOT IN ({_EXCLUDED})"""

OVERWRITE_QUESTION_TABLE_SQL = STAGED_QUESTION_LOAD_SQL


def _enforced_sql(c: str) -> str:
    n = (
        "(SELECT max(max_length) FROM column_limits "
        f"WHERE table_name = 'survey_responses' AND column_name = '{c}')"
    )
    return (
        f"CASE WHEN length(rtrim({c}, ' ')) > {n} THEN error('value too long for {c}') "
        f"WHEN length({c}) > {n} THEN substring({c}, 1, {n}) ELSE {c} END AS {c}"
    )


ENFORCE_LENGTH_LIMITS_SQL = f"""SELECT {', '.join(_enforced_sql(c) for c in RESPONSE_TABLE_COLUMNS)}
FROM raw_responses WHERE {_NEWEST.format(t='raw_responses')} AND {COHORT_PREDICATE_SQL}"""

_RENDERED = ", ".join(f"{render_sql(c)} AS {c}" for c in RESPONSE_TABLE_COLUMNS)

APPEND_NAMED_COLUMNS_SQL = f"""SELECT snapshot, {_RENDERED} FROM raw_responses
WHERE {_NEWEST.format(t='raw_responses')} AND {COHORT_PREDICATE_SQL}
UNION ALL
SELECT snapshot, {_RENDERED} FROM raw_responses
WHERE {_SECOND.format(t='raw_responses')} AND {COHORT_PREDICATE_SQL}"""

CSV_EXPORT_ROUNDTRIP_SQL = f"SELECT {render_sql('snapshot')} AS snapshot, {_RENDERED} FROM raw_responses"

NEWEST_COHORT_TEXT_SQL = f"""SELECT {_RENDERED} FROM raw_responses
WHERE {_NEWEST.format(t='raw_responses')} AND {COHORT_PREDICATE_SQL}"""
