"""Command line for scheduled runs.

    python -m landfall run cohort_by_country /warehouse/survey --output /reports/cohort_by_country
    python -m landfall load /data/survey_bucket --tables /warehouse/targets
    python -m landfall refresh /data/survey_bucket --tables /warehouse/targets --checkpoint /chk/refresh
    python -m landfall load /data/survey_bucket --jdbc-url jdbc:postgresql://db/survey --jdbc-properties db.properties
    python -m landfall validate /data/survey_bucket
    python -m landfall stage /data/survey_bucket --tables /warehouse/survey

``run`` executes one job over a folder of staged tables and writes its result
as Parquet (or shows it). ``validate`` lists every archive of a landing folder
with its first defect, or 'ok', without staging anything. ``stage`` adds the
archives of a landing folder to the tables that ``run`` reads. ``load`` replaces the question table and appends the
developer cohort of the newest archive of a landing folder. ``refresh`` does
the same for every archive that landed since its last run, tracked in its
checkpoint, and does nothing when none did. Both keep the two tables under
``--tables`` as versioned Parquet folders, or, with ``--jdbc-url``, in a
database, the connection settings (user, password, ...) read from a
``key=value`` properties file; there the database assigns the serial ids.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from landfall.operators.limits import TableContract
from landfall.plans import analytics, history, landing, loads, staged, staging, store, survey_load
from landfall.plans.loads import Targets, response_table
from landfall.sinks.tables import ParquetTable, question_table_schema, response_table_schema
from landfall.survey import QUESTION_TABLE, RESPONSE_TABLE


def jobs() -> dict:
    """Every job of the plan modules, by name."""
    found = {}
    for module in (analytics, staged, history, store, landing, staging, loads, survey_load):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def targets_in(spark: SparkSession, folder: str, contract: TableContract) -> Targets:
    """Question and response tables kept as versioned Parquet folders under ``folder``."""
    folder = folder.rstrip("/")
    return Targets(
        ParquetTable(spark, f"{folder}/{QUESTION_TABLE}", question_table_schema()),
        response_table(spark, f"{folder}/{RESPONSE_TABLE}", contract),
    )


def read_properties(path: str | None) -> dict[str, str]:
    """``key=value`` lines; blank lines and lines starting with '#' are skipped."""
    if not path:
        return {}
    props = {}
    with open(path, encoding="utf-8") as f:
        for line in f:
            line = line.strip()
            if line and not line.startswith("#") and "=" in line:
                key, value = line.split("=", 1)
                props[key.strip()] = value.strip()
    return props


def jdbc_targets(spark: SparkSession, url: str, properties: dict[str, str], contract: TableContract,
                 with_source: bool) -> Targets:
    """Question and response tables in a database reached over JDBC; the database assigns ids."""
    from landfall.sinks.jdbc import JdbcTable

    return Targets(
        JdbcTable(spark, url, QUESTION_TABLE, question_table_schema(), properties),
        JdbcTable(spark, url, RESPONSE_TABLE, response_table_schema(contract.columns, with_source), properties,
                  assigns_ids="response_id"),
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run it."""
    parser = argparse.ArgumentParser(prog="landfall")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a folder of staged tables")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    check = sub.add_parser("validate", help="classify every archive of a landing folder before loading")
    check.add_argument("landing_dir")
    stage = sub.add_parser("stage", help="add new archives to the staged tables that the jobs of 'run' read")
    stage.add_argument("landing_dir")
    stage.add_argument("--tables", required=True, help="folder of raw_responses and raw_questions")
    for name in ("load", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("landing_dir")
        where = p.add_mutually_exclusive_group(required=True)
        where.add_argument("--tables", help="folder of the question and response tables")
        where.add_argument("--jdbc-url", help="load a database instead, e.g. jdbc:postgresql://host/db")
        p.add_argument("--jdbc-properties", help="key=value file with user, password and driver settings")
        p.add_argument("--plain-ddl", action="store_true",
                       help="the response table has no ResponseId and snapshot columns (load only)")
        if name == "refresh":
            p.add_argument("--checkpoint", required=True, help="the refresh's progress, on shared storage")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"landfall {args.command}").getOrCreate()
    if args.command == "run":
        result = jobs()[args.job](spark, args.tables_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(50, truncate=False)
        return
    from landfall.sources.landing import landing_from_directory, survey_archives

    if args.command == "validate":
        archives = survey_archives(landing_from_directory(spark, args.landing_dir), args.landing_dir)
        checked = landing.ExtractedArchives(spark, archives, "check", stage=False)
        for row in landing.landing_validation(archives, checked).orderBy("modification_time", "path").toLocalIterator():
            print(row["status"], row["modification_time"], row["length"], row["path"], sep="\t")
        return
    if args.command == "stage":
        archives = survey_archives(landing_from_directory(spark, args.landing_dir), args.landing_dir)
        print(*staging.stage_snapshots(spark, archives, args.tables), sep="\n")
        return
    contract = TableContract.responses()
    if args.jdbc_url:
        if args.command == "refresh" and args.plain_ddl:
            parser.error("refresh needs the ResponseId and snapshot columns to skip replayed archives")
        targets = jdbc_targets(spark, args.jdbc_url, read_properties(args.jdbc_properties), contract,
                               with_source=not args.plain_ddl)
    else:
        targets = targets_in(spark, args.tables, contract)
    if args.command == "load":
        archives = survey_archives(landing_from_directory(spark, args.landing_dir), args.landing_dir)
        for table, rows, snapshot in survey_load.load_survey(spark, archives, targets, contract):
            print(f"{table}: {rows} rows from {snapshot}")
    else:
        from landfall.streaming.refresh import landing_stream, start_refresh

        query = start_refresh(
            landing_stream(spark, args.landing_dir), targets, contract, args.checkpoint, args.landing_dir
        )
        query.awaitTermination()
