"""Filters, projections and profiles over the staged snapshot tables.

``raw_responses`` holds one row per CSV record of each response export, with
the snapshot (archive base name) it came from; ``raw_questions`` does the same
for the question catalogues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import contains_phrase, is_blank, render_text
from landfall.operators.cohort import exclude_values, is_developer, has_gender_token
from landfall.operators.limits import TableContract, length_violations, rendered_lengths
from landfall.plans.analytics import COHORT_PREDICATE_SQL
from landfall.survey import (
    ANSWER_COLUMNS,
    DEVELOPER_PHRASES,
    EXCLUDED_QUESTION_IDS,
    GENDER_TOKENS,
    QUESTION_TABLE_COLUMNS,
    RESPONSE_TABLE_COLUMNS,
)
from landfall.workspace import read_table


def exclude_question_ids(questions: DataFrame) -> DataFrame:
    """Catalogue rows with a qid that is not one of the excluded ids (exact, case-sensitive)."""
    kept = exclude_values(questions, "qid", EXCLUDED_QUESTION_IDS)
    return kept.select("qid", "snapshot", "qname", "question")


def project_questions(questions: DataFrame) -> DataFrame:
    """Question name and text of every catalogue row, repeats and NULLs kept."""
    return questions.select(*QUESTION_TABLE_COLUMNS)


def project_response_columns(responses: DataFrame, columns: list[str] = RESPONSE_TABLE_COLUMNS) -> DataFrame:
    """The response table's columns, in table order, of every staged row, untouched."""
    return responses.select(*columns)


def developer_phrase_filter(responses: DataFrame) -> DataFrame:
    """Staged rows whose MainBranch names a current or former developer."""
    return responses.where(contains_phrase("MainBranch", DEVELOPER_PHRASES)).select(
        "ResponseId", "snapshot", "MainBranch"
    )


def gender_token_filter(responses: DataFrame) -> DataFrame:
    """Staged rows whose Gender holds the token Man or Woman."""
    return responses.where(contains_phrase("Gender", GENDER_TOKENS)).select("ResponseId", "snapshot", "Gender")


def phrase_match_flag(responses: DataFrame) -> DataFrame:
    """Whether the cohort rule accepts each distinct MainBranch and Gender answer."""
    branches = responses.select(F.lit("MainBranch").alias("column_name"), F.col("MainBranch").alias("value"))
    genders = responses.select(F.lit("Gender").alias("column_name"), F.col("Gender").alias("value"))
    values = branches.unionByName(genders).where(F.col("value").isNotNull()).distinct()
    matches = (
        F.when(F.col("column_name") == "MainBranch", contains_phrase("value", DEVELOPER_PHRASES))
        .otherwise(contains_phrase("value", GENDER_TOKENS))
    )
    return values.withColumn("matches", matches)


def render_as_text(responses: DataFrame, columns: list[str] = RESPONSE_TABLE_COLUMNS) -> DataFrame:
    """Staged rows with the response table's columns rendered as a load stores them."""
    return responses.select("ResponseId", "snapshot", *[render_text(c).alias(c) for c in columns])


def cohort_filter_funnel(responses: DataFrame) -> DataFrame:
    """Per snapshot: all rows, rows passing the developer rule, and rows passing both rules."""
    dev = is_developer()
    return responses.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(dev).alias("developer_rows"),
        F.count_if(dev & has_gender_token()).alias("cohort_rows"),
    )


def column_null_profile(responses: DataFrame, columns: list[str] = ANSWER_COLUMNS) -> DataFrame:
    """Missing answers per snapshot and column.

    One aggregation pass per snapshot computes every column's counters, and
    only the small aggregated row is then unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.count_if(F.col(c) == F.lit("NA")).alias(f"a{i}"),
            F.count_if(is_blank(c)).alias(f"b{i}"),
        ]
    per = responses.groupBy("snapshot").agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            F.col(f"a{i}").alias("na"),
            F.col(f"b{i}").alias("blank"),
        )
        for i, c in enumerate(columns)
    ])
    return per.select("snapshot", "rows", F.explode(entries).alias("e")).select(
        "snapshot", "e.column_name", "rows", "e.nulls", "e.na", "e.blank"
    )


def column_length_profile(responses: DataFrame, contract: TableContract) -> DataFrame:
    """Per bounded column: its limit, the longest rendered value, and how many values and distinct values exceed it."""
    entries = responses.select(F.explode(rendered_lengths(contract)).alias("e")).select("e.*")
    over = F.col("length") > F.col("max_length")
    return entries.groupBy("column_name", "max_length").agg(
        F.max("length").cast("int").alias("longest"),
        F.count_if(over).alias("over_limit"),
        F.count_distinct(F.when(over, F.col("rendered"))).alias("distinct_over"),
    ).select("column_name", F.col("max_length").cast("int"), "longest", "over_limit", "distinct_over")


def staged_length_violations(responses: DataFrame, contract: TableContract) -> DataFrame:
    """Every rendered staged value longer than its column allows, with its length and limit."""
    return length_violations(responses, contract, ["ResponseId", "snapshot"])


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_responses")


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_questions")


def _contract(spark: SparkSession, tables_dir: str) -> TableContract:
    return TableContract.from_limits_table(read_table(spark, tables_dir, "column_limits"))


def exclude_question_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exclude_question_ids(_questions(spark, tables_dir))


def project_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_questions(_questions(spark, tables_dir))


def project_response_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_response_columns(_responses(spark, tables_dir), _contract(spark, tables_dir).columns)


def developer_phrase_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return developer_phrase_filter(_responses(spark, tables_dir))


def gender_token_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_token_filter(_responses(spark, tables_dir))


def phrase_match_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phrase_match_flag(_responses(spark, tables_dir))


def render_as_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_as_text(_responses(spark, tables_dir), _contract(spark, tables_dir).columns)


def cohort_filter_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_filter_funnel(_responses(spark, tables_dir))


def column_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_null_profile(_responses(spark, tables_dir))


def column_length_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_length_profile(_responses(spark, tables_dir), _contract(spark, tables_dir))


def length_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_length_violations(_responses(spark, tables_dir), _contract(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the staged tables that state what the jobs return.


_WS = r"[\t\n\x0B\f\r ]"
RENDER_SQL = "coalesce(regexp_replace(regexp_replace({c}, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', ''), '')"


def render_sql(column: str) -> str:
    """DuckDB text of the load rendering: NULL as '', U+0000-U+0020 cut from both ends."""
    return RENDER_SQL.format(c=column)


_EXCLUDED = ", ".join(f"'{q}'" for q in EXCLUDED_QUESTION_IDS)

EXCLUDE_QUESTION_IDS_SQL = f"""SELECT qid, snapshot, qname, question FROM raw_questions
WHERE qid IS NOT NULL AND qid NOT IN ({_EXCLUDED})"""

PROJECT_QUESTIONS_SQL = "SELECT qname, question FROM raw_questions"

PROJECT_RESPONSE_COLUMNS_SQL = f"SELECT {', '.join(RESPONSE_TABLE_COLUMNS)} FROM raw_responses"

DEVELOPER_PHRASE_FILTER_SQL = rf"""SELECT ResponseId, snapshot, MainBranch FROM raw_responses
WHERE regexp_matches(MainBranch, '(^|{_WS})(I used to be a developer|I am a developer)({_WS}|$)')"""

GENDER_TOKEN_FILTER_SQL = rf"""SELECT ResponseId, snapshot, Gender FROM raw_responses
WHERE regexp_matches(Gender, '(^|{_WS})(Man|Woman)({_WS}|$)')"""

PHRASE_MATCH_FLAG_SQL = rf"""SELECT DISTINCT 'MainBranch' AS column_name, MainBranch AS value,
  regexp_matches(MainBranch, '(^|{_WS})(I used to be a developer|I am a developer)({_WS}|$)') AS matches
FROM raw_responses WHERE MainBranch IS NOT NULL
UNION ALL
SELECT DISTINCT 'Gender', Gender, regexp_matches(Gender, '(^|{_WS})(Man|Woman)({_WS}|$)')
FROM raw_responses WHERE Gender IS NOT NULL"""

RENDER_AS_TEXT_SQL = (
    "SELECT ResponseId, snapshot, "
    + ", ".join(f"{render_sql(c)} AS {c}" for c in RESPONSE_TABLE_COLUMNS)
    + " FROM raw_responses"
)

COHORT_FILTER_FUNNEL_SQL = rf"""SELECT snapshot, count(*) AS rows,
  count(*) FILTER (WHERE regexp_matches(MainBranch, '(^|{_WS})(I used to be a developer|I am a developer)({_WS}|$)')) AS developer_rows,
  count(*) FILTER (WHERE {COHORT_PREDICATE_SQL}) AS cohort_rows
FROM raw_responses GROUP BY snapshot"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT snapshot, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} = 'NA') AS na,
  count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_full_match({c}, '[\\x00-\\x20]*')) AS blank
FROM raw_responses GROUP BY snapshot"""
    for c in ANSWER_COLUMNS
)

_LIMITS_SQL = """lim AS (
  SELECT DISTINCT column_name, max_length FROM column_limits
  WHERE table_name = 'survey_responses' AND ordinal > 0 AND max_length IS NOT NULL)"""

_RENDERED_CELLS_SQL = "cells AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT ResponseId, snapshot, '{c}' AS column_name, {render_sql(c)} AS v FROM raw_responses"
    for c in RESPONSE_TABLE_COLUMNS
) + ")"

COLUMN_LENGTH_PROFILE_SQL = f"""WITH {_LIMITS_SQL},
{_RENDERED_CELLS_SQL}
SELECT l.column_name, CAST(l.max_length AS INTEGER) AS max_length,
  CAST(max(length(v)) AS INTEGER) AS longest,
  count(*) FILTER (WHERE length(v) > l.max_length) AS over_limit,
  count(DISTINCT CASE WHEN length(v) > l.max_length THEN v END) AS distinct_over
FROM lim l JOIN cells c ON c.column_name = l.column_name
GROUP BY l.column_name, l.max_length"""

LENGTH_VIOLATIONS_SQL = f"""WITH {_LIMITS_SQL},
{_RENDERED_CELLS_SQL}
SELECT c.ResponseId, c.snapshot, c.column_name, CAST(length(v) AS INTEGER) AS length,
  CAST(l.max_length AS INTEGER) AS max_length
FROM lim l JOIN cells c ON c.column_name = l.column_name
WHERE length(v) > l.max_length"""
