"""Reports over the loaded response table (the response store), and its published form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import answer_items, render_text
from landfall.operators.cohort import cohort
from landfall.operators.history import FINGERPRINT, fingerprint
from landfall.plans.analytics import COHORT_PREDICATE_SQL
from landfall.plans.staged import render_sql
from landfall.sinks.tables import ParquetTable
from landfall.survey import MULTI_SELECT_COLUMNS, RESPONSE_TABLE_COLUMNS
from landfall.workspace import new_run_dir, read_table

# Ids per bucket when looking for gaps; bounds the rows of one window partition.
GAP_BUCKET_BITS = 20


def store_load_summary(store: DataFrame) -> DataFrame:
    """Per loading snapshot (NULL for legacy loads): rows, distinct respondents and the id range."""
    return store.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ResponseId").alias("respondents"),
        F.min("response_id").alias("min_response_id"),
        F.max("response_id").alias("max_response_id"),
    )


def serial_id_gaps(store: DataFrame, id_column: str = "response_id") -> DataFrame:
    """Maximal runs of ids missing between the least and the greatest id.

    Ids are split into buckets of 2^GAP_BUCKET_BITS consecutive values, so a
    window partition never holds more than that many ids. Gaps inside a bucket
    come from the next id within it; gaps that cross buckets come from the
    next non-empty bucket's least id, over one small row per bucket.
    """
    ids = store.select(F.col(id_column).alias("id")).where(F.col("id").isNotNull()).distinct()
    bucket = F.shiftright("id", GAP_BUCKET_BITS)
    ids = ids.withColumn("bucket", bucket)
    nxt = F.lead("id").over(Window.partitionBy("bucket").orderBy("id"))
    inner = ids.select("id", nxt.alias("next_id")).where(F.col("next_id") > F.col("id") + 1)
    buckets = ids.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    next_lo = F.lead("lo").over(Window.orderBy("bucket"))
    across = buckets.select(F.col("hi").alias("id"), next_lo.alias("next_id")).where(
        F.col("next_id") > F.col("id") + 1
    )
    gaps = inner.unionByName(across)
    return gaps.select(
        (F.col("id") + 1).cast("bigint").alias("gap_start"),
        (F.col("next_id") - 1).cast("bigint").alias("gap_end"),
    )


def store_duplicate_loads(store: DataFrame, columns: list[str] = RESPONSE_TABLE_COLUMNS) -> DataFrame:
    """Respondents stored more than once: copies, distinct versions and the first and last id."""
    per_version = (
        store.where(F.col("ResponseId").isNotNull())
        .groupBy("ResponseId", *columns)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("response_id").alias("lo"),
            F.max("response_id").alias("hi"),
        )
    )
    per_id = per_version.groupBy("ResponseId").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_response_id"),
        F.max("hi").alias("last_response_id"),
    )
    return per_id.where(F.col("copies") >= 2)


def verify_response_load(responses: DataFrame, store: DataFrame) -> DataFrame:
    """Respondents whose stored rows differ from the cohort rows of the export they came from.

    Covers the snapshots that both tables hold. A load stores every cohort row
    once, repeats included, so per respondent both sides must be the same
    multiset of rendered answers. ``problem`` says how they differ: 'missing'
    (nothing stored), 'unexpected' (nothing to store), 'different' rows, or the
    same rows in other numbers of 'copies'. Answers are compared by fingerprints,
    so that no task has to hold them.
    """
    key = ["snapshot", "ResponseId", *FINGERPRINT]
    both = F.broadcast(responses.select("snapshot").distinct().join(store.select("snapshot").distinct(), "snapshot"))
    rendered = cohort(responses).select(
        "snapshot", "ResponseId", *[render_text(c).alias(c) for c in RESPONSE_TABLE_COLUMNS]
    )
    expected = rendered.select(
        "snapshot", "ResponseId", *fingerprint(RESPONSE_TABLE_COLUMNS), F.lit(1).alias("expected"), F.lit(0).alias("stored")
    )
    stored = store.where(F.col("ResponseId").isNotNull()).select(
        "snapshot", "ResponseId", *fingerprint(RESPONSE_TABLE_COLUMNS), F.lit(0).alias("expected"), F.lit(1).alias("stored")
    )
    rows = expected.unionByName(stored).join(both, "snapshot", "left_semi")
    versions = rows.groupBy(*key).agg(
        F.sum("expected").alias("expected"), F.sum("stored").alias("stored")
    )
    found = versions.groupBy("snapshot", "ResponseId").agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("stored").alias("stored_rows"),
        F.bool_or((F.col("expected") == 0) | (F.col("stored") == 0)).alias("other_rows"),
        F.bool_or(F.col("expected") != F.col("stored")).alias("wrong"),
    )
    problem = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("expected_rows") == 0, "unexpected")
        .when(F.col("other_rows"), "different")
        .otherwise("copies")
    )
    return found.where("wrong").select(
        "snapshot", "ResponseId", problem.alias("problem"), "expected_rows", "stored_rows"
    )


def newest_loads(store: DataFrame) -> DataFrame:
    """Each respondent's row with the greatest response_id, and every row without a respondent."""
    known = F.col("ResponseId").isNotNull()
    newest = store.where(known).groupBy("ResponseId").agg(F.max("response_id").alias("response_id"))
    return store.where(~known).unionByName(
        store.where(known).join(newest, ["ResponseId", "response_id"], "left_semi")
    )


def chosen_items(store: DataFrame, columns: list[str] = MULTI_SELECT_COLUMNS) -> DataFrame:
    """(response_id, column_name, item): one row per distinct item of each multi-select answer."""
    answers = F.array(*[F.struct(F.lit(c).alias("column_name"), answer_items(c).alias("items")) for c in columns])
    cells = store.select("response_id", F.explode(answers).alias("a"))
    return cells.select("response_id", "a.column_name", F.explode("a.items").alias("item"))


def publish_reporting_tables(store: DataFrame, location: str) -> tuple[ParquetTable, ParquetTable]:
    """Replace the tables ``responses`` and ``response_items`` below ``location``.

    Analysts join them on response_id: one row per published response with its
    single-valued answers, and one row per item chosen in its multi-select answers.
    """
    published = newest_loads(store)
    single = published.select("response_id", *[c for c in RESPONSE_TABLE_COLUMNS if c not in MULTI_SELECT_COLUMNS])
    tables = []
    for name, rows in (("responses", single), ("response_items", chosen_items(published))):
        table = ParquetTable(store.sparkSession, f"{location.rstrip('/')}/{name}", rows.schema)
        table.overwrite(rows)
        tables.append(table)
    return tables[0], tables[1]


def verify_response_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verify_response_load(
        read_table(spark, tables_dir, "raw_responses"), read_table(spark, tables_dir, "response_store")
    )


def publish_reporting_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the response store into fresh tables; returns the item table."""
    store = read_table(spark, tables_dir, "response_store")
    return publish_reporting_tables(store, new_run_dir(spark, "reporting"))[1].read()


def store_load_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_load_summary(read_table(spark, tables_dir, "response_store"))


def serial_id_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serial_id_gaps(read_table(spark, tables_dir, "response_store"))


def store_duplicate_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_duplicate_loads(read_table(spark, tables_dir, "response_store"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the response store that state what the reports return.

STORE_LOAD_SUMMARY_SQL = """SELECT snapshot, count(*) AS rows, count(DISTINCT ResponseId) AS respondents,
  min(response_id) AS min_response_id, max(response_id) AS max_response_id
FROM response_store GROUP BY snapshot"""

SERIAL_ID_GAPS_SQL = """SELECT id + 1 AS gap_start, next_id - 1 AS gap_end FROM (
  SELECT id, lead(id) OVER (ORDER BY id) AS next_id
  FROM (SELECT DISTINCT response_id AS id FROM response_store WHERE response_id IS NOT NULL))
WHERE next_id > id + 1"""

STORE_DUPLICATE_LOADS_SQL = f"""SELECT ResponseId, count(*) AS copies,
  count(DISTINCT ({', '.join(RESPONSE_TABLE_COLUMNS)})) AS versions,
  min(response_id) AS first_response_id, max(response_id) AS last_response_id
FROM response_store WHERE ResponseId IS NOT NULL
GROUP BY ResponseId HAVING count(*) >= 2"""

_RENDERED = ", ".join(f"{render_sql(c)} AS {c}" for c in RESPONSE_TABLE_COLUMNS)
_STORED = ", ".join(RESPONSE_TABLE_COLUMNS)

VERIFY_RESPONSE_LOAD_SQL = f"""WITH sides AS (
  SELECT snapshot, ResponseId, {_RENDERED}, 1 AS e, 0 AS s FROM raw_responses WHERE {COHORT_PREDICATE_SQL}
  UNION ALL
  SELECT snapshot, ResponseId, {_STORED}, 0, 1 FROM response_store WHERE ResponseId IS NOT NULL),
versions AS (
  SELECT snapshot, ResponseId, sum(e) AS e, sum(s) AS s FROM sides
  WHERE snapshot IN (SELECT snapshot FROM raw_responses) AND snapshot IN (SELECT snapshot FROM response_store)
  GROUP BY snapshot, ResponseId, {_STORED})
SELECT snapshot, ResponseId,
  CASE WHEN sum(s) = 0 THEN 'missing' WHEN sum(e) = 0 THEN 'unexpected'
    WHEN bool_or(e = 0 OR s = 0) THEN 'different' ELSE 'copies' END AS problem,
  CAST(sum(e) AS BIGINT) AS expected_rows, CAST(sum(s) AS BIGINT) AS stored_rows
FROM versions GROUP BY snapshot, ResponseId HAVING bool_or(e <> s)"""

PUBLISH_REPORTING_TABLES_SQL = "WITH published AS (\n" + """  SELECT * FROM response_store r WHERE ResponseId IS NULL
    OR response_id = (SELECT max(response_id) FROM response_store o WHERE o.ResponseId = r.ResponseId))
""" + "\nUNION\n".join(
    f"SELECT response_id, '{c}' AS column_name, item FROM (SELECT response_id, unnest(string_split({c}, ';')) AS item FROM published) WHERE item NOT IN ('', 'NA')"
    for c in MULTI_SELECT_COLUMNS
)
