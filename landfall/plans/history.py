"""How the staged exports change over time, and repeats inside one export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.cohort import in_cohort
from landfall.operators.history import (
    FINGERPRINT,
    fingerprint,
    per_snapshot_bits,
    presence_masks,
    snapshot_index,
    snapshot_pairs,
    state_changes,
    validity_periods,
)
from landfall.operators.keyfilter import LARGE, may_have_key_of
from landfall.operators.repeats import rows_with_repeated_key
from landfall.plans.analytics import COHORT_PREDICATE_SQL
from landfall.survey import ANSWER_COLUMNS
from landfall.workspace import read_table

QUESTION_STATE = ["qname", "question", "force_resp", "type", "selector"]


def last_two_snapshots(df: DataFrame) -> DataFrame:
    """Rows of the newest snapshot and the one before it, nothing else.

    Both names are scalar subqueries, so a table partitioned by snapshot is
    read for those two partitions only.
    """
    latest = df.select(F.max("snapshot")).scalar()
    before = df.where(F.col("snapshot") < latest).select(F.max("snapshot")).scalar()
    return df.where((F.col("snapshot") == latest) | (F.col("snapshot") == before))


def response_snapshot_diff(responses: DataFrame, newest_only: bool = False) -> DataFrame:
    """Respondents added, removed or changed between consecutive exports.

    With ``newest_only`` only the newest export is compared with the one
    before, the daily increment, reading just those two snapshots.
    """
    rows = last_two_snapshots(responses) if newest_only else responses
    return state_changes(rows, "ResponseId", ANSWER_COLUMNS)


def question_catalog_diff(questions: DataFrame, newest_only: bool = False) -> DataFrame:
    """Questions added, removed or reworded between consecutive catalogues."""
    rows = questions.where(F.col("qid").isNotNull())
    rows = last_two_snapshots(rows) if newest_only else rows
    return state_changes(rows, "qid", QUESTION_STATE, "reworded")


def latest_response_versions(responses: DataFrame) -> DataFrame:
    """Distinct rows of each respondent's newest snapshot, withdrawn respondents included.

    All rows of the newest export are kept as they are. Older ones matter only
    for respondents who have withdrawn since, so the others are left out while
    they are scanned, and few wide rows are shuffled.
    """
    key = ["ResponseId", "snapshot"]
    rows = responses.select(*key, *ANSWER_COLUMNS).where(F.col("ResponseId").isNotNull())
    newest = responses.select(F.max("snapshot")).scalar()
    latest = responses.groupBy("ResponseId").agg(F.max("snapshot").alias("snapshot"))
    withdrawn = latest.where(F.col("snapshot") < newest)
    older = rows.where((F.col("snapshot") < newest) & may_have_key_of(withdrawn, key, LARGE))
    kept = rows.where(F.col("snapshot") == newest).unionByName(older.join(withdrawn, key, "left_semi"))
    # dealt before repeats collapse: a task that scans many wide rows need not hold them
    return kept.repartition(*kept.columns).distinct()


def duplicate_export_rows(responses: DataFrame) -> DataFrame:
    """Rows exported more than once, identical in every column.

    A 64-bit hash of the row finds the candidates cheaply; they are then
    grouped on the real columns, so a hash collision cannot create a
    duplicate.
    """
    cols = ["ResponseId", "snapshot", *ANSWER_COLUMNS]
    candidates = rows_with_repeated_key(responses.select(*cols), [F.xxhash64(*cols)])
    groups = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("snapshot", "ResponseId", "copies")


def resubmitted_response_ids(responses: DataFrame) -> DataFrame:
    """Respondents with two or more different rows in one export.

    Only (snapshot, ResponseId) keys with at least two rows are candidates,
    found on the narrow key before any wide row is grouped.
    """
    candidates = rows_with_repeated_key(
        responses.select("snapshot", "ResponseId", *ANSWER_COLUMNS), ["snapshot", "ResponseId"]
    )
    per_version = candidates.groupBy("snapshot", "ResponseId", *ANSWER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("snapshot", "ResponseId").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows")
    )
    return per_id.where(F.col("versions") >= 2)


def snapshot_growth(responses: DataFrame) -> DataFrame:
    """Rows, respondents, newcomers and dropped respondents per export.

    Each respondent's presence is one bit mask, and every figure a bit test on it.
    """
    per = responses.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"))
    names = snapshot_index(responses)
    counts = per_snapshot_bits(presence_masks(responses, names, ["ResponseId"]), names, {
        "respondents": "bit(i)",
        "new_respondents": "i = first",
        "dropped_respondents": "i > 0 AND bit(i - 1) AND NOT bit(i)",
    })
    return per.join(counts, "snapshot").select(
        "snapshot", "rows", "respondents", "new_respondents", "dropped_respondents"
    )


def cohort_membership_changes(responses: DataFrame) -> DataFrame:
    """Respondents entering and leaving the developer cohort between consecutive exports."""
    members = responses.where(in_cohort()).select("snapshot", "ResponseId")
    names = snapshot_index(responses)
    return per_snapshot_bits(presence_masks(members, names, ["ResponseId"]), names, {
        "cohort_size": "bit(i)",
        "entered": "bit(i) AND NOT bit(i - 1)",
        "exited": "bit(i - 1) AND NOT bit(i)",
    }, start=1)


def response_history(responses: DataFrame) -> DataFrame:
    """From when until when each version of a respondent's answers was exported.

    The distinct rows of any snapshot S are those with valid_from <= S and
    valid_to NULL or after S, so one table replaces all full exports.
    """
    rows = validity_periods(responses, ["ResponseId", *ANSWER_COLUMNS])
    return rows.select("ResponseId", "valid_from", "valid_to", *ANSWER_COLUMNS)


def answer_edit_rates(responses: DataFrame, columns: list[str] = ANSWER_COLUMNS) -> DataFrame:
    """How often respondents edit each answer between consecutive exports.

    A respondent is compared when it has exactly one distinct row in both the
    snapshot and the one before; an answer changed when the two values differ
    (NULLs equal). Fingerprints of the rows tell which respondents edited
    anything, and single answers are compared for these alone. At most one
    fingerprint per snapshot is left of a respondent before its snapshots meet.
    """
    rows = responses.where(F.col("ResponseId").isNotNull()).select("snapshot", "ResponseId", *fingerprint(columns))
    ends = rows.groupBy("ResponseId", "snapshot").agg(
        *[F.min(h).alias(h) for h in FINGERPRINT], *[F.max(h).alias(f"{h}_max") for h in FINGERPRINT]
    )
    single = ends.where(" AND ".join(f"{h} = {h}_max" for h in FINGERPRINT)).select("ResponseId", "snapshot", *FINGERPRINT)
    line = Window.partitionBy("ResponseId").orderBy("snapshot")
    edited = F.expr(" OR ".join(f"{h} <> {h}_before" for h in FINGERPRINT))
    both = (
        single.select(
            "*", F.lag("snapshot").over(line).alias("seen"), *[F.lag(h).over(line).alias(f"{h}_before") for h in FINGERPRINT]
        )
        .join(F.broadcast(snapshot_pairs(responses)), "snapshot")
        .where(F.col("seen") == F.col("previous"))
        .select("ResponseId", "snapshot", "previous", edited.alias("edited"))
    )
    compared = both.groupBy("snapshot").agg(F.count(F.lit(1)).alias("compared"))
    # Both rows of each edit, told apart by the snapshot that holds them.
    sides = both.where("edited").select("ResponseId", "snapshot", F.explode(F.array("snapshot", "previous")).alias("held"))
    answers = [f"c{i}" for i in range(len(columns))]
    held = responses.select(
        "ResponseId", F.col("snapshot").alias("held"),
        *[F.xxhash64(c, F.isnull(c)).alias(name) for c, name in zip(columns, answers, strict=True)],
    ).where(may_have_key_of(sides, ["ResponseId", "held"], LARGE))
    edits = (
        held.join(sides, ["ResponseId", "held"])
        .groupBy("ResponseId", "snapshot")
        .agg(*[(F.min(c) != F.max(c)).alias(c) for c in answers])
        .groupBy("snapshot")
        .agg(*[F.count_if(c).alias(c) for c in answers])
    )
    counts = compared.join(edits, "snapshot", "left").select(
        "snapshot", "compared", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in answers]
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("changed")) for i, c in enumerate(columns)])
    out = counts.select("snapshot", "compared", F.explode(entries).alias("e"))
    return out.select(
        "snapshot", "e.column_name", "compared", "e.changed",
        (F.col("e.changed") / F.col("compared")).alias("change_rate"),
    )


def response_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_history(_responses(spark, tables_dir))


def answer_edit_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_edit_rates(_responses(spark, tables_dir))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_responses")


def response_snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_snapshot_diff(_responses(spark, tables_dir))


def question_catalog_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_catalog_diff(read_table(spark, tables_dir, "raw_questions"))


def latest_response_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_response_versions(_responses(spark, tables_dir))


def duplicate_export_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_export_rows(_responses(spark, tables_dir))


def resubmitted_response_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resubmitted_response_ids(_responses(spark, tables_dir))


def snapshot_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_growth(_responses(spark, tables_dir))


def cohort_membership_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_membership_changes(_responses(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the staged tables that state what the reports return.

_ALL = ", ".join(["ResponseId", "snapshot", *ANSWER_COLUMNS])
_SNAPSHOT_PAIRS_SQL = """snaps AS (
  SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev
  FROM (SELECT DISTINCT snapshot FROM {table}))"""


def _state_diff_sql(table: str, key: str, state: list[str], where: str, changed: str) -> str:
    cols = ", ".join([key, *state])
    return f"""WITH {_SNAPSHOT_PAIRS_SQL.format(table=table)},
d AS (SELECT DISTINCT snapshot, {cols} FROM {table} WHERE {where}),
cur AS (SELECT s.snapshot, {', '.join('d.' + c for c in [key, *state])} FROM d JOIN snaps s ON d.snapshot = s.snapshot WHERE s.prev IS NOT NULL),
prv AS (SELECT s.snapshot, {', '.join('d.' + c for c in [key, *state])} FROM d JOIN snaps s ON d.snapshot = s.prev),
diff AS (
  SELECT snapshot, {key} FROM (SELECT * FROM cur EXCEPT SELECT * FROM prv)
  UNION
  SELECT snapshot, {key} FROM (SELECT * FROM prv EXCEPT SELECT * FROM cur))
SELECT f.snapshot, f.{key},
  CASE WHEN p.{key} IS NULL THEN 'added' WHEN c.{key} IS NULL THEN 'removed' ELSE '{changed}' END AS change
FROM diff f
LEFT JOIN (SELECT DISTINCT snapshot, {key} FROM prv) p ON f.snapshot = p.snapshot AND f.{key} = p.{key}
LEFT JOIN (SELECT DISTINCT snapshot, {key} FROM cur) c ON f.snapshot = c.snapshot AND f.{key} = c.{key}"""


RESPONSE_SNAPSHOT_DIFF_SQL = _state_diff_sql("raw_responses", "ResponseId", ANSWER_COLUMNS, "TRUE", "changed")
QUESTION_CATALOG_DIFF_SQL = _state_diff_sql("raw_questions", "qid", QUESTION_STATE, "qid IS NOT NULL", "reworded")

LATEST_RESPONSE_VERSIONS_SQL = f"""SELECT DISTINCT {', '.join('r.' + c for c in ['ResponseId', 'snapshot', *ANSWER_COLUMNS])}
FROM raw_responses r
JOIN (SELECT ResponseId, max(snapshot) AS latest FROM raw_responses GROUP BY ResponseId) l
  ON r.ResponseId = l.ResponseId AND r.snapshot = l.latest"""

DUPLICATE_EXPORT_ROWS_SQL = f"""SELECT snapshot, ResponseId, count(*) AS copies FROM raw_responses
GROUP BY {_ALL} HAVING count(*) >= 2"""

RESUBMITTED_RESPONSE_IDS_SQL = f"""SELECT snapshot, ResponseId, count(*) AS versions, sum(n) AS rows FROM (
  SELECT snapshot, ResponseId, count(*) AS n FROM raw_responses GROUP BY {_ALL})
GROUP BY snapshot, ResponseId HAVING count(*) >= 2"""

SNAPSHOT_GROWTH_SQL = f"""WITH {_SNAPSHOT_PAIRS_SQL.format(table='raw_responses')},
ids AS (SELECT DISTINCT snapshot, ResponseId FROM raw_responses),
firsts AS (SELECT min(snapshot) AS snapshot, ResponseId FROM ids GROUP BY ResponseId)
SELECT s.snapshot,
  (SELECT count(*) FROM raw_responses r WHERE r.snapshot = s.snapshot) AS rows,
  (SELECT count(*) FROM ids i WHERE i.snapshot = s.snapshot) AS respondents,
  (SELECT count(*) FROM firsts f WHERE f.snapshot = s.snapshot) AS new_respondents,
  (SELECT count(*) FROM ids p WHERE p.snapshot = s.prev
     AND NOT EXISTS (SELECT 1 FROM ids c WHERE c.snapshot = s.snapshot AND c.ResponseId = p.ResponseId)) AS dropped_respondents
FROM snaps s"""

COHORT_MEMBERSHIP_CHANGES_SQL = f"""WITH {_SNAPSHOT_PAIRS_SQL.format(table='raw_responses')},
members AS (SELECT DISTINCT snapshot, ResponseId FROM raw_responses WHERE {COHORT_PREDICATE_SQL})
SELECT s.snapshot,
  (SELECT count(*) FROM members m WHERE m.snapshot = s.snapshot) AS cohort_size,
  (SELECT count(*) FROM members m WHERE m.snapshot = s.snapshot
     AND NOT EXISTS (SELECT 1 FROM members p WHERE p.snapshot = s.prev AND p.ResponseId = m.ResponseId)) AS entered,
  (SELECT count(*) FROM members p WHERE p.snapshot = s.prev
     AND NOT EXISTS (SELECT 1 FROM members m WHERE m.snapshot = s.snapshot AND m.ResponseId = p.ResponseId)) AS exited
FROM snaps s WHERE s.prev IS NOT NULL"""

ANSWER_EDIT_RATES_SQL = f"""WITH {_SNAPSHOT_PAIRS_SQL.format(table='raw_responses')},
d AS (SELECT DISTINCT {_ALL} FROM raw_responses),
single AS (SELECT * FROM d WHERE (snapshot, ResponseId) IN (
  SELECT (snapshot, ResponseId) FROM d GROUP BY snapshot, ResponseId HAVING count(*) = 1)),
both_sides AS (
  SELECT s.snapshot, {', '.join(f'cur.{c} AS a_{c}, prv.{c} AS b_{c}' for c in ANSWER_COLUMNS)}
  FROM snaps s
  JOIN single cur ON cur.snapshot = s.snapshot
  JOIN single prv ON prv.snapshot = s.prev AND prv.ResponseId = cur.ResponseId)
""" + "\nUNION ALL\n".join(
    f"""SELECT snapshot, '{c}' AS column_name, count(*) AS compared,
  count(*) FILTER (WHERE a_{c} IS DISTINCT FROM b_{c}) AS changed,
  count(*) FILTER (WHERE a_{c} IS DISTINCT FROM b_{c}) / count(*) AS change_rate
FROM both_sides GROUP BY snapshot"""
    for c in ANSWER_COLUMNS
)

_VERSION_SQL = ", ".join(["ResponseId", *ANSWER_COLUMNS])

RESPONSE_HISTORY_SQL = f"""WITH line AS (
  SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS i
  FROM (SELECT DISTINCT snapshot FROM raw_responses WHERE snapshot IS NOT NULL)),
held AS (SELECT DISTINCT {_VERSION_SQL}, i FROM raw_responses JOIN line USING (snapshot)),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY {_VERSION_SQL} ORDER BY i) AS run FROM held),
spans AS (SELECT {_VERSION_SQL}, min(i) AS lo, max(i) + 1 AS hi FROM runs GROUP BY {_VERSION_SQL}, run)
SELECT ResponseId, a.snapshot AS valid_from, b.snapshot AS valid_to, {', '.join(ANSWER_COLUMNS)}
FROM spans JOIN line a ON a.i = lo LEFT JOIN line b ON b.i = hi"""
