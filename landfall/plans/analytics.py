"""Reports over the developer cohort of the newest staged response snapshot.

The population is the distinct cohort rows of the greatest snapshot name.
Multi-select answers are ';'-separated lists; respondents are counted by
distinct ResponseId. Every aggregation first reduces to one row per
(item, ResponseId) or per group, so map-side partial aggregation absorbs hot
keys such as a country holding a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import answer_items, number_value
from landfall.operators.cohort import cohort, newest_population
from landfall.workspace import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_responses")


def cohort_by_country(responses: DataFrame) -> DataFrame:
    """Newest-cohort size per country (NULL its own group): rows and distinct respondents."""
    pop = newest_population(responses)
    return pop.groupBy("Country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ResponseId").alias("respondents"),
    )


def item_respondents(pop: DataFrame, answer: str, item_name: str) -> DataFrame:
    """Distinct (ResponseId, item) pairs of one multi-select answer."""
    return (
        pop.select("ResponseId", F.explode(answer_items(answer)).alias(item_name))
        .distinct()
    )


def language_usage_counts(responses: DataFrame) -> DataFrame:
    """Respondents per language they have worked with, and their share of all who named at least one."""
    pop = newest_population(responses, ["ResponseId", "LanguageHaveWorkedWith"])
    pairs = item_respondents(pop, "LanguageHaveWorkedWith", "language")
    answered = pairs.select(F.count_distinct("ResponseId")).scalar()
    return (
        pairs.groupBy("language")
        .agg(F.count(F.lit(1)).alias("respondents"))
        .withColumn("share", F.col("respondents") / answered)
    )


def _have_want(pop: DataFrame, have: str, want: str, item_name: str) -> DataFrame:
    """Per (item, ResponseId): listed in the first answer, the second, both in one row."""
    h, w = answer_items(have), answer_items(want)
    rows = pop.select("ResponseId", h.alias("h"), w.alias("w"))
    exploded = rows.select(
        "ResponseId",
        F.explode(F.array_union(F.coalesce("h", F.array()), F.coalesce("w", F.array()))).alias(item_name),
        "h",
        "w",
    )
    in_h = F.coalesce(F.array_contains("h", F.col(item_name)), F.lit(False))
    in_w = F.coalesce(F.array_contains("w", F.col(item_name)), F.lit(False))
    return exploded.groupBy(item_name, "ResponseId").agg(
        F.max(in_h.cast("int")).alias("in_have"),
        F.max(in_w.cast("int")).alias("in_want"),
        F.max((in_h & in_w).cast("int")).alias("in_both"),
    )


def language_have_want_overlap(responses: DataFrame) -> DataFrame:
    """Per language: respondents who used it, who want it, and who named it in both in one answer row."""
    answers = ["LanguageHaveWorkedWith", "LanguageWantToWorkWith"]
    per = _have_want(newest_population(responses, ["ResponseId", *answers]), *answers, "language")
    return per.groupBy("language").agg(
        F.sum("in_have").cast("bigint").alias("have"),
        F.sum("in_want").cast("bigint").alias("want"),
        F.sum("in_both").cast("bigint").alias("both"),
    )


def database_usage_counts(responses: DataFrame) -> DataFrame:
    """Per database: respondents who have worked with it and who want to."""
    answers = ["DatabaseHaveWorkedWith", "DatabaseWantToWorkWith"]
    per = _have_want(newest_population(responses, ["ResponseId", *answers]), *answers, "database")
    return per.groupBy("database").agg(
        F.sum("in_have").cast("bigint").alias("have"),
        F.sum("in_want").cast("bigint").alias("want"),
    )


def devtype_counts(responses: DataFrame) -> DataFrame:
    """Respondents per developer role; a role such as 'Developer, back-end' is one item."""
    pairs = item_respondents(newest_population(responses, ["ResponseId", "DevType"]), "DevType", "dev_type")
    return pairs.groupBy("dev_type").agg(F.count(F.lit(1)).alias("respondents"))


def _row_pairs(rows: DataFrame) -> DataFrame:
    """(ResponseId, lang_a, lang_b) for every pair of different items in one answer row.

    Each item pairs with the items after it in the sorted row; posexplode,
    slice and explode stay in generated code, unlike lambda functions.
    """
    firsts = rows.select("ResponseId", "items", F.posexplode("items").alias("i", "lang_a"))
    rest = F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1)
    return firsts.select("ResponseId", "lang_a", F.explode(rest).alias("lang_b"))


def language_pair_cooccurrence(responses: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` language pairs listed together by the most respondents.

    Pairs are formed inside one answer row only, from its sorted distinct
    items, so the work per row is bounded by that row's own answer; rows are
    never paired with each other. A respondent with one cohort row lists each
    pair once, so those pairs are counted with map-side aggregation straight
    away; only respondents with several rows (found on the narrow ResponseId)
    go through a distinct of (respondent, pair).
    """
    from landfall.operators.repeats import split_by_repeated_key

    pop = newest_population(responses, ["ResponseId", "LanguageHaveWorkedWith"])
    rows = pop.select("ResponseId", F.array_sort(answer_items("LanguageHaveWorkedWith")).alias("items"))
    single, several = split_by_repeated_key(rows, ["ResponseId"])
    direct = _row_pairs(single).groupBy("lang_a", "lang_b").agg(F.count(F.lit(1)).alias("n"))
    deduped = _row_pairs(several).distinct().groupBy("lang_a", "lang_b").agg(F.count(F.lit(1)).alias("n"))
    counted = direct.unionByName(deduped).groupBy("lang_a", "lang_b").agg(
        F.sum("n").cast("bigint").alias("respondents")
    )
    best = counted.orderBy(F.desc("respondents"), "lang_a", "lang_b").limit(top)
    # The window runs over at most ``top`` rows left by the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("respondents"), "lang_a", "lang_b"))
    return best.select(rank.cast("int").alias("rank"), "lang_a", "lang_b", "respondents")


def top_countries_per_snapshot(responses: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` countries with the most cohort respondents in every snapshot, ties by name."""
    per = (
        cohort(responses)
        .where(F.col("Country").isNotNull())
        .select("snapshot", "Country", "ResponseId")
        .distinct()
        .groupBy("snapshot", "Country")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )
    # One row per (snapshot, country) here, so each window partition is small.
    rank = F.row_number().over(Window.partitionBy("snapshot").orderBy(F.desc("respondents"), "Country"))
    return (
        per.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("snapshot", "rank", "Country", "respondents")
    )


def remote_work_share_by_country(responses: DataFrame) -> DataFrame:
    """Per country, the share of answered RemoteWork values that are exactly 'Fully remote'."""
    pop = newest_population(responses).where(F.col("Country").isNotNull())
    answered = F.col("RemoteWork").isNotNull() & (F.col("RemoteWork") != F.lit("NA"))
    agg = pop.groupBy("Country").agg(
        F.count_if(answered).alias("answered"),
        F.count_if(answered & (F.col("RemoteWork") == F.lit("Fully remote"))).alias("remote"),
    )
    return agg.withColumn(
        "remote_share",
        F.when(F.col("answered") > 0, F.col("remote") / F.col("answered")),
    )


def compensation_quantiles_by_country(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch, partially aggregated per task.

    With ``accuracy`` 10000 the rank error is at most n/10000.
    """
    pop = newest_population(responses).where(F.col("Country").isNotNull())
    vals = pop.select("Country", number_value("ConvertedCompYearly").alias("comp")).where(F.col("comp").isNotNull())
    q = F.percentile_approx("comp", [0.25, 0.5, 0.75], accuracy)
    agg = vals.groupBy("Country").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "Country",
        "n",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def compensation_by_experience(responses: DataFrame) -> DataFrame:
    """Count and mean of numeric yearly compensation per YearsCodePro answer (NULL its own group)."""
    pop = newest_population(responses)
    vals = pop.select("YearsCodePro", number_value("ConvertedCompYearly").alias("comp"))
    return vals.groupBy("YearsCodePro").agg(
        F.count("comp").alias("n"),
        F.avg("comp").alias("avg_comp"),
    )


def approx_distinct_respondents(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates per snapshot and, in the row with NULL snapshot, overall."""
    return (
        responses.rollup("snapshot")
        .agg(F.approx_count_distinct("ResponseId", rsd).cast("double").alias("estimate"))
    )


def cohort_by_age_and_country(responses: DataFrame) -> DataFrame:
    """Newest-cohort respondents per country and age bracket, with the bracket's share of its country.

    The window runs over the aggregated rows, one per (country, bracket).
    """
    per = (
        newest_population(responses, ["Country", "Age", "ResponseId"])
        .groupBy("Country", "Age")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )
    total = F.sum("respondents").over(Window.partitionBy("Country"))
    return per.withColumn("share_of_country", F.col("respondents") / total)


def cohort_by_age_and_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_by_age_and_country(_responses(spark, tables_dir))


def cohort_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_by_country(_responses(spark, tables_dir))


def language_usage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_usage_counts(_responses(spark, tables_dir))


def language_have_want_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_have_want_overlap(_responses(spark, tables_dir))


def database_usage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return database_usage_counts(_responses(spark, tables_dir))


def devtype_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devtype_counts(_responses(spark, tables_dir))


def language_pair_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_pair_cooccurrence(_responses(spark, tables_dir))


def top_countries_per_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries_per_snapshot(_responses(spark, tables_dir))


def remote_work_share_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remote_work_share_by_country(_responses(spark, tables_dir))


def compensation_quantiles_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compensation_quantiles_by_country(_responses(spark, tables_dir))


def compensation_by_experience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compensation_by_experience(_responses(spark, tables_dir))


def approx_distinct_respondents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_respondents(_responses(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the staged tables, registered as views under their
# names, that state what the reports above return. ``[\t\n\x0B\f\r ]`` is the
# whitespace class of the Spark (Java) pattern, spelled out for RE2.

COHORT_PREDICATE_SQL = r"""regexp_matches(MainBranch, '(^|[\t\n\x0B\f\r ])(I used to be a developer|I am a developer)([\t\n\x0B\f\r ]|$)')
    AND regexp_matches(Gender, '(^|[\t\n\x0B\f\r ])(Man|Woman)([\t\n\x0B\f\r ]|$)')"""

NEWEST_POPULATION_SQL = f"""pop AS (
  SELECT DISTINCT * FROM raw_responses
  WHERE snapshot = (SELECT max(snapshot) FROM raw_responses)
    AND {COHORT_PREDICATE_SQL}
)"""


def _items_sql(column: str) -> str:
    return f"list_distinct(list_filter(string_split({column}, ';'), lambda x: x <> '' AND x <> 'NA'))"


COHORT_BY_COUNTRY_SQL = f"""WITH {NEWEST_POPULATION_SQL}
SELECT Country, count(*) AS rows, count(DISTINCT ResponseId) AS respondents FROM pop GROUP BY Country"""

LANGUAGE_USAGE_COUNTS_SQL = f"""WITH {NEWEST_POPULATION_SQL},
items AS (SELECT DISTINCT ResponseId, language FROM (
  SELECT ResponseId, unnest({_items_sql('LanguageHaveWorkedWith')}) AS language FROM pop))
SELECT language, count(*) AS respondents,
  count(*) / (SELECT count(DISTINCT ResponseId) FROM items) AS share
FROM items GROUP BY language"""


def _have_want_sql(have: str, want: str, item: str, with_both: bool) -> str:
    both = (
        f""",
  count(DISTINCT CASE WHEN list_contains(h, {item}) AND list_contains(w, {item}) THEN ResponseId END) AS "both\""""
        if with_both
        else ""
    )
    return f"""WITH {NEWEST_POPULATION_SQL},
per_row AS (SELECT ResponseId, coalesce({_items_sql(have)}, []) AS h, coalesce({_items_sql(want)}, []) AS w FROM pop),
items AS (SELECT ResponseId, h, w, unnest(list_distinct(list_concat(h, w))) AS {item} FROM per_row)
SELECT {item},
  count(DISTINCT CASE WHEN list_contains(h, {item}) THEN ResponseId END) AS have,
  count(DISTINCT CASE WHEN list_contains(w, {item}) THEN ResponseId END) AS want{both}
FROM items GROUP BY {item}"""


LANGUAGE_HAVE_WANT_OVERLAP_SQL = _have_want_sql("LanguageHaveWorkedWith", "LanguageWantToWorkWith", "language", True)
DATABASE_USAGE_COUNTS_SQL = _have_want_sql("DatabaseHaveWorkedWith", "DatabaseWantToWorkWith", "database", False)

DEVTYPE_COUNTS_SQL = f"""WITH {NEWEST_POPULATION_SQL},
items AS (SELECT DISTINCT ResponseId, dev_type FROM (
  SELECT ResponseId, unnest({_items_sql('DevType')}) AS dev_type FROM pop))
SELECT dev_type, count(*) AS respondents FROM items GROUP BY dev_type"""

LANGUAGE_PAIR_COOCCURRENCE_SQL = f"""WITH {NEWEST_POPULATION_SQL},
numbered AS (SELECT row_number() OVER () AS row_id, * FROM pop),
items AS (SELECT DISTINCT row_id, ResponseId, lang FROM (
  SELECT row_id, ResponseId, unnest({_items_sql('LanguageHaveWorkedWith')}) AS lang FROM numbered)),
pairs AS (
  SELECT a.lang AS lang_a, b.lang AS lang_b, count(DISTINCT a.ResponseId) AS respondents
  FROM items a JOIN items b ON a.row_id = b.row_id AND a.lang < b.lang
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY respondents DESC, lang_a, lang_b) AS INTEGER) AS rank,
  lang_a, lang_b, respondents
FROM pairs ORDER BY rank LIMIT 50"""

TOP_COUNTRIES_PER_SNAPSHOT_SQL = f"""WITH per AS (
  SELECT snapshot, Country, count(DISTINCT ResponseId) AS respondents
  FROM raw_responses WHERE Country IS NOT NULL AND {COHORT_PREDICATE_SQL}
  GROUP BY snapshot, Country),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot ORDER BY respondents DESC, Country) AS INTEGER) AS rank FROM per)
SELECT snapshot, rank, Country, respondents FROM ranked WHERE rank <= 3"""

REMOTE_WORK_SHARE_BY_COUNTRY_SQL = f"""WITH {NEWEST_POPULATION_SQL},
agg AS (
  SELECT Country,
    count(*) FILTER (WHERE RemoteWork IS NOT NULL AND RemoteWork <> 'NA') AS answered,
    count(*) FILTER (WHERE RemoteWork IS NOT NULL AND RemoteWork <> 'NA' AND RemoteWork = 'Fully remote') AS remote
  FROM pop WHERE Country IS NOT NULL GROUP BY Country)
SELECT Country, answered, remote, CASE WHEN answered > 0 THEN remote / answered END AS remote_share FROM agg"""

COMPENSATION_BY_EXPERIENCE_SQL = f"""WITH {NEWEST_POPULATION_SQL},
vals AS (SELECT YearsCodePro,
  CASE WHEN regexp_full_match(ConvertedCompYearly, '[0-9]+(\\.[0-9]+)?') THEN CAST(ConvertedCompYearly AS DOUBLE) END AS comp
  FROM pop)
SELECT YearsCodePro, count(comp) AS n, avg(comp) AS avg_comp FROM vals GROUP BY YearsCodePro"""

COHORT_BY_AGE_AND_COUNTRY_SQL = f"""WITH {NEWEST_POPULATION_SQL},
per AS (SELECT Country, Age, count(DISTINCT ResponseId) AS respondents FROM pop GROUP BY Country, Age)
SELECT Country, Age, respondents,
  respondents / sum(respondents) OVER (PARTITION BY Country) AS share_of_country
FROM per"""
