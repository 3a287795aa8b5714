"""Approximate reports stay inside their stated error bounds (checked against exact counts)."""

import math

from pyspark.sql import functions as F

from landfall.functions.text import number_value
from landfall.operators.cohort import newest_population
from landfall.plans import analytics
from landfall.workspace import read_table


def test_quantile_ranks_within_one_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {r["Country"]: r for r in analytics.compensation_quantiles_by_country_job(spark, tables).collect()}
    pop = newest_population(read_table(spark, tables, "raw_responses")).where(F.col("Country").isNotNull())
    vals = pop.select("Country", number_value("ConvertedCompYearly").alias("v")).where(F.col("v").isNotNull())
    exact = {}
    for r in vals.collect():
        exact.setdefault(r["Country"], []).append(r["v"])
    assert set(got) == set(exact)
    for country, values in exact.items():
        values.sort()
        n = len(values)
        row = got[country]
        assert row["n"] == n
        slack = max(1, 0.01 * n)
        for x, col in ((25, "p25"), (50, "p50"), (75, "p75")):
            target = math.ceil(x / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (country, col)
            assert min(abs(rank - target) for rank in ranks) <= slack, (country, col)


def test_distinct_estimates_within_five_percent(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_dir}/{scale}"
        raw = read_table(spark, tables, "raw_responses")
        est = {r["snapshot"]: r["estimate"] for r in analytics.approx_distinct_respondents_job(spark, tables).collect()}
        exact = {r["snapshot"]: r["n"] for r in raw.groupBy("snapshot").agg(F.count_distinct("ResponseId").alias("n")).collect()}
        exact[None] = raw.select(F.count_distinct("ResponseId")).first()[0]
        assert set(est) == set(exact)
        for k, n in exact.items():
            assert abs(est[k] - n) <= 0.05 * n
