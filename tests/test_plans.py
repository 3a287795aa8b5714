"""Physical plans: filters reach the scan, columns are pruned, no Python in the analytics."""

from landfall.plans import analytics, staged


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_prunes_scan(spark, data_dir):
    plan = _plan(staged.developer_phrase_filter_job(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<ResponseId:bigint,snapshot:string,MainBranch:string>" in plan


def test_question_filter_pushed(spark, data_dir):
    plan = _plan(staged.exclude_question_ids_job(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(qid), Not(In(qid" in plan


def test_analytics_stay_in_jvm(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    for job in (analytics.cohort_by_country_job, analytics.language_pair_cooccurrence_job,
                analytics.compensation_quantiles_by_country_job):
        plan = _plan(job(spark, tables))
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_single_partition_exchanges_only_carry_aggregates(spark, data_dir):
    """Every exchange into one partition is fed by an aggregate (a partial row per task or a small table)."""
    import inspect

    from landfall.plans import history, store

    tables = f"{data_dir}/sf0.01"
    for module in (analytics, staged, history, store):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if not name.endswith("_job") or job.__module__ != module.__name__:
                continue
            df = job(spark, tables)
            df.write.format("noop").mode("overwrite").save()
            lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
            for i, line in enumerate(lines):
                if "Exchange SinglePartition" in line:
                    child = lines[i + 1] if i + 1 < len(lines) else ""
                    assert "Aggregate" in child, (name, child)
