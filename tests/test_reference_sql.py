"""Every job with a fixed result equals its reference SQL, run in DuckDB."""

import pytest

from landfall.plans import analytics, history, loads, staged, store
from tests.conftest import duck, normalise

CASES = [
    (analytics.cohort_by_country_job, analytics.COHORT_BY_COUNTRY_SQL),
    (analytics.language_usage_counts_job, analytics.LANGUAGE_USAGE_COUNTS_SQL),
    (analytics.language_have_want_overlap_job, analytics.LANGUAGE_HAVE_WANT_OVERLAP_SQL),
    (analytics.database_usage_counts_job, analytics.DATABASE_USAGE_COUNTS_SQL),
    (analytics.devtype_counts_job, analytics.DEVTYPE_COUNTS_SQL),
    (analytics.language_pair_cooccurrence_job, analytics.LANGUAGE_PAIR_COOCCURRENCE_SQL),
    (analytics.top_countries_per_snapshot_job, analytics.TOP_COUNTRIES_PER_SNAPSHOT_SQL),
    (analytics.remote_work_share_by_country_job, analytics.REMOTE_WORK_SHARE_BY_COUNTRY_SQL),
    (analytics.compensation_by_experience_job, analytics.COMPENSATION_BY_EXPERIENCE_SQL),
    (analytics.cohort_by_age_and_country_job, analytics.COHORT_BY_AGE_AND_COUNTRY_SQL),
    (history.answer_edit_rates_job, history.ANSWER_EDIT_RATES_SQL),
    (staged.exclude_question_ids_job, staged.EXCLUDE_QUESTION_IDS_SQL),
    (staged.project_questions_job, staged.PROJECT_QUESTIONS_SQL),
    (staged.project_response_columns_job, staged.PROJECT_RESPONSE_COLUMNS_SQL),
    (staged.developer_phrase_filter_job, staged.DEVELOPER_PHRASE_FILTER_SQL),
    (staged.gender_token_filter_job, staged.GENDER_TOKEN_FILTER_SQL),
    (staged.phrase_match_flag_job, staged.PHRASE_MATCH_FLAG_SQL),
    (staged.render_as_text_job, staged.RENDER_AS_TEXT_SQL),
    (staged.cohort_filter_funnel_job, staged.COHORT_FILTER_FUNNEL_SQL),
    (staged.column_null_profile_job, staged.COLUMN_NULL_PROFILE_SQL),
    (staged.column_length_profile_job, staged.COLUMN_LENGTH_PROFILE_SQL),
    (staged.length_violations_job, staged.LENGTH_VIOLATIONS_SQL),
    (store.store_load_summary_job, store.STORE_LOAD_SUMMARY_SQL),
    (store.serial_id_gaps_job, store.SERIAL_ID_GAPS_SQL),
    (store.store_duplicate_loads_job, store.STORE_DUPLICATE_LOADS_SQL),
    (store.verify_response_load_job, store.VERIFY_RESPONSE_LOAD_SQL),
    (store.publish_reporting_tables_job, store.PUBLISH_REPORTING_TABLES_SQL),
    (history.response_history_job, history.RESPONSE_HISTORY_SQL),
    (history.response_snapshot_diff_job, history.RESPONSE_SNAPSHOT_DIFF_SQL),
    (history.question_catalog_diff_job, history.QUESTION_CATALOG_DIFF_SQL),
    (history.latest_response_versions_job, history.LATEST_RESPONSE_VERSIONS_SQL),
    (history.duplicate_export_rows_job, history.DUPLICATE_EXPORT_ROWS_SQL),
    (history.resubmitted_response_ids_job, history.RESUBMITTED_RESPONSE_IDS_SQL),
    (history.snapshot_growth_job, history.SNAPSHOT_GROWTH_SQL),
    (history.cohort_membership_changes_job, history.COHORT_MEMBERSHIP_CHANGES_SQL),
    (loads.staged_question_load_job, loads.STAGED_QUESTION_LOAD_SQL),
    (loads.overwrite_question_table_job, loads.OVERWRITE_QUESTION_TABLE_SQL),
    (loads.enforce_length_limits_job, loads.ENFORCE_LENGTH_LIMITS_SQL),
    (loads.append_named_columns_job, loads.APPEND_NAMED_COLUMNS_SQL),
    (loads.csv_export_roundtrip_job, loads.CSV_EXPORT_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, data_dir, scale, job, sql):
    tables = f"{data_dir}/{scale}"
    want = normalise(duck(tables).execute(sql).fetchall())
    got = normalise(job(spark, tables).collect())
    assert got == want
