"""Load jobs on the real tables, checked by their laws with DuckDB and plain Python."""

import csv
import io
import zipfile
from collections import Counter

import duckdb
import pytest

from landfall.plans import landing, loads
from landfall.plans.analytics import COHORT_PREDICATE_SQL
from landfall.survey import RESPONSE_HEADER, RESPONSE_MEMBER, RESPONSE_TABLE_COLUMNS
from tests.conftest import duck

NEWEST = "snapshot = (SELECT max(snapshot) FROM raw_responses)"
SECOND = "snapshot = (SELECT max(snapshot) FROM raw_responses WHERE snapshot < (SELECT max(snapshot) FROM raw_responses))"


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def _one(con, sql):
    return con.execute(sql).fetchall()[0][0]


def test_staged_cohort_load(spark, tables):
    con = duck(tables)
    top = _one(con, "SELECT max(response_id) FROM response_store")
    out = loads.staged_cohort_load_job(spark, tables).collect()
    want = Counter(tuple(r) for r in con.execute(loads.NEWEST_COHORT_TEXT_SQL).fetchall())
    assert Counter(tuple(r[1:]) for r in out) == want
    ids = [r["response_id"] for r in out]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


def test_keyed_reload_and_conflict_skipping(spark, tables):
    con = duck(tables)
    stored = {r[0] for r in con.execute("SELECT DISTINCT ResponseId FROM response_store WHERE ResponseId IS NOT NULL").fetchall()}
    cohort_keys = {r[0] for r in con.execute(f"SELECT ResponseId FROM raw_responses WHERE {NEWEST} AND {COHORT_PREDICATE_SQL}").fetchall()}
    keyed = [r["ResponseId"] for r in loads.keyed_response_reload_job(spark, tables).collect()]
    assert len(keyed) == len(set(keyed)) and set(keyed) == cohort_keys - stored
    all_keys = {r[0] for r in con.execute(f"SELECT ResponseId FROM raw_responses WHERE {NEWEST}").fetchall()}
    inserted = [r["ResponseId"] for r in loads.insert_skip_conflicts_job(spark, tables).collect()]
    assert len(inserted) == len(set(inserted)) and set(inserted) == all_keys - stored


def test_serial_ids_over_two_batches(spark, tables):
    con = duck(tables)
    top = _one(con, "SELECT max(response_id) FROM response_store")
    n1 = _one(con, f"SELECT count(*) FROM raw_responses WHERE {SECOND} AND {COHORT_PREDICATE_SQL}")
    n2 = _one(con, f"SELECT count(*) FROM raw_responses WHERE {NEWEST} AND {COHORT_PREDICATE_SQL}")
    rows = loads.serial_response_ids_job(spark, tables).collect()
    first = sorted(r["response_id"] for r in rows if r["batch"] == 1)
    second = sorted(r["response_id"] for r in rows if r["batch"] == 2)
    assert first == list(range(top + 1, top + 1 + n1))
    assert second == list(range(top + n1 + 1, top + n1 + n2 + 1))


def test_upsert_keeps_ids_and_inserts_new_respondents(spark, tables):
    con = duck(tables)
    store = con.execute("SELECT response_id, ResponseId FROM response_store").fetchall()
    source = {r[0] for r in con.execute(f"SELECT ResponseId FROM raw_responses WHERE {NEWEST} AND {COHORT_PREDICATE_SQL}").fetchall()}
    stored = {rid for _, rid in store if rid is not None}
    out = loads.upsert_store_from_snapshot_job(spark, tables).collect()
    assert len(out) == len(store) + len(source - stored)
    by_id = {r["response_id"]: r for r in out}
    assert all(by_id[i]["ResponseId"] == rid for i, rid in store)
    newest = _one(con, "SELECT max(snapshot) FROM raw_responses")
    assert all(r["snapshot"] == newest for r in out if r["ResponseId"] in source)
    top = max(i for i, _ in store)
    assert sorted(r["ResponseId"] for r in out if r["response_id"] > top) == sorted(source - stored)


def test_backfill_adds_each_respondent_at_its_first_cohort_snapshot(spark, tables):
    con = duck(tables)
    first = dict(con.execute(
        f"""SELECT ResponseId, min(snapshot) FROM raw_responses WHERE {COHORT_PREDICATE_SQL}
            AND ResponseId NOT IN (SELECT ResponseId FROM response_store WHERE ResponseId IS NOT NULL)
            GROUP BY ResponseId"""
    ).fetchall())
    out = loads.snapshot_history_backfill_job(spark, tables).collect()
    got = {r["ResponseId"]: r["snapshot"] for r in out}
    assert len(got) == len(out)
    assert got == {k: v for k, v in first.items() if v <= max(got.values())}


def _newest_member(tables):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT path, content FROM read_parquet('{tables}/landing_files.parquet')
            WHERE path LIKE '/data/survey_bucket/data\\_%.zip' ESCAPE '\\' AND path NOT LIKE '/data/survey_bucket/%/%'
            ORDER BY modification_time DESC, path DESC LIMIT 1"""
    ).fetchall()
    with zipfile.ZipFile(io.BytesIO(rows[0][1])) as zf:
        text = zf.read(RESPONSE_MEMBER).decode("utf-8-sig")
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    header, body = records[0], records[1:]
    return header, [dict(zip(header, r)) for r in body]


def test_newest_archive_scans_match_python(spark, tables):
    header, records = _newest_member(tables)

    def cell(rec, name):
        v = rec.get(name)
        return None if v in (None, "") else v.replace("\r\n", "\n")

    want = Counter(tuple(cell(r, c) for c in RESPONSE_HEADER) for r in records)
    got = Counter(tuple(r) for r in landing.latest_snapshot_scan_job(spark, tables).collect())
    assert got == want
    text = Counter(tuple(r) for r in landing.text_table_scan_job(spark, tables).collect())
    assert text == Counter(tuple(cell(r, c) or "" for c in RESPONSE_TABLE_COLUMNS) for r in records)


def test_all_archive_scans_match_python(spark, tables):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT path, content FROM read_parquet('{tables}/landing_files.parquet')
            WHERE path LIKE '/data/survey_bucket/data\\_%.zip' ESCAPE '\\' AND path NOT LIKE '/data/survey_bucket/%/%'"""
    ).fetchall()
    want, counts, ragged = Counter(), {}, {}
    for path, content in rows:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                members = {n: zf.read(n) for n in zf.namelist()}
            texts = {n: members[n].decode("utf-8-sig") for n in ("survey_results_schema.csv", RESPONSE_MEMBER)}
        except (zipfile.BadZipFile, KeyError, UnicodeDecodeError, ValueError):
            continue
        for name, text in texts.items():
            records = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
            header, body = records[0], records[1:]
            counts[(path, name)] = len(body)
            if name == RESPONSE_MEMBER:
                ragged[path] = (len(body), sum(len(r) < len(header) for r in body), sum(len(r) > len(header) for r in body))
                for r in body:
                    rec = dict(zip(header, r))
                    want[(path, *[None if rec.get(c) in (None, "") else rec[c].replace("\r\n", "\n") for c in RESPONSE_HEADER])] += 1
    assert Counter(tuple(r) for r in landing.archive_response_scan_job(spark, tables).collect()) == want
    assert {(r["path"], r["member"]): r["records"] for r in landing.member_row_counts_job(spark, tables).collect()} == counts
    assert {r["path"]: tuple(r)[1:] for r in landing.malformed_row_report_job(spark, tables).collect()} == ragged


def test_inferred_types_agree_with_spark_inference(spark, tables):
    from pyspark.sql import functions as F

    from landfall.sources.members import is_usable, member_files, read_csv

    extracted = landing.ExtractedArchives(spark, landing.landing_archives(spark, tables))
    headers = extracted.catalogue.where(is_usable()).select("path", F.col("responses_header").alias("header"))
    mine = {(r["path"], r["column_name"]): r["data_type"]
            for r in landing.infer_column_types(extracted.records(RESPONSE_MEMBER), headers).collect()}
    # Spark's own inference trims values; a value with edge spaces is no number here.
    edged = {
        (r["path"], r["column_name"])
        for r in extracted.records(RESPONSE_MEMBER)
        .select("path", F.posexplode("fields").alias("pos", "v"), "header")
        .where(F.col("v").rlike(r"^\s|\s$"))
        .select("path", F.element_at("header", F.col("pos") + 1).alias("column_name"))
        .distinct()
        .collect()
    }
    for f in member_files(extracted.catalogue, RESPONSE_MEMBER):
        for field in read_csv(spark, f.pieces).schema.fields:
            key = (f.path, field.name)
            expected = "string" if key in edged else field.dataType.simpleString()
            assert mine[key] == expected, key
    assert edged
