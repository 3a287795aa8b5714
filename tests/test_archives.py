"""Extraction, validation and member scans over hand-built archives."""

import csv
import datetime as dt
import hashlib
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from landfall.plans import landing as L
from landfall.sources.landing import survey_archives
from landfall.sources.members import UnusableArchiveError
from landfall.survey import QUESTION_MEMBER, RESPONSE_HEADER, RESPONSE_MEMBER
from tests.archive_fixtures import (
    LANDING,
    LANDING_SCHEMA,
    answer_row,
    corrupt_crc,
    landing_rows,
    question_csv,
    response_csv,
    zip_bytes,
)

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)
QUESTIONS = question_csv([("QID1", "Q1", "First?"), ("QID16", "Q16", "Gone"), ("qid16", "q16", " kept \n text ")])


def _good_rows():
    return [
        answer_row(1),
        answer_row(2, Gender="Woman", Country='Quoted "land", north'),
        answer_row(3, MainBranch="I am learning", ProfessionalTech="CI\nCD"),
        answer_row(4, Gender=" Man ", YearsCode="  5 "),
    ]


def _ragged() -> bytes:
    good = response_csv(_good_rows()).decode()
    lines = good.split("\n")
    # One short record and one long record, both made up.
    return (good + "5,I am a developer\n" + lines[1] + ",extra,fields\n").encode()


def _swapped_header() -> list[str]:
    h = list(RESPONSE_HEADER)
    i, j = h.index("Country"), h.index("Gender")
    h[i], h[j] = h[j], h[i]
    return h


def _archives():
    swapped = _swapped_header()
    swapped_rows = [[dict(zip(RESPONSE_HEADER, r))[c] for c in swapped] for r in _good_rows()]
    no_socomm = [c for c in RESPONSE_HEADER if c != "SOComm"]
    big = "é" * 600_000  # two-byte characters, so one straddles the 1 MiB block boundary
    bad_utf8 = response_csv(_good_rows()).replace(b"Atlantis", b"Atl\xffntis", 1)
    return {
        "data_20240101000000.zip": (zip_bytes({QUESTION_MEMBER: QUESTIONS, RESPONSE_MEMBER: response_csv(_good_rows())}), T0),
        "data_20240102000000.zip": (b"", T0 + dt.timedelta(days=1)),
        "data_20240103000000.zip": (zip_bytes({QUESTION_MEMBER: QUESTIONS, RESPONSE_MEMBER: response_csv(_good_rows())})[:200], T0 + dt.timedelta(days=2)),
        "data_20240104000000.zip": (zip_bytes({QUESTION_MEMBER: QUESTIONS}), T0 + dt.timedelta(days=3)),
        "data_20240105000000.zip": (zip_bytes({QUESTION_MEMBER: QUESTIONS, RESPONSE_MEMBER: bad_utf8}), T0 + dt.timedelta(days=4)),
        "data_20240106000000.zip": (zip_bytes({QUESTION_MEMBER: QUESTIONS, RESPONSE_MEMBER: response_csv(
            [[dict(zip(RESPONSE_HEADER, r))[c] for c in no_socomm] for r in _good_rows()], header=no_socomm)}), T0 + dt.timedelta(days=5)),
        "data_20240107000000.zip": (zip_bytes({QUESTION_MEMBER: QUESTIONS, RESPONSE_MEMBER: response_csv(swapped_rows, header=swapped, newline="\r\n", bom=True), "notes.txt": b"made up"}), T0 + dt.timedelta(days=6)),
        "data_20240108000000.zip": (zip_bytes({QUESTION_MEMBER: QUESTIONS, RESPONSE_MEMBER: _ragged(), "big.csv": ("h\n" + big + "\n").encode()}), T0 + dt.timedelta(days=7)),
        "data_20240109000000.zip": (corrupt_crc(zip_bytes({QUESTION_MEMBER: QUESTIONS, RESPONSE_MEMBER: response_csv(_good_rows())})), T0 + dt.timedelta(days=8)),
        "other.zip": (zip_bytes({QUESTION_MEMBER: QUESTIONS}), T0 + dt.timedelta(days=9)),
        "DATA_20240110000000.ZIP": (zip_bytes({QUESTION_MEMBER: QUESTIONS}), T0 + dt.timedelta(days=9)),
        "archive/data_20240110000000.zip": (zip_bytes({QUESTION_MEMBER: QUESTIONS}), T0 + dt.timedelta(days=9)),
    }


EXPECTED_STATUS = {
    "data_20240101000000.zip": "ok",
    "data_20240102000000.zip": "empty",
    "data_20240103000000.zip": "corrupt",
    "data_20240104000000.zip": "missing_member",
    "data_20240105000000.zip": "bad_utf8",
    "data_20240106000000.zip": "missing_column",
    "data_20240107000000.zip": "ok",
    "data_20240108000000.zip": "ok",
    "data_20240109000000.zip": "corrupt",
}


@pytest.fixture(scope="module")
def extracted(spark):
    landing = spark.createDataFrame(landing_rows(_archives()), LANDING_SCHEMA)
    archives = survey_archives(landing, LANDING)
    return archives, L.ExtractedArchives(spark, archives)


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def test_listing_ignores_decoys(extracted):
    archives, _ = extracted
    assert sorted(_name(r["path"]) for r in archives.collect()) == sorted(EXPECTED_STATUS)


def test_validation_status(extracted):
    archives, ex = extracted
    got = {_name(r["path"]): r["status"] for r in L.landing_validation(archives, ex).collect()}
    assert got == EXPECTED_STATUS


def test_members_match_zipfile(extracted):
    archives, ex = extracted
    got = {(_name(r["path"]), r["member"]): (r["size"], r["sha256"]) for r in
           ex.manifest.where(F.col("member").isNotNull()).collect()}
    expected = {}
    for name, (data, _) in _archives().items():
        if name not in EXPECTED_STATUS or EXPECTED_STATUS[name] in ("empty", "corrupt"):
            continue
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            for info in zf.infolist():
                body = zf.read(info)
                expected[(name, info.filename)] = (len(body), hashlib.sha256(body).hexdigest())
    assert got == expected


def test_utf8_and_chars(extracted):
    _, ex = extracted
    rows = {(_name(r["path"]), r["member"]): (r["valid_utf8"], r["chars"]) for r in ex.manifest.collect() if r["member"]}
    assert rows[("data_20240105000000.zip", RESPONSE_MEMBER)] == (False, None)
    assert rows[("data_20240108000000.zip", "big.csv")] == (True, len("h\n" + "é" * 600_000 + "\n"))
    bom_member = response_csv([], bom=True).decode("utf-8")
    assert rows[("data_20240107000000.zip", RESPONSE_MEMBER)][1] > len(bom_member)


def _brute_records(data: bytes):
    text = data.decode("utf-8-sig")
    records = list(csv.reader(io.StringIO(text, newline="")))
    return records[0], [r for r in records[1:] if r != []]


def test_row_counts_and_ragged(spark, extracted):
    _, ex = extracted
    counts = {(_name(r["path"]), r["member"]): r["records"] for r in L.member_row_counts(ex).collect()}
    ragged = {_name(r["path"]): (r["records"], r["short_records"], r["long_records"]) for r in L.malformed_rows(ex).collect()}
    for name, (data, _) in _archives().items():
        if EXPECTED_STATUS.get(name) not in ("ok", "missing_column"):
            continue
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            header, recs = _brute_records(zf.read(RESPONSE_MEMBER))
            _, qrecs = _brute_records(zf.read(QUESTION_MEMBER))
        assert counts[(name, RESPONSE_MEMBER)] == len(recs)
        assert counts[(name, QUESTION_MEMBER)] == len(qrecs)
        short = sum(1 for r in recs if len(r) < len(header))
        long_ = sum(1 for r in recs if len(r) > len(header))
        assert ragged[name] == (len(recs), short, long_)
    assert ragged["data_20240108000000.zip"][1:] == (1, 1)


def test_scan_binds_by_header_name(spark, extracted):
    _, ex = extracted
    rows = L.values_by_name(ex.records(RESPONSE_MEMBER), RESPONSE_HEADER, ["path"]).collect()
    by_archive = {}
    for r in rows:
        by_archive.setdefault(_name(r["path"]), []).append(r)
    swapped = sorted(by_archive["data_20240107000000.zip"], key=lambda r: int(r["ResponseId"]))
    plain = sorted(by_archive["data_20240101000000.zip"], key=lambda r: int(r["ResponseId"]))
    assert [r.asDict() | {"path": None} for r in swapped] == [r.asDict() | {"path": None} for r in plain]
    assert plain[1]["Country"] == 'Quoted "land", north'
    assert plain[2]["ProfessionalTech"] == "CI\nCD"
    assert plain[3]["Gender"] == " Man "
    assert plain[0]["OrgSize"] is None
    missing = by_archive["data_20240106000000.zip"]
    assert all(r["SOComm"] is None for r in missing)


def test_header_drift(extracted):
    _, ex = extracted
    got = {_name(r["path"]): (r["missing"], r["unexpected"], r["reordered"]) for r in L.header_drift(ex.catalogue).collect()}
    assert got["data_20240106000000.zip"] == (["SOComm"], [], False)
    assert got["data_20240107000000.zip"] == ([], [], True)
    assert got["data_20240101000000.zip"] == ([], [], False)


def test_inferred_types(spark, extracted):
    _, ex = extracted
    from landfall.sources.members import is_usable

    headers = ex.catalogue.where(is_usable()).select("path", F.col("responses_header").alias("header"))
    got = {(_name(r["path"]), r["column_name"]): r["data_type"] for r in
           L.infer_column_types(ex.records(RESPONSE_MEMBER), headers).collect()}
    assert got[("data_20240101000000.zip", "ResponseId")] == "int"
    assert got[("data_20240101000000.zip", "WorkExp")] == "int"
    assert got[("data_20240101000000.zip", "YearsCode")] == "string"
    assert got[("data_20240101000000.zip", "OrgSize")] == "string"
    assert got[("data_20240101000000.zip", "ConvertedCompYearly")] == "string"


def test_newest_archive_must_be_usable(spark):
    data = _archives()
    landing = spark.createDataFrame(landing_rows(data), LANDING_SCHEMA)
    archives = survey_archives(landing, LANDING)
    with pytest.raises(UnusableArchiveError, match="corrupt"):
        L.extract_newest(spark, archives)


def test_an_archive_read_alone_is_parsed_by_several_tasks(spark):
    rows = [answer_row(i, DevType=f"{i} " * 300) for i in range(3000)]
    data = zip_bytes({QUESTION_MEMBER: QUESTIONS, RESPONSE_MEMBER: response_csv(rows)})
    archives = spark.createDataFrame(landing_rows({"data_20240101000000.zip": (data, T0)}), LANDING_SCHEMA)
    _, extracted = L.extract_newest(spark, archives)
    records = extracted.records(RESPONSE_MEMBER)
    assert records.rdd.getNumPartitions() > 1
    assert records.count() == 3000


def test_cut_members_scan_like_whole_ones(spark, extracted):
    archives, whole = extracted
    cut = L.ExtractedArchives(spark, archives, chunk_bytes=40)
    pieces = [r["pieces"] for r in cut.manifest.where(F.col("member") == RESPONSE_MEMBER).collect() if r["pieces"]]
    assert any(len(p) >= 3 for p in pieces)

    def rows(ex):
        return sorted(tuple(r) for r in L.values_by_name(ex.records(RESPONSE_MEMBER), RESPONSE_HEADER, ["path"]).collect())

    assert rows(cut) == rows(whole)
    assert sorted(tuple(r) for r in L.malformed_rows(cut).collect()) == sorted(tuple(r) for r in L.malformed_rows(whole).collect())
    assert sorted(tuple(r) for r in L.member_row_counts(cut).collect()) == sorted(tuple(r) for r in L.member_row_counts(whole).collect())


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_damage_marks_only_its_own_archive(spark, method):
    def archive(damaged: bool) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", method) as zf:
            zf.writestr(RESPONSE_MEMBER, response_csv([answer_row(i, Country=f"Land {i * 7919}") for i in range(300)]))
        data = bytearray(out.getvalue())
        if damaged:
            # made-up damage inside the compressed member
            middle = len(data) // 3
            data[middle : middle + 40] = bytes(b ^ 0x5A for b in data[middle : middle + 40])
        return bytes(data)

    rows = landing_rows({"data_20240101000000.zip": (archive(False), T0), "data_20240102000000.zip": (archive(True), T0)})
    found = L.ExtractedArchives(spark, spark.createDataFrame(rows, LANDING_SCHEMA)).manifest.collect()
    assert {_name(r["path"]): r["archive_status"] for r in found} == {"data_20240101000000.zip": "read", "data_20240102000000.zip": "corrupt"}


def test_check_only_extraction_agrees(spark, extracted):
    archives, staged = extracted
    checked = L.ExtractedArchives(spark, archives, "check", stage=False)
    cols = ["path", "archive_status", "member", "size", "sha256", "valid_utf8", "chars", "header"]
    assert sorted(map(tuple, checked.manifest.select(*cols).collect()), key=repr) == sorted(
        map(tuple, staged.manifest.select(*cols).collect()), key=repr
    )
    assert checked.manifest.where(F.col("pieces").isNotNull()).count() == 0
    got = {_name(r["path"]): r["status"] for r in L.landing_validation(archives, checked).collect()}
    assert got == EXPECTED_STATUS
    with pytest.raises(ValueError, match="not staged"):
        checked.records(RESPONSE_MEMBER)


def test_unloaded_archives(spark, extracted):
    archives, ex = extracted
    # Made-up store that already holds one of the loadable archives.
    store = spark.createDataFrame([("data_20240101000000.zip",), (None,)], "snapshot string")
    got = sorted(_name(r["path"]) for r in L.unloaded_archives(archives, ex, store).collect())
    assert got == sorted(n for n, s in EXPECTED_STATUS.items() if s == "ok" and n != "data_20240101000000.zip")
