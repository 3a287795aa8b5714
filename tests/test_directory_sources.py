"""The landing area as a real folder: binary-file listing, extraction by path, and the file stream."""

import os
import tempfile
import time
from landfall.plans.landing import ExtractedArchives, landing_validation
from landfall.sources.landing import landing_from_directory, survey_archives
from landfall.survey import QUESTION_MEMBER, RESPONSE_MEMBER
from tests.archive_fixtures import answer_row, question_csv, response_csv, zip_bytes


def _write(folder: str, name: str, data: bytes, mtime: float) -> None:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (mtime, mtime))


def _archive(first: int, n: int) -> bytes:
    return zip_bytes({
        QUESTION_MEMBER: question_csv([("QID1", "Q1", f"asked {first}")]),
        RESPONSE_MEMBER: response_csv([answer_row(first + i) for i in range(n)]),
    })


def test_directory_listing_and_extraction_by_path(spark):
    folder = tempfile.mkdtemp(prefix="landing-dir-")
    os.makedirs(os.path.join(folder, "archive"))
    now = time.time()
    _write(folder, "data_20240101000000.zip", _archive(1, 3), now - 300)
    _write(folder, "data_20240102000000.zip", b"", now - 200)
    _write(folder, "other.zip", _archive(9, 1), now - 100)
    _write(os.path.join(folder, "archive"), "data_20240103000000.zip", _archive(5, 1), now)
    listing = landing_from_directory(spark, folder)
    assert "content" not in listing.columns
    archives = survey_archives(listing, folder)
    names = sorted(r["path"].rsplit("/", 1)[-1] for r in archives.collect())
    assert names == ["data_20240101000000.zip", "data_20240102000000.zip"]
    extracted = ExtractedArchives(spark, archives)
    status = {r["path"].rsplit("/", 1)[-1]: r["status"] for r in landing_validation(archives, extracted).collect()}
    assert status == {"data_20240101000000.zip": "ok", "data_20240102000000.zip": "empty"}
    assert extracted.records(RESPONSE_MEMBER).count() == 3
