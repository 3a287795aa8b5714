"""Listing, newest-archive choice, stamps and late landings against brute force on made-up listings."""

import datetime as dt

from landfall.sources.landing import (
    newest_archive,
    newest_archive_by_stamp,
    out_of_order_landings,
    snapshot_stamps,
    survey_archives,
)

UTC = dt.timezone.utc
T = dt.datetime(2024, 6, 1, tzinfo=UTC)

# Made-up listing: decoys, a late copy, a shared time, a bad date and an odd name.
LISTING = [
    ("/d/data_20240601000000.zip", T + dt.timedelta(minutes=3), 10),
    ("/d/data_20240602000000.zip", T + dt.timedelta(days=40), 11),
    ("/d/data_20240603000000.zip", T + dt.timedelta(days=2, minutes=4), 12),
    ("/d/data_20240604000000.zip", T + dt.timedelta(days=3, minutes=2), 0),
    ("/d/data_20240605000000.zip", T + dt.timedelta(days=3, minutes=2), 13),
    ("/d/data_20240230000000.zip", T + dt.timedelta(days=1), 14),
    ("/d/data_latest.zip", T + dt.timedelta(days=50), 15),
    ("/d/data_20240610000000.zip.tmp", T + dt.timedelta(days=60), 16),
    ("/d/DATA_20240611000000.ZIP", T + dt.timedelta(days=60), 17),
    ("/d/archive/data_20240612000000.zip", T + dt.timedelta(days=60), 18),
    ("/d/other.zip", T + dt.timedelta(days=60), 19),
    ("/d/filename.txt", T + dt.timedelta(days=60), 20),
]


def _stamp(path):
    name = path.rsplit("/", 1)[-1]
    digits = name[5:-4]
    if not (name.startswith("data_") and name.endswith(".zip") and len(digits) == 14 and digits.isdigit()):
        return None
    try:
        return dt.datetime.strptime(digits, "%Y%m%d%H%M%S").replace(tzinfo=UTC)
    except ValueError:
        return None


def _listing(spark):
    return spark.createDataFrame(LISTING, "path string, modification_time timestamp, length bigint")


def _archives():
    return [r for r in LISTING if "/" not in r[0][3:] and r[0].rsplit("/", 1)[-1].startswith("data_")
            and r[0].endswith(".zip")]


def test_listing(spark):
    got = sorted(r["path"] for r in survey_archives(_listing(spark), "/d").collect())
    assert got == sorted(r[0] for r in _archives())


def test_newest_by_time_and_by_stamp(spark):
    archives = survey_archives(_listing(spark), "/d/")
    best = max(_archives(), key=lambda r: (r[1], r[0]))
    assert newest_archive(archives).first()["path"] == best[0]
    stamped = [r for r in _archives() if _stamp(r[0])]
    by_stamp = max(stamped, key=lambda r: _stamp(r[0]))
    row = newest_archive_by_stamp(archives).first()
    assert row["path"] == by_stamp[0]
    assert row["stamp"].replace(tzinfo=None) == _stamp(by_stamp[0]).astimezone().replace(tzinfo=None)


def test_out_of_order(spark):
    archives = survey_archives(_listing(spark), "/d")
    stamped = [(p, _stamp(p), t) for p, t, _ in _archives() if _stamp(p)]
    expected = {}
    for p, s, t in stamped:
        n = sum(1 for q, s2, t2 in stamped if q != p and t2 < t and s2 > s)
        if n:
            expected[p] = n
    got = {r["path"]: r["newer_landed_before"] for r in out_of_order_landings(archives).collect()}
    assert got == expected and expected


def test_out_of_order_within_and_across_days(spark):
    """Made-up listing of several archives a day, copied in late by up to three days."""
    import random

    rng = random.Random(5)
    stamps = [T + dt.timedelta(hours=7 * i) for i in range(40)]
    rows = [(f"/d/data_{s:%Y%m%d%H%M%S}.zip", s + dt.timedelta(hours=rng.choice([0, 0, 1, 9, 30, 70])), 1) for s in stamps]
    expected = {p: sum(1 for s2, (_, t2, _) in zip(stamps, rows) if t2 < t and s2 > s) for s, (p, t, _) in zip(stamps, rows)}
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, length long")
    got = {r["path"]: r["newer_landed_before"] for r in out_of_order_landings(listing).collect()}
    assert got == {p: n for p, n in expected.items() if n} and len(got) > 5


def test_snapshot_stamps(spark):
    rows = {r["path"]: r for r in snapshot_stamps(_listing(spark)).collect()}
    for path, when, _ in LISTING:
        r = rows[path]
        assert r["name_from_time"] == "data_" + when.strftime("%Y%m%d%H%M%S") + ".zip"
        s = _stamp(path)
        if s is None:
            assert r["name_stamp"] is None and r["agrees"] is None
        else:
            assert r["agrees"] == (s == when.replace(microsecond=0))
