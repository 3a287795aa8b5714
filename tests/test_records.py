"""Cutting CSV files where records end: pieces must read like the whole file, malformed ones included."""

import random

import pytest
from pyarrow import fs as pafs

from landfall.sources import records
from landfall.sources.members import csv_reader
from landfall.sources.records import Pieces, RecordScanner, cut_files, header_end

COLUMNS = "a string, b string, c string, _corrupt_record string"


def read(spark, paths):
    rows = csv_reader(spark).schema(COLUMNS).option("columnNameOfCorruptRecord", "_corrupt_record").csv(paths)
    return sorted(map(tuple, rows.collect()), key=repr)


def messy(seed: int, size: int, line_break: str) -> bytes:
    """Made-up CSV with stray, doubled and unclosed quotes, and line breaks in fields."""
    rng = random.Random(seed)
    parts = ['"', '""', '"""', ",", ",", '",', ',"', '","', "x", "é ", " ", line_break, line_break, f'"{line_break}', f'{line_break}"']
    return ("a,b,c" + line_break + "".join(rng.choices(parts, k=size))).encode()


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_pieces_read_like_the_whole_malformed_file(spark, tmp_path, line_break):
    whole, cut = [], []
    for seed in range(60):
        data = messy(seed, 400, line_break)
        (tmp_path / f"whole{seed}").write_bytes(data)
        pieces = Pieces(str(tmp_path), f"piece{seed}", 40)
        for a in range(0, len(data), 1 + seed):
            pieces.feed(data[a : a + 1 + seed])
        names = pieces.finish()
        whole.append(f"{tmp_path}/whole{seed}")
        cut += [f"{tmp_path}/{name}" for name in names]
    assert len(cut) > 3 * len(whole)
    assert read(spark, cut) == read(spark, whole)


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_files_are_cut_by_blocks_in_any_order(spark, tmp_path, monkeypatch, line_break):
    monkeypatch.setattr(records, "READ_BYTES", 16)
    folder = tmp_path / "files"
    folder.mkdir()
    for seed in range(25):
        (folder / f"f{seed}").write_bytes((b"\xef\xbb\xbf" if seed % 5 == 0 else b"") + messy(seed, 300, line_break))
    (folder / "quotes").write_bytes(b'a,b,c\n"' + b'"' * 333 + b',x,y\n1,2,3\n"' + b'""' * 200 + b'",4,5\n6,7,8\n')
    (folder / "small").write_bytes(b"a,b,c\n1,2,3\n")
    pieces = cut_files(spark, str(folder), str(tmp_path / "cut"), 64)
    assert len(pieces) > 80
    assert read(spark, pieces) == read(spark, str(folder))


def test_what_stays_whole(spark, tmp_path):
    assert header_end(b"a,b\r1,2\r") is None and header_end(b"a,b") is None and header_end(b"") is None
    assert header_end(b'\xef\xbb\xbf"a\n",b\n1,2\n') == 10
    for name, data in {"returns": b"a,b,c\r1,2,3\r" * 20, "endless": b'a,"b' + b"\nx" * 100, "empty": b"", "header": b"a,b,c\n"}.items():
        pieces = Pieces(str(tmp_path), name, 10)
        pieces.feed(data)
        assert [(tmp_path / n).read_bytes() for n in pieces.finish()] == [data]
    (tmp_path / "one").write_bytes(b"a,b,c\r1,2,3\r" * 20)
    assert read(spark, cut_files(spark, str(tmp_path / "one"), str(tmp_path / "cut"), 50)) == read(spark, str(tmp_path / "one"))


def test_state_is_the_same_for_any_blocks():
    data = messy(7, 2000, "\n")
    whole = RecordScanner().ends(data).tolist()
    for size in (1, 2, 7, 100):
        scanner, found = RecordScanner(), []
        for a in range(0, len(data), size):
            found += (scanner.ends(data[a : a + size]) + a).tolist()
        assert found == whole


def test_unwritable_folder_fails():
    pieces = Pieces("/proc/nowhere", "m", 10)
    with pytest.raises(OSError):
        pieces.feed(b"a\n" * 20)
    assert pafs.LocalFileSystem().get_file_info("/proc/nowhere").type == pafs.FileType.NotFound
