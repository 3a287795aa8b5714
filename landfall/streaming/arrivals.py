"""A streaming source of landed files, which also offers the empty ones.

Spark's binary-file stream leaves zero-byte files out, so a failed download
that lands with an older archive would go unnoticed. This source lists the
folder itself. Its offset is that listing: every file with its time and size.
New and replaced files are thus found whatever their modification time, and a
restart offers a batch exactly as it was. Offsets grow with the number of files
in the folder, by about 60 bytes each.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from landfall.sources import files
from landfall.sources.files import filesystem

SCHEMA = "path string, modification_time timestamp, length bigint"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def listing(directory: str) -> dict[str, list[int]]:
    """Name of each file directly in ``directory``: modification time in microseconds, and size."""
    from pyarrow import fs as pafs

    fs, root = filesystem(directory)
    found = fs.get_file_info(pafs.FileSelector(root.rstrip("/") or "/", recursive=False))
    return {i.base_name: [(i.mtime_ns or 0) // 1000, int(i.size)] for i in found if i.type == pafs.FileType.File}


class ArrivalsReader(SimpleDataSourceStreamReader):
    def __init__(self, directory: str):
        self.directory = directory.rstrip("/")

    def initialOffset(self) -> dict:
        return {}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = listing(self.directory)
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        # Spark copies the iterator, which a generator doesn't allow
        return iter([
            (f"{self.directory}/{name}", EPOCH + dt.timedelta(microseconds=time), size)
            for name, (time, size) in sorted(end.items())
            if start.get(name) != [time, size]
        ])


class Arrivals(DataSource):
    """Files that land directly in the folder ``path``."""

    @classmethod
    def name(cls) -> str:
        return "landfall_arrivals"

    def schema(self) -> str:
        return SCHEMA

    def simpleStreamReader(self, schema) -> ArrivalsReader:
        return ArrivalsReader(self.options["path"])


def register(spark: SparkSession) -> str:
    """Make the source known to ``spark``; returns the name of its format."""
    for module in (sys.modules[__name__], files):
        cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(Arrivals)
    return Arrivals.name()
