"""The landing area: one row per landed file, as a binary-file listing gives it.

Columns are ``path``, ``modification_time``, ``length`` and, when the bytes are
carried along, ``content``. Survey archives are the files directly in the
landing directory (not in subfolders) whose base name matches ``data_*.zip``,
case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.stamps import base_name, name_stamp
from landfall.survey import ARCHIVE_PREFIX, ARCHIVE_SUFFIX


def landing_from_directory(spark: SparkSession, directory: str) -> DataFrame:
    """List a landing directory, non-recursively: (path, modification_time, length).

    Spark's binary-file source drops zero-byte files, which would hide an
    empty newest archive and let an older one load, so the listing comes from
    the file system that Spark itself uses for the directory. It holds file
    metadata only, one row per file directly in the directory.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(directory)
    prefix = directory.rstrip("/")
    rows = [
        (f"{prefix}/{f.getPath().getName()}", f.getModificationTime(), f.getLen())
        for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
        if f.isFile()
    ]
    listed = spark.createDataFrame(rows, "path string, millis bigint, length bigint")
    return listed.select("path", F.timestamp_millis("millis").alias("modification_time"), "length")


def with_content(archives: DataFrame) -> DataFrame:
    """``archives`` with the bytes that Spark reads for them, NULL for empty files.

    For storage that only Spark can open; a file may have up to 2 GB.
    """
    folders = archives.select(F.regexp_extract("path", "^(.*)/", 1).alias("folder")).distinct().collect()
    files = archives.sparkSession.read.format("binaryFile").load([r["folder"] for r in folders])
    return archives.join(files.select("path", "content"), "path", "left")


def _normalise(path: Column) -> Column:
    """Drop a 'file:' scheme so '/d/x', 'file:/d/x' and 'file:///d/x' compare equal."""
    return F.regexp_replace(path, r"^file:(?://)?", "")


def _normalise_dir(directory: str) -> str:
    d = directory
    for prefix in ("file://", "file:"):
        if d.startswith(prefix):
            d = d[len(prefix):]
            break
    return d.rstrip("/") or "/"


def in_directory(path: Column, directory: str) -> Column:
    """True for files directly in ``directory``, not in a subfolder."""
    parent = F.regexp_extract(_normalise(path), r"^(.*)/[^/]*$", 1)
    return parent == F.lit(_normalise_dir(directory))


def is_archive_name(path: Column) -> Column:
    """Base name matches data_*.zip, case-sensitively."""
    name = base_name(path)
    return name.startswith(ARCHIVE_PREFIX) & name.endswith(ARCHIVE_SUFFIX)


def survey_archives(landing: DataFrame, directory: str) -> DataFrame:
    """The survey archives of a landing area; damaged and empty ones included."""
    path = F.col("path")
    return landing.where(in_directory(path, directory) & is_archive_name(path))


def newest_archive(archives: DataFrame) -> DataFrame:
    """The single latest-modified archive; ties go to the greatest path.

    A one-row aggregate over the listing, so a broken newest archive is
    returned rather than an older one. No archive gives no row.
    """
    best = archives.agg(F.max(F.struct("modification_time", "path")).alias("best"))
    return best.where(F.col("best").isNotNull()).select("best.path", "best.modification_time")


def newest_archive_by_stamp(archives: DataFrame) -> DataFrame:
    """The archive with the greatest download stamp in its name."""
    stamped = archives.select("path", name_stamp("path").alias("stamp"), "modification_time").where(
        F.col("stamp").isNotNull()
    )
    best = stamped.agg(F.max(F.struct("stamp", "path", "modification_time")).alias("best"))
    return best.where(F.col("best").isNotNull()).select("best.path", "best.stamp", "best.modification_time")


def snapshot_stamps(landing: DataFrame) -> DataFrame:
    """Name stamp, the name the file's time would give, and whether they agree."""
    from landfall.functions.stamps import stamp_name

    stamp = name_stamp("path")
    return landing.select(
        "path",
        stamp.alias("name_stamp"),
        stamp_name("modification_time").alias("name_from_time"),
        F.when(stamp.isNotNull(), stamp == F.date_trunc("second", "modification_time")).alias("agrees"),
    )


def out_of_order_landings(archives: DataFrame) -> DataFrame:
    """Archives modified after another archive whose name stamp is newer.

    For each archive A the job counts the archives B with an earlier
    modification time and a later stamp. Archives are first counted per cell,
    one per pair of landing day and stamp day. Cells that lie wholly before and
    above A's add their count; rows are compared only where they share A's
    landing day or its stamp day.
    """
    stamped = archives.select("path", name_stamp("path").alias("stamp"), "modification_time").where(
        F.col("stamp").isNotNull()
    )
    days = [F.to_date("modification_time").alias("landed"), F.to_date("stamp").alias("named")]
    rows = stamped.select("*", *days)
    cells = rows.groupBy("landed", "named").agg(F.count(F.lit(1)).alias("n"))
    # One row per pair of days, however many archives land on them.
    other_cells = F.broadcast(cells.toDF("other_landed", "other_named", "n"))
    before_and_above = (F.col("other_landed") < F.col("landed")) & (F.col("other_named") > F.col("named"))
    whole = cells.drop("n").join(other_cells, before_and_above).groupBy("landed", "named").agg(F.sum("n").alias("newer"))

    others = rows.select("landed", "named", F.col("stamp").alias("s"), F.col("modification_time").alias("t"))
    late = (F.col("t") < F.col("modification_time")) & (F.col("s") > F.col("stamp"))
    key = stamped.columns
    same_landing = rows.join(others.drop("named"), "landed").where(late).select(*key, F.lit(1).alias("newer"))
    same_naming = (
        rows.join(others.withColumnRenamed("landed", "other_landed"), "named")
        .where(late & (F.col("other_landed") < F.col("landed")))
        .select(*key, F.lit(1).alias("newer"))
    )
    found = rows.join(whole, ["landed", "named"]).select(*key, "newer").unionByName(same_landing).unionByName(same_naming)
    return found.groupBy(*key).agg(F.sum("newer").cast("bigint").alias("newer_landed_before"))
