"""Where jobs read their tables and keep what they stage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Staged archive members, written tables and checkpoints go below it, so
    every executor can read them and they outlive a lost executor. When the
    setting is unset and Spark runs in local mode, where the driver's disk is
    every executor's disk, a fresh temporary folder is named instead; on a
    cluster an unset setting is an error.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions expose no SparkContext; the setting must be named.
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory:
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
        return directory.rstrip("/")
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
        directory = sc.getCheckpointDir()
    return directory.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/landfall/{purpose}-{uuid.uuid4().hex}"


PIECE_BYTES_CONF = "spark.landfall.csvPieceBytes"


def csv_piece_bytes(spark: SparkSession) -> int:
    """Size above which CSV files are cut for parallel parsing: ``spark.landfall.csvPieceBytes``, or 64 MB."""
    return int(spark.conf.get(PIECE_BYTES_CONF, str(64 << 20)))
