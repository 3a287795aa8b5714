import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd tables)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("landfall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-tests-"))
    yield session
    session.stop()


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in ("raw_responses", "raw_questions", "response_store", "column_limits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normalise(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(cell(x) for x in v)
        return v

    return sorted((tuple(cell(x) for x in r) for r in rows), key=repr)
