"""CSV export and text re-read in the export dialect.

Fields holding commas, quotes or line breaks are quoted and inner quotes are
doubled, so the reader gets every value back intact. The export keeps one
part file per partition, or several if compressed; a single file is written only
on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources.members import csv_reader
from landfall.sources.records import cut_files
from landfall.workspace import csv_piece_bytes, new_run_dir


#: Rows of a compressed file, which one task has to read from its start.
COMPRESSED_ROWS = 100_000


def export_csv(
    df: DataFrame, path: str, single_file: bool = False, min_files: int | None = None, compression: str | None = None
) -> None:
    """Write ``df`` as header CSV files in the export dialect; one file only with ``single_file``.

    Multi-line CSV is re-read one file per task, so with ``min_files`` a
    DataFrame of fewer partitions is first spread round-robin over that many;
    one that already has enough partitions is written as it is.
    ``compression`` names a codec of Spark's CSV writer, such as gzip.
    """
    out = df
    if single_file:
        out = df.coalesce(1)
    elif min_files and df.rdd.getNumPartitions() < min_files:
        out = df.repartition(min_files)
    writer = out.write
    if compression:
        writer = writer.option("compression", compression)
        if not single_file:
            writer = writer.option("maxRecordsPerFile", COMPRESSED_ROWS)
    (
        writer.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )


def read_text_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported folder back by header name: every value text, empty as ''."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    paths = cut_files(spark, path, new_run_dir(spark, "csv"), csv_piece_bytes(spark))
    df = csv_reader(spark).schema(schema).option("enforceSchema", False).csv(paths)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
