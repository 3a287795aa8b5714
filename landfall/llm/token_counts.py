"""Document token counts of flat token files, which hold ids and separators but no index.

A file is cut into blocks that tasks read and search for the end-of-document
id as arrays. Each block knows its own separators only: how many documents
came before, and where the document that reaches into it began, follow from a
prefix scan over one summary per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.sources.files import filesystem
from landfall.workspace import new_run_dir

BLOCK_TOKENS = 4 << 20


def separators(tokens: np.ndarray, separator: int, first: int, last_block: bool) -> np.ndarray:
    """Positions in the file where documents end, for a block that starts at token ``first``.

    Tokens behind the file's last separator end with the file.
    """
    ends = np.flatnonzero(tokens == separator) + first
    if last_block and len(tokens) and tokens[-1] != separator:
        ends = np.append(ends, first + len(tokens))
    return ends


def document_token_counts(
    spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Every document in the token files below ``folder``: path, document (from 0), first_token and n_tokens.

    Separators are not counted. Two in a row hold an empty document between
    them, and tokens after the last one are a document too; an empty file has
    none. A file that isn't a whole number of tokens long fails the job.
    """
    width = np.dtype(dtype).itemsize
    open_file = filesystem
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    block_bytes = block_tokens * width
    blocks = (
        files.where("length > 0")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))))
        .repartition("path", "block")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['path']}: {row['length']} bytes are no whole number of {width}-byte tokens")
                fs, path = open_file(row["path"])
                start = row["block"] * block_bytes
                with fs.open_input_file(path) as file:
                    data = file.read_at(min(block_bytes, row["length"] - start), start)
                last = start + block_bytes >= row["length"]
                ends = separators(np.frombuffer(data, dtype), separator, row["block"] * block_tokens, last)
                values = [[row["path"]], [row["block"]], [len(ends)], [int(ends[-1]) if len(ends) else None], [ends]]
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=["path", "block", "n", "last_end", "ends"]
                )

    stored = f"{new_run_dir(spark, 'separators')}/blocks"
    blocks.mapInArrow(scan, "path string, block long, n long, last_end long, ends array<long>").write.parquet(stored)
    found = spark.read.parquet(stored)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("last_end").over(earlier), F.lit(-1)) + 1).alias("opened"),
    )
    starts = F.concat(F.array("opened"), F.transform(F.slice("ends", 1, F.greatest(F.col("n").cast("int") - 1, F.lit(0))), lambda e: e + 1))
    return (
        found.where("n > 0")
        .join(carried, ["path", "block"])
        .select("path", "before", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("i", "d"))
        .select("path", (F.col("before") + F.col("i")).alias("document"), F.col("d.start").alias("first_token"), (F.col("d.end") - F.col("d.start")).alias("n_tokens"))
    )
