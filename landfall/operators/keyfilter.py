"""A Bloom filter: which rows of a large table can't have a key of a small one.

The filter has a fixed size, so it may always be sent to every task. With more
keys than it is made for it lets more rows pass, never fewer than it must.
Callers that expect many keys ask for LARGE words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the filter, 1 MB in all. About 2 % of other keys pass at a million keys.
WORDS = 1 << 17
#: 8 MB in all. About 2 % of other keys pass at eight million keys.
LARGE = 1 << 20
_SEEDS = (1, 2, 3)


def _places(keys: list[str], words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(64 * words)) for seed in _SEEDS]


def may_have_key_of(small: DataFrame, keys: list[str], size: int = WORDS) -> Column:
    """Whether a row's ``keys`` may be among those of ``small``; both sides' key columns need the same types."""
    places = small.select(F.explode(F.array(*_places(keys, size))).alias("place"))
    bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    words = places.groupBy(F.expr("CAST(place div 64 AS INT)").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(size, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    row = pa.table({"bits": pa.array([table], pa.list_(pa.int64()))})
    bits = small.sparkSession.createDataFrame(row).scalar()
    passes = F.lit(True)
    for place in _places(keys, size):
        word = F.get(bits, (place / 64).cast("int"))
        passes = passes & (F.call_function("getbit", word, (place % 64).cast("int")) == 1)
    return passes
