"""Words and their hashes, as the text operators share them.

A word is a run of characters other than blank, tab, line feed, vertical tab, form
feed and carriage return; ``bytes.split`` cuts UTF-8 text at exactly these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The word rule as a regular expression, for steps that stay in SQL.
WORD = r"[^\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hashes(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit integers (the splitmix finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(codes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """One hash for each run of ``size`` consecutive codes; none if there are fewer."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, seed, np.uint64)
    for i in range(size):
        out = mixed(out * _STEP + codes[i : i + n]) if i % 4 == 3 else out * _STEP + codes[i : i + n]
    return mixed(out)


def map_rows(df: DataFrame, make: Callable[[dict], dict], schema: str) -> DataFrame:
    """Turn each Arrow batch, as a dict of Python lists, into a dict of output columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Small slices bound what one batch of very long texts unpacks to.
            for at in range(0, batch.num_rows, 1000):
                out = make(batch.slice(at, 1000).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
