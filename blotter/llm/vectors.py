"""Blocks of vectors for searches of a query set against all rows.

Vectors are dealt to blocks of bounded size by a hash of their id. Each block is held by one
task, and every query passes by it: the rows themselves are shuffled once, and only the
queries are copied. Each block returns its nearest few, which are ranked together per
query. A task holds one block and one batch of queries at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block. Blocks grow from the first size to the second once there are ``SPREAD``
#: of them, so that up to some millions of rows each query is copied no more often than that.
SIZES, SPREAD = (16_384, 60_000), 64

#: Finds the best of one block for a batch of queries: ids and vectors in, and arrays of
#: query ids, row ids and scores out.
Search = Callable[[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(``vec_id``, ``v`` of doubles) of the rows whose components are all finite."""
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("v"))
    return rows.where(F.col("vec_id").isNotNull() & finite & (F.size("v") > 0))


def block_count(rows: int, sizes: tuple[int, int] = SIZES) -> int:
    """Number of blocks for so many rows."""
    least, most = sizes
    return max(1, min(SPREAD, -(-rows // least)), -(-rows // most))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, int, np.ndarray, np.ndarray]]:
    """Rows of one kind and vector length: whether they are queries, the length, ids and a matrix."""
    for batch in batches:
        asked = batch["asked"].to_numpy(zero_copy_only=False)
        ids, lengths = batch["vec_id"].to_numpy(), batch["v"].value_lengths().to_numpy()
        for kind in np.unique(asked):
            for length in np.unique(lengths[asked == kind]):
                own = (asked == kind) & (lengths == length)
                values = batch["v"].filter(pa.array(own)).flatten().to_numpy()
                yield bool(kind), int(length), ids[own], values.reshape(-1, length)


def search_blocks(
    rows: DataFrame,
    is_query: Column,
    k: int,
    score_type: str,
    index: Callable[[np.ndarray, np.ndarray], Search],
    sizes: tuple[int, int] = SIZES,
) -> DataFrame:
    """The ``k`` best for each query, ranked, as (query_id, rank, vec_id, score).

    ``index`` gets the ids and vectors of a block and returns its search. Vectors of
    different length can't be compared; each length is searched by itself. A query that
    is repeated is asked once; of unlike vectors with its id the least is asked.
    """
    blocks = block_count(rows.count(), sizes)
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asked"), "vec_id", "v")
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = queries.select(every_block.alias("block"), F.lit(True).alias("asked"), "vec_id", "v")
    # Each task has one block, whose rows come first; the queries follow.
    both = held.union(queries).repartitionById(blocks, "block").sortWithinPartitions("asked", "vec_id")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        searches: dict[int, Search] = {}
        for asked, length, ids, vectors in _runs(batches):
            if not asked:
                kept.setdefault(length, []).append((ids, vectors))
                continue
            if length in kept:
                all_ids, all_vectors = zip(*kept.pop(length), strict=True)
                searches[length] = index(np.concatenate(all_ids), np.concatenate(all_vectors))
            if length in searches and (found := searches[length](ids, vectors)):
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = both.mapInArrow(answer, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids, best first."""
    if len(ids) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= kth)
    else:
        places = np.arange(len(ids))
    return places[np.lexsort((ids[places], -scores[places]))][:k]
