"""Approximate nearest neighbours by collision counting.

Every vector is projected on a few random directions, and each direction keeps its
projections in a sorted array. A query opens a window around its own projection in every
array and widens all of them step by step, as if the buckets were hashed anew at a larger
width. Vectors that fall into the window of enough directions are verified. Vectors of
unlike length are searched apart, as one scale for all would hide who is near.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.vectors import SIZES, best_of, search_blocks, usable


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    """Lengths of the vectors, whose squares may lie beyond a double's range."""
    top = np.abs(vectors).max(axis=1)
    return top * np.linalg.norm(vectors / top[:, None], axis=1)


def by_length(vectors: np.ndarray, ratio: float = 1.1) -> list[np.ndarray]:
    """Places of the vectors in groups whose lengths differ by no more than ``ratio``."""
    lengths = lengths_of(vectors)
    group = np.floor(np.log(lengths.max() / lengths) / np.log(ratio))
    return [np.flatnonzero(group == g) for g in np.unique(group)]


class SortedProjections:
    """Sorted arrays of one group's projections, and searches in them.

    Inner products become distances by one more component that gives every vector the
    length of the longest; queries have length 1 and none of it.
    """

    def __init__(self, vectors: np.ndarray, directions: int = 96, seed: int = 7):
        self.vectors = vectors
        lengths = lengths_of(vectors)
        longest = lengths.max()
        rest = np.sqrt(np.maximum(0.0, 1 - (lengths / longest) ** 2))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, directions))
        projected = np.hstack([vectors / longest, rest[:, None]]) @ self.lines
        order = np.argsort(projected, axis=0)
        in_order = np.take_along_axis(projected, order, axis=0).T
        # One array after another, each moved up beyond the one before, so that one search serves all.
        self.reach = 1 + float(np.abs(projected).max())
        self.starts = 2 * self.reach * np.arange(directions)
        self.sorted = (in_order + self.starts[:, None]).ravel()
        #: Where each row stands in each sorted array.
        self.place = np.argsort(order, axis=0).T.astype(np.uint16 if len(order) < 1 << 16 else np.uint32)
        #: The same for one row in eight, from which a query's first width is judged.
        self.some = self.place[:, ::8].copy()

    def collisions(self, at: np.ndarray, width: float, place: np.ndarray) -> np.ndarray:
        """In how many arrays each row stands within ``width`` of the query."""
        ends = np.clip([at - width, at + width], -self.reach, self.reach) + self.starts
        ends = np.searchsorted(self.sorted, ends) - np.arange(len(at)) * self.place.shape[1]
        low, high = ends.astype(place.dtype)[:, :, None]
        size, parts = high - low, []
        for start in range(0, place.shape[1], 4096):  # as much as a processor's cache holds
            # Unsigned places before the window wrap round to large ones.
            inside = place[:, start : start + 4096] - low < size
            parts.append(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8))
        return np.concatenate(parts)

    def candidates(
        self, query: np.ndarray, least: int, threshold: float, width: float, growth: float = 1.1
    ) -> tuple[np.ndarray, float]:
        """Rows that collide on ``threshold`` of the directions once ``least`` rows do.

        Also returns the width reached, a little below which a like query may start.
        """
        if least >= len(self.vectors):
            return np.arange(len(self.vectors)), width
        at = np.append(query / lengths_of(query[None])[0], 0.0) @ self.lines
        enough = threshold * len(at)
        while 8 * np.count_nonzero(self.collisions(at, width, self.some) >= enough) < least:
            width *= growth
        while True:
            found = np.flatnonzero(self.collisions(at, width, self.place) >= enough)
            if len(found) >= least:
                return found, width
            width *= growth


def nearest(
    vectors: DataFrame,
    every: int,
    k: int = 20,
    share: float = 0.05,
    threshold: float = 0.8,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sizes: tuple[int, int] = SIZES,
) -> DataFrame:
    """The ``k`` rows found with the largest inner product with each query.

    Queries are the rows whose id ``every`` divides; a query is no neighbour of itself.
    Windows widen until ``share`` of the rows of like length in a block, and ``10 * k`` at
    least, are candidates; all of these are compared in double precision. Ties go to smaller ids.
    Repeated rows count each as neighbours, and once as queries. Null and zero vectors and those with null or non-finite
    components take no part.
    """
    rows = usable(vectors, id_column, vector_column).where(F.exists("v", lambda x: x != 0))

    def index(ids, held):
        groups = by_length(held)
        indexes, widths = [SortedProjections(held[g]) for g in groups], [1.0] * len(groups)

        def search(query_ids, queries):
            found = []
            for query_id, query in zip(query_ids, queries, strict=True):
                places = []
                for i, (group, arrays) in enumerate(zip(groups, indexes, strict=True)):
                    least = int(share * len(group)) + 10 * k
                    near, widths[i] = arrays.candidates(query, least, threshold, widths[i] / 1.2)
                    places.append(group[near])
                places = np.concatenate(places)
                places = places[ids[places] != query_id]
                # Summed row by row, so that equal vectors get equal scores.
                scores = (held[places] * query).sum(axis=1)
                best = best_of(ids[places], scores, k)
                found.append((np.full(len(best), query_id), ids[places][best], scores[best]))
            return found

        return search

    return search_blocks(rows, F.col("vec_id") % every == 0, k, "double", index, sizes)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty near neighbours of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), every=20)
