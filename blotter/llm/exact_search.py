"""Exact search for the highest inner products with a pair of cover trees.

Queries and data are indexed alike: each node has a centre, children whose centres lie
within its radius at half the scale, and the radius that covers all its points. Both trees
are descended together. A pair of nodes is dropped when no two of their points can beat the
worst of the best scores that the node's queries hold so far.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.vectors import SIZES, best_of, search_blocks, usable

#: Points of a leaf, and children of a node, at most; what more children would separate
#: is left to the nearest ones, whose radii then say so.
LEAF, CHILDREN = 256, 24


@dataclass
class Node:
    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None, scale: float | None = None) -> Node:
    """The tree over ``vectors[points]``; every radius is the true distance to the farthest."""
    points = np.arange(len(vectors)) if points is None else points
    centre = vectors[points[0]]
    own = vectors[points]
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(points, centre, float(distance.max()))
    if len(points) <= LEAF or node.radius == 0:
        return node
    scale = min(scale or node.radius, node.radius) / 2
    owner, nearest = np.zeros(len(points), np.int64), distance
    count = 1
    while count < CHILDREN and nearest.max() > scale:
        far = int(nearest.argmax())
        distance = np.sqrt(((own - own[far]) ** 2).sum(axis=1))
        closer = distance < nearest
        owner[closer], nearest = count, np.minimum(nearest, distance)
        count += 1
    groups = [points[owner == i] for i in range(count)]
    node.children = [cover_tree(vectors, g, scale) for g in groups if len(g)]
    return node


def highest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, held: np.ndarray, tree: Node, k: int):
    """For each query the ids and scores of its ``k`` highest inner products in ``held``, whose tree is given."""
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)

    def descend(a: Node, b: Node) -> None:
        if limit(a, b) < best[a.points, -1].min():
            return
        if not a.children and not b.children:
            scores = queries[a.points] @ held[b.points].T
            scores[query_ids[a.points][:, None] == ids[b.points]] = -np.inf
            for i in np.flatnonzero(scores.max(axis=1) >= best[a.points, -1]):
                q = a.points[i]
                all_ids, all_scores = np.append(best_ids[q], ids[b.points]), np.append(best[q], scores[i])
                first = best_of(all_ids, all_scores, k)
                best_ids[q], best[q] = all_ids[first], all_scores[first]
            return
        if not b.children or (a.children and a.radius > b.radius):
            pairs = [(x, b) for x in a.children]
        else:
            pairs = [(a, y) for y in b.children]
        for x, y in sorted(pairs, key=lambda p: -float(p[0].centre @ p[1].centre)):
            descend(x, y)

    def limit(a: Node, b: Node) -> float:
        between = float(a.centre @ b.centre) + a.radius * b.radius
        between += a.radius * np.sqrt(b.centre @ b.centre) + b.radius * np.sqrt(a.centre @ a.centre)
        return between + 1e-9 * abs(between)  # for the rounding of roots

    descend(cover_tree(queries), tree)
    return best_ids, best


def top_products(
    vectors: DataFrame,
    every: int,
    k: int = 5,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sizes: tuple[int, int] = SIZES,
) -> DataFrame:
    """The ``k`` highest integer inner products of each query with the other rows.

    Components become ``floor(scale * x)``. Queries are the rows whose id ``every``
    divides. Ties go to smaller ids. Repeated rows count each as answers, and once as queries. Null vectors and those with
    null or non-finite components take no part. Sums are exact below 2 ** 53.
    """
    rows = usable(vectors, id_column, vector_column)
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(scale * x).cast("double")))

    def index(ids, held):
        tree = cover_tree(held)

        def search(query_ids, queries):
            best_ids, best = highest(query_ids, queries, ids, held, tree, k)
            known = np.isfinite(best)
            return [(np.repeat(query_ids, known.sum(axis=1)), best_ids[known], best[known].astype(np.int64))]

        return search

    return search_blocks(rows, F.col("vec_id") % every == 0, k, "long", index, sizes)


def top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), every=50)
