"""Near-duplicate documents by SuperMinHash signatures.

In a signature of m places every shingle puts a random number at each place of a random
permutation, one whole unit larger from step to step. A place keeps its least number, so a
text is done as soon as no place can still change, which for long texts is after one step.
Signatures are cut into bands; documents that agree on a band are compared on their full
sets, and links that hold are joined to components. Where many agree, as around one shared
passage, only pairs are left out that their rarest shingles and sizes rule out.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import hashes, map_rows, mixed, windows
from blotter.operators.links import components
from blotter.session import stored

PLACES, BANDS = 128, 32
#: Buckets up to this size are compared pair by pair; in larger ones everyone is first
#: compared with this many members at least, and with more as long as that finds links.
SMALL, LEADS = 16, 3
#: Shingles are counted in this many cells, to tell rare ones from common ones.
CELLS = 1 << 20


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, A-Z in lower case, sorted.

    Fewer words make one run; none make no set.
    """
    codes = hashes((text or "").encode().lower().split())
    return np.unique(windows(codes, min(size, len(codes)), seed=min(size, len(codes)))) if len(codes) else codes


def signature(elements: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The SuperMinHash of distinct 64-bit elements: step and random number of each place."""
    least = np.full(places, np.iinfo(np.uint64).max)
    rows, order = np.arange(len(elements)), None
    for step in range(places):
        drawn = mixed(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        to = step + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(places - step) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            place = first = to
        else:
            if order is None:
                order = np.tile(np.arange(places, dtype=np.int16), (len(elements), 1))
                order[rows, first] = 0
            place = order[rows, to]
            order[rows, to] = order[rows, step]
        np.minimum.at(least, place, np.uint64(step << 32) | (drawn >> np.uint64(32)))
        if least.max() < (step + 1) << 32:
            break
    return least


def bands(elements: np.ndarray) -> np.ndarray:
    """One hash per band of the signature, different between bands."""
    rows = signature(elements).reshape(BANDS, -1)
    out = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out.view(np.int64)


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two arrays of distinct values share ``percent`` of all their values."""
    common = F.size(F.array_intersect(a, b))
    return F.lit(100) * common >= F.lit(percent) * (F.size(a) + F.size(b) - common)


def _pairs_apart(members: DataFrame, found: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of one bucket in different components, to be compared next.

    The first turn takes all pairs of small buckets. Every turn compares the members of
    large ones with another of them: first the smallest, which has the least of its own
    beside what all share, then one drawn anew in each bucket.
    """
    placed = members.join(found, "node", "left").select(
        "bucket", "node", "n_shingles", F.coalesce("component", "node").alias("c")
    )
    by = F.col("n_shingles") if turn == 1 else F.xxhash64("node", "bucket", F.lit(turn))
    drawn = F.min(F.struct(by.alias("by"), "node", "n_shingles", "c")).alias("lead")
    mixed_ = placed.groupBy("bucket").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.count("*").alias("n"), drawn)
    placed = placed.join(mixed_.where("low < high").drop("low", "high"), "bucket")

    def close(x: Column, y: Column) -> Column:
        return F.lit(100) * F.least(x, y) >= F.lit(percent) * F.greatest(x, y)

    led = placed.where((F.col("n") > SMALL) & (F.col("c") != F.col("lead.c")) & close(F.col("n_shingles"), F.col("lead.n_shingles")))
    pairs = led.select(F.greatest("node", "lead.node").alias("a"), F.least("node", "lead.node").alias("b"))
    if turn == 1:
        small = placed.where(F.col("n") <= SMALL)
        x, y = small.alias("x"), small.alias("y")
        apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.node") > F.col("y.node")) & (F.col("x.c") != F.col("y.c"))
        both = x.join(y, apart & close(F.col("x.n_shingles"), F.col("y.n_shingles")))
        pairs = pairs.union(both.select(F.col("x.node"), F.col("y.node")))
    return pairs.distinct()


def _pairs_left(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of large buckets that are in different components and could be linked.

    Every set is put in the same order, rare shingles first. Linked sets share ``percent``
    of either, so the first shingle that they share stands early in both, and the number of
    those from there on limits how large the other set can be.
    """
    placed = members.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("c"))
    apart = placed.groupBy("bucket").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.count("*").alias("n"))
    asked = placed.join(apart.where((F.col("n") > SMALL) & (F.col("low") < F.col("high"))), "bucket", "left_semi")
    held = stored(sets.join(asked.select("node", "c").distinct(), "node"), "apart")
    cell = F.col("shingle").bitwiseAND(F.lit(CELLS - 1)).alias("cell")
    counts = held.select(F.explode("elements").alias("shingle")).groupBy(cell).count().where("count > 1").toArrow()
    seen = np.ones(CELLS, np.int64)
    seen[counts["cell"].to_numpy()] = counts["count"].to_numpy()

    def early(rows: dict) -> dict:
        out: dict[str, list] = {name: [] for name in ("shingle", "node", "c", "size", "reach")}
        for node, c, elements in zip(rows["node"], rows["c"], rows["elements"], strict=True):
            own = np.array(elements, np.int64)
            often = seen[own & (CELLS - 1)]
            order = np.lexsort((own, often))[: len(own) - -(-percent * len(own) // 100) + 1]
            at = np.flatnonzero(often[order] > 1)
            out["shingle"] += own[order[at]].tolist()
            out["reach"] += ((len(own) - at) * (100 + percent) // percent - len(own)).tolist()
            for name, value in (("node", node), ("c", c), ("size", len(own))):
                out[name] += [value] * len(at)
        return out

    rows = stored(map_rows(held, early, "shingle long, node long, c long, size long, reach long"), "early")
    # Of two in different components one at least is outside the group's largest.
    parts = rows.groupBy("shingle", "c").agg(F.count("*").alias("n"), F.min("size").alias("least"))
    groups = parts.groupBy("shingle").agg(F.max(F.struct("n", "c"))["c"].alias("main"), F.min("least").alias("least"), F.count("*").alias("n"))
    rows = rows.join(groups.where("n > 1").drop("n"), "shingle").where("reach >= least")
    x, y = rows.where("c != main").alias("x"), rows.alias("y")
    fits = (F.col("y.size") <= F.col("x.reach")) & (F.col("x.size") <= F.col("y.reach")) & (F.col("x.c") != F.col("y.c"))
    once = (F.col("y.c") == F.col("y.main")) | (F.col("x.node") > F.col("y.node"))
    both = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & fits & once)
    return both.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least document reachable by links.

    Two documents are linked if their shingle sets share at least ``percent`` of all they
    hold. Documents with equal sets are taken as one from the start. In each band's bucket
    all are first compared with a few of them; after that every pair that is still in
    different components is, unless its sizes and rarest shingles rule a link out. Two
    documents that share 80 per cent meet in about 13 of 32 buckets. Documents without
    words are linked with nothing. Rows with the same ``doc_id`` are one document; other
    columns are ignored.
    """
    texts = docs.select("doc_id", "text")

    def sign(rows: dict) -> dict:
        sets = [shingles(t) for t in rows["text"]]
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "bands": [bands(s) if len(s) else None for s in sets],
        }

    signed = stored(map_rows(texts, sign, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("node")), "classes")
    first = signed.join(classes, (signed.doc_id == classes.node) & (signed.set_key == classes.set_key), "left_semi")
    rows = first.select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(rows.join(shared, "bucket"), "buckets")

    def full(rows: dict) -> dict:
        return {"node": rows["doc_id"], "elements": [shingles(t).view(np.int64) for t in rows["text"]]}

    asked = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(map_rows(texts.join(asked, "doc_id", "left_semi"), full, "node long, elements array<long>"), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("elements").alias("x"))
        right = sets.select(F.col("node").alias("b"), F.col("elements").alias("y"))
        held = pairs.join(right, "b").join(left, "a").where(similar(F.col("x"), F.col("y"), percent))
        return stored(held.select("a", "b"), "confirmed")

    links = confirmed(members.where("node > lead").select(F.col("node").alias("a"), F.col("lead").alias("b")).distinct())
    found = components(links)
    for turn in range(1, 64):
        more = confirmed(_pairs_apart(members, found, turn, percent))
        none = more.isEmpty()
        if not none:
            links = links.union(more)
            found = components(links)
        elif turn >= LEADS:
            break
    rest = confirmed(_pairs_left(members, found, sets, percent))
    if not rest.isEmpty():
        found = components(links.union(rest))

    owners = classes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    whole = signed.select("doc_id", "n_shingles", "set_key").join(owners, "set_key", "left")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return whole.select("doc_id", "n_shingles", alone.alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, at 85 per cent."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
