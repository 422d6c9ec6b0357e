"""Classify texts by quality with supervised subword embeddings.

A text is the mean of the vectors of its words and character n-grams, found by hash in
one table that is learned together with a softmax layer by stochastic gradient descent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import map_rows, mixed
from blotter.session import cut_lineage

#: Rows of the vector table.
BUCKETS = 1 << 17
#: Lengths, in bytes, of the character n-grams.
GRAMS = (4,)
#: Stands for any word that repeats the one before it.
SAID_TWICE = np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def features(text: str | None) -> np.ndarray:
    """Table rows of the text's n-grams and words, with repeats."""
    data = np.frombuffer((" " + (text or "") + " ").encode(), np.uint8)
    code = data.astype(np.uint64)
    found = []
    for size in GRAMS:
        n = len(code) - size + 1
        if n > 0:
            gram = np.full(n, size, np.uint64)
            for i in range(size):
                gram = gram * np.uint64(257) + code[i : i + n]
            found.append(gram)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    if len(starts):
        # Prefix sums give each word a hash of its bytes and their places.
        place = np.arange(len(code), dtype=np.uint64)
        own = place - _word_start(starts, ends, len(code))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(code + own * np.uint64(257)))])
        word = sums[ends] - sums[starts]
        # Which word is said twice in a row matters less than that one is.
        found += [word, np.full(np.count_nonzero(word[1:] == word[:-1]), SAID_TWICE)]
    if not found:
        return np.zeros(0, np.int64)
    return ((np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)


def _word_start(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """For each byte of a word the place where the word starts; 0 elsewhere."""
    out = np.zeros(n, np.uint64)
    lengths = ends - starts
    inside = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    out[inside] = np.repeat(starts, lengths)
    return out


class Classifier:
    """Vectors, softmax weights and what a score needs of them."""

    def __init__(self, texts: list[str | None], labels: list[int], size: int = 8, epochs: int = 6, rate: float = 1.0, seed: int = 3):
        rng = np.random.default_rng(seed)
        vectors = (rng.random((BUCKETS, size)) - 0.5) / size
        weights, bias = np.zeros((size, 2)), np.zeros(2)
        bags = []
        for text in texts:
            ids, counts = np.unique(features(text), return_counts=True)
            bags.append((ids, (counts / max(counts.sum(), 1))[:, None]))
        steps = epochs * len(bags)
        for step in range(steps):
            if step % max(len(bags), 1) == 0:
                order = rng.permutation(len(bags))
            i = order[step % len(bags)]
            ids, share = bags[i]
            mean = (vectors[ids] * share).sum(0)
            error = _softmax(mean @ weights + bias)
            error[labels[i]] -= 1
            now = rate * (1 - step / steps)
            back = weights @ error
            weights -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
            # The mean spreads a text over its n-grams; so is the step, up to their number.
            vectors[ids] -= now * (share / (share.max() if len(share) else 1)) * back
        # The layer is linear, so each table row adds a fixed amount to the log-odds.
        self.odds = (vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32)
        self.bias = float(bias[1] - bias[0])

    def score(self, text: str | None) -> float:
        ids = features(text)
        odds = self.bias + (float(self.odds[ids].mean(dtype=np.float64)) if len(ids) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max())
    return x / x.sum()


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most: int = 4000) -> Classifier:
    """Learn ``labels.quality`` from at most ``most`` labelled rows outside the held-out part.

    The rows with the smallest hashes of ``doc_id`` are taken. Null labels and labels other
    than 0 and 1 are left out; without any rows every score is one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    # More labels than needed, as some of their documents may be missing.
    order = F.xxhash64("doc_id", F.lit(9))
    chosen = cut_lineage(known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(order, "quality").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(order, "quality", "text").limit(most).collect()
    return Classifier([r.text for r in rows], [r.quality for r in rows])


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id``, ``held_out`` and the ``score`` of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(rows: dict) -> dict:
        return {"doc_id": rows["doc_id"], "score": [shared.value.score(t) for t in rows["text"]]}

    scored = map_rows(docs.select("doc_id", "text"), score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")


def keep_good(docs: DataFrame, classifier: Classifier, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    score = F.pandas_udf(lambda texts: texts.map(shared.value.score), "double")
    return docs.where(score("text") >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_documents(docs, fit(docs, labels))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
