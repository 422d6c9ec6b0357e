"""Remove passages that were said before, found by level-wise doubling.

Only a passage whose parts are repeated can be repeated. So windows of a short length are
looked at first; where they repeat, windows of twice the length are, and so on up to the
full length. At each length a full window is stood for by the one of its parts that has the
smallest hash: equal windows choose equal parts, and neighbours mostly share theirs, so
that few parts are counted.
"""

from __future__ import annotations

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import hashes, map_rows, windows, words
from blotter.session import stored


def chosen_parts(codes: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` codes where its chosen part starts; and all parts' hashes."""
    parts = windows(codes, size)
    if len(codes) < length:
        return np.empty(0, np.int64), parts
    return np.arange(len(codes) - length + 1) + sliding_window_view(parts, length - size + 1).argmin(axis=1), parts


def _part_rows(rows: dict, length: int, size: int, before: int | None) -> dict:
    """The parts of ``size`` words that stand for windows still in question.

    ``before`` is the length looked at last, whose repeated parts are in ``repeated``.
    """
    docs, starts, keys, checks = [], [], [], []
    for i, text in enumerate(rows["text"]):
        codes = hashes(words(text))
        chosen, parts = chosen_parts(codes, size, length)
        if before:
            chosen = chosen[np.isin(chosen_parts(codes, before, length)[0], rows["repeated"][i])]
        chosen = np.unique(chosen)
        docs.append(np.full(len(chosen), rows["doc_id"][i], np.int64))
        starts.append(chosen.astype(np.int32))
        keys.append(parts[chosen].view(np.int64))
        # A second hash tells apart full windows whose keys happen to agree; a part kept by
        # such an accident only costs another look.
        second = windows(codes, size, seed=size)[chosen] if size == length else np.zeros(len(chosen), np.uint64)
        checks.append((second >> np.uint64(32)).astype(np.uint32).view(np.int32))
    join = lambda arrays, kind: np.concatenate(arrays) if arrays else np.empty(0, kind)
    return {
        "doc_id": join(docs, np.int64), "start": join(starts, np.int32),
        "key": join(keys, np.int64), "check": join(checks, np.int32),
    }


PART = "doc_id long, start int, key long, check int"


def remove_repeats(docs: DataFrame, length: int = 20, shortest: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and the ``kept`` text.

    A word goes if a window of ``length`` words that covers it also starts earlier: in a
    smaller ``doc_id``, or sooner in the same document. Windows are judged on the input.
    Kept words are joined by one blank. ``shortest`` times a power of 2 is ``length``.
    ``doc_id`` is not null and has one row each; null and empty texts have no words. Other
    columns are ignored.
    """
    texts = docs.select("doc_id", "text")

    def sequence(rows: dict) -> dict:
        said = [words(t) for t in rows["text"]]
        return {
            "doc_id": rows["doc_id"],
            "n_words": [len(w) for w in said],
            "sequence": [xxhash.xxh3_128_digest(b" ".join(w)) for w in said],
        }

    # A copy of a whole earlier document holds nothing new and hides nothing from others.
    whole = stored(map_rows(texts, sequence, "doc_id long, n_words long, sequence binary"), "sequences")
    firsts = whole.where(F.col("n_words") >= length).groupBy("sequence").agg(F.min("doc_id").alias("doc_id"))
    firsts = stored(firsts.select("doc_id"), "first-documents")
    by_id = texts.repartition("doc_id")

    size, before = shortest, None
    todo = by_id.join(firsts, "doc_id", "left_semi")
    while True:
        parts = map_rows(todo, lambda rows, size=size, before=before: _part_rows(rows, length, size, before), PART)
        parts = stored(parts, f"parts-{size}")
        seen = parts.groupBy("key", "check").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
        seen = seen.where("n > 1").drop("n")
        if size == length:
            break
        repeated = parts.join(seen.drop("first"), ["key", "check"], "left_semi")
        repeated = stored(repeated.groupBy("doc_id").agg(F.collect_list("start").alias("repeated")), f"repeated-{size}")
        todo, before, size = by_id.join(repeated, "doc_id"), size, 2 * size

    later = parts.join(seen, ["key", "check"]).where(F.struct("doc_id", "start") != F.col("first"))
    later = later.groupBy("doc_id").agg(F.collect_list("start").alias("later"))
    copies = whole.where(F.col("n_words") >= length).join(firsts, "doc_id", "left_anti").select("doc_id", F.lit(True).alias("copy"))

    def keep(rows: dict) -> dict:
        out: dict[str, list] = {"doc_id": rows["doc_id"], "n_words": [], "n_removed": [], "kept": []}
        for text, starts, copy in zip(rows["text"], rows["later"], rows["copy"], strict=True):
            said = words(text)
            change = np.zeros(len(said) + 1, np.int32)
            if starts:
                change[starts] += 1
                change[np.array(starts) + length] -= 1
            kept = [] if copy else [w for w, covered in zip(said, np.cumsum(change), strict=False) if not covered]
            out["n_words"].append(len(said))
            out["n_removed"].append(len(said) - len(kept))
            out["kept"].append(b" ".join(kept).decode())
        return out

    marked = by_id.join(later, "doc_id", "left").join(copies, "doc_id", "left")
    return map_rows(marked, keep, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words said before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = remove_repeats(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
