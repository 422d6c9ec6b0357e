"""Find benchmark passages in training documents with an FM-index of every shard of them.

Documents are dealt into shards of bounded size. A shard's words, as numbers, are put in
suffix order; the words before each suffix go into a wavelet matrix, whose counts narrow a
passage down word by word from its end. Where a passage occurs is read off by stepping back
to the nearest suffix whose position was kept. Spans that overlap are merged.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bits import Bits
from blotter.llm.text import map_rows
from blotter.session import stored

#: A-Z in lower case; every other ASCII character but letters and digits is a blank.
_PLAIN = bytes(
    c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Codes of the end of a document and of words that no passage holds.
END, OTHER = 0, 1
#: Words after which a shard is closed, and distance of the positions kept in its index.
SHARD_WORDS, KEPT = 1 << 20, 8
#: Windows a piece of a benchmark item holds, and bytes of such pieces searched at a time.
PIECE, BLOCK_BYTES = 4096, 32 << 20

FOUND = "doc_id long, text string, n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. The last code is ``END``; each ``END`` is unlike all others."""
    n = len(codes)
    ends = codes == END
    rank = np.where(ends, np.cumsum(ends), codes + np.count_nonzero(ends)).astype(np.int64)
    bits = int(rank.max()).bit_length()
    step = max(1, 62 // bits)
    key = rank.copy()
    for i in range(1, step):
        key <<= bits
        key[: max(n - i, 0)] |= rank[i:]
    order = np.argsort(key)
    places = np.arange(n)
    key = key[order]
    while True:
        # Suffixes with equal keys share the place of the first; only they are sorted on.
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[places]] = np.maximum.accumulate(np.where(first, places, 0))
        places = places[~(first & np.concatenate([first[1:], [True]]))]
        if not len(places):
            return order
        starts = order[places]
        key = rank[starts] * n + rank[starts + step]
        new = np.argsort(key)
        order[places], key = starts[new], key[new]
        step *= 2


class Index:
    """The FM-index of a shard: counts and positions of any run of codes from ``OTHER`` on."""

    def __init__(self, codes: np.ndarray):
        order = suffix_order(codes)
        self.size = len(codes)
        last = codes[order - 1]
        counts = np.bincount(codes)
        self.smaller = np.cumsum(counts) - counts
        self.levels = []
        for level in reversed(range(int(codes.max()).bit_length())):
            ones = (last >> level & 1).astype(bool)
            self.levels.append((level, Bits(ones), self.size - np.count_nonzero(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        self.first = self._down(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        # Positions right after an end are kept too: no step leads out of a document.
        kept = (order % KEPT == 0) | (codes[order - 1] == END)
        self.kept, self.positions = Bits(kept), order[kept]

    def _down(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.ones(rows)
            rows = np.where(codes >> level & 1, zeros + ones, rows - ones)
        return rows

    def _before(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The first row of suffixes that start with the code and go on as the row does."""
        return self.smaller[codes] + self._down(codes, rows) - self.first[codes]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of phrases that stand at the right of ``phrases``' rows; others are empty."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for i in range(phrases.shape[1]):
            on = np.flatnonzero((lengths > i) & (low < high))
            codes = phrases[on, -1 - i]
            known = codes < len(self.smaller)
            high[on[~known]] = low[on[~known]]
            on, codes = on[known], codes[known]
            low[on], high[on] = self._before(codes, low[on]), self._before(codes, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in these rows start."""
        found, steps = np.empty(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.kept[rows]
            found[left[done]] = self.positions[self.kept.ones(rows[done])] + steps
            left, rows = left[~done], rows[~done]
            codes, at = np.zeros(len(rows), np.int64), rows
            for level, bits, zeros in self.levels:
                one, ones = bits[at], bits.ones(at)
                codes |= one.astype(np.int64) << level
                at = np.where(one, zeros + ones, at - ones)
            rows, steps = self.smaller[codes] + at - self.first[codes], steps + 1
        return found


class Phrases:
    """Distinct windows of benchmark items as codes, and the items that each comes from."""

    def __init__(self, pieces: pa.Table, size: int):
        said = [text.encode().split() for text in pieces["said"].to_pylist()]
        self.codes = {word: i + OTHER + 1 for i, word in enumerate(sorted({w for s in said for w in s}))}
        self.names, items = np.unique([x or "" for x in pieces["item_id"].to_pylist()], return_inverse=True)
        windows, owners = [], []
        for item, piece in zip(items, said, strict=True):
            codes = self.encode([b""] * (size - len(piece)) + piece)
            windows.append(np.lib.stride_tricks.sliding_window_view(codes, size))
            owners.append(np.full(len(windows[-1]), item))
        every = np.concatenate(windows) if windows else np.empty((0, size), np.int32)
        self.windows, which = np.unique(every, axis=0, return_inverse=True)
        # Places before a short item's first word hold OTHER, which no item's word has.
        self.lengths = np.count_nonzero(self.windows != OTHER, axis=1)
        pairs = np.unique(np.stack([which.reshape(-1), np.concatenate(owners or [which])]), axis=1)
        self.items = pairs[1]
        self.starts = np.searchsorted(pairs[0], np.arange(len(self.windows) + 1))

    def encode(self, said: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.codes.get, said, repeat(OTHER)), np.int32, len(said))


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges one after the other, and the range that each is from."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) + (starts - np.cumsum(sizes) + sizes)[which], which


def search_shard(texts: list[np.ndarray], phrases: Phrases) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """For each document, given by its codes, the merged spans of passages and their items' names."""
    codes = np.concatenate([np.append(t, np.int32(END)) for t in texts])
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    index = Index(codes)
    low, high = index.search(phrases.windows, phrases.lengths)
    rows, phrase = spread(low, np.maximum(low, high))
    at = index.locate(rows)
    change = np.bincount(at, minlength=len(codes) + 1) - np.bincount(at + phrases.lengths[phrase], minlength=len(codes) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    spans = edges.reshape(-1, 2)
    doc = np.searchsorted(begins, at, "right") - 1
    held = np.unique(doc * (len(phrases.windows) + 1) + phrase)
    held_doc, held_phrase = np.divmod(held, len(phrases.windows) + 1)
    places, which = spread(phrases.starts[held_phrase], phrases.starts[held_phrase + 1])
    named = np.unique(held_doc[which] * (len(phrases.names) + 1) + phrases.items[places])
    out: list[tuple[list, list]] = [([], []) for _ in texts]
    for i, (start, end) in zip(np.searchsorted(begins, spans[:, 0], "right") - 1, spans.tolist(), strict=True):
        out[i][0].append((start - int(begins[i]), end - int(begins[i])))
    for i, name in zip(*np.divmod(named, len(phrases.names) + 1), strict=True):
        if phrases.names[name]:
            out[i][1].append(str(phrases.names[name]))
    return out


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _search(found: DataFrame, phrases: Phrases) -> DataFrame:
    """``found`` with what one block of phrases adds to its spans and items."""
    shared = found.sparkSession.sparkContext.broadcast(phrases)

    def search(rows: dict) -> dict:
        out: dict[str, list] = {name: [] for name in ("n_words", "spans", "items")}
        shard: list[np.ndarray] = []

        def close() -> None:
            for spans, items in search_shard(shard, shared.value) if shard else []:
                i = len(out["spans"])
                old = [(s["start"], s["end"]) for s in rows["spans"][i]]
                out["spans"].append([{"start": s, "end": e} for s, e in merged(old + spans)])
                out["items"].append(sorted({*rows["items"][i], *items}))
            shard.clear()

        held = 0
        for text in rows["text"]:
            codes = shared.value.encode(words(text))
            if held + len(codes) > SHARD_WORDS:
                close()
                held = 0
            shard.append(codes)
            held += len(codes)
            out["n_words"].append(len(codes))
        close()
        return {**rows, **out}

    return map_rows(found, search, FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``n_words``, the ``spans`` of words that a benchmark passage covers, and ``items``.

    A passage is a run of ``size`` words of an item, or a shorter item as a whole; words are
    runs of letters, digits and characters beyond ASCII, A-Z in lower case. Spans start at 0,
    end exclusive, and don't touch each other. ``items`` are the ids of the items found, as
    sorted text; passages of items without an id count, but name nothing. Documents are not
    shuffled, and each row is searched by itself, repeated or not. Items are read in blocks
    of about ``block_bytes``, each sent to every task; each further block is another pass.
    Null and empty texts have no words. ``text`` is returned too, other columns are not.
    """

    def cut(rows: dict) -> dict:
        out: dict[str, list] = {"item_id": [], "said": []}
        for item, text in zip(rows["item_id"], rows["text"], strict=True):
            said = words(text)
            for at in range(0, max(1, len(said) - size + 1) if said else 0, PIECE):
                out["item_id"].append(item)
                out["said"].append(b" ".join(said[at : at + PIECE + size - 1]).decode())
        return out

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    pieces = stored(map_rows(items, cut, "item_id string, said string"), "passages")
    total = pieces.agg(F.sum(F.octet_length("said"))).first()[0] or 0
    blocks = total // block_bytes + 1
    none = F.array().cast("array<struct<start:int,end:int>>"), F.array().cast("array<string>")
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), none[0].alias("spans"), none[1].alias("items"))
    for block in range(blocks):
        of_block = pieces.where(F.pmod(F.xxhash64("said", "item_id"), F.lit(blocks)) == block)
        found = _search(found, Phrases(of_block.toArrow(), size))
    return found


def remove_passages(found: DataFrame) -> DataFrame:
    """``found`` with the words of its spans, and all between them, taken out of ``text``."""

    def clean(texts, spans):
        def one(text, spans):
            if text is None or not len(spans):
                return text
            at = [m.span() for m in _WORD.finditer(text)]
            out, last = [], 0
            for span in spans:
                out.append(text[last : at[span["start"]][0]])
                last = at[span["end"] - 1][1]
            return "".join([*out, text[last:]])

        return texts.combine(spans, one)

    return found.withColumn("text", F.pandas_udf(clean, "string")("text", "spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    found = find_passages(read("documents"), read("benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
