"""Align two tokenizers' tokens of every document and count how often each pair meets.

Both tokenizers cut wherever a blank follows another character, so a text is aligned piece by
piece, and a task works out each piece once. A first pass finds the pairs of tokens that
overlap. A minimal perfect hash function gives each distinct pair its place in a dense vector;
the tasks' vectors of counts are summed as a tree. A second pass aligns the documents again and
looks the counts up, comparing the pair stored at each place.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bits import Bits
from blotter.llm.packing import PATTERN
from blotter.llm.text import mixed
from blotter.session import stored

#: Where a text may be cut: before a blank that follows no other white space.
_CUT = re.compile(r"(?<=\S)(?= )")
_RUNS = re.compile(r"\s ")
#: Stands for a blank in the second tokenizer's pieces.
_BLANK = "▁"
_STEP = 0x9E3779B97F4A7C15
#: Pieces of text whose alignment a task remembers.
REMEMBERED = 400_000
#: Distinct pairs whose counts are sent to every task at a time: 12 bytes each and some bits.
ROUND_PAIRS = 8 << 20
#: Counts in a row of a summed vector, and vectors added at a time.
SLICE, FAN = 1 << 16, 8

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
ALIGNED = f"doc_id long, text string, {', '.join(f'{c} long' for c in COLUMNS)}, groups string"


def pieces(text: str) -> list[str]:
    """A text with a blank before it in parts that are aligned alone; each lacks its first blank."""
    if _RUNS.search(text) or text[:1] == " ":
        return [part[1:] for part in _CUT.split(" " + text)]
    return text.split(" ")


class Tokenizers:
    """Ids of both tokenizers, the number of bytes that each id stands for, and ids as text."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.size_b = len(self.b)
        self.blank = self.b.piece_to_id(_BLANK)
        self.bytes_a = np.zeros(len(ranks), np.int64)
        self.bytes_a[[*ranks.values()]] = [*map(len, ranks)]
        names = [self.b.id_to_piece(i).replace(_BLANK, " ") for i in range(self.size_b)]
        self.bytes_b = np.array([1 if self.b.is_byte(i) else len(name.encode()) for i, name in enumerate(names)])
        #: Ids as they stand inside a group and at the end of its side: first a's, then b's.
        size = max(len(ranks), self.size_b)
        self.texts = [f"{i}{mark}" for mark in ",|,;" for i in range(size)]

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts with a blank before each; those that end in white space come last."""
        joined = [part for part in parts if part and not part[-1].isspace()]
        a = self.a.encode_ordinary("".join([" " + part for part in joined]))
        for part in parts[len(joined) :]:
            a += self.a.encode_ordinary(" " + part)
        b = [ids or [self.blank] for ids in self.b.encode(parts, num_threads=1)]
        return np.array(a, np.int64), np.fromiter(chain.from_iterable(b), np.int64)


@lru_cache(maxsize=1)
def _tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


class Alignments:
    """Alignments of the pieces seen so far, each with a number.

    ``sizes`` holds the first four of ``COLUMNS`` for each. The second tokenizer changes only
    pieces that hold its own sign for a blank; these have no tokens.
    """

    def __init__(self, tokenizers: Tokenizers, with_groups: bool = True):
        self.tokenizers, self.with_groups = tokenizers, with_groups
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.empty((0, 4), np.int64)
        #: Linked ids of all pieces as ``a * size_b + b``, one array for each call.
        self.links: list[np.ndarray] = []

    def _learn(self, parts: list[str]) -> None:
        changed = [part for part in parts if _BLANK in part]
        parts = [part for part in parts if _BLANK not in part]
        parts.sort(key=lambda part: not part or part[-1].isspace())
        t, first = self.tokenizers, len(self.numbers)
        self.numbers.update(zip(parts + changed, range(first, first + len(parts) + len(changed)), strict=True))
        a, b = t.encode(parts) if parts else (np.empty(0, np.int64), np.empty(0, np.int64))
        ends_a, ends_b = np.cumsum(t.bytes_a[a]), np.cumsum(t.bytes_b[b])
        # Two tokens that overlap do so between two neighbouring ends of either tokenizer.
        ends = np.union1d(ends_a, ends_b)
        self.links.append(a[np.searchsorted(ends_a, ends)] * t.size_b + b[np.searchsorted(ends_b, ends)])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        pieces_end = np.cumsum(np.fromiter((len(part.encode()) + 1 for part in parts), np.int64, len(parts)))
        if parts and not (np.isin(pieces_end, common).all() and ends[-1] == pieces_end[-1]):
            raise ValueError("a tokenizer changes text or joins words, which this alignment can't follow")
        upto = np.stack([np.searchsorted(x, pieces_end, "right") for x in (ends_a, ends_b, common, ends)], axis=1)
        sizes = np.diff(upto, axis=0, prepend=np.zeros((1, 4), np.int64))
        self.sizes = np.concatenate([self.sizes, sizes, np.zeros((len(changed), 4), np.int64)])
        if self.with_groups:
            # Each group has its tokens of a, then those of b; the last of either is marked.
            group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
            all_a, all_b = np.bincount(group_a).cumsum(), np.bincount(group_b).cumsum()
            size = len(t.texts) // 4
            said = np.empty(len(a) + len(b), np.int64)
            said[np.arange(len(a)) + np.concatenate([[0], all_b])[group_a]] = a + size * np.isin(ends_a, common)
            said[np.arange(len(b)) + all_a[group_b]] = b + size * (2 + np.isin(ends_b, common))
            texts = [t.texts[i] for i in said.tolist()]
            at = [0, *upto[:, :2].sum(axis=1).tolist()]
            self.groups += ["".join(texts[i:j]) for i, j in pairwise(at)] + [""] * len(changed)

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's pieces; none if the text has no tokens."""
        parts = [pieces(text) if text else [] for text in texts]
        self._learn([p for p in dict.fromkeys(chain.from_iterable(parts)) if p not in self.numbers])
        out = [np.fromiter(map(self.numbers.__getitem__, p), np.int64, len(p)) for p in parts]
        return [x if self.sizes[x, 3].all() else x[:0] for x in out]


class PerfectHash:
    """Gives n distinct integers the numbers from 0 to n - 1.

    Keys that fall on a place of their own in a table of twice their number are done; the
    others go on to the next table. A key's number is that of ones before its place. Other
    integers get any number, or -1.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[Bits, int, int]] = []
        done = 0
        while len(keys):
            size = 2 * len(keys)
            at = self._places(keys, len(self.levels), size)
            taken = np.bincount(at, minlength=size)
            self.levels.append((Bits(taken == 1), size, done))
            done += np.count_nonzero(taken == 1)
            keys = keys[taken[at] > 1]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys.astype(np.uint64) + np.uint64((level + 1) * _STEP % 2**64)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, size, done) in enumerate(self.levels):
            at = self._places(keys[left], level, size)
            here = bits[at]
            out[left[here]] = done + bits.ones(at[here])
            left = left[~here]
        return out


class PairCounts:
    """Counts of distinct pairs, found by a perfect hash and checked against the stored pair."""

    def __init__(self, pairs: np.ndarray):
        self.place = PerfectHash(pairs)
        self.pairs = np.empty(len(pairs), np.uint32)
        self.pairs[self.place(pairs)] = pairs
        self.counts = np.zeros(len(pairs), np.int64)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of those pairs that are there, and which they are."""
        at = self.place(pairs)
        there = at >= 0
        there[there] = self.pairs[at[there]] == pairs[there]
        return at[there], there


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield batch.slice(at, 1000).to_pydict()


def _pairs(docs: DataFrame, folder: str) -> DataFrame:
    """(``pair``, ``n``): how often tokens meet, summed within each task as far as it remembers."""

    def summed(seen: Alignments, times: np.ndarray) -> pa.RecordBatch:
        often = np.repeat(times, seen.sizes[:, 3])
        pairs, which = np.unique(np.concatenate([*seen.links, often[:0]]), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, which, often)
        return pa.RecordBatch.from_arrays([pa.array(pairs[counts > 0]), pa.array(counts[counts > 0])], ["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, times = Alignments(_tokenizers(folder), with_groups=False), np.empty(0, np.int64)
        for rows in _slices(batches):
            if len(seen.numbers) > REMEMBERED:
                yield summed(seen, times)
                seen, times = Alignments(seen.tokenizers, with_groups=False), np.empty(0, np.int64)
            now = np.bincount(np.concatenate(seen(rows["text"])), minlength=len(seen.numbers))
            now[: len(times)] += times
            times = now
        yield summed(seen, times)

    return docs.select("text").mapInArrow(count, "pair long, n long")


def _total(partial: DataFrame, table: Broadcast) -> np.ndarray:
    """The counts of all pairs in ``table``, in its order: every task's vector, summed as a tree."""

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = table.value
        counts = np.zeros(len(pairs.counts), np.int64)
        for batch in batches:
            at, there = pairs.find(batch["pair"].to_numpy())
            np.add.at(counts, at, batch["n"].to_numpy()[there])
        task = TaskContext.get().partitionId()
        for i, at in enumerate(range(0, len(counts), SLICE)):
            columns = [[i], [task], [counts[at : at + SLICE].tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2])], ["slice", "part", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in rows["counts"])
        return pd.DataFrame({"slice": rows["slice"][:1], "part": rows["part"][:1] // FAN, "counts": [total.tobytes()]})

    schema = "slice int, part int, counts binary"
    left = partial.rdd.getNumPartitions()
    vectors = partial.mapInArrow(vector, schema)
    while left > 1:
        vectors = vectors.groupBy("slice", F.floor(F.col("part") / FAN)).applyInPandas(add, schema)
        left = -(-left // FAN)
    rows = vectors.orderBy("slice").toArrow()["counts"].to_pylist()
    return np.concatenate([np.frombuffer(row, np.int64) for row in rows])


def _look_up(aligned: DataFrame, folder: str, table: Broadcast, best: Broadcast) -> DataFrame:
    """``aligned`` with all documents aligned again and what the pairs in ``table`` add."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Alignments(_tokenizers(folder))
        added = np.empty((0, 2), np.int64)
        for rows in _slices(batches):
            if len(seen.numbers) > REMEMBERED:
                seen, added = Alignments(seen.tokenizers), added[:0]
            numbers = seen(rows["text"])
            links = seen.links.pop()
            owner = np.repeat(np.arange(len(seen.sizes) - len(added)), seen.sizes[len(added) :, 3])
            at, there = table.value.find(links)
            counts = table.value.counts[at]
            top = counts == best.value[links[there] % seen.tokenizers.size_b]
            more = [np.bincount(owner[there], x, len(seen.sizes) - len(added)) for x in (top, counts)]
            added = np.concatenate([added, np.stack(more, axis=1).astype(np.int64)])
            sizes = np.array([(*seen.sizes[n].sum(axis=0), *added[n].sum(axis=0)) for n in numbers], np.int64)
            sizes[:, 4:] += np.stack([rows["n_best"], rows["count_sum"]], axis=1)
            groups = ["".join([seen.groups[i] for i in n.tolist()])[:-1] for n in numbers]
            columns = [pa.array(rows["doc_id"], pa.int64()), pa.array(rows["text"], pa.string()), *map(pa.array, sizes.T), pa.array(groups)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", *COLUMNS, "groups"])

    return aligned.mapInArrow(run, ALIGNED)


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None, round_pairs: int = ROUND_PAIRS) -> DataFrame:
    """Per document: ``n_a, n_b, n_groups, n_links, n_best, count_sum, groups``, and its ``text``.

    ``byte_bpe_50k.tiktoken`` (a) and ``piece_bpe_32k.model`` (b) from ``tokenizer_dir`` (default:
    ``$TOKENIZER_DIR``, readable on executors) encode the text after a blank; special tokens
    in it are ordinary text. Places where tokens of both end cut them into ``groups``, written
    ``a1,a2|b1;a3|b2,b3``. Links are pairs of tokens that overlap; a link's count is how many
    links of all documents join the same ids, and it is best if no other pair of its b has
    more. Null and empty texts, and those whose bytes a tokenizer changes, have no tokens.
    Repeated rows count each time; other columns are ignored. With more than ``round_pairs``
    distinct pairs, documents are aligned once more for each further part of them.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    context = docs.sparkSession.sparkContext
    partial = stored(_pairs(docs, folder), "token-pairs")
    distinct = stored(partial.select("pair").distinct(), "distinct-pairs")
    rounds = distinct.count() // round_pairs + 1
    size_b = _tokenizers(folder).size_b
    best, tables = np.zeros(size_b, np.int64), []
    for i in range(rounds):
        mine = F.pmod(F.xxhash64("pair"), F.lit(rounds)) == i
        table = PairCounts(np.sort(distinct.where(mine).toArrow()["pair"].to_numpy()))
        if len(table.counts):
            table.counts = _total(partial.where(mine), context.broadcast(table))
            np.maximum.at(best, table.pairs % size_b, table.counts)
        tables.append(context.broadcast(table))
    zeros = [F.lit(0).cast("long").alias(c) for c in COLUMNS]
    aligned = docs.select("doc_id", "text", *zeros, F.lit("").alias("groups"))
    for table in tables:
        aligned = _look_up(aligned, folder, table, context.broadcast(best))
    return aligned


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizers' tokens of every document correspond."""
    aligned = align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *COLUMNS, digest.alias("groups_sha256"))
