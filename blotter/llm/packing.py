"""Pack tokenized documents into training sequences by bounded-space best fit.

Pieces arrive one by one. Each goes into the open sequence that it fills best; when a new
one must be opened and all places are taken, the fullest is closed first. Open sequences
are kept by their free space, and one integer has a bit set for each free space in use.
"""

from __future__ import annotations

import os
import re
import zlib
from base64 import b64decode
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import map_rows

#: How the byte-level tokenizer cuts text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that a cut before each blank would break up.
_RUNS = re.compile(r"\s (?:\s|$)")
#: The vocabulary's one added token; its id follows those of the ranks.
ADDED = "<|endoftext|>"
#: Bytes of text that a partition holds at least, if there is as much.
PARTITION_BYTES = 4 << 20
#: Pieces of text whose ids a task remembers.
REMEMBERED = 200_000


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Ids:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The tokenizer never merges across a blank that follows a word, so the ids of each
    blank-led piece are looked up among those seen before.
    """

    def __init__(self, path: str):
        self.encoding = _encoding(path)
        self.added = np.array([self.encoding.n_vocab], "<u4").tobytes()
        self.seen: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if ADDED in text:
            return self.added.join([self(part) for part in text.split(ADDED)])
        if _RUNS.search(text):
            return self.whole(text)
        pieces, seen = text.split(" "), self.seen
        out = [self.whole(pieces[0])]
        for piece in pieces[1:]:
            ids = seen.get(piece)
            if ids is None:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                ids = self.whole(" " + piece)
                if len(piece) < 40:
                    seen[piece] = ids
            out.append(ids)
        return b"".join(out)


class OpenSequences:
    """A fixed number of open sequences, found by free space."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.free = 0  # bit f: some open sequence has f places free
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that the piece goes to, and its offset there."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    most_open: int = 16384,
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids``. A
    document is its text's ids and ``end_id``; null text is empty. ``<|endoftext|>`` in a text is one token. Only documents longer
    than a sequence are cut, and then the first piece is the shorter one. Each partition
    fills sequences of its own, so nothing is shuffled and a lost task is simply run again;
    small partitions are put together first, as each leaves some sequences half empty;
    repeated rows are packed once each. Other columns of the input are ignored.
    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` (default: ``$TOKENIZER_DIR``) and must
    be readable on executors.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = np.array([end_id], "<u4").tobytes()
    columns = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")
    state: dict[int, tuple[Ids, OpenSequences]] = {}

    def place(rows: dict) -> dict:
        task = TaskContext.get()
        if task.taskAttemptId() not in state:
            state.clear()
            state[task.taskAttemptId()] = Ids(path), OpenSequences(capacity, most_open, task.partitionId() << 36)
        ids_of, sequences = state[task.taskAttemptId()]
        out: dict[str, list] = {c: [] for c in columns}
        for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
            ids = ids_of(text or "") + end
            total = len(ids) // 4
            start, length = 0, (total - 1) % capacity + 1
            piece = 0
            while start < total:
                part = ids[4 * start : 4 * (start + length)]
                row = (doc_id, piece, start, length, zlib.crc32(part), *sequences.place(length), part)
                for c, value in zip(columns, row, strict=True):
                    out[c].append(value)
                start, length, piece = start + length, capacity, piece + 1
        return out

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return map_rows(
        docs.select("doc_id", "text").coalesce(size // PARTITION_BYTES + 1),
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, ids binary",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("ids")
