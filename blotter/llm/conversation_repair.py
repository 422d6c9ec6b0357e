"""Repair the order of speakers in conversations at least cost, with an audit of all edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turn by turn, the cheapest edits so far are kept for each speaker that may
have spoken last. Edits form a tree: what several of them begin with is stored once, and
every node knows its ancestors 1, 2, 4, ... steps back and a hash of the way to it. So two
equally cheap audits are compared in a few steps, however long they are.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 3
#: From any state, whatever another one can still become costs at most this much more: an
#: added turn, and a system turn deleted instead of kept, or two added turns at the end.
CATCH_UP = COSTS[INSERT] + max(COSTS[DELETE], COSTS[INSERT])
FAULTS = ("blank", "duplicate", "truncated")
BLANKS = " \t\n\x0b\f\r"

#: Who spoke last; the conversation may end after nothing or after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn is added to each state, and that turn's role.
NEXT = {NOTHING: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
#: The state after a turn with this initial is kept.
KEPT = {(NOTHING, "s"): SYSTEM} | {(state, role[0]): to for state, (to, role) in NEXT.items()}

_PRIME = (1 << 61) - 1


class Audit:
    """A string of edits: its last one and the node of those before it."""

    __slots__ = ("edit", "hash", "length", "up")

    def __init__(self, before: Audit | None = None, edit: str = ""):
        self.edit = edit
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(edit)) % _PRIME if before else 1
        #: Ancestors 1, 2, 4, ... edits back.
        self.up = up = [before] if before else []
        while up and len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])

    def __str__(self) -> str:
        edits, node = [], self
        while node.up:
            edits.append(node.edit)
            node = node.up[0]
        return "".join(reversed(edits))

    def first(self, length: int) -> Audit:
        """The node of the first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def same(self, other: Audit) -> bool:
        """Whether both say the same; equal hashes of different nodes are looked into."""
        return self is other or (self.hash == other.hash and str(self) == str(other))

    def precedes(self, other: Audit) -> bool:
        """Whether this comes first in ASCII order."""
        shorter = min(self.length, other.length)
        a, b = self.first(shorter), other.first(shorter)
        if a.same(b):
            return self.length < other.length
        for step in reversed(range(len(a.up))):
            if step < len(a.up) and not a.up[step].same(b.up[step]):
                a, b = a.up[step], b.up[step]
        return a.edit < b.edit


class Repair:
    """The cheapest edits of a conversation whose turns are added one by one."""

    def __init__(self, longest: int = 4096):
        self.longest = self.limit = longest
        self.settled: list[str] = []
        self.best: dict[int, tuple[int, Audit]] = {NOTHING: (0, Audit())}
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, before: Audit, edit: str) -> None:
        old = best.get(state)
        if old and old[0] < cost:
            return
        audit = Audit(before, edit)
        if not old or cost < old[0] or audit.precedes(old[1]):
            best[state] = cost, audit

    def _insert(self) -> None:
        """Add turns after the last one; more than a user and an assistant never pay."""
        for state in (NOTHING, SYSTEM, ASSISTANT, USER):
            if state in self.best:
                cost, audit = self.best[state]
                self._offer(self.best, NEXT[state][0], cost + COSTS[INSERT], audit, INSERT)

    def add(self, initial: str, fault: str | None) -> None:
        best: dict[int, tuple[int, Audit]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, audit) in self.best.items():
            self._offer(best, state, cost + COSTS[DELETE], audit, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            if (state, initial) in KEPT:
                self._offer(best, KEPT[state, initial], cost + extra + COSTS[KEEP], audit, KEEP)
            self._offer(best, NEXT[state][0], cost + extra + COSTS[REROLE], audit, REROLE)
        self.best = best
        self._insert()
        least = min(cost for cost, _ in self.best.values())
        self.best = {state: x for state, x in self.best.items() if x[0] <= least + CATCH_UP}
        if max(audit.length for _, audit in self.best.values()) > self.limit:
            self._settle()

    def _settle(self) -> None:
        """Put aside what all audits begin with, so that long conversations need few nodes."""
        audits = {state: str(audit) for state, (_, audit) in self.best.items()}
        common = os.path.commonprefix(list(audits.values()))
        self.settled.append(common)
        root, nodes = Audit(), {}
        for state, text in audits.items():
            node = root
            for edit in text[len(common) :]:
                key = id(node), edit
                node = nodes.get(key) or nodes.setdefault(key, Audit(node, edit))
            self.best[state] = self.best[state][0], node
        # Audits that stay far apart are looked at again when they have grown as much more.
        self.limit = max(self.longest, 2 * max(audit.length for _, audit in self.best.values()))

    def result(self) -> tuple[int, str]:
        """The least cost and its audit, the first in ASCII order if there are several."""
        # An assistant turn can always be added, so one of the two is there.
        (cost, audit), *others = [self.best[s] for s in (NOTHING, ASSISTANT) if s in self.best]
        for other_cost, other in others:
            if other_cost < cost or (other_cost == cost and other.precedes(audit)):
                cost, audit = other_cost, other
        return cost, "".join([*self.settled, str(audit)])


def _in_order(turns: DataFrame) -> DataFrame:
    """Every conversation in one partition, first its turns without texts, then again with them.

    So all edits are known before the first text comes, and no text needs to be held.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    conversation = Window.partitionBy("conv_id")
    rows = rows.withColumn("position", F.row_number().over(conversation.orderBy(F.col("turn").asc_nulls_first(), "role", "text")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    said = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(said == "", "blank").when(F.col("again"), "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("again", again).withColumn("fault", fault)
    twice = rows.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
    return twice.select(
        "conv_id", "with_text", "turn", "role", "fault", F.when(F.col("with_text"), F.col("text")).alias("text"), "position"
    ).sortWithinPartitions("conv_id", "with_text", "position").drop("position")


class Outline:
    """What is known of a conversation before its texts come: its repair, faults and order."""

    def __init__(self):
        self.repair = Repair()
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = 0
        self.first = self.last = self.initial = None
        self.different = 0

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        self.repair.add(initial, fault)
        if fault:
            self.faults[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.different += 1

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.different if self.different else 0


def edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) for every edit of one conversation; deleted turns stay as they were."""
    state = NOTHING
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit in (INSERT, REROLE):
            state, role = NEXT[state]
        elif edit == KEEP:
            state = KEPT[state, role[:1]]
        yield edit, role, text


def _map_conversations(turns: DataFrame, make: Callable[[int, Outline, Iterator], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``make`` gives for each conversation's id, outline and (role, text)s."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000))
        rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        for conv_id, group in groupby(rows, itemgetter(0)):
            outline = Outline()
            for _, with_text, turn, role, fault, text in group:
                if with_text:
                    break
                outline.add(turn, role[:1], fault)
            yield from make(conv_id, outline, chain([(role, text)], ((row[3], row[5]) for row in group)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = conversations(batches)
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), arrow, strict=True)], schema=arrow)

    return _in_order(turns).mapInArrow(run, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit as a row: ``conv_id, place, edit, role, text``.

    ``place`` counts the turns of the repaired conversation from 0; deleted turns have none.
    Rows are taken by ``turn``, those without one first, and by role and text where turns are
    equal. Null roles and texts count as empty. Blank turns and repeats of an earlier role and
    text are always deleted; conversations that lose all turns have only such rows. Other
    columns are ignored.
    """

    def rows(conv_id: int, outline: Outline, texts: Iterator) -> Iterator[tuple]:
        place = 0
        for edit, role, text in edited(texts, outline.repair.result()[1]):
            yield conv_id, None if edit == DELETE else place, edit, role, text
            place += edit != DELETE

    return _map_conversations(turns, rows, "conv_id long, place long, edit string, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the least cost, the audit of edits and the repaired text's digest.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each
    other. The digest is of ``role:text`` lines. Odd rows are treated as in ``repair_turns``.
    """

    def report(conv_id: int, outline: Outline, texts: Iterator) -> Iterator[tuple]:
        cost, audit = outline.repair.result()
        digest, between = hashlib.sha256(), ""
        for edit, role, text in edited(texts, audit):
            if edit != DELETE:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield conv_id, outline.gaps, *outline.faults.values(), outline.illegal, cost, audit, digest.hexdigest()

    counts = ", ".join(f"{name} long" for name in ("gaps", *FAULTS, "illegal", "cost"))
    return _map_conversations(turns, report, f"conv_id long, {counts}, audit string, repaired_sha256 string")
