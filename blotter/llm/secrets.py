"""Find secrets in texts with automata inferred from labelled credentials.

Credentials that stand where their kind is plain (after ``password=`` and the like, or
behind a fixed prefix) serve as labelled examples. Their prefix tree becomes a
probabilistic automaton by merging states whose futures are statistically compatible.
Every run of credential characters in every text is then scored by how much likelier the
automaton makes its format than an automaton of ordinary words and numbers does. Runs that
could be credentials themselves have no part in the latter, however many there are.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import map_rows
from blotter.session import cut_lineage

_FLAGS = re.ASCII | re.IGNORECASE
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _FLAGS
)
#: Spelled out, so that texts without any of these are not searched further.
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "format")
#: Runs that could be a credential, as short as those after ``password=`` may be.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
#: Words in usual case, numbers, words with a short number, and chains of these: examples of
#: ordinary runs. Others may be secrets and teach nothing; every run is scored.
PLAIN = re.compile(r"[+/_.=-]*(?:(?:[0-9]+|(?:[A-Z]+|[A-Z]?[a-z]+)[0-9]{0,4})(?:[+/_.=-]+|$))+")
DIGITS = dict.fromkeys("0123456789", "0")
#: Two views of a credential's format: where letters or digits stand, and which of them are
#: hexadecimal. Other characters stand for themselves.
FORMATS = (
    dict.fromkeys("0123456789abcdefghijklmnopqrstuvwxyz", "x"),
    dict.fromkeys("0123456789abcdef", "0") | dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
)
END = "$"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the plain kinds, ends exclusive, in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Automaton:
    """A deterministic probabilistic automaton over characters or classes of them.

    ``counts[s]`` holds how often each symbol (``END`` for the end) left state ``s`` and
    ``following[s]`` where it leads. ``classes`` maps characters, without regard to case, to
    symbols that stand for several. States are only merged if the same symbol leads to them,
    so that it is never forgotten which letter came before.
    """

    def __init__(self, examples: list[str], classes: dict[str, str], alpha: float = 0.05):
        self.classes = str.maketrans(classes)
        self.counts: list[dict[str, int]] = [{}]
        self.following: list[dict[str, int]] = [{}]
        self.last = [""]
        for text in examples:
            state = 0
            for symbol in text.lower().translate(self.classes):
                self._count(state, symbol)
                if symbol not in self.following[state]:
                    self.following[state][symbol] = len(self.counts)
                    self.counts.append({})
                    self.following.append({})
                    self.last.append(symbol)
                state = self.following[state][symbol]
            self._count(state, END)
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        sizes = Counter(classes.values())
        # Letters and digits without regard to case, six other characters and the end.
        alphabet = 36 - len(classes) + len(sizes) + 7
        # What each symbol adds to the log-likelihood, and the state after it. One that never
        # left a state counts as half an example there, one that no example has as half among all.
        unseen = {symbol: self.last.index(symbol) for symbol in dict.fromkeys(self.last)}
        self.steps = []
        for counts, following in zip(self.counts, self.following, strict=True):
            total = math.log(sum(counts.values()) + alphabet / 2)
            known = {s: (math.log(n + 0.5) - total - math.log(sizes.get(s, 0) or 1), following.get(s, 0)) for s, n in counts.items()}
            rest = {s: (math.log(0.5) - total - math.log(sizes.get(s, 0) or 1), unseen.get(s, 0)) for s in {*unseen, END} - {""}}
            self.steps.append(rest | known)
        self.unseen = math.log(0.5) - math.log(sum(map(len, examples)) + alphabet), 0

    def _count(self, state: int, symbol: str, n: int = 1) -> None:
        self.counts[state][symbol] = self.counts[state].get(symbol, 0) + n

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the shares of every symbol, here and further on, may be the same."""
        if self.last[a] != self.last[b]:
            return False
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
            if not n or not m:
                continue
            most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(symbol, 0) / n - self.counts[b].get(symbol, 0) / m) > most:
                    return False
            todo += [(x, self.following[b][s]) for s, x in self.following[a].items() if s in self.following[b]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            for symbol, n in self.counts[b].items():
                self._count(a, symbol, n)
            for symbol, state in self.following[b].items():
                if symbol in self.following[a]:
                    todo.append((self.following[a][symbol], state))
                else:
                    self.following[a][symbol] = state

    def _merge_states(self) -> None:
        kept, edge = [0], [(0, s) for s in sorted(self.following[0])]
        while edge:
            parent, symbol = edge.pop(0)
            state = self.following[parent][symbol]
            if state in kept:
                continue
            for other in kept:
                if self._compatible(other, state):
                    self.following[parent][symbol] = other
                    self._fold(other, state)
                    # Folding can give kept states successors that were not looked at yet.
                    edge = [(k, s) for k in kept for s in sorted(self.following[k]) if self.following[k][s] not in kept]
                    break
            else:
                kept.append(state)
                edge += [(state, s) for s in sorted(self.following[state])]
        names = {s: i for i, s in enumerate(kept)}
        self.last = [self.last[s] for s in kept]
        self.counts = [self.counts[s] for s in kept]
        self.following = [{c: names[t] for c, t in self.following[s].items()} for s in kept]

    def score(self, text: str) -> float:
        """The log-likelihood of a text."""
        state, total = 0, 0.0
        for symbol in text.lower().translate(self.classes) + END:
            likelihood, state = self.steps[state].get(symbol, self.unseen)
            total += likelihood
        return total


class Formats:
    """Automata of credential kinds beside one of ordinary runs.

    A credential's letters are as good as random, so its kind's automaton knows formats only;
    that of ordinary runs knows which letters follow each other. Runs of digits alone look
    like any number to both and are not taken for secrets.
    """

    def __init__(self, credentials: dict[str, list[str]], ordinary: list[str]):
        self.kinds = [Automaton(x, view) for _, x in sorted(credentials.items()) if x for view in FORMATS]
        self.ordinary = Automaton(ordinary, DIGITS)
        high = max((self._margin(x) for x in ordinary), default=0.0)
        #: Runs are many and secrets few, so the examples' own margin is not enough.
        self.least = max(high, 0.0) + math.log(len(ordinary) + 1)

    def _margin(self, text: str) -> float:
        return max((k.score(text) for k in self.kinds), default=-math.inf) - self.ordinary.score(text)

    def is_secret(self, text: str) -> bool:
        """Whether a credential's format makes the text that much likelier than ordinary writing does."""
        return self._margin(text) > self.least


def free_runs(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, str]]:
    """(start, run) of all runs of credential characters that touch none of the ordered spans."""
    at = reach = 0
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= m.start():
            yield m.start(), m[0]


def runs_by_label(text: str) -> list[tuple[str, str]]:
    """Runs of credential characters labelled by the plain match they stand in, if any."""
    spans = base_spans(text)
    found = []
    for start, kind, end in spans:
        if KINDS[kind] == "assign":
            found.append(("assign", ASSIGNED.match(text, start)[2]))
        elif KINDS[kind] == "access":
            found.append(("access", text[start:end]))
    return found + [("ordinary", run) for _, run in free_runs(text, spans)]


def fit_formats(docs: DataFrame, most: int = 2000) -> Formats:
    """Infer the automata from at most ``most`` distinct labelled runs of each kind.

    All texts are read; the runs with the smallest hashes are taken, so partitions don't
    matter, and no task passes on more than ``most`` of a kind per thousand texts.
    """

    def smallest(rows: dict) -> dict:
        found: dict[str, dict[int, str]] = {}
        # A plain word after "password=" shows no format, and other runs may be secrets.
        for kind, run in {x for text in filter(None, rows["text"]) for x in runs_by_label(text)}:
            if (kind == "ordinary") == bool(PLAIN.fullmatch(run)):
                found.setdefault(kind, {})[xxhash.xxh3_64_intdigest(run) >> 1] = run
        best = [(kind, h, runs[h]) for kind, runs in found.items() for h in heapq.nsmallest(most, runs)]
        return {name: [row[i] for row in best] for i, name in enumerate(("kind", "hash", "run"))}

    runs = cut_lineage(map_rows(docs.select("text"), smallest, "kind string, hash long, run string"))
    kinds = {
        kind: [
            row.run
            for row in runs.where(F.col("kind") == kind).distinct().orderBy("hash").limit(most).collect()
        ]
        for kind in ("assign", "access", "ordinary")
    }
    ordinary = kinds.pop("ordinary")
    return Formats(kinds, ordinary)


def all_spans(text: str, is_secret: Callable[[str], bool]) -> list[tuple[int, int, int]]:
    """Plain spans and those of other runs that look like a credential."""
    spans = base_spans(text)
    more = [(start, KINDS.index("format"), start + len(run)) for start, run in free_runs(text, spans) if is_secret(run)]
    return sorted(spans + more)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """Per document: counts of the plain kinds, the digest of their spans, and all spans.

    Spans read ``kind:start:end`` in code points, end exclusive, by start and kind. Null
    and empty texts have none; repeated rows are searched one by one; other columns are
    ignored.
    """

    def search(rows: dict) -> dict:
        names = ("n_assign", "n_access", "n_hex", "base_sha256", "spans")
        out: dict[str, list] = {"doc_id": rows["doc_id"], **{n: [] for n in names}}
        is_secret = functools.lru_cache(1 << 17)(formats.is_secret)
        for text in rows["text"]:
            spans = all_spans(text or "", is_secret)
            base = [s for s in spans if KINDS[s[1]] != "format"]
            counts = [sum(s[1] == k for s in base) for k in range(3)]
            digest = hashlib.sha256(_joined(base).encode()).hexdigest()
            for name, value in zip(names, (*counts, digest, _joined(spans)), strict=True):
                out[name].append(value)
        return out

    return map_rows(
        docs.select("doc_id", "text"),
        search,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    )


def redact(docs: DataFrame, formats: Formats, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span found in ``text`` replaced by ``mark``; null stays null."""

    def clean(text: str | None, is_secret: Callable[[str], bool]) -> str | None:
        if text is None:
            return None
        out, at = [], 0
        for start, _, end in all_spans(text, is_secret):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def clean_all(texts):
        is_secret = functools.lru_cache(1 << 17)(formats.is_secret)
        return texts.map(lambda text: clean(text, is_secret))

    cleaned = F.pandas_udf(clean_all, "string")
    return docs.withColumn("text", cleaned("text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_secrets(docs, fit_formats(docs))
