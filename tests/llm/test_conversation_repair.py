"""Conversation repair against all possible edits. All turns are made up."""

import hashlib
import itertools
import random
import re

import pytest

from blotter.llm.conversation_repair import Audit, Repair, repair_reports, repair_turns

COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def all_repairs(turns, inserts=3):
    """(cost, audit, turns) of every way to repair few turns."""
    found = []
    for length in range(len(turns), len(turns) + inserts + 1):
        for audit in map("".join, itertools.product("KRDI", repeat=length)):
            if len(audit) - audit.count("I") != len(turns):
                continue
            left, out, cost, fine = iter(turns), [], 0, True
            for edit in audit:
                role, text, fault = ("", "", None) if edit == "I" else next(left)
                cost += COST[edit] + 3 * (fault == "truncated" and edit != "D")
                fine &= edit == "D" or fault not in ("blank", "duplicate")
                if edit in "RI":
                    role = "assistant" if out and out[-1][0][:1] == "u" else "user"
                if edit != "D":
                    out.append((role, text))
            if fine and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in out)):
                found.append((cost, audit, out))
    return min(found, key=lambda x: x[:2])


def faults(turns):
    seen = set()
    for role, text in turns:
        role, text = role or "", text or ""
        said = text.strip(" \t\n\v\f\r")
        fault = None if said[-1:] in tuple(".!?") else "truncated"
        if not said:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        seen.add((role, text))
        yield role, text, fault


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "tool"], ["a.", "b?", "c", "d! ", " ", None, "e ", "f.\n"]
    return [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for _ in range(60)]


def test_reports_equal_all_possible_edits(table, conversations):
    rows = [(i, at if at else None, *turn, "x") for i, turns in enumerate(conversations) for at, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = repair_reports(table(rows, "conv_id long, turn int, role string, text string, audit string"))
    got = {r.conv_id: r for r in found.collect()}
    assert len(got) == len(conversations)
    for i, given in enumerate(conversations):
        turns = list(faults(given))
        cost, audit, out = all_repairs(turns)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (cost, audit, digest)
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [
            sum(f == fault for _, _, f in turns) for fault in ("blank", "duplicate", "truncated")
        ]
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert got[i].gaps == 0


def test_turns_and_gaps(table):
    rows = [(1, 9, "assistant", "Yes."), (1, 2, "user", "Is it?"), (1, 4, "user", " "), (1, 4, "user", " "), (2, None, "user", "")]
    given = table(rows, "conv_id long, turn long, role string, text string")
    got = sorted(repair_turns(given).collect(), key=lambda r: (r.conv_id, r.place is None, r.place))
    assert [(r.conv_id, r.place, r.edit, r.role, r.text) for r in got] == [
        (1, 0, "K", "user", "Is it?"), (1, 1, "K", "assistant", "Yes."),
        (1, None, "D", "user", " "), (1, None, "D", "user", " "), (2, None, "D", "user", ""),
    ]
    assert {r.conv_id: (r.gaps, r.audit) for r in repair_reports(given).collect()} == {1: (5, "KDDK"), 2: (0, "D")}
    assert repair_reports(given.limit(0)).collect() == repair_turns(given.limit(0)).collect() == []


def test_audits_in_ascii_order():
    texts = ["".join(t) for n in range(5) for t in itertools.product("DK", repeat=n)]
    nodes = []
    for text in texts:
        node = Audit()
        for edit in text:
            node = Audit(node, edit)
        nodes.append(node)
    for (a, x), (b, y) in itertools.product(zip(texts, nodes, strict=True), repeat=2):
        assert (x.precedes(y), x.same(y)) == (a < b, a == b)


def test_settled_audits_change_nothing():
    rng = random.Random(2)
    turns = [(rng.choice("uuaas "), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(5000)]
    whole, settled = Repair(longest=1 << 30), Repair(longest=7)
    for turn in turns:
        whole.add(*turn)
        settled.add(*turn)
    assert len(settled.settled) > 100
    assert whole.result() == settled.result()
