"""Benchmark passages in documents against brute force. All texts are made up."""

import random

import numpy as np
import pytest

from blotter.llm import contamination
from blotter.llm.contamination import Index, find_passages, remove_passages, suffix_order


def plain(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if ord(c) > 127 or c.isdigit() or "a" <= c <= "z" else " " for c in low).split(" ")


def said(text):
    return [w for w in plain(text) if w]


def expected(docs, items, size=10):
    out = []
    for text in docs:
        words, hit, names = said(text), set(), set()
        for name, item in items:
            own = said(item)
            windows = [own[i : i + size] for i in range(len(own) - size + 1)] or ([own] if own else [])
            for window in windows:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names |= {str(name)} - {"None"}
        out.append((len(words), hit, sorted(names)))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["the", "Of", "Äp-fel", "river's", "x9", "lamp"]) + str(rng.randrange(9)) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([30, 12, 10, 4, 1, 60])]
    items += [(6, None), (7, ""), (8, "?!"), (2, items[2][1]), (None, say(11)), (10, items[0][1])]
    docs = [None, "", " . ", "one", items[0][1], say(40) + " " + items[1][1].upper() + "; " + say(9)]
    docs += [say(5) + " " + items[9 + i % 2][1] + " " + items[5][1] for i in range(4)] * 2
    docs += [items[5][1][:200], "x " * 500, say(3000)]
    return docs, items


@pytest.mark.parametrize("block_bytes, shard", [(1 << 20, 1 << 20), (150, 300)])
def test_passages_equal_brute_force(table, texts, monkeypatch, block_bytes, shard):
    docs, items = texts
    monkeypatch.setattr(contamination, "SHARD_WORDS", shard)
    rows = table([(i, t, 1, 2) for i, t in enumerate(docs)], "doc_id long, text string, n_words int, items int")
    found = find_passages(rows, table(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    got = {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r["items"]) for r in found}
    assert got == dict(enumerate(expected(docs, items)))
    assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))


def test_removed_words_are_the_spans(table, texts):
    docs, items = texts
    found = find_passages(table(list(enumerate(docs))), table(items, "item_id long, text string"))
    clean = {r.doc_id: r.text for r in remove_passages(found).collect()}
    for i, (_, hit, _) in enumerate(expected(docs, items)):
        assert said(clean[i]) == [w for at, w in enumerate(said(docs[i])) if at not in hit]


def test_empty_tables(table):
    docs, items = table([]), table([], "item_id long, text string")
    assert find_passages(docs, table([(1, "a b")], "item_id long, text string")).collect() == []
    assert [r.spans for r in find_passages(table([(1, "a b")]), items).collect()] == [[]]


def test_suffixes_and_positions():
    rng = np.random.default_rng(1)
    for n in (1, 2, 9, 200):
        codes = np.append(rng.integers(0, 4, n), 0)
        ends = np.cumsum(codes == 0)
        keyed = [(0, ends[i]) if c == 0 else (1, c) for i, c in enumerate(codes)]
        assert suffix_order(codes).tolist() == sorted(range(n + 1), key=lambda i: keyed[i:])
        index = Index(codes)
        for phrase in ([1], [2, 1], [3, 3, 1]):
            low, high = index.search(np.array([phrase]), np.array([len(phrase)]))
            places = [i for i in range(n) if codes[i : i + len(phrase)].tolist() == phrase]
            assert sorted(index.locate(np.arange(low[0], max(low[0], high[0])))) == places
