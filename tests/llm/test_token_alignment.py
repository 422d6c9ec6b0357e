"""Token alignment against tokenizing and comparing whole texts. All texts are made up."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from blotter.llm import token_alignment
from blotter.llm.token_alignment import PairCounts, align_documents


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    parts = ["river", "Äpfel", "don't", "  ", "\n", "\t ", " \n ", "naïve", "2027", "中文字", "🙂", "<|endoftext|>", "<s>", "...", "\xa0", "\x1c", "\x85", "é", "a" * 50]
    some = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 30))) for _ in range(150)]
    return [None, "", " ", "  ", "x", " x ", "a▁b", "word ▁", "\x00", "<0x41>", *some, some[3], " ".join(some)]


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    links, groups = [], []
    for text in texts:
        links.append([])
        groups.append([])
        encoded = a.encode(" " + (text or ""), add_special_tokens=False)
        ids_b = b.encode(text or "")
        said_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b), strict=True)]
        if not text or b"".join(said_b) != b" " + text.encode():
            continue
        code = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
        code |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if chr(c) not in code)}
        ends_a, ends_b = np.cumsum([len([code[c] for c in t]) for t in encoded.tokens]), np.cumsum([*map(len, said_b)])
        starts_a, starts_b = [0, *ends_a], [0, *ends_b]
        links[-1] = [(x, y) for i, x in enumerate(encoded.ids) for j, y in enumerate(ids_b) if starts_a[i] < ends_b[j] and starts_b[j] < ends_a[i]]
        low = 0
        for high in sorted({*ends_a} & {*ends_b}):
            inside = lambda ids, ends, low=low, high=high: ",".join(str(x) for x, e in zip(ids, ends, strict=True) if low < e <= high)
            groups[-1].append(inside(encoded.ids, ends_a) + "|" + inside(ids_b, ends_b))
            low = high
    counts, best = Counter(x for one in links for x in one), defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (len(g), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), ";".join(g))
        for x, g in zip(links, groups, strict=True)
    ]


@pytest.mark.parametrize("round_pairs, remembered, cut", [(1 << 20, 1 << 20, 1 << 16), (100, 30, 16)])
def test_alignment_equals_whole_texts(table, texts, monkeypatch, round_pairs, remembered, cut):
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    monkeypatch.setattr(token_alignment, "SLICE", cut)
    docs = table([(i, t, 7, 8) for i, t in enumerate(texts)], "doc_id long, text string, pair int, n_a int")
    found = {r.doc_id: r for r in align_documents(docs.repartition(20), round_pairs=round_pairs).collect()}
    for i, expected in enumerate(brute_force(texts)):
        r = found[i]
        assert (r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == expected, texts[i]
        sides = [g.split("|") for g in r.groups.split(";")] if r.groups else []
        assert r.n_a == sum(len(a.split(",")) for a, _ in sides) and r.n_b == sum(len(b.split(",")) for _, b in sides)


def test_no_rows(table):
    assert align_documents(table([])).collect() == []


def test_perfect_hash():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 1 << 31, 20000))
    table = PairCounts(pairs)
    assert sorted(table.place(pairs).tolist()) == list(range(len(pairs)))
    others = np.setdiff1d(rng.integers(0, 1 << 31, 20000), pairs)
    at, there = table.find(np.concatenate([pairs, others]))
    assert there.tolist() == [True] * len(pairs) + [False] * len(others)
    assert (table.pairs[at] == pairs).all()
