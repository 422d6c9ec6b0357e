"""Text operators against brute force and exact round trips, over small tables with odd rows.

All texts are made up for the tests, credentials included.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm import chat, licenses, mixing, near_duplicates, packing, quality, secrets, substrings

SCHEMA = "doc_id long, text string, source string, size int, copies int, key int, later int, spans int, score int"


@pytest.fixture(scope="module")
def texts():
    """Random texts, copies, near copies, shared passages, and odd ones."""
    rng = random.Random(4)
    say = lambda n: [rng.choice("the of and Äpfel river stone CLOUD lamp seven x paper wind".split(" ")) + str(rng.randrange(40)) for _ in range(n)]
    base, passage = say(120), say(30)
    found = ["", None, " \n\t ", "one", "two words", " ".join(base), " ".join(base)]
    for i in range(8):
        changed = base.copy()
        changed[10 * i] = f"new{i}"
        found.append("  ".join(changed))
    found += [" ".join(say(50) + passage + say(rng.randrange(40))) for _ in range(6)]
    found += [" ".join(passage + passage), "x " * 400, " ".join(say(5000))]
    return found


@pytest.fixture(scope="module")
def docs(table, texts):
    return table([(i, t, ["a", "b", None][i % 3], 0, 0, 0, 0, 0, 0) for i, t in enumerate(texts)], SCHEMA)


def words(text):
    return (text or "").replace("\n", " ").replace("\t", " ").replace(" ", "\0").strip("\0").split("\0") if (text or "").strip(" \n\t") else []


def plain_words(text):
    return [w for w in words(text) if w]


def test_substrings(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        said = plain_words(text)
        gone = [False] * len(said)
        for at in range(len(said) - 19):
            window = tuple(said[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(said), sum(gone), " ".join(w for w, g in zip(said, gone, strict=True) if not g))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(docs).collect()}
    assert found == expected


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        said = [w.translate({c: c + 32 for c in range(65, 91)}) for w in plain_words(text)]
        sets.append({tuple(said[i : i + 5]) for i in range(max(1, len(said) - 4))} if said else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates_around_shared_passages(table):
    """In each thousand texts around one passage, only the two with little of their own are linked."""
    rows = []
    for passage in range(3):
        shared = " ".join(f"p{passage}w{i}" for i in range(104))
        for i in range(1000):
            own = 8 if i in (400, 900) else 20 + i % 3
            rows.append((1000 * passage + i, " ".join([shared, *(f"d{passage}x{i}y{j}" for j in range(own))])))
    found = near_duplicates.near_duplicates(table(rows)).where("doc_id != component_id").collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(900, 400), (1900, 1400), (2900, 2400)}


def test_rows_without_id_pass_near_duplicate_removal(spark, table):
    docs = table([(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "other"), (None, None)])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "a b c d e f"), (0, "other"), (1, "a b c d e f")]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**63, 900).astype(np.uint64)
    same = [(near_duplicates.signature(values[i : i + 300]) == near_duplicates.signature(values[i + 60 : i + 360])).mean() for i in range(0, 500, 50)]
    assert abs(np.mean(same) - 240 / 360) < 0.05


def test_packing(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs.coalesce(1)).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 1024 for r in own[1:]) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_fullest_sequence_closes_first():
    open_ = packing.OpenSequences(capacity=10, most=2, first_id=0)
    assert [open_.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_mixing(table):
    rows = [(i, "w " * (i % 7), ["a", "b", "c", None][i % 4], 9, 9, 0, 0, 0, 0) for i in range(4000)]
    docs = table([*rows, (5000, None, "empty", 0, 0, 0, 0, 0, 0)], SCHEMA)
    mixed = mixing.mix_sources(docs)
    found = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum("size").alias("own"), F.first("source_size").alias("size"), F.first("target").alias("target"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()}
    assert found["a"].target == 2 * found["a"].size
    assert sum(r.target for r in found.values()) == pytest.approx(1.5 * sum(r.size for r in found.values()))
    assert all(abs(r.taken - r.target) <= 3 and r.own == r.size and r.most <= 2 for r in found.values())
    again = mixing.mix_sources(docs.repartition(7))
    assert mixed.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).isEmpty()


def test_mixing_fills_what_a_long_document_leaves(table):
    """Sources of few documents, one of them very long, still meet their targets."""
    rng = random.Random(2)
    sizes = {source: [rng.randrange(1, 40) for _ in range(60)] + [rng.randrange(500, 1500)] for source in "abcdefgh"}
    rows = [(1000 * ord(s) + i, "w " * n, s) for s, own in sizes.items() for i, n in enumerate(own)]
    mixed = mixing.mix_sources(table(rows, "doc_id long, text string, source string"))
    found = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 3 and r.most <= 2 for r in found), found


def test_packing_wastes_little_in_small_partitions(table):
    rng = random.Random(7)
    docs = table([(i, "a b " * rng.randrange(5, 900)) for i in range(2000)])
    packed = packing.pack(docs.repartition(256)).agg(F.countDistinct("sequence_id").alias("n"), F.sum("length").alias("tokens")).first()
    assert packed.n <= 1.02 * packed.tokens / 1024 + 1


def test_secrets(table):
    rng = random.Random(3)
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f'ñ password={code(18)} and token = "{code(40)}" in anordinarylongword{i} x') for i in range(60)]
    rows += [(100, None), (101, ""), (102, f"AKIA{'Z9' * 8} PASSWORD:abc secret: {code(30)}"), (103, f"alone {code(20)} here")]
    docs = table(rows)
    formats = secrets.fit_formats(docs)
    found = {r.doc_id: r for r in secrets.find_secrets(docs, formats).collect()}
    assert (found[0].n_assign, found[0].n_access, found[0].n_hex) == (2, 0, 1)
    assert found[0].base_sha256 == hashlib.sha256(found[0].spans.encode()).hexdigest()
    assert found[0].spans == "assign:2:29,assign:34:83,hex:43:83"
    assert (found[102].n_assign, found[102].n_access, found[102].n_hex) == (1, 1, 1)
    assert found[103].spans == "format:6:26"
    assert found[100].spans == found[101].spans == ""
    clean = {r.doc_id: r.text for r in secrets.redact(docs, formats).collect()}
    assert clean[103] == "alone [secret] here" and clean[100] is None and clean[1].endswith("anordinarylongword1 x")


def test_secrets_without_keywords(table):
    """Long lists of bare keys are found from a few labelled ones; the keys are made up."""
    rng = random.Random(5)
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    plain = "remarkable Mountains 4417744280351547 187.50.237.187 mail7.example.com 2024-01-05 ANOTHER_WORD"
    rows = [(i, f"password={code(20)}") for i in range(5)] + [(i, plain) for i in range(5, 10)]
    rows += [(i, f"{code(20)} {code(14)}") for i in range(10, 400)]
    docs = table(rows)
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs, secrets.fit_formats(docs)).collect()}
    assert all(found[i] == "" for i in range(5, 10))
    assert sum(found[i] == "format:0:20,format:21:35" for i in range(10, 400)) >= 380


def test_secrets_of_letters_only(table, texts):
    """Keys without a digit are scored like all others; the keys and words are made up."""
    rng = random.Random(6)
    parts = ["ver", "ein", "lich", "keit", "tion", "the", "and", "re", "ment", "ing", "stein", "au", "ble", "con"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(2, 6)))
    key = lambda letters: "".join(rng.choice(letters) for _ in range(32))
    hexadecimal, small = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, f"password={key(hexadecimal)} " + " ".join(word() for _ in range(100))) for i in range(20)]
    formats = secrets.fit_formats(table(rows))
    assert sum(formats.is_secret(key(small)) + formats.is_secret(key(small.upper())) for _ in range(200)) >= 390
    assert not any(formats.is_secret(word()) for _ in range(5000))
    dump = " ".join(key(small + hexadecimal) for _ in range(20_000))
    assert len(secrets.all_spans(dump, formats.is_secret)) >= 19_900


def test_licenses(docs, table):
    notice = licenses.NOTICES["BSD"].replace("source and binary", "source, binary").upper()
    rows = table([(0, f"ä {notice}. Released under the MIT License."), (1, None), (2, ""), (3, "Released under a tree")])
    found = {(r.doc_id, r.license): (r.coverage, r.start, r.end) for r in licenses.find_licenses(rows).collect()}
    assert set(found) == {(0, "BSD"), (0, "MIT")}
    assert found[0, "BSD"][0] < 1 and found[0, "BSD"][1:] == (2, 3 + len(notice))
    assert licenses.find_licenses(docs).count() == 0


def test_quality(table):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(["river", "stone", "lamp", "wind", "paper"]) for _ in range(40))
    bad = lambda: " ".join(rng.choice(["$$$", "%%%", "win|", "###"]) for _ in range(40))
    docs = table([(i, bad() if i % 4 == 0 else good()) for i in range(400)] + [(900, None), (901, "")])
    labels = table([(i, int(i % 4 != 0)) for i in range(400)] + [(900, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    rows = {r.doc_id: r for r in quality.score_documents(docs, model).collect()}
    assert all(rows[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in range(400))
    assert all((rows[i].score >= 0.7) == (i % 4 != 0) for i in range(400))
    assert rows[900].score == rows[901].score
    assert quality.fit(docs, labels.limit(0)).score("any") == 0.5


def test_chat_round_trip(table):
    rng = random.Random(6)
    odd = ["</turn>\n", "<turn user>", "\\l\\b\\", "a > b", "", None, "\\### Assistant: </turn> ok"]
    rows = [
        (c, t, "system" if t == 0 and c % 2 else ["user", "assistant", "odd>role\\"][t % 3], rng.choice(odd) or "word " * rng.randrange(60))
        for c in range(12)
        for t in range(rng.randrange(1, 30))
    ]
    rows += [(50, None, None, None), (50, None, None, None), (50, 2, "assistant", "x")]
    windows = chat.format_windows(table(rows, "conv_id long, turn int, role string, text string"), budget=200, history=40)
    assert windows.count() > 30
    for r in chat.read_back(windows).collect():
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: (x[1] is None, x[1] or 0))
        turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(turns.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_tables(table):
    none = table([], SCHEMA)
    assert substrings.remove_repeats(none).count() == near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack(none).count() == mixing.mix_sources(none).count() == licenses.find_licenses(none).count() == 0
    assert secrets.find_secrets(none, secrets.fit_formats(none)).count() == 0
    assert chat.read_back(chat.format_windows(table([], "conv_id long, turn int, role string, text string"))).count() == 0
