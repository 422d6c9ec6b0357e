"""Licenses in texts: whole texts, file headers, versions, and a search without the index."""

import random

import numpy as np
import pytest

from blotter.llm.licenses import BAND, HEADERS, NOTICES, TEXTS, Templates, align, codes, find_licenses, known_licenses
from blotter.llm.text import windows


def names(table, *texts):
    found = find_licenses(table(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [sorted(r.license for r in found if r.doc_id == i) for i in range(len(texts))]


def commented(text: str) -> str:
    """The text as a comment of short lines at the top of a source file."""
    said = text.split()
    return "/*\n" + "\n".join(" * " + " ".join(said[i : i + 9]) for i in range(0, len(said), 9)) + "\n */\nint main;"


def test_whole_texts_and_headers(table):
    whole = {f.stem: f.read_text("utf-8") for f in TEXTS.glob("*.txt")}
    texts = [*whole.items(), *HEADERS.items(), *((n, commented(t)) for n, t in (whole | HEADERS).items())]
    assert names(table, *(f"River stone. {t} Lamp." for _, t in texts)) == [[n] for n, _ in texts]


def test_versions_are_told_apart(table):
    found = names(
        table,
        "Licensed under the Apache License, Version 1.1",
        "This work is licensed under the GNU General Public License, version 2",
        HEADERS["GPL-3.0"].replace("version 3", "version 4"),
        HEADERS["GPL-2.0"] + " " + NOTICES["Apache-2.0"],
    )
    assert found == [[], [], [], ["Apache-2.0", "GPL-2.0"]]


def test_changed_words_and_spans(table):
    text = (TEXTS / "MIT.txt").read_text("utf-8").strip().split()
    changed = " ".join("lamp" if i % 11 == 5 else w for i, w in enumerate(text))
    both = table([(1, f"ä {changed}\n\n{changed} ö"), (2, " ".join(text[:60]))], "doc_id long, text string")
    rows = sorted(find_licenses(both).collect(), key=lambda r: (r.doc_id, r.start))
    assert [(r.doc_id, r.license, r.start, r.end) for r in rows[:2]] == [
        (1, "MIT", 2, 2 + len(changed)), (1, "MIT", 4 + len(changed), 4 + 2 * len(changed)),
    ]
    assert all(0.85 < r.coverage < 1 for r in rows[:2])
    assert [r.license for r in rows[2:]] == ["MIT-grant"]


def test_a_long_list_of_notices(table):
    assert len(names(table, " lamp ".join([NOTICES["MIT"]] * 20_000))[0]) == 20_000


@pytest.mark.parametrize("seed", range(3))
def test_index_misses_nothing_that_full_alignment_finds(seed):
    rng = random.Random(seed)
    # A notice of five words keeps no run of three once its middle word is changed.
    short = [(n, t) for n, t in known_licenses() if 5 < len(t.split()) <= 64]
    said = []
    for _, text in rng.sample(short, 6):
        said += [rng.choice("river stone the of lamp".split()) for _ in range(30)]
        said += [w if rng.random() > 0.08 else "lamp" for w in text.split()]
    own, templates = codes(" ".join(said))[0], Templates(short)
    found = {template for template, *_ in templates.occurrences(own, 0.8)}

    def there(template, passage, at):
        n, first, end = align(passage, own, at)
        version = templates.versions[template]
        return n >= 0.8 * len(passage) and (version is None or np.isin(version, windows(own[first:end], 2)).all())

    for template, _, passage in templates.passages:
        assert (template in found) == any(there(template, passage, at) for at in range(-BAND, len(own))), templates.names[template]
