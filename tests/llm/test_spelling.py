"""Spelling variants against a plain comparison of all words, on words made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import spelling

RNG = random.Random(8)
LETTERS = "aeioulnrstßàéÉ÷"


def word(length: int) -> str:
    return "".join(RNG.choice(LETTERS) for _ in range(length))


def edited(w: str) -> str:
    at, kind = RNG.randrange(len(w)), RNG.randrange(3)
    return w[:at] + ("" if kind == 0 else RNG.choice(LETTERS)) + w[at + (kind < 2):]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def family(size: int) -> list[str]:
    found = {word(RNG.randint(6, 9)) for _ in range(size // 4)} | {"x" * 300, "x" * 301, "abcdef" * 20}
    found |= {"".join(RNG.sample("abcdefg", 7)) for _ in range(size // 4)}  # all of the same letters
    while len(found) < size:
        found.add(edited(RNG.choice(sorted(found))))
    return sorted(w for w in found if len(w) > 5)


def test_near_words_equal_all_comparisons():
    words = family(900)
    for length in {len(w) for w in words}:
        queries = np.array([w for w in words if len(w) == length], object)
        for more in (0, 1):
            points = np.array([w for w in words if len(w) == length + more], object)
            q, p = spelling.near_words(queries, points)
            found = list(zip(q.tolist(), p.tolist()))
            assert len(found) == len(set(found))
            assert set(found) == {(i, j) for i, a in enumerate(queries) for j, b in enumerate(points) if one_edit(a, b)}


def plain(texts: dict[int, str | None]) -> dict[str, tuple]:
    counts = Counter()
    for doc_id, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    result = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return result


@pytest.mark.parametrize("cell_words, sample", [(30, 100), (20_000, 200_000)])
def test_groups_equal_a_plain_version(spark, monkeypatch, cell_words, sample):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)  # small cells exercise the upper tree
    monkeypatch.setattr(spelling, "SAMPLE", sample)
    texts = {1: None, 2: "", 3: "12 34", 4: "short a b", 5: "Êtreîntê " * 3}
    words = family(350)
    chain = ["kettles", "kettlez", "kettlzz", "kettzzz"]
    weighted = [w for w in words for _ in range(RNG.choice([1, 1, 5, 6, 30, 40]))]
    weighted += [w for k, w in enumerate(chain) for _ in range(5 * 6 ** (3 - k))]
    RNG.shuffle(weighted)
    for k in range(0, len(weighted), 50):
        texts[100 + k] = "".join(w.title() + RNG.choice(" .,\n-7") for w in weighted[k:k + 50])
    docs = spark.createDataFrame([(i, t, 3, "x") for i, t in texts.items()], "doc_id long, text string, n int, word string")
    rows = spelling.group_spellings(docs.repartition(3)).collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(rows) == len(found)
    assert found == plain(texts)
    assert found["kettzzz"][1] == "kettles"


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert spelling.group_spellings(docs).count() == 0
    assert spelling.group_spellings(docs.where("false")).count() == 0
