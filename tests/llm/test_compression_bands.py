"""Quality rules and compression bands, on rows made up for the tests."""

import random
import re
import string

import numpy as np
import pytest

from orderlake.llm.compression_bands import quality_rules, repeated_words

RNG = random.Random(3)
SYLLABLES = "ka lo mi ren dor sha ve tin gal pur os ti en ba cho".split()


def prose(words: int) -> str:
    make = lambda: "".join(RNG.choice(SYLLABLES) for _ in range(RNG.randint(1, 4)))
    return " ".join(make() for _ in range(words))


def noise(length: int) -> str:
    return " ".join("".join(RNG.choices(string.ascii_letters + string.digits + "+/", k=60))
                    for _ in range(length // 61))


TEXTS = {
    1: None, 2: "", 3: " \n\t\n", 4: "one", 5: "a b c d e f g h " * 2, 6: "a b c d e f g h i " * 40,
    7: "x\nx \nx\n\n\nx", 8: "é|日本 <b> 50% & more space line", 9: prose(30), 10: prose(300), 11: prose(5_000),
    12: prose(40_000), 13: noise(4_000), 14: noise(100_000), 15: "ab " * 50_000, 16: "x" * 300_000,
    17: prose(4_000) + " " + noise(30_000), 18: "a b c d e f g h a b c d e f g h a b c d e f g h", 19: prose(60) + " " + "na " * 9,
    20: " ".join(w + " " + w for w in prose(8_000).split()),
}
KEPT = {9, 10, 11, 12, 19, 20}


def slow(text):
    """The same counts, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places, hot = {}, set()
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    for found in places.values():
        if len(found) > 1:
            hot.update(i + k for i in found for k in range(8))
    lines = text.split("\n")
    copies = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(hot),
            len(words) < 20 or 100 * len(hot) > 30 * len(words))


@pytest.fixture(scope="module")
def judged(spark):
    docs = spark.createDataFrame([(i, "x", t, 5.0) for i, t in TEXTS.items()],
                                 "doc_id long, kept string, text string, ratio double")
    return quality_rules(docs.union(docs)).collect()  # every row twice


def test_counts_equal_a_plain_version(judged):
    assert len(judged) == 2 * len(TEXTS)
    for r in judged:
        found = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert found == slow(TEXTS[r["doc_id"]]), r["doc_id"]


def test_prose_stays_and_repetitive_or_random_text_goes(judged):
    assert {r["doc_id"] for r in judged if r["kept"]} == KEPT


def test_noisy_half_shows_in_the_chunks(judged):
    mixed = next(r for r in judged if r["doc_id"] == 17)
    assert not mixed["base_failed"] and mixed["outside_share"] > 0.25


def test_repeats_that_overlap_count_once():
    assert repeated_words(np.zeros(9, np.int64)) == 9
    assert repeated_words(np.arange(50)) == 0
    assert repeated_words(np.r_[np.arange(8), 99, np.arange(8)]) == 16


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
