"""Every pipeline stage on odd rows made up for the test: nulls, repeated rows and ids, clashing columns."""

from collections import Counter

import pytest

from orderlake.llm.exact_dedup import drop_copies
from orderlake.llm.language_id import keep_identified
from orderlake.llm.mixture import mix
from orderlake.llm.simhash import drop_near_copies

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, lang_pred string, _copy int, "
          "shard int, fingerprint string, text_sha256 string, row int")
STAGES = [keep_identified, drop_copies, drop_near_copies, mix]


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, 0, "p", 7, 8, "f", "h", 9) for i, t, lang, s in rows], SCHEMA)


def ids(df):
    return Counter(r.doc_id for r in df.collect())


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, stage):
    found = stage(spark, table(spark, []), "")
    assert found.columns == table(spark, []).columns and found.count() == 0


def test_language_stage(spark):
    english = [(i, f"the house and the garden were quiet that morning {i}", "en", "a") for i in range(40)]
    german = [(i, f"das Haus und der Garten waren an diesem Morgen ruhig {i}", "de", "a") for i in range(40, 80)]
    odd = [(None, "the garden and the house", None, None), (90, None, "en", "a"), (91, "123 !", "en", "a"),
           (92, "der Garten und das Haus", None, "b"), (92, "der Garten und das Haus", None, "b")]
    found = keep_identified(spark, table(spark, english + german + odd), "").collect()
    assert Counter(r.doc_id for r in found) == Counter([*range(80), None, 92, 92])
    assert {r.lang for r in found if r.doc_id == 92} == {"de"} and {r.lang for r in found if r.doc_id is None} == {"en"}
    assert {(r.lang_pred, r.row) for r in found} == {("p", 9)}


def test_exact_stage(spark):
    rows = [(1, "a", None, "s"), (2, "a", None, "s"), (2, "a", None, "s"), (2, "b", None, "s"), (None, "a", None, "s"),
            (None, "c", None, "s"), (None, "c", None, "s"), (5, None, None, "s"), (6, "", None, "s")]
    found = drop_copies(spark, table(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter([(2, "a"), (2, "b"), (None, "c"), (6, "")])


def test_near_stage(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(1, long, None, "s"), (2, long + " end", None, "s"), (3, "something else altogether here", None, "s"),
            (3, "something else altogether here", None, "s"), (None, None, None, "s"), (4, " ", None, "s")]
    assert ids(drop_near_copies(spark, table(spark, rows), "")) == Counter([1, 3, 3, None])


def test_mixing_stage(spark):
    rows = [(i, "one two three", None, "ab"[i % 2]) for i in range(400)] + [(None, "x y", None, None), (7, "one two three", None, "b")]
    found = ids(mix(spark, table(spark, rows), ""))
    assert set(found) <= {None, *range(400)} and all(n <= 2 for i, n in found.items() if i != 7)
    assert found[7] in (0, 2, 4) and abs(sum(found.values()) - 1.5 * len(rows)) < 10
