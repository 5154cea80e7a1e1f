"""Operators on document texts against brute-force versions, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import (exact_dedup, language_id, mixture, personal_data, pitman_yor,
                           sentencepiece_bpe, shards, simhash, toxicity)
from orderlake.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, keep_id string"
# Nulls, empty and blank texts, repeated texts, one very long text, and column names that the
# operators use themselves.
TEXTS = [None, None, "", "", " \n", "one", "one", "One two", "a b c d e f", "a b c d e f", "a b c d e f ",
         "é ß 日本 🙂", "word " * 30_000, "x" * 5_000, "call me +1 (972) 555-8257 or a.b@example.com"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    more = [" ".join(rng.choice("la le the of und der que pan tree".split()) for _ in range(rng.randint(1, 40)))
            for _ in range(60)]
    return dict(enumerate(TEXTS + more))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 4 else None, 1, 9, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


OPERATORS = {
    "exact_dedup": exact_dedup.duplicate_groups, "shards": shards.shard_documents, "simhash": simhash.near_duplicates,
    "language": language_id.identify_languages, "mixture": mixture.plan_mixture,
    "sentencepiece": sentencepiece_bpe.encode_documents, "personal_data": personal_data.find_personal_data,
    "pitman_yor": lambda docs: pitman_yor.score_texts(docs, F.lit(True)),
    "toxicity": lambda docs: toxicity.toxic_documents(docs, docs.select(
        "doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 2).alias("toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(docs, name):
    assert OPERATORS[name](docs.where("false")).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(docs, texts, name):
    assert sorted(r["doc_id"] for r in OPERATORS[name](docs).select("doc_id").collect()) == sorted(texts)


def _groups(texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    return groups


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_duplicates(docs, texts, colliding):
    digest = F.length("text") if colliding else None
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in
             exact_dedup.duplicate_groups(docs, digest=digest).collect()}
    assert found == {i: (max(ids), len(ids), i == max(ids)) for ids in _groups(texts).values() for i in ids}


def test_fuse_filter_has_no_false_negatives():
    from orderlake.llm.fuse_filter import build_filter, filter_contains
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 50, 20_000):
        keys = rng.integers(-2**63, 2**63 - 1, n)
        data = build_filter(np.r_[keys, keys])
        assert filter_contains(data, keys).all()
        assert filter_contains(data, rng.integers(-2**63, 2**63 - 1, 10_000)).mean() < 0.02


def test_shards_balance_and_keep_groups(docs, texts):
    rows = shards.shard_documents(docs.where("doc_id != 12"), 4).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert all(len({shard[i] for i in ids if i in shard}) <= 1 for ids in _groups(texts).values())
    assert max(size.values()) <= max(5_001, 1.05 * sum(size.values()) / 4)


def test_simhash_fingerprints(docs, texts):
    def slow(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r["doc_id"]: r["fingerprint"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: f"{slow(t):016x}" for i, t in texts.items()}


def test_simhash_links_connect_all_within_three_bits(spark):
    rng = random.Random(2)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = {rng.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:60]:
        for _ in range(4):  # chains of links of one to four bits, so that some break
            start = flip(start, rng.randint(1, 4))
            prints.add(start)
    prints |= {0b111 << k for k in (0, 20, 40, 61)} | {0}
    values = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    label = np.arange(len(values))
    while True:
        new = np.where(near, label[None], len(values)).min(axis=1)
        if (new == label).all():
            break
        label = new
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    edges = [(place[r["a"]], place[r["b"]]) for r in simhash.near_links(table).collect()]
    assert all(label[a] == label[b] for a, b in edges)
    joined = simhash.components(spark.createDataFrame(edges, "a long, b long"))
    found = {r["node"]: r["component"] for r in joined.collect()}
    assert [found.get(i, i) for i in range(len(values))] == label.tolist()


def test_languages_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language_id.identify_languages(docs, F.col("doc_id") % 2 == 0).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("doc_id % 2 = 1").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) > 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(docs, texts):
    rows = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs).collect()}
    assert {i for i, lang in rows.items() if lang == "und"} == {i for i, t in texts.items() if not any(
        map(str.isalpha, t or ""))}


def test_toxicity_on_held_out_documents(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    labels = read("labels")
    found = toxicity.toxic_documents(read("documents"), labels.where("doc_id % 3 > 0"))
    count = Counter((r["truth"], r["toxic"]) for r in found.join(
        labels.where("doc_id % 3 = 0").select("doc_id", F.col("toxic").alias("truth")), "doc_id").collect())
    assert count[1, True] > 0.9 * (count[1, True] + count[1, False])
    assert count[0, True] < 0.02 * (count[0, True] + count[0, False])


def test_mixture_meets_targets(docs, texts):
    rows = mixture.plan_mixture(docs).collect()
    again = mixture.plan_mixture(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    source = {i: f"s{i % 4}" if i % 4 else None for i in texts}
    size = {i: len((t or "").encode().split()) for i, t in texts.items()}
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == size[r["doc_id"]] and r["taken"] == r["size"] * r["copies"] and len(r["shards"]) == r["copies"] <= 2
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(taken[s] <= t + 1e-6 for s, t in target.items())


def test_splitting_tree_keeps_quotas_and_balance(spark):
    quota = [0, 1, 7, 300, 1024]
    table = spark.createDataFrame([(quota,)], "quota array<long>")
    parts = np.array([r["quota"] for r in mixture.split_quotas(table, 3).collect()])
    assert parts.shape == (8, 5) and (parts >= 0).all() and parts.sum(axis=0).tolist() == quota
    assert np.ptp(parts.sum(axis=1)) <= 1


def test_sentencepiece_equals_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, own = SentencePieceProcessor(model_file=path), sentencepiece_bpe.Vocabulary(path)
    rng = random.Random(3)
    odd = ["".join(rng.choice("ab e▁ \nthinser1😀é日\t<s>") for _ in range(rng.randint(0, 50))) for _ in range(3_000)]
    for text, ids in zip(odd, own.encode(odd)):
        assert ids.tolist() == model.encode(text)
        assert own.decode(ids) == model.decode(ids.tolist())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in sentencepiece_bpe.encode_documents(docs, path).collect():
        ids = model.encode(texts[r["doc_id"]] or "")
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids)))


def test_personal_data_spans(spark):
    # Made-up contact and card numbers.
    text = "é mail a.b@example.com, card 4111 1111 1111 1111, host 10.0.0.256 8.8.8.8 tel +1 (972) 555-8257."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "a@b.c_d@e.f 1.2.3.4.5.6.7.8"), (4, "1" * 50_000)],
                                 "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["span"]) for s in r["spans"]] for r in
             personal_data.find_personal_data(docs).collect()}
    assert found == {1: [("email", "a.b@example.com"), ("card", "4111 1111 1111 1111"), ("ip", "8.8.8.8"),
                         ("phone", "+1 (972) 555-8257")], 2: [], 4: [],
                     3: [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]}


def test_weak_labels_add_spans(spark):
    # Made-up numbers: with cues before them they are phone numbers even without a country code.
    rows = [(i, f"please call +1 972 555 {8000 + i} or phone 972-555-{7000 + i * 7}") for i in range(200)]
    rows += [(1000 + i, f"order version 123-456-{1234 + i}") for i in range(100)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    added = Counter(r["doc_id"] < 1000 for r in found for s in r["spans"] if not s["base"])
    assert added[True] > 150 and added[False] == 0


def test_language_model(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = pitman_yor.score_texts(docs, F.col("doc_id") % 5 > 0).collect()
    held = [r for r in rows if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held) > 0.95 * sum(r["base_score"] for r in held)  # both are negative
    text = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b""] for r in docs.collect()}
    seen = Counter(w for i, words in text.items() if i % 5 for w in words)
    total = sum(seen.values())
    for r in rows:
        words = text[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        base = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert r["base_score"] == pytest.approx(base)


def test_language_model_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(i, w) for i, w in enumerate(["a b a", "b a", "b b a", "c"])], "doc_id long, text string")
    after = spark.createDataFrame([(100 + i, w) for i, w in enumerate(["", "a", "b", "c", "d"])], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs.union(after), F.col("doc_id") < 100).collect()}
    assert 0 < 10 ** scores[100] < 1
    assert sum(10 ** scores[i] for i in range(100, 105)) < 1  # longer texts have the rest


def test_language_model_tells_words_with_one_ending_apart(spark):
    # Made-up words: all first words end alike, and each has its own second word.
    texts = [f"{i:03}same next{i:03}" for i in range(300)]
    rows = [(n * 300 + i, t) for n in range(10) for i, t in enumerate(texts)]
    rows += [(3000 + i, t) for i, t in enumerate(texts)]
    rows += [(4000 + i, f"{i:03}same next{(i + 1) % 300:03}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs, F.col("doc_id") < 3000).collect()}
    assert all(scores[3000 + i] > scores[4000 + i] + 1 for i in range(300))


def test_language_model_stores_less_than_four_times_its_input(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "documents.parquet")
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "orderlake"
    before = set(folder.glob("language-model-*"))
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    cleanup = spark.conf.get(setting)
    assert pitman_yor.score_texts(spark.read.parquet(path), F.col("doc_id") % 5 > 0).count() == 1000
    stored = [f for run in set(folder.glob("language-model-*")) - before for f in run.glob("*.parquet")]
    assert 0 < sum(f.stat().st_size for f in stored) < 4 * os.path.getsize(path)
    assert spark.conf.get(setting) == cleanup


def test_language_model_takes_repeated_ids(spark):
    # Both partitions begin with the same id.
    rows = [(1, "a b"), (2, "a"), (1, "a b"), (3, "b b b")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    found = pitman_yor.score_texts(docs, F.lit(True)).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"]) for r in found) == [(1, 3, 3), (1, 3, 3), (2, 2, 2), (3, 4, 4)]


@pytest.mark.parametrize("values", [[], [0], [5, 5, 70_000], [3, 1, 300], [1, 2**64 - 1], [2**64 - 1, 7]])
def test_language_model_packs_whole_numbers(values):
    values = np.array(values, np.uint64)
    assert pitman_yor._unpacked(pitman_yor._packed(values), np.uint64).tolist() == values.tolist()
