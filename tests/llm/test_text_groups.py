"""Near-duplicate groups, repeated passages and fingerprints against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import fingerprint, passages, simhash
from ledgerline.session import WorkTables

# All texts are invented for the tests.
SCHEMA = "doc_id long, text string, source string, n_chars long, simhash string, component string"


def _texts():
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rnd.choices(words, k=rnd.choice([3, 40, 60, 400]))) for _ in range(30)]
    shared = " ".join(rnd.choices(words, k=70))
    texts = base + base[:5] + [f"{t}\n{shared}  {t[:50]}" for t in base[5:12]] + [t.replace("w7 ", "w8 ") for t in base[:9]]
    return texts + ["", None, "one", "  \t\n", "A B  c", "a b c", "x" * 5000, shared, shared[:-3]]


def _frame(spark, texts):
    return spark.createDataFrame([(i * 3, t, None, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def _root(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def test_simhash_groups_equal_all_pairs(spark):
    docs = _frame(spark, _texts())
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs, WorkTables(spark, "test")).collect()}
    prints = {}
    for row in docs.collect():
        words = (row.text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[row.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    parent = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((_root(parent, a), _root(parent, b)))
                parent[high] = low
    assert {i: (r.simhash % 2 ** 64, r.component_id) for i, r in got.items()} == {i: (p, _root(parent, i)) for i, p in prints.items()}


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks()
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_one_of_each_group_stays_and_columns_are_kept(spark):
    docs = _frame(spark, ["same text of the copy"] * 4 + [None, "another text altogether here"])
    kept = simhash.without_near_duplicates(docs, WorkTables(spark, "test"))
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [0, 12, 15]


def test_removed_passages_equal_all_windows(spark):
    docs = _frame(spark, _texts())
    outlines, cut = passages.repeated_passages(docs, WorkTables(spark, "test"))
    got = {r.doc_id: (0, r.words_sha256) for r in outlines.collect()} | {r.doc_id: (r.n_removed, r.kept_sha256) for r in cut.collect()}
    first, rows = {}, sorted((r.doc_id, (r.text or "").split()) for r in docs.collect())
    windows = lambda words: [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
    for i, words in rows:
        for window in windows(words):
            first.setdefault(window, i)
    for i, words in rows:
        lost = {p for at, window in enumerate(windows(words)) if first[window] < i for p in range(at, at + 50)}
        kept = " ".join(w for p, w in enumerate(words) if p not in lost)
        assert got[i] == (len(lost), hashlib.sha256(kept.encode()).hexdigest())
    trimmed = passages.without_repeated_passages(docs, WorkTables(spark, "test"))
    assert trimmed.columns == docs.columns and trimmed.count() == docs.count()


def test_empty_tables(spark):
    docs = _frame(spark, ["x"]).filter("doc_id < 0")
    assert simhash.near_duplicate_groups(docs, WorkTables(spark, "test")).count() == 0
    assert passages.without_repeated_passages(docs, WorkTables(spark, "test")).count() == 0
    assert fingerprint.fingerprints(docs).count() == 0


def test_stages_take_any_columns_and_repeated_ids(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(1, base, "x"), (2, base + " end", "x"), (2, "an entirely different text that stays", "x"), (3, base + " " + base, "x"), (None, base, "x")]
    for name in ("cut_text", "kept_text", "text_key", "key", "id", "whole", "cut_id"):
        docs = spark.createDataFrame(rows, f"doc_id long, text string, {name} string")
        cut = passages.without_repeated_passages(docs, WorkTables(spark, "test"))
        assert cut.columns == docs.columns and {r.text for r in cut.collect() if r.doc_id == 1} == {base}
    kept = simhash.without_near_duplicates(docs, WorkTables(spark, "test"))
    assert kept.columns == docs.columns and (2, "an entirely different text that stays", "x") in [tuple(r) for r in kept.collect()]


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = [(1, "first line here\nsecond one"), (2, "second one\nfirst line here"), (3, "first line here"), (4, "second one"), (5, None), (6, "")]
    found = {r.doc_id: r for r in fingerprint.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint and found[5].fingerprint == found[6].fingerprint
    one = spark.createDataFrame([(found[1].vector, found[3].vector, found[4].vector)], "whole array<long>, a array<long>, b array<long>")
    result = one.select(fingerprint.add_vectors(F.col("a"), F.col("b")), fingerprint.add_vectors(F.col("whole"), F.col("b"), -1),
                        fingerprint.likeness(F.col("whole"), F.col("whole"))).first()
    assert (result[0], result[1], result[2]) == (found[1].vector, found[3].vector, 1.0)


def test_likeness_survives_a_word_put_in_at_the_start(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, " ".join(words)), (2, " ".join(["new", *words])), (3, " ".join(f"v{i}" for i in range(400)))]
    found = {r.doc_id: r.vector for r in fingerprint.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pair = spark.createDataFrame([(found[1], found[2], found[3])], "a array<long>, b array<long>, c array<long>")
    near, far = pair.select(fingerprint.likeness(F.col("a"), F.col("b")), fingerprint.likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.9 and far < 0.4


def test_counters_hold_the_bits_of_every_run(spark):
    texts = ["a b  c d\ne", "", " ".join(f"w{i}" for i in range(200))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in fingerprint.fingerprints(frame).collect():
        lines = [re.findall("[^ ]+", line) for line in texts[row.doc_id].split("\n")]
        runs = [" ".join(line[i:i + 3]).replace("b c", "b  c") for line in lines for i in range(len(line))]
        hashes = [r.h for r in spark.createDataFrame([(r,) for r in runs], "run string").select(F.xxhash64(F.lit(1), "run").alias("h")).collect()]
        assert row.vector[4] == len(runs)
        assert row.vector[5:35] == [sum(sum(h >> i + s & 1 for h in hashes) << s for s in (0, 30)) for i in range(30)]


def test_very_long_texts_that_share_nothing_are_unlike(spark):
    def words(prefix):
        return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2_200_000)), lambda i: F.concat(F.lit(prefix), i.cast("string"))), " ")

    texts = spark.range(1).select(words("a").alias("x"), words("b").alias("y"))
    vectors = texts.select(fingerprint.text_vector(F.col("x")).alias("x"), fingerprint.text_vector(F.col("y")).alias("y"))
    assert vectors.select(fingerprint.likeness(F.col("x"), F.col("y"))).first()[0] < 0.4


def test_run_hashes_do_not_depend_on_the_place():
    words = passages.word_hashes([b"a", b"b", b"c", b"a", b"b", b"c"])
    hashes = passages.run_hashes(words, 3)
    assert hashes[0] == hashes[3] and len(np.unique(hashes)) == 3
