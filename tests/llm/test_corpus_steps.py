"""Packing, mixing, sharding, archive, vectors and classifiers on small made-up rows."""

import base64
import datetime as dt
import hashlib
import math
import os
import random
import re
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import mixing, packing, quality, sharding, toxicity, vectors, warc
from ledgerline.session import WorkTables

# Invented texts with marks, other scripts and the spelling of a special token.
TEXTS = ["It's x. 'tis we'll!", "İİ? ß… ÉCOLE!! 3.14, ½. 中文。", "<|endoftext|>. hi", "", None, "foo...bar (baz),  qux\x1cz", "word " * 3000]


def test_packed_ids_are_the_tokenizers_and_fill_sequences(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 2)), "doc_id long, text string")
    path = packing.default_tokenizer()
    rows = packing.pack_documents(docs, path).collect()
    tokenizer, pieces, places = Tokenizer.from_file(path), {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in enumerate(TEXTS * 2):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert b"".join(ids for _, ids in sorted(pieces[doc_id])) == array("I", ids).tobytes()
    for held in places.values():
        held.sort()
        total = sum(length for _, length in held)
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert total <= 2048 and total & (total - 1) == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, path, capacity=1000)


def test_mix_meets_targets(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randint(0, 30), rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(400)] + [(400, "w", "tiny"), (401, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r.doc_id: r for r in mixing.mix_sources(docs, WorkTables(spark, "test")).collect()}
    sizes, taken, target = {}, {}, {}
    for i, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
        taken[source] = taken.get(source, 0) + mixed[i].taken
        target[source] = mixed[i].target
        assert mixed[i].taken <= 3 * mixed[i].size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, want, open_ = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, set(order)
    while True:
        left = sum(sizes.values()) - sum(want.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    want |= share
    for source in order:
        assert math.isclose(target[source], want[source], abs_tol=1e-6) and abs(taken[source] - want[source]) <= 0.5
    texts = mixing.mixed_documents(docs, WorkTables(spark, "test"))
    assert texts.columns == docs.columns and sum(len(r.text.split()) for r in texts.collect()) == sum(taken.values())


def test_few_rows_move_when_a_shard_leaves(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_slots(names, 10_007), sharding.fill_slots(names[:-1], 10_007)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * len(before)
    rows = spark.createDataFrame([(1,), (1,), (None,)], "doc_id long")
    assert len({(r.doc_id, r.shard) for r in sharding.assign_shards(rows, "doc_id", names, 101).collect()}) == 2
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 100)


def test_archive_gives_back_the_pages(spark):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, "u", "<p>é</p>"), (3, None, None), (4, "v", ""), (5, "w", "x" * 9000)]
    archive = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), WorkTables(spark, "test"))
    assert sorted((r.page_id, r.url, r.html) for r in warc.restore_pages(archive).collect()) == [(i, u, h or "") for i, u, h in pages]
    assert archive.payloads.count() == 3
    records = {r.page_id: bytes(r.record) for r in warc.restore_records(archive).collect()}
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest())
    assert b"WARC-Type: revisit" in records[1] and b"WARC-Type: response" in records[2]
    for record in records.values():
        head, _, block = record.partition(b"\r\n\r\n")
        assert int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0]) == len(block) - 4
    assert b"sha1:" + digest in records[1] and records[2].endswith("<p>é</p>\r\n\r\n".encode())


def test_linked_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    rows = [(i, (base[i % 60] + 0.1 * rng.normal(size=8)).tolist(), i % 2 if i % 7 else None) for i in range(400)]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [1.0, None] * 4, 1), (904, rows[1][1], 1), (905, [], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.linked_vectors(docs, WorkTables(spark, "test")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and (i < 900 or i == 904)}
    labels = {i: label for i, _, label in rows}
    links = {i: [j for j in unit if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93] for i in unit}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].component_id == i for i in got if i not in unit)
    assert all(got[i].n_links <= len(links[i]) for i in unit)
    assert sum(got[i].n_links for i in unit) >= 0.9 * sum(map(len, links.values()))


def test_index_of_many_cells_finds_links_and_groups_with_few_visits(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 60)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(700, 12))
    x = (base[rng.integers(0, 700, 4000)] + 0.15 * rng.normal(size=(4000, 12)))
    units = x / np.linalg.norm(x, axis=1)[:, None]
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.linked_vectors(docs, WorkTables(spark, "test")).collect()}
    near = units @ units.T >= 0.93
    np.fill_diagonal(near, False)
    links = near.sum(1)
    found = np.array([got[i].n_links for i in range(4000)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    group, before = np.arange(4000), None
    while before is None or (group != before).any():
        before, group = group, np.minimum(group, np.where(near, group, 4000).min(1))
    assert np.mean([got[i].component_id == group[i] for i in range(4000)]) >= 0.9
    index = vectors.fit_index(units, 4000)
    cells = len(index.first) * len(index.second)
    assert cells >= 49 and np.mean([len(seen) for seen in index.visited(units)]) < cells / 2


def test_trees_learn_a_rule_and_one_class_scores_its_share():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = quality.fit_trees(x[:1000], y[:1000])
    assert ((trees.scores(x[1000:]) > 0.5) == y[1000:]).mean() > 0.95
    assert quality.fit_trees(x, np.ones(2000)).scores(x[:2]).min() > 0.9


def test_classifiers_on_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    for job, label, least in ((quality.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.85)):
        rows = job(spark, tables).filter("held_out").join(labels, "doc_id").filter(f"{label} is not null").select("predicted", label).collect()
        assert sum(p == y for p, y in rows) / len(rows) > least


def test_toxicity_of_odd_texts(spark):
    # Invented sentences; "zogwump" stands for an insult.
    texts = [f"plain words number {i} about trees and rivers".encode() + b" you zogwump fool" * (i % 2) for i in range(200)]
    model = toxicity.fit_toxicity(texts, [i % 2 for i in range(200)], 0.5)
    rows = [(1, "a zogwump fool you zogwump fool"), (2, "rivers and trees"), (3, None), (4, ""), (5, "trees " * 20000)]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > max(scores[i] for i in (2, 3, 4, 5))


def test_an_insult_counts_alike_at_every_offset():
    # Invented sentences; "zogwump" stands for an insult.
    texts = [f"plain words number {i} about trees and rivers".encode() + b" you zogwump fool" * (i % 2) for i in range(200)]
    model = toxicity.fit_toxicity(texts, [i % 2 for i in range(200)], 0.5)
    filler = "".join(random.Random(4).choices("0123456789", k=300)).encode()
    moved = [filler[:at] + b" zogwump " + filler[at:] for at in range(100, 164)]
    scores = [toxicity._scores([text], model, model.lengths())[0] for text in [*moved, b"zogwump " + filler, filler + b" zogwump"]]
    assert min(scores) > 0.5 and max(scores[:64]) - min(scores[:64]) < 0.01


def test_all_typical_words_are_learnt():
    # Made-up words stand for 60 insults and for 12 forms of one more.
    insults = [f"{a}{b}rgump" for a in "bcdfghjklm" for b in "aeiouy"]
    forms = [f"zogwump{end}" for end in "abcdefghijkl"]
    toxic = [f"plain words about {w} trees".encode() for w in sorted(insults * 20 + forms * 2)]
    texts = toxic + [b"plain words about trees"] * 1200
    model = toxicity.fit_toxicity(texts, [1] * len(toxic) + [0] * 1200, 0.5)
    assert all(f" {w} ".encode() in model.toxic for w in insults + forms)


def test_shards_of_a_column_called_slot(spark):
    rows = spark.createDataFrame([(1,), (None,), (1,)], "slot long")
    found = sharding.assign_shards(rows, "slot", ["a", "b"], 7)
    assert found.columns == ["slot_key", "slot", "shard"] and len({r.shard for r in found.collect() if r.slot_key == 1}) == 1


def test_archive_dates_are_utc(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "x")], "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        header = warc.write_archive(pages, WorkTables(spark, "test")).records.first().header
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    told = dt.datetime.strptime(re.search(r"WARC-Date: (\S+)Z", header)[1], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    assert abs((dt.datetime.now(dt.timezone.utc) - told).total_seconds()) < 600
