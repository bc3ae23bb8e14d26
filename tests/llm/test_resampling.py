"""Importance resampling against a plain version that puts every feature together as text."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ledgerline.llm import resampling
from ledgerline.session import WorkTables

SCHEMA = "doc_id long, text string, weight string, better string"


def plain_features(text, words):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode())
                        for n in range(words[0], words[1] + 1) for i in range(len(found) - n + 1)]


def plain_ranking(docs, target, words, buckets, least, percent):
    def counts(texts):
        return Counter(c % buckets for t in texts for c in plain_features(t, words)[1])

    here, there = counts(t for _, t in docs), counts(target)
    s_all, t_all = sum(here.values()), sum(there.values())
    rows = []
    for doc_id, text in docs:
        n_words, found = plain_features(text, words)
        gains = [math.floor(1000 * math.log((there[c % buckets] + 1) * (s_all + buckets)
                                            / ((here[c % buckets] + 1) * (t_all + buckets)))) for c in found]
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words])
    eligible = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {id(r): k for k, r in enumerate(eligible[:len(eligible) * percent // 100], 1)}
    return sorted((tuple(r[:4]) + (rank.get(id(r)),) for r in rows), key=repr)


# Made-up texts: no words, capitals, accents, signs inside words, a long one.
TEXTS = [None, "", "  \t", "One", "one two ONE", "Éa é-a e'a 7 70", "x" * 5000 + " end", "a b c " * 3000] + [
    f"word{i % 7} and word{i % 5}, then word{i % 3}!" for i in range(40)]


@pytest.mark.parametrize("words", [(1, 1), (1, 3), (2, 2)])
def test_ranking_equals_the_plain_version(spark, monkeypatch, words):
    monkeypatch.setattr(resampling, "BLOCK", 1000)  # several blocks in the long texts
    docs = list(enumerate(TEXTS)) + [(None, "no id but three words"), (4, "one two ONE")]
    target = ["one two then", "word1 and word2", None]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.importance_ranking(frame, goal, WorkTables(spark, "test"), words=words, buckets=97,
                                        least_words=3, percent=40)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_ranking(docs, target, words, 97, 3, 40)


def test_drawn_documents_keep_their_columns(spark):
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)
    work = WorkTables(spark, "test")
    drawn = resampling.resampled_documents(frame, frame.select("text").limit(0), work, least_words=1, percent=50)
    assert drawn.columns == frame.columns and drawn.count() == (len(TEXTS) - 3) // 2
    assert resampling.resampled_documents(frame.limit(0), frame, work).count() == 0
