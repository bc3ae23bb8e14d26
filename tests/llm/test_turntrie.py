"""The conversation trie against one built turn by turn."""

import hashlib
import random

import pytest

from ledgerline.llm.turntrie import component_totals, conversation_trie
from ledgerline.session import WorkTables


def plain_trie(rows, ids=()):
    convs = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs_here in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        childless = [n for n in subtree if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs_here) if len(convs[c]) == len(node))
        out.add((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here),
                 sum(1 for m in members if m and m[:-1] == node), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations():
    """Invented chat turns: shared openings, copies, a long conversation, nulls."""
    rng = random.Random(3)
    rows = []
    for conv in rng.sample(range(1000), 60):
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv, turn or None, rng.choice(["user", "assistant", None]), rng.choice(["é", "hello", None])))
    rows += [(2000 + c, t, "user", "hello" if t < 9 else "bye") for c in range(5) for t in range(12)]
    rows += [(3000, t, "user", "hello") for t in range(40)]
    return rows


@pytest.mark.parametrize("task_nodes", [3, 20, 10_000])
def test_trie_equals_the_plain_one(spark, task_nodes):
    rows = made_up_conversations()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {5000, 1}], "conv_id long")
    got = conversation_trie(frame, WorkTables(spark, "test"), ids, task_nodes).collect()
    want = plain_trie(rows, (5000, 1))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string, owner string, depth string"
    rows = [(None, 1, "user", "x", "", ""), (7, 1, None, None, "", ""), (7, 1, None, None, "", "")]
    frame = spark.createDataFrame(rows, schema)
    got = {tuple(r) for r in conversation_trie(frame, WorkTables(spark, "test")).collect()}
    assert got == plain_trie([r[:4] for r in rows[1:]])
    assert conversation_trie(frame.limit(0), WorkTables(spark, "test")).count() == 0


def test_component_totals_of_random_trees():
    rng = random.Random(1)
    for n in [1, 2, 3, 10, 200]:
        parents = [0] + [rng.randrange(max(0, i - 5), i) for i in range(1, n)]
        own = [(rng.randrange(9), 1) for _ in range(n)]
        want = [list(v) for v in own]
        for node in range(n - 1, 0, -1):
            want[parents[node]] = [x + y for x, y in zip(want[parents[node]], want[node])]
        assert component_totals(parents, own) == want
