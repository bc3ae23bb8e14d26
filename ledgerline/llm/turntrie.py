"""The prefix trie of conversations: which openings are shared, and what sharing them saves.

Each distinct sequence of first turns is a node.  A node is named by its depth and
the smallest conversation that starts with it, its owner.  Prefixes are compared by
128-bit sums of hashes of turns and their places, so that running totals over the
sorted turns yield them, however long a conversation is.

Totals over subtrees come from a centroid decomposition of the forest of parent
edges.  A component that is too large for one task is split at its centroid: what
hangs below is added up once and added to each node on the path from there to the
component's top, then each part goes on alone.  Components that fit in a task are
finished there by the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.ordering import running_totals
from ledgerline.session import WorkTables, broadcast_saved

# Nodes of the largest component that one task finishes.
TASK_NODES = 10_000
# Conversation ids that are joined into one text before they are hashed.
IDS_AT_ONCE = 1000

NODE = ["conv_id", "depth"]
TOP = ["top_conv", "top_depth"]


def turn_places(turns: DataFrame, work: WorkTables) -> DataFrame:
    """(conv_id, depth, length, bytes, a, b): each turn's place in its conversation from 1, the
    conversation's length, and two numbers that stand for all turns up to this one."""
    hashed = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(1), F.col("text"), F.col("role")).alias("y"),
        F.octet_length("text").cast("long").alias("bytes"), F.lit(1).alias("one"))
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("x"), F.col("y")]
    ranked = work.save(running_totals(hashed, order, {"rank": "one"}, work), "ranked")
    lengths = work.save(ranked.groupBy("conv_id").agg(F.min("rank").alias("first"), F.count("*").alias("length")), "lengths")
    placed = ranked.join(lengths, "conv_id").withColumn("depth", F.col("rank") - F.col("first") + 1).select(
        "conv_id", "depth", "length", "bytes", *[F.xxhash64(*columns).cast("decimal(20,0)").alias(name) for name, columns in
                                                 (("a", ("depth", "x", "y")), ("b", ("y", "depth", "x")))])
    summed = work.save(running_totals(placed, [F.col("conv_id"), F.col("depth")], {"a_before": "a", "b_before": "b"}, work), "summed")
    starts = summed.filter("depth = 1").select("conv_id", F.col("a_before").alias("a_start"), F.col("b_before").alias("b_start"))
    return summed.join(work.save(starts, "starts"), "conv_id").select(
        "conv_id", "depth", "length", "bytes", *[(F.col(f"{k}_before") + F.col(k) - F.col(f"{k}_start")).alias(k) for k in "ab"])


def trie_nodes(turns: DataFrame, ids: DataFrame, work: WorkTables) -> tuple[DataFrame, DataFrame]:
    """The nodes (conv_id, depth, n_convs, bytes) and the trail of every conversation through
    them (conv_id, depth, length, owner), the root at depth 0 included."""
    paths = work.save(turn_places(turns, work), "paths")
    nodes = work.save(paths.groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes")), "nodes")
    trail = paths.join(nodes.select("a", "b", "depth", "owner"), ["a", "b", "depth"]).select("conv_id", "depth", "length", "owner")
    lengths = paths.filter("depth = 1").select("conv_id", "length")
    root = ids.agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    at_root = ids.join(lengths, "conv_id", "left").crossJoin(F.broadcast(root.select("owner"))).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.coalesce("length", F.lit(0)).alias("length"), "owner")
    nodes = nodes.select(F.col("owner").alias("conv_id"), "depth", "n_convs", "bytes").union(
        root.select("owner", F.lit(0), "n_convs", F.lit(0)))
    return nodes, work.save(trail.union(at_root), "trail")


def split_components(forest: DataFrame, trail: DataFrame, values: list[str], work: WorkTables, task_nodes: int) -> DataFrame:
    """``forest`` dealt into components of at most ``task_nodes`` nodes.

    Adds the top of each node's component and, for each of ``values``, what was
    cut off below the node (``<value>_below``).  ``size`` is the number of nodes
    in a node's subtree.
    """
    below = [f"{value}_below" for value in values]
    root = trail.filter("depth = 0").agg(F.min("owner").alias("top_conv"))
    rest = forest.crossJoin(F.broadcast(root)).withColumn("top_depth", F.lit(0).cast("long")).withColumns(
        {name: F.lit(0).cast("long") for name in below})
    rest, settled = work.save(rest, "forest"), None
    while True:
        counts = rest.groupBy(*TOP).agg(F.count("*").alias("nodes")).filter(F.col("nodes") > task_nodes)
        large = work.save(counts, "large")
        done = rest.join(broadcast_saved(large.select(*TOP)), TOP, "left_anti").select(*rest.columns)
        settled = done if settled is None else settled.union(done)
        if large.isEmpty():
            return settled
        split = rest.join(broadcast_saved(large), TOP)
        # The centroid: the deepest node with at least half of the component in its subtree.
        halves = split.filter("2 * size >= nodes").groupBy(*TOP).agg(F.max(F.struct("depth", "conv_id", "size")).alias("cut"))
        cuts = work.save(halves.select(*TOP, F.col("cut.conv_id").alias("cut_conv"), F.col("cut.depth").alias("cut_depth"),
                                       F.col("cut.size").alias("cut_size")), "cuts")
        at_cut = broadcast_saved(cuts)
        # Conversations through a centroid, with the owner of the node that follows it.
        through = trail.join(at_cut, (trail.owner == cuts.cut_conv) & (trail.depth == cuts.cut_depth)).select(
            "conv_id", "cut_conv", "cut_depth", (F.col("cut_depth") + 1).alias("depth"))
        through = through.join(trail.select("conv_id", "depth", F.col("owner").alias("child")), ["conv_id", "depth"], "left").drop("depth")
        above = trail.join(at_cut, (trail.conv_id == cuts.cut_conv) & (trail.depth < cuts.cut_depth) & (trail.depth >= cuts.top_depth))
        above = above.select(F.col("owner").alias("conv_id"), "depth", F.lit(True).alias("above"), *TOP)
        parts = rest.join(at_cut, TOP).join(through.withColumn("through", F.lit(True)), ["conv_id", "cut_conv", "cut_depth"], "left")
        inside = F.coalesce(F.col("through") & (F.col("depth") >= F.col("cut_depth")), F.lit(False))
        parts = work.save(parts.withColumn("inside", inside).join(above, [*NODE, *TOP], "left"), "parts")
        is_cut = F.col("inside") & (F.col("depth") == F.col("cut_depth"))
        totals = work.save(parts.filter("inside").groupBy(*TOP).agg(*[F.sum(value).alias(f"{value}_cut") for value in values]), "totals")
        added = {f"{value}_below": F.col(f"{value}_below") + F.when(F.col("above"), F.col(f"{value}_cut")).when(
            is_cut, F.col(f"{value}_cut") - F.col(value)).otherwise(F.lit(0)) for value in values}
        size = F.when(F.col("above"), F.col("size") - F.col("cut_size")).when(is_cut, F.lit(1)).otherwise(F.col("size"))
        lower = F.col("inside") & ~is_cut
        tops = {"top_conv": F.when(is_cut, F.col("cut_conv")).when(lower, F.col("child")).otherwise(F.col("top_conv")),
                "top_depth": F.when(is_cut, F.col("cut_depth")).when(lower, F.col("cut_depth") + 1).otherwise(F.col("top_depth"))}
        rest = work.save(parts.join(broadcast_saved(totals), TOP).withColumns(added | {"size": size} | tops).select(*rest.columns), "forest")


def component_totals(parents: list[int], own: list[tuple]) -> list[list]:
    """Subtree totals of one component by centroid decomposition.

    ``parents`` holds places in the list, each before its children; the top's is ignored.
    """
    totals = [list(values) for values in own]
    components = [list(range(len(parents)))]
    while components:
        nodes = components.pop()
        sizes = dict.fromkeys(nodes, 1)
        for node in reversed(nodes[1:]):
            sizes[parents[node]] += sizes[node]
        centroid = next(node for node in reversed(nodes) if 2 * sizes[node] >= len(nodes))
        parts: dict[int, list[int]] = {}
        part_of: dict[int, int] = {}
        for node in nodes:
            if parents[node] == centroid and node != nodes[0]:
                part_of[node] = node
                parts[node] = [node]
            elif parents[node] in part_of and node != nodes[0]:
                part_of[node] = part_of[parents[node]]
                parts[part_of[node]].append(node)
        cut = [sum(column) for column in zip(*[own[node] for node in part_of])] or [0] * len(own[0])
        totals[centroid] = [old + new for old, new in zip(totals[centroid], cut)]
        cut = [lower + value for lower, value in zip(cut, own[centroid])]
        node = centroid
        while node != nodes[0]:
            node = parents[node]
            totals[node] = [old + new for old, new in zip(totals[node], cut)]
        upper = [node for node in nodes if node != centroid and node not in part_of]
        components += [part for part in [upper, *parts.values()] if len(part) > 1]
    return totals


def subtree_totals(forest: DataFrame, trail: DataFrame, values: list[str], work: WorkTables,
                   task_nodes: int = TASK_NODES) -> DataFrame:
    """(conv_id, depth, <values>): the sum of each value over the subtree of every node.

    ``forest`` has conv_id, depth, parent_conv_id, size and the values.
    """
    settled = split_components(forest, trail, values, work, task_nodes)
    columns = [*TOP, "depth", "conv_id", "parent_conv_id", *values, *[f"{value}_below" for value in values]]
    dealt = settled.select(*columns).repartition(*TOP).sortWithinPartitions(*TOP, "depth", "conv_id")

    def finished(rows: list[tuple]) -> Iterator[tuple]:
        places = {(row[3], row[2]): place for place, row in enumerate(rows)}
        parents = [places.get((row[4], row[2] - 1), 0) for row in rows]
        totals = component_totals(parents, [row[5:5 + len(values)] for row in rows])
        for row, total in zip(rows, totals):
            yield row[3], row[2], *[value + cut for value, cut in zip(total, row[5 + len(values):])]

    def roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            done: list[tuple] = []
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                if rows and rows[-1][:2] != row[:2]:
                    done += finished(rows)
                    rows = []
                rows.append(row)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*done)], [*NODE, *values])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*finished(rows))], [*NODE, *values])

    return dealt.mapInArrow(roll_up, ", ".join(f"{name} long" for name in [*NODE, *values]))


def end_hashes(trail: DataFrame, work: WorkTables) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the ids of all conversations that end at a node, ascending
    and joined by commas.  Ids are joined in short lists, which a task then hashes one after the other."""
    ends = trail.filter("depth = length").select(F.col("owner").alias("node"), "depth", "conv_id", F.lit(1).alias("one"))
    ranked = running_totals(ends, [F.col("node"), F.col("depth"), F.col("conv_id")], {"rank": "one"}, work)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    lists = ranked.groupBy("node", "depth", F.expr(f"rank div {IDS_AT_ONCE}").alias("part")).agg(ids.alias("ids"))
    dealt = lists.repartition("node", "depth").sortWithinPartitions("node", "depth", "part")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, depth, _, text in zip(*[column.to_pylist() for column in batch.columns]):
                if (node, depth) == current:
                    state.update(b"," + text.encode())
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (node, depth), hashlib.sha256(text.encode())
            yield _hashes(done)
        if current:
            yield _hashes([(*current, state.hexdigest())])

    return dealt.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)


def conversation_trie(conversations: DataFrame, work: WorkTables, ids: DataFrame | None = None,
                      task_nodes: int = TASK_NODES) -> DataFrame:
    """One row for each node of the trie of ``conversations`` (conv_id, turn, role, text).

    conv_id and depth name the node, parent_conv_id its parent (null at the root).
    n_convs counts the conversations that start with it, n_children its children and
    n_leaves the childless nodes of its subtree, itself included.  saved_tokens adds
    up over the subtree what storing each last text once saves, in UTF-8 bytes.
    ends_sha256 hashes the ids of the conversations that end here.

    Turns stand in order of ``turn``, null first; turns with an equal number stand in
    an order that depends on their content only, and repeated rows count as turns.
    Null roles and texts are empty.  Turns without a conv_id belong to no
    conversation and are left out.  ``ids`` (conv_id) names further conversations,
    which may have no turns; they end at the root.  An empty table has no nodes.
    """
    turns = conversations.select(
        conversations["conv_id"].cast("long").alias("conv_id"), conversations["turn"].alias("turn"),
        *[F.coalesce(conversations[c], F.lit("")).alias(c) for c in ("role", "text")])
    turns = work.save(turns, "turns") if ids is None else turns
    ids = (turns if ids is None else ids).select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
    nodes, trail = trie_nodes(turns, work.save(ids, "ids"), work)

    # A conversation owns every node from some depth to its end, so it adds that many nodes to each subtree it is in.
    owned = work.save(trail.filter("owner = conv_id").groupBy("conv_id").agg(F.min("depth").alias("from")), "owned")
    below = F.col("length") - F.greatest("depth", "from") + 1
    sizes = trail.join(owned, "conv_id").groupBy(F.col("owner").alias("conv_id"), "depth").agg(F.sum(below).alias("size"))
    parents = trail.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent_conv_id"))
    forest = work.save(nodes.join(sizes, NODE).join(parents, NODE, "left"), "linked")
    children = forest.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    forest = work.save(forest.join(children, NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "size",
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "linked")
    totals = subtree_totals(forest.drop("n_convs", "n_children"), trail, ["n_leaves", "saved_tokens"], work, task_nodes)
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (forest.drop("size", "n_leaves", "saved_tokens").join(totals, NODE).join(end_hashes(trail, work), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))


def shared_openings(spark: SparkSession, conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The trie of ``conversations`` as a table of its own."""
    work = WorkTables(spark, "turn-trie")
    return work.finish(conversation_trie(conversations, work, ids))
