"""Near-duplicate embeddings by an inverted multi-index.

Each half of the unit vectors has a codebook of its own; a pair of codes is a
cell of the product grid.  From every vector a multi-sequence traversal visits
the cells in the order of their distance, as far as the target recall needs.
A vector is sent only to the cells it visits and compared there with the vectors at
home, block by block, with exact cosines in double precision.  A pair that meets in
both its cells counts in one of them.  A comparison reports for each vector the number of
its links and one representative of those it is connected with, never the pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.texts import map_batches, read_corpus
from ledgerline.session import WorkTables

LEAST_COSINE = 0.93
TARGET_RECALL = 0.99
# Most vectors the codebooks and the traversal's reach are fitted on, chosen by the hash of their id.
SAMPLE_VECTORS = 20_000
CELL_VECTORS = 500
BLOCK_VECTORS = 512
# Block pairs that a Python worker holds at once.
BATCH_PAIRS = 32


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves and how much farther than its own cell a vector looks."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves of each vector to all codes."""
        half = self.first.shape[1]
        return _squared(units[:, :half], self.first), _squared(units[:, half:], self.second)

    def cells(self, units: np.ndarray) -> np.ndarray:
        a, b = self.distances(units)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def visited(self, units: np.ndarray) -> list[list[int]]:
        """Cells each vector looks into, its own first."""
        return [[cell for cell, _ in nearest_cells(a, b, self.reach)] for a, b in zip(*self.distances(units))]


def _squared(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (codes * codes).sum(1) - 2 * x @ codes.T, 0)


def nearest_cells(a: np.ndarray, b: np.ndarray, reach: float) -> Iterator[tuple[int, float]]:
    """Cells by rising ``a[i] + b[j]``, up to ``reach`` above the smallest.

    Both distance lists are walked in sorted order; a heap holds the frontier, so
    only the cells next to visited ones are ever looked at.
    """
    rows, columns = a.argsort(kind="stable"), b.argsort(kind="stable")
    best = a[rows[0]] + b[columns[0]]
    frontier, seen = [(best, 0, 0)], {(0, 0)}
    while frontier:
        distance, i, j = heapq.heappop(frontier)
        if distance > best + reach:
            return
        yield int(rows[i]) * len(b) + int(columns[j]), distance
        for step in ((i + 1, j), (i, j + 1)):
            if step[0] < len(a) and step[1] < len(b) and step not in seen:
                seen.add(step)
                heapq.heappush(frontier, (a[rows[step[0]]] + b[columns[step[1]]], *step))


def _codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means codes of ``x``."""
    distinct = np.unique(x, axis=0)
    codes = distinct[np.random.default_rng(0).permutation(len(distinct))[:size]]
    for _ in range(rounds):
        own = _squared(x, codes).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, own, x)
        counts = np.bincount(own, minlength=len(codes))
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


def fit_index(units: np.ndarray, largest_group: int, least_cosine: float = LEAST_COSINE,
              recall: float = TARGET_RECALL) -> MultiIndex:
    """Fit codebooks on sampled unit vectors, for groups of up to ``largest_group`` vectors.

    The reach is measured on the hardest partners: each sampled vector turned in a
    random direction until the cosine is just ``least_cosine``.
    """
    half = units.shape[1] // 2
    size = max(1, round((largest_group / CELL_VECTORS) ** 0.5))
    index = MultiIndex(_codebook(units[:, :half], size), _codebook(units[:, half:], size), 0.0)
    noise = np.random.default_rng(1).normal(size=units.shape)
    noise -= (noise * units).sum(1)[:, None] * units
    norms = np.linalg.norm(noise, axis=1)[:, None]
    partners = least_cosine * units + (1 - least_cosine ** 2) ** 0.5 * noise / np.where(norms > 0, norms, 1)

    def needed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        a, b = index.distances(x)
        cell, rows = index.cells(y), np.arange(len(x))
        return a[rows, cell // len(index.second)] + b[rows, cell % len(index.second)] - a.min(1) - b.min(1)

    reach = np.quantile(np.minimum(needed(units, partners), needed(partners, units)), recall)
    return MultiIndex(index.first, index.second, float(reach) + 1e-9)


def _unit_rows(batch: pa.RecordBatch) -> dict:
    """Unit vectors as bytes of doubles; null for vectors that link with nothing."""
    units = []
    for vector in batch.column(2).to_pylist():
        x = np.array([np.nan if v is None else v for v in vector], float) if vector else np.zeros(1)
        largest = np.abs(x).max()
        x = x / largest if np.isfinite(largest) and largest > 0 else np.zeros(1)
        norm = np.linalg.norm(x)
        units.append((x / norm).tobytes() if norm > 0 else None)
    return {"vec_id": batch.column(0), "label": batch.column(1), "unit": units}


def _matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), float).reshape(len(units), -1)


def _linked(ids: np.ndarray, weights: np.ndarray, x: np.ndarray, other_ids: np.ndarray, other_weights: np.ndarray,
            y: np.ndarray, same: bool, elsewhere: np.ndarray, least_cosine: float) -> Iterator[tuple[int, int, int]]:
    """(vector, its links, representative of its connected part) within one pair of blocks,
    without the pairs that count ``elsewhere``."""
    near = (x @ y.T >= least_cosine) & ~elsewhere
    if same:
        np.fill_diagonal(near, False)
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near = near[np.ix_(rows, columns)]
    low, other_low = ids[rows], other_ids[columns]
    while len(rows):
        top = np.iinfo(np.int64).max
        following = np.minimum(low, np.where(near, other_low, top).min(1))
        other_following = np.minimum(other_low, np.where(near, following[:, None], top).min(0))
        if same:
            following = other_following = np.minimum(following, other_following)
        if (following == low).all() and (other_following == other_low).all():
            break
        low, other_low = following, other_following
    yield from zip(ids[rows].tolist(), (near @ other_weights[columns]).tolist(), low.tolist())
    if not same:
        yield from zip(other_ids[columns].tolist(), (weights[rows] @ near).tolist(), other_low.tolist())


def linked_vectors(vectors: DataFrame, work: WorkTables, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row.

    Vectors are compared only when their labels are equal and not null and their
    lengths are equal.  Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing.  Equal vectors are compared once and
    counted each, repeated rows included.
    """
    chosen = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].cast("string").alias("label"),
                            vectors[vector_col].cast("array<double>").alias("embedding"))
    units = work.save(map_batches(chosen, _unit_rows, "vec_id long, label string, unit binary"), "units")
    usable = units.filter("unit is not null and label is not null and vec_id is not null")
    distinct = usable.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    distinct = work.save(distinct.withColumn("width", F.octet_length("unit")), "distinct")

    nothing = work.spark.createDataFrame([], "vec_id long, links long, root long")
    found = nothing
    sizes = distinct.groupBy("width", "label").count().groupBy("width").agg(F.max("count").alias("largest")).collect()
    for width, largest in sizes:
        found = found.union(_links_of_width(distinct.filter(F.col("width") == width), largest, work, least_cosine))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), work)
    known = (distinct.join(counted, distinct.id == counted.vec_id, "left").drop("vec_id")
             .join(groups, F.col("id") == F.col("node"), "left")
             .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return units.join(known, ["label", "unit"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _links_of_width(vectors: DataFrame, largest: int, work: WorkTables, least_cosine: float) -> DataFrame:
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("unit").collect()
    index = fit_index(_matrix([r.unit for r in sample]), largest, least_cosine)

    def place(batch: pa.RecordBatch) -> dict:
        units = _matrix(batch.column(3).to_pylist())
        return {"label": batch.column(0), "id": batch.column(1), "weight": batch.column(2), "unit": batch.column(3),
                "cell": index.cells(units), "visited": index.visited(units)}

    placed = map_batches(vectors.select("label", "id", "weight", "unit"), place,
                         "label string, id long, weight long, unit binary, cell int, visited array<int>")
    placed = work.save(placed, "placed")
    # A cell's vectors and its guests, however many, are dealt into blocks of about the same size.
    nowhere = F.array().cast("array<int>")
    guests = placed.select("label", F.explode("visited").alias("at"), "id", "weight", "unit", "cell").filter("at <> cell")
    homes = work.save(_blocks(placed.withColumn("at", F.col("cell")), F.col("visited")), "homes")
    met = _blocks(guests, nowhere).withColumn("own", F.lit(False)).union(homes.withColumn("own", F.lit(True)))
    met = met.select("label", "at", F.col("part").alias("met_part"), F.col("members").alias("met"), "own")
    compared = homes.join(met, ["label", "at"]).filter("not own or part <= met_part").select(
        "members", "met", "at", F.expr("own and part = met_part").alias("same"))

    def compare(batch: pa.RecordBatch) -> dict:
        rows = []
        for i, (cell, same) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
            home, guest = batch.column(0)[i].values, batch.column(1)[i].values
            sides = []
            for members in (home, guest):
                sides += [np.asarray(members.field("id")), np.asarray(members.field("weight")), _matrix(members.field("unit").to_pylist())]
            came_from = np.asarray(guest.field("cell"))
            rows += _linked(*sides, same, _met_before(cell, home.field("visited").to_pylist(), came_from), least_cosine)
        ids, links, roots = zip(*rows) if rows else ((), (), ())
        return {"vec_id": ids, "links": links, "root": roots}

    return work.save(map_batches(compared, compare, "vec_id long, links long, root long"), "links", BATCH_PAIRS)


def _met_before(cell: int, visited: list[list[int]], came_from: np.ndarray) -> np.ndarray:
    """Which pairs of a vector at home in ``cell`` and a guest also meet in the guest's cell, a lower one."""
    lower, place = np.unique(came_from, return_inverse=True)
    goes = np.zeros((len(visited), len(lower)), bool)
    for i, cells in enumerate(visited):
        goes[i] = np.isin(lower, cells)
    return (goes & (lower < cell))[:, place]


def _blocks(vectors: DataFrame, visited: Column) -> DataFrame:
    """Vectors gathered by label and the cell they are ``at``, in parts of about BLOCK_VECTORS."""
    parts = vectors.groupBy("label", "at").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    member = F.struct("id", "weight", "unit", "cell", visited.alias("visited"))
    return (vectors.join(parts, ["label", "at"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
            .groupBy("label", "at", "part").agg(F.collect_list(member).alias("members")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate embeddings: vec_id, n_links, component_id, kept."""
    work = WorkTables(spark, "vectors")
    linked = linked_vectors(read_corpus(spark, tables_dir, "embeddings"), work)
    return work.finish(linked.withColumn("kept", F.col("vec_id") == F.col("component_id")))
