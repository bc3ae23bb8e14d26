"""Document quality by histogram gradient-boosted trees over text statistics.

Statistics of every whole text are computed once.  The trees are fitted on a
bounded sample of labelled documents and kept as flat arrays, so a batch of
documents walks all trees together in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import held_out, id_and_text, map_batches, read_corpus, utf8
from ledgerline.session import WorkTables

# Most labelled documents the trees are fitted on, chosen by the hash of their id.
SAMPLE_DOCUMENTS = 20_000
GOOD_FROM = 0.7

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"
SPACES = b" \t\n\r\x0b\x0c"
MARKS = b".,;:!?"


def text_statistics(text: bytes) -> list[float]:
    """Statistics of one whole text; an empty text has zeros throughout."""
    words = text.split()
    if not words:
        return [0.0] * 16
    size, n = len(text), len(words)
    lines = text.split(b"\n")
    distinct = set(words)
    share = lambda letters: 1 - len(text.translate(None, letters)) / size
    symbols = len(text.translate(None, UPPER + LOWER + DIGITS + SPACES + MARKS)) / size
    return [
        np.log1p(n), np.log1p(size), size / n, share(UPPER), share(DIGITS), share(MARKS), symbols,
        len(distinct) / n, len(set(lines)) / len(lines), np.log1p(size / len(lines)), np.log1p(len(lines)),
        max(map(len, distinct)), sum(map(len, distinct)) / len(distinct),
        text.count(b"!") / n, text.count(b"|") / n, text.count(b"http") / n,
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth; row i of each array is tree i.

    Node k has the children 2k + 1 and 2k + 2; a row goes right where its value
    of ``feature`` is above ``threshold``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        depth = int(np.log2(self.leaf.shape[1])) if self.leaf.size else 0
        total = np.full(len(x), self.start)
        if self.leaf.size:
            trees, rows = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
            node = np.zeros((len(x), len(trees)), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
            total += self.leaf[trees, node - (2 ** depth - 1)].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, bins: int = 64,
              rate: float = 0.1, penalty: float = 5.0) -> BoostedTrees:
    """Boost logistic loss on binned features; each level picks its best cuts from histograms.

    With fewer than two classes the trees are empty and every row scores the label's share.
    """
    share = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return BoostedTrees(np.zeros((0, 0), int), np.zeros((0, 0)), np.zeros((0, 0)), start)
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(cuts[j], x[:, j], "left") for j in range(width)], 1)
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, total = np.zeros((trees, 2 ** depth)), np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-9)
            chosen, cut = np.zeros(count, np.int64), np.full(count, bins)
            for j in range(width):
                cell = (node - first) * bins + binned[:, j]
                g, h = (np.bincount(cell, v, count * bins).reshape(count, bins).cumsum(1) for v in (slope, curve))
                value = lambda a, b: a * a / (b + penalty)
                gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                gain[:, len(cuts[j]):] = 0
                at = gain.argmax(1)
                better = gain[np.arange(count), at] > best
                best[better], chosen[better], cut[better] = gain[np.arange(count), at][better], j, at[better]
            feature[t, first:first + count] = chosen
            threshold[t, first:first + count] = [cuts[j][c] if c < len(cuts[j]) else np.inf for j, c in zip(chosen, cut)]
            node = 2 * node + 1 + (binned[np.arange(n), chosen[node - first]] > cut[node - first])
        node -= inner
        g, h = (np.bincount(node, v, 2 ** depth) for v in (slope, curve))
        leaf[t] = rate * g / (h + penalty)
        total += leaf[t][node]
    return BoostedTrees(feature, threshold, leaf, start)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, stats) for every row; null texts count as empty, other columns are ignored."""
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, _statistics_rows, f"doc_id {kind}, stats array<double>")


def _statistics_rows(batch: pa.RecordBatch) -> dict:
    return {"doc_id": batch.column(0), "stats": [text_statistics(t) for t in utf8(batch.column(1))]}


def fit_quality(stats: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> BoostedTrees:
    """Fit on at most ``most`` documents of ``labels(doc_id, label)``, chosen by the hash of their id."""
    chosen = (labels.filter(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = stats.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("stats", "label").collect()
    if not rows:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    return fit_trees(np.array([r.stats for r in rows]), np.array([r.label for r in rows]))


def score_quality(stats: DataFrame, trees: BoostedTrees) -> DataFrame:
    """(doc_id, score) for every row of ``stats``: the probability of good quality."""
    def rows(batch: pa.RecordBatch) -> dict:
        values = np.asarray(batch.column(1).flatten(), float).reshape(batch.num_rows, -1)
        return {"doc_id": batch.column(0), "score": trees.scores(values)}

    return map_batches(stats, rows, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.7)."""
    work = WorkTables(spark, "quality")
    stats = work.save(document_statistics(read_corpus(spark, tables_dir)), "statistics")
    labels = read_corpus(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    trees = fit_quality(stats, labels.select("doc_id", F.col("quality").alias("label")))
    return work.finish(score_quality(stats, trees).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))
