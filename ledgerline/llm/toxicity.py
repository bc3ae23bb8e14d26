"""Toxicity by compression distance.

Two Zstandard dictionaries share a part trained on ordinary text, so that plain
windows compress alike with both.  One also holds the words typical of toxic
text: all whose share among toxic texts tells them from ordinary ones.
Dictionaries trained on each class as it is tell the classes apart far less
well, as toxic texts consist mostly of ordinary wording.  Each window of a
document is compressed with both; where the toxic dictionary saves bytes, the
window contains toxic wording.  A small logistic model, calibrated on texts the
dictionaries have not seen, turns the saved bytes into a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import held_out, id_and_text, map_batches, read_corpus, utf8
from ledgerline.session import WorkTables

# Windows overlap by more than a usual word, so that each word, or 20 bytes of a longer one, lies whole in one of them.
# With its padding a window stays below the 63 bytes from which Zstandard also
# codes single letters, which would hide what a word saves.
WINDOW_BYTES = 48
OVERLAP_BYTES = 20
# Zstandard starts no match in the last bytes of its input; these take their place.
PADDING = bytes(12)
# Most labelled texts of each class that the dictionaries and thresholds are fitted on.
SAMPLE_PER_CLASS = 3000
TOXIC_FROM = 0.3
COMMON_BYTES = 8192
# Bytes saved in one window from which it counts as a hit, at rising strictness.
SAVED_BYTES = (1, 2, 3, 4, 6)
# Log-likelihood gain that no stem reaches by chance among the many tried.
CHANCE = 14.0


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the calibrated weights of the window statistics."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def lengths(self):
        """Two functions from a window to its compressed length: toxic, ordinary."""
        return _compressor(self.toxic), _compressor(self.ordinary)


def _compressor(content: bytes):
    def settings():
        # Matches of six bytes and more: shorter ones are chance, not wording.
        return zstandard.ZstdCompressionParameters(
            window_log=20, hash_log=16, chain_log=16, search_log=4, min_match=6, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False)

    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings())
    return zstandard.ZstdCompressor(compression_params=settings(), dict_data=dictionary).compress


def window_statistics(text: bytes, toxic, ordinary) -> list[float]:
    """Statistics of the bytes that the toxic dictionary saves, over all windows of one text."""
    text = b" " + text.lower() + b" "
    starts = range(0, max(1, len(text) - OVERLAP_BYTES), WINDOW_BYTES - OVERLAP_BYTES)
    windows = [text[i:i + WINDOW_BYTES] + PADDING for i in starts]
    saved = np.fromiter((len(ordinary(w)) - len(toxic(w)) for w in windows), np.int64, len(windows))
    hits = [_separate_hits(saved >= least) for least in SAVED_BYTES]
    return [1.0, min(float(saved.max()), 10.0) / 10, *[(n / len(windows)) ** 0.5 for n in hits], np.log1p(hits[2]),
            np.log1p(len(windows)) / 10]


def _separate_hits(hit: np.ndarray) -> int:
    """Number of hits, where two neighbouring windows count once, as they may share the word."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    return int(((edges[1::2] - edges[::2] + 1) // 2).sum())


def fit_toxicity(texts: list[bytes], toxic: list[int], toxic_share: float) -> ToxicityModel:
    """Fit on a bounded sample; ``toxic_share`` is the share of toxic texts among all labelled ones.

    Every third text is kept from the dictionaries and calibrates the weights.
    With only one class in the sample, every text scores that class's share.
    """
    toxic = [int(t) for t in toxic]
    if len(set(toxic)) < 2:
        return ToxicityModel(b"\0" * 8, b"\0" * 8, (_logit(toxic_share), *[0.0] * (3 + len(SAVED_BYTES))))
    texts = [t.lower() for t in texts]
    learn = {c: [t for i, (t, y) in enumerate(zip(texts, toxic)) if y == c and i % 3] for c in (0, 1)}
    learn = {c: learn[c] or [t for t, y in zip(texts, toxic) if y == c] for c in (0, 1)}
    words = _typical_words(learn[1], learn[0])
    seen = Counter(w for t in learn[0] for w in set(t.split()))
    common = {w for w, n in seen.items() if n >= 8} - set(words)
    shared = _trained([b" ".join(w for w in t.split() if w in common) for t in learn[0]])
    typical = b" " + b" ".join(words) + b" "
    model = ToxicityModel(shared + typical, shared + b" " * len(typical), ())
    lengths = model.lengths()
    held = [i for i in range(len(texts)) if i % 3 == 0]
    held = held if len({toxic[i] for i in held}) == 2 else list(range(len(texts)))
    x = np.array([window_statistics(texts[i], *lengths) for i in held])
    y = np.array([toxic[i] for i in held], float)
    weights = _logistic(x, y)
    weights[0] += _logit(toxic_share) - _logit(y.mean())
    return ToxicityModel(model.toxic, model.ordinary, tuple(map(float, weights)))


def _logit(share: float) -> float:
    share = min(max(share, 1e-4), 1 - 1e-4)
    return float(np.log(share / (1 - share)))


def _typical_words(own: list[bytes], other: list[bytes], ratio: float = 8) -> list[bytes]:
    """Words typical of one class, the most telling last, where the compressor finds them soonest.

    Words are judged by their stems (first 4 to 8 characters), as many languages
    inflect them; each telling stem brings all its forms.  Stems far weaker than
    the strongest one are left out: they are plain words of a toxic text that has
    many near copies.
    """
    n_own, n_other = len(own), len(other)
    here, there = ([{w.decode(errors="replace") for w in t.split()} for t in part] for part in (own, other))
    stems = Counter(s for words in here for s in {w[:k] for w in words for k in range(4, 9)})
    elsewhere = Counter(s for words in there for s in {w[:k] for w in words for k in range(4, 9)} if s in stems)
    expected = {s: n_own * (elsewhere[s] + 0.5) / n_other for s in stems}
    gain = {s: n * np.log(n / expected[s]) - (n - expected[s]) for s, n in stems.items() if n > ratio * expected[s]}
    least = max(CHANCE, 0.05 * max(gain.values(), default=0))
    telling = sorted((s for s in gain if gain[s] >= least), key=lambda s: (-gain[s], s))
    chosen: list[str] = []
    for stem in telling:
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    counts = Counter(w for words in here for w in words)
    found = []
    for stem in reversed(chosen):
        found += [w.encode() for w in sorted((w for w in counts if w.startswith(stem)), key=lambda w: (counts[w], w))]
    return found


def _trained(texts: list[bytes]) -> bytes:
    """Content of a dictionary trained on ``texts``; too few of them are used as they are."""
    samples = [t[i:i + 512] for t in texts for i in range(0, len(t), 512)]
    try:
        return zstandard.train_dictionary(COMMON_BYTES, samples, k=16, d=6, level=3).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[:COMMON_BYTES].ljust(8)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps with a ridge penalty."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list, list, float]:
    """(texts, labels, share of label 1) of at most ``per_class`` documents of each class.

    Documents are chosen by the hash of their id among those that may be learnt
    from; the share counts all of them.
    """
    usable = (labels.filter(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
              .select("doc_id", F.col(label).cast("int").alias("label")))
    counts = dict(usable.groupBy("label").count().collect())
    chosen = None
    for value in (0, 1):
        part = usable.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    rows = docs.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label").collect()
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return [r.text.encode() for r in rows], [r.label for r in rows], share


def _scores(texts: list[bytes], model: ToxicityModel, lengths) -> np.ndarray:
    x = np.array([window_statistics(t, *lengths) for t in texts])
    return 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row: the probability that its whole text is toxic.

    Null texts count as empty; an empty text has no hits.  Repeated rows are
    scored each; other columns are ignored, whatever their names.
    """
    def rows(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "score": _scores(utf8(batch.column(1)), model, model.lengths())}

    docs = id_and_text(docs, id_col, text_col)
    return map_batches(docs, rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``toxic_from``."""
    def run(batches):
        lengths = model.lengths()
        for batch in batches:
            if batch.num_rows:
                texts = utf8(batch.column(batch.schema.get_field_index(text_col)))
                yield batch.filter(pa.array(_scores(texts, model, lengths) < toxic_from))

    return docs.mapInArrow(run, docs.schema)


def corpus_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """The model learnt from the ``toxic`` labels of a folder of tables."""
    labels = read_corpus(spark, tables_dir, "labels")
    return fit_toxicity(*labelled_sample(id_and_text(docs, "doc_id", "text"), labels, "toxic", SAMPLE_PER_CLASS))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.3)."""
    docs = read_corpus(spark, tables_dir)
    scored = score_toxicity(docs, corpus_model(spark, docs, tables_dir))
    result = scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                           (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
    return WorkTables(spark, "toxicity").finish(result)
