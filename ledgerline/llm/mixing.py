"""Mixing sources to target weights.

Each source gets a share of all words by its weight, at most a few times its
own size.  Documents stand in a hash-random order within their source; distributed
prefix sums find the document at which the source's budget runs out.  Whole
passes over a source come first, then the documents before the cut once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.ordering import running_totals
from ledgerline.llm.texts import WORD_PATTERN, read_corpus
from ledgerline.session import WorkTables, broadcast_saved

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.regexp_count(F.coalesce(docs[text_col], F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    return docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"), size.alias("size"))


def _place(doc_id) -> F.Column:
    """Where a document stands in its source: hash-random, the same in every run."""
    return F.struct(F.xxhash64(F.lit("mix"), doc_id), doc_id)


def source_budgets(sized: DataFrame, work: WorkTables, weights: Sequence[int] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target, quota, source_start): words each source has and shall give.

    Targets add up to all words.  A source gives at most ``most_repeats`` times
    its size; what it cannot give goes to the others by weight.  That level is
    found in one pass over the sources sorted by the level at which they run dry.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    order = [F.col("source").isNull(), F.col("source")]
    placed = running_totals(totals, order, {"rank": "one", "source_start": "source_size"}, work)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    placed = placed.withColumn("weight", weight).withColumn("most", F.col("source_size") * most_repeats)
    dry = [F.col("most") / F.col("weight"), *order]
    placed = work.save(running_totals(placed, dry, {"most_before": "most", "weight_before": "weight"}, work), "sources")
    everything = placed.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    level = placed.crossJoin(F.broadcast(everything)).agg(
        F.max((F.col("words") - F.col("most_before")) / (F.col("weights") - F.col("weight_before"))).alias("level"))
    target = F.least(F.col("weight") * F.col("level"), F.col("most").cast("double"))
    return placed.crossJoin(F.broadcast(level)).select(
        "source", "source_size", target.alias("target"), F.round(target).cast("long").alias("quota"), "source_start")


def source_cuts(sized: DataFrame, work: WorkTables, **settings) -> DataFrame:
    """Per source: its size and target, whole passes over it, and the document at which the
    last pass ends (``cut_place``) with the words still taken of it (``cut_words``)."""
    budgets = work.save(source_budgets(sized, work, **settings), "budgets")
    order = [F.col("source").isNull(), F.col("source"), F.col("place"), F.col("size")]
    placed = running_totals(sized.filter("size > 0").withColumn("place", _place(F.col("doc_id"))),
                            order, {"words_before": "size"}, work)
    budgets = budgets.withColumn("passes", F.expr("if(source_size > 0, quota div greatest(source_size, 1), 0)"))
    left = F.col("quota") - F.col("passes") * F.col("source_size") - (F.col("words_before") - F.col("source_start"))
    cuts = (placed.withColumnRenamed("source", "cut_source")
            .join(broadcast_saved(budgets), F.col("cut_source").eqNullSafe(F.col("source")))
            .withColumn("cut_words", left).filter("cut_words >= 0 and cut_words < size")
            .groupBy("cut_source").agg(F.min("place").alias("cut_place"), F.min("cut_words").alias("cut_words")))
    return budgets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "source", "source_size", "target", "passes", "cut_place", "cut_words")


def _taken() -> F.Column:
    place = _place(F.col("doc_id"))
    last = (F.when(place < F.col("cut_place"), F.col("size"))
            .when(place == F.col("cut_place"), F.col("cut_words")).otherwise(F.lit(0)))
    return (F.col("passes") * F.col("size") + last).cast("long")


def mix_sources(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **settings) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row: the words the mix takes of it.

    Null texts have no words; a null source is a source of its own, the last.
    Rows that repeat a document id stand at one place and are each taken alike.
    Other columns are ignored, whatever their names.
    """
    sized = work.save(_sized(docs, id_col, text_col, source_col), "sized")
    # A row for each source: while these are few, the documents are not dealt out by source.
    cuts = work.save(source_cuts(sized, work, **settings).withColumnRenamed("source", "of_source"), "cuts")
    return sized.join(broadcast_saved(cuts), F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        "doc_id", "size", "source_size", "target", _taken().alias("taken"))


def mixed_documents(docs: DataFrame, work: WorkTables, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document taken more than once is repeated; the last copy of the document
    at the cut ends after the words still due.  Documents without words go.
    The texts are not shuffled: only the cuts, a row for each source, are joined.
    """
    sized = work.save(_sized(docs, "doc_id", "text", "source"), "sized")
    cuts = work.finish(source_cuts(sized, work, **settings), "cuts")
    cuts = broadcast_saved(cuts).select(F.struct(*cuts.columns).alias("mix_cut"), F.col("source").alias("mix_source"))
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("mix_doc")
    size = F.regexp_count(F.coalesce(F.col("mix_doc.text"), F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    joined = (docs.select(whole).join(cuts, F.col("mix_doc.source").eqNullSafe(F.col("mix_source")))
              .select("mix_doc", "mix_cut.*", F.col("mix_doc.doc_id").alias("doc_id"), size.alias("size"))
              .withColumn("taken", _taken()).filter("taken > 0"))
    copies = joined.select("mix_doc", "size", "taken", F.explode(F.expr("sequence(0, (taken - 1) div size)")).alias("copy"))
    due = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size"))
    pieces = F.regexp_extract_all(F.col("mix_doc.text"), F.lit(rf"[\x20\x09-\x0D]*{WORD_PATTERN}"), F.lit(0))
    text = F.when(due == F.col("size"), F.col("mix_doc.text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), due.cast("int")), ""))
    replaced = {"text": text}
    if "n_chars" in docs.columns:
        replaced["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return copies.select(*[replaced.get(c, F.col("mix_doc")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: doc_id, size, source_size, target and taken words."""
    work = WorkTables(spark, "mixing")
    return work.finish(mix_sources(read_corpus(spark, tables_dir), work))
