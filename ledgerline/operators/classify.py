"""Return or entry error: a classifier for negative-quantity quarantined lines.

Analyst verdicts label some lines; the model learns from the line's own cells
and note only: the quantity value, the price and the words of the note.
Spark ML fits a logistic regression on hashed note tokens plus one-hot
quantity and log price, distributed like any other Spark job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import parse_number

LABELS = ("entry_error", "return")


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """The latest review per reviewed line, kept when it is return or entry_error."""
    key = ["source_file", "delivered_at", "line_no"]
    last = reviews.groupBy(*key).agg(F.max(F.struct("reviewed_at", "review_id", "verdict")).alias("r"))
    return last.select(*key, F.col("r.verdict").alias("verdict")).filter(F.col("verdict").isin(*LABELS))


def line_features(lines: DataFrame) -> DataFrame:
    """Model inputs from a line's own cells."""
    qty = parse_number(F.col("quantity"))
    price = parse_number(F.col("unit_price"))
    return lines.withColumns({
        "_qty": F.coalesce(qty.cast("string"), F.lit("none")),
        "_log_price": F.log1p(F.greatest(F.coalesce(price, F.lit(0.0)), F.lit(0.0))),
        "_note": F.lower(F.coalesce(F.col("note"), F.lit(""))),
        "_has_note": F.col("note").isNotNull().cast("double"),
    })


def build_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="_qty", outputCol="_qty_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_qty_idx"], outputCols=["_qty_vec"], handleInvalid="keep"),
        RegexTokenizer(inputCol="_note", outputCol="_words", pattern=r"[^\p{L}]+", minTokenLength=2),
        HashingTF(inputCol="_words", outputCol="_note_vec", numFeatures=1 << 10),
        VectorAssembler(inputCols=["_qty_vec", "_note_vec", "_log_price", "_has_note"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def holdout_fold(df: DataFrame, folds: int = 5) -> F.Column:
    """True for the held-out fifth, chosen by a hash of (source_file, line_no)."""
    return F.pmod(F.xxhash64("source_file", "line_no"), F.lit(folds)) == 0


def training_set(labelled_lines: DataFrame) -> DataFrame:
    return line_features(labelled_lines).withColumn(
        "label", (F.col("verdict") == F.lit("return")).cast("double"))


def fit(labelled_lines: DataFrame) -> PipelineModel:
    return build_pipeline().fit(training_set(labelled_lines))


def score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    scored = model.transform(line_features(lines))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "source_file", "line_no", p.alias("p_return"),
        F.when(p >= 0.5, F.lit("return")).otherwise(F.lit("entry_error")).alias("predicted"),
    )


def holdout_accuracy(labelled_lines: DataFrame) -> tuple[float, float]:
    """(accuracy on the held-out fifth, share of its most common verdict) for a
    model trained on the other four fifths."""
    labelled = labelled_lines.withColumn("_held", holdout_fold(labelled_lines))
    model = fit(labelled.filter(~F.col("_held")))
    held = labelled.filter(F.col("_held"))
    scored = score(model, held).join(held.select("source_file", "line_no", "verdict"), ["source_file", "line_no"])
    row = scored.agg(
        F.avg((F.col("predicted") == F.col("verdict")).cast("double")).alias("acc"),
        F.avg((F.col("verdict") == F.lit("return")).cast("double")).alias("ret"),
    ).first()
    return row["acc"], max(row["ret"], 1 - row["ret"])
