"""Evaluating predictions: error counts, exact ROC AUC, per-class reports, weighted F1.

All metrics are aggregations over a predictions table (``label``, ``prediction``
and, for ROC AUC, ``score``). Per-class reports aggregate to one row per class
first, so the final ratios run over a table the size of the class list.

Also here: the stand-in predictors, simple frequency rules fitted on the
training side, which give every model metric a baseline that SQL can state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.dimensions import checked_broadcast
from blotter.operators.ordering import with_total_before
from blotter.session import cut_lineage


def error_counts(predictions: DataFrame) -> DataFrame:
    """False positives (prediction 1, label 0), false negatives and rows, in one pass."""
    return predictions.agg(
        F.count_if((F.col("prediction") == 1.0) & (F.col("label") == 0.0)).alias("false_positives"),
        F.count_if((F.col("prediction") == 0.0) & (F.col("label") == 1.0)).alias("false_negatives"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve, ties counting one half; null without both labels.

    The area is the share of (positive, negative) pairs that the score puts in the right
    order. Rows are first counted per distinct score, so only those counts are ordered.
    """
    positive = F.coalesce(F.sum(F.col(label).cast("double")), F.lit(0.0))
    counts = scored.groupBy(F.col(score).cast("double").alias("__s")).agg(
        positive.alias("pos"), (F.count(F.lit(1)) - positive).alias("neg")
    )
    ranked = with_total_before(counts, [F.col("__s")], "neg", "below")
    totals = ranked.agg(
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2)).alias("won"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    both = (F.col("p") > 0) & (F.col("n") > 0)
    return totals.select(F.when(both, F.col("won") / (F.col("p") * F.col("n"))).cast("double").alias("auc"))


def class_report(predictions: DataFrame) -> DataFrame:
    """Per class (any label or prediction value): support, predicted, correct,
    precision, recall, F1 (0.0 when a divisor is 0) and overall accuracy.

    One pass over the rows builds the confusion counts (one row per label and
    prediction pair); every figure is then derived from that small table.
    """
    conf = confusion_counts(predictions)
    hit = F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(F.lit(0))
    by_label = conf.groupBy(F.col("label").alias("code")).agg(
        F.sum("rows").alias("support"), F.sum(hit).alias("correct")
    )
    by_pred = conf.groupBy(F.col("prediction").alias("code")).agg(F.sum("rows").alias("predicted"))
    per_class = by_label.join(by_pred, "code", "full_outer").select(
        "code",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("bigint").alias("predicted"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
    )
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(0.0)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    accuracy = conf.agg((F.sum(hit) / F.sum("rows")).alias("acc")).scalar()
    return (
        per_class.withColumn("precision", precision.cast("double"))
        .withColumn("recall", recall.cast("double"))
        .withColumn("f1", f1.cast("double"))
        .withColumn("accuracy", accuracy.cast("double"))
    )


def weighted_f1(report: DataFrame) -> DataFrame:
    """Support-weighted mean F1 over label classes, from a class report."""
    return report.agg(
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).cast("double").alias("weighted_f1")
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def metrics_table(values: DataFrame) -> DataFrame:
    """A one-row frame of named numbers as (metric, value) rows."""
    pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in values.columns]
    return values.select(F.explode(F.array(*pairs)).alias("m")).select("m.metric", "m.value")


def accuracy_columns(predictions: DataFrame) -> DataFrame:
    """One row: accuracy and majority_accuracy (share of the commonest label)."""
    labels = predictions.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("hit")
    )
    return labels.agg(
        (F.sum("hit") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_accuracy"),
    )


# --- stand-in predictors -----------------------------------------------------------------

def code_arrest_rates(train: DataFrame) -> DataFrame:
    """Share of arrests (label 1) per exact offence code among training rows."""
    return train.groupBy("FBICode").agg(F.avg("label").alias("rate"))


def rate_scores(test: DataFrame, rates: DataFrame) -> DataFrame:
    """Score each test row by its code's training arrest rate (0.0 for an unseen code);
    predict 1 when the score is above one half."""
    scored = test.join(checked_broadcast(rates), "FBICode", "left").withColumn("score", F.coalesce("rate", F.lit(0.0)))
    return scored.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


def _most_frequent(target: str) -> Column:
    """The target with the highest count ``n``; ties go to the smaller."""
    return F.min(F.struct((-F.col("n")).alias("neg"), F.col(target).alias("t")))["t"]


def mode_predictions(test: DataFrame, train: DataFrame, key: str = "LocationDescription", target: str = "FBICode") -> DataFrame:
    """Predict each test row's target as its key's training mode, else the overall mode.

    Both modes come from one stored count per key and target.
    """
    counts = cut_lineage(train.groupBy(key, target).agg(F.count(F.lit(1)).alias("n")))
    modes = checked_broadcast(counts.groupBy(key).agg(_most_frequent(target).alias("mode")))
    overall = counts.groupBy(target).agg(F.sum("n").alias("n")).agg(_most_frequent(target)).scalar()
    return test.join(modes, key, "left").select(
        F.col(target).alias("label"), F.coalesce(F.col("mode"), overall).alias("prediction")
    )
