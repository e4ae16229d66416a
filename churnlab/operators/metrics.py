"""Evaluation of scored rows: confusion cells, accuracy, F1, exact and binned
ROC AUC, and the ROC curve.

Each function takes any DataFrame holding a 0/1 label, a 0/1 predicted class
and/or a class-1 score, so the same code rates a model's held-out predictions
or any other scoring rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import round4

from churnlab.functions.ordered import kept, with_totals_before


def _cells(label: str, prediction: str):
    y, p = F.col(label), F.col(prediction)
    return [
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    ]


def confusion_cells(scored: DataFrame, label: str = "churn", prediction: str = "prediction",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn and n (per group), in one aggregation pass."""
    return scored.groupBy(*group_cols).agg(*_cells(label, prediction), F.count(F.lit(1)).alias("n"))


def confusion_matrix(scored: DataFrame, label: str = "churn", prediction: str = "prediction") -> DataFrame:
    """Four rows, one per (label, predicted class) in {0,1}x{0,1}, zeros included."""
    cells = confusion_cells(scored, label, prediction)
    return cells.select(F.inline(F.array(
        *[F.struct(F.lit(y).cast("bigint").alias(label), F.lit(p).cast("bigint").alias(prediction),
                   F.col(c).alias("n"))
          for y, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    )))


def accuracy_of(cells: DataFrame) -> DataFrame:
    return cells.select(
        "*",
        (F.col("tp") + F.col("tn")).alias("n_correct"),
        F.when(F.col("n") > 0, round4((F.col("tp") + F.col("tn")) / F.col("n"))).alias("accuracy"),
    )


def f1_expr():
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return F.when(den > 0, round4(2 * F.col("tp") / den)).otherwise(F.lit(0.0))


def accuracy(scored: DataFrame, label: str = "churn", prediction: str = "prediction") -> DataFrame:
    """n, n_correct and the share predicted correctly (null for no rows)."""
    return accuracy_of(confusion_cells(scored, label, prediction)).select("n", "n_correct", "accuracy")


def f1(scored: DataFrame, label: str = "churn", prediction: str = "prediction") -> DataFrame:
    """F1 of class 1: 2TP / (2TP + FP + FN), 0 when nothing is positive."""
    return confusion_cells(scored, label, prediction).select("tp", "fp", "fn", f1_expr().alias("f1"))


def _score_groups(scored: DataFrame, label: str, score: str, group_cols: Sequence[str]) -> DataFrame:
    return scored.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def roc_auc(scored: DataFrame, label: str = "churn", score: str = "score",
            group_cols: Sequence[str] = (), rounded: bool = True) -> DataFrame:
    """Exact ROC AUC: the chance a positive outscores a negative, ties half.

    Rows are grouped by distinct score; each score's positives are credited with
    the negatives below it by distributed running totals.
    Returns n_pos, n_neg, roc_auc (null when a class is absent) per group.
    """
    groups = kept(_score_groups(scored.where(F.col(score).isNotNull()), label, score, group_cols))
    ranked = with_totals_before(groups, list(group_cols), score, ["neg"])
    credit = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + 0.5 * F.col("neg"))
    agg = ranked.groupBy(*group_cols).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("n_neg"),
        F.sum(credit).alias("_credit"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_credit") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(*group_cols, "n_pos", "n_neg", (round4(auc) if rounded else auc).alias("roc_auc"))


def model_metrics(scored: DataFrame, label: str = "churn", score: str = "prob_1",
                  group_cols: Sequence[str] = (), rounded: bool = True) -> DataFrame:
    """Accuracy, F1 and exact ROC AUC of class-1 probabilities, per group.

    A row counts as class 1 above 0.5, so all three follow from the labels at each
    distinct score and the rows are read once.
    """
    groups = kept(_score_groups(scored, label, score, group_cols))
    ranked = with_totals_before(groups, list(group_cols), score, ["neg"])
    high = F.col(score) > 0.5
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    cells = ranked.groupBy(*group_cols).agg(
        *[F.coalesce(F.sum(F.when(side, n)), F.lit(0.0)).alias(name)
          for name, side, n in (("tp", high, pos), ("fp", high, neg), ("fn", ~high, pos), ("tn", ~high, neg))],
        F.sum(pos * (F.col("neg_before") + 0.5 * neg)).alias("_credit"),
    )
    right, pairs = F.col("tp") + F.col("tn"), (F.col("tp") + F.col("fn")) * (F.col("fp") + F.col("tn"))
    wrong = F.col("fp") + F.col("fn")
    measures = {
        "accuracy": F.try_divide(right, right + wrong),
        "f1": F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + wrong), F.lit(0.0)),
        "roc_auc": F.try_divide("_credit", pairs),
    }
    return cells.select(*group_cols, *[(round4(m) if rounded else m).alias(name) for name, m in measures.items()])


def approx_roc_auc(scored: DataFrame, label: str = "churn", score: str = "score",
                   bins: int = 10_000) -> DataFrame:
    """ROC AUC over fixed-width score bins on [0, 1]: pairs inside one bin count
    as ties, so the error is at most half the share of same-bin pairs.  The
    running totals run over at most ``bins`` rows, whatever the table size."""
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1))
    per_bin = (
        scored.where(F.col(score).isNotNull())
        .groupBy(b.alias("_bin"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)  # <= bins rows
    credit = F.col("pos").cast("double") * (F.coalesce(F.sum("neg").over(below), F.lit(0)) + 0.5 * F.col("neg"))
    agg = per_bin.select("pos", "neg", credit.alias("_credit")).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum("_credit").alias("_credit")
    )
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_credit") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("roc_auc"),
    )


def roc_curve(scored: DataFrame, label: str = "churn", score: str = "score") -> DataFrame:
    """One point per distinct score t: true- and false-positive rates of the
    rule ``score >= t``, and the number of rows scoring exactly t."""
    groups = kept(_score_groups(scored.where(F.col(score).isNotNull()), label, score, ()))
    totals = groups.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    n_pos, n_neg = totals["P"] or 0, totals["N"] or 0
    ranked = with_totals_before(groups, [], score, ["pos", "neg"])
    rate = lambda before, total: (
        ((F.lit(total) - F.col(before)) / F.lit(float(total))) if total else F.lit(None).cast("double")
    )
    return ranked.select(
        F.col(score).cast("double").alias("threshold"),
        rate("pos_before", n_pos).alias("tpr"),
        rate("neg_before", n_neg).alias("fpr"),
        (F.col("pos") + F.col("neg")).alias("n_at"),
    )


def metrics_by_group(scored: DataFrame, group_cols: Sequence[str], label: str = "churn",
                     prediction: str = "prediction", score: str = "score") -> DataFrame:
    """n, accuracy, F1 and ROC AUC within each group (null keys form a group)."""
    from churnlab.functions.ordered import join_on

    cells = accuracy_of(confusion_cells(scored, label, prediction, group_cols)).select(
        *group_cols, "n", "accuracy", f1_expr().alias("f1")
    )
    auc = roc_auc(scored, label, score, group_cols).select(*group_cols, "roc_auc")
    return join_on(cells, auc, list(group_cols), "left")
