"""Classifier and score metrics computed exactly from counts per distinct score.

ROC AUC and average precision need, for each distinct score, the positives and negatives at or
below it: running sums over the score order, by the method of ``cumulative`` so that no
task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldrift.operators.cumulative import ROWS_PER_RANGE, running_sums

ALL = "all"


def score_counts(scored: DataFrame, score: str, label: str, group: str | None = None) -> DataFrame:
    keys = [group] if group else []
    return scored.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def with_overall(counts: DataFrame, group: str, overall: str = ALL) -> DataFrame:
    """Add the counts of all groups together under ``group = overall`` (from the counts, not rows)."""
    total = counts.groupBy("score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return counts.unionByName(total.select(F.lit(overall).alias(group), "score", "pos", "neg"))


def ranking_metrics(counts: DataFrame, group: list[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per group: rows, positives, ROC AUC (ties count half) and average precision.

    Both are 0.0 when the group holds one class only.
    """
    cum = running_sums(counts, group, "score", ["pos", "neg"], rows_per_range=rows_per_range)
    p, n = F.col("tot_pos").cast("double"), F.col("tot_neg").cast("double")
    neg_below = (F.col("cum_neg") - F.col("neg")).cast("double")
    tp_ge = (F.col("tot_pos") - F.col("cum_pos") + F.col("pos")).cast("double")
    fp_ge = (F.col("tot_neg") - F.col("cum_neg") + F.col("neg")).cast("double")
    agg = cum.groupBy(*group).agg(
        F.max("tot_pos").alias("positives"),
        F.max("tot_neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (neg_below + F.col("neg").cast("double") / 2)).alias("auc_num"),
        F.sum(
            F.when(F.col("pos") > 0, F.col("pos").cast("double") * F.try_divide(tp_ge, tp_ge + fp_ge))
        ).alias("ap_num"),
        F.max(p * n).alias("pn"),
    )
    one_class = (F.col("positives") == 0) | (F.col("negatives") == 0)
    return agg.select(
        *group,
        (F.col("positives") + F.col("negatives")).cast("long").alias("rows"),
        F.col("positives").cast("long").alias("positives"),
        F.when(one_class, F.lit(0.0)).otherwise(F.col("auc_num") / F.col("pn")).alias("auc"),
        F.when(one_class, F.lit(0.0)).otherwise(F.col("ap_num") / F.col("positives").cast("double")).alias("ap"),
    )


def roc_auc(scored: DataFrame, score: str, label: str, by: str | None = None) -> DataFrame:
    counts = score_counts(scored, score, label, by)
    return ranking_metrics(counts, [by] if by else []).drop("ap")


def average_precision(scored: DataFrame, score: str, label: str, by: str | None = None) -> DataFrame:
    counts = score_counts(scored, score, label, by)
    return ranking_metrics(counts, [by] if by else []).drop("auc")


def classification_report(scored: DataFrame, label: str = "drift_label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy and macro / weighted means."""
    pairs = scored.groupBy(F.col(label).cast("int").alias("y"), F.col(prediction).cast("int").alias("p")).agg(
        F.count(F.lit(1)).alias("k")
    )
    # Each (label, prediction) count adds support and hits to its label's class and predictions
    # to its predicted class.
    as_label = pairs.select(
        F.col("y").alias("c"), F.col("k").alias("support"),
        F.when(F.col("y") == F.col("p"), F.col("k")).otherwise(F.lit(0)).alias("tp"), F.lit(0).cast("long").alias("pred"),
    )
    as_pred = pairs.select(
        F.col("p").alias("c"), F.lit(0).cast("long").alias("support"), F.lit(0).cast("long").alias("tp"), F.col("k").alias("pred"),
    )
    per = as_label.unionByName(as_pred).groupBy("c").agg(
        F.sum("tp").alias("tp"), F.sum("pred").alias("pred"), F.sum("support").alias("support")
    )
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    per = per.select(
        F.col("c").cast("string").alias("label"), precision.alias("precision"), recall.alias("recall"),
        F.col("support").cast("long").alias("support"), F.col("tp"),
    ).withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
        ),
    )
    tot = per.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    n = F.col("n").cast("double")
    acc = F.coalesce(F.try_divide(F.col("correct").cast("double"), n), F.lit(0.0))
    summary = tot.select(
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("n").cast("long").alias("support")),
                F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").cast("long").alias("support")),
                F.struct(
                    F.lit("weighted avg").alias("label"),
                    F.coalesce(F.try_divide(F.col("wp"), n), F.lit(0.0)).alias("precision"),
                    F.coalesce(F.try_divide(F.col("wr"), n), F.lit(0.0)).alias("recall"),
                    F.coalesce(F.try_divide(F.col("wf"), n), F.lit(0.0)).alias("f1"),
                    F.col("n").cast("long").alias("support"),
                ),
            )
        )
    )
    return per.select("label", "precision", "recall", "f1", "support").unionByName(summary)


def evaluate_by_period(
    scored: DataFrame, periods: list[str], score: str = "probability", label: str = "drift_label"
) -> DataFrame:
    """Per listed period with rows: rows, mean score and ROC AUC of the score against the label."""
    rows = scored.where(F.col("period").isin(periods))
    means = rows.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_probability"))
    auc = roc_auc(rows, score, label, by="period").select("period", "auc")
    return means.join(auc, "period").select("period", "rows", "mean_probability", "auc")
