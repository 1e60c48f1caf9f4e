"""Offline comparison of drift detectors, one tested period being one sample.

Input is a long table ``(period, method, score, is_drift)``. Scores are min-max normalised per
method, thresholded into drift predictions and compared with the periods' labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneldrift.functions.stats import pearson_pvalue

EPS = 1e-9
METHOD_ORDER = ["ks", "psi", "autoencoder"]


def method_scores(summary: DataFrame) -> DataFrame:
    """``(period, method, score, is_drift)`` from per-period mean KS and mean PSI columns."""
    return summary.select(
        "period",
        F.inline(
            F.array(
                F.struct(F.lit("ks").alias("method"), F.col("mean_ks_statistic").alias("score")),
                F.struct(F.lit("psi").alias("method"), F.col("mean_psi").alias("score")),
            )
        ),
        F.col("drift_label").cast("int").alias("is_drift"),
    )


def period_means(ks: DataFrame, psi: DataFrame, labels: DataFrame) -> DataFrame:
    """Per tested period: mean D and mean PSI over features, with the period's label."""
    k = ks.groupBy("period").agg(F.avg("ks_statistic").alias("mean_ks_statistic"))
    p = psi.groupBy("period").agg(F.avg("psi").alias("mean_psi"))
    return k.join(p, "period").join(labels.select("period", "drift_label"), "period")


def normalize_scores(scores: DataFrame) -> DataFrame:
    """Per method, ``(s - min) / (max - min + 1e-9)`` across its periods."""
    w = Window.partitionBy("method")
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    return scores.withColumn("norm", (F.col("score") - lo) / (hi - lo + F.lit(EPS)))


def evaluate_detectors(norm: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, detection and false-positive rates, precision and F1 per method."""
    pred = F.col("norm") > threshold
    truth = F.col("is_drift") == 1
    counts = norm.groupBy("method").agg(
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & ~truth).alias("tn"),
        F.count_if(~pred & truth).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    recall = tp / (tp + fn + F.lit(EPS))
    precision = tp / (tp + fp + F.lit(EPS))
    out = counts.select(
        "method", "tp", "fp", "tn", "fn",
        recall.alias("detection_rate"),
        (fp / (fp + tn + F.lit(EPS))).alias("false_positive_rate"),
        precision.alias("precision"),
    )
    f1 = F.lit(2.0) * F.col("precision") * F.col("detection_rate") / (
        F.col("precision") + F.col("detection_rate") + F.lit(EPS)
    )
    return out.withColumn("f1", f1)


def score_label_correlation(norm: DataFrame) -> DataFrame:
    """Pearson r of normalised score against the 0/1 label, with a two-sided p-value."""
    x, y = F.col("norm").cast("double"), F.col("is_drift").cast("double")
    agg = norm.groupBy("method").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"),
        F.stddev_samp(y).alias("sy"),
    )
    r = F.when(
        (F.col("n") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.least(F.greatest(F.col("cov") / (F.col("sx") * F.col("sy")), F.lit(-1.0)), F.lit(1.0)),
    )
    return agg.select("method", "n", r.alias("r")).withColumn("p_value", pearson_pvalue(F.col("r"), F.col("n")))


def method_rank() -> F.Column:
    return F.coalesce(
        F.array_position(F.array(*[F.lit(m) for m in METHOD_ORDER]), F.col("method")),
        F.lit(len(METHOD_ORDER) + 1),
    )


def best_detector(metrics: DataFrame) -> DataFrame:
    """The method with the greatest F1; ties go to KS, then PSI, then the autoencoder."""
    return metrics.orderBy(F.desc("f1"), method_rank(), "method").limit(1).select("method", "f1")
