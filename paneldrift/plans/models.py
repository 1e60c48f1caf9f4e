"""Jobs that scale features, train the detectors' models and evaluate them.

Trained models are cached per session and table folder: the many jobs that need the classifier or
the autoencoder train it once and read the saved weights afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.operators import autoencoder as ae
from paneldrift.operators import classifier as clf
from paneldrift.operators import compare, drift, metrics, scaling
from paneldrift.operators.calendars import collect_periods
from paneldrift.plans.drift import BASELINE, counts_for, period_labels_table
from paneldrift.plans.pipeline import featured_rows
from paneldrift.schema import FEATURES
from paneldrift.session import run_dir, tables_version
from paneldrift.sources.sinks import write_json, write_table
from paneldrift.sources.tables import read_table

AUTOENCODER_EPOCHS = 50
CLASSIFIER_ROUNDS = 300


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 features of every complete featured row centred and scaled by the whole table."""
    return scaling.standardize(featured_rows(spark, tables_dir), FEATURES)


def baseline_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every featured row scaled by the baseline's mean and population standard deviation."""
    return scaling.baseline_scale(featured_rows(spark, tables_dir), FEATURES, BASELINE)


def _baseline_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = featured_rows(spark, tables_dir).where(F.col("period") == BASELINE)
    return clf.ordered_split(base, 0.8, ("date", "ticker"))


def baseline_train_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-ordered 80/20 split of baseline rows by (date, ticker)."""
    return _baseline_split(spark, tables_dir).select("ticker", "date", "position", "split")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = _baseline_split(spark, tables_dir).where(F.col("split") == "train")
    return clf.class_weights(train).select("ticker", "date", "drift_label", "weight")


_CLASSIFIERS: dict[tuple, str] = {}


def _classifier_path(spark: SparkSession, tables_dir: str, rounds: int) -> str:
    key = (*tables_version(spark, tables_dir), rounds)
    if key not in _CLASSIFIERS:
        split = _baseline_split(spark, tables_dir)
        train = clf.class_weights(split.where(F.col("split") == "train"))
        val = split.where(F.col("split") == "validation").withColumn("weight", F.lit(1.0))
        rows = train.withColumn("is_validation", F.lit(False)).unionByName(
            val.withColumn("is_validation", F.lit(True)), allowMissingColumns=True
        )
        root = run_dir(spark, "classifier")
        # Boosting passes over its input once per round: fit on a written table, not the lineage.
        write_table(rows.select(*FEATURES, "drift_label", "weight", "is_validation"), f"{root}/training_rows")
        model = clf.fit_classifier(spark.read.parquet(f"{root}/training_rows"), FEATURES, max_iter=rounds)
        clf.save_classifier(spark, model, root, FEATURES)
        _CLASSIFIERS[key] = root
    return _CLASSIFIERS[key]


def _classifier(spark: SparkSession, tables_dir: str, rounds: int = CLASSIFIER_ROUNDS):
    model, feats = clf.load_classifier(spark, _classifier_path(spark, tables_dir, rounds))
    return model, feats


def classifier_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of every featured row."""
    model, feats = _classifier(spark, tables_dir)
    return clf.predict(model, featured_rows(spark, tables_dir), feats)


def drift_periods(spark: SparkSession, tables_dir: str) -> list[str]:
    return [p["period"] for p in collect_periods(read_table(spark, tables_dir, "periods")) if p["drift_label"] == 1]


def classifier_period_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean drift probability and ROC AUC of the classifier per drift period; written."""
    scored = classifier_predictions(spark, tables_dir)
    out = metrics.evaluate_by_period(scored, drift_periods(spark, tables_dir))
    path = _classifier_path(spark, tables_dir, CLASSIFIER_ROUNDS) + "/period_metrics"
    write_table(out, path)
    return spark.read.parquet(path).select("period", "rows", "mean_probability", "auc")


def classifier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the validation rows."""
    split = _baseline_split(spark, tables_dir).where(F.col("split") == "validation")
    model, feats = _classifier(spark, tables_dir)
    return metrics.classification_report(clf.predict(model, split, feats))


def classifier_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, feats = _classifier(spark, tables_dir)
    return clf.feature_importance(spark, model, feats)


def train_drift_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the classifier; write validation metrics and importances; AUC per drift period."""
    root = _classifier_path(spark, tables_dir, CLASSIFIER_ROUNDS)
    write_table(classifier_report(spark, tables_dir), f"{root}/validation_metrics")
    write_table(classifier_feature_importance(spark, tables_dir), f"{root}/feature_importance")
    return classifier_period_evaluation(spark, tables_dir)


def _feature_score(spark: SparkSession, tables_dir: str, feature: str) -> DataFrame:
    rows = featured_rows(spark, tables_dir).where(F.col("drift_label").isin(0, 1))
    counts = metrics.score_counts(rows.withColumn("_s", F.round(F.col(feature), 9)), "_s", "drift_label", "period")
    return metrics.ranking_metrics(metrics.with_overall(counts, "period"), ["period"])


def feature_score_auc(spark: SparkSession, tables_dir: str, feature: str = "volatility_ratio") -> DataFrame:
    """ROC AUC of one rounded feature as a drift score, per period and overall."""
    return _feature_score(spark, tables_dir, feature).select("period", "rows", "positives", "auc")


def feature_score_average_precision(spark: SparkSession, tables_dir: str, feature: str = "volatility_ratio") -> DataFrame:
    return _feature_score(spark, tables_dir, feature).select("period", "rows", "positives", "ap")


_AUTOENCODERS: dict[tuple, str] = {}


def autoencoder_path(spark: SparkSession, tables_dir: str, epochs: int = AUTOENCODER_EPOCHS) -> str:
    """Folder of the session's trained autoencoder for ``tables_dir`` (trained on first use)."""
    key = (*tables_version(spark, tables_dir), epochs)
    if key not in _AUTOENCODERS:
        featured = featured_rows(spark, tables_dir)
        moments = scaling.baseline_moments(featured, FEATURES, BASELINE)
        root = run_dir(spark, "autoencoder")
        write_table(moments, f"{root}/scaler")
        scaled = scaling.apply_moments(
            featured.where(F.col("period") == BASELINE), spark.read.parquet(f"{root}/scaler"), FEATURES
        )
        model = ae.fit_autoencoder(scaled, FEATURES, epochs=epochs)
        for name, df in ae.model_tables(spark, model).items():
            write_table(df, f"{root}/{name}")
        _AUTOENCODERS[key] = root
    return _AUTOENCODERS[key]


def load_autoencoder(spark: SparkSession, tables_dir: str):
    """The trained network and its baseline moments (feature -> (mean, std)), read once."""
    root = autoencoder_path(spark, tables_dir)
    return ae.load_model(spark, root), scaling.collect_moments(spark.read.parquet(f"{root}/scaler"))


def train_autoencoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the autoencoder and its scaler; the per-epoch mean batch loss."""
    root = autoencoder_path(spark, tables_dir)
    return spark.read.parquet(f"{root}/history").withColumn("model_path", F.lit(root)).orderBy("epoch")


def autoencoder_loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = autoencoder_path(spark, tables_dir)
    return spark.read.parquet(f"{root}/history").orderBy("epoch")


def reconstruction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per featured row, the autoencoder's mean squared error in baseline-scaled space."""
    model, scaler = load_autoencoder(spark, tables_dir)
    scaled = scaling.apply_moments(featured_rows(spark, tables_dir), scaler, FEATURES)
    return ae.reconstruction_errors(scaled, model)


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error statistics per period, baseline included; written as JSON."""
    errors = reconstruction_errors(spark, tables_dir)
    root = run_dir(spark, "error-summary")
    write_table(errors, f"{root}/errors")
    errors = spark.read.parquet(f"{root}/errors")
    out = ae.error_summary(errors, BASELINE)
    write_table(out, f"{root}/summary")
    back = spark.read.parquet(f"{root}/summary")
    write_json(back, f"{root}/summary_json")
    return back


def _exact_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = counts_for(spark, featured_rows(spark, tables_dir), tables_dir)
    psi = drift.psi_scores(drift.psi_histograms(counts))
    means = compare.period_means(drift.ks_statistics(counts), psi, period_labels_table(spark, tables_dir))
    return compare.method_scores(means)


def exact_detector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean KS and mean PSI per tested period as detector scores, with the true label."""
    return _exact_scores(spark, tables_dir).select("period", "method", "score", "is_drift")


def normalized_detector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.normalize_scores(exact_detector_scores(spark, tables_dir))


def detector_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.evaluate_detectors(normalized_detector_scores(spark, tables_dir))


def detector_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.score_label_correlation(normalized_detector_scores(spark, tables_dir))


def best_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.best_detector(detector_metrics(spark, tables_dir))


def detector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS and PSI scores plus the mean reconstruction error per tested period."""
    exact = exact_detector_scores(spark, tables_dir)
    labels = period_labels_table(spark, tables_dir).where(F.col("period") != BASELINE)
    errors = reconstruction_errors(spark, tables_dir)
    ae_scores = (
        errors.groupBy("period").agg(F.avg("error").alias("score"))
        .join(F.broadcast(labels), "period")
        .select("period", F.lit("autoencoder").alias("method"), "score", F.col("drift_label").cast("int").alias("is_drift"))
    )
    return exact.unionByName(ae_scores)


def detector_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per method: confusion counts, rates, F1, score-label correlation and whether it is best."""
    norm = compare.normalize_scores(detector_scores(spark, tables_dir))
    root = run_dir(spark, "detector-comparison")
    write_table(norm, f"{root}/normalized")
    norm = spark.read.parquet(f"{root}/normalized")
    m = compare.evaluate_detectors(norm)
    corr = compare.score_label_correlation(norm).select("method", "n", "r", "p_value")
    best = compare.best_detector(m).select("method", F.lit(True).alias("best"))
    out = m.join(corr, "method").join(best, "method", "left").withColumn("best", F.coalesce("best", F.lit(False)))
    write_json(out, f"{root}/comparison_json")
    return out.orderBy(compare.method_rank())
