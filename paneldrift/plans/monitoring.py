"""Jobs that watch live requests, daily alarms, serving skew, restatements and the vote's thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.operators import calendar_drift as cd
from paneldrift.operators import cumulative, drift, monitoring, scoring
from paneldrift.operators.calendars import collect_periods, collect_regimes
from paneldrift.plans.drift import BASELINE, psi_scores_of
from paneldrift.plans.models import load_autoencoder
from paneldrift.plans.pipeline import build_feature_tables, featured_rows
from paneldrift.plans.scoring import load_profile, score_valid
from paneldrift.schema import FEATURES
from paneldrift.session import run_dir
from paneldrift.sources.sinks import staged, write_table
from paneldrift.sources.tables import read_table

VERDICTS = [
    "mean_ks_statistic", "mean_psi", "pct_features_drift_ks", "pct_features_drift_psi",
    "drift_detected_ks", "drift_detected_psi",
]
ALARM_WINDOW_DAYS = 20
FALSE_ALARM_SHARE = 0.05


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = scoring.parse_requests(read_table(spark, tables_dir, "requests")).drop("body")
    # Written first: a filter on the outcome would read every body once more.
    return staged(parsed, "parsed-requests").where("error IS NULL")


def _test_samples(spark: SparkSession, tables_dir: str, rows: DataFrame, sample: str, root: str) -> DataFrame:
    """Drift summary per value of the column ``sample`` against the baseline; every test is written under ``root``."""
    profile = load_profile(spark, tables_dir)
    counts = _written(cd.sample_value_counts(rows, F.col(sample), FEATURES), f"{root}/counts")
    ks = drift.ks_tests(cd.ks_against_profile(counts, profile))
    psi = cd.psi_against_profile(counts, profile)
    tests = ks.select("sample", "feature", "n_current", "ks_statistic", "p_value", F.col("drift").alias("ks_drift")).join(
        psi.select("sample", "feature", "psi", F.col("drift").alias("psi_drift")), ["sample", "feature"]
    )
    return _summary(tests, sample, root)


def _summary(tests: DataFrame, sample: str, root: str) -> DataFrame:
    """Drift summary per sample of its ``tests``, which are written under ``root``."""
    tests = _written(tests, f"{root}/tests").withColumnRenamed("sample", "period")
    summary = drift.drift_summary(
        tests.withColumnRenamed("ks_drift", "drift"), tests.withColumnRenamed("psi_drift", "drift")
    )
    return summary.withColumnRenamed("period", sample)


def request_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's valid requests as one sample against the baseline, to see live data drift early."""
    rows = monitoring.request_features(
        _valid_requests(spark, tables_dir), [F.to_date("received_at").alias("day")]
    )
    summary = _test_samples(spark, tables_dir, rows, "day", run_dir(spark, "request-drift"))
    return summary.select("day", F.col("n_samples").alias("n_requests"), *VERDICTS)


def daily_alarms(spark: SparkSession, tables_dir: str, window: int = ALARM_WINDOW_DAYS) -> DataFrame:
    """Per trading day outside the baseline: the drift tests of its last ``window`` such days, written."""
    rows = featured_rows(spark, tables_dir)
    root = run_dir(spark, "daily-alarms")
    dates = rows.where(F.col("period") != BASELINE).select("date", "period", "drift_label").distinct()
    dates = _written(monitoring.numbered_dates(dates), f"{root}/dates")
    numbered = rows.where(F.col("period") == BASELINE).select(F.lit(0).alias("day"), *FEATURES).unionByName(
        rows.where(F.col("period") != BASELINE).join(dates.select("date", "day"), "date").select("day", *FEATURES))
    tests = monitoring.trailing_tests(cd.sample_value_counts(numbered, F.col("day"), FEATURES), dates, window)
    tests = drift.ks_tests(tests).select(
        F.col("day").alias("sample"), "feature", "n_current", "ks_statistic", "p_value", F.col("drift").alias("ks_drift"),
        "psi", (F.col("psi") > drift.PSI_THRESHOLD).alias("psi_drift"))
    daily = _summary(tests, "day", root).join(dates, "day")
    return _written(daily.select("date", "period", "drift_label", "n_samples", *VERDICTS), f"{root}/daily")


def drift_alarm_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon and how often a daily drift monitor would have raised an alarm in each period."""
    delays = monitoring.alarm_delays(daily_alarms(spark, tables_dir).where(F.col("period") != "unknown"))
    return delays.select("period", "method", "drift_label", "days", "alarm_days", "first_alarm", "delay_days")


def serving_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features that callers compute differently from the featured table; the differing pairs are written."""
    root = run_dir(spark, "serving-skew")
    pairs = monitoring.pair_requests(_valid_requests(spark, tables_dir), featured_rows(spark, tables_dir))
    long = monitoring.feature_pairs(_written(pairs, f"{root}/pairs"))
    differing = long.where("differs").select("request_id", "caller", "feature", "requested", "expected")
    write_table(differing, f"{root}/differing")
    return monitoring.skew_summary(long)


def restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far restated bars move each feature and its PSI: the first delivery of every bar against the current one."""
    t = {n: read_table(spark, tables_dir, n) for n in ("bars", "sectors", "regimes", "periods")}
    root = run_dir(spark, "restatement-impact")
    built = build_feature_tables(
        spark, monitoring.first_versions(t["bars"]), t["sectors"], collect_regimes(t["regimes"]),
        collect_periods(t["periods"]), root,
    )
    versions = {"first": built.read(spark, "featured"), "current": featured_rows(spark, tables_dir)}
    out = monitoring.compare_versions(versions["first"], versions["current"])
    for name, featured in versions.items():
        psi = psi_scores_of(spark, featured, tables_dir).select("period", "feature", F.col("psi").alias(f"psi_{name}"))
        out = out.join(psi, ["period", "feature"], "left")
    return out.select(
        "period", "feature", "rows_first", "rows_current", "changed", "max_change", "psi_first", "psi_current"
    )


def calibrate_vote_thresholds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vote thresholds that few baseline rows exceed, and how the vote does with them in each period.

    Every featured row is scored as a request would be. The thresholds are written to ``thresholds`` under
    ``out_dir``, where ``score_requests`` can read them. An empty baseline gives no rows.
    """
    root = out_dir or run_dir(spark, "vote-thresholds")
    # A date has a fixed width, so date and ticker together name a row.
    key = F.concat(F.col("date").cast("string"), F.lit(" "), F.col("ticker")).alias("request_id")
    vector = F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features")
    rows = featured_rows(spark, tables_dir).select(key, "ticker", "date", "period", "drift_label", vector)
    model, scaler = load_autoencoder(spark, tables_dir)
    scored = score_valid(rows, load_profile(spark, tables_dir), model, scaler).select(
        "request_id", "ks_score", "psi_score", F.col("autoencoder_score").alias("ae_score")
    )
    scores = _written(scored.join(rows.select("request_id", "period", "drift_label"), "request_id"), f"{root}/scores")
    baseline = scores.where(F.col("period") == BASELINE)
    limits = {}
    for method in ("ks", "psi", "ae"):
        least = cumulative.exceeded_by_at_most(baseline, [], f"{method}_score", FALSE_ALARM_SHARE).first()
        limits[method] = least[0]
    known = scores.where(F.col("period") != "unknown")
    if None in limits.values():
        known, limits = known.where(F.lit(False)), dict.fromkeys(limits, 0.0)
    else:
        named = spark.range(1).select(*[F.lit(v).alias(f"{m}_threshold") for m, v in limits.items()])
        write_table(named, f"{root}/thresholds")
    standard = {"ks": scoring.KS_THRESHOLD, "psi": scoring.PSI_THRESHOLD, "ae": scoring.AE_THRESHOLD}
    return monitoring.vote_shares(known, limits, standard)
