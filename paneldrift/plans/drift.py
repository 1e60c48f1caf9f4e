"""Jobs that test every period of the calendar against the baseline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.operators import drift
from paneldrift.operators.calendars import collect_periods
from paneldrift.plans.pipeline import build_from_dir, featured_rows
from paneldrift.schema import FEATURES
from paneldrift.session import run_dir
from paneldrift.sources.sinks import staged, write_json, write_table
from paneldrift.sources.tables import read_table

BASELINE = "baseline"


def tested_periods(spark: SparkSession, tables_dir: str, baseline: str = BASELINE) -> list[str]:
    """Periods of the calendar other than the baseline, in priority order."""
    return [p["period"] for p in collect_periods(read_table(spark, tables_dir, "periods")) if p["period"] != baseline]


def period_labels_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "periods").select("period", "drift_label")


def counts_for(
    spark: SparkSession, featured: DataFrame, tables_dir: str, group: list[str] | None = None
) -> drift.SampleCounts:
    """The per-value sample counts, written once; KS, PSI and their summaries all read them."""
    sc = drift.sample_counts(featured, tested_periods(spark, tables_dir), BASELINE, FEATURES, group=group)
    return replace(sc, counts=staged(sc.counts, "sample-counts"))


def ks_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact two-sample KS statistic per tested period and feature."""
    sc = counts_for(spark, featured_rows(spark, tables_dir), tables_dir)
    return drift.ks_statistics(sc)


def ks_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS statistic with its asymptotic p-value and a drift flag at alpha 0.05."""
    out = drift.ks_tests(ks_statistics(spark, tables_dir))
    return out.select("period", "feature", "ks_statistic", "p_value", "drift")


def psi_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    sc = counts_for(spark, featured_rows(spark, tables_dir), tables_dir)
    return drift.psi_histograms(sc)


def psi_scores_of(spark: SparkSession, featured: DataFrame, tables_dir: str) -> DataFrame:
    """PSI per tested period and feature of one version of the featured table."""
    return drift.psi_scores(drift.psi_histograms(counts_for(spark, featured, tables_dir)))


def psi_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.psi_scores(psi_histograms(spark, tables_dir))


def _report_parts(spark: SparkSession, featured: DataFrame, tables_dir: str, group=None):
    sc = counts_for(spark, featured, tables_dir, group=group)
    ks = drift.ks_tests(drift.ks_statistics(sc))
    psi = drift.psi_scores(drift.psi_histograms(sc), group=group)
    return ks, psi


SUMMARY_COLUMNS = [
    "period", "drift_label", "n_samples", "mean_ks_statistic", "mean_psi",
    "pct_features_drift_ks", "pct_features_drift_psi", "drift_detected_ks", "drift_detected_psi",
]


def _write_report(spark: SparkSession, featured: DataFrame, tables_dir: str, name: str) -> DataFrame:
    ks, psi = _report_parts(spark, featured, tables_dir)
    root = run_dir(spark, name)
    write_table(ks, f"{root}/ks")
    write_table(psi, f"{root}/psi")
    ks_r, psi_r = spark.read.parquet(f"{root}/ks"), spark.read.parquet(f"{root}/psi")
    summary = drift.drift_summary(ks_r, psi_r, period_labels_table(spark, tables_dir))
    write_table(summary.select(*SUMMARY_COLUMNS), f"{root}/summary")
    summary_r = spark.read.parquet(f"{root}/summary")
    write_json(drift.nested_report(ks_r, psi_r, summary_r), f"{root}/report_json")
    return summary_r.select(*SUMMARY_COLUMNS)


def statistical_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tested period: KS and PSI over the 13 features and their verdicts; JSON report written."""
    return _write_report(spark, featured_rows(spark, tables_dir), tables_dir, "drift-report")


def drift_report_from_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw bars to per-period verdicts in one job: build, write the featured table, test."""
    tables = build_from_dir(spark, tables_dir, "drift-from-bars")
    return _write_report(spark, tables.read(spark, "featured"), tables_dir, "drift-from-bars-report")


def drift_report_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drift report as one nested record per period, written as JSON lines."""
    ks, psi = _report_parts(spark, featured_rows(spark, tables_dir), tables_dir)
    summary = drift.drift_summary(ks, psi)
    nested = drift.nested_report(ks, psi, summary)
    path = run_dir(spark, "drift-nested") + "/report_json"
    write_json(nested, path)
    return nested


def sector_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drift summary within each sector, against that sector's own baseline."""
    ks, psi = _report_parts(spark, featured_rows(spark, tables_dir), tables_dir, group=["sector"])
    out = drift.drift_summary(ks, psi, group=["sector"])
    return out.select(
        "sector", "period", "n_samples", "mean_ks_statistic", "mean_psi",
        "pct_features_drift_ks", "pct_features_drift_psi",
    )


def ticker_drift_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean KS over features per ticker and period against the ticker's own baseline."""
    sc = counts_for(spark, featured_rows(spark, tables_dir), tables_dir, group=["ticker"])
    ks = drift.ks_statistics(sc)
    order = F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature"))
    return ks.groupBy("ticker", "period").agg(
        F.max("n_current").alias("n_samples"),
        F.avg("ks_statistic").alias("mean_ks_statistic"),
        F.max(F.struct(F.col("ks_statistic"), (-order).alias("o"), F.col("feature"))).alias("_m"),
    ).select("ticker", "period", "n_samples", "mean_ks_statistic", F.col("_m.feature").alias("max_ks_feature"))


def approx_ks_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS statistics from one quantile sketch per sample, within 0.005 of the exact value."""
    return drift.approx_ks_statistics(
        featured_rows(spark, tables_dir), tested_periods(spark, tables_dir), BASELINE, FEATURES
    )


def period_psi_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tested period, how many features have no, moderate or significant PSI drift."""
    return drift.psi_band_counts(psi_scores(spark, tables_dir)).select(
        "period", "features", "none", "moderate", "significant", "mean_psi"
    )


def ticker_psi_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean PSI over the features per ticker and tested period, against the ticker's own baseline.

    Complements the KS ranking with a binned test; the per-ticker ranges are as many as tickers,
    so they are joined without a broadcast.
    """
    sc = counts_for(spark, featured_rows(spark, tables_dir), tables_dir, group=["ticker"])
    psi = drift.psi_scores(drift.psi_histograms(sc, broadcast_ranges=False), group=["ticker"])
    return psi.groupBy("ticker", "period").agg(
        F.avg("psi").alias("mean_psi"),
        F.count_if(F.col("drift")).alias("features_drifted"),
    )
