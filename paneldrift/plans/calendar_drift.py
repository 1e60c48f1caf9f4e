"""Drift by calendar quarter: when, between the labelled periods, the features start to move.

Every featured row outside the baseline period is tested in the calendar quarter of its date,
against the written baseline profile that request scoring also uses, by the exact KS test and
PSI of each of the 13 features. The summary per quarter matches the period report's, and names
the labelled periods (or ``unknown``) that the quarter's rows fall in.

The sector view does the same within each sector, against that sector's own baseline rows, to
show which sectors start drifting first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.operators import calendar_drift as cd
from paneldrift.operators import drift
from paneldrift.plans.drift import BASELINE
from paneldrift.plans.pipeline import featured_rows
from paneldrift.plans.scoring import load_profile
from paneldrift.schema import FEATURES
from paneldrift.session import run_dir
from paneldrift.sources.sinks import write_table

SECTOR = ["sector"]

QUARTER_COLUMNS = [
    "quarter", "periods", "n_samples", "mean_ks_statistic", "mean_psi",
    "pct_features_drift_ks", "pct_features_drift_psi", "drift_detected_ks", "drift_detected_psi",
]


def quarterly_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar quarter outside the baseline: KS and PSI summary against the baseline."""
    featured = featured_rows(spark, tables_dir)
    rows = featured.where(F.col("period") != BASELINE)
    root = run_dir(spark, "quarterly-drift")
    counts_path = f"{root}/counts"
    write_table(cd.sample_value_counts(rows, cd.quarter_label(F.col("date")), FEATURES), counts_path)
    counts = spark.read.parquet(counts_path)
    profile = load_profile(spark, tables_dir)
    ks = drift.ks_tests(cd.ks_against_profile(counts, profile)).withColumnRenamed("sample", "period")
    psi = cd.psi_against_profile(counts, profile).withColumnRenamed("sample", "period")
    summary = drift.drift_summary(ks, psi).withColumnRenamed("period", "quarter")
    periods = rows.groupBy(cd.quarter_label(F.col("date")).alias("quarter")).agg(
        F.array_join(F.array_sort(F.collect_set("period")), ",").alias("periods")
    )
    write_table(summary.join(periods, "quarter").select(*QUARTER_COLUMNS), f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")


def sector_quarterly_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and calendar quarter outside the baseline: KS and PSI summary against that
    sector's own baseline."""
    featured = featured_rows(spark, tables_dir)
    rows = featured.where(F.col("period") != BASELINE)
    root = run_dir(spark, "sector-quarterly-drift")
    prof = cd.group_baseline_profile(featured.where(F.col("period") == BASELINE), SECTOR, FEATURES)
    write_table(prof.values, f"{root}/baseline_values")
    write_table(prof.summary, f"{root}/baseline_summary")
    profile = cd.BaselineProfile(
        spark.read.parquet(f"{root}/baseline_summary"),
        spark.read.parquet(f"{root}/baseline_values"),
        list(FEATURES),
    )
    write_table(cd.sample_value_counts(rows, cd.quarter_label(F.col("date")), FEATURES, SECTOR), f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")
    ks = drift.ks_tests(cd.ks_against_profile(counts, profile, group=SECTOR)).withColumnRenamed("sample", "period")
    psi = cd.psi_against_profile(counts, profile, group=SECTOR).withColumnRenamed("sample", "period")
    summary = drift.drift_summary(ks, psi, group=SECTOR).withColumnRenamed("period", "quarter")
    periods = rows.groupBy("sector", cd.quarter_label(F.col("date")).alias("quarter")).agg(
        F.array_join(F.array_sort(F.collect_set("period")), ",").alias("periods")
    )
    write_table(summary.join(periods, ["sector", "quarter"]).select("sector", *QUARTER_COLUMNS), f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")
