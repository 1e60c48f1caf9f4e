"""Jobs over the bar panel: cleaning, calendars, the feature build and descriptive profiles.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that folder and returns a
DataFrame. Jobs that must leave a table behind write it first and return what they wrote, read back: under
``out_dir``, where a rerun replaces it, or else under a fresh folder in the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.operators import calendars, features, profile
from paneldrift.operators.calendars import collect_periods, collect_regimes
from paneldrift.plans.pipeline import (
    base_rows,
    build_from_dir,
    featured_rows,
    structured_rows,
)
from paneldrift.schema import BASE_COLUMNS, FEATURED_COLUMNS, FEATURES, PRICE_FIELDS, STRUCTURED_COLUMNS
from paneldrift.session import run_dir
from paneldrift.sources import bars as bar_ops
from paneldrift.sources.sinks import split_counts, write_splits, write_table
from paneldrift.sources.tables import read_table
from paneldrift.streaming.bars import read_current, upsert_batch

LATEST_COLUMNS = ["ticker", "date", *PRICE_FIELDS, "loaded_at"]


def latest_bars(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the load log into a table of the current version of each (ticker, day), and return that table.

    ``table`` names the folder of a table to keep up to date, also one that a stream of loads writes; without it
    a new one is written. A load that is interrupted is finished by the next one into the same table.
    """
    table = table or run_dir(spark, "latest-bars") + "/table"
    upsert_batch(read_table(spark, tables_dir, "bars"), table)
    return read_current(spark, table).select(*LATEST_COLUMNS)


def bar_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars dropped by the feature build as incomplete, with the reason."""
    return bar_ops.bar_quarantine(bar_ops.latest_bars(read_table(spark, tables_dir, "bars")))


def complete_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with all five price and volume fields present."""
    return bar_ops.complete_bars(bar_ops.latest_bars(read_table(spark, tables_dir, "bars")))


def bars_with_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete current bars with the sector in effect for their ticker on the day."""
    complete = bar_ops.complete_bars(
        bar_ops.latest_bars(read_table(spark, tables_dir, "bars"))
    )
    out = features.attach_sector(complete, read_table(spark, tables_dir, "sectors"))
    return out.select("ticker", "date", *PRICE_FIELDS, "sector")


def regime_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market regime of every distinct trading day of the load log."""
    days = calendars.distinct_days(read_table(spark, tables_dir, "bars"))
    return calendars.label_regime(days, read_table(spark, tables_dir, "regimes")).select("date", "regime")


def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named period and drift label of every distinct trading day, first match by priority."""
    days = calendars.distinct_days(read_table(spark, tables_dir, "bars"))
    out = calendars.assign_periods(days, read_table(spark, tables_dir, "periods"))
    return out.select("date", "period", "drift_label")


def _inputs(spark: SparkSession, tables_dir: str) -> dict:
    t = {n: read_table(spark, tables_dir, n) for n in ("bars", "sectors", "regimes", "periods")}
    t["regimes"] = collect_regimes(t["regimes"])
    t["periods"] = collect_periods(t["periods"])
    return t


def build_base_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the load log into the base table and write it as Parquet."""
    t = _inputs(spark, tables_dir)
    path = (out_dir or run_dir(spark, "base")) + "/base"
    write_table(features.base_table(t["bars"], t["sectors"], t["regimes"]), path)
    return spark.read.parquet(path).select(*BASE_COLUMNS)


def build_structured_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Structured table written once, then as all / baseline / drift splits."""
    t = _inputs(spark, tables_dir)
    root = out_dir or run_dir(spark, "structured")
    base = features.base_table(t["bars"], t["sectors"], t["regimes"])
    write_table(features.structured_table(base, t["periods"]), f"{root}/structured")
    structured = spark.read.parquet(f"{root}/structured")
    write_splits(structured, f"{root}/splits")
    return structured.select(*STRUCTURED_COLUMNS)


def build_featured_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the feature build and return the written featured table."""
    tables = build_from_dir(spark, tables_dir, "featured", out_dir=out_dir)
    return tables.read(spark, "featured").select(*FEATURED_COLUMNS)


def featured_from_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole build in one job: base, structured, featured and featured splits, all written."""
    tables = build_from_dir(spark, tables_dir, "featured-from-bars", featured_splits=True, out_dir=out_dir)
    return tables.read(spark, "featured").select(*FEATURED_COLUMNS)


def write_period_splits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the structured table as all / baseline / drift splits; rows per split and period."""
    root = out_dir or run_dir(spark, "period-splits")
    paths = write_splits(structured_rows(spark, tables_dir), f"{root}/splits")
    return split_counts(spark, paths).select("split", "period", "drift_label", "rows")


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, ticker count and date range of the base and structured tables."""
    return profile.dataset_profile(
        {"base": base_rows(spark, tables_dir), "structured": structured_rows(spark, tables_dir)}
    )


def regime_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(base_rows(spark, tables_dir), "regime")


def sector_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(base_rows(spark, tables_dir), "sector")


def drift_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(featured_rows(spark, tables_dir), "drift_label")


def period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.period_counts(structured_rows(spark, tables_dir))


def regime_return_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.return_histogram(base_rows(spark, tables_dir))


def bear_sector_returns(spark: SparkSession, tables_dir: str, regime: str = "bear") -> DataFrame:
    return profile.sector_returns(base_rows(spark, tables_dir), regime)


CORRELATION_COLUMNS = ["daily_return", "volatility_30d", "ma_50", "ma_200", "golden_cross", "volume"]


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(base_rows(spark, tables_dir), CORRELATION_COLUMNS)


class DatasetCheckFailed(RuntimeError):
    pass


def dataset_check(
    spark: SparkSession, tables_dir: str, min_rows: int = 400000, fail: bool = False
) -> DataFrame:
    """Checks of the featured table, written before the verdict; ``fail`` raises on a failure."""
    checks = profile.check_dataset(featured_rows(spark, tables_dir), min_rows)
    path = run_dir(spark, "dataset-check") + "/checks"
    write_table(checks, path)
    out = spark.read.parquet(path).select("check", "passed", "value")
    if fail:
        failed = [r["check"] for r in out.where(~F.col("passed")).collect()]
        if failed:
            raise DatasetCheckFailed(f"dataset checks failed: {', '.join(failed)}")
    return out


def period_feature_rows(spark: SparkSession, tables_dir: str, period: str = "baseline") -> DataFrame:
    from paneldrift.operators.drift import period_feature_rows as rows_of

    return rows_of(featured_rows(spark, tables_dir), period, FEATURES)


def sector_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.sector_daily_means(structured_rows(spark, tables_dir))


def ticker_close_series(spark: SparkSession, tables_dir: str, ticker: str = "ZKV") -> DataFrame:
    periods = collect_periods(read_table(spark, tables_dir, "periods"))
    return profile.entity_series(base_rows(spark, tables_dir), periods, ticker)
