"""The materialised feature build: base, structured and featured tables written once.

The whole per-ticker chain (load-log reduction, sector as-of, the windows of all three stages)
runs as one plan with one exchange on ticker and is written once as a stage table. The base and
structured tables are column projections of it; the featured table joins the (sector, day) means,
broadcast only after their row count has been checked. Every output is a Parquet table in the
run's folder under the shared checkpoint directory, so later jobs read a materialised table and
a lost executor never forces the window chain to be recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.operators.calendars import collect_periods, collect_regimes
from paneldrift.operators.features import (
    finish_featured,
    join_sector_means,
    panel_stages,
    sector_day_means,
)
from paneldrift.schema import BASE_COLUMNS, STRUCTURED_COLUMNS
from paneldrift.session import broadcast_threshold, run_dir, tables_version
from paneldrift.sources.sinks import write_splits, write_table
from paneldrift.sources.tables import read_table

# Bytes per (sector, day) row of the means table, used against the broadcast threshold.
SECTOR_MEANS_ROW_BYTES = 96


@dataclass
class FeatureTables:
    root: str
    base: str
    structured: str
    featured: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(getattr(self, name))


def build_feature_tables(
    spark: SparkSession,
    bars: DataFrame,
    sectors: DataFrame,
    regimes,
    periods,
    out_dir: str,
    featured_splits: bool = False,
) -> FeatureTables:
    """Write base, structured and featured tables under ``out_dir`` (overwriting)."""
    root = out_dir.rstrip("/")
    stages_path = f"{root}/stages"
    write_table(panel_stages(bars, sectors, regimes, periods), stages_path)
    stages = spark.read.parquet(stages_path)

    paths = FeatureTables(root, f"{root}/base", f"{root}/structured", f"{root}/featured")
    write_table(stages.select(*BASE_COLUMNS), paths.base)
    structured_rows = stages.where(F.col("in_structured"))
    write_table(structured_rows.select(*STRUCTURED_COLUMNS), paths.structured)

    means = sector_day_means(structured_rows)
    groups = means.count()
    fits = groups * SECTOR_MEANS_ROW_BYTES <= broadcast_threshold(spark)
    featured = finish_featured(join_sector_means(structured_rows, means, broadcast=fits))
    write_table(featured, paths.featured)
    if featured_splits:
        write_splits(spark.read.parquet(paths.featured), f"{root}/featured_splits")
    return paths


def build_from_dir(
    spark: SparkSession,
    tables_dir: str,
    name: str = "features",
    featured_splits: bool = False,
    out_dir: str | None = None,
) -> FeatureTables:
    """Run the feature build on the tables of ``tables_dir`` into ``out_dir`` or a fresh run folder.

    Tables in a fresh folder become the session's tables for ``tables_dir``, so that later jobs read them
    instead of building them again. Those in ``out_dir`` do not: a later run may replace them.
    """
    t = {n: read_table(spark, tables_dir, n) for n in ("bars", "sectors", "regimes", "periods")}
    tables = build_feature_tables(
        spark,
        t["bars"],
        t["sectors"],
        collect_regimes(t["regimes"]),
        collect_periods(t["periods"]),
        out_dir or run_dir(spark, name),
        featured_splits=featured_splits,
    )
    if not out_dir:
        _BUILT[tables_version(spark, tables_dir)] = tables
    return tables


_BUILT: dict[tuple, FeatureTables] = {}


def feature_tables(spark: SparkSession, tables_dir: str) -> FeatureTables:
    """The session's materialised feature tables for ``tables_dir``, built on first use."""
    key = tables_version(spark, tables_dir)
    return _BUILT[key] if key in _BUILT else build_from_dir(spark, tables_dir)


def featured_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_tables(spark, tables_dir).read(spark, "featured")


def base_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_tables(spark, tables_dir).read(spark, "base")


def structured_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_tables(spark, tables_dir).read(spark, "structured")
