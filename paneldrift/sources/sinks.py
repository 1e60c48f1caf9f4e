"""Sinks: overwriting Parquet tables, period splits and JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.session import run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared one and read back, so that later steps compute it once."""
    path = f"{run_dir(df.sparkSession, name)}/table"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines, one object per row, replacing a previous run's output."""
    df.write.mode("overwrite").json(path)


SPLITS = ("all", "baseline", "drift")


def split_filters(baseline: str = "baseline") -> dict[str, object]:
    return {
        "all": F.lit(True),
        "baseline": F.col("period") == baseline,
        "drift": F.col("drift_label") == 1,
    }


def write_splits(df: DataFrame, path: str, baseline: str = "baseline") -> dict[str, str]:
    """Write all rows, baseline rows and drift rows as three Parquet outputs.

    Each output is partitioned by ``drift_label`` and ``period``, so a reader of one period or
    label prunes to its folders. Returns the path of each split.
    """
    paths = {}
    for name, cond in split_filters(baseline).items():
        out = f"{path.rstrip('/')}/{name}"
        write_table(df.where(cond), out, partition_by=["drift_label", "period"])
        paths[name] = out
    return paths


def split_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows per (split, period) read back from written splits."""
    parts = []
    for name, path in paths.items():
        parts.append(
            # An empty split has no files to take the schema from.
            spark.read.schema("period string, drift_label int").parquet(path)
            .groupBy("period", "drift_label")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("split"), "period", "drift_label", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
