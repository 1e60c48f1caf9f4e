"""Written tables that cut lineage between the steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paneldrift.session import run_dir


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to the session's shared folder and read back.

    A lost executor then costs the tasks it was running, not the steps before them, and a value
    that later steps read twice is computed once.
    """
    path = f"{run_dir(spark, name)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
