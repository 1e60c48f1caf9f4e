"""Keep a table of current bar versions up to date from a stream of bar loads.

Each micro-batch is reduced to its latest version per (ticker, day) and upserted into a Parquet
table partitioned by year of the trading day and hash bucket of the ticker: only the partitions the
batch touches are read, merged by the greatest ``loaded_at`` and rewritten with dynamic partition
overwrite. The merge is idempotent and order-free (a max), so an older load never replaces a newer
one and a redelivery changes nothing. The merged rows are staged before any partition is replaced: an
upsert that was interrupted while replacing them is finished by the next one from the staged rows, which
include those of partitions that are already gone. Progress is checkpointed by the streaming query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paneldrift.schema import BARS_SCHEMA, PRICE_FIELDS
from paneldrift.session import path_exists
from paneldrift.sources.bars import latest_versions, prepare_bars
from paneldrift.streaming.changes import change, finish_change

TABLE_COLUMNS = ["ticker", "date", *PRICE_FIELDS, "loaded_at"]
DEFAULT_BUCKETS = 8
PARTITIONS = ["year", "bucket"]
TABLE_SCHEMA = (
    "ticker string, date date, open double, high double, low double, close double, "
    "volume double, loaded_at timestamp_ntz, year int, bucket int"
)


def _partitioned(rows: DataFrame, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int")
    return rows.withColumns({"year": F.year("date"), "bucket": bucket})


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current-version table written by the upserts."""
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{table}/current").select(
        "ticker", "date", *PRICE_FIELDS, F.col("loaded_at").cast("timestamp").alias("loaded_at")
    )


def upsert_batch(batch: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge raw bar loads into the table under ``table``; loads that it already has change nothing."""
    spark = batch.sparkSession
    current_path = f"{table}/current"
    apply = lambda staged: replace_partitions(spark, staged, current_path)
    finish_change(spark, table, apply)

    incoming = _partitioned(latest_versions(prepare_bars(batch), ["ticker", "date"], "loaded_at", PRICE_FIELDS), buckets)
    touched = [tuple(r) for r in incoming.select(*PARTITIONS).distinct().collect()]
    exists = path_exists(spark, current_path)
    if exists and not touched:
        return
    merged = incoming
    if exists:
        current = spark.read.schema(TABLE_SCHEMA).parquet(current_path)
        years, numbers = ({t[i] for t in touched} for i in range(2))
        merged = incoming.unionByName(current.where(F.col("year").isin(years) & F.col("bucket").isin(numbers)))
    merged = _partitioned(latest_versions(merged, ["ticker", "date"], "loaded_at", PRICE_FIELDS), buckets)
    change(spark, table, merged.write.parquet, apply)


def replace_partitions(spark: SparkSession, staging: str, current_path: str) -> None:
    """Replace the partitions of the table that the staged rows belong to."""
    (
        spark.read.parquet(staging).select(*TABLE_COLUMNS, *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(current_path)
    )


def start_latest_bars_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream bar-load files from ``source_dir`` into the current-version table."""
    stream = (
        spark.readStream.schema(BARS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: upsert_batch(df, table, buckets)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
