"""Keep the featured table up to date from a stream of bar loads.

A load changes rows of a ticker from its first changed day on. Only these are computed again, from as many
earlier rows as the longest frames reach back; rows that differ from the stored ones name the months to rewrite.
A month's sector means and featured rows follow from its stored stage rows alone, so rows of other tickers in
the same sector follow too, and all other months stay as they are.

The folder of the table holds ``bars`` (current versions), ``stages`` (every base row with its per-ticker
features) and ``featured``. A batch and the result of each step are staged before a table changes, so that
one that was interrupted anywhere is finished from what it had staged before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paneldrift.operators.features import (
    clean_bars_with_sector, finish_featured, join_sector_means, panel_stages, sector_day_means,
)
from paneldrift.schema import BARS_SCHEMA, FEATURED_COLUMNS, PRICE_FIELDS, STRUCTURED_COLUMNS
from paneldrift.session import path_exists
from paneldrift.sources.bars import latest_versions, prepare_bars
from paneldrift.sources.sinks import write_table
from paneldrift.streaming.bars import TABLE_SCHEMA, upsert_batch
from paneldrift.streaming.changes import change, finish_change

#: Earlier rows that the longest frame over structured rows, base rows and bars reaches back to.
STRUCTURED_REACH, BASE_REACH, BAR_REACH = 30, 120, 200
STAGE_COLUMNS = [*STRUCTURED_COLUMNS, "in_structured", "momentum_5d", "momentum_20d", "drawdown", "volume_ratio"]

_KINDS = {
    "date": T.DateType(), "in_structured": T.BooleanType(),
    **dict.fromkeys(("ticker", "sector", "regime", "period"), T.StringType()),
    **dict.fromkeys(("golden_cross", "drift_label", "month"), T.IntegerType()),
}


def _schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _KINDS.get(c, T.DoubleType())) for c in [*columns, "month"]])


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path`` without the rows that hold the place of empty months; no rows before the first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where("ticker IS NOT NULL")


def read_featured(spark: SparkSession, table: str) -> DataFrame:
    """The featured table that the batches keep up to date."""
    return _read(spark, f"{table}/featured", _schema(FEATURED_COLUMNS)).select(*FEATURED_COLUMNS)


def changed_from(batch: DataFrame, current: DataFrame) -> DataFrame:
    """First changed day (``start``) of each ticker whose current bars ``batch`` changes."""
    values = F.struct(*PRICE_FIELDS)
    new = latest_versions(prepare_bars(batch), ["ticker", "date"], "loaded_at", PRICE_FIELDS)
    old = current.select("ticker", "date", values.alias("old"), F.col("loaded_at").alias("old_at"))
    changed = F.col("old_at").isNull() | ((F.col("loaded_at") > F.col("old_at")) & ~values.eqNullSafe(F.col("old")))
    return new.join(old, ["ticker", "date"], "left").where(changed).groupBy("ticker").agg(F.min("date").alias("start"))


def moved_back(starts: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """Each ticker's ``start`` moved back by ``n`` of its ``rows``; NULL, its very beginning, if it has fewer."""
    back = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    nth = rows.select("ticker", "date").join(starts, "ticker").where("date < start").withColumn("back", back).where(F.col("back") == n)
    return starts.select("ticker").join(nth.select("ticker", F.col("date").alias("start")), "ticker", "left")


def recomputed_stages(bars: DataFrame, stages: DataFrame, starts: DataFrame, sectors: DataFrame, regimes, periods) -> DataFrame:
    """Stage rows of the tickers in ``starts`` from their first changed day on."""
    loads = bars.withColumnRenamed("date", "trade_date").join(starts.select("ticker"), "ticker", "left_semi")
    reach = moved_back(starts, stages.where("in_structured"), STRUCTURED_REACH)
    reach = moved_back(reach, stages, BASE_REACH)
    reach = moved_back(reach, clean_bars_with_sector(loads, sectors), BAR_REACH).withColumnRenamed("start", "reach")
    needed = loads.join(reach, "ticker").where("reach IS NULL OR trade_date >= reach").select(*loads.columns)
    rows = panel_stages(needed, sectors, regimes, periods).join(starts, "ticker").where("date >= start")
    return rows.select(*STAGE_COLUMNS, (F.year("date") * 100 + F.month("date")).alias("month"))


def _same(column: str) -> Column:
    """Whether old and new value agree but for rounding."""
    new, old = F.col(f"new.{column}"), F.col(f"old.{column}")
    if column in _KINDS:
        return new.eqNullSafe(old)
    close = F.abs(new - old) <= 1e-10 * F.greatest(F.abs(new), F.abs(old)) + 1e-13
    return new.eqNullSafe(old) | F.coalesce(close, F.lit(False))


def changed_months(new: DataFrame, old: DataFrame) -> list[int]:
    """Months in which a row of ``new`` differs from that of ``old``, or only one of them has it."""
    pairs = new.alias("new").join(old.alias("old"), ["ticker", "date"], "full")
    differs = ~reduce(lambda a, b: a & b, [_same(c) for c in STAGE_COLUMNS if c not in ("ticker", "date")])
    months = pairs.where(differs).select(F.coalesce("new.month", "old.month").alias("month")).distinct()
    return sorted(r["month"] for r in months.collect())


def replace_months(spark: SparkSession, staging: str, path: str, schema: T.StructType) -> None:
    """Replace the months of the table at ``path`` that the staged rows belong to."""
    (
        spark.read.schema(schema).parquet(staging).repartition("month")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    )


def update_features(batch: DataFrame, table: str, sectors: DataFrame, regimes, periods) -> None:
    """Bring the featured table under ``table`` up to date with one batch of raw bar loads.

    Redelivered bars and versions older than the current one change nothing. A batch that was interrupted is
    finished before the next one begins.
    """
    spark = batch.sparkSession
    apply = lambda staging: _apply_loads(spark, table, staging, sectors, regimes, periods)
    finish_change(spark, table, apply)
    change(spark, table, lambda staging: write_table(batch, f"{staging}/loads"), apply)


def _apply_loads(spark: SparkSession, table: str, staging: str, sectors: DataFrame, regimes, periods) -> None:
    """Apply the loads staged under ``staging``; steps whose results are staged too are not repeated."""
    batch = spark.read.parquet(f"{staging}/loads")
    stage_schema, featured_schema = _schema(STAGE_COLUMNS), _schema(FEATURED_COLUMNS)

    def staged(name: str, schema: T.StructType | str, make: Callable[[], DataFrame]) -> DataFrame:
        if not path_exists(spark, f"{staging}/{name}/_SUCCESS"):
            write_table(make(), f"{staging}/{name}")
        return spark.read.schema(schema).parquet(f"{staging}/{name}")

    def current_bars() -> DataFrame:
        return _read(spark, f"{table}/bars/current", TABLE_SCHEMA)

    def with_places(rows: DataFrame, months: list[int]) -> DataFrame:
        """A row without a ticker for each month, so that a month that lost all its rows is replaced too."""
        places = spark.createDataFrame([(m,) for m in months], "month int")
        return rows.unionByName(places, allowMissingColumns=True)

    def merged_stages() -> DataFrame:
        old = _read(spark, f"{table}/stages", stage_schema)
        after = F.col("start").isNotNull() & (F.col("date") >= F.col("start"))
        old = old.join(starts, "ticker", "left").withColumn("replaced", after).drop("start")
        months = changed_months(new, old.where("replaced"))
        kept = old.where(~F.col("replaced")).drop("replaced").unionByName(new)
        return with_places(kept.where(F.col("month").isin(months)), months)

    def featured() -> DataFrame:
        months = [r["month"] for r in stages.select("month").distinct().collect()]
        rows = stages.where("in_structured")
        found = finish_featured(join_sector_means(rows, sector_day_means(rows)))
        return with_places(found.withColumn("month", F.year("date") * 100 + F.month("date")), months)

    starts = staged("changes", "ticker string, start date", lambda: changed_from(batch, current_bars()))
    upsert_batch(batch, f"{table}/bars")
    if not starts.isEmpty():
        new = staged("recomputed", stage_schema, lambda: recomputed_stages(
            current_bars(), _read(spark, f"{table}/stages", stage_schema), starts, sectors, regimes, periods))
        stages = staged("stages", stage_schema, merged_stages)
        replace_months(spark, f"{staging}/stages", f"{table}/stages", stage_schema)
        staged("featured", featured_schema, featured)
        replace_months(spark, f"{staging}/featured", f"{table}/featured", featured_schema)


def start_featured_stream(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str,
    sectors: DataFrame, regimes: list[dict], periods: list[dict], files_per_batch: int = 1,
) -> StreamingQuery:
    """Bring the featured table up to date with all bar-load files in ``source_dir`` not yet processed, then stop."""
    stream = spark.readStream.schema(BARS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: update_features(df, table, sectors, regimes, periods))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
