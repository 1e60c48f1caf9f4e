"""Descriptive aggregates of the panel: sizes, counts, histograms, correlations and checks."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneldrift.functions.binning import bin_index, edge
from paneldrift.operators.calendars import drift_span_expr


def dataset_profile(tables: dict[str, DataFrame], key: str = "ticker", time: str = "date") -> DataFrame:
    """Rows, column count, distinct keys and date range of each named table."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(key).alias("tickers"),
                F.min(time).alias("first_date"),
                F.max(time).alias("last_date"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(df.columns)).cast("int").alias("columns"),
                "tickers",
                "first_date",
                "last_date",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Rows per non-null value of ``col``, most frequent first."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(col))
    )


def period_counts(structured: DataFrame) -> DataFrame:
    return structured.groupBy("period", "drift_label").agg(F.count(F.lit(1)).alias("rows"))


def return_histogram(
    df: DataFrame,
    by: str = "regime",
    value: str = "daily_return",
    lo: float = -0.2,
    hi: float = 0.2,
    bins: int = 100,
) -> DataFrame:
    """Per group: the mean and an equal-width histogram of ``value`` within ``[lo, hi]``.

    The bins span each group's own min and max of the kept values; empty bins count 0.
    """
    kept = df.where((F.col(value) >= lo) & (F.col(value) <= hi)).select(by, value)
    stats = kept.groupBy(by).agg(
        F.min(value).alias("g_lo"), F.max(value).alias("g_hi"), F.avg(value).alias("mean_return")
    )
    binned = kept.join(F.broadcast(stats.select(by, "g_lo", "g_hi")), by).select(
        by, bin_index(F.col(value), F.col("g_lo"), F.col("g_hi"), bins).alias("bin")
    )
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    edges = F.array(*[edge(F.col("g_lo"), F.col("g_hi"), i, bins) for i in range(bins + 1)])
    out = grid.join(counts, [by, "bin"], "left").select(
        by,
        F.col("bin").cast("int").alias("bin"),
        F.element_at(edges, F.col("bin") + 1).alias("bin_low"),
        F.element_at(edges, F.col("bin") + 2).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean_return",
    )
    return out


def sector_returns(df: DataFrame, regime: str = "bear") -> DataFrame:
    """Mean daily return per sector within one regime, ascending, with its sign."""
    return (
        df.where(F.col("regime") == regime)
        .groupBy("sector")
        .agg(F.avg("daily_return").alias("mean_return"))
        .select("sector", "mean_return", (F.col("mean_return") < 0).alias("negative"))
        .orderBy("mean_return", "sector")
    )


def _pair_corr(a: str, b: str) -> Column:
    both = F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(F.col(a).cast("double")) & ~F.isnan(F.col(b).cast("double"))
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    if a == b:
        var = F.var_samp(x)
        return F.when(var > 0, F.lit(1.0))
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r of every ordered pair of ``cols`` in one aggregation.

    NULL when either column is constant over the shared rows or fewer than two remain.
    """
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    agg = df.agg(*[_pair_corr(cols[i], cols[j]).alias(f"r_{i}_{j}") for i, j in pairs])
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"r_{lo}_{hi}").alias("r")))
    return agg.select(F.inline(F.array(*entries)))


def check_dataset(
    df: DataFrame, min_rows: int = 400000, required: tuple[str, ...] = ("drift_label", "period")
) -> DataFrame:
    """Pass/fail rows: enough rows, and the label and period columns present."""
    n = df.agg(F.count(F.lit(1)).alias("value"))
    first = n.select(F.lit("min_rows").alias("check"), (F.col("value") > min_rows).alias("passed"), F.col("value").cast("long"))
    spark = df.sparkSession
    rest = spark.createDataFrame(
        [(f"has_{c}", c in df.columns, 1 if c in df.columns else 0) for c in required],
        "check string, passed boolean, value bigint",
    )
    return first.unionByName(rest)


def entity_series(base: DataFrame, periods: list[dict], ticker: str = "ZKV") -> DataFrame:
    """One ticker's close and volatility in date order, tagged with the drift period of each day."""
    return (
        base.where(F.col("ticker") == ticker)
        .select("date", "close", "volatility_30d", drift_span_expr(periods, F.col("date")).alias("span"))
        .orderBy("date")
    )


def sector_daily_means(structured: DataFrame) -> DataFrame:
    return structured.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("daily_return").alias("sector_avg_return"),
        F.avg("volatility_30d").alias("sector_avg_volatility"),
    )
