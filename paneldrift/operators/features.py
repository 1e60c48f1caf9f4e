"""The feature build: base, structured and featured tables.

All per-ticker features are frames over a ticker's rows in date order. A ticker has at most one row
per trading day (about 6,500 over 25 years), however many tickers the panel has, so these frames are
bounded per task and never meet a hot key. ``base_table``, ``structured_table`` and ``featured_table``
state each stage with Spark's windows; ``panel_stages`` builds all three at once from arrays. The
load-log reduction pre-aggregates copies before its shuffle; the sector as-of lookup and the stages
then plan as a single exchange on ticker.

Cross-sectional means by (sector, day) are a partial aggregate whose result is bounded by
sectors x trading days, joined back to the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paneldrift.functions import series
from paneldrift.functions.windows import (
    change_ratio,
    entity_window,
    trail,
    with_full_frames,
)
from paneldrift.operators.calendars import assign_periods, label_regime
from paneldrift.schema import (
    BASE_COLUMNS,
    FEATURED_COLUMNS,
    PRICE_FIELDS,
    STRUCTURED_COLUMNS,
)
from paneldrift.session import ship_package
from paneldrift.sources.bars import complete_mask, latest_versions, prepare_bars

#: Added to a divisor that may be zero.
ZERO_GUARD = 1e-9
_SECTOR_T = T.StructType([T.StructField("sector", T.StringType())])


def attach_sector(bars: DataFrame, sectors: DataFrame, time: str = "date") -> DataFrame:
    """Each bar with the sector of its ticker's latest classification on or before the day.

    Bars without such a classification, or whose classification is NULL, are dropped. The lookup
    is an as-of merge: classification rows are interleaved with the bars of their ticker and the
    last one seen is carried forward, so no join and no pairing of rows takes place.
    """
    cols = [c for c in bars.columns]
    b = bars.withColumn("_kind", F.lit(1)).withColumn("_sector", F.lit(None).cast(_SECTOR_T))
    s = sectors.select(
        "ticker",
        F.col("as_of").alias(time),
        F.lit(0).alias("_kind"),
        F.struct("sector").alias("_sector"),
    )
    u = b.unionByName(s, allowMissingColumns=True)
    return _carry_sector(u, time).select(*cols, "sector")


def _carry_sector(u: DataFrame, time: str) -> DataFrame:
    w = (
        Window.partitionBy("ticker")
        .orderBy(time, "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = u.withColumn("_cur", F.last("_sector", ignorenulls=True).over(w))
    return carried.where((F.col("_kind") == 1) & F.col("_cur.sector").isNotNull()).withColumn(
        "sector", F.col("_cur.sector")
    )


def clean_bars_with_sector(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Load log -> current complete bars with their sector.

    Classification rows ride along with the bars. The load-log reduction (greatest ``loaded_at``
    per ticker and day) is a hash aggregate with map-side partial aggregation, so any number of
    redelivered copies of one bar collapse before they are shuffled. Only the reduced rows, at
    most one per ticker and day, are then exchanged by ticker for the as-of lookup and the windows
    of the feature build, which all share that one partitioning.
    """
    b = prepare_bars(bars).withColumn("_kind", F.lit(1)).withColumn(
        "_sector", F.lit(None).cast(_SECTOR_T)
    )
    s = sectors.select(
        "ticker",
        F.col("as_of").alias("date"),
        *[F.lit(None).cast("double").alias(f) for f in PRICE_FIELDS],
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        F.lit(0).alias("_kind"),
        F.struct("sector").alias("_sector"),
    )
    u = b.unionByName(s)
    latest = latest_versions(u, ["ticker", "date", "_kind"], "loaded_at", PRICE_FIELDS + ["_sector"])
    kept = latest.where((F.col("_kind") == 0) | complete_mask())
    return _carry_sector(kept, "date").select("ticker", "date", *PRICE_FIELDS, "sector")


def add_base_features(df: DataFrame, key: str = "ticker", time: str = "date") -> DataFrame:
    """daily_return, volatility_30d, ma_50, ma_200 and golden_cross over the rows given."""
    w = entity_window(key, time)
    df = with_full_frames(df.withColumn("daily_return", change_ratio("close", w)), w, {
        "volatility_30d": ("std", "daily_return", 30), "ma_50": ("mean", "close", 50), "ma_200": ("mean", "close", 200),
    })
    return df.withColumn(
        "golden_cross", F.when(F.col("ma_50") > F.col("ma_200"), 1).otherwise(0).cast("int")
    )


def base_from_clean(clean: DataFrame, regimes) -> DataFrame:
    """Base table from current complete bars that already carry their sector."""
    feats = add_base_features(clean)
    kept = feats.select(*[c for c in BASE_COLUMNS if c != "regime"]).dropna()
    return label_regime(kept, regimes).select(*BASE_COLUMNS)


def base_table(bars: DataFrame, sectors: DataFrame, regimes) -> DataFrame:
    """Raw load log -> one row per (ticker, day) with sector, return, volatility, averages and regime."""
    return base_from_clean(clean_bars_with_sector(bars, sectors), regimes)


def add_structured_features(df: DataFrame, key: str = "ticker", time: str = "date") -> DataFrame:
    """return_zscore, volatility_ratio and volume_zscore over the rows given."""
    w = entity_window(key, time)
    of = {"_return": "daily_return", "_volume": "volume"}
    frames = {f"{name}_{kind}": (kind, col, 60) for name, col in of.items() for kind in ("mean", "std")}
    df = with_full_frames(df, w, frames | {"_volatility": ("mean", "volatility_30d", 120)})
    zscore = lambda name: (F.col(of[name]) - F.col(f"{name}_mean")) / (F.col(f"{name}_std") + ZERO_GUARD)
    return df.withColumns({
        "return_zscore": zscore("_return"),
        "volatility_ratio": F.col("volatility_30d") / (F.col("_volatility") + ZERO_GUARD),
        "volume_zscore": zscore("_volume"),
    }).drop("_volatility", *frames)


def structured_table(base: DataFrame, periods) -> DataFrame:
    """Base rows with period, drift label and three z-score features; warm-up rows dropped."""
    df = add_structured_features(assign_periods(base, periods))
    return df.select(*STRUCTURED_COLUMNS).dropna()


def add_ticker_features(df: DataFrame, key: str | list[str] = "ticker", time: str = "date") -> DataFrame:
    """momentum_5d, momentum_20d, drawdown and volume_ratio over the rows given."""
    w = entity_window(key, time)
    peak = trail(F.max, "close", w, 30)
    avg_volume = trail(F.avg, "volume", w, 30)
    return (
        df.withColumn("momentum_5d", change_ratio("close", w, 5))
        .withColumn("momentum_20d", change_ratio("close", w, 20))
        .withColumn("drawdown", F.try_divide(F.col("close") - peak, peak))
        .withColumn("volume_ratio", F.try_divide(F.col("volume"), avg_volume + F.lit(1.0)))
    )


def sector_day_means(structured: DataFrame, group: str = "sector", time: str = "date") -> DataFrame:
    """Equal-weight mean return and volatility per (sector, day), with the member count."""
    return structured.groupBy(group, time).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("daily_return").alias("sector_avg_return"),
        F.avg("volatility_30d").alias("sector_avg_volatility"),
    )


def join_sector_means(
    rows: DataFrame, means: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    """Attach the (sector, day) means; ``broadcast`` only once the means' size is known."""
    m = means.select("sector", "date", "sector_avg_return", "sector_avg_volatility")
    if broadcast:
        m = F.broadcast(m)
    out = rows.join(m, ["sector", "date"], "left")
    return out.withColumn("return_vs_sector", F.col("daily_return") - F.col("sector_avg_return"))


def finish_featured(df: DataFrame) -> DataFrame:
    return df.select(*FEATURED_COLUMNS).dropna()


def featured_table(
    structured: DataFrame, means: DataFrame | None = None, broadcast_means: bool | None = None
) -> DataFrame:
    """The 13 drift features per (ticker, day) from structured rows.

    Sector means are taken over all structured rows, before the final drop of incomplete rows.
    """
    if means is None:
        means = sector_day_means(structured)
    with_ticker = add_ticker_features(structured)
    return finish_featured(join_sector_means(with_ticker, means, broadcast_means))


_STAGE_VALUES = [
    "daily_return", "volatility_30d", "ma_50", "ma_200", "return_zscore", "volatility_ratio", "volume_zscore",
    "momentum_5d", "momentum_20d", "drawdown", "volume_ratio",
]


def ticker_stages(bars: pa.Table) -> pa.Table:
    """Base rows of one ticker's complete bars, with the columns of all three stages.

    Each stage sees only the rows that the one before it keeps, as in ``base_table``, ``structured_table`` and
    ``featured_table``.
    """
    bars = bars.take(pc.sort_indices(bars, [("date", "ascending")], null_placement="at_start"))
    close, volume = bars["close"].to_numpy(), bars["volume"].to_numpy()
    with np.errstate(all="ignore"):
        returns = series.change_ratio(close)
        base = np.stack([returns, series.full_std(returns, 30), series.full_mean(close, 50), series.full_mean(close, 200)])
        kept = ~np.isnan(base).any(axis=0) & bars["date"].is_valid().to_numpy()
        bars, base, close, volume = bars.filter(pa.array(kept)), base[:, kept], close[kept], volume[kept]

        zscore = lambda x: (x - series.full_mean(x, 60)) / (series.full_std(x, 60) + ZERO_GUARD)
        structured = np.stack([zscore(base[0]), base[1] / (series.full_mean(base[1], 120) + ZERO_GUARD), zscore(volume)])
        within = ~np.isnan(structured).any(axis=0)

        close, volume = close[within], volume[within]
        peak = series.trail_max(close, 30)
        last = np.full((4, len(within)), np.nan)
        last[:, within] = [
            series.change_ratio(close, 5), series.change_ratio(close, 20), series.ratio(close - peak, peak),
            series.ratio(volume, series.trail_mean(volume, 30) + 1.0),
        ]
    for name, values in zip(_STAGE_VALUES, [*base, *structured, *last]):
        bars = bars.append_column(name, pa.array(values, from_pandas=True))
    return bars.append_column("golden_cross", pa.array((base[2] > base[3]).astype(np.int32))).append_column("in_structured", pa.array(within))


def panel_stages(bars: DataFrame, sectors: DataFrame, regimes, periods) -> DataFrame:
    """Base rows with every per-ticker column of the three stages, in one ticker-partitioned plan.

    ``in_structured`` flags the rows the structured table keeps; only they have the per-ticker columns of the
    featured stage. A ticker's bars, at most one a day, are worked through as whole arrays: Spark's windows would
    take a pass over them for every frame and lag. The sector means are left to be joined once the stage is
    materialised.
    """
    ship_package(bars.sparkSession)
    clean = clean_bars_with_sector(bars, sectors)
    schema = T.StructType([
        *clean.schema, *[T.StructField(c, T.DoubleType()) for c in _STAGE_VALUES],
        T.StructField("golden_cross", T.IntegerType()), T.StructField("in_structured", T.BooleanType()),
    ])
    return assign_periods(label_regime(clean.groupBy("ticker").applyInArrow(ticker_stages, schema), regimes), periods)
