"""Declared schemas of the input tables and the fixed feature order."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 drift features, in the order models and requests use them.
FEATURES = [
    "daily_return",
    "volatility_30d",
    "return_zscore",
    "volatility_ratio",
    "volume_zscore",
    "momentum_5d",
    "momentum_20d",
    "drawdown",
    "volume_ratio",
    "sector_avg_return",
    "sector_avg_volatility",
    "return_vs_sector",
    "golden_cross",
]

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]

BARS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SECTORS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("as_of", T.DateType()),
    ]
)

PERIODS_SCHEMA = T.StructType(
    [
        T.StructField("ord", T.IntegerType()),
        T.StructField("period", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("drift_label", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

REGIMES_SCHEMA = T.StructType(
    [
        T.StructField("ord", T.IntegerType()),
        T.StructField("before_date", T.DateType()),
        T.StructField("regime", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("caller", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "bars": BARS_SCHEMA,
    "sectors": SECTORS_SCHEMA,
    "periods": PERIODS_SCHEMA,
    "regimes": REGIMES_SCHEMA,
    "requests": REQUESTS_SCHEMA,
}

BASE_COLUMNS = [
    "date", "ticker", "open", "high", "low", "close", "volume", "sector",
    "daily_return", "volatility_30d", "ma_50", "ma_200", "golden_cross", "regime",
]

STRUCTURED_COLUMNS = BASE_COLUMNS + [
    "period", "drift_label", "return_zscore", "volatility_ratio", "volume_zscore",
]

FEATURED_COLUMNS = [
    "date", "ticker", "sector", "period", "drift_label", "close",
    "daily_return", "volatility_30d", "return_zscore", "volatility_ratio", "volume_zscore",
    "momentum_5d", "momentum_20d", "drawdown", "volume_ratio",
    "sector_avg_return", "sector_avg_volatility", "return_vs_sector", "golden_cross",
]
