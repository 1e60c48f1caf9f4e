"""From the raw bar load log to current, complete bars.

The load log holds every delivery of a bar: identical redeliveries, restatements with a later
``loaded_at`` and rows that arrive weeks late, in load order. The current version of a
(ticker, day) is the delivery with the greatest ``loaded_at``. The reduction is a single hash
aggregate on the key, so it is insensitive to input order and repetition, and the optional
pre-partitioning by ticker lets the per-ticker windows that follow reuse its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneldrift.schema import PRICE_FIELDS


def nan_to_null(c: str | Column) -> Column:
    """NULL where the value is NaN, else the value (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def prepare_bars(bars: DataFrame, fields: list[str] = PRICE_FIELDS) -> DataFrame:
    """Bars with ``date`` = the trade day and NaN fields turned into NULL."""
    return bars.select(
        "ticker",
        F.to_date("trade_date").alias("date"),
        *[nan_to_null(f).alias(f) for f in fields],
        "loaded_at",
    )


def latest_versions(
    df: DataFrame, keys: list[str], version: str, values: list[str]
) -> DataFrame:
    """One row per key: the values of the row with the greatest ``version``.

    Rows equal in key and version must be identical copies; the greatest struct is taken, so the
    result is deterministic either way.
    """
    latest = F.max(F.struct(F.col(version).alias("_v"), *[F.col(c) for c in values])).alias("_l")
    return df.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_l.{c}").alias(c) for c in values], F.col("_l._v").alias(version)
    )


def latest_bars(bars: DataFrame, cluster_by_ticker: bool = False) -> DataFrame:
    """Current version of each (ticker, date) of the load log, NaN turned into NULL.

    The reduction pre-aggregates map-side, so repeated copies of a bar never reach one task
    together. ``cluster_by_ticker`` instead hash-partitions the raw log by ticker first, saving the
    exchange a following ``Window.partitionBy("ticker")`` would add; use it only when no bar can
    be delivered a very large number of times.
    """
    prepared = prepare_bars(bars)
    if cluster_by_ticker:
        prepared = prepared.repartition("ticker")
    out = latest_versions(prepared, ["ticker", "date"], "loaded_at", PRICE_FIELDS)
    return out.select(
        "ticker", "date", *PRICE_FIELDS, F.col("loaded_at").cast("timestamp").alias("loaded_at")
    )


def complete_mask(fields: list[str] = PRICE_FIELDS) -> Column:
    """True when every field is non-null and not NaN."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return cond


def complete_bars(latest: DataFrame) -> DataFrame:
    """Current bars whose five price and volume fields are all present."""
    return latest.where(complete_mask()).select("ticker", "date", *PRICE_FIELDS)


def bar_quarantine(latest: DataFrame) -> DataFrame:
    """Current bars the feature build drops as incomplete, with the reason.

    ``all_missing`` when all five fields are NULL, else ``missing:`` and the NULL field names in
    field order.
    """
    missing = F.array_compact(
        F.array(*[F.when(F.col(f).isNull() | F.isnan(F.col(f)), F.lit(f)) for f in PRICE_FIELDS])
    )
    reason = F.when(F.size(missing) == len(PRICE_FIELDS), F.lit("all_missing")).otherwise(
        F.concat(F.lit("missing:"), F.array_join(missing, ","))
    )
    return (
        latest.where(~complete_mask())
        .select("ticker", "date", "loaded_at", reason.alias("reason"))
    )


def wide_to_long(
    wide: DataFrame,
    tickers: list[str] | None = None,
    fields: list[str] = PRICE_FIELDS,
    date_col: str = "date",
) -> DataFrame:
    """One row per (ticker, date) from a frame with one ``<ticker>_<field>`` column per pair.

    ``tickers`` defaults to every prefix that has all fields; tickers without their columns are
    skipped. Rows missing any field are dropped. One ``inline`` generator replaces a loop of
    selects joined by UNION ALL, so the wide frame is scanned once.
    """
    columns = set(wide.columns)
    if tickers is None:
        suffix = f"_{fields[0]}"
        tickers = sorted(c[: -len(suffix)] for c in columns if c.endswith(suffix))
    present = [t for t in tickers if all(f"{t}_{f}" in columns for f in fields)]
    out_schema = f"ticker string, {date_col} date, " + ", ".join(f"{f} double" for f in fields)
    if not present:
        return wide.sparkSession.createDataFrame([], out_schema)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("ticker"),
                *[F.col(f"`{t}_{f}`").cast("double").alias(f) for f in fields],
            )
            for t in present
        ]
    )
    long = wide.select(F.col(date_col), F.inline(rows))
    return long.where(complete_mask(fields)).select("ticker", date_col, *fields)
