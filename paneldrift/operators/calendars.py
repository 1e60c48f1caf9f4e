"""Date calendars: market regimes and labelled periods.

Both calendars are tiny dimension tables (a handful of rows), so they are collected once and
turned into a ``CASE WHEN`` chain that Catalyst folds into the scan's generated code; no join and
no shuffle. A periods table too long for a literal chain is expanded to one row per calendar day
(bounded by the calendar's own span) and joined on the date instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_PERIOD = "unknown"
UNKNOWN_LABEL = -1
MAX_LITERAL_ROWS = 256


def collect_periods(periods: DataFrame, limit: int | None = None) -> list[dict]:
    """The periods table as dicts in ``ord`` order (the calendar is a small fixed table)."""
    q = periods.select("ord", "period", "start_date", "end_date", "drift_label").orderBy("ord")
    if limit is not None:
        q = q.limit(limit + 1)
    return [r.asDict() for r in q.collect()]


def collect_regimes(regimes: DataFrame) -> list[dict]:
    return [r.asDict() for r in regimes.select("ord", "before_date", "regime").orderBy("ord").collect()]


def regime_expr(rows: list[dict], time: Column) -> Column:
    """Regime of the lowest-ord row whose non-null ``before_date`` is after the day.

    Days matching no cut take the regime of the row with a NULL ``before_date`` (NULL if none).
    """
    default = next((r["regime"] for r in rows if r["before_date"] is None), None)
    expr = None
    for r in rows:
        if r["before_date"] is None:
            continue
        cond = time < F.lit(r["before_date"])
        expr = F.when(cond, F.lit(r["regime"])) if expr is None else expr.when(cond, F.lit(r["regime"]))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def label_regime(df: DataFrame, regimes: DataFrame | list[dict], time: str = "date") -> DataFrame:
    rows = regimes if isinstance(regimes, list) else collect_regimes(regimes)
    return df.withColumn("regime", regime_expr(rows, F.col(time)))


def period_expr(rows: list[dict], time: Column) -> Column:
    """struct(period, drift_label) of the first row (by ord) with ``start <= day <= end``."""
    unknown = F.struct(
        F.lit(UNKNOWN_PERIOD).alias("period"), F.lit(UNKNOWN_LABEL).cast("int").alias("drift_label")
    )
    expr = None
    for r in rows:
        cond = (time >= F.lit(r["start_date"])) & (time <= F.lit(r["end_date"]))
        val = F.struct(
            F.lit(r["period"]).alias("period"), F.lit(r["drift_label"]).cast("int").alias("drift_label")
        )
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return unknown if expr is None else expr.otherwise(unknown)


def period_days(periods: DataFrame) -> DataFrame:
    """One row per calendar day covered by a period: the lowest-ord period holding it."""
    days = periods.select(
        "ord", "period", "drift_label", F.explode(F.sequence("start_date", "end_date")).alias("date")
    )
    best = F.min(F.struct("ord", "period", "drift_label")).alias("_p")
    return days.groupBy("date").agg(best).select(
        "date", F.col("_p.period").alias("period"), F.col("_p.drift_label").alias("drift_label")
    )


def assign_periods(
    df: DataFrame, periods: DataFrame | list[dict], time: str = "date"
) -> DataFrame:
    """Add ``period`` and ``drift_label``: first match by ``ord``, else ('unknown', -1).

    Never duplicates a row, also when periods overlap.
    """
    if isinstance(periods, list):
        rows = periods
    else:
        rows = collect_periods(periods, limit=MAX_LITERAL_ROWS)
    if isinstance(periods, list) or len(rows) <= MAX_LITERAL_ROWS:
        p = period_expr(rows, F.col(time))
        return df.withColumn("period", p["period"]).withColumn("drift_label", p["drift_label"])
    days = period_days(periods).withColumnRenamed("date", "_day")
    joined = df.join(days, df[time] == days["_day"], "left").drop("_day")
    return joined.withColumn("period", F.coalesce("period", F.lit(UNKNOWN_PERIOD))).withColumn(
        "drift_label", F.coalesce("drift_label", F.lit(UNKNOWN_LABEL)).cast("int")
    )


def drift_span_expr(rows: list[dict], time: Column) -> Column:
    """Name of the lowest-ord drift period (label 1) holding the day, else NULL."""
    expr = None
    for r in rows:
        if r["drift_label"] != 1:
            continue
        cond = (time >= F.lit(r["start_date"])) & (time <= F.lit(r["end_date"]))
        expr = F.when(cond, F.lit(r["period"])) if expr is None else expr.when(cond, F.lit(r["period"]))
    return F.lit(None).cast("string") if expr is None else expr


def distinct_days(bars: DataFrame) -> DataFrame:
    """Distinct trading days of the load log."""
    return bars.select(F.to_date("trade_date").alias("date")).distinct()
