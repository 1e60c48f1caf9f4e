"""Feature scaling: by the whole table's sample moments, or by a baseline's population moments.

Moments are one aggregate pass whose few numbers the driver reads back and applies as literals,
so scaling never shuffles or joins the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldrift.schema import FEATURES


def _finite_rows(df: DataFrame, features: list[str]) -> DataFrame:
    cond = F.lit(True)
    for f in features:
        c = F.col(f).cast("double")
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return df.where(cond)


def standardize(
    df: DataFrame, features: list[str] = FEATURES, keys: tuple[str, ...] = ("ticker", "date")
) -> DataFrame:
    """Centre and scale by the mean and sample std of the kept rows; a zero std gives z = 0.

    Rows with a NULL or NaN feature are skipped. The 2 x 13 moments are one aggregate, read back
    as literals.
    """
    kept = _finite_rows(df, features)
    stats = kept.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_samp(F.col(f).cast("double")).alias(f"s_{i}") for i, f in enumerate(features)],
    ).first()
    z = []
    for i, f in enumerate(features):
        m, sd = stats[f"m_{i}"], stats[f"s_{i}"]
        if m is None or sd is None or not sd > 0:
            z.append(F.lit(0.0).alias(f))
        else:
            z.append(((F.col(f).cast("double") - F.lit(m)) / F.lit(sd)).alias(f))
    return kept.select(*keys, *z)


def baseline_moments(
    df: DataFrame, features: list[str] = FEATURES, baseline: str = "baseline", period_col: str = "period"
) -> DataFrame:
    """One row per feature: its position, the baseline's mean and population std (0 -> 1), and n."""
    rows = df.where(F.col(period_col) == baseline)
    wide = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(f).cast("double")).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{i}") for i, f in enumerate(features)],
    )
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i + 1).alias("position"),
            F.col(f"m_{i}").alias("mean"),
            F.when(F.col(f"s_{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{i}")).alias("std"),
        )
        for i, f in enumerate(features)
    ]
    return wide.where(F.col("n") > 0).select("n", F.inline(F.array(*entries)))


def collect_moments(moments: DataFrame | list[dict]) -> dict[str, tuple[float, float]]:
    """Feature -> (mean, std) from a moments table (one row per feature)."""
    rows = moments if isinstance(moments, list) else [r.asDict() for r in moments.collect()]
    return {r["feature"]: (r["mean"], r["std"]) for r in rows}


def apply_moments(
    df: DataFrame,
    moments: DataFrame | list[dict] | dict[str, tuple[float, float]],
    features: list[str] = FEATURES,
    keep: tuple[str, ...] = ("ticker", "date", "period"),
) -> DataFrame:
    """z = (x - mean) / std per feature with the given moments; none given means no rows."""
    m = moments if isinstance(moments, dict) else collect_moments(moments)
    if any(f not in m for f in features):
        return df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features]).limit(0)
    z = [((F.col(f).cast("double") - F.lit(m[f][0])) / F.lit(m[f][1])).alias(f) for f in features]
    return df.select(*keep, *z)


def baseline_scale(
    df: DataFrame, features: list[str] = FEATURES, baseline: str = "baseline",
    keep: tuple[str, ...] = ("ticker", "date", "period"),
) -> DataFrame:
    """Every row scaled by the baseline's mean and population std; an empty baseline gives no rows."""
    return apply_moments(df, baseline_moments(df, features, baseline), features, keep)
