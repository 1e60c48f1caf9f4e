"""Running sums over tables of any size, and what is read from them: ranks, quantiles, shares.

A window partitioned by feature alone would sort a whole feature's values in one task. A large table is
instead range-partitioned by (group, value) and written once with the number of each row's range.
Running sums run inside each (group, range), and every range adds the totals of the ranges before it, taken from
a table with one row per (group, range). Spark draws the bounds of the ranges from a sample of fixed
size; any bounds give the exact answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneldrift.sources.sinks import staged

#: Rows that one task sorts for its running sums.
ROWS_PER_RANGE = 1_000_000


def in_ranges(df: DataFrame, order: list[str], ranges: int) -> DataFrame:
    """``df``, written once, with ``range``: which of ``ranges`` even ranges of ``order`` a row lies in."""
    return staged(df.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()), "ranges")


def running_sums(
    df: DataFrame, group: list[str], order: str, sums: list[str], rows: int | None = None, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """``df`` with inclusive running sums ``cum_<c>`` in ``order`` within ``group``, and group totals ``tot_<c>``.

    ``order`` must be unique within a group. Pass the number of ``rows`` where it is known; without it the
    table is written first, so that counting does not compute it twice.
    """
    if rows is None:
        df = staged(df, "running-sums")
        rows = df.count()
    if rows <= rows_per_range:
        whole = Window.partitionBy(*group)
        upto = whole.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.sum(c).over(upto).alias(f"cum_{c}") for c in sums], *[F.sum(c).over(whole).alias(f"tot_{c}") for c in sums])
    df = in_ranges(df, [*group, order], -(-rows // rows_per_range))
    part = [*group, "range"]
    upto = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.select("*", *[F.sum(c).over(upto).alias(f"_local_{c}") for c in sums])
    totals = df.groupBy(*part).agg(*[F.sum(c).alias(f"_sum_{c}") for c in sums])
    whole = Window.partitionBy(*group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in sums],
        *[F.sum(f"_sum_{c}").over(whole).alias(f"tot_{c}") for c in sums],
    )
    return local.join(offsets, part).select(
        *[c for c in df.columns if c != "range"],
        *[(F.col(f"_before_{c}") + F.col(f"_local_{c}")).alias(f"cum_{c}") for c in sums],
        *[f"tot_{c}" for c in sums],
    )


def share(count: Column, total: Column) -> Column:
    return F.try_divide(count.cast("double"), total.cast("double"))


def running_counts(df: DataFrame, group: list[str], value: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per group and distinct value: its rows ``cnt``, the rows up to it ``cum_cnt`` and the group's ``tot_cnt``."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("cnt"))
    return running_sums(counts, group, value, ["cnt"], rows_per_range=rows_per_range)


def exceeded_by_at_most(
    df: DataFrame, group: list[str], value: str, share_above: float, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Per group, the least ``value`` present that at most ``share_above`` of the group's rows exceed."""
    cum = running_counts(df, group, value, rows_per_range)
    above = F.col("tot_cnt") - F.col("cum_cnt")
    return cum.where(above <= F.lit(share_above) * F.col("tot_cnt")).groupBy(*group).agg(F.min(value).alias(value))


def exact_quantile(
    df: DataFrame, group: list[str], value: str, q: float, out: str = "quantile", rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """The ``q`` quantile of ``value`` per group, interpolated linearly between order statistics.

    With ``h = q * (n - 1)`` the result is ``v[floor(h)] + (h - floor(h)) * (v[floor(h) + 1] -
    v[floor(h)])``. The two order statistics are read from running counts per distinct value, so no
    group is ever buffered in one task.
    """
    cum = running_counts(df, group, value, rows_per_range)
    n = F.col("tot_cnt")
    h = F.lit(q) * (n - 1).cast("double")
    k = F.floor(h).cast("long")
    k1 = F.least(k + 1, n - 1)
    before = F.col("cum_cnt") - F.col("cnt")

    def holds(rank: Column) -> Column:
        return (before <= rank) & (rank < F.col("cum_cnt"))

    agg = cum.groupBy(*group).agg(
        F.max(F.when(holds(k), F.col(value))).alias("_lo"),
        F.max(F.when(holds(k1), F.col(value))).alias("_hi"),
        F.max(h - k.cast("double")).alias("_frac"),
    )
    return agg.select(
        *group, (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias(out)
    )
