"""Operators behind the monitoring jobs: live samples, alarms over time, serving skew, restatements.

Samples that arrive by day are tested against the written baseline profile (``operators.calendar_drift``), and
samples that overlap in time are compared with the baseline range by range, so neither is copied per sample.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneldrift.operators.cumulative import ROWS_PER_RANGE, in_ranges
from paneldrift.operators.drift import PSI_BINS, PSI_EPS, psi_term
from paneldrift.schema import FEATURES, PRICE_FIELDS
from paneldrift.session import ship_package
from paneldrift.sources.sinks import staged

TOLERANCE = 1e-6
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def request_features(valid: DataFrame, keep: list[str | Column], features: list[str] = FEATURES) -> DataFrame:
    """The columns ``keep`` of valid requests and one column per feature of their vectors."""
    return valid.select(*keep, *[F.element_at("features", i + 1).alias(f) for i, f in enumerate(features)])


def numbered_dates(dates: DataFrame) -> DataFrame:
    """``dates`` with ``day``, their number in time order from 1.

    They hold one row per trading day, so numbering them in one task stays small at any number of tickers.
    """
    return dates.withColumn("day", F.row_number().over(Window.orderBy("date")))


def trailing_samples(ranged: DataFrame, days: DataFrame, length: int) -> DataFrame:
    """Per (feature, range, day): what the sample of the last ``length`` days and the baseline have outside the range.

    ``before`` and ``base_before`` count values in lower ranges, ``n_current`` and ``n_baseline`` all values; ``lo``
    and ``hi`` bound both samples together. One row per range and trading day, however many tickers there are.
    """
    sums = ranged.groupBy("feature", "range", "day").agg(
        F.sum("cnt").alias("cnt"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    cells = sums.select("feature", "range").distinct().crossJoin(days.select("day").union(days.sparkSession.range(1).select(F.lit(0))))
    whole = Window.partitionBy("feature", "day")
    lower = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    each = cells.join(sums, ["feature", "range", "day"], "left").select(
        "feature", "range", "day", F.coalesce(F.sum("cnt").over(lower), F.lit(0)).alias("before"),
        F.sum("cnt").over(whole).alias("n"), F.min("lo").over(whole).alias("lo"), F.max("hi").over(whole).alias("hi"))
    last = Window.partitionBy("feature", "range").orderBy("day").rowsBetween(1 - length, 0)
    tested = each.where("day > 0").select(
        "feature", "range", "day", F.sum("before").over(last).alias("before"), F.sum("n").over(last).alias("n_current"),
        F.min("lo").over(last).alias("lo"), F.max("hi").over(last).alias("hi"))
    base = each.where("day = 0 AND n > 0").select(
        "feature", "range", F.col("before").alias("base_before"), F.col("n").alias("n_baseline"), F.col("lo").alias("b_lo"), F.col("hi").alias("b_hi"))
    return tested.join(base, ["feature", "range"]).withColumns({"lo": F.least("lo", "b_lo"), "hi": F.greatest("hi", "b_hi")}).drop("b_lo", "b_hi")


def compare_range(rows: pa.Table, days: pa.Table, length: int, bins: int) -> pa.Table:
    """Of the values in one range: each day's largest ECDF gap, and the values of both samples below every inner edge."""
    value = rows["value"].to_numpy()
    order = np.argsort(value, kind="stable")
    value, day, cnt = value[order], rows["day"].to_numpy()[order], rows["cnt"].to_numpy()[order]
    base = np.concatenate([[0], np.cumsum(np.where(day == 0, cnt, 0))])
    first, end = np.searchsorted(value, value), np.searchsorted(value, value, "right")
    by_day = np.argsort(day, kind="stable")
    tested, before, n, base_before, n_base, lo, hi = (
        days[c].to_numpy() for c in ("day", "before", "n_current", "base_before", "n_baseline", "lo", "hi"))
    begins = np.searchsorted(day[by_day], np.maximum(tested - length + 1, 1))
    ends = np.searchsorted(day[by_day], tested, "right")
    cuts = np.searchsorted(value, np.arange(1.0, bins) * ((hi - lo) / bins)[:, None] + lo[:, None])
    gaps, below = np.zeros(len(tested)), np.zeros(cuts.shape, np.int64)
    for i in range(len(tested)):
        at = np.sort(by_day[begins[i] : ends[i]])
        if len(at):
            upto = np.concatenate([[0], np.cumsum(cnt[at])])
            below[i] = upto[np.searchsorted(at, cuts[i])]
            # Equal values of several days count together, at the last of them.
            last = np.flatnonzero(np.append(first[at[1:]] != first[at[:-1]], True))
            current = (before[i] + upto[np.append(0, last + 1)]) / n[i]
            le, lt = ((base_before[i] + base[x[at[last]]]) / n_base[i] for x in (end, first))
            gaps[i] = max(np.abs(le - current[1:]).max(), np.abs(lt - current[:-1]).max())
    same = {c: days[c] for c in ("feature", "day", "n_baseline", "n_current")}
    counts = {f"{name}{k + 1}": x[:, k] for name, x in (("b", base[cuts]), ("c", below)) for k in range(bins - 1)}
    return pa.table(same | {"gap": gaps} | counts)


def trailing_tests(counts: DataFrame, days: DataFrame, length: int, bins: int = PSI_BINS, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """KS statistic and PSI per (day, feature) of the last ``length`` days' values against the baseline's.

    ``counts`` has (sample, feature, value, cnt), where sample is the number of a day in ``days`` or 0 for the baseline.
    Every value is shuffled once and not once per sample that it belongs to: a task holds one range of a feature's
    values and compares all samples in it.
    """
    ship_package(counts.sparkSession)
    counts = staged(counts.withColumnRenamed("sample", "day"), "day-values")
    ranged = in_ranges(counts, ["feature", "value"], max(1, -(-counts.count() // rows_per_range)))
    samples = staged(trailing_samples(ranged, days, length), "trailing-samples")
    inner = [f"{name}{k}" for name in "bc" for k in range(1, bins)]
    found = ranged.groupBy("feature", "range").cogroup(samples.groupBy("feature", "range")).applyInArrow(
        lambda rows, of: compare_range(rows, of, length, bins),
        "feature string, day int, n_baseline bigint, n_current bigint, gap double, " + ", ".join(f"{c} bigint" for c in inner))
    sums = found.groupBy("day", "feature").agg(
        F.first("n_baseline").alias("n_baseline"), F.first("n_current").alias("n_current"), F.max("gap").alias("ks_statistic"),
        *[F.sum(c).alias(c) for c in inner])

    def shares(name: str, n: str) -> list[Column]:
        edges = [F.lit(0), *[F.col(f"{name}{k}") for k in range(1, bins)], F.col(n)]
        return [(high - low) / F.col(n) + F.lit(PSI_EPS) for low, high in zip(edges, edges[1:])]

    psi = reduce(add, map(psi_term, shares("c", "n_current"), shares("b", "n_baseline")))
    return sums.select("day", "feature", "n_baseline", "n_current", "ks_statistic", psi.alias("psi"))


def alarm_delays(daily: DataFrame) -> DataFrame:
    """Per period and method: tested days, alarm days, the first alarm and the days before it.

    ``daily`` has date, period, drift_label and one boolean per method, ``drift_detected_ks`` and
    ``drift_detected_psi``. Without an alarm, ``first_alarm`` and ``delay_days`` are NULL.
    """
    before = F.row_number().over(Window.partitionBy("period").orderBy("date")) - 1
    methods = F.array(
        *[F.struct(F.lit(m).alias("method"), F.col(f"drift_detected_{m}").alias("alarm")) for m in ("ks", "psi")]
    )
    # Days are numbered before each is split into one row per method.
    numbered = daily.withColumn("before", before)
    alarmed = numbered.select("period", "drift_label", "date", "before", F.inline(methods))
    return alarmed.groupBy("period", "method").agg(
        F.first("drift_label").alias("drift_label"),
        F.count(F.lit(1)).alias("days"),
        F.count_if("alarm").alias("alarm_days"),
        F.min(F.when(F.col("alarm"), F.col("date"))).alias("first_alarm"),
        F.min(F.when(F.col("alarm"), F.col("before"))).cast("long").alias("delay_days"),
    )


def requested_date(text: Column) -> Column:
    """The date in ``YYYY-MM-DD``, ``YYYY/MM/DD`` or ``YYYYMMDD`` text; NULL for other text and impossible dates."""
    written = text.rlike(r"\A[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/|[0-9]{2})[0-9]{2}\z")
    digits = F.regexp_replace(text, "[-/]", "")
    parts = [F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2)]
    return F.when(written, F.concat_ws("-", *parts)).try_cast("date")


def pair_requests(valid: DataFrame, featured: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Each valid request beside the featured row of its ticker and date.

    The requested values are in ``<feature>``, the table's in ``table_<feature>``; ``paired`` is false, and the
    latter NULL, where the table has no such row.
    """
    ticker = F.translate(F.trim("ticker"), LOWER, UPPER)
    asked = request_features(
        valid, ["request_id", "caller", ticker.alias("ticker"), requested_date(F.col("date")).alias("date")], features
    )
    table = featured.select(
        "ticker", "date", F.lit(True).alias("paired"),
        *[F.col(f).cast("double").alias(f"table_{f}") for f in features],
    )
    return asked.join(table, ["ticker", "date"], "left").fillna(False, ["paired"])


def feature_pairs(pairs: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``pair_requests`` with one row per request and feature: requested, expected and whether they differ."""
    values = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias("requested"), F.col(f"table_{f}").alias("expected"))
            for f in features
        ]
    )
    long = pairs.select("request_id", "caller", "paired", F.inline(values))
    return long.withColumn("differs", F.coalesce(gap(F.col("requested"), F.col("expected")) > TOLERANCE, F.lit(False)))


def skew_summary(long: DataFrame) -> DataFrame:
    """Per feature: valid and paired requests, pairs that differ, and the mean (absolute) difference."""
    difference = F.col("requested") - F.col("expected")
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("paired").alias("paired"),
        F.count_if("differs").alias("differing"),
        F.avg(difference).alias("mean_difference"),
        F.avg(F.abs(difference)).alias("mean_abs_difference"),
    )


def gap(a: Column, b: Column) -> Column:
    """Absolute difference; 0 for equal values, infinite ones included."""
    return F.when(a == b, F.lit(0.0)).otherwise(F.abs(a - b))


def first_versions(bars: DataFrame) -> DataFrame:
    """The load log reduced to the earliest delivery of each (ticker, day), in the log's own columns."""
    first = F.min(F.struct("loaded_at", "trade_date", *PRICE_FIELDS)).alias("first")
    return bars.groupBy("ticker", F.to_date("trade_date").alias("day")).agg(first).select("ticker", "first.*")


def compare_versions(first: DataFrame, current: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per period and feature: rows of two versions of the featured table, changed values and the largest change.

    Rows are matched by ticker and date. All features are compared in one join and summed per period in
    every task before the shuffle.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        values = F.struct("period", *[F.col(f).cast("double").alias(f) for f in features])
        return rows.where(F.col("period") != "unknown").select("ticker", "date", values.alias(name))

    both = side(first, "a").join(side(current, "b"), ["ticker", "date"], "full")
    change = {f: gap(F.col(f"a.{f}"), F.col(f"b.{f}")) for f in features}
    sums = both.groupBy(F.coalesce("a.period", "b.period").alias("period")).agg(
        F.count("a").alias("rows_first"),
        F.count("b").alias("rows_current"),
        *[F.count_if(c > TOLERANCE).alias(f"n_{f}") for f, c in change.items()],
        *[F.max(F.when(c > TOLERANCE, c)).alias(f"max_{f}") for f, c in change.items()],
    )
    per_feature = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"), F.col(f"n_{f}").alias("changed"),
                F.coalesce(F.col(f"max_{f}"), F.lit(0.0)).alias("max_change"),
            )
            for f in features
        ]
    )
    return sums.select("period", "rows_first", "rows_current", F.inline(per_feature))


def vote_shares(scores: DataFrame, thresholds: dict[str, float], defaults: dict[str, float]) -> DataFrame:
    """Per period: rows, and the share above each threshold, with two votes, and with two under ``defaults``.

    ``scores`` has period, drift_label and one ``<method>_score`` column per key of the thresholds.
    """
    def above(limits: dict[str, float]) -> dict[str, Column]:
        return {m: (F.col(f"{m}_score") > F.lit(t)).cast("int") for m, t in limits.items()}

    def outvoted(limits: dict[str, float]) -> Column:
        return (sum(above(limits).values(), F.lit(0)) >= 2).cast("double")

    return scores.groupBy("period").agg(
        F.first("drift_label").alias("drift_label"),
        F.count(F.lit(1)).alias("rows"),
        *[F.first(F.lit(t)).alias(f"{m}_threshold") for m, t in thresholds.items()],
        *[F.avg(a.cast("double")).alias(f"{m}_share") for m, a in above(thresholds).items()],
        F.avg(outvoted(thresholds)).alias("vote_share"),
        F.avg(outvoted(defaults)).alias("default_vote_share"),
    )
