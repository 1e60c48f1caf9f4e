"""Drift of many samples against one written baseline profile, without repeating the baseline.

The period report pools the baseline with each tested period, which is cheap for a handful of
periods. Testing every calendar quarter that way would copy the baseline once per quarter. Here
each sample's own values are looked up in the baseline profile instead: per distinct value, the
baseline counts below it and at or below it. From those two counts:

* The exact two-sample KS statistic. Between two neighbouring sample values the sample's ECDF is
  flat and the baseline's only rises, so the largest gap is reached either at a sample value
  ``v`` (``|F_base(v) - F_cur(v)|``) or just below it (``|F_base(v-) - F_cur(previous value)|``).
  The tails are covered by the first and last sample values.
* The PSI on the pooled edges of baseline and sample: the baseline's count in bin ``k`` is the
  number of baseline values below edge ``k + 1`` minus those below edge ``k``, because the bin of a
  value is the number of inner edges at or below it.

Work grows with the samples' rows; the baseline is read once through its profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneldrift.functions.binning import bin_index, edge
from paneldrift.operators.cumulative import ROWS_PER_RANGE, running_sums
from paneldrift.operators.drift import PSI_BINS, PSI_EPS, complete_rows, psi_scores
from paneldrift.operators.scoring import BaselineProfile, baseline_ranks
from paneldrift.schema import FEATURES


def quarter_label(date: Column) -> Column:
    """Calendar quarter of a date as ``YYYY-Qn``."""
    return F.concat(F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string"))


def sample_value_counts(
    rows: DataFrame, sample: Column, features: list[str] = FEATURES, group: list[str] | None = None
) -> DataFrame:
    """(sample, group, feature, value, cnt) over complete rows: each sample's values, unpivoted."""
    group = list(group or [])
    full = complete_rows(rows, features).select(
        sample.alias("sample"), *group, *[F.col(f).cast("double").alias(f) for f in features]
    )
    long = full.select(
        "sample",
        *group,
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])),
    )
    return long.groupBy("sample", *group, "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))


def group_baseline_profile(
    baseline: DataFrame, group: list[str], features: list[str] = FEATURES
) -> BaselineProfile:
    """The baseline summarised per (group, feature): distinct values with counts, size and range.

    Complete rows only, as for the samples; the values table is what ranks are looked up in.
    """
    counts = sample_value_counts(baseline, F.lit("baseline"), features, group).drop("sample")
    summary = counts.groupBy(*group, "feature").agg(
        F.sum("cnt").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    return BaselineProfile(summary, counts, list(features))


def ks_against_profile(
    counts: DataFrame,
    profile: BaselineProfile,
    group: list[str] | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Exact KS statistic per (sample, group, feature) of ``counts`` against the baseline profile."""
    group = list(group or [])
    keys = [*group, "feature"]
    ranks = baseline_ranks(counts.select(*keys, "value"), profile, group, rows_per_range)
    cum = running_sums(counts, ["sample", *keys], "value", ["cnt"], rows_per_range=rows_per_range)
    j = cum.join(ranks, [*keys, "value"])
    nb = F.col("n").cast("double")
    nc = F.col("tot_cnt").cast("double")
    at = F.abs(F.col("le") / nb - F.col("cum_cnt") / nc)
    below = F.abs(F.col("lt") / nb - (F.col("cum_cnt") - F.col("cnt")) / nc)
    return j.groupBy("sample", *keys).agg(
        F.max(F.greatest(at, below)).alias("ks_statistic"),
        F.first("n").alias("n_baseline"),
        F.first("tot_cnt").alias("n_current"),
    )


def psi_histograms_against_profile(
    counts: DataFrame,
    profile: BaselineProfile,
    bins: int = PSI_BINS,
    group: list[str] | None = None,
) -> DataFrame:
    """Per (sample, group, feature, bin): baseline and sample counts and shares on pooled edges."""
    group = list(group or [])
    keys = [*group, "feature"]
    cells = ["sample", *keys]
    cur = counts.groupBy(*cells).agg(
        F.min("value").alias("c_lo"), F.max("value").alias("c_hi"), F.sum("cnt").alias("n_current")
    )
    summary = profile.summary.select(*keys, "n", "lo", "hi")
    # Without a group the summary holds one row per feature; with one, it grows with the groups.
    ranges = cur.join(summary if group else F.broadcast(summary), keys).select(
        *cells, "n_current", F.col("n").alias("n_baseline"),
        F.least("lo", "c_lo").alias("lo"), F.greatest("hi", "c_hi").alias("hi"),
    )
    edges = ranges.select(
        *cells,
        F.posexplode(F.array(*[edge(F.col("lo"), F.col("hi"), i, bins) for i in range(1, bins)])).alias("k", "value"),
    )
    below = edges.join(baseline_ranks(edges, profile, group=group), [*keys, "value"]).select(
        *cells, (F.col("k") + 1).alias("k"), "lt"
    )
    # Baseline values below each inner edge k (1-based); below edge 0 lie none, below the top all n.
    per_cell = below.groupBy(*cells).agg(
        F.map_from_entries(F.collect_list(F.struct("k", "lt"))).alias("below")
    )
    grid = ranges.join(per_cell, cells).select(
        *cells, "n_baseline", "n_current", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "below",
    )
    lower = F.when(F.col("bin") == 0, F.lit(0)).otherwise(F.element_at("below", F.col("bin")))
    upper = F.when(F.col("bin") == bins - 1, F.col("n_baseline")).otherwise(
        F.element_at("below", F.col("bin") + 1)
    )
    grid = grid.select(
        *cells, "bin", "lo", "hi", "n_baseline", "n_current",
        (upper - lower).alias("base_count"),
    )
    cur_bins = (
        counts.join(ranges.select(*cells, "lo", "hi"), cells)
        .groupBy(*cells, bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
        .agg(F.sum("cnt").alias("cur_count"))
    )
    out = grid.join(cur_bins, [*cells, "bin"], "left").fillna(0, ["cur_count"])
    return out.select(
        *cells, "bin", "lo", "hi", "base_count", "cur_count",
        (F.col("base_count") / F.col("n_baseline") + F.lit(PSI_EPS)).alias("base_share"),
        (F.col("cur_count") / F.col("n_current") + F.lit(PSI_EPS)).alias("cur_share"),
    )


def psi_against_profile(
    counts: DataFrame,
    profile: BaselineProfile,
    bins: int = PSI_BINS,
    group: list[str] | None = None,
) -> DataFrame:
    """PSI, drift flag and band per (sample, group, feature) against the baseline profile."""
    hist = psi_histograms_against_profile(counts, profile, bins, group).withColumnRenamed("sample", "period")
    return psi_scores(hist, group=group).withColumnRenamed("period", "sample")
