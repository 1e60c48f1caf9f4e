"""Two-sample drift statistics of each feature: a baseline sample against every tested period.

The featured rows are unpivoted once into (group, feature, value) and reduced to one row
per distinct value with one count column per sample (baseline first, then each tested period in
calendar order). Everything else is computed from that count table:

* KS  - running sums of the count columns give each sample's ECDF at every distinct value;
        ``D = max |F_base - F_period|`` (ties are handled because values are distinct);
* PSI - ten equal-width bins over the pooled range of the baseline and that period; every
        distinct value is binned once per period, with its baseline and period counts.

Optional ``group`` columns (a sector, a ticker) run the same tests within each group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneldrift.functions.binning import bin_index
from paneldrift.functions.stats import ks_pvalue
from paneldrift.operators.cumulative import ROWS_PER_RANGE, running_sums, share
from paneldrift.schema import FEATURES

PSI_EPS = 1e-6
PSI_BINS = 10
PSI_THRESHOLD = 0.2
KS_ALPHA = 0.05


@dataclass
class SampleCounts:
    """Distinct-value counts per sample: ``c0`` is the baseline, ``c1..ck`` the tested periods."""

    counts: DataFrame
    group: list[str]
    periods: list[str]

    @property
    def count_cols(self) -> list[str]:
        return [f"c{i}" for i in range(len(self.periods) + 1)]


def complete_rows(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows with every feature present: a row missing any feature is dropped for all of them."""
    return df.dropna(subset=features)


def period_feature_rows(
    featured: DataFrame, period: str = "baseline", features: list[str] = FEATURES
) -> DataFrame:
    """The feature columns of one period's complete rows."""
    return complete_rows(featured.where(F.col("period") == period), features).select(
        "ticker", "date", *features
    )


def sample_counts(
    featured: DataFrame,
    tested: list[str],
    baseline: str = "baseline",
    features: list[str] = FEATURES,
    group: list[str] | None = None,
) -> SampleCounts:
    """Unpivot complete rows of the baseline and tested periods into per-value sample counts."""
    group = list(group or [])
    samples = [baseline] + list(tested)
    rows = complete_rows(featured.where(F.col("period").isin(samples)), features).select(
        *group, "period", *[F.col(f).cast("double").alias(f) for f in features]
    )
    long = rows.select(
        *group,
        "period",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                    for f in features
                ]
            )
        ),
    )
    counts = long.groupBy(*group, "feature", "value").agg(
        *[F.count_if(F.col("period") == s).alias(f"c{i}") for i, s in enumerate(samples)]
    )
    return SampleCounts(counts, group, list(tested))


def _per_period(sc: SampleCounts, per_feature: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Unpivot per-(group, feature) columns ``<name>_<i>`` into one row per tested period."""
    structs = [
        F.struct(
            F.lit(p).alias("period"),
            *[F.col(f"{src}{i + 1}").alias(dst) for dst, src in fields.items()],
        )
        for i, p in enumerate(sc.periods)
    ]
    return per_feature.select(*sc.group, "feature", "n_baseline", F.inline(F.array(*structs)))


def ks_statistics(sc: SampleCounts, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """D, n_baseline and n_current per (group, period, feature); empty samples give no row."""
    cols = sc.count_cols
    cum = running_sums(sc.counts, [*sc.group, "feature"], "value", cols, sc.counts.count(), rows_per_range)
    base_cdf = share(F.col("cum_c0"), F.col("tot_c0"))
    gaps = [
        F.max(F.abs(base_cdf - share(F.col(f"cum_{c}"), F.col(f"tot_{c}")))).alias(f"d{i}")
        for i, c in enumerate(cols)
        if i > 0
    ]
    per_feature = cum.groupBy(*sc.group, "feature").agg(
        F.max("tot_c0").alias("n_baseline"),
        *[F.max(f"tot_{c}").alias(f"n{i}") for i, c in enumerate(cols) if i > 0],
        *gaps,
    )
    out = _per_period(sc, per_feature, {"n_current": "n", "ks_statistic": "d"})
    return out.where((F.col("n_baseline") > 0) & (F.col("n_current") > 0)).select(
        *sc.group, "period", "feature",
        F.col("n_baseline").cast("long").alias("n_baseline"),
        F.col("n_current").cast("long").alias("n_current"),
        "ks_statistic",
    )


def ks_tests(ks: DataFrame, alpha: float = KS_ALPHA) -> DataFrame:
    """Add the asymptotic p-value and ``drift = p_value < alpha``; no multiple-test correction."""
    p = ks_pvalue(F.col("ks_statistic"), F.col("n_baseline"), F.col("n_current"))
    return ks.withColumn("p_value", p).withColumn("drift", F.col("p_value") < F.lit(alpha))


def psi_histograms(sc: SampleCounts, bins: int = PSI_BINS, broadcast_ranges: bool = True) -> DataFrame:
    """Per (group, period, feature, bin): pooled edges, baseline and period counts and shares.

    ``broadcast_ranges`` broadcasts the per-(group, feature) ranges; leave it on only when the
    groups are few (none, or sectors).
    """
    cols = sc.count_cols
    part = sc.group + ["feature"]
    ranges = sc.counts.groupBy(*part).agg(
        *[F.min(F.when(F.col(c) > 0, F.col("value"))).alias(f"min_{c}") for c in cols],
        *[F.max(F.when(F.col(c) > 0, F.col("value"))).alias(f"max_{c}") for c in cols],
        *[F.sum(c).alias(f"n_{c}") for c in cols],
    )
    pooled = ranges.select(
        *part,
        F.col("n_c0").alias("n_baseline"),
        *[
            F.struct(
                F.least("min_c0", f"min_{c}").alias("lo"),
                F.greatest("max_c0", f"max_{c}").alias("hi"),
                F.col(f"n_{c}").alias("n"),
            ).alias(f"r{i}")
            for i, c in enumerate(cols)
            if i > 0
        ],
    )
    # The ranges hold one row per (group, feature); broadcast them so the large count table is
    # probed in parallel rather than shipped to a single task.
    paired = sc.counts.join(F.broadcast(pooled) if broadcast_ranges else pooled, part, "inner").select(
        *part,
        "value",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("k"),
                        F.col(f"r{i}.lo").alias("lo"),
                        F.col(f"r{i}.hi").alias("hi"),
                        F.col("c0").alias("b"),
                        F.col(f"c{i}").alias("c"),
                    )
                    for i in range(1, len(cols))
                ]
            )
        ),
    )
    binned = paired.where((F.col("b") > 0) | (F.col("c") > 0)).select(
        *part, "k", bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"), "b", "c"
    )
    hist = binned.groupBy(*part, "k", "bin").agg(F.sum("b").alias("base_count"), F.sum("c").alias("cur_count"))
    period_name = F.element_at(F.array(*[F.lit(p) for p in sc.periods]), F.col("k"))
    sizes = pooled.select(
        *part,
        "n_baseline",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("k"),
                        F.col(f"r{i}.lo").alias("lo"),
                        F.col(f"r{i}.hi").alias("hi"),
                        F.col(f"r{i}.n").alias("n_current"),
                    )
                    for i in range(1, len(cols))
                ]
            )
        ),
    ).where((F.col("n_baseline") > 0) & (F.col("n_current") > 0))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(hist, part + ["k", "bin"], "left").select(
        *sc.group,
        period_name.alias("period"),
        "feature",
        F.col("bin").cast("int").alias("bin"),
        "lo",
        "hi",
        F.coalesce("base_count", F.lit(0)).cast("long").alias("base_count"),
        F.coalesce("cur_count", F.lit(0)).cast("long").alias("cur_count"),
        "n_baseline",
        "n_current",
    )
    return full.select(
        *sc.group, "period", "feature", "bin", "lo", "hi", "base_count", "cur_count",
        (share(F.col("base_count"), F.col("n_baseline")) + F.lit(PSI_EPS)).alias("base_share"),
        (share(F.col("cur_count"), F.col("n_current")) + F.lit(PSI_EPS)).alias("cur_share"),
    )


def psi_term(cur: Column, base: Column) -> Column:
    return (cur - base) * F.log(cur / base)


def psi_band(psi: Column) -> Column:
    return (
        F.when(psi < 0.1, F.lit("none"))
        .when(psi <= PSI_THRESHOLD, F.lit("moderate"))
        .otherwise(F.lit("significant"))
    )


def psi_scores(hist: DataFrame, group: list[str] | None = None, threshold: float = PSI_THRESHOLD) -> DataFrame:
    """PSI per (group, period, feature) from the histograms; shares are not renormalised."""
    group = list(group or [])
    out = hist.groupBy(*group, "period", "feature").agg(
        F.sum(psi_term(F.col("cur_share"), F.col("base_share"))).alias("psi")
    )
    return out.select(
        *group, "period", "feature", "psi",
        (F.col("psi") > F.lit(threshold)).alias("drift"),
        psi_band(F.col("psi")).alias("band"),
    )


def psi_band_counts(psi: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per (group, period): features in each PSI band, none (< 0.1), moderate (0.1-0.2) and
    significant (> 0.2), with the mean PSI."""
    group = list(group or [])
    return psi.groupBy(*group, "period").agg(
        F.count(F.lit(1)).alias("features"),
        F.count_if(F.col("band") == "none").alias("none"),
        F.count_if(F.col("band") == "moderate").alias("moderate"),
        F.count_if(F.col("band") == "significant").alias("significant"),
        F.avg("psi").alias("mean_psi"),
    )


def drift_summary(
    ks_tested: DataFrame,
    psi: DataFrame,
    labels: DataFrame | None = None,
    group: list[str] | None = None,
) -> DataFrame:
    """Per (group, period): sizes, mean D and PSI, shares of features flagged and verdicts."""
    group = list(group or [])
    keys = group + ["period", "feature"]
    j = ks_tested.select(*keys, "n_current", "ks_statistic", F.col("drift").alias("ks_drift")).join(
        psi.select(*keys, "psi", F.col("drift").alias("psi_drift")), keys, "inner"
    )
    out = j.groupBy(*group, "period").agg(
        F.max("n_current").alias("n_samples"),
        F.avg("ks_statistic").alias("mean_ks_statistic"),
        F.avg("psi").alias("mean_psi"),
        F.avg(F.col("ks_drift").cast("double")).alias("pct_features_drift_ks"),
        F.avg(F.col("psi_drift").cast("double")).alias("pct_features_drift_psi"),
    )
    out = out.withColumn("drift_detected_ks", F.col("pct_features_drift_ks") > 0.5).withColumn(
        "drift_detected_psi", F.col("pct_features_drift_psi") > 0.5
    )
    if labels is not None:
        out = out.join(labels.select("period", "drift_label"), "period", "left")
    return out


def nested_report(ks_tested: DataFrame, psi: DataFrame, summary: DataFrame) -> DataFrame:
    """One record per period with per-feature KS and PSI results in maps."""
    ks_map = ks_tested.groupBy("period").agg(
        F.map_from_entries(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "feature",
                        F.struct(
                            F.col("ks_statistic").alias("statistic"), "p_value", "drift"
                        ).alias("result"),
                    )
                )
            )
        ).alias("ks")
    )
    psi_map = psi.groupBy("period").agg(
        F.map_from_entries(
            F.sort_array(
                F.collect_list(F.struct("feature", F.struct("psi", "drift").alias("result")))
            )
        ).alias("psi")
    )
    return (
        summary.join(ks_map, "period").join(psi_map, "period")
        .select(
            "period", "ks", "psi", "mean_ks_statistic", "mean_psi",
            "drift_detected_ks", "drift_detected_psi",
        )
    )


def approx_ks_statistics(
    featured: DataFrame,
    tested: list[str],
    baseline: str = "baseline",
    features: list[str] = FEATURES,
    points: int = 1000,
    accuracy: int = 20000,
) -> DataFrame:
    """KS statistics from one quantile sketch per (period, feature), in a single aggregation.

    Each sample is summarised by ``points`` quantiles (a mergeable sketch of relative rank error
    ``1 / accuracy``); D between the two summaries differs from the exact D by at most
    ``2 * (1 / points + 1 / accuracy)``. Sample sizes are exact.
    """
    samples = [baseline] + list(tested)
    rows = complete_rows(featured.where(F.col("period").isin(samples)), features)
    long = rows.select(
        "period",
        F.inline(
            F.array(
                *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
            )
        ),
    )
    probs = F.array(*[F.lit(j / points) for j in range(1, points + 1)])
    sketches = long.groupBy("period", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", probs, accuracy).alias("q"),
    )
    points_long = sketches.select("period", "feature", "n", F.explode("q").alias("value"))
    counts = points_long.groupBy("feature", "value").agg(
        *[F.count_if(F.col("period") == s).alias(f"c{i}") for i, s in enumerate(samples)]
    )
    sc = SampleCounts(counts, [], list(tested))
    approx = ks_statistics(sc).select("period", "feature", "ks_statistic")
    sizes = sketches.select("period", "feature", "n")
    base_n = sizes.where(F.col("period") == baseline).select("feature", F.col("n").alias("n_baseline"))
    cur_n = sizes.where(F.col("period") != baseline).select("period", "feature", F.col("n").alias("n_current"))
    return (
        approx.join(cur_n, ["period", "feature"]).join(base_n, "feature")
        .select(
            "period", "feature", F.col("n_baseline").cast("long"), F.col("n_current").cast("long"),
            F.least(F.greatest("ks_statistic", F.lit(0.0)), F.lit(1.0)).alias("ks_statistic"),
        )
    )
