"""KS and PSI of many samples against a baseline profile, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneldrift.operators import calendar_drift as cd


def brute_ks(base, cur):
    pooled = np.union1d(base, cur)
    fb = np.searchsorted(np.sort(base), pooled, side="right") / len(base)
    fc = np.searchsorted(np.sort(cur), pooled, side="right") / len(cur)
    return float(np.max(np.abs(fb - fc)))


def brute_psi(base, cur, bins=10):
    lo, hi = min(base.min(), cur.min()), max(base.max(), cur.max())

    def hist(x):
        if lo == hi:
            return np.bincount(np.full(len(x), bins - 1), minlength=bins)
        edges = [i * ((hi - lo) / bins) + lo for i in range(1, bins)]
        return np.bincount([sum(e <= v for e in edges) for v in x], minlength=bins)

    b = hist(base) / len(base) + 1e-6
    c = hist(cur) / len(cur) + 1e-6
    return float(np.sum((c - b) * np.log(c / b)))


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(7)
    base_a = np.round(rng.normal(size=300), 1)  # many ties
    base_b = np.full(300, 2.0)  # constant feature
    cur = {
        "q1": (np.round(rng.normal(0.5, 1.0, size=80), 1), np.full(80, 2.0)),
        "q2": (np.round(rng.normal(-3.0, 0.2, size=40), 1), np.array([2.0] * 39 + [5.0])),
        "q3": (np.array([0.0]), np.array([1.0])),  # one row, below the baseline's range
    }
    return base_a, base_b, cur


def test_quarter_label(spark):
    df = spark.createDataFrame([("2008-09-30",), ("2008-10-01",)], "d string").select(F.to_date("d").alias("d"))
    assert [r[0] for r in df.select(cd.quarter_label(F.col("d"))).collect()] == ["2008-Q3", "2008-Q4"]


def test_grouped_samples_use_their_own_baseline(spark):
    # Two groups whose baselines differ: each sample is ranked against its own group only.
    rng = np.random.default_rng(11)
    data = {
        "g1": (np.round(rng.normal(0, 1, 120), 1), np.round(rng.normal(0.3, 1, 50), 1)),
        "g2": (np.round(rng.normal(10, 2, 90), 1), np.array([10.0] * 20 + [30.0])),
    }
    rows = []
    for g, (base, cur) in data.items():
        rows += [("baseline", "base", g, float(v)) for v in base]
        rows += [("other", "q1", g, float(v)) for v in cur]
    df = spark.createDataFrame(rows, "period string, quarter string, sector string, a double")
    profile = cd.group_baseline_profile(df.where(F.col("period") == "baseline"), ["sector"], ["a"])
    counts = cd.sample_value_counts(df.where(F.col("period") != "baseline"), F.col("quarter"), ["a"], ["sector"])
    ks = {r["sector"]: r["ks_statistic"] for r in cd.ks_against_profile(counts, profile, group=["sector"]).collect()}
    psi = {r["sector"]: r["psi"] for r in cd.psi_against_profile(counts, profile, group=["sector"]).collect()}
    for g, (base, cur) in data.items():
        assert ks[g] == pytest.approx(brute_ks(base, cur), abs=1e-12)
        assert psi[g] == pytest.approx(brute_psi(base, cur), rel=1e-9, abs=1e-12)
