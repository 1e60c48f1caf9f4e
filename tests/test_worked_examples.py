"""Small hand-computed cases for the operators, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from paneldrift.functions.windows import change_ratio, entity_window, trail
from paneldrift.operators import autoencoder as ae
from paneldrift.operators import calendars, drift, metrics, scaling
from paneldrift.operators.cumulative import running_sums

D = dt.date


def one_feature(spark, base, cur, feature="x"):
    rows = [("baseline", float(v)) for v in base] + [("current", float(v)) for v in cur]
    return spark.createDataFrame(rows, f"period string, {feature} double")


def ks_of(spark, base, cur, **size):
    sc = drift.sample_counts(one_feature(spark, base, cur), ["current"], "baseline", ["x"])
    return drift.ks_statistics(sc, **size).first()["ks_statistic"]


def psi_of(spark, base, cur):
    sc = drift.sample_counts(one_feature(spark, base, cur), ["current"], "baseline", ["x"])
    return drift.psi_scores(drift.psi_histograms(sc)).first()["psi"]


def test_daily_return_and_drawdown(spark):
    df = spark.createDataFrame(
        [("A", D(2020, 1, i + 1), c) for i, c in enumerate([100.0, 110.0, 99.0])], "ticker string, date date, close double"
    )
    w = entity_window()
    peak = trail(F.max, "close", w, 30)
    out = df.select("date", change_ratio("close", w).alias("r"), ((F.col("close") - peak) / peak).alias("dd")).orderBy("date").collect()
    assert out[0]["r"] is None
    assert out[1]["r"] == pytest.approx(0.1)
    assert out[2]["r"] == pytest.approx(-0.1)
    assert [r["dd"] for r in out] == pytest.approx([0.0, 0.0, -0.1])


def test_zero_previous_close_gives_null_return(spark):
    df = spark.createDataFrame([("A", D(2020, 1, 1), 0.0), ("A", D(2020, 1, 2), 5.0)], "ticker string, date date, close double")
    out = df.select(change_ratio("close", entity_window()).alias("r")).collect()
    assert [r["r"] for r in out] == [None, None]


def test_ks_examples(spark):
    assert ks_of(spark, [1, 2, 3, 4], [3, 4, 5, 6]) == pytest.approx(0.5)
    assert ks_of(spark, [0, 0, 0, 1], [0, 1, 1, 1]) == pytest.approx(0.5)


def test_ks_independent_of_ranges(spark):
    import random

    rnd = random.Random(7)
    base = [rnd.gauss(0, 1) for _ in range(400)] + [0.0] * 30
    cur = [rnd.gauss(0.3, 1.2) for _ in range(300)] + [0.0] * 10
    exact = ks_of(spark, base, cur)
    assert ks_of(spark, base, cur, rows_per_range=90) == pytest.approx(exact, abs=1e-15)
    assert ks_of(spark, cur, base) == pytest.approx(exact, abs=1e-15)
    assert ks_of(spark, [math.exp(v) for v in base], [math.exp(v) for v in cur]) == pytest.approx(exact, abs=1e-15)


def test_psi_bins_and_scores(spark):
    sc = drift.sample_counts(one_feature(spark, [0.0, 0.3], [1.0]), ["current"], "baseline", ["x"])
    hist = {r["bin"]: r for r in drift.psi_histograms(sc).collect()}
    assert hist[0]["base_count"] == 1 and hist[2]["base_count"] == 1 and hist[9]["cur_count"] == 1
    assert psi_of(spark, [0, 0, 0, 1], [0, 1, 1, 1]) == pytest.approx(1.098610, abs=1e-6)
    assert psi_of(spark, [5, 5, 5], [5, 5]) == pytest.approx(0.0, abs=1e-12)


def test_empty_period_and_empty_baseline_give_no_rows(spark):
    df = one_feature(spark, [1.0, 2.0], [])
    sc = drift.sample_counts(df, ["current"], "baseline", ["x"])
    assert drift.ks_statistics(sc).count() == 0
    df = one_feature(spark, [], [1.0, 2.0])
    sc = drift.sample_counts(df, ["current"], "baseline", ["x"])
    assert drift.ks_statistics(sc).count() == 0
    assert drift.psi_histograms(sc).count() == 0


def test_calendars(spark):
    periods = [
        {"ord": 1, "period": "pretrain", "start_date": D(2000, 1, 1), "end_date": D(2007, 9, 30), "drift_label": 0},
        {"ord": 2, "period": "drift_covid", "start_date": D(2020, 2, 1), "end_date": D(2020, 4, 1), "drift_label": 1},
        {"ord": 3, "period": "wide", "start_date": D(2020, 1, 1), "end_date": D(2020, 12, 31), "drift_label": 0},
    ]
    regimes = [
        {"ord": 1, "before_date": D(2020, 2, 1), "regime": "bull"},
        {"ord": 2, "before_date": D(2020, 4, 1), "regime": "bear"},
        {"ord": 3, "before_date": None, "regime": "bull"},
    ]
    days = spark.createDataFrame([(D(2020, 4, 1),), (D(1999, 12, 31),), (D(2020, 3, 1),)], "date date")
    out = {r["date"]: r for r in calendars.label_regime(calendars.assign_periods(days, periods), regimes).collect()}
    assert (out[D(2020, 4, 1)]["period"], out[D(2020, 4, 1)]["drift_label"], out[D(2020, 4, 1)]["regime"]) == ("drift_covid", 1, "bull")
    assert (out[D(1999, 12, 31)]["period"], out[D(1999, 12, 31)]["drift_label"]) == ("unknown", -1)
    assert out[D(2020, 3, 1)]["regime"] == "bear"
    assert days.count() == calendars.assign_periods(days, periods).count()


def test_baseline_scaling(spark):
    df = spark.createDataFrame([("baseline", 1.0), ("baseline", 2.0), ("baseline", 3.0), ("other", 3.0)], "period string, x double")
    out = scaling.baseline_scale(df, ["x"], keep=("period",)).where("period = 'other'").first()["x"]
    assert out == pytest.approx(1.224745, abs=1e-6)
    z = scaling.standardize(df.where("period = 'baseline'"), ["x"], keys=("period",)).agg(F.max("x")).first()[0]
    assert z == pytest.approx(1.0)


def test_auc_and_average_precision(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y int")
    counts = metrics.score_counts(df, "s", "y")
    for rows in (100, 2):
        r = metrics.ranking_metrics(counts, [], rows).first()
        assert r["auc"] == pytest.approx(0.75)
        assert r["ap"] == pytest.approx(0.833333, abs=1e-6)
    one = metrics.ranking_metrics(metrics.score_counts(df.where("y = 1"), "s", "y"), []).first()
    assert one["auc"] == 0.0 and one["ap"] == 0.0


def test_error_summary(spark):
    df = spark.createDataFrame([("baseline", float(v)) for v in (1, 2, 3, 10)], "period string, error double")
    r = ae.error_summary(df).first()
    assert (r["mean_error"], r["ratio"]) == (4.0, 1.0)
    assert r["std_error"] == pytest.approx(3.535534, abs=1e-6)
    assert r["p95_error"] == pytest.approx(8.95)


def test_running_sums_in_ranges_equal_plain(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("g"), ((F.col("id") * 7919) % 1000).cast("double").alias("v"), F.lit(1).alias("c"))
    plain = running_sums(df, ["g"], "v", ["c"]).select("g", "v", "cum_c", "tot_c")
    ranged = running_sums(df, ["g"], "v", ["c"], rows_per_range=90).select("g", "v", "cum_c", "tot_c")
    assert plain.exceptAll(ranged).count() == 0 and ranged.exceptAll(plain).count() == 0


def test_fast_bin_rule_equals_edge_count(spark):
    from paneldrift.functions.binning import bin_index, bin_index_by_edges

    df = spark.range(20000).select(
        (F.col("id") % 97 / 7.0 - 3).alias("lo"),
        (F.col("id") % 89 / 3.0 + 0.1).alias("span"),
        (F.col("id") * 0.618 % 1.0).alias("u"),
    ).select("lo", (F.col("lo") + F.col("span")).alias("hi"), "u")
    df = df.select("lo", "hi", (F.col("lo") + F.col("u") * (F.col("hi") - F.col("lo"))).alias("x"))
    edges = df.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(10))).alias("i")).select(
        "lo", "hi", (F.col("i").cast("double") * ((F.col("hi") - F.col("lo")) / 10.0) + F.col("lo")).alias("x")
    )
    both = df.unionByName(edges)
    diff = both.where(bin_index(F.col("x"), F.col("lo"), F.col("hi"), 10) != bin_index_by_edges(F.col("x"), F.col("lo"), F.col("hi"), 10))
    assert diff.count() == 0


def test_exact_quantile_matches_numpy(spark):
    import numpy as np

    from paneldrift.operators.cumulative import exact_quantile

    rng = np.random.default_rng(9)
    vals = np.concatenate([rng.exponential(size=997), [0.5] * 40])
    df = spark.createDataFrame([("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)], "g string, e double")
    want = {g: np.percentile(vals[[(i % 3 != 0) == (g == "a") for i in range(len(vals))]], 95) for g in ("a", "b")}
    for rows in (10_000, 150):
        got = {r["g"]: r["quantile"] for r in exact_quantile(df, ["g"], "e", 0.95, rows_per_range=rows).collect()}
        assert got["a"] == pytest.approx(want["a"], rel=1e-12)
        assert got["b"] == pytest.approx(want["b"], rel=1e-12)
