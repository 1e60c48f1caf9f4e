"""Monitoring jobs against plain NumPy and pandas versions, and their operators on small rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paneldrift.operators import cumulative, monitoring
from paneldrift.plans import monitoring as jobs
from paneldrift.plans import panel, pipeline
from paneldrift.schema import FEATURES


def ks(a, b):
    points = np.concatenate([a, b])
    cdf = [np.searchsorted(np.sort(x), points, side="right") / len(x) for x in (a, b)]
    return np.abs(cdf[0] - cdf[1]).max()


def psi(base, cur):
    both = np.concatenate([base, cur])
    lo, hi = both.min(), both.max()
    inner = np.arange(1, 10) * ((hi - lo) / 10) + lo
    share = [np.bincount(np.searchsorted(inner, x, side="right"), minlength=10) / len(x) + 1e-6 for x in (base, cur)]
    return ((share[1] - share[0]) * np.log(share[1] / share[0])).sum()


def means(base, cur):
    return [np.mean([f(base[c].to_numpy(float), cur[c].to_numpy(float)) for c in FEATURES]) for f in (ks, psi)]


@pytest.fixture(scope="module")
def featured(spark, small):
    return pipeline.featured_rows(spark, small).toPandas()


def test_daily_alarms_cover_the_last_twenty_tested_days(spark, small, featured):
    got = jobs.daily_alarms(spark, small).toPandas().set_index("date")
    base = featured[featured["period"] == "baseline"]
    rest = featured[featured["period"] != "baseline"]
    days = sorted(rest["date"].unique())
    assert sorted(got.index) == days
    for i in range(0, len(days), 9):
        rows = rest[rest["date"].isin(days[max(0, i - 19): i + 1])]
        row = got.loc[days[i]]
        assert row["n_samples"] == len(rows)
        assert np.allclose(row[["mean_ks_statistic", "mean_psi"]].to_numpy(float), means(base, rows))


def test_trailing_samples_are_exact_in_any_number_of_ranges(spark):
    """Values drawn for the test, with many ties within and between days."""
    random = np.random.default_rng(5)
    rows = [(int(d), float(v)) for d, v in zip(random.integers(0, 9, 900), random.integers(0, 60, 900) / 7)]
    counts = spark.createDataFrame(rows, "sample int, value double").groupBy("sample", F.lit("f").alias("feature"), "value").agg(F.count("*").alias("cnt"))
    days = spark.range(1, 9).select(F.col("id").cast("int").alias("day"))
    of = lambda low, high: np.array([v for d, v in rows if low <= d <= high])
    for per_range in (20, 150, 10_000):
        got = {r["day"]: r for r in monitoring.trailing_tests(counts, days, 3, rows_per_range=per_range).collect()}
        assert sorted(got) == list(range(1, 9))
        for day, row in got.items():
            current = of(max(1, day - 2), day)
            assert (row["n_baseline"], row["n_current"]) == (len(of(0, 0)), len(current))
            assert np.allclose([row["ks_statistic"], row["psi"]], [ks(of(0, 0), current), psi(of(0, 0), current)])


def test_alarm_delays(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 7)]
    rows = [
        (day[0], "calm", 0, False, False), (day[1], "calm", 0, False, True),
        (day[2], "storm", 1, False, True), (day[3], "storm", 1, False, False), (day[4], "storm", 1, True, False),
    ]
    daily = spark.createDataFrame(
        rows, "date date, period string, drift_label int, drift_detected_ks boolean, drift_detected_psi boolean"
    )
    got = {(r["period"], r["method"]): tuple(r)[2:] for r in monitoring.alarm_delays(daily).collect()}
    assert got == {
        ("calm", "ks"): (0, 2, 0, None, None),
        ("calm", "psi"): (0, 2, 1, day[1], 1),
        ("storm", "ks"): (1, 3, 1, day[4], 2),
        ("storm", "psi"): (1, 3, 1, day[2], 0),
    }


def test_serving_skew_finds_the_callers_values(spark):
    """Requests made up for the test: three ways to write one date, and texts that name no date."""
    table = spark.createDataFrame(
        [("ABC", dt.date(2024, 2, 29), *[1.0] * 13)], "ticker string, date date, " + ", ".join(f"{f} double" for f in FEATURES)
    )
    same, off = [1.0] * 13, [1.5] + [1.0] * 12
    asked = [
        (1, "a", " abc ", "2024-02-29", same), (2, "a", "Abc", "2024/02/29", off), (3, "b", "ABC", "20240229", same),
        (4, "b", "ABC", "2024-02-30", off), (5, "b", "ABC", "2024-0229", off), (6, "b", "ABC", "2024-02-29\n", off),
        (7, "b", "XYZ", "2024-02-29", off), (8, "b", "ABC", "UNKNOWN", off),
    ]
    valid = spark.createDataFrame(asked, "request_id long, caller string, ticker string, date string, features array<double>")
    long = monitoring.feature_pairs(monitoring.pair_requests(valid, table))
    got = {r["feature"]: tuple(r)[1:] for r in monitoring.skew_summary(long).collect()}
    assert len(got) == 13
    assert got[FEATURES[0]] == pytest.approx((8, 3, 1, 0.5 / 3, 0.5 / 3))
    assert got[FEATURES[1]] == (8, 3, 0, 0.0, 0.0)
    assert [(r["request_id"], r["feature"]) for r in long.where("differs").collect()] == [(2, FEATURES[0])]


def test_first_versions_keep_the_earliest_delivery(spark, medium):
    bars = panel.read_table(spark, medium, "bars")
    got = monitoring.first_versions(bars).toPandas().sort_values(["ticker", "trade_date"]).reset_index(drop=True)
    want = bars.toPandas().sort_values("loaded_at").drop_duplicates(["ticker", "trade_date"])
    want = want.sort_values(["ticker", "trade_date"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want)


def test_restatement_impact(spark, medium):
    got = jobs.restatement_impact(spark, medium).toPandas()
    assert len(got) == 13 * got["period"].nunique() and not (got["period"] == "unknown").any()
    assert got.loc[got["period"] == "baseline", ["psi_first", "psi_current"]].isna().all(axis=None)
    assert (got["changed"] > 0).any()
    assert ((got["changed"] > 0) == (got["max_change"] > 1e-6)).all()


def test_equal_infinite_values_are_no_change(spark):
    schema = "ticker string, date date, period string, " + ", ".join(f"{f} double" for f in FEATURES)
    day = dt.date(2024, 1, 2)
    a = spark.createDataFrame([("A", day, "p", float("inf"), *[1.0] * 12), ("B", day, "p", *[1.0] * 13)], schema)
    b = spark.createDataFrame([("A", day, "p", float("inf"), 3.0, *[1.0] * 11)], schema)
    got = {r["feature"]: tuple(r) for r in monitoring.compare_versions(a, b).collect()}
    assert got[FEATURES[0]] == ("p", 2, 1, FEATURES[0], 0, 0.0)
    assert got[FEATURES[1]] == ("p", 2, 1, FEATURES[1], 1, 2.0)


@pytest.mark.parametrize("rows", [10_000, 70])
def test_least_value_that_few_rows_exceed(spark, rows):
    values = np.round(np.random.default_rng(3).normal(size=999), 2)
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    got = cumulative.exceeded_by_at_most(df, [], "v", 0.05, rows).first()["v"]
    assert got == min(v for v in values if (values > v).mean() <= 0.05)


def test_ranges_are_even_and_in_order(spark):
    df = spark.range(200_000).selectExpr("CAST(hash(id) AS double) AS value")
    ranges = cumulative.in_ranges(df, ["value"], 100).groupBy("range").agg(F.count("*").alias("n"), F.min("value"), F.max("value"))
    rows = sorted(tuple(r) for r in ranges.collect())
    assert len(rows) == 100 and max(r[1] for r in rows) < 6000
    assert all(a[3] < b[2] for a, b in zip(rows, rows[1:]))


def test_rerun_replaces_the_named_output(spark, small, tmp_path):
    out = str(tmp_path)
    first = panel.build_featured_table(spark, small, out).count()
    assert panel.build_featured_table(spark, small, out).count() == first == spark.read.parquet(f"{out}/featured").count()


def test_batch_upsert_keeps_rows_of_earlier_loads(spark, small, tmp_path):
    bars = panel.read_table(spark, small, "bars")
    half = str(tmp_path / "half")
    bars.where("ticker < 'M'").write.parquet(f"{half}/bars.parquet")
    want = sorted(panel.latest_bars(spark, small).collect())
    table = str(tmp_path / "table")
    panel.latest_bars(spark, half, table)
    assert len(want) == panel.latest_bars(spark, small, table).count()
    again = panel.latest_bars(spark, half, table)
    assert again.count() == len(want)
