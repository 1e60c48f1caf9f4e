"""Infinite values, long calendars, bodies that are not JSON, changed tables: cases that real panels bring."""

import datetime as dt
import json
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneldrift.functions import series, windows
from paneldrift.operators import classifier
from paneldrift.operators.calendars import assign_periods, collect_periods, collect_regimes, label_regime
from paneldrift.plans import panel
from paneldrift.schema import FEATURES
from paneldrift.session import delete_path, write_file
from paneldrift.sources.sinks import split_counts, write_splits
from paneldrift.streaming import bars, changes


def test_an_infinite_value_only_touches_its_own_frames(spark):
    values = [float(i % 7) for i in range(60)]
    values[20], values[40] = math.inf, -math.inf
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "ticker string, date int, x double")
    w = windows.entity_window()
    rows = windows.with_full_frames(rows, w, {"mean": ("mean", "x", 5), "std": ("std", "x", 5)})
    got = rows.withColumn("trail", windows.trail(F.avg, "x", w, 25)).orderBy("date").collect()
    for r in got:
        if r.date < 4:
            assert r.mean is None and r.std is None
            continue
        frame = values[r.date - 4 : r.date + 1]
        mean = sum(frame) / 5
        assert r.mean == pytest.approx(mean)
        assert math.isnan(r.std) if math.isinf(mean) else r.std == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in frame) / 4))
    assert got[30].trail == math.inf and math.isnan(got[42].trail) and got[50].trail == -math.inf


@pytest.mark.parametrize("n", [7, 30, 60, 200])
def test_a_misprint_only_touches_its_own_frames(spark, n):
    rng = random.Random(n)
    values = [100 + rng.random() for _ in range(500)]
    values[210], values[230], values[260] = 1e-6, 1e12, None
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "ticker string, date int, x double")
    frames = {"mean": ("mean", "x", n), "std": ("std", "x", n)}
    for r in windows.with_full_frames(rows, windows.entity_window(), frames).collect():
        frame = values[max(0, r.date - n + 1) : r.date + 1]
        if len(frame) < n or None in frame:
            assert r["mean"] is None and r["std"] is None
        else:
            assert r["mean"] == pytest.approx(statistics.fmean(frame), rel=1e-12)
            assert r["std"] == pytest.approx(statistics.stdev(frame), rel=1e-9)


def test_arrays_and_windows_give_the_same_frames(spark):
    rng = random.Random(5)
    values = [rng.lognormvariate(3, 2) for _ in range(300)]
    values[90] = None
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "ticker string, date int, x double")
    frames = {f"{kind}{n}": (kind, "x", n) for kind in ("mean", "std") for n in (7, 30, 60)}
    want = windows.with_full_frames(rows, windows.entity_window(), frames).orderBy("date").toPandas()
    x = np.array([math.nan if v is None else v for v in values])
    for name, (kind, _, n) in frames.items():
        got = {"mean": series.full_mean, "std": series.full_std}[kind](x, n)
        np.testing.assert_array_equal(got, want[name].to_numpy(dtype=float))


def test_positions_are_exact_over_many_ranges(spark):
    rows = spark.range(400_000).select(F.expr("id * 7919 % 400000").alias("key"), F.col("id").cast("string").alias("extra")).repartition(7)
    found = classifier.ordered_positions(rows, ["key"], rows_per_range=20_000)
    assert found.where("position != key + 1").count() == 0 and found.select("position").distinct().count() == 400_000


def test_patience_decides_the_round():
    assert classifier.best_round([5, 4, 3, 3.5, 3.4, 2], patience=2) == 3
    assert classifier.best_round([5, 4, 3, 3.5, 3.4, 2], patience=3) == 6


def test_two_classes_keep_more_than_one_tree(spark):
    rows = spark.range(600).select(*[(F.rand(i) + F.col("id") % 2 * 0.2).alias(f) for i, f in enumerate(FEATURES)],
                                   (F.col("id") % 2).alias("drift_label"), F.lit(1.0).alias("weight"), (F.col("id") % 5 == 0).alias("is_validation"))
    model = classifier.fit_classifier(rows, max_iter=12, max_depth=2, patience=5)
    assert 1 < model.getNumTrees <= 12


def test_calendars_of_any_length(spark):
    day = dt.date(2001, 1, 1)
    rows = [(i, f"p{i}", day + dt.timedelta(i), day + dt.timedelta(i), i % 2) for i in range(300)]
    periods = spark.createDataFrame(rows, "ord int, period string, start_date date, end_date date, drift_label int")
    days = spark.createDataFrame([(day + dt.timedelta(299),), (day + dt.timedelta(300),)], "date date")
    for given in (periods, collect_periods(periods)):
        assert {r.period for r in assign_periods(days, given).collect()} == {"p299", "unknown"}
    cuts = periods.select("ord", F.col("end_date").alias("before_date"), F.col("period").alias("regime"))
    assert [r.regime for r in label_regime(days, collect_regimes(cuts)).collect()] == [None, None]


@pytest.mark.parametrize("step", ["replace_partitions", "write_file", "delete_path"])
def test_an_interrupted_upsert_is_finished_by_the_next(spark, small, tmp_path, monkeypatch, step):
    table, loads = str(tmp_path), spark.read.parquet(f"{small}/bars.parquet")
    early, late = loads.selectExpr("percentile_approx(loaded_at, array(0.4, 0.7))").first()[0]
    parts = [loads.where(F.col("loaded_at") < early), loads.where((F.col("loaded_at") >= early) & (F.col("loaded_at") < late)), loads.where(F.col("loaded_at") >= late)]
    bars.upsert_batch(parts[0], table)
    assert [p.name for p in (tmp_path / "staging").iterdir() if not p.name.startswith(".")] == ["pending"]

    def interrupted(spark, path, *to):
        """Stops halfway: a partition of the table is gone, the note is written empty, or a staged file is deleted."""
        if step == "replace_partitions":
            gone = spark.read.parquet(path).select("year", "bucket").first()
            delete_path(spark, f"{to[0]}/year={gone.year}/bucket={gone.bucket}")
        elif step == "write_file":
            write_file(spark, path, b"")
        else:
            next(tmp_path.glob("staging/*/*.parquet")).unlink()
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(bars if step == "replace_partitions" else changes, step, interrupted)
        bars.upsert_batch(parts[1], table)
    # Another load comes first, then the interrupted one is delivered again.
    bars.upsert_batch(parts[2], table)
    bars.upsert_batch(parts[1], table)
    got, want = bars.read_current(spark, table), panel.latest_bars(spark, small)
    assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_an_empty_split_is_counted(spark, tmp_path):
    rows = spark.createDataFrame([("a", "baseline", 0)], "ticker string, period string, drift_label int")
    assert {(r.split, r.rows) for r in split_counts(spark, write_splits(rows, str(tmp_path))).collect()} == {("all", 1), ("baseline", 1)}


def test_changed_tables_change_results(spark, small, tmp_path):
    for name in ("bars", "sectors", "periods", "regimes"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = panel.sector_counts(spark, str(tmp_path)).agg(F.sum("rows")).first()[0]
    rows = spark.read.parquet(f"{small}/bars.parquet")
    rows.where(F.col("ticker") == rows.agg(F.min("ticker")).first()[0]).write.mode("overwrite").parquet(f"{tmp_path}/bars.parquet")
    assert panel.sector_counts(spark, str(tmp_path)).agg(F.sum("rows")).first()[0] < before
