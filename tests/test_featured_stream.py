"""The featured table kept up to date batch by batch equals the full build from the loads so far."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneldrift.operators.calendars import collect_periods, collect_regimes
from paneldrift.plans.pipeline import build_feature_tables
from paneldrift.sources.tables import read_table
from paneldrift.streaming import features


@pytest.fixture(scope="module")
def inputs(spark, small):
    t = {n: read_table(spark, small, n) for n in ("bars", "sectors", "regimes", "periods")}
    return t["bars"], (t["sectors"], collect_regimes(t["regimes"]), collect_periods(t["periods"]))


def assert_full_build(spark, table, loads, calendars, folder):
    got = features.read_featured(spark, table).toPandas()
    want = build_feature_tables(spark, loads, *calendars, str(folder)).read(spark, "featured").toPandas()
    got, want = (x.sort_values(["ticker", "date"]).reset_index(drop=True) for x in (got, want))
    assert len(got) == len(want) > 0
    for c in want.columns:
        if want[c].dtype.kind == "f":
            assert np.allclose(got[c], want[c], rtol=1e-7, atol=1e-9), c
        else:
            assert (got[c] == want[c]).all(), c


def test_each_batch_equals_the_full_build(spark, inputs, tmp_path, monkeypatch):
    bars, calendars = inputs
    table = str(tmp_path / "table")
    last = bars.agg(F.max("loaded_at")).first()[0]
    cut = last - dt.timedelta(days=200)
    # Made-up restatement: one ticker's close doubles on a day in the middle, and one day loses its volume.
    ticker = bars.agg(F.min("ticker")).first()[0]
    days = [r.trade_date for r in bars.where(F.col("ticker") == ticker).select("trade_date").distinct().orderBy("trade_date").collect()]
    one = bars.where((F.col("ticker") == ticker) & F.col("trade_date").isin(days[len(days) // 2], days[len(days) // 2 + 30]))
    one = one.dropDuplicates(["trade_date"]).withColumn("loaded_at", F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
    restated = one.withColumn("close", F.col("close") * 2).withColumn(
        "volume", F.when(F.col("trade_date") == days[len(days) // 2], F.col("volume")))
    batches = [bars.where(F.col("loaded_at") < cut), bars.where(F.col("loaded_at") >= cut), restated]

    features.update_features(batches[0], table, *calendars)
    assert_full_build(spark, table, batches[0], calendars, tmp_path / "a")

    def stopped(*_):
        raise RuntimeError("stopped while replacing months")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(features, "replace_months", stopped)
        features.update_features(batches[1], table, *calendars)
    features.update_features(batches[1], table, *calendars)
    assert_full_build(spark, table, bars, calendars, tmp_path / "b")

    files = lambda: {p.name: p.parent.name for p in (tmp_path / "table" / "featured").rglob("*.parquet")}
    before = files()
    features.update_features(bars.sample(0.3, seed=1), table, *calendars)
    assert files() == before
    features.update_features(batches[2], table, *calendars)
    assert_full_build(spark, table, bars.unionByName(restated), calendars, tmp_path / "c")
    months = {before[name] for name in before.keys() & files().keys()}
    assert min(before.values()) in months and max(before.values()) in months


def test_a_month_that_loses_its_rows_is_emptied(spark, tmp_path):
    path, schema = str(tmp_path), features._schema(features.FEATURED_COLUMNS)
    rows = [("a", 202001), ("a", 202002)], "ticker string, month int"
    for i, frame in enumerate((rows, ([(None, 202001)], rows[1]))):
        empty = spark.createDataFrame([], schema)
        empty.unionByName(spark.createDataFrame(*frame), allowMissingColumns=True).select(schema.names).write.parquet(f"{path}/{i}")
        features.replace_months(spark, f"{path}/{i}", f"{path}/featured", schema)
    assert features.read_featured(spark, path).count() == 1
