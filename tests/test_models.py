"""Autoencoder gradients and training, classifier split and fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneldrift.operators import autoencoder as ae
from paneldrift.operators import classifier as clf
from paneldrift.schema import FEATURES


def test_gradient_matches_finite_differences():
    net = ae.autoencoder_network(13)
    assert net.n_params() == 6485
    flat = net.init(0)
    x = np.random.default_rng(1).normal(size=(7, 13))
    _, grad = ae.loss_and_grad(net, flat, x)
    idx = np.random.default_rng(2).choice(flat.size, 40, replace=False)
    for i in idx:
        e = np.zeros_like(flat)
        e[i] = 1e-6
        num = (ae.loss_and_grad(net, flat + e, x)[0] - ae.loss_and_grad(net, flat - e, x)[0]) / 2e-6
        assert grad[i] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_training_lowers_loss_and_repeats(spark):
    rng = np.random.default_rng(3)
    cols = [f"f{i}" for i in range(13)]
    rows = [tuple([i] + list(map(float, r))) for i, r in enumerate(rng.normal(size=(600, 13)))]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in cols))
    a = ae.fit_autoencoder(df, cols, epochs=6, batch_size=128, local_epochs=3, rows_per_partition=250, order_by=("id",))
    b = ae.fit_autoencoder(df, cols, epochs=6, batch_size=128, local_epochs=3, rows_per_partition=250, order_by=("id",))
    assert a.history[-1]["loss"] < a.history[0]["loss"]
    assert a.history[0]["partitions"] == 3
    assert np.array_equal(a.params, b.params)


def test_four_partitions_learn_about_as_well_as_one(spark):
    rng = np.random.default_rng(4)
    cols = [f"f{i}" for i in range(13)]
    hidden = rng.normal(size=(2000, 3)) @ rng.normal(size=(3, 13))
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(hidden)], "id long, " + ", ".join(f"{c} double" for c in cols))
    fit = lambda rows: ae.fit_autoencoder(df, cols, epochs=30, batch_size=16, rows_per_partition=rows, order_by=("id",)).history
    one, four = fit(2000), fit(500)
    assert (one[-1]["partitions"], four[-1]["partitions"]) == (1, 4)
    assert one[-1]["loss"] < one[0]["loss"] / 3 and four[-1]["loss"] < 1.2 * one[-1]["loss"]


def test_vectors_of_many_partitions_are_summed_in_steps(spark):
    rows = spark.range(40).select(F.col("id").cast("int").alias("part"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("totals"))
    assert ae.summed(rows, 40).tolist() == [780.0, 40.0]


def test_a_cut_model_equals_a_shorter_fit(spark):
    rows = spark.range(400).select(*[F.rand(i).alias(f) for i, f in enumerate(FEATURES)], F.lit(1.0).alias("weight"), F.lit(False).alias("is_validation"))
    rows = rows.withColumn("drift_label", (F.col(FEATURES[0]) + F.rand(99) > 1).cast("int")).checkpoint()
    long, short = (clf.fit_classifier(rows, max_iter=n, max_depth=3) for n in (8, 3))
    cut = clf.first_rounds(long, 3)
    assert cut.getNumTrees == 3
    scores = lambda model: [r.probability for r in clf.predict(model, rows.withColumn("id", F.col(FEATURES[0])), keep=("id",)).orderBy("id").collect()]
    assert scores(cut) == scores(short) != scores(long)
    assert np.allclose(cut.featureImportances.toArray(), short.featureImportances.toArray())


def test_ordered_split(spark):
    df = spark.range(103).select(F.expr("date_add(date'2020-01-01', cast(id / 3 as int))").alias("date"), F.concat(F.lit("T"), (F.col("id") % 3).cast("string")).alias("ticker"))
    out = clf.ordered_positions(df, ["date", "ticker"], rows_per_range=10).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 104))
    keys = [(r["date"], r["ticker"]) for r in out]
    assert keys == sorted(keys)
    split = clf.ordered_split(df).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in split} == {"train": 82, "validation": 21}


def test_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "drift_label int")
    w = sorted(r["weight"] for r in clf.class_weights(df).collect())
    assert w == [1.0, 1.0, 1.0, 1.5]


def test_classifier_separates_two_classes(spark):
    rng = np.random.default_rng(4)
    feats = ["a", "b"]
    rows = [(float(x), float(y), int(x > 0), False, 1.0) for x, y in rng.normal(size=(300, 2))]
    rows += [(float(x), float(y), int(x > 0), True, 1.0) for x, y in rng.normal(size=(100, 2))]
    df = spark.createDataFrame(rows, "a double, b double, drift_label int, is_validation boolean, weight double")
    model = clf.fit_classifier(df, feats, max_iter=10, max_depth=3)
    pred = clf.predict(model, df.withColumn("ticker", F.lit("x")).withColumn("date", F.lit(None).cast("date")).withColumn("period", F.lit("p")), feats)
    acc = pred.select(F.avg((F.col("prediction") == F.col("drift_label")).cast("double"))).first()[0]
    assert acc > 0.9
    imp = clf.feature_importance(spark, model, feats).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
