"""Basic detection properties with fixed seeds: shifted samples are flagged, stable ones are not."""

import numpy as np
import pytest

from paneldrift import FEATURES
from paneldrift.operators import autoencoder as ae
from paneldrift.operators import drift


def samples(spark, a, b):
    rows = [("baseline", float(v)) for v in a] + [("current", float(v)) for v in b]
    return drift.sample_counts(spark.createDataFrame(rows, "period string, x double"), ["current"], "baseline", ["x"])


def test_ks_detects_shift(spark):
    rng = np.random.default_rng(1)
    sc = samples(spark, rng.normal(0, 1, 1000), rng.normal(5, 1, 1000))
    assert drift.ks_tests(drift.ks_statistics(sc)).first()["p_value"] < 0.05


def test_ks_stable(spark):
    rng = np.random.default_rng(2)
    sc = samples(spark, rng.normal(0, 1, 1000), rng.normal(0, 1, 1000))
    assert drift.ks_statistics(sc).first()["ks_statistic"] < 0.5


def test_psi_detects_shift(spark):
    rng = np.random.default_rng(3)
    sc = samples(spark, rng.normal(0, 1, 1000), rng.normal(10, 1, 1000))
    assert drift.psi_scores(drift.psi_histograms(sc)).first()["psi"] > 0.2


def test_psi_stable(spark):
    rng = np.random.default_rng(4)
    sc = samples(spark, rng.normal(0, 1, 1000), rng.normal(0, 1, 1000))
    assert drift.psi_scores(drift.psi_histograms(sc)).first()["psi"] < 0.5


def test_autoencoder_scores_shifted_rows_higher(spark):
    rng = np.random.default_rng(5)
    cols = [f"f{i}" for i in range(5)]
    train = spark.createDataFrame(
        [tuple(["train", i] + list(map(float, r))) for i, r in enumerate(rng.normal(0, 1, (100, 5)))],
        "period string, id long, " + ", ".join(f"{c} double" for c in cols),
    )
    shifted = spark.createDataFrame(
        [tuple(["shifted", i] + list(map(float, r))) for i, r in enumerate(rng.normal(10, 1, (100, 5)))],
        train.schema,
    )
    net = ae.Network([5, 2, 5], linear=(), dropout_after=())
    model = ae.fit_autoencoder(train, cols, epochs=50, batch_size=100, lr=0.01, net=net, order_by=("id",))
    errs = ae.reconstruction_errors(train.unionByName(shifted), model, keep=("period", "id"))
    means = {r["period"]: r["m"] for r in errs.groupBy("period").agg({"error": "avg"}).withColumnRenamed("avg(error)", "m").collect()}
    assert means["shifted"] > means["train"]


def test_feature_count():
    assert len(FEATURES) == 13


def test_known_ks_pvalues(spark):
    # Large-sample KS p-values for two (D, n_baseline, n_current) cases, with their known values.
    cases = [
        (0.011589094530943589, 40664, 0.00048021735223111636),
        (0.016098509841737385, 46092, 4.265963575376768e-08),
    ]
    df = spark.createDataFrame([(d, 130397, n) for d, n, _ in cases], "ks_statistic double, n_baseline long, n_current long")
    got = [r["p_value"] for r in drift.ks_tests(df).collect()]
    for (_, _, want), p in zip(cases, got):
        assert p == pytest.approx(want, rel=1e-3)
