"""Published period scores replayed through the detector comparison."""

import pytest

from paneldrift.operators import compare

SCORES = [
    ("recovery", 0, 0.0599979870678191, 0.032751282526595225, 0.026285994797945023),
    ("post_covid", 0, 0.06648313998342717, 0.04143871286579144, 0.044170770794153214),
    ("drift_2008", 1, 0.1820109669594917, 0.2664689673280305, 0.08231116831302643),
    ("drift_covid", 1, 0.3002420529901407, 0.8161017115878898, 0.2287786900997162),
    ("drift_volatile", 1, 0.06937455022627806, 0.1028884418354301, 0.027702897787094116),
]


@pytest.fixture()
def norm(spark):
    rows = []
    for period, label, ks, psi, err in SCORES:
        rows += [(period, "ks", ks, label), (period, "psi", psi, label), (period, "autoencoder", err, label)]
    df = spark.createDataFrame(rows, "period string, method string, score double, is_drift int")
    return compare.normalize_scores(df)


def test_metrics(norm):
    m = {r["method"]: r for r in compare.evaluate_detectors(norm).collect()}
    assert (m["ks"]["tp"], m["ks"]["fp"], m["ks"]["tn"], m["ks"]["fn"]) == (2, 0, 2, 1)
    assert m["ks"]["f1"] == pytest.approx(0.7999999992, abs=1e-12)
    assert m["psi"]["f1"] == pytest.approx(0.49999999937499995, abs=1e-12)
    assert m["autoencoder"]["f1"] == pytest.approx(0.49999999937499995, abs=1e-12)


def test_correlation(norm):
    c = {r["method"]: r for r in compare.score_label_correlation(norm).collect()}
    assert c["ks"]["r"] == pytest.approx(0.6290002675708832, abs=1e-9)
    assert c["ks"]["p_value"] == pytest.approx(0.2556294279537798, abs=1e-9)
    assert c["psi"]["p_value"] == pytest.approx(0.28880588848604877, abs=1e-9)
    assert c["autoencoder"]["p_value"] == pytest.approx(0.3914427292407226, abs=1e-9)


def test_best(norm):
    assert compare.best_detector(compare.evaluate_detectors(norm)).first()["method"] == "ks"


def test_ties_go_to_ks_then_psi(spark):
    df = spark.createDataFrame([("psi", 0.5), ("autoencoder", 0.5), ("ks", 0.5)], "method string, f1 double")
    assert compare.best_detector(df).first()["method"] == "ks"
    assert compare.best_detector(df.where("method <> 'ks'")).first()["method"] == "psi"
