"""Counting features per PSI band, with values on the band edges."""

import pytest
from pyspark.sql import functions as F

from paneldrift.operators import drift


def test_band_edges_and_counts(spark):
    values = [("p", 0.0), ("p", 0.0999), ("p", 0.1), ("p", 0.2), ("p", 0.2001), ("q", 3.0)]
    scores = spark.createDataFrame(values, "period string, psi double").withColumn("band", drift.psi_band(F.col("psi")))
    got = {r["period"]: r for r in drift.psi_band_counts(scores).collect()}
    p = got["p"]
    assert (p["features"], p["none"], p["moderate"], p["significant"]) == (5, 2, 2, 1)
    assert p["mean_psi"] == pytest.approx(sum(v for k, v in values if k == "p") / 5)
    q = got["q"]
    assert (q["features"], q["none"], q["moderate"], q["significant"]) == (1, 0, 0, 1)
