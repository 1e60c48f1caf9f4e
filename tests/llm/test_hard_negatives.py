import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneldrift.llm import hard_negatives as hard

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, anchor string"


def brute_force(rows, every):
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in (i for i in rows if i % every == 0):
        scores = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), i, label) for i, (label, v) in rows.items())
        for p, positive in [(s, i) for s, i, label in scores if label == rows[a][0] and i != a][:5]:
            inside = [(s, i) for s, i, label in scores if label != rows[a][0] and 50 * -p <= 100 * -s <= 95 * -p]
            found |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(inside[:3])}
    return found


def vectors(seed, n, labels, width=8):
    rng = np.random.default_rng(seed)
    centre = rng.normal(0, 0.4, width)
    return [(i, [float(x) for x in np.float32(centre + rng.normal(0, 0.2, width))], int(rng.integers(0, labels))) for i in range(n)]


def found(spark, rows, every):
    frame = spark.createDataFrame([(*r, 1.0, "x") for r in rows], SCHEMA).repartition(3)
    return [tuple(r) for r in hard.hard_negatives(frame, F.col("vec_id") % every == 0).collect()]


@pytest.mark.parametrize("anchors, rows", [(1024, 4096), (7, 30)])
def test_negatives_equal_brute_force(spark, monkeypatch, anchors, rows):
    monkeypatch.setattr(hard, "ANCHORS", anchors)
    monkeypatch.setattr(hard, "ROWS", rows)
    data = vectors(1, 300, 3)
    data += [(300 + i, data[10][1], i % 3) for i in range(40)]  # ties
    data += [(400, None, 1), (405, [0.1, None], 1), (410, [float("nan")] * 8, 1), (415, [float("inf")] * 8, 1), (420, data[3][1], None)]
    data += [(425, [], 1), (430, [0.0] * 8, 2), (435, [0.0] * 8, 1), (440, [0.5, 0.5], 0), (445, data[5][1], 9)]
    got = found(spark, data, 5)
    assert len(got) == len(set(got)) and set(got) == brute_force(data, 5) and got


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    data = vectors(2, 40, 2)
    assert set(found(spark, data + data, 5)) == brute_force(data, 5)
    assert found(spark, [], 5) == []


def test_large_components_are_compared_exactly():
    big = np.array([[2.0**30, 1.0], [2.0**30, 3.0]])
    assert hard.inner_products(big, big).tolist() == [[2**60 + 1, 2**60 + 3], [2**60 + 3, 2**60 + 9]]
