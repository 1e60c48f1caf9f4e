import numpy as np

from paneldrift.llm.quality import _pass, _sigmoid, document_quality, fit_quality, keep_good, quality_scores

from .conftest import ODD, prose


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    evidence, change = rng.normal(size=5), rng.normal(size=(2, 2))
    lines = np.array([0, 4, 5])
    forward, backward = _pass(evidence, lines, change)
    total = np.zeros(4)
    weight = 0.0
    for code in range(16):
        y = [(code >> i) & 1 for i in range(4)]
        p = np.exp(evidence[:4] @ y + sum(change[a, b] for a, b in zip(y, y[1:])))
        total += p * np.array(y)
        weight += p
    assert np.allclose(_sigmoid(forward + backward)[:4], total / weight)
    assert np.isclose(_sigmoid(forward + backward)[4], _sigmoid(evidence[4]))


def test_junk_goes_and_odd_texts_are_scored(spark, make_docs):
    good, bad = [prose(i) for i in range(40)], ["BUY!!! $$$ ### NOW!!! " * 20 for _ in range(40)]
    labelled = spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in bad], "text string, quality int")
    field = fit_quality(spark, labelled)
    docs = make_docs([prose(99), "WIN!!! $$$ ### FAST!!! " * 30, *ODD])
    scores = {r.doc_id: r.score for r in quality_scores(docs, field).collect()}
    assert scores[0] > 0.9 and scores[1] < 0.1
    assert len(scores) == 2 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    kept = keep_good(docs, field)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}


def test_without_labels_or_documents(spark, make_docs):
    field = fit_quality(spark, spark.createDataFrame([], "text string, quality int"))
    assert [r.score for r in quality_scores(make_docs(["a"]), field).collect()] == [0.5]
    assert quality_scores(make_docs(["a"]).limit(0), field).count() == 0


def test_held_out_accuracy(spark, medium):
    scores = document_quality(spark, medium)
    rows = spark.read.parquet(f"{medium}/labels.parquet").join(scores, "doc_id").where("held_out").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.95 * len(rows) > 0
