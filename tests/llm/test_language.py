import numpy as np

from paneldrift.llm import language
from paneldrift.llm.language import document_languages, fit_languages, predict_languages

from .conftest import ODD


def test_slopes_equal_finite_differences():
    rng = np.random.default_rng(2)
    codes = rng.integers(1, 5, (6, 3)).astype(np.uint8)
    inputs, recurrent = rng.normal(0, 0.5, (256, 6)), rng.normal(0, 0.5, (2, 6))
    pull = rng.normal(size=(6, 3, 2))
    kept = []
    language._states(codes, inputs, recurrent, kept)
    by_byte, by_state = language._slopes(codes, recurrent, kept, pull)
    for weights, slope, at in ((inputs, by_byte, (int(codes[2, 1]), 4)), (recurrent, by_state, (1, 0)), (recurrent, by_state, (0, 3))):
        ends = []
        for step in (1e-3, -1e-3):
            weights[at] += step
            ends.append((language._states(codes, inputs, recurrent).astype(float) * pull).sum())
            weights[at] -= step
        assert np.isclose((ends[0] - ends[1]) / 2e-3, slope[at], rtol=0.02, atol=5e-3)


def test_odd_texts(make_docs, monkeypatch):
    monkeypatch.setattr(language, "STEPS", 30)
    train = make_docs(["the cat and the dog " * 9, "der hund und die katze " * 9] * 20 + ODD, langs=["en", "de"] * 20 + [None] * len(ODD))
    network = fit_languages(train)
    assert network.languages == ["de", "en"]
    rows = {r.doc_id: r for r in predict_languages(make_docs(["die katze und der hund", "123 ... 456", *ODD]), network).collect()}
    assert rows[0].lang_pred == "de" and [rows[i].lang_pred for i in (1, 2, 3, 4)] == ["und"] * 4
    assert len(rows) == 2 + len(ODD) and all(0 <= r.score <= 1 for r in rows.values())
    untrained = fit_languages(train.limit(0))
    assert [r.lang_pred for r in predict_languages(make_docs(["abc"]), untrained).collect()] == ["und"]


def test_held_out_accuracy(spark, medium):
    rows = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang").join(document_languages(spark, medium), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 0
