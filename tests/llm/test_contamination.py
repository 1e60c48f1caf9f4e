import re

import pytest

from paneldrift.llm import contamination
from paneldrift.llm.contamination import benchmark_matches, drop_contaminated

from .conftest import ODD, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, phrase in items:
        phrase = words(phrase)
        for i in range(max(1, len(phrase) - 9) if phrase else 0):
            run = phrase[i : i + 10]
            for j in range(len(own) - len(run) + 1):
                if own[j : j + len(run)] == run:
                    hit |= set(range(j, j + len(run)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block", [contamination.BLOCK_CHARS, 150])
def test_matches_equal_brute_force(spark, make_docs, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block)
    items = [(1, prose(1, 30)), (2, "Short, item!"), (10, prose(1, 12)), (3, None), (4, ""), (5, "?!"), (6, prose(2, 10)), (7, "à la carte")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [prose(1), "a short  ITEM short item", f"{prose(9)} {prose(2, 10)}", prose(3), prose(2, 9), f"{prose(1, 30)} {prose(2, 10)} short item", "À LA CARTE à la Carte", *ODD]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_matches(make_docs(texts), benchmark).collect()}
    assert got == {i: brute_force(t, items) for i, t in enumerate(texts)}
    kept = drop_contaminated(make_docs(texts), benchmark)
    assert kept.columns == make_docs(texts).columns and {r.doc_id for r in kept.collect()} == {i for i, g in got.items() if not g[1]}


def test_proximity_allows_small_shifts(spark, make_docs):
    phrase = prose(4, 10, 10)
    near = phrase.split()
    near.insert(5, "extra")
    benchmark = spark.createDataFrame([("q", phrase)], "item_id string, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in benchmark_matches(make_docs([" ".join(near), phrase, prose(5)]), benchmark).collect()}
    assert found == {0: ([], ["q"]), 1: (["q"], []), 2: ([], [])}


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.n_hit for r in benchmark_matches(make_docs(["a b"]), none).collect()] == [0]
    assert benchmark_matches(make_docs(["a b"]).limit(0), none).count() == 0
