import math
import re
from collections import Counter

import numpy as np
import pytest

from paneldrift.llm import search

from .conftest import ODD, prose


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, top=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = set()
    for item in {i for i, _ in queries}:
        own, scores = {t for i, text in queries if i == item for t in terms(text)}, []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own & set(c))
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])}
    return found


def texts(seed, n, words):
    """Made-up texts whose words are as uneven as in real ones."""
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, rng.integers(1, words)) % 3000) for _ in range(n)]


@pytest.mark.parametrize("tree, block", [(4096, 1_000_000), (40, 3000)])
def test_results_equal_brute_force(spark, make_docs, monkeypatch, tree, block):
    monkeypatch.setattr(search, "TREE", tree)
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    docs = [*texts(1, 700, 60), *texts(1, 30, 60), *ODD, "Naïve naïve CAFÉ", prose(1)]
    queries = [*enumerate(texts(2, 90, 40)), (100, docs[3]), (101, "naïve [café]"), (102, None), (103, ""), (104, "?!"), (105, "absent"), (100, "w1 w2"), (None, "w7 w9")]
    benchmark = spark.createDataFrame(queries, "item_id bigint, text string")
    rows = search.ranked_search(make_docs(docs), benchmark).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == brute_force(list(enumerate(docs)), queries)


def test_pairs_of_nodes_are_left_out(monkeypatch):
    """Documents that can't reach a query's result are never scored one by one."""
    compared = []
    keep = search.Search._keep
    monkeypatch.setattr(search.Search, "_keep", lambda self, ids, queries, scores: compared.append(scores.size) or keep(self, ids, queries, scores))
    tree = search.QueryTree.of(np.arange(64), np.arange(65), np.ones(64, np.int64))
    found = search.Search(tree, np.ones(64, np.int64), 2)
    found.add(np.arange(4096), np.arange(4097), np.arange(4096) // 64, np.tile(np.arange(64, 0, -1), 64))
    assert found.ids.tolist() == [[64 * q, 64 * q + 1] for q in range(64)]
    assert sum(compared) < 4096 * 64 / 20


def test_empty_tables_and_repeated_rows(spark, make_docs):
    query = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    docs = make_docs(["a c", "d"])
    assert search.ranked_search(docs.limit(0), query).count() == 0 == search.ranked_search(docs, query.limit(0)).count()
    twice = {tuple(r) for r in search.ranked_search(docs.union(docs), query).collect()}
    assert twice == brute_force(2 * [(0, "a c"), (1, "d")], [("q", "a b")])
