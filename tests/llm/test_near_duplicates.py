import re
from itertools import combinations

import numpy as np

from paneldrift.llm import near_duplicates as near
from paneldrift.llm.graph import components
from paneldrift.llm.text import mix

from .conftest import ODD, prose


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root, {i: len(s) for i, s in sets.items()}


def edited(text, places):
    words = text.split(" ")
    for p in places:
        words[p] = f"changed{p}"
    return " ".join(words)


def check(docs):
    rows = near.near_duplicates(docs).collect()
    root, size = brute_force([(r.doc_id, r.text) for r in docs.collect()])
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in rows} == {i: (c, size[i], i == c) for i, c in root.items()}


def test_groups_equal_brute_force(make_docs):
    base = [prose(i, 200, 200) for i in range(6)]
    texts = [*base, *base[:3], *(edited(b, [10 * k]) for b in base for k in (3, 7)), edited(base[0], range(0, 190, 9)), *ODD]
    texts += [base[1].upper(), "one", "ONE", "two words", "a b c d e", "a b c d f"]
    check(make_docs(texts, ids=[(i * 37) % 1000 for i in range(len(texts))]))


def test_a_family_larger_than_a_part_equals_brute_force(make_docs, monkeypatch):
    monkeypatch.setattr(near, "PART", 8)
    rng = np.random.default_rng(5)
    base = prose(1, 150, 150)
    check(make_docs([edited(base, rng.choice(150, rng.integers(1, 9), False)) for _ in range(60)]))


def test_half_alike_documents_are_not_all_compared(make_docs, monkeypatch):
    """Texts that share half their words are one large family here; only near copies among them meet again."""
    monkeypatch.setattr(near, "PART", 8)
    sent, compared = [], near.compared
    monkeypatch.setattr(near, "compared", lambda docs, parts: sent.append(parts.count()) or compared(docs, parts))
    common = prose(1, 80, 80)
    texts = [f"{common} {prose(100 + i, 60, 60)}" for i in range(80)]
    docs = make_docs(texts + [edited(t, [5]) for t in texts[::8]])
    links = near.class_links(docs, docs.selectExpr("doc_id", "array(1L) bands"))
    assert {(r.node, r.root) for r in components(links).collect()} == {pair for i in range(10) for pair in ((8 * i, 8 * i), (80 + i, 8 * i))}
    assert sent[0] == 180 and sent[1] <= 40


def test_rows_that_stand_twice_are_dropped_once(make_docs):
    docs = make_docs([prose(1), prose(1), None, None, prose(2), prose(3)], ids=[4, 4, 5, 5, 6, 7])
    kept = near.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7] and kept.columns == docs.columns


def test_sketch_agrees_as_often_as_sets_overlap():
    values = mix(np.arange(1, 3001, dtype=np.uint64))
    a, b = values[:2000], values[500:2500]
    both = near.sketch(np.concatenate([a, b, a[:3]]), np.array([0, 2000, 4000, 4003]))
    assert abs((both[0] == both[1]).mean() - 1500 / 2500) < 0.12
    assert (both != ~np.uint64(0)).all()


def test_one_document_of_each_group_stays_in_the_columns_given(make_docs):
    docs = make_docs([prose(1), prose(1), prose(2), None, ""])
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
