import hashlib

import numpy as np

from paneldrift.llm.fingerprints import as_text, digests, from_text, likeness, neighbour_digests

from .conftest import ODD, prose


def test_every_row_meets_its_neighbour(make_docs):
    texts = [prose(i) for i in range(30)] + ODD
    ids = [(i * 17) % 101 for i in range(len(texts))]
    order = sorted(zip(ids, (t or "" for t in texts)), reverse=True)
    want = {}
    for i, (doc, text) in enumerate(order):
        following, third = order[(i + 1) % len(order)][1], len(text) // 3
        changed = text[: len(text) - third] + following[:third]
        want[doc] = (len(text), hashlib.sha256(changed.encode()).hexdigest(), *as_text(digests([text, changed])))
    rows = neighbour_digests(make_docs(texts, ids)).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256, r.fingerprint, r.edited_fingerprint) for r in rows} == want
    assert len(rows) == len(texts) and all(0 <= x <= 1 for r in rows for x in (r.near_edited, r.near_next))


def test_fewer_rows_than_two(make_docs):
    assert neighbour_digests(make_docs(["a"]).limit(0)).count() == 0
    assert [(r.n_chars, r.near_next) for r in neighbour_digests(make_docs(["abcabc"])).collect()] == [(6, 1.0)]


def test_likeness_falls_with_edits():
    base, other = prose(1, 600), prose(2, 600)
    d = digests([base, base[:-300] + other[:300], base[:2000] + other[2000:], other])
    near = likeness(np.repeat(d[:1], 4, 0), d)
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[3]
    assert (from_text(as_text(d)) == d).all()
