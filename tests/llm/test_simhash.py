import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from paneldrift.llm import simhash

from .conftest import ODD, prose


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius=2):
    """Smallest id reachable, by comparing every pair."""
    ids = sorted(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_brute_force(make_docs):
    base = [prose(i, 60) for i in range(8)]
    texts = [*base, *base[:3], *(f"{b} tail" for b in base), *(b.replace(" ", "  ").upper() for b in base[:2]), "one", "ONE", "two words", *ODD]
    ids = [(i * 37) % 1000 for i in range(len(texts))]
    prints = {i: fingerprint(t) for i, t in zip(ids, texts)}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(make_docs(texts, ids=ids)).collect()}
    root = groups(prints)
    assert found == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def near_prints(rng, centres, copies, bits):
    flips = [sum(1 << int(b) for b in rng.choice(bits, rng.integers(0, 4), False)) for _ in range(centres * copies)]
    return [int(c) ^ f for c, f in zip(np.repeat(rng.integers(0, 2**63, centres), copies), flips)]


@pytest.mark.parametrize("radius", [1, 2, 3, 5])
def test_close_pairs_equal_brute_force(radius):
    rng = np.random.default_rng(radius)
    for n in (0, 1, 2, 63, 64, 65, 200):
        prints = near_prints(rng, 10, 20, 64)[:n]
        i, j = simhash.close_pairs(np.array(prints, np.uint64), radius)
        expected = {(a, b) for b in range(n) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= radius}
        assert set(zip(i.tolist(), j.tolist())) == expected and len(i) == len(expected)


def test_crowded_buckets_are_dealt_out_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 64)
    rng = np.random.default_rng(3)
    prints = {i: p for i, p in enumerate(sorted(set(near_prints(rng, 4, 150, 30))))}
    rows = spark.createDataFrame([(i, int(np.uint64(p).view(np.int64))) for i, p in prints.items()], "doc_id bigint, fingerprint bigint")
    links = simhash.fingerprint_links(rows)
    pairs = {(r.a, r.b) for r in links.collect()}
    root = simhash.first_linked(len(prints), *np.array(sorted(pairs)).T)
    assert dict(enumerate(root.tolist())) == groups(prints)


def test_empty_table_and_repeated_rows(make_docs):
    docs = make_docs(["a b c", None])
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
    assert sorted(tuple(r) for r in simhash.simhash_groups(docs.union(docs)).collect()) == sorted(
        2 * [(0, f"{fingerprint('a b c'):016x}", 0), (1, "0" * 16, 1)])
