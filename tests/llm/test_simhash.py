"""SimHash groups against fingerprints and links worked out pair by pair."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from heatwatch.llm import simhash
from heatwatch.llm.components import connected_components
from heatwatch.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups, similar_fingerprints


def plain_fingerprint(text: str) -> int:
    w = [x for x in text.encode().lower().split()]
    if not w:
        return 0
    shingles = [b" ".join(w[i : i + 4]) for i in range(max(len(w) - 3, 1))]
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(nodes, linked):
    """The least node that each node reaches."""
    out, near = {}, defaultdict(list)
    nodes = sorted(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                near[a].append(b), near[b].append(a)
    for a in nodes:
        todo = [a]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = a
                todo += near[x]
    return out


def test_fingerprint_is_the_majority_of_shingle_hashes(monkeypatch):
    rng = random.Random(1)
    texts = ["", " \n", "One", "a b", "A b C d", "É é e", "x " * 50] + [" ".join(rng.choices("abcdefghijkl", k=n)) for n in (5, 30, 999)]
    for t in texts:
        assert fingerprint(t.encode()) == plain_fingerprint(t)
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert fingerprint(texts[-1].encode()) == plain_fingerprint(texts[-1])


def scattered(rng, n_random, n_dense):
    """Random fingerprints with neighbours 1 to 6 bits away, and one dense group."""
    fps = set()
    for _ in range(n_random):
        x = rng.getrandbits(64)
        fps.add(x)
        y = x
        for b in rng.sample(range(64), rng.randint(1, 6)):
            y ^= 1 << b
        fps.add(y)
    center, free = rng.getrandbits(64), rng.sample(range(64), 14)
    for _ in range(n_dense):
        y = center
        for b in free:
            y ^= rng.getrandbits(1) << b
        fps.add(y)
    return fps


@pytest.mark.parametrize("crowded, chunk", [(10**9, 20_000), (64, 20_000), (8, 50)])
def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch, crowded, chunk):
    """Joined pairs, traversed values and split values must each give the right groups."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    fps = {signed(x) for x in scattered(random.Random(3), 150, 300)}
    distance = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    links = similar_fingerprints(spark.createDataFrame([(x,) for x in fps], "fingerprint bigint"))
    pairs = [tuple(r) for r in links.collect()]
    assert all(distance(a, b) <= 4 for a, b in pairs)
    got = dict((r["node"], r["component"]) for r in connected_components(links).collect())
    want = groups(fps, lambda a, b: distance(a, b) <= 4)
    assert {x: got.get(x, x) for x in fps} == want


def test_traversal_of_isolated_and_empty_sets():
    a, b = simhash.spanning_links(np.array([0, 2**40 - 1, 1], np.uint64), 4)
    assert (a.tolist(), b.tolist()) == ([0], [1])
    assert len(simhash.spanning_links(np.array([], np.uint64), 4)[0]) == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
    assert connected_components(links.limit(0)).count() == 0


def test_documents(make_docs):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(n))
    base, other = text(400), text(400)
    rows = [(5, base), (3, base.upper()), (9, base + " end"), (4, other), (8, None), (7, ""), (6, " \n"), (2, text(50)), (2, text(50)), (None, base), (11, "one"), (12, "ONE")]
    docs = make_docs(rows, extra={"fingerprint": "x", "component_id": 0, "n": 1})
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    component = {r["doc_id"]: r["component_id"] for r in got}
    fps = {i: plain_fingerprint(t or "") for i, t in rows if i is not None and i != 2}
    want = groups(fps, lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 4)
    assert {i: component[i] for i in fps} == want
    assert component[None] == 3 and component[8] == 6 and texts[11] == "one"
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*set(want.values()), 2, 2])
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_stays_of_copies_that_share_an_id_or_have_none(make_docs):
    a, b, c = (" ".join(f"{x}{i * i}" for i in range(60)) for x in "abc")
    docs = make_docs([(1, a), (1, a), (2, a), (3, b), (3, b), (4, b), (None, b), (None, c), (None, c)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, c), (1, a), (3, b)]
