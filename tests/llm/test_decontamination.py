"""Benchmark matches against a plain search for every 13-word window."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from heatwatch.llm import jobs
from heatwatch.llm.decontamination import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def compare(spark, docs, items, make_docs):
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in contamination(make_docs(docs), bench).collect()}
    want = plain(docs, items)
    assert got == want, [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]][:3]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_whole_tables(spark, scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    read = lambda t: [tuple(r) for r in spark.read.parquet(f"{data_dir}/{t}.parquet").select(*("doc_id text" if t == "documents" else "item_id text").split()).collect()]
    want = plain(read("documents"), read("benchmark"))
    rows = jobs.benchmark_contamination(spark, data_dir).collect()
    assert len(rows) == len(want) and any(r["contaminated"] for r in rows)
    for r in rows:
        n, hit, found, dirty = want[r["doc_id"]]
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (n, hit, len(found), digest, dirty)


def test_random_texts_over_a_tiny_vocabulary(spark, make_docs):
    """Few distinct words give periodic texts, ties between hashes and matches at every offset."""
    rng = random.Random(5)
    text = lambda n, k: " ".join(rng.choice("abcdefgh"[:k]) for _ in range(n))
    items = [(i, text(rng.choice([13, 14, 20, 40]), rng.choice([1, 2, 3]))) for i in range(12)]
    items += [(20, "a b C"), (21, "a b c"), (22, None), (23, "..."), (24, "Ärger im Büro"), (25, text(12, 8)), (26, "g")]
    docs = [(i, text(rng.choice([0, 5, 13, 60, 200]), rng.choice([1, 2, 3, 8]))) for i in range(60)]
    docs += [(100 + i, text(30, 8) + " " + items[i][1] + ", " + text(30, 8)) for i in range(12)]
    docs += [(200, None), (201, ""), (202, "ärger im büro"), (203, "Ärger, im Büro!"), (204, " ".join(f"w{i}" for i in range(20000)))]
    compare(spark, docs, items, make_docs)


def test_no_items_and_no_documents(spark, make_docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    rows = contamination(make_docs([(1, "some words here")]), none).collect()
    assert [(r["doc_id"], r["n_words"], r["n_hit"], r["contaminated"]) for r in rows] == [(1, 3, 0, False)]
    assert contamination(make_docs([(1, "x")]).limit(0), none).count() == 0


def test_contaminated_documents_are_dropped_and_columns_stay(spark, make_docs):
    passage = " ".join(f"exam{i}" for i in range(20))
    bench = spark.createDataFrame([(1, passage), (1, passage)], "item_id bigint, text string")
    clean = " ".join(f"w{i}" for i in range(500))
    docs = make_docs([(1, passage), (2, clean), (3, clean + " " + " ".join(passage.split()[:12])), (4, clean + " " + passage), (None, clean)],
                     extra={"gram": 1, "items": "x", "n": 2})
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 4]  # 20 of 520 words are under a twentieth
