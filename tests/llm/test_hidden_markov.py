"""The hidden Markov model against sums over all state paths, and its gain over word frequencies."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatwatch.llm import hidden_markov as hm


@pytest.fixture
def chain():
    rng = np.random.default_rng(2)
    share = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    return hm.Chain(share(3), share(3, 3), share(3, hm.CLASSES).T * 1.0)


def path_chances(chain, sequence):
    for states in itertools.product(range(3), repeat=len(sequence)):
        p = chain.first[states[0]] * chain.emit[sequence[0], states[0]]
        for a, b, c in zip(states, states[1:], sequence[1:]):
            p *= chain.move[a, b] * chain.emit[c, b]
        yield states, p


def test_forward_and_expected_counts_match_all_paths(chain):
    rng = random.Random(1)
    texts = [[rng.randint(0, 4) for _ in range(n)] for n in (3, 1, 5, 5, 2)]
    lengths, flat = np.array(list(map(len, texts))), np.concatenate(texts)
    place, running = hm.side_by_side(lengths)
    seen = np.empty(len(flat), int)
    seen[place] = flat
    scale = hm.forward(chain, seen, running)[1][place]
    got = np.split(np.log(scale), np.cumsum(lengths)[:-1])
    want = np.zeros((hm.CLASSES + 4, 3))
    for text, logs in zip(texts, got):
        paths = list(path_chances(chain, text))
        total = sum(p for _, p in paths)
        assert logs.sum() == pytest.approx(math.log(total))
        for states, p in paths:
            want[-1, states[0]] += p / total
            for s, c in zip(states, text):
                want[c, s] += p / total
            for a, b in zip(states, states[1:]):
                want[hm.CLASSES + a, b] += p / total
    assert np.allclose(hm.expected_counts(chain, flat, lengths), want)


LOWER = {i: i + 32 for i in range(65, 91)}


def languages(rng, n):
    """Texts of two made-up languages with few words in common."""
    words = [[f"{p}{i}" for i in range(40)] + ["shared"] for p in "xy"]
    return [(i, " ".join(rng.choices(words[i % 2], k=rng.randint(5, 60)))) for i in range(n)]


@pytest.mark.parametrize("dictionary, frequent", [(200_000, 30_000), (20, 5)])
def test_scores_and_base(spark, make_docs, monkeypatch, dictionary, frequent):
    """Also when most words are joined and share classes."""
    for name, value in (("DICTIONARY", dictionary), ("FREQUENT", frequent), ("CLASSES", 1 + frequent + hm.ENDINGS), ("PRIOR_TOKENS", 10.0)):
        monkeypatch.setattr(hm, name, value)
    rows = languages(random.Random(4), 400) + [(1000, None), (1001, ""), (1002, "NEW words É"), (1003, "x1 " * 20_000), (1002, "NEW words É")]
    docs = make_docs(rows, extra={"n": 1, "row": 2, "word": "x"})
    held_out = F.col("doc_id") % 5 == 0
    got = hm.score_texts(docs, learns=~held_out, states=3).collect()
    tokens = lambda t: [w.translate(LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    counts = Counter(w for i, t in rows if i % 5 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        t = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["train_tokens"], r["learns"]) == (len(t), n, r["doc_id"] % 5 != 0)
        assert r["n_known"] == sum(w in counts for w in t)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
        assert r["score"] < 0
    test = [r for r in got if not r["learns"] and r["doc_id"] < 1000]
    gain = sum(r["score"] - r["base_score"] for r in test) / sum(r["n_tokens"] for r in test)
    assert gain > (0.2 if frequent > 5 else 0.0)


@pytest.mark.parametrize("dictionary", [1000, 4])
def test_words_of_one_class_keep_their_own_states(spark, make_docs, monkeypatch, dictionary):
    """Two made-up languages whose rarer words have the same endings and counts; also when these words are joined."""
    for name, value in (("DICTIONARY", dictionary), ("FREQUENT", 4), ("CLASSES", 5 + hm.ENDINGS), ("PRIOR_TOKENS", 10.0)):
        monkeypatch.setattr(hm, name, value)
    order = random.Random(3)
    text = lambda p, i: " ".join(order.sample([w for j in range(20) for w in (f"{p}{j % 2}", f"{p}w{100 + (i + j) % 40}")], 40))
    rows = [(2 * i + k, text(p, i)) for i in range(80) for k, p in enumerate("xy")]
    rows += [(1000, "x0 x1 xw101 x0 x1"), (1001, "x0 x1 yw101 x0 x1")]
    got = {r["doc_id"]: r for r in hm.score_texts(make_docs(rows), learns=F.col("doc_id") < 1000, states=2, iterations=15).collect()}
    assert got[1000]["base_score"] == pytest.approx(got[1001]["base_score"])
    assert got[1000]["score"] > got[1001]["score"] + 0.5


def test_word_probabilities_add_up_to_one(spark):
    """Over the words of the dictionary, one unknown word for each class, and the end of the text."""
    counts = spark.createDataFrame([(f"w{i}", 1 + i % 7) for i in range(300)], "word string, n bigint")
    words = hm.load_words(counts, 10)
    emit = hm.train_chain(spark.createDataFrame([], "classes binary, learns boolean"), words, states=2, iterations=0).emit
    per_word = emit[words.classes, 0] * np.where(words.classes > hm.FREQUENT, words.counts + 1, 1) / 10 ** words.class_logs[words.classes]
    shared = slice(1 + hm.FREQUENT, None)
    unknown = (emit[shared, 0] / 10 ** words.class_logs[shared]).sum()
    unused = emit[1 + len(words.words) : 1 + hm.FREQUENT, 0].sum()
    assert emit[0, 0] + per_word.sum() + unknown + unused == pytest.approx(1)


def test_endings_agree_between_python_and_sql(spark):
    words = ["a", "ab", "abc", "école", "漢字かな", "x🙂"]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", F.crc32(F.right("w", F.lit(3))).alias("c")).collect()
    assert all(hm.ending_class(r["w"]) == 1 + hm.FREQUENT + r["c"] % hm.ENDINGS for r in rows)
    assert zlib.crc32(b"abc") == rows[2]["c"]


def test_nothing_to_learn_from(make_docs):
    docs = make_docs([(1, "a b"), (2, None)])
    rows = {r["doc_id"]: r for r in hm.score_texts(docs, learns=F.lit(False)).collect()}
    assert rows[1]["base_score"] == 0 and rows[1]["n_known"] == rows[1]["train_tokens"] == 0 and rows[2]["n_tokens"] == 1
    assert hm.score_texts(docs.limit(0), learns=F.lit(True)).count() == 0
