"""Token counts against a search over all splits of each word."""

from __future__ import annotations

import itertools
import math
import os
import random

import pyarrow as pa
import pytest

from heatwatch.llm import token_counts
from heatwatch.llm.token_counts import ForwardTrie, Vocabulary, WordSplitter, count_tokens, load_vocabulary

PIECES = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.2, "aba": -4.0, "bb": -3.0, "c": -6.0, "▁abc": -5.0}
VOCABULARY = Vocabulary(PIECES, -8.0)


def best_split(word: str) -> tuple[float, set[int]]:
    """The best total and the sizes of all splits that reach it."""
    found: dict[float, set[int]] = {}
    for cuts in itertools.product((0, 1), repeat=len(word) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        if all(p in PIECES or len(p) == 1 for p in parts):
            size = [1 if p in PIECES else len(p.encode()) for p in parts]
            total = sum(PIECES.get(p, -8.0 * n) for p, n in zip(parts, size))
            found.setdefault(round(total, 6), set()).add(sum(size))
    return max(found), found[max(found)]


def test_trie_finds_the_best_split_also_when_it_starts_anew(monkeypatch):
    rng = random.Random(1)
    words = ["▁" + "".join(rng.choices("abcé漢", [5, 5, 2, 1, 1], k=rng.randint(0, 8))) for _ in range(300)]
    for limit in (400_000, 5):
        monkeypatch.setattr(token_counts, "MAX_NODES", limit)
        trie = ForwardTrie(VOCABULARY)
        for w in words:
            count, score = trie.insert(w)
            total, sizes = best_split(w)
            assert score == pytest.approx(total) and count in sizes, w


def test_words_split_together_are_split_like_single_words(monkeypatch):
    rng = random.Random(2)
    words = ["", *("".join(rng.choices("abcé漢🙂▁", [5, 5, 2, 1, 1, 1, 1], k=rng.choice([1, 3, 8, 58, 59, 60, 200]))) for _ in range(500))]
    trie, one_by_one = ForwardTrie(VOCABULARY), []
    expected = [trie.insert("▁" + w) for w in words]
    insert = ForwardTrie.insert
    monkeypatch.setattr(ForwardTrie, "insert", lambda self, word: one_by_one.append(word) or insert(self, word))
    counts, scores = WordSplitter(VOCABULARY).split(pa.array(words))
    assert list(zip(counts.tolist(), scores.tolist())) == expected
    assert one_by_one == ["▁" + w for w in words if len(w) >= 60]
    assert [len(x) for x in WordSplitter(VOCABULARY).split(pa.array([], pa.string()))] == [0, 0]


def test_equal_splits_take_the_earliest_last_piece():
    vocabulary = Vocabulary({"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁a": -2.0, "é": -4.0}, -2.0)
    words, trie = ["ab", "a", "é", "abé"], ForwardTrie(vocabulary)
    counts, scores = WordSplitter(vocabulary).split(pa.array(words))
    assert list(zip(counts.tolist(), scores.tolist())) == [trie.insert("▁" + w) for w in words]


def test_documents(make_docs):
    docs = make_docs([(1, "ab abc"), (2, None), (3, " \n "), (4, "ab " * 50_000), (1, "ab abc"), (None, "a")], extra={"n_tokens": "x"})
    got = count_tokens(docs, VOCABULARY).collect()
    trie = ForwardTrie(VOCABULARY)
    (a, s), (b, t) = trie.insert("▁ab"), trie.insert("▁abc")
    rows = {r["doc_id"]: tuple(r)[1:] for r in got}
    assert len(got) == 6
    assert rows[1][:2] == (2, a + b) and rows[1][2] == pytest.approx(s + t)
    assert rows[2] == rows[3] == (0, 0, 0.0)
    assert rows[4][:2] == (50_000, 50_000 * a)
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0
    assert count_tokens(make_docs([(1, None)]), VOCABULARY).first()["log_prob"] == 0.0


def test_vocabulary_is_a_distribution():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    v = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sum(map(math.exp, v.scores.values())) + 256 * math.exp(v.byte_score) == pytest.approx(1, abs=0.01)
    assert "▁the" in v.scores and "<s>" not in v.scores
