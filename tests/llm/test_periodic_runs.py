"""Periodic runs against a search over all stretches of each text."""

from __future__ import annotations

import random

import pytest

from heatwatch.llm import periodic_runs
from heatwatch.llm.periodic_runs import collapse_runs, shortest_match


def all_runs(words: list[str], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Every stretch of its smallest period that can't be extended, by trying all."""
    n, found = len(words), []
    for a in range(n):
        for b in range(a + 1, n + 1):
            period = next(p for p in range(1, b - a + 1) if words[a : b - p] == words[a + p : b])
            if b - a < max(min_length, min_repeats * period):
                continue
            left = a > 0 and words[a - 1] == words[a - 1 + period]
            right = b < n and words[b] == words[b - period]
            if not (left or right):
                found.append((a, b - a, period))
    return sorted(found)


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("limits, long_period", [((6, 4), 16), ((1, 4), 3), ((12, 4), 2), ((6, 5), 4)])
def test_all_stretches(make_docs, monkeypatch, limits, long_period):
    monkeypatch.setattr(periodic_runs, "LONG_PERIOD", long_period)
    rng = random.Random(limits[0])
    texts = [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(250)]
    for _ in range(250):  # periodic stretches side by side, also nested ones
        text = []
        for _ in range(rng.randint(1, 4)):
            text += rng.choices("abc", k=rng.randint(1, 5)) * rng.choice([1, 1, 2, 4, 5, 6])
        texts.append((text * rng.choice([1, 4, 5]))[:90])
    docs = make_docs([(i, " ".join(t)) for i, t in enumerate(texts)])
    for r in collapse_runs(docs, *limits).collect():
        words = texts[r["doc_id"]]
        want = all_runs(words, *limits)
        assert [tuple(x) for x in r["runs"]] == want, words
        assert r["collapsed"] == collapsed(words, want) and r["n_words"] == len(words)


def test_odd_rows(make_docs):
    rows = [(1, None), (2, " \n\t "), (3, "x " * 60_000), (4, "a  b\nc"), (4, "a  b\nc"), (None, "é é é é é é ß")]
    docs = make_docs(rows, extra={"runs": "kept out", "n_words": 1})
    got = collapse_runs(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["collapsed"], len(r["runs"])) for r in got) == [
        (0, 7, "é ß", 1), (1, 0, "", 0), (2, 0, "", 0), (3, 60_000, "x", 1), (4, 3, "a b c", 0), (4, 3, "a b c", 0),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_shortest_match():
    assert [shortest_match(*x) for x in ((6, 4), (1, 4), (12, 4))] == [5, 3, 9]
