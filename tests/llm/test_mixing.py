"""Mixtures: the exponent against a direct search, budgets, and whole coverage."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatwatch.llm.mixing import fit_exponent, mix_sources, plan_blocks, training_order


@pytest.fixture(scope="module")
def corpus(make_docs):
    rows = [(i, "a b c d e f g h i j", "big") for i in range(3000)]
    rows += [(5000 + i, "a b c d e", "mid") for i in range(1200)] + [(9000 + i, "a b", "small") for i in range(900)]
    return make_docs(rows, extra={"copies": 3, "block": "b", "weight": 1})


def test_repetition_limit_is_met_and_no_document_is_lost(corpus):
    mixed = mix_sources(corpus, max_repetition=2.0)
    assert mixed.columns == [*corpus.columns, "mix"]
    rows = mixed.select("doc_id", "source", "mix.epoch").collect()
    uses = Counter(r["doc_id"] for r in rows)
    assert len(uses) == 5100 and max(uses.values()) == 2
    by_source = Counter(r["source"] for r in rows)
    assert by_source["big"] == 3000
    exponent = 1 - math.log(2) / math.log(30000 / 1800)  # the smallest source is used twice
    assert by_source["small"] == pytest.approx(1800, abs=15)
    assert by_source["mid"] == pytest.approx(1200 * (30000 / 6000) ** (1 - exponent), abs=15)


def test_entropy_target(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    a = fit_exponent(shares, target_entropy=1.0)
    w = [p**a for p in (0.7, 0.2, 0.1)]
    w = [x / sum(w) for x in w]
    assert -sum(x * math.log(x) for x in w) == pytest.approx(1.0, abs=1e-5)
    assert fit_exponent(shares, target_entropy=5.0) == 0.0
    assert fit_exponent(shares, target_entropy=0.1) == 1.0
    with pytest.raises(ValueError):
        fit_exponent(shares)


def test_token_budget(corpus):
    plan = plan_blocks(corpus, max_repetition=2.0, budget_tokens=10_000)
    tokens = mix_sources(corpus, max_repetition=2.0, budget_tokens=10_000).selectExpr(
        "sum(size(split(text, ' '))) n").first()["n"]
    assert tokens == pytest.approx(10_000, rel=0.02)
    assert plan.selectExpr("max(copies) c").first()["c"] == 1


def test_odd_sources(make_docs):
    df = make_docs([(1, None, None), (2, "", None), (3, "a b", None), (3, "a b", None), (4, None, "empty"), (None, "a b c", "x")])
    uses = Counter(r["doc_id"] for r in mix_sources(df).collect())
    assert set(uses) == {1, 2, 3, 4, None} and uses[4] == 1 and uses[3] >= 2
    assert mix_sources(df.limit(0)).count() == 0
    assert mix_sources(make_docs([(1, None), (2, "")])).count() == 2


def test_training_order_comes_back_from_the_rows_alone(corpus):
    """Uses of a document lie apart: every document's first use comes before any second one."""
    mixed = mix_sources(corpus, max_repetition=1.5)
    planned = [r["doc_id"] for r in mixed.orderBy("mix.epoch", "mix.place", "doc_id").collect()]
    keys = training_order(F.col("doc_id"), F.col("source"), F.crc32("text"))
    again = mixed.drop("mix").select("doc_id", *[k.alias(f"k{i}") for i, k in enumerate(keys)])
    assert [r["doc_id"] for r in again.orderBy("k0", "k1", "k2").collect()] == planned
    assert len(set(planned)) < len(planned) and len(set(planned[: len(set(planned))])) == len(set(planned))
