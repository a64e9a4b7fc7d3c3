"""Line rules against a plain Python version of every count."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from heatwatch.llm import jobs
from heatwatch.llm.line_rules import apply_line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    n, r = len(words), len(repeated)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), r,
        n < 20 or 100 * r > 30 * n,
    )


def sentence(start: int, n: int) -> str:
    return " ".join(f"word{start + i}" for i in range(n)) + "."


def measured(df, text="text"):
    rows = apply_line_rules(df, text).select("doc_id", "quality.*").collect()
    return {r["doc_id"]: r for r in rows}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_counts_match_plain_python_on_whole_tables(spark, scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = jobs.line_quality(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert got == counts(texts[r["doc_id"]]), r["doc_id"]
        assert not (r["kept"] and r["base_failed"])


def test_odd_texts_have_defined_counts(make_docs):
    texts = [
        None, "", " \t\n ", "one", "a " * 100, sentence(0, 9) + " " + sentence(0, 9), "x\ny\nx\n\n\nx", "é ß 漢字  nbsp",
        "\n".join([sentence(0, 30)] * 3), "one two three four five six seven eight " * 2, "$$$ ### a|b", sentence(0, 20000),
    ]
    got = measured(make_docs(list(enumerate(texts))))
    for i, t in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == counts(t), t


def test_failed_lines_are_removed_and_heavy_losses_reject(make_docs):
    good = sentence(0, 40)
    menu = "Home | About us | Products | Contact | Imprint"
    rows = [
        (1, f"{menu}\n{good}\nAll rights reserved."),
        (2, "\n".join([menu] * 1 + [f"Item {i} | Price | Stock | Order" for i in range(40)]) + "\nShort end."),
        (3, good + "\n\n" + sentence(100, 40)),
    ]
    got = measured(make_docs(rows))
    assert got[1]["clean_text"] == good and got[1]["n_lines_removed"] == 2 and got[1]["kept"]
    assert not got[2]["kept"] and not got[2]["base_failed"]
    assert got[3]["clean_text"] == rows[2][1] and got[3]["kept"]


def test_other_columns_stay_and_empty_tables_work(make_docs):
    df = make_docs([(1, sentence(0, 30)), (1, sentence(0, 30))], extra={"words": 7, "quality": "old", "line": "x"})
    rows = apply_line_rules(df).collect()
    assert len(rows) == 2 and rows[0]["words"] == 7 and rows[0]["line"] == "x" and rows[0]["quality"]["kept"]
    assert apply_line_rules(df.limit(0)).count() == 0
