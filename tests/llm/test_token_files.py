"""Token files: exact round trips, and the same ids as the tokenizer gives for whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatwatch.llm import jobs, token_files
from heatwatch.llm.common import joined_batches
from heatwatch.llm.token_files import WordIds, pack, read_token_files, token_file_index, unpack, write_token_files
from heatwatch.session import new_run_dir


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_packed_values_of_every_size_come_back():
    rng = np.random.default_rng(4)
    lengths = np.array([0, 1, 4, 5, 0, 1000, 3])
    values = (rng.integers(0, 2**32, lengths.sum(), np.uint64) >> rng.integers(0, 32, lengths.sum(), np.uint64)).astype(np.uint32)
    control, data = pack(values, lengths)
    assert [len(x.as_py()) for x in control] == [0, 1, 1, 2, 0, 250, 1]
    assert (unpack(control, data, lengths) == values).all()
    empty = np.zeros(0, np.uint32)
    assert len(unpack(*pack(empty, np.zeros(0, np.int64)), np.zeros(0, np.int64))) == 0


def expected(rows, tokenizer_file):
    """(doc_id, start, n_tokens, crc) in ascending id order, from whole texts."""
    tokenizer, out, start = Tokenizer.from_file(tokenizer_file), [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_odd_texts_have_the_ids_of_whole_texts(spark, make_docs, tokenizer_file):
    texts = [
        None, "", " \n\t ", "Hello, World. It's don't we'LL", "a.b.c, x., .,", "<|endoftext|> and <|ENDOFTEXT|> a<|startoftext|>b",
        "Été ÉTÉ été éte Å क़ İI ıi ß ẞ ΑΣ", "nb sp   em\x1cfs \x85 nel", "12345 ½ ² x²", "漢字 かな 한글 🙂🙂", "$$$ de,&&& ci%%%",
        "a\x00b", "word " * 30000, "A,", ".", "é.", "x'S.", "İ. İ- i",
    ]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    docs = make_docs(rows, extra={"ids": 1, "part": 2, "n_tokens": "x"})
    path = new_run_dir(spark, "test-token-files")
    write_token_files(docs, path, tokenizer_file)
    got = [tuple(r) for r in token_file_index(spark, path).orderBy("doc_id").collect()]
    assert got == expected(rows, tokenizer_file)
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in read_token_files(spark, path).collect()}
    assert ids[100] == [2] and ids[97] == [*Tokenizer.from_file(tokenizer_file).encode(texts[3], add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("remembered", [300_000, 3])
def test_new_words_are_encoded_together_with_the_ids_of_single_words(monkeypatch, tokenizer_file, remembered):
    monkeypatch.setattr(token_files, "REMEMBERED", remembered)
    rng, tokenizer = random.Random(5), Tokenizer.from_file(tokenizer_file)
    # the words are made up for the test
    parts = ["a", "B", "é", "É", "İ", "ς", "漢", "'", "'s", ".", "*", "<|", "|>", "<|endoftext|>", "1", "ª", "ß", "\u0301", "-"]
    odd = ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(2000)]
    plain = ["".join(rng.choices("abcdeéü", k=7)) + rng.choice(["", ".", "***"]) for _ in range(2000)]

    class Counted:
        """The merge rules, with the number of calls."""

        calls = 0

        def encode(self, text, **options):
            self.calls += 1
            return merges.encode(text, **options)

    word_ids = WordIds(tokenizer)
    merges, word_ids.merges = word_ids.merges, Counted()
    for words in (plain, ["", *odd], [], odd[::-1] + plain[::2]):
        ids, sizes = word_ids.look_up(pa.array(words, pa.string()))
        expected = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        assert sizes.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]
    assert word_ids.merges.calls < 100


def test_small_batches_are_joined():
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(["x" * 100, None])], ["doc_id", "text"])
    assert [b.num_rows for b in joined_batches(iter([batch] * 5), 1, 400)] == [4, 4, 2]
    assert list(joined_batches(iter([]), 1)) == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_whole_tables(spark, tokenizer_file, scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert [tuple(r) for r in jobs.token_index(spark, data_dir).orderBy("doc_id").collect()] == expected(rows, tokenizer_file)


def test_repeated_ids_and_empty_tables(make_docs, tokenizer_file):
    docs = make_docs([(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (2, "e")])
    rows = jobs.encode_documents(docs, tokenizer_file).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 1, 1, 2]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]
    assert jobs.encode_documents(docs.limit(0), tokenizer_file).count() == 0


def test_files_in_another_order(spark, make_docs, tokenizer_file):
    rows = [(i, "word " * i, "ab"[i % 2]) for i in range(40)]
    index = jobs.encode_documents(make_docs(rows), tokenizer_file, group="source", order=[F.col("group"), -F.col("doc_id")])
    assert [r["doc_id"] for r in index.orderBy("start").collect()] == [*range(38, -1, -2), *range(39, 0, -2)]
