"""Token ids in compact files: frequent ids take one byte, and sizes are kept apart from values.

Ids are replaced by their frequency rank in the corpus. A rank takes one to four
bytes (little-endian); its size, in two bits, goes to a separate stream of
control bytes, four ranks to a byte. With sizes known beforehand, numpy decodes
all values at once by table lookup.

A folder of token files holds ``tokens/`` (one row per document: ``part, place,
doc_id, n_tokens, control, data``; part and place give the order) and ``ranks/``
(``rank, token_id``), both as Parquet, so any executor can write and read them on
any file system that Spark knows.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from heatwatch.llm.common import bound_python_batches, distinct_words, joined_batches, stored, text_slices

#: The sizes, in bytes, of the four values that a control byte describes.
SIZES = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], np.uint8)
#: Words whose ids a task remembers.
REMEMBERED = 300_000
#: New words that the tokenizer encodes in one call. It takes longer a word in long texts.
ENCODED_TOGETHER = 200
#: A word up to its last letter, and ASCII marks behind it, without those of special tokens such as <|endoftext|>.
#: The capital İ is left out, because a part of its lower-case form joins the marks.
WORD_AND_MARKS = r"(?s)^(?P<word>.*[^İ\PL])(?P<marks>[!-/:;=?@\[-`{}~]+)$"
LATIN_WORD = "^[A-Za-zªµºÀ-ÖØ-öø-ÿ]+$"


def ragged_places(lengths: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Places of the elements of rows of these lengths, if row i gets ``room[i]`` places."""
    shift = (np.cumsum(room) - room) - (np.cumsum(lengths) - lengths)
    return np.arange(lengths.sum()) + np.repeat(shift, lengths)


def chosen_rows(values: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of the chosen ``rows``, one after the other, if rows have these ``lengths``."""
    size = lengths[rows]
    take = np.arange(size.sum(), dtype=np.int32)
    take += np.repeat(((np.cumsum(lengths) - lengths)[rows] - (np.cumsum(size) - size)).astype(np.int32), size)
    return values[take]


def pack(values: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of each row of unsigned 32-bit ``values``; rows have these ``lengths``."""
    more = ((values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)).astype(np.uint8)
    quads = -(-lengths // 4)
    spread = np.zeros(4 * quads.sum(), np.uint8)
    spread[ragged_places(lengths, 4 * quads)] = more
    control = (spread.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    ends = np.concatenate(([0], np.cumsum(more + np.int64(1))))[np.concatenate(([0], np.cumsum(lengths)))]
    return _binary(control, np.concatenate(([0], np.cumsum(quads)))), _binary(data, ends)


def _binary(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(content))]
    )


def _content(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


def unpack(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """The values of all rows, in order."""
    sizes = SIZES[_content(control)].ravel()[ragged_places(lengths, 4 * -(-lengths // 4))]
    stream = np.concatenate((_content(data), np.zeros(3, np.uint8)))
    at = np.cumsum(sizes, dtype=np.int64) - sizes
    values = stream[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        values[longer] |= stream[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


class WordIds:
    """The ids of words, as unsigned 32-bit numbers. Words are encoded on first use, many in one call of the tokenizer.

    The tokenizer drops white space and never merges across it, so words can be
    encoded apart from their texts. It always cuts between a letter and the marks
    behind it. Latin-1 letters, once lower-cased, pass its other steps as one piece,
    so such words go straight to its merge rules.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.merges = tokenizer, Tokenizer(tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = {i: chr(i) for i in range(256)}
        for c in map(chr, range(128, 256)):
            letters.update(zip(c.encode(), to_bytes.pre_tokenize_str(c)[0][0]))
        self.letters = "".join(letters.values())
        self.words, self.sizes, self.ids = pa.array([""]), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and the number of ids of each."""
        cut = pc.extract_regex(words, WORD_AND_MARKS)
        bare, marks = pc.coalesce(pc.struct_field(cut, "word"), words), pc.fill_null(pc.struct_field(cut, "marks"), "")
        parts = pa.concat_arrays([bare, marks]).dictionary_encode()
        at = pc.index_in(parts.dictionary, value_set=self.words)
        unknown = at.is_null()
        number = at.fill_null(0).to_numpy().copy()
        number[unknown.to_numpy(zero_copy_only=False)] = self._add(parts.dictionary.filter(unknown))
        number = number[parts.indices.to_numpy()].reshape(2, -1).T.ravel()  # each word, then its marks
        ids, sizes = chosen_rows(self.ids, self.sizes, number), self.sizes[number].reshape(-1, 2).sum(axis=1)
        if len(self.words) > REMEMBERED:
            self.words, self.sizes = self.words[:REMEMBERED], self.sizes[:REMEMBERED]
            self.ids = self.ids[: self.sizes.sum()]
        return ids, sizes

    def _add(self, words: pa.Array) -> np.ndarray:
        """Encodes new words, and gives their places among the known ones."""
        plain = pc.match_substring_regex(words, LATIN_WORD)
        merged, others = words.filter(plain), words.filter(pc.invert(plain))
        starts = pa.array([*range(0, len(merged), ENCODED_TOGETHER), len(merged)], pa.int32())
        ids, sizes = [self.ids], [self.sizes]
        for text, n in zip(pc.binary_join(pa.ListArray.from_arrays(starts, merged), " ").to_pylist(), np.diff(starts)):
            letters, _ = codecs.charmap_decode(text.lower().encode(), "strict", self.letters)
            encoded = self.merges.encode(letters, add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
            sizes.append(np.bincount(encoded.word_ids, minlength=n))
        for word in others.to_pylist():
            ids.append(np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32))
            sizes.append([len(ids[-1])])
        places = np.empty(len(words), np.int64)
        places[np.argsort(pc.invert(plain).to_numpy(zero_copy_only=False), kind="stable")] = len(self.words) + np.arange(len(words))
        self.words = pa.concat_arrays([self.words, merged, others])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        return places


def text_encoder(tokenizer_json: str, end_id: int | None) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to all their ids and the number of ids of each text.

    For byte-level BPE tokenizers that lower-case texts and drop white space.
    Each distinct word is encoded once.
    """
    word_ids = WordIds(Tokenizer.from_str(tokenizer_json))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are matched by case
            texts = pc.ascii_lower(texts)
        places, words, per_text = distinct_words(texts)
        ids, lengths = word_ids.look_up(words)
        flat = chosen_rows(ids, lengths, places)
        ends = np.concatenate(([0], np.cumsum(lengths[places])))[np.concatenate(([0], np.cumsum(per_text)))]
        counts = np.diff(ends)
        if end_id is None:
            return flat, counts
        return np.insert(flat, ends[1:], end_id), counts + 1

    return encode


def tokenized(
    docs: DataFrame, tokenizer_json: str, end_id: int | None, doc_id: str = "doc_id", text: str = "text", group: str | None = None
) -> DataFrame:
    """``doc_id, group, ids`` of each row; ``ids`` are little-endian unsigned 16-bit numbers, or 32-bit for large vocabularies.

    ``group`` is the column of that name, or null.
    """
    bound_python_batches(docs.sparkSession)
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    kind = "<u2" if size <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        to_ids = text_encoder(tokenizer_json, end_id)
        for batch in text_slices(joined_batches(batches, 2), 2, 32 << 20):
            ids, counts = to_ids(batch.column(2))
            width = np.dtype(kind).itemsize
            content = _binary(ids.astype(kind).view(np.uint8), width * np.concatenate(([0], np.cumsum(counts))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], content], ["doc_id", "group", "ids"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    named = F.col(group).cast("string") if group else F.lit(None).cast("string")
    return docs.select(F.col(doc_id).alias("doc_id"), named.alias("group"), F.col(text).alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, group string, ids binary"
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int | None = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    group: str | None = None,
    order: list[Column] | None = None,
) -> None:
    """Tokenizes every text and writes token files below ``path``, which must not exist yet.

    Documents are written by ascending id, null ids first, or in the ``order`` of
    expressions over ``doc_id``, ``group`` (a column of ``docs``, as text) and
    ``ids``. Null and empty texts get the end id alone. Repeated ids and rows are
    all written.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    kind = "<u2" if size <= 1 << 16 else "<u4"
    tokens = stored(tokenized(docs, tokenizer_json, end_id, doc_id, text, group), "token-ids", compression="zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_content(batch.column(0)).view(kind), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token_id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "token_id bigint, n bigint").groupBy("token_id").agg(F.sum("n").alias("n"))
    by_rank = [r["token_id"] for r in counts.orderBy(F.desc("n"), "token_id").collect()]  # at most the vocabulary
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(by_rank)), "rank int, token_id bigint").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(size, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in text_slices(batches, 1):
            lengths = pc.binary_length(batch.column(1)).to_numpy().astype(np.int64) // np.dtype(kind).itemsize
            control, data = pack(rank[_content(batch.column(1)).view(kind)], lengths)
            places = pa.array(np.arange(place, place + batch.num_rows))
            place += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [places, batch.column(0), pa.array(lengths), control, data], ["place", "doc_id", "n_tokens", "control", "data"]
            )

    id_type = docs.schema[doc_id].dataType.simpleString()
    # Spark runs the input of a range partitioning twice, to find the ranges and to split rows by them, so ids are
    # packed afterwards. The second key splits an id that very many rows repeat.
    order = order or [F.col("doc_id")]
    keys = [f"key{i}" for i in range(len(order))]
    keyed = tokens.select("doc_id", "ids", *[c.alias(k) for c, k in zip(order, keys)])
    in_order = keyed.repartitionByRange(*keys, F.crc32("ids")).sortWithinPartitions(*keys).select("doc_id", "ids")
    packed = in_order.mapInArrow(compress, f"place bigint, doc_id {id_type}, n_tokens bigint, control binary, data binary")
    packed.select(F.spark_partition_id().alias("part"), "*").write.option("compression", "zstd").parquet(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``part, place, doc_id, n_tokens, ids`` of each document; ``ids`` are little-endian unsigned 32-bit numbers."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    by_rank = np.array([r["token_id"] for r in ranks], "<u4")
    packed = spark.read.parquet(f"{path}/tokens")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 5):
            lengths = batch.column(3).to_numpy()
            ids = by_rank[unpack(batch.column(4), batch.column(5), lengths)]
            content = _binary(ids.view(np.uint8), 4 * np.concatenate(([0], np.cumsum(lengths))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], content], ["part", "place", "doc_id", "n_tokens", "ids"])

    id_type = packed.schema["doc_id"].dataType.simpleString()
    return packed.select("part", "place", "doc_id", "n_tokens", "control", "data").mapInArrow(
        expand, f"part int, place bigint, doc_id {id_type}, n_tokens bigint, ids binary"
    )


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the files: where its ids lie in the corpus, and their checksum."""
    digests = stored(
        read_token_files(spark, path).select("part", "place", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-index"
    )
    parts = digests.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = parts.select(F.col("part").alias("of_part"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = digests.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return placed.join(starts, placed["part"] == starts["of_part"]).select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
