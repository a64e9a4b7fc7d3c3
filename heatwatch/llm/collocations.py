"""Word sequences that occur far more often together than apart.

Phrases are counted length by length. A phrase can only be frequent if its
beginning and its end are, so the frequent phrases of one length go to all tasks
as a double-array trie, whose states all text positions follow word by word at
once. Where two overlapping phrases are accepted, a longer candidate begins. Each
task numbers its candidates and counts them; the sums over all tasks give the
frequent phrases of the next length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.llm.common import bound_python_batches, stored, text_slices

#: Phrases in one trie, so its size in memory is bounded (about 100 MB). More phrases take more tries, one after the other.
MAX_PHRASES = 1_000_000
#: Bytes of a word's number in a trie, and the children from which on a node gets 256 slots of its own.
WIDTH, CROWDED = 3, 8
ROOT, DEAD = 0, 1
FREE = -1

#: Bytes that end a piece (.,;:!? and line ends), and blanks between words.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"


class PhraseTrie:
    """A double-array trie of phrases with the same number of words.

    From a state, byte ``b`` leads to slot ``base[state] + b`` if that slot's
    ``check`` is the state. A word is `WIDTH` bytes: its place in ``alphabet``.
    The ``base`` of a last state is the phrase's number.
    """

    def __init__(self, phrases: np.ndarray) -> None:
        self.alphabet, symbols = np.unique(phrases, return_inverse=True)
        symbols = symbols.reshape(phrases.shape)
        steps = (symbols[:, :, None] >> np.arange(8 * (WIDTH - 1), -1, -8) & 255).reshape(len(phrases), -1)
        order = np.lexsort(steps.T[::-1])
        steps = steps[order]
        self.random = np.random.default_rng(0)
        self.base, self.check = np.zeros(512, np.int32), np.full(512, FREE, np.int32)
        self.check[[ROOT, DEAD]] = -2
        state = np.full(len(phrases), ROOT, np.int32)
        opens = np.zeros(len(phrases), bool)
        opens[:1] = True
        for column in steps.T:
            opens[1:] |= column[1:] != column[:-1]
            first = np.flatnonzero(opens)
            parents, byte = state[first], column[first]
            starts = np.flatnonzero(np.diff(parents, prepend=-1))
            base = self._place(starts, byte)
            self.base[parents[starts]] = base
            slots = np.repeat(base, np.diff(starts, append=len(first))) + byte
            self.check[slots] = parents
            state = slots[np.cumsum(opens) - 1].astype(np.int32)
        self.base[state] = order

    def _extend(self, slots: int) -> int:
        """Adds free slots and returns the first."""
        end = len(self.base)
        self.base = np.concatenate([self.base, np.zeros(slots, np.int32)])
        self.check = np.concatenate([self.check, np.full(slots, FREE, np.int32)])
        return end

    def _place(self, starts: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """A base for each node whose children's bytes begin at ``starts``, so that all their slots are free."""
        sizes = np.diff(starts, append=len(byte))
        base = np.zeros(len(starts), np.int64)
        crowded = np.flatnonzero(sizes > CROWDED)
        base[crowded] = self._extend(256 * len(crowded)) + 256 * np.arange(len(crowded))
        node = np.repeat(np.arange(len(starts)), sizes)
        self.check[(base[node] + byte)[sizes[node] > CROWDED]] = -2
        left = np.flatnonzero(sizes <= CROWDED)
        first = self._extend(4 * int(sizes[left].sum()) + 512)
        claims = np.full(len(self.base) - first, FREE, np.int64)
        while len(left):  # all nodes try a place at random; those whose slots nobody else has or wants stay
            base[left] = self.random.integers(first, len(self.base) - 256, len(left))
            children = np.isin(node, left)
            slots, owner = (base[node] + byte)[children], node[children]
            free = self.check[slots] == FREE
            claims[slots - first] = owner
            good = np.logical_and.reduceat(free & (claims[slots - first] == owner), np.flatnonzero(np.diff(owner, prepend=-1)))
            self.check[slots[np.repeat(good, sizes[left])]] = -2
            left = left[~good]
        return base

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """The place of each word in the alphabet, -1 for others."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at, -1)

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states after one more word each, or DEAD."""
        states = np.where(symbols < 0, DEAD, states)
        for shift in range(8 * (WIDTH - 1), -1, -8):
            after = self.base[states] + (symbols >> shift & 255)
            states = np.where(self.check[after] == states, after, DEAD)
        return states


class Words:
    """The words of some texts in order: ``word`` (a place in ``codes`` and ``names``), ``row`` and ``piece`` of each."""

    def __init__(self, texts: pa.Array, seed: int) -> None:
        kinds = np.zeros(256, np.uint8)
        kinds[list(BLANKS)], kinds[list(BREAKS)] = 1, 2
        # a line end behind each text separates it from the next
        joined = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), "\n", "").cast(pa.large_string())
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        kind = kinds[data]
        inside = np.concatenate([[False], kind == 0])
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:]])])
        coded = words.dictionary_encode()
        self.word, self.names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        self.codes = np.array([word_code(w, seed) for w in coded.dictionary.to_pylist()], np.int64)
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
        self.row = np.searchsorted(bounds[1:] - bounds[0], starts, "right")


def word_code(word: str, seed: int) -> int:
    """A 64-bit number of a word."""
    return xxhash.xxh64_intdigest(word.encode(), seed) - (1 << 63)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs."""
    numbers, distinct = pd.factorize(keys)
    return distinct, np.bincount(numbers, minlength=len(distinct))


def count_words(texts: DataFrame, seed: int) -> DataFrame:
    """``lang, lang_code, word, code, f``: every word of each language with its number and count."""

    def count_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            words = Words(batch.column(1), seed)
            langs = batch.column(0).dictionary_encode()
            keys, n = tally(langs.indices.to_numpy()[words.row].astype(np.int64) * len(words.codes) + words.word)
            lang, word = np.divmod(keys, max(1, len(words.codes)))
            lang_codes = np.array([word_code(x, seed) for x in langs.dictionary.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(lang)), pa.array(lang_codes[lang] if len(lang) else lang),
                    words.names.take(pa.array(word)).cast(pa.string()), pa.array(words.codes[word] if len(word) else word), pa.array(n),
                ],
                ["lang", "lang_code", "word", "code", "n"],
            )

    counted = texts.mapInArrow(count_batch, "lang string, lang_code bigint, word string, code bigint, n bigint")
    return counted.groupBy("lang", "lang_code", "word", "code").agg(F.sum("n").alias("f"))


def longer_phrases(texts: DataFrame, phrases: DataFrame, min_count: int, seed: int) -> DataFrame:
    """``codes, code, f``: frequent phrases (``codes``) with a next word that makes them a frequent longer one.

    ``phrases`` holds all frequent phrases of one length, the code of the
    language first. If they fill several tries, each trie takes one more pass
    over the texts.
    """
    spark = texts.sparkSession
    tries = max(1, -(-phrases.count() // MAX_PHRASES))
    found = []
    for part in range(tries):
        listed = phrases.where(F.pmod(F.xxhash64("codes"), F.lit(tries)) == part).select("codes").toArrow().column(0).combine_chunks()
        if not len(listed):
            continue
        table = listed.flatten().to_numpy().reshape(len(listed), -1)
        trie = spark.sparkContext.broadcast(PhraseTrie(table))
        counted = texts.mapInArrow(candidate_counter(trie, table.shape[1] - 1, tries == 1, seed), "phrase int, code bigint, n bigint")
        frequent = counted.groupBy("phrase", "code").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
        numbered = spark.createDataFrame(pa.table({"phrase": pa.array(np.arange(len(listed), dtype=np.int32)), "codes": listed}))
        found.append(stored(frequent.join(numbered, "phrase").select("codes", "code", "f"), "phrases"))
    if not found:
        return phrases.limit(0).select("codes", F.lit(0).cast("bigint").alias("code"), "f")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def candidate_counter(trie, length: int, complete: bool, seed: int):
    """A function that counts, per batch, each phrase of ``length`` words in the trie with each word behind it.

    If the trie is ``complete``, the candidate's last ``length`` words must be a phrase of it too.
    """

    def count_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = trie.value
        for batch in text_slices(batches, 1):
            words = Words(batch.column(1), seed)
            symbols = phrases.symbols(words.codes)[words.word] if len(words.word) else words.word
            langs = batch.column(0).dictionary_encode()
            lang_symbols = phrases.symbols(np.array([word_code(x, seed) for x in langs.dictionary.to_pylist()], np.int64))
            starts = phrases.follow(np.full(len(lang_symbols), ROOT), lang_symbols)
            states = starts[langs.indices.to_numpy()[words.row]]
            n = len(states)
            for k in range(length):
                states = phrases.follow(states[: n - k], symbols[k:])
            accepted = (states != DEAD) & (words.piece[: len(states)] == words.piece[length - 1 :])
            n = max(0, n - length)
            candidate = accepted[:n] & (words.piece[:n] == words.piece[length:])
            if complete:
                candidate &= accepted[1 : n + 1]
            at = np.flatnonzero(candidate)
            size = max(1, len(words.codes))
            keys, counts = tally(phrases.base[states[at]].astype(np.int64) * size + words.word[at + length])
            phrase, word = np.divmod(keys, size)
            codes = words.codes[word] if len(word) else word
            yield pa.RecordBatch.from_arrays([pa.array(phrase, pa.int32()), pa.array(codes, pa.int64()), pa.array(counts, pa.int64())], ["phrase", "code", "n"])

    return count_batch


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int, lang: str, text: str) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases (``lang, codes, phrase, f``), single words included, and all words (``lang, n``) per language."""
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    for seed in count():
        words = stored(count_words(texts, seed), "words")
        # numbers stand for words from here on, so no two words of a language may share one
        if words.groupBy("lang", "code").count().where("count > 1").isEmpty():
            break
    frequent = words.where(F.col("f") >= min_count)
    level = frequent.select("lang", F.array("lang_code", "code").alias("codes"), F.col("word").alias("phrase"), "f")
    names = frequent.select(F.col("lang_code"), "code", "word")
    found = level
    for _ in range(max_words - 1):
        longer = longer_phrases(texts, level, min_count, seed).withColumn("lang_code", F.col("codes")[0])
        before = level.select("lang", "codes", "phrase")
        level = stored(
            longer.join(names, ["lang_code", "code"]).join(before, "codes").select(
                "lang", F.concat("codes", F.array("code")).alias("codes"), F.concat_ws(" ", "phrase", "word").alias("phrase"), "f"
            ),
            "phrases",
        )
        found = found.unionByName(level)
    return found, words.groupBy("lang").agg(F.sum("f").alias("n"))


def mine_collocations(
    docs: DataFrame, max_words: int = 4, min_count: int = 30, covered_percent: int = 80, top: int = 2000, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of 2 to ``max_words`` words of each language.

    Texts are lower-cased (A-Z), cut at punctuation and line ends, and split at
    blanks. A phrase counts if it occurs ``min_count`` times (``a``). Cut in two,
    its score is ``2000000 a / (l + r)``, rounded down, with the counts of its parts;
    the cut with the lowest score decides, the earliest of equals. A phrase is
    left out if a longer frequent one holds it and has ``covered_percent`` of its
    occurrences. Ranks go by score, then count, then text. ``n`` is the number of
    words of the language. Null texts are empty, a null language is ``und``.
    """
    bound_python_batches(docs.sparkSession)
    phrases, totals = frequent_phrases(docs, max_words, min_count, lang, text)
    size = F.size("codes") - 1
    long = phrases.where(size >= 2)
    part = lambda start, length: F.concat(F.array(F.col("codes")[0]), F.slice("codes", start + 2, length))

    cuts = long.select("lang", "codes", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(0), F.col("k")), "right": part(F.col("k"), size - F.col("k"))})
    known = lambda key, name: phrases.select(F.col("codes").alias(key), F.col("f").alias(name))
    cuts = cuts.join(known("left", "l"), "left").join(known("right", "r"), "right")
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    worst = cuts.groupBy("lang", "codes", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(F.sequence(F.lit(0), size - length), lambda start: part(start, length))))
    holders = long.where(size >= 3).select("f", F.explode(inner).alias("codes")).groupBy("codes").agg(F.max("f").alias("held"))
    covered = F.coalesce(100 * F.col("held") >= covered_percent * F.col("a"), F.lit(False))
    kept = worst.join(holders, "codes", "left").where(~covered).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # the best of each share of a language first, so that no task sorts a whole language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
