"""A hidden Markov language model: latent states emit words, and texts are scored by their exact likelihood.

States emit word classes. Each frequent word is a class of its own; other words
share classes by their last letters. So the tables of an iteration have a fixed
size. After the last one, the states of every word in a shared class are counted
over the training texts, and divide the class among its words in each state. So
every word of the corpus has its own probability in each state. Counts of rare
words stay in a distributed table and are joined to the texts that hold them.

Training is Baum-Welch: each task computes expected counts over its texts, the
counts are added up across tasks, and the next iteration starts from the sums.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.common import bound_python_batches, distinct_words, stored, text_slices

STATES = 8
ITERATIONS = 6
#: Words sent to every task with their counts; the others are joined.
DICTIONARY = 200_000
#: Words that are a class of their own, and classes by last letters. Class 0 is the end of a text.
FREQUENT, ENDINGS = 30_000, 8192
CLASSES = 1 + FREQUENT + ENDINGS
SUFFIX = 3
#: Training sequences are cut to this many tokens; scoring never cuts.
TRAINING_SPAN = 512
#: Weight, in tokens, of the corpus-wide class shares in each state's emissions.
PRIOR_TOKENS = 10_000.0
#: Weight, in tokens, of the states of its class in those of a word.
WORD_PRIOR = 1.0
#: Tokens that one recursion holds at a time.
TOGETHER = 1 << 20


@dataclass(frozen=True)
class Words:
    """Corpus totals and the dictionary: counts and classes of its words."""

    n_tokens: int
    n_distinct: int
    n_texts: int
    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    class_counts: np.ndarray
    #: log10 of each shared class's tokens + distinct words + 1; 0 for classes of one word.
    class_logs: np.ndarray


@dataclass(frozen=True)
class Chain:
    """Probabilities of the first state, of the next state, and of each class (rows) in each state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass(frozen=True)
class Shares:
    """How the words of shared classes divide them in each state.

    In a state, a word has ``(count + prior) / total`` of its class. The counts of
    dictionary words are in ``counts``, followed by a row of zeros for unknown words.
    """

    counts: np.ndarray
    prior: np.ndarray
    total: np.ndarray


def ending_class(word: str) -> int:
    return 1 + FREQUENT + zlib.crc32(word[-SUFFIX:].encode("utf-8", "surrogatepass")) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over the column ``text``, lower-cased in A-Z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, 32 << 20):
            places, words, _ = distinct_words(pc.ascii_lower(batch.column(0)))
            n = np.bincount(places, minlength=len(words))
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n bigint").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def load_words(counts: DataFrame, n_texts: int) -> Words:
    """Totals and dictionary of a table of word counts. The driver receives at most `DICTIONARY` words."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    # words of equal rank are taken or left together: a rank is an eighth of a doubling
    rank = F.floor(F.log2("n") * 8)
    sizes = sorted(counts.groupBy(rank.alias("rank")).count().collect(), reverse=True)
    room, least = DICTIONARY, None
    for r in sizes:
        room -= r["count"]
        if room < 0:
            break
        least = r["rank"]
    top = counts.where(rank >= least).toArrow() if least is not None else counts.limit(0).toArrow()
    top = top.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words, n = top.column("word").combine_chunks(), top.column("n").to_numpy()
    ending = F.crc32(F.right("word", F.lit(SUFFIX))) % ENDINGS
    by_ending = counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in by_ending:
        tokens[1 + FREQUENT + r["ending"]], distinct[1 + FREQUENT + r["ending"]] = r["n"], r["v"]
    classes = np.array([ending_class(w) for w in words.to_pylist()], np.int64)
    own = classes[:FREQUENT].copy()
    np.subtract.at(tokens, own, n[:FREQUENT])
    np.subtract.at(distinct, own, 1)
    classes[:FREQUENT] = np.arange(1, len(own) + 1)
    logs = np.where(np.arange(CLASSES) > FREQUENT, np.log10(tokens + distinct + 1), 0.0)
    tokens[1 : len(own) + 1], tokens[0] = n[:FREQUENT], n_texts
    return Words(total["n"] + n_texts, total["v"] + (n_texts > 0), n_texts, words, n, classes, tokens, logs)


def encode_texts(docs: DataFrame, words: Words) -> DataFrame:
    """Each row of ``doc_id, text, learns`` as a class sequence.

    ``classes``: little-endian unsigned 16-bit numbers, with the end of the text. ``n_words``: its words. For
    words in the dictionary ``counts_log`` sums log10(count + 1). ``places``
    has the place in the dictionary, in 32 bits, of each word that shares a
    class; words outside it have its length, and are listed in ``rare``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.append(np.log10(words.counts + 1.0), 0.0)
        class_of = np.append(words.classes, 0)
        for batch in text_slices(batches, 1, 8 << 20):
            places, found, per_text = distinct_words(pc.ascii_lower(batch.column(1)))
            at = pc.fill_null(pc.index_in(found, value_set=words.words), len(words.words)).to_numpy()
            rare = at == len(words.words)
            kind = class_of[at]
            kind[rare] = [ending_class(w) for w in found.filter(pa.array(rare)).to_pylist()]
            real = pc.not_equal(found, "").to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(batch.num_rows), per_text)[real[places]]
            places = places[real[places]]
            n = np.bincount(row, minlength=batch.num_rows)
            total = lambda values: pa.array(np.bincount(row, values[places], minlength=batch.num_rows).astype(float))
            sequence = np.insert(kind[places], np.cumsum(n), 0).astype("<u2")
            ends = 2 * np.concatenate(([0], np.cumsum(n + 1)))
            sharing = np.flatnonzero(kind[places] > FREQUENT)
            held = 4 * np.concatenate(([0], np.cumsum(np.bincount(row[sharing], minlength=batch.num_rows))))
            unknown = np.flatnonzero(rare[places])
            lists = np.concatenate(([0], np.cumsum(np.bincount(row[unknown], minlength=batch.num_rows))))
            columns = [
                *(batch.column(i) for i in (0, 2)),
                pa.array(n),
                total(logs[at]),
                pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(sequence)]),
                pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(held.astype(np.int32)), pa.py_buffer(at[places[sharing]].astype("<u4"))]),
                pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), found.take(pa.array(places[unknown]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "learns", "n_words", "counts_log", "classes", "places", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "learns").mapInArrow(
        encode,
        f"doc_id {kind}, learns boolean, n_words bigint, counts_log double, classes binary, places binary, rare array<string>",
    )


def side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token goes if sequences, longest first, are stored step by step; and how many run at each step."""
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return (np.cumsum(running) - running)[step] + np.repeat(rank, lengths), running


def forward(chain: Chain, seen: np.ndarray, running: np.ndarray, within: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """State shares after each token, given all tokens so far, and each token's probability given those before it.

    ``within`` has places of tokens and, for each, its word's share of the class in each state.
    """
    states, scale = chain.emit[seen], np.empty(len(seen), chain.emit.dtype)
    if within is not None:
        states[within[0]] *= within[1]
    at, last = 0, None
    for n in running:
        now = states[at : at + n]
        now *= chain.first if last is None else last[:n] @ chain.move
        total = scale[at : at + n]
        now.sum(axis=1, out=total)
        now /= total[:, None]
        at, last = at + n, now
    return states, scale


def smooth(chain: Chain, sequence: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State shares of each token given its whole sequence, where each token is among them, and expected moves."""
    place, running = side_by_side(lengths)
    seen = np.empty(len(sequence), np.int64)
    seen[place] = sequence
    states, scale = forward(chain, seen, running)
    emitted = chain.emit[seen] / scale[:, None]
    moves, at, later = np.zeros_like(chain.move), len(seen), emitted[:0]
    for n in running[::-1]:
        at -= n
        m, now = len(later), states[at : at + n]
        moves += now[:m].T @ later
        chance = later @ chain.move.T  # of what follows; 1 where nothing does
        now[:m] *= chance
        later = emitted[at : at + n]
        later[:m] *= chance
    return states, place, moves * chain.move


def expected_counts(chain: Chain, sequence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expected counts over sequences, none of them empty: a row of states for each class, then for each move, then for the first token."""
    states, place, moves = smooth(chain, sequence, lengths)
    seen = np.empty(len(sequence), np.int64)
    seen[place] = sequence
    by_class = np.stack([np.bincount(seen, states[:, i], CLASSES) for i in range(len(chain.first))], axis=1)
    return np.concatenate((by_class, moves, states[: len(lengths)].sum(axis=0)[None]))


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content = np.frombuffer(b"".join(column.to_pylist()), "<u2").astype(np.int64)
    return content, pc.binary_length(column).to_numpy().astype(np.int64) // 2


def _spans(lengths: np.ndarray, longest: int) -> np.ndarray:
    """Lengths of the pieces of sequences, none longer than ``longest``."""
    spans = -(-lengths // longest)
    cut = np.full(spans.sum(), longest)
    cut[np.cumsum(spans) - 1] = lengths - longest * (spans - 1)
    return cut


def _places(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").astype(np.int64)


def train_chain(encoded: DataFrame, words: Words, states: int = STATES, iterations: int = ITERATIONS, seed: int = 0) -> Chain:
    """Baum-Welch over the rows of `encode_texts` that are to be learned from.

    Starts from the class shares of the corpus, disturbed at random in each
    state. Every iteration covers every training text, cut to
    `TRAINING_SPAN` tokens. What a task returns and what the driver adds up is
    as large as the model, however many texts there are.
    """
    share = (words.class_counts + 1) / (words.class_counts + 1).sum()
    emit = share[:, None] * np.exp(np.random.default_rng(seed).normal(size=(CLASSES, states)))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    chain = Chain(np.full(states, 1 / states), move, emit / emit.sum(axis=0))
    names = [f"s{i}" for i in range(states)]
    texts = encoded.where("learns").select("classes")

    for _ in range(iterations if words.n_texts else 0):
        now = Chain(*(x.astype(np.float32) for x in (chain.first, chain.move, chain.emit)))

        def count(batches: Iterator[pa.RecordBatch], now: Chain = now) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + states + 1, states))
            for batch in text_slices(batches, 0, 2 * TOGETHER):
                sequence, lengths = _sequences(batch.column(0))
                total += expected_counts(now, sequence, _spans(lengths, TRAINING_SPAN))
            rows = np.flatnonzero(total.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, i]) for i in range(states))], ["row", *names])

        sums = texts.mapInArrow(count, "row bigint, " + ", ".join(f"{n} double" for n in names))
        got = sums.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
        total = np.zeros((CLASSES + states + 1, states))
        total[got.column("row").to_numpy()] = np.stack([got.column(n).to_numpy() for n in names], axis=1)
        emit, move, first = total[:CLASSES] + PRIOR_TOKENS * share[:, None], total[CLASSES:-1] + 1, total[-1] + 1
        chain = Chain(first / first.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return chain


def count_states(encoded: DataFrame, chain: Chain, words: Words) -> DataFrame:
    """``word, s0, s1, ...``: expected tokens in each state of every training word that shares a class."""
    names = [f"s{i}" for i in range(len(chain.first))]
    now = Chain(*(x.astype(np.float32) for x in (chain.first, chain.move, chain.emit)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, 2 * TOGETHER):
            sequence, lengths = _sequences(batch.column(0))
            states, place, _ = smooth(now, sequence, _spans(lengths, TRAINING_SPAN))
            states = states[place[sequence > FREQUENT]]
            rare, word = batch.column(2).flatten().dictionary_encode(), _places(batch.column(1))
            word[word == len(words.words)] += rare.indices.to_numpy()
            found, word = np.unique(word, return_inverse=True)
            listed = found < len(words.words)
            texts = pa.concat_arrays([words.words.take(pa.array(found[listed])), rare.dictionary.take(pa.array(found[~listed] - len(words.words)))])
            yield pa.RecordBatch.from_arrays([texts, *(pa.array(np.bincount(word, states[:, i], len(found))) for i in range(len(names)))], ["word", *names])

    counted = encoded.where("learns").select("classes", "places", "rare").mapInArrow(count, "word string, " + ", ".join(f"{n} double" for n in names))
    return counted.groupBy("word").agg(*(F.sum(n).alias(n) for n in names))


def load_shares(states: DataFrame, words: Words, least: int) -> Shares:
    """Shares from the rows of `count_states` with ``n``. The driver receives the dictionary's words, ``n >= least``, and a row for each shared class."""
    names = [c for c in states.columns if c not in ("word", "n")]
    table = lambda got: np.stack([got.column(n).to_numpy() for n in names], axis=1)
    top = states.where(F.col("n") >= least).toArrow()
    counts = np.zeros((len(words.words) + 1, len(names)), np.float32)
    counts[pc.index_in(top.column("word"), value_set=words.words).to_numpy()] = table(top)
    ending = F.crc32(F.right("word", F.lit(SUFFIX))) % ENDINGS
    sums = states.groupBy(ending.alias("ending")).agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    tokens = np.zeros((ENDINGS, len(names)))
    tokens[sums.column("ending").to_numpy()] = table(sums)
    prior = WORD_PRIOR * (tokens + 1 / len(names)) / (tokens.sum(axis=1, keepdims=True) + 1)
    # distinct words of each class, and one for all unknown ones
    distinct = np.rint(10 ** words.class_logs - words.class_counts)[1 + FREQUENT :, None]
    return Shares(counts, prior, tokens + distinct * prior)


def chain_likelihood(encoded: DataFrame, chain: Chain, words: Words, shares: Shares) -> DataFrame:
    """The rows of ``encoded`` with ``chain_log``: log10 of the text's probability.

    ``found`` has the state counts of words outside the dictionary, by their place ``at`` in ``rare``.
    """
    used = ("classes", "places", "found")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, 2 * TOGETHER):
            sequence, lengths = _sequences(batch.column(0))
            row, word, sharing = np.repeat(np.arange(len(lengths)), lengths), _places(batch.column(1)), np.flatnonzero(sequence > FREQUENT)
            counts = shares.counts[word]
            unlisted = np.flatnonzero(word == len(words.words))
            first = np.searchsorted(row[sharing[unlisted]], np.arange(len(lengths)))
            at, states = pc.list_flatten(batch.column(2)).flatten()
            if len(at):
                of = pc.list_parent_indices(batch.column(2)).to_numpy()
                counts[unlisted[first[of] + at.to_numpy()]] = states.flatten().to_numpy().reshape(len(at), -1)
            kind = sequence[sharing] - 1 - FREQUENT
            place, running = side_by_side(lengths)
            seen = np.empty(len(sequence), np.int64)
            seen[place] = sequence
            logs = np.log10(forward(chain, seen, running, (place[sharing], (counts + shares.prior[kind]) / shares.total[kind]))[1])[place]
            yield pa.RecordBatch.from_arrays([*batch.columns[3:], pa.array(np.bincount(row, logs, len(lengths)))], [*batch.schema.names[3:], "chain_log"])

    rest = [f for f in encoded.schema.fields if f.name not in (*used, "row", "rare")]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rest), "chain_log double"])
    return encoded.select(*used, *(f.name for f in rest)).mapInArrow(score, schema)


def score_texts(docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text", **training) -> DataFrame:
    """Trains on the rows where ``learns`` holds and scores every row.

    Returns ``doc_id, learns, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are the words, lower-cased in A-Z, and the end of the text.
    ``score`` is the log10 probability of the text under the model,
    ``base_score`` that under add-one word frequencies; ``n_known`` counts
    tokens that occur in training texts. Null texts are empty: they have one
    token, the end. Rows are scored one by one, repeated ones too. Without
    training texts, all probability is that of unknown words.
    """
    bound_python_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    counts = stored(count_words(rows.where("learns")), "word-counts")
    words = load_words(counts, rows.where("learns").count())
    encoded = stored(encode_texts(rows, words).withColumn("row", F.monotonically_increasing_id()), "encoded-texts", compression="zstd")
    chain = train_chain(encoded, words, **training)

    # Words outside the dictionary: only known ones have counts to add.
    least = int(words.counts.min()) if len(words.counts) else 1 << 62
    states = stored(count_states(encoded, chain, words).join(counts, "word"), "word-states")
    shares = load_shares(states, words, least)
    by_state = F.array(*(F.col(c).cast("float") for c in states.columns if c not in ("word", "n")))
    tail = states.where(F.col("n") < least).select("word", F.log10(F.col("n") + 1).alias("log"), by_state.alias("states"))
    rare = encoded.select("row", F.posexplode_outer("rare").alias("at", "word")).where("word is not null")
    known = rare.join(tail, "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum("log").alias("rare_log"), F.collect_list(F.struct("at", "states")).alias("found")
    )
    listed = encoded.withColumn("listed", F.col("n_words") - F.size("rare")).drop("rare")
    scored = chain_likelihood(listed.join(known, "row", "left"), chain, words, shares)

    n_tokens = F.col("n_words") + 1
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    ends = float(words.n_texts)
    base = F.col("counts_log") + rare_log + F.log10(F.lit(ends + 1)) - n_tokens * F.log10(F.lit(float(words.n_tokens + words.n_distinct + 1)))
    return scored.select(
        "doc_id",
        "learns",
        n_tokens.alias("n_tokens"),
        (F.col("listed") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(words.n_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        F.col("chain_log").alias("score"),
    )
