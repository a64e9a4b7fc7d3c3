"""Token counts under a unigram vocabulary, with the work shared between words by a trie.

The best split of a word into vocabulary pieces has the highest total score. The
forward score of a prefix, the best total for splitting it, is the same in every
word that begins with it, so distinct words are inserted in a trie whose nodes
keep it. Each node is computed once, and the node where a word ends holds the
word's token count. The nodes of many words are numpy arrays, which grow by one
character of every word at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from heatwatch.llm.common import bound_python_batches, distinct_words, text_slices

#: Stands before each word, as in the vocabulary's pieces.
WORD_START = "▁"
#: A trie is dropped for a new one beyond this many nodes, which bounds memory and changes no result.
MAX_NODES = 400_000
#: Words up to this many characters are inserted together. Longer ones are inserted one by one.
SHORT_WORD = 60


@dataclass(frozen=True)
class Vocabulary:
    """Log probabilities of text pieces, and of one byte of a character that no piece covers."""

    scores: dict[str, float]
    byte_score: float


def load_vocabulary(model_file: str) -> Vocabulary:
    """The text pieces of a SentencePiece model, most frequent first, scored by Zipf's law: probability falls as 1 / rank."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(ids) + 257)))
    scores = {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ids, 1)}
    return Vocabulary(scores, -math.log(len(ids) + 256) - total)


class ForwardTrie:
    """A trie of words whose nodes hold the forward score and token count of their prefix."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pieces = vocabulary.scores
        self.byte_score = vocabulary.byte_score
        self.longest = max(map(len, self.pieces), default=1)
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.scores, self.counts = [0.0], [0]

    def insert(self, word: str) -> tuple[int, float]:
        """Token count and score of the best split of ``word``; the earliest last piece wins ties."""
        if len(self.scores) > MAX_NODES:
            self.clear()
        scores, counts, children, pieces = self.scores, self.counts, self.children, self.pieces
        path, node = [0], 0
        for end, c in enumerate(word, 1):
            child = children.get((node, c))
            if child is None:
                size = len(c.encode("utf-8", "surrogatepass"))
                best, count = scores[node] + size * self.byte_score, counts[node] + size
                for start in range(max(0, end - self.longest), end):
                    piece = pieces.get(word[start:end])
                    if piece is not None and scores[path[start]] + piece > best:
                        best, count = scores[path[start]] + piece, counts[path[start]] + 1
                child = children[node, c] = len(scores)
                scores.append(best)
                counts.append(count)
            node = child
            path.append(node)
        return counts[node], scores[node]


class PieceEnds:
    """Finds the pieces that end at a character, for many characters at once, by reading backwards.

    A state is what has been read, the end of at least one piece. State 0 is the empty text.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        ends = list({p[i:] for p in pieces for i in range(len(p))})
        states = {"": 0} | {end: i for i, end in enumerate(ends, 1)}
        self.scores = np.array([-np.inf, *(pieces.get(end, -np.inf) for end in ends)])
        steps = sorted((states[end[1:]] << 21 | ord(end[0]), states[end]) for end in ends)
        # behind the steps stands one that no character takes
        self.steps, self.reached = np.array([*steps, ((1 << 63) - 1, 0)], np.int64).T.copy()
        self.longest = max(map(len, pieces), default=0)

    def read(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The states after one more character before the text read so far, 0 if no piece ends like that."""
        wanted = states << 21 | characters
        at = np.searchsorted(self.steps, wanted)
        return np.where(self.steps[at] == wanted, self.reached[at], 0)


class WordSplitter:
    """Token counts and scores of the best splits of many words, the same as `ForwardTrie` gives for each."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ends, self.byte_score = PieceEnds(vocabulary.scores), vocabulary.byte_score
        self.long_words = ForwardTrie(vocabulary)

    def split(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token count and score of each word, with `WORD_START` before it."""
        marked = pc.binary_join_element_wise(WORD_START, words, "")
        sizes = pc.utf8_length(marked).to_numpy()
        counts, scores = np.zeros(len(words), np.int64), np.zeros(len(words))
        short, long = np.flatnonzero(sizes <= SHORT_WORD), np.flatnonzero(sizes > SHORT_WORD)
        if len(short):
            counts[short], scores[short] = self._split_short(marked.take(pa.array(short)), sizes[short])
        for i in long.tolist():
            counts[i], scores[i] = self.long_words.insert(marked[i].as_py())
        return counts, scores

    def _split_short(self, words: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = pc.sort_indices(words).to_numpy()  # words with the same prefix stand together
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words.take(pa.array(order))), "")[0].as_py()
        text, sizes = np.frombuffer(joined.encode("utf-32-le"), np.uint32), sizes[order]
        starts = np.cumsum(sizes) - sizes
        # node 0 is the empty prefix; its character ends every piece that is read backwards
        self.parents, self.characters = np.zeros(len(text) + 1, np.int32), np.full(len(text) + 1, (1 << 21) - 1, np.int32)
        self.counts, self.scores = np.zeros(len(text) + 1, np.int32), np.zeros(len(text) + 1)
        node, first = np.zeros(len(words), np.int32), 1
        for depth in range(sizes.max()):
            going = np.flatnonzero(sizes > depth)
            parents, characters = node[going], text[starts[going] + depth]
            new = np.ones(len(going), bool)
            new[1:] = (np.diff(parents) != 0) | (characters[1:] != characters[:-1])
            node[going] = first - 1 + np.cumsum(new)
            last = first + np.count_nonzero(new)
            self.parents[first:last], self.characters[first:last] = parents[new], characters[new]
            self._score(first, last)
            first = last
        back = np.argsort(order)
        return self.counts[node[back]], self.scores[node[back]]

    def _score(self, first: int, last: int) -> None:
        """Computes the nodes from ``first`` to before ``last`` from those of shorter prefixes."""
        best, count = np.full(last - first, -np.inf), np.zeros(last - first, np.int32)
        which, at, states = np.arange(last - first), np.arange(first, last), np.zeros(last - first, np.int64)
        for _ in range(self.ends.longest):
            states = self.ends.read(states, self.characters[at])
            going = np.flatnonzero(states)
            if not len(going):
                break
            which, at, states = which[going], self.parents[at[going]], states[going]
            total = self.scores[at] + self.ends.scores[states]
            better = np.flatnonzero(total >= best[which])  # the earliest last piece wins ties
            best[which[better]], count[which[better]] = total[better], self.counts[at[better]] + 1
        before, characters = self.parents[first:last], self.characters[first:last]
        size = 1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF)
        in_bytes = self.scores[before] + size * self.byte_score
        self.scores[first:last] = np.maximum(best, in_bytes)
        self.counts[first:last] = np.where(best > in_bytes, count, self.counts[before] + size)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens, log_prob`` of each row: words, tokens of their best splits, and the splits' total log probability.

    Words are separated by ASCII white space. Characters outside the vocabulary
    count one token for each UTF-8 byte. Null and empty texts have no tokens.
    Each task reads its texts once; nothing is shuffled.
    """
    bound_python_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(vocabulary)
        for batch in text_slices(batches, 1):
            places, words, per_text = distinct_words(batch.column(1))
            real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            tokens, scores = (np.where(real, found, 0) for found in splitter.split(words))
            row = np.repeat(np.arange(batch.num_rows), per_text)
            total = lambda values: np.bincount(row, values[places], minlength=batch.num_rows)
            columns = [batch.column(0), *(pa.array(total(v).astype(np.int64)) for v in (real, tokens)), pa.array(total(scores).astype(float))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens", "log_prob"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        count, f"doc_id {kind}, n_words bigint, n_tokens bigint, log_prob double"
    )
