"""SentencePiece ids of texts under merge-type vocabularies, and texts from ids.

A text starts as single characters. An agenda holds each two neighbours that
together are a piece of the vocabulary; the best-scored pair, the leftmost among
equals, is merged first, and its new neighbours join the agenda. The agendas of
many words are numpy arrays, which advance by one merge of every word at a time. No piece goes on
from a word into the white space behind it, so every distinct word is merged once
and its ids are used wherever it stands. The sentencepiece library encodes every
new word as well, and any difference stops the job.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from heatwatch.llm.common import bound_python_batches, text_slices

#: Stands for a blank in pieces and normalised texts.
BLANK = "▁"
#: Words after which those not seen since as many words ago are forgotten. It bounds memory and changes no result.
MAX_WORDS = 120_000
#: Words that the library encodes as one text when they are compared. It takes longer a word in long texts.
COMPARED_TOGETHER = 20
#: Words up to this size are merged together. A longer one has its own agenda, a heap.
SHORT_WORD = 60
#: Rank of a pair that is no piece.
NONE = (1 << 63) - 1
#: A character outside the vocabulary is this number plus its code point.
UNKNOWN = 1 << 30


class PieceEncoder:
    """Encodes texts as a SentencePiece model of the merge type does, without sampling or special ids."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.model = model
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        ids = [i for i in range(model.get_piece_size()) if not special(i)]
        self.pieces = {model.id_to_piece(i): i for i in ids}
        scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {p: order[score] for p, score in scores.items()}
        self.characters = np.arange(UNKNOWN, UNKNOWN + 0x110000)
        for p in self.pieces:
            if len(p) == 1:
                self.characters[ord(p)] = self.pieces[p]
        self._list_pairs()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = model.unk_id()
        self.word = self._word_pattern()
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _list_pairs(self) -> None:
        """Every two symbols that make up a piece, sorted, with the piece's id and rank; behind them the pair that is none."""
        symbol = lambda s: self.pieces.get(s, int(self.characters[ord(s)]) if len(s) == 1 else -1)
        found = []
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left >= 0 and right >= 0:
                    found.append((left << 32 | right, i, self.ranks[piece]))
        self.pairs, self.joined, self.pair_ranks = np.array([*sorted(found), (NONE, 0, NONE)], np.int64).T.copy()

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, at, len(self.pairs) - 1)

    def _word_pattern(self) -> re.Pattern:
        """Cuts a text only where no piece can reach across: before blanks, and around ASCII characters that merge with none."""
        merging = [p for p in self.pieces if len(p) > 1]
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in merging):
            return re.compile("(?s).+")
        alone = "".join(re.escape(chr(c)) for c in sorted(set(range(128)) - {ord(c) for p in merging for c in p}))
        single = f"|[{alone}]" if alone else ""
        return re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+{single}")

    def merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of each word."""
        short = [w for w in words if len(w) <= SHORT_WORD]
        merged = dict(zip(short, self._merge_short(short)))
        return [merged[w] if w in merged else self._merge_long(list(w)) for w in words]

    def _merge_short(self, words: list[str]) -> list[tuple[int, ...]]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        agenda = np.full(len(word), len(self.pairs) - 1)
        inner = np.flatnonzero(word[:-1] == word[1:])
        agenda[inner] = self._find_pairs(symbols[inner], symbols[inner + 1])
        done = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            ranks = self.pair_ranks[agenda]
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            going = best < NONE
            done.append((word[~going], symbols[~going]))
            word, symbols, agenda = word[going], symbols[going], agenda[going]
            chosen = np.flatnonzero(ranks[going] == best[going])
            chosen = chosen[np.diff(word[chosen], prepend=-1) > 0]  # the leftmost of each word
            symbols[chosen] = self.joined[agenda[chosen]]
            kept = np.ones(len(word), bool)
            kept[chosen + 1] = False
            word, symbols, agenda = word[kept], symbols[kept], agenda[kept]
            chosen -= np.arange(len(chosen))
            for left in (chosen - 1, chosen):
                left = left[(left >= 0) & (left + 1 < len(word))]
                same = word[left] == word[left + 1]
                agenda[left] = np.where(same, self._find_pairs(symbols[left], symbols[left + 1]), len(self.pairs) - 1)
            agenda[-1:] = len(self.pairs) - 1
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        ids, ends = symbols[order].tolist(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        found = [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]
        for w in np.unique(word[symbols >= UNKNOWN]).tolist():
            found[w] = tuple(chain.from_iterable(self._spell(chr(i - UNKNOWN)) if i >= UNKNOWN else (i,) for i in found[w]))
        return found

    def _merge_long(self, symbols: list[str]) -> tuple[int, ...]:
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < n:
                joined = symbols[left] + symbols[right]
                rank = self.ranks.get(joined)
                if rank is not None:
                    heapq.heappush(agenda, (rank, left, right, len(joined)))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, size = heapq.heappop(agenda)
            # a merged symbol is longer, one that was merged away is empty
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != size:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = after[right]
            if after[right] < n:
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        return tuple(chain.from_iterable((self.pieces[s],) if s in self.pieces else self._spell(s) for s in symbols if s))

    def _spell(self, character: str) -> list[int]:
        """A character outside the vocabulary: its UTF-8 bytes, or the unknown id if the vocabulary has no bytes."""
        found = [self.bytes[b] for b in character.encode("utf-8")]
        return [self.unknown] if self.unknown in found else found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        words = [self.word.findall(self.model.normalize(t)) if t else [] for t in texts]
        numbers: dict[str, int] = {}
        places = np.fromiter((numbers.setdefault(w, len(numbers)) for each in words for w in each), np.int64)
        distinct = list(numbers)
        ids = [self.known.get(w) or self.older.get(w) for w in distinct]
        missing = [i for i, found in enumerate(ids) if found is None]
        new = [distinct[i] for i in missing]
        fresh = self.merge(new)
        self._check(new, fresh)
        for i, found in zip(missing, fresh):
            ids[i] = found
        if len(self.known) > MAX_WORDS:
            self.known, self.older = {}, self.known
        self.known.update((w, found) for w, found in zip(distinct, ids) if len(w) <= SHORT_WORD)

        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        lengths = sizes[places]
        ends = np.cumsum(lengths)
        source = np.repeat((np.cumsum(sizes) - sizes)[places] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        word_ends = np.cumsum([len(each) for each in words])
        counts = np.diff(np.concatenate([[0], ends])[np.concatenate([[0], word_ends])]) if texts else np.zeros(0, np.int64)
        return flat[source], counts

    def _check(self, words: list[str], ids: list[tuple[int, ...]]) -> None:
        """Has the library encode every word, and compares the ids."""
        marked = [w if w.startswith(BLANK) else f"\n{w}" for w in words]
        # a text gets a blank at its start, which must not join the first word
        texts = ["\n" + "".join(marked[i : i + COMPARED_TOGETHER]) for i in range(0, len(marked), COMPARED_TOGETHER)]
        found = [w for t in texts for w in self.word.findall(self.model.normalize(t))]
        merged = dict(zip(words, ids))
        between = list(set(found) - merged.keys())
        merged.update(zip(between, self.merge(between)))
        if list(chain.from_iterable(merged[w] for w in found)) != list(chain.from_iterable(self.model.encode(texts, num_threads=1))):
            raise ValueError("the vocabulary isn't of the merge type: ids differ from the sentencepiece library's")


@lru_cache(maxsize=1)
def shared_encoder(serialized_model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that they share the words they know."""
    return PieceEncoder(SentencePieceProcessor(model_proto=serialized_model))


def encode_pieces(
    docs: DataFrame, model: SentencePieceProcessor, end: bool = True, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, ids`` of each row: the ids of its whole text, with the model's end id behind them if ``end``.

    Null and empty texts have no other ids.
    """
    bound_python_batches(docs.sparkSession)
    serialized = model.serialized_model_proto()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(serialized)
        for batch in text_slices(batches, 1):
            ids, counts = encoder.encode(pc.fill_null(batch.column(1), "").to_pylist())
            if end:
                ids, counts = np.insert(ids, np.cumsum(counts), encoder.model.eos_id()), counts + 1
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """``doc_id, ids, text`` of rows with ``doc_id`` and ``ids``: the text that the library gives for the ids, null for null."""
    bound_python_batches(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False)).tolist()
            ids = lists.flatten().to_numpy()
            texts = [model.decode(ids[a:b].tolist()) if known else None for a, b, known in zip([0, *ends], ends, lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
