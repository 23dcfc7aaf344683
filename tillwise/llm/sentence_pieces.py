"""N-best encoding of texts with a SentencePiece vocabulary, and exact decoding.

All ways to cut a text into pieces form a lattice, and the best ones have the
largest sums of piece scores. A forward Viterbi pass gives the best score from
the start to every position. Those scores are exact heuristics for an A-star
search that walks the lattice backward from the end, so it yields the
segmentations best first.

No piece of the vocabulary goes on after a word, so each distinct word of a
batch is cut once, all of them side by side in numpy, and the best ways to cut a
text differ from the very best one in few words. The lattice is over bytes, and
every byte has a piece as a last resort, so decoding always gives the text back.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillwise.llm.word_hashes import byte_ranges, slices, span_hasher, text_bytes

SPACE = "▁"
_SLOT_BITS = 22


@dataclass(frozen=True)
class Cut:
    """One way to cut a word: the sum of its pieces' scores, and their ids."""

    score: float
    ids: tuple[int, ...]


@dataclass(frozen=True)
class Words:
    """Distinct words cut the best way: ids one after the other with their bounds, scores, and what the second best way loses."""

    ids: np.ndarray
    bounds: np.ndarray
    scores: np.ndarray
    losses: np.ndarray


class PieceVocabulary:
    """The pieces of a vocabulary file with their scores.

    A file of merges holds ranks in place of log probabilities. They are read
    by Zipf's law: a piece's probability falls with its rank.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s <= 0 and s == int(s) for s in scores.values()):
            total = math.log(sum(1 / (2 + k) for k in range(len(scores))))
            scores = {i: -math.log(2 - s) - total for i, s in scores.items()}
        names = {i: model.id_to_piece(i) for i in ids}
        if any(SPACE in names[i].lstrip(SPACE) for i in plain):
            raise ValueError("the vocabulary has pieces that go on after a word")
        self.raw = {i: names[i].replace(SPACE, " ").encode() for i in plain}
        self.pieces = {raw: (i, scores[i]) for i, raw in self.raw.items()}
        last = min(scores.values()) - 10
        for i in ids:
            if model.is_byte(i):
                self.raw[i] = bytes([int(names[i][3:5], 16)])
                self.pieces.setdefault(self.raw[i], (i, last))
        if any(bytes([b]) not in self.pieces for b in range(256)):
            raise ValueError("the vocabulary has no piece for every byte, so not every text can be encoded")
        self.longest = max(map(len, self.pieces))
        self._index()

    def _index(self) -> None:
        """A hash table of all beginnings of pieces, so that texts are matched only as far as a piece may go."""
        heads = sorted({raw[:k] for raw in self.pieces for k in range(1, len(raw) + 1)})
        data, ends = np.frombuffer(b"".join(heads), np.uint8), np.cumsum([len(h) for h in heads])
        hashes = span_hasher(data, False)(ends - [len(h) for h in heads], ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        known = [self.pieces.get(heads[k], (-1, 0.0)) for k in order.tolist()]
        self.piece = np.array([i for i, _ in known], np.int32)
        self.score = np.array([s for _, s in known])
        slots = (self.hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.slots[slots] = np.arange(len(slots))
        self.slots[slots[1:][slots[1:] == slots[:-1]]] = -2  # several share the slot

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands among the beginnings of pieces, or -1."""
        at = self.slots[(hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
        shared = np.flatnonzero(at == -2)
        at[shared] = np.minimum(np.searchsorted(self.hashes, hashes[shared]), len(self.hashes) - 1)
        return np.where((at >= 0) & (self.hashes[at] == hashes), at, -1)

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join([self.raw[i] for i in ids])[1:].decode()

    def word_cuts(self, word: bytes, n: int) -> list[Cut]:
        """The n best ways to cut a word, best first, by A-star search from its end."""
        ending: list[list[tuple[int, int, float]]] = [[]]
        best = [0.0]
        for end in range(1, len(word) + 1):
            found = [(s, *p) for s in range(max(0, end - self.longest), end) if (p := self.pieces.get(word[s:end]))]
            ending.append(found)
            best.append(max(best[start] + score for start, _, score in found))
        order = itertools.count()
        queue = [(-best[-1], next(order), len(word), 0.0, None)]
        cuts = []
        while queue and len(cuts) < n:
            _, _, end, behind, path = heapq.heappop(queue)
            if end == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                cuts.append(Cut(behind, tuple(ids)))
                continue
            for start, piece, score in ending[end]:
                heapq.heappush(queue, (-(behind + score + best[start]), next(order), start, behind + score, (piece, path)))
        return cuts


def _by_step(step: np.ndarray) -> Iterator[np.ndarray]:
    """Places of equal values, smallest value first."""
    small = step.astype(np.int16) if len(step) and step.max() < 1 << 15 else step  # short integers sort in linear time
    order = np.argsort(small, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(small[order])) + 1)) if len(step) else iter(())


def cut_words(vocabulary: PieceVocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Words:
    """Cut the words at the given byte ranges the best way.

    All words advance together, one byte a step. A second way to cut a word
    holds a piece that the best one lacks, so it loses the least over such
    pieces of the best way through them.
    """
    lengths = ends - starts
    bounds = np.r_[0, np.cumsum(lengths + 1)]  # a word of k bytes has k + 1 positions
    word_of = np.repeat(np.arange(len(starts)), lengths)
    hashed = span_hasher(data, False)
    place = byte_ranges(starts, ends)
    node = place - starts[word_of] + bounds[word_of]
    left = ends[word_of] - place
    froms, spans, entries = [], [], []
    for k in range(1, vocabulary.longest + 1):
        held = left >= k
        place, node, left = place[held], node[held], left[held]
        at = vocabulary.find(hashed(place, place + k))
        held = at >= 0
        place, node, left, at = place[held], node[held], left[held], at[held]
        whole = vocabulary.piece[at] >= 0
        froms.append(node[whole])
        spans.append(np.full(whole.sum(), k))
        entries.append(at[whole])
        if not len(place):
            break
    start, entry = np.concatenate([*froms, np.zeros(0, int)]), np.concatenate([*entries, np.zeros(0, int)])
    end = start + np.concatenate([*spans, np.zeros(0, int)])
    score = vocabulary.score[entry]
    first = np.repeat(bounds[:-1], lengths + 1)

    best, rest = np.full(bounds[-1], -np.inf), np.full(bounds[-1], -np.inf)
    best[bounds[:-1]], rest[bounds[1:] - 1] = 0, 0
    for e in _by_step(end - first[end]):
        np.maximum.at(best, end[e], best[start[e]] + score[e])
    last = np.repeat(bounds[1:] - 1, lengths + 1)
    for e in _by_step(last[start] - start):
        np.maximum.at(rest, start[e], rest[end[e]] + score[e])

    back = np.zeros(bounds[-1], np.int64)
    tight = np.flatnonzero(best[start] + score == best[end])
    back[end[tight]] = tight
    taken = np.zeros(len(start), bool)
    at = bounds[1:] - 1
    while len(at := at[at != first[at]]):
        taken[back[at]] = True
        at = start[back[at]]
    other = np.where(taken, -np.inf, best[start] + score + rest[end])
    second = np.full(len(starts), -np.inf)
    np.maximum.at(second, np.repeat(np.arange(len(starts)), lengths + 1)[start], other)
    path = np.flatnonzero(taken)
    path = path[np.argsort(start[path])]
    totals = best[bounds[1:] - 1]
    return Words(vocabulary.piece[entry[path]], np.searchsorted(start[path], bounds), totals, totals - second)


_vocabularies: dict[str, PieceVocabulary] = {}


def _vocabulary(path: str) -> PieceVocabulary:
    if path not in _vocabularies:
        _vocabularies[path] = PieceVocabulary(path)
    return _vocabularies[path]


def encode_batch(vocabulary: PieceVocabulary, texts: pa.Array, n: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Best ids of all texts with their bounds, their scores, and up to n - 1 further ways for each, best first.

    A further way is a score and edits of the best ids: ``at``, ``cut`` (how
    many ids go) and ``ids``. Null and empty texts have no ids and no further ways.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(nothing, texts, space))
    data, offsets = text_bytes(texts)
    is_space = np.r_[False, data == 32]
    cuts = is_space[1:] & ~is_space[:-1]
    cuts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cuts)
    ends = np.r_[starts[1:], len(data)] if len(starts) else starts
    _, first, which = np.unique(span_hasher(data, False)(starts, ends), return_index=True, return_inverse=True)
    words = cut_words(vocabulary, data, starts[first], ends[first])
    ids = words.ids[byte_ranges(words.bounds[:-1][which], words.bounds[1:][which])]
    at = np.r_[0, np.cumsum(np.diff(words.bounds)[which])]
    bounds = np.searchsorted(starts, offsets)
    scores = np.diff(np.r_[0, np.cumsum(words.scores[which])][bounds])
    others: list = []
    losses = words.losses[which]
    for text, (lo, hi) in enumerate(itertools.pairwise(bounds.tolist())):
        ways = [(0.0, ())]  # in the n best, no words differ but those that lose least
        for place in (lo + np.argsort(losses[lo:hi], kind="stable")[: n - 1]).tolist():
            best, *rest = vocabulary.word_cuts(data[starts[place] : ends[place]].tobytes(), n)
            cut = {"at": int(at[place] - at[lo]), "cut": int(at[place + 1] - at[place])}
            edits = [(best.score - c.score, ({**cut, "ids": c.ids},)) for c in rest]
            ways = heapq.nsmallest(n, [*ways, *((a + b, x + y) for a, x in ways for b, y in edits)], key=lambda w: w[0])
        others.append([{"score": scores[text] - loss, "edits": list(edits)} for loss, edits in ways[1:]])
    return ids, at[bounds], scores, others


_EDIT = pa.struct([("at", pa.int32()), ("cut", pa.int32()), ("ids", pa.list_(pa.int32()))])
_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))]))


def encode_documents(docs: DataFrame, vocabulary_path: str, n: int = 3) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, ids (of the best segmentation), score, others (up to n - 1
    further segmentations, best first, as their scores and edits of ids) and
    decoded (whether the ids give the text back). Null and empty texts have no
    ids. Other columns are ignored; repeated rows are all encoded. The
    vocabulary file must be on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_path)
        for batch in slices(batches, 1_000):
            ids, bounds, scores, others = encode_batch(vocabulary, batch.column("text"), n)
            held = ids.tolist()
            texts = batch.column("text").to_pylist()
            decoded = [vocabulary.decode(held[a:b]) == (t or "") for t, a, b in zip(texts, bounds.tolist(), bounds[1:].tolist())]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            columns = [batch.column("doc_id").cast(pa.int64()), lists, pa.array(scores), pa.array(others, _OTHERS), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "score", "others", "decoded"])

    others = "array<struct<score:double,edits:array<struct<at:int,cut:int,ids:array<int>>>>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, ids array<int>, score double, others {others}, decoded boolean")
