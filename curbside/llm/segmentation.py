"""The best segmentations of texts into the pieces of a SentencePiece model.

A segmentation's score is the sum of its pieces' scores. Pieces never cross
the beginning of a word, so a text's best segmentations follow from those of
its words, and a task segments a word once and remembers it. A forward
Viterbi pass gives the best score of every prefix. Those scores are exact
estimates of what remains for a search that starts at the end of the word and
works backwards, so an A* search finds further segmentations in order of
score without detours.

Characters that no piece covers are written as their UTF-8 bytes. Decoding
gives back exactly the encoded text, but for the character U+2581, which the
pieces use for a space.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from curbside.llm import text

SPACE = "▁"
BEST = 3
# How much worse than the worst piece a character without one scores.
BYTES_PENALTY = 10.0
# Scores below this mark pieces that the model never chooses.
NEVER = -1e8
CHUNK_BYTES = 8_000_000
# Longer words are segmented one by one.
TOGETHER = 48
# Bytes of the words whose segmentations a task remembers.
REMEMBERED = 2_000_000

# Powers of the base of the words' hashes.
POWERS = np.cumprod(np.array([1] + [0x9E3779B97F4A7C15] * TOGETHER, np.uint64))

Segmentation = tuple[float, list[int]]


def spelled(word: bytes) -> str:
    """A word of a text as the model's pieces spell it."""
    return word.decode().replace(" ", SPACE)


def letters_of(words: list[str], size: int) -> np.ndarray:
    """The letters of words of one length; each word is a column."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, size).T.astype(np.uint64, order="C")


class Pieces:
    """The pieces of a model and the segmentations they allow."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.text = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
                     for i in ids]
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        self.score = {model.id_to_piece(i): (model.get_score(i), i) for i in ids
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
                      and model.get_score(i) > NEVER}
        if any(SPACE in p[1:] for p in self.score):
            raise ValueError("the model has pieces that join words")
        self.longest = max(map(len, self.score))
        self.missing = min(s for s, _ in self.score.values()) - BYTES_PENALTY
        self.further = lru_cache(100_000)(self.best)
        self.remembered: dict[bytes, tuple[bytes, float, float]] = {}
        self.held = 0
        self._spelled = np.frombuffer(b"".join(self.text), np.uint8)
        self._length = np.fromiter(map(len, self.text), np.int64, len(self.text))
        self._start = np.cumsum(self._length) - self._length
        names = list(self.score)
        size, hashes = np.array(list(map(len, names))), np.empty(len(names), np.uint64)
        for n in np.unique(size):
            rows = np.flatnonzero(size == n)
            hashes[rows] = self._hash(letters_of([names[r] for r in rows.tolist()], n))[n]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._scores = np.array([s for s, _ in self.score.values()])[order]
        self._ids = np.array([i for _, i in self.score.values()])[order]
        self._likely = np.zeros(1 << 20, bool)
        self._likely[self._hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(letters: np.ndarray) -> np.ndarray:
        """Hashes of the first none, one, two, ... letters of some words, which
        are the columns. From ``start`` to ``end`` a word's hash is
        ``h[end] - h[start] * POWERS[end - start]``."""
        out = np.zeros((len(letters) + 1, letters.shape[1]), np.uint64)
        for i, mixed in enumerate(text.mix(letters + np.uint64(1))):
            out[i + 1] = out[i] * POWERS[1] + mixed
        return out

    def written(self, letter: str) -> list[int]:
        """A character without a piece, as bytes."""
        return self.bytes[list(letter.replace(SPACE, " ").encode())].tolist()

    def best(self, word: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a word, best first; of equals, the
        one whose last pieces are shorter comes first."""
        size, score = len(word), self.score
        forward = [0.0] + [-np.inf] * size
        arcs: list[list[tuple[int, float, list[int]]]] = [[] for _ in range(size + 1)]
        for end in range(1, size + 1):
            for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
                found = score.get(word[start:end])
                if found:
                    arcs[end].append((start, found[0], [found[1]]))
                elif start == end - 1:
                    arcs[end].append((start, self.missing, self.written(word[start])))
            forward[end] = max(forward[start] + s for start, s, _ in arcs[end])
        queue, order, out = [(-forward[size], 0, size, 0.0, None)], 1, []
        while queue and len(out) < n:
            total, _, at, behind, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((-total, ids))
                continue
            for start, s, ids in arcs[at]:
                heapq.heappush(queue, (-(forward[start] + s + behind), order, start, behind + s, (ids, path)))
                order += 1
        return out

    def best_of_equal_length(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward Viterbi pass over words of one length, all at once: the best
        and second-best score of each, the length of the last piece of every
        prefix's best segmentation, and that piece (-1: bytes)."""
        size, n = letters.shape
        first, second = np.full((size + 1, n), -np.inf), np.full((size + 1, n), -np.inf)
        first[0] = 0
        last, piece = np.zeros((size + 1, n), np.int64), np.full((size + 1, n), -1)
        hashes = self._hash(letters)
        for start in range(size):
            for length in range(1, min(self.longest, size - start) + 1):
                end = start + length
                h = hashes[end] - hashes[start] * POWERS[length]
                rows = np.flatnonzero(self._likely[h >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self._hashes, h[rows]), len(self._hashes) - 1)
                right = self._hashes[at] == h[rows]
                rows, at = rows[right], at[right]
                score, ids = self._scores[at], self._ids[at]
                if length == 1 and len(rows) < n:
                    lacking = np.setdiff1d(np.arange(n), rows)
                    rows = np.append(rows, lacking)
                    score, ids = np.append(score, np.full(len(lacking), self.missing)), np.append(ids, np.full(len(lacking), -1))
                new, next_new = first[start, rows] + score, second[start, rows] + score
                old = first[end, rows]
                second[end, rows] = np.maximum(np.minimum(old, new), np.maximum(second[end, rows], next_new))
                # A later start is a shorter last piece, which wins among equals.
                better = new >= old
                first[end, rows] = np.maximum(old, new)
                last[end, rows[better]], piece[end, rows[better]] = length, ids[better]
        return first[size], second[size], last, piece

    def segment(self, words: list[str]) -> tuple[list[bytes], list[float], list[float]]:
        """The best segmentation of each word (32-bit ids), its score, and how
        much worse the second-best scores."""
        ids = [b""] * len(words)
        score, gap = np.zeros(len(words)), np.full(len(words), np.inf)
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(size, kind="stable")
        for n in np.unique(size):
            rows = order[np.searchsorted(size[order], n):np.searchsorted(size[order], n, "right")]
            if n > TOGETHER:
                for r in rows:
                    found = self.best(words[r], 2)
                    score[r], ids[r] = found[0][0], np.array(found[0][1], np.int32).tobytes()
                    gap[r] = found[0][0] - found[1][0] if len(found) > 1 else np.inf
                continue
            score[rows], second, last, piece = self.best_of_equal_length(letters_of([words[r] for r in rows.tolist()], n))
            gap[rows] = score[rows] - second
            at, parts, every = np.full(len(rows), n), [], np.arange(len(rows))
            while at.any():
                parts.append(np.where(at > 0, piece[at, every], -2))
                at = at - last[at, every]
            found = np.stack(parts[::-1], 1).astype(np.int32)
            taken = found != -2
            flat, ends = found[taken].tobytes(), (4 * np.cumsum(taken.sum(1))).tolist()
            for r, begin, end in zip(rows.tolist(), [0, *ends], ends):
                ids[r] = flat[begin:end]
            for r in rows[(found == -1).any(1)].tolist():
                ids[r] = np.array(self.best(words[r], 1)[0][1], np.int32).tobytes()
        return ids, score.tolist(), gap.tolist()

    def recall(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What :meth:`segment` finds for some distinct words, of which only
        those not remembered are segmented: all ids in a row, and the number of
        ids, the score and the gap of each word."""
        if self.held > REMEMBERED:
            self.remembered, self.held = {}, 0
        new = [w for w in words if w not in self.remembered]
        self.remembered.update(zip(new, zip(*self.segment(list(map(spelled, new))))))
        self.held += sum(map(len, new))
        ids, score, gap = zip(*map(self.remembered.__getitem__, words)) if words else ((), (), ())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.frombuffer(b"".join(ids), np.int32), size, np.array(score, float), np.array(gap, float)

    def encode(self, column: pa.Array, n: int = BEST) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The ``n`` best segmentations of each text, or all if there are
        fewer: score and ids. A text without characters has one, without ids."""
        for _, data, offsets in text.chunks(column, CHUNK_BYTES):
            filled = np.diff(offsets) > 0
            # A text begins like a word, as after a space.
            data = np.insert(data, offsets[:-1][filled], 32)
            offsets = offsets + np.append(0, np.cumsum(filled))
            cut = data == 32
            cut |= data == 10
            cut[1:] |= data[:-1] == 10
            first = np.flatnonzero(cut)
            end = np.append(first[1:], len(data))
            by_text = np.searchsorted(first, offsets)
            _, sample, code = np.unique(text.byte_sequence(data).stretches(first, end), return_index=True, return_inverse=True)
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(first[sample].tolist(), end[sample].tolist())]
            flat, size, score, gap = self.recall(words)
            begin = np.cumsum(size) - size
            for a, b in zip(by_text[:-1], by_text[1:]):
                mine = code[a:b]
                length = size[mine]
                starts = np.cumsum(length) - length
                best = flat[np.repeat(begin[mine] - starts, length) + np.arange(int(length.sum()))]
                yield self._ranked(float(score[mine].sum()), best, mine, starts, words, gap, n)

    def _ranked(self, total: float, best: np.ndarray, mine: np.ndarray, starts: np.ndarray, words: list[bytes],
                gap: np.ndarray, n: int) -> list[tuple[float, np.ndarray]]:
        """Combine words' segmentations. Only the ``n - 1`` words that lose
        least by a change can differ from their best in the ``n`` best."""
        loss = gap[mine]
        close = np.arange(len(mine)) if len(mine) < n else np.argpartition(loss, n - 1)[:n - 1]
        close = np.sort(close[np.isfinite(loss[close])])
        ranked: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
        options = [self.further(spelled(words[mine[i]]), n) for i in close]
        for choices in options:
            ranked = heapq.nsmallest(n, ((lost + choices[0][0] - s, (*picked, k))
                                         for lost, picked in ranked for k, (s, _) in enumerate(choices)))
        out = []
        for lost, picked in ranked:
            parts, at = [], 0
            for i, choices, k in zip(close, options, picked):
                if k:
                    parts += [best[at:starts[i]], np.array(choices[k][1], np.int32)]
                    at = starts[i] + len(choices[0][1])
            out.append((total - lost, np.concatenate([*parts, best[at:]])))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that a segmentation spells."""
        length = self._length[ids]
        ends = np.cumsum(length)
        at = np.repeat(self._start[ids] - ends + length, length)
        return self._spelled[at + np.arange(len(at))].tobytes()[1:].decode()


def encode_documents(docs: DataFrame, model_path: str, n: int = BEST, with_ids: bool = True) -> DataFrame:
    """The ``n`` best segmentations of each row of ``docs`` (``doc_id``,
    ``text``): ``doc_id``, ``rank`` (from 1), ``score``, ``n_pieces``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``exact``
    (they decode to the text) and, if asked for, ``ids``.

    A null text is empty and has a single segmentation without pieces.
    Repeated rows are each returned; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_path)
        for batch in batches:
            rows: list[tuple] = []
            given = batch.column("text")
            for i, (doc, found) in enumerate(zip(batch.column("doc_id").to_pylist(), pieces.encode(given, n))):
                whole = given[i].as_py() or ""
                for rank, (score, ids) in enumerate(found, 1):
                    rows.append((doc, rank, score, len(ids), zlib.crc32(ids.astype("<i4").tobytes()),
                                 pieces.decode(ids) == whole, ids if with_ids else None))
                if len(rows) >= 2_000:
                    yield table(rows)
                    rows = []
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32())]
        names = ["doc_id", "rank", "score", "n_pieces", "ids_crc32", "exact", "ids"]
        columns = list(zip(*rows)) or [()] * len(names)
        keep = len(names) if with_ids else len(names) - 1
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[:keep], kinds)], names=names[:keep])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, rank int, score double, n_pieces long, ids_crc32 long, exact boolean" + ", ids array<int>" * with_ids)
