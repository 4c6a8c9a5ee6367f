"""Packing tokenised documents into training sequences of a fixed length.

Every document is tokenised and ends with a separator. Only documents longer
than a sequence are cut. Pieces are dealt into large random groups that are
packed independently, which costs at most about one sequence per group.
Within a group, pieces go to the fullest sequence they fit; a local search
then moves and exchanges pieces between sequences that still have room, each
time making one of them fuller, until the emptiest can be dissolved.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.sources.sinks import materialize

LENGTH = 2048
SEPARATOR = 0
# Pieces packed together in one task, on average.
GROUP_PIECES = 50_000
# Text bytes whose distinct words are encoded together, and the number of
# words whose ids a task remembers.
CHUNK_BYTES = 2_000_000
KNOWN_WORDS = 500_000

# Characters after which a trailing mark is always a token of its own.
_ENDS_WITH_LETTER = "[a-zA-ZÀ-ÖØ-öø-ÿ]$"
_MARKS = ".,!?"


class WordTokenizer:
    """Token ids of whole texts by encoding each distinct word once.

    For tokenizers that drop white space and never join words across it.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among the known ones, after learning the rest."""
        if len(self._words) > KNOWN_WORDS:
            self._forget()
        at = pc.index_in(words, value_set=self._words)
        fresh = words.filter(pc.is_null(at))
        places = pc.fill_null(at, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = len(self._words) + np.arange(len(fresh))
        entries = self._encoded(fresh)
        sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(entries), np.uint32, int(sizes.sum())))
        self._sizes = np.append(self._sizes, sizes)
        self._words = pa.concat_arrays([self._words, fresh])
        return places

    def _encoded(self, words: pa.Array) -> list[list[int]]:
        """The ids of each word. Marks at its end are encoded apart, so that
        a word is encoded once whatever follows it."""
        lower = pc.ascii_lower(words)
        trimmed = pc.ascii_rtrim(lower, _MARKS)
        head = pc.if_else(pc.match_substring_regex(trimmed, _ENDS_WITH_LETTER), trimmed, lower).dictionary_encode()
        plain = pc.match_substring_regex(head.dictionary, "^[a-z]+$").to_numpy(zero_copy_only=False)
        items = head.dictionary.to_pylist()
        rest = iter(self._tokenizer.encode_batch_fast([w for w, p in zip(items, plain) if not p], add_special_tokens=False))
        tokenize = self._model.tokenize
        known = [[t.id for t in tokenize(w)] if p else next(rest).ids for w, p in zip(items, plain)]
        codes = head.indices.to_numpy()
        entries = [known[c] for c in codes.tolist()]
        marks = pc.binary_length(lower).to_numpy() - pc.binary_length(head.dictionary).to_numpy()[codes]
        marked, tails = np.flatnonzero(marks), {}
        for i, n, word in zip(marked.tolist(), marks[marked].tolist(), lower.take(pa.array(marked)).to_pylist()):
            tail = word[-n:]
            if tail not in tails:
                tails[tail] = self._tokenizer.encode(tail, add_special_tokens=False).ids
            entries[i] = entries[i] + tails[tail]
        return entries

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit integers; none for a null."""
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            before = size[at - 1] if at else 0
            end = max(int(np.searchsorted(size, before + CHUNK_BYTES, "right")), at + 1)
            yield from self._encode_chunk(texts.slice(at, end - at))
            at = end

    def _encode_chunk(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        counts = pc.list_value_length(split).to_numpy()
        coded = split.flatten().dictionary_encode()
        places = self._places(coded.dictionary)
        sizes, ids = self._sizes[places], self._ids
        begin = (np.cumsum(self._sizes) - self._sizes)[places]
        codes, at = coded.indices.to_numpy(), 0
        for n in counts.tolist():
            part = codes[at:at + n]
            length = sizes[part]
            shift = np.repeat(begin[part] - (np.cumsum(length) - length), length)
            yield ids[shift + np.arange(len(shift))]
            at += n


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, whose words stay known from one
    task to the next."""
    return WordTokenizer(path)


def pieces(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, separator: int = SEPARATOR) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(separator)).astype("<u4")
                for i, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    rows.append((doc, i, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5,
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece long, start long, length long, ids_crc32 long").withColumn("piece", F.col("piece").cast("int"))


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Put items, largest first, into the fullest bin that has room."""
    bins, room = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = length, len(bins)
            bins.append([])
        bins[b].append(i)
        if left > sizes[i]:
            insort(room, (left - sizes[i], b))
    return bins


class Openings:
    """What underfull bins could take in, found by size.

    A bin can take items of any size up to its room, or give one of its own
    items away for items that are larger by up to that room. The bins are
    listed under the largest size of each such opening, so one look over the
    sizes finds the best partner among all of them.
    """

    def __init__(self, bins: list[list[int]], sizes: list[int], length: int):
        self._bins, self._sizes, self._length = bins, sizes, length
        self._lists = [[] for _ in range(length + 1)]
        self._version = [0] * len(bins)
        # The most room of a bin with an opening up to each size.
        self._room = np.zeros(length + 1, np.int64)

    def _refresh(self, top: int) -> None:
        listed = self._lists[top]
        while listed and self._version[listed[0][1]] != listed[0][3]:
            heappop(listed)
        self._room[top] = -listed[0][0] if listed else 0

    def remove(self, b: int) -> None:
        """Take a bin out; call this before its items change."""
        room = self._length - sum(self._sizes[i] for i in self._bins[b])
        self._version[b] += 1
        for top in {room, *(room + self._sizes[i] for i in self._bins[b])}:
            self._refresh(top)

    def add(self, b: int) -> None:
        room = self._length - sum(self._sizes[i] for i in self._bins[b])
        if room:
            for size, i in {0: -1, **{self._sizes[i]: i for i in self._bins[b]}}.items():
                heappush(self._lists[room + size], (-room, b, i, self._version[b]))
                self._room[room + size] = max(self._room[room + size], room)

    def best(self, given: list[int]) -> tuple[int, list[int], int, int] | None:
        """The exchange of one or two of the ``given`` items that fills some
        bin most: the gain, these items, the bin, and its item that leaves for
        them (-1 for none)."""
        found = None
        for items in chain(((i,) for i in given), combinations(given, 2)):
            size = sum(self._sizes[i] for i in items)
            if size <= self._length:
                gains = self._room[size:] - np.arange(self._length + 1 - size)
                at = int(gains.argmax())
                if gains[at] > (found[0] if found else 0):
                    found = int(gains[at]), list(items), *self._lists[size + at][0][1:3]
        return found


def dissolve(bins: list[list[int]], sizes: list[int], length: int) -> list[list[int]]:
    """Empty underfull bins into the room of others.

    Each underfull bin in turn, the emptiest first, gives its items to fuller
    ones. A partner takes one in, or exchanges one of its own for one or two
    that are larger in sum. Every step makes the fuller bin of the two fuller,
    so the sum of squared fills grows and the search ends. It stops early when
    no packing could have fewer bins."""
    bins = [list(b) for b in bins if b]
    least, left = -(-sum(sizes) // length), len(bins)
    improved = True
    while improved and left > least:
        improved = False
        fill = [sum(sizes[i] for i in b) for b in bins]
        openings = Openings(bins, sizes, length)
        waiting = [(fill[b], b) for b in range(len(bins)) if 0 < fill[b] < length]
        for _, b in waiting:
            openings.add(b)
        heapify(waiting)
        while waiting and left > least:
            had, giver = heappop(waiting)
            if had != fill[giver]:
                continue
            openings.remove(giver)
            while bins[giver] and (step := openings.best(bins[giver])):
                gain, come, b, leaves = step
                openings.remove(b)
                bins[b] = [i for i in bins[b] if i != leaves] + come
                bins[giver] = [i for i in bins[giver] if i not in come] + [leaves] * (leaves >= 0)
                fill[b] += gain
                fill[giver] -= gain
                openings.add(b)
                heappush(waiting, (fill[b], b))
                improved = True
            left -= not bins[giver]
    return [b for b in bins if b]


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, length: int = LENGTH,
         separator: int = SEPARATOR, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in sequences of
    at most ``length`` tokens.

    Returns the columns of :func:`pieces` with ``sequence_id`` and ``offset``,
    the piece's place in that sequence. A null or empty text is a separator
    alone. A row that the input repeats is packed as often as it comes.
    Further columns are ignored.
    """
    cut = materialize(pieces(docs, tokenizer_path, length, separator), spark, "pieces")
    groups = max(1, -(-cut.count() // group_pieces))

    def place(table: pa.Table) -> pa.Table:
        # Plain pandas columns would round long ids beside a missing one.
        rows = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sizes = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for s, items in enumerate(dissolve(best_fit(sizes, length), sizes, length)):
            at = 0
            for i in items:
                sequence[i], offset[i] = s, at
                at += sizes[i]
        rows = rows.assign(sequence_id=sequence * groups + rows["part"], offset=offset).drop(columns="part")
        return pa.Table.from_pandas(rows, preserve_index=False)

    return (cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("part").applyInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                                 "sequence_id long, offset long"))
