"""Words, rolling hashes and content-defined anchors of Arrow text columns.

Everything here works on a whole Arrow batch at once with numpy, inside a
Spark task. A word is a run of bytes other than space and the control
characters 0x09-0x0D; UTF-8 never uses those bytes inside a character.

Sequences are hashed with a polynomial over 64-bit values whose prefix sums
give the hash of any stretch in constant time. All hashes are finished with a
bit mixer. Equal stretches always have equal hashes; unequal ones collide
with a probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at once; one longer text is handled on its own.
CHUNK_BYTES = 250_000
# Rows of a batch that are copied at once.
CHUNK_ROWS = 500

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but letters, digits and the bytes of characters beyond ASCII.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(kind: str, factor: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 2 * len(_powers[kind])), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


class Sequence:
    """Hashes of any stretches of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * _power("up", _BASE, self.size), out=self._sums[1:])

    def stretches(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the values in ``[first, end)`` for each pair."""
        raw = (self._sums[end] - self._sums[first]) * _power("down", _INVERSE, self.size + 1)[first]
        return mix(raw + (end - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def windows(self, length: int) -> np.ndarray:
        """Hash of each window of ``length`` consecutive values."""
        n = max(self.size - length + 1, 0)
        raw = (self._sums[length:length + n] - self._sums[:n]) * _power("down", _INVERSE, self.size + 1)[:n]
        return mix(raw + np.uint64(length * 0xD6E8FEB86659FD93 % (1 << 64)))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: index of
    the first row, the texts' bytes end to end, and the rows' offsets in them
    (one more than rows). A null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for start in range(0, len(column), CHUNK_ROWS):
        part = column.slice(start, CHUNK_ROWS).cast(pa.large_string())
        part = part.fill_null("") if part.null_count else part
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            end = max(int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1, row + 1)
            yield start + row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end


def word_places(data: np.ndarray, offsets: np.ndarray,
                gaps: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end byte of each word of a chunk, and the texts' offsets
    in the list of words. ``gaps`` says for each byte value whether it
    separates words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    gap = np.empty(len(data) + 1, bool)
    gap[:-1] = gaps[data]
    gap[-1] = True
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    inside = ~gap[:-1]
    before = cut[:-1].copy()
    before[1:] |= gap[:-2]
    first = np.flatnonzero(inside & before)
    end = np.flatnonzero(inside & (gap[1:] | cut[1:])) + 1
    return first, end, np.searchsorted(first, offsets)


def byte_sequence(data: np.ndarray, lower: bool = False) -> Sequence:
    """The bytes as a sequence; ``lower`` folds A-Z."""
    return Sequence(_BYTE_VALUES[_LOWER[data] if lower else data])


def words(data: np.ndarray, offsets: np.ndarray,
          lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a chunk's words, followed by their places."""
    first, end, by_text = word_places(data, offsets)
    return byte_sequence(data, lower).stretches(first, end), first, end, by_text


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Whether a window of ``width`` values that starts here stays inside its
    text, for each position of the sequence that ``offsets`` cut into texts."""
    change = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(change, np.maximum(offsets[1:] - width + 1, offsets[:-1]), 1)
    np.add.at(change, offsets[1:], -1)
    return np.cumsum(change[:-1]) == 0


def anchored_runs(values: Sequence, offsets: np.ndarray, gram: int, width: int,
                  among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Share all windows of ``width`` values out to anchors.

    A window's anchor is its ``gram`` of the smallest hash, the leftmost of
    equals, so equal windows have equal anchors at equal places wherever they
    stand. Consecutive windows with one anchor form a run. Returns per run:
    the anchor's hash, a hash of all that the run's windows cover (with the
    anchor's place in it), the first and the last window start. ``among`` says
    of each position whether a window that starts there takes part.
    """
    valid = window_starts(offsets, width) if values.size >= width else np.zeros(0, bool)
    starts = np.flatnonzero(valid if among is None or not len(valid) else valid & among)
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty
    grams = values.windows(gram)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach, size = width - gram + 1, 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < reach:
        least = np.minimum(least[:size - reach], least[reach - size:])
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(fresh)
    first, last, anchor = starts[at], starts[np.append(at[1:], len(starts)) - 1], anchor[at]
    body = mix(values.stretches(first, last + width) + (anchor - first).astype(np.uint64))
    # Text that repeats itself gives equal runs in a row. All but the first of
    # them are one run here: each of its windows repeats one of the first.
    equal = np.zeros(len(at) + 1, bool)
    equal[1:-1] = (body[1:] == body[:-1]) & (first[1:] == last[:-1] + 1)
    opens = ~(equal[:-1] & np.append(False, equal[:-2]))
    closes = ~(equal[1:] & equal[:-1])
    return grams[anchor][opens], body[opens], first[opens], last[closes]


def signed(h: np.ndarray) -> pa.Array:
    """Hashes as 64-bit signed integers, the type Spark has for them."""
    return pa.array(h.view(np.int64))
