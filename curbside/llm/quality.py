"""Quality scores of documents, learned from good examples and unlabelled text.

Good documents are easy to name; bad ones come in too many kinds to collect.
The classifier therefore learns from trusted good documents and from a plain
sample of the corpus, which holds both. With the share of good documents in
the corpus, the loss over the unlabelled sample less that over the good ones
estimates the loss over the bad ones. That estimate must not fall below zero:
where it does, the model has begun to learn the sample by heart, and the step
is taken back.

A text is described by measures of its style, such as the share of capitals or
of repeated words, so the scores hold for any language. Each measure is cut
into ranges of equal use with a weight of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import text

THRESHOLD = 0.5
# Good and unlabelled documents to learn from, at most, of each.
FIT_ROWS = 40_000
RANGES = 16
STEPS, RATE, SHRINK = 300, 0.1, 1e-4

MEASURES = ("words", "word_length", "different_words", "repeats_word_before", "words_without_letters", "marked_words",
            "capitals", "digits", "beyond_ascii", "marks", "sentence_ends", "line_ends", "same_lines")

_IS = {name: np.array([test(chr(b)) for b in range(128)] + [False] * 128) for name, test in {
    "capitals": str.isupper, "digits": str.isdigit, "sentence_ends": ".!?".__contains__, "line_ends": "\n".__eq__,
    "marks": lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:!?'\"()-"}.items()}
_IS["beyond_ascii"] = np.arange(256) >= 128


def shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def repeated(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many of each text's hashes stood in it before."""
    order = np.lexsort((hashes, owner))
    again = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return np.bincount(owner[order][1:][again], minlength=texts)


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """:data:`MEASURES` of each text of a chunk, one row per text."""
    texts = len(offsets) - 1
    letters = text.byte_sequence(data)
    first, end, by_text = text.word_places(data, offsets)
    words, owner = letters.stretches(first, end), np.repeat(np.arange(texts), np.diff(by_text))
    count = np.diff(by_text)

    def per_text(hits: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(hits))[places])

    sizes = np.diff(offsets)
    named = {name: shares(per_text(table[data], offsets), sizes) for name, table in _IS.items()}
    after = np.zeros(len(words), bool)
    after[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    plain = np.append(0, np.cumsum(~text.NOT_LETTERS[data]))
    marked = np.zeros(len(words), bool)
    long = end - first > 2
    marked[long] = text.NOT_LETTERS[data[end[long] - 1]] & text.NOT_LETTERS[data[end[long] - 2]]
    newline = np.zeros(256, bool)
    newline[10] = True
    line_first, line_end, by_line = text.word_places(data, offsets, newline)
    lines = np.diff(by_line)
    named |= {
        "words": np.log1p(count), "word_length": shares(per_text(end - first, by_text), count),
        "different_words": 1 - shares(repeated(words, owner, texts), count),
        "repeats_word_before": shares(per_text(after, by_text), count),
        "words_without_letters": shares(per_text(plain[end] == plain[first], by_text), count),
        "marked_words": shares(per_text(marked, by_text), count),
        "same_lines": shares(repeated(letters.stretches(line_first, line_end), np.repeat(np.arange(texts), lines), texts), lines)}
    return np.stack([named[name] for name in MEASURES], 1).astype(np.float32)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``measures`` of each row of ``docs`` (``doc_id``,
    ``text``). A null text counts as empty. Further columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text.chunks(batch.column("text")):
                found = describe(data, offsets)
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(MEASURES), dtype=np.int32), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(found)), lists], names=["doc_id", "measures"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, measures array<float>")


@dataclass
class Model:
    """The limits between the ranges of each measure, and a weight per range."""

    limits: list[np.ndarray]
    weights: np.ndarray
    bias: float

    def ranges(self, measures: np.ndarray) -> np.ndarray:
        """The weight that applies to each measure."""
        return np.stack([i * RANGES + np.searchsorted(limits, measures[:, i], "right") for i, limits in enumerate(self.limits)], 1)

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return sigmoid(self.bias + self.weights[self.ranges(measures)].sum(1))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def descend(model: Model, good: np.ndarray, mixed: np.ndarray, share: float | None) -> Model:
    """Fit the weights. With the ``share`` of good documents this minimises the
    non-negative risk; without, it tells ``good`` from ``mixed`` documents."""
    g, m = model.ranges(good), model.ranges(mixed)
    size = len(model.weights)
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)

    def slope(rows: np.ndarray, each: np.ndarray) -> np.ndarray:
        """Mean over the rows of what ``each`` adds to the slope of its weights."""
        return np.append(np.bincount(rows.ravel(), np.repeat(each, rows.shape[1]), size), each.sum()) / len(rows)

    for step in range(1, STEPS + 1):
        zg, zm = weights[g].sum(1) + weights[-1], weights[m].sum(1) + weights[-1]
        pg, pm = sigmoid(zg), sigmoid(zm)
        # Slopes of the loss if all were good, and if all were bad.
        as_good, as_bad, mixed_bad = slope(g, pg - 1), slope(g, pg), slope(m, pm)
        if share is None:
            change = as_good + mixed_bad
        else:
            bad_risk = np.logaddexp(0, zm).mean() - share * np.logaddexp(0, zg).mean()
            change = share * as_good + mixed_bad - share * as_bad if bad_risk >= 0 else share * as_bad - mixed_bad
        change[:-1] += SHRINK * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(model.limits, weights[:-1], float(weights[-1]))


def share_of_good(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good documents behind the scores ``mixed``, given scores of
    good ones. Above a high score nearly all documents are good, so the shares
    of both sets above it stand in that proportion. The score is chosen where
    the proportion is least, with an allowance for chance."""
    limits = np.unique(good)
    above_good = 1 - np.searchsorted(np.sort(good), limits) / len(good)
    above_mixed = 1 - np.searchsorted(np.sort(mixed), limits) / len(mixed)
    chance = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(len(mixed)))
    best = np.argmin((above_mixed + chance) / np.maximum(above_good, 1e-9))
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def fit(good: np.ndarray, mixed: np.ndarray) -> Model:
    """Learn from the measures of good documents and of unlabelled ones. Where
    there are none of either, every text scores one half."""
    if not len(good) or not len(mixed):
        return Model([np.zeros(0)] * len(MEASURES), np.zeros(RANGES * len(MEASURES)), 0.0)
    both = np.concatenate([good, mixed])
    model = Model([np.unique(np.quantile(column, np.linspace(0, 1, RANGES + 1)[1:-1])) for column in both.T],
                  np.zeros(RANGES * len(MEASURES)), 0.0)
    # One half tells the sets apart, and the other half gives the share.
    telling = descend(model, good[::2], mixed[::2], None)
    share = share_of_good(telling.scores(good[1::2]), telling.scores(mixed[1::2])) if len(good) > 1 and len(mixed) > 1 else 0.5
    return descend(model, good, mixed, share)


def sample(measures: DataFrame, rows: int = FIT_ROWS) -> np.ndarray:
    """``measures`` of up to ``rows`` documents, chosen by a hash of their ids."""
    few = measures.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("measures").toPandas()["measures"]
    return np.stack(few) if len(few) else np.zeros((0, len(MEASURES)), np.float32)


def score(measures: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) of each row
    that :func:`measured` gave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("measures").flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(values))], names=["doc_id", "score"])

    return measures.mapInArrow(run, "doc_id long, score double")
