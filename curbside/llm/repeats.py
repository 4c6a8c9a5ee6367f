"""Where windows of a fixed width repeat across a corpus, without listing
every window.

Each window belongs to the anchor that its own content picks
(:func:`curbside.llm.text.anchored_runs`), so equal windows meet under one
anchor. The corpus is reduced to one row per run of windows with a common
anchor, about one for every ``(width - gram) / 2`` positions. Runs that are
equal as a whole are copies of each other, and one of them can stand for all.
Only runs that share an anchor but differ, at the edges of a repeated passage
or around an edit, need their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm import text

Reader = Callable[[np.ndarray, np.ndarray], tuple[text.Sequence, np.ndarray]]


def byte_reader(data: np.ndarray, offsets: np.ndarray) -> tuple[text.Sequence, np.ndarray]:
    return text.byte_sequence(data), offsets


def word_reader(data: np.ndarray, offsets: np.ndarray) -> tuple[text.Sequence, np.ndarray]:
    hashes, _, _, rows = text.words(data, offsets)
    return text.Sequence(hashes), rows


def anchored(docs: DataFrame, read: Reader, gram: int, width: int, within: DataFrame | None = None) -> DataFrame:
    """One row per run: ``anchor``, ``body`` (equal for equal runs),
    ``doc_id``, ``first`` and ``last`` window start in the document. Only
    windows that start in the ranges ``within`` take part, if given."""
    docs, limited = docs.select("doc_id", "text"), within is not None
    if limited:
        docs = docs.join(per_document(within), "doc_id")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, among = batch.column("doc_id"), None
            if limited:
                at, (begin, end) = range_columns(batch.column("ranges"))
            for row, data, offsets in text.chunks(batch.column("text")):
                values, offsets = read(data, offsets)
                if limited:
                    own = at[row:row + len(offsets)]
                    among = covered(offsets, own, begin[own[0]:own[-1]], end[own[0]:own[-1]], 1)
                anchor, body, first, last = text.anchored_runs(values, offsets, gram, width, among)
                doc = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [text.signed(anchor), text.signed(body), ids.take(pa.array(doc + row)),
                     pa.array((first - offsets[doc]).astype(np.int32)),
                     pa.array((last - offsets[doc]).astype(np.int32))],
                    names=["anchor", "body", "doc_id", "first", "last"])

    return docs.mapInArrow(
        runs, "anchor long, body long, doc_id long, first int, last int")


def without_repeated_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Drop rows that repeat the row before them in ``key`` and ``order``,
    which come from a document row that the input holds more than once."""
    before = Window.partitionBy(*key).orderBy(*order)
    same = F.lit(True)
    for c in order:
        same = same & F.lag(c).over(before).eqNullSafe(F.col(c))
    return rows.withColumn("_same", same).where("not _same").drop("_same")


def shared_runs(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs more than once, with ``earlier`` and
    ``later`` (an equal run stands before or after this one), ``mixed``
    (unequal runs share the anchor) and ``kinds`` (how many).

    One exchange and one sort serve all of these columns."""
    by_anchor = Window.partitionBy("anchor")
    ordered = by_anchor.orderBy("body", "doc_id", "first")
    equal = Window.partitionBy("anchor", "body").orderBy("doc_id", "first")
    single = without_repeated_rows(runs.repartition("anchor"), ["anchor", "body"], ["doc_id", "first"])
    return (single
            .withColumn("near", F.lag("first").over(ordered).isNotNull() | F.lead("first").over(ordered).isNotNull())
            .withColumn("earlier", F.lag("first").over(equal).isNotNull())
            .withColumn("later", F.lead("first").over(equal).isNotNull())
            .where("near").drop("near")
            .withColumn("kinds", F.count(F.when(~F.col("earlier"), 1)).over(by_anchor))
            .withColumn("mixed", F.col("kinds") > 1))


def per_document(ranges: DataFrame, *extra: str) -> DataFrame:
    """``ranges`` gathered to one row per document, which bounds each list by
    the document's own length."""
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", *extra)).alias("ranges"))


def range_columns(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Offsets per row and the flat fields of a column of range lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    return np.append(0, np.cumsum(lengths)), [x.to_numpy(zero_copy_only=False) for x in flat.flatten()]


def covered(offsets: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Which positions of the texts that ``offsets`` delimit lie in a window
    starting in ``[first, last]``. Text ``i`` owns the ranges from ``at[i]``
    to ``at[i + 1]``, whose positions count from its own start."""
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    change = np.zeros(offsets[-1] + 1, np.int32)
    limit = offsets[text_of + 1]
    np.add.at(change, np.minimum(first + offsets[text_of], limit), 1)
    np.add.at(change, np.minimum(last + width + offsets[text_of], limit), -1)
    return np.cumsum(change[:-1]) > 0


def expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges, and the range each comes from."""
    n = (last - first + 1).astype(np.int64)
    owner = np.repeat(np.arange(len(n)), n)
    return first[owner] + np.arange(len(owner)) - (np.cumsum(n) - n)[owner], owner


def windows_of(docs: DataFrame, ranges: DataFrame, read: Reader, width: int) -> DataFrame:
    """One row per window that starts in ``ranges``: ``window`` (hash of its
    content), ``doc_id``, ``start``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            at, (first, last) = range_columns(batch.column("ranges"))
            for row, data, offsets in text.chunks(batch.column("text")):
                values, offsets = read(data, offsets)
                rows = len(offsets) - 1
                mine = slice(at[row], at[row + rows])
                doc = np.repeat(np.arange(rows), np.diff(at[row:row + rows + 1]))
                start, owner = expand(first[mine].astype(np.int64), last[mine].astype(np.int64))
                place = start + offsets[doc[owner]]
                yield pa.RecordBatch.from_arrays(
                    [text.signed(values.stretches(place, place + width)), ids.take(pa.array(doc[owner] + row)),
                     pa.array(start.astype(np.int32))], names=["window", "doc_id", "start"])

    return (docs.select("doc_id", "text").join(per_document(ranges), "doc_id")
            .mapInArrow(hashed, "window long, doc_id long, start int"))
