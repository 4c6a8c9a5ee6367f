"""Removal of byte strings that occur more than once anywhere in a corpus.

Stretches that may hold a repeat are collected by the anchor they share and
indexed together: their suffixes are sorted, and the Burrows-Wheeler
transform of the collection is kept as runs. Inside a run, the longest match
of a position follows from that of the position before it, so matches are
measured at the ends of runs only and then streamed along the text. A
repetitive collection has few runs for its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import repeats, text
from curbside.sources.sinks import materialize

WIDTH = 200
GRAM = 32
# Bytes that one index covers; an index holds whole anchors.
INDEX_BYTES = 2_000_000
# An anchor with more unequal surroundings than this is not indexed in one
# task: its windows are compared through an exchange instead.
INDEXED_KINDS = 20_000


def suffix_order(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, each ending with its own stretch, in
    order; equal suffixes in order of position."""
    n, longest = len(data), int(np.diff(offsets).max(initial=0))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    key = np.zeros(n, np.int64)
    symbols = np.zeros(n + 7, np.int64)
    symbols[:n] = data.astype(np.int64) + 1
    for i in range(7):
        key = (key << 9) | np.where(left > i, symbols[i:i + n], 0)
    order, length = np.argsort(key, kind="stable"), 7
    while True:
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.append(1, 1 + np.cumsum(ranked[1:] != ranked[:-1]))
        if length >= longest or rank[order[-1]] == n:
            return order
        after = np.zeros(n, np.int64)
        inside = np.flatnonzero(left > length)
        after[inside] = rank[inside + length]
        key = rank * (n + 1) + after
        order, length = np.argsort(key, kind="stable"), 2 * length


def common_prefix(values: text.Sequence, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of each pair of positions, up to
    ``limit``, by bisection on hashes."""
    low, high = np.zeros_like(limit), limit.copy()
    while np.any(low < high):
        middle = (low + high + 1) // 2
        equal = values.stretches(a, a + middle) == values.stretches(b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def longest_matches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each position of the stretches that ``offsets`` delimit, how many
    bytes from there also occur at another position of the collection."""
    n = len(data)
    if n < 2:
        return np.zeros(n, np.int64)
    order = suffix_order(data, offsets)
    before = np.append(0, data[:-1].astype(np.int64) + 1)
    before[offsets[:-1][np.diff(offsets) > 0]] = -1
    transform = before[order]
    ends = (transform[1:] != transform[:-1]) | (transform[1:] < 0)
    sampled = np.flatnonzero(ends)
    upper, lower = order[sampled], order[sampled + 1]
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    common = common_prefix(text.byte_sequence(data), upper, lower, np.minimum(left[upper], left[lower]))
    position, best = np.arange(n), np.zeros(n, np.int64)
    for sample in (upper, lower):
        reach = np.zeros(n, np.int64)
        reach[sample] = common + sample
        best = np.maximum(best, np.maximum.accumulate(reach) - position)
    return best


def repeated_windows(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Ranges ``first``..``last`` of byte positions per ``doc_id`` at which a
    string of ``width`` bytes starts that also starts somewhere else."""
    docs = docs.where("doc_id is not null")
    gram = min(GRAM, width)
    shared = materialize(
        repeats.shared_runs(repeats.anchored(docs, repeats.byte_reader, gram, width))
        .where("earlier or later or mixed")
        .select("anchor", "doc_id", "first", "last", "kinds", "earlier",
                (F.col("earlier") | F.col("later")).alias("copied")), spark, "shared")
    unequal = shared.where("not earlier and kinds > 1")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, (first, last, anchor) = repeats.range_columns(batch.column("ranges"))
            texts = batch.column("text").cast(pa.binary())
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                raw, mine = texts[i].as_py() or b"", slice(at[i], at[i + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[mine]), pa.array(np.full(at[i + 1] - at[i], doc)), pa.array(first[mine]),
                     pa.array([raw[a:b + width] for a, b in zip(first[mine].tolist(), last[mine].tolist())], pa.binary())],
                    names=["anchor", "doc_id", "first", "body"])

    def matched(doc: list, first: list, body: list) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(body), np.uint8)
        offsets = np.append(0, np.cumsum([len(x) for x in body]))
        hit = np.flatnonzero(longest_matches(data, offsets) >= width)
        owner = np.searchsorted(offsets, hit, "right") - 1
        fresh = np.ones(len(hit), bool)
        fresh[1:] = (np.diff(hit) > 1) | (np.diff(owner) > 0)
        head = np.flatnonzero(fresh)
        tail = np.append(head[1:], len(hit)) - 1 if len(hit) else head
        base = np.asarray(first, np.int64)[owner[head]] - offsets[owner[head]]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(doc, np.int64)[owner[head]]), pa.array((hit[head] + base).astype(np.int32)),
             pa.array((hit[tail] + base).astype(np.int32))], names=["doc_id", "first", "last"])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, first, body, held, current = [], [], [], 0, None
        for batch in batches:
            for a, d, f, b in zip(*[c.to_pylist() for c in batch.columns]):
                if a != current and held >= INDEX_BYTES:
                    yield matched(doc, first, body)
                    doc, first, body, held = [], [], [], 0
                current = a
                doc.append(d)
                first.append(f)
                body.append(b)
                held += len(b)
        if body:
            yield matched(doc, first, body)

    by_index = (docs.select("doc_id", "text")
                .join(repeats.per_document(unequal.where(F.col("kinds") <= INDEXED_KINDS), "anchor"), "doc_id")
                .mapInArrow(stretches, "anchor long, doc_id long, first int, body binary")
                .dropDuplicates(["anchor", "doc_id", "first"])
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(indexed, "doc_id long, first int, last int"))

    crowded = repeats.without_repeated_rows(
        repeats.windows_of(docs, unequal.where(F.col("kinds") > INDEXED_KINDS), repeats.byte_reader, width),
        ["window"], ["doc_id", "start"])
    order = Window.partitionBy("window").orderBy("doc_id", "start")
    by_exchange = (crowded
                   .withColumn("again", F.lag("start").over(order).isNotNull() | F.lead("start").over(order).isNotNull())
                   .where("again")
                   .select("doc_id", F.col("start").alias("first"), F.col("start").alias("last")))
    return (shared.where("copied").select("doc_id", "first", "last")
            .unionByName(by_index).unionByName(by_exchange))


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, width: int = WIDTH, with_text: bool = True) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the bytes of their UTF-8 form
    that a repeated string of ``width`` bytes covers: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` of the
    remaining bytes end to end and, if asked for, ``text``: the remaining
    bytes as text, without characters that a cut left incomplete.

    Matches never cross documents, may overlap and may lie in one document. A
    null text is empty; texts shorter than ``width`` bytes stay whole. Rows
    that repeat a document's id and text count as one document and are all
    returned; documents without an id stay whole. Further columns of ``docs``
    are left out.
    """
    docs = docs.select("doc_id", "text")
    ranges = repeats.per_document(repeated_windows(spark, docs, width))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, (first, last) = repeats.range_columns(batch.column("ranges"))
            for row, data, offsets in text.chunks(batch.column("text")):
                rows = len(offsets) - 1
                mine = slice(at[row], at[row + rows])
                gone = repeats.covered(offsets, at[row:row + rows + 1], first[mine], last[mine], width)
                count = np.append(0, np.cumsum(gone))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = offsets[:-1][np.diff(offsets) > 0]
                opens[inner] = gone[inner]
                spans = np.append(0, np.cumsum(opens))
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                columns = {"doc_id": batch.column("doc_id").slice(row, rows), "n_bytes": pa.array(np.diff(offsets)),
                           "n_removed": pa.array(np.diff(count[offsets])), "n_spans": pa.array(np.diff(spans[offsets])),
                           "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())}
                if with_text:
                    columns["text"] = pa.array([x.decode(errors="ignore") for x in kept], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.join(ranges, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * with_text)
