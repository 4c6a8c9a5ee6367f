"""Removal of word passages that already occurred earlier in the corpus.

The search doubles its length level by level. It starts with short sequences
of words. A window stays a candidate only while the sequence that stands for
it occurs more than once; then one of twice the length does, up to the whole
window. The search ends when no candidates are left. Of each repeated window,
the occurrence with the smallest document id and position stays; every word
that a later occurrence covers goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.llm import repeats, text
from curbside.sources.sinks import materialize

WIDTH = 20


def later_windows(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Ranges ``first``..``last`` of window starts per ``doc_id`` whose window
    of ``width`` words also starts earlier.

    Consecutive windows that share a sequence form a run. A run that equals an
    earlier one as a whole is settled at its level. Those that share their
    sequence but differ go on to the next, where a run is shorter; at full
    length it is one window.
    """
    docs = docs.where("doc_id is not null")
    length, candidates, settled = max(width // 4, 1), None, []
    while True:
        shared = repeats.shared_runs(repeats.anchored(docs, repeats.word_reader, length, width, candidates))
        level = materialize(shared.where("earlier or mixed").select("doc_id", "first", "last", "earlier"), spark,
                            f"repeated-{length}-words")
        settled.append(level.where("earlier").select("doc_id", "first", "last"))
        candidates = level.where("not earlier")
        if length == width or candidates.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        length = min(2 * length, width)


def remove_repeats(spark: SparkSession, docs: DataFrame, width: int = WIDTH, with_text: bool = True,
                   carried: Sequence[str] = ()) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the words that a repeated
    passage of ``width`` words covers: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` of the kept words joined by one space and, if asked for,
    ``text``: those joined words, or the text as it was where nothing goes.

    A null text has no words and stays null; texts shorter than ``width``
    words stay whole. Rows that repeat a document's id and text count as one
    document and are all returned; documents without an id stay whole.
    Each row keeps the further columns of ``docs`` named in ``carried``, as the
    fields of a column ``row``, so that their names can be any.
    """
    docs = docs.select("doc_id", "text", *[F.struct(*[docs[c] for c in carried]).alias("row")] * bool(carried))
    ranges = repeats.per_document(later_windows(spark, docs.select("doc_id", "text"), width))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, (first, last) = repeats.range_columns(batch.column("ranges"))
            given = batch.column("text")
            for row, data, offsets in text.chunks(given):
                rows = len(offsets) - 1
                _, begin, end, by_text = text.words(data, offsets)
                mine = slice(at[row], at[row + rows])
                gone = repeats.covered(by_text, at[row:row + rows + 1], first[mine], last[mine], width)
                removed = np.diff(np.append(0, np.cumsum(gone))[by_text])
                raw, texts, digests = data.tobytes(), given.slice(row, rows).to_pylist() if with_text else [], []
                for i in range(rows):
                    if removed[i]:
                        kept = by_text[i] + np.flatnonzero(~gone[by_text[i]:by_text[i + 1]])
                        joined = b" ".join([raw[b:e] for b, e in zip(begin[kept].tolist(), end[kept].tolist())])
                        if with_text:
                            texts[i] = joined.decode()
                    else:
                        joined = b" ".join(raw[offsets[i]:offsets[i + 1]].split())
                    digests.append(hashlib.sha256(joined).hexdigest())
                columns = {"doc_id": batch.column("doc_id").slice(row, rows), "n_words": pa.array(np.diff(by_text)),
                           "n_removed": pa.array(removed), "kept_sha256": pa.array(digests, pa.string())}
                if with_text:
                    columns["text"] = pa.array(texts, pa.string())
                if carried:
                    columns["row"] = batch.column("row").slice(row, rows)
                yield pa.RecordBatch.from_pydict(columns)

    made = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    return docs.join(ranges, "doc_id", "left").mapInArrow(
        cut, StructType(StructType.fromDDL(made).fields + docs.schema.fields[2:]))
