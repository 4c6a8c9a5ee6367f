"""Finding licence notices in documents, paragraph by paragraph.

A paragraph is a single line, or all lines up to one without words, since
notices are often wrapped. A logistic regression over word n-grams names the
licence family of each paragraph or calls it unknown. It is trained on variations of short template
notices and on ordinary paragraphs of the corpus. Held-out examples scale its
probabilities, so that a probability of 0.9 is right nine times in ten. A
comparison with the family's templates then confirms the name.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import text

# Short notices by which documents state each licence family.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License."),
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License."),
    "LGPL": ("Licensed under the GNU Lesser General Public License, version 2.1.",),
    "AGPL": ("Licensed under the GNU Affero General Public License, version 3.",),
    "BSD": ("Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY": ("Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.",
                 "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0": ("Dedicated to the public domain under CC0 1.0.",),
    "Proprietary": ("All rights reserved.", "No part of this work may be reproduced without written permission."),
}
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *TEMPLATES)
NGRAM = 3
# Variations of each template, and ordinary paragraphs, to train on.
VARIATIONS = 60
ORDINARY = 3_000
# Documents whose paragraphs are the ordinary ones.
FIT_DOCUMENTS = 200
# Least share of a template's n-grams that confirms a family.
CONFIRMED = 0.5

# Places and the n-grams they hold, pair by pair.
Hits = tuple[np.ndarray, np.ndarray]


def paragraphs(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, text.Sequence, np.ndarray]]:
    """Lines of each text, for runs of rows: first row, number of rows, the row
    of each line, its place in the text, the words and the lines' offsets."""
    for row, data, offsets in text.chunks(column):
        cuts = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
        first, end, by_line = text.word_places(data, cuts, text.NOT_LETTERS)
        doc = np.searchsorted(offsets, cuts[:-1], "right") - 1
        line = np.arange(len(doc)) - np.searchsorted(doc, doc)
        yield row, len(offsets) - 1, doc, line, text.Sequence(text.byte_sequence(data, lower=True).stretches(first, end)), by_line


def ngrams(words: text.Sequence, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and hash of each run of one to :data:`NGRAM` words in a line."""
    for n in range(1, NGRAM + 1):
        if words.size >= n:
            start = np.flatnonzero(text.window_starts(offsets, n))
            yield start, words.windows(n)[start]


def _known() -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """All n-grams of the templates in order, and those of each template."""
    each = []
    for family, notices in TEMPLATES.items():
        for notice in notices:
            for _, _, _, _, words, offsets in paragraphs(pa.array([notice])):
                each.append((FAMILIES.index(family), np.concatenate([h for _, h in ngrams(words, offsets)])))
    vocabulary = np.unique(np.concatenate([h for _, h in each]))
    return vocabulary, [(f, np.unique(np.searchsorted(vocabulary, h))) for f, h in each]


@dataclass
class Classifier:
    """Weights of each family for each known n-gram."""

    vocabulary: np.ndarray
    templates: list[tuple[int, np.ndarray]]
    weights: np.ndarray
    bias: np.ndarray
    scale: float = 1.0

    def hits(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Hits, np.ndarray, Hits]]:
        """Known n-grams, for runs of rows: first row, number of rows, row and
        place of each line, the line and n-gram of each hit within a line, the
        first line of each line's paragraph, and that line and the n-gram of
        each hit within a paragraph of several lines."""
        likely = np.zeros(1 << 16, bool)
        likely[self.vocabulary >> np.uint64(48)] = True
        for row, rows, doc, line, words, offsets in paragraphs(column):
            worded = np.diff(offsets) > 0
            begins = line == 0
            begins[1:] |= ~worded[:-1]
            begin = np.flatnonzero(begins)
            first = begin[np.cumsum(begins) - 1]
            several = np.bincount(first[worded], minlength=len(line)) > 1
            in_line, in_several = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for n, (start, h) in enumerate(ngrams(words, np.append(offsets[begin], offsets[-1])), 1):
                maybe = likely[h >> np.uint64(48)]
                start, h = start[maybe], h[maybe]
                at = np.minimum(np.searchsorted(self.vocabulary, h), len(self.vocabulary) - 1)
                right = self.vocabulary[at] == h
                start, gram = start[right], at[right]
                place = np.searchsorted(offsets, start, "right") - 1
                whole = start + n <= offsets[place + 1]
                in_line.append(place[whole] * len(self.vocabulary) + gram[whole])
                wrapped = several[first[place]]
                in_several.append(first[place[wrapped]] * len(self.vocabulary) + gram[wrapped])
            lines, paragraph = (np.divmod(np.unique(np.concatenate(p)), len(self.vocabulary)) for p in (in_line, in_several))
            yield row, rows, doc, line, lines, first, paragraph

    def probabilities(self, lines: np.ndarray, hit: np.ndarray, n: int) -> np.ndarray:
        logits = np.stack([np.bincount(lines, w[hit], n) + b for w, b in zip(self.weights, self.bias)], 1) * self.scale
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def template_share(self, family: int, grams: np.ndarray) -> float:
        """The largest share of a template of the family that a line holds."""
        return max((len(np.intersect1d(t, grams)) / len(t) for f, t in self.templates if f == family), default=0.0)

    def notices(self, at: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of the places ``at`` with the n-grams ``hit``, those more likely a
        notice than not: place, family, probability and template share."""
        some, index = np.unique(at, return_inverse=True)
        chance = self.probabilities(index, hit, len(some))
        best = chance.argmax(axis=1)
        ends = np.searchsorted(index, np.arange(len(some) + 1))
        found = np.flatnonzero((best > 0) & (chance.max(axis=1) >= 0.5))
        share = np.array([self.template_share(best[i], hit[ends[i]:ends[i + 1]]) for i in found], float)
        return some[found], best[found], chance.max(axis=1)[found], share


def examples(ordinary: list[str]) -> list[tuple[str, int]]:
    """Templates with words lost, added and changed around, and ordinary
    paragraphs, with their families."""
    rng = random.Random(0)
    other = [w for p in ordinary for w in p.split()] or ["text"]
    made = [(p, 0) for p in ordinary] + [("", 0)]
    for family, notices in TEMPLATES.items():
        for notice in notices:
            words = notice.split()
            for i in range(VARIATIONS):
                kept = [w for w in words if rng.random() > 0.08 * (i % 3)] or words
                around = [rng.choice(other) for _ in range(rng.choice([0, 0, 3, 12]))]
                cut = rng.randint(0, len(around))
                made.append((" ".join(around[:cut] + kept + around[cut:]), FAMILIES.index(family)))
            # Single words of a notice say little about a licence.
            made += [(" ".join(rng.sample(other, min(8, len(other))) + [w]), 0) for w in words]
    rng.shuffle(made)
    return made


def fit(spark: SparkSession, docs: DataFrame) -> Classifier:
    """Train on the templates and on up to :data:`ORDINARY` paragraphs of
    :data:`FIT_DOCUMENTS` documents that a hash of their ids chooses."""
    few = docs.where("text is not null").select("doc_id", "text").orderBy(F.xxhash64("doc_id")).limit(FIT_DOCUMENTS)
    lines = few.select(F.explode(F.split("text", "\n")).alias("line")).orderBy(F.xxhash64("line")).limit(ORDINARY)
    ordinary = lines.toPandas()["line"].tolist()
    vocabulary, templates = _known()
    model = Classifier(vocabulary, templates, np.zeros((len(FAMILIES), len(vocabulary))), np.zeros(len(FAMILIES)))

    def described(rows: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
        flat = [(p.replace("\n", " "), y) for p, y in rows]
        lines, grams, n = [], [], 0
        for _, rows_, doc, _, (line, hit), _, _ in model.hits(pa.array([p for p, _ in flat], pa.string())):
            lines.append(doc[line] + n)
            grams.append(hit)
            n += rows_
        return np.concatenate(lines), np.concatenate(grams), n, np.array([y for _, y in flat])

    # Corpus paragraphs that hold a whole notice are no examples of ordinary text.
    lines, hit, n, _ = described([(p, 0) for p in ordinary]) if ordinary else (np.zeros(0, int), np.zeros(0, int), 0, None)
    ends = np.searchsorted(lines, np.arange(n + 1))
    plain = [p for i, p in enumerate(ordinary)
             if all(model.template_share(f, hit[ends[i]:ends[i + 1]]) < CONFIRMED for f in range(1, len(FAMILIES)))]
    made = examples(plain)
    held = len(made) // 5
    lines, hit, n, family = described(made[held:])
    ends = np.searchsorted(lines, np.arange(n + 1))
    rows = spark.createDataFrame([(float(y), [str(g) for g in hit[a:b]]) for y, a, b in zip(family, ends[:-1], ends[1:])],
                                 "label double, terms array<string>").repartition(4)
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(vocabulary))], "terms", "features")
    fitted = LogisticRegression(family="multinomial", maxIter=60, regParam=1e-3, elasticNetParam=0.1,
                                standardization=False).fit(vectors.transform(rows))
    model.weights, model.bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()

    lines, hit, n, family = described(made[:held])
    losses = {}
    for scale in np.geomspace(0.25, 8, 21):
        model.scale = float(scale)
        losses[model.scale] = -np.log(model.probabilities(lines, hit, n)[np.arange(n), family] + 1e-12).mean()
    model.scale = min(losses, key=losses.get)
    return model


def find_licenses(docs: DataFrame, model: Classifier) -> DataFrame:
    """One row per paragraph of ``docs`` (``doc_id``, ``text``) that is more
    likely a licence notice than not: ``doc_id``, ``paragraph`` (line of the
    text where it begins, from 0), ``family``, ``probability``,
    ``template_share`` and ``confirmed``. A paragraph of several lines is
    returned as a whole only if no line of it is confirmed for its family, and
    then instead of such lines.

    Null and empty texts give no rows; repeated rows give theirs each time.
    Further columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, _, doc, line, lines, first, several in model.hits(batch.column("text")):
                single, wrapped = model.notices(*lines), model.notices(*several)
                stated = first[single[0]] * len(FAMILIES) + single[1]
                whole = wrapped[0] * len(FAMILIES) + wrapped[1]
                sure = wrapped[3] >= CONFIRMED
                added = ~np.isin(whole, stated[single[3] >= CONFIRMED]) & (sure | ~np.isin(whole, stated))
                kept = ~np.isin(stated, whole[added])
                place, family, chance, share = (np.append(s[kept], w[added]) for s, w in zip(single, wrapped))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(doc[place] + row)), pa.array(line[place]),
                     pa.array([FAMILIES[f] for f in family], pa.string()), pa.array(chance),
                     pa.array(share, pa.float64()), pa.array(share >= CONFIRMED, pa.bool_())],
                    names=["doc_id", "paragraph", "family", "probability", "template_share", "confirmed"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, paragraph long, family string, probability double, template_share double, confirmed boolean")
