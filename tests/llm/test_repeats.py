"""Repeated passages against brute force on small texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from curbside.llm import runlength, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["ab", "é", "cd,", "ef", "x", "yz!", "ñandú", "q r"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 40))) for _ in range(6)]
    rows = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "la " * 300, 5: "aaaa" * 100}
    for i in range(6, 70):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) if rng.random() < 0.5 else rng.choice(passages)
                 for _ in range(rng.randint(1, 6))]
        rows[i] = rng.choice(["\n", " ", "  "]).join(parts)
    rows[70] = rows[71] = rows[20]
    return rows


def frame(spark, texts):
    return spark.createDataFrame([(k, v, "extra") for k, v in texts.items()], "doc_id long, text string, ranges string")


@pytest.mark.parametrize("width", [1, 6, 20])
def test_later_word_windows_go(spark, texts, width):
    words = {k: WORD.findall(v or "") for k, v in sorted(texts.items())}
    seen, gone = set(), {k: set() for k in words}
    for k, w in words.items():
        for s in range(len(w) - width + 1):
            window = tuple(w[s:s + width])
            if window in seen:
                gone[k] |= set(range(s, s + width))
            seen.add(window)
    got = {r.doc_id: r for r in substrings.remove_repeats(spark, frame(spark, texts), width).collect()}
    assert set(got) == set(texts)
    for k, w in words.items():
        kept = " ".join(x for i, x in enumerate(w) if i not in gone[k])
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone[k])), k
        assert got[k].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert got[k].text == (kept if gone[k] else texts[k])


@pytest.mark.parametrize("width,indexed", [(12, 20_000), (60, 20_000), (60, 1)])
def test_repeated_bytes_go(spark, texts, width, indexed, monkeypatch):
    monkeypatch.setattr(runlength, "INDEXED_KINDS", indexed)
    raw = {k: (v or "").encode() for k, v in texts.items()}
    count = Counter(b[s:s + width] for b in raw.values() for s in range(len(b) - width + 1))
    got = {r.doc_id: r for r in runlength.remove_repeated_bytes(spark, frame(spark, texts), width).collect()}
    for k, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - width + 1):
            if count[b[s:s + width]] > 1:
                gone[s:s + width] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = int(np.sum(gone[:-1] & ~np.append(False, gone[:-2]))) if b else 0
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (len(b), int(gone.sum()), spans), k
        assert got[k].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_longest_matches():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 150, dtype=np.uint8)
    offsets = np.array([0, 40, 40, 90, 150])
    ends = np.repeat(offsets[1:], np.diff(offsets))
    raw = data.tobytes()
    best = runlength.longest_matches(data, offsets)
    for i in range(150):
        lengths = [0]
        for j in range(150):
            k = 0
            while i != j and i + k < ends[i] and j + k < ends[j] and raw[i + k] == raw[j + k]:
                k += 1
            lengths.append(k)
        assert best[i] == max(lengths), i


@pytest.mark.parametrize("remove", [substrings.remove_repeats, runlength.remove_repeated_bytes])
def test_repeated_rows_and_empty_tables(spark, remove):
    passage = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, passage), (1, passage), (None, passage), (None, None)], "doc_id long, text string")
    assert [r.n_removed for r in remove(spark, docs).collect()] == [0, 0, 0, 0]
    assert remove(spark, docs.limit(0)).count() == 0
