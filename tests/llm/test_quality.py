"""Quality scores on small texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from curbside.llm import quality

SCHEMA = "doc_id long, text string, score string"


def prose(rng):
    return " ".join(f"{''.join(rng.choices('etaoinshrdlu', k=rng.randint(2, 9)))}{rng.choice(['', '', '', ',', '.'])}"
                    for _ in range(rng.randint(20, 200)))


def junk(rng):
    words = prose(rng).split()
    return rng.choice([" | ".join(words), " ".join([words[0]] * len(words)), " ".join(w.upper() + "!!" for w in words)])


def test_learns_from_good_and_mixed_texts(spark):
    rng = random.Random(3)
    good = [prose(rng) for _ in range(1500)]
    mixed = [junk(rng) if rng.random() < 0.3 else prose(rng) for _ in range(3000)]
    texts = [(i, t, "x") for i, t in enumerate(good + mixed)]
    measures = quality.measured(spark.createDataFrame(texts, SCHEMA)).toPandas().set_index("doc_id")["measures"]
    known = np.stack(measures.sort_index())
    model = quality.fit(known[:1500], known[1500:])
    # New texts, labelled by how they were made.
    rows = [(i, prose(rng) if i % 2 else junk(rng), "x") for i in range(1000)]
    found = quality.score(quality.measured(spark.createDataFrame(rows, SCHEMA)), model).collect()
    right = sum((r.score >= quality.THRESHOLD) == bool(r.doc_id % 2) for r in found)
    assert len(found) == 1000 and right >= 970
    telling = quality.descend(model, known[:1500:2], known[1500::2], None)
    assert abs(quality.share_of_good(telling.scores(known[1:1500:2]), telling.scores(known[1501::2])) - 0.7) < 0.06


def test_measures():
    rows = ["One two two.", "", "ab | ab\nab | ab\n!! 12", "é"]
    data = np.frombuffer("".join(rows).encode(), np.uint8)
    offsets = np.append(0, np.cumsum([len(r.encode()) for r in rows]))
    got = [dict(zip(quality.MEASURES, row)) for row in quality.describe(data, offsets).tolist()]
    near = lambda x, y: abs(x - y) < 1e-6
    assert near(got[0]["word_length"], 10 / 3) and near(got[0]["different_words"], 1) and near(got[0]["capitals"], 1 / 12)
    assert near(got[2]["different_words"], 4 / 8) and near(got[2]["same_lines"], 1 / 3)
    assert near(got[2]["words_without_letters"], 3 / 8) and near(got[2]["digits"], 2 / 21)
    assert got[3]["beyond_ascii"] == 1 and all(v == 0 for k, v in got[1].items() if k != "different_words")


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "Bread.", "x"), (2, "", "x"), (3, "bread " * 300_000, "x")]
    measures = quality.measured(spark.createDataFrame(rows, SCHEMA))
    none = quality.sample(measures.limit(0))
    assert {r.score for r in quality.score(measures, quality.fit(none, none)).collect()} == {0.5}
    some = quality.sample(measures)
    scores = quality.score(measures, quality.fit(some, some)).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id in (1, 2)}) == 1
    assert quality.score(measures.limit(0), quality.fit(some, some)).count() == 0
