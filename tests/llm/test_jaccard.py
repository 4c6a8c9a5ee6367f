"""Groups of similar documents against brute force on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from curbside.llm import jaccard
from curbside.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def smallest_reachable(nodes, linked):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in nodes}


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(1000, 1040)] + [(7, i) for i in range(8, 60)] + [(3, 3)]
    links += [(rng.randint(100, 400), rng.randint(100, 400)) for _ in range(120)]
    nodes = {x for link in links if link[0] != link[1] for x in link}
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])
    assert len(got) == len(nodes)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 70)])
def test_groups(spark, n, percent):
    rng = random.Random(n)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "A,"]
    texts = {0: None, 1: "", 2: " \t", 3: "one", 4: "ONE", 5: "one two", 6: "la " * 50, 7: "la " * 70}
    key = 10
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[key] = rng.choice([" ", "\n"]).join(copy + rng.choices(vocabulary, k=rng.randint(0, 3)))
            key += 1
    sets = {k: shingles(v, n) for k, v in texts.items()}
    linked = [(a, b) for a in sets for b in sets
              if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, linked)
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, band int")
    got = jaccard.similar_groups(spark, docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), expected[k]) for k in sets}
    assert len(linked) > 20
    kept = jaccard.keep_one_of_each(spark, docs, n, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in jaccard.similar_groups(spark, docs).collect()), key=str)
    assert [x for x in got if x[0] is not None] == [(1, 1), (1, 1), (2, 1)]
    assert len(got) == 4
    assert jaccard.similar_groups(spark, docs.limit(0)).count() == 0


def test_tiles_do_not_depend_on_partitions(spark):
    rng = random.Random(4)
    parts = [" ".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(parts, k=8))) for i in range(300)], "doc_id long, text string")
    found = [{tuple(r) for r in jaccard.tiled(spark, jaccard.described(docs.repartition(n), 3, 80), 80).collect()} for n in (1, 200)]
    assert found[0] == found[1] and len(found[0]) > 100


def test_many_near_copies_form_one_group(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(300):
        copy = list(base)
        for at in rng.sample(range(120), 1 + i % 2):
            copy[at] = f"x{i}.{at}"
        texts.append((i, " ".join(copy)))
    got = jaccard.similar_groups(spark, spark.createDataFrame(texts, "doc_id long, text string")).collect()
    sets = {i: shingles(t, 3) for i, t in texts}
    linked = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    assert {r.doc_id: r.component_id for r in got} == smallest_reachable(sets, linked)
