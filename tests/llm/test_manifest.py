"""The hash tree against one built by hand, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from curbside.llm import manifest

SCHEMA = "doc_id long, source string, text string, leaf_no long, slice string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, width):
    """The root of a tree, and the siblings of each leaf."""
    siblings, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            run = at // width * width
            siblings[i] += nodes[run:at] + nodes[at + 1:run + width]
            above[i] = at // width
        nodes = [digest(*nodes[i:i + width]) for i in range(0, len(nodes), width)]
    return nodes[0], siblings


def by_hand(rows, width):
    """Per document: leaf, root of its source, root and digest of the proof."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        leaves = [leaf_by_hand(*r[:3]) for r in mine]
        trees.append((mine, leaves, *climb(leaves, width)))
    root, beyond = climb([t[2] for t in trees], width)
    return {r[0]: (leaf, subroot, root, digest(*near, *far)) for (mine, leaves, subroot, siblings), far in zip(trees, beyond)
            for r, leaf, near in zip(mine, leaves, siblings)}


def checked(spark, docs, shape, changed="doc_id % 3 = 0"):
    leaf = manifest.leaf_digest(["doc_id", "source", "text"])
    present = manifest.leaf_digest(["doc_id", "source", F.lower("text")])
    return manifest.verify(spark, docs.select("*", leaf.alias("leaf"), F.when(F.expr(changed), present).alias("present")),
                           with_proof=True, shape=shape)


@pytest.mark.parametrize("width,levels,sources", [(3, 2, 30), (16, 3, 4), (2, 1, 1)])
def test_tree(spark, width, levels, sources):
    rng = random.Random(width)
    names = [None, "", "Z", "a", "é", "\U0001F600", "�", *(f"s{i}" for i in range(sources))][-sources - 3:]
    rows = [(i * 7 - 300, names[min(int(rng.expovariate(0.4)), len(names) - 1)], rng.choice(["Été", "Text", "", None, "low"]), 1, "x", 1)
            for i in range(220)]
    expected = by_hand(rows, width)
    rng.shuffle(rows)
    got = checked(spark, spark.createDataFrame(rows, SCHEMA), manifest.Shape(width, levels)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected
    # The root of the changed row alone, by building the whole tree again.
    texts = {r[0]: r for r in rows}
    for r in got:
        old = texts[r.doc_id]
        now = old[2].lower() if old[2] and r.doc_id % 3 == 0 else old[2]
        assert r.verified == (now == old[2]) and digest(*r.proof) == r.proof_sha256
        if not r.verified and r.doc_id % 5 == 0:
            # The leaf of a changed text, with all keys and groups as they were.
            again = by_hand([(*x[:2], now, *x[3:]) if x[0] == r.doc_id else x for x in rows], width)
            assert r.folded_root == again[r.doc_id][2]


def test_repeated_single_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "A", 1, "x", 1)] * 3 + [(None, None, "B", 1, "x", 1)], SCHEMA)
    got = checked(spark, docs, manifest.Shape(), "true").collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1 and not any(r.verified for r in got)
    single = checked(spark, docs.limit(1), manifest.Shape(), "false").first()
    assert single.leaf == single.subroot == single.root == single.folded_root and single.verified
    assert single.proof_sha256 == digest()
    assert checked(spark, docs.limit(0), manifest.Shape()).count() == 0


def test_unchanged_leaves_are_hashed_up_to_the_root():
    shape, leaves = manifest.Shape(3, 2), [digest(str(i)) for i in range(9)]
    levels = shape.grow(leaves, 9)
    assert all(manifest.folded(list(shape.way_up(levels, i)), leaf) == levels[-1][0].digest for i, leaf in enumerate(leaves))
    # A root that doesn't belong to the leaves is noticed from any of them.
    levels[-1][0].digest = digest("another tree")
    assert not any(manifest.folded(list(shape.way_up(levels, i)), leaf) == levels[-1][0].digest for i, leaf in enumerate(leaves))
