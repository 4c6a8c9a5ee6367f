"""Packing against direct encoding, on small texts made up for the test."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curbside.llm import packing

ODD = [None, "", "  \t", "Don't we'll CAN'T!? it's,", "İstanbul ÇA, é. é, x́. ß! ǅ", "a b c\x1cd\x00e", "１２ 123,4.5 ½",
       "<|endoftext|> x<|startoftext|>, <|endoftext|>.", "日本語。テスト, ok.", "!!! ... ?", "ñ' 's 'S '", "l'été, l'ETE."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_whole_texts(path):
    direct = Tokenizer.from_file(path)
    rng = random.Random(1)
    letters = "abcdeésß'.,!?-_ \n\t ́ÀZ19|½ǅ"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    got = packing.WordTokenizer(path).encode(pa.array(texts))
    for text, ids in zip(texts, got):
        assert ids.tolist() == direct.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_every_token_has_one_place(spark, path, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    odd = {10**6 + i: t for i, t in enumerate(ODD)}
    docs = docs.union(spark.createDataFrame(list(odd.items()), docs.schema))
    clashing = docs.selectExpr("*", "'x' AS offset", "'y' AS length", "'z' AS part")
    rows = packing.pack(spark, clashing, path, length=512, group_pieces=300).toPandas()
    direct = Tokenizer.from_file(path)
    by_doc = dict(list(rows.sort_values("piece").groupby("doc_id")))
    assert set(by_doc) == set(texts | odd)
    for doc, text in (texts | odd).items():
        ids = np.array(direct.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cut = by_doc[doc]
        assert cut["piece"].tolist() == list(range(-(-len(ids) // 512)))
        for start, length, crc in zip(cut["start"], cut["length"], cut["ids_crc32"]):
            assert zlib.crc32(ids[start:start + length].tobytes()) == crc
        assert cut["length"].sum() == len(ids) and (cut["length"][:-1] == 512).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 512
    least = -(-rows["length"].sum() // 512)
    assert rows["sequence_id"].nunique() <= least * 1.02 + 3
    assert packing.pack(spark, docs.limit(0), path).count() == 0


def test_exchanges_empty_a_bin():
    # Two of the bins have to exchange pieces before the last one can go.
    sizes = [6, 5, 5, 4, 3, 3, 2, 2]
    start = [[0, 6], [1, 4], [2, 5], [3, 7]]
    done = packing.dissolve([list(b) for b in start], sizes, 10)
    assert len(done) == 3
    assert sorted(i for b in done for i in b) == list(range(8))
    assert all(sum(sizes[i] for i in b) <= 10 for b in done)


def fewest_bins(sizes, length):
    """By trying every way to place each item."""
    best = len(sizes)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(sizes):
            best = len(fills)
            return
        for b in range(len(fills)):
            if fills[b] + sizes[i] <= length and fills[b] not in fills[:b]:
                place(i + 1, fills[:b] + [fills[b] + sizes[i]] + fills[b + 1:])
        place(i + 1, fills + [sizes[i]])

    place(0, [])
    return best


def test_bins_against_the_fewest_possible():
    rng = random.Random(2)
    more = 0
    for _ in range(150):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(0, 10))]
        done = packing.dissolve(packing.best_fit(sizes, 20), sizes, 20)
        assert sorted(i for b in done for i in b) == list(range(len(sizes)))
        assert all(0 < sum(sizes[i] for i in b) <= 20 for b in done)
        more += len(done) - fewest_bins(sizes, 20)
    assert 0 <= more <= 3


def test_partners_are_found_among_any_number_of_bins():
    # One bin of 400 has room for the last item, and it is not among the fullest.
    sizes = [95] * 399 + [90] + [8]
    assert len(packing.dissolve([[i] for i in range(401)], sizes, 100)) == 400
