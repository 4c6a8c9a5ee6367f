"""Stages of the corpus pipeline on documents without an id and repeated rows,
made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long"


def row(doc_id, text, source="a"):
    return doc_id, text, source, None if text is None else len(text)


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_cutting_passages_keeps_every_row(spark):
    rows = [row(None, words("x", 30)), row(None, None), row(1, words("y", 25)), row(3, words("z", 40), "b")] + [row(3, words("z", 40))] * 4
    docs = spark.createDataFrame(rows + [row(4, words("y", 25) + " end")], COLUMNS)
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*rows, row(4, "end")], key=str)


def test_one_of_equal_rows_stays(spark):
    rows = [row(None, words("x", 30)), row(2, words("y", 25)), row(5, None)]
    docs = spark.createDataFrame(rows * 5 + [row(7, words("y", 25))], COLUMNS)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def small_tokenizer(monkeypatch, folder):
    """A vocabulary of one word, made up for the test."""
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0, "one": 1}, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(folder / "word_bpe_49k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(folder))


def test_packing_keeps_long_ids_beside_missing_ones(spark, monkeypatch, tmp_path):
    small_tokenizer(monkeypatch, tmp_path)
    ids = [None, 2 ** 60 + 1, 2 ** 60 + 3]
    docs = spark.createDataFrame([row(i, "1 2") for i in ids], COLUMNS)
    assert sorted((r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()), key=str) == sorted(ids, key=str)


def test_all_stages_with_clashing_column_names(spark, monkeypatch, tmp_path):
    """Insults go, one of two near copies stays, and a repeated passage is cut.
    All texts and labels are made up for the test."""
    small_tokenizer(monkeypatch, tmp_path)
    rows = [row(i, words(f"p{i}x", 40) + (" you worthless idiots" if i % 4 == 0 else " good bread")) for i in range(400)]
    rows += [row(1001, words("c", 60)), row(1002, words("c", 60) + " more"), row(1003, words("d", 60)),
             row(1004, words("d", 25) + " " + words("e", 60)), row(1005, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    for name in ("ranges", "n_words", "n_removed", "kept_sha256", "row", "tile", "component", "rank"):
        docs = docs.withColumn(name, F.lit(name))
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    expected = {i for i in range(400) if i % 4} | {1001, 1003, 1004, 1005}
    for table, ids in ((docs, expected), (docs.limit(0), set())):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, str(tmp_path))
            assert table.columns == docs.columns
        kept = {r.doc_id: r for r in table.collect()}
        assert set(kept) == ids
        assert all(r["n_words"] == "n_words" for r in kept.values())
        if ids:
            assert kept[1004].text == words("e", 60) and kept[1004].n_chars == len(words("e", 60))
        assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, table, "").collect()} == ids
