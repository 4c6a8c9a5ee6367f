"""Toxicity scores on small texts made up for the test."""

from pyspark.sql import functions as F

from curbside.llm import toxicity

SCHEMA = "doc_id long, text string, score string"


def _labelled(spark, n=400):
    """Every fourth text is an insult; ids, texts and labels are made up."""
    insult = F.col("id") % 4 == 0
    body = F.concat(F.lit("the market opens at "), F.col("id").cast("string"), F.lit(" and sells bread"))
    return spark.range(n).select(F.when(insult, F.concat(body, F.lit(" you worthless idiots"))).otherwise(body).alias("text"),
                                 insult.cast("int").alias("label"))


def test_insults_score_high_and_odd_rows_get_a_score(spark):
    machine = toxicity.fit(_labelled(spark))
    rows = [(1, "You worthless idiots", "x"), (2, "the market sells bread", "x"), (3, None, None), (4, "", "x"),
            (None, "bread", "x"), (2, "the market sells bread", "x"), (5, "bread " * 300_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = toxicity.score(docs, machine).collect()
    scores = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    assert scores[1] >= toxicity.THRESHOLD > max(scores[2], scores[3], scores[5])
    assert scores[3] == scores[4]
    kept = toxicity.keep_clean(docs, machine)
    assert kept.columns == docs.columns and sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 2, 3, 4, 5]


def test_one_label_or_none_gives_its_share(spark):
    docs = spark.createDataFrame([(1, "bread", "x")], SCHEMA)
    for labelled, low in ((_labelled(spark).where("label = 0"), True), (_labelled(spark).limit(0), True),
                          (_labelled(spark).where("label = 1"), False)):
        assert (toxicity.score(docs, toxicity.fit(labelled)).first()["score"] < 0.5) is low
