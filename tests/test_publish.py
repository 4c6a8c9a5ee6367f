"""A published result stays readable while a new one is built and fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.sources.sinks import new_scratch_path, publish, read_published


def test_failed_build_keeps_the_earlier_version(spark):
    folder = new_scratch_path(spark, "published")
    assert publish(spark.range(3), folder).count() == 3
    assert publish(spark.range(5), folder).count() == 5
    failing = spark.range(100).select(F.when(F.col("id") == 77, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        publish(failing, folder)
    assert read_published(spark, folder).count() == 5
