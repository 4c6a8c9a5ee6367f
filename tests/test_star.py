"""The star schema against SQL, and its keys."""

from __future__ import annotations

import pytest

from curbside import jobs
from curbside.plans import star
from curbside.sources.sinks import new_scratch_path
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_facts_join_every_dimension_once(spark, request, which):
    folder, target = request.getfixturevalue(which), new_scratch_path(spark, "star")
    facts = jobs.sales_star_schema(spark, folder, target)
    assert_same_rows(facts, star.SALES_STAR_SCHEMA_SQL, folder)
    for name, key in star.DIMENSIONS.items():
        assert facts.join(spark.read.parquet(f"{target}/{name}"), key).count() == facts.count()


def test_a_key_outside_its_dimension_fails(spark):
    facts = spark.createDataFrame([(1,), (2,)], "truck_id long")
    for held in ([1], [1, 2, 2]):
        with pytest.raises(ValueError, match="truck_id 2"):
            star.check_keys(facts, {"truck": spark.createDataFrame([(k,) for k in held], "truck_id long")})
