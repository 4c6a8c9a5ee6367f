"""The typed load of checked rows, the customer table and the profile of an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.plans.quality import data_quality_profile
from curbside.schemas import ALL_TABLES
from curbside.sources.sinks import new_scratch_path
from curbside.tables import Tables


def test_profile_of_an_empty_table_names_its_columns(spark):
    tables = Tables.from_frames(spark, {"country": spark.createDataFrame([], "city_id long, city string")})
    got = {tuple(r) for r in data_quality_profile(tables, ["country"]).collect()}
    assert got == {("country", "city_id", 0, 0, 0, 0), ("country", "city", 0, 0, 0, 0)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_passing_rows_are_loaded_with_their_types(spark, request, which):
    folder, clean = request.getfixturevalue(which), new_scratch_path(spark, "clean")
    rejects = jobs.typed_cast_rejects(spark, folder, clean_root=clean)
    failing = {(r.table_name, r.row_id) for r in rejects.collect()}
    for name in ("order_header", "order_detail", "customer_loyalty", "menu", "country"):
        loaded, given = spark.read.parquet(f"{clean}/{name}"), spark.read.parquet(f"{folder}/{name}.parquet")
        assert [f.dataType for f in loaded.schema] == [f.dataType for f in ALL_TABLES[name].warehouse_schema()]
        key = given.columns[0]
        wrong = [k for table, k in failing if table == name]
        sound = given.where(~F.coalesce(F.col(key).isin(wrong), F.lit(False))).count()
        assert sound <= loaded.count() <= given.count() - len(wrong), name
