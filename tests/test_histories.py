"""Customer records and truck days as once known, accounts of one person,
erased customers and overlapping shifts."""

from __future__ import annotations

import datetime as dt

import pytest

from curbside import jobs
from curbside.plans import as_known, identities, parking
from curbside.tables import Tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["order_customer_as_of", "truck_day_restatement"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(as_known, name.upper() + "_SQL"), folder)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_accounts_of_one_person(spark, request, which):
    t = Tables.from_folder(spark, request.getfixturevalue(which))
    rows = t["customer_record"].where("customer_id is not null").select("customer_id", "e_mail").collect()
    person = {r.customer_id: r.customer_id for r in rows}
    changed = True
    while changed:
        changed, least = False, {}
        for r in rows:
            key = (r.e_mail or "").strip(" ").lower()
            if key:
                least[key] = min(least.get(key, r.customer_id), person[r.customer_id])
        for r in rows:
            low = least.get((r.e_mail or "").strip(" ").lower(), person[r.customer_id])
            if low < person[r.customer_id]:
                person[r.customer_id], changed = low, True
    sizes = list(person.values())
    expected = {(c, p, sizes.count(p)) for c, p in person.items()}
    got = [tuple(r) for r in identities.customer_identity_groups(t).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_chained_addresses_join_accounts(spark):
    # Invented addresses.
    rows = [(1, "a@x"), (2, " A@X "), (2, "b@x"), (3, "B@x"), (4, None), (5, "  "), (6, "c@x"), (6, "c@x")]
    t = Tables.from_frames(spark, {"customer_record": spark.createDataFrame(rows, "customer_id long, e_mail string")})
    assert {tuple(r) for r in identities.customer_identity_groups(t).collect()} == {
        (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)}


def test_shifts_that_overlap_touch_or_pass_midnight(spark):
    day = "2023-05-01 10:00:00"
    rows = [(1, 10, "08:00:00", "12:00:00", 7, day), (2, 20, "11:00:00", "15:00:00", 7, day),
            (3, 30, "15:00:00", "16:00:00", 7, day),  # only touches the one before
            (4, 40, "22:00:00", "02:00:00", 7, day), (5, 50, "01:00:00", "03:00:00", 7, "2023-05-02 01:30:00"),
            (6, 60, "11:00:00", "15:00:00", 8, day),  # another location
            (7, 70, "11:00:00", "25:00:00", 7, day), (8, 80, "11:00:00", "12:00:00", 7, "N/A"),
            (2, 20, "11:00:00", "15:00:00", None, day), (None, 90, "11:00:00", "15:00:00", 7, day)]
    header = spark.createDataFrame(rows, "shift_id long, truck_id long, shift_start_time string, shift_end_time string, "
                                         "location_id long, order_ts string")
    got = sorted(tuple(r) for r in parking.truck_shift_overlap(Tables.from_frames(spark, {"order_header": header})).collect())
    assert got == [(7, 10, 1, 20, 2, dt.datetime(2023, 5, 1, 11), dt.datetime(2023, 5, 1, 12)),
                   (7, 40, 4, 50, 5, dt.datetime(2023, 5, 2, 1), dt.datetime(2023, 5, 2, 2))]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_erased_customers_leave_sales_alone(spark, request, which, tmp_path):
    t = Tables.from_folder(spark, request.getfixturevalue(which))
    requests = t["customer_loyalty"].where("customer_id % 20 = 0").select("customer_id")
    first = {r.table_name: r for r in identities.erase_customers(spark, t, requests, str(tmp_path / "one")).collect()}
    assert first["customer_loyalty"].rows_erased == t["customer_loyalty"].where("customer_id % 20 = 0").count() > 0
    assert first["order_header"].rows_before == first["order_header"].rows_after
    assert all(r.rows_before - r.rows_after == r.rows_erased for n, r in first.items() if n != "order_header")
    again = t
    for name in ("customer_loyalty", "customer_record", "order_header"):
        again = again.with_table(name, spark.read.parquet(str(tmp_path / "one" / f"{name}.parquet")))
        assert again[name].join(requests, "customer_id", "left_semi").count() == 0
    total = "sum(order_total)"
    assert again["order_header"].selectExpr(total).first() == t["order_header"].selectExpr(total).first()
    second = identities.erase_customers(spark, again, requests, str(tmp_path / "two")).collect()
    assert [r.rows_erased for r in second] == [0, 0, 0, 0]
