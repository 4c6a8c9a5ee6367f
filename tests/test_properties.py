"""Properties of the order view on random small tables (hypothesis): with
unique dimension keys there is one view row per identified order that has
lines, and its metrics equal a direct computation over the lines."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curbside.plans import order_view as ov
from curbside.tables import Tables

HEADER = ("order_id bigint, truck_id bigint, location_id bigint, customer_id bigint, "
          "order_ts string, order_total decimal(38,4)")
LINES = "order_id bigint, menu_item_id bigint, quantity int, unit_price decimal(38,4)"

orders = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from([None, 1, 2, 3, 4])),
                  min_size=1, max_size=12)
lines = st.lists(st.tuples(st.integers(1, 14), st.sampled_from([None, 10, 11, 12]),
                           st.sampled_from([None, -1, 1, 2, 5]),
                           st.sampled_from([None, "1.5000", "2.2500", "10.0000"])), max_size=30)


def _tables(spark, header_rows, line_rows) -> Tables:
    truck = spark.createDataFrame(
        [(i, "C", "R", 2000 + i, f"M_{i}") for i in (1, 2, 3)],
        "truck_id bigint, primary_city string, region string, year bigint, make string")
    location = spark.createDataFrame([(1, "p", "Spot", "C", "K")],
                                     "location_id bigint, placekey string, location string, city string, country string")
    customer = spark.createDataFrame(
        [(i, "F", f"L{i}", "g", "e", "p", None, None, "b", "1", "K") for i in (1, 2, 3, 4)],
        "customer_id bigint, first_name string, last_name string, gender string, e_mail string, "
        "phone_number string, birthday_date date, sign_up_date date, favourite_brand string, "
        "postal_code string, country string")
    header = spark.createDataFrame(
        [(o + 1, t, 1, c, "2023-05-01 12:00:00", Decimal("9.0000")) for o, (t, c) in enumerate(header_rows)],
        HEADER)
    detail = spark.createDataFrame(
        [(o, m, q, Decimal(p) if p else None) for o, m, q, p in line_rows], LINES)
    return Tables.from_frames(spark, {"truck": truck, "truck_location": location,
                                      "customer_loyalty": customer, "order_header": header,
                                      "order_detail": detail})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(header_rows=orders, line_rows=lines)
def test_one_row_per_identified_order_with_exact_metrics(spark, header_rows, line_rows):
    view = ov.order_view_lake(_tables(spark, header_rows, line_rows)).collect()
    identified = {o + 1 for o, (_, c) in enumerate(header_rows) if c is not None}
    by_order = {}
    for o, m, q, p in line_rows:
        if o in identified:
            by_order.setdefault(o, []).append((m, q, p))
    assert sorted(r.order_id for r in view) == sorted(by_order)
    for r in view:
        ls = by_order[r.order_id]
        qs = [q for _, q, _ in ls if q is not None]
        ps = [float(p) for _, _, p in ls if p is not None]
        assert r.total_quantity == (sum(qs) if qs else None)
        assert r.avg_quantity == (sum(qs) / len(qs) if qs else None)
        assert (r.avg_unit_price is None) == (not ps)
        if ps:
            assert abs(r.avg_unit_price - sum(ps) / len(ps)) < 1e-9
        assert r.total_quantity_unique_items == len({m for m, _, _ in ls if m is not None})
        assert r.customer_full_name == f"F L{r.customer_id}" or r.customer_id not in (1, 2, 3, 4)
