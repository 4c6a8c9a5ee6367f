"""Hand-made edge rows for the order view (all values made up for tests)."""

from __future__ import annotations

from decimal import Decimal

from curbside.tables import Tables

TRUCKS = [  # truck_id, primary_city, region, year, make
    (1, "C1", "R1", 1989, "A_b_"), (2, "C1", "R1", 1990, "B"), (3, "C1", "R1", 1991, "C"),
    (4, "C1", "R1", 2004, "D"), (5, "C1", "R1", 2005, "E"), (6, "C1", "R1", 2006, "F"),
    (7, "C1", "R1", None, None), (8, "C1", "R1", 2010, "G_"), (8, "C1", "R1", 2011, "G"),
]
LOCATIONS = [  # location_id, placekey, location, city, country
    (1, "p1", "  Main \t St ", "C1", "K1"), (2, "p2", "Pier", "C1", "K1"),
    (2, "p2b", "Pier", "C1", "K1"), (3, "p3", "Old  Mill", "C1", "K1"), (3, "p3", "Old Mill", "C1", "K1"),
]
CUSTOMERS = [  # customer_id, first_name, last_name
    (1, "Ana", "Lee"), (2, None, "Lee"), (3, None, None), (4, "Bo", "Kim"), (4, "Bo", "Kim"),
]
HEADERS = [  # order_id, truck_id, location_id, customer_id
    (100, 1, 1, 1), (101, 1, 1, None), (102, 1, 1, 1), (103, 99, 99, 99), (104, 1, 1, 1),
    (105, 8, 3, 1), (106, 1, 2, 4), (107, 1, 1, 1), (107, 1, 1, 1), (None, 1, 1, 1),
]
LINES = [  # order_id, menu_item_id, quantity, unit_price
    (100, 10, 1, "2"), (100, 10, 2, "4"), (100, 11, 3, "9"), (101, 10, 1, "2"), (103, 10, 1, "2"),
    (104, None, None, None), (105, 10, 1, "2"), (106, 10, 1, "2"), (107, 10, 1, "2"),
    (108, 10, 1, "2"), (None, 10, 1, "2"),
]


def edge_tables(spark) -> Tables:
    truck = spark.createDataFrame(
        TRUCKS, "truck_id bigint, primary_city string, region string, year bigint, make string")
    location = spark.createDataFrame(
        LOCATIONS, "location_id bigint, placekey string, location string, city string, country string")
    customer = spark.createDataFrame(
        [(i, f, l, "g", "e", "p", "1990-01-01", "2020-01-01", "b", "00001", "K1") for i, f, l in CUSTOMERS],
        "customer_id bigint, first_name string, last_name string, gender string, e_mail string, "
        "phone_number string, birthday_date string, sign_up_date string, favourite_brand string, "
        "postal_code string, country string").selectExpr(
        "*", "cast(birthday_date as date) as b2").drop("birthday_date").withColumnRenamed("b2", "birthday_date")
    header = spark.createDataFrame(
        [(o, t, loc, c, "2022-01-01 10:00:00", Decimal("10.0000")) for o, t, loc, c in HEADERS],
        "order_id bigint, truck_id bigint, location_id bigint, customer_id bigint, order_ts string, "
        "order_total decimal(38,4)")
    detail = spark.createDataFrame(
        [(o, m, q, Decimal(p) if p else None) for o, m, q, p in LINES],
        "order_id bigint, menu_item_id bigint, quantity int, unit_price decimal(38,4)")
    return Tables.from_frames(spark, {"truck": truck, "truck_location": location,
                                      "customer_loyalty": customer, "order_header": header,
                                      "order_detail": detail})
