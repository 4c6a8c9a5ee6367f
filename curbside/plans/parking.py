"""Parking conflicts: trucks whose shifts at one location overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import parse_order_time
from curbside.tables import Tables

CLOCK_TIME = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def truck_shifts(t: Tables) -> DataFrame:
    """``location_id``, ``truck_id``, ``shift_id``, ``begins`` and ``ends`` of
    every shift at each of its locations. The day is that of the shift's first
    order; a shift that ends before it begins runs into the next day."""
    shift = ["shift_id", "truck_id", "shift_start_time", "shift_end_time"]
    rows = t["order_header"].select(*shift, "location_id", parse_order_time("order_ts").alias("at")).dropna(subset=shift)
    rows = rows.where(F.col("shift_start_time").rlike(CLOCK_TIME) & F.col("shift_end_time").rlike(CLOCK_TIME))
    # A shift sees as many locations as its truck parks at, not as many as it has orders.
    shifts = rows.groupBy(*shift).agg(F.to_date(F.min("at")).alias("day"), F.collect_set("location_id").alias("places"))
    last_day = F.date_add("day", (F.col("shift_end_time") < F.col("shift_start_time")).cast("int"))

    def moment(day, clock: str):
        return F.concat_ws(" ", day.cast("string"), clock).cast("timestamp_ntz")

    return shifts.where(F.col("day").isNotNull()).select(
        F.explode("places").alias("location_id"), "truck_id", "shift_id",
        moment(F.col("day"), "shift_start_time").alias("begins"), moment(last_day, "shift_end_time").alias("ends"))


def truck_shift_overlap(t: Tables) -> DataFrame:
    """Each two shifts of different trucks that share more than an instant at
    one location, and the time they share.

    Shifts meet by location and day. A pair that shares two days is reported
    on the day its overlap starts.
    """
    days = F.sequence(F.to_date("begins"), F.to_date("ends"))
    shifts = truck_shifts(t).withColumn("on_day", F.explode(days))
    a, b = (shifts.select("location_id", "on_day", F.col("truck_id").alias(f"truck_{x}"), F.col("shift_id").alias(f"shift_{x}"),
                          F.col("begins").alias(f"begins_{x}"), F.col("ends").alias(f"ends_{x}")) for x in "ab")
    met = a.join(b, ["location_id", "on_day"]).where("truck_a < truck_b").withColumns({
        "overlap_start": F.greatest("begins_a", "begins_b"), "overlap_end": F.least("ends_a", "ends_b")})
    return met.where((F.col("overlap_start") < F.col("overlap_end")) & (F.to_date("overlap_start") == F.col("on_day"))).select(
        "location_id", "truck_a", "shift_a", "truck_b", "shift_b", "overlap_start", "overlap_end").distinct()
