"""curbside: point-of-sale analytics for a food-truck fleet, built on Spark.

The library turns raw till extracts (order headers, order lines, trucks,
parking locations, loyalty customers, menu, franchise owners and a
country/city reference) into a denormalised order view and a family of
sales, customer and data-quality reports.

Everything is expressed with the DataFrame API so Catalyst can prune
columns, push filters into the Parquet scans and choose join strategies;
heavy steps shuffle on their natural keys and never gather a whole group or
table on the driver.
"""

from curbside.tables import Tables

__all__ = ["Tables"]
