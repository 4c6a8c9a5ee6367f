"""Access to the source tables of a run.

A :class:`Tables` object hands out one DataFrame per table name. It is built
either from a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``) or from DataFrames already in hand, which is how
unit tests feed small hand-made rows through the same code paths.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily loaded source tables, addressed by name."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root=root)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, frames=frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} has no folder")
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self._frames or self.root is not None

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of these tables with one table replaced."""
        out = Tables(self.spark, self.root, self._frames)
        out._frames[name] = df
        return out
