"""A hash tree over a dataset, which proves that rows are unchanged.

Every row is a leaf. The leaves of each group form a tree of their own, whose
root is a leaf of the tree over all groups. A parent hashes up to sixteen
children and retains a copy of the hash state before each of them. To see what
a changed child does to it, hashing resumes from the state before that child,
with the new digest and those to its right only.

Trees are cut into blocks of three levels, so a task holds 4,096 nodes of a
tree of any size. Blocks are built from the leaves up. Then the way to the root
is handed down from block to block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.sources.sinks import materialize

WIDTH = 16
LEVELS = 3
_PATH = "array<struct<slot int, children array<string>>>"


def leaf_digest(columns: Sequence[Column | str]) -> Column:
    """Hex digest of a row: of each value its size in bytes, a colon and its
    text, or a hyphen for null."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """A node over ``children`` with its hash state before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.states, state = children, [], hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def with_child(self, slot: int, child: str) -> str:
        """Its digest if it had ``child`` in this slot."""
        state = self.states[slot].copy()
        state.update("".join([child, *self.children[slot + 1:]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.children[:slot] + self.children[slot + 1:])


@dataclass(frozen=True)
class Shape:
    """Children of a node, and levels of a block."""

    width: int = WIDTH
    levels: int = LEVELS

    @property
    def block(self) -> int:
        return self.width ** self.levels

    def height(self, leaves: int) -> int:
        """Levels above that many leaves."""
        levels = 0
        while leaves > 1:
            leaves, levels = -(-leaves // self.width), levels + 1
        return levels

    def grow(self, digests: list[str], size: int) -> list[list[Parent]]:
        """The parents on each level of a block, in a tree with ``size`` nodes
        on the level of ``digests``."""
        levels = []
        for _ in range(min(self.levels, self.height(size))):
            levels.append([Parent(digests[i:i + self.width]) for i in range(0, len(digests), self.width)])
            digests = [parent.digest for parent in levels[-1]]
        return levels

    def way_up(self, levels: list[list[Parent]], node: int) -> Iterator[tuple[Parent, int]]:
        """The parents above a node of the block, and its slot in each."""
        for parents in levels:
            node, slot = divmod(node, self.width)
            yield parents[node], slot


def folded(way: Sequence[tuple[Parent, int]], digest: str) -> str:
    """The root that a leaf with this digest leads to, hashed with its siblings
    on every level of its way up."""
    for parent, slot in way:
        digest = parent.with_child(slot, digest)
    return digest


def numbered(spark: SparkSession, nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their place ``pos`` in their ``tree`` by ``order``, from 0,
    and the ``size`` of the tree. A large tree is numbered in slices."""
    sliced = materialize(nodes.repartitionByRange("tree", *order).withColumn("slice", F.spark_partition_id()), spark, "slices")
    slices = sliced.groupBy("tree", "slice").agg(F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    slices = slices.select(
        "tree", "slice", F.sum("here").over(tree).alias("size"),
        (F.sum("here").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("here")).alias("before"))
    within = F.row_number().over(Window.partitionBy("tree", "slice").orderBy(*order))
    return (sliced.join(slices, ["tree", "slice"]).withColumn("pos", F.col("before") + within - 1).drop("slice", "before"))


def blocks(nodes: DataFrame, shape: Shape) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / shape.block))


def stages(spark: SparkSession, nodes: DataFrame, shape: Shape) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at the foot of each stage of blocks, from the leaves up, and
    the root of each tree."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        size, digests = block["size"][0].as_py(), block["digest"].to_pylist()
        levels = shape.grow(digests, size)
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "size": [-(-size // shape.block)],
                         "digest": [levels[-1][0].digest if levels else digests[0]]})

    found = []
    while True:
        found.append(nodes)
        nodes = materialize(blocks(nodes.select("tree", "pos", "size", "digest"), shape).groupBy("tree", "block")
                            .applyInArrow(top, "tree string, pos long, size long, digest string"), spark, "blocks")
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            return found, nodes


def opened(shape: Shape, block: pa.Table, above: pa.Table) -> tuple[pa.Table, list, list]:
    """A block in order, the parents on its levels, and those above it."""
    block = block.sort_by("pos")
    path = above["path"][0].as_py() if len(above) else []
    return (block, shape.grow(block["digest"].to_pylist(), block["size"][0].as_py()) if len(block) else [],
            [(Parent(step["children"]), step["slot"]) for step in path])


def handed_down(nodes: DataFrame, paths: DataFrame, shape: Shape) -> DataFrame:
    """The way from each node to the root, as the ``path`` of the block ``below``
    it in the tree ``under``, given that of each block of ``nodes``."""

    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        block, levels, higher = opened(shape, block, above)
        ways = [[{"slot": slot, "children": parent.children} for parent, slot in [*shape.way_up(levels, i), *higher]]
                for i in range(len(block))]
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.list_(pa.string()))]))
        return pa.table({"tree": block["under"], "block": block["below"], "path": pa.array(ways, kind)})

    keys = ["tree", "block"]
    return (blocks(nodes, shape).groupBy(*keys).cogroup(paths.groupBy(*keys))
            .applyInArrow(run, f"tree string, block long, path {_PATH}"))


def verify(spark: SparkSession, rows: DataFrame, group: str = "source", key: str = "doc_id", with_proof: bool = False,
           shape: Shape = Shape()) -> DataFrame:
    """Build the tree over ``rows`` and check it against their present state.

    ``rows`` has the columns ``group`` and ``key``, ``leaf`` (the row's digest
    when the tree was built, see :func:`leaf_digest`) and ``present`` (its
    digest now; null: unchanged). Leaves are ordered by ``key`` within a group,
    and groups by name, null first. Returns for each row its ``key`` and
    ``leaf``, the ``subroot`` of its group, the ``root``, ``folded_root`` (hashed
    anew from ``present``, or else the leaf, and all siblings on the way up),
    ``verified`` (it equals the root)
    and ``proof_sha256``, the digest of all siblings on the way up. With
    ``with_proof``, ``proof`` lists the siblings of each level.

    Rows that share a key are ordered by leaf; each is a leaf of its own. Further
    columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("digest"), "present"),
                         spark, "leaves")
    leaves = materialize(numbered(spark, leaves, ["key", "digest"]), spark, "leaves")
    feet, subroots = stages(spark, leaves, shape)
    groups = materialize(numbered(spark, subroots.select(F.lit("").alias("tree"), F.col("tree").alias("under"), "digest"),
                                  ["under"]).withColumn("below", F.lit(0).cast("long")), spark, "groups")
    tops, _ = stages(spark, groups, shape)

    def inner(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("under", F.col("tree")).withColumn("below", F.col("pos"))

    paths = spark.createDataFrame([], f"tree string, block long, path {_PATH}")
    for nodes in [*map(inner, tops[:0:-1]), groups, *map(inner, feet[:0:-1])]:
        paths = materialize(handed_down(nodes, paths, shape), spark, "paths")

    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        block, levels, higher = opened(shape, block, above)
        inside = shape.height(block["size"][0].as_py()) if len(block) else 0
        beyond = [parent.siblings(slot) for parent, slot in higher]
        out = {c: [] for c in ("subroot", "root", "proof_sha256", "folded_root", "proof")}
        for i, (leaf, present) in enumerate(zip(block["digest"].to_pylist(), block["present"].to_pylist())):
            near = list(shape.way_up(levels, i))
            way, siblings = near + higher, [parent.siblings(slot) for parent, slot in near] + beyond
            root = way[-1][0].digest if way else leaf
            for column, value in zip(out.values(), (way[inside - 1][0].digest if inside else leaf, root,
                                                    hashlib.sha256("".join(siblings).encode()).hexdigest(),
                                                    folded(way, leaf if present is None else present), siblings)):
                column.append(value)
        if not with_proof:
            del out["proof"]
        texts = {c: pa.array(v, pa.list_(pa.string()) if c == "proof" else pa.string()) for c, v in out.items()}
        return pa.table({key: block["key"], "leaf": block["digest"], **texts})

    made = "leaf string, subroot string, root string, proof_sha256 string, folded_root string" + ", proof array<string>" * with_proof
    keys = ["tree", "block"]
    return (blocks(leaves, shape).groupBy(*keys).cogroup(paths.groupBy(*keys))
            .applyInArrow(run, StructType([rows.schema[key], *StructType.fromDDL(made)]))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
