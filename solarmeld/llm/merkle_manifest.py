"""A signed-for list of documents: a hash tree per group whose root stands for every row.

Each document is a leaf, and runs of eight nodes are hashed into one until a
single node remains.  The tree is stored in blocks: aligned subtrees of four
steps, each one row of a table.  Inside a block the digests lie in van Emde
Boas order: the subtree is split at half its height, the top part comes first
and each lower part follows whole, and so on inside the parts.  The place of a
node follows from arithmetic, both when a block is built and when siblings are
read.  The roots of the blocks are the leaves of the next level of blocks.

With the siblings on its way up, anyone can check that a document is the one
that was listed, without the other documents.

Leaves stand in the order of their ids; rows with equal ids stand in the order
of their digests, and each has its own place.  Rows without an id come first.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarmeld.llm.store import written

ARITY = 8
BLOCK_HEIGHT = 4
BLOCK_LEAVES = ARITY ** BLOCK_HEIGHT
DIGEST = 64


def field_text(value: Column) -> Column:
    """A value so that no two rows give the same text: its length in bytes, a colon and itself, or ``-`` for null."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field_text, values)), 256)


def hashed(digests: list[bytes]) -> bytes:
    return sha256(b"".join(digests)).hexdigest().encode()


@cache
def places(height: int) -> list[np.ndarray]:
    """For each depth from the root, where a subtree of that height keeps its nodes."""
    if height == 0:
        return [np.zeros(1, np.int64)]
    above = (height - 1) // 2
    top, bottom = places(above), places(height - above - 1)
    top_size, size = (sum(map(len, part)) for part in (top, bottom))
    roots = top_size + size * np.arange(ARITY ** (above + 1))
    return top + [(roots[:, None] + depth[None, :]).ravel() for depth in bottom]


def height_of(nodes: int) -> int:
    """Steps from so many leaves to a single node."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // ARITY), height + 1
    return height


class Block:
    """One stored subtree; places without a node hold zeros."""

    def __init__(self, nodes: bytes, height: int):
        self.nodes, self.height = nodes, height

    @classmethod
    def build(cls, leaves: list[bytes], height: int) -> Block:
        where = places(height)
        nodes = np.zeros((sum(map(len, where)), DIGEST), np.uint8)
        level = leaves
        for depth in range(height, -1, -1):
            nodes[where[depth][:len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, DIGEST)
            level = [hashed(level[i:i + ARITY]) for i in range(0, len(level), ARITY)]
        return cls(nodes.tobytes(), height)

    def node(self, depth: int, index: int) -> bytes:
        start = int(places(self.height)[depth][index]) * DIGEST
        return self.nodes[start:start + DIGEST].strip(b"\0")

    def siblings(self, leaf: int) -> list[tuple[bytes, bytes]]:
        """For each step up from a leaf, the digests before and after the node in its run."""
        steps = []
        for depth in range(self.height, 0, -1):
            first, own = leaf // ARITY * ARITY, leaf % ARITY
            run = [self.node(depth, first + i) for i in range(ARITY)]
            steps.append((b"".join(run[:own]), b"".join(run[own + 1:])))
            leaf //= ARITY
        return steps


def fold(leaf: bytes, steps: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf leads to with these siblings."""
    for before, after in steps:
        leaf = hashed([before, leaf, after])
    return leaf


def numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``position`` from 0 in their tree, by id and digest.

    Rows are sorted over all tasks and written; each task numbers its own
    rows, and the counts of earlier tasks are added.
    """
    def count(batches):
        seen = {}
        for batch in batches:
            own = np.empty(batch.num_rows, np.int64)
            for i, tree in enumerate(batch.column("tree").to_pylist()):
                own[i] = seen.get(tree, 0)
                seen[tree] = own[i] + 1
            yield batch.append_column("own", pa.array(own))

    order = [F.col("tree").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf").asc()]
    # The part is noted where the rows are sorted, as files may be read in other parts.
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema) + ", own long"
    rows = written(dealt.mapInArrow(count, schema), "leaves")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("tree", "part").agg(F.count("*").alias("n"))
              .select(F.col("tree").alias("_tree"), F.col("part").alias("_part"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("leaves")))
    return rows.join(before, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part"))).withColumn(
        "position", F.col("before") + F.col("own")).drop("_tree", "_part", "before", "own", "part")


def blocks_of(leaves: DataFrame) -> DataFrame:
    """Subtrees over rows of (tree, position, leaf, leaves), the last being their number in the tree."""
    tree_type = leaves.schema["tree"].dataType.simpleString()

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        total, block = table["leaves"][0].as_py(), table["position"][0].as_py() // BLOCK_LEAVES
        height = BLOCK_HEIGHT if total > BLOCK_LEAVES else height_of(total)
        built = Block.build([leaf.encode() for leaf in table["leaf"].to_pylist()], height)
        return pa.table({"tree": table["tree"][:1], "block": pa.array([block]), "height": pa.array([height], pa.int32()),
                         "blocks": pa.array([-(-total // BLOCK_LEAVES)]), "root": [built.node(0, 0).decode()],
                         "nodes": pa.array([built.nodes], pa.binary())})

    block = F.floor(F.col("position") / BLOCK_LEAVES).alias("block")
    return leaves.select("tree", "position", "leaf", "leaves").groupBy("tree", block).applyInArrow(
        build, f"tree {tree_type}, block long, height int, blocks long, root string, nodes binary")


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """Tables of blocks from the leaves up; in the last one every tree is one block."""
    levels = [written(blocks_of(leaves), "blocks")]
    while not levels[-1].filter("blocks > 1").isEmpty():
        # Trees that have come down to one block stand as they are.
        below = levels[-1].select("tree", F.col("block").alias("position"), F.col("root").alias("leaf"), F.col("blocks").alias("leaves"))
        levels.append(written(blocks_of(below), "blocks"))
    return levels


STEPS = "array<struct<before:string,after:string>>"


def with_siblings(leaves: DataFrame, levels: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """Leaves (tree, position and more) with ``steps``, their siblings from the lowest up.

    Leaves and blocks meet by block.  What is ``above`` a tree's root (tree and
    steps) is added to all of its leaves, by way of the blocks.
    """
    level, higher = levels[0], levels[1:]
    if higher:
        roots = with_siblings(level.select("tree", F.col("block").alias("position")), higher, above)
        over = roots.select("tree", F.col("position").alias("block"), F.col("steps").alias("over"))
    elif above is not None:
        over = above.select("tree", F.lit(0).cast("long").alias("block"), F.col("steps").alias("over"))
    else:
        over = level.select("tree", "block", F.array().cast(STEPS).alias("over"))
    over = over.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), "over")
    blocks = level.join(over, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))).select(
        "tree", "block", "height", "nodes", "over")
    names = leaves.columns

    def look_up(wanted: pa.Table, stored: pa.Table) -> pa.Table:
        if not wanted.num_rows or not stored.num_rows:
            return wanted.select(names).slice(0, 0).append_column("steps", pa.array([], arrow_steps))
        block = Block(stored["nodes"][0].as_py(), stored["height"][0].as_py())
        over = stored["over"][0].as_py()
        steps = [[{"before": before.decode(), "after": after.decode()} for before, after in block.siblings(position % BLOCK_LEAVES)] + over
                 for position in wanted["position"].to_pylist()]
        return wanted.select(names).append_column("steps", pa.array(steps, arrow_steps))

    arrow_steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema) + f", steps {STEPS}"
    asked = leaves.withColumn("block", F.floor(F.col("position") / BLOCK_LEAVES))
    return asked.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(look_up, schema)


def proof_digest(steps: Column) -> Column:
    """One digest for all siblings of a leaf, from the lowest step up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with its siblings."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """Each leaf's place in the whole: rows of (tree, id, leaf and more) with subroot, root and steps.

    Every ``tree`` (a group of documents, null included) has its own hash
    tree, and their roots, in the order of their names, are the leaves of the
    one above.  Without rows there is no root and no row.
    """
    placed = numbered(leaves)
    levels = build_levels(placed)
    subroots = levels[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf"))
    top = numbered(subroots)
    above = with_siblings(top, build_levels(top)).select(F.col("id").alias("tree"), F.col("leaf").alias("subroot"), "steps")
    above = written(above.withColumn("root", folded(F.col("subroot"), F.col("steps"))), "subroots")
    roots = above.select(F.col("tree").alias("_tree"), "subroot", "root")
    placed = placed.drop("leaves").join(roots, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
    return with_siblings(placed, levels, above).drop("position")
