"""A Merkle tree over the rows of a table: digests per group, one root, and a proof for every row.

The rows of a group, in order, are the leaves of its tree. Every 16 neighbouring
nodes become one node, until a single one is left; the groups' last nodes then
form a tree in the same way, whose last node is the root.

Only every third level is stored. The levels between are computed anew when
proofs are taken: a task reads the stored nodes of one aligned subtree (at most
16 to the power of three), rebuilds what lies above them, hands out the
neighbours of each node, and forgets the subtree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.llm.texts import cut_lineage

WIDTH = 16
STORED_EVERY = 3
SUBTREE = WIDTH**STORED_EVERY
# Proofs are handed to Spark for so many nodes at a time.
ROWS_OUT = 512
STEP = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])
PATH = T.ArrayType(STEP)


def digest(*columns: F.Column) -> F.Column:
    """SHA-256 of the values one after another: each is ``-`` if null, else its size in bytes, ``:`` and its text."""
    texts = [c.cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def fold(node: F.Column, path: F.Column) -> F.Column:
    """The root that a node leads to with the neighbours of its proof."""
    return F.aggregate(path, node, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def neighbours(path: F.Column) -> F.Column:
    """All neighbours of a proof as one text, level by level from the row up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def numbered(rows: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """Adds ``place``, from 0 within each group, the group's ``size``, and its number ``tree``; the result is stored.

    Rows are sorted across all tasks, so that a group can span many of them; a
    task's rows only need the number of rows in the tasks before. Without a
    ``group`` column, the whole table is one group.
    """
    own = F.col(group) if group else F.lit(0)
    sort = [F.asc_nulls_first(name) for name in ([group] if group else []) + order]
    dealt = rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
    # The upper bits of this id are the task, the lower 33 the row within it.
    kept = cut_lineage(dealt.withColumn("_at", F.monotonically_increasing_id()).withColumn("_own", own))
    task = F.shiftright("_at", 33)
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and task.
    parts = (
        kept.groupBy(F.col("_own").alias("_group"), task.alias("_task"))
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
        .select("_group", "_task", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                F.sum("_n").over(whole).alias("size"))
    )
    if group:
        parts = cut_lineage(parts)
        names = numbered(parts.select(F.col("_group").alias("_name")).distinct(), ["_name"])
        names = names.select("_name", F.col("place").alias("tree"))
        parts = parts.join(names, F.col("_group").eqNullSafe(F.col("_name"))).drop("_name")
    else:
        parts = parts.withColumn("tree", F.lit(0).cast("long"))
    place = (F.col("_at") - F.col("_first") + F.col("_before")).alias("place")
    same = F.col("_own").eqNullSafe(F.col("_group")) & (task == F.col("_task"))
    return kept.join(parts, same).select(*rows.columns, "tree", place, "size")


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """The stored nodes of a subtree and the levels above, up to the next stored one or the tree's last node.

    ``size`` is the number of stored nodes in the whole tree.
    """
    out = [nodes]
    while size > 1 and len(out) <= STORED_EVERY:
        below, size = out[-1], -(-size // WIDTH)
        out.append([
            sha256("".join(below[i : i + WIDTH]).encode()).hexdigest() for i in range(0, len(below), WIDTH)
        ])
    return out


def subtrees(
    nodes: DataFrame, function: Callable[[pa.Table], Iterator[pa.RecordBatch]], kind: T.StructType
) -> DataFrame:
    """Apply ``function`` to the rows of each subtree, in order of ``place`` with nulls first."""
    subtree = F.floor(F.col("place") / SUBTREE) if "subtree" not in nodes.columns else F.col("subtree")
    dealt = nodes.withColumn("subtree", subtree.cast("long")).repartition("tree", "subtree")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None
        for batch in batches:
            trees, parts = batch.column("tree").to_pylist(), batch.column("subtree").to_pylist()
            first = 0
            for row, own in enumerate(zip(trees, parts)):
                if own != at:
                    held.append(batch.slice(first, row - first))
                    if at is not None:
                        yield from function(pa.Table.from_batches(held))
                    held, at, first = [], own, row
            held.append(batch.slice(first))
        if at is not None:
            yield from function(pa.Table.from_batches(held))

    return dealt.sortWithinPartitions("tree", "subtree", F.asc_nulls_first("place")).mapInArrow(run, kind)


def _climb(nodes: DataFrame) -> DataFrame:
    """The next stored level: the last node of each subtree, as ``tree``, ``place``, ``size`` and ``node``."""
    kind = T.StructType([T.StructField(n, T.LongType()) for n in ("tree", "place", "size")] + [T.StructField("node", T.StringType())])

    def top(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        size = rows["size"][0].as_py()
        above = levels(rows["node"].to_pylist(), size)
        yield pa.RecordBatch.from_pylist(
            [{"tree": rows["tree"][0].as_py(), "place": rows["subtree"][0].as_py(),
              "size": -(-size // SUBTREE), "node": above[-1][0]}],
            schema=pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("node", pa.string())]),
        )

    return subtrees(nodes.select("tree", "place", "size", "node"), top, kind)


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Adds each node's ``path``: its neighbours below the next stored level, then those in ``above``.

    ``above`` has ``tree``, ``place`` and ``path`` of the next stored level.
    """
    known = nodes.withColumn("subtree", F.floor(F.col("place") / SUBTREE)).withColumn("path", F.lit(None).cast(PATH))
    heads = above.select("tree", F.col("place").alias("subtree"), "path")
    kind = T.StructType([*nodes.schema.fields, T.StructField("path", PATH)])

    def hand_out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        shared = [(step["left"], step["right"]) for step in rows["path"][0].as_py()]
        rows = rows.slice(1).combine_chunks()
        built = levels(rows["node"].to_pylist(), rows["size"][0].as_py())
        steps = []
        for level in built[:-1]:
            runs = [level[i : i + WIDTH] for i in range(0, len(level), WIDTH)]
            steps.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
        for first in range(0, len(rows), ROWS_OUT):
            part = rows.slice(first, ROWS_OUT)
            paths = [
                step for row in range(first, first + len(part))
                for step in [*(own[row // WIDTH**up] for up, own in enumerate(steps)), *shared]
            ]
            each = len(steps) + len(shared)
            values = pa.StructArray.from_arrays(
                [pa.array([p[side] for p in paths], pa.string()) for side in (0, 1)], names=["left", "right"]
            )
            ends = pa.array(range(0, each * len(part) + 1, each) if each else [0] * (len(part) + 1), pa.int32())
            out = part.select(nodes_columns).append_column("path", pa.ListArray.from_arrays(ends, values))
            yield from out.to_batches()

    nodes_columns = nodes.columns
    return subtrees(known.unionByName(heads, allowMissingColumns=True), hand_out, kind)


@dataclass
class Manifest:
    """The stored levels of all trees: ``rows`` are the leaves, ``groups`` the leaves of the tree over the groups."""

    rows: DataFrame
    group_levels: list[DataFrame]
    groups: DataFrame
    top_levels: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The root digest; none for an empty table."""
        last = self.top_levels[-1].first()
        return last["node"] if last else None

    def proofs(self) -> DataFrame:
        """The rows with their group's last node ``subroot``, and their ``path`` to the root for :func:`fold`."""
        top = self.top_levels
        path = top[-1].select("tree", "place", F.array().cast(PATH).alias("path"))
        for level in reversed(top[:-1]):
            path = _descend(level, path)
        # A group's path starts at the last node of its tree, wherever that is stored.
        path = cut_lineage(path).select(F.col("place").alias("tree"), "path")
        finished = F.col("size") == 1
        paths = None
        for level in reversed(self.group_levels):
            ends = level.filter(finished).join(path, "tree")
            if paths is None:
                paths = ends
            else:
                lower = _descend(level.filter(~finished), paths)
                paths = lower.unionByName(ends)
            if level is not self.group_levels[0]:
                paths = cut_lineage(paths.select("tree", "place", "path"))
        return paths.join(self.groups.select("tree", F.col("node").alias("subroot")), "tree")


def build(rows: DataFrame, group: str, order: list[str], node: str = "leaf") -> Manifest:
    """The trees over ``rows``; the column ``node`` holds the digests of the leaves.

    Groups are ordered by their bytes, the null group first. Rows of a group are
    ordered by the ``order`` columns, nulls first, and then by their digest, so
    repeated rows don't make the root depend on chance. An empty table has no root.
    """
    hashed = cut_lineage(rows.withColumnRenamed(node, "node"))
    leaves = cut_lineage(numbered(hashed, [*order, "node"], group))
    group_levels = _all_levels(leaves)
    ends = [level.filter("size = 1").select("tree", "node") for level in group_levels]
    groups = ends[0]
    for level in ends[1:]:
        groups = groups.unionByName(level)
    groups = cut_lineage(groups)
    top = groups.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
        F.lit(groups.count()).cast("long").alias("size"), "node",
    )
    return Manifest(leaves, group_levels, groups, _all_levels(top))


def _all_levels(nodes: DataFrame) -> list[DataFrame]:
    """The stored levels from the given one up to where every tree has ended."""
    out = [nodes]
    while not (open_ := out[-1].filter("size > 1")).isEmpty():
        out.append(cut_lineage(_climb(open_)))
    return out
