"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row's digest is a leaf.  The leaves of a group, in the order of their keys,
are hashed in pairs until one digest is left, the group's root; the groups' roots
are hashed in the same way to the root of the dataset.  Whoever holds that root can
check a single row with the siblings on its way up, without the other rows.

Of each tree only every :data:`STORED_EVERY`-th level is stored.  The nodes between
two stored levels form small subtrees that share no node, so they are computed again
where a proof needs them, one subtree in a task, and forgotten.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.shared import written

#: Levels from one stored level to the next; a subtree has at most 2 to this power leaves.
STORED_EVERY = 10


class Tree(NamedTuple):
    """Stored levels of one tree for each value of ``part``, from the leaves up.

    Each level has ``part``, ``position`` (from 0), ``digest``, ``depth`` (levels from
    the leaves to the root) and ``carried``.  The last level has the roots alone.
    """

    levels: list[DataFrame]


class Manifest(NamedTuple):
    """The trees of all groups, and the tree over their roots."""

    groups: Tree
    dataset: Tree


def leaf(*values: Column) -> Column:
    """Digest of a row's values.

    A value counts as its length in bytes, a colon and its text, so no two rows of
    different values look alike; NULL counts as a hyphen.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place in its ``part`` and the depth of a tree over that part.

    Rows are sorted over all tasks.  A part may span many of them: the places before
    each task come from one count for each task and part.
    """
    placed = written(rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
                     .withColumn("at", F.monotonically_increasing_id()), "sorted")
    task = F.shiftright("at", 33)  # the rest of the number counts the task's rows
    runs = placed.groupBy("part", task.alias("task")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    part = Window.partitionBy("part")
    before = F.sum("rows").over(part.orderBy("task")) - F.col("rows")
    last = F.sum("rows").over(part) - 1
    starts = runs.select(F.col("part").alias("of"), "task", (before - F.col("first")).alias("shift"),
                         F.when(last > 0, F.length(F.bin(last))).otherwise(0).alias("depth"))
    return placed.join(starts, F.col("part").eqNullSafe(F.col("of")) & (task == F.col("task"))
                       ).select("part", (F.col("at") + F.col("shift")).alias("position"),
                                "digest", "depth", "carried")


def _subtrees(level: DataFrame, number: int) -> DataFrame:
    """One row for each subtree above a stored level: its leaves and inner nodes.

    ``nodes`` has the digests of every level of the subtree, its leaves first.
    """
    members = level.groupBy("part", "depth", F.shiftright("position", STORED_EVERY).alias("position")
                            ).agg(F.array_sort(F.collect_list(F.struct(
                                "position", "digest", "carried"))).alias("members"))
    height = F.greatest(F.least(F.col("depth") - number * STORED_EVERY, F.lit(STORED_EVERY)), F.lit(0))

    def above(nodes: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: F.sha2(F.concat(
            F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))

    steps = F.slice(F.array(*map(F.lit, range(STORED_EVERY))), F.lit(1), height)
    nodes = F.aggregate(steps, F.array(F.col("members.digest")),
                        lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))
    return members.withColumn("nodes", nodes)


def _grow(leaves: DataFrame, order: list[str]) -> Tree:
    """Trees over ``part``, ``digest``, ``carried`` and the columns of ``order``."""
    levels = [written(_numbered(leaves, order), "level")]
    depth = levels[0].agg(F.max("depth")).first()[0] or 0
    for number in range(-(-depth // STORED_EVERY)):
        tops = _subtrees(levels[-1], number).select(
            "part", "position", F.element_at("nodes", -1)[0].alias("digest"), "depth",
            F.lit(None).cast("boolean").alias("carried"))
        levels.append(written(tops, "level"))
    return Tree(levels)


def _siblings(nodes: Column, place: Column) -> Column:
    """What stands before and after each node on the way up from a leaf of a subtree."""
    def step(level: Column, k: Column) -> Column:
        node = F.call_function("shiftright", place, k)
        right = node % 2 == 1
        return F.struct(F.when(right, F.get(level, node - 1)).otherwise("").alias("before"),
                        F.when(right, "").otherwise(F.coalesce(F.get(level, node + 1), F.lit("")))
                        .alias("after"))

    return F.transform(F.slice(nodes, F.lit(1), F.size(nodes) - 1), step)


def _descend(tree: Tree, above: DataFrame) -> DataFrame:
    """Proofs of a tree's leaves.

    ``above`` has ``of`` (a part), ``path`` (the steps from that part's root upwards) and
    ``roots``, which every leaf of the part gets too.
    """
    found = tree.levels[-1].join(above, F.col("part").eqNullSafe(F.col("of"))).select(
        "part", "position", "digest", "carried", "path", "roots")
    for number in reversed(range(len(tree.levels) - 1)):
        upper = found.select(F.col("part").alias("of"), F.col("position").alias("top"), "path",
                             "roots")
        inside = _subtrees(tree.levels[number], number).join(
            upper, F.col("part").eqNullSafe(F.col("of")) & (F.col("position") == F.col("top")))
        # Members stand in the order of their positions, without gaps.
        proved = F.transform("members", lambda m, i: F.struct(
            m.alias("leaf"), _siblings(F.col("nodes"), i).alias("steps")))
        found = inside.select("part", "path", "roots", F.explode(proved).alias("one")).select(
            "part", "one.leaf.*", F.concat("one.steps", "path").alias("path"), "roots")
    return found


def build(docs: DataFrame, digest: Column, group: str = "lang", key: str = "doc_id",
          **carried: Column) -> Manifest:
    """Build the manifest of ``docs`` with a tree for each value of ``group``.

    ``digest`` is a row's leaf (:func:`leaf`); leaves are ordered by ``key``.  Values of
    ``carried`` are kept beside the leaf and returned by :func:`proofs`.

    NULL is a group of its own, the first one, and a NULL key comes before others.  Rows
    that repeat a key are ordered by their digest, so the root does not depend on the
    order in which rows are read.  An empty table gives an empty manifest.
    """
    extra = F.struct(docs[key].alias("key"), *[v.alias(k) for k, v in carried.items()])
    leaves = written(docs.select(docs[group].alias("part"), docs[key].alias("key"),
                                 digest.alias("digest"), extra.alias("carried"),
                                 F.monotonically_increasing_id().alias("row")), "leaves")
    groups = _grow(leaves, ["key", "digest", "row"])
    roots = groups.levels[-1].select(F.lit(0).alias("part"), F.col("part").alias("key"), "digest",
                                     F.struct(F.col("part").alias("key")).alias("carried"))
    return Manifest(groups, _grow(roots, ["key"]))


def proofs(manifest: Manifest) -> DataFrame:
    """The proof of every row.

    Returns ``group``, ``carried`` (the row's ``key`` and what :func:`build` was given),
    ``leaf``, ``subroot`` (the root of the row's group), ``root`` and ``path``: for each
    level up to the root what stands ``before`` and ``after`` the row's node, empty where
    nothing does.
    """
    root = manifest.dataset.levels[-1].select(
        F.col("part").alias("of"), F.col("digest").alias("roots"),
        F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    groups = _descend(manifest.dataset, root).select(
        F.col("carried.key").alias("of"), "path",
        F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"))
    return _descend(manifest.groups, groups).select(
        F.col("part").alias("group"), "carried", F.col("digest").alias("leaf"), "roots.subroot",
        "roots.root", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""),
                  256)
