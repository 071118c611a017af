"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each row.

Rows are the leaves of one tree for each group, in a given order. Every two
consecutive nodes of a level become their common digest, a last one without a
partner its own, until one node is left: the group's root. The groups' roots,
in the order of the groups, are the leaves of the top tree.

The trees are stored as a content-addressed graph: a record holds a digest and
the up to 1,024 nodes that lie ``LEVELS`` levels below it. To prove leaves, the
requests descend from the root: the binary digits of a leaf's place choose a
child in each record, and the children that were not chosen are collected. The
path, reversed, leads from the leaf to the root.

Everything runs as DataFrame expressions. A task holds one record at a time,
however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.common import fresh_names, numbered, written

LEVELS = 10
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns one after another, each as its length in bytes, a colon and its text, or - for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shift(number: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", number, bits if isinstance(bits, Column) else F.lit(bits))


def _pairs(nodes: Column) -> Column:
    """The next level of a tree: the digest of every two consecutive nodes."""
    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(2)), lambda n: F.sha2(F.array_join(F.slice(nodes, n, 2), ""), 256))


def _levels(children: Column, levels: Column) -> Column:
    """The nodes of each level of a record, from its children up to the digest itself."""
    up = F.sequence(F.lit(1), levels)
    return F.aggregate(up, F.array(children), lambda done, _: F.concat(done, F.array(_pairs(F.element_at(done, -1)))))


def _steps(levels: Column, child: Column) -> Column:
    """What stands beside a child's path on each level of a record, from the top down."""

    def step(level: Column) -> Column:
        nodes, at = F.get(levels, level), _shift(child, level).cast("int")
        odd = at % 2 == 1
        before = F.when(odd, F.get(nodes, at - 1)).otherwise("")
        after = F.when(odd, "").otherwise(F.coalesce(F.get(nodes, at + 1), F.lit("")))
        return F.struct(before.alias("before"), after.alias("after"))

    return F.transform(F.sequence(F.size(levels) - 2, F.lit(0), F.lit(-1)), step)


@dataclass
class Store:
    """Trees as records: for each layer (tree, place, digest, children, levels), and the trees' roots (tree, digest, height)."""

    layers: list[DataFrame]
    roots: DataFrame


def build(nodes: DataFrame) -> Store:
    """Store the trees over the leaves in ``nodes``: tree, place (from 0 without gaps), digest."""
    size = F.count("*")
    height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height")
    heights = written(nodes.groupBy("tree").agg(height), "tree_heights")
    nodes = nodes.select("tree", "place", "digest").join(heights, "tree")
    tallest = heights.agg(F.max("height")).first()[0] or 0
    layers, done = [], [nodes.where("height = 0")]
    for below in range(0, tallest, LEVELS):
        node = F.struct("place", "digest")
        levels = F.least(F.col("height") - below, F.lit(LEVELS))
        records = nodes.where(F.col("height") > below).groupBy("tree", "height", _shift(F.col("place"), LEVELS).alias("place")).agg(
            F.transform(F.array_sort(F.collect_list(node)), lambda n: n["digest"]).alias("children")
        )
        top = F.element_at(_levels(F.col("children"), F.col("levels")), -1)[0]
        layers.append(written(records.withColumn("levels", levels).withColumn("digest", top), "tree_records"))
        nodes = layers[-1].select("tree", "place", "digest", "height")
        done.append(nodes.where(F.col("height") <= below + LEVELS))
    roots = done[0]
    for more in done[1:]:
        roots = roots.unionByName(more)
    return Store(layers, written(roots.select("tree", "digest", "height"), "tree_roots"))


def descend(store: Store, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests with ``steps``, the path from the root down to the leaf that each names.

    starts has the steps that lead to each tree's root (tree, steps); requests
    has tree, place and one more column, which is kept. Requests for leaves
    below the same record share its path, so they descend as one.
    """
    kept = requests.columns[2]
    frontier = store.roots.join(starts, "tree").withColumn("place", F.lit(0).cast("long"))
    for below in range((len(store.layers) - 1) * LEVELS, -1, -LEVELS):
        digit = _shift(F.col("place"), below).bitwiseAND(F.lit((1 << LEVELS) - 1)).cast("int").alias("digit")
        asks = requests.select("tree", _shift(F.col("place"), below + LEVELS).alias("place"), digit, *[kept] * (not below))
        asks = (asks.distinct() if below else asks).groupBy("tree", "place").agg(
            F.collect_list(F.struct("digit", *[kept] * (not below))).alias("asks")
        )
        # Equal digests have equal children, so one record of each is enough.
        records = store.layers[below // LEVELS].select("digest", "children", "levels").dropDuplicates(["digest"])
        met = frontier.where(F.col("height") > below).join(asks, ["tree", "place"]).join(records, "digest")

        def paths(levels: Column) -> Column:
            def path(ask: Column) -> Column:
                steps = F.concat("steps", _steps(levels, ask["digit"]))
                return F.struct(ask.alias("ask"), levels[0][ask["digit"]].alias("digest"), steps.alias("steps"))

            return F.transform("asks", path)

        paired = _with(_levels(F.col("children"), F.col("levels")), paths)
        found = met.select("tree", "height", "place", F.inline(paired))
        done = frontier.where(F.col("height") <= below)
        if not below:
            return found.select("tree", f"ask.{kept}", "steps").unionByName(
                done.select("tree", "steps").join(requests.select("tree", kept), "tree")
            )
        place = (F.shiftleft("place", LEVELS) + F.col("ask.digit")).alias("place")
        found = found.select("tree", "height", place, "digest", "steps")
        frontier = written(found.unionByName(done.select(*found.columns)), "tree_paths")
    return requests.select("tree", kept).join(frontier.select("tree", "steps"), "tree")


def prove(leaves: DataFrame, group: str, order: list[str], digest: str) -> DataFrame:
    """All columns of ``leaves`` with subroot, root and steps, the proof of each row.

    group names the column whose values (null first) have a tree each, order the
    columns that sort its rows (nulls first), digest the leaves' digests. A step
    holds what is put before and after the digest so far to give the next one;
    see ``folded``. Repeated rows are leaves of their own. An empty table gives
    an empty result. A new column whose name is taken gets underscores added.
    """
    held = leaves.select(
        F.col(f"`{group}`").alias("group"), F.struct(*[F.col(f"`{c}`") for c in order]).alias("order"),
        F.col(f"`{digest}`").alias("digest"), F.struct("*").alias("row"),
    )
    rows = numbered(held, ["group"], ["order"]).select(F.col("start").alias("tree"), "place", "digest", "row")
    rows = written(rows, "tree_leaves")
    trees = build(rows)
    groups = numbered(trees.roots.select(F.col("tree").alias("member"), "digest"), [], ["member"])
    groups = written(groups.select(F.lit(0).cast("long").alias("tree"), "place", "digest", "member"), "tree_groups")
    top = build(groups)
    down = descend(top, top.roots.select("tree", F.array().cast(STEPS).alias("steps")), groups.select("tree", "place", "member"))
    found = descend(trees, written(down.select(F.col("member").alias("tree"), "steps"), "tree_starts"), rows.select("tree", "place", "row"))
    # One row for each group, and a single root.
    ends = trees.roots.select("tree", F.col("digest").alias("subroot")).join(top.roots.select(F.col("digest").alias("root")))
    names = fresh_names(leaves, ["subroot", "root", "steps"])
    found = found.withColumn("steps", F.reverse("steps"))
    return found.join(written(ends, "tree_ends"), "tree").select(
        "row.*", *[F.col(c).alias(n) for c, n in zip(["subroot", "root", "steps"], names)]
    )


def siblings(steps: Column) -> Column:
    """Every digest of a proof, from the leaf to the root, one after another."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(steps, digest, lambda done, s: F.sha2(F.concat(s["before"], done, s["after"]), 256))
