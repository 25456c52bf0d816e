"""A Merkle manifest of a dataset: one digest that fixes every row, and a short proof for each of them.

Every row is a leaf, the SHA-256 of its fields.  The leaves of a group (a source,
say) stand in order; every ``FAN_OUT`` neighbours are hashed into one node, level
by level, until one digest is left.  The groups' digests form one more tree,
whose root stands for the whole dataset.

Nodes are stored under their own digest, as (digest, children).  A proof is read
off by descending from the root: the digits of a leaf's rank, to the base
``FAN_OUT``, choose the child to open next, and the children passed over are
collected.  Leaves below one node share the way to it, so they travel as one row
until they part.  Reversed, the collected parts lead from the leaf to the root.
Ways and nodes are as many as the rows ask for, so both sides of these joins are
shuffled: no machine ever holds all of them.

Ranks come from a range sort and a count per partition, so no task needs a whole
group.  Odd input: a null field counts as ``-``; null groups and ids come first;
equal ids are ordered by digest; repeated rows are leaves of their own; an empty
table has no leaves and the root None.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embargo_spark.session import stored

FAN_OUT = 16


@dataclass
class Manifest:
    """``leaves`` has the carried columns plus (tree, index, digest); ``trees`` has (tree, group, digest, height).

    ``levels`` and ``top`` hold the nodes of the groups' trees and of the tree
    above them, lowest level first.
    """

    leaves: DataFrame
    trees: DataFrame
    levels: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def digest(*fields: Column) -> Column:
    """SHA-256 in hex of the fields, each written as its byte count, a colon and the value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``index``, their place in the group from 0, and the group's ``size``."""
    # The last key parts equal rows, so that a third of all rows may be alike.
    ties = rows.withColumn("_tie", F.monotonically_increasing_id())
    keys = [group, *order, "_tie"]
    placed = ties.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie").withColumn("_place", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("_part", F.shiftright("_place", 33)), "manifest_order")
    every = Window.partitionBy("_group")
    blocks = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_block")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    blocks = blocks.select(
        "_group", "_block",
        (F.sum("_n").over(every.orderBy("_block")) - F.col("_n") - F.col("_first")).alias("_shift"), F.sum("_n").over(every).alias("size"),
    )
    found = placed.join(blocks, (F.col("_part") == F.col("_block")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.withColumn("index", F.col("_place") + F.col("_shift")).drop("_group", "_block", "_part", "_place", "_shift")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash (tree, index, size, digest) into trees; returns their levels and the last digest and height of each tree."""
    levels, roots = [], [nodes.filter("size = 1").withColumn("height", F.lit(0))]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        nodes = nodes.filter("size > 1").groupBy("tree", F.expr(f"index div {FAN_OUT}").alias("above"), F.ceil(F.col("size") / FAN_OUT).alias("size")).agg(run.alias("run"))
        nodes = nodes.select("tree", F.col("above").alias("index"), "size", F.col("run.digest").alias("children"))
        nodes = stored(nodes.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest_nodes")
        levels.append(nodes.select("digest", "children"))
        nodes = nodes.drop("children")
        roots.append(nodes.filter("size = 1").withColumn("height", F.lit(len(levels))))
        largest = -(-largest // FAN_OUT)
    return levels, reduce(DataFrame.union, [r.select("tree", "digest", "height") for r in roots])


def build(docs: DataFrame, fields: list[str], group: str = "source", id: str = "doc_id", carry: dict[str, Column] | None = None) -> Manifest:
    """Hash all rows of ``docs`` over ``fields``, with one tree per value of ``group`` and leaves by ascending ``id``.

    ``carry`` names columns, worked out on the rows, that stay with the leaves.
    """
    kept = [c.alias(f"_c_{n}") for n, c in (carry or {}).items()]
    rows = stored(docs.select(F.col(group).alias("_g"), F.col(id).alias("_id"), digest(*[F.col(f) for f in fields]).alias("digest"), *kept), "manifest_leaves")
    groups = _ranked(rows.groupBy(F.col("_g").alias("_name")).count().withColumn("_all", F.lit(0)), "_all", ["_name"])
    groups = stored(groups.select(F.col("index").alias("tree"), "_name"), "manifest_groups")
    leaves = _ranked(rows, "_g", ["_id", "digest"]).join(groups, F.col("_g").eqNullSafe(F.col("_name")))
    leaves = stored(leaves.select("tree", "index", "size", "digest", *[F.col(f"_c_{n}").alias(n) for n in carry or {}]), "manifest_leaves")
    levels, roots = _grow(leaves.select("tree", "index", "size", "digest"))
    trees = stored(roots.join(groups, "tree").withColumnRenamed("_name", "group"), "manifest_trees")
    heads = trees.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"), F.lit(trees.count()).cast("long").alias("size"), "digest")
    top, last = _grow(heads)
    root = last.first()
    return Manifest(leaves.drop("size"), trees, levels, top, root and root["digest"])


def _siblings(children: Column, digit: Column) -> Column:
    """The digests before and after one of the children, each side joined."""
    at = digit.cast("int")
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), at), "").alias("left"),
        F.array_join(F.slice(children, at + 2, F.lit(FAN_OUT)), "").alias("right"),
    )


def _opened(front: DataFrame, level: DataFrame) -> DataFrame:
    """Look up the children of the nodes that the descent has reached."""
    return front.join(level.dropDuplicates(["digest"]).hint("merge"), "digest")


def _descended(front: DataFrame, level: DataFrame) -> DataFrame:
    """Go one level down to every child; the others on its level join its way."""
    below = _opened(front, level).select("*", F.posexplode("children").alias("_digit", "_child"))
    return below.select(
        "tree", (F.col("index") * FAN_OUT + F.col("_digit")).alias("index"), F.col("_child").alias("digest"),
        F.array_append("way", _siblings(F.col("children"), F.col("_digit"))).alias("way"),
    )


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests``, rows with (tree, index) of leaves, with ``subroot`` and ``siblings``, an array of (left, right) from leaf to root."""
    runs = stored(requests.select("tree", F.expr(f"index div {FAN_OUT}").alias("index")).distinct(), "manifest_requests")
    trees = manifest.trees
    front = trees.sparkSession.createDataFrame([(0, 0, manifest.root)], "tree long, index long, digest string")
    front = front.withColumn("way", F.array().cast("array<struct<left:string,right:string>>"))
    for level in reversed(manifest.top):
        front = _descended(front, level)
    heads = front.select(F.col("index").alias("tree"), F.lit(0).cast("long").alias("index"), "digest", "way")
    heads = stored(heads.join(trees.select("tree", "height"), "tree").join(runs.select("tree").distinct(), "tree", "left_semi"), "manifest_heads")
    front = heads.filter("false").drop("height")
    for height in range(len(manifest.levels), 1, -1):
        wanted = runs.select("tree", F.expr(f"index div {FAN_OUT ** (height - 2)}").alias("index")).distinct()
        front = front.union(heads.filter(F.col("height") == height).select(front.columns))
        front = _descended(front, manifest.levels[height - 1]).join(wanted.hint("merge"), ["tree", "index"], "left_semi")
    ends = heads.filter("height = 0").select("tree", "index", "way", F.lit(None).cast("array<string>").alias("children"))
    if manifest.levels:
        front = front.union(heads.filter("height = 1").select(front.columns))
        ends = ends.union(_opened(front, manifest.levels[0]).select(ends.columns))
    ends = ends.join(heads.select("tree", F.col("digest").alias("subroot")), "tree").withColumnRenamed("index", "_run")
    found = requests.withColumn("_run", F.expr(f"index div {FAN_OUT}")).join(ends.hint("merge"), ["tree", "_run"])
    own = F.when(F.col("children").isNull(), F.array()).otherwise(F.array(_siblings(F.col("children"), F.col("index") % FAN_OUT)))
    return found.withColumn("siblings", F.concat(own, F.reverse("way"))).drop("_run", "way", "children")


def proof_digest(siblings: Column) -> Column:
    """One SHA-256 over all digests of a proof."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(siblings, leaf, lambda found, s: F.sha2(F.concat(s["left"], found, s["right"]), 256))
