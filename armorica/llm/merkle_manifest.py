"""A Merkle tree over the rows of a data set, with the proof that each row belongs to it.

The leaves of a group, in order, are numbered from 0.  A node covers an interval of leaf numbers.  While a
group has several nodes, each two consecutive ones get a parent that covers both, a last single one gets a
parent of its own.  The groups' last nodes, in the groups' order, are the leaves of one more such tree.

Ten levels are built at a time, from blocks of at most 1,024 nodes.  Each node then joins its ancestors of
these levels: an interval contains another only if both begin in the same stretch of the parent's length,
so this stretch is a join key, and no group of nodes is gathered or compared as a whole.  What a parent
covers beside its child is the sibling that a proof needs.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armorica.operators.ordering import assign_ids, join_null_safe
from armorica.session import cut_lineage

BAND = 10  # levels that are built at a time
_NO_STEPS = "cast(array() as array<struct<before:string,after:string>>)"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields; each is written with its length in bytes, a null as ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _levels(nodes: pa.Array, heights: pa.Array) -> pa.Array:
    """The digests of each block of nodes, of their parents, and so on up to a height."""
    blocks = []
    for level, height in zip(nodes.to_pylist(), heights.to_pylist()):
        block = [level]
        for _ in range(height):
            level = [hashlib.sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
            block.append(level)
        blocks.append(block)
    return pa.array(blocks, pa.list_(pa.list_(pa.string())))


def _paths(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roots ``tree, digest`` and paths ``tree, lo, path`` of the leaves ``tree, size, lo, digest``.

    A path lists, for each level, what lies ``before`` and ``after`` the node on the way within its parent.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    bands, base = [], 0
    while True:
        width = 1 << (base + BAND)
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("lo") / width).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("lo", "digest"))).digest.alias("digests"))
        levels = F.arrow_udf(_levels, "array<array<string>>")("digests", F.greatest(F.lit(0), F.least(F.lit(BAND), height - base)))
        blocks = cut_lineage(blocks.select("tree", "size", (F.col("block") * width).alias("lo"), levels.alias("levels")), "manifest")
        bands.append((base, nodes, blocks))
        nodes = blocks.select("tree", "size", "lo", F.element_at("levels", -1)[0].alias("digest"))
        base += BAND
        if most <= width:
            break
    roots, paths = nodes.select("tree", "digest"), nodes.select("tree", "lo", F.expr(_NO_STEPS).alias("path"))
    for base, nodes, blocks in reversed(bands):
        paths = cut_lineage(_extend(paths, nodes, blocks, base, height), "manifest")
    return roots, paths


def _length(level: Column | str, base: int = 0) -> Column:
    """How many leaves a whole node covers, ``level`` levels above level ``base``."""
    return F.pow(F.lit(2), F.col(level) + base if isinstance(level, str) else level + base).cast("long")


def _parents(blocks: DataFrame, base: int) -> DataFrame:
    """``in_tree, at, stretch, begin, middle, end, left, right`` of each node above level ``base``.

    ``left`` covers the leaves from ``begin`` to before ``middle``, ``right`` (if any) those up to before ``end``.
    """
    below = blocks.select("tree", "size", "lo", F.posexplode(F.slice("levels", F.lit(1), F.size("levels") - 1)).alias("at", "nodes"))
    pairs = F.sequence(F.lit(0), F.floor((F.size("nodes") - 1) / 2).cast("int"))
    parents = below.withColumn("at", F.col("at") + 1).select("*", F.explode(pairs).alias("i"))
    parents = parents.withColumn("begin", F.col("lo") + F.col("i") * _length("at", base))
    return parents.select(
        F.col("tree").alias("in_tree"), "at", F.floor(F.col("begin") / _length("at", base)).alias("stretch"), "begin",
        (F.col("begin") + _length("at", base - 1)).alias("middle"),
        F.least(F.col("begin") + _length("at", base), "size").alias("end"),
        F.get("nodes", 2 * F.col("i")).alias("left"), F.get("nodes", 2 * F.col("i") + 1).alias("right"))


def _extend(above: DataFrame, nodes: DataFrame, blocks: DataFrame, base: int, height: Column) -> DataFrame:
    """Paths of the ``nodes`` at level ``base``, from those of their ancestors ten levels above."""
    levels = F.slice(F.sequence(F.lit(1), F.lit(BAND)), F.lit(1), F.greatest(F.lit(0), height - base))
    steps = nodes.select("tree", "lo", F.explode(levels).alias("level"))
    contains = ((F.col("tree") == F.col("in_tree")) & (F.col("level") == F.col("at"))
                & (F.floor(F.col("lo") / _length("level", base)) == F.col("stretch"))
                & (F.col("begin") <= F.col("lo")) & (F.col("lo") < F.col("end")))
    is_left = F.col("lo") < F.col("middle")
    steps = steps.join(_parents(blocks, base), contains).select("tree", "lo", F.struct(
        "level", F.when(is_left, "").otherwise(F.col("left")).alias("before"),
        F.when(is_left, F.coalesce("right", F.lit(""))).otherwise("").alias("after")).alias("step"))
    own = steps.groupBy("tree", "lo").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    own = own.select("tree", "lo", F.transform("steps", lambda s: F.struct(s.before.alias("before"), s.after.alias("after"))).alias("own"))
    width = 1 << (base + BAND)
    nodes = nodes.select("tree", "lo", (F.floor(F.col("lo") / width) * width).alias("top"))
    above = above.select("tree", F.col("lo").alias("top"), "path")
    return nodes.join(own, ["tree", "lo"], "left").join(above, ["tree", "top"]).select(
        "tree", "lo", F.concat(F.coalesce("own", F.expr(_NO_STEPS)), "path").alias("path"))


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with their group's ``subroot``, the ``root`` of all, and each row's ``proof``.

    ``leaf`` names the column with the rows' digests.  Leaves are numbered by ``order``, nulls first, and
    equal ones by digest; groups are ordered by their value, null first.  ``proof`` lists, from the leaf to
    the root, the digests that stand before and after the node on the way; ``folded`` leads from a leaf to
    the root with it.  Columns with these three names are replaced.  Repeated rows are leaves of their own.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    rows = cut_lineage(rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(group).alias("group"),
                                   F.col(order).alias("key"), F.col(leaf).alias("digest")), "manifest")
    numbered = assign_ids(rows, ["group", "key", "digest"], "number")
    groups = numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    leaves = join_null_safe(numbered, groups, ["group"], "inner").select(
        "row", "digest", "tree", "size", (F.col("number") - F.col("tree")).alias("lo"))
    leaves = cut_lineage(leaves, "manifest")
    subroots, paths = _paths(leaves.select("tree", "size", "lo", "digest"))
    tops = assign_ids(subroots, ["tree"], "number")
    tops = tops.select(F.lit(0).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("size"),
                       (F.col("number") - 1).alias("lo"), "digest", F.col("tree").alias("below"))
    roots, upper = _paths(tops.drop("below"))
    upper = tops.join(upper, ["tree", "lo"]).join(roots.withColumnRenamed("digest", "root"), "tree").select(
        F.col("below").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("upper"))
    return leaves.select("row", "tree", "lo").join(paths, ["tree", "lo"]).join(upper, "tree").select(
        "row.*", "subroot", "root", F.concat("path", "upper").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))
