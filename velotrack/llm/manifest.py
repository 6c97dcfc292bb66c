"""A Merkle tree over a table: one digest for all rows, and a short proof for each.

Every group of rows (a source, say) is a tree of its own whose nodes have up to
``FAN_OUT`` children, and the roots of these trees are the leaves of the last
one.  A level is built by a self join: every node's digest is sent to the
computed positions of its siblings, so each node learns the others of its run,
and the node in slot zero emits the parent.  The siblings met on the way up are
a row's proof: they lead from its own digest to the root without any other row.

Digests are lower-case hex SHA-256 and are hashed as that text.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.llm.ordering import numbered
from velotrack.llm.stored import written

FAN_OUT = 16


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text; a null as a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(digests: Column) -> Column:
    return F.array_join(F.transform(digests, _hex), "")


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Nodes (tree, index, size, digest, ...) with ``step``: their slot in a run, and the others of it in order."""
    index, slot = F.col("index"), F.col("index") % fan_out
    others = F.filter(F.sequence(F.lit(0), F.lit(fan_out - 1)), lambda s: s != slot)
    sent = nodes.select("tree", F.explode(F.transform(others, lambda s: index - slot + s)).alias("index"),
                        F.struct(slot.alias("slot"), "digest").alias("sibling"))
    met = sent.groupBy("tree", "index").agg(F.array_sort(F.collect_list("sibling"))["digest"].alias("siblings"))
    siblings = F.coalesce("siblings", F.array().cast("array<binary>")).alias("siblings")
    return nodes.join(met, ["tree", "index"], "left").withColumn("step", F.struct(slot.cast("int").alias("slot"), siblings)).drop("siblings")


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The nodes of all trees by height, leaves first, each level stored."""
    largest = leaves.agg(F.max("size")).first()[0]
    levels = [written(_with_siblings(leaves, fan_out), "merkle_level")] if largest else []
    while largest and largest > 1:
        run = F.concat(_hex(F.col("digest")), _joined(F.col("step.siblings")))
        parents = levels[-1].filter((F.col("size") > 1) & (F.col("step.slot") == 0)).select(
            "tree", F.floor(F.col("index") / fan_out).alias("index"), F.ceil(F.col("size") / fan_out).alias("size"),
            F.unhex(F.sha2(run, 256)).alias("digest"))
        levels.append(written(_with_siblings(parents, fan_out), "merkle_level"))
        largest = -(-largest // fan_out)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of every tree's root, the node that is alone on its level."""
    return reduce(DataFrame.union, [level.filter("size = 1").select("tree", "digest") for level in levels])


def _paths(levels: list[DataFrame], roots: DataFrame, fan_out: int) -> DataFrame:
    """The leaves with ``subroot`` and ``path``, the steps from each to its root and on.

    ``roots`` has the columns tree, subroot and path, the steps from there.
    They are handed down from parent to child, at most ``fan_out`` of them, so
    that no join meets a whole tree under one key.
    """
    found = None
    for level in reversed(levels):
        at_root = level.filter("size = 1").join(roots, "tree")
        if found is not None:
            above = found.select("tree", F.col("index").alias("parent"), "subroot", F.col("path").alias("above"))
            inner = level.filter("size > 1").withColumn("parent", F.floor(F.col("index") / fan_out)).join(above, ["tree", "parent"])
            at_root = at_root.unionByName(inner.withColumn("path", F.concat(F.array("step"), "above")).drop("parent", "above"))
        found = at_root
    return found


@dataclass(frozen=True)
class Manifest:
    """``rows``: group, key, kept columns, leaf, subroot and path of every row; ``root``: the digest of all."""

    rows: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, columns: list[str], group: str, key: str, keep: tuple[str, ...] = (),
                   fan_out: int = FAN_OUT) -> Manifest:
    """The Merkle tree over ``columns`` of ``rows``, grouped by ``group`` and ordered by ``key``.

    Groups are ordered by their text, null first, and rows by key, null first;
    rows of one key follow their digests, so repeated rows are leaves side by
    side and reruns agree.  A table without rows has no root.  Texts are hashed
    where they are read; only digests and the columns in ``keep`` are moved.
    """
    # Sorts before every text, so null groups come first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    digest = F.unhex(row_digest(*map(F.col, columns))).alias("digest")
    digests = rows.select(tree.alias("tree"), digest, F.struct(group, key, *keep).alias("row"))
    leaves = numbered(digests, "tree", [F.col(f"row.{key}"), F.col("digest")], "merkle_order")
    levels = _levels(leaves, fan_out)
    steps = "array<struct<slot:int,siblings:array<binary>>>"
    if not levels:
        return Manifest(rows.select(group, key, *keep, F.lit("").alias("leaf"), F.lit("").alias("subroot"),
                                    F.array().cast(steps).alias("path")), None)
    named = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = _levels(numbered(named, "tree", [F.col("name")], "merkle_tops"), fan_out)
    root = _roots(tops)
    ends = root.select("tree", F.col("digest").alias("subroot"), F.array().cast(steps).alias("path"))
    subroots = written(_paths(tops, ends, fan_out).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "path"),
                       "merkle_subroots")
    found = _paths(levels, subroots, fan_out).select(
        "row.*", _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), "path")
    return Manifest(found, root.first().digest.hex())


def proof_text(path: Column) -> Column:
    """The siblings of a path, level by level and left to right."""
    return _joined(F.flatten(F.transform(path, lambda step: step["siblings"])))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's digest and its path lead to."""
    def up(node: Column, step: Column) -> Column:
        left, right = (F.filter(step["siblings"], side) for side in (
            lambda _, i: i < step["slot"], lambda _, i: i >= step["slot"]))
        return F.sha2(F.concat(_joined(left), node, _joined(right)), 256)

    return F.aggregate(path, leaf, up)
