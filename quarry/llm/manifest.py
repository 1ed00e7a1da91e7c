"""Merkle trees over the rows of a dataset: one root for the whole, and for every row the proof that it belongs there.

A node is the hex SHA-256 of the digests below it. The nodes of a level lie in
aligned blocks of 256, and a block keeps each of its levels as one hex string:
a parent is the hash of 128 characters of the level below, and the part of
those characters to the left or right of a node is its step of the proof. The roots of
the blocks are the nodes of the next, 256 times smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

BLOCK_LEVELS = 8
BLOCK = 1 << BLOCK_LEVELS
DIGEST = 64  # hex digits of a SHA-256


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row's values: each as its UTF-8 length, a colon and the text of the value, null as a hyphen."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of a proof's digests, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, the place in its tree by key and digest, and ``n``, the tree's number of leaves.

    All trees are sorted together, so a large one is spread over many tasks;
    the counts that turn places in a task into places in a tree are one row per task and tree.
    """
    ordered = cut_lineage(leaves.orderBy("tree", "key", "digest").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    return ordered.join(parts, ["tree", "part"]).select("tree", "n", (F.col("place") + F.col("shift")).alias("at"), "digest", "kept")


def _parents(level: Column) -> Column:
    """The level above: every two digests, or a last single one, become their hash."""
    runs = F.sequence(F.lit(1), F.length(level), F.lit(2 * DIGEST))
    return F.array_join(F.transform(runs, lambda k: F.sha2(F.substring(level, k, F.lit(2 * DIGEST)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, n, nodes, levels): levels from the nodes themselves up to the block's root.

    A block of a larger tree has all of its eight levels, so that the roots of
    full and partly filled blocks stand on the same one.
    """
    blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block")).agg(
        F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "digest", "kept"))).alias("nodes"))
    top = lambda levels: F.element_at(levels, -1)
    done = lambda levels: (F.col("n") <= BLOCK) & (F.length(top(levels)) == DIGEST)
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(F.array_join("nodes.digest", "")),
                         lambda found, _: F.when(done(found), found).otherwise(F.concat(found, F.array(_parents(top(found))))))
    return blocks.select("tree", "block", "n", "nodes", levels.alias("levels"))


def _step(level: Column, node: Column) -> Column:
    """What stands left and right of a node among the two digests that are hashed together."""
    odd, start = node % 2 == 1, F.shiftright(node, 1) * (2 * DIGEST) + 1
    return F.struct(F.when(odd, F.substring(level, start, F.lit(DIGEST))).otherwise("").alias("left"),
                    F.when(odd, "").otherwise(F.substring(level, start + DIGEST, F.lit(DIGEST))).alias("right"))


def _proofs(leaves: DataFrame, above: bool) -> DataFrame:
    """(digest, kept, subroot, root, proof) of leaves (tree, key, digest, kept).

    With ``above``, the trees' roots, in order of tree, are the leaves of one more tree.
    """
    nodes, passes = _numbered(leaves), []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        passes.append(_blocks(nodes))
        if most <= BLOCK:
            break
        most = -(-most // BLOCK)
        nodes = cut_lineage(passes[-1].select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"),
                                              F.element_at("levels", -1).alias("digest"), F.lit(None).cast("int").alias("kept")))
    roots = passes[-1].select("tree", F.element_at("levels", -1).alias("subroot"))
    if above:
        known = _proofs(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("subroot").alias("digest"),
                                     F.struct("tree").alias("kept")), above=False)
        known = known.select("kept.tree", F.col("digest").alias("subroot"), "root", "proof")
    else:
        known = roots.select("tree", "subroot", F.col("subroot").alias("root"), F.expr("cast(array() as array<struct<left string, right string>>)").alias("proof"))
    known = known.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(passes):  # from the roots down: each block's nodes go on with the proof of the block
        node = (F.col("node.at") % BLOCK).cast("int")
        heights = F.slice(F.col("levels"), F.lit(1), F.size("levels") - 1)
        steps = F.transform(heights, lambda level, k: _step(level, F.call_function("shiftright", node, k)))
        rows = blocks.join(known, ["tree", "block"]).select("tree", "subroot", "root", "proof", "levels", F.explode("nodes").alias("node"))
        known = rows.select("tree", F.col("node.at").alias("block"), "subroot", "root", F.concat(steps, "proof").alias("proof"),
                            "node.digest", "node.kept")
    return known.select("digest", "kept", "subroot", "root", "proof")


def merkle_manifest(docs: DataFrame, columns: Sequence[str], key: str, group: str, keep: Sequence[str] = ()) -> DataFrame:
    """Manifest of a table: per row its leaf, its group's root, the root of all, and the proof.

    Returns the columns ``keep`` and ``key`` of each row, ``leaf`` (:func:`row_digest` of ``columns``),
    ``subroot``, ``root`` and ``proof``, an array of (left, right) with the hex digests
    beside the row's path, one step per level, both empty where a node is hashed alone.
    Each value of ``group`` has a tree of its own over its rows by ascending ``key``, nulls first; rows
    with the same key follow by leaf, so equal rows have places of their own and any of them fits.
    The trees' roots, ordered by group (null first, then by UTF-8 bytes), make the tree of the root.
    An empty table has an empty manifest. Other columns aren't read.
    """
    kept = list(dict.fromkeys([key, *keep]))
    of = F.col(group).cast("string")
    leaves = docs.select(F.when(of.isNull(), "").otherwise(F.concat(F.lit("="), of)).alias("tree"), F.col(key).alias("key"),
                         row_digest(*(F.col(c) for c in columns)).alias("digest"), F.struct(*kept).alias("kept"))
    return _proofs(leaves, above=True).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def verify_leaves(manifest: DataFrame, received: str) -> DataFrame:
    """Check digests received for the rows of a manifest: adds ``proof_sha256``, ``folded_root`` and ``verified``.

    ``received`` is a column of the manifest with the :func:`row_digest` of the row as it is now.
    """
    checked = manifest.withColumns({"proof_sha256": proof_digest(F.col("proof")), "folded_root": folded_root(F.col(received), F.col("proof"))})
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
