"""Merkle manifests: proofs that a document belongs to a published data set.

Every document is a leaf.  The leaves of a group form a tree, and the tops of
all trees form one more tree, whose top is the root of the data set.  Whoever
knows the root can check a document with the few digests of its proof, and any
change to a document changes the root.

A tree is built from windows.  Level by level, lag and lead columns at fixed
offsets hold the digests beside a node; its place in its run of siblings and the
length of the run tell which of them count, and the first child's row hashes the
parent.  Windows are cut into blocks of whole subtrees, so a group with most of
the documents spreads over many tasks; the tops of the blocks are built up in
the same way until one node is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.store import materialised
from starmart.operators.keys import number_rows

FAN_OUT = 2
#: Leaves of a block at most; a block is a window's partition.
BLOCK_ROWS = 1024


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after the other, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that neighbouring values can't be confused; null: ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    return digest(*map(field, values))


def folded(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, start, lambda node, beside: digest(beside["left"], node, beside["right"]))


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Each node with ``_steps``, the siblings on its way up through its block, and ``_top``, the block's top node.

    ``nodes`` has ``_tree``, ``_place`` (from 0 without gaps), ``_size`` (nodes
    of the tree) and ``_node``.
    """
    span = fan_out ** levels
    rows = nodes.withColumn("_block", F.floor(F.col("_place") / span)).withColumn("_top", F.col("_node"))
    block = Window.partitionBy("_tree", "_block").orderBy("_place")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place, top = F.col("_place"), F.col("_top")
    for level in range(levels):
        width = fan_out ** level  # leaves below a node; the first of them holds its digest
        slot = F.floor(place / width) % fan_out
        before = [F.when(slot >= j, F.lag(top, j * width).over(block)) for j in range(fan_out - 1, 0, -1)]
        after = [F.when(slot + j < fan_out, F.lead(top, j * width).over(block)) for j in range(1, fan_out)]
        open_tree = F.col("_size") > width  # more than one node is left
        rows = rows.withColumns({
            "_left": F.concat(*(F.coalesce(c, F.lit("")) for c in before)),
            "_right": F.concat(*(F.coalesce(c, F.lit("")) for c in after)),
        })
        beside = F.when(open_tree & (place % width == 0), F.struct(F.col("_left").alias("left"), F.col("_right").alias("right")))
        parent = F.when(~open_tree, top).when(place % (width * fan_out) == 0, digest(top, F.col("_right")))
        rows = rows.withColumns({f"_step{level}": F.last(beside, ignorenulls=True).over(so_far), "_top": parent})
    steps = [f"_step{level}" for level in range(levels)]
    return rows.withColumns({
        "_steps": F.filter(F.array(*steps), lambda s: s.isNotNull()),
        "_top": F.first(top).over(block),
    }).drop("_left", "_right", *steps)


def _paths(nodes: DataFrame, largest: int, fan_out: int, levels: int, of_trees: bool = False) -> DataFrame:
    """``nodes`` with ``_subroot``, ``_root`` and ``_steps``, the siblings on the way to the root."""
    span = fan_out ** levels
    rows = materialised(_climb(nodes, fan_out, levels), "merkle-nodes")
    tops = rows.where(F.col("_place") % span == 0).select(
        "_tree", F.col("_block").alias("_place"), F.ceil(F.col("_size") / span).alias("_size"), F.col("_top").alias("_node"))
    if largest > span:
        above = _paths(tops, -(-largest // span), fan_out, levels, of_trees)
    elif of_trees:
        return rows.withColumns({"_subroot": F.col("_top"), "_root": F.col("_top")})
    else:
        numbered, count = number_rows(tops.select(F.col("_tree").alias("_name"), "_node"), ["_name"], "_number")
        subroots = numbered.select("_name", "_node", F.lit("").alias("_tree"), (F.col("_number") - 1).alias("_place"),
                                   F.lit(count).cast("long").alias("_size"))
        above = _paths(subroots, count, fan_out, levels, of_trees=True).select(
            F.col("_name").alias("_tree"), F.lit(0).cast("long").alias("_place"), F.col("_node").alias("_subroot"), "_root", "_steps")
    above = above.select("_tree", F.col("_place").alias("_block"), "_subroot", "_root", F.col("_steps").alias("_more"))
    return rows.join(above, ["_tree", "_block"]).withColumn("_steps", F.concat("_steps", "_more")).drop("_more")


def manifest(leaves: DataFrame, group: str, order: str, fan_out: int = FAN_OUT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of ``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``leaves`` has a column ``leaf`` with each row's digest.  The rows of each
    value of ``group`` make a tree in ascending ``order``; rows with the same
    ``order`` follow by their digest, nulls come first.  While a tree has more
    than one node, every ``fan_out`` consecutive nodes (the last run may have
    fewer) become their common digest.  The trees' tops, ordered by ``group``
    as text (null first), make the last tree.  ``proof`` lists the digests
    ``left`` and ``right`` of a node within its run, from the leaf upwards.

    Other columns stay as they are, also if they are called ``subroot``,
    ``root`` or ``proof``: those are replaced.  Rows that occur twice are two
    leaves.  An empty table gives an empty result.
    """
    levels = 1
    while fan_out ** (levels + 1) <= block_rows:
        levels += 1
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    given = F.struct(*(F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "proof")))
    rows = leaves.select(given.alias("_row"), tree.alias("_tree"), F.col(order).alias("_order"), F.col("leaf").alias("_node"))
    numbered, _ = number_rows(rows, ["_tree", "_order", "_node"], "_number")
    sizes = materialised(numbered.groupBy("_tree").agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("_size")), "merkle-trees")
    largest = sizes.agg(F.max("_size")).first()[0] or 0
    placed = numbered.join(sizes, "_tree").select(
        "_row", "_tree", "_node", "_size", (F.col("_number") - F.col("_first")).alias("_place"))
    return _paths(placed, largest, fan_out, levels).select(
        "_row.*", F.col("_subroot").alias("subroot"), F.col("_root").alias("root"), F.col("_steps").alias("proof"))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents by language, and a check that finds documents altered since.

    One document in seven is altered by one character count before its check.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ids, text = [F.col("doc_id"), F.col("source"), F.col("lang")], F.col("text")
    altered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", leaf(*ids, F.col("n_chars"), text).alias("leaf"),
                         F.when(altered, leaf(*ids, F.col("n_chars") + 1, text)).alias("found"))
    proven = manifest(leaves, "lang", "doc_id")
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    checked = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                            folded(F.coalesce("found", "leaf"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
