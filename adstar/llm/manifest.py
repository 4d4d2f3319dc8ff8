"""Merkle manifest of a dataset: one hash that stands for all rows, and for every
row the short proof that it belongs to it.

Rows of one group are the leaves of a tree in which every ``FAN`` neighbours have
one parent; the roots of all groups are the leaves of one more tree.  A tree is
stored in blocks of neighbours.  A block keeps each of its levels as one string of
hashes: a substring of fixed width holds the children of a parent, and what stands
around a node in it are the node's siblings.  The tops of the blocks are the leaves
of the next, smaller round, until one block is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.llm.staging import stage

#: Children of a node, levels in a block and leaves under one.
FAN = 8
LEVELS = 3
BLOCK = FAN ** LEVELS
DIGITS = 64
#: The level that holds a block's top.
TOP = f"level{LEVELS}"
STEP = "struct<left:string,right:string>"


def leaf(*values: Column) -> Column:
    """SHA-256 of values of any type; each counts with its length in bytes, so no
    two rows read alike, and a null differs from an empty text."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.encode(F.concat(*parts), "UTF-8"), 256)


def folded(node: Column, path: Column) -> Column:
    """Root that a leaf and its path lead to; it equals the manifest's root only
    if the leaf is unchanged."""
    return F.aggregate(path, node, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 by ``order`` within each ``tree``, and the tree's
    ``size``.

    Rows are sorted in ranges, so neither a tree nor the table passes through one
    task; only counts per range and tree are added up.
    """
    ranges = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = nodes.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order)
    ordered = stage(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    ordered = ordered.withColumn("range", F.shiftright("at", 33))
    counts = ordered.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    offsets = counts.select("tree", "range", (before - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("size"))
    return (ordered.join(offsets, ["tree", "range"]).withColumn("place", F.col("at") + F.col("offset"))
            .select("tree", "place", "size", "node", "row"))


def _parents(level: str) -> Column:
    """The level above: one hash for every ``FAN`` of a level.  A tree that fits in
    one block ends where one node is left."""
    width = FAN * DIGITS
    return F.expr(f"""if(size <= {BLOCK} and length({level}) = {DIGITS}, {level}, array_join(transform(
        sequence(0, int((length({level}) - 1) div {width})), i -> sha2(substring({level}, i * {width} + 1, {width}), 256)), ''))""")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes (tree, place, size, node, row) with their levels."""
    item = F.struct("place", "node", "row")
    blocks = (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size")
              .agg(F.sort_array(F.collect_list(item)).alias("items"))
              .withColumn("level0", F.array_join("items.node", "")).withColumn("rows", F.col("items.row")).drop("items"))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", _parents(f"level{k}"))
    return stage(blocks, "tree-blocks")


def _siblings(k: int) -> str:
    """What stands left and right of leaf ``i`` (or of its ancestor) in its run of
    level ``k``; null where the tree ended below."""
    at, run = f"(i div {FAN ** k})", f"(i div {FAN ** (k + 1)} * {FAN})"
    left = f"substring(level{k}, int({run} * {DIGITS} + 1), int(({at} - {run}) * {DIGITS}))"
    right = f"substring(level{k}, int(({at} + 1) * {DIGITS} + 1), int(({run} + {FAN - 1} - {at}) * {DIGITS}))"
    return f"if(size > {BLOCK} or length(level{k}) > {DIGITS}, struct({left} as left, {right} as right), null)"


#: Rows of a block, each with its siblings on the way up, then those above the block.
PROOFS = f"""transform(sequence(0, size(rows) - 1), i -> struct(rows[i] as row, concat(
    filter(array({', '.join(map(_siblings, range(LEVELS)))}), step -> step is not null), path) as path))"""


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every round, from the leaves (tree, place, size, node, row) up to
    one block per tree."""
    rounds = [_blocks(nodes)]
    while rounds[-1].where(F.col("size") > BLOCK).limit(1).count():
        tops = rounds[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                 F.col(TOP).alias("node"), F.col("block").alias("row"))
        rounds.append(_blocks(tops))
    return rounds


def _proofs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Tree, row, root, subroot and path of every leaf.  ``above`` has what leads
    from each tree (tree, subroot) to the root: its root and path."""
    blocks = rounds[-1].join(above, "tree")
    for below in [*rounds[-2::-1], None]:
        proved = (blocks.select("tree", "subroot", "root", F.explode(F.expr(PROOFS)).alias("proof"))
                  .select("tree", "subroot", "root", "proof.*"))
        if below is None:
            return proved
        blocks = below.join(proved.withColumnRenamed("row", "block"), ["tree", "block"])


def build_manifest(leaves: DataFrame, leaf_col: str = "leaf", group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all) and ``path`` to the
    rows of ``leaves``.

    Leaves stand in order of their id, groups in order of their name, a null one
    first.  Rows with one id are ordered by their hash; repeated rows are leaves of
    their own.  A path lists the hashes to the left and right of the row's own on
    every level up to the root.  An empty table has no root.
    """
    # A mark before the name keeps a null group apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit(""))
    rows = stage(leaves.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node"),
                               F.struct(*leaves.columns).alias("row"), F.monotonically_increasing_id().alias("copy")), "leaves")
    groups = _grown(_numbered(rows, ["id", "node", "copy"]))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col(TOP).alias("node"))
    whole = _grown(_numbered(subroots, ["row"]))
    start = whole[-1].select("tree", F.col(TOP).alias("root"), F.lit("").alias("subroot"), F.array().cast(f"array<{STEP}>").alias("path"))
    above = _proofs(whole, start).select(F.col("row").alias("tree"), "root", "path")
    above = above.join(groups[-1].select("tree", F.col(TOP).alias("subroot")), "tree")
    return _proofs(groups, above).select("row.*", "subroot", "root", "path")
