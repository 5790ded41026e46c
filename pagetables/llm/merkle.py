"""Merkle manifest of a dataset: one tree for each group of rows, and one over the groups' roots.

Every eight neighbouring nodes hash to their parent, up to a single one.  Blocks of 4,096
aligned nodes keep each of their levels as one string of hex digests: fixed-width substrings
of it are what the parents hash, and what stands beside a node in its run are its siblings.
The roots of the blocks are the nodes of the next, much smaller round.  All work is plain
Spark SQL, and no group of rows meets in one task.

A row's proof lists its siblings from its leaf to the root.  Folding a row's hash with them
tells whether the row is still the one that the root stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetables.session import work_path

FAN, LEVELS, HEX = 8, 4, 64
BLOCK = FAN**LEVELS


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's hash and the siblings in its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda at: F.concat(at["left"], at["right"])), ""), 256)


def _stored(frame: DataFrame, kind: str) -> DataFrame:
    path = work_path(frame.sparkSession, kind)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, key, node, item) with the ``place`` of each in its tree, by key, and the tree's ``size``.

    Rows are dealt out by ranges of key, so that a large tree fills many partitions, and the
    counts of the partitions before a row's own are added to its place in that partition.
    """
    dealt = _stored(nodes.repartitionByRange("tree", "key", "node").withColumn("part", F.spark_partition_id()), "merkle-nodes")
    in_tree = Window.partitionBy("tree")
    before = in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("tree", "part").agg(F.count("*").alias("count")).select(
        F.col("tree").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"), F.sum("count").over(in_tree).alias("size"))
    own = dealt.withColumn("own", F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "node")) - 1)
    found = own.join(counts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return found.select("tree", (F.col("before") + F.col("own")).alias("place"), "size", "node", "item")


def _parents(level: Column) -> Column:
    """The level above ``level``: both are the hex digests of their nodes, one after another."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (FAN * HEX)) - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, (i * FAN * HEX + 1).cast("int"), F.lit(FAN * HEX)), 256)), "").cast("binary")


def _siblings(level: Column, place: Column) -> Column:
    """What stands left and right of the node at ``place`` in its run."""
    first = place - place % FAN
    left = F.substring(level, (first * HEX + 1).cast("int"), ((place - first) * HEX).cast("int"))
    right = F.substring(level, ((place + 1) * HEX + 1).cast("int"), ((first + FAN - 1 - place) * HEX).cast("int"))
    return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))


def _climb(nodes: DataFrame, name: str) -> DataFrame:
    """(tree, item, node, top, proof) of every row of ``nodes`` (tree, place, size, node, item).

    ``top`` is the root of the row's tree.
    """
    held = F.array_sort(F.collect_list(F.struct("place", "node", "item")))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.max("size").alias("size"), held.alias("held"))
    # Levels are binary, as a substring of a string would be searched for character by character.
    blocks = blocks.withColumn("level0", F.array_join(F.transform("held", lambda x: x["node"]), "").cast("binary"))
    for number in range(LEVELS):
        level = F.col(f"level{number}")
        more = (F.col("size") > BLOCK) | (F.octet_length(level) > HEX)
        blocks = blocks.withColumn(f"level{number + 1}", F.when(more, _parents(level)))
    top = F.coalesce(*[F.col(f"level{n}") for n in range(LEVELS, -1, -1)]).cast("string")
    blocks = _stored(blocks.withColumn("top", top).drop(f"level{LEVELS}"), f"merkle-{name}")

    none = F.array().cast("array<struct<left:string,right:string>>")
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        blocks = blocks.withColumn("above", none)
    else:
        roots = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"), F.col("block").alias("item"))
        above = _climb(roots, f"{name}-roots").select(F.col("tree").alias("of"), F.col("item").alias("at"), F.col("top").alias("highest"), F.col("proof").alias("above"))
        blocks = blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("top").withColumnRenamed("highest", "top")

    def proven(x: Column) -> Column:
        place, own = x["place"] % BLOCK, []
        for number in range(LEVELS):
            is_hashed = F.col(f"level{number + 1}").isNotNull() if number + 1 < LEVELS else (F.col("size") > BLOCK) | (F.octet_length(f"level{number}") > HEX)
            own.append(F.when(is_hashed, _siblings(F.col(f"level{number}"), F.floor(place / FAN**number))))
        return F.struct(x["item"].alias("item"), x["node"].alias("node"), F.concat(F.array_compact(F.array(*own)), F.col("above")).alias("proof"))

    return blocks.select("tree", "top", F.inline(F.transform("held", proven)))


def build_manifest(rows: DataFrame, tree: str, key: str, leaf: Column, keep: dict[str, Column] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, proof) of every row, and the columns that ``keep`` computes from it.

    Rows with one value of ``tree`` (null is a value as well) form a tree, in which they ascend by
    ``key``, nulls first and rows of one key by their hash.  The root is that of the tree over the
    subroots, which ascend by ``tree``.  ``leaf`` is a row's hash.  An empty table has no root.
    """
    kept = F.struct(F.col(key).alias("key"), *[c.alias(f"keep_{name}") for name, c in (keep or {}).items()])
    leaves = _stored(rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), leaf.alias("node"), kept.alias("item")), "merkle-leaves")
    proven = _climb(_numbered(leaves), "leaves")
    subroots = proven.groupBy("tree").agg(F.min("top").alias("node"))
    whole = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node", F.col("tree").alias("item"))
    roots = _climb(_numbered(whole), "subroots").select(F.col("item").alias("of"), F.col("top").alias("root"), F.col("proof").alias("above"))
    found = proven.join(roots, F.col("tree").eqNullSafe(F.col("of")))
    return found.select(F.col("item.key").alias(key), F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "above").alias("proof"),
                        *[F.col(f"item.keep_{name}").alias(name) for name in keep or {}])
