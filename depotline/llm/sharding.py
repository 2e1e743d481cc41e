"""Document shards drawn through a weighted hash tree.

A storage layout is a tree: regions hold racks, racks hold shards, and every
shard has a weight.  A document descends it one level at a time.  At each level
every child draws a number from a hash of its own name and the document id,
scaled by the weight below it, and the smallest draw wins.  A child's draw does
not depend on its siblings, so changing weights moves documents only into or out
of the subtrees whose weights changed.  New capacity added as a new subtree takes
documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.session import checkpoint_dir

Rack = dict[int, float]
Region = dict[str, Rack]
Tree = dict[str, Region]


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Equal-weight layout of ``shards`` shards: racks and regions are filled in
    order, so the shard after a full region opens a region of its own."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = tree.setdefault(f"region-{rack // racks_per_region}", {})
        region.setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def _winner(key: Column, children: list[tuple[str, float]]) -> Column:
    """Position of the child with the smallest weighted exponential draw."""
    if len(children) == 1:
        return F.lit(0)
    draws = []
    for position, (name, weight) in enumerate(children):
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"),
                              F.lit(position).alias("position")))
    return F.array_min(F.array(*draws))["position"]


def _choose(picked: Column, options: list[Column]) -> Column:
    chosen = options[-1]
    for position in range(len(options) - 2, -1, -1):
        chosen = F.when(picked == position, options[position]).otherwise(chosen)
    return chosen


def tree_shard(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` reaches in ``tree``; null keys all reach the same one."""
    regions, region_options = [], []
    for region_name, racks in tree.items():
        rack_names, rack_options = [], []
        for rack_name, shards in racks.items():
            names = [(f"shard-{shard}", weight) for shard, weight in shards.items()]
            rack_options.append(_choose(_winner(key, names), [F.lit(shard) for shard in shards]))
            rack_names.append((rack_name, sum(shards.values())))
        region_options.append(_choose(_winner(key, rack_names), rack_options))
        regions.append((region_name, sum(weight for _, weight in rack_names)))
    return _choose(_winner(key, regions), region_options).cast("int")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus one and ``slot`` numbers the rows of
    a shard from 0 without gaps; ``grown_shard`` is the shard under ``grown``
    (null without one).  Slots come from row counts per scan partition and shard,
    so no shard is ever sorted in one task, whatever its share of the rows.

    A null text counts as empty; rows with a null ``doc_id`` share one shard;
    repeated rows share a shard and get slots of their own; an empty table gives
    an empty result.  Other columns of ``docs`` are not read.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        tree_shard(F.col("doc_id"), tree).alias("shard"),
        (tree_shard(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.spark_partition_id().alias("part")).checkpoint()
    counted = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(inside) - 1)
            .join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot"), "grown_shard"))
