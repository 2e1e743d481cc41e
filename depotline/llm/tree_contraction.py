"""Totals of every subtree of a large forest, by parallel tree contraction.

Rounds of joins shrink the forest.  A round first compresses chains: nodes with a
single child are taken out, and the node at the end of their chain moves up to the
chain's parent, carrying along what the chain adds.  Then it rakes leaves: their totals
are known and are added to their parents.  Both together remove at least half of the
nodes, so even a path of a million nodes takes few rounds.  At the end the chains are
put back, last round first: a node of a chain has what lies between it and the chain's
end, plus the total of that end.

Every join is on a column without repeats, and children are added up by partial
aggregates, so a node with very many children puts no load on a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.session import fresh_work_dir


class _Tables:
    """Intermediate tables, written to shared storage and read again.  Unlike checkpoints
    they forget the estimated sizes of their inputs, which joins would square each round."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.count = spark, fresh_work_dir(spark, "trees"), 0

    def save(self, rows: DataFrame) -> DataFrame:
        self.count += 1
        rows.write.parquet(f"{self.folder}/{self.count}")
        return self.spark.read.parquet(f"{self.folder}/{self.count}")


def _chain_ends(tables: _Tables, chain: DataFrame, values: list[str]) -> DataFrame:
    """``(node, parent, to, values)``: for each node of a chain the first node below it
    that is in no chain, and the sum of values from the node to there.

    ``chain`` has the only child of each node in ``to``.  Every step doubles the
    distance that a node looks ahead.
    """
    while True:
        ahead = chain.select(F.col("node").alias("to"), F.col("to").alias("next"),
                             *[F.col(value).alias(f"next_{value}") for value in values])
        chain = tables.save(
            chain.join(ahead, "to", "left")
            .select("node", "parent", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved"),
                    *[(F.col(value) + F.coalesce(f"next_{value}", F.lit(0))).alias(value) for value in values]))
        if chain.where("moved").isEmpty():
            return chain.drop("moved")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``(node, values)``: the sum of each of ``values`` over the subtree of each node.

    ``nodes`` has unique, non-null ``node``, its ``parent`` (null for a root) and whole
    numbers in ``values``.  Parents must exist and lead to a root.  An empty table gives
    an empty result.
    """
    tables = _Tables(nodes.sparkSession)
    live = nodes = tables.save(nodes.select("node", "parent", *values))
    done, chains = [], []
    while not live.isEmpty():
        # Compress: the only child of a node is the least of its children.
        single = (live.where("parent is not null").groupBy(F.col("parent").alias("node"))
                  .agg(F.count(F.lit(1)).alias("children"), F.min("node").alias("to")))
        chain = tables.save(live.join(single.where("children = 1").select("node", "to"), "node"))
        if not chain.isEmpty():
            inner = chain.select(F.col("to").alias("node"))
            chain = _chain_ends(tables, chain, values)
            chains.append(chain.select("node", "to", *values))
            tops = (chain.join(inner, "node", "left_anti")
                    .select(F.col("to").alias("node"), F.col("parent").alias("above"), F.lit(True).alias("moved"),
                            *[F.col(value).alias(f"with_{value}") for value in values]))
            live = (live.join(chain, "node", "left_anti").join(tops, "node", "left")
                    .select("node", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"),
                            *values, *[F.coalesce(f"with_{value}", F.lit(0)).alias(f"with_{value}") for value in values]))
        else:
            live = live.select("*", *[F.lit(0).cast("long").alias(f"with_{value}") for value in values])
        # Rake: a node without children is final.  Its parent gets it, and every parent gets
        # what the chains above its children add.
        inner = live.where("parent is not null").select(F.col("parent").alias("node"), F.lit(True).alias("inner")).distinct()
        live = tables.save(live.join(inner, "node", "left"))
        done.append(live.where("inner is null").select("node", *values))
        gained = (live.where("parent is not null").groupBy(F.col("parent").alias("node"))
                  .agg(*[F.sum(F.when(F.col("inner"), 0).otherwise(F.col(value)) + F.col(f"with_{value}"))
                         .alias(f"with_{value}") for value in values]))
        live = tables.save(
            live.where("inner").select("node", "parent", *values).join(gained, "node")
            .select("node", "parent", *[(F.col(value) + F.col(f"with_{value}")).alias(value) for value in values]))
    totals = reduce(DataFrame.union, done, nodes.select("node", *values).limit(0))
    for chain in reversed(chains):
        ends = totals.select(F.col("node").alias("to"), *[F.col(value).alias(f"end_{value}") for value in values])
        totals = totals.union(tables.save(chain.join(ends, "to").select(
            "node", *[(F.col(value) + F.col(f"end_{value}")).alias(value) for value in values])))
    return totals
