"""The trie of conversations: turns that several conversations begin with are one node.

A node stands for a sequence of first turns.  It is named by a hash of all its turns
and their places, which is the sum of a hash for each turn.  Such sums can be added up
in parts, so a conversation of any length is spread over many tasks.  Totals of whole
subtrees, such as the text that is saved if shared turns are processed once, come from
``tree_contraction``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.tree_contraction import subtree_totals
from depotline.operators.joins import hot_keys, salted_join
from depotline.session import checkpoint_dir

#: Two hashes of 64 bits, added up in halves of 32 bits so that no sum overflows.
SUMS = ("high_a", "low_a", "high_b", "low_b")


@dataclass
class Trie:
    """``nodes``: one row per node with its key ``node``, ``conv_id`` (the smallest
    conversation in it), ``depth`` (number of turns), ``parent_conv_id``, ``n_convs``,
    ``n_children``, and over its subtree ``n_leaves`` and ``saved_bytes``.
    ``ends``: the ``node`` at which each conversation (``conv_id``) ends."""
    nodes: DataFrame
    ends: DataFrame


def _earlier_parts(rows: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """``(conv_id, part, before_*)``: sums of ``values`` over the earlier parts of each
    conversation that lies in several parts.  As parts are ranges of conversations, there
    are at most two such rows for each part."""
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy("conv_id", "part").agg(*[F.sum(value).alias(value) for value in values])
            .withColumn("parts", F.count(F.lit(1)).over(conversation))
            .select("conv_id", "part", "parts", *[F.sum(value).over(earlier).alias(f"before_{value}") for value in values])
            .where("parts > 1").drop("parts"))


def _running(rows: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """``rows`` with running sums of ``values`` along each conversation."""
    own = Window.partitionBy("conv_id", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    kept = [name for name in rows.columns if name not in values]
    return (rows.select(*kept, *[F.sum(value).over(own).alias(value) for value in values])
            .join(F.broadcast(_earlier_parts(rows, values)), ["conv_id", "part"], "left")
            .select(*kept, *[(F.col(value) + F.coalesce(f"before_{value}", F.lit(0))).alias(value) for value in values]))


def ordered_turns(turns: DataFrame, *columns: Column) -> DataFrame:
    """``(conv_id, place, columns)``: the turns of each conversation with their places from
    1: by ``turn``, null first, then by role and text.  Null roles and texts are empty."""
    checkpoint_dir(turns.sparkSession)
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    rows = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                    *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")])
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
                    F.lit(1).cast("long").alias("place"), *columns).checkpoint())
    return _running(rows, ("place",))


def _key(depth: Column, sums: list[Column]) -> Column:
    return F.struct(F.xxhash64(depth, *sums).alias("a"), F.xxhash64(*sums, depth).alias("b"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, bytes)`` for every turn."""
    placed = ordered_turns(turns, F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
                           F.octet_length("text").cast("long").alias("bytes"))
    hashes = [F.xxhash64("place", name) for name in ("a", "b")]
    halves = [part for value in hashes for part in (F.shiftrightunsigned(value, 32), value.bitwiseAND(0xFFFFFFFF))]
    own = [F.col(f"own_{name}") for name in SUMS]
    summed = _running(placed.select("conv_id", "part", "row", "place", "bytes",
                                    *[half.alias(f"own_{name}") for half, name in zip(halves, SUMS)],
                                    *[half.alias(name) for half, name in zip(halves, SUMS)]), SUMS)
    sums = [F.col(name) for name in SUMS]
    return summed.select("conv_id", F.col("place").alias("depth"), _key(F.col("place"), sums).alias("node"),
                         _key(F.col("place") - 1, [total - last for total, last in zip(sums, own)]).alias("parent"),
                         "bytes")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ones in ``conv_id``; they have no turns and end at
    the root.  Turns are ordered by ``turn``, null first, then by role and text, so
    repeated turns count each.  Null roles and texts are empty, and rows without a
    ``conv_id`` are left out.  Empty tables have no nodes.  Other columns are not read.
    """
    checkpoint_dir(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    root = _key(F.lit(0).cast("long"), [F.lit(0).cast("long")] * len(SUMS))
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        ends = named.join(ends, "conv_id", "full")
    ends = ends.select("conv_id", F.coalesce("node", root).alias("node")).checkpoint()
    top = (ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
           .select(root.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
                   F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes")))
    found = (prefixes.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                          F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                          F.first("bytes").alias("bytes"))
             .union(top.select("node", "parent", "depth", "conv_id", "n_convs", "bytes")))
    children = found.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = found.join(children, "node", "left").fillna(0, ["n_children"]).checkpoint()
    totals = subtree_totals(
        nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes")), ["n_leaves", "saved_bytes"])
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(salted_join(nodes, names, "parent", hot=hot_keys(nodes, "parent", 0.01)).join(totals, "node")
                .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"),
                ends.select("node", "conv_id"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each run of equal nodes; a run may go on in the next batch."""
    current, digest = None, None
    for batch in batches:
        if not len(batch):
            continue
        node = np.column_stack([batch.column(0).field(part).to_numpy(zero_copy_only=False) for part in (0, 1)])
        ids = batch.column(1).to_pylist()
        starts = np.append(0, np.flatnonzero((node[1:] != node[:-1]).any(axis=1)) + 1).tolist()
        done = []
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            text = ",".join(map(str, ids[start:end])).encode()
            key = tuple(node[start].tolist())
            if key == current:
                digest.update(b"," + text)
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = key, hashlib.sha256(text)
        yield _digest_batch(done)
    if current is not None:
        yield _digest_batch([(current, digest.hexdigest())])


def _digest_batch(done: list[tuple[tuple[int, int], str]]) -> pa.RecordBatch:
    node = pa.array([{"a": a, "b": b} for (a, b), _ in done], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    return pa.RecordBatch.from_arrays([node, pa.array([text for _, text in done], pa.string())], ["node", "sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, sha256)``: SHA-256 of the conversations that end at each node, ascending and
    joined by commas.  They are read in order and never held together."""
    return (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digests, "node struct<a:bigint,b:bigint>, sha256 string"))
