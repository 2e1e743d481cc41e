"""Shared pieces of the searches over embedding tables.

Both searches compare blocks: every row belongs to one block by a hash of its id, so
blocks are even whatever the vectors look like, and a task holds one block of
candidates and one block of queries at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` of the rows that can be compared: null and zero vectors and
    those with null or non-finite components are left out, as are null ids."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
            .where("vec_id is not null and vector is not null")
            .where(~F.exists("vector", bad)).where(F.exists("vector", lambda x: x != 0)))


def by_length(rows: DataFrame) -> list[tuple[DataFrame, int]]:
    """The vectors of each length and their count.  Only vectors of equal length can be
    compared, so a vector without another one of its length is left out."""
    counts = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("size"))
    return [(rows.where(F.size("vector") == length), size)
            for length, size in counts.where("size > 1").orderBy("length").collect()]


def sampled_vectors(rows: DataFrame, most: int) -> np.ndarray:
    """Up to ``most`` different vectors, chosen by a hash of their id."""
    picked = (rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(2 * most).select("vector").toArrow()
              .column("vector").combine_chunks())
    if not len(picked):
        return np.zeros((0, 0))
    flat = picked.flatten().to_numpy(zero_copy_only=False).reshape(len(picked), -1)
    _, first = np.unique(flat, axis=0, return_index=True)
    return flat[np.sort(first)][:most]


def in_blocks(rows: DataFrame, count: int, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(block number, rows)``: rows dealt evenly over ``count`` blocks."""
    number = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    return (rows.groupBy(number.alias(f"{name}_block"))
            .agg(F.collect_list(F.struct("vec_id", "vector", *extra)).alias(name)))


def block_pairs(queries: DataFrame, members: DataFrame, member_blocks: int) -> DataFrame:
    """Every block of queries beside every block of members, one pair per row."""
    copies = queries.withColumn("members_block", F.explode(F.sequence(F.lit(0), F.lit(member_blocks - 1))))
    return copies.join(members, "members_block").select("queries", "members")


def read_block(rows: pa.StructArray, *lists: str) -> tuple[np.ndarray, ...]:
    """Ids and vectors of one block, in order of ids, and further columns of lists."""
    ids = rows.field("vec_id").to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    columns = [rows.field(name).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)[order]
               for name in ("vector", *lists)]
    return ids[order], *columns
