"""Joins that stay balanced when a few keys hold a large share of the rows.

A fact table such as orders can have one key (a house account, a best-selling
product) with a large share of all rows, and legacy rows with a null key.  A
plain shuffle join sends each of those groups to one task.

``salted_join`` joins in a single pass: rows of hot keys (and null keys, which
never match) get a salt from a hash of the row, spreading them over ``salts``
tasks, while the dimension rows of hot keys are copied once per salt.  Hot keys
come from ``hot_keys``, an ordinary aggregate over any cheap source of the key
column (for example the raw history): a key holding ``min_share`` of the rows
can appear at most ``1 / min_share`` times, so the hot set is bounded and is
broadcast.  Which keys count as hot only affects balance, never the result.

``dimension_join`` broadcasts a dimension after checking its row count and
falls back to ``salted_join`` above the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.001
DEFAULT_SALTS = 32


def hot_keys(source: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Non-null keys holding at least ``min_share`` of ``source``'s rows."""
    keys = source.select(key)
    total = keys.select(F.count(F.lit(1))).scalar()
    return (keys.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= F.lit(min_share) * total)
            .select(key))


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                hot: DataFrame | None = None, salt_by: list[str] | None = None,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``fact`` to ``dim`` (unique per ``key``) with hot and null keys
    spread over ``salts`` tasks.  ``salt_by`` names fact columns hashed for the
    salt (default: all fact columns), so a retried task salts rows the same way."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if hot is None:
        return fact.join(dim, key, how)
    marks = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_by or fact.columns)]), F.lit(salts))
    tagged = fact.join(marks, key, "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col(key).isNull(), spread).otherwise(F.lit(0)).cast("int"))
    copies: Column = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    replicated = (dim.join(marks, key, "left")
                  .withColumn("_salt", F.explode(copies)).drop("_hot"))
    return tagged.drop("_hot").join(replicated, [key, "_salt"], how).drop("_salt")


def dimension_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   max_broadcast_rows: int = 200_000, hot: DataFrame | None = None) -> DataFrame:
    """Join a fact table to a dimension that is unique per key.

    The dimension's row count is checked first: up to ``max_broadcast_rows`` it
    is broadcast (no shuffle of the fact side, and a dimension with few keys
    cannot pile the fact rows onto few tasks); beyond that the join falls back
    to ``salted_join``, with the hot keys of the fact table unless given.
    """
    if dim.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), key, how)
    return salted_join(fact, dim, key, how, hot=hot_keys(fact, key) if hot is None else hot)
