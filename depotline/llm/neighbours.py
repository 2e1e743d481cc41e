"""Nearest neighbours by inner product, through a permutation index.

A vector is represented by the order of its nearest pivots.  For every pivot an
inverted file lists the vectors that have it among their nearest, with its position
in their order.  A query reads the files of its own nearest pivots and adds up how
well the positions agree (the footrule distance); the best tenth of the vectors is
then ranked by the exact inner product.

Inner products are turned into distances by one more coordinate that gives all
vectors the same length, so that long vectors are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.vectors import block_pairs, by_length, in_blocks, read_block, sampled_vectors, usable_vectors
from depotline.session import checkpoint_dir


@dataclass
class PermutationSettings:
    """``pivots`` vectors are sampled as pivots, ``nearest`` of them describe a vector,
    and of each block ``share`` of the vectors, at least ``least``, are ranked exactly."""
    pivots: int = 256
    nearest: int = 64
    share: float = 0.1
    least: int = 400
    member_block: int = 16_384
    query_block: int = 512


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` vectors of ``sample`` that do not nearly repeat an earlier one."""
    lengths = np.sqrt((sample ** 2).sum(axis=1, keepdims=True))
    near = np.triu((sample / lengths) @ (sample / lengths).T > 0.9, 1)
    return sample[~near.any(axis=0)][:count]


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, longest: float, nearest: int,
                queries: bool = False) -> np.ndarray:
    """The ``nearest`` pivots of each vector, nearest first."""
    near = vectors @ pivots.T
    if not queries:
        lift = lambda rows: np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(axis=1), 0))
        near += np.outer(lift(vectors), lift(pivots))
    return np.argsort(-near, axis=1, kind="stable")[:, :nearest]


def footrule_agreement(query_order: np.ndarray, order: np.ndarray, pivots: int) -> np.ndarray:
    """For each query and vector the summed agreement of pivot positions; the larger,
    the smaller the footrule distance."""
    nearest = order.shape[1]
    flat = np.argsort(order.ravel(), kind="stable")
    ends = np.cumsum(np.bincount(order.ravel(), minlength=pivots))
    files = [(flat[start:end] // nearest, (flat[start:end] % nearest).astype(np.int16))
             for start, end in zip(np.concatenate([[0], ends[:-1]]), ends)]
    agreement = np.zeros((len(query_order), len(order)), np.int16)
    for row, own in zip(agreement, query_order):
        for place, pivot in enumerate(own):
            vectors, places = files[pivot]
            row[vectors] += nearest - np.abs(places - np.int16(place))
    return agreement


def search_block(query_ids, queries, ids, vectors, pivots, longest, top, settings):
    """``(query_id, vec_id, score)`` arrays of each query's best in one block."""
    # Copies of a vector are ranked once; each stands for its smallest ids.
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    group = group.ravel()
    members = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    starts = np.cumsum(sizes) - sizes
    nearest = min(settings.nearest, len(pivots))
    order = pivot_order(distinct, pivots, longest, nearest)
    agreement = footrule_agreement(pivot_order(queries, pivots, longest, nearest, queries=True),
                                   order, len(pivots))
    # Vectors that agree on their first pivots count as one, so that a crowd of near
    # copies does not take the place of all others.
    _, crowd = np.unique(order[:, :3], axis=0, return_inverse=True)
    weight = 1 / np.bincount(crowd.ravel())[crowd.ravel()]
    count = max(settings.least, settings.share * weight.sum())
    out = []
    for query_id, query, own in zip(query_ids, queries, agreement):
        better = np.bincount(own, weights=weight)[::-1].cumsum()
        chosen = np.flatnonzero(own >= len(better) - 1 - np.searchsorted(better, count))
        scores = (distinct[chosen] * query).sum(axis=1)
        if len(chosen) > top + 1:
            chosen = chosen[scores >= np.partition(scores, -top - 1)[-top - 1]]
        found = np.concatenate([members[starts[g]:starts[g] + min(sizes[g], top + 1)] for g in chosen])
        found = found[ids[found] != query_id]
        scores = (vectors[found] * query).sum(axis=1)
        best = np.lexsort([ids[found], -scores])[:top]
        out.append((np.full(len(best), query_id), ids[found][best], scores[best]))
    return [np.concatenate(column) for column in zip(*out)]


def nearest_neighbours(table: DataFrame, is_query: Column, top: int = 20,
                       settings: PermutationSettings = PermutationSettings()) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` largest inner products of each query.

    Queries are the rows where ``is_query`` holds; all other rows with a vector of the
    same length are candidates of a query.  Ties go to the smaller id.  With fewer candidates all are returned.
    Unusable vectors (see ``usable_vectors``) take no part, rows that repeat an id are
    one vector, a table without usable vectors gives an empty result, and further
    columns are only read by ``is_query``.
    """
    spark = table.sparkSession
    checkpoint_dir(spark)
    rows = usable_vectors(table).groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint()
    queries = table.where(is_query).select(F.col("vec_id").cast("long"))
    parts = [_best_of_blocks(own, own.join(queries, "vec_id", "left_semi"), size, top, settings)
             for own, size in by_length(rows)]
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def _best_of_blocks(rows: DataFrame, asked: DataFrame, size: int, top: int,
                    settings: PermutationSettings) -> DataFrame:
    """``(query_id, vec_id, score)``: the best of each block for the queries ``asked``
    among ``size`` rows of one length."""
    sample = sampled_vectors(rows, 4 * settings.pivots)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.agg(F.sqrt(F.max(square))).first()[0]
    blocks, groups = -(-size // settings.member_block), -(-asked.count() // settings.query_block)
    shared = rows.sparkSession.sparkContext.broadcast(choose_pivots(sample, settings.pivots))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_rows, member_rows in zip(batch.column(0), batch.column(1)):
                found = search_block(*read_block(query_rows.values), *read_block(member_rows.values),
                                     shared.value, longest, top, settings)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found],
                                                 ["query_id", "vec_id", "score"])

    pairs = block_pairs(in_blocks(asked, max(groups, 1), "queries"), in_blocks(rows, blocks, "members"), blocks)
    return (pairs.repartition(max(blocks * groups, 1))
            .mapInArrow(search, "query_id long, vec_id long, score double"))
