"""Near-duplicate vectors by cosine, through product quantisation.

Vectors are scaled to length one and filed in the inverted list of their nearest
coarse centre.  What is left after taking the centre away is cut into subspaces and
each part replaced by the nearest of 256 codewords.  A query looks into every list
that can hold a vector close enough to it, estimates each distance by adding up
entries of a table made once per query, and compares the few vectors left exactly.

The length of what the codes lose is kept with each vector.  By the triangle
inequality no vector within the bound is dropped because of its codes or its list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.simhash import least_connected
from depotline.llm.vectors import block_pairs, by_length, in_blocks, read_block, sampled_vectors, usable_vectors
from depotline.operators.graph import linked_components
from depotline.session import checkpoint_dir


@dataclass
class QuantiserSettings:
    """The quantiser is trained on ``sample`` vectors at most."""
    sample: int = 20_000
    per_centre: int = 25
    most_centres: int = 2048
    parts: int = 8
    codewords: int = 256
    member_block: int = 16_384
    query_block: int = 8192


@dataclass
class Quantiser:
    centres: np.ndarray
    codebooks: list[np.ndarray]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and codes of each vector, side by side."""
        centre = _nearest(vectors, self.centres)
        rest = vectors - self.centres[centre]
        parts = np.array_split(np.arange(vectors.shape[1]), len(self.codebooks))
        return np.column_stack([centre, *(_nearest(rest[:, part], book)
                                          for part, book in zip(parts, self.codebooks))])

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return self.centres[codes[:, 0]] + np.hstack([book[codes[:, number]] for number, book
                                                      in enumerate(self.codebooks, start=1)])


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length one; scaled by their largest component first, so that very
    large and very small ones keep their direction."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres ** 2).sum(axis=1) / 2
    return np.concatenate([(points[at:at + 4096] @ centres.T - half).argmax(axis=1)
                           for at in range(0, len(points), 4096)] or [np.zeros(0, int)])


def _cluster(points: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    rng = np.random.default_rng(11)
    centres = points[rng.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def train_quantiser(sample: np.ndarray, rows: int, settings: QuantiserSettings) -> Quantiser:
    """Coarse centres of unit length and codebooks of the residuals' parts."""
    count = int(np.clip(rows // settings.per_centre, 1, min(settings.most_centres, len(sample))))
    centres = _cluster(sample, count, rounds=2)
    lengths = np.sqrt((centres ** 2).sum(axis=1, keepdims=True))
    centres = np.where(lengths > 1e-9, centres / np.maximum(lengths, 1e-9), sample[:1])
    rest = sample - centres[_nearest(sample, centres)]
    parts = np.array_split(np.arange(sample.shape[1]), min(settings.parts, sample.shape[1]))
    return Quantiser(centres, [_cluster(rest[:, part], settings.codewords) for part in parts])


def probed_lists(queries, own_centre, vectors, centre, centres, bound):
    """For each query the lists that can hold a vector within ``bound`` of it, and the
    inner products of queries and centres.

    Two centres are divided by the plane halfway between them.  A query and a vector
    on different sides are at least as far apart as their distances from it add up to,
    so a list is left out only if that is too far for the list's nearest vector.
    """
    centres = centres.astype(np.float32)
    count = len(centres)
    nearest = np.full((count, count), np.inf, np.float32)
    order = np.argsort(centre, kind="stable")
    for some in np.array_split(order, -(-len(order) // 4096)):
        cells, starts = np.unique(centre[some], return_index=True)
        ahead = vectors[some].astype(np.float32) @ centres.T
        ahead = ahead[np.arange(len(some)), centre[some]][:, None] - ahead
        nearest[cells] = np.minimum(nearest[cells], np.minimum.reduceat(ahead, starts, axis=0))
    apart = np.sqrt(((centres ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1)
                     - 2 * centres @ centres.T).clip(0))
    near = queries.astype(np.float32) @ centres.T
    # Rounding to single precision must not close a list.
    least = (nearest.T - bound * apart - 1e-3)[own_centre]
    least += near[np.arange(len(queries)), own_centre][:, None]
    return near >= least, near


def linked_in_block(query_ids, queries, own_centre, ids, vectors, codes, quantiser, least):
    """Pairs of positions (query, vector) with cosine ``least`` or more.

    Of two vectors the one with the lower centre asks, within a centre that with the
    smaller id, so every pair is looked at once when all blocks have met.
    """
    centre, decoded, codes = codes[:, 0], quantiser.decode(codes), codes[:, 1:]
    lost = np.sqrt(((vectors - decoded) ** 2).sum(axis=1))
    length = (decoded ** 2).sum(axis=1)
    bound = np.sqrt(2 - 2 * least) + 1e-4
    probed, near = probed_lists(queries, own_centre, vectors, centre, quantiser.centres, bound)
    probed &= own_centre[:, None] <= np.arange(len(quantiser.centres))
    parts = np.array_split(np.arange(queries.shape[1]), len(quantiser.codebooks))
    table = np.hstack([queries[:, part] @ book.T for part, book in zip(parts, quantiser.codebooks)])
    width, table = table.shape[1], table.astype(np.float32).ravel()
    entries = codes + np.cumsum([0] + [len(book) for book in quantiser.codebooks[:-1]])
    order = np.argsort(centre, kind="stable")
    ends = np.cumsum(np.bincount(centre, minlength=len(quantiser.centres)))
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for cell in np.unique(centre):
        members = order[ends[cell - 1] if cell else 0:ends[cell]]
        asking = np.flatnonzero(probed[:, cell])
        for at in range(0, len(asking), max(1, 2_000_000 // len(members))):
            some = asking[at:at + max(1, 2_000_000 // len(members))]
            row = (some * width)[:, None]
            inner = np.repeat(near[some, cell][:, None].astype(np.float32), len(members), axis=1)
            for entry in entries[members].T:
                inner += table.take(row + entry)
            distance = np.sqrt(np.maximum(1 + length[members] - 2 * inner, 0))
            query, member = np.nonzero(distance <= lost[members] + bound)
            query, member = some[query], members[member]
            for part in range(0, len(query), 200_000):
                q, m = query[part:part + 200_000], member[part:part + 200_000]
                close = (queries[q] * vectors[m]).sum(axis=1) >= least
                close &= (own_centre[q] < cell) | (query_ids[q] < ids[m])
                left.append(q[close])
                right.append(m[close])
    return np.concatenate(left), np.concatenate(right)


def near_duplicate_vectors(table: DataFrame, least: float = 0.95,
                           settings: QuantiserSettings = QuantiserSettings()) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``table``.

    Vectors with a cosine of ``least`` or more are linked: ``n_links`` counts a
    vector's links, ``component_id`` is the smallest id reachable over them and
    ``kept`` marks the vector with that id.  Vectors are compared with all others of
    their length; unusable ones (see ``usable_vectors``) have no links.  Rows that
    repeat an id are one vector.  An empty table gives an empty result, and columns
    other than ``vec_id`` and ``embedding`` are not read.
    """
    checkpoint_dir(table.sparkSession)
    rows = usable_vectors(table).groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint()
    parts = [_links(own, size, least, settings) for own, size in by_length(rows)]
    ids = table.select(F.col("vec_id").cast("long").alias("vec_id"))
    if not parts:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    found = reduce(DataFrame.union, parts)
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = linked_components(found.where("vec_id != root"), "vec_id", "root").withColumnRenamed("node", "vec_id")
    return (ids.join(counts, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _links(rows: DataFrame, size: int, least: float, settings: QuantiserSettings) -> DataFrame:
    """``(vec_id, links, root)`` of the linked vectors among ``size`` rows of one length,
    once for each pair of blocks: links found there and the smallest id they lead to."""
    spark = rows.sparkSession
    quantiser = train_quantiser(unit(sampled_vectors(rows, settings.sample)), size, settings)
    shared = spark.sparkContext.broadcast(quantiser)
    blocks, groups = -(-size // settings.member_block), -(-size // settings.query_block)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                codes = shared.value.encode(unit(vectors)).astype(np.int16)
                offsets = pa.array(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))],
                    ["vec_id", "vector", "codes"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_rows, member_rows in zip(batch.column(0), batch.column(1)):
                query_ids, queries, query_codes = read_block(query_rows.values, "codes")
                member_ids, members, codes = read_block(member_rows.values, "codes")
                left, right = linked_in_block(query_ids, unit(queries), query_codes[:, 0], member_ids, unit(members),
                                              codes, shared.value, least)
                # A tree over the linked vectors of both blocks stands for all their links.
                nodes = np.unique(np.concatenate([query_ids, member_ids]))
                left, right = np.searchsorted(nodes, query_ids[left]), np.searchsorted(nodes, member_ids[right])
                links = np.bincount(np.concatenate([left, right]), minlength=len(nodes))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(links[linked]),
                     pa.array(nodes[least_connected(len(nodes), left, right)[linked]])], ["vec_id", "links", "root"])

    coded = rows.mapInArrow(encode, "vec_id long, vector array<double>, codes array<short>").checkpoint()
    pairs = block_pairs(in_blocks(coded, groups, "queries", ("codes",)),
                        in_blocks(coded, blocks, "members", ("codes",)), blocks)
    return (pairs.repartition(blocks * groups)
            .mapInArrow(link, "vec_id long, links long, root long").checkpoint())
