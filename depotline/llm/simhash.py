"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A text's fingerprint has a bit set if more than half of the hashes of its word
shingles have it set, so texts that share most shingles differ in few bits.
Equal fingerprints form one class at once.  Two classes within ``radius`` bits
agree fully on at least one of ``radius + 1`` bands of the fingerprint, so only
classes that share a band are compared.

The comparison is vertical: 64 fingerprints are stored as 64 words, one per bit
position, and a query is compared with all of them at a time by adding up the
differing bit positions in carry-save counters.  A block of 64 is dropped as soon
as every fingerprint in it is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.text import buffer_of, text_ranges, words_per_text
from depotline.operators.graph import linked_components
from depotline.session import checkpoint_dir

BITS = 64
#: Classes compared in one block; a band shared by more is cut into pairs of blocks.
BLOCK = 4096

# The five prime multipliers of XXH64.
PRIMES = tuple(np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _hash_equal_length(data: np.ndarray, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    """XXH64 of the ``length`` bytes (fewer than 32) at each position of ``data``."""
    p1, p2, p3, p4, p5 = PRIMES
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    state = np.full(len(at), (seed + int(p5) + length) % 2 ** 64, np.uint64)
    done = 0
    while length - done >= 8:
        state ^= _rotate(words[at + done] * p2, 31) * p1
        state = _rotate(state, 27) * p1 + p4
        done += 8
    if length - done >= 4:
        state ^= (words[at + done] & np.uint64(0xFFFFFFFF)) * p1
        state = _rotate(state, 23) * p2 + p3
        done += 4
    for position in range(done, length):
        state ^= data[at + position].astype(np.uint64) * p5
        state = _rotate(state, 11) * p1
    state ^= state >> np.uint64(33)
    state *= p2
    state ^= state >> np.uint64(29)
    state *= p3
    return state ^ (state >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of each span of ``data``; spans of one length are hashed together."""
    lengths = ends - starts
    out = np.empty(len(starts), np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for position in np.flatnonzero(lengths >= 32):
        out[position] = xxhash.xxh64_intdigest(data[starts[position]:ends[position]], seed=seed)
    order = np.argsort(np.minimum(lengths, 32).astype(np.uint8), kind="stable")
    cuts = np.searchsorted(lengths[order], np.arange(33)) if len(order) == 0 else \
        np.searchsorted(np.minimum(lengths, 32)[order], np.arange(33))
    for length in range(32):
        chosen = order[cuts[length]:cuts[length + 1]]
        if len(chosen):
            out[chosen] = _hash_equal_length(padded, starts[chosen], length, seed)
    return out


#: For each byte value a word whose eight bytes are that byte's bits, lowest first.
_SPREAD = np.packbits(np.zeros((256, 64), bool), axis=1).view(np.uint64).ravel().copy()
for _bit in range(8):
    _SPREAD |= ((np.arange(256, dtype=np.uint64) >> np.uint64(_bit)) & np.uint64(1)) << np.uint64(8 * _bit)


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group of ``hashes`` (groups begin at ``starts``) a word with the
    bits that more than half of the group has set."""
    sizes = np.diff(np.append(starts, len(hashes)))
    # Counts are summed in byte-wide lanes, so partial sums stop after 255 hashes.
    parts = -(-sizes // 255)
    first = np.cumsum(parts) - parts
    inner = np.arange(parts.sum()) - np.repeat(first, parts)
    cuts = np.repeat(starts, parts) + inner * 255
    columns = hashes.view(np.uint8).reshape(-1, 8)
    fingerprint = np.zeros(len(starts), np.uint64)
    for byte in range(8):
        lanes = np.add.reduceat(_SPREAD[columns[:, byte]], cuts).view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(lanes.astype(np.int64), first, axis=0)
        bits = (2 * counts > sizes[:, None]).astype(np.uint64)
        fingerprint |= (bits << np.arange(8 * byte, 8 * byte + 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return fingerprint


def fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """SimHash of each text over shingles of ``shingle`` words joined by a space.
    Texts with fewer words are one shingle; those without a word give 0."""
    data, offsets = buffer_of(pc.binary_join(words_per_text(texts), " "))
    out = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return out
    starts_word, ends_word = np.zeros(len(data), bool), np.zeros(len(data), bool)
    space = data == 32
    starts_word[1:], ends_word[:-1] = space[:-1], space[1:]
    starts_word[offsets[filled]], ends_word[offsets[filled + 1] - 1] = True, True
    starts, ends = np.flatnonzero(starts_word), np.flatnonzero(ends_word) + 1
    first = np.searchsorted(starts, offsets[filled])
    count = np.diff(np.append(first, len(starts)))
    shingles = np.maximum(count - shingle + 1, 1)
    groups = np.cumsum(shingles) - shingles
    word = np.repeat(first - groups, shingles) + np.arange(shingles.sum())
    last = np.minimum(word + shingle, np.repeat(first + count, shingles)) - 1
    out[filled] = majority_bits(hash_spans(data, starts[word], ends[last]), groups)
    return out


def text_fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each text as a signed long; see ``fingerprints``."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(texts.slice(start, end - start), shingle) for start, end in text_ranges(texts)]
        return pa.array(np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64))
    return run(text.cast("string"))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Blocks of 64 fingerprints as ``(blocks, 64)`` words: word ``b`` of a block
    holds bit ``b`` of its fingerprints."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64).reshape(-1, BITS)


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``radius`` bits in the same group; ``groups``
    holds the first position of each group."""
    sizes = np.diff(np.append(groups, len(prints)))
    blocks = -(-sizes // 64)
    first_block = np.cumsum(blocks) - blocks
    lane = np.arange(len(prints)) - np.repeat(groups, sizes)
    place = np.repeat(first_block * 64, sizes) + lane
    padded, origin = np.zeros(blocks.sum() * 64, np.uint64), np.full(blocks.sum() * 64, -1)
    padded[place], origin[place] = prints, np.arange(len(prints))
    planes = bit_planes(padded)
    real = np.packbits((origin >= 0).reshape(-1, 64), axis=1, bitorder="little").view(np.uint64).ravel()
    # Each fingerprint against each block of its group, some hundred thousand at a time.
    per_query = np.repeat(blocks, sizes)
    ends = np.cumsum(per_query)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    begin = 0
    while begin < len(prints):
        base = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, base + 200_000, side="right")))
        many = per_query[begin:end]
        query = np.repeat(np.arange(begin, end), many)
        block = (np.repeat(np.repeat(first_block, sizes)[begin:end], many)
                 + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many))
        found.append(_within(planes, real, prints, query, block, radius))
        begin = end
    query = np.concatenate([q for q, _ in found]) if found else np.zeros(0, int)
    other = origin[np.concatenate([o for _, o in found])] if found else np.zeros(0, int)
    above = other > query
    return query[above], other[above]


def _within(planes, real, prints, query, block, radius):
    """Lanes of each ``block`` within ``radius`` bits of its ``query``."""
    digits = radius.bit_length()
    counters = [np.zeros(len(query), np.uint64) for _ in range(digits)]
    beyond = ~real[block]
    for bit in range(BITS):
        set_in_query = (prints[query] >> np.uint64(bit)) & np.uint64(1)
        carry = planes[block, bit] ^ (np.uint64(0) - set_in_query)
        for digit in range(digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        beyond |= carry
        if bit % 8 == 7:
            over = beyond | _exceeds(counters, radius)
            alive = np.flatnonzero(~over)
            if len(alive) < len(query):
                query, block, beyond = query[alive], block[alive], over[alive]
                counters = [c[alive] for c in counters]
    inside = ~(beyond | _exceeds(counters, radius))
    hits = np.unpackbits(inside.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(hits)
    return query[row], block[row] * 64 + lane


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter is above ``radius``, comparing digits from the highest."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for digit in range(len(counters) - 1, -1, -1):
        if radius >> digit & 1:
            equal &= counters[digit]
        else:
            above |= equal & counters[digit]
            equal &= ~counters[digit]
    return above


def least_connected(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For positions 0 to ``size - 1`` the smallest position connected to each."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        while not np.array_equal(new[new], new):
            new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            return label
        label = new


def _linked_classes(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            flat = members.flatten()
            sizes = pc.list_value_length(members).to_numpy(zero_copy_only=False)
            if not len(flat):
                continue
            prints = flat.field("fingerprint").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            ids = flat.field("first_id").to_numpy(zero_copy_only=False).astype(np.int64)
            left, right = near_pairs(prints, np.cumsum(sizes) - sizes, radius)
            root = least_connected(len(prints), left, right)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["left", "right"])
    return run


def link_classes(classes: DataFrame, radius: int) -> DataFrame:
    """``(left, right)`` ids that connect the classes within ``radius`` bits.

    ``classes`` has distinct ``fingerprint`` and a ``first_id`` each.  Within a
    block only a tree of links is returned, not every pair.
    """
    cuts = [round(BITS * part / (radius + 1)) for part in range(radius + 2)]
    bands = [F.struct(F.lit(number).alias("band"),
                      F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - high), BITS - high + low).alias("value"))
             for number, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    keyed = classes.select("fingerprint", "first_id", F.explode(F.array(*bands)).alias("key"))
    shared = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
              .select("key", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return (keyed.join(shared, "key")
            .withColumn("tile", F.explode(tiles))
            .groupBy("key", "tile").agg(F.collect_list(F.struct("fingerprint", "first_id")).alias("members"))
            .select("members")
            .mapInArrow(_linked_classes(radius), "left long, right long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and
    blank texts have fingerprint 0 and are linked like any other, so they form one
    component.  Repeated rows keep a row each.  A null ``doc_id`` never names a
    component; a component of null ids only has a null id.  An empty table gives an
    empty result, and other columns of ``docs`` are not read.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         text_fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = linked_components(link_classes(classes.where("first_id is not null"), radius))
    named = (classes.join(found, F.col("first_id") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate component, with all its columns.

    It is the row of smallest ``doc_id``.  Where several rows have that id, those that
    repeat each other count once, and of different texts one stays.  Rows without
    an id stay only where no linked row has one, once for each fingerprint.
    """
    alone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    chosen = (near_duplicates(docs, shingle, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("component_id", alone).agg(F.min("fingerprint").alias("fingerprint")))
    key = lambda name: (F.coalesce(F.col(name).cast("long"), F.lit(0)).alias("id"), F.col(name).isNull().alias("no_id"))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"), *key("doc_id"),
                       text_fingerprint(F.col("text"), shingle).alias("fingerprint"))
    names = ["id", "no_id", "fingerprint"]
    return (rows.join(chosen.select(*key("component_id"), "fingerprint"), names, "left_semi")
            .dropDuplicates(names).select("doc.*"))
