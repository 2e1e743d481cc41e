"""Ranked search for words over a document table, through bit-sliced signatures.

Every document has a Bloom filter of its terms.  The filters of many documents stand
side by side, so one row of a block holds one bit of all its documents, and the rows
of a term, combined by "and", name every document that may hold it.  A term that
occurs often is entered once more for each level of its count.  Weighted sums of the
rows therefore bound a document's score from above, and documents whose bound is
below the twentieth best score need not be read.  All others are scored exactly.

The index is built once and serves any number of searches.  A search reads the
texts of the documents with the highest bounds, and a second time only for the
queries whose best documents these do not prove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.llm.text import buffer_of, text_slices
from depotline.session import fresh_work_dir

#: A term is entered in a filter once for each of these counts that it reaches.
LEVELS = (1, 2, 4, 8)
#: Rows of a filter that each entry sets.
ROWS_PER_ENTRY = 3
#: A filter has 2 ** bits rows, 8 to 16 for each entry of its document.  Longer
#: documents than the largest filter is made for are found too often, never too rarely.
FEWEST_BITS, MOST_BITS = 6, 20
#: Documents in a block times rows of their filters.
BLOCK_CELLS = 1 << 22
#: Documents scored exactly before bounds decide which others have to be.
FIRST_READ = 100
#: Up to so many documents to read are sent to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Queries searched at once, by number and by bytes of text.
QUERY_COUNT, QUERY_BYTES = 500, 2_000_000

INDEX_TYPE = ("bits int, doc_ids array<long>, lengths array<long>, planes binary, "
              "terms array<string>, holders array<long>")

_FOLDED = np.full(256, 32, np.uint8)
for _first, _last, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    _FOLDED[_first:_last + 1] = np.arange(_first, _last + 1) + _shift


@dataclass
class TermCounts:
    """How often each text holds each of its terms: ``count[i]`` times ``terms[term[i]]``
    in text ``text[i]``; ``lengths`` has each text's number of terms with repeats."""
    terms: pa.Array
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Terms are runs of letters, digits and all characters beyond ASCII, with only A-Z
    lower-cased.  A null text has none."""
    data, offsets = buffer_of(pc.fill_null(texts, ""))
    folded = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)),
                                              pa.py_buffer(_FOLDED[data]))
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(folded))
    coded = split.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    filled = (pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0)[code]
    text, code, size = text[filled], code[filled], max(len(coded.dictionary), 1)
    pairs, count = np.unique(text * size + code, return_counts=True)
    return TermCounts(coded.dictionary, pairs // size, pairs % size, count.astype(np.int64),
                      np.bincount(text, minlength=len(texts)))


def term_hashes(terms: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(term) for term in terms.to_pylist()], np.uint64)


def filter_rows(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """``(ROWS_PER_ENTRY, entries)``: the rows of a filter that stand for terms at a level."""
    mixed = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.stack([(mixed >> np.uint64(MOST_BITS * part)) & np.uint64((1 << bits) - 1)
                     for part in range(ROWS_PER_ENTRY)]).astype(np.int64)


class _Blocks:
    """Documents waiting for a block, apart for each filter size."""

    def __init__(self):
        self.waiting: dict[int, list[tuple]] = {}

    def add(self, ids: np.ndarray, found: TermCounts) -> Iterator[pa.RecordBatch]:
        reached = [found.count >= level for level in LEVELS]
        entries = np.bincount(found.text, np.sum(reached, axis=0), minlength=len(ids))
        bits = np.clip(np.ceil(np.log2(np.maximum(8 * entries, 1))), FEWEST_BITS, MOST_BITS).astype(np.int64)
        bits[found.lengths == 0] = 0
        hashes = term_hashes(found.terms)
        for size in np.unique(bits[bits > 0]).tolist():
            chosen = np.flatnonzero(bits == size)
            column = np.full(len(ids), -1)
            column[chosen] = np.arange(len(chosen))
            inside = column[found.text] >= 0
            cells = []
            for level, enough in enumerate(reached):
                own = inside & enough
                rows = filter_rows(hashes[found.term[own]], level, size)
                cells.append((rows.ravel(), np.tile(column[found.text[own]], ROWS_PER_ENTRY)))
            rows, columns = (np.concatenate(parts).astype(np.int32) for parts in zip(*cells))
            pending = self.waiting.setdefault(size, [])
            pending.append((ids[chosen], found.lengths[chosen], rows, columns))
            if sum(len(part[0]) for part in pending) << size >= BLOCK_CELLS:
                yield self.block(size)

    def block(self, size: int) -> pa.RecordBatch:
        """All waiting documents of one filter size, side by side."""
        parts = self.waiting.pop(size)
        total = sum(len(part[0]) for part in parts)
        cells = np.zeros((1 << size, total), np.uint8)
        first = 0
        for ids, _, rows, columns in parts:
            cells[rows, columns + first] = 1
            first += len(ids)
        planes = np.packbits(cells, axis=1, bitorder="little").tobytes()
        return _index_row(size, np.concatenate([part[0] for part in parts]),
                          np.concatenate([part[1] for part in parts]), planes, None, None)


def _index_row(*values) -> pa.RecordBatch:
    types = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.string()),
             pa.list_(pa.int64()))
    names = ("bits", "doc_ids", "lengths", "planes", "terms", "holders")
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, types)], names)


def _index_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = _Blocks()
    for part in text_slices(batches, max_bytes=4_000_000):
        found = count_terms(part.column(1))
        yield from blocks.add(part.column(0).to_numpy(zero_copy_only=False), found)
        holders = np.bincount(found.term, minlength=len(found.terms))
        yield _index_row(None, None, None, None, found.terms.filter(pa.array(holders > 0)).to_pylist(),
                         holders[holders > 0])
    for size in list(blocks.waiting):
        yield blocks.block(size)


@dataclass
class CorpusSize:
    """The number of documents with a term and the number of all their terms."""
    documents: int
    length: int

    def length_part(self, lengths: np.ndarray) -> np.ndarray:
        """The share of a score's divisor that grows with a document's length."""
        return 75 + 25 * lengths * self.documents // max(self.length, 1)


@dataclass
class SignatureIndex:
    """Tables of filters and of terms."""
    blocks: DataFrame
    terms: DataFrame
    size: CorpusSize


def build_index(docs: DataFrame, folder: str) -> SignatureIndex:
    """Index the whole texts of ``docs`` (``doc_id``, ``text``) in a new ``folder``.

    Rows without an id are left out, and so are texts without a term.
    """
    spark = docs.sparkSession
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .where("doc_id is not null").mapInArrow(_index_parts, INDEX_TYPE).write.parquet(f"{folder}/parts"))
    parts = spark.read.parquet(f"{folder}/parts")
    (parts.where("terms is not null").select(F.explode(F.arrays_zip("terms", "holders")).alias("own"))
     .groupBy(F.col("own.terms").alias("term")).agg(F.sum("own.holders").alias("holders"))
     .write.parquet(f"{folder}/terms"))
    blocks = parts.where("bits is not null").select("bits", "doc_ids", "lengths", "planes")
    add = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda total, one: total + one)
    size, length = blocks.agg(F.sum(F.size("doc_ids")), F.sum(add(F.col("lengths")))).first()
    return SignatureIndex(blocks, spark.read.parquet(f"{folder}/terms"), CorpusSize(size or 0, length or 0))


@dataclass
class Queries:
    """Queries as runs of ``(term, weight)``: ``starts`` has the first entry of each
    query in ``numbers``; queries without any known term are left out."""
    numbers: np.ndarray
    starts: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    terms: pa.Array
    hashes: np.ndarray

    def only(self, chosen: np.ndarray) -> Queries:
        """These queries without the ones not in ``chosen``."""
        keep = np.isin(self.numbers, chosen)
        sizes = np.diff(np.append(self.starts, len(self.term)))
        entries = np.repeat(keep, sizes)
        return Queries(self.numbers[keep], np.cumsum(sizes[keep]) - sizes[keep], self.term[entries],
                       self.weight[entries], self.terms, self.hashes)

    def sums(self, per_term: np.ndarray) -> np.ndarray:
        """Weighted sums of the rows of ``per_term`` for each query."""
        return np.add.reduceat(per_term[self.term] * self.weight[:, None], self.starts, axis=0)


def read_queries(spark: SparkSession, index: SignatureIndex, texts: list[str | None]) -> Queries:
    """Look up the terms of some queries and weigh them: the rarer, the heavier."""
    found = count_terms(pa.array(texts, pa.string()))
    wanted = spark.createDataFrame(pa.table({"term": found.terms.cast(pa.string())}))
    known = index.terms.join(F.broadcast(wanted), "term").toArrow()
    places = pc.index_in(known.column("term").combine_chunks().cast(found.terms.type), value_set=found.terms)
    weight = np.zeros(len(found.terms), np.int64)
    weight[places.to_numpy(zero_copy_only=False)] = [
        math.floor(1000 * math.log((2 * index.size.documents + 2) / (2 * holders + 1)))
        for holders in known.column("holders").to_pylist()]
    used = weight[found.term] > 0
    numbers, starts = np.unique(found.text[used], return_index=True)
    return Queries(numbers, starts, found.term[used], (found.count * weight[found.term])[used], found.terms,
                   term_hashes(found.terms))


def term_score(count: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; grows with its count."""
    return 1_000_000_000 * count // (1000 * count + 12 * length_part)


def score_bounds(queries: Queries, bits: int, lengths: np.ndarray, planes: np.ndarray,
                 length_part: np.ndarray) -> np.ndarray:
    """``(queries, documents)``: no document's score is above its bound."""
    bounds, below = np.zeros((len(queries.numbers), len(lengths)), np.int64), 0
    present = np.full((len(queries.terms), planes.shape[1]), 255, np.uint8)
    for level in range(len(LEVELS)):
        for rows in filter_rows(queries.hashes, level, bits):
            present &= planes[rows]
        if not present.any():
            break
        most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else np.maximum(lengths, LEVELS[level])
        reached = term_score(most, length_part)
        holds = np.unpackbits(present, axis=1, count=len(lengths), bitorder="little")
        bounds += queries.sums(holds) * (reached - below)
        below = reached
    return bounds


def best_of_each(rows: tuple[np.ndarray, ...], most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` highest values of each query; equal ones by document."""
    number, doc, value = rows
    order = np.lexsort((doc, -value, number))
    number = number[order]
    first = np.flatnonzero(np.append(True, number[1:] != number[:-1])) if len(number) else np.zeros(0, int)
    rank = np.arange(len(number)) - np.repeat(first, np.diff(np.append(first, len(number))))
    kept = order[rank < most]
    return rows[0][kept], rows[1][kept], rows[2][kept]


class _Best:
    """The best rows of each query that a task has seen so far."""

    def __init__(self, most: int | None):
        self.most, self.parts, self.size = most, [], 0

    def add(self, numbers: np.ndarray, docs: np.ndarray, values: np.ndarray, least: np.ndarray) -> None:
        """Take the values of ``(queries, documents)`` that are at least ``least``."""
        row, column = np.nonzero(values >= least[:, None])
        self.parts.append((numbers[row], docs[column], values[row, column]))
        self.size += len(row)
        if self.most is not None and self.size > 500_000:
            self.parts = [best_of_each(self._joined(), self.most)]
            self.size = len(self.parts[0][0])

    def _joined(self) -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(columns) for columns in zip(*self.parts))

    def batches(self) -> Iterator[pa.RecordBatch]:
        """What was taken; nothing is kept afterwards."""
        if self.parts:
            rows = self._joined() if self.most is None else best_of_each(self._joined(), self.most)
            yield pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in rows],
                                             ["query", "doc_id", "value"])
        self.parts, self.size = [], 0


FOUND_TYPE = "query long, doc_id long, value long"


def bounded_documents(index: SignatureIndex, queries: Queries, least: np.ndarray, most: int | None) -> DataFrame:
    """``(query, doc_id, value)``: documents whose bound is ``least`` or more; with
    ``most`` only so many of the highest for each query and task."""
    length_part = index.size.length_part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(most)
        for batch in batches:
            for bits, ids, lengths, planes in zip(*batch.columns):
                bits = bits.as_py()
                ids, lengths = (part.values.to_numpy(zero_copy_only=False) for part in (ids, lengths))
                planes = np.frombuffer(planes.as_buffer(), np.uint8).reshape(1 << bits, -1)
                for first in range(0, len(ids), 256):
                    part = slice(first, first + 256)
                    bounds = score_bounds(queries, bits, lengths[part], planes[:, first // 8:first // 8 + 32],
                                          length_part(lengths[part]))
                    best.add(queries.numbers, ids[part], bounds, least)
                if most is None:
                    yield from best.batches()
        yield from best.batches()

    return index.blocks.mapInArrow(run, FOUND_TYPE)


def exact_scores(index: SignatureIndex, docs: DataFrame, ids: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``(query, doc_id, value)``: the ``top`` scores of each query among the documents
    named in ``ids``, from their whole texts."""
    length_part = index.size.length_part
    ids = ids.select("doc_id").distinct().checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    chosen = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .join(ids, "doc_id", "left_semi"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(top)
        least = np.ones(len(queries.numbers), np.int64)
        for part in text_slices(batches):
            found = count_terms(part.column(1))
            numbers = part.column(0).to_numpy(zero_copy_only=False)
            place = pc.fill_null(pc.index_in(found.terms, value_set=queries.terms), -1).to_numpy(zero_copy_only=False)
            term = place[found.term]
            for first in range(0, len(numbers), 256):
                own = (term >= 0) & (found.text >= first) & (found.text < first + 256)
                text = found.text[own]
                values = np.zeros((len(queries.terms), len(numbers[first:first + 256])), np.int64)
                values[term[own], text - first] = term_score(found.count[own], length_part(found.lengths[text]))
                best.add(queries.numbers, numbers[first:first + 256], queries.sums(values), least)
        yield from best.batches()

    order = Window.partitionBy("query").orderBy(F.desc("value"), "doc_id")
    return (chosen.mapInArrow(run, FOUND_TYPE).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).checkpoint())


def _search(index: SignatureIndex, docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    size = int(queries.numbers.max()) + 1
    value_at = lambda rows, rank: _per_query(rows.where(F.col("rank") == rank), size)
    first_read = max(FIRST_READ, top)
    order = Window.partitionBy("query").orderBy(F.desc("value"), "doc_id")
    likely = (bounded_documents(index, queries, np.ones(len(queries.numbers), np.int64), first_read + 1)
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first_read + 1).checkpoint())
    found = exact_scores(index, docs, likely.where(F.col("rank") <= first_read), queries, top)
    # A query is done if no document that was not read can have a score as high as its last one.
    reached, unread = value_at(found, top), value_at(likely, first_read + 1)
    undone = np.flatnonzero((unread > 0) & (unread >= reached))
    if not len(undone):
        return found
    rest = queries.only(undone)
    more = bounded_documents(index, rest, np.maximum(reached[rest.numbers], 1), None)
    return (found.where(~F.col("query").isin(undone.tolist()))
            .union(exact_scores(index, docs, more, rest, top)))


def _per_query(rows: DataFrame, size: int) -> np.ndarray:
    """The value of each query as an array; 0 where there is none."""
    table = rows.select("query", "value").toArrow()
    values = np.zeros(size, np.int64)
    values[table.column("query").to_numpy()] = table.column("value").to_numpy()
    return values


def _query_parts(queries: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    part, size = [], 0
    for row in queries.distinct().toLocalIterator():
        part.append(tuple(row))
        size += len(row[1] or "")
        if len(part) >= QUERY_COUNT or size >= QUERY_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 20,
                     index: SignatureIndex | None = None) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of ``docs`` for the text
    of each row of ``queries`` (``item_id``, ``text``), best first.

    Equal scores are ordered by ``doc_id``; only scores above 0 count.  Null and empty
    texts have no terms, so such queries and documents are never in the result, and
    neither are documents without an id.  Repeated documents are each ranked; equal
    rows of ``queries`` count once, and different texts with one ``item_id`` are ranked
    apart.  Empty tables give an empty result.  Other columns are not read.
    """
    spark = docs.sparkSession
    index = index or build_index(docs, fresh_work_dir(spark, "signatures"))
    results = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    texts = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    for part in _query_parts(texts):
        read = read_queries(spark, index, [text for _, text in part])
        if len(read.numbers):
            items = spark.createDataFrame([(number, item) for number, (item, _) in enumerate(part)],
                                          "query long, item_id long")
            results.append(_search(index, docs, read, top).join(F.broadcast(items), "query")
                           .select("item_id", "rank", "doc_id", F.col("value").alias("score")))
    return reduce(DataFrame.union, results)
