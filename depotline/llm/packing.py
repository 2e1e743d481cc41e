"""Packing documents into training sequences of several context lengths.

Every document goes to the shortest context that holds it; what is longer than the
longest context fills whole windows first.  Then each tier is packed, the longest
first: a window takes a document of its own tier, and the gap behind it is filled
with the longest documents that fit, also from shorter tiers.  If none fits, a
document is cut so that the window is full.  Windows are dealt over groups, one per
training step, so that all groups hold nearly the same number of tokens.

A task packs its own documents, some millions of tokens at a time, and carries on
what does not fill a window.  So nothing is shuffled, and only the last few windows of
a task are shorter than a tier; they are cut to powers of two and need no padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.text import text_slices

#: Context lengths, longest first; all powers of two.
TIERS = (1024, 512, 256, 128)
#: Tokens of a training step.
STEP_TOKENS = 16 * 1024
#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECE_TYPE = ("doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long, "
              "sequence_length int, step_id long")


@lru_cache(maxsize=1)
def read_vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level vocabulary from lines of base64 tokens and their ranks; the end of a
    text is the id after the last one."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: max(merges.values()) + 1})


@dataclass
class Packer:
    """Packs documents, given by their numbers of tokens, into full windows.

    A piece is ``(document, start, length)``.  ``waiting[n]`` has the pieces of ``n``
    tokens that are in no window yet, and bit ``n`` of ``lengths`` tells that there are
    some."""
    tiers: tuple[int, ...] = TIERS
    waiting: list[list[tuple[int, int]]] = field(init=False)
    lengths: int = 0

    def __post_init__(self):
        self.waiting = [[] for _ in range(self.tiers[0])]

    def _put(self, document: int, start: int, length: int) -> None:
        if length:
            self.waiting[length].append((document, start))
            self.lengths |= 1 << length

    def _take(self, most: int) -> tuple[int, int, int] | None:
        """A waiting piece of the greatest length up to ``most``."""
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length <= 0:
            return None
        document, start = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths ^= 1 << length
        return document, start, length

    def add(self, document: int, tokens: int) -> list[list[tuple[int, int, int]]]:
        """Whole windows of a long document; the rest waits."""
        longest = self.tiers[0]
        whole = tokens - tokens % longest
        self._put(document, whole, tokens - whole)
        return [[(document, start, longest)] for start in range(0, whole, longest)]

    def pack(self) -> list[list[tuple[int, int, int]]]:
        """Full windows of the waiting pieces.  Fewer tokens than the longest window has
        keep waiting."""
        windows = []
        for size, below in zip(self.tiers, (*self.tiers[1:], 0)):
            while self.lengths >> (below + 1):
                first = self._take(min(size, self.tiers[0] - 1))
                if first is None or first[2] <= below:
                    if first:
                        self._put(*first)
                    break
                window = self._fill(first, size)
                if window is None:
                    break
                windows.append(window)
        return windows

    def _fill(self, first: tuple[int, int, int], size: int) -> list[tuple[int, int, int]] | None:
        """The window that begins with ``first``; None, with all pieces waiting again, if
        too few tokens are left for it."""
        window, gap = [first], size - first[2]
        while gap:
            piece = self._take(gap)
            if piece is None:
                longer = self._take(self.tiers[0] - 1)
                if longer is None:
                    for own in window:
                        self._put(*own)
                    return None
                document, start, length = longer
                self._put(document, start + gap, length - gap)
                piece = document, start, gap
            window.append(piece)
            gap -= piece[2]
        return window

    def finish(self) -> list[list[tuple[int, int, int]]]:
        """Windows of all that still waits, each as long as a power of two."""
        windows = self.pack()
        rest = []
        while piece := self._take(self.tiers[0] - 1):
            rest.append(piece)
        left = sum(length for _, _, length in rest)
        while left:
            size = 1 << (left.bit_length() - 1)
            window, gap = [], size
            while gap:
                document, start, length = rest.pop()
                if length > gap:
                    rest.append((document, start + gap, length - gap))
                window.append((document, start, min(length, gap)))
                gap -= min(length, gap)
            windows.append(window)
            left -= size
        return windows


def deal_steps(sizes: np.ndarray, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """A step for each window so that steps hold nearly the same number of tokens: the
    longest windows are dealt first, each to the step with the fewest tokens."""
    count = max(1, round(int(sizes.sum()) / step_tokens))
    steps, filled = np.zeros(len(sizes), np.int64), np.zeros(count, np.int64)
    order = np.argsort(-sizes, kind="stable")
    for first in range(0, len(order), count):
        own = order[first:first + count]
        emptiest = np.argsort(filled, kind="stable")[:len(own)]
        steps[own] = emptiest
        filled[emptiest] += sizes[own]
    return steps


class _Task:
    """The documents of one task that are not fully packed yet, with their tokens."""

    def __init__(self, number: int):
        self.packer, self.ids, self.tokens = Packer(), {}, {}
        self.first = self.sequence = self.step = number << 40
        self.documents = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> list[list[tuple[int, int, int]]]:
        document, self.documents = self.documents, self.documents + 1
        self.ids[document], self.tokens[document] = doc_id, tokens
        return self.packer.add(document, len(tokens))

    def batch(self, windows: list[list[tuple[int, int, int]]]) -> Iterator[pa.RecordBatch]:
        """The pieces of some windows; documents without waiting pieces are forgotten."""
        if not windows:
            return
        sizes = np.array([sum(length for _, _, length in window) for window in windows])
        steps = self.step + deal_steps(sizes)
        if self.sequence > self.first and 2 * sizes.sum() < STEP_TOKENS:
            steps[:] = self.step - 1  # too few for a step of their own
        self.step = int(steps.max()) + 1
        counts = np.array([len(window) for window in windows])
        document, start, length = np.array([piece for window in windows for piece in window], np.int64).T
        pieces = [self.tokens[own][first:first + size] for own, first, size
                  in zip(document.tolist(), start.tolist(), length.tolist())]
        before = np.cumsum(length) - length
        columns = [pa.array([self.ids[own] for own in document.tolist()], pa.int64()), pa.array(start),
                   pa.ListArray.from_arrays(pa.array(np.append(before, length.sum()).astype(np.int32)),
                                            pa.array(np.concatenate(pieces).astype(np.int32))),
                   pa.array([len(self.tokens[own]) for own in document.tolist()], pa.int64()),
                   pa.array(np.repeat(self.sequence + np.arange(len(windows)), counts)),
                   pa.array(before - np.repeat(np.cumsum(sizes) - sizes, counts)),
                   pa.array(np.repeat(sizes, counts).astype(np.int32)), pa.array(np.repeat(steps, counts))]
        self.sequence += len(windows)
        waiting = {own for pieces in self.packer.waiting for own, _ in pieces}
        self.ids = {own: self.ids[own] for own in waiting}
        self.tokens = {own: self.tokens[own] for own in waiting}
        yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in PIECE_TYPE.split(", ")])


def pack_documents(docs: DataFrame, vocabulary_file: str, separator: int = 0) -> DataFrame:
    """The pieces of all documents of ``docs`` (``doc_id``, ``text``) in their sequences.

    A document is its tokens followed by ``separator``.  Each row is one piece: the
    document's ``doc_id``, number of tokens (``doc_tokens``), the piece's first token
    (``start``) and its ``ids``, and where it stands: ``sequence_id``, ``offset`` and
    the sequence's length.  Sequences of one ``step_id`` make up a training step.
    ``vocabulary_file`` is read where this is called and sent to the tasks.

    Null and empty texts are a separator only; repeated rows and rows without an id are
    documents of their own; an empty table gives an empty result.  Other columns are
    not read.
    """
    with open(os.fspath(vocabulary_file), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_vocabulary(shared.value)
        task = _Task(TaskContext.get().partitionId())
        for part in text_slices(batches):
            windows = []
            for doc_id, text in zip(part.column(0).to_pylist(), pc.fill_null(part.column(1), "").to_pylist()):
                tokens = np.append(vocabulary.encode_to_numpy(text, allowed_special="all"), np.uint32(separator))
                windows += task.add(doc_id, tokens)
            yield from task.batch(windows + task.packer.pack())
        yield from task.batch(task.packer.finish())

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, PIECE_TYPE))
