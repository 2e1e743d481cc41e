"""BPE encoding and decoding that reuses the work of repeated passages.

Texts are cut where a rolling hash over the last bytes falls below a bound, so a
passage that many documents share is cut the same way wherever it stands.  A Python
worker keeps the tokens of the chunks it has met, up to a bound in bytes, and looks
chunks of later documents up there.  A cut can fall inside a word.  Such a joint is
repaired by encoding the text around it as one piece, widened until there is white
space on both sides: from there on the pieces' tokens agree with those of the whole
text.  Within new chunks, every distinct word is encoded once; where the tokenizer parts
letters from the signs after them, so are the words, and far fewer of them differ.

This is exact for tokenizers that drop white space and never merge across it, which
is checked when the tokenizer is read.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotline.llm.text import buffer_of, text_slices

#: Mean chunk length is 2 ** CUT_BITS bytes.
CUT_BITS = 9
#: Distinct words whose tokens a Python worker remembers between batches.
REMEMBERED = 250_000
#: Bytes of tokens and decoded text that a Python worker keeps for chunks.
CHUNK_BYTES = 16_000_000


#: An ASCII letter and a sign or digit after it.
LETTER_END = r"([A-Za-z])([!-@\[-`{-~])"


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _gather(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate runs of ``values`` (``lengths`` long, end to end) in ``chosen`` order."""
    starts = np.cumsum(lengths) - lengths
    picked = lengths[chosen]
    ends = np.cumsum(picked)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[chosen] - ends + picked, picked) + np.arange(total)], picked


def _join_parts(parts: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Join runs of strings by a space, leaving out empty ones."""
    filled = pc.binary_length(parts).to_numpy(zero_copy_only=False) > 0
    counts = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[filled], minlength=len(lengths))
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    lists = pa.ListArray.from_arrays(offsets, parts.filter(pa.array(filled)))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


def cut_points(data: np.ndarray, offsets: np.ndarray, bits: int = CUT_BITS) -> np.ndarray:
    """Where to cut texts that lie end to end in ``data``: at text ends, at hash cuts
    next to white space, and around every word that a hash cut would split."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    window = np.ndarray((max(len(data) - 7, 0),), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    mixed = window * np.uint64(0x9E3779B97F4A7C15)
    cuts = np.flatnonzero(mixed >> np.uint64(64 - bits) == 0) + 8
    cuts = cuts[cuts < len(data)]
    inside = ~(blank[cuts - 1] | blank[cuts])
    torn = cuts[inside]
    edge = np.append(blank, True)
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    before = edges[np.searchsorted(edges, torn, side="right") - 1]
    after = edges[np.searchsorted(edges, torn, side="right")]
    # Repeated offsets, of empty texts, count once.
    points = np.sort(np.concatenate([offsets, cuts[~inside], before, after]))
    return points[np.append(True, points[1:] != points[:-1])]


class ChunkTable:
    """Tokens and decoded text of chunks; those not met for longest make way for new ones."""

    def __init__(self, max_bytes: int = CHUNK_BYTES):
        self.kept: dict[str, tuple[bytes, str]] = {}
        self.max_bytes, self.bytes = max_bytes, 0
        self.reused = 0

    def find(self, chunk: str) -> tuple[bytes, str] | None:
        found = self.kept.pop(chunk, None)
        if found:
            self.kept[chunk] = found
            self.reused += 1
        return found

    def add(self, chunk: str, ids: bytes, decoded: str) -> None:
        self.kept[chunk] = ids, decoded
        self.bytes += self._size(chunk, ids, decoded)
        while self.bytes > self.max_bytes:
            oldest = next(iter(self.kept))
            self.bytes -= self._size(oldest, *self.kept.pop(oldest))

    @staticmethod
    def _size(chunk: str, ids: bytes, decoded: str) -> int:
        return getsizeof(chunk) + getsizeof(ids) + getsizeof(decoded)


class Encoder:
    """A tokenizer with the tokens of the chunks and words seen so far."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # Places of the words in the three arrays after it.  One object for each word's tokens
        # would keep Python's garbage collector busy.
        self.seen: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.texts = pa.array([], pa.large_string())
        self.chunks = ChunkTable()
        whole = self.tokenizer.encode("ab  cd\n ef", add_special_tokens=False).ids
        apart = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in ("ab", "cd", "ef")]
        decode = lambda ids: self.tokenizer.decode(ids, skip_special_tokens=False)
        if whole != sum(apart, []) or decode(whole) != " ".join(map(decode, apart)):
            raise ValueError("this tokenizer keeps white space; its chunks cannot be encoded apart")
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        signs = [chr(code) for code in range(33, 127) if not chr(code).isalpha()]
        self.parts_letters = all(encode(f"ab{sign}cd") == encode("ab") + encode(f"{sign}cd") for sign in signs)
        self.ignores_case = all(encode(chr(code)) == encode(chr(code + 32)) for code in range(65, 91))
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _word_parts(self, words: pa.Array) -> pa.ListArray:
        """Each word in parts that have the same tokens apart as together."""
        parts = words
        if self.parts_letters:
            # Signs that follow each other stay together, so one pass finds every place.
            parts = pc.replace_substring_regex(parts, LETTER_END, r"\1 \2")
        if self.ignores_case:
            # Next to other characters a letter's case can decide how marks are composed.
            parts = pc.if_else(pc.string_is_ascii(parts), pc.ascii_lower(parts), parts)
        for token in self.added:
            parts = pc.if_else(pc.match_substring(words, token), words, parts)
        return pc.ascii_split_whitespace(parts)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        new = [word for word in words if word not in self.seen]
        if len(self.seen) + len(new) > REMEMBERED:
            kept = [word for word in words if word in self.seen]
            places = np.array([self.seen[word] for word in kept], np.int64)
            self.ids, self.lengths = _gather(self.ids, self.lengths, places)
            self.texts = self.texts.take(pa.array(places))
            self.seen = {word: place for place, word in enumerate(kept)}
        ids, lengths, texts = array("i"), [], []
        for start in range(0, len(new), 2000):
            found = [one.ids for one in self.tokenizer.encode_batch_fast(new[start:start + 2000], add_special_tokens=False)]
            texts.append(pa.array(self.tokenizer.decode_batch(found, skip_special_tokens=False), pa.large_string()))
            lengths += map(len, found)
            ids.extend(chain.from_iterable(found))
        self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new))))
        self.ids = np.concatenate([self.ids, np.frombuffer(ids, np.int32)])
        self.lengths = np.concatenate([self.lengths, np.array(lengths, np.int64)])
        self.texts = pa.concat_arrays([self.texts, *texts])
        places = np.array([self.seen[word] for word in words], np.int64)
        return *_gather(self.ids, self.lengths, places), self.texts.take(pa.array(places))

    def _new_chunks(self, chunks: pa.Array) -> tuple[list[bytes], list[str]]:
        """Tokens, as bytes, and decoded text of chunks that are not in the table."""
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(chunks))
        words = split.flatten().dictionary_encode()
        per_word = self._word_parts(words.dictionary)
        parts = per_word.flatten().dictionary_encode()
        ids, lengths, decoded = self._words(parts.dictionary.to_pylist())
        ids, lengths = _gather(ids, lengths, parts.indices.to_numpy(zero_copy_only=False))
        counts = pc.list_value_length(per_word).to_numpy(zero_copy_only=False)
        decoded = _join_parts(decoded.take(parts.indices), counts)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        lengths = np.diff(ends)
        ids, per_word = _gather(ids, lengths, words.indices.to_numpy(zero_copy_only=False))
        per_chunk = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = 4 * np.concatenate([[0], np.cumsum(per_word)])[np.concatenate([[0], np.cumsum(per_chunk)])]
        data = ids.tobytes()
        return ([data[start:end] for start, end in pairwise(ends.tolist())],
                _join_parts(decoded.take(words.indices), per_chunk).to_pylist())

    def _chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Token ids end to end, their number per chunk, and the decoded chunks."""
        names = chunks.to_pylist()
        found = [self.chunks.find(name) for name in names]
        new = [at for at, known in enumerate(found) if known is None]
        for at, ids, decoded in zip(new, *self._new_chunks(chunks.take(pa.array(new, pa.int64())))):
            found[at] = ids, decoded
            self.chunks.add(names[at], ids, decoded)
        return (np.frombuffer(b"".join(ids for ids, _ in found), np.int32),
                np.array([len(ids) // 4 for ids, _ in found], np.int64),
                pa.array([decoded for _, decoded in found], pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Token ids and decoded text of each text; null counts as empty."""
        data, offsets = buffer_of(pc.fill_null(texts, ""))
        points = cut_points(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(len(points) - 1, pa.py_buffer(points.astype(np.int64)),
                                                  pa.py_buffer(np.ascontiguousarray(data)))
        chunks = pieces.dictionary_encode()
        ids, lengths, decoded = self._chunks(chunks.dictionary)
        ids, per_piece = _gather(ids, lengths, chunks.indices.to_numpy(zero_copy_only=False))
        first = np.searchsorted(points, offsets)
        ends = np.concatenate([[0], np.cumsum(per_piece)])[first]
        return (pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                _join_parts(decoded.take(chunks.indices), np.diff(first)).cast(pa.string()))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the tokens of every whole text without added special
    tokens, and the text they decode to with special tokens kept.

    ``tokenizer_file`` is read where this is called and sent to the tasks.  Null
    texts count as empty and have no tokens; repeated rows are encoded each; an
    empty table gives an empty result.  Other columns of ``docs`` are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in text_slices(batches, max_bytes=1_000_000):
            ids, decoded = encoder.encode(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], ["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, ids array<int>, decoded string"))
