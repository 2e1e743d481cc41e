"""Language-model scores of documents, from word and word-pair counts of the corpus.

The model mixes two estimates of each token: its share of all tokens, and its share
among the tokens that followed the same word.  How much the second one counts depends
on how often the word before was seen, and is learnt by leaving each token out in turn.

Neither the counts nor the texts fit one machine, so they meet by messages.  Texts are
kept as blocks of numbered words.  Each block asks the tasks that own a range of words,
and later a share of the word pairs, for the corpus counts of what it holds; each owner
adds up what all blocks bring and answers every block.  Only distinct words and pairs
of a block travel, and a frequent word's pairs are spread over many owners.  The owners
of pairs keep them as a compact trie (``ngram_trie``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.ngram_trie import LEVELS, PairTrie
from depotline.llm.simhash import hash_spans
from depotline.llm.text import buffer_of, text_slices, words_per_text
from depotline.session import fresh_work_dir

MESSAGES = "to long, part long, data array<binary>"
Message = tuple[int, int, list[bytes]]
#: Stands for the end of a text among the hashes of words.
END = 1
BLOCK_BYTES = 8_000_000
#: Distinct words or pairs that one owner takes, about.
OWNED = 2_000_000
#: Weights tried for the pair estimate.
WEIGHTS = np.array([0, .01, .03, .07, .15, .25, .4, .55, .7, .8, .9, .95, .98])
TOTALS = -1


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers, equal bytes of all numbers side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _batch(messages: Iterable[Message]) -> pa.RecordBatch | None:
    rows = list(messages)
    if not rows:
        return None
    to, part, data = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(to, pa.int64()), pa.array(part, pa.int64()),
                                       pa.array(data, pa.list_(pa.binary()))], ["to", "part", "data"])


def _deliver(messages: DataFrame, answer: Callable[[int, dict[int, list[bytes]]], Iterable],
             schema: str = MESSAGES, batch: Callable = _batch) -> DataFrame:
    """Bring all messages to one receiver together and let it answer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for to, parts in zip(rows.column(0), rows.column(1)):
                inbox = {part: data for part, data in zip(parts.values.field("part").to_pylist(),
                                                          parts.values.field("data").to_pylist())}
                made = batch(answer(to.as_py(), inbox))
                if made is not None:
                    yield made

    return (messages.groupBy("to").agg(F.collect_list(F.struct("part", "data")).alias("inbox"))
            .mapInArrow(run, schema))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn texts into blocks of numbered words."""
    number = TaskContext.get().partitionId() << 32
    for batch in text_slices(batches, max_bytes=BLOCK_BYTES):
        split = words_per_text(batch.column(2))
        coded = split.flatten().dictionary_encode()
        data, offsets = buffer_of(coded.dictionary)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        hashes[np.diff(offsets) == 0] = END  # blank texts have one empty word
        words, place = np.unique(np.append(hashes, np.uint64(END)), return_inverse=True)
        sizes = np.diff(split.offsets.to_numpy()).astype(np.int64)
        tokens = np.full(len(coded) + len(sizes), place[-1])
        tokens[np.arange(len(coded)) + np.repeat(np.arange(len(sizes)), sizes)] = \
            place[coded.indices.to_numpy(zero_copy_only=False)]
        lengths, begin = sizes + 1, np.cumsum(sizes + 1) - sizes - 1
        blank = tokens[begin] == place[-1]
        tokens = np.delete(tokens, begin[blank])
        lengths[blank] -= 1
        learn = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)
        counts = np.bincount(tokens[np.repeat(learn, lengths) == 1], minlength=len(words))
        ids = batch.column(0)
        known = ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8)
        yield _batch([(number, TOTALS, [
            _pack(ids.fill_null(0).to_numpy(zero_copy_only=False)), _pack(known), _pack(learn),
            _pack(lengths.astype(np.int32)), _pack(tokens.astype(np.int32)), words.tobytes(),
            _pack(counts.astype(np.int32))])])
        number += 1


def _ask_words(owners: int):
    """Each block sends its distinct words and their counts to the words' owners."""
    bounds = np.array([owner * 2 ** 64 // owners for owner in range(1, owners)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, counts = np.frombuffer(data[0], np.uint64), _unpack(data[1], "i4")
                cuts = [0, *np.searchsorted(words, bounds), len(words)]
                yield _batch((owner, block, [words[start:end].tobytes(), _pack(counts[start:end])])
                             for owner, (start, end) in enumerate(zip(cuts, cuts[1:])) if end > start)
    return run


def _count_words(owners: int):
    """An owner numbers its words and tells every block their corpus counts."""
    def answer(owner: int, inbox: dict[int, list[bytes]]) -> Iterator[Message]:
        asked = {block: np.frombuffer(data[0], np.uint64) for block, data in inbox.items()}
        words, place = np.unique(np.concatenate(list(asked.values())), return_inverse=True)
        counts = np.concatenate([_unpack(data[1], "i4") for data in inbox.values()])
        totals = np.bincount(place, weights=counts, minlength=len(words)).astype(np.int64)
        yield TOTALS, owner, [np.array([totals.sum(), (totals > 0).sum(), len(words)]).tobytes()]
        start = 0
        for block, own in asked.items():
            found = place[start:start + len(own)]
            start += len(own)
            yield block, owner, [_pack(owner + owners * found), _pack(totals[found])]
    return answer


class _Block:
    """A block's tokens with the corpus numbers and counts of its words."""

    def __init__(self, inbox: dict[int, list[bytes]], owners: int):
        ids, known, learn, lengths, tokens, _, _ = inbox[TOTALS]
        self.ids, self.known = _unpack(ids, "i8"), _unpack(known, "u1") == 1
        self.learn, self.lengths = _unpack(learn, "u1") == 1, _unpack(lengths, "i4")
        self.tokens = _unpack(tokens, "i4").astype(np.int64)
        answers = [inbox[owner] for owner in range(owners) if owner in inbox]
        self.words = np.concatenate([_unpack(data[0], "i8") for data in answers])
        self.totals = np.concatenate([_unpack(data[1], "i8") for data in answers])

    def pairs(self, owners: int) -> tuple[np.ndarray, ...]:
        """Distinct pairs known to the model in order of their owner: context, successor,
        owner; and for each token the place of its pair, past the end if unknown."""
        # A text ends with the end mark, which is also the context of the next one's first word.
        before = np.append(self.tokens[-1:], self.tokens[:-1])
        pairs, place = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        context, successor = np.divmod(pairs, len(self.words))
        spread = self.words[successor] % (1 + self.totals[context] // OWNED)
        mixed = (self.words[context].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                 + spread.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        owner = ((mixed >> np.uint64(33)) % np.uint64(owners)).astype(np.int64)
        owner[(self.totals[context] == 0) | (self.totals[successor] == 0)] = owners
        order = np.argsort(owner, kind="stable")
        known = order[:np.searchsorted(owner[order], owners)]
        rank = np.full(len(pairs), len(known))
        rank[known] = np.arange(len(known))
        return context[known], successor[known], owner[known], rank[place]


def _ask_pairs(word_owners: int, owners: int):
    def answer(number: int, inbox: dict[int, list[bytes]]) -> Iterator[Message]:
        block = _Block(inbox, word_owners)
        context, successor, owner, place = block.pairs(owners)
        learnt = place[np.repeat(block.learn, block.lengths)]
        counts = np.bincount(learnt, minlength=len(context) + 1)[:len(context)]
        cuts = np.searchsorted(owner, np.arange(owners + 1))
        for target, (start, end) in enumerate(zip(cuts, cuts[1:])):
            if end > start:
                before, after = context[start:end], successor[start:end]
                yield target, number, [
                    _pack(block.words[before].astype(np.uint32)), _pack(block.words[after].astype(np.uint32)),
                    _pack(counts[start:end].astype(np.int32)), _pack(block.totals[before]),
                    _pack(np.log2(block.totals[after]).astype(np.float16))]
    return answer


def _answer_pairs(word_owners: int, words: int, tokens: int):
    """An owner builds the trie of its pairs, sends every block the probabilities it
    asked for, and reports how well each weight would predict tokens left out."""
    def answer(owner: int, inbox: dict[int, list[bytes]]) -> Iterator[Message]:
        columns = [np.concatenate(column) for column in zip(*(
            [_unpack(data, kind) for data, kind in zip(own, ("u4", "u4", "i4", "i8", "f2"))]
            for own in inbox.values()))]
        context, successor = columns[0].astype(np.int64), columns[1].astype(np.int64)
        seen = np.flatnonzero(columns[2])
        pairs, first, place = np.unique((context[seen] << 32) | successor[seen], return_index=True, return_inverse=True)
        count = np.bincount(place, weights=columns[2][seen])
        total = columns[3][seen[first]]
        trie = PairTrie(pairs >> 32, pairs & 0xFFFFFFFF, count / total, words)
        yield TOTALS, owner, [_left_out(count, total, 2.0 ** columns[4][seen[first]].astype(float) / tokens).tobytes()]
        start = 0
        for block, data in inbox.items():
            end = start + len(_unpack(data[0], "u4"))
            yield block, word_owners + owner, [_pack(trie.lookup(context[start:end], successor[start:end]))]
            start = end
    return answer


def _bucket(context_count: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(context_count, 1)).astype(np.int64)


def _left_out(count: np.ndarray, total: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Log likelihood of the tokens after each size of context, by weight, if every
    token is predicted from all others."""
    usable = total > 1
    count, total, share = count[usable], total[usable], share[usable]
    pair, bucket = (count - 1) / (total - 1), _bucket(total - 1)
    return np.array([np.bincount(bucket, count * np.log(weight * pair + (1 - weight) * share), minlength=64)
                     for weight in WEIGHTS])


def _score(word_owners: int, owners: int, tokens: int, distinct: int, weights: np.ndarray):
    def answer(number: int, inbox: dict[int, list[bytes]]) -> Iterator[tuple]:
        block = _Block(inbox, word_owners)
        context, _, _, place = block.pairs(owners)
        codes = [_unpack(inbox[word_owners + owner][0], "u1") for owner in range(owners) if word_owners + owner in inbox]
        pair = LEVELS[np.concatenate([*codes, np.zeros(1, np.uint8)])]
        weight = np.append(weights[_bucket(block.totals[context])], 0.0)
        single = (block.totals + 0.5) / (tokens + 0.5 * (distinct + 1))
        share = single[block.tokens]
        mixed = (weight * pair)[place] + (1 - weight)[place] * share
        # Where the word before is known but the pair cannot be, the pair estimate is 0.
        before = np.append(block.tokens[-1:], block.tokens[:-1])
        missing = place == len(context)
        counts = block.totals[before[missing]]
        mixed[missing] = np.where(counts > 0, 1 - weights[_bucket(counts)], 1.0) * share[missing]
        starts = np.cumsum(block.lengths) - block.lengths
        yield (block, np.add.reduceat(np.log10(share), starts), np.add.reduceat(np.log10(mixed), starts),
               np.add.reduceat((block.totals[block.tokens] > 0).astype(np.int64), starts))
    return answer


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.

    The model learns from the whole texts of all rows where ``learn`` holds, and
    scores all rows.  Tokens are a text's words and one end mark.  ``base_score`` is
    the log10 probability by single tokens only, ``score`` the model's; ``n_known``
    counts tokens that were seen in training.  Null and blank texts consist of the
    end mark, a null ``learn`` counts as false, repeated rows count each, and an empty
    table gives an empty result.  Columns other than ``doc_id`` and ``text`` are read
    by ``learn`` only.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "language-model")

    def kept(messages: DataFrame, name: str) -> DataFrame:
        messages.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(messages.schema).parquet(f"{folder}/{name}")

    blocks = kept(docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)), F.col("text").cast("string"))
                  .toDF("doc_id", "learn", "text").mapInArrow(_read_blocks, MESSAGES), "blocks")
    asked = blocks.select("to", F.array(F.col("data")[5], F.col("data")[6]).alias("data"))
    size = asked.agg(F.sum(F.octet_length(F.col("data")[0]) / 8)).first()[0] or 0
    word_owners = int(size // OWNED) + 1
    words = kept(_deliver(asked.mapInArrow(_ask_words(word_owners), MESSAGES), _count_words(word_owners)), "words")
    totals = [np.frombuffer(row[0][0], np.int64) for row in words.where(F.col("to") == TOTALS).select("data").collect()]
    tokens, distinct = (int(sum(total[column] for total in totals)) for column in (0, 1))
    numbers = word_owners * max((int(total[2]) for total in totals), default=1)
    known = blocks.union(words.where(F.col("to") != TOTALS))
    owners = tokens // OWNED + 1
    pairs = kept(_deliver(_deliver(known, _ask_pairs(word_owners, owners)),
                          _answer_pairs(word_owners, numbers, max(tokens, 1))), "pairs")
    likelihood = sum((np.frombuffer(row[0][0]).reshape(len(WEIGHTS), 64) for row in
                      pairs.where(F.col("to") == TOTALS).select("data").collect()), np.zeros((len(WEIGHTS), 64)))
    weights = WEIGHTS[likelihood.argmax(axis=0)]

    def documents(found: Iterable[tuple]) -> pa.RecordBatch:
        (block, base, score, seen), = found
        return pa.RecordBatch.from_arrays(
            [pa.array(block.ids, mask=~block.known), pa.array(~block.learn), pa.array(block.lengths.astype(np.int64)),
             pa.array(seen), pa.array(np.full(len(base), tokens)), pa.array(base), pa.array(score)],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _deliver(known.union(pairs.where(F.col("to") != TOTALS)),
                    _score(word_owners, owners, tokens, distinct, weights),
                    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                    "base_score double, score double", documents)
