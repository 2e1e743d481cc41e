"""Ranked search, conversation tries and packing against plain Python versions, over
small rows with odd cases.  All texts and chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotline.llm import lexical_search, packing, prefix_trie, tree_contraction

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter.group().lower(), text or ""))


def plain_ranking(docs, text, top):
    counts = [(number, Counter(terms(body))) for number, body in docs if number is not None]
    size = sum(1 for _, own in counts if own)
    length = sum(own.total() for _, own in counts)
    found = []
    for number, own in counts:
        part = 75 + 25 * own.total() * size // max(length, 1)
        score = 0
        for term in terms(text):
            holders = sum(term in other for _, other in counts)
            weight = math.floor(1000 * math.log((2 * size + 2) / (2 * holders + 1)))
            score += weight * (10 ** 9 * own[term] // (1000 * own[term] + 12 * part)) if own[term] else 0
        if score:
            found.append((-score, number))
    return [(number, -score) for score, number in sorted(found)[:top]]


@pytest.mark.parametrize("first_read", [100, 5])
def test_ranked_search(spark, monkeypatch, first_read):
    monkeypatch.setattr(lexical_search, "FIRST_READ", first_read)
    rng = random.Random(first_read)
    words = [f"w{number}" for number in range(80)] + ["Été", "naïve", "中文", "A1", "x_y", "a" * 3000]
    weights = [1 / (place + 1) for place in range(len(words))]
    docs = [(number, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights, k=rng.randint(1, 90)))) for number in range(300)]
    docs += [(400 + number, docs[3][1]) for number in range(40)] + [(500, None), (501, ""), (502, "., !"), (None, docs[3][1]),
                                                                    (7, docs[7][1]), (503, "w1 " * 50_000)]
    queries = [(1, docs[3][1]), (2, "W1 w1 w70 été"), (3, None), (4, "unknown"), (5, docs[9][1]), (5, "w5"), (2, "W1 w1 w70 été"),
               (None, "中文 naïve")]
    # Columns of the same name as the operator's own must not disturb it.
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, query string, value int").repartition(3)
    asked = spark.createDataFrame([(*row, 2) for row in queries], "item_id long, text string, doc_id int")
    found = [tuple(row) for row in lexical_search.search_documents(table, asked, 6).collect()]
    expected = [(item, rank, number, score) for item, text in set(queries)
                for rank, (number, score) in enumerate(plain_ranking(docs, text, 6), start=1)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.search_documents(docs, queries.limit(0)).count() == 0


def test_bounds_are_never_below_scores():
    """Also in filters so full that every term seems present."""
    import pyarrow as pa
    rng = np.random.default_rng(1)
    texts = pa.array([" ".join(f"t{word}" for word in rng.integers(0, 400, size)) for size in rng.integers(1, 600, 70)])
    found = lexical_search.count_terms(texts)
    size = lexical_search.CorpusSize(70, int(found.lengths.sum()))
    hashes = lexical_search.term_hashes(found.terms)
    weight = rng.integers(1, 9000, len(hashes))
    queries = lexical_search.Queries(np.arange(1), np.zeros(1, int), np.arange(len(hashes)), weight, found.terms, hashes)
    part = size.length_part(found.lengths)
    exact = np.bincount(found.text, weight[found.term] * lexical_search.term_score(found.count, part[found.text]))
    for bits in (6, 9, 12):
        cells = np.zeros((1 << bits, 70), np.uint8)
        for level, least in enumerate(lexical_search.LEVELS):
            own = found.count >= least
            for rows in lexical_search.filter_rows(hashes[found.term[own]], level, bits):
                cells[rows, found.text[own]] = 1
        planes = np.packbits(cells, axis=1, bitorder="little")
        assert (lexical_search.score_bounds(queries, bits, found.lengths, planes, part)[0] >= exact).all()


def test_subtree_totals_of_random_trees_and_paths(spark):
    rng = random.Random(2)
    parents = {0: None, 1000: None, 2000: None}
    parents |= {node: rng.choice([node - 1, rng.randrange(node)]) for node in range(1, 300)}
    parents |= {node: node - 1 for node in range(1001, 1070)}
    expected = {node: node % 7 for node in parents}
    for node in sorted(parents, reverse=True):
        if parents[node] is not None:
            expected[parents[node]] += expected[node]
    nodes = spark.createDataFrame([(node, parent, node % 7) for node, parent in parents.items()], "node long, parent long, size long")
    assert {row.node: row["size"] for row in tree_contraction.subtree_totals(nodes, ["size"]).collect()} == expected
    assert tree_contraction.subtree_totals(nodes.limit(0), ["size"]).count() == 0


def test_conversation_trie(spark):
    rng = random.Random(4)
    turns = [(number, place, rng.choice(["user", None]), rng.choice(["hi", "é", None])) for number in range(60)
             for place in range(rng.randint(1, 5))]
    turns += [(100, place, "user", "hi") for place in range(70)] + [(101, place, "user", "hi") for place in range(70)]
    turns += [(5, None, "user", "first"), (6, 0, "user", "hi"), (6, 0, "user", "hi"), (None, 0, "user", "lost")]
    conversations = defaultdict(list, {7000: []})
    for number, place, role, text in turns:
        if number is not None:
            conversations[number].append((place is not None, place or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for number, own in conversations.items():
        whole = tuple(turn[2:] for turn in sorted(own))
        ends[whole].append(number)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].add(number)
    expected = set()
    for path, inside in members.items():
        below = [other for other in members if other[:len(path)] == path]
        leaves = [other for other in below if not any(len(more) == len(other) + 1 and more[:-1] == other for more in members)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        expected.add((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside),
                      sum(len(other) == len(path) + 1 for other in below), len(leaves), saved,
                      hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest() if path in ends else None))
    table = spark.createDataFrame([(*row, 1, 2) for row in turns], "conv_id long, turn long, role string, text string, node int, depth int")
    trie = prefix_trie.conversation_trie(table.repartition(5), spark.createDataFrame([(7000,), (5,), (None,)], "conv_id long"))
    found = trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left").drop("node")
    assert {tuple(row) for row in found.collect()} == expected
    assert found.count() == len(expected)
    assert prefix_trie.conversation_trie(table.limit(0)).nodes.count() == 0


@pytest.fixture(scope="module")
def pieces(spark):
    rng = random.Random(6)
    words = ["Alpha", "beta ", "été", "\n\n", "  ", "42", "<|endoftext|>", "don't", "中文", "\u0085"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200, 900]))) for _ in range(150)]
    texts += [None, "", texts[0], "long text " * 9000]
    rows = [(number, text, 1, 2) for number, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids int").repartition(2)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.pack_documents(docs.limit(0), file).count() == 0
    return texts, packing.pack_documents(docs, file).collect()


def test_each_token_is_packed_once(pieces):
    texts, rows = pieces
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(own[row.doc_id])
        own[row.doc_id] += row.ids
        assert row.ids
    for number, text in enumerate(texts):
        assert own[number] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(row.doc_tokens == len(own[number]) for row in rows if row.doc_id == number)


def test_sequences_are_full_and_steps_even(pieces):
    _, rows = pieces
    sequences, steps = defaultdict(int), defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequences[row.sequence_id]
        sequences[row.sequence_id] += len(row.ids)
        steps[row.step_id] += len(row.ids)
    assert all(size <= 1024 and size & (size - 1) == 0 for size in sequences.values())
    assert {row.sequence_id: row.sequence_length for row in rows} == sequences
    assert sum(size < packing.TIERS[-1] for size in sequences.values()) <= 2 * 7
    assert max(steps.values()) - min(steps.values()) <= packing.STEP_TOKENS


def test_dealt_steps_are_balanced():
    sizes = np.array([1024] * 50 + [512] * 31 + [128] * 40)
    filled = np.bincount(packing.deal_steps(sizes), sizes)
    assert filled.max() - filled.min() <= 1024
    assert packing.deal_steps(np.array([256])).tolist() == [0]
