"""Vector searches against brute force, and the pair trie against a dictionary."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotline.llm import neighbours, vector_duplicates
from depotline.llm.ngram_trie import PairTrie, quantise

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    plain = rng.normal(size=(1500, 32))
    near = plain[:1] + rng.normal(size=(200, 32)) * 0.05
    return np.vstack([plain, near, plain[:5] * 3]).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(number, [float(x) for x in vector], 0) for number, vector in enumerate(vectors)]
    odd = [(9000, None, 0), (9001, [0.0] * 32, 0), (9002, [float("nan")] * 32, 0), (9003, [None] * 32, 0), (9004, [], 0)]
    return spark.createDataFrame(rows + odd, SCHEMA).cache()


def test_neighbours_recall_and_order(spark, table, vectors):
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], exact[query, own["vec_id"]], rtol=1e-12)
        others = np.delete(np.arange(len(vectors)), query)
        best = others[np.lexsort([others, -exact[query, others]])[:20]]
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * len(found) and found["query_id"].nunique() == -(-len(vectors) // 20)
    assert neighbours.nearest_neighbours(table.where("vec_id >= 9000"), F.lit(True)).count() == 0


def test_linked_vectors_equal_brute_force(spark, table, vectors):
    rows = vectors.astype(float)
    rows /= np.sqrt((rows ** 2).sum(axis=1, keepdims=True))
    links = (rows @ rows.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    found = vector_duplicates.near_duplicate_vectors(table).toPandas().set_index("vec_id")
    assert len(found) == len(vectors) + 5
    assert (found.loc[np.arange(len(rows)), "n_links"].to_numpy() == links.sum(axis=1)).all()
    label = np.arange(len(rows))
    for _ in range(20):
        label = np.minimum(label, np.where(links, label[None, :], len(rows)).min(axis=1))
    assert (found.loc[np.arange(len(rows)), "component_id"].to_numpy() == label).all()
    assert found.loc[9000:, "n_links"].sum() == 0 and found.loc[9000:, "kept"].all()
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_between_vectors_of_different_centres():
    """Copies changed exactly towards another centre, whichever side asks."""
    rng = np.random.default_rng(8)
    centres = np.eye(64)[:2]
    rest = vector_duplicates.unit(np.hstack([np.zeros((300, 2)), rng.normal(size=(300, 62))]))
    mixed = lambda first, second: (first * centres[0] + second * centres[1]
                                   + np.sqrt(1 - first ** 2 - second ** 2) * rest)
    vectors = np.vstack([mixed(0.5, 0.1), mixed(0.281, 0.319)])
    quantiser = vector_duplicates.Quantiser(centres, [rng.normal(size=(16, 8)) / 8 for _ in range(8)])
    codes, ids = quantiser.encode(vectors), np.arange(len(vectors))
    assert (codes[:300, 0] == 0).all() and (codes[300:, 0] == 1).all()
    left, right = vector_duplicates.linked_in_block(ids, vectors, codes[:, 0], ids, vectors, codes, quantiser, 0.95)
    expected = np.argwhere(np.triu(vectors @ vectors.T >= 0.95, 1))
    assert len(expected) >= 300
    assert sorted(zip(left.tolist(), right.tolist())) == sorted(map(tuple, expected.tolist()))


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(12)
    rows = [(number, rng.normal(size=8 if number < 40 else 5).tolist(), 0) for number in range(60)]
    rows += [(60, rows[50][1], 0), (61, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    links = vector_duplicates.near_duplicate_vectors(table, 0.9999).toPandas().set_index("vec_id")
    assert links.loc[[50, 60], "n_links"].tolist() == [1, 1] and links["n_links"].sum() == 2
    assert links.loc[60, "component_id"] == 50 and len(links) == 62
    found = neighbours.nearest_neighbours(table, F.col("vec_id").isin(3, 60, 61), top=50).toPandas()
    own = {query: set(part["vec_id"]) for query, part in found.groupby("query_id")}
    assert own == {3: set(range(40)) - {3}, 60: set(range(40, 60))}


@pytest.mark.parametrize("words,pairs", [(7, 20), (50, 900), (100_000, 4000)])
def test_trie_finds_exactly_its_pairs(words, pairs):
    rng = np.random.default_rng(words)
    keys = np.unique(rng.integers(0, words, pairs) * words + rng.integers(0, words, pairs))
    contexts, successors = np.divmod(keys, words)
    probability = rng.uniform(0.001, 1, len(keys))
    trie = PairTrie(contexts, successors, probability, words)
    assert (trie.lookup(contexts, successors) == quantise(probability)).all()
    other = rng.integers(0, words * words, 3000)
    assert ((trie.lookup(*np.divmod(other, words)) > 0) == np.isin(other, keys)).all()
    start, end = trie.stretch(int(contexts[-1]))
    assert (contexts[start:end] == contexts[-1]).all() and end - start == (contexts == contexts[-1]).sum()
