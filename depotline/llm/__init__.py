"""Preparation of language-model training text: near-duplicate removal, personal
data, toxicity, mixing, sharding, tokenising and scoring of document tables, and
nearest-neighbour and near-duplicate search over embedding tables.

Nothing else in the package depends on this subpackage.
"""
