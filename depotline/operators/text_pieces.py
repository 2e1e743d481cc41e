"""An index for substring searches: which rows hold which pieces of text.

Every place in a text starts a piece of three characters, shorter at its end.  A text
that contains a term therefore has all pieces of the term, and a term of one or two
characters is the start of some piece.  A search looks up these pieces and compares only
the rows that have all of them.

Letters are compared in lower case, and ``%`` and ``_`` in a term are wildcards, as in
``depotline.functions.text.any_contains``: only the parts between them are looked up.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_LENGTH = 3


def _pieces(text: Column) -> Column:
    low = F.lower(text)
    found = F.transform(F.sequence(F.lit(1), F.length(low)), lambda at: F.substring(low, at, PIECE_LENGTH))
    return F.when(F.length(low) > 0, found).otherwise(F.array().cast("array<string>"))


def piece_rows(rows: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """``keys`` and ``piece``, once for every distinct piece in any of the ``texts``."""
    each = F.flatten(F.array(*[F.coalesce(_pieces(F.col(text)), F.array().cast("array<string>")) for text in texts]))
    return rows.select(*keys, F.explode(F.array_distinct(each)).alias("piece"))


def term_pieces(spark: SparkSession, term: str) -> list[str]:
    """The pieces that a text must have to contain ``term``; those shorter than
    ``PIECE_LENGTH`` may be the start of a longer one.  None for wildcards alone."""
    # Spark's own lower case, which the index has too.
    low = spark.sql("SELECT lower(:term)", {"term": term}).first()[0]
    runs = [run for run in re.split("[%_]", low) if run]
    return sorted({run[at:at + PIECE_LENGTH] for run in runs for at in range(max(1, len(run) - PIECE_LENGTH + 1))})


def rows_with_pieces(index: DataFrame, keys: list[str], pieces: list[str]) -> DataFrame:
    """The ``keys`` of rows that have all ``pieces``; only these are read from a sorted index."""
    has = [F.col("piece") == piece if len(piece) == PIECE_LENGTH else F.col("piece").startswith(piece)
           for piece in pieces]
    return (index.where(reduce(Column.__or__, has)).groupBy(*keys)
            .agg(*[F.max(one).alias(f"_has_{number}") for number, one in enumerate(has)])
            .where(reduce(Column.__and__, [F.col(f"_has_{number}") for number in range(len(has))])).select(*keys))
