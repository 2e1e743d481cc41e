"""The current row per key of an append-only history.

The winner of a key is the row with the latest ``_ingest_timestamp``; ties go
to the greater ``_source_file`` and then to the row greatest in the remaining
columns in table order, where a null loses to any value.  Identical copies of a
row therefore change nothing.

The winner is found with ``max`` over a struct that lists the ordering columns
first.  That is an ordinary aggregate, so each task keeps only one row per key
before the shuffle: a key holding a large share of the history (a house account)
costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INGEST_TS = "_ingest_timestamp"
SOURCE_FILE = "_source_file"


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _winner_struct(df: DataFrame, exclude: Sequence[str], leading: Sequence[str]) -> Column:
    rest = [c for c in df.columns if c not in exclude and c not in leading]
    return F.struct(*[F.col(c) for c in leading], *[F.col(c) for c in rest])


def current_rows(df: DataFrame, keys: str | Sequence[str],
                 ts: str = INGEST_TS, source: str = SOURCE_FILE,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the latest version by the tie rule above.

    Columns keep their original order.  ``extra`` adds named aggregates over
    all of a key's rows (for example the first ingest time) in the same pass.
    """
    keys = _as_list(keys)
    extra = extra or {}
    packed = _winner_struct(df, keys, [ts, source])
    won = df.groupBy(*keys).agg(F.max(packed).alias("_winner"),
                                *[agg.alias(name) for name, agg in extra.items()])
    return won.select(*[F.col(c) if c in keys else F.col("_winner")[c].alias(c) for c in df.columns],
                      *extra.keys())


def current_values(df: DataFrame, keys: str | Sequence[str], columns: Sequence[str],
                   ts: str = INGEST_TS, source: str = SOURCE_FILE) -> DataFrame:
    """``keys`` and ``columns`` of the current row per key, without shuffling the rest.

    The other columns only matter where different rows share a key's latest stamp and
    file.  A hash stands for them first: the greatest and the least hash of those rows
    are equal unless they differ.  Whole rows are compared for the remaining keys only.
    """
    keys = _as_list(keys)
    rest = [c for c in df.columns if c not in (*keys, ts, source)]
    # Nulls leave a hash as it was, so their places are hashed as well.
    places = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in rest])
    digest = F.xxhash64(places, *rest)
    found = df.groupBy(*keys).agg(
        F.max(F.struct(ts, source, digest.alias("digest"), *columns)).alias("_greatest"),
        F.max(F.struct(ts, source, F.bitwise_not(digest).alias("digest"))).alias("_least"))
    same = F.col("_greatest.digest") == F.bitwise_not("_least.digest")
    tied = found.where(~same).select(*[F.col(key).alias(f"_tied_{key}") for key in keys])
    match = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_tied_{key}")) for key in keys])
    return (found.where(same).select(*keys, *[F.col(f"_greatest.{c}").alias(c) for c in columns])
            .union(current_rows(df.join(tied, match, "left_semi"), keys, ts, source).select(*keys, *columns)))


def versions_per_stamp(df: DataFrame, keys: str | Sequence[str],
                       ts: str = INGEST_TS, source: str = SOURCE_FILE) -> DataFrame:
    """One row per (key, timestamp): the row that wins the tie at that stamp."""
    keys = _as_list(keys)
    packed = _winner_struct(df, keys + [ts], [source])
    won = df.groupBy(*keys, ts).agg(F.max(packed).alias("_winner"))
    return won.select(*[F.col(c) if c in keys or c == ts else F.col("_winner")[c].alias(c)
                        for c in df.columns])


_PARTITION_DATE = ("year", "month", "day")


def since_mark(df: DataFrame, mark: Column, ts: str = INGEST_TS) -> DataFrame:
    """Rows stamped strictly after the mark; every row when the mark is null.

    On Bronze partitioned by ``year/month/day`` of the ingest time, a predicate
    on those columns is added as well, so older partitions are never listed or
    read.
    """
    out = df.where(mark.isNull() | (F.col(ts) > mark))
    if all(c in df.columns for c in _PARTITION_DATE):
        mark_day = F.date_from_unix_date(F.floor(F.unix_micros(mark) / 86_400_000_000).cast("int"))
        out = out.where(mark.isNull() | (F.make_date(*[F.col(c) for c in _PARTITION_DATE]) >= mark_day))
    return out


def at_or_before(df: DataFrame, mark: Column, ts: str = INGEST_TS) -> DataFrame:
    """Rows stamped at or before the mark; none when the mark is null."""
    return df.where(F.col(ts) <= mark)


def stored_mark(marks: DataFrame, dataset: str) -> Column:
    """The stored high-water mark of a dataset as a scalar column (null if none).

    Evaluated once as a scalar subquery, so it needs neither a join nor a
    round trip through Python.
    """
    return (marks.where(F.col("dataset_name") == dataset)
            .select(F.max("last_ingest_timestamp")).scalar())
