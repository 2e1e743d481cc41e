"""Neighbouring versions within a key, without sending a whole key to one task.

``previous_in_key`` attaches to each row the values of the row before it in a
key's time order.  A plain ``lag`` over ``Window.partitionBy(key)`` sorts every
row of a key in a single task, which fails when one key holds a large share of
the history.  Here the time line is cut into buckets (UTC days by default):

1. ``lag`` within each (key, bucket), which is small even for a hot key;
2. the last row of every (key, bucket), an ordinary aggregate;
3. ``lag`` over those per-bucket summaries, one row per key and bucket, which
   gives the row before each bucket's first row;
4. an equi-join on (key, bucket) to fill in the first row of each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def previous_in_key(df: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str],
                    prefix: str = "prev_", bucket_micros: int = _MICROS_PER_DAY,
                    reverse: bool = False) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the row before in
    time (after, when ``reverse``), plus ``prefix + ts``.  Rows must be unique
    per (keys, ts); the first row of a key gets nulls.
    """
    keys = list(keys)
    sign = -1 if reverse else 1
    order = (F.unix_micros(F.col(ts)) * sign).alias("_order")
    base = df.withColumn("_order", order).withColumn(
        "_bucket", F.floor(F.col("_order") / bucket_micros))
    payload = F.struct(F.col("_order"), F.col(ts).alias("_ts"), *[F.col(v) for v in values])

    within = Window.partitionBy(*keys, "_bucket").orderBy("_order")
    with_local = base.withColumn("_prev", F.lag(payload).over(within))

    summary = (base.groupBy(*keys, "_bucket").agg(F.max(payload).alias("_last"))
               .withColumn("_before", F.lag("_last").over(
                   Window.partitionBy(*keys).orderBy("_bucket")))
               .select(*keys, "_bucket", "_before"))

    joined = with_local.join(summary, [*keys, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    out = joined.withColumn(f"{prefix}{ts}", prev["_ts"])
    for v in values:
        out = out.withColumn(f"{prefix}{v}", prev[v])
    return out.drop("_order", "_bucket", "_prev", "_before")


def starts_new_run(value: str, prev_value: str, prev_ts: str) -> F.Column:
    """True on a key's first row or where the value differs from the previous
    one (null equal to null)."""
    return F.col(prev_ts).isNull() | ~F.col(value).eqNullSafe(F.col(prev_value))
