"""Keyed merges on immutable tables: upsert an increment, apply field edits.

Parquet tables have no MERGE; an upsert is written as "target rows whose key is
not in the source" plus "source rows", and an edit as a left join that swaps
one column.  Both are plain joins on a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.jsonline import object_fields, parse_object


def merge_upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Matched keys take every column from ``source`` (nulls included), new keys
    are inserted, and no target row is deleted.  ``source`` must be unique per
    key and have the target's columns."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def latest_edit_values(edits: DataFrame, key: str, field: str, body: str = "body",
                       requested_at: str = "requested_at", edit_id: str = "edit_id") -> DataFrame:
    """Per key, the value of ``field`` from the latest applicable edit.

    An edit applies when its body is a JSON object holding ``field``; the value
    is taken as given (an explicit null included).  The latest ``requested_at``
    wins, ties to the greater ``edit_id``.  This is an ordinary aggregate, so a
    key edited many times is reduced in each task before the shuffle.
    """
    applicable = applicable_edits(edits, field, body)
    packed = F.struct(F.col(requested_at), F.col(edit_id), F.col("_value").alias("value"))
    return (applicable.groupBy(key).agg(F.max(packed).alias("_latest"))
            .select(key, F.col("_latest.value").alias(f"new_{field}")))


def _body_fields(body: F.Column) -> F.Column:
    return object_fields(parse_object(body))


def applicable_edits(edits: DataFrame, field: str, body: str = "body") -> DataFrame:
    """Edits whose body holds ``field``, with its value in ``_value`` (text)."""
    fields = _body_fields(F.col(body))
    value = fields[field]
    as_text = F.when(F.is_variant_null(value), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_variant_get(value, "$", "string"), F.to_json(value)))
    return (edits.withColumn("_fields", fields)
            .where(F.coalesce(F.map_contains_key(F.col("_fields"), field), F.lit(False)))
            .withColumn("_value", as_text).drop("_fields"))


def rejected_edits(edits: DataFrame, field: str, body: str = "body",
                   edit_id: str = "edit_id") -> DataFrame:
    """Edits whose body does not hold ``field`` (or is not a JSON object)."""
    fields = _body_fields(F.col(body))
    holds = F.coalesce(F.map_contains_key(fields, field), F.lit(False))
    return edits.where(~holds).select(edit_id, F.col(body))


def apply_field_edits(target: DataFrame, edits: DataFrame, key: str, field: str) -> DataFrame:
    """Rewrite ``field`` of ``target`` rows with the latest applicable edit.

    Every other column (``_ingest_timestamp`` included) is kept; edits for keys
    not in ``target`` change nothing and insert nothing.
    """
    latest = latest_edit_values(edits, key, field)
    joined = target.join(latest.withColumn("_edited", F.lit(True)), key, "left")
    new_value = F.when(F.col("_edited").isNotNull(), F.col(f"new_{field}")).otherwise(F.col(field))
    return joined.select(*[new_value.alias(c) if c == field else F.col(c) for c in target.columns])
