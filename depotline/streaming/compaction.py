"""Few large files instead of the many small ones that frequent ingestion leaves.

Ingestion writes at least one file per micro-batch.  After a year of small batches a
history has so many files that listing and opening them takes longer than reading.
``compact`` rewrites the partitions with too many files, compares their rows before and
after, and only then switches readers to the new files.  It can be stopped at any point
and started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.sources.versioned import VersionedTable

#: A partition has at most one file for each started so many bytes.
FILE_BYTES = 64 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised before the switch if the new files do not hold the same rows."""


def partition_files(table: VersionedTable) -> DataFrame:
    """``(partition, files, bytes)`` of the current files; reads no column."""
    by_file = (table.read().select(F.col(table.partition).cast("string").alias("value"), "_metadata.file_path",
                                   "_metadata.file_size").distinct())
    return (by_file.groupBy(F.coalesce("value", F.lit("")).alias("value"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")))


def row_checksums(rows: DataFrame, partition: str) -> dict[str, tuple]:
    """Per partition the number of rows and two sums over hashes of whole rows.  Unlike an
    exclusive or, sums also notice rows that are there twice more."""
    # Maps and variants cannot be hashed, so such columns are compared as JSON text.
    plain = [F.to_json(field.name) if field.dataType.typeName() in ("map", "variant") else F.col(f"`{field.name}`")
             for field in rows.schema if field.name != "version"]
    # Nulls leave a hash as it was, so their places are hashed as well.
    places = F.concat(*[F.when(column.isNull(), "0").otherwise("1") for column in plain])
    total = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    found = rows.groupBy(F.coalesce(F.col(partition).cast("string"), F.lit("")).alias("value")).agg(
        F.count(F.lit(1)), total(places, *plain), total(*reversed(plain), places))
    return {row[0]: tuple(row[1:]) for row in found.collect()}


def compact(table: VersionedTable, before: str | None = None, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite every partition that has more than one file for each started
    ``file_bytes``.  Returns the replaced folders, which may be removed once no reader
    that began earlier is left.

    While ingestion is running, ``before`` must exclude the partitions that it still
    writes to, such as today's date.
    """
    replaced: list[str] = []
    while True:
        many = partition_files(table).where(F.col("files") > F.ceil(F.col("bytes") / file_bytes))
        if before is not None:
            many = many.where(F.col("value") < before)
        # New files are smaller than the old ones together, at times by half.
        parts = {row.value: max(1, row.bytes // (2 * file_bytes)) for row in many.collect()}
        if not parts:
            return replaced
        version = table.write_version(_in_large_parts(table, parts))
        _compare(table, parts, version)
        replaced += table.switch(sorted(parts), version)


def _chosen(table: VersionedTable, parts: dict[str, int], rows: DataFrame) -> DataFrame:
    return rows.where(F.coalesce(F.col(table.partition).cast("string"), F.lit("")).isin(list(parts)))


def _in_large_parts(table: VersionedTable, parts: dict[str, int]) -> DataFrame:
    """The rows of some partitions, each dealt over as many tasks as it gets files.  Small
    partitions share tasks, but all cores take part: opening files takes most of the time."""
    rows = _chosen(table, parts, table.read()).drop("version")
    spark = table.spark
    sizes = spark.createDataFrame(list(parts.items()), "_value string, _parts long")
    own = F.coalesce(F.col(table.partition).cast("string"), F.lit(""))
    dealt = (rows.join(F.broadcast(sizes), own == F.col("_value"))
             .withColumn("_part", F.pmod(F.xxhash64(*[F.col(f"`{field.name}`") for field in rows.schema
                                                      if field.dataType.typeName() not in ("map", "variant")]),
                                         F.col("_parts"))))
    tasks = min(sum(parts.values()), max(max(parts.values()), spark.sparkContext.defaultParallelism))
    return dealt.repartition(tasks, "_value", "_part").drop("_value", "_parts", "_part")


def _compare(table: VersionedTable, parts: dict[str, int], version: int) -> None:
    old = row_checksums(_chosen(table, parts, table.read()), table.partition)
    new = row_checksums(table.read_version(version), table.partition)
    if old != new:
        wrong = sorted(value for value in old.keys() | new.keys() if old.get(value) != new.get(value))
        raise CompactionError(f"rows differ after rewriting {len(wrong)} partitions, first {wrong[0]}")
