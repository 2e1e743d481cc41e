"""Analyses of the landed JSON Lines files before ingestion.

``landed_lines`` lists every line of every landed file.  A line listed twice
(same path and line number) is one line.  All checks run as JVM expressions:
``try_parse_json`` plus a bracket-structure check decides whether a line is
exactly one JSON object, and the parsed VARIANT gives each member's JSON type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.jsonline import (folder_date, is_blank, json_type, landing_dataset,
                                          object_fields, parse_object)
from depotline.sources.tables import read_landed_lines


def distinct_lines(landed: DataFrame) -> DataFrame:
    """One row per (file_path, line_no); repeated listings are copies."""
    return landed.dropDuplicates(["file_path", "line_no"])


def classify_lines(landed: DataFrame) -> DataFrame:
    """Lines with ``dataset``, ``parsed`` (VARIANT object or null), ``blank``
    and ``well_formed`` columns."""
    lines = distinct_lines(landed)
    return (lines.withColumn("dataset", landing_dataset(F.col("file_path")))
            .withColumn("parsed", parse_object(F.col("value")))
            .withColumn("blank", is_blank(F.col("value")))
            .withColumn("well_formed", F.col("parsed").isNotNull()))


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines that are well-formed objects, blank or malformed."""
    lines = classify_lines(read_landed_lines(spark, tables_dir))
    return (lines.groupBy("file_path")
            .agg(F.first("dataset").alias("dataset"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("blank")).alias("blank"),
                 F.count_if(~F.col("blank") & ~F.col("well_formed")).alias("malformed"),
                 F.count_if(F.col("well_formed")).alias("well_formed"),
                 F.min("landed_at").alias("landed_at")))


def field_values(lines: DataFrame) -> DataFrame:
    """One row per top-level member of every well-formed line:
    file_path, line_no, dataset, field, value (VARIANT)."""
    return (lines.where(F.col("well_formed"))
            .select("file_path", "line_no", "dataset",
                    F.explode(object_fields(F.col("parsed"))).alias("field", "value")))


def field_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each JSON field first appears in each dataset's landed files."""
    lines = classify_lines(read_landed_lines(spark, tables_dir))
    fields = field_values(lines).withColumn("folder_date", folder_date(F.col("file_path")))
    return (fields.groupBy("dataset", "field")
            .agg(F.min("folder_date").alias("first_seen"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.is_variant_null(F.col("value"))).alias("null_lines")))


def field_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields whose non-null JSON value type varies within a dataset."""
    lines = classify_lines(read_landed_lines(spark, tables_dir))
    typed = (field_values(lines).withColumn("type", json_type(F.col("value")))
             .where(F.col("type").isNotNull()))
    per_type = typed.groupBy("dataset", "field", "type").agg(F.count(F.lit(1)).alias("n"))
    return (per_type.groupBy("dataset", "field")
            .agg(F.array_sort(F.collect_list(F.struct("type", "n"))).alias("t"))
            .where(F.size("t") >= 2)
            .select("dataset", "field", F.col("t.type").alias("types"),
                    F.col("t.n").alias("lines_per_type")))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two independent 64-bit sums of line hashes.

    Equal content gives equal fingerprints; the sums are order-free, so no file
    is gathered into one row.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("value")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("value"), F.col("line_no"), F.lit("second")).cast("decimal(20,0)")
    return (lines.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")))


def duplicate_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose content (set of distinct (line_no, value) pairs)
    repeats another file, with the least such path as the original.

    Files are grouped by fingerprint; each member is then compared line by line
    with its group's least path only (never all pairs), so a fingerprint
    collision cannot report a false copy.
    """
    lines = distinct_lines(read_landed_lines(spark, tables_dir)).select("file_path", "line_no", "value")
    prints = file_fingerprints(lines)
    groups = prints.groupBy("n", "s1", "s2").agg(F.min("file_path").alias("original"),
                                                 F.count(F.lit(1)).alias("copies"))
    candidates = (prints.join(groups.where(F.col("copies") >= 2), ["n", "s1", "s2"])
                  .select("file_path", "original", "copies", "n"))
    theirs = lines.select(F.col("file_path").alias("original"), "line_no", "value")
    pairs = candidates.select("file_path", "original").join(lines, "file_path")
    matched = (pairs.join(theirs, ["original", "line_no", "value"])
               .groupBy("file_path").agg(F.count(F.lit(1)).alias("matched")))
    return (candidates.join(matched, "file_path")
            .where(F.col("matched") == F.col("n"))
            .select("file_path", "original", "copies"))
