"""File sinks: landed JSON Lines, CSV exports and bounded JSON array files.

All writers are distributed Spark writes; nothing is gathered on the Spark
driver.  Each export can be read back with the schema it was written from.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV options that keep text exactly: quotes escaped by doubling, white space
# at either end kept; null is written as an unquoted empty field and empty text
# as "" (the default), so the two stay distinct when read back.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def landing_folder(base: str, dataset: str, run_time: datetime) -> str:
    """``<base>/<dataset>/YYYY/MM/DD/<dataset>_YYYYMMDD_HHMM`` (UTC)."""
    t = run_time.astimezone(timezone.utc)
    return (f"{base.rstrip('/')}/{dataset}/{t:%Y/%m/%d}/"
            f"{dataset}_{t:%Y%m%d_%H%M}")


def land_json(df: DataFrame, base: str, dataset: str, run_time: datetime,
              known_non_empty: bool = False) -> str | None:
    """Append rows as JSON Lines under the dated landing folder; empty input
    writes nothing.  Returns the folder written, or None."""
    if not known_non_empty and df.isEmpty():
        return None
    folder = landing_folder(base, dataset, run_time)
    df.write.mode("append").option("ignoreNullFields", "false").json(folder)
    return folder


def write_csv(df: DataFrame, path: str) -> bool:
    """CSV files with one header line per file and no index column.
    Empty input writes no file; returns whether anything was written."""
    if df.isEmpty():
        return False
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return True


# On read, a quoted empty field is returned as this marker (an unquoted empty
# field stays null) and turned back into empty text.
_EMPTY_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS)
           .option("emptyValue", _EMPTY_MARKER).csv(path))
    return raw.select(*[F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                        if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields])


def write_json_arrays(df: DataFrame, path: str, max_records: int = 10_000) -> bool:
    """Files that each hold one JSON array of at most ``max_records`` objects,
    nulls written as null.  Empty input writes no file.

    Records are numbered within each input partition
    (``monotonically_increasing_id`` keeps the partition in its upper bits and
    the position in its lower 33 bits), so chunks need no global sort.  Each
    chunk is one row of bounded size, written to its own file.
    """
    if df.isEmpty():
        return False
    row_id = F.monotonically_increasing_id()
    chunk = F.concat_ws("-", F.shiftright(row_id, 33).cast("string"),
                        F.floor(row_id.bitwiseAND(F.lit((1 << 33) - 1)) / max_records).cast("string"))
    records = df.select(chunk.alias("chunk"), F.struct(*df.columns).alias("r"))
    arrays = (records.groupBy("chunk")
              .agg(F.to_json(F.collect_list("r"), {"ignoreNullFields": "false"}).alias("value")))
    arrays.write.mode("errorifexists").partitionBy("chunk").text(path)
    return True


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_json_arrays``: every array element is a row."""
    return (spark.read.schema(schema).option("multiLine", "true")
            .option("recursiveFileLookup", "true").json(path)
            .select(*schema.fieldNames()))
