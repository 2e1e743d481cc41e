"""Publishing Bronze increments into serving tables, and schema migration.

A serving store is a folder holding immutable table versions and a series of
commits::

    <root>/tables/<dataset>/version=<v>/part=<p>/   Parquet files of a part of one table
    <root>/counts/<dataset>/version=<v>/            rows and worth per part and label
    <root>/pieces/<dataset>/version=<v>/part=<p>/   pieces of text and the keys that hold them
    <root>/commits/commit=<n>/                      one row per dataset: mark, updated_at,
                                                    version of each part, rows published

A row belongs to a part by a hash of its key.  A publish writes only the rows of its
increment, as a new version of the parts they belong to, then one new commit under a hidden
name, and renames it.  All other parts keep their files.  Readers take the newest commit, so
the four tables and their marks become visible together; a failure before the rename leaves
the previous commit in force.  One writer at a time is assumed.

So a part can consist of several versions, which a commit lists oldest first and joined by
commas.  Of a key's rows the one in the newest of them counts.  A part of ``MOST_VERSIONS``
is written whole by the next publish that touches it.

Dashboard figures come from the counts that each publish takes of the parts it touched,
so ``dashboard`` reads neither the tables nor their history.  In the same way each publish
indexes the texts that it wrote, and ``search`` reads only rows that can match.

``create_named_tables`` gives the tables and marks names in a catalog namespace.
Each name is a view that looks up the newest commit whenever it is read, so names
are created once and a publish changes all of them at the same moment.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from graphlib import TopologicalSorter
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from depotline.functions.calendar import utc_date, utc_midnight_after
from depotline.functions.text import any_contains, is_unset
from depotline.operators.current import INGEST_TS, at_or_before, current_rows, since_mark
from depotline.operators.merge import merge_upsert
from depotline.operators.text_pieces import piece_rows, rows_with_pieces, term_pieces
from depotline.plans.dashboard import dashboard_rows, figures_of, label_counts
from depotline.schema import DATASETS, PUBLISH_ORDER, Dataset, conform, conform_problems
from depotline.session import checkpoint_dir, fresh_work_dir
from depotline.sources.tables import read_bronze, read_publish_marks

STATE_SCHEMA = StructType([
    StructField("dataset_name", StringType(), False),
    StructField("last_ingest_timestamp", TimestampType(), True),
    StructField("updated_at", TimestampType(), True),
    StructField("part_versions", ArrayType(StringType()), True),
    StructField("rows_published", LongType(), True),
])

#: Texts that a search looks through.
SEARCHED = {"customers": ["first_name", "last_name", "email"], "products": ["product_name", "brand"]}
#: Up to so many rows are looked up by their keys; more are joined.
KEYS_LOOKED_UP = 1000

#: Up to so many folders of parts are listed one by one; for more, those of whole versions.
FOLDERS_LOOKED_UP = 32
#: Versions that a part consists of at most.
MOST_VERSIONS = 16
#: Starts the name of the version that a new store has for all parts.
EMPTY = "empty-"

PART_COUNTS = "part int, label string, n long, amount decimal(38,6), first_id long"


class PublishError(RuntimeError):
    """Raised before the commit when an increment cannot be published."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


@dataclass
class ServingStore:
    """Serving tables and marks kept as versioned folders below ``root``.

    New tables are split into ``parts``.  One task writes a part, so choose as many as
    keep a part of the largest table well below a task's memory.
    """

    spark: SparkSession
    root: str
    parts: int = 16

    def _commit_folder(self, version: str = "") -> str:
        return f"{self.root}/commits" + (f"/commit={version}" if version else "")

    def _versions(self) -> list[str]:
        return [name.removeprefix("commit=") for name in _list_dirs(self.spark, self._commit_folder())
                if name.startswith("commit=")]

    def latest_version(self) -> str | None:
        done = [v for v in self._versions() if _exists(self.spark, f"{self._commit_folder(v)}/_SUCCESS")]
        return done[-1] if done else None

    def state(self) -> DataFrame:
        version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(self._commit_folder(version))

    def history(self) -> DataFrame:
        """The state of every commit, with its number in ``commit``."""
        return (self.spark.read.schema(StructType([*STATE_SCHEMA.fields, StructField("commit", LongType())]))
                .parquet(self._commit_folder()))

    def table_as_of(self, dataset: str, commit: int) -> DataFrame:
        """A serving table as it was after ``commit``; later commits do not change it."""
        found = (self.history().where((F.col("dataset_name") == dataset) & (F.col("commit") == commit))
                 .select("part_versions").first())
        if found is None:
            raise KeyError(f"commit {commit} has no serving table for {dataset}")
        return self.read_parts(dataset, dict(enumerate(found[0])))

    def ensure(self) -> None:
        """Create the store with empty typed tables and no marks if absent."""
        if self.latest_version() is not None:
            return
        rows = []
        for name in PUBLISH_ORDER:
            # An empty file, so that the columns can be read from the folder.
            version = EMPTY + self._new_version()
            self.spark.createDataFrame([], DATASETS[name].schema).write.parquet(
                f"{self._table_folder(name)}/version={version}/part=0")
            self._keep_counts(name, version)
            self._keep_pieces(name, version)
            rows.append((name, None, None, [version] * self.parts, 0))
        self._commit(rows)

    def table(self, dataset: str) -> DataFrame:
        found = self.state().where(F.col("dataset_name") == dataset).select("part_versions").first()
        if found is None:
            raise KeyError(f"no serving table for {dataset}")
        return self.read_parts(dataset, dict(enumerate(found[0])))

    def _table_folder(self, dataset: str) -> str:
        return f"{self.root}/tables/{dataset}"

    def _new_version(self) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"v{stamp}-{uuid.uuid4().hex[:8]}"

    def read_parts(self, dataset: str, versions: dict[int, str]) -> DataFrame:
        """Some parts of a table, each in the versions given for it.  Only folders of these
        versions are listed, and only files of these parts are read."""
        return self._newest_rows(dataset, versions).select(*DATASETS[dataset].column_names)

    def _newest_rows(self, dataset: str, versions: dict[int, str]) -> DataFrame:
        """The row that counts for each key of some parts, with its ``part``."""
        rows = self._read_chosen(self._table_folder(dataset), DATASETS[dataset].schema, versions)
        stacks = [stack.split(",") for stack in versions.values()]
        if all(len(stack) == 1 for stack in stacks):
            return rows
        # Every part lists its versions by age, so together they have one order.
        order = TopologicalSorter({version: [] for stack in stacks for version in stack})
        for older, newer in (pair for stack in stacks for pair in pairwise(stack)):
            order.add(newer, older)
        age = F.array_position(F.lit(list(order.static_order())), F.col("version"))
        # A window, unlike a maximum of whole rows, shuffles only the columns that are asked for.
        newest = F.row_number().over(Window.partitionBy(DATASETS[dataset].key).orderBy(age.desc()))
        return rows.withColumn("_newest", newest).where("_newest = 1").drop("_newest")

    def _read_chosen(self, folder: str, schema: StructType, versions: dict[int, str]) -> DataFrame:
        own = StructType([*schema.fields, StructField("version", StringType()), StructField("part", IntegerType())])
        pairs = [(part, version) for part, stack in versions.items() for version in stack.split(",")]
        chosen = F.array(*[F.lit(f"{part}/{version}") for part, version in pairs])
        paths = []
        if len(pairs) <= FOLDERS_LOOKED_UP:
            paths = [path for part, version in pairs
                     if _exists(self.spark, path := f"{folder}/version={version}/part={part}")]
        # A part without rows has no folder; the folder of its version can be read in any case.
        paths = paths or [f"{folder}/version={version}" for version in sorted({version for _, version in pairs})]
        return (self.spark.read.schema(own).option("basePath", folder).parquet(*paths)
                .where(F.array_contains(chosen, F.concat_ws("/", "part", "version"))))

    def write_parts(self, dataset: str, rows: DataFrame, parts: int | None = None,
                    below: dict[int, str] | None = None) -> str:
        """Write ``rows`` as a new version of the parts they belong to.  ``below`` has the
        versions that stay part of each, where there are any."""
        version = self._new_version()
        # Sorted by key, so that a look-up of a few keys skips the rest of a file.
        (rows.withColumn("part", part_of(DATASETS[dataset], parts or self.parts)).repartition("part")
         .sortWithinPartitions("part", DATASETS[dataset].key)
         .write.partitionBy("part").parquet(f"{self._table_folder(dataset)}/version={version}"))
        self._keep_counts(dataset, version, {part: _stacked(old, version) for part, old in (below or {}).items()})
        self._keep_pieces(dataset, version)
        return version

    def merge_parts(self, dataset: str, versions: list[str], rows: DataFrame) -> list[str]:
        """Upsert ``rows`` into the parts that hold their keys; returns the versions of every
        part.  Readers see them after a commit."""
        touched = [row[0] for row in rows.select(part_of(DATASETS[dataset], len(versions))).distinct().collect()]
        if not touched:
            return versions
        below = {part: "" if versions[part].startswith(EMPTY) else versions[part] for part in touched}
        full = {part: old for part, old in below.items() if old.count(",") + 1 >= MOST_VERSIONS}
        if full:
            rows = merge_upsert(self.read_parts(dataset, full), rows, DATASETS[dataset].key)
            below |= dict.fromkeys(full, "")
        version = self.write_parts(dataset, rows, len(versions), below)
        return [_stacked(below[part], version) if part in below else old for part, old in enumerate(versions)]

    def correct(self, changed: dict[str, DataFrame]) -> None:
        """Upsert corrected rows of some tables in one commit.  The marks stay, so the next
        publish goes on where the last one ended."""
        rows = [(row["dataset_name"], row["last_ingest_timestamp"], row["updated_at"],
                 self.merge_parts(row["dataset_name"], row["part_versions"], changed[row["dataset_name"]])
                 if row["dataset_name"] in changed else row["part_versions"], 0) for row in self.state().collect()]
        self._commit(rows)

    def _keep_counts(self, dataset: str, version: str, stacks: dict[int, str] | None = None) -> None:
        """Count the parts that have ``version`` as their newest one; ``stacks`` has all
        versions of each, unless it is the only one."""
        counts = (label_counts(self._newest_rows(dataset, stacks), DATASETS[dataset], "part") if stacks
                  else self._count_parts(dataset, version))
        counts.coalesce(1).write.parquet(f"{self._counts_folder(dataset)}/version={version}")

    def _counts_folder(self, dataset: str) -> str:
        return f"{self.root}/counts/{dataset}"

    def part_rows(self, dataset: str) -> DataFrame:
        """``(version, part, part_rows)``: rows of each part when a version was its newest one."""
        schema = f"{PART_COUNTS}, version string"
        return (self.spark.read.schema(schema).parquet(self._counts_folder(dataset))
                .groupBy("version", "part").agg(F.sum("n").alias("part_rows")))

    def _version_rows(self, dataset: str, version: str) -> DataFrame:
        """The rows of the parts written as one version, with their ``part``."""
        schema = StructType([*DATASETS[dataset].schema.fields, StructField("part", IntegerType())])
        return self.spark.read.schema(schema).parquet(f"{self._table_folder(dataset)}/version={version}")

    def _count_parts(self, dataset: str, version: str) -> DataFrame:
        """Label counts of the parts written as one version."""
        return label_counts(self._version_rows(dataset, version), DATASETS[dataset], "part")

    def _pieces_folder(self, dataset: str) -> str:
        return f"{self.root}/pieces/{dataset}"

    def _keep_pieces(self, dataset: str, version: str) -> None:
        if dataset in SEARCHED:
            found = piece_rows(self._version_rows(dataset, version), ["part", DATASETS[dataset].key], SEARCHED[dataset])
            (found.repartition("part").sortWithinPartitions("part", "piece")
             .write.partitionBy("part").parquet(f"{self._pieces_folder(dataset)}/version={version}"))

    def search(self, dataset: str, term: str | None) -> DataFrame:
        """Customers or products with ``term`` in any one searched text, as of the newest
        commit: the same rows as a scan with ``any_contains``, found through the pieces."""
        if is_unset(term):
            return self.table(dataset)
        matches = any_contains([F.col(text) for text in SEARCHED[dataset]], term)
        pieces, key = term_pieces(self.spark, term), DATASETS[dataset].key
        parts = self.state().where(F.col("dataset_name") == dataset).select("part_versions").first()[0]
        # Wildcards alone need every row, as do versions from before pieces were kept.
        if not pieces or not all(_exists(self.spark, f"{self._pieces_folder(dataset)}/version={version}/_SUCCESS")
                                 for version in set(",".join(parts).split(","))):
            return self.table(dataset).where(matches)
        schema = StructType([StructField("piece", StringType()), DATASETS[dataset].schema[key]])
        index = self._read_chosen(self._pieces_folder(dataset), schema, dict(enumerate(parts)))
        found = rows_with_pieces(index, ["part", key], pieces)
        few = found.limit(KEYS_LOOKED_UP + 1).collect()
        if len(few) > KEYS_LOOKED_UP:
            return self.table(dataset).join(found.select(key), key, "left_semi").where(matches)
        holding = {row["part"]: parts[row["part"]] for row in few} or {0: parts[0]}
        return self.read_parts(dataset, holding).where(F.col(key).isin([row[key] for row in few]) & matches)

    def dashboard(self) -> DataFrame:
        """The dashboard's rows as of the newest commit, from stored counts."""
        found = []
        for row in self.state().collect():
            name, newest = row["dataset_name"], [stack.split(",")[-1] for stack in row["part_versions"]]
            chosen = F.array(*[F.lit(f"{part}/{version}") for part, version in enumerate(newest)])
            for version in sorted(set(newest)):
                folder = f"{self._counts_folder(name)}/version={version}"
                # Versions from before counts were kept are counted now.
                counts = (self.spark.read.schema(PART_COUNTS).parquet(folder) if _exists(self.spark, f"{folder}/_SUCCESS")
                          else self._count_parts(name, version))
                counts = counts.where(F.array_contains(chosen, F.concat_ws("/", "part", F.lit(version))))
                found.append(figures_of(counts, DATASETS[name]))
        return dashboard_rows(reduce(DataFrame.unionByName, found))

    def _commit(self, rows: list[tuple]) -> str:
        # Folders that a stopped commit left half-written keep their numbers.
        version = f"{max(map(int, self._versions()), default=0) + 1:010d}"
        # Readers skip names with an underscore, so they see the commit once it is renamed.
        written = f"{self._commit_folder()}/_new-{uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.parquet(written)
        fs, source = _fs(self.spark, written)
        if not fs.rename(source, _fs(self.spark, self._commit_folder(version))[1]):
            raise PublishError(f"commit {version} could not be made visible")
        return version


def _stacked(below: str, version: str) -> str:
    return f"{below},{version}" if below else version


def part_of(dataset: Dataset, parts: int) -> Column:
    """The part of its serving table that a row belongs to."""
    return F.pmod(F.xxhash64(F.col(dataset.key)), F.lit(parts)).cast("int")


def bootstrap_store(spark: SparkSession, store: ServingStore, tables_dir: str) -> None:
    """Seed a new store from Bronze and the stored marks: each serving table
    holds the current rows among Bronze rows stamped at or before its mark."""
    store.ensure()
    marks = read_publish_marks(spark, tables_dir)
    rows = []
    for name in PUBLISH_ORDER:
        dataset = DATASETS[name]
        mark_row = marks.where(F.col("dataset_name") == name).first()
        mark = mark_row["last_ingest_timestamp"] if mark_row else None
        updated = mark_row["updated_at"] if mark_row else None
        bronze = read_bronze(spark, tables_dir, name)
        seeded = (current_rows(at_or_before(bronze, F.lit(mark).cast("timestamp")), dataset.key)
                  if mark is not None else bronze.limit(0))
        version = store.write_parts(name, conform(seeded, dataset))
        rows.append((name, mark, updated, [version] * store.parts, 0))
    store._commit(rows)


def _increment(bronze: DataFrame, dataset: Dataset, mark) -> DataFrame:
    """Current row per key among Bronze rows stamped strictly after the mark."""
    mark_col = F.lit(mark).cast("timestamp")
    return current_rows(since_mark(bronze, mark_col), dataset.key)


def publish(spark: SparkSession, store: ServingStore, bronze_tables: dict[str, DataFrame],
            clock: datetime | None = None) -> DataFrame:
    """Publish every dataset's increment and advance the marks in one commit.

    For each dataset: rows stamped after its mark are reduced to the current
    row per key, checked (null key, failed cast, over-long text), conformed to
    the serving columns and merged into the serving table (matched keys
    overwritten, new keys inserted, nothing deleted).  Only the increment is written, not
    the rows that stay.  An empty increment leaves the table and mark alone.  Any failed check raises ``PublishError`` before
    the new state is written.  Parts of a table without any key of the increment keep
    their files.  Returns the committed state.
    """
    clock = clock or datetime.now(timezone.utc)
    checkpoint_dir(spark)
    state = {r["dataset_name"]: r for r in store.state().collect()}
    # The datasets do not depend on each other, so their jobs run side by side.
    with ThreadPoolExecutor(len(PUBLISH_ORDER)) as pool:
        rows = list(pool.map(lambda name: _write_merged(store, DATASETS[name], state[name],
                                                        bronze_tables[name], clock), PUBLISH_ORDER))
    store._commit(rows)
    return store.state()


def _write_merged(store: ServingStore, dataset: Dataset, old: Row, bronze: DataFrame, clock: datetime) -> tuple:
    """Write the parts of a serving table that its increment touches; returns the table's
    row of the next commit."""
    inc = _increment(bronze, dataset, old["last_ingest_timestamp"])
    inc = inc.withColumn("_problem", conform_problems(inc, dataset)).checkpoint()
    stats = inc.agg(F.count(F.lit(1)).alias("n"), F.max(INGEST_TS).alias("mark"),
                    F.max("_problem").alias("problem")).first()
    if stats["problem"] is not None:
        raise PublishError(f"{dataset.name}: {stats['problem']}")
    if stats["n"] == 0:
        return dataset.name, old["last_ingest_timestamp"], old["updated_at"], old["part_versions"], 0
    versions = store.merge_parts(dataset.name, old["part_versions"], conform(inc.drop("_problem"), dataset))
    return dataset.name, stats["mark"], clock, versions, stats["n"]


def bronze_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_bronze(spark, tables_dir, name) for name in PUBLISH_ORDER}


def publish_serving_tables(spark: SparkSession, tables_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Seed a serving store at the stored marks, publish every increment, and
    report rows published and the new mark per dataset."""
    store = ServingStore(spark, store_root or fresh_work_dir(spark, "serving"))
    bootstrap_store(spark, store, tables_dir)
    state = publish(spark, store, bronze_tables(spark, tables_dir))
    return state.select("dataset_name", "rows_published",
                        F.col("last_ingest_timestamp").alias("new_mark"))


def published_text_search(spark: SparkSession, tables_dir: str, term: str = "son") -> DataFrame:
    """Publish the whole history, then list the customers and products that contain
    ``term``, found through the index that the publish keeps."""
    store = ServingStore(spark, fresh_work_dir(spark, "serving"))
    store.ensure()
    publish(spark, store, bronze_tables(spark, tables_dir))
    return reduce(DataFrame.unionByName, [
        store.search(name, term).select(F.lit(name).alias("dataset_name"), F.col(DATASETS[name].key).alias("id"),
                                        F.array(*texts).alias("texts"))
        for name, texts in SEARCHED.items()])


MARKS_TABLE = "ingestion_watermark"


def create_named_tables(store: ServingStore, database: str) -> list[str]:
    """Create the namespace and its five tables if absent: the serving tables and
    the marks of the datasets that have one.  Returns the tables' full names."""
    spark = store.spark
    store.ensure()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    newest = f"SELECT * FROM parquet.`{store.root}/commits` WHERE commit = " \
             f"(SELECT max(commit) FROM parquet.`{store.root}/commits`)"
    for name in PUBLISH_ORDER:
        columns = ", ".join(f"`{column}`" for column in DATASETS[name].column_names)
        spark.sql(f"""
            CREATE OR REPLACE VIEW `{database}`.`{name}` AS
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY `{DATASETS[name].key}` ORDER BY age DESC) AS place
                FROM parquet.`{store.root}/tables/{name}` JOIN (
                    SELECT part, age, version FROM (
                        SELECT posexplode(part_versions) AS (part, stack) FROM ({newest}) WHERE dataset_name = '{name}')
                    LATERAL VIEW posexplode(split(stack, ',')) AS age, version) USING (version, part))
            WHERE place = 1""")
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS `{database}`.`{MARKS_TABLE}` AS
        SELECT dataset_name, last_ingest_timestamp, updated_at FROM ({newest})
        WHERE last_ingest_timestamp IS NOT NULL""")
    return [f"`{database}`.`{name}`" for name in (*PUBLISH_ORDER, MARKS_TABLE)]


def serving_tables_by_name(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Publish into named tables and report what a reader finds under each name:
    columns, rows and the newest ingest time."""
    store = ServingStore(spark, fresh_work_dir(spark, "serving"))
    names = create_named_tables(store, database or f"serving_{uuid.uuid4().hex[:12]}")
    bootstrap_store(spark, store, tables_dir)
    publish(spark, store, bronze_tables(spark, tables_dir))
    parts = []
    for name in names:
        table = spark.table(name)
        newest = "last_ingest_timestamp" if "last_ingest_timestamp" in table.columns else INGEST_TS
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count"), F.max(newest).alias("newest"))
                     .select(F.lit(name.split("`")[3]).alias("table_name"),
                             F.lit(len(table.columns)).alias("column_count"), "row_count", "newest"))
    return reduce(DataFrame.unionByName, parts)


def serving_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish at the end of each month that has Bronze rows and list what every
    commit holds: marks, keys taken and rows of each table as of that commit."""
    tables = bronze_tables(spark, tables_dir)
    month = F.trunc(utc_date(F.col(INGEST_TS)), "month").alias("month")
    months = reduce(DataFrame.union, [table.select(month) for table in tables.values()])
    store = ServingStore(spark, fresh_work_dir(spark, "serving"))
    store.ensure()
    first = int(store.latest_version()) + 1
    for row in months.where("month is not null").distinct().orderBy("month").collect():
        end = utc_midnight_after(F.last_day(F.lit(row["month"])))
        publish(spark, store, {name: table.where(F.col(INGEST_TS) < end) for name, table in tables.items()})
    # Each publish has counted the parts it touched as they were after it.
    counted = reduce(DataFrame.union, [store.part_rows(name) for name in PUBLISH_ORDER])
    commit = ["commit", "dataset_name", "last_ingest_timestamp", "rows_published"]
    return (store.history().where(F.col("commit") >= first)
            .select(*commit, F.posexplode("part_versions").alias("part", "stack"))
            .withColumn("version", F.substring_index("stack", ",", -1))
            .join(counted, ["version", "part"], "left")
            .groupBy(*commit).agg(F.coalesce(F.sum("part_rows"), F.lit(0)).alias("table_rows"))
            .select((F.col("commit") - first + 1).cast("int").alias("commit_no"), "dataset_name",
                    "last_ingest_timestamp", "rows_published", "table_rows"))


def increment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, what the next publish would take: distinct keys among the
    Bronze rows stamped after the stored mark, and the mark it would move to
    (the old mark when nothing is new).  Nothing is written."""
    marks = read_publish_marks(spark, tables_dir)
    parts = []
    for name in PUBLISH_ORDER:
        dataset = DATASETS[name]
        mark = (marks.where(F.col("dataset_name") == name)
                .select(F.max("last_ingest_timestamp")).scalar())
        inc = since_mark(read_bronze(spark, tables_dir, name), mark)
        parts.append(inc.agg(F.count_distinct(dataset.key).alias("keys"),
                             F.max(INGEST_TS).alias("_max"))
                     .select(F.lit(name).alias("dataset_name"), "keys",
                             F.coalesce(F.col("_max"), mark).alias("next_mark")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Columns added when serving tables created before shipping existed are upgraded.
SHIPPING_COLUMNS = {
    "customers": [("latitude", "DECIMAL(9,6)"), ("longitude", "DECIMAL(9,6)")],
    "orders": [("warehouse_id", "BIGINT"), ("estimated_transit_days", "INT"),
               ("estimated_delivery_date", "DATE")],
}


def create_namespace(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def migrate_add_columns(spark: SparkSession, database: str) -> list[str]:
    """Add the shipping columns to legacy serving tables and create the
    warehouses table if absent.  Columns already present are left alone, so a
    second run changes nothing.  Returns the statements it ran."""
    ran = []
    for table, columns in SHIPPING_COLUMNS.items():
        present = {f.name for f in spark.table(f"`{database}`.`{table}`").schema.fields}
        missing = [(c, t) for c, t in columns if c not in present]
        if missing:
            cols = ", ".join(f"`{c}` {t}" for c, t in missing)
            statement = f"ALTER TABLE `{database}`.`{table}` ADD COLUMNS ({cols})"
            spark.sql(statement)
            ran.append(statement)
    if not spark.catalog.tableExists(f"`{database}`.`warehouses`"):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DATASETS["warehouses"].schema.fields)
        statement = f"CREATE TABLE IF NOT EXISTS `{database}`.`warehouses` ({ddl}) USING parquet"
        spark.sql(statement)
        ran.append(statement)
    return ran


def legacy_serving_tables(spark: SparkSession, tables_dir: str, database: str) -> None:
    """Write serving customers and orders as they were before shipping existed."""
    for name, dropped in SHIPPING_COLUMNS.items():
        dataset = DATASETS[name]
        drop = {c for c, _ in dropped}
        legacy = conform(current_rows(read_bronze(spark, tables_dir, name), dataset.key), dataset)
        legacy.select(*[c for c in legacy.columns if c not in drop]) \
            .write.format("parquet").saveAsTable(f"`{database}`.`{name}`")


def migrate_legacy_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build legacy serving tables, migrate them twice (the second run is a
    no-op), and return each legacy order with its three added columns."""
    database = f"serving_{uuid.uuid4().hex[:12]}"
    create_namespace(spark, database, fresh_work_dir(spark, "migrate"))
    legacy_serving_tables(spark, tables_dir, database)
    migrate_add_columns(spark, database)
    if migrate_add_columns(spark, database):
        raise RuntimeError("second migration run was not a no-op")
    return spark.table(f"`{database}`.`orders`").select(
        "order_id", "warehouse_id", "estimated_transit_days", "estimated_delivery_date")
