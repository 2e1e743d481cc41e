"""The daily pipeline: ingest every landed dataset, then publish.

Publishing starts only after every dataset's ingest stream has drained without
error, because the strict ``>`` of the publish marks would skip the rest of a
half-visible micro-batch for good.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.plans.publish import ServingStore, publish
from depotline.schema import DATASETS, PUBLISH_ORDER
from depotline.streaming.ingest import IngestSettings, ingest_all, read_bronze_table


def publishable_bronze(spark: SparkSession, settings: IngestSettings) -> dict[str, DataFrame]:
    """Bronze rows that can be published: not quarantined and with a key.

    A serving field that no landed line has carried yet reads as null, the way
    a field added later reads in older rows.
    """
    out = {}
    for name in PUBLISH_ORDER:
        dataset = DATASETS[name]
        rows = read_bronze_table(spark, settings, name)
        for column in dataset.columns:
            if column.name not in rows.columns:
                rows = rows.withColumn(column.name, F.lit(None).cast(column.data_type))
        out[name] = rows.where(F.col("_raw_record").isNull() & F.col(dataset.key).isNotNull())
    return out


def ingest_and_publish(spark: SparkSession, settings: IngestSettings, store: ServingStore,
                       clock: datetime | None = None) -> DataFrame:
    """Ingest all datasets; if every ingest finished, publish them in one commit.
    An ingest failure raises before anything is published."""
    ingest_all(spark, settings)
    store.ensure()
    return publish(spark, store, publishable_bronze(spark, settings), clock)
