"""Catalog deliveries applied to the metadata table as they arrive.

Each landed file is one whole delivery (Parquet with the catalog columns).
Batches take one delivery at a time in landing order and upsert it by id
with the catalog rule, which is idempotent and order-free, so replays and
restarts give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonal.plans.tables import (METADATA_SCHEMA, METADATA_TABLE, TableStore,
                                current_metadata, schema_of, upsert_metadata)

CATALOG_ROWS_SCHEMA = schema_of(
    "delivery string, line_no int, delivered_at timestamp, id bigint, composer string, "
    "composition string, movement string, ensemble string, source string, "
    "transcriber string, catalog_name string, seconds int")


def catalog_incremental_upsert(spark: SparkSession, landing: str, warehouse: str,
                               checkpoint: str) -> DataFrame:
    store = TableStore(spark, warehouse)
    store.create_if_absent(METADATA_TABLE, METADATA_SCHEMA)
    stream = (spark.readStream.schema(CATALOG_ROWS_SCHEMA)
              .option("maxFilesPerTrigger", 1).parquet(landing))
    query = (stream.writeStream
             .foreachBatch(lambda batch, _: upsert_metadata(store, batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_metadata(store.read(METADATA_TABLE, METADATA_SCHEMA))
