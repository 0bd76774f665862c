"""Serving tables on plain Parquet, replaced by key.

No table format with MERGE is assumed. Two layouts cover the needs:

* Keyed tables (keys, chords, metadata) are written as numbered version
  folders ``<root>/<name>/v=000001``. A write reads the current version,
  drops the rows whose key the new rows carry, adds the new rows and commits
  a new version; readers take the newest version holding Spark's
  ``_SUCCESS`` marker. A half-written version is never read, so a lost
  executor or a crashed writer leaves the table as it was. One writer at a
  time is assumed.
* Tables that grow write by write, such as the notes, are replaced group by
  group (see ``tonal.plans.grouped``).

Folders are listed through Hadoop's FileSystem API, so the store works on
any file system the cluster reads (HDFS, object stores, shared mounts).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from tonal.sources.catalog import CATALOG_FIELDS

_VERSION = re.compile(r"^v=(\d+)$")

KEYS_TABLE = "keys"
CHORDS_TABLE = "chords"
METADATA_TABLE = "metadata"
QUARANTINE_TABLE = "quarantine"

_TYPES = {"bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
          "string": StringType(), "timestamp": TimestampType()}


def schema_of(columns: str) -> StructType:
    """A nullable schema from 'name type, name type, ...'."""
    fields = [c.split() for c in columns.split(",")]
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


KEYS_SCHEMA = schema_of("id bigint, song_key string")
CHORDS_SCHEMA = schema_of("id bigint, measure int, chord_value string, chord_id string")
METADATA_SCHEMA = schema_of(
    "id bigint, composer string, composition string, movement string, ensemble string, "
    "source string, transcriber string, catalog_name string, seconds int, "
    "delivered_at timestamp, delivery string, line_no int")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self):
        return self._path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self, folder: str) -> list[str]:
        """The names in a folder; none if it does not exist."""
        fs, path = self._fs(), self._path(folder)
        return [x.getPath().getName() for x in fs.listStatus(path)] if fs.exists(path) else []

    def create_file(self, path: str) -> bool:
        """Create an empty file; False if it was there already."""
        return self._fs().createNewFile(self._path(path))

    def versions(self, name: str) -> list[int]:
        folder = self.table_dir(name)
        return sorted(int(m.group(1)) for x in self.names(folder)
                      if (m := _VERSION.match(x)) and "_SUCCESS" in self.names(f"{folder}/{x}"))

    def _version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v={version:06d}"

    # -- keyed, versioned tables -------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def create_if_absent(self, name: str, schema: StructType) -> None:
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.parquet(self._version_dir(name, 0))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        versions = self.versions(name)
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._version_dir(name, versions[-1]))

    def write_version(self, name: str, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` as the next version of ``name`` and return it."""
        versions = self.versions(name)
        nxt = (versions[-1] + 1) if versions else 0
        rows.write.parquet(self._version_dir(name, nxt))
        return self.read(name)

    def replace_by_key(self, name: str, new_rows: DataFrame, key_cols: list[str],
                       schema: StructType) -> DataFrame:
        """Rows of ``new_rows`` replace every stored row with the same key."""
        old = self.read(name, schema)
        kept = old.join(new_rows.select(*key_cols).distinct(), key_cols, "left_anti")
        return self.write_version(name, kept.unionByName(new_rows.select(*schema.fieldNames())))

    # -- tables written in numbered steps -----------------------------------
    def write_step(self, name: str, step: int, rows: DataFrame, closed: Column) -> None:
        """Write what one step found; writing a step again replaces it.

        Rows for which ``closed`` holds are final. The others are open: the
        next step reads them and writes them anew.
        """
        state = F.when(closed, "closed").otherwise("open")
        rows.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(
            self._version_dir(name, step))

    def open_rows(self, name: str, schema: StructType, step: int) -> DataFrame:
        """The rows that the last step before ``step`` left open."""
        earlier = [v for v in self.versions(name) if v < step]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(StructType([*schema.fields, StructField("state", StringType(), True)]))
        return stored.parquet(self._version_dir(name, earlier[-1])).where("state = 'open'").drop("state")

    def read_steps(self, name: str, schema: StructType) -> DataFrame:
        """The closed rows of all steps, and the rows open after the last one."""
        steps = self.versions(name)
        if not steps:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(StructType([
            *schema.fields, StructField("v", IntegerType(), True), StructField("state", StringType(), True)]))
        last = F.lit(steps[-1])
        return (stored.parquet(self.table_dir(name))
                .where((F.col("v") == last) | ((F.col("v") < last) & (F.col("state") == "closed")))
                .select(*schema.fieldNames()))


def current_metadata(stored: DataFrame) -> DataFrame:
    """The metadata columns of a stored metadata table."""
    return stored.select("id", "composer", "composition", "movement", "ensemble", "source",
                         "transcriber", "catalog_name", "seconds")


class StoredTables:
    """The catalog, keys and chords that a corpus analysis wrote, as the searches read them."""

    def __init__(self, spark: SparkSession, warehouse: str):
        store = TableStore(spark, warehouse)
        self.catalog = current_metadata(store.read(METADATA_TABLE, METADATA_SCHEMA))
        self.keys_table = store.read(KEYS_TABLE, KEYS_SCHEMA)
        self.chord_rows = store.read(CHORDS_TABLE, CHORDS_SCHEMA)


def upsert_metadata(store: TableStore, catalog_rows: DataFrame) -> DataFrame:
    """Apply catalog deliveries: per id the latest (delivered_at, delivery, line_no) wins.

    The ordering columns are stored with each row, so applying deliveries
    again, together or one by one and in any order, gives the same table.
    """
    order_and_values = F.struct("delivered_at", "delivery", "line_no",
                                *[F.col(c) for c in CATALOG_FIELDS])
    stored = store.read(METADATA_TABLE, METADATA_SCHEMA)
    incoming = catalog_rows.where(F.col("id").isNotNull()).select(
        "id", *CATALOG_FIELDS, "delivered_at", "delivery", "line_no")
    both = stored.unionByName(incoming)
    latest = both.groupBy("id").agg(F.max(order_and_values).alias("row"))
    merged = latest.select("id", *[F.col(f"row.{c}").alias(c) for c in CATALOG_FIELDS],
                           F.col("row.delivered_at").alias("delivered_at"),
                           F.col("row.delivery").alias("delivery"),
                           F.col("row.line_no").alias("line_no"))
    return store.write_version(METADATA_TABLE, merged)
