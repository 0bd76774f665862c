"""Recording metadata deliveries.

A delivery is a CSV file of recording metadata. An id can appear in several
deliveries; the latest delivery wins, and within a delivery the last line.
Text is kept exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)

from tonal.functions.text import composer_key

CATALOG_FIELDS = ["composer", "composition", "movement", "ensemble", "source",
                  "transcriber", "catalog_name", "seconds"]

# Declared schema of a metadata delivery file, in file order.
CATALOG_CSV_SCHEMA = StructType([
    StructField("ID", LongType(), True),
    StructField("composer", StringType(), True),
    StructField("composition", StringType(), True),
    StructField("movement", StringType(), True),
    StructField("ensemble", StringType(), True),
    StructField("source", StringType(), True),
    StructField("transcriber", StringType(), True),
    StructField("catalog_name", StringType(), True),
    StructField("seconds", IntegerType(), True),
])

METADATA_COLUMNS = ["id"] + CATALOG_FIELDS


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read metadata delivery CSVs as catalog rows; ``line_no`` ascends within a file.

    Quoted text may hold commas, doubled quotes and line breaks, so each file
    is read in one piece. Empty text counts as null.

    The schema is declared; a malformed id reads as null and is rejected by
    ``current_catalog``.
    """
    raw = (spark.read.schema(CATALOG_CSV_SCHEMA).option("header", True)
           .option("mode", "PERMISSIVE").option("escape", '"').option("multiLine", True).csv(path))
    text = [F.nullif(F.col(c), F.lit("")).alias(c) for c in CATALOG_FIELDS if c != "seconds"]
    return raw.select(F.col("_metadata.file_path").alias("delivery"),
                      F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 31) - 1)).cast("int").alias("line_no"),
                      F.col("_metadata.file_modification_time").alias("delivered_at"),
                      F.col("ID").alias("id"), *text, "seconds")


def current_catalog(catalog_rows: DataFrame) -> DataFrame:
    """One current metadata row per non-null id.

    The current row is the greatest (delivered_at, delivery, line_no); copies
    of a line are identical, so they cannot disagree. One aggregate, no
    window: the per-id maximum of a struct whose leading fields are the
    ordering keys.
    """
    order_and_values = F.struct(
        "delivered_at", "delivery", "line_no",
        *[F.col(c) for c in CATALOG_FIELDS])
    latest = (catalog_rows.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.max(order_and_values).alias("row")))
    return latest.select("id", *[F.col(f"row.{c}").alias(c) for c in CATALOG_FIELDS])


def catalog_quality_report(catalog_rows: DataFrame) -> DataFrame:
    """Per delivery: lines, repeated lines, missing ids, ids, corrections."""
    per_delivery = catalog_rows.groupBy("delivery").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("line_no").alias("_distinct_lines"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("n_null_id"),
        F.count_distinct("id").alias("n_ids"))
    pairs = (catalog_rows.where(F.col("id").isNotNull())
             .select("delivery", "delivered_at", "id").distinct())
    first_seen = pairs.groupBy("id").agg(F.min("delivered_at").alias("_first"))
    corrections = (pairs.join(first_seen, "id")
                   .where(F.col("_first") < F.col("delivered_at"))
                   .groupBy("delivery").agg(F.count_distinct("id").alias("n_corrections")))
    return (per_delivery.join(corrections, "delivery", "left")
            .select("delivery", "delivered_at", "n_lines",
                    (F.col("n_lines") - F.col("_distinct_lines")).alias("n_repeated"),
                    "n_null_id", "n_ids",
                    F.coalesce("n_corrections", F.lit(0)).cast("bigint").alias("n_corrections")))


def composer_name_variants(catalog_rows: DataFrame) -> DataFrame:
    """Raw spellings grouped under one composer key, for catalog editors."""
    named = catalog_rows.where(F.col("composer").isNotNull())
    return (named.withColumn("composer_key", composer_key(F.col("composer")))
            .groupBy("composer_key").agg(
                F.array_sort(F.collect_set("composer")).alias("variants"),
                F.count(F.lit(1)).alias("n_rows"))
            .select("composer_key", "variants",
                    F.size("variants").cast("bigint").alias("n_variants"), "n_rows"))


def catalog_versions(catalog_rows: DataFrame) -> DataFrame:
    """(id, version, valid_from, valid_to, ...): every state of each recording's metadata.

    Each delivery says what holds from ``delivered_at`` on; its last line for an
    id counts. A delivery that changes nothing starts no version. The result
    depends on the deliveries alone, not on the order in which they came in.
    """
    fields = F.struct(*CATALOG_FIELDS)
    stated = (catalog_rows.where("id is not null").groupBy("id", "delivery")
              .agg(F.max(F.struct("line_no", "delivered_at", fields.alias("fields"))).alias("row"))
              .select("id", "delivery", "row.delivered_at", "row.fields"))
    # After that, an id has at most one row for each delivery.
    order = Window.partitionBy("id").orderBy("delivered_at", "delivery")
    changed = stated.withColumn("is_new", ~F.col("fields").eqNullSafe(F.lag("fields").over(order))).where("is_new")
    return changed.select("id", F.row_number().over(order).alias("version"), F.col("delivered_at").alias("valid_from"),
                          F.lead("delivered_at").over(order).alias("valid_to"), "fields.*")
