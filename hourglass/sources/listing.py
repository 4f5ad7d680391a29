"""Listings of the lake's storage folders.

``list_files`` reads a real folder through Spark's ``binaryFile`` source
(the listing runs in parallel for many folders and never opens file content,
because only ``path`` and ``length`` are selected).  The report functions work
on any listing with ``path`` and ``size_bytes`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIB = 1024 * 1024


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` with ``path`` and ``size_bytes``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
                 .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")))


def data_files(listing: DataFrame) -> DataFrame:
    """Drop placeholder markers, hidden or underscore files and zero-byte files."""
    last = F.substring_index("path", "/", -1)
    skip = last.endswith(".placeholder") | last.startswith(".") | last.startswith("_") | (F.col("size_bytes") == 0)
    return listing.where(~skip)


def list_layer_files(listing: DataFrame, prefix: str = "lake/bronze/") -> DataFrame:
    """Data files under a path prefix (any depth) with their size in MiB."""
    return (data_files(listing.where(F.col("path").startswith(prefix)))
            .select("path", (F.col("size_bytes") / MIB).alias("size_mib")))


def layer_summary(spark: SparkSession, listing: DataFrame, root: str = "lake/",
                  layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """File count and total MiB per layer; an empty layer reports zeros."""
    names = spark.range(1).select(F.explode(F.array(*[F.lit(name) for name in layers])).alias("layer"))
    layer = F.regexp_extract("path", "^" + root.replace(".", r"\.") + "([^/]+)/", 1)
    per = (data_files(listing).select(layer.alias("layer"), "size_bytes")
           .groupBy("layer").agg(F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").alias("_bytes")))
    return (names.join(per, "layer", "left")
                 .select("layer", F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
                         (F.coalesce("_bytes", F.lit(0)) / MIB).cast("double").alias("total_size_mib")))


# Reference SQL (DuckDB, over layer_files).
LIST_LAYER_FILES_SQL = """
SELECT path, size_bytes / 1048576.0 AS size_mib FROM layer_files
WHERE starts_with(path, 'lake/bronze/') AND size_bytes <> 0
  AND NOT ends_with(split_part(path, '/', -1), '.placeholder')
  AND NOT starts_with(split_part(path, '/', -1), '.') AND NOT starts_with(split_part(path, '/', -1), '_')
"""

LAYER_SUMMARY_SQL = """
WITH l(layer) AS (VALUES ('bronze'), ('silver'), ('gold')),
f AS (SELECT * FROM layer_files WHERE size_bytes <> 0
        AND NOT ends_with(split_part(path, '/', -1), '.placeholder')
        AND NOT starts_with(split_part(path, '/', -1), '.') AND NOT starts_with(split_part(path, '/', -1), '_'))
SELECT l.layer, count(f.path) AS file_count, coalesce(sum(f.size_bytes), 0) / 1048576.0 AS total_size_mib
FROM l LEFT JOIN f ON starts_with(f.path, 'lake/' || l.layer || '/') GROUP BY l.layer
"""
