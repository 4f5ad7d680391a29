"""One run from hourly gzip archives to stored gold, under one lake root.

fetch and verify -> land bronze text (one folder per archive) -> parse lines
with the fixed schema, quarantine bad lines and timeless events -> silver
partitioned by event_date -> the nine gold tables.  Every step replaces its
own output, so running again with the same archives leaves every table as it
was.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.plans.bronze import fetch_archives, land_empty_archive, land_gzip_archives
from hourglass.plans.gold_build import build_gold
from hourglass.plans.lake import Lake, temporary_folder
from hourglass.plans.silver_build import build_silver_from_lines
from hourglass.sources.archives import read_bronze_lines


def fetch_and_land(spark: SparkSession, urls: DataFrame, lake: Lake) -> DataFrame:
    """Fetch archives into a temporary folder and land the good ones in bronze.

    The fetch status is stored before anything reads it, so the downloads run
    exactly once; only archives that passed verification are landed.
    """
    status_path = f"{lake.root}/ingest/fetch_status"
    with temporary_folder(spark) as staging:
        fetch_archives(spark, urls, staging).write.mode("overwrite").parquet(status_path)
        status = spark.read.parquet(status_path)
        good = [r.path for r in status.where("ok").select("path").collect()]
        if good:
            land_gzip_archives(spark, good, lake.bronze)
    for row in status.where("ok AND lines = 0").select("file_name").toLocalIterator():
        land_empty_archive(spark, lake.bronze, row.file_name)
    return status


def archives_to_gold(spark: SparkSession, urls: DataFrame, lake: Lake) -> DataFrame:
    """Run the whole chain; one row per stored table with its row count."""
    fetch_and_land(spark, urls, lake)
    bronze = read_bronze_lines(spark, lake.bronze)
    bronze_rows = spark.read.text(lake.bronze, lineSep="\n").count()
    silver = build_silver_from_lines(spark, bronze, lake)
    gold = build_gold(spark, silver, lake)
    head = spark.createDataFrame([("bronze", bronze_rows), ("silver", silver.count())],
                                 "table_name string, row_count bigint")
    return head.unionByName(gold).select("table_name", F.col("row_count").cast("long"))
