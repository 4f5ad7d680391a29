"""Build and store the gold layer from stored silver.

Silver is read once: the columns gold needs (not the commit arrays, only their
sizes) are persisted and all nine tables are computed from that copy.
"""

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.times import utc_date
from hourglass.operators import gold
from hourglass.operators.gold import GOLD_TABLES, gold_tables
from hourglass.plans.lake import Lake

GOLD_COLUMNS = ["event_id", "event_type", "actor_id", "actor_login", "actor_display_login",
                "repo_id", "repo_name", "event_time", "is_public", "push_id"]


FACT_SCHEMA = "event_id string, event_time timestamp, event_type string, repo_id long, actor_id long, push_id long, event_date date"


def gold_rows(silver: DataFrame) -> DataFrame:
    """The columns of silver that gold needs; of the commits only their number."""
    return silver.select(*GOLD_COLUMNS, F.array_size("commits").alias("num_commits"))


def dated_facts(events: DataFrame) -> DataFrame:
    return gold.fact_events(events).withColumn("event_date", utc_date("event_time"))


def build_gold(spark: SparkSession, silver: DataFrame, lake: Lake, k: int = 10) -> DataFrame:
    """Write the nine gold tables, replacing earlier output; return row counts.

    Facts are partitioned by UTC ``event_date``, as silver is.
    """
    narrow = gold_rows(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, table in gold_tables(narrow, k).items():
            if name == "fact_events":
                (dated_facts(narrow).repartitionByRange("event_date", "event_id")
                                    .write.mode("overwrite").partitionBy("event_date").parquet(lake.gold(name)))
            else:
                table.write.mode("overwrite").parquet(lake.gold(name))
    finally:
        narrow.unpersist()
    return stored_row_counts(spark, lake)


def read_gold(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A stored gold table."""
    return (spark.read.schema(FACT_SCHEMA) if name == "fact_events" else spark.read).parquet(lake.gold(name))


def stored_row_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows stored in each gold table, all counted in one job."""
    parts = [read_gold(spark, lake, name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count")
             for name in GOLD_TABLES]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, over gh_events): rows stored per gold table.
GOLD_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({getattr(gold, name.upper() + '_SQL')})"
    for name in GOLD_TABLES)
