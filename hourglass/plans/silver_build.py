"""Build and store silver, from landed nested events or from raw lines.

Silver is stored as Parquet partitioned by UTC ``event_date`` so date filters
prune whole folders.  Before writing, rows are range-partitioned on
(event_date, event_id): each task then holds a contiguous slice of one or a few
days and writes a few large files, instead of every task writing a small file
for every day.
"""

from pyspark.sql import DataFrame, SparkSession

from hourglass.functions.times import utc_date
from hourglass.operators.silver import EVENT_TIME_SQL, SILVER_CTE_SQL, clean_events, quarantine_bad_events
from hourglass.plans.lake import Lake, materialize
from hourglass.schemas import SILVER_BY_DATE
from hourglass.sources.lines import bad_lines_of, events_of, parse_events, parse_lines_once


def with_event_date(silver: DataFrame) -> DataFrame:
    return silver.withColumn("event_date", utc_date("event_time"))


def write_silver(silver: DataFrame, path: str) -> None:
    (silver.repartitionByRange("event_date", "event_id")
           .write.mode("overwrite").partitionBy("event_date").parquet(path))


def read_silver(spark: SparkSession, path: str, schema=SILVER_BY_DATE) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def silver_from_events(raw: DataFrame) -> DataFrame:
    """Silver rows with ``event_date`` from landed nested events."""
    return with_event_date(clean_events(raw))


def silver_from_lines(lines: DataFrame) -> DataFrame:
    """Silver rows from raw archive lines; ties after time go to the smallest
    (source_file, line_no)."""
    return silver_from_parsed_events(parse_events(lines))


def silver_from_parsed_events(events: DataFrame) -> DataFrame:
    return with_event_date(clean_events(events, tie_breakers=("source_file", "line_no")))


def build_silver_from_events(spark: SparkSession, raw: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine events without a valid time, store silver, return it read back."""
    quarantine_bad_events(raw).write.mode("overwrite").parquet(lake.quarantine_events)
    write_silver(silver_from_events(raw), lake.silver)
    return read_silver(spark, lake.silver)


def build_silver_from_lines(spark: SparkSession, lines: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine bad lines and timeless events, store silver, return it read back.

    Lines are parsed once into the shared checkpoint folder; the quarantines
    and silver are all derived from that copy.
    """
    parsed = materialize(parse_lines_once(lines))
    bad_lines_of(parsed).write.mode("overwrite").partitionBy("source_file").parquet(lake.quarantine_lines)
    events = events_of(parsed)
    quarantine_bad_events(events).write.mode("overwrite").parquet(lake.quarantine_events)
    write_silver(silver_from_parsed_events(events), lake.silver)
    return read_silver(spark, lake.silver)


# Reference SQL (DuckDB).  Silver with its UTC date, from landed events.

SILVER_BUILD_FROM_EVENTS_SQL = SILVER_CTE_SQL + "SELECT *, CAST(event_time AS DATE) AS event_date FROM silver"

# Silver from raw lines: a field of the wrong JSON type is NULL, as in the
# Spark parser; ties after the time go to the smallest (source_file, line_no).
SILVER_BUILD_FROM_LINES_SQL = """
WITH t AS (SELECT source_file, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s
           FROM archive_lines WHERE regexp_matches(line, '\\S')),
v AS (SELECT * FROM t WHERE CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END),
f AS (
  SELECT source_file, line_no,
         CASE WHEN json_type(s, '$.id') = 'VARCHAR' THEN s ->> '$.id' END AS event_id,
         CASE WHEN json_type(s, '$.type') = 'VARCHAR' THEN s ->> '$.type' END AS event_type,
         CASE WHEN json_type(s, '$.actor.id') IN ('BIGINT', 'UBIGINT') THEN CAST(s ->> '$.actor.id' AS BIGINT) END AS actor_id,
         lower(CASE WHEN json_type(s, '$.actor.login') = 'VARCHAR' THEN s ->> '$.actor.login' END) AS actor_login,
         CASE WHEN json_type(s, '$.actor.display_login') = 'VARCHAR' THEN s ->> '$.actor.display_login' END AS actor_display_login,
         CASE WHEN json_type(s, '$.repo.id') IN ('BIGINT', 'UBIGINT') THEN CAST(s ->> '$.repo.id' AS BIGINT) END AS repo_id,
         lower(CASE WHEN json_type(s, '$.repo.name') = 'VARCHAR' THEN s ->> '$.repo.name' END) AS repo_name,
         CASE WHEN json_type(s, '$.created_at') = 'VARCHAR' THEN s ->> '$.created_at' END AS created_at,
         CASE WHEN json_type(s, '$.public') = 'BOOLEAN' THEN CAST(s ->> '$.public' AS BOOLEAN) END AS is_public,
         CASE WHEN json_type(s, '$.payload.push_id') IN ('BIGINT', 'UBIGINT') THEN CAST(s ->> '$.payload.push_id' AS BIGINT) END AS push_id,
         CASE WHEN json_type(s, '$.payload.commits') = 'ARRAY' THEN json_transform(s -> '$.payload.commits',
              '[{"sha": "VARCHAR", "author": {"name": "VARCHAR", "email": "VARCHAR"}, "message": "VARCHAR", "distinct": "BOOLEAN"}]') END AS commits
  FROM v),
timed AS (SELECT * EXCLUDE (created_at), """ + EVENT_TIME_SQL + """ AS event_time FROM f)
SELECT event_id, event_type, actor_id, actor_login, actor_display_login, repo_id, repo_name, event_time,
       is_public, push_id, commits, CAST(event_time AS DATE) AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_time, source_file, line_no) AS rn
      FROM timed WHERE event_time IS NOT NULL)
WHERE rn = 1
"""
