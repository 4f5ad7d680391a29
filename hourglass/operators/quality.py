"""Quality reports over raw landed events, to monitor the feed before silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.jsontext import is_blank
from hourglass.functions.times import archive_hour_index, hour_index, parse_event_time
from hourglass.operators.silver import EVENT_TIME_SQL, flatten_events

_CONTENT = ["type", "actor", "repo", "payload", "public", "created_at", "org"]


def content_digest() -> F.Column:
    """SHA-256 of a raw row's content (every field but id and the archive).

    All rows share one schema, so equal JSON text means equal values, nested
    ones included; the digest stands in for the row when copies are compared.
    """
    return F.sha2(F.to_json(F.struct(*_CONTENT)), 256)


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once: copies, distinct versions and archives.

    Each row is reduced to (id, content digest, archive) before anything
    moves, so the only shuffle carries about 100 bytes per row instead of the
    whole event with its commit list.
    """
    narrow = raw.where(F.col("id").isNotNull()).select("id", content_digest().alias("_v"), "source_file")
    return (narrow.groupBy("id")
                  .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_v").alias("versions"),
                       F.count_distinct("source_file").alias("archives"))
                  .where(F.col("copies") > 1)
                  .select(F.col("id").alias("event_id"), "copies", "versions", "archives"))


def archive_event_counts(raw: DataFrame) -> DataFrame:
    """Per archive: rows, distinct non-NULL ids and rows with a valid time."""
    return (raw.groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
                    F.count(parse_event_time(F.col("created_at"))).alias("valid_time")))


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Whole hours from each valid event's UTC hour to its archive's hour."""
    t = parse_event_time(F.col("created_at"))
    return (raw.select((archive_hour_index("source_file") - hour_index(t)).alias("lag_hours"), t.alias("_t"))
               .where(F.col("_t").isNotNull()).drop("_t"))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    return arrival_lags(raw).groupBy("lag_hours").agg(F.count(F.lit(1)).alias("rows"))


NULL_PROFILE_COLUMNS = [
    "event_id", "event_type", "actor_id", "actor_login", "actor_display_login", "repo_id",
    "repo_name", "event_time", "is_public", "push_id", "commits", "source_file",
]


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL count per flattened column in one pass, unpivoted to one row each."""
    flat = flatten_events(raw, keep=("source_file",))
    counts = flat.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in NULL_PROFILE_COLUMNS])
    return (counts.unpivot("rows", NULL_PROFILE_COLUMNS, "column_name", "nulls")
                  .select("column_name", "nulls", "rows"))


def time_category(text) -> F.Column:
    c = F.col(text) if isinstance(text, str) else text
    return (F.when(c.isNull(), "null")
             .when(is_blank(c), "blank")
             .when(parse_event_time(c).isNotNull(), "valid")
             .otherwise("invalid"))


def time_format_report(raw: DataFrame) -> DataFrame:
    return raw.groupBy(time_category("created_at").alias("category")).agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB, over gh_events) for the reports above.
DUPLICATE_EVENT_REPORT_SQL = """
SELECT id AS event_id, count(*) AS copies,
       count(DISTINCT {'t': type, 'a': actor, 'r': repo, 'p': payload, 'v': "public", 'c': created_at, 'o': org}) AS versions,
       count(DISTINCT source_file) AS archives
FROM gh_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

ARCHIVE_EVENT_COUNTS_SQL = f"""
SELECT source_file, count(*) AS rows, count(DISTINCT id) AS distinct_ids, count({EVENT_TIME_SQL}) AS valid_time
FROM gh_events GROUP BY source_file
"""

ARRIVAL_LAGS_CTE_SQL = f"""
WITH timed AS (SELECT source_file, {EVENT_TIME_SQL} AS event_time FROM gh_events),
lags AS (
  SELECT CAST(epoch(CAST(regexp_extract(source_file, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]{{1,2}})\\.json$', 1) AS DATE)) / 3600
              + CAST(regexp_extract(source_file, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]{{1,2}})\\.json$', 2) AS BIGINT)
              - floor(epoch_us(event_time) / 3600000000) AS BIGINT) AS lag_hours
  FROM timed WHERE event_time IS NOT NULL)
"""

LATE_ARRIVAL_REPORT_SQL = ARRIVAL_LAGS_CTE_SQL + "SELECT lag_hours, count(*) AS rows FROM lags GROUP BY 1"

NULL_PROFILE_SQL = """
SELECT 'event_id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'event_type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'actor_id' AS column_name, count(*) FILTER (WHERE actor.id IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'actor_login' AS column_name, count(*) FILTER (WHERE actor.login IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'actor_display_login' AS column_name, count(*) FILTER (WHERE actor.display_login IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'repo_id' AS column_name, count(*) FILTER (WHERE repo.id IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'repo_name' AS column_name, count(*) FILTER (WHERE repo.name IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'event_time' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'is_public' AS column_name, count(*) FILTER (WHERE "public" IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'push_id' AS column_name, count(*) FILTER (WHERE payload.push_id IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'commits' AS column_name, count(*) FILTER (WHERE payload.commits IS NULL) AS nulls, count(*) AS rows FROM gh_events
UNION ALL SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS nulls, count(*) AS rows FROM gh_events
"""

TIME_FORMAT_REPORT_SQL = f"""
SELECT CASE WHEN created_at IS NULL THEN 'null'
            WHEN NOT regexp_matches(created_at, '[^\\s]') THEN 'blank'
            WHEN ({EVENT_TIME_SQL}) IS NOT NULL THEN 'valid' ELSE 'invalid' END AS category,
       count(*) AS rows
FROM gh_events GROUP BY 1
"""
