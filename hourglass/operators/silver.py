"""Raw events to the cleaned event table (silver).

The order of work matters for correctness: times are parsed and rows without a
valid time are dropped *before* deduplication, so a damaged copy of an event can
never hide a good one, and the surviving copy is chosen by a total order
(earliest time, then smallest archive name) so reruns give the same table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.times import parse_event_time
from hourglass.schemas import FLAT_COLUMNS

_FIELD_MAP = [
    ("event_id", "id"),
    ("event_type", "type"),
    ("actor_id", "actor.id"),
    ("actor_login", "actor.login"),
    ("actor_display_login", "actor.display_login"),
    ("repo_id", "repo.id"),
    ("repo_name", "repo.name"),
    ("event_time", "created_at"),
    ("is_public", "public"),
    ("push_id", "payload.push_id"),
    ("commits", "payload.commits"),
]


def flat_projection(time_column: Column | None = None) -> list[Column]:
    """The eleven flat columns as expressions over a raw nested event.

    A NULL struct (such as a missing ``actor``) yields NULL fields.
    """
    cols = []
    for name, path in _FIELD_MAP:
        expr = F.col(path)
        if name == "event_time" and time_column is not None:
            expr = time_column
        cols.append(expr.alias(name))
    return cols


def flatten_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project nested raw events to the flat columns; the time stays as text."""
    return raw.select(*flat_projection(), *keep)


def flatten_events_typed(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten and parse ``created_at`` into an instant (NULL when not valid)."""
    return raw.select(*flat_projection(parse_event_time(F.col("created_at"))), *keep)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case actor logins and repository names; no trimming."""
    return df.withColumns({"actor_login": F.lower("actor_login"), "repo_name": F.lower("repo_name")})


def drop_null_time(df: DataFrame) -> DataFrame:
    """Keep rows that have a parsed ``event_time``; no other column is checked."""
    return df.where(F.col("event_time").isNotNull())


def filter_event_type(df: DataFrame, event_type: str = "PushEvent") -> DataFrame:
    """Keep one event type by exact, case-sensitive match."""
    return df.where(F.col("event_type") == F.lit(event_type))


def keep_first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key`` (NULL keys form one group): the first row in ``order``.

    ``row_number() == 1`` lets Catalyst put a partial ``WindowGroupLimit`` before
    the shuffle, so each map task sends at most one row per key; a key holding
    a large share of the rows (the NULL id, say) is cut down before it moves.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def dedup_events(df: DataFrame, tie_breakers: tuple[str, ...] = ("source_file",), drop_tie_breakers: bool = True) -> DataFrame:
    """One row per ``event_id``: earliest valid time first (NULL times last), then
    the smallest tie-breaker columns (the archive name by default)."""
    order = [F.col("event_time").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    out = keep_first_per_key(df, "event_id", order)
    return out.drop(*tie_breakers) if drop_tie_breakers else out


def surviving_raw_events(raw: DataFrame, tie_breakers: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """The raw rows that silver keeps, with every raw field and ``event_time``.

    Reports that need fields silver does not carry (``payload.size``,
    ``payload.action``, ``org``) start from here, so they see exactly the rows
    that silver does.
    """
    timed = raw.withColumn("event_time", parse_event_time(F.col("created_at"))).where(F.col("event_time").isNotNull())
    order = [F.col("event_time").asc()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    return keep_first_per_key(timed.withColumn("event_id", F.col("id")), "event_id", order).drop("event_id")


def clean_events(raw: DataFrame, tie_breakers: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Build silver from raw nested events.

    Flatten, parse times, drop rows without a valid time, keep one row per
    ``event_id`` (earliest time, then smallest tie-breakers) and lower-case
    names.  Cleaning its own output again changes nothing.
    """
    flat = flatten_events_typed(raw, keep=tie_breakers)
    return (flat.transform(drop_null_time)
                .transform(normalize_names)
                .transform(lambda d: dedup_events(d, tie_breakers))
                .select(*FLAT_COLUMNS))


def preview_rows(silver: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by event id (code-point order, NULL first), all columns.

    A top-n: each task keeps its own first n rows before the final merge.
    """
    return silver.orderBy(F.col("event_id").asc_nulls_first()).limit(n)


def quarantine_bad_events(raw: DataFrame) -> DataFrame:
    """Raw rows silver drops for a missing or malformed time, for audit."""
    return (raw.where(parse_event_time(F.col("created_at")).isNull())
               .select(F.col("id").alias("event_id"), "source_file", "created_at"))


# Reference SQL (DuckDB, over a view named gh_events) stating what the
# operators above return; the tests compare the Spark results with it.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(created_at, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') "
    "AND substr(created_at, 18, 2) < '60' "
    "THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END"
)

FLATTEN_EVENTS_SQL = """
SELECT id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
       actor.display_login AS actor_display_login, repo.id AS repo_id, repo.name AS repo_name,
       created_at AS event_time, "public" AS is_public, payload.push_id AS push_id, payload.commits AS commits
FROM gh_events
"""

FLATTEN_EVENTS_TYPED_SQL = f"""
SELECT id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
       actor.display_login AS actor_display_login, repo.id AS repo_id, repo.name AS repo_name,
       {EVENT_TIME_SQL} AS event_time, "public" AS is_public, payload.push_id AS push_id, payload.commits AS commits
FROM gh_events
"""

NORMALIZE_NAMES_SQL = f"""
SELECT * REPLACE (lower(actor_login) AS actor_login, lower(repo_name) AS repo_name)
FROM ({FLATTEN_EVENTS_TYPED_SQL})
"""

DROP_NULL_TIME_SQL = f"SELECT * FROM ({FLATTEN_EVENTS_TYPED_SQL}) WHERE event_time IS NOT NULL"

FILTER_EVENT_TYPE_SQL = f"SELECT * FROM ({FLATTEN_EVENTS_TYPED_SQL}) WHERE event_type = 'PushEvent'"

DEDUP_EVENTS_SQL = f"""
SELECT * EXCLUDE (source_file, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_time ASC NULLS LAST, source_file) AS rn
  FROM (
    SELECT id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
           actor.display_login AS actor_display_login, repo.id AS repo_id, repo.name AS repo_name,
           {EVENT_TIME_SQL} AS event_time, "public" AS is_public, payload.push_id AS push_id,
           payload.commits AS commits, source_file
    FROM gh_events)
) WHERE rn = 1
"""

# Raw rows that silver keeps (all raw fields plus event_time), then silver.
KEPT_RAW_CTE_SQL = f"""
kept_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time, source_file) AS rn
    FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM gh_events) WHERE event_time IS NOT NULL
  ) WHERE rn = 1)
"""

SILVER_CTE_SQL = f"""
WITH {KEPT_RAW_CTE_SQL},
silver AS (
  SELECT id AS event_id, type AS event_type, actor.id AS actor_id, lower(actor.login) AS actor_login,
         actor.display_login AS actor_display_login, repo.id AS repo_id, lower(repo.name) AS repo_name,
         event_time, "public" AS is_public, payload.push_id AS push_id, payload.commits AS commits
  FROM kept_raw)
"""

CLEAN_EVENTS_SQL = SILVER_CTE_SQL + "SELECT * FROM silver"

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT id AS event_id, source_file, created_at FROM gh_events WHERE ({EVENT_TIME_SQL}) IS NULL
"""

PREVIEW_ROWS_SQL = SILVER_CTE_SQL + "SELECT * FROM silver ORDER BY event_id ASC NULLS FIRST LIMIT 5"
