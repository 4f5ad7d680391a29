"""Per-key ordered scans (sessions, name histories) that survive hot keys.

A plain window partitioned by the key would send all rows of one key to a
single task; one busy account can own a large share of the feed.  Instead rows
are ordered inside (key, time bucket) partitions, and only a small summary with
one row per (key, bucket) is ordered per key to carry values across bucket
edges.  The largest unit any task sorts is one key's rows in one bucket.
The narrow rows, and the flagged rows each summary is built from, are
materialised once so the summaries and the row passes do not recompute them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.times import MICROS_PER_HOUR
from hourglass.operators.silver import SILVER_CTE_SQL
from hourglass.plans.lake import materialize


def _bucket(ts: str, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / bucket_micros).cast("long")


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
             bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Split each key's rows into sessions separated by gaps over ``gap_seconds``.

    Returns one row per session: key, session_start, session_end, events.
    Equal times never split a session.
    """
    return (session_rows(df.select(key, ts), key, ts, gap_seconds, bucket_micros).groupBy(key, "session_start")
            .agg(F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("events")))


def session_rows(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
                 bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """The rows that have a key and a time, with the ``session_start`` of their session."""
    gap = gap_seconds * 1_000_000
    rows = materialize(df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
                         .withColumn("_b", _bucket(ts, bucket_micros)))

    # Latest time of the nearest earlier bucket of the same key.
    last_per_bucket = rows.groupBy(key, "_b").agg(F.max(ts).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    carry = last_per_bucket.select(key, "_b", F.lag("_last").over(wb).alias("_carry"))

    w = Window.partitionBy(key, "_b").orderBy(ts)
    prev = F.coalesce(F.lag(ts).over(w), F.col("_carry"))
    flagged = materialize(rows.join(carry, [key, "_b"])
                   .withColumn("_start", prev.isNull() | ((F.unix_micros(F.col(ts)) - F.unix_micros(prev)) > gap)))

    # Start time of the session each row belongs to: latest start at or before it,
    # looking into earlier buckets when this bucket has none before the row.
    # A range frame: rows with equal times belong together, whatever their order.
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = flagged.withColumn("_local", F.max(F.when(F.col("_start"), F.col(ts))).over(upto))
    starts = (flagged.groupBy(key, "_b").agg(F.max(F.when(F.col("_start"), F.col(ts))).alias("_bucket_start"))
                   .withColumn("_earlier", F.max("_bucket_start").over(
                       wb.rowsBetween(Window.unboundedPreceding, -1))))
    return (local.join(starts.select(key, "_b", "_earlier"), [key, "_b"])
                 .withColumn("session_start", F.coalesce("_local", "_earlier")).select(*df.columns, "session_start"))


def value_history(df: DataFrame, key: str, value: str, ts: str, tie: str,
                  bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Validity intervals of ``value`` per key, one row per run of equal values.

    Rows are ordered by (ts, tie); NULL counts as a value; a value that returns
    later starts a new run.  Returns key, value, valid_from, valid_to (the next
    run's start, NULL for the last) and is_current.
    """
    rows = materialize(df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, value, ts, tie, _bucket(ts, bucket_micros).alias("_b")))

    # Value of the last row of the nearest earlier bucket (wrapped so that a
    # NULL value is told apart from "no earlier row").
    last_per_bucket = rows.groupBy(key, "_b").agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.struct(ts, tie)).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    carry = last_per_bucket.select(key, "_b", F.lag("_last").over(wb).alias("_carry"))

    w = Window.partitionBy(key, "_b").orderBy(ts, tie)
    prev = F.coalesce(F.lag(F.struct(F.col(value).alias("v"))).over(w), F.col("_carry"))
    changes = materialize(rows.join(carry, [key, "_b"])
                   .withColumn("_prev", prev)
                   .where(F.col("_prev").isNull() | ~F.col("_prev.v").eqNullSafe(F.col(value)))
                   .select(key, value, F.col(ts).alias("valid_from"), tie, "_b"))

    # Start of the next run: next change in the same bucket, else the first
    # change of the nearest later bucket that has one.
    wc = Window.partitionBy(key, "_b").orderBy("valid_from", tie)
    firsts = (changes.groupBy(key, "_b").agg(F.min("valid_from").alias("_first"))
                     .withColumn("_later", F.min("_first").over(
                         wb.rowsBetween(1, Window.unboundedFollowing))))
    out = (changes.join(firsts.select(key, "_b", "_later"), [key, "_b"])
                  .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(wc), F.col("_later"))))
    return out.select(key, value, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


# Reference SQL (DuckDB, over gh_events): the same results with plain windows.

ACTOR_SESSIONS_SQL = SILVER_CTE_SQL + """,
g AS (SELECT actor_id, event_time,
             CASE WHEN lag(event_time) OVER (PARTITION BY actor_id ORDER BY event_time) IS NULL
                    OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY actor_id ORDER BY event_time)) > 1800000000
                  THEN 1 ELSE 0 END AS s
      FROM silver WHERE actor_id IS NOT NULL),
n AS (SELECT *, sum(s) OVER (PARTITION BY actor_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT actor_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM n GROUP BY actor_id, sid
"""


def _history_sql(key: str, value: str) -> str:
    return SILVER_CTE_SQL + f""",
o AS (SELECT {key}, {value}, event_time, event_id,
             lag({value}) OVER (PARTITION BY {key} ORDER BY event_time, event_id) AS pv,
             row_number() OVER (PARTITION BY {key} ORDER BY event_time, event_id) AS rn
      FROM silver WHERE {key} IS NOT NULL),
c AS (SELECT {key}, {value}, event_time AS valid_from, event_id FROM o WHERE rn = 1 OR pv IS DISTINCT FROM {value})
SELECT {key}, {value}, valid_from,
       lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from, event_id) AS valid_to,
       lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from, event_id) IS NULL AS is_current
FROM c
"""


ACTOR_LOGIN_HISTORY_SQL = _history_sql("actor_id", "actor_login")
REPO_NAME_HISTORY_SQL = _history_sql("repo_id", "repo_name")
