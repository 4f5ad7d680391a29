"""Fixed schemas of the raw and cleaned event tables.

Raw events are read with a fixed nested schema rather than inferred: inference
fails when a batch lacks a field (no pushes means no ``payload.commits``) and it
costs a full extra pass over the input.
"""

from pyspark.sql import types as T

COMMIT = T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("author", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
    ])),
    T.StructField("message", T.StringType()),
    T.StructField("distinct", T.BooleanType()),
])

COMMITS = T.ArrayType(COMMIT)

# One raw event as it appears in an hourly archive line.
RAW_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("display_login", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
    T.StructField("repo", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
    T.StructField("payload", T.StructType([
        T.StructField("push_id", T.LongType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("distinct_size", T.IntegerType()),
        T.StructField("ref", T.StringType()),
        T.StructField("head", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("ref_type", T.StringType()),
        T.StructField("commits", COMMITS),
    ])),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("org", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
    ])),
])

# Landed raw events carry the archive they were read from.
LANDED_EVENT = T.StructType(RAW_EVENT.fields + [T.StructField("source_file", T.StringType())])

# The eleven flat columns of the cleaned event table, in order.
FLAT_COLUMNS = [
    "event_id", "event_type", "actor_id", "actor_login", "actor_display_login",
    "repo_id", "repo_name", "event_time", "is_public", "push_id", "commits",
]

SILVER = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("actor_display_login", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("is_public", T.BooleanType()),
    T.StructField("push_id", T.LongType()),
    T.StructField("commits", COMMITS),
])

SILVER_BY_DATE = T.StructType(SILVER.fields + [T.StructField("event_date", T.DateType())])

# A silver row together with the archive line it was delivered in.
EVENT_COPY = T.StructType(SILVER_BY_DATE.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

# A line of an hourly archive, landed as text.
ARCHIVE_LINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
