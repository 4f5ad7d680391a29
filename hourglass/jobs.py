"""Runnable jobs: each takes a session and the folder holding the lake's
tables and returns the result as a DataFrame (nothing is collected).

These are the entry points a scheduler calls.  They only wire readers to
operators; the work itself lives in ``hourglass.operators``,
``hourglass.plans`` and ``hourglass.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import (activity, approx, as_of, cores, forecast, gold, graph, ingest_log, lookalikes, quality,
                                 related, sequence, silver)
from hourglass.plans import bronze, gold_refresh, merge, rolling, silver_build, storage
from hourglass.plans import gold_build as gold_build_plan
from hourglass.plans.lake import Lake, materialize, new_run_root
from hourglass.sources import lines, listing
from hourglass.sources.tables import (read_archive_lines, read_fetch_log, read_layer_listing,
                                      read_raw_events)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_events(read_raw_events(spark, folder))


def _kept_raw(spark: SparkSession, folder: str) -> DataFrame:
    return silver.surviving_raw_events(read_raw_events(spark, folder))


# --- silver -----------------------------------------------------------------

def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw nested events as the eleven flat silver columns; the time stays as its original text."""
    return silver.flatten_events(read_raw_events(spark, folder))


def flatten_events_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Flat columns with the creation time parsed into an instant (NULL when not valid); every row kept."""
    return silver.flatten_events_typed(read_raw_events(spark, folder))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Flat typed rows with actor logins and repository names lower-cased, nothing else changed."""
    return silver.normalize_names(silver.flatten_events_typed(read_raw_events(spark, folder)))


def drop_null_time(spark: SparkSession, folder: str) -> DataFrame:
    """Flat typed rows that have a valid creation time; repeated rows kept."""
    return silver.drop_null_time(silver.flatten_events_typed(read_raw_events(spark, folder)))


def filter_event_type(spark: SparkSession, folder: str, event_type: str = "PushEvent") -> DataFrame:
    """Flat typed rows of one event type, exact case-sensitive match."""
    return silver.filter_event_type(silver.flatten_events_typed(read_raw_events(spark, folder)), event_type)


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per event id: earliest valid time first (timeless copies last), then the smallest archive."""
    flat = silver.flatten_events_typed(read_raw_events(spark, folder), keep=("source_file",))
    return silver.dedup_events(flat)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Silver: flattened, timed, deduplicated by id and name-normalised events."""
    return _silver(spark, folder)


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows silver drops for a missing or malformed time, with their archive."""
    return silver.quarantine_bad_events(read_raw_events(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` silver rows by event id (code-point order, NULL first)."""
    return silver.preview_rows(_silver(spark, folder), n)


def sample_events_by_type(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """A repeatable random sample of silver, each row kept with probability ``fraction``."""
    return activity.sample_events_by_type(_silver(spark, folder), fraction, seed)


# --- gold -------------------------------------------------------------------

def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """The star schema's fact table: one row per silver event with its keys and time."""
    return gold.fact_events(_silver(spark, folder))


def dim_actor(spark: SparkSession, folder: str) -> DataFrame:
    """Actor dimension: latest login and display login per actor id."""
    return gold.dim_actor(_silver(spark, folder))


def dim_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Repository dimension: latest name per repository id."""
    return gold.dim_repo(_silver(spark, folder))


def events_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per UTC day, oldest first."""
    return gold.events_per_day(_silver(spark, folder))


def events_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per event type, largest first."""
    return gold.events_per_type(_silver(spark, folder))


def events_per_actor_login(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per lower-cased login (a rename splits the count)."""
    return gold.events_per_key(_silver(spark, folder), "actor_login")


def events_per_repo_name(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per lower-cased repository name (a rename splits the count)."""
    return gold.events_per_key(_silver(spark, folder), "repo_name")


def avg_commits_per_push(spark: SparkSession, folder: str) -> DataFrame:
    """Mean listed commits per push; one row, NULL without pushes."""
    return gold.avg_commits_per_push(_silver(spark, folder))


def events_by_visibility(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows that are public, not public, or of unknown visibility."""
    return gold.events_by_visibility(_silver(spark, folder))


def top_actors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` logins with the most distinct events, ranked, ties by name."""
    return gold.top_actors(_silver(spark, folder), k)


def top_repos(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` repository names with the most distinct events, ranked, ties by name."""
    return gold.top_repos(_silver(spark, folder), k)


def fact_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table and both dimensions come from one materialised silver
    projection, so the raw events are cleaned once, not three times."""
    s = materialize(_silver(spark, folder).select(
        "event_id", "event_time", "event_type", "actor_id", "actor_login", "actor_display_login",
        "repo_id", "repo_name", "push_id"))
    return gold.fact_enriched(gold.fact_events(s), gold.dim_actor(s), gold.dim_repo(s))


# --- activity ---------------------------------------------------------------

def events_per_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per UTC day and event type."""
    return activity.events_per_day_type(_silver(spark, folder))


def events_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per UTC hour."""
    return activity.events_per_hour(_silver(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per ISO weekday and UTC hour of day: the weekly rhythm."""
    return activity.weekday_hour_profile(_silver(spark, folder))


def distinct_actors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct actors and rows per UTC day."""
    return activity.distinct_actors_per_day(_silver(spark, folder))


def bot_activity_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each UTC day's rows made by logins ending in [bot]."""
    return activity.bot_activity_share(_silver(spark, folder))


def repo_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: rows, distinct actors, pushes, first and last activity."""
    return activity.repo_activity_summary(_silver(spark, folder))


def actor_repo_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted actor-repository edges with first and last time."""
    return activity.actor_repo_edges(_silver(spark, folder))


def watch_growth_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stars per repository and the running total."""
    return activity.watch_growth_per_repo(_silver(spark, folder))


def fork_growth_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Daily forks per repository and the running total."""
    return activity.fork_growth_per_repo(_silver(spark, folder))


def actor_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per actor: distinct active UTC days, first and last day, longest streak."""
    return activity.actor_active_days(_silver(spark, folder))


def push_branch_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Pushes per repository, branch and UTC day."""
    return activity.push_branch_activity(_kept_raw(spark, folder))


def issue_to_pr_ratio_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Issues opened against pull requests opened, per repository."""
    return activity.issue_to_pr_ratio_per_repo(_kept_raw(spark, folder))


def repo_bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    """How many commit authors account for half of each repository's commits."""
    return activity.repo_bus_factor(_silver(spark, folder))


def actor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Actors active again each number of days after their first day."""
    return activity.actor_retention(_silver(spark, folder))


def login_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased logins that belong to two or more actor ids."""
    return activity.login_collisions(_silver(spark, folder))


def top_repos_per_day(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` repository names with the most distinct events."""
    return activity.top_repos_per_day(_silver(spark, folder), k)


def top_actors_per_type(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per event type, the ``k`` logins with the most distinct events."""
    return activity.top_actors_per_type(_silver(spark, folder), k)


def push_commits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed commit of each silver push, with its position."""
    return activity.push_commits(_silver(spark, folder))


def commit_authors_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` author emails (lower-cased, trimmed) with the most distinct commit hashes."""
    return activity.commit_authors_top(activity.push_commits(_silver(spark, folder)), k)


def commits_per_push_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Pushes per listed-commit count (NULL list is its own value)."""
    return activity.commits_per_push_histogram(_silver(spark, folder))


def truncated_push_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pushes whose reported size exceeds the commits listed."""
    return activity.truncated_push_report(_kept_raw(spark, folder))


def new_repos_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repositories created per UTC day."""
    return activity.new_repos_per_day(_kept_raw(spark, folder))


def pr_actions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Pull-request actions (opened, closed, ...) per UTC day."""
    return activity.pr_actions_per_day(_kept_raw(spark, folder))


def org_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per organisation: distinct events, repositories, actors and latest login."""
    return activity.org_activity(_kept_raw(spark, folder))


# --- feed quality -------------------------------------------------------------


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once: copies, distinct versions, archives."""
    return quality.duplicate_event_report(read_raw_events(spark, folder))


def archive_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: rows, distinct ids and rows with a valid time."""
    return quality.archive_event_counts(read_raw_events(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per hours of lag between an event's hour and its archive's hour."""
    return quality.late_arrival_report(read_raw_events(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count per flattened raw column."""
    return quality.null_profile(read_raw_events(spark, folder))


def time_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw creation times classified as null, blank, valid or invalid."""
    return quality.time_format_report(read_raw_events(spark, folder))


# --- approximate --------------------------------------------------------------

def approx_distinct_actors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct actors per UTC day (HyperLogLog++, within 5%)."""
    return approx.approx_distinct_actors_per_day(_silver(spark, folder))


def approx_commits_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of listed commits per push."""
    return approx.approx_commits_quantiles(_silver(spark, folder))


def approx_arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of archive arrival lag in hours."""
    return approx.approx_arrival_lag_quantiles(quality.arrival_lags(read_raw_events(spark, folder)))


def approx_top_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Repository names holding at least 1% of silver rows, with counts."""
    return approx.approx_top_repos(_silver(spark, folder))


# --- sequences and graphs -------------------------------------------------------

def actor_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each actor's activity split into sessions at gaps over ``gap_seconds``."""
    out = sequence.sessions(_silver(spark, folder), "actor_id", "event_time", gap_seconds)
    return out.select("actor_id", "session_start", "session_end", "events")


def actor_login_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each actor's login, one per run of the same name."""
    return sequence.value_history(_silver(spark, folder), "actor_id", "actor_login", "event_time", "event_id")


def repo_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each repository's name, one per run of the same name."""
    return sequence.value_history(_silver(spark, folder), "repo_id", "repo_name", "event_time", "event_id")


def actor_repo_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of actors linked through shared repositories."""
    return graph.actor_repo_components(_silver(spark, folder))


def related_repos(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The repositories that share most stargazers with each one."""
    return related.related_repos(_silver(spark, folder), k)


def name_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Logins and repository names one character apart, renames left out."""
    return lookalikes.name_lookalikes(materialize(_silver(spark, folder).select("actor_id", "actor_login", "repo_id", "repo_name")))


def repo_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each repository sits in the graph of actors and repositories."""
    return cores.repo_core_numbers(_silver(spark, folder))


def fact_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the archive-line batch with the names that the landed events' histories hold for their time."""
    return as_of.fact_as_of(silver_build_from_lines(spark, folder), actor_login_history(spark, folder), repo_name_history(spark, folder))


def release_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Issues, stars and forks between each release of a repository and its next one."""
    return as_of.release_followup(_kept_raw(spark, folder))


def rolling_active_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts active in the 7 and 28 days up to each day, from stored daily summaries."""
    path = new_run_root(spark, "daily-actors")
    rolling.store_daily_actors(_silver(spark, folder), path)
    return rolling.rolling_active_actors(spark, path)


# --- raw archive lines ------------------------------------------------------------

def parse_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-blank raw line: whether it is one JSON object, and its string id."""
    return lines.parse_raw_lines(read_archive_lines(spark, folder))


def sample_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The first lines of the first archive, cut to 100 characters, with a JSON check."""
    return lines.sample_raw_lines(read_archive_lines(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines carrying each JSON field path with each JSON type."""
    return lines.schema_drift_report(read_archive_lines(spark, folder))


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf field path of the raw lines with one inferred data type."""
    return lines.infer_schema(read_archive_lines(spark, folder))


# --- download log and listings -------------------------------------------------

# The span of hourly archives this lake covers (UTC days, inclusive).
SPAN_FIRST_DAY = "2025-02-03"
SPAN_LAST_DAY = "2025-02-17"


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per download run: attempts that succeeded, failed, were interrupted, in total."""
    return ingest_log.ingest_report(read_fetch_log(spark, folder))


def resume_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Archives of the span that still need fetching, with attempts and last outcome."""
    archives = ingest_log.span_archives(spark, SPAN_FIRST_DAY, SPAN_LAST_DAY)
    return ingest_log.resume_fetch_plan(read_fetch_log(spark, folder), archives)


def archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive of the span: fetched, listed in bronze, landed events and lines."""
    archives = ingest_log.span_archives(spark, SPAN_FIRST_DAY, SPAN_LAST_DAY)
    return ingest_log.archive_coverage(archives, read_fetch_log(spark, folder), read_layer_listing(spark, folder),
                                       read_raw_events(spark, folder), read_archive_lines(spark, folder))


def list_layer_files(spark: SparkSession, folder: str, prefix: str = "lake/bronze/") -> DataFrame:
    """Data files under a layer prefix with their size in MiB."""
    return listing.list_layer_files(read_layer_listing(spark, folder), prefix)


def layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """File count and total MiB per lake layer."""
    return listing.layer_summary(spark, read_layer_listing(spark, folder))


# --- stored layers ----------------------------------------------------------------

def silver_build_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean landed events into silver, stored partitioned by event_date."""
    lake = Lake(new_run_root(spark, "silver-from-events"))
    return silver_build.build_silver_from_events(spark, read_raw_events(spark, folder), lake)


def silver_build_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw archive lines with the fixed schema, quarantine, clean and store silver."""
    lake = Lake(new_run_root(spark, "silver-from-lines"))
    return silver_build.build_silver_from_lines(spark, read_archive_lines(spark, folder), lake)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver, then the nine gold tables built from it; returns row counts."""
    lake = Lake(new_run_root(spark, "gold"))
    stored = silver_build.build_silver_from_events(spark, read_raw_events(spark, folder), lake)
    return gold_build_plan.build_gold(spark, stored, lake)


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the landed events, then the archive-line batch upserted into it."""
    lake = Lake(new_run_root(spark, "merge"))
    silver_build.build_silver_from_events(spark, read_raw_events(spark, folder), lake)
    return merge.merge_lines_into_silver(spark, read_archive_lines(spark, folder), lake)


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold built from the landed events, then refreshed for the archive-line batch merged into silver."""
    lake = Lake(new_run_root(spark, "gold-refresh"))
    silver_build.build_silver_from_events(spark, read_raw_events(spark, folder), lake)
    gold_refresh.start_gold(spark, lake)
    gold_refresh.merge_and_refresh(spark, read_archive_lines(spark, folder), lake)
    return gold_refresh.listed_summaries(spark, lake)


def export_silver_json(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Silver exported as JSON lines into a fresh folder, then read back."""
    out = new_run_root(spark, "silver-json")
    storage.export_json(_silver(spark, folder), out, single_file)
    return storage.read_json_lines(spark, out)


def parquet_round_trip(spark: SparkSession, folder: str, options: dict | None = None) -> DataFrame:
    """Silver written to a Parquet folder (replacing it) and read back."""
    out = new_run_root(spark, "silver-parquet")
    return storage.parquet_round_trip(spark, _silver(spark, folder), out, options or {"compression": "zstd"})


# --- forecasting ------------------------------------------------------------------

def hourly_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly history with expected counts and anomaly flags, plus the next day forecast."""
    return forecast.hourly_volume_forecast(_silver(spark, folder), read_raw_events(spark, folder))


# --- archive manifest -------------------------------------------------------------

def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every hourly archive url of the days the landed events cover, with its
    target name; the host is the one the download log fetched from."""
    days = (read_raw_events(spark, folder)
            .select(F.regexp_extract("source_file", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-", 1).alias("d"))
            .where(F.col("d") != "").distinct()
            .select(F.to_date("d").alias("day")))
    host = read_fetch_log(spark, folder).select(
        F.min(F.regexp_replace("url", "/[^/]*$", ""))).scalar()
    return bronze.manifest_for_days(days, host)


# Reference SQL (DuckDB) of ``fact_as_of`` over both inputs.
FACT_AS_OF_SQL = f"WITH facts AS ({silver_build.SILVER_BUILD_FROM_LINES_SQL}) {as_of.FACT_AS_OF_SQL}"
