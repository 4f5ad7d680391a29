"""Activity reports over silver: daily and hourly volumes, per-repository and
per-actor summaries, commits and pull requests.

All are hash aggregations with a map-side partial step, so a very busy actor
or repository is pre-aggregated on every task before any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.jsontext import strip_space
from hourglass.functions.times import iso_weekday, utc_date, utc_hour_of_day, utc_hour_start
from hourglass.operators.gold import ranked_top_k, top_k_per_group
from hourglass.operators.silver import KEPT_RAW_CTE_SQL, SILVER_CTE_SQL


def _rows():
    return F.count(F.lit(1))


def events_per_day_type(silver: DataFrame) -> DataFrame:
    return (silver.groupBy(utc_date("event_time").alias("event_date"), "event_type")
                  .agg(_rows().alias("total_events")))


def events_per_hour(silver: DataFrame) -> DataFrame:
    return silver.groupBy(utc_hour_start("event_time").alias("hour_start")).agg(_rows().alias("total_events"))


def weekday_hour_profile(silver: DataFrame) -> DataFrame:
    """Rows per ISO weekday (1 Monday) and UTC hour of day."""
    return (silver.groupBy(iso_weekday("event_time").alias("weekday"), utc_hour_of_day("event_time").alias("hour"))
                  .agg(_rows().alias("events")))


def distinct_actors_per_day(silver: DataFrame) -> DataFrame:
    """Exact distinct actors and rows per UTC day.

    The distinct count is planned as an aggregation on (day, actor) first,
    which collapses a busy actor to one row per task before the shuffle.
    """
    return (silver.groupBy(utc_date("event_time").alias("event_date"))
                  .agg(F.count_distinct("actor_id").alias("actors"), _rows().alias("events")))


def bot_activity_share(silver: DataFrame) -> DataFrame:
    """Per UTC day, rows by logins ending in the exact text ``[bot]``."""
    is_bot = F.coalesce(F.col("actor_login").endswith("[bot]"), F.lit(False))
    return (silver.groupBy(utc_date("event_time").alias("event_date"))
                  .agg(F.count_if(is_bot).alias("bot_events"), _rows().alias("total_events"))
                  .withColumn("share", F.col("bot_events") / F.col("total_events")))


def repo_activity_summary(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("repo_id").agg(
        _rows().alias("events"),
        F.count_distinct("actor_id").alias("actors"),
        F.count_if(F.col("event_type") == "PushEvent").alias("pushes"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event")))


def actor_repo_edges(silver: DataFrame) -> DataFrame:
    """Weighted bipartite edges: how often each actor acted on each repository."""
    return (silver.where(F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull())
                  .groupBy("actor_id", "repo_id")
                  .agg(_rows().alias("events"), F.min("event_time").alias("first_event"),
                       F.max("event_time").alias("last_event")))


def daily_growth_per_repo(silver: DataFrame, event_type: str, count: str, total: str) -> DataFrame:
    """Daily events of one type per repository and the running total.

    The running sum is a window over the already aggregated (repo, day) rows,
    so each repository's window holds at most one row per day.
    """
    daily = (silver.where((F.col("event_type") == event_type) & F.col("repo_id").isNotNull())
                   .groupBy("repo_id", utc_date("event_time").alias("event_date"))
                   .agg(_rows().alias(count)))
    w = Window.partitionBy("repo_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(total, F.sum(count).over(w).cast("long"))


def watch_growth_per_repo(silver: DataFrame) -> DataFrame:
    """Daily stars per repository and the running total."""
    return daily_growth_per_repo(silver, "WatchEvent", "stars", "total_stars")


def fork_growth_per_repo(silver: DataFrame) -> DataFrame:
    """Daily forks per repository and the running total, to set reuse beside attention."""
    return daily_growth_per_repo(silver, "ForkEvent", "forks", "total_forks")


def actor_active_days(silver: DataFrame) -> DataFrame:
    """Per actor: distinct active UTC days, first and last day, longest streak.

    A streak is a run of consecutive calendar days with activity.  The window
    runs over one row per (actor, day), so even the busiest account holds at
    most one row per day of the span.
    """
    days = (silver.where(F.col("actor_id").isNotNull())
                  .select("actor_id", utc_date("event_time").alias("d")).distinct())
    w = Window.partitionBy("actor_id").orderBy("d")
    islands = days.withColumn("_island", F.date_sub("d", F.row_number().over(w)))
    runs = islands.groupBy("actor_id", "_island").agg(F.count(F.lit(1)).alias("_len"),
                                                       F.min("d").alias("_from"), F.max("d").alias("_to"))
    return runs.groupBy("actor_id").agg(
        F.sum("_len").cast("long").alias("active_days"), F.min("_from").alias("first_day"),
        F.max("_to").alias("last_day"), F.max("_len").cast("long").alias("longest_streak"))


def login_collisions(silver: DataFrame) -> DataFrame:
    """Lower-cased logins held by two or more actor ids."""
    return (silver.where(F.col("actor_login").isNotNull() & F.col("actor_id").isNotNull())
                  .groupBy("actor_login").agg(F.count_distinct("actor_id").alias("actor_ids"))
                  .where(F.col("actor_ids") >= 2))


def top_repos_per_day(silver: DataFrame, k: int = 5) -> DataFrame:
    counts = (silver.groupBy(utc_date("event_time").alias("event_date"), "repo_name")
                    .agg(F.count("event_id").alias("total_events")))
    return (top_k_per_group(counts, ["event_date"], "repo_name", "total_events", k)
            .select("event_date", "rank", "repo_name", "total_events"))


def top_actors_per_type(silver: DataFrame, k: int = 3) -> DataFrame:
    counts = silver.groupBy("event_type", "actor_login").agg(F.count("event_id").alias("total_events"))
    return (top_k_per_group(counts, ["event_type"], "actor_login", "total_events", k)
            .select("event_type", "rank", "actor_login", "total_events"))


def push_commits(silver: DataFrame) -> DataFrame:
    """One row per listed commit, with its 1-based position in the list."""
    exploded = silver.where(F.col("commits").isNotNull()).select(
        "event_id", "push_id", F.posexplode("commits").alias("_pos", "_c"))
    return exploded.select(
        "event_id", "push_id", (F.col("_pos") + 1).cast("long").alias("position"),
        F.col("_c.sha").alias("sha"), F.col("_c.author.name").alias("author_name"),
        F.col("_c.author.email").alias("author_email"), F.col("_c.message").alias("message"))


def commit_authors_top(commits: DataFrame, k: int = 10) -> DataFrame:
    """Author emails (lower-cased, trimmed) with the most distinct commit hashes."""
    counts = (commits.groupBy(F.lower(strip_space("author_email")).alias("author_email"))
                     .agg(F.count_distinct("sha").alias("commits")))
    return ranked_top_k(counts, "author_email", "commits", k).select("rank", "author_email", "commits")


def commits_per_push_histogram(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("event_type") == "PushEvent")
                  .groupBy(F.array_size("commits").cast("long").alias("num_commits"))
                  .agg(_rows().alias("pushes")))


def truncated_push_report(kept_raw: DataFrame) -> DataFrame:
    """Pushes whose reported size exceeds the commits listed (NULL list = 0)."""
    listed = F.coalesce(F.array_size("payload.commits"), F.lit(0)).cast("long")
    return (kept_raw.where((F.col("type") == "PushEvent") & (F.col("payload.size") > listed))
                    .select(F.col("id").alias("event_id"), F.col("payload.size").alias("push_size"),
                            listed.alias("listed")))


def new_repos_per_day(kept_raw: DataFrame) -> DataFrame:
    """Distinct repositories created per UTC day (CreateEvent of ref type repository)."""
    created = kept_raw.where((F.col("type") == "CreateEvent") & (F.col("payload.ref_type") == "repository"))
    return (created.groupBy(utc_date("event_time").alias("event_date"))
                   .agg(F.count_distinct("repo.id").alias("created")))


def pr_actions_per_day(kept_raw: DataFrame) -> DataFrame:
    return (kept_raw.where(F.col("type") == "PullRequestEvent")
                    .groupBy(utc_date("event_time").alias("event_date"), F.col("payload.action").alias("action"))
                    .agg(_rows().alias("events")))


def push_branch_activity(kept_raw: DataFrame) -> DataFrame:
    """Pushes per repository, branch ref (as written; null is a group) and UTC day."""
    return (kept_raw.where((F.col("type") == "PushEvent") & F.col("repo.id").isNotNull())
                    .groupBy(F.col("repo.id").alias("repo_id"), F.col("payload.ref").alias("ref"),
                             utc_date("event_time").alias("event_date"))
                    .agg(_rows().alias("pushes")))


def issue_to_pr_ratio_per_repo(kept_raw: DataFrame) -> DataFrame:
    """Issues and pull requests opened per repository; the ratio is null without pull requests."""
    opened = kept_raw.where(F.col("type").isin("IssuesEvent", "PullRequestEvent")
                            & (F.col("payload.action") == "opened") & F.col("repo.id").isNotNull())
    return (opened.groupBy(F.col("repo.id").alias("repo_id"))
                  .agg(F.count_if(F.col("type") == "IssuesEvent").alias("issues_opened"),
                       F.count_if(F.col("type") == "PullRequestEvent").alias("prs_opened"))
                  .withColumn("ratio", F.when(F.col("prs_opened") > 0, F.col("issues_opened") / F.col("prs_opened"))))


def repo_bus_factor(silver: DataFrame) -> DataFrame:
    """Per repository: the fewest authors who together made half of its distinct commits.

    Authors with equally many commits are counted as one row before any are
    ranked, so a repository with very many authors is still a short list.
    """
    listed = (silver.where(F.col("repo_id").isNotNull()).select("repo_id", F.explode("commits").alias("c"))
                    .where(F.col("c.sha").isNotNull() & F.col("c.author.email").isNotNull())
                    .select("repo_id", F.lower(strip_space("c.author.email")).alias("author"), F.col("c.sha").alias("sha")))
    levels = (listed.distinct().groupBy("repo_id", "author").agg(_rows().alias("each"))
                    .groupBy("repo_id", "each").agg(_rows().alias("people")))
    repo = Window.partitionBy("repo_id")
    busier = repo.orderBy(F.desc("each")).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("each") * F.col("people")
    ranked = levels.select("repo_id", "each", made.alias("made"),
                           F.sum("people").over(repo).alias("authors"), F.sum(made).over(repo).alias("commits"),
                           F.coalesce(F.sum("people").over(busier), F.lit(0)).alias("people_before"),
                           F.coalesce(F.sum(made).over(busier), F.lit(0)).alias("made_before"))
    return (ranked.withColumn("missing", F.col("commits") - 2 * F.col("made_before"))
                  .where((F.col("missing") > 0) & (F.col("missing") <= 2 * F.col("made")))
                  .select("repo_id", "authors", "commits",
                          F.expr("people_before + (missing + 2 * each - 1) div (2 * each)").alias("bus_factor")))


def actor_retention(silver: DataFrame) -> DataFrame:
    """Of the actors first seen on a day, how many are active each number of days later."""
    days = silver.where(F.col("actor_id").isNotNull()).select("actor_id", utc_date("event_time").alias("day")).distinct()
    counts = (days.withColumn("cohort_date", F.min("day").over(Window.partitionBy("actor_id")))
                  .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_after")).agg(_rows().alias("actors")))
    first_day = F.when(F.col("days_after") == 0, F.col("actors"))
    return (counts.withColumn("cohort_size", F.max(first_day).over(Window.partitionBy("cohort_date")))
                  .withColumn("share", F.col("actors") / F.col("cohort_size")))


def org_activity(kept_raw: DataFrame) -> DataFrame:
    """Per organisation: distinct events, repositories and actors, latest login."""
    latest = F.max_by(F.lower("org.login"), F.struct("event_time", "id"))
    return (kept_raw.where(F.col("org.id").isNotNull())
                    .groupBy(F.col("org.id").alias("org_id"))
                    .agg(latest.alias("org_login"), F.count_distinct("id").alias("events"),
                         F.count_distinct("repo.id").alias("repos"), F.count_distinct("actor.id").alias("actors")))


def sample_events_by_type(silver: DataFrame, fraction: float = 0.1, seed: int = 17,
                          fractions: dict[str, float] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (or a per-type
    fraction from ``fractions``).

    The draw is a seeded 64-bit hash of the event id rather than ``rand()``, so
    it does not depend on row order or partitioning after a shuffle: the same
    seed and input always give the same rows.
    """
    u = F.xxhash64(F.lit(seed), F.col("event_id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    p = F.lit(float(fraction))
    if fractions:
        p = F.coalesce(F.create_map(*[x for t, f in fractions.items() for x in (F.lit(t), F.lit(float(f)))])[F.col("event_type")], p)
    return silver.where(u < p)


# Reference SQL (DuckDB, over gh_events) for the reports above.
EVENTS_PER_DAY_TYPE_SQL = SILVER_CTE_SQL + """
SELECT CAST(event_time AS DATE) AS event_date, event_type, count(*) AS total_events FROM silver GROUP BY 1, 2
"""

EVENTS_PER_HOUR_SQL = SILVER_CTE_SQL + """
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS total_events FROM silver GROUP BY 1
"""

WEEKDAY_HOUR_PROFILE_SQL = SILVER_CTE_SQL + """
SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS events
FROM silver GROUP BY 1, 2
"""

DISTINCT_ACTORS_PER_DAY_SQL = SILVER_CTE_SQL + """
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT actor_id) AS actors, count(*) AS events
FROM silver GROUP BY 1
"""

BOT_ACTIVITY_SHARE_SQL = SILVER_CTE_SQL + """
SELECT CAST(event_time AS DATE) AS event_date,
       count(*) FILTER (WHERE ends_with(actor_login, '[bot]')) AS bot_events, count(*) AS total_events,
       (count(*) FILTER (WHERE ends_with(actor_login, '[bot]')))::DOUBLE / count(*) AS share
FROM silver GROUP BY 1
"""

REPO_ACTIVITY_SUMMARY_SQL = SILVER_CTE_SQL + """
SELECT repo_id, count(*) AS events, count(DISTINCT actor_id) AS actors,
       count(*) FILTER (WHERE event_type = 'PushEvent') AS pushes,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM silver GROUP BY 1
"""

ACTOR_REPO_EDGES_SQL = SILVER_CTE_SQL + """
SELECT actor_id, repo_id, count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event
FROM silver WHERE actor_id IS NOT NULL AND repo_id IS NOT NULL GROUP BY 1, 2
"""

WATCH_GROWTH_PER_REPO_SQL = SILVER_CTE_SQL + """
SELECT repo_id, event_date, stars,
       CAST(sum(stars) OVER (PARTITION BY repo_id ORDER BY event_date) AS BIGINT) AS total_stars
FROM (SELECT repo_id, CAST(event_time AS DATE) AS event_date, count(*) AS stars
      FROM silver WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL GROUP BY 1, 2)
"""

LOGIN_COLLISIONS_SQL = SILVER_CTE_SQL + """
SELECT actor_login, count(DISTINCT actor_id) AS actor_ids FROM silver
WHERE actor_login IS NOT NULL AND actor_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT actor_id) >= 2
"""

TOP_REPOS_PER_DAY_SQL = SILVER_CTE_SQL + """
SELECT event_date, rank, repo_name, total_events FROM (
  SELECT event_date, repo_name, total_events,
         row_number() OVER (PARTITION BY event_date ORDER BY total_events DESC, repo_name ASC NULLS LAST) AS rank
  FROM (SELECT CAST(event_time AS DATE) AS event_date, repo_name, count(DISTINCT event_id) AS total_events
        FROM silver GROUP BY 1, 2)) WHERE rank <= 5
"""

TOP_ACTORS_PER_TYPE_SQL = SILVER_CTE_SQL + """
SELECT event_type, rank, actor_login, total_events FROM (
  SELECT event_type, actor_login, total_events,
         row_number() OVER (PARTITION BY event_type ORDER BY total_events DESC, actor_login ASC NULLS LAST) AS rank
  FROM (SELECT event_type, actor_login, count(DISTINCT event_id) AS total_events FROM silver GROUP BY 1, 2))
WHERE rank <= 3
"""

PUSH_COMMITS_CTE_SQL = SILVER_CTE_SQL + """,
push_commits AS (
  SELECT event_id, push_id, CAST(pos AS BIGINT) AS position, c.sha AS sha, c.author.name AS author_name,
         c.author.email AS author_email, c.message AS message
  FROM (SELECT event_id, push_id, unnest(commits) AS c, generate_subscripts(commits, 1) AS pos
        FROM silver WHERE commits IS NOT NULL))
"""

PUSH_COMMITS_SQL = PUSH_COMMITS_CTE_SQL + "SELECT * FROM push_commits"

COMMIT_AUTHORS_TOP_SQL = PUSH_COMMITS_CTE_SQL + """
SELECT rank, author_email, commits FROM (
  SELECT author_email, commits,
         row_number() OVER (ORDER BY commits DESC, author_email ASC NULLS LAST) AS rank
  FROM (SELECT lower(regexp_replace(author_email, '^\\s+|\\s+$', '', 'g')) AS author_email,
               count(DISTINCT sha) AS commits FROM push_commits GROUP BY 1))
WHERE rank <= 10
"""

COMMITS_PER_PUSH_HISTOGRAM_SQL = SILVER_CTE_SQL + """
SELECT CAST(len(commits) AS BIGINT) AS num_commits, count(*) AS pushes FROM silver
WHERE event_type = 'PushEvent' GROUP BY 1
"""

TRUNCATED_PUSH_REPORT_SQL = "WITH " + KEPT_RAW_CTE_SQL + """
SELECT id AS event_id, payload.size AS push_size, CAST(coalesce(len(payload.commits), 0) AS BIGINT) AS listed
FROM kept_raw WHERE type = 'PushEvent' AND payload.size > coalesce(len(payload.commits), 0)
"""

NEW_REPOS_PER_DAY_SQL = "WITH " + KEPT_RAW_CTE_SQL + """
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT repo.id) AS created FROM kept_raw
WHERE type = 'CreateEvent' AND payload.ref_type = 'repository' GROUP BY 1
"""

PR_ACTIONS_PER_DAY_SQL = "WITH " + KEPT_RAW_CTE_SQL + """
SELECT CAST(event_time AS DATE) AS event_date, payload.action AS action, count(*) AS events FROM kept_raw
WHERE type = 'PullRequestEvent' GROUP BY 1, 2
"""

ORG_ACTIVITY_SQL = "WITH " + KEPT_RAW_CTE_SQL + """
SELECT org.id AS org_id, lower(arg_max(org.login, (event_time, id))) AS org_login,
       count(DISTINCT id) AS events, count(DISTINCT repo.id) AS repos, count(DISTINCT actor.id) AS actors
FROM kept_raw WHERE org.id IS NOT NULL GROUP BY 1
"""

FORK_GROWTH_PER_REPO_SQL = SILVER_CTE_SQL + """
SELECT repo_id, event_date, forks,
       CAST(sum(forks) OVER (PARTITION BY repo_id ORDER BY event_date) AS BIGINT) AS total_forks
FROM (SELECT repo_id, CAST(event_time AS DATE) AS event_date, count(*) AS forks
      FROM silver WHERE event_type = 'ForkEvent' AND repo_id IS NOT NULL GROUP BY 1, 2)
"""

ACTOR_ACTIVE_DAYS_SQL = SILVER_CTE_SQL + """,
d AS (SELECT DISTINCT actor_id, CAST(event_time AS DATE) AS d FROM silver WHERE actor_id IS NOT NULL),
i AS (SELECT actor_id, d, d - CAST(row_number() OVER (PARTITION BY actor_id ORDER BY d) AS INTEGER) AS island FROM d),
r AS (SELECT actor_id, island, count(*) AS len, min(d) AS f, max(d) AS t FROM i GROUP BY 1, 2)
SELECT actor_id, CAST(sum(len) AS BIGINT) AS active_days, min(f) AS first_day, max(t) AS last_day,
       max(len) AS longest_streak
FROM r GROUP BY 1
"""

PUSH_BRANCH_ACTIVITY_SQL = "WITH " + KEPT_RAW_CTE_SQL + """
SELECT repo.id AS repo_id, payload.ref AS ref, CAST(event_time AS DATE) AS event_date, count(*) AS pushes
FROM kept_raw WHERE type = 'PushEvent' AND repo.id IS NOT NULL GROUP BY 1, 2, 3
"""

ISSUE_TO_PR_RATIO_PER_REPO_SQL = "WITH " + KEPT_RAW_CTE_SQL + """
SELECT repo_id, issues_opened, prs_opened, issues_opened::DOUBLE / nullif(prs_opened, 0) AS ratio FROM (
  SELECT repo.id AS repo_id, count(*) FILTER (WHERE type = 'IssuesEvent') AS issues_opened,
         count(*) FILTER (WHERE type = 'PullRequestEvent') AS prs_opened
  FROM kept_raw WHERE payload.action = 'opened' AND repo.id IS NOT NULL GROUP BY 1)
WHERE issues_opened + prs_opened > 0
"""

REPO_BUS_FACTOR_SQL = SILVER_CTE_SQL + """,
listed AS (SELECT repo_id, unnest(commits) AS c FROM silver WHERE repo_id IS NOT NULL),
made AS (SELECT repo_id, lower(regexp_replace(c.author.email, '^\\s+|\\s+$', '', 'g')) AS author, count(DISTINCT c.sha) AS n
         FROM listed WHERE c.sha IS NOT NULL AND c.author.email IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT repo_id, n, row_number() OVER w AS place, sum(n) OVER w AS so_far, sum(n) OVER (PARTITION BY repo_id) AS total
           FROM made WINDOW w AS (PARTITION BY repo_id ORDER BY n DESC, author ROWS UNBOUNDED PRECEDING))
SELECT repo_id, count(*) AS authors, CAST(max(total) AS BIGINT) AS commits,
       min(place) FILTER (WHERE 2 * so_far >= total) AS bus_factor
FROM ranked GROUP BY 1
"""

ACTOR_RETENTION_SQL = SILVER_CTE_SQL + """,
days AS (SELECT DISTINCT actor_id, CAST(event_time AS DATE) AS day FROM silver WHERE actor_id IS NOT NULL),
firsts AS (SELECT actor_id, min(day) AS cohort_date FROM days GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_after, count(*) AS actors, cohort_size,
       count(*)::DOUBLE / cohort_size AS share
FROM days JOIN firsts USING (actor_id) JOIN sizes USING (cohort_date) GROUP BY cohort_date, day, cohort_size
"""
