"""Names that differ from another one by a single character.

No name is compared with all others.  Each name is listed with every one of its
characters left out.  Two names of equal length that become the same text without
the character at the same place differ in that character only, and a name that
equals another one without some character lacks just that one.  So every match of
these joins is a result.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.silver import SILVER_CTE_SQL
from hourglass.plans.lake import materialize

KINDS = {"login": ("actor_id", "actor_login"), "repo": ("repo_id", "repo_name")}


def one_edit_apart(names: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct texts (column ``name``) that one inserted, deleted or replaced character turns into each other."""
    length = F.char_length("name")
    cut = F.transform(F.when(length > 0, F.sequence(F.lit(1), length)), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring("name", 1, i - 1), F.substring(F.col("name"), i + 1, length)).alias("rest")))
    gaps = names.select("name", F.explode(cut).alias("cut")).select("name", "cut.place", "cut.rest")
    one, two = gaps.alias("one"), gaps.alias("two")
    replaced = one.join(two, (F.col("one.rest") == F.col("two.rest")) & (F.col("one.place") == F.col("two.place"))
                        & (F.col("one.name") < F.col("two.name"))).select(F.col("one.name").alias("a"), F.col("two.name").alias("b"))
    shorter = names.select(F.col("name").alias("rest"))
    inserted = gaps.select("name", "rest").distinct().join(shorter, "rest").select(F.least("name", "rest").alias("a"), F.greatest("name", "rest").alias("b"))
    return replaced.unionByName(inserted)


def name_lookalikes(silver: DataFrame) -> DataFrame:
    """Lookalike logins and repository names, the one with more events first (``name``).

    Names that one account or repository has held both are renames and left out.
    """
    return reduce(DataFrame.unionByName, (_lookalikes(silver, kind, *columns) for kind, columns in KINDS.items()))


def _lookalikes(silver: DataFrame, kind: str, key: str, name: str) -> DataFrame:
    held = materialize(silver.where(F.col(name).isNotNull()).groupBy(F.col(key).alias("id"), F.col(name).alias("name"))
                             .agg(F.count(F.lit(1)).alias("events")))
    names = materialize(held.groupBy("name").agg(F.sum("events").alias("events")))
    pairs = materialize(one_edit_apart(names.select("name")))
    holder = lambda end: held.where("id IS NOT NULL").select("id", F.col("name").alias(end))
    renames = pairs.join(holder("a"), "a").join(holder("b"), ["id", "b"]).select("a", "b").distinct()
    count = lambda end: names.select(F.col("name").alias(end), F.col("events").alias(f"{end}_events"))
    kept = pairs.join(renames, ["a", "b"], "left_anti").join(count("a"), "a").join(count("b"), "b")
    swap = F.col("b_events") > F.col("a_events")
    first = lambda x, y, alias: F.when(swap, F.col(y)).otherwise(F.col(x)).alias(alias)
    return kept.select(F.lit(kind).alias("kind"), first("a", "b", "name"), first("b", "a", "lookalike"),
                       first("a_events", "b_events", "name_events"), first("b_events", "a_events", "lookalike_events"))


def _lookalikes_sql(kind: str, key: str, name: str) -> str:
    return f"""
SELECT '{kind}' AS kind, a.name, b.name AS lookalike, a.events AS name_events, b.events AS lookalike_events
FROM (SELECT {name} AS name, count(*) AS events FROM silver WHERE {name} IS NOT NULL GROUP BY 1) a
JOIN (SELECT {name} AS name, count(*) AS events FROM silver WHERE {name} IS NOT NULL GROUP BY 1) b
  ON abs(length(a.name) - length(b.name)) <= 1 AND (a.events > b.events OR (a.events = b.events AND a.name < b.name))
 AND levenshtein(a.name, b.name) = 1
WHERE NOT EXISTS (SELECT 1 FROM silver x JOIN silver y ON x.{key} = y.{key} WHERE x.{name} = a.name AND y.{name} = b.name)
"""


# Reference SQL (DuckDB, over gh_events): names of similar length compared with each other.
NAME_LOOKALIKES_SQL = SILVER_CTE_SQL + "UNION ALL".join(_lookalikes_sql(kind, *columns) for kind, columns in KINDS.items())
