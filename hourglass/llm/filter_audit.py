"""How text filters overlap: what each removes, alone and in every order.

Filters are judged on all documents at once, whatever another filter would have
removed.  Each failure is one bit of a document's mask, and everything else
follows from counting equal masks: a filter removes the documents whose mask
holds its bit and none of an earlier filter's.  So all orders are compared after
one pass over the texts.

The last filter finds repeated texts: a document fails if another with the same
text and a smaller id exists.  Hashes name the texts that may be repeated, and
only those are compared in full, each group with its one smallest id, so copies
are never paired with each other.
"""

import json
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.joins import if_small
from hourglass.plans.lake import materialize

REPEATED = "E"


def text_failures(text: str) -> dict[str, Column]:
    """Conditions under which a text fails each filter.

    A: under 50 words; B: under 65 % of the words are different; C: over 5 % of
    the characters are capital letters A-Z; D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.char_length(text), "D": F.col(text).rlike(r"[#$%&*|]")}


def repeated_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``known`` whose text some smaller id has too.

    ``texts`` has the columns id, hash and text, and ``known`` id, hash and any others.
    """
    suspects = known.groupBy("hash").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    suspects = if_small(materialize(suspects.select("hash")))
    compared = texts.join(suspects, "hash", "left_semi")
    earlier = compared.groupBy("hash", "text").agg(F.min("id").alias("earlier"))
    later, earlier = compared.alias("later"), earlier.alias("earlier")
    same = (F.col("later.hash") == F.col("earlier.hash")) & (F.col("later.text") == F.col("earlier.text"))
    return later.join(earlier, same & (F.col("earlier.earlier") < F.col("later.id")), "left_semi").drop("text")


def audit_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "source") -> DataFrame:
    """One row per part, order of all filters and step in that order.

    ``labels`` has the id column, ``quality`` and ``toxic``.  Counts per row:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but
    are gone), ``unique_fails`` (fail its filter only), ``good_lost`` and
    ``toxic_lost`` (removed here with quality or toxic 1) and ``shapley`` (what its
    filter removes, summed over all orders).  Null texts and parts are empty.
    Repeated rows count each; a row without an id never repeats another, and
    repeated labels count once.  Other columns are ignored.  A table without
    rows has no parts and gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(part_column, F.lit("")).alias("part"),
                        text.alias("text"), F.xxhash64(text).alias("hash"))
    failures = text_failures("text")
    letters = [*failures, REPEATED]
    bit = {letter: 1 << k for k, letter in enumerate(letters)}
    failed = reduce(Column.__add__, (F.when(fails, bit[letter]).otherwise(0) for letter, fails in failures.items()))
    judged = materialize(texts.select("id", "part", "hash", failed.alias("mask"), F.lit(1).alias("rows")))
    repeated = repeated_texts(texts, judged).select("id", "part", "hash", F.lit(bit[REPEATED]).alias("mask"), F.lit(0).alias("rows"))
    masks = judged.unionByName(repeated).groupBy("id", "part", "hash").agg(F.bit_or("mask").alias("mask"), F.sum("rows").alias("rows"))

    labelled = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    combinations = masks.join(labelled, "id", "left").groupBy("part", "mask").agg(
        F.sum("rows").alias("n"), F.sum(F.col("rows") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("rows") * F.coalesce("toxic", F.lit(0))).alias("toxic"))
    # at most one entry for each mask
    parts = combinations.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return _steps(parts, letters, bit)


def _steps(parts: DataFrame, letters: list[str], bit: dict[str, int]) -> DataFrame:
    """Every step of every order, counted from each part's masks."""
    steps = [{"filter_order": "".join(order), "step": step + 1, "own": bit[letter], "before": sum(map(bit.get, order[:step]))}
             for order in permutations(letters) for step, letter in enumerate(order)]
    plan = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    each = parts.select("part", "masks", F.inline(plan))

    def total(of, where) -> Column:
        chosen = F.transform(F.filter("masks", where), of)
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda a, b: a + b)

    fails = lambda m: m["mask"].bitwiseAND(F.col("own")) != 0
    gone = lambda m: m["mask"].bitwiseAND(F.col("before")) != 0
    removed = lambda m: fails(m) & ~gone(m)
    # of the orders of all filters, each failing one comes first of them equally often
    share = lambda m: m["n"] * F.call_function("div", F.lit(factorial(len(letters))), F.bit_count(m["mask"]))
    count = lambda m: m["n"]
    return each.select(
        "part", "filter_order", "step",
        total(count, lambda m: ~gone(m) & ~fails(m)).alias("kept"), total(count, removed).alias("removed"),
        total(count, lambda m: fails(m) & gone(m)).alias("redundant"),
        total(count, lambda m: m["mask"] == F.col("own")).alias("unique_fails"),
        total(lambda m: m["good"], removed).alias("good_lost"), total(lambda m: m["toxic"], removed).alias("toxic_lost"),
        total(share, fails).alias("shapley"))


def document_filter_audit(spark, folder: str) -> DataFrame:
    """The audit of all documents by source."""
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    return audit_filters(read("documents"), read("labels"))
