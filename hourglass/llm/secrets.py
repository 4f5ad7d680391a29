"""Secrets in texts, scanned once per content and rule version.

Every version of a text is addressed by the digest of its content.  A ledger
records which contents were scanned under which version of each rule, and what
was found.  A run scans only contents that the ledger lacks under a current
rule version, adds them, and joins the findings to every path with that
content.  So copies, unchanged files and reruns cost no scan.

Findings are written before the record that a content was scanned; a run that
stops between the two scans again, and repeated findings are read as one.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.plans.lake import materialize, new_run_root


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)

SCANNED = "content binary, kind string, version int"
FINDINGS = SCANNED + ", start int, end int"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A ledger table, empty before the first run has written it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _spans(texts: DataFrame, rule: Rule) -> DataFrame:
    """One row per match of a rule: where it begins and ends, in code points.

    The text between matches and the matches themselves alternate, so running
    sums of their lengths give the places.
    """
    pattern = F.lit(rule.pattern)
    lengths = lambda parts: F.transform(parts, lambda part: F.char_length(part))
    matched = texts.withColumn("hits", F.regexp_extract_all("text", pattern, F.lit(0))).where(F.size("hits") > 0)
    parts = matched.select("content", F.posexplode(F.arrays_zip(
        lengths(F.split("text", rule.pattern, -1)).alias("gap"), lengths(F.col("hits")).alias("hit"),
        lengths(F.regexp_extract_all("text", pattern, F.lit(rule.group))).alias("value"))).alias("at", "part"))
    parts = parts.dropDuplicates(["content", "at"])  # of repeated rows
    end = F.sum(F.col("part.gap") + F.col("part.hit")).over(Window.partitionBy("content").orderBy("at"))
    return (parts.where("part.hit IS NOT NULL").withColumn("end", end.cast("int"))
                 .where(F.col("part.value") >= rule.least)
                 .select("content", F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                         (F.col("end") - F.col("part.hit")).alias("start"), "end"))


def scan_versions(versions: DataFrame, ledger: str, path_column: str = "doc_id", text_column: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of every row: its path, ``content`` digest and ``findings``.

    ``findings`` is an array of (start, rank, kind, end) in order of start,
    then of the rules; ends are exclusive and null texts are empty.  ``ledger``
    is a folder on storage that all executors share; new contents are added.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = versions.select(F.col(path_column).alias("path"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    paths = materialize(texts.select("path", "content"))
    current = reduce(lambda a, b: a | b, ((F.col("kind") == r.kind) & (F.col("version") == r.version) for r in rules))
    scanned = _read(spark, f"{ledger}/scanned", SCANNED).where(current)
    known = scanned.groupBy("content").agg(F.collect_set("kind").alias("kinds"))
    contents = paths.groupBy("content").agg(F.min(F.struct("path")).alias("first"))
    due = F.array_except(F.array(*(F.lit(r.kind) for r in rules)), F.coalesce("kinds", F.array().cast("array<string>")))
    unseen = materialize(contents.join(known, "content", "left")
                                 .select("content", F.col("first.path").alias("path"), due.alias("due")).where(F.size("due") > 0))

    chosen = texts.withColumnRenamed("content", "digest").join(
        unseen.hint("shuffle_hash"), F.col("digest").eqNullSafe(F.col("content")) & texts["path"].eqNullSafe(unseen["path"]))
    found = [_spans(chosen.where(F.array_contains("due", r.kind)).select("content", "text"), r) for r in rules]
    reduce(DataFrame.unionByName, found).write.mode("append").parquet(f"{ledger}/findings")
    (unseen.select("content", F.explode("due").alias("kind"))
           .join(F.broadcast(spark.createDataFrame([(r.kind, r.version) for r in rules], "kind string, version int")), "kind")
           .select("content", "kind", "version").write.mode("append").parquet(f"{ledger}/scanned"))

    rank = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind")).cast("int")
    findings = (_read(spark, f"{ledger}/findings", FINDINGS).where(current).distinct()
                .groupBy("content").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("findings")))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return (paths.join(findings, "content", "left")
                 .select(F.col("path").alias(path_column), "content", F.coalesce("findings", empty).alias("findings")))


def mask_secrets(docs: DataFrame, findings: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with every finding in their text replaced by ``<kind>``.

    ``findings`` is the result of ``scan_versions`` for the same documents.  Rows
    with one id and different texts are versions, each masked by its own findings.
    Where findings overlap, the part not yet replaced is covered by the later
    one's mark.  Documents without findings stay as they are.
    """
    hit = findings.where(F.size("findings") > 0).select(F.col(id_column).alias("__id"), F.col("content").alias("__content"), "findings").distinct()
    sizes = F.size("findings")
    reached = lambda i: F.array_max(F.transform(F.slice("findings", 1, i), lambda f: f["end"]))
    begin = lambda i: F.when(i == 0, F.lit(0)).otherwise(reached(i))
    kept = F.transform(F.sequence(F.lit(0), sizes), lambda i: F.concat(
        F.substring(F.col(text_column), begin(i) + 1, F.greatest(F.lit(0), F.coalesce(F.get("findings", i)["start"], F.char_length(text_column)) - begin(i))),
        F.coalesce(F.concat(F.lit("<"), F.get("findings", i)["kind"], F.lit(">")), F.lit(""))))
    masked = F.when(F.col("findings").isNotNull(), F.array_join(kept, "")).otherwise(F.col(text_column))
    content = F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256))
    joined = docs.join(hit, (F.col(id_column) == F.col("__id")) & (content == F.col("__content")), "left")
    return joined.select(*(masked.alias(c) if c == text_column else F.col(c) for c in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document, scanned into a new ledger."""
    found = scan_versions(spark.read.parquet(f"{folder}/documents.parquet"), new_run_root(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    counted = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    counts = [counted(r.kind).alias(f"n_{r.kind}") for r in RULES]
    return (found.withColumn("spans", spans)
                 .select("doc_id", *counts, F.sha2("spans", 256).alias("base_sha256"), "spans"))
