"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and decides over all documents that the
one before kept; its result is stored as Parquet and read again, so a stage is
computed once and a lost executor repeats tasks of one stage only.

1. Documents without an identifiable main language go.
2. Of each group of near duplicates, the document with the smallest id stays.
3. Documents that hold a benchmark passage go.
4. Secrets inside texts are replaced by a mark of their kind.
5. Texts become token sequences of power-of-two lengths.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.decontaminate import benchmark_overlaps
from hourglass.llm.language import UNDETERMINED, infer_languages, train_language_model
from hourglass.llm.packing import pack_documents
from hourglass.llm.secrets import mask_secrets, scan_versions
from hourglass.llm.similarity import near_duplicate_classes
from hourglass.plans.lake import new_run_root

# Below this share of words, no language is a document's main one.
LEAST_LANGUAGE_SHARE = 0.4


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which one language holds a large part of the words."""
    found = infer_languages(docs, train_language_model(docs))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return kept.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8."""
    classes = near_duplicate_classes(docs)
    surplus = classes.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def replace_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets replaced and ``n_chars`` brought up to date."""
    masked = mask_secrets(docs, scan_versions(docs, new_run_root(spark, "secret-ledger")))
    return masked.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per training sequence, with its token ids."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the stored sequences."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), new_run_root(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
