"""Benchmark passages in documents, found by spaced seeds.

A seed is the hash of a few words at fixed distances; the words between them
are ignored.  Several such masks run over every position of every text, so a
passage in which single words were replaced still shares seeds with the
benchmark.  The words aligned by a hit are then compared one by one, and every
window that holds a hit is judged.

Every text is read whole.  The seeds of the benchmark are broadcast only after
their number has been checked; a larger benchmark is joined by shuffling.
Texts are joined again only for documents with hits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.joins import if_small
from hourglass.plans.lake import materialize

# Places of the words that each mask hashes.  Wherever a fifth of 9 to 25 words
# are replaced, one of these masks still meets equal words only.
MASKS = ((0, 1, 2, 4, 7), (0, 3, 4, 5, 7), (0, 4, 5, 6, 7), (0, 1, 3, 4, 7))
SPAN = 8
LEAST_WORDS = 9


def _word_codes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seed_rows(texts: DataFrame, key: str, position: str) -> DataFrame:
    """One row per mask and position of each text's ``codes``.

    The codes are laid beside copies of themselves moved by 1 to ``SPAN`` - 1
    places, so each row holds a whole span and its seeds are plain expressions.
    """
    shifted = [F.slice("codes", p + 1, F.greatest(F.size("codes"), F.lit(1))).alias(f"c{p}") for p in range(SPAN)]
    spans = (texts.where(F.size("codes") >= SPAN).select(key, F.posexplode(F.arrays_zip(*shifted)).alias(position, "span"))
                  .where(f"span.c{SPAN - 1} IS NOT NULL"))
    seeds = [F.xxhash64(F.lit(k), *(F.col(f"span.c{p}") for p in mask)) for k, mask in enumerate(MASKS)]
    return spans.select(key, position, F.explode(F.array(*seeds)).alias("seed"))


def _best_window(same: Column, size: Column) -> Column:
    """The most ones in ``size`` consecutive places of ``same``, and minus the first start of such a window."""
    steps = F.zip_with(same, F.concat(F.array_repeat(F.lit(0), size), same), lambda enters, leaves: F.coalesce(enters, F.lit(0)) - leaves)
    top = lambda equal, start: F.struct(equal.alias("equal"), (-F.greatest(start, F.lit(0))).alias("before"))
    state = lambda start, equal, best: F.struct(start.alias("start"), equal.alias("equal"), best.alias("best"))
    return F.aggregate(steps, state(F.lit(1) - size, F.lit(0), top(F.lit(0), F.lit(0))), lambda now, step: state(
        now["start"] + 1, now["equal"] + step, F.greatest(now["best"], top(now["equal"] + step, now["start"]))), lambda now: now["best"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_id_column: str = "item_id", item_text_column: str = "text",
                       window_words: int = 25, percent: int = 80) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    They share one if ``window_words`` consecutive aligned words (the whole
    item, if it is shorter) agree in at least ``percent`` of the places.
    Columns: both ids, ``words_compared`` and ``words_equal`` of the best
    window, and ``first_word``, the passage's first word in the document.
    Null texts, null ids and items of fewer than nine words match nothing.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    items = materialize(benchmark.where(F.col(item_id_column).isNotNull() & F.col(item_text_column).isNotNull())
                                 .select(F.col(item_id_column).alias("item"), _word_codes(F.col(item_text_column)).alias("codes"))
                                 .where(F.size("codes") >= LEAST_WORDS).distinct())
    seeds = materialize(_seed_rows(items, "item", "item_at").distinct())
    hits = (_seed_rows(texts.select("doc", _word_codes(F.col("text")).alias("codes")), "doc", "doc_at")
            .join(if_small(seeds), "seed"))
    # all words that share a window with a hit, once for each way to align document and item
    lengths = items.select("item", F.size("codes").alias("item_words")).distinct()
    size = F.least(F.lit(window_words), F.col("item_words"))
    aligned = (hits.groupBy("doc", "item", (F.col("doc_at") - F.col("item_at")).alias("shift"))
                   .agg(F.min("item_at").alias("first"), F.max("item_at").alias("last")))
    windows = materialize(aligned.join(if_small(lengths), "item").select(
        "doc", "item", "shift", size.alias("compared"), F.greatest(F.lit(0), F.col("first") + SPAN - size).alias("item_from"),
        F.least(F.col("item_words"), F.col("last") + size).alias("item_to")))
    wanted = windows.select("doc").distinct()
    found = texts.join(if_small(wanted), "doc", "left_semi").select("doc", _word_codes(F.col("text")).alias("doc_codes"))
    same = F.transform(F.sequence("item_from", F.col("item_to") - 1), lambda at: F.coalesce(
        (F.get("codes", at) == F.get("doc_codes", at + F.col("shift"))).cast("int"), F.lit(0)))
    begin = F.col("item_from") + F.col("shift") - F.col("top.before")
    best = F.struct((F.col("top.equal") / F.col("compared")).alias("share"), "top.equal", "compared", (-begin).alias("before"))
    return (windows.join(if_small(items), "item").join(found, "doc")
                   .withColumn("top", _best_window(same, F.col("compared")))
                   .where(F.col("top.equal") * 100 >= F.col("compared") * percent)
                   .groupBy("doc", "item").agg(F.max(best).alias("best"))
                   .select(F.col("doc").alias(id_column), F.col("item").alias(item_id_column),
                           F.col("best.compared").alias("words_compared"), F.col("best.equal").alias("words_equal"),
                           F.greatest(-F.col("best.before"), F.lit(0)).alias("first_word")))


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
