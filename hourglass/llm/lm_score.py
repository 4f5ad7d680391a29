"""Document likelihoods under a word-frequency and a recurrent language model.

Word counts come from all training documents.  The most frequent words are
broadcast in a table of bounded size; the rest of each document's words meet
their counts in a shuffled join.  The recurrent model predicts its vocabulary
and one mark for all other words, whose share is then divided by their
frequencies.  Both models thus spread probability over the same tokens: each
training word, and any word that training documents lack.

The recurrent model learns from every training document.  In each round the
workers train copies of it on their own share of the documents, and the mean of
the copies, weighted by words, begins the next round.  Only that mean reaches
the driver; its size does not depend on the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.arrays import text_buffer, text_slices, word_hashes
from hourglass.llm.recurrent import RecurrentModel, document_scores, new_model, train
from hourglass.plans.lake import materialize

END = np.uint64(0x0E4DD0C5)
FREQUENT_WORDS = 1 << 17
CLASSES, PER_CLASS, STATE = 32, 32, 16
SLICE_BYTES = 16 << 20
ROUNDS, RATE = 4, 0.01
# Words that are worth a worker of their own, and words that a worker reads at once.
WORKER_WORDS, CHUNK_WORDS = 2_000_000, 1_000_000
WEIGHT_PARTS = 64


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``END``, and where texts begin."""
    words, first = word_hashes(*text_buffer(texts))
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def score_documents(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row with its likelihoods in base 10 logarithms.

    Tokens are the words, A-Z in lower case, and one end.  Columns: the id,
    ``training`` (a null condition is false), ``n_tokens``, ``n_known`` (tokens
    that training documents hold), ``train_tokens``, ``base_score`` (from word
    frequencies, each count raised by a half) and ``score`` (recurrent model).
    Null texts are empty.  Both models learn from all training documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words, counts = np.unique(_tokens(part["text"])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    learned = texts.where("training").select("text")
    counts = materialize(learned.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    frequent = _frequent_words(counts)
    table = _frequent_table(frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64))
    models = spark.sparkContext.broadcast((table, _fit(learned, table, totals.tokens)))
    scale = totals.tokens + 0.5 * (totals.words + 1)
    # the same sum over the words outside the recurrent model's vocabulary
    inside = table[2] > 0
    outside = max(scale - table[1][inside].sum() - 0.5 * inside.sum(), 0.5)
    divided = float(np.log10(scale / outside))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, found, ids), recurrent = models.value
        base = np.log10((found + 0.5) / scale)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                tokens, bounds = _tokens(part["text"])
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                hit = known[at] == tokens
                words = np.where(hit, ids[at], 0)
                sums = lambda values: np.add.reduceat(values, bounds[:-1]) if len(tokens) else np.zeros(0)
                other = np.where(hit, base[at] + divided, divided)
                value = document_scores(recurrent, words, bounds) / np.log(10) + sums(np.where(words == 0, other, 0))
                rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sums(~hit * 1))]).astype(np.int32),
                                                tokens[~hit].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["training"], pa.array(np.diff(bounds)), pa.array(sums(hit * 1).astype(np.int64)),
                     pa.array(sums(np.where(hit, base[at], 0)).astype(float)), pa.array(value), rare],
                    ["id", "training", "n_tokens", "known", "base", "score", "rare"])

    id_type = dict(texts.dtypes)["id"]
    scored = materialize(texts.mapInArrow(score, f"id {id_type}, training boolean, n_tokens long, known long, base double, "
                                                 "score double, rare array<long>")
                              .withColumn("row", F.monotonically_increasing_id()))
    others = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
                    .agg(F.count("n").alias("more"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(scale))).alias("rest")))
    return scored.drop("rare").join(others, "row", "left").select(
        F.col("id").alias(id_column), "training", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        *((F.col(own) + F.coalesce("rest", F.lit(0.0))).alias(name) for own, name in (("base", "base_score"), ("score", "score"))))


def _frequent_words(counts: DataFrame) -> pd.DataFrame:
    """The most frequent words, at most ``FREQUENT_WORDS``, in falling order.

    Words are first counted by their level, a sixteenth of a doubling in ``n``.
    Only levels that fit as a whole are read, so the driver never receives more.
    """
    leveled = counts.withColumn("level", F.floor(F.log2("n") * 16))
    sizes = leveled.groupBy("level").agg(F.count("*").alias("words")).toPandas().sort_values("level", ascending=False)
    fitting = sizes["level"][sizes["words"].cumsum() <= FREQUENT_WORDS]
    chosen = leveled.where(F.col("level") >= min(fitting.tolist(), default=16 * 64))
    return chosen.select("word", "n").toPandas().sort_values(["n", "word"], ascending=[False, True])


def _frequent_table(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes in order, their counts and model ids (0: outside its vocabulary, 1: end)."""
    words = words.view(np.uint64)
    counts = np.append(counts[words != END], counts[words == END].sum())
    words = np.append(words[words != END], END)
    ids = np.arange(2, len(words) + 2)
    ids[ids >= CLASSES * PER_CLASS] = 0
    ids[-1] = 1
    order = np.argsort(words)
    return words[order], counts[order], ids[order]


def _fit(learned: DataFrame, table: tuple[np.ndarray, np.ndarray, np.ndarray], total: int) -> RecurrentModel:
    """The recurrent model, trained on every ``text`` of ``learned``, which hold ``total`` tokens."""
    context = learned.sparkSession.sparkContext
    lookup = context.broadcast((table[0], table[2]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids = lookup.value
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                tokens, bounds = _tokens(part["text"])
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                words = np.where(known[at] == tokens, ids[at], 0).astype(np.uint16)
                cuts = bounds[np.arange(ROUNDS + 1) * part.num_rows // ROUNDS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(ROUNDS)), pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["round", "words"])

    frequencies = np.bincount(table[2], table[1], CLASSES * PER_CLASS)
    frequencies[0] = max(total - frequencies[1:].sum(), 1)
    model = new_model(frequencies, CLASSES, STATE)
    coded = materialize(learned.mapInArrow(encode, "round long, words binary")).coalesce(max(1, total // WORKER_WORDS))
    for turn in range(ROUNDS):
        model = _train_round(coded.where(F.col("round") == turn).select("words"), model, RATE * (1 - turn / ROUNDS))
    return model


def _train_round(coded: DataFrame, model: RecurrentModel, rate: float) -> RecurrentModel:
    """The mean of the copies that every partition trains on its own word ids."""
    begin = coded.sparkSession.sparkContext.broadcast(model)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, size = [], 0
        for batch in batches:
            for row in batch["words"]:
                held.append(np.frombuffer(row.as_buffer(), np.uint16))
                size += len(held[-1])
                if size >= CHUNK_WORDS:
                    yield np.concatenate(held)
                    held, size = [], 0
        if size:
            yield np.concatenate(held)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = RecurrentModel(**{name: value.copy() for name, value in vars(begin.value).items()})
        if words := train(own, chunks(batches), rate):
            parts = np.array_split(np.concatenate([v.ravel() for v in vars(own).values()]), WEIGHT_PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(WEIGHT_PARTS)), pa.array([words] * WEIGHT_PARTS),
                                              pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "words", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for part, words, weights in zip(batch["part"].to_pylist(), batch["words"].to_pylist(), batch["weights"]):
                n, total = sums.get(part, (0, 0.0))
                sums[part] = n + words, total + words * np.frombuffer(weights.as_buffer(), np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(
            [(total / n).astype(np.float32).tobytes() for n, total in sums.values()], pa.binary())], ["part", "weights"])

    means = (coded.mapInArrow(learn, "part long, words long, weights binary").repartition("part")
                  .mapInArrow(add, "part long, weights binary").collect())
    if not means:
        return model
    flat = np.frombuffer(b"".join(bytes(r.weights) for r in sorted(means, key=lambda r: r.part)), np.float32)
    cuts = np.cumsum([v.size for v in vars(model).values()])[:-1]
    return RecurrentModel(**{name: new.reshape(old.shape).copy()
                             for (name, old), new in zip(vars(model).items(), np.split(flat, cuts))})


def document_likelihoods(spark, folder: str) -> DataFrame:
    """All documents scored by models of the documents outside the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
