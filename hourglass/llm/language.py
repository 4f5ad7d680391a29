"""Language mixtures of documents.

A document is taken as words drawn from several languages.  Each word has a
likelihood under every language, from the byte n-grams inside it, and
expectation-maximisation finds the shares of the languages that explain the
document best.  Which languages a document holds is chosen by penalised
likelihood: a further language must explain the words better by more than its
cost of half the logarithm of the word count.

The model is a table of fixed size per language, fitted on a bounded sample of
labelled texts and broadcast.  Prediction is one pass over the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.arrays import LOWER, text_buffer, text_slices

UNDETERMINED = "und"
NGRAM_BYTES = 4
SLOTS = 1 << 18
EM_STEPS = 12

_SPACE = 0x20
_BYTES = LOWER.copy()
_BYTES[[b for b in range(128) if not chr(b).isalpha()]] = _SPACE


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihood[l]`` holds log probabilities of n-gram slots in ``languages[l]``."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray


def _ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram slots of all texts, where each word's begin, and each text's first word.

    A word is a run of letters (any byte above ASCII counts as one); its
    n-grams start at the space before it and are filled up with spaces.  Slot
    0 stands for places outside words.
    """
    data, offsets = text_buffer(texts)
    padded = np.insert(_BYTES[data], offsets[:-1], _SPACE)
    bounds = offsets + np.arange(len(offsets))
    padded = np.concatenate([padded, np.full(NGRAM_BYTES, _SPACE, np.uint8)])
    size = len(padded) - NGRAM_BYTES
    letter = padded != _SPACE
    slots = padded[:size].astype(np.uint32)
    inside = letter[1:size + 1]
    starts = np.flatnonzero(~letter[:size] & inside)
    used = letter[:size] | inside
    for k in range(1, NGRAM_BYTES):
        slots = slots * np.uint32(257) + np.where(inside, padded[k:size + k], _SPACE)
        inside = inside & letter[k + 1:size + k + 1] if k + 1 < NGRAM_BYTES else inside
    slots = (slots * np.uint32(2654435761)) >> np.uint32(14)
    slots[~used] = 0
    return slots.astype(np.int32), starts, np.searchsorted(starts, bounds)


def train_language_model(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                         texts_per_language: int = 4000) -> LanguageModel:
    """Fit n-gram tables on about ``texts_per_language`` different texts of each language.

    Rows with a null text or language are ignored and copies count once.  The
    sample is drawn by a hash of the text, so it is the same on every run.
    """
    known = labelled.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull()).select(
        F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    sizes = known.select("lang", F.xxhash64("text").alias("hash")).distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    share = F.least(F.lit(1.0), F.lit(float(texts_per_language)) / F.col("texts"))
    sample = (known.join(F.broadcast(sizes), "lang")
                   .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
                   .select("text", "lang").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                langs = part.column("lang").dictionary_encode()
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    own = part.column("text").filter(pc.equal(langs.indices, code))
                    totals.setdefault(lang, np.zeros(SLOTS, np.int64))
                    totals[lang] += np.bincount(_ngram_slots(own)[0], minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()),
                                          pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["lang", "counts"])

    counted = sample.repartition("lang").mapInArrow(count, "lang string, counts binary").collect()
    counted.sort(key=lambda r: r.lang)
    tables = np.array([np.frombuffer(r.counts, np.int64) for r in counted], np.float64).reshape(-1, SLOTS)
    tables[:, 0] = 0
    tables = np.log((tables + 0.1) / (tables.sum(axis=1, keepdims=True) + 0.1 * SLOTS))
    tables[:, 0] = 0
    return LanguageModel(tuple(r.lang for r in counted), tables.astype(np.float32))


def _mixtures(likelihood: np.ndarray, first: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text after EM from ``shares``, and its log likelihood.

    ``likelihood`` has a row per language; ``first`` is each text's first word.
    Languages whose share starts at zero stay out.  Every text has words.
    """
    words = np.diff(first)
    for step in range(EM_STEPS + 1):
        weighted = likelihood * np.repeat(shares, words, axis=1)
        total = np.maximum(weighted.sum(axis=0), np.float32(1e-30))
        if step < EM_STEPS:
            shares = np.add.reduceat(weighted / total, first[:-1], axis=1) / words
    return shares, np.add.reduceat(np.log(total), first[:-1])


def _predict(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """A row of language shares per text; all zero for texts without words."""
    slots, starts, first = _ngram_slots(texts)
    shares = np.zeros((len(model.languages), len(texts)), np.float32)
    full = np.flatnonzero(np.diff(first))
    if not len(full) or not len(shares):
        return shares.T
    first = np.append(first[full], len(starts))
    log_likelihood = np.array([np.add.reduceat(table[slots], starts) for table in model.log_likelihood])
    peak = log_likelihood.max(axis=0)
    likelihood = np.exp(log_likelihood - peak)
    words = np.diff(first)
    found, _ = _mixtures(likelihood, first, np.full((len(shares), len(full)), 1 / len(shares), np.float32))
    ranks = np.argsort(np.argsort(-found, axis=0, kind="stable"), axis=0)
    best = np.where(ranks == 0, np.float32(1), np.float32(0))
    single = np.maximum((likelihood * np.repeat(best, words, axis=1)).sum(axis=0), np.float32(1e-30))
    score = np.add.reduceat(np.log(single), first[:-1])
    for size in range(2, len(shares) + 1):
        # a language that explains less than half a word cannot pay its cost
        open_ = np.flatnonzero(np.take_along_axis(found, np.argmax(ranks == size - 1, axis=0)[None], 0)[0] * words > 0.5)
        if not len(open_):
            break
        chosen = np.concatenate([np.arange(first[i], first[i + 1]) for i in open_])
        bounds = np.concatenate([[0], np.cumsum(words[open_])])
        start = np.where(ranks[:, open_] < size, np.maximum(found[:, open_], np.float32(1e-3)), 0).astype(np.float32)
        mixed, value = _mixtures(likelihood[:, chosen], bounds, start / start.sum(axis=0))
        value -= (size - 1) * 0.5 * np.log(words[open_] + 1)
        better = value > score[open_]
        best[:, open_[better]] = mixed[:, better]
        score[open_[better]] = value[better]
    shares[:, full] = best
    return shares.T


def infer_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to every row.

    ``languages`` maps each language found in the text to its share of words,
    ``lang_pred`` is the largest (ties: first by name) and ``score`` its share.
    A text that is null or has no letter gets ``und``, score 0 and an empty
    map.  ``keep`` names the input columns to return (default: all); input
    columns with the names of the added ones are replaced.
    """
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "languages": T.MapType(T.StringType(), T.DoubleType())}
    names = [c for c in (docs.columns if keep is None else keep) if c not in added]
    columns = docs.select(*names, F.col(text_column).alias("__text"),
                          F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("__letters"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        for batch in batches:
            for part in text_slices(batch, "__text"):
                shares = _predict(part.column("__text"), shared.value) * np.asarray(part.column("__letters"))[:, None]
                at, which = np.nonzero(shares)
                names_of = pa.array(languages, pa.string())
                mapped = pa.MapArray.from_arrays(
                    np.searchsorted(at, np.arange(len(shares) + 1)).astype(np.int32),
                    names_of.take(pa.array(which)), pa.array(shares[at, which].astype(np.float64)))
                top = shares.argmax(axis=1) if len(languages) else np.zeros(len(shares), np.int64)
                score = shares.max(axis=1, initial=0).astype(np.float64)
                label = pa.array([languages[t] if s > 0 else UNDETERMINED for t, s in zip(top, score)], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), label,
                                                  pa.array(np.minimum(score, 1.0)), mapped], [*names, *added])

    schema = docs.select(*names).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return columns.mapInArrow(predict, schema)


def document_languages(spark, folder: str) -> DataFrame:
    """Main language of every document, learned from labelled documents outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    return (infer_languages(docs, model, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"))
