"""SentencePiece token ids of texts, and texts from token ids.

A byte-pair encoding of a text has one property that makes long texts cheap:
cut after any of its tokens, it is also the encoding of the text up to there.
So every prefix of a text has one last token, and the whole encoding is known
from the table of these tokens.  The table is filled from left to right.  An
automaton finds the pieces of the vocabulary that end at each character; the
last token there is the piece that is compatible with the last token before it,
which means that merging the two texts together gives these two pieces again.
If no longer piece is, it is the character by itself.  Read from the end, the
table gives the tokens.  The work grows with the length of the text, also where
a text has no spaces.

Words repeat, so each batch of texts is cut into words and every different word
is encoded once.  No piece of the vocabulary may reach across such a cut.
"""

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourglass.llm.arrays import text_buffer, text_slices

SPACE = "▁"
ENCODED = "n_tokens long, ids binary"
DECODED_ROWS = 1000  # at once


class PieceEncoder:
    """Encodes words with the byte-pair pieces of a SentencePiece model, given as its file's bytes."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        names = {i: processor.id_to_piece(i) for i in range(processor.get_piece_size())}
        self.byte_ids = [i for i in names if processor.is_byte(i)]
        self.ids = {name: i for i, name in names.items()
                    if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))}
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in self.ids):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.scores = {name: processor.get_score(i) for name, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for name in self.ids:
            if len(name) > 1:
                self.automaton.add_word(name, name)
        self.automaton.make_automaton()
        self.compatible = lru_cache(1 << 17)(self._compatible)
        self._short_word = lru_cache(1 << 16)(self._encode)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by the definition: merge the best pair, the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            pairs = [(self.scores[pair], -k) for k, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in self.scores]
            if not pairs:
                return parts
            k = -max(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _compatible(self, before: str, piece: str) -> bool:
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word of any length."""
        last = list(word)  # of each prefix
        for end, piece in self.automaton.iter(word):
            if len(last[end]) == 1:
                start = end - len(piece)
                if self.compatible(last[start] if start >= 0 else "", piece):
                    last[end] = piece
        found, end = [], len(word) - 1
        while end >= 0:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def encode(self, word: str) -> list[int]:
        """The ids of a word; ids of short words are remembered."""
        return self._short_word(word) if len(word) <= 32 else self._encode(word)

    def _encode(self, word: str) -> list[int]:
        """The ids of a word; a character outside the vocabulary becomes its bytes."""
        ids = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids += [self.byte_ids[byte] for byte in piece.encode()] if known is None else [known]
        return ids


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept with its tested pairs while a Python worker lives."""
    return PieceEncoder(model)


def _cut_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of normalised texts, each with the spaces before it, and every text's first word."""
    data, offsets = text_buffer(pa.array(texts, pa.large_string()))
    space = np.zeros(len(data) + 3, bool)
    codes = [data[k:len(data) - 2 + k] == byte for k, byte in enumerate(SPACE.encode())]
    space[3:len(data) + 1] = codes[0] & codes[1] & codes[2]  # moved up by the size of a space
    cut = np.append(space[3:], False)[:len(data) + 1]
    cut[:len(data)] &= ~space[:len(data)]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    return words, np.searchsorted(cuts, offsets)


def _encode_batch(encoder: PieceEncoder, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in order, each text closed by ``end_id``, and where texts begin."""
    words, first = _cut_words([encoder.processor.normalize(text) for text in texts])
    coded = words.dictionary_encode()
    tokens = [encoder.encode(word) for word in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    flat = np.fromiter((i for word in tokens for i in word), np.uint32, int(sizes.sum()))
    which = np.asarray(coded.indices, np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes[which])])
    source = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])
    bounds = ends[first]
    return np.insert(flat[source], bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))


def _model(spark, path: str | None):
    """The model file's bytes, read by the driver and sent to the executors once."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids, closed by the
    model's end id; a null or empty text is that id alone.  Ids are those of the
    sentencepiece library without sampling.  Names of control pieces inside
    texts are ordinary text.  Repeated rows come out repeated and other columns
    are ignored.  ``model_path`` names a byte-pair model with pieces for single
    bytes, by default the one in ``$TOKENIZER_DIR``.
    """
    model = _model(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [text or "" for text in part["text"].to_pylist()]
                ids, bounds = _encode_batch(encoder, texts, encoder.processor.eos_id())
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(bounds)), packed.cast(pa.binary())],
                                                 ["id", "n_tokens", "ids"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                .mapInArrow(encode, f"id {dict(docs.dtypes)[id_column]}, {ENCODED}").withColumnRenamed("id", id_column))


def decode_texts(encoded: DataFrame, model_path: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``encode_texts`` with the ``text`` that their ids stand for.

    Also adds ``ids_sha256``, the digest of the decimal ids joined by spaces.
    """
    model = _model(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model.value)
        decimal = np.array([str(i) for i in range(processor.get_piece_size())], object)
        for batch in (whole.slice(at, DECODED_ROWS) for whole in batches for at in range(0, whole.num_rows, DECODED_ROWS)):
            texts, digests = [], []
            for packed in batch["ids"]:
                ids = np.frombuffer(packed.as_buffer(), "<u4")
                texts.append(processor.decode(ids.tolist()))
                digests.append(hashlib.sha256(" ".join(decimal[ids]).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string()), pa.array(digests, pa.string())],
                                             [*batch.schema.names, "text", "ids_sha256"])

    return (encoded.select(F.col(id_column).alias("id"), "n_tokens", "ids")
                   .mapInArrow(decode, f"id {dict(encoded.dtypes)[id_column]}, {ENCODED}, text string, ids_sha256 string")
                   .withColumnRenamed("id", id_column))


def document_pieces(spark, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the texts decoded from them."""
    decoded = decode_texts(encode_texts(spark.read.parquet(f"{folder}/documents.parquet")))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
