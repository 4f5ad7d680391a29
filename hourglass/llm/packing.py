"""Token sequences for training, without padding and without mixed documents.

Every document is tokenized, closed with an end id and cut into pieces whose
lengths are powers of two: as many of the longest length as fit, then one for
each binary digit of the rest.  A piece is a whole training sequence, so no
sequence crosses documents and none needs padding.  Batches of one shape come
from the pieces of one ``length``; written with ``partitionBy("length")``,
these are the buckets a trainer draws from.
"""

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.arrays import text_buffer, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = 10_000
# Unicode white space, in runs that are better not matched by the pattern.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)

# Bytes that can begin white space; a space before one of them may belong to a longer run.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before each single space that leads a word, and each text's first piece.

    The split pattern never joins across such a place, so the pieces can be
    tokenized on their own, and equal pieces only once.
    """
    data, offsets = text_buffer(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 0x20) & ~_MAY_BE_SPACE[data[1:]]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    return pieces, np.searchsorted(cuts, offsets)


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, also if it has longer white space than the split pattern can match.

    The pattern takes a run of white space as one piece, but leaves its last
    character to a word that follows.
    """
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()]) + encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def _token_ids(texts: pa.Array, encoding: tiktoken.Encoding, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts in order, each text closed by ``end_id``, and where texts begin."""
    pieces, first = _words(texts)
    coded = pieces.dictionary_encode()
    tokens = [encoding.encode_ordinary(piece) if len(piece) < LONG_SPACE else _encode(encoding, piece) for piece in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    flat = np.fromiter((i for piece in tokens for i in piece), np.uint32, int(sizes.sum()))
    which = np.asarray(coded.indices, np.int64)
    lengths = sizes[which]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], lengths) + np.arange(ends[-1])
    bounds = ends[first]
    ids = np.insert(flat[source], bounds[1:], np.uint32(end_id))
    return ids, bounds + np.arange(len(bounds))


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and length of every piece, in order, for rows of these lengths."""
    powers = longest >> np.arange(longest.bit_length())
    counts = (lengths[:, None] // powers) % 2
    counts[:, 0] = lengths // longest
    return (np.repeat(np.arange(len(lengths)), counts.sum(axis=1)),
            np.repeat(np.tile(powers, len(lengths)), counts.ravel()))


def pack_documents(docs: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: its document, place, length and token ids.

    Columns: the id column, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` (with the end id), ``sequence_id`` (unique),
    ``offset`` (0: a piece fills its sequence) and ``ids`` (little-endian
    unsigned 32-bit).  ``longest`` must be a power of two.  A null or empty
    text is its end id alone.  Names of special tokens inside texts are
    ordinary text.  ``ranks_path`` names a byte-level vocabulary in tiktoken's
    format, by default the one in ``$TOKENIZER_DIR``; the driver reads it and
    sends it to the executors.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.value.splitlines())}
        encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            for part in text_slices(batch, "text", 16 << 20):
                ids, bounds = _token_ids(part.column("text"), encoding, end_id)
                sizes = np.diff(bounds)
                row, length = binary_pieces(sizes, longest)
                ends = np.concatenate([[0], np.cumsum(length)])
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(length), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(ends[:-1] - bounds[row]), pa.array(length),
                     pa.array(sizes[row]), packed.cast(pa.binary())], ["id", "start", "length", "doc_tokens", "ids"])

    id_type = dict(docs.dtypes)[id_column]
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                .mapInArrow(pack, f"id {id_type}, start long, length long, doc_tokens long, ids binary")
                .select(F.col("id").alias(id_column), "start", "length", "doc_tokens",
                        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids"))


def packed_documents(spark, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens, with a checksum of their ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
