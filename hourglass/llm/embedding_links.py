"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random sign flips and fast Hadamard transforms; its hash
is the axis it then lies closest to.  A few such hashes name a bucket, and each
vector also enters the next most likely buckets of every table (multiprobe).
Vectors that share a bucket are compared by their cosine in double precision.

Scale: only (id, bucket) pairs are shuffled to find buckets that hold more than
one vector; vectors follow to those buckets alone.  A large bucket is divided
into blocks that meet pairwise, so no task holds a whole bucket.  Pairs are
counted where they are compared, each in the first bucket that both vectors
share, and never listed; a block passes on one link per vector, enough to
connect what it found.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.graph import connected_components
from hourglass.plans.lake import materialize

BLOCK = 512
ROTATIONS = 3


def _rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random sign flips, each followed by a normalised fast Hadamard transform."""
    out = vectors
    for flips in signs:
        out = out * flips
        half = 1
        while half < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), -1)
            half *= 2
        out = out / np.sqrt(out.shape[1])
    return out


def bucket_keys(vectors: np.ndarray, tables: int, hashes: int, probes: int, seed: int = 7) -> np.ndarray:
    """The ``tables * probes`` distinct bucket keys of each unit vector.

    Within a table, the first key takes the closest axis of every rotation;
    the others exchange one axis for the second closest where that costs least.
    """
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    rng = np.random.default_rng(seed)
    keys = np.empty((len(vectors), tables, probes), np.int64)
    rows = np.arange(len(vectors))
    for table in range(tables):
        axes, losses = [], []
        for _ in range(hashes):
            turned = _rotated(padded, rng.choice([-1.0, 1.0], (ROTATIONS, width)))
            size = np.abs(turned)
            top = np.argpartition(size, width - 2, axis=1)[:, -2:]
            top = np.where((size[rows, top[:, 0]] > size[rows, top[:, 1]])[:, None], top, top[:, ::-1])
            axes.append(2 * top + (turned[rows[:, None], top] < 0))
            losses.append(size[rows, top[:, 0]] - size[rows, top[:, 1]])
        code = np.zeros(len(vectors), np.int64)
        for axis in axes:
            code = code * (2 * width) + axis[:, 0]
        keys[:, table, 0] = code * tables + table
        cheapest = np.argsort(np.array(losses), axis=0)
        for probe in range(1, probes):
            which = cheapest[probe - 1]
            step = np.array([(a[:, 1] - a[:, 0]) * (2 * width) ** (hashes - 1 - h) for h, a in enumerate(axes)])[which, rows]
            keys[:, table, probe] = (code + step) * tables + table
    return keys.reshape(len(vectors), -1)


def _unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per length of vectors: the rows that can be compared, and their unit vectors."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for width in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == width)
        values = np.array([np.asarray(v, np.float64) for v in column.take(pa.array(at)).to_numpy(zero_copy_only=False)])
        good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
        values = values[good] / np.abs(values[good]).max(axis=1, keepdims=True)
        yield at[good], values / np.linalg.norm(values, axis=1, keepdims=True)


def _block_links(vectors: np.ndarray, keys: np.ndarray, blocks: np.ndarray, key: int, least: float):
    """Links counted here for each row, and each row's smallest connected row.

    Rows are in order of id.  A pair that also shares a smaller key is counted
    there; between two blocks only pairs across them are counted.
    """
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(vectors))
    if not linked.any():
        return np.zeros(len(vectors), np.int64), lowest
    across = (blocks != blocks[0]).any()
    own = linked & (blocks[:, None] != blocks[None, :]) if across else linked.copy()
    smaller = keys[keys < key]
    values, counts = np.unique(smaller, return_counts=True)
    for value in values[counts > 1]:
        holds = (keys == value).any(axis=1)
        own[np.ix_(holds, holds)] = False
    while True:
        offered = np.where(linked, lowest[None, :], len(vectors)).min(axis=1)
        new = np.minimum(lowest, offered)
        new = new[new]
        if (new == lowest).all():
            return own.sum(axis=1), lowest
        lowest = new


def vector_links(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 cosine: float = 0.95, tables: int = 10, hashes: int = 3, probes: int = 4) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with at least this ``cosine``;
    ``component_id`` is the smallest id reachable over links, itself included,
    and ``kept`` marks the vectors that are their own.  Vectors of different
    lengths never link.  Vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing.  Rows with one id count as one
    vector, the greatest.  The id is a whole number.  For a corpus larger by the factor of twice the dimension, use one
    more hash, which keeps buckets as small, and more tables.
    """
    unique = vectors.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max(vector_column).alias("vector"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, units in _unit_vectors(batch.column("vector")):
                keys = bucket_keys(units, tables, hashes, probes)
                ends = lambda width: pa.array(np.arange(len(at) + 1, dtype=np.int32) * width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)), pa.array(np.full(len(at), units.shape[1], np.int64)),
                     pa.ListArray.from_arrays(ends(units.shape[1]), units.ravel()),
                     pa.ListArray.from_arrays(ends(keys.shape[1]), keys.ravel())], ["id", "width", "unit", "keys"])

    units = materialize(unique.where("id IS NOT NULL").mapInArrow(hashed, "id long, width long, unit array<double>, keys array<long>"))
    entries = units.select("id", "width", F.explode("keys").alias("key"))
    shared = entries.groupBy("key", "width").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = (entries.join(shared, ["key", "width"])
                     .select("id", "key", F.pmod(F.xxhash64("id"), blocks).alias("block"), blocks.alias("blocks"))
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .select("id", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    cells = placed.join(units, "id").repartition("key", "width", "low", "high").sortWithinPartitions("key", "width", "low", "high", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            done, rest = _compare_cells(table, cosine, last=False)
            yield done
        if rest is not None and len(rest):
            yield _compare_cells(rest, cosine, last=True)[0]

    found = materialize(cells.select("key", "width", "low", "high", "block", "id", "unit", "keys")
                             .mapInArrow(compare, "id long, links long, lowest long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    merged = connected_components(found, "id", "lowest").withColumnRenamed("node", "id")
    found = counts.join(merged, "id", "left").withColumnRenamed("id", "linked_id")
    return (vectors.select(F.col(id_column)).join(found, F.col(id_column) == F.col("linked_id"), "left")
                   .select(id_column, F.coalesce("links", F.lit(0)).alias("n_links"),
                           F.coalesce("component", F.col(id_column).cast("long")).alias("component_id"))
                   .withColumn("kept", F.col(id_column) == F.col("component_id")))


def _compare_cells(table: pa.Table, cosine: float, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
    """Links of all complete cells of a sorted table, and the rows of the last cell."""
    table = table.combine_chunks()
    key, width, low, high, block, ids = (table[c].to_numpy() for c in ("key", "width", "low", "high", "block", "id"))
    change = np.flatnonzero((np.diff(key) != 0) | (np.diff(width) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
    bounds = np.concatenate([[0], change, [len(table)] if last else []]).astype(np.int64)
    units, keys = _list_values(table["unit"]), _list_values(table["keys"]).reshape(len(table), -1)
    ends = np.concatenate([[0], np.cumsum(width)])
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            counts, lowest = _block_links(units[ends[a]:ends[b]].reshape(b - a, -1), keys[a:b], block[a:b], key[a], cosine)
            some = np.flatnonzero((counts > 0) | (lowest != np.arange(b - a)))
            if len(some):
                out.append((ids[a:b][some], counts[some], ids[a:b][lowest[some]]))
    columns = [np.concatenate([np.zeros(0, np.int64), *(o[k] for o in out)]) for k in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "lowest"]), table.slice(int(bounds[-1]))


def _list_values(column: pa.ChunkedArray) -> np.ndarray:
    """The values of all lists of a column, one after another."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])


def near_duplicate_vectors(spark, folder: str) -> DataFrame:
    """Links and components of all embeddings with cosine 0.95 or more."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
