"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  A hash deals the shingles of a set into parts.  A shingle
that only one of two sets holds changes one part, and two similar sets hold few
such shingles, so among slightly more parts than that one is equal in both.  A
token stands for the whole content of a part; sets are compared only if they share one.

Scale:

* Equal sets are one node of the graph, so copies never form pairs.
* A part holds several shingles.  Texts on the same subject share single shingles,
  and more of them the larger the corpus is, but hardly ever a whole part: what
  is joined grows with the number of near copies, not with the common phrases.
* Most tokens occur in one document only.  A bitmap of fixed size, filled from
  those that occur in several, keeps the others out of the joins; where tokens
  share a bit, one is kept too many and none is lost.
* Frequent shingles are dealt into parts of their own that come last, by a
  fixed-size table of counts over the whole corpus, so a passage that many
  documents share yields no tokens unless a document holds little else.
* Each set has a small bitmap of parities whose differing bits bound the difference
  of two sets from below.  It is tested inside the join on tokens, so most
  dissimilar pairs never become rows; a similar pair always passes.
* Large groups of near copies are merged first: over the tokens that
  many documents hold, each is compared with a few well-matching partners.  Then
  every remaining candidate pair across different groups is compared, so no link
  is lost and the pairs inside a group are never listed.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.arrays import mix, shingle_sets, text_slices
from hourglass.llm.joins import if_small
from hourglass.operators.graph import connected_components
from hourglass.plans.lake import materialize, release_shuffles, temporary_table

COUNT_SLOTS = 1 << 20
COUNT_BLOCK = 1 << 14
TOKEN_SLOTS = 1 << 26
SLOT_BLOCK = 1 << 20
SIZE_CLASSES = np.unique((1.5 ** np.arange(100)).astype(np.int64))
SINGLE = 1 << 32
MERGE_PASSES = 2
PARITY_WORDS = 16
FOLDS = 4
CROWD = 16
LEADERS = 4


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own id
    included.  Links join sets with ``100 * common >= percent * united``
    shingles of ``words`` words.  A text with fewer words is one shingle; a
    null, empty or blank text has none and links with nothing.  Rows are kept
    as they are, so repeated rows come out repeated.  Sets are told apart by
    64-bit signatures.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    weights = docs.sparkSession.sparkContext.broadcast(_frequency_levels(texts, words))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _set_batches(batches, words):
            yield pa.RecordBatch.from_arrays(
                [ids, _signatures(sets), pa.array([len(s) for s in sets], pa.int64()), _lists([_parities(s) for s in sets]),
                 _lists(_tokens(sets, weights.value, percent))],
                ["id", "node", "n", "parity", "tokens"])

    id_type = dict(texts.dtypes)["id"]
    spark = docs.sparkSession
    with temporary_table(texts.mapInArrow(signed, f"id {id_type}, node long, n long, parity array<long>, tokens array<long>")) as stored:
        rows = materialize(stored.select("id", "node", "n"))
        first_rows = materialize(rows.where("n > 0").groupBy("node").agg(F.min("id").alias("id")))
        nodes = materialize(_with_repeated_tokens(stored.where("size(tokens) > 0").join(if_small(first_rows), ["node", "id"], "left_semi")))
        release_shuffles(spark)
    listed = nodes.select("node", "n", *_folded("parity"), F.explode("tokens").alias("token"))
    holders = listed.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = materialize(listed.join(holders, "token"))
    release_shuffles(spark)
    parities = nodes.select("node", "n", "parity")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _set_batches(batches, words):
            yield pa.RecordBatch.from_arrays([_signatures(sets), _lists([s.view(np.int64) for s in sets])], ["node", "shingles"])

    def sets_of(chosen: DataFrame) -> DataFrame:
        """The full sets of these nodes, from their texts; most nodes never need theirs."""
        wanted = if_small(materialize(nodes.join(if_small(chosen), "node", "left_semi").select("id").distinct()))
        return texts.join(wanted, "id", "left_semi").mapInArrow(full_sets, "node long, shingles array<long>")

    groups = shared.select("node").distinct().withColumn("component", F.col("node"))
    links = None
    for turn in range(MERGE_PASSES + 1):
        placed = (shared.where(F.col("holders") >= CROWD) if turn < MERGE_PASSES else shared).drop("holders").join(if_small(groups), "node")
        # stored at once, so that no name keeps the shuffles behind a result alive
        pairs = materialize(_partners(placed, parities, turn, percent) if turn < MERGE_PASSES
                            else _pairs_across_groups(placed, parities, percent))
        release_shuffles(spark)
        found = materialize(_verified(pairs, sets_of, percent))
        links = found if links is None else links.unionByName(found)
        release_shuffles(spark)
        merged = connected_components(links, "a", "b")
        groups = materialize(shared.select("node").distinct().join(merged, "node", "left")
                                   .select("node", F.coalesce("component", "node").alias("component")))
    least = (rows.where("n > 0").groupBy("node").agg(F.min("id").alias("id")).join(groups, "node", "left")
                 .select("node", "id", F.coalesce("component", "node").alias("component")))
    least = materialize(least)
    named = least.join(least.groupBy("component").agg(F.min("id").alias("component_id")), "component")
    return (rows.join(named.select("node", "component_id"), "node", "left")
                .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def _with_repeated_tokens(nodes: DataFrame) -> DataFrame:
    """The nodes that share a token with another, with such tokens only.

    A few tokens of a single node may stay, where they share a bit with others.
    """
    repeated = nodes.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = nodes.sparkSession.sparkContext.broadcast(_token_bits(repeated.select("token")))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pc.list_flatten(batch["tokens"])
            byte, bit = _token_places(tokens)
            keep = (shared.value[byte] & bit) > 0
            owners = pc.list_parent_indices(batch["tokens"]).to_numpy()[keep]
            ends = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, tokens.filter(pa.array(keep)))
            found = batch.set_column(batch.schema.get_field_index("tokens"), "tokens", lists)
            yield found.filter(pa.array(np.diff(ends) > 0))

    return nodes.mapInArrow(kept, nodes.schema)


def _token_places(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte of the bitmap, and the bit in it, that stand for each token."""
    slots = tokens.to_numpy(zero_copy_only=False) & (TOKEN_SLOTS - 1)
    return slots >> 3, np.left_shift(1, slots & 7).astype(np.uint8)


def _token_bits(tokens: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bits of all ``tokens`` are set.

    Each task fills the blocks dealt to it, so the driver receives every block once.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(TOKEN_SLOTS // 8, np.uint8)
        for batch in batches:
            np.bitwise_or.at(bits, *_token_places(batch["token"]))
        blocks = bits.reshape(-1, SLOT_BLOCK // 8)
        own = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([blocks[k].tobytes() for k in own], pa.binary())], ["block", "bits"])

    dealt = tokens.repartition(F.floor(F.col("token").bitwiseAND(TOKEN_SLOTS - 1) / SLOT_BLOCK))
    bits = np.zeros((TOKEN_SLOTS // SLOT_BLOCK, SLOT_BLOCK // 8), np.uint8)
    for row in dealt.mapInArrow(fill, "block long, bits binary").collect():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _set_batches(batches, words):
    for batch in batches:
        for part in text_slices(batch, "text"):
            yield part.column("id"), shingle_sets(part.column("text"), words)


def _signatures(sets: list[np.ndarray]) -> pa.Array:
    totals = np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)
    return pa.array(mix(totals).view(np.int64))


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*values, np.zeros(0, np.int64)]).astype(np.int64, copy=False))


def _most_differing(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles at most are in only one of two similar sets, by the size of either."""
    return (sizes + 100 * sizes // percent) * (100 - percent) // (100 + percent)


def _tokens(sets: list[np.ndarray], levels: np.ndarray, percent: int) -> list[np.ndarray]:
    """For each set, tokens of which any two different sets that reach the threshold share one.

    Sets of one size class are dealt into equally many parts; a set near the
    end of its class is dealt for the next one too.  With ``d`` shingles
    that may differ, the first ``d + 1`` parts that are not empty do: of two
    similar sets, take the one whose last such part comes first.  One of its
    parts is equal in the other set, which has a token for it as well.  Sets with
    too few parts also have tokens for their first single shingles.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles, owners = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    wanted = _most_differing(sizes, percent) + 1
    size_class, last_class = (np.searchsorted(SIZE_CLASSES, n, "right") for n in (sizes, 100 * sizes // percent))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]

    def deal(chosen: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Add the tokens of the chosen sets; which of them have too few parts."""
        own = chosen[owners]
        owner, tokens = _filled_parts(shingles[own], owners[own], parts, levels)
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        first = place < wanted[owner]
        found.append((owner[first], tokens[first]))
        return chosen & (np.bincount(owner, minlength=len(sets)) < wanted)

    few = np.zeros(len(sets), bool)
    for step in range(int((last_class - size_class).max(initial=0)) + 1):
        largest = SIZE_CLASSES[np.minimum(size_class + step, len(SIZE_CLASSES) - 1)] - 1
        few |= deal((wanted > 1) & (size_class + step <= last_class), (_most_differing(largest, percent) + 1) * 9 // 8 + 1)
    deal(few, np.full(len(sets), SINGLE))
    owner, tokens = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(owner, kind="stable")
    return np.split(tokens[order].view(np.int64), np.searchsorted(owner[order], np.arange(1, len(sets)))) if sets else []


def _filled_parts(shingles: np.ndarray, owners: np.ndarray, parts: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owner and the token of every part that is not empty, parts of rare shingles first."""
    if not len(shingles):
        return owners, shingles
    values = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    keys = (values >> np.uint64(32)) % parts[owners].astype(np.uint64)
    keys |= levels[(shingles >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(32)
    keys |= owners.astype(np.uint64) << np.uint64(37)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    owner = owners[order[starts]]
    return owner, mix(np.add.reduceat(values[order], starts) + mix(parts[owner].astype(np.uint64)))


def _frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How far each slot of shingles exceeds the mean document count, in powers of two.

    The table has a fixed number of slots whatever the corpus, so it may be
    collected and broadcast.  It only orders shingles: slots that hold several
    cost time, never results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNT_SLOTS, np.int64)
        for _, sets in _set_batches(batches, words):
            slots = np.concatenate([*sets, np.zeros(0, np.uint64)]) >> np.uint64(44)
            totals += np.bincount(slots.astype(np.int64), minlength=COUNT_SLOTS)
        blocks = totals.reshape(-1, COUNT_BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()),
                                          pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    summed = texts.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    counts = np.zeros((COUNT_SLOTS // COUNT_BLOCK, COUNT_BLOCK), np.int64)
    for row in summed:
        counts[row.block] = np.frombuffer(row.counts, np.int64)
    over = counts.ravel() / (counts.mean() + 8)
    return np.clip(np.ceil(np.log2(np.maximum(over, 1))), 0, 31).astype(np.uint8)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of the bitmap's places, whether an odd number of shingles falls there."""
    bits = 64 * PARITY_WORDS
    places = (shingles >> np.uint64(7)) & np.uint64(bits - 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=bits).astype(np.uint8) & 1).view(np.int64)


def _possible(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps leave room for the similarity, with the number of bits ``apart``."""
    side = lambda end: parities.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("parity").alias(f"p_{end}"))
    both = pairs.join(if_small(side("a"), 100_000), "a").join(if_small(side("b"), 100_000), "b")
    apart = sum(F.bit_count(F.get("p_a", F.lit(i)).bitwiseXOR(F.get("p_b", F.lit(i)))) for i in range(PARITY_WORDS))
    return (both.withColumn("apart", apart)
                .where(F.col("apart") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
                .select(*pairs.columns, "apart"))


def _folded(parity: str) -> list:
    """The bitmap folded to a few numbers, which still bound a difference from below."""
    return [reduce(Column.bitwiseXOR, [F.get(parity, F.lit(i)) for i in range(k, PARITY_WORDS, FOLDS)]).alias(f"fold{k}")
            for k in range(FOLDS)]


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets of different groups can be similar enough, by their sizes and folded bitmaps."""
    apart = sum(F.bit_count(F.col(f"{a}.fold{k}").bitwiseXOR(F.col(f"{b}.fold{k}"))) for k in range(FOLDS))
    near = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent
    return near & (apart * (100 + percent) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent)) & (F.col(f"{a}.component") != F.col(f"{b}.component"))


def _partners(placed: DataFrame, parities: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each node, its most promising partners outside its group.

    These are the one whose bitmap is closest, which tells small sets apart
    well, and the one that shares most tokens, which serves large sets.  Each
    token offers a few leaders from different groups, drawn anew each turn.
    """
    drawn = placed.withColumn("draw", F.xxhash64("component", F.lit(turn)))
    leaders = (drawn.groupBy("token", F.pmod("draw", F.lit(LEADERS)).alias("lane"))
                    .agg(F.min_by(F.struct(*(c for c in placed.columns if c != "token")), F.struct("draw", F.xxhash64("node", F.lit(turn)))).alias("leader"))
                    .groupBy("token").agg(F.collect_list("leader").alias("leaders")))
    met = (placed.alias("own").join(leaders, "token").select("own.*", F.explode("leaders").alias("leader")).alias("own")
                 .where(_may_link("own", "leader", percent))
                 .groupBy(F.col("own.node").alias("a"), F.col("leader.node").alias("b")).agg(F.count("*").alias("common")))
    best = _possible(met, parities, percent).groupBy("a").agg(
        F.array_distinct(F.array(F.min_by("b", F.struct("apart", "b")), F.max_by("b", F.struct("common", "b")))).alias("b"))
    return best.select("a", F.explode("b").alias("b"))


def _pairs_across_groups(placed: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """All candidate pairs whose nodes are in different groups.

    Under each token, nodes outside the token's largest group are paired with
    all its nodes; two nodes of the largest group need no comparison.
    """
    sizes = placed.groupBy("token", "component").agg(F.count("*").alias("members"))
    mixed = (sizes.groupBy("token").agg(F.max_by("component", F.struct("members", "component")).alias("largest"),
                                        F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    rows = materialize(placed.join(mixed, "token"))
    release_shuffles(rows.sparkSession)
    outside, all_rows = rows.where("component != largest").alias("outside"), if_small(rows, 100_000).alias("other")
    once = (F.col("other.component") == F.col("other.largest")) | (F.col("outside.node") < F.col("other.node"))
    pairs = (outside.join(all_rows, (F.col("outside.token") == F.col("other.token")) & once & _may_link("outside", "other", percent))
                    .select(F.least("outside.node", "other.node").alias("a"), F.greatest("outside.node", "other.node").alias("b")).distinct())
    return _possible(pairs, parities, percent).select("a", "b")


def _verified(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""

    def side(end: str) -> DataFrame:
        sets = sets_of(pairs.select(F.col(end).alias("node")).distinct())
        return sets.select(F.col("node").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in sets.columns if c != "node"))

    both = side("a").join(if_small(pairs), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return both.where(common * (100 + percent) >= percent * (F.size("a_shingles") + F.size("b_shingles"))).select("a", "b")


def similar_document_classes(spark, folder: str) -> DataFrame:
    """Near-duplicate classes of documents: three-word shingles, similarity 0.9."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
