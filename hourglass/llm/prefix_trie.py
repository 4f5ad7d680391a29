"""The trie of conversations: which openings they share, and what sharing saves.

Every different sequence of first turns is a node.  Conversations that begin
alike can be stored, or run through a model, as one path as far as they agree.

* Turns are encoded with a dictionary, so a conversation is a list of numbers.
  Conversations with equal lists are one path with a count.
* The paths are sorted and dealt into shards, each a range of the order.  A
  shard's paths go into a ternary search tree: the turns that follow one node
  form a binary search tree, kept in balance by inserting the median path first.
  Children are made after their parents, so one backward pass over a shard's
  nodes adds up members, leaves and savings without recursion.
* Only nodes on the first or last path of a shard can reach into the next one.
  Each shard is told how many turns its ends share with its neighbours.  It
  reports those nodes under a digest of their turns, counts each child and text
  where its node begins, and so the reports of one node only need adding.

One conversation's turn numbers must fit into a task's memory; its texts need not.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.joins import if_small
from hourglass.plans.lake import materialize

TURNS_PER_SHARD = 200_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
         + ", ".join(f"{c} long" for c in COUNTS) + ", ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text",
                      turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per node of the trie.

    A node is named by ``conv_id``, the smallest of its ``n_convs`` members, and
    ``depth``; ``parent_conv_id`` names its parent (null for the root, which has no
    turns).  ``n_children`` are its direct children and ``n_leaves`` the childless
    nodes below it, itself included.  ``saved_tokens`` adds up, over it and all
    nodes below, the UTF-8 bytes of each node's last text for every member but
    one.  ``ends_sha256`` is the digest of the conversations that end there: their
    ids in ascending order, joined by commas.

    Turns are ordered by ``turn`` (any type that has an order; null first), then
    role and text.  Null roles and texts are empty, repeated rows are turns of
    their own, and rows without a conversation are left out.  ``conversations``
    may name further conversations, which have no turns.  Without any
    conversation there is no node.  Other columns are ignored.
    """
    paths = materialize(_paths(turns, conversations, conversation, turn, role, text))
    ends = _members(paths.select("code", "conv"))
    distinct = paths.select("code", "conv", "turns", "sizes").join(ends, ["code", "conv"]).drop("code")
    total = paths.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    dealt = distinct.repartitionByRange(total // turns_per_shard + 1, "turns").sortWithinPartitions("turns")
    shards = materialize(dealt.withColumn("shard", F.spark_partition_id()))
    nodes = materialize(shards.join(F.broadcast(_neighbours(shards)), "shard").mapInArrow(_grow, NODES))
    return _merge(nodes)


def _paths(turns: DataFrame, conversations: DataFrame | None, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every conversation's turns as dictionary numbers, their text sizes, and a digest of the numbers."""
    order = ["conv", "turn", "role", "text"]
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    said = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv", F.monotonically_increasing_id().alias("place"), said.alias("said"), F.octet_length("text").cast("long").alias("size")))
    dictionary = materialize(placed.groupBy("said").agg(F.count("*").alias("uses")).select("said", F.monotonically_increasing_id().alias("turn")))
    coded = placed.join(if_small(dictionary), "said").select("conv", F.struct("place", "turn", "size").alias("turn"))
    if conversations is not None:
        ids = conversations.where(F.col(conversation).isNotNull()).select(F.col(conversation).cast("long").alias("conv"))
        coded = coded.join(ids.distinct(), "conv", "full")
    listed = coded.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv", F.col("turns.turn").alias("turns"), F.col("turns.size").alias("sizes")).withColumn(
        "code", F.unhex(F.sha2(F.array_join(F.col("turns").cast("array<string>"), " "), 256)))


def _members(paths: DataFrame) -> DataFrame:
    """Per path: its smallest conversation ``conv``, their number ``n`` and the digest of all their ids.

    A digest is computed in order, so the ids are first joined in parallel and
    one task only reads the joined text of a path, piece by piece.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed: dict[bytes, list[int]] = {}
            for code, conv in zip(batch["code"].to_pylist(), batch["conv"].to_pylist()):
                listed.setdefault(code, []).append(conv)
            yield pa.RecordBatch.from_pylist([{"code": code, "conv": ids[0], "n": len(ids), "ids": ",".join(map(str, ids))}
                                              for code, ids in listed.items()], pieces)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for piece in batch.to_pylist():
                if piece["code"] != (current and current["code"]):
                    if current:
                        done.append(current | {"ends": state.hexdigest()})
                    current, state = piece, hashlib.sha256(piece["ids"].encode())
                else:
                    current["n"] += piece["n"]
                    state.update(b"," + piece["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, digests)
        if current:
            yield pa.RecordBatch.from_pylist([current | {"ends": state.hexdigest()}], digests)

    named = [("code", pa.binary()), ("conv", pa.int64()), ("n", pa.int64())]
    pieces, digests = pa.schema([*named, ("ids", pa.string())]), pa.schema([*named, ("ends", pa.string())])
    joined = (paths.repartitionByRange("code", "conv").sortWithinPartitions("code", "conv")
                   .mapInArrow(join, "code binary, conv long, n long, ids string"))
    return (joined.repartition("code").sortWithinPartitions("code", "conv")
                  .mapInArrow(digest, "code binary, conv long, n long, ends string"))


def _shared(a: str, b: str) -> Column:
    """With how many equal turns two different paths begin."""
    return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1


def _neighbours(shards: DataFrame) -> DataFrame:
    """How many turns each shard's first path shares with the shard before, and its last with the next; -1 at the ends."""
    edges = shards.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    along = Window.orderBy("shard")  # one row per shard
    before = edges.withColumn("last", F.lag("last").over(along)).select(
        "shard", F.coalesce(_shared("last", "first"), F.lit(-1)).alias("before"))
    return before.withColumn("after", F.coalesce(F.lead("before").over(along), F.lit(-1)))


class TernaryTree:
    """Paths of turn numbers; node 0 is the root, and every node comes after its parent."""

    def __init__(self):
        self.turn, self.size, self.parent, self.depth = [-1], [0], [-1], [0]
        self.low, self.high, self.child = [0], [0], [0]

    def _new(self, turn: int, size: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.size, size), (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.low, 0), (self.high, 0), (self.child, 0)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node at the end of a path, which is added if it is new."""
        node = 0
        for turn, size in zip(turns, sizes):
            links, at = self.child, node
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.low if turn < self.turn[at] else self.high
            if not links[at]:
                links[at] = self._new(turn, size, node)
            node = links[at]
        return node

    def line(self, node: int, depth: int) -> list[int]:
        """The nodes from the root to ``node`` that are at most ``depth`` deep."""
        found = []
        while node >= 0:
            if self.depth[node] <= depth:
                found.append(node)
            node = self.parent[node]
        return found[::-1]


def _medians_first(count: int) -> Iterator[int]:
    spans = [(0, count)]
    while spans:
        low, high = spans.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(middle + 1, high), (low, middle)]


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard's paths, which are sorted."""
    rows = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("turns", "sizes", "n", "conv", "ends", "before", "after")))]
    if not rows:
        return
    tree, ends = TernaryTree(), [0] * len(rows)
    for k in _medians_first(len(rows)):
        ends[k] = tree.insert(*rows[k][:2])
    count = len(tree.turn)
    members, first, digests = [0] * count, [None] * count, [None] * count
    for node, (_, _, n, conv, digest, _, _) in zip(ends, rows):
        members[node], first[node], digests[node] = n, conv, digest

    begun_before, goes_on = tree.line(ends[0], rows[0][5]), tree.line(ends[-1], rows[0][6])
    own = [1] * count  # 0 for nodes that an earlier shard counts
    for node in begun_before:
        own[node] = 0
    leaves = [int(not child) for child in tree.child]
    if ends[-1] in goes_on:
        leaves[ends[-1]] = 0  # its children are in the next shard
    children, saved = [0] * count, [0] * count
    for node in range(count - 1, -1, -1):
        saved[node] += (members[node] - own[node]) * tree.size[node]
        up = tree.parent[node]
        if up >= 0:
            members[up] += members[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            children[up] += own[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    keys: list[bytes | None] = [None] * count
    for line in (begun_before, goes_on):
        state = hashlib.sha256()
        for node in line:
            state.update(b"%d " % tree.turn[node])
            keys[node] = state.digest()
    above = [keys[up] if up >= 0 else None for up in tree.parent]
    named = [first[up] if up >= 0 else None for up in tree.parent]
    columns = [(keys, pa.binary()), (above, pa.binary()), (first, pa.int64()), (tree.depth, pa.int64()), (named, pa.int64()),
               *((c, pa.int64()) for c in (members, children, leaves, saved)), (digests, pa.string())]
    names = ["key", "parent_key", "conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    yield from pa.table([pa.array(c, t) for c, t in columns], names).to_batches(50_000)


def _merge(nodes: DataFrame) -> DataFrame:
    """The nodes with those that several shards report added up."""
    inside, reported = nodes.where("key IS NULL"), nodes.where("key IS NOT NULL")
    merged = materialize(reported.groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in COUNTS), F.max("ends_sha256").alias("ends_sha256")))
    every = inside.unionByName(merged)
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    below = every.where("parent_key IS NOT NULL").join(if_small(names), "parent_key").withColumn("parent_conv_id", F.col("merged_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return every.where("parent_key IS NULL").select(*columns).unionByName(below.select(*columns))
