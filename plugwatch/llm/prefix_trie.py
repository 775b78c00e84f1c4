"""The trie of shared conversation openings.

Conversations often begin alike: the same system text, the same first turns.
Each distinct opening is a node of a trie, and a cache that keeps the work done
for one saves it for all further conversations that begin with it.

Turns are hashed with their place, in blocks of eight.  Conversations are first
grouped by whole blocks: those with the same digests up to a block are one row
from then on.  Only where different blocks follow the same opening are the
turns inside them compared one by one.

A node belongs to its member with the smallest id, so a conversation owns the
last part of its own path.  What the nodes below a node hold is therefore a sum
over the conversations through it: what each owns from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugwatch.llm.running import totals_before
from plugwatch.llm.skew import join_with_hot_keys
from plugwatch.llm.store import stored

BLOCK_TURNS = 8
# Ids in one piece of a node's list of ended conversations.
LISTED_IDS = 4096
_NO_IDS = hashlib.sha256().hexdigest()
# The nodes inside a block: hashes of the opening up to each turn (key) and to the one before (above).
_NODES = """transform(sequence(1, size(turns)), i -> struct(
    turns[i - 1].place + 1 as depth, turns[i - 1].bytes as bytes,
    aggregate(slice(turns, 1, i), start_a, (x, t) -> x ^ t.a) as key_a,
    aggregate(slice(turns, 1, i), start_b, (x, t) -> x ^ t.b) as key_b,
    aggregate(slice(turns, 1, i - 1), start_a, (x, t) -> x ^ t.a) as above_a,
    aggregate(slice(turns, 1, i - 1), start_b, (x, t) -> x ^ t.b) as above_b))"""


def _blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, block, turns, start_a, start_b, end_a, end_b): the blocks of each conversation.

    ``start`` and ``end`` are 128-bit hashes of the conversation up to the block and with it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"))
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    placed = totals_before(hashed, "conv_id", order, {"place": F.lit(1).cast("long")})
    placed = placed.withColumns({"a": F.xxhash64("place", "a", "b"), "b": F.xxhash64("b", "a", "place")})
    blocks = placed.groupBy("conv_id", F.expr(f"place div {BLOCK_TURNS}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "bytes"))).alias("turns"),
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    found = totals_before(blocks, "conv_id", [F.col("block")], {"start_a": F.col("a"), "start_b": F.col("b")}, "bit_xor")
    return stored(found.withColumns({"end_a": F.expr("start_a ^ a"), "end_b": F.expr("start_b ^ b")}).drop("a", "b"),
                  "conversation-blocks")


def _nodes(distinct: DataFrame) -> DataFrame:
    """The trie's nodes (without the root), from its distinct blocks."""
    starts = ["block", "start_a", "start_b"]
    siblings = distinct.groupBy(*starts).agg((F.count(F.lit(1)) > 1).alias("diverge"))
    inside = join_with_hot_keys(distinct, siblings, starts).select(
        "n_convs", "conv_id", "diverge", F.explode(F.expr(_NODES)).alias("node")).select("n_convs", "conv_id", "diverge", "node.*")
    keys = ["key_a", "key_b", "depth", "bytes", "above_a", "above_b"]
    shared = inside.where("diverge").groupBy(*keys).agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = stored(shared.unionByName(inside.where("not diverge").drop("diverge")), "trie-nodes")
    children = nodes.groupBy(F.col("above_a").alias("key_a"), F.col("above_b").alias("key_b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    return stored(nodes.join(children, ["key_a", "key_b"], "left").fillna(0, "n_children").withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("bytes")), "trie-families")


def _below(blocks: DataFrame, distinct: DataFrame, nodes: DataFrame) -> DataFrame:
    """(key_a, key_b, n_leaves, saved_tokens) summed over each node's subtree."""
    leaf = (F.col("n_children") == 0).cast("long")
    owned = stored(nodes.groupBy("conv_id", F.expr(f"(depth - 1) div {BLOCK_TURNS}").alias("block")).agg(
        F.collect_list(F.struct("depth", "saved", leaf.alias("leaf"))).alias("owned"),
        F.sum("saved").alias("saved"), F.sum(leaf).alias("leaves")), "owned-nodes")
    paths = blocks.select("conv_id", "block", "end_a", "end_b").join(owned.drop("owned"), ["conv_id", "block"], "left")
    later = totals_before(paths.fillna(0), "conv_id", [F.col("block")],
                          {"later_saved": F.col("saved"), "later_leaves": F.col("leaves")}, backwards=True)
    later = later.groupBy("end_a", "end_b").agg(F.sum("later_saved").alias("later_saved"), F.sum("later_leaves").alias("later_leaves"))
    inside = (distinct.join(later, ["end_a", "end_b"]).join(owned.select("conv_id", "block", "owned"), ["conv_id", "block"], "left")
              .select("later_saved", "later_leaves", "owned", F.explode(F.expr(_NODES)).alias("node")))
    own = "aggregate(filter(coalesce(owned, array()), o -> o.depth >= node.depth), 0L, (x, o) -> x + o.{})".format
    return inside.groupBy("node.key_a", "node.key_b").agg(
        F.sum(F.expr(f"later_leaves + {own('leaf')}")).alias("n_leaves"),
        F.sum(F.expr(f"later_saved + {own('saved')}")).alias("saved_tokens"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's pieces, which arrive in order; one piece is held at a time."""
    key, digest = None, hashlib.sha256()

    def finished() -> pa.RecordBatch:
        return pa.record_batch({"key_a": pa.array([key[0]], pa.int64()), "key_b": pa.array([key[1]], pa.int64()),
                                "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("key_a", "key_b", "ids"))):
            if key == (a, b):
                digest.update(b",")
            else:
                if key:
                    yield finished()
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
    if key:
        yield finished()


def _ended(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """(key_a, key_b, ends_sha256) of the nodes at which conversations end."""
    last = blocks.groupBy("conv_id").agg(F.max(F.struct("block", "end_a", "end_b")).alias("last"))
    ends = conversations.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"last.end_{k}", F.lit(0)).alias(f"key_{k}") for k in "ab"])
    pieces = ends.groupBy("key_a", "key_b", F.floor(F.col("conv_id") / LISTED_IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "piece").mapInArrow(
        _digests, "key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening (role and text of the first ``depth`` turns).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by number, null first, and equal numbers by a hash of their
    content.  Null roles and texts count as empty; rows without a ``conv_id``
    are left out.  ``conversations`` (``conv_id``) may name conversations
    without turns, which end at the root.  Without conversations there are no rows.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in the subtree), ``saved_tokens`` (bytes of text that need
    no second reading in the subtree) and ``ends_sha256`` (of the ascending
    ids of the conversations that end there, joined by commas).
    """
    if conversations is None:
        conversations = turns
    conversations = stored(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(), "conversations")
    blocks = _blocks(turns.withColumn("conv_id", F.col("conv_id").cast("long")))
    distinct = stored(blocks.groupBy("block", "start_a", "start_b", "end_a", "end_b").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")), "distinct-blocks")
    nodes = _nodes(distinct)
    totals = nodes.agg(
        F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"),
        F.greatest(F.count(F.when(F.col("n_children") == 0, 1)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens")).first()
    root = stored(conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where(
        "n_convs > 0").withColumns({c: F.lit(n).cast("long") for c, n in totals.asDict().items()}), "trie-root")
    above = nodes.select(F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    zero = F.lit(0).cast("long")
    above = above.union(root.select(zero, zero, "conv_id"))
    below = nodes.join(_below(blocks, distinct, nodes), ["key_a", "key_b"])
    columns = ["key_a", "key_b", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
               "n_children", "n_leaves", "saved_tokens"]
    every = join_with_hot_keys(below, above, ["above_a", "above_b"]).select(*columns).union(root.withColumns(
        {"key_a": zero, "key_b": zero, "depth": zero, "parent_conv_id": F.lit(None).cast("long")}).select(*columns))
    return every.join(_ended(blocks, conversations), ["key_a", "key_b"], "left").fillna(
        _NO_IDS, "ends_sha256").drop("key_a", "key_b")
