"""The trie of conversation prefixes, with totals over its subtrees, by time-forward processing.

Conversations that begin alike share nodes.  Totals travel from the leaves to the
root: each task sorts its nodes deepest level first and passes every node's total
on to its parent through a queue that spills, so neither a subtree nor a level has
to fit in memory.  The totals of the shards' topmost nodes then go up through the
few nodes that very many conversations share.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.operators.numbering import number_within_groups
from aerosonic.session import materialize, ship_package

#: Nodes with more conversations belong to no shard, so that no shard holds more than these.
SHARD_CONVERSATIONS = 10_000
#: Totals that a queue keeps in memory; more are written to disk in sorted runs.
QUEUED = 200_000
#: Turns whose running hashes one task computes together.
BLOCK_TURNS = 10_000

_NODE = ["depth", "key_a", "key_b"]
_TOTALS = ["n_children", "n_leaves", "saved"]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix trie, and the node at which every conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns
    go by turn (null first), then role and text where turns tie, and repeated rows
    are turns of their own.  Null roles and texts count as empty.  Conversations
    without turns are known from ``conversations`` (``conv_id``) only.  Two prefixes
    are equal if their roles and texts are.

    Nodes: ``conv_id`` (the smallest conversation that begins with the prefix) and
    ``depth`` name a node, ``parent_conv_id`` its parent one level above (null for
    the root at depth 0); ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in its subtree) and ``saved`` (characters that its subtree's conversations share
    and a cache of prefixes saves: for every node, those of its last text once for
    every conversation but the first).  Ends: ``member``, ``conv_id``, ``depth``.
    Without any conversation both are empty.
    """
    ship_package(turns.sparkSession)
    prefixes = materialize(_prefixes(turns, conversations), "trie-prefixes")
    parent = [F.col(f"parent_{c}") for c in _NODE[1:]]
    nodes = prefixes.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.min("chars").alias("chars"), *(F.min(c).alias(f"parent_{n}") for c, n in zip(parent, _NODE[1:], strict=True)),
    )
    nodes = materialize(nodes, "trie-nodes")

    shared = nodes.where((F.col("n_convs") > SHARD_CONVERSATIONS) | (F.col("depth") == 0))
    shared = materialize(shared.withColumn("shared", F.lit(True)), "trie-shared")
    # A conversation's shard is its first node that few others share.
    placed = prefixes.join(shared.select(*_NODE, "shared"), _NODE, "left")
    own = F.when(F.col("shared").isNull(), F.struct(*_NODE))
    shards = placed.groupBy("conv_id").agg(F.min(own).alias("shard")).where("shard IS NOT NULL")
    rest = nodes.join(shared.select(*_NODE), _NODE, "left_anti").join(shards, "conv_id")
    rest = rest.withColumn("top", F.col("shard") == F.struct(*_NODE)).withColumn("shard", F.xxhash64("shard"))
    below = materialize(_with_totals(rest.repartition("shard")), "trie-shards")

    sums = [F.sum(c).alias(f"below_{c}") for c in _TOTALS[1:]]
    arrived = below.where("top").groupBy((F.col("depth") - 1).alias("depth"), *(F.col(f"parent_{c}").alias(c) for c in _NODE[1:]))
    arrived = arrived.agg(F.count("*").alias("below_n_children"), *sums)
    above = shared.join(arrived, _NODE, "left").withColumn("top", F.lit(False))
    above = materialize(_with_totals(above.coalesce(1)), "trie-top")

    trie = below.drop("top").unionByName(above.drop("top"))
    upper = trie.select(
        (F.col("depth") + 1).alias("depth"), *(F.col(c).alias(f"parent_{c}") for c in _NODE[1:]), F.col("conv_id").alias("parent_conv_id")
    )
    trie = trie.join(upper, ["depth", "parent_key_a", "parent_key_b"], "left")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("last"))
    last = last.select(F.col("conv_id").alias("member"), "last.*")
    ends = last.join(nodes.select(*_NODE, "conv_id"), _NODE).select("member", "conv_id", "depth")
    return trie.select("conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS), ends


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and prefix, the empty one included.

    A prefix's key are 128 bits: the hashes of its turns with their places, all
    combined by exclusive or.  They are summed up block by block, so that a long
    conversation is spread over many tasks.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = ["_none", "turn", "role", "text"]
    rows = rows.withColumn("_none", F.col("turn").isNotNull())
    depth = number_within_groups(rows, "conv_id", order, "depth").select(
        "conv_id", "depth", F.char_length("text").cast("long").alias("chars"),
        F.xxhash64("depth", "role", "text").alias("a"), F.xxhash64("text", "depth", "role", F.lit(1)).alias("b"),
        F.floor(F.col("depth") / BLOCK_TURNS).alias("block"),
    )
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = depth.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"past_{c}") for c in "ab"))
    keys = [F.bit_xor(c).over(within).alias(f"run_{c}") for c in "ab"]
    run = depth.select("*", *keys).join(blocks, ["conv_id", "block"])
    key = {c: F.col(f"run_{c}").bitwiseXOR(F.col(f"past_{c}")) for c in "ab"}
    full = run.select(
        "conv_id", "depth", key["a"].alias("key_a"), key["b"].alias("key_b"), "chars",
        key["a"].bitwiseXOR(F.col("a")).alias("parent_key_a"), key["b"].bitwiseXOR(F.col("b")).alias("parent_key_b"),
    )
    known = turns.select("conv_id")
    known = (known.union(conversations.select("conv_id")) if conversations is not None else known).distinct()
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return full.union(known.select("conv_id", zero, zero, zero, zero, none, none))


def _with_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their totals; every partition holds whole subtrees, or sums of what lies below them."""
    below = [F.coalesce(F.col(c), F.lit(0)).alias(c) if c in nodes.columns else F.lit(0).cast("long").alias(c)
             for c in (f"below_{t}" for t in _TOTALS)]
    names = [*_NODE, "parent_key_a", "parent_key_b", "conv_id", "n_convs", "chars", "top"]
    ordered = nodes.select(*names, *below).sortWithinPartitions(F.desc("depth"), "key_a", "key_b")
    conv_type = nodes.schema["conv_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in [*_NODE, "parent_key_a", "parent_key_b"])
    schema = f"{longs}, conv_id {conv_type}, n_convs long, top boolean, " + ", ".join(f"{c} long" for c in _TOTALS)
    return ordered.mapInArrow(partial(_pass_totals_up, queued=QUEUED), schema)


def _pass_totals_up(batches: Iterator[pa.RecordBatch], queued: int) -> Iterator[pa.RecordBatch]:
    """Total up sorted nodes, deepest first; a total waits in the queue until its receiver's turn comes."""
    waiting = SpillingQueue(queued)
    for batch in batches:
        rows = [batch.column(c).to_pylist() for c in range(batch.num_columns)]
        totals = []
        for depth, a, b, up_a, up_b, _, n_convs, chars, top, children, leaves, saved in zip(*rows, strict=True):
            for more_leaves, more_saved in waiting.take((-depth, a, b)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            total = (leaves or 1, saved + (n_convs - 1) * chars)
            totals.append((children, *total))
            if depth and not top:
                waiting.put((1 - depth, up_a, up_b), total)
        kept = [c for i, c in enumerate(batch.columns[:9]) if i != 7]
        yield pa.RecordBatch.from_arrays(
            [*kept, *(pa.array(c, pa.int64()) for c in (zip(*totals, strict=True) if totals else ([], [], [])))],
            [*_NODE, "parent_key_a", "parent_key_b", "conv_id", "n_convs", "top", *_TOTALS],
        )


class SpillingQueue:
    """A priority queue that keeps ``capacity`` entries in memory and the others in sorted runs on disk.

    Runs are unnamed files of the task, as those of Spark's own sorts: they vanish with it.
    """

    def __init__(self, capacity: int):
        self.capacity, self.recent, self.runs, self.count = capacity, [], [], 0

    def put(self, key: tuple, value: tuple) -> None:
        heapq.heappush(self.recent, (key, value))
        if len(self.recent) > self.capacity:
            run = tempfile.TemporaryFile()
            for entry in sorted(self.recent):
                pickle.dump(entry, run)
            run.seek(0)
            self.recent = []
            self._next(run)

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and return the values of every entry with the smallest key, if that is ``key``."""
        while self.recent and self.recent[0][0] == key:
            yield heapq.heappop(self.recent)[1]
        while self.runs and self.runs[0][0] == key:
            _, _, value, run = heapq.heappop(self.runs)
            self._next(run)
            yield value

    def _next(self, run) -> None:
        """Let a run wait by its next entry; an exhausted one closes."""
        try:
            key, value = pickle.load(run)
        except EOFError:
            run.close()
            return
        self.count += 1
        heapq.heappush(self.runs, (key, self.count, value, run))


def ended_conversations(ends: DataFrame) -> DataFrame:
    """Per node at which conversations end, ``ends_sha256``: the digest of their ids, ascending and joined by commas.

    The ids stream through the task of their node, however many end there.
    """
    ship_package(ends.sparkSession)
    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    conv_type = ends.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "depth", "member").mapInArrow(_digests, f"conv_id {conv_type}, depth long, ends_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (conv, depth) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(str(member).encode())
            else:
                digest.update(f",{member}".encode())
        yield _digest_rows(done, batch.schema)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())], batch.schema)


def _digest_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    types = [schema.field(0).type, pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "depth", "ends_sha256"])
