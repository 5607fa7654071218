"""Prefix trie of conversations: which openings are shared, and how many words sharing them saves.

A node stands for one distinct sequence of first turns.  Conversations are sorted by their path of turns
and cut into shards at splitters.  A node whose conversations lie in several shards is a beginning of a
splitter, so the splitters' own small trie, the skeleton, is sent to every task.  A shard completes all
other nodes by itself; skeleton nodes get partial counts from each shard, which are added up.

Sorting also goes by conversation id, so even a path that very many conversations share is cut into
shards of bounded size.  Shards and skeleton both grow with the square root of the number of
conversations.  The turns of one conversation are held in one row.

Missing roles and texts count as empty, and rows without a conversation id belong to no conversation.
Turns are ordered by their number, missing ones first, equal ones by role and text; repeated rows are
turns of their own.  An empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.text import whole, words
from spark_demand.session import materialize

#: Bytes that stand for a turn in a path.
KEY = 16
#: Conversation ids in one piece of a list that several shards share.
PIECE = 500

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: What a shard returns: its own nodes, and counts and lists of members for skeleton nodes (``shared``).
PART = pa.schema(
    [("kind", pa.string()), ("shared", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64())]
    + [("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("words", pa.int64()), ("ends", pa.string()), ("shard", pa.int64()), ("piece", pa.int64())]
)
PART_TYPES = "kind string, shared long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends string, shard long, piece long"


def nested(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, an array of (turn, role, text)."""
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), whole(F.col(role)).alias("role"), whole(F.col(text)).alias("text"))))
    known = df.where(F.col(conv_id).isNotNull())
    return known.groupBy(F.col(conv_id).cast("long").alias("conv_id")).agg(turns.alias("turns"))


class Skeleton:
    """The trie of the splitters' paths, its nodes numbered so that parents come before their children."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters, self.parents, self.depths = sorted(splitters), [-1], [0]
        self.children: dict[tuple[int, bytes], int] = {}
        for path, _ in self.splitters:
            node = 0
            for at in range(0, len(path), KEY):
                key = (node, path[at : at + KEY])
                if key not in self.children:
                    self.children[key] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(self.depths[node] + 1)
                node = self.children[key]


class Node:
    """A node that still gets members, while its shard is read in order."""

    __slots__ = ("key", "shared", "words", "conv_id", "n", "children", "leaves", "saved", "ends", "below")

    def __init__(self, key: bytes, shared: int | None, words: int):
        self.key, self.shared, self.words, self.conv_id = key, shared, words, None
        self.n = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []
        self.below: list[dict] = []  # children that wait for this node's smallest conversation


def digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def shard_nodes(shard: int, conversations: list[tuple[bytes, int, list[int]]], skeleton: Skeleton) -> list[dict]:
    """Nodes and partial counts of one shard of (path, conversation id, words of each turn)."""
    out: list[dict] = []
    stack = [Node(b"", 0, 0)]

    def close() -> None:
        node, depth = stack.pop(), len(stack)
        parent = stack[-1] if stack else None
        if node.shared is None:
            leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.words
            counts = {"n_convs": node.n, "n_children": node.children, "n_leaves": leaves, "saved_tokens": saved}
            parent.below.append({"kind": "node", "conv_id": node.conv_id, "depth": depth, "ends": digest(node.ends)} | counts)
            parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved
            waiting = {"parent_conv_id": node.conv_id}
        else:
            counts = {"n_convs": node.n, "n_children": node.children, "n_leaves": node.leaves, "saved_tokens": node.saved, "words": node.words}
            out.append({"kind": "shared", "shared": node.shared, "conv_id": node.conv_id} | counts)
            pieces = range(0, len(node.ends), PIECE)
            out.extend({"kind": "ends", "shared": node.shared, "ends": ",".join(map(str, node.ends[i : i + PIECE])), "shard": shard, "piece": i} for i in pieces)
            waiting = {"shared": node.shared}
        out.extend(child | waiting for child in node.below)
        if parent:
            parent.n += node.n
            parent.conv_id = node.conv_id if parent.conv_id is None else min(parent.conv_id, node.conv_id)

    for path, conv_id, sizes in sorted(conversations, key=lambda c: c[:2]):
        same = 0
        while same < min(len(stack) - 1, len(sizes)) and stack[same + 1].key == path[same * KEY : (same + 1) * KEY]:
            same += 1
        while len(stack) > same + 1:
            close()
        for i in range(same, len(sizes)):
            key, above = path[i * KEY : (i + 1) * KEY], stack[-1].shared
            stack.append(Node(key, None if above is None else skeleton.children.get((above, key)), sizes[i]))
        last = stack[-1]
        last.n += 1
        last.conv_id = conv_id if last.conv_id is None else min(last.conv_id, conv_id)
        last.ends.append(conv_id)
    while stack:
        close()
    return out


def complete_skeleton(skeleton: Skeleton, sums: dict[int, dict]) -> list[tuple]:
    """Skeleton nodes with their final counts, from the sums over all shards."""
    nodes = [dict(sums[i]) for i in range(len(skeleton.parents))]
    for i in reversed(range(len(nodes))):
        node = nodes[i]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if i:
            above = nodes[skeleton.parents[i]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    parent = lambda i: nodes[skeleton.parents[i]]["conv_id"] if i else None
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return [(i, n["conv_id"], skeleton.depths[i], parent(i), *[n[c] for c in counts]) for i, n in enumerate(nodes)]


def joined_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the lists of each skeleton node, read piece by piece."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        row = lambda: pa.RecordBatch.from_pydict({"shared": pa.array([node], pa.int64()), "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            for shared, ends in zip(batch.column("shared").to_pylist(), batch.column("ends").to_pylist()):
                if shared != node:
                    if state:
                        yield row()
                    node, state = shared, hashlib.sha256(ends.encode())
                else:
                    state.update(f",{ends}".encode())
        if state:
            yield row()

    ordered = pieces.repartition("shared").sortWithinPartitions("shared", "shard", "piece")
    return ordered.select("shared", "ends").mapInArrow(hashed, "shared long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per node of the trie of (conv_id, turns).

    ``conv_id`` is the smallest conversation that begins with the node's turns, ``ends_sha256`` the digest
    of the ids of those that end there.  ``saved_tokens`` counts, over the node and all below it, the words of the last
    turn for every conversation but the first.
    """
    spark: SparkSession = conversations.sparkSession
    turn_key = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))
    path = F.unhex(F.array_join(F.transform("turns", turn_key), ""))
    paths = materialize(conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda t: F.size(words(t["text"]))).alias("sizes")), "paths")
    count = paths.count()
    if not count:
        return spark.createDataFrame([], NODE)
    shards = shards or math.ceil(math.sqrt(count) / 2)
    # Splitters come from a sample that holds some 64 conversations for each shard.
    drawn = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(max(1, count // (64 * shards)))) == 0)
    firsts = drawn.repartitionByRange(shards, "path", "conv_id").groupBy(F.spark_partition_id()).agg(F.min(F.struct("path", "conv_id")).alias("first"))
    skeleton = Skeleton([(bytes(r.first.path), r.first.conv_id) for r in firsts.select("first").collect()])
    shared = spark.sparkContext.broadcast(skeleton)

    @F.pandas_udf("long")
    def shard_of(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([bisect_right(shared.value.splitters, (bytes(p), c)) for p, c in zip(*part)], dtype="int64")

    def completed(key: tuple, table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("path", "conv_id", "sizes")]
        return pa.Table.from_pylist(shard_nodes(key[0].as_py(), list(zip(*columns)), shared.value), PART)

    parts = materialize(paths.withColumn("shard", shard_of("path", "conv_id")).groupBy("shard").applyInArrow(completed, PART_TYPES), "trie")
    total = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    sums = parts.where("kind = 'shared'").groupBy("shared").agg(F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *total.values())
    upper = spark.createDataFrame(complete_skeleton(skeleton, {r.shared: r.asDict() for r in sums.collect()}), f"shared long, {NODE.rpartition(',')[0]}")
    ends = F.coalesce("ends_sha256", F.lit(digest([]))).alias("ends_sha256")
    names = [c.split()[0] for c in NODE.split(", ")]
    top = upper.join(joined_digests(parts.where("kind = 'ends'")), "shared", "left").select(*names[:-1], ends)
    # The skeleton has as many nodes as the splitters' paths have turns, so it fits into every task.
    above = F.broadcast(upper.select("shared", F.col("conv_id").alias("above")))
    lower = parts.where("kind = 'node'").withColumnRenamed("ends", "ends_sha256").join(above, "shared", "left")
    return top.unionByName(lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*names))
