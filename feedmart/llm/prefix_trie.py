"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node stands for one sequence of first turns.  In the sorted order of conversations its members lie
next to each other.  Some conversations are picked as splitters, and the sorted order is cut there into
shards.  Only a node on the path of a splitter can have members in two shards; these nodes are the
skeleton.  It is small and goes to every task.  A shard finishes all its other nodes in one pass and
adds up what it knows of skeleton nodes.  Those partial sums are then reduced to one row per skeleton
node.

Turns are compared by a digest, so texts are neither moved nor sorted.  Equal conversations are counted
together first, so any number of copies is one entry of a shard.

A conversation without turns belongs to the root.  A NULL role or text counts as an empty one.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import written

WORDS = r"[^\x20\x09-\x0D]+"
TURN_BYTES, WORD_BYTES = 20, 4  # a turn's digest of 16 bytes and its number of words
SPLITTER_TURNS = 256  # a splitter needs no more turns than this; conversations may have any number
SAMPLES_PER_SHARD = 16
IDS_TOGETHER = 1 << 14

NODE_COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
NO_IDS = hashlib.sha256().hexdigest()


def turn_key(role: Column, text: Column) -> Column:
    """What tells one turn from another, with the number of words of its text: 20 bytes in hexadecimal."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), 1, 2 * (TURN_BYTES - WORD_BYTES))
    return F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 2 * WORD_BYTES, "0"))


def conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with the keys of its ``turns`` in order, from rows of ``turn``, ``role`` and ``text``.

    A NULL turn number comes first.  Turns of equal number are ordered by their keys, and repeated rows
    are repeated turns.
    """
    keyed = rows.select("conv_id", F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key")).alias("turn"))
    return keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select("conv_id", F.col("turns.key").alias("turns"))


def _splitters(paths: DataFrame, shards: int) -> list[bytes]:
    """Sorted paths that cut the distinct ones into about equal shards, each as short as it can be."""
    first_turns = F.substring("path", 1, SPLITTER_TURNS * TURN_BYTES).alias("path")
    picked = paths.select(first_turns).distinct().orderBy(F.xxhash64("path")).limit(shards * SAMPLES_PER_SHARD).collect()
    sample = sorted(bytes(row["path"]) for row in picked)
    found, before = [], b""
    for path in sample[SAMPLES_PER_SHARD - 1 :: SAMPLES_PER_SHARD]:
        shortest = path[: (_shared_turns(before, path) + 1) * TURN_BYTES]
        if shortest:
            found.append(shortest)
        before = path
    return found


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    most = min(len(a), len(b)) // TURN_BYTES
    if a[: most * TURN_BYTES] == b[: most * TURN_BYTES]:
        return most
    low, high = 0, most  # the first ``low`` turns are equal, the first ``high`` are not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * TURN_BYTES : middle * TURN_BYTES] == b[low * TURN_BYTES : middle * TURN_BYTES]:
            low = middle
        else:
            high = middle
    return low


@dataclass(slots=True)
class _Node:
    """What is known of a node so far."""

    depth: int
    words: int = 0
    skeleton: int | None = None
    least: int | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    waiting: list[tuple] = field(default_factory=list)  # finished children, until the least member is known

    def take(self, least: int, members: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.members += members


PARTIAL_COLUMNS = f"{NODE_COLUMNS}, skeleton long, parent long"


class _Shard:
    """Walks the sorted paths of a shard and yields its nodes as they are finished."""

    def __init__(self, skeleton: dict[bytes, int]):
        self.skeleton = skeleton
        self.open = [_Node(0, skeleton=skeleton[b""])]
        self.path = b""
        self.rows: list[tuple] = []
        self.ids = None  # digest of the ids of conversations that end at the last open node

    def close(self, depth: int) -> None:
        """Finish all open nodes below ``depth``."""
        if self.ids is not None:
            self.open[-1].ends = self.ids.hexdigest()
            self.ids = None
        while len(self.open) > depth + 1:
            node, parent = self.open.pop(), self.open[-1]
            parent.take(node.least, node.members)
            if node.skeleton is not None:
                self.finish_skeleton(node)
                continue
            node.saved += (node.members - 1) * node.words
            node.leaves = node.leaves or 1
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
            for least, child_depth, *rest in node.waiting:
                self.rows.append((least, child_depth, node.least, *rest, None, None))
            row = (node.least, node.depth, node.members, node.children, node.leaves, node.saved, node.ends or NO_IDS)
            if parent.skeleton is None:
                parent.waiting.append(row)
            else:
                self.rows.append((*row[:2], None, *row[2:], None, parent.skeleton))

    def finish_skeleton(self, node: _Node) -> None:
        self.rows.append((node.least, node.depth, None, node.members, node.children, node.leaves, node.saved, node.ends, node.skeleton, None))

    def add(self, path: bytes, least: int, members: int, ids: str) -> None:
        """The next conversations in order: ``members`` of one path, with their ids in text form."""
        if path != self.path or self.ids is None:
            shared = _shared_turns(self.path, path)
            self.close(shared)
            for depth in range(shared + 1, len(path) // TURN_BYTES + 1):
                end = depth * TURN_BYTES
                on_skeleton = self.open[-1].skeleton is not None
                self.open.append(
                    _Node(depth, int.from_bytes(path[end - WORD_BYTES : end]), self.skeleton.get(path[:end]) if on_skeleton else None)
                )
            self.path, self.ids = path, hashlib.sha256(ids.encode())
        else:
            self.ids.update(b"," + ids.encode())
        self.open[-1].take(least, members)

    def end(self) -> None:
        self.close(0)
        if self.open[0].members:
            self.finish_skeleton(self.open[0])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows), schema, strict=True)], schema=schema)


def _finish_skeleton(spark: SparkSession, partial: DataFrame, skeleton: dict[bytes, int]) -> DataFrame:
    """Rows of the skeleton's nodes from the partial sums of all shards."""
    summed = partial.groupBy("skeleton").agg(
        F.min("conv_id").alias("least"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends"),
    )
    known = {row["skeleton"]: row.asDict() for row in summed.collect()}  # as many rows as splitters have turns
    rows = []
    for path, number in sorted(skeleton.items(), key=lambda item: -len(item[0])):  # children before parents
        if (node := known.get(number)) is None:
            continue
        words = int.from_bytes(path[-WORD_BYTES:]) if path else 0
        node["saved_tokens"] += (node["n_convs"] - 1) * words
        node["n_leaves"] = node["n_leaves"] or 1
        above = known[skeleton[path[:-TURN_BYTES]]] if path else None
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
        rows.append((
            node["least"], len(path) // TURN_BYTES, above and above["least"], node["n_convs"], node["n_children"], node["n_leaves"],
            node["saved_tokens"], node["ends"] or NO_IDS, number,
        ))
    return spark.createDataFrame(rows, f"{NODE_COLUMNS}, skeleton long")


def nodes(found: DataFrame, spark: SparkSession) -> DataFrame:
    """One row per node of the trie of ``conversations``, given as ``conv_id`` and ``turns``; ids must be distinct.

    ``conv_id`` is the node's smallest member, ``depth`` its number of turns and ``parent_conv_id`` the
    smallest member of the node above (NULL at the root).  ``n_convs`` counts members, ``n_children``
    nodes right below and ``n_leaves`` nodes without children in the subtree.  ``saved_tokens`` is the
    number of words that need not be read again when each node of the subtree is read once.
    ``ends_sha256`` is the digest of the ids, in order and joined by commas, of conversations that end
    here, so two builds can be compared.  An empty table has no nodes.
    """
    path = F.unhex(F.coalesce(F.array_join("turns", ""), F.lit("")))
    together = F.floor(F.col("conv_id") / IDS_TOGETHER)
    groups = found.select("conv_id", path.alias("path"), together.alias("ids_from")).groupBy("path", "ids_from").agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    paths = written(groups, spark, "conversation_paths")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(paths, shards)
    prefixes = {b""} | {s[:end] for s in splitters for end in range(TURN_BYTES, len(s) + 1, TURN_BYTES)}
    skeleton = {prefix: number for number, prefix in enumerate(sorted(prefixes))}

    @F.arrow_udf("int")
    def shard(path: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, x) for x in path.to_pylist()], pa.int32())

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walked = _Shard(skeleton)
        for batch in batches:
            for path, least, members, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                walked.add(path, least, members, ids)
            if walked.rows:
                yield _batch(walked.rows, schema)
                walked.rows = []
        walked.end()
        if walked.rows:
            yield _batch(walked.rows, schema)

    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, PARTIAL_COLUMNS.split(", "))])
    sharded = paths.withColumn("shard", shard("path")).repartition(shards, "shard").sortWithinPartitions("path", "ids_from")
    walked = sharded.select("path", F.get("ids", F.lit(0)).alias("least"), F.size("ids").cast("long").alias("members"), F.array_join("ids", ",").alias("ids"))
    partial = written(walked.mapInArrow(walk, PARTIAL_COLUMNS), spark, "trie_nodes")
    top = _finish_skeleton(spark, partial.where("skeleton is not null"), skeleton)
    named = partial.where("skeleton is null").join(
        F.broadcast(top.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("above"))), "parent", "left"
    ).withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [column.split()[0] for column in NODE_COLUMNS.split(", ")]
    return named.select(*columns).union(top.select(*columns))
