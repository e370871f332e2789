"""The tree of shared beginnings of conversations, with totals for every node.

A conversation becomes a path of turn hashes. Sampled paths, the splitters, cut the sorted paths into shards of about
equal size. A node can only have conversations in several shards if it lies on a splitter's path, so the tree of these
paths, the skeleton, goes to every task. Each shard is sorted and walked once: nodes off the skeleton are finished
there, nodes on it give partial totals, which are added up afterwards.

Conversations with equal paths are told apart by their ids, so a much repeated conversation spreads over shards.
Where only one conversation is left, its remaining nodes travel as one row.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.storage import stored

STEP = 20  # bytes of a turn in a path: its hash and the length of its text
SAMPLES = 16  # sampled conversations for each shard
SPLITTER_TURNS = 256  # longest splitter, which bounds the skeleton
IDS_AT_ONCE = 10_000
NO_IDS = hashlib.sha256().hexdigest()

# Finished nodes have a conv_id and a range of depths. Partial ones have a node of the skeleton, and so do the ids of
# conversations that end there, as pieces of text in the order of shard and piece.
SHARD_SCHEMA = ("conv_id long, first_depth int, last_depth int, parent_conv_id long, parent_node long, n_convs long, "
                "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, node long, shard int, "
                "piece int, ids string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` per conversation, its turns in order, ``STEP`` bytes each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # The role's length keeps "a", "bc" apart from "ab", "c".
    step = F.concat(F.md5(F.concat_ws(":", F.length(role).cast("string"), F.concat(role, text)).cast("binary")),
                    F.lpad(F.hex(F.length(text)), 8, "0"))
    steps = turns.where("conv_id is not null").select("conv_id", F.struct("turn", step.alias("step")).alias("turn"))
    # sort_array puts NULL turn numbers first.
    joined = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.concat_ws("", "turns.step")).alias("path"))
    if conversations is None:
        return joined
    every = conversations.where("conv_id is not null").select("conv_id").distinct().join(joined, "conv_id", "full")
    return every.select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // STEP
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax()) // STEP


def chars(path: bytes, depth: int) -> int:
    """Length of the text at ``depth`` of a path."""
    return int.from_bytes(path[depth * STEP - 4:depth * STEP]) if depth else 0


class Skeleton:
    """The tree of the splitters' paths. A node is named by the first splitter that it lies on and its depth."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.nodes: list[list[int]] = []
        before = [0]
        for i, (path, _) in enumerate(splitters):
            same = shared_turns(splitters[i - 1][0], path) if i else 0
            before = before[:same + 1] + [i << 32 | d for d in range(same + 1, len(path) // STEP + 1)]
            self.nodes.append(before)

    def on_path(self, shard: int, path: bytes) -> list[int]:
        """The nodes that ``path`` shares with the skeleton; the splitters beside a shard share the most."""
        found = [0]
        for i in (shard - 1, shard):
            if 0 <= i < len(self.splitters):
                same = shared_turns(self.splitters[i][0], path)
                if same >= len(found):
                    found = self.nodes[i][:same + 1]
        return found

    def rows(self) -> list[tuple[int, int, int | None, int, int, list[int]]]:
        """``node, depth, parent, children, chars`` (of all texts below and its own) ``, above`` (childless nodes)."""
        found = {0: [0, None, 0, 0, [0]]}
        for (path, _), nodes in zip(self.splitters, self.nodes, strict=True):
            for depth, node in enumerate(nodes):
                if node not in found:
                    found[node] = [depth, nodes[depth - 1], 0, chars(path, depth), nodes[:depth + 1]]
        for depth, parent, children, length, above in reversed(found.values()):
            if parent is not None:
                found[parent][2] += 1
                found[parent][3] += length
        return [(node, *x[:4], [] if x[2] else x[4]) for node, x in found.items()]


class Open:
    """A node whose subtree is being walked."""

    __slots__ = ("node", "chars", "conv", "convs", "children", "leaves", "saved", "ends", "waiting", "pieces")

    def __init__(self, node: int | None, length: int):
        self.node, self.chars, self.conv, self.pieces = node, length, None, 0
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []
        self.waiting: list[list] = []

    def add(self, conv: int, convs: int, leaves: int, saved: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs, self.leaves, self.saved = self.convs + convs, self.leaves + leaves, self.saved + saved


class Walk:
    """One pass over sorted paths, which leaves the rows of :data:`SHARD_SCHEMA` in ``out``."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.shard, self.before, self.stack, self.out = skeleton, None, 0, [], []

    def row(self, shard: int, path: bytes, conv: int, following: int) -> None:
        """Takes the next conversation; ``following`` is how many turns the one after it shares with it."""
        if shard != self.shard:
            self.close(0)
            self.shard, self.before = shard, 0
        self.close(self.before + 1)
        on, length = self.skeleton.on_path(shard, path), len(path) // STEP
        alone = max(self.before, following, len(on) - 1)  # below this depth, no other conversation comes here
        for depth in range(len(self.stack), min(length, alone) + 1):
            self.stack.append(Open(on[depth] if depth < len(on) else None, chars(path, depth)))
        top = self.stack[-1]
        if length <= alone:
            top.add(conv, 1, 0, 0)
            top.ends.append(str(conv))
            if top.node is not None and len(top.ends) == IDS_AT_ONCE:
                self.ends(top)
        else:
            top.add(conv, 1, 1, 0)
            top.children += 1
            self.child(top, [conv, len(self.stack), length, None, None, 1, None, 1, 0, None])
        self.before = following

    def child(self, parent: Open, found: list) -> None:
        """A finished node waits for its parent's smallest conversation, which only that one's end shows."""
        if parent.node is None:
            parent.waiting.append(found)
        else:
            found[4] = parent.node
            self.out.append((*found, None, None, None, None))

    def ends(self, top: Open) -> None:
        self.out.append((None,) * 10 + (top.node, self.shard, top.pieces, ",".join(top.ends)))
        top.ends, top.pieces = [], top.pieces + 1

    def close(self, depth: int) -> None:
        """Ends all nodes at ``depth`` and below."""
        while len(self.stack) > depth:
            top = self.stack.pop()
            parent = self.stack[-1] if self.stack else None
            if top.node is None:
                top.saved += (top.convs - 1) * top.chars
                top.leaves += not top.children
                for found in top.waiting:
                    found[3] = top.conv
                    self.out.append((*found, None, None, None, None))
                parent.children += 1
                ends = hashlib.sha256(",".join(top.ends).encode()).hexdigest() if top.ends else NO_IDS
                self.child(parent, [top.conv, len(self.stack), len(self.stack), None, None, top.convs, top.children,
                                    top.leaves, top.saved, ends])
            else:
                # One text of each node is not saved; that is taken off when all shards are added up.
                top.saved += top.convs * top.chars
                if top.ends:
                    self.ends(top)
                self.out.append((top.conv, None, None, None, None, top.convs, top.children, top.leaves, top.saved, None,
                                 top.node, None, None, None))
            if parent is not None:
                parent.add(top.conv, top.convs, top.leaves, top.saved)


def find_splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """At most ``shards - 1`` conversations that cut all of them, sorted by path and id, into even parts."""
    n, wanted = paths.count(), shards * SAMPLES
    drawn = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < min(1.0, wanted / max(n, 1)) * (1 << 30)).select(
        F.substring("path", 1, SPLITTER_TURNS * STEP).alias("path"), "conv_id")
    place = F.row_number().over(Window.orderBy("path", "conv_id"))
    chosen = drawn.withColumn("place", place).where(F.col("place") % SAMPLES == 0).orderBy("place")
    return [(bytes(r.path), r.conv_id) for r in chosen.collect()]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, from the empty one (depth 0) to whole ones.

    ``turns`` needs ``conv_id, turn, role, text``; ``conversations``, if given, lists in ``conv_id`` those that may
    have no turns. Other columns are ignored. Turns go by number, NULL first; those that share one, by a hash of their
    content. A NULL role or text counts as empty. Rows without a ``conv_id`` belong to no conversation. No conversations
    give no nodes. The turns of one conversation, 20 bytes each, are one row.

    Returns a row per node: ``conv_id``, the smallest conversation that begins so; ``depth``; ``parent_conv_id``, NULL
    for the root; ``n_convs``, conversations that begin so; ``n_children``; ``n_leaves``, childless nodes below it or
    itself; ``saved_tokens``, characters saved below it and in it if each node's text is processed once only;
    ``ends_sha256``, of the ids of conversations that end here, ascending and joined by commas.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "conversation_paths")
    skeleton = Skeleton(find_splitters(paths, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    shared = spark.sparkContext.broadcast(skeleton)  # bounded by the number of shards

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters = shared.value.splitters
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            yield batch.append_column("shard", pa.array([bisect_left(splitters, x) for x in rows], pa.int32()))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, walker, last = [c.split()[0] for c in SHARD_SCHEMA.split(", ")], Walk(shared.value), None
        kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}

        def done() -> pa.RecordBatch:
            columns = zip(*walker.out, strict=True)
            walker.out = []
            return pa.RecordBatch.from_arrays([pa.array(x, kinds[c.split()[1]]) for x, c in zip(
                columns, SHARD_SCHEMA.split(", "), strict=True)], names=names)

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv_id")), strict=True):
                if last is not None:
                    walker.row(*last, shared_turns(last[1], row[1]) if last[0] == row[0] else 0)
                last = row
                if len(walker.out) > IDS_AT_ONCE:
                    yield done()
        if last is not None:
            walker.row(*last, 0)
            walker.close(0)
            yield done()

    dealt = paths.select("conv_id", "path").mapInArrow(deal, "conv_id long, path binary, shard int")
    sorted_paths = dealt.repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    walked = stored(sorted_paths.mapInArrow(walk, SHARD_SCHEMA), "trie_shards")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node == now:
                    state.update(b"," + ids.encode())
                else:
                    if now is not None:
                        yield pa.RecordBatch.from_pydict({"node": [now], "ends_sha256": [state.hexdigest()]})
                    now, state = node, hashlib.sha256(ids.encode())
        if now is not None:
            yield pa.RecordBatch.from_pydict({"node": [now], "ends_sha256": [state.hexdigest()]})

    # A hash takes its ids in order, so one task reads those that end at one node, as a stream of large pieces.
    ends = (walked.where("ids is not null").select("node", "shard", "piece", "ids").repartition("node")
            .sortWithinPartitions("node", "shard", "piece").select("node", "ids")
            .mapInArrow(hashed, "node long, ends_sha256 string"))
    known = spark.createDataFrame(skeleton.rows(), "node long, depth int, parent_node long, children long, chars long, "
                                                   "above array<long>")
    sums = walked.where("node is not null and ids is null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves",
                                                                         "saved_tokens")))
    joined = stored(known.join(sums, "node").join(ends, "node", "left").withColumn(
        "n_children", F.col("n_children") + F.col("children")), "trie_skeleton")
    childless = joined.where("n_children = 0").select(F.explode("above").alias("node")).groupBy("node").agg(
        F.count("*").alias("more"))
    parents = joined.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("skeleton_conv_id"))
    spanning = joined.join(childless, "node", "left").join(F.broadcast(parents), "parent_node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("skeleton_conv_id").alias("parent_conv_id"), "n_convs",
        "n_children", (F.col("n_leaves") + F.coalesce("more", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") - F.col("chars")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))

    lone, last = F.col("ends_sha256").isNull(), F.col("depth") == F.col("last_depth")
    finished = (walked.where("node is null").join(F.broadcast(parents), "parent_node", "left")
                .withColumn("depth", F.explode(F.sequence("first_depth", "last_depth"))).select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > F.col("first_depth"), F.col("conv_id"))
        .otherwise(F.coalesce("parent_conv_id", "skeleton_conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(lone, F.when(last, 0).otherwise(1)).otherwise(F.col("n_children")).alias("n_children"),
        "n_leaves", "saved_tokens",
        F.when(~lone, F.col("ends_sha256")).when(last, F.sha2(F.col("conv_id").cast("string"), 256))
        .otherwise(NO_IDS).alias("ends_sha256")))
    return spanning.union(finished)
