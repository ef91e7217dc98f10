"""The trie of conversations that begin with the same turns.

A burst trie: conversations wait in containers under trie heads, first all under the root. A container that has grown too large bursts:
its head becomes a node, and its conversations move on to one container for each next turn. The remaining
containers are small; each is sorted and swept into its nodes within one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.shared_storage import stored

#: A container bursts beyond this many turns, unless it holds one sequence only.
CONTAINER_TURNS = 10_000

NO_CONVERSATIONS = hashlib.sha256(b"").hexdigest()
_NODE = "head long, parents array<long>, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_BATCH_ROWS = 20_000


def turn_sequences(turns: DataFrame) -> DataFrame:
    """conv_id and its turns in order, each as a hash of role and text and the text's UTF-8 bytes.

    A null role or text is empty. Turns with the same number are ordered by role and text.
    A conversation whose only row has a null role, text and turn number has that one empty turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(text).alias("said"), F.xxhash64(role, text).alias("id"), F.octet_length(text).cast("long").alias("bytes"))
    in_order = F.sort_array(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes"))).alias("turns"))


def _end_digests(convs: DataFrame) -> DataFrame:
    """path, ends_sha256: SHA-256 of the ascending conv_ids of each path, joined by commas, read as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest = None, None
        for batch in batches:
            done = []
            for this, rows in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True), key=lambda row: row[0]):
                ids = ",".join(str(conv) for _, conv in rows).encode()
                if digest is not None and this == path:
                    digest.update(b"," + ids)
                    continue
                if digest is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = this, hashlib.sha256(ids)
            yield _batch(done, ["path", "ends_sha256"], [pa.int64(), pa.string()])
        if digest is not None:
            yield _batch([(path, digest.hexdigest())], ["path", "ends_sha256"], [pa.int64(), pa.string()])

    return convs.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(run, "path long, ends_sha256 string")


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


class _Node:
    __slots__ = ("conv_id", "bytes", "n_convs", "n_children", "n_leaves", "saved", "ends", "below")

    def __init__(self, size: int):
        self.conv_id, self.bytes, self.n_convs, self.ends = None, size, 0, NO_CONVERSATIONS
        self.n_children = self.n_leaves = self.saved = 0
        self.below: list[tuple] = []


def sweep(depth: int, sequences: list[tuple]) -> Iterator[tuple]:
    """The nodes of one container, its head at the given depth included, as depth, conv_id, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256.

    sequences: (ids, bytes, n_convs, conv_id, ends_sha256), sorted by ids; all share their first ids up to the depth.
    """
    path = [_Node(sequences[0][1][depth - 1] if depth else 0)]
    last: list[int] = []

    def close() -> Iterator[tuple]:
        node = path.pop()
        node.saved += (node.n_convs - 1) * node.bytes
        node.n_leaves = node.n_leaves or 1
        for child in node.below:
            yield (*child[:2], node.conv_id, *child[2:])
        row = (depth + len(path), node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved, node.ends)
        if path:
            above = path[-1]
            above.below.append(row)
            above.n_children += 1
            above.n_leaves += node.n_leaves
            above.saved += node.saved
        else:
            yield (*row[:2], None, *row[2:])

    for ids, sizes, n_convs, conv_id, ends in sequences:
        rest = ids[depth:]
        common = next((i for i, (a, b) in enumerate(zip(last, rest, strict=False)) if a != b), min(len(last), len(rest)))
        while len(path) > common + 1:
            yield from close()
        path.extend(_Node(size) for size in sizes[depth + common :])
        for node in path:
            node.n_convs += n_convs
            node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        path[-1].ends = ends
        last = rest
    while path:
        yield from close()


def _swept(containers: DataFrame) -> DataFrame:
    """The nodes of all containers; a container's first row in order of depth has no parent_conv_id yet."""
    names = [field.split()[0] for field in _NODE.split(", ")]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.int32(), *[pa.int64()] * 6, pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, batch.num_rows, 1000) for row in batch.slice(part, 1000).to_pylist())
        out = []
        for head, members in groupby(rows, key=lambda row: row["head"]):
            members = list(members)
            depth, parents = members[0]["depth"], members[0]["parents"]
            for node in sweep(depth, [(m["ids"], m["sizes"], m["n_convs"], m["conv_id"], m["ends_sha256"]) for m in members]):
                out.append((head if node[0] == depth else None, parents if node[0] == depth else None, *node))
                if len(out) >= _BATCH_ROWS:
                    yield _batch(out, names, kinds)
                    out = []
        yield _batch(out, names, kinds)

    return containers.repartition("head").sortWithinPartitions("head", "ids").mapInArrow(run, _NODE)


def prefix_trie(sequences: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns in sequences (conv_id, turns as turn_sequences gives them), the
    empty one included.

    conv_id is the smallest conversation that starts with it; parent_conv_id is that of the sequence without its last turn, null at
    the root. n_convs counts the conversations, n_children the distinct next turns, n_leaves the sequences below that none continues.
    saved_tokens adds up, for the node and all below it, the bytes of its last text times the conversations beyond
    the first. ends_sha256 is the digest of the conversations that end here.

    A null or empty list of turns ends at the root. Repeated rows of a conv_id count one by one. An empty table gives an empty result. The ids
    of one conversation's turns, 16 bytes each, must fit into a task; a node's conversations need not.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<id:bigint,bytes:bigint>>"))
    ids, sizes = turns["id"], turns["bytes"]
    convs = stored(sequences.select("conv_id", ids.alias("ids"), sizes.alias("sizes"), F.xxhash64(ids, F.size(ids)).alias("path")))
    # Conversations with the same turns go on as one.
    alike = convs.groupBy("path").agg(F.count("*").alias("n_convs"), F.min(F.struct("conv_id", "ids", "sizes")).alias("first"))
    waiting = stored(
        alike.join(_end_digests(convs), "path").select(
            F.lit(0).cast("long").alias("head"), F.array().cast("array<long>").alias("parents"), F.lit(0).alias("depth"), "first.*", "n_convs", "ends_sha256"
        )
    )
    small, burst = [], []
    while True:
        weight = waiting.groupBy("head").agg(F.count("*").alias("held"), F.sum(F.size("ids") - F.col("depth")).alias("held_turns"))
        large = stored(weight.where((F.col("held") > 1) & (F.col("held_turns") > container_turns)).select("head"))
        small.append(waiting.join(large, "head", "left_anti"))
        if large.isEmpty():
            break
        open_rows = waiting.join(large, "head", "left_semi")
        ends_here = F.size("ids") == F.col("depth")
        following = F.xxhash64("head", F.get("ids", F.col("depth")))
        burst.append(
            stored(
                open_rows.groupBy("head").agg(
                    F.first("parents").alias("parents"),
                    F.first("depth").alias("depth"),
                    F.min("conv_id").alias("conv_id"),
                    F.sum("n_convs").alias("n_convs"),
                    F.count_distinct(F.when(~ends_here, following)).alias("n_children"),
                    F.coalesce(F.max(F.get("sizes", F.col("depth") - 1)), F.lit(0)).alias("bytes"),
                    F.coalesce(F.max(F.when(ends_here, F.col("ends_sha256"))), F.lit(NO_CONVERSATIONS)).alias("ends_sha256"),
                )
            )
        )
        waiting = stored(
            open_rows.where(~ends_here).select(
                following.alias("head"), F.concat("parents", F.array("head")).alias("parents"), (F.col("depth") + 1).alias("depth"), "conv_id", "ids", "sizes", "n_convs", "ends_sha256"
            )
        )
    containers = small[0]
    for more in small[1:]:
        containers = containers.unionByName(more)
    swept = stored(_swept(containers))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    if not burst:
        return swept.select(result)

    heads = burst[0]
    for more in burst[1:]:
        heads = heads.unionByName(more)
    own = (F.col("n_convs") - 1) * F.col("bytes")
    # Every container and burst node adds to all nodes above it.
    added = swept.where("head is not null").select(F.explode("parents").alias("head"), "n_leaves", "saved_tokens")
    added = added.unionByName(heads.select(F.explode(F.concat("parents", F.array("head"))).alias("head"), F.lit(0).cast("long").alias("n_leaves"), own.alias("saved_tokens")))
    sums = added.groupBy("head").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    tops = heads.join(sums, "head").select(*[c for c in result if c != "parent_conv_id"], "parents")
    tops = tops.unionByName(swept.where("head is not null").select(*[c for c in result if c != "parent_conv_id"], "parents"))
    above = heads.select(F.col("head").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    tops = tops.withColumn("above", F.expr("try_element_at(parents, -1)")).join(above, "above", "left")
    return swept.where("head is null").select(result).unionByName(tops.select(result))
