"""Near-duplicate vectors, found with a robust-pruned neighbour graph.

Vectors of a label are dealt to overlapping shards by their nearest centres. Each shard builds a flat
graph: every vector keeps near neighbours, leaving out those that a kept one already
leads to. The lists a vector has in several shards are united. Search then walks greedily from
the shard's medoid and from the vector itself towards near ones, and once within range
goes on to all neighbours in range. A pair counts only by its cosine in double precision. A
sample is compared with all vectors to audit the recall; too low a recall widens the overlap.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.shared_storage import stored

COSINE = 0.93
#: Vectors per centre, until there are MOST_CENTRES.
SHARD_VECTORS = 500
MOST_CENTRES = 20_000
#: Larger shards are worked through in pairs of blocks of this size.
BLOCK_VECTORS = 2000
DEGREE = 24
CANDIDATES = 64
#: How much closer to a kept neighbour a candidate must be to be left out.
PRUNING = 1.2
BEAM = 16
#: Vectors compared with all others to measure recall; more, up to the last figure, until they have so many true links.
AUDITED = 200
AUDITED_LINKS = 200
MOST_AUDITED = 12_800
RECALL = 0.95

_log = logging.getLogger(__name__)


def is_comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = array.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(array), -1)
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def robust_graph(units: np.ndarray) -> list[np.ndarray]:
    """Each vector's pruned neighbours, made mutual."""
    n = len(units)
    lists: list[set[int]] = [set() for _ in range(n)]
    for a in range(0, n, 512):
        near = units[a : a + 512] @ units.T
        near[np.arange(len(near)), a + np.arange(len(near))] = -2
        top = np.argpartition(-near, min(CANDIDATES, n - 1), axis=1)[:, :CANDIDATES] if n > 1 else np.zeros((1, 0), int)
        for i, row in enumerate(top):
            row = row[np.argsort(-near[i, row], kind="stable")]
            row = row[near[i, row] > -2]
            distance = np.sqrt(np.maximum(2 - 2 * near[i, row], 0))
            between = np.sqrt(np.maximum(2 - 2 * (units[row] @ units[row].T), 0))
            open_ = np.ones(len(row), bool)
            for j in range(len(row)):
                if open_[j]:
                    lists[a + i].add(int(row[j]))
                    if len(lists[a + i]) >= DEGREE:
                        break
                    open_ &= between[j] * PRUNING > distance
    for i, own in enumerate([*map(tuple, lists)]):
        for j in own:
            lists[j].add(i)
    return [np.fromiter(own, int, len(own)) for own in lists]


def in_range(units: np.ndarray, graph: list[np.ndarray], query: int, medoid: int, cosine: float) -> np.ndarray:
    """Vectors within range of a query, by greedy search from the medoid and the query that
    expands through everything in range."""
    seen = np.zeros(len(units), bool)
    start = np.unique([medoid, query])
    seen[start] = True
    places, values = start, units[start] @ units[query]
    expanded = np.zeros(len(start), bool)
    while True:
        beam = np.argsort(-values, kind="stable")[:BEAM]
        wanted = np.zeros(len(values), bool)
        wanted[beam] = True
        wanted |= values >= cosine
        wanted &= ~expanded
        if not wanted.any():
            return places[(values >= cosine) & (places != query)]
        expanded |= wanted
        new = np.unique(np.concatenate([graph[i] for i in places[wanted]]))
        new = new[~seen[new]]
        seen[new] = True
        places, values = np.r_[places, new], np.r_[values, units[new] @ units[query]]
        expanded = np.r_[expanded, np.zeros(len(new), bool)]


def _centres(vectors: DataFrame) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """A bounded sample of centres by label and length, none within 0.9 of another: close ones would tear
    groups of near copies apart."""
    total = max(vectors.count(), 1)
    share = min(1 / SHARD_VECTORS, MOST_CENTRES / total)
    draw = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 30))
    kinds = vectors.groupBy("label", "length").agg(F.min_by("embedding", draw).alias("embedding"))
    sampled = vectors.where(draw < share * (1 << 30)).select("label", "length", "embedding").limit(2 * MOST_CENTRES)
    found: dict[tuple[int, int], list[np.ndarray]] = {}
    for row in [*kinds.collect(), *sampled.collect()]:
        own = found.setdefault((row.label, row.length), [])
        unit = unit_rows(pa.array([row.embedding]))[0]
        if not own or (np.stack(own) @ unit).max() < 0.9:
            own.append(unit)
    first, out = 0, {}
    for kind, own in sorted(found.items()):
        out[kind] = (np.stack(own), np.arange(first, first + len(own)))
        first += len(own)
    return out


def _found_links(vectors: DataFrame, cosine: float, overlap: int) -> DataFrame:
    """For each vector in each task: id, n_links (with copies), and least, the least id reachable there."""
    centres = vectors.sparkSession.sparkContext.broadcast(_centres(vectors))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = list(zip(batch.column("label").to_pylist(), batch.column("length").to_pylist(), strict=True))
            for kind in sorted(set(kinds)):
                part = batch.take(pa.array([i for i, k in enumerate(kinds) if k == kind]))
                points, numbers = centres.value[kind]
                near = np.argsort(-(unit_rows(part.column("embedding")) @ points.T), axis=1, kind="stable")[:, :overlap]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), part.column("embedding"), pa.array(np.sort(numbers[near], axis=1).tolist(), pa.list_(pa.int64()))],
                    ["id", "copies", "embedding", "shards"],
                )

    kind = vectors.schema["embedding"].dataType.simpleString()
    dealt = vectors.mapInArrow(deal, f"id long, copies long, embedding {kind}, shards array<long>").withColumn("shard", F.explode("shards"))
    blocks = F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")
    sized = dealt.join(dealt.groupBy("shard").agg(blocks), "shard")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    tasks = stored(
        sized.select("*", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), other).select(
            "id", "copies", "embedding", "shards", "shard", "block", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column")
        )
    )
    task = ["shard", "row", "column"]

    def build(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        graph = robust_graph(unit_rows(table.column("embedding")))
        return pa.table({"node": ids, "near": pa.array([ids[own].tolist() for own in graph], pa.list_(pa.int64()))})

    lists = tasks.groupBy(*task).applyInArrow(build, "node long, near array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        units = unit_rows(table.column("embedding"))
        shards = table.column("shards").to_pylist()
        here, split = table.column("shard")[0].as_py(), table.column("row")[0] != table.column("column")[0]
        order = np.argsort(ids)
        near = table.column("near").combine_chunks()
        flat = near.flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids, flat, sorter=order), len(ids) - 1)
        places = np.where(ids[order[at]] == flat, order[at], -1)
        bounds = np.r_[0, np.cumsum(near.value_lengths().to_numpy())]
        graph = [(own := places[a:b])[own >= 0] for a, b in zip(bounds, bounds[1:], strict=False)]
        medoid = int(np.argmax(units @ units.mean(0)))
        pairs = [np.stack([np.full(len(found), i), found]) for i in range(len(ids)) if len(found := in_range(units, graph, i, medoid, cosine))]
        if not pairs:
            return pa.table({"id": ids[:0], "n_links": ids[:0], "least": ids[:0]})
        a, b = np.concatenate(pairs, axis=1)
        a, b = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0).T
        # A pair is counted once: in the first shard that both are in, and in the task of its blocks.
        mine = np.array([min(set(shards[i]) & set(shards[j])) == here for i, j in zip(a, b, strict=True)], bool)
        mine &= (block[a] != block[b]) if split else (block[a] == block[b])
        a, b = a[mine], b[mine]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        least, before = ids.copy(), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, a, before[b])
            np.minimum.at(least, b, before[a])
        found = links > 0
        return pa.table({"id": ids[found], "n_links": links[found].astype(np.int64), "least": least[found]})

    with_lists = tasks.join(united, tasks["id"] == united["node"]).drop("node")
    return with_lists.groupBy(*task).applyInArrow(search, "id long, n_links long, least long")


def audit_recall(vectors: DataFrame, links: DataFrame, cosine: float, audited: int = AUDITED) -> float:
    """Share of the true links that were found, for a sample of vectors compared with all.

    The sample is drawn from all vectors, whether links were found or not, and grows until it holds AUDITED_LINKS true links or
    MOST_AUDITED vectors.
    """
    while True:
        sample = vectors.orderBy(F.xxhash64("id", F.lit(5))).limit(audited).select("id", "label", "length", "embedding").collect()
        true, found = _audited_links(vectors, links, cosine, sample)
        if true >= AUDITED_LINKS or len(sample) < audited or audited >= MOST_AUDITED:
            return found / true if true else 1.0
        audited *= 4


def _audited_links(vectors: DataFrame, links: DataFrame, cosine: float, sample: list) -> tuple[int, int]:
    """How many links the sampled vectors have, and how many of them were found."""
    by_kind: dict[tuple[int, int], list] = {}
    for row in sample:
        by_kind.setdefault((row.label, row.length), []).append(row)
    asked = {kind: (np.array([r.id for r in rows]), unit_rows(pa.array([r.embedding for r in rows]))) for kind, rows in by_kind.items()}
    queries = vectors.sparkSession.sparkContext.broadcast(asked)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, label, length = (batch.column(c).to_numpy() for c in ("id", "copies", "label", "length"))
            for (kind, size), (query, units) in queries.value.items():
                own = np.flatnonzero((label == kind) & (length == size))
                if len(own):
                    near = unit_rows(batch.column("embedding").take(pa.array(own))) @ units.T >= cosine
                    near &= ids[own][:, None] != query
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(copies[own] @ near, pa.int64())], ["query", "links"])

    true = vectors.mapInArrow(compare, "query long, links long").groupBy("query").agg(F.sum("links").alias("true"))
    known = true.join(links, F.col("query") == F.col("id"), "left")
    return tuple(known.agg(F.coalesce(F.sum("true"), F.lit(0)), F.coalesce(F.sum("n_links"), F.lit(0))).first())


def link_vectors(vectors: DataFrame, cosine: float = COSINE, overlap: int = 2) -> DataFrame:
    """Components of vectors (vec_id, embedding, label) that nearly coincide.

    Two vectors link when their labels are equal and not null and their cosine, in double precision, is at least
    the given one. Null and zero vectors, those with null or non-finite components, and those of
    unlike length link with nothing. The search is approximate: a link may be missed, none is made up. Rows that repeat
    a vec_id stand for one vector with the links of each; rows with a null vec_id link with nothing. Other columns are
    ignored; an empty table gives an empty result.

    Returns vec_id, n_links (other vectors linked directly), component_id (least vec_id reachable by links), kept
    (whether that is the vector itself).
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_comparable(F.col("embedding")))
    # Equal vectors are one vector with copies.
    same = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("length", F.size("embedding").cast("long")))
    while True:
        by_shard = stored(_found_links(same, cosine, overlap))
        links = by_shard.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        recall = audit_recall(same, links, cosine)
        _log.info("recall %.3f with vectors in %d shards each", recall, overlap)
        if recall >= RECALL or overlap > MOST_CENTRES:
            break
        overlap *= 2
    reached = connected_components(by_shard.select(F.col("id").alias("a"), F.col("least").alias("b")))
    groups = (
        same.join(links, "id", "left")
        .join(reached, F.col("id") == F.col("node"), "left")
        .select(
            F.col("label").alias("same_label"),
            F.col("embedding").alias("same_embedding"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    matched = (F.col("label") == F.col("same_label")) & (F.col("embedding") == F.col("same_embedding")) & F.col("vec_id").isNotNull()
    return rows.join(groups, matched, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component", "vec_id")).alias("kept"),
    )
