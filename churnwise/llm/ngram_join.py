"""Links between documents whose word shingles overlap strongly, found exactly.

A document's shingle hashes are dealt to parts by their value. Two sets that are
similar enough differ in few shingles, so in few parts; of each set's fullest parts, in
one common order, at least one must be the same in both. Sets with such a part in common form
a family, and all links lie within families.

Inside a family the sets are compared through an inverted index whose lists are ordered by
set size: for each set only the block of positions with a possible size is read, the
rest is skipped. The overlaps of a set are derived from those of the set before it, which
is highly similar as a rule, by reading only the lists of the shingles in which
the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.hash_filter import Filter
from churnwise.llm.shared_storage import written
from churnwise.llm.words import Words, mix, slices

WORDS = 4
PERCENT = 85
#: Sets of a family that are compared at once, or as many more as have so few shingles. Larger families are compared block
#: by block. Each set is copied once for every block, so short sets are in larger blocks.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 17
#: Sets below this size, and those they can link with, are matched by leaving out shingles.
SMALL_SET = 12
#: A signature with so many holders in one slice of texts has one of them speak for all.
CROWD = 64

_STEP = np.uint64(0xA0761D6478BD642F)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. A text with fewer words has one shingle of them all."""
    found = Words(texts)
    hashes = found.hashes()
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i in range(words):
        rolled = mix(rolled * _STEP + hashes[i : i + len(rolled)])
    for first, count in zip(found.first, found.counts, strict=False):
        if count >= words:
            yield np.unique(rolled[first : first + count - words + 1])
        elif count:
            whole = np.full(1, count, np.uint64)
            for value in hashes[first : first + count]:
                whole = mix(whole * _STEP + value)
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def size_class(size: int, percent: int) -> int:
    """Linked sets lie in the same class or in neighbouring ones."""
    return int(np.log(size) / np.log(100 / percent) + 1e-9)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two linked sets share at least one.

    A set of n can differ from a linked one in at most n * (100 - percent) / percent shingles. Small
    sets give themselves and what is left without any so many of their shingles. Others give, for their own size class and the
    next, one part more than can differ, fullest first. That the shingles fill more parts than can differ
    holds but for a chance below 1 in 10 million for the smallest sets, and far less for others.
    """
    size = len(shingles)
    may_differ = size * (100 - percent) // percent
    mixed = mix(shingles ^ _GOLDEN)
    total = mixed.sum(dtype=np.uint64)
    if not may_differ:
        return mix(np.array([total], np.uint64))
    out = []
    if size <= (SMALL_SET - 1) * 100 // percent:
        for left_out in range(min(may_differ, (SMALL_SET - 1) * (100 - percent) // percent) + 1):
            out.append(mix(total - np.array([*combinations(mixed, left_out)], np.uint64).sum(1, dtype=np.uint64)))
    if size >= SMALL_SET:
        own = size_class(size, percent)
        for scale in (own, own + 1):
            widest = (100 / percent) ** (scale + 1)
            parts = int(widest / (1 if widest < 40 else 2 if widest < 100 else 3)) + 1
            part = ((mixed >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            heads = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1))
            content = mix(np.add.reduceat(mixed[order], heads) + np.uint64(parts))
            fullness = np.diff(np.r_[heads, size])
            out.append(content[np.lexsort((content, -fullness))[: may_differ + 1]])
    return np.concatenate(out)


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ _GOLDEN).sum(dtype=np.uint64)) - 2**63


def _set_sizes(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and a hash of the whole set for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [(len(s), _set_hash(s)) for s in shingle_sets(part.column("text"), words)]
            sizes, hashes = zip(*sets, strict=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64())], ["doc_id", "n_shingles", "set_hash"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_hash long")


def candidate_links(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs a, b of set hashes that connect all different sets with a signature in common, each pair once.

    The holders of a signature are linked with the least of them, so their number of links is theirs, not its square.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches):
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(part.column("text"), words):
                name = _set_hash(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    keys.append(signatures(shingles, percent))
                    owners.append(np.full(len(keys[-1]), name))
            key, owner = _without_crowds(np.concatenate(keys), np.concatenate(owners))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(owner)], ["key", "holder"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, least, last = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key, holder = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            head = np.r_[last_key is None or key[0] != last_key, key[1:] != key[:-1]]
            leads = np.r_[least, holder[head]][np.cumsum(head)]
            new = head | np.r_[holder[0] != last, holder[1:] != holder[:-1]]
            last_key, least, last = key[-1], leads[-1], holder[-1]
            linked = new & (holder != leads)
            yield pa.RecordBatch.from_arrays([pa.array(holder[linked]), pa.array(leads[linked])], ["a", "b"])

    signed = docs.select("text").mapInArrow(sign, "key long, holder long")
    return signed.repartition("key").sortWithinPartitions("key", "holder").mapInArrow(meet, "a long, b long").distinct()


def _without_crowds(key: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Let one set speak for all holders of a signature that very many sets of a slice share.

    The others meet it under a key that only the two have, so a signature that a large part of all
    sets share doesn't send them all to one task.
    """
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    holders = np.diff(np.r_[heads, len(key)])
    least = np.repeat(owner[heads], holders)
    spoken_for = np.repeat(holders >= CROWD, holders) & (owner != least)
    a, b = np.unique(np.stack([owner[spoken_for], least[spoken_for]]), axis=1)
    own = mix(a.view(np.uint64) * _STEP + mix(b.view(np.uint64)))
    return np.r_[key[~spoken_for], own, own], np.r_[owner[~spoken_for], a, b]


def overlapping(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the earlier ones (in order of size) linked with it, as places in sets.

    sides: compare only sets with unlike entries.
    """
    sizes = np.array([len(s) for s in sets])
    # Similar sets next to each other: their least shingles are mostly the same.
    by_size = np.argsort(sizes, kind="stable")
    shingles, entries = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True)
    bounds = np.r_[0, np.cumsum(sizes[by_size])]
    holder = np.repeat(np.arange(len(sets)), sizes[by_size])
    lists = holder[np.argsort(entries, kind="stable")]
    ends = np.r_[0, np.cumsum(np.bincount(entries, minlength=len(shingles)))]
    place_key = lists + np.repeat(np.arange(len(shingles)), np.diff(ends)) * len(sets)
    ordered_sizes = sizes[by_size]

    def count(of: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the given shingles each set from low to high has: each list is entered at low."""
        begin = np.searchsorted(place_key, of * len(sets) + low)
        lengths = np.searchsorted(place_key, of * len(sets) + high) - begin
        at = np.repeat(begin - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        return np.bincount(lists[at] - low, minlength=high - low)

    leads = [entries[bounds[i] : bounds[i + 1]].min() if ordered_sizes[i] else -1 for i in range(len(sets))]
    last, overlap, last_low, last_high = None, None, 0, 0
    for i in np.lexsort((leads, ordered_sizes)):
        own = entries[bounds[i] : bounds[i + 1]]
        low = int(np.searchsorted(ordered_sizes, -(-percent * ordered_sizes[i] // 100)))
        high = int(np.searchsorted(ordered_sizes, ordered_sizes[i], "right"))
        derived = False
        if last is not None and (low, high) == (last_low, last_high):
            gone, new = np.setdiff1d(last, own, True), np.setdiff1d(own, last, True)
            if len(gone) + len(new) < len(own) // 2:
                overlap = overlap - count(gone, low, high) + count(new, low, high)
                derived = True
        if not derived:
            overlap = count(own, low, high)
        last, last_low, last_high = own, low, high
        enough = (100 + percent) * overlap >= percent * (ordered_sizes[i] + ordered_sizes[low:high])
        linked = by_size[low + np.flatnonzero(enough)]
        here = by_size[i]
        linked = linked[linked != here]
        if sides is not None:
            linked = linked[sides[linked] != sides[here]]
        yield int(here), linked


def _family_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        docs = table.column("doc_id").to_numpy()
        sides = table.column("block").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        root = np.arange(len(docs))
        between = sides if table.column("row")[0] != table.column("column")[0] else None
        for i, linked in overlapping(sets, percent, between):
            joined = np.unique(np.r_[root[i], root[linked]])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        apart = docs != docs[root]
        return pa.table({"a": docs[apart], "b": docs[root][apart]})

    return run


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and text of the wanted doc_ids, and of few others: a join then doesn't shuffle the texts of all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(Filter.of(wanted.select(F.xxhash64("doc_id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted_here = shared.value.may_hold(batch.column("hash").to_numpy().view(np.uint64))
            yield batch.select(["doc_id", "text"]).filter(pa.array(wanted_here))

    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).mapInArrow(run, docs.select("doc_id", "text").schema)


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The component of linked documents that each row of docs (doc_id, text) belongs to.

    A document's set holds its distinct shingles of that many words (A-Z as a-z). With fewer words the whole
    sequence is its one shingle; a null text or one without words has none and links with
    nothing. Two documents link when their sets' intersection is at least percent hundredths of the union.
    component_id is the least doc_id reachable by links, the row's own included. Rows that repeat a doc_id
    stand for one document that has the links of each; a null doc_id gets a null component. Other columns
    are ignored; an empty table gives an empty result.

    Returns doc_id, n_shingles, component_id.
    """
    sizes = written(_set_sizes(docs, words))
    same_set = sizes.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("same_as"))
    twins = sizes.join(same_set, ["set_hash", "n_shingles"]).where("doc_id != same_as").select("doc_id", "same_as")

    families = connected_components(candidate_links(docs, words, percent))
    # Of equal sets one is compared.
    compared = families.join(same_set, families["node"] == same_set["set_hash"])
    members = compared.groupBy("component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles")).where("members > 1")
    blocks = F.ceil(F.least(F.col("members") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")
    compared = written(compared.join(members, "component").select(F.col("same_as").alias("doc_id"), F.col("component").alias("family"), blocks))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("family"), part.column("blocks"), sets], ["doc_id", "family", "blocks", "shingles"])

    sets = _texts_of(docs, compared).join(compared, "doc_id").select("doc_id", "family", "blocks", "text").mapInArrow(
        with_sets, "doc_id long, family long, blocks long, shingles binary"
    )
    # A family of several blocks is compared for each pair of blocks.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    spread = sets.select("doc_id", "family", "shingles", block, other).select(
        "doc_id", "family", "shingles", "block", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column")
    )
    links = spread.groupBy("family", "row", "column").applyInArrow(_family_links(percent), "a long, b long")
    found = connected_components(links.unionByName(twins.select(F.col("doc_id").alias("a"), F.col("same_as").alias("b"))))
    return sizes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
